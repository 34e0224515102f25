"""Fixed-width daily quote records: layout check, typed fields and the trading day.

Character positions count code points from 1. A record fits the layout when it has at
least 188 characters and its date and numeric fields hold only ASCII digits; a trailing
carriage return is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The quote record layout: (field, first character, length). Numbers are unscaled integers.
LAYOUT = [
    ("date_str", 3, 8),
    ("code", 13, 12),
    ("type", 25, 3),
    ("name", 28, 12),
    ("open", 57, 13),
    ("high", 70, 13),
    ("low", 83, 13),
    ("close", 109, 13),
    ("volume", 171, 18),
]
NUMBER_FIELDS = ["open", "high", "low", "close", "volume"]
# Character ranges that must be all digits: record type and date, open to low, close, volume.
DIGIT_RANGES = [(1, 10), (57, 95), (109, 121), (171, 188)]
MIN_LENGTH = 188

# Zone of the exchange whose local midnight starts a trading day.
EXCHANGE_ZONE = "America/Sao_Paulo"

QUOTE_COLUMNS = [
    "record_id",
    "file_name",
    "date_str",
    "trade_ts",
    "code",
    "type",
    "name",
    "open",
    "high",
    "low",
    "close",
    "volume",
]


def _body(record: Column) -> Column:
    return F.regexp_replace(record, r"\r\z", "")


def fits_layout(record: Column) -> Column:
    body = _body(record)
    digits = [F.substring(body, a, b - a + 1).rlike(rf"^[0-9]{{{b - a + 1}}}\z") for a, b in DIGIT_RANGES]
    ok = F.length(body) >= MIN_LENGTH
    for d in digits:
        ok = ok & d
    return ok


def typed_quotes(records: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Records that fit the layout, typed; ``trade_ts`` is local midnight of the date, or null
    when the date does not exist. ``trade_day`` is that local date."""
    body = _body(F.col("record"))
    fields = {name: F.substring(body, start, length) for name, start, length in LAYOUT}
    day = F.try_to_timestamp(fields["date_str"], F.lit("yyyyMMdd"))
    return records.filter(fits_layout(F.col("record"))).select(
        "record_id",
        "file_name",
        fields["date_str"].alias("date_str"),
        F.to_utc_timestamp(day, zone).alias("trade_ts"),
        fields["code"].alias("code"),
        fields["type"].alias("type"),
        fields["name"].alias("name"),
        *[fields[n].cast("bigint").alias(n) for n in NUMBER_FIELDS],
        F.to_date(day).alias("trade_day"),
    )


def rejected_quotes(records: DataFrame) -> DataFrame:
    """Records that do not fit the layout: headers, trailers, short or damaged lines."""
    return records.filter(~fits_layout(F.col("record"))).select("record_id", "file_name", "record")
