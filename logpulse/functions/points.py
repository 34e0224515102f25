"""The detector's point record and the relay's metric naming, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions import grammar as g

# Fields of one exported point, in the order the record lists them.
POINT_SCHEMA = (
    "endpointResponseCode string, bucket string, value double, historicalMean double, "
    "historicalSd double, currentMean double, currentSd double, score double, "
    "scoreStatistic double, alarm boolean, timestamp bigint, unixTimestamp bigint"
)

# Scored columns and the camelCase names they take in a point record.
CAMEL_NAMES = {
    "value": "value",
    "historical_mean": "historicalMean",
    "historical_sd": "historicalSd",
    "current_mean": "currentMean",
    "current_sd": "currentSd",
    "score": "score",
    "score_statistic": "scoreStatistic",
}

# The nine metrics the relay emits per point, in its order.
METRIC_NAMES = [
    "historicalMean",
    "score",
    "bucket",
    "currentMean",
    "currentSd",
    "historicalSd",
    "value",
    "alarm",
    "scoreStatistic",
]

# Prefix of every metric path the relay writes.
METRIC_PREFIX = "accesslog"


def bucket_epoch_seconds(bucket: Column) -> Column:
    return F.unix_timestamp(F.to_timestamp(bucket, g.BUCKET_FORMAT))


def to_points(scored: DataFrame) -> DataFrame:
    """Scored rows as point records: camelCase fields and the bucket's epoch times."""
    seconds = bucket_epoch_seconds(F.col("bucket"))
    return scored.select(
        F.col("series_key").alias("endpointResponseCode"),
        "bucket",
        *[F.col(c).alias(camel) for c, camel in CAMEL_NAMES.items()],
        "alarm",
        (seconds * 1000).alias("timestamp"),
        seconds.alias("unixTimestamp"),
    ).select(*[f.split(" ")[0] for f in POINT_SCHEMA.split(", ")])


def safe_key(key: Column) -> Column:
    """A series key made safe for a dotted metric path: '.' becomes '_', then '/' becomes '__'."""
    return F.replace(F.replace(key, F.lit("."), F.lit("_")), F.lit("/"), F.lit("__"))


def metric_path(key: Column, metric: Column) -> Column:
    return F.concat_ws(".", F.lit(METRIC_PREFIX), safe_key(key), metric)


def to_metrics(points: DataFrame, key: str, keep: list[str] = ()) -> DataFrame:
    """Nine metric rows per point record: ``metric``, ``path``, ``value`` and ``unix_timestamp``.

    ``points`` holds camelCase point fields. The bucket becomes its number, the alarm 1 when
    true and 0 otherwise.
    """
    values = {
        name: (
            F.col("bucket").try_cast("double")
            if name == "bucket"
            else F.when(F.col("alarm"), F.lit(1.0)).otherwise(F.lit(0.0))
            if name == "alarm"
            else F.col(name).cast("double")
        )
        for name in METRIC_NAMES
    }
    wide = points.select(*keep, F.col(key).alias("_key"), F.col("unixTimestamp").alias("unix_timestamp"),
                         *[v.alias(n) for n, v in values.items()])
    long = wide.unpivot([*keep, "_key", "unix_timestamp"], METRIC_NAMES, "metric", "value")
    return long.select(
        *keep,
        F.col("_key").alias("series_key"),
        "metric",
        metric_path(F.col("_key"), F.col("metric")).alias("path"),
        "value",
        "unix_timestamp",
    )


def metric_line(path: Column, metric: Column, value: Column, epoch: Column) -> Column:
    """A plain-text metric line: ``path value epoch``.

    Bucket and alarm values print as plain integers; others in a decimal form that reads
    back to the same double, with NaN, Infinity and -Infinity spelled out.
    """
    integral = metric.isin("bucket", "alarm") & ~F.isnan(value) & (F.abs(value) < F.lit(9.0e18))
    text = F.when(integral, value.cast("bigint").cast("string")).otherwise(value.cast("string"))
    return F.concat_ws(" ", path, text, epoch.cast("string"))
