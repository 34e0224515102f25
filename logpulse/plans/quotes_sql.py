"""Reference SQL (DuckDB dialect) for the quote-file jobs, used by the tests as an oracle."""

_BODY = "regexp_replace(record, '\\r$', '')"

_FITS = (
    f"length({_BODY}) >= 188 AND regexp_full_match(substr({_BODY}, 1, 10), '[0-9]{{10}}') "
    f"AND regexp_full_match(substr({_BODY}, 57, 39), '[0-9]{{39}}') "
    f"AND regexp_full_match(substr({_BODY}, 109, 13), '[0-9]{{13}}') "
    f"AND regexp_full_match(substr({_BODY}, 171, 18), '[0-9]{{18}}')"
)

LOAD_QUOTE_RECORDS_SQL = f"""
WITH r AS (SELECT record_id, file_name, {_BODY} AS b FROM quote_records WHERE {_FITS})
SELECT record_id, file_name, substr(b, 3, 8) AS date_str,
  timezone('America/Sao_Paulo', try_strptime(substr(b, 3, 8), '%Y%m%d')) AS trade_ts,
  substr(b, 13, 12) AS code, substr(b, 25, 3) AS type, substr(b, 28, 12) AS name,
  CAST(substr(b, 57, 13) AS BIGINT) AS open, CAST(substr(b, 70, 13) AS BIGINT) AS high,
  CAST(substr(b, 83, 13) AS BIGINT) AS low, CAST(substr(b, 109, 13) AS BIGINT) AS close,
  CAST(substr(b, 171, 18) AS BIGINT) AS volume
FROM r
"""

QUOTE_RECORD_REJECTS_SQL = f"""
SELECT record_id, file_name, record FROM quote_records WHERE NOT ({_FITS})
"""
