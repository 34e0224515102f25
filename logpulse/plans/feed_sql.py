"""Reference SQL (DuckDB dialect) for the point-feed jobs, used by the tests as an oracle."""

_NUMBER_FIELDS = [
    ("value", "value"),
    ("historicalMean", "historical_mean"),
    ("historicalSd", "historical_sd"),
    ("currentMean", "current_mean"),
    ("currentSd", "current_sd"),
    ("score", "score"),
    ("scoreStatistic", "score_statistic"),
]


def _number(field: str) -> str:
    t = f"json_type(j, '$.{field}')"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.{field}') AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' AND json_extract_string(j, '$.{field}') IN ('NaN', 'Infinity', '-Infinity') "
        f"THEN CAST(json_extract_string(j, '$.{field}') AS DOUBLE) END"
    )


_VALID = (
    "json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT' "
    "AND json_type(CAST(payload AS JSON), '$.endpointResponseCode') = 'VARCHAR' "
    "AND json_type(CAST(payload AS JSON), '$.bucket') = 'VARCHAR' "
    "AND json_type(CAST(payload AS JSON), '$.unixTimestamp') IN ('BIGINT', 'UBIGINT')"
)

DECODE_POINT_FEED_SQL = f"""
WITH v AS (SELECT feed_id, received_at, CAST(payload AS JSON) AS j FROM point_feed
           WHERE CASE WHEN json_valid(payload) THEN {_VALID} ELSE false END)
SELECT feed_id, received_at,
  json_extract_string(j, '$.endpointResponseCode') AS series_key,
  json_extract_string(j, '$.bucket') AS bucket,
  {", ".join(f"{_number(camel)} AS {snake}" for camel, snake in _NUMBER_FIELDS)},
  CASE WHEN json_type(j, '$.alarm') = 'BOOLEAN' THEN CAST(json_extract(j, '$.alarm') AS BOOLEAN) END AS alarm,
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS timestamp_ms,
  CAST(json_extract(j, '$.unixTimestamp') AS BIGINT) AS unix_timestamp
FROM v
"""

QUARANTINE_BAD_FEED_RECORDS_SQL = f"""
SELECT feed_id, received_at, sender, payload FROM point_feed
WHERE NOT (CASE WHEN json_valid(payload) THEN {_VALID} ELSE false END)
"""

DEDUPE_POINT_FEED_SQL = f"""
SELECT * FROM ({DECODE_POINT_FEED_SQL})
QUALIFY row_number() OVER (PARTITION BY series_key, bucket ORDER BY received_at DESC, feed_id DESC) = 1
"""

POINTS_TO_METRICS_SQL = f"""
WITH d AS ({DECODE_POINT_FEED_SQL}),
w AS (SELECT feed_id, series_key, unix_timestamp, historical_mean AS historicalMean, score,
        TRY_CAST(bucket AS DOUBLE) AS bucket, current_mean AS currentMean, current_sd AS currentSd,
        historical_sd AS historicalSd, value, CASE WHEN alarm THEN 1.0 ELSE 0.0 END AS alarm,
        score_statistic AS scoreStatistic FROM d),
u AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN
        (historicalMean, score, bucket, currentMean, currentSd, historicalSd, value, alarm, scoreStatistic)))
SELECT feed_id, series_key, metric,
  'accesslog.' || replace(replace(series_key, '.', '_'), '/', '__') || '.' || metric AS path,
  CAST(value AS DOUBLE) AS value, unix_timestamp
FROM u
"""

RELAY_POINTS_TO_METRICS_SQL = f"""
SELECT path, value, unix_timestamp FROM ({POINTS_TO_METRICS_SQL}) WHERE value IS NOT NULL
"""

METRIC_KEY_COLLISIONS_SQL = f"""
WITH k AS (SELECT DISTINCT series_key FROM ({DECODE_POINT_FEED_SQL}))
SELECT replace(replace(series_key, '.', '_'), '/', '__') AS safe_key,
  list_sort(list(series_key)) AS raw_keys, count(*) AS keys
FROM k GROUP BY 1 HAVING count(*) >= 2
"""

INDEX_POINT_DOCUMENTS_SQL = f"""
SELECT series_key AS endpointResponseCode, bucket, value, historical_mean AS historicalMean,
  historical_sd AS historicalSd, current_mean AS currentMean, current_sd AS currentSd, score, alarm,
  strptime(bucket, '%Y%m%d%H%M') AS "timestamp", unix_timestamp AS unixTimestamp,
  CAST(strptime(bucket, '%Y%m%d%H%M') AS DATE) AS day
FROM ({DECODE_POINT_FEED_SQL})
"""

READ_POINT_DOCUMENTS_SQL = f"""
SELECT * FROM ({INDEX_POINT_DOCUMENTS_SQL}) WHERE day BETWEEN DATE '2024-03-04' AND DATE '2024-03-05'
"""
