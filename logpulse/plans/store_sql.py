"""Reference SQL (DuckDB dialect) for the metric-store jobs, used by the tests as an oracle."""

from logpulse.plans.detection_sql import DETECT_ENDPOINT_ANOMALIES_SQL

STORE_VIEW_SQL = """
SELECT path, unix_timestamp, value, point_id FROM metric_points
QUALIFY row_number() OVER (PARTITION BY path, unix_timestamp
                           ORDER BY received_at IS NOT NULL DESC, received_at DESC, point_id DESC) = 1
"""

UPSERT_METRIC_POINTS_SQL = STORE_VIEW_SQL

_WINDOW = (
    "unix_timestamp >= epoch(TIMESTAMP '2024-03-04 08:00:00') "
    "AND unix_timestamp < epoch(TIMESTAMP '2024-03-05 08:00:00')"
)

_SERIES_METRIC = f"""
SELECT *, split_part(path, '.', 2) AS series, split_part(path, '.', 3) AS metric
FROM ({STORE_VIEW_SQL}) WHERE len(string_split(path, '.')) = 3 AND split_part(path, '.', 1) = 'accesslog'
"""

LIST_METRIC_SERIES_SQL = f"""
SELECT split_part(path, '.', 2) AS series, count(*) AS points FROM ({STORE_VIEW_SQL})
WHERE split_part(path, '.', 1) = 'accesslog' AND len(string_split(path, '.')) >= 3 GROUP BY 1
"""

SELECT_METRIC_TARGETS_SQL = f"""
SELECT path, unix_timestamp, value, 'current' AS alias FROM ({STORE_VIEW_SQL})
WHERE regexp_full_match(path, 'accesslog\\.[^.]*\\.(currentMean|currentSd)')
"""

METRICS_TIME_RANGE_SQL = f"""
SELECT path, unix_timestamp, value, to_timestamp(unix_timestamp) AS ts FROM ({STORE_VIEW_SQL})
WHERE unix_timestamp >= epoch(TIMESTAMP '2024-03-04 08:30:00') AND unix_timestamp < epoch(TIMESTAMP '2024-03-04 09:30:00')
"""

METRICS_RELATIVE_RANGE_SQL = f"""
SELECT path, unix_timestamp, value, to_timestamp(unix_timestamp) AS ts FROM ({STORE_VIEW_SQL}) WHERE {_WINDOW}
"""

SUM_DIFF_SERIES_SQL = f"""
WITH s AS ({_SERIES_METRIC}),
w AS (SELECT series, unix_timestamp,
        max(value) FILTER (WHERE metric = 'currentMean') AS a, max(value) FILTER (WHERE metric = 'currentSd') AS b,
        count(*) FILTER (WHERE metric = 'currentMean') AS ha, count(*) FILTER (WHERE metric = 'currentSd') AS hb
      FROM s GROUP BY ALL)
SELECT series, unix_timestamp, a + b AS total, a - b AS difference FROM w WHERE ha > 0 AND hb > 0
"""

SERIES_BAND_TABLE_SQL = f"""
WITH s AS (SELECT * FROM ({_SERIES_METRIC}) WHERE {_WINDOW}
           AND metric IN ('currentMean', 'currentSd', 'historicalMean', 'historicalSd', 'value')),
w AS (SELECT series, unix_timestamp,
        max(value) FILTER (WHERE metric = 'currentMean') AS cm, max(value) FILTER (WHERE metric = 'currentSd') AS csd,
        max(value) FILTER (WHERE metric = 'historicalMean') AS hm, max(value) FILTER (WHERE metric = 'historicalSd') AS hsd,
        max(value) FILTER (WHERE metric = 'value') AS v
      FROM s GROUP BY ALL)
SELECT series, unix_timestamp, cm AS current_mean, cm + csd AS max_current_mean, cm - csd AS min_current_mean,
  hm AS historical_mean, hm + hsd AS max_historical_mean, hm - hsd AS min_historical_mean, v AS value
FROM w
"""

DASHBOARD_ALARM_ANNOTATIONS_SQL = f"""
SELECT series, unix_timestamp, to_timestamp(unix_timestamp) AS ts, value FROM ({_SERIES_METRIC})
WHERE {_WINDOW} AND metric = 'alarm' AND value <> 0 AND NOT isnan(value)
"""

_TIERS = """
SELECT path, t.step_seconds, t.policy, t.keep_seconds FROM (
  SELECT path, unnest(CASE WHEN regexp_matches(path, '^carbon\\.')
    THEN [{'step_seconds': 10, 'policy': 'carbon', 'keep_seconds': 21600},
          {'step_seconds': 60, 'policy': 'carbon', 'keep_seconds': 7776000}]
    ELSE [{'step_seconds': 10, 'policy': 'default_1min_for_1day', 'keep_seconds': 21600},
          {'step_seconds': 60, 'policy': 'default_1min_for_1day', 'keep_seconds': 62208000},
          {'step_seconds': 600, 'policy': 'default_1min_for_1day', 'keep_seconds': 155520000}] END) AS t
  FROM (SELECT DISTINCT path FROM store))
"""

ASSIGN_RETENTION_TIERS_SQL = f"""
WITH store AS ({STORE_VIEW_SQL})
SELECT path, CAST(step_seconds AS BIGINT) AS step_seconds, policy, CAST(keep_seconds AS BIGINT) AS keep_seconds FROM ({_TIERS})
"""

DOWNSAMPLE_METRICS_SQL = f"""
SELECT path, CAST(floor(unix_timestamp / 60) * 60 AS BIGINT) AS slot,
  avg(value) FILTER (WHERE NOT isnan(value)) AS mean, count(*) AS points
FROM ({STORE_VIEW_SQL}) GROUP BY ALL
"""

EXPIRE_METRIC_TIERS_SQL = f"""
SELECT * FROM ({DOWNSAMPLE_METRICS_SQL}) WHERE slot >= epoch(TIMESTAMP '2024-03-04 15:00:00') - 21600
"""

METRIC_RETENTION_ROLLUP_SQL = f"""
WITH store AS ({STORE_VIEW_SQL}), tiers AS ({_TIERS})
SELECT s.path, CAST(t.step_seconds AS BIGINT) AS step_seconds,
  CAST(floor(s.unix_timestamp / t.step_seconds) * t.step_seconds AS BIGINT) AS slot, t.policy,
  avg(s.value) FILTER (WHERE NOT isnan(s.value)) AS mean, count(*) AS points
FROM store s JOIN tiers t USING (path)
GROUP BY s.path, t.step_seconds, 3, t.policy, t.keep_seconds
HAVING CAST(floor(s.unix_timestamp / t.step_seconds) * t.step_seconds AS BIGINT) >= epoch(TIMESTAMP '2024-03-04 15:00:00') - t.keep_seconds
"""

ACCESS_LOG_DASHBOARD_SQL = f"""
SELECT endpointResponseCode AS series_key, unixTimestamp AS unix_timestamp, value,
  currentMean AS current_mean, currentMean + currentSd AS max_current_mean, currentMean - currentSd AS min_current_mean,
  historicalMean AS historical_mean, historicalMean + historicalSd AS max_historical_mean,
  historicalMean - historicalSd AS min_historical_mean, alarm
FROM (SELECT *, unixTimestamp AS unix_timestamp FROM ({DETECT_ENDPOINT_ANOMALIES_SQL})) WHERE {_WINDOW}
"""

RETAINED_DASHBOARD_PANELS_SQL = f"""
WITH spans(span, step) AS (VALUES (14400, 10), (86400, 60), (69120000, 600)),
r AS (SELECT spans.span, spans.step, split_part(path, '.', 2) AS series, split_part(path, '.', 3) AS metric, slot, mean
      FROM ({METRIC_RETENTION_ROLLUP_SQL}) AS t JOIN spans ON t.step_seconds = spans.step
      WHERE len(string_split(path, '.')) = 3 AND split_part(path, '.', 1) = 'accesslog'
        AND slot >= epoch(TIMESTAMP '2024-03-04 14:00:00') - span AND slot < epoch(TIMESTAMP '2024-03-04 14:00:00')),
w AS (SELECT span, series, slot, step,
        max(mean) FILTER (metric = 'currentMean') AS cm, max(mean) FILTER (metric = 'currentSd') AS csd,
        max(mean) FILTER (metric = 'historicalMean') AS hm, max(mean) FILTER (metric = 'historicalSd') AS hsd,
        max(mean) FILTER (metric = 'value') AS v, max(mean) FILTER (metric = 'alarm') AS a
      FROM r WHERE metric IN ('currentMean', 'currentSd', 'historicalMean', 'historicalSd', 'value', 'alarm') GROUP BY ALL)
SELECT CAST(span AS BIGINT) AS span_seconds, series, slot, CAST(step AS BIGINT) AS step_seconds,
  cm AS current_mean, cm + csd AS max_current_mean, cm - csd AS min_current_mean,
  hm AS historical_mean, hm + hsd AS max_historical_mean, hm - hsd AS min_historical_mean, v AS value,
  coalesce(a <> 0, false) AS alarm
FROM w
"""
