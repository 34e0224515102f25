"""Reference SQL (DuckDB dialect) for the detection jobs, used by the tests as an oracle.

The adaptive threshold is a recursive query: one row per series and setting walks the
positions in order, carrying the accepted scores as a list trimmed to the last 240.
"""

from logpulse.plans.requests_sql import KEPT_REQUESTS_SQL, MINUTE_REQUEST_COUNTS_SQL, REQUEST_EVENT_TIME_SQL


def grid_sql(counts_sql: str) -> str:
    """Dense grid over the observed axis of a ``series_key, bucket, n`` query."""
    return f"""
WITH c AS ({counts_sql}),
axis AS (SELECT bucket, CAST(row_number() OVER (ORDER BY bucket) - 1 AS BIGINT) AS position
         FROM (SELECT DISTINCT bucket FROM c)),
keys AS (SELECT DISTINCT series_key FROM c)
SELECT keys.series_key, axis.bucket, axis.position, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM keys CROSS JOIN axis LEFT JOIN c ON c.series_key = keys.series_key AND c.bucket = axis.bucket
"""


def calendar_grid_sql(counts_sql: str) -> str:
    return f"""
WITH c AS ({counts_sql}),
span AS (SELECT strptime(min(bucket), '%Y%m%d%H%M') AS first_ts, strptime(max(bucket), '%Y%m%d%H%M') AS last_ts FROM c),
axis AS (SELECT strftime(t, '%Y%m%d%H%M') AS bucket, CAST(epoch(t - span.first_ts) // 60 AS BIGINT) AS position
         FROM span, unnest(generate_series(span.first_ts, span.last_ts, INTERVAL 1 MINUTE)) AS g(t)),
keys AS (SELECT DISTINCT series_key FROM c)
SELECT keys.series_key, axis.bucket, axis.position, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM keys CROSS JOIN axis LEFT JOIN c ON c.series_key = keys.series_key AND c.bucket = axis.bucket
"""


def statistics_sql(grid: str) -> str:
    """Window statistics, score and gate inputs of every grid row (full windows past warm-up)."""
    return f"""
WITH g AS ({grid}),
s AS (SELECT *, sum(n) OVER wc AS cs, sum(n * n) OVER wc AS cq, sum(n) OVER wh AS hs, sum(n * n) OVER wh AS hq
      FROM g WINDOW wc AS (PARTITION BY series_key ORDER BY position ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
                    wh AS (PARTITION BY series_key ORDER BY position ROWS BETWEEN 64 PRECEDING AND 5 PRECEDING)),
t AS (SELECT *, cs / 10 AS cm, sqrt(CAST(10 * CAST(cq AS HUGEINT) - CAST(cs AS HUGEINT) * cs AS DOUBLE) / 90) AS csd,
             hs / 60 AS hm, sqrt(CAST(60 * CAST(hq AS HUGEINT) - CAST(hs AS HUGEINT) * hs AS DOUBLE) / 3540) AS hsd
      FROM s)
SELECT series_key, bucket, position, n, cm, csd, hm, hsd,
  position > 70 AND NOT (hm = 0 AND hsd = 0) AS live,
  CASE WHEN hsd = 0 THEN CASE WHEN abs(cm - hm) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END
       ELSE abs(cm - hm) / hsd END AS raw_score,
  position > 130 AS training_over
FROM t
"""


def fold_sql(stats: str, settings: str = "SELECT 0.3 AS sd_limit, 5.0 AS mean_limit") -> str:
    """Alarm and threshold of every scored row, per setting; columns of ``stats`` plus those."""
    return f"""
WITH RECURSIVE st AS ({stats}),
cfg AS ({settings}),
r AS (SELECT st.*, cfg.sd_limit, cfg.mean_limit,
        training_over AND (CASE WHEN hm > 0 THEN hsd / hm < cfg.sd_limit ELSE false END)
          AND hm >= cfg.mean_limit AND NOT isnan(raw_score) AS gate,
        row_number() OVER (PARTITION BY cfg.sd_limit, cfg.mean_limit, series_key ORDER BY position) AS k
      FROM st, cfg WHERE live),
walk(sd_limit, mean_limit, series_key, k, position, threshold, alarm, hist) AS (
  SELECT sd_limit, mean_limit, series_key, k, position, NULL::DOUBLE, false, [raw_score]
  FROM r WHERE k = 1
  UNION ALL
  SELECT w.sd_limit, w.mean_limit, w.series_key, r.k, r.position,
    list_max(list_filter(w.hist, lambda x: NOT isnan(x))),
    coalesce(r.gate AND r.raw_score > list_max(list_filter(w.hist, lambda x: NOT isnan(x))), false),
    CASE WHEN coalesce(r.gate AND r.raw_score > list_max(list_filter(w.hist, lambda x: NOT isnan(x))), false)
         THEN w.hist ELSE list_append(w.hist, r.raw_score)[-240:] END
  FROM walk w JOIN r ON r.sd_limit = w.sd_limit AND r.mean_limit = w.mean_limit
    AND r.series_key = w.series_key AND r.k = w.k + 1
)
SELECT sd_limit, mean_limit, series_key, position, threshold, alarm FROM walk
"""


def scored_sql(grid: str) -> str:
    """The scored table of score_all_series over a grid query."""
    stats = statistics_sql(grid)
    return f"""
WITH st AS ({stats}), f AS ({fold_sql(stats)})
SELECT st.series_key, st.bucket, st.position, CAST(st.n AS DOUBLE) AS value,
  CASE WHEN live THEN hm ELSE 0 END AS historical_mean,
  CASE WHEN live THEN hsd ELSE 0 END AS historical_sd,
  CASE WHEN live THEN cm ELSE 0 END AS current_mean,
  CASE WHEN live THEN csd ELSE 0 END AS current_sd,
  CASE WHEN live THEN raw_score ELSE 0 END AS score,
  CASE WHEN live AND NOT coalesce(f.alarm, false) THEN raw_score ELSE 0 END AS score_statistic,
  coalesce(f.alarm, false) AS alarm
FROM st LEFT JOIN f ON f.series_key = st.series_key AND f.position = st.position
"""


DENSE_GRID_SQL = grid_sql(MINUTE_REQUEST_COUNTS_SQL)

SCORE_ALL_SERIES_SQL = scored_sql(DENSE_GRID_SQL)

DEVIATION_SCORES_SQL = f"""
SELECT series_key, bucket, position, raw_score AS score, training_over,
  CASE WHEN hm > 0 THEN hsd / hm < 0.3 ELSE false END AS stable, hm >= 5 AS busy
FROM ({statistics_sql(DENSE_GRID_SQL)}) WHERE live
"""

ADAPTIVE_ALARMS_SQL = f"""
WITH st AS ({statistics_sql(DENSE_GRID_SQL)}), f AS ({fold_sql(statistics_sql(DENSE_GRID_SQL))})
SELECT st.series_key, st.bucket, st.position, st.raw_score AS score, f.threshold, f.alarm
FROM st JOIN f ON f.series_key = st.series_key AND f.position = st.position
"""

DETECTOR_BLIND_SPOTS_SQL = f"""
WITH t AS (SELECT series_key, position, threshold FROM ({ADAPTIVE_ALARMS_SQL})),
b AS (SELECT s.*, CASE WHEN hm < 5 THEN 'low_baseline' WHEN hsd / hm >= 0.3 THEN 'unstable'
                       WHEN threshold IS NULL OR isinf(threshold) OR isnan(threshold) THEN 'blocked' END AS reason
      FROM ({statistics_sql(DENSE_GRID_SQL)}) AS s LEFT JOIN t USING (series_key, position)
      WHERE training_over AND (cm >= 5 OR hm >= 5)),
r AS (SELECT *, position - row_number() OVER (PARTITION BY series_key, reason ORDER BY position) AS run
      FROM b WHERE reason IS NOT NULL)
SELECT series_key, min(bucket) AS first_bucket, max(bucket) AS last_bucket, count(*) AS minutes, reason, max(cm) AS peak_mean
FROM r GROUP BY series_key, reason, run
"""

ALARM_EVENTS_SQL = f"""
SELECT series_key, bucket, position, value, score, current_mean, historical_mean
FROM ({SCORE_ALL_SERIES_SQL}) WHERE alarm
"""

ALARMED_SERIES_SUMMARY_SQL = f"""
SELECT series_key, bool_or(alarm) AS has_alarm, count(*) FILTER (WHERE alarm) AS alarms,
  min(bucket) FILTER (WHERE alarm) AS first_alarm_bucket, max(bucket) FILTER (WHERE alarm) AS last_alarm_bucket
FROM ({SCORE_ALL_SERIES_SQL}) GROUP BY series_key
"""

TOP_ALARMING_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alarms DESC, series_key) AS INTEGER) AS rank, series_key, alarms
FROM ({ALARMED_SERIES_SUMMARY_SQL}) WHERE alarms > 0
ORDER BY alarms DESC, series_key LIMIT 10
"""

ALARM_EPISODES_SQL = f"""
WITH a AS (SELECT *, position - row_number() OVER (PARTITION BY series_key ORDER BY position) AS run
           FROM ({SCORE_ALL_SERIES_SQL}) WHERE alarm)
SELECT series_key, min(bucket) AS first_bucket, max(bucket) AS last_bucket, count(*) AS minutes,
  max(score) AS peak_score,
  CASE WHEN arg_min(current_mean > historical_mean, position) THEN 'up' ELSE 'down' END AS direction
FROM a GROUP BY series_key, run
"""

DETECT_FOCUSED_SERIES_SQL = scored_sql(
    grid_sql(
        f"SELECT series_key, bucket, count(*) AS n FROM ({KEPT_REQUESTS_SQL}) "
        "WHERE contains(series_key, 'checkout') GROUP BY series_key, bucket"
    )
)

SCORE_CALENDAR_SERIES_SQL = scored_sql(calendar_grid_sql(MINUTE_REQUEST_COUNTS_SQL))

SCORE_FIVE_MINUTE_SERIES_SQL = scored_sql(
    grid_sql(
        "SELECT series_key, substr(bucket, 1, 10) || lpad(CAST(CAST(substr(bucket, 11, 2) AS INTEGER) // 5 * 5 AS VARCHAR), 2, '0') AS bucket, "
        f"count(*) AS n FROM ({KEPT_REQUESTS_SQL}) GROUP BY ALL"
    )
)

ALARM_SENSITIVITY_SWEEP_SQL = f"""
WITH st AS ({statistics_sql(DENSE_GRID_SQL)}),
f AS ({fold_sql(statistics_sql(DENSE_GRID_SQL), "SELECT * FROM (VALUES (0.2),(0.3),(0.4)) a(sd_limit), (VALUES (5.0),(10.0)) b(mean_limit)")})
SELECT CAST(f.sd_limit AS DOUBLE) AS max_relative_sd, CAST(f.mean_limit AS DOUBLE) AS min_baseline_mean, f.series_key,
  count(*) AS alarms, min(st.bucket) AS first_alarm_bucket
FROM f JOIN st ON st.series_key = f.series_key AND st.position = f.position
WHERE f.alarm GROUP BY ALL
"""

LIVE_ALARMS_SQL = f"""
SELECT series_key, bucket AS bucket_utc, value, score, current_mean, historical_mean
FROM ({scored_sql(grid_sql(f"""
  SELECT k.series_key, strftime(e.ts_utc, '%Y%m%d%H%M') AS bucket, count(*) AS n
  FROM ({KEPT_REQUESTS_SQL}) AS k JOIN ({REQUEST_EVENT_TIME_SQL}) AS e USING (line_id) JOIN access_lines AS l USING (line_id)
  WHERE l.received_at < date_trunc('minute', e.ts_utc) + INTERVAL 6 MINUTE GROUP BY ALL"""))}) WHERE alarm
"""

MINUTE_MEDIANS_SQL = f"""
SELECT series_key, bucket, count(*) AS requests, list_sort(list(duration))[(count(*) + 1) // 2] AS n,
  CAST(row_number() OVER (PARTITION BY series_key ORDER BY bucket) - 1 AS BIGINT) AS position
FROM ({KEPT_REQUESTS_SQL}) GROUP BY series_key, bucket
"""

DURATION_STATISTICS_SQL = f"""
SELECT s.* REPLACE (training_over AND traffic >= 300 AS training_over), requests
FROM ({statistics_sql(MINUTE_MEDIANS_SQL)}) AS s
JOIN (SELECT series_key, position, requests, sum(requests) OVER (
        PARTITION BY series_key ORDER BY position ROWS BETWEEN 64 PRECEDING AND 5 PRECEDING) AS traffic
      FROM ({MINUTE_MEDIANS_SQL})) USING (series_key, position)
"""

DETECT_LATENCY_ANOMALIES_SQL = f"""
WITH st AS ({DURATION_STATISTICS_SQL}), f AS ({fold_sql(DURATION_STATISTICS_SQL, "SELECT 0.3 AS sd_limit, 0.0 AS mean_limit")})
SELECT st.series_key, st.bucket, st.position, st.requests, st.n AS median_duration,
  CASE WHEN live THEN hm ELSE 0 END AS historical_mean, CASE WHEN live THEN hsd ELSE 0 END AS historical_sd,
  CASE WHEN live THEN cm ELSE 0 END AS current_mean, CASE WHEN live THEN csd ELSE 0 END AS current_sd,
  CASE WHEN live THEN raw_score ELSE 0 END AS score, coalesce(f.alarm, false) AS alarm
FROM st LEFT JOIN f ON f.series_key = st.series_key AND f.position = st.position
"""

UNPACK_SERIES_POINTS_SQL = SCORE_ALL_SERIES_SQL

DETECT_ENDPOINT_ANOMALIES_SQL = f"""
WITH s AS ({SCORE_ALL_SERIES_SQL})
SELECT series_key AS endpointResponseCode, bucket, value, historical_mean AS historicalMean,
  historical_sd AS historicalSd, current_mean AS currentMean, current_sd AS currentSd, score,
  score_statistic AS scoreStatistic, alarm,
  CAST(epoch(strptime(bucket, '%Y%m%d%H%M')) * 1000 AS BIGINT) AS "timestamp",
  CAST(epoch(strptime(bucket, '%Y%m%d%H%M')) AS BIGINT) AS unixTimestamp
FROM s WHERE series_key IN (SELECT series_key FROM s WHERE alarm)
"""

SEND_ALARM_POINTS_SQL = DETECT_ENDPOINT_ANOMALIES_SQL

ALARM_METRIC_POINTS_SQL = f"""
WITH p AS ({DETECT_ENDPOINT_ANOMALIES_SQL}),
u AS (UNPIVOT (SELECT endpointResponseCode, unixTimestamp, historicalMean, score,
                 CAST(bucket AS DOUBLE) AS bucket, currentMean, currentSd, historicalSd, value,
                 CASE WHEN alarm THEN 1.0 ELSE 0.0 END AS alarm, scoreStatistic FROM p)
      ON historicalMean, score, bucket, currentMean, currentSd, historicalSd, value, alarm, scoreStatistic
      INTO NAME metric VALUE value)
SELECT endpointResponseCode AS series_key, metric,
  'accesslog.' || replace(replace(endpointResponseCode, '.', '_'), '/', '__') || '.' || metric AS path,
  CAST(value AS DOUBLE) AS value, unixTimestamp AS unix_timestamp
FROM u
"""
