"""Reference SQL (DuckDB dialect) for the reports, used by the tests as an oracle."""

from logpulse.plans.detection_sql import SCORE_ALL_SERIES_SQL
from logpulse.plans.requests_sql import DENSE_SERIES_GRID_SQL, KEPT_REQUESTS_SQL

ENDPOINT_HOURLY_REPORT_SQL = f"""
SELECT endpoint, substr(bucket, 1, 10) AS hour, count(*) AS requests,
  count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS error_share,
  list_sort(list(duration))[(count(*) + 1) // 2] AS median_duration,
  list_sort(list(duration))[(95 * count(*) + 99) // 100] AS p95_duration
FROM ({KEPT_REQUESTS_SQL}) GROUP BY ALL
"""

LATE_LINE_REPORT_SQL = f"""
WITH k AS (SELECT date_trunc('hour', received_at) AS arrival_hour, k.bucket
           FROM ({KEPT_REQUESTS_SQL}) AS k JOIN access_lines USING (line_id)),
c AS (SELECT arrival_hour, bucket, count(*) AS n FROM k GROUP BY ALL),
j AS (SELECT c.*,
        EXISTS (FROM c AS o WHERE o.bucket = c.bucket AND o.arrival_hour < c.arrival_hour) AS late,
        EXISTS (FROM c AS o WHERE o.bucket > c.bucket AND o.arrival_hour < c.arrival_hour) AS behind FROM c)
SELECT arrival_hour, CAST(sum(n) AS BIGINT) AS kept_lines,
  CAST(coalesce(sum(n) FILTER (late), 0) AS BIGINT) AS late_lines, count(*) FILTER (late) AS late_buckets,
  count(*) FILTER (behind AND NOT late) AS inserted_buckets, min(bucket) FILTER (late OR behind) AS rescore_from
FROM j GROUP BY arrival_hour
"""

SERIES_CARDINALITY_BUDGET_SQL = f"""
WITH k AS ({DENSE_SERIES_GRID_SQL}),
seen AS (SELECT series_key, substr(min(bucket), 1, 10) AS hour FROM k WHERE n > 0 GROUP BY series_key),
hours AS (SELECT DISTINCT substr(bucket, 1, 10) AS hour FROM k),
g AS (SELECT h.hour, count(*) AS grid_rows, count(DISTINCT k.series_key) AS total_keys,
        count(*) FILTER (seen.hour = h.hour) AS new_rows, count(DISTINCT k.series_key) FILTER (seen.hour = h.hour) AS new_keys
      FROM hours AS h JOIN k ON substr(k.bucket, 1, 10) <= h.hour JOIN seen ON seen.series_key = k.series_key AND seen.hour <= h.hour
      GROUP BY h.hour)
SELECT hour, new_keys, total_keys, grid_rows, new_rows, new_rows / grid_rows AS new_share FROM g
"""

EXPLAIN_ALARM_EPISODES_SQL = f"""
WITH s AS ({SCORE_ALL_SERIES_SQL}),
axis AS (SELECT DISTINCT bucket, position FROM s),
a AS (SELECT *, position - row_number() OVER (PARTITION BY series_key ORDER BY position) AS run FROM s WHERE alarm),
e AS (SELECT series_key, min(bucket) AS first_bucket, min(position) AS p, max(position) AS q FROM a GROUP BY series_key, run),
k AS (SELECT k.*, l.server, axis.position FROM ({KEPT_REQUESTS_SQL}) AS k
      JOIN access_lines AS l USING (line_id) JOIN axis USING (bucket)),
m AS (SELECT e.*, k.position, unnest([{{'d': 'status', 'v': CAST(k.status AS VARCHAR)}}, {{'d': 'method', 'v': k.method}},
                                     {{'d': 'server', 'v': k.server}}]) AS x
      FROM e JOIN k ON k.endpoint = regexp_replace(e.series_key, '_[0-9]+$', '')
       AND (k.position BETWEEN p AND q OR k.position BETWEEN p - 64 AND p - 5))
SELECT series_key, first_bucket, x.d AS dimension, x.v AS dimension_value,
  count(*) FILTER (position BETWEEN p AND q) / any_value(q - p + 1) AS episode_mean,
  count(*) FILTER (position BETWEEN p - 64 AND p - 5) / 60 AS baseline_mean
FROM m GROUP BY ALL
"""
