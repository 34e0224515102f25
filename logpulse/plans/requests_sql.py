"""Reference SQL (DuckDB dialect) for the request jobs, used by the tests as an oracle.

The tables are registered as views under their own names. DuckDB's regex engine (RE2)
treats ``.`` and ``\\S`` slightly differently from the JVM's, so the grammar is spelled
out with explicit character classes that mean what the JVM's ``.`` and ``\\S`` mean.
"""

# Any character but a line terminator (the JVM's ".") and any non-space (the JVM's "\S").
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_NS = r"[^ \t\n\x0B\f\r]"

ACCESS_LINE_PATTERN_RE2 = (
    rf'^({_NS}+?) ({_NS}+?) {_DOT}*?\[({_NS}+?) {_DOT}*?"({_NS}+?) ({_DOT}+?) (HTTP)*({_NS}+?)" '
    rf'({_NS}+?) ({_NS}+?) "({_DOT}*?)" "({_DOT}+?)" "{_DOT}*" ({_NS}+)'
)

LINE_REASONS_SQL = f"""
WITH f AS (
  SELECT line_id, line, server, file_name,
         regexp_matches(line, '{ACCESS_LINE_PATTERN_RE2}') AS ok,
         regexp_extract(line, '{ACCESS_LINE_PATTERN_RE2}',
           ['ip','port','time_text','method','target','http','protocol','status_text','size_text',
            'referrer','user_agent','duration_text']) AS g
  FROM access_lines
), v AS (
  SELECT *,
    g.status_text SIMILAR TO '[+-]?[0-9]+' AND TRY_CAST(g.status_text AS INTEGER) IS NOT NULL AS status_ok,
    g.size_text = '-' OR (g.size_text SIMILAR TO '[+-]?[0-9]+' AND TRY_CAST(g.size_text AS BIGINT) IS NOT NULL) AS size_ok,
    g.duration_text SIMILAR TO '[+-]?[0-9]+' AND TRY_CAST(g.duration_text AS BIGINT) IS NOT NULL AS duration_ok,
    CASE WHEN regexp_full_match(g.time_text, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(g.time_text, '%d/%b/%Y:%H:%M:%S') END AS ts
  FROM f
)
SELECT *,
  CASE
    WHEN NOT ok THEN 'malformed'
    WHEN regexp_full_match(g.target, '{_DOT}*auth\\.example/cryptologin{_DOT}*') THEN 'login'
    WHEN regexp_full_match(g.target, '{_DOT}*\\.(jpg|gif|png)') THEN 'image'
    WHEN regexp_full_match(g.target, '{_DOT}*hc\\.html') THEN 'health'
    WHEN regexp_full_match(g.target, '{_DOT}*server-status{_DOT}*') THEN 'status_page'
    WHEN regexp_full_match(g.target, '{_DOT}*favicon\\.ico') THEN 'favicon'
    WHEN regexp_full_match(g.target, '{_DOT}*robots\\.txt') THEN 'robots'
    WHEN regexp_full_match(g.target, '{_DOT}*checkout/metrics/(info|save)\\.jhtml') THEN 'beacon'
    WHEN regexp_full_match(g.target, '{_DOT}*;{_DOT}*') THEN 'path_param'
    WHEN regexp_full_match(g.target, '{_DOT}*</pre>{_DOT}*') THEN 'markup'
    WHEN regexp_full_match(g.target, '/{_DOT}*"{_DOT}*') THEN 'stray_quote'
    WHEN regexp_full_match(g.status_text, '30[0-9]') THEN 'redirect'
    WHEN NOT (status_ok AND size_ok AND duration_ok AND ts IS NOT NULL) THEN 'bad_field'
    ELSE 'kept'
  END AS reason
FROM v
"""

KEPT_REQUESTS_SQL = f"""
WITH r AS ({LINE_REASONS_SQL}), k AS (
  SELECT line_id, g.ip AS ip, g.port AS port, g.time_text AS time_text, g.method AS method,
    g.target AS target,
    CASE WHEN regexp_full_match(g.target, 'api\\.example/v2/transactions/{_DOT}*')
         THEN 'api.example/v2/transactions/'
         ELSE split_part(g.target, '?', 1) END AS endpoint,
    g.protocol AS protocol, TRY_CAST(g.status_text AS INTEGER) AS status,
    CASE WHEN g.size_text = '-' THEN 0 ELSE TRY_CAST(g.size_text AS BIGINT) END AS content_size,
    g.referrer AS referrer, g.user_agent AS user_agent, TRY_CAST(g.duration_text AS BIGINT) AS duration,
    ts, line
  FROM r WHERE reason = 'kept'
)
SELECT line_id, ip, port, time_text, method, target, endpoint, protocol, status, content_size,
  referrer, user_agent, duration, ts, strftime(ts, '%Y%m%d%H%M') AS bucket,
  endpoint || '_' || CAST(status AS VARCHAR) AS series_key, line
FROM k
"""

PARSE_ACCESS_LINES_SQL = f"""
SELECT * EXCLUDE (line) FROM ({KEPT_REQUESTS_SQL})
"""

NOISE_RULE_BREAKDOWN_SQL = f"""
WITH r AS ({LINE_REASONS_SQL}),
names(reason, ordinal) AS (VALUES ('malformed',0),('login',1),('image',2),('health',3),('status_page',4),
  ('favicon',5),('robots',6),('beacon',7),('path_param',8),('markup',9),('stray_quote',10),
  ('redirect',11),('bad_field',12),('kept',13)),
c AS (SELECT reason, count(*) AS lines FROM r GROUP BY reason)
SELECT names.reason, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines,
  coalesce(c.lines, 0) / (SELECT count(*) FROM access_lines)::DOUBLE AS share
FROM names LEFT JOIN c USING (reason) ORDER BY ordinal
"""

QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT line_id, line, server, file_name,
  CASE WHEN reason = 'malformed' THEN 'grammar' ELSE 'field' END AS reason
FROM ({LINE_REASONS_SQL}) WHERE reason IN ('malformed', 'bad_field')
"""

ENDPOINT_VARIANTS_SQL = f"""
SELECT endpoint, count(*) AS requests, count(DISTINCT target) AS targets, count(DISTINCT status) AS statuses
FROM ({KEPT_REQUESTS_SQL}) GROUP BY endpoint
"""

MINUTE_REQUEST_COUNTS_SQL = f"""
SELECT series_key, bucket, count(*) AS n FROM ({KEPT_REQUESTS_SQL}) GROUP BY series_key, bucket
"""

FIVE_MINUTE_COUNTS_SQL = f"""
SELECT series_key,
  substr(bucket, 1, 10) || lpad(CAST(CAST(substr(bucket, 11, 2) AS INTEGER) // 5 * 5 AS VARCHAR), 2, '0') AS bucket5,
  count(*) AS n
FROM ({KEPT_REQUESTS_SQL}) GROUP BY ALL
"""

HOURLY_REQUEST_COUNTS_SQL = f"""
SELECT series_key, substr(bucket, 1, 10) AS hour, count(*) AS n FROM ({KEPT_REQUESTS_SQL}) GROUP BY ALL
"""

OBSERVED_MINUTE_AXIS_SQL = f"""
SELECT bucket, CAST(row_number() OVER (ORDER BY bucket) - 1 AS BIGINT) AS position,
  strptime(bucket, '%Y%m%d%H%M') AS bucket_ts
FROM (SELECT DISTINCT bucket FROM ({KEPT_REQUESTS_SQL}))
"""

ACTIVE_SERIES_PER_MINUTE_SQL = f"""
SELECT bucket, count(DISTINCT series_key) AS active_keys, count(*) AS requests
FROM ({KEPT_REQUESTS_SQL}) GROUP BY bucket
"""

SERIES_COVERAGE_SQL = f"""
WITH k AS ({KEPT_REQUESTS_SQL}), axis AS (SELECT count(DISTINCT bucket) AS len FROM k)
SELECT series_key, min(bucket) AS first_bucket, max(bucket) AS last_bucket,
  count(DISTINCT bucket) AS observed_buckets, count(*) AS requests,
  CAST(any_value(axis.len) - count(DISTINCT bucket) AS BIGINT) AS zero_buckets
FROM k, axis GROUP BY series_key
"""

DENSE_SERIES_GRID_SQL = f"""
WITH c AS ({MINUTE_REQUEST_COUNTS_SQL}),
axis AS (SELECT bucket, CAST(row_number() OVER (ORDER BY bucket) - 1 AS BIGINT) AS position
         FROM (SELECT DISTINCT bucket FROM c)),
keys AS (SELECT DISTINCT series_key FROM c)
SELECT keys.series_key, axis.bucket, axis.position, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM keys CROSS JOIN axis LEFT JOIN c ON c.series_key = keys.series_key AND c.bucket = axis.bucket
"""

CALENDAR_DENSE_GRID_SQL = f"""
WITH c AS ({MINUTE_REQUEST_COUNTS_SQL}),
span AS (SELECT strptime(min(bucket), '%Y%m%d%H%M') AS first_ts, strptime(max(bucket), '%Y%m%d%H%M') AS last_ts FROM c),
axis AS (SELECT strftime(t, '%Y%m%d%H%M') AS bucket,
           CAST(epoch(t - span.first_ts) // 60 AS BIGINT) AS position
         FROM span, unnest(generate_series(span.first_ts, span.last_ts, INTERVAL 1 MINUTE)) AS g(t)),
keys AS (SELECT DISTINCT series_key FROM c)
SELECT keys.series_key, axis.bucket, axis.position, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM keys CROSS JOIN axis LEFT JOIN c ON c.series_key = keys.series_key AND c.bucket = axis.bucket
"""

OUTAGE_MINUTES_SQL = f"""
WITH c AS ({MINUTE_REQUEST_COUNTS_SQL}),
span AS (SELECT strptime(min(bucket), '%Y%m%d%H%M') AS first_ts, strptime(max(bucket), '%Y%m%d%H%M') AS last_ts FROM c),
axis AS (SELECT strftime(t, '%Y%m%d%H%M') AS bucket, t AS bucket_ts
         FROM span, unnest(generate_series(span.first_ts, span.last_ts, INTERVAL 1 MINUTE)) AS g(t))
SELECT bucket, bucket_ts FROM axis WHERE bucket NOT IN (SELECT bucket FROM c)
"""

REQUEST_EVENT_TIME_SQL = f"""
WITH k AS ({KEPT_REQUESTS_SQL}),
o AS (SELECT line_id, ts,
        split_part(substr(line, instr(line, '[' || time_text || ' ') + length(time_text) + 2), ']', 1) AS off
      FROM k),
m AS (SELECT line_id, ts,
        CASE WHEN regexp_full_match(off, '[+-][0-9]{{4}}')
             THEN (CASE WHEN off[1] = '-' THEN -1 ELSE 1 END)
                  * (TRY_CAST(substr(off, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(off, 4, 2) AS INTEGER)) END AS offset_minutes
      FROM o)
SELECT line_id, ts, CAST(offset_minutes AS INTEGER) AS offset_minutes,
  ts - to_minutes(offset_minutes) AS ts_utc
FROM m
"""

UTC_MINUTE_REQUEST_COUNTS_SQL = f"""
SELECT k.series_key, strftime(e.ts_utc, '%Y%m%d%H%M') AS bucket_utc, count(*) AS n
FROM ({KEPT_REQUESTS_SQL}) k JOIN ({REQUEST_EVENT_TIME_SQL}) e USING (line_id)
WHERE e.ts_utc IS NOT NULL GROUP BY ALL
"""

BUCKET_COUNT_MAPS_SQL = f"""
WITH c AS ({MINUTE_REQUEST_COUNTS_SQL})
SELECT bucket, map_from_entries(list(struct_pack(k := series_key, v := n))) AS counts,
  count(*) AS keys, CAST(sum(n) AS BIGINT) AS total
FROM c GROUP BY bucket
"""

CURRENT_WINDOW_STATS_SQL = f"""
WITH g AS ({DENSE_SERIES_GRID_SQL}),
s AS (SELECT *,
  sum(n) OVER w AS s, sum(n * n) OVER w AS q, least(position + 1, 10) AS c
  FROM g WINDOW w AS (PARTITION BY series_key ORDER BY position ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT series_key, bucket, position, s / c AS cur_mean,
  CASE WHEN c > 1 THEN sqrt(CAST(CAST(c AS HUGEINT) * q - CAST(s AS HUGEINT) * s AS DOUBLE) / (c * (c - 1))) END AS cur_sd
FROM s
"""

BASELINE_WINDOW_STATS_SQL = f"""
WITH g AS ({DENSE_SERIES_GRID_SQL}),
s AS (SELECT *,
  sum(n) OVER w AS s, sum(n * n) OVER w AS q, greatest(least(position - 4, 60), 0) AS c
  FROM g WINDOW w AS (PARTITION BY series_key ORDER BY position ROWS BETWEEN 64 PRECEDING AND 5 PRECEDING))
SELECT series_key, bucket, position, CASE WHEN c > 0 THEN s / c END AS base_mean,
  CASE WHEN c > 1 THEN sqrt(CAST(CAST(c AS HUGEINT) * q - CAST(s AS HUGEINT) * s AS DOUBLE) / (c * (c - 1))) END AS base_sd
FROM s
"""

ROLLING_MAX_COUNTS_SQL = f"""
SELECT series_key, bucket, position,
  max(n) OVER (PARTITION BY series_key ORDER BY position ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_max
FROM ({DENSE_SERIES_GRID_SQL})
"""

ROLLING_MEDIAN_COUNTS_SQL = f"""
SELECT series_key, bucket, position,
  CAST(median(n) OVER (PARTITION BY series_key ORDER BY position ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_median
FROM ({DENSE_SERIES_GRID_SQL})
"""

ROLLING_MAD_COUNTS_SQL = f"""
SELECT series_key, bucket, position,
  CAST(mad(n) OVER (PARTITION BY series_key ORDER BY position ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_mad
FROM ({DENSE_SERIES_GRID_SQL})
"""

STORE_REQUESTS_BY_DAY_SQL = f"""
SELECT * EXCLUDE (line), CAST(ts AS DATE) AS day FROM ({KEPT_REQUESTS_SQL})
"""

LOAD_REQUESTS_ONCE_SQL = f"""
SELECT k.* EXCLUDE (line), CAST(k.ts AS DATE) AS day,
  count(*) OVER (PARTITION BY l.server, l.file_name, l.line) AS copies
FROM ({KEPT_REQUESTS_SQL}) AS k JOIN access_lines AS l USING (line_id)
QUALIFY row_number() OVER (PARTITION BY l.server, l.file_name, l.line ORDER BY l.received_at, line_id) = 1
"""
