"""DuckDB SQL for the named queries that detect missing data and fetch it from the feed."""

from wattledger.plans.common_sql import (
    EXTRACT_CTES,
    NOW,
    TABLE_CTES,
    deduplicate_readings_sql,
    timeline_gaps_sql,
    download_label_sql,
)


def _fetch_sql(mode: str) -> str:
    return f"""
    SELECT {download_label_sql(repr(mode))} AS label, unit_name, production_type, metric, ts, value, published_at
    FROM wanted JOIN published ON ts BETWEEN start_ts AND end_ts
    WHERE country = 'FR' AND start_ts < end_ts"""


HISTORY_DOWNLOAD = f"""WITH {TABLE_CTES}, {EXTRACT_CTES},
archived AS (SELECT ts FROM timed_lines WHERE layout = 'raw'),
wanted AS (
    (SELECT start_ts, end_ts FROM ({timeline_gaps_sql("archived")}) ORDER BY start_ts LIMIT 1)
    UNION ALL
    SELECT {NOW} - INTERVAL 240 HOUR, {NOW} WHERE NOT EXISTS (FROM archived))
{_fetch_sql("HIST")}"""

RESUMED_DOWNLOAD = f"""WITH {TABLE_CTES}, {EXTRACT_CTES},
newest AS (
    SELECT layout, file_name FROM files WHERE layout = 'raw' AND has_suffix
    ORDER BY modified_at DESC, file_name DESC LIMIT 1),
wanted AS (
    SELECT coalesce(max(ts) + INTERVAL 1 MINUTE, {NOW} - INTERVAL 2 HOUR) AS start_ts,
        {NOW} AS end_ts
    FROM timed_lines JOIN newest USING (layout, file_name))
{_fetch_sql("NORM")}"""

REQUEST_OUTCOMES = f"""WITH {TABLE_CTES},
requests AS (
    SELECT request_id, country, fetch_mode, timezone('UTC', start_ts) AS start_ts,
        timezone('UTC', end_ts) AS end_ts,
        coalesce(country || fetch_mode IS NOT NULL AND start_ts < end_ts, false) AS is_valid
    FROM fetch_requests)
SELECT request_id,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN count(ts) > 0 THEN 'saved' ELSE 'empty' END
        AS status,
    if(is_valid, {download_label_sql("fetch_mode")}, NULL) AS label, count(ts) AS row_count,
    count(DISTINCT unit_name) AS unit_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM requests r
LEFT JOIN published p ON is_valid AND r.country = p.country AND ts BETWEEN start_ts AND end_ts
GROUP BY request_id, is_valid, fetch_mode, start_ts, end_ts"""

TIMELINE_GAPS = f"""WITH {TABLE_CTES}
SELECT gap_start, gap_end, row_number() OVER (ORDER BY gap_start)::INT AS gap_no,
    date_diff('second', gap_start, gap_end) AS gap_seconds, start_ts AS fetch_start,
    end_ts AS fetch_end, end_ts < gap_end - INTERVAL 1 SECOND AS capped
FROM ({timeline_gaps_sql("stored")})"""

_KNOWN_TIMES = f"""WITH {TABLE_CTES}, {EXTRACT_CTES},
known AS (SELECT ts FROM timed_lines WHERE layout = 'raw' UNION SELECT ts FROM stored),
earliest AS ({timeline_gaps_sql("known")} ORDER BY gap_start LIMIT 1)"""

FIRST_GAP = f"""{_KNOWN_TIMES}
SELECT gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds FROM earliest"""

NEXT_WINDOW = f"""{_KNOWN_TIMES}
SELECT * FROM (
    SELECT 'HIST' AS fetch_mode, 'gap' AS reason, start_ts, end_ts FROM earliest
    UNION ALL
    SELECT 'NORM', 'resume', max(ts) + INTERVAL 1 MINUTE, {NOW} FROM known
    UNION ALL
    SELECT 'HIST', 'bootstrap', {NOW} - INTERVAL 240 HOUR, {NOW} WHERE NOT EXISTS (FROM known)
    UNION ALL
    SELECT 'NORM', 'lookback', {NOW} - INTERVAL 2 HOUR, {NOW} WHERE NOT EXISTS (FROM known))
WHERE start_ts < end_ts"""

NEXT_UNIT_WINDOWS = f"""WITH {TABLE_CTES},
steps AS (
    SELECT unit_id, ts, lead(ts) OVER (PARTITION BY unit_id ORDER BY ts) AS next_ts
    FROM stored SEMI JOIN register USING (unit_id)),
never_seen AS (SELECT unit_id FROM register ANTI JOIN stored USING (unit_id))
SELECT * FROM (
    SELECT unit_id, 'HIST' AS fetch_mode, 'gap' AS reason, min(ts) + INTERVAL 1 SECOND AS start_ts,
        least(min(next_ts) - INTERVAL 1 SECOND, start_ts + INTERVAL 240 HOUR) AS end_ts
    FROM steps WHERE next_ts > ts + INTERVAL 3 HOUR GROUP BY unit_id
    UNION ALL
    SELECT unit_id, 'NORM', 'resume', max(ts) + INTERVAL 1 MINUTE, {NOW} FROM steps GROUP BY unit_id
    UNION ALL
    SELECT unit_id, 'HIST', 'bootstrap', {NOW} - INTERVAL 240 HOUR, {NOW} FROM never_seen
    UNION ALL
    SELECT unit_id, 'NORM', 'lookback', {NOW} - INTERVAL 2 HOUR, {NOW} FROM never_seen)
WHERE start_ts < end_ts"""

BACKFILLED_READINGS = f"""WITH {TABLE_CTES},
fetched AS (
    SELECT monitored.*, gap_start
    FROM monitored JOIN ({timeline_gaps_sql("stored")}) ON ts BETWEEN start_ts AND end_ts),
ids AS (
    SELECT unit_id, name FROM register
    UNION ALL
    SELECT (FROM greatest_id) + row_number() OVER (ORDER BY unit_name), unit_name
    FROM (SELECT unit_name FROM fetched EXCEPT SELECT name FROM register))
SELECT name, ts, unit_id, value, gap_start
FROM ({deduplicate_readings_sql("fetched")}) JOIN ids ON name = unit_name"""
