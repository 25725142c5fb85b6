"""DuckDB SQL for the expected results of the streaming jobs after a full log replay."""

from wattledger.plans.common_sql import (
    EXTRACT_CTES,
    TABLE_CTES,
    build_load_ctes,
    build_report_ctes,
)

INGESTED_READINGS = f"""
WITH {TABLE_CTES}, {EXTRACT_CTES}, {build_load_ctes("raw", "register", "stored", "(FROM greatest_id)")}
SELECT name, ts, unit_id, value, file_name FROM inserted"""

LAST_REPORT = f"""WITH {TABLE_CTES}, {build_report_ctes("register", "with_arrivals")}
SELECT report_ts, stored_readings, total_production, load_factor, spotlight_mw, low_count,
    missing_count, (FROM report_text) AS message
FROM figures"""

LOW_ALERTS = f"""WITH {TABLE_CTES},
accepted AS (
    SELECT *, value < 0.2::DOUBLE * nominal AS is_low
    FROM usable JOIN register USING (unit_id) WHERE nominal > 0
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY unit_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT unit_id, ts, name, if(is_low, 'entered', 'recovered') AS change, value, seq
FROM accepted QUALIFY is_low <> lag(is_low, 1, false) OVER (PARTITION BY unit_id ORDER BY seq)"""

SILENT_UNITS = f"""WITH {TABLE_CTES}
SELECT * FROM (
    SELECT unit_id, name, max(ts) AS last_ts,
        date_diff('second', max(ts), (SELECT max(ts) FROM usable)) AS silent_seconds
    FROM register LEFT JOIN usable USING (unit_id) GROUP BY unit_id, name)
WHERE last_ts IS NULL OR silent_seconds > 120"""

HOURLY_OUTPUT = f"""WITH {TABLE_CTES},
unit_hours AS (
    SELECT date_trunc('hour', ts) AS hour_ts, unit_id, count(*) AS readings, avg(value) AS mw
    FROM first_usable GROUP BY ALL)
SELECT hour_ts, sum(readings)::BIGINT AS readings, count(*) AS unit_count, sum(mw) AS total_mw
FROM unit_hours GROUP BY hour_ts"""

COVERAGE_INTERVALS = f"""WITH {TABLE_CTES},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY unit_id ORDER BY ts) + INTERVAL 3 HOUR AS after_gap
    FROM first_usable),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY unit_id ORDER BY ts) AS stretch
    FROM marked)
SELECT unit_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS times
FROM numbered GROUP BY unit_id, stretch"""

FEED_LATENESS = f"""WITH {TABLE_CTES}
SELECT country, date_trunc('hour', published_at) AS hour_ts, count(*) AS row_count,
    count(*) - count(value) AS null_values,
    count(*) FILTER (published_at > ts + INTERVAL 2 HOUR) AS late_rows,
    max(epoch(published_at - ts)) AS max_delay_seconds, max(ts) AS newest_ts
FROM published GROUP BY ALL"""
