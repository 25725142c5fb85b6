"""DuckDB SQL for the named queries that read, validate, clean and write extract files."""

from wattledger.plans.common_sql import EXTRACT_CTES, TABLE_CTES, format_paris_time

RAW_EXTRACT_CELLS = f"""WITH {EXTRACT_CTES}
SELECT file_name, line_no, col_pos, time_text, ts, unit_name, production_type, metric,
    nullif(fields[col_pos + 1], '') AS raw
FROM timed_lines JOIN unit_columns USING (layout, file_name)
WHERE layout = 'raw'"""

FILTERED_EXTRACT_VALUES = f"""WITH {EXTRACT_CTES}
SELECT file_name, line_no, unit_name, ts, cell, value FROM cells WHERE layout = 'filtered'"""

FILE_STATUSES = f"""WITH {EXTRACT_CTES}
SELECT layout, file_name, status,
    if(status IN ('ok', 'bad_time'), coalesce(line_count, 0), NULL) AS data_lines,
    if(status IN ('ok', 'bad_time'), coalesce(bad_times, 0), NULL) AS bad_times,
    if(status = 'bad_time', first_bad_line, NULL) AS first_bad_line
FROM statuses"""

REJECTED_VALUES = f"""WITH {EXTRACT_CTES}
SELECT layout, file_name, line_no, unit_name, ts, cell
FROM cells WHERE cell IS NOT NULL AND value IS NULL"""

NEWEST_EXTRACTS = f"""WITH {EXTRACT_CTES}
SELECT layout, count(file_name) AS candidates,
    last(file_name ORDER BY modified_at, file_name) AS file_name, max(modified_at) AS modified_at
FROM (VALUES ('raw'), ('filtered')) AS layouts(layout)
LEFT JOIN (FROM files WHERE has_suffix) USING (layout)
GROUP BY layout"""

ARCHIVE_TIMELINE = f"""WITH {EXTRACT_CTES}
SELECT ts, {format_paris_time("ts")} AS paris_time, count(DISTINCT file_name) AS file_count,
    count(*) AS line_count, first(file_name ORDER BY modified_at, file_name) AS first_file
FROM timed_lines WHERE layout = 'raw' GROUP BY ts"""

ARCHIVE_CATALOG = f"""WITH {EXTRACT_CTES},
steps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY file_name ORDER BY ts) + INTERVAL 3 HOUR AS after_gap
    FROM (SELECT DISTINCT file_name, ts FROM timed_lines WHERE layout = 'raw')),
numbered AS (
    SELECT *, 1 + count(*) FILTER (after_gap) OVER (PARTITION BY file_name ORDER BY ts) AS number
    FROM steps)
SELECT file_name, coalesce(number, 0)::INT AS stretch_no, modified_at, status, min(ts) AS first_ts,
    max(ts) AS last_ts, count(ts) AS instants,
    if(modified_at < TIMESTAMP '2024-11-05', 1, 2) AS refresh_no
FROM statuses LEFT JOIN numbered USING (file_name)
WHERE layout = 'raw' AND status <> 'ignored' GROUP BY ALL"""

NAIVE_TIMES = f"""WITH {EXTRACT_CTES}
SELECT layout, file_name, line_no, wall_time, resolution, ts FROM timed_lines WHERE shift IS NULL"""

EXTRACT_LOAD_AUDIT = f"""WITH {EXTRACT_CTES},
ranked AS (
    SELECT *, row_number() OVER writes AS place, first_value(value) OVER writes AS first_number
    FROM cells WHERE layout = 'raw'
    WINDOW writes AS (
        PARTITION BY unit_name, ts, value IS NULL ORDER BY modified_at, file_name, line_no))
SELECT file_name, count(line_no) AS slots, count(line_no) - count(cell) AS blanks,
    count(cell) - count(value) AS rejects, count(value) FILTER (place = 1) AS first_writes,
    count(value) FILTER (place > 1 AND value = first_number) AS repeats,
    count(value) FILTER (value <> first_number) AS revisions
FROM valid_files LEFT JOIN ranked USING (layout, file_name)
WHERE layout = 'raw' GROUP BY file_name"""

CLEANED_CELLS = f"""WITH {EXTRACT_CTES}
SELECT file_name, line_no, unit_name, replace(time_text, ' ', 'T') AS time_text, cell
FROM cells WHERE layout = 'raw'"""

SITE_EXPORTS = f"""WITH {TABLE_CTES},
members AS (
    SELECT location, unit_id, name AS unit_name,
        row_number() OVER (PARTITION BY location ORDER BY name)::INT AS col_pos
    FROM register WHERE location <> 'Unknown'),
site_lines AS (
    SELECT location, ts, row_number() OVER (PARTITION BY location ORDER BY ts)::INT AS line_no
    FROM (SELECT DISTINCT location, ts FROM stored JOIN members USING (unit_id)))
SELECT location, line_no, col_pos, {format_paris_time("ts")} AS time_text, unit_name, value
FROM site_lines JOIN members USING (location) LEFT JOIN stored USING (unit_id, ts)"""
