"""Common table expressions shared by the DuckDB reference SQL for the named queries.

The SQL favours readability over performance and shares no logic with the Spark code. It expects
each input table as a view and returns all timestamps as timezone-naive UTC.
"""

NOW = "TIMESTAMP '2024-11-05 12:50:00'"
ISO_FORMAT = "'%Y-%m-%dT%H:%M:%S'"


def to_paris_time(ts: str) -> str:
    """Return SQL that converts a UTC timestamp to Paris local time."""
    return f"timezone('Europe/Paris', timezone('UTC', {ts}))"


def format_paris_time(ts: str) -> str:
    """Return SQL that formats a UTC timestamp as Paris local time with its UTC offset."""
    offset = f"date_diff('hour', {ts}, {to_paris_time(ts)})"
    return f"strftime({to_paris_time(ts)}, {ISO_FORMAT}) || '+0' || {offset} || ':00'"


def download_label_sql(mode: str) -> str:
    """Return SQL for the label of the download from ``start_ts`` to ``end_ts``."""
    start, end = (
        f"strftime({to_paris_time(bound)}, '%Y%m%d%H%M')"
        for bound in ("start_ts", "end_ts")
    )
    return f"{mode} || '_' || {start} || '_to_' || {end}"


def timeline_gaps_sql(table: str) -> str:
    """Return SQL for fleet-wide gaps in a table's timestamps, each with its capped fetch window."""
    return f"""
    SELECT *, gap_start + INTERVAL 1 SECOND AS start_ts,
        least(gap_end - INTERVAL 1 SECOND, start_ts + INTERVAL 240 HOUR) AS end_ts
    FROM (
        SELECT ts AS gap_start, lead(ts) OVER (ORDER BY ts) AS gap_end
        FROM (SELECT DISTINCT ts FROM {table}))
    WHERE gap_end > gap_start + INTERVAL 3 HOUR"""


def deduplicate_readings_sql(table: str) -> str:
    """Return SQL that deduplicates feed rows to one signed reading per unit name and timestamp.

    Rejected readings are excluded.
    """
    return f"""
    SELECT * REPLACE (if(kind = 'consumption', 0 - value, value) AS value)
    FROM (
        SELECT * FROM {table} WHERE value IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY unit_name, ts ORDER BY kind DESC, published_at DESC, value DESC) = 1)
    WHERE kind = 'generation' OR value >= 0"""


TABLE_CTES = """
register AS (
    SELECT * REPLACE (if(isfinite(nominal), nominal + 0, NULL) AS nominal) FROM units),
stored AS (
    SELECT reading_id, unit_id, timezone('UTC', ts) AS ts,
        if(isfinite(value), value + 0, NULL) AS value
    FROM production),
rated AS (
    SELECT *, value < 0.2::DOUBLE * nominal AS is_low
    FROM stored JOIN register USING (unit_id)
    WHERE value IS NOT NULL AND nominal > 0),
published AS (
    SELECT unit_name, country, production_type, metric, timezone('UTC', ts) AS ts,
        if(isfinite(value), value + 0, NULL) AS value,
        timezone('UTC', published_at) AS published_at,
        if(lower(trim(metric, ' ')) = 'actual consumption', 'consumption', 'generation') AS kind
    FROM feed),
monitored AS (
    SELECT * FROM published WHERE country = 'FR' AND production_type ILIKE '%nuclear%'),
usable AS (
    SELECT DISTINCT seq, unit_id, timezone('UTC', ts) AS ts, value + 0 AS value
    FROM arrivals WHERE unit_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)),
first_usable AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY unit_id, ts ORDER BY seq) = 1),
with_arrivals AS (
    SELECT unit_id, ts, value, NULL::BIGINT AS seq FROM stored
    UNION ALL
    SELECT unit_id, ts, value, seq FROM first_usable ANTI JOIN stored USING (unit_id, ts)),
greatest_id AS (
    SELECT coalesce(max(unit_id), 0)
    FROM (SELECT unit_id FROM register UNION ALL SELECT unit_id FROM stored))"""

EXTRACT_CTES = rf"""
files AS (
    SELECT layout, file_name, timezone('UTC', modified_at) AS modified_at, header_lines,
        suffix(file_name, ending) AS has_suffix,
        list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '') AS texts
    FROM (
        SELECT *, 'raw' AS layout, '_output.csv' AS ending, 3 AS header_lines FROM raw_extracts
        UNION ALL
        SELECT *, 'filtered', '_filtered.csv', 1 FROM filtered_extracts)),
all_lines AS (
    SELECT layout, file_name, modified_at, text_no, (text_no - header_lines)::INT AS line_no,
        list_transform(
            regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*")*)', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (
        SELECT * EXCLUDE (texts), unnest(texts) AS line, generate_subscripts(texts, 1) AS text_no
        FROM files WHERE has_suffix)),
data_lines AS (
    SELECT *, fields[1] AS time_text, replace(time_text[:19], ' ', 'T') AS wall_time,
        if(regexp_full_match(
                time_text, '\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
            try_strptime(wall_time, {ISO_FORMAT}), NULL) AS wall,
        nullif(regexp_extract(replace(time_text, 'Z', '+00:00'), '[+-]\d\d:\d\d$'), '') AS shift
    FROM all_lines WHERE line_no > 0),
statuses AS (
    SELECT layout, file_name, modified_at,
        CASE WHEN NOT has_suffix THEN 'ignored'
            WHEN coalesce(len(texts), 0) = 0 THEN 'empty'
            WHEN len(texts) < header_lines OR layout = 'filtered' AND corner <> 'TIME'
                THEN 'bad_header'
            WHEN bad_times > 0 THEN 'bad_time'
            ELSE 'ok' END AS status,
        line_count, bad_times, first_bad_line
    FROM files
    LEFT JOIN (SELECT layout, file_name, fields[1] AS corner FROM all_lines WHERE text_no = 1)
        USING (layout, file_name)
    LEFT JOIN (
        SELECT layout, file_name, count(*) AS line_count, count(*) - count(wall) AS bad_times,
            min(line_no) FILTER (wall IS NULL) AS first_bad_line
        FROM data_lines GROUP BY ALL) USING (layout, file_name)),
valid_files AS (SELECT layout, file_name, modified_at FROM statuses WHERE status = 'ok'),
placed_lines AS (
    SELECT *, {to_paris_time("wall - INTERVAL 2 HOUR")} = wall AS in_summer,
        {to_paris_time("wall - INTERVAL 1 HOUR")} = wall AS in_winter,
        max(wall) FILTER (shift IS NULL) OVER (
            PARTITION BY layout, file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= wall AS seen_before
    FROM data_lines SEMI JOIN valid_files USING (layout, file_name)),
timed_lines AS (
    SELECT *,
        CASE WHEN shift IS NOT NULL THEN NULL
            WHEN in_summer AND in_winter THEN if(seen_before, 'second', 'first')
            WHEN in_summer OR in_winter THEN 'plain'
            ELSE 'skipped' END AS resolution,
        wall - to_minutes(coalesce(
            if(shift[1] = '-', -1, 1) * (shift[2:3]::INT * 60 + shift[5:6]::INT),
            if(in_summer AND resolution <> 'second', 120, 60))) AS ts
    FROM placed_lines),
header_fields AS (
    SELECT layout, file_name, modified_at, text_no, nullif(unnest(fields), '') AS field,
        (generate_subscripts(fields, 1) - 1)::INT AS col_pos
    FROM all_lines SEMI JOIN valid_files USING (layout, file_name) WHERE line_no <= 0),
unit_columns AS (
    SELECT layout, file_name, modified_at, col_pos, max(field) FILTER (text_no = 1) AS unit_name,
        max(field) FILTER (text_no = 2) AS production_type,
        max(field) FILTER (text_no = 3) AS metric
    FROM header_fields WHERE col_pos > 0 GROUP BY ALL HAVING unit_name IS NOT NULL),
kept_columns AS (
    SELECT * FROM unit_columns WHERE layout = 'filtered' OR production_type ILIKE '%nuclear%'),
signed_cells AS (
    SELECT * EXCLUDE (fields), trim(fields[col_pos + 1], ' ') AS trimmed,
        if(lower(trim(metric, ' ')) = 'actual consumption', '-', '') || trimmed AS signed
    FROM timed_lines JOIN kept_columns USING (layout, file_name, modified_at)),
merged_cells AS (
    SELECT layout, file_name, modified_at, line_no, time_text, wall_time, ts, unit_name,
        arg_min(signed, col_pos) FILTER (lower(trimmed) NOT IN ('', 'nan', '-nan')) AS cell
    FROM signed_cells GROUP BY ALL),
cells AS (
    SELECT *,
        if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE) + 0, NULL) AS value
    FROM merged_cells)"""


def build_load_ctes(layout: str, units: str, readings: str, last_id: str) -> str:
    """Build the ``new_units`` and ``inserted`` CTEs for loading all extracts of a layout."""
    return f"""
    new_units AS (
        SELECT {last_id} + row_number() OVER (ORDER BY seen, name) AS unit_id, name
        FROM (
            SELECT unit_name AS name, min((modified_at, file_name)) AS seen
            FROM kept_columns WHERE layout = '{layout}' GROUP BY ALL)
        ANTI JOIN {units} USING (name)),
    inserted AS (
        SELECT unit_id, ts, name, value, file_name
        FROM cells
        JOIN (SELECT unit_id, name FROM {units} UNION ALL FROM new_units) ON name = unit_name
        ANTI JOIN {readings} USING (unit_id, ts)
        WHERE layout = '{layout}' AND value IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY unit_id, ts ORDER BY modified_at, file_name, line_no) = 1)"""


def build_report_ctes(units: str, readings: str) -> str:
    """Build the fleet report CTEs, including ``figures`` and ``report_lines``."""
    return f"""
    latest AS (SELECT max(ts) FROM {readings}),
    snapshot AS (SELECT * FROM {readings} WHERE ts = (FROM latest)),
    last_known AS (
        SELECT u.*, r.ts AS last_ts, r.value,
            coalesce(nominal > 0 AND r.value < 0.2::DOUBLE * nominal, false) AS is_low,
            epoch({NOW} - installation_date::TIMESTAMP) / 86400 AS age_days
        FROM {units} u LEFT JOIN {readings} r USING (unit_id)
        QUALIFY row_number() OVER (PARTITION BY u.unit_id ORDER BY r.ts DESC) = 1),
    low_history AS (
        SELECT u.unit_id, name, s.value, nominal,
            max(r.ts) FILTER (r.value >= 0.2::DOUBLE * nominal) AS above_ts, min(r.ts) AS first_ts
        FROM {units} u JOIN snapshot s USING (unit_id) JOIN {readings} r USING (unit_id)
        WHERE s.value < 0.2::DOUBLE * nominal GROUP BY ALL),
    low_now AS (
        SELECT *, epoch((FROM latest) - coalesce(above_ts, first_ts)) / 86400 AS days_down
        FROM low_history),
    missing AS (
        SELECT * FROM last_known
        WHERE last_ts IS NULL OR last_ts < (FROM latest) - INTERVAL 2 MINUTE),
    totals AS (
        SELECT (FROM latest) AS report_ts, (SELECT count(*) FROM {readings}) AS stored_readings,
            (SELECT sum(value) FROM snapshot) AS total_production, sum(nominal) AS total_nominal,
            max(value) FILTER (name = 'VELMORAC 1') AS spotlight_mw,
            (SELECT count(*) FROM low_now) AS low_count,
            (SELECT count(*) FROM missing) AS missing_count,
            count(age_days) FILTER (is_low) AS low_cohort_size,
            avg(age_days) FILTER (is_low) / 365.25 AS low_cohort_age,
            count(age_days) FILTER (NOT is_low) AS other_cohort_size,
            avg(age_days) FILTER (NOT is_low) / 365.25 AS other_cohort_age
        FROM last_known),
    figures AS (
        SELECT *, coalesce(if(total_nominal > 0, 100 * total_production / total_nominal, 0), 0)
            AS load_factor
        FROM totals),
    opening AS (
        SELECT [
            'Production report at ' || coalesce(strftime(report_ts, {ISO_FORMAT}), 'N/A') || ' UTC',
            printf('Fleet load factor: %.1f%%', load_factor),
            'VELMORAC 1: ' || coalesce(spotlight_mw::VARCHAR, 'N/A') || ' MW',
            'Units last seen under 20% of nominal: ' || low_cohort_size || ', mean age '
                || coalesce(printf('%.2f', low_cohort_age), 'N/A') || ' years',
            'Other units: ' || other_cohort_size || ', mean age '
                || coalesce(printf('%.2f', other_cohort_age), 'N/A') || ' years',
            'Units low now: ' || low_count] AS texts
        FROM figures),
    report_lines AS (
        SELECT 1 AS section, generate_subscripts(texts, 1) - 1 AS position, unnest(texts) AS line
        FROM opening
        UNION ALL
        SELECT 2, unit_id,
            '- ' || name || ' (' || value || ' MW, ' || floor(days_down)::BIGINT || ' days)'
        FROM low_now
        UNION ALL
        SELECT 3, 0, 'Units without data: ' || missing_count FROM figures
        UNION ALL
        SELECT 4, unit_id, '- ' || name || ' (last reading: '
            || coalesce(strftime(last_ts, {ISO_FORMAT}), 'N/A') || ')'
        FROM missing),
    report_text AS (
        SELECT string_agg(line, chr(10) ORDER BY section, position) FROM report_lines)"""
