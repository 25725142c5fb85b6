"""DuckDB SQL for the named queries that modify the unit registry and the readings."""

from wattledger.plans.common_sql import (
    EXTRACT_CTES,
    ISO_FORMAT,
    NOW,
    TABLE_CTES,
    deduplicate_readings_sql,
    build_load_ctes,
    build_report_ctes,
)
from wattledger.plans.fleet_sql import SAVED_LOW_UNITS

_PLACEHOLDERS = """'Unknown' AS location, 'Unknown' AS production_type,
    DATE '2023-01-01' AS installation_date, '{}' AS characteristics, NULL::DOUBLE AS nominal"""

STORED_DATES = f"""WITH {TABLE_CTES}
SELECT ts::DATE AS ts_date, count(*) AS readings, count(*) - count(value) AS null_values,
    count(*) - count(name) AS unregistered, count(DISTINCT unit_id) AS unit_count,
    min(ts) AS first_ts, max(ts) AS last_ts, sum(value) AS value_sum
FROM stored LEFT JOIN register USING (unit_id) GROUP BY ts_date"""

LOADED_READINGS = f"""
WITH {TABLE_CTES}, {EXTRACT_CTES}, {build_load_ctes("filtered", "register", "stored", "(FROM greatest_id)")}
SELECT * FROM inserted"""

WALL_CLOCK_READINGS = f"""WITH {EXTRACT_CTES}
SELECT unit_name, wall_time, first(value ORDER BY modified_at, file_name, line_no) AS value,
    count(*) - 1 AS ignored, count(DISTINCT ts) AS instants
FROM cells WHERE layout = 'filtered' AND value IS NOT NULL GROUP BY unit_name, wall_time"""

REBUILT_READINGS = f"""WITH {TABLE_CTES}, {EXTRACT_CTES},
{build_load_ctes("raw", "(FROM register LIMIT 0)", "(FROM stored LIMIT 0)", "0")}
SELECT * FROM inserted"""

REGISTERED_UNITS = f"""
WITH {TABLE_CTES}, {EXTRACT_CTES}, {build_load_ctes("raw", "register", "stored", "(FROM greatest_id)")}
SELECT *, false AS is_new FROM register
UNION ALL BY NAME
SELECT *, {_PLACEHOLDERS}, true AS is_new FROM new_units"""

UPDATED_UNITS = f"""WITH {TABLE_CTES},
updates AS (
    SELECT * REPLACE (if(isfinite(nominal), nominal + 0, NULL) AS nominal),
        row_number() OVER (ORDER BY effective_at, update_id) AS version
    FROM unit_updates WHERE name IS NOT NULL AND timezone('UTC', effective_at) <= {NOW}),
versions AS (
    SELECT *, 0 AS version FROM register
    UNION ALL BY NAME
    SELECT (FROM greatest_id) + row_number() OVER (ORDER BY name) AS unit_id, name,
        {_PLACEHOLDERS}, 0 AS version
    FROM (SELECT name FROM updates EXCEPT SELECT name FROM register)
    UNION ALL BY NAME
    SELECT * FROM updates),
merged AS (
    SELECT max(unit_id) AS unit_id, name, arg_max(location, version) AS location,
        arg_max(production_type, version) AS production_type,
        arg_max(installation_date, version) AS installation_date,
        max(characteristics) AS characteristics, arg_max(nominal, version) AS nominal
    FROM versions GROUP BY name)
SELECT *, 'unchanged' AS action FROM (FROM merged INTERSECT FROM register)
UNION ALL
SELECT *, if(name IN (SELECT name FROM register), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM register)"""

MERGED_READINGS = f"WITH {TABLE_CTES} SELECT * FROM with_arrivals"

REVISIONS = f"""WITH {TABLE_CTES},
newest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY unit_id, ts ORDER BY seq DESC) = 1)
SELECT unit_id, ts, if(reading_id IS NULL, 'inserted', 'updated') AS action,
    stored.value AS old_value, newest.value, seq
FROM newest LEFT JOIN stored USING (unit_id, ts)
WHERE stored.value IS DISTINCT FROM newest.value"""

REFRESHED_STATUS = f"""WITH {TABLE_CTES}
SELECT unit_id, count(*) AS readings, count(seq) AS added, min(ts) AS first_ts, max(ts) AS last_ts,
    last(value ORDER BY ts) AS last_value,
    max(ts) FILTER (value >= 0.2::DOUBLE * nominal) AS last_above_ts
FROM with_arrivals LEFT JOIN register USING (unit_id) GROUP BY unit_id"""

_CATCHING_UP = f"""WITH {TABLE_CTES},
fetched AS (
    SELECT * FROM monitored
    WHERE ts <= {NOW}
        AND ts >= (SELECT coalesce(max(ts) + INTERVAL 1 MINUTE, {NOW} - INTERVAL 2 HOUR)
            FROM stored)),
new_units AS (
    SELECT (FROM greatest_id) + row_number() OVER (ORDER BY name) AS unit_id, name, {_PLACEHOLDERS}
    FROM (SELECT unit_name AS name FROM fetched EXCEPT SELECT name FROM register)),
all_units AS (FROM register UNION ALL BY NAME FROM new_units),
added AS (
    SELECT unit_id, ts, name, value
    FROM ({deduplicate_readings_sql("fetched")}) JOIN all_units ON name = unit_name)"""

HOURLY_CYCLE = f"""{_CATCHING_UP},
all_readings AS (
    SELECT unit_id, ts, value FROM stored UNION ALL SELECT unit_id, ts, value FROM added),
{build_report_ctes("all_units", "all_readings")}
SELECT (SELECT count(*) FROM new_units) AS units_added,
    (SELECT count(*) FROM added) AS readings_added, report_ts, total_production, load_factor,
    low_count, missing_count
FROM figures"""

READINGS_THROUGH_FILES = f"""{_CATCHING_UP}
SELECT unit_name AS name, ts, value
FROM ({deduplicate_readings_sql("fetched")})"""


def _published_since_sql(last_ts_sql: str, hours_ago: int) -> str:
    """Build SQL for the feed rows fetched by a run ``hours_ago``, resuming after ``last_ts_sql``."""
    run_ts = f"{NOW} - INTERVAL {hours_ago} HOUR"
    return f"""
    SELECT published.*, start_ts < {run_ts} AS has_window
    FROM published, (
        SELECT coalesce(({last_ts_sql}) + INTERVAL 1 MINUTE, {run_ts} - INTERVAL 2 HOUR) AS start_ts)
    WHERE country = 'FR' AND ts BETWEEN start_ts AND {run_ts} AND published_at <= {run_ts}"""


# Unit IDs are omitted because the IDs of new units depend on the order in which files were written.
CAUGHT_UP_READINGS = f"""WITH {TABLE_CTES}, {EXTRACT_CTES},
archive_end AS (
    SELECT max(ts) FROM timed_lines
    SEMI JOIN (
        FROM files WHERE layout = 'raw' AND has_suffix
        ORDER BY modified_at DESC, file_name DESC LIMIT 1) USING (layout, file_name)),
stopped_run AS (FROM ({_published_since_sql("FROM archive_end", 1)}) WHERE has_window),
own_run AS (
    FROM ({_published_since_sql("SELECT coalesce(max(ts), (FROM archive_end)) FROM stopped_run", 0)})
    WHERE has_window),
downloaded AS (
    FROM (
        SELECT *, 'stopped_run' AS source FROM stopped_run
        UNION ALL
        SELECT *, 'own_run' FROM own_run)
    WHERE production_type ILIKE '%nuclear%'),
candidates AS (
    SELECT unit_name AS name, ts, value, 'archive' AS source, modified_at, file_name, line_no
    FROM cells WHERE layout = 'raw' AND value IS NOT NULL
    UNION ALL BY NAME
    SELECT unit_name AS name, ts, value, source FROM ({deduplicate_readings_sql("downloaded")}))
SELECT name, ts, value, source
FROM candidates ANTI JOIN (FROM stored JOIN register USING (unit_id)) USING (name, ts)
QUALIFY row_number() OVER (
    PARTITION BY name, ts ORDER BY modified_at NULLS LAST, file_name, line_no) = 1"""


def _build_change_run_ctes(hours_ago: int) -> str:
    """Build CTEs for a run's readings, low units and changes from the previous hourly run's CTEs."""
    current, previous = hours_ago, hours_ago + 1
    return f"""
    fetched_{current} AS (
        FROM ({_published_since_sql(f"SELECT max(ts) FROM readings_{previous}", current)})
        WHERE production_type ILIKE '%nuclear%'),
    readings_{current} AS (
        FROM readings_{previous}
        UNION ALL
        SELECT unit_name, ts, value FROM ({deduplicate_readings_sql(f"fetched_{current}")})),
    latest_{current} AS (
        SELECT name, max(ts) AS last_ts, last(value ORDER BY ts) AS value
        FROM readings_{current} GROUP BY name),
    low_{current} AS (
        SELECT name FROM latest_{current} JOIN register USING (name)
        WHERE nominal > 0 AND value < 0.2::DOUBLE * nominal),
    changes_{current} AS (
        SELECT {NOW} - INTERVAL {current} HOUR AS run_ts, name, change, last_ts, value
        FROM (
            SELECT name, 'entered' AS change FROM (FROM low_{current} EXCEPT FROM low_{previous})
            UNION ALL
            SELECT name, 'recovered' FROM (FROM low_{previous} EXCEPT FROM low_{current}))
        LEFT JOIN latest_{current} USING (name))"""


PUBLISHED_CHANGES = f"""WITH {TABLE_CTES},
readings_3 AS (SELECT name, ts, value FROM stored LEFT JOIN register USING (unit_id)),
low_3 AS ({SAVED_LOW_UNITS}),
{_build_change_run_ctes(2)}, {_build_change_run_ctes(1)}, {_build_change_run_ctes(0)}
SELECT *, name || ': ' || change || ' (' || coalesce(value::VARCHAR, 'N/A') || ' MW, read at '
    || coalesce(strftime(last_ts, {ISO_FORMAT}), 'N/A') || ' UTC)' AS message
FROM (FROM changes_2 UNION ALL FROM changes_1 UNION ALL FROM changes_0)"""
