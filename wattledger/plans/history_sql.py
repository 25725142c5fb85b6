"""DuckDB SQL for the exact (non-approximate) named queries on the stored history."""

from wattledger.plans.common_sql import NOW, TABLE_CTES, to_paris_time


def _local_midnight_sql(date_expr: str) -> str:
    return f"timezone('UTC', timezone('Europe/Paris', ({date_expr})::TIMESTAMP))"


_WHOLE_HOURS = """unnest(generate_series(
    date_trunc('hour', min(ts) + INTERVAL 3599 SECOND), max(ts), INTERVAL 1 HOUR))"""

DAILY_COMPLETENESS = f"""WITH {TABLE_CTES},
local_days AS (SELECT *, {to_paris_time("ts")}::DATE AS paris_date FROM stored),
calendar AS (
    SELECT generate_series(min(paris_date), max(paris_date), INTERVAL 1 DAY) FROM local_days)
SELECT unit_id, paris_date,
    date_diff('hour', {_local_midnight_sql("paris_date")}, {_local_midnight_sql("paris_date + 1")})::INT
        AS expected_hours,
    count(DISTINCT date_trunc('hour', ts)) FILTER (value IS NOT NULL)::INT AS covered_hours,
    covered_hours / expected_hours AS completeness
FROM (SELECT unit_id, unnest((FROM calendar))::DATE AS paris_date FROM register)
LEFT JOIN local_days USING (unit_id, paris_date)
GROUP BY unit_id, paris_date"""

HOURLY_GRID = f"""WITH {TABLE_CTES},
valued AS (SELECT * FROM stored WHERE value IS NOT NULL),
grid AS (SELECT unit_id, {_WHOLE_HOURS} AS hour_ts FROM valued GROUP BY unit_id)
SELECT grid.unit_id, hour_ts, ts AS source_ts,
    CASE WHEN ts = hour_ts THEN 'observed'
        WHEN ts >= hour_ts - INTERVAL 3 HOUR THEN 'carried' ELSE 'gap' END AS status,
    if(status = 'gap', NULL, value) AS value
FROM grid ASOF JOIN valued ON grid.unit_id = valued.unit_id AND hour_ts >= ts"""

DAILY_ENERGY = f"""WITH {TABLE_CTES},
spans AS (
    SELECT unit_id, value, ts, {to_paris_time("ts")}::DATE AS first_day,
        {_local_midnight_sql("first_day + 1")} AS midnight,
        least(lead(ts) OVER (PARTITION BY unit_id ORDER BY ts), ts + INTERVAL 1 HOUR) AS end_ts
    FROM stored WHERE value IS NOT NULL),
pieces AS (
    SELECT unit_id, value, first_day AS paris_date,
        epoch(least(end_ts, midnight) - ts) / 3600 AS held
    FROM spans
    UNION ALL
    SELECT unit_id, value, first_day + 1, epoch(end_ts - midnight) / 3600
    FROM spans WHERE end_ts > midnight)
SELECT unit_id, paris_date, sum(held) AS covered_hours,
    sum(if(value > 0, value * held, 0)) AS generated_mwh,
    sum(if(value < 0, -value * held, 0)) AS consumed_mwh
FROM pieces GROUP BY ALL"""

IMPLAUSIBLE_READINGS = f"""WITH {TABLE_CTES},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY ts)
        - row_number() OVER (PARTITION BY unit_id, value ORDER BY ts) AS island
    FROM stored)
SELECT reading_id, unit_id, ts, value,
    CASE WHEN name IS NULL THEN 'unregistered'
        WHEN value IS NULL THEN 'null_value'
        WHEN nominal > 0 AND abs(value) > 1.2::DOUBLE * nominal THEN 'over_capacity'
        WHEN value > 0 AND count(*) OVER (PARTITION BY unit_id, value, island) >= 6 THEN 'frozen'
    END AS reason
FROM islands LEFT JOIN register USING (unit_id)
QUALIFY reason IS NOT NULL"""

LOAD_FACTOR_HISTORY = f"""WITH {TABLE_CTES},
hourly AS (
    SELECT ts, count(*) AS readings, sum(value) AS total_production,
        coalesce(100 * sum(value) / (SELECT sum(nominal) FROM register HAVING sum(nominal) > 0), 0)
            AS load_factor,
        count(*) FILTER (value < 0.2::DOUBLE * nominal) AS low_count
    FROM stored LEFT JOIN register USING (unit_id)
    WHERE ts = date_trunc('hour', ts) GROUP BY ts)
SELECT *, avg(load_factor) OVER (ORDER BY ts RANGE INTERVAL 23 HOUR PRECEDING) AS load_factor_24h
FROM hourly"""

LOAD_FACTOR_ROLLUP = f"""WITH {TABLE_CTES},
used AS (
    SELECT * REPLACE (coalesce(location, 'Unknown') AS location),
        date_trunc('week', ts)::DATE AS week_start
    FROM rated WHERE ts = date_trunc('hour', ts))
SELECT ['site_week', 'site', 'week', 'fleet'][grouping(location, week_start) + 1] AS level,
    location, week_start, count(*) AS readings, count(DISTINCT unit_id) AS unit_count,
    100 * sum(value) / sum(nominal) AS load_factor, avg(is_low::INT) AS low_share
FROM used GROUP BY CUBE (location, week_start) HAVING count(*) > 0"""

REPORT_REPLAY = f"""WITH {TABLE_CTES},
runs AS (
    SELECT run_ts, ts AS latest_ts
    FROM (SELECT {_WHOLE_HOURS} AS run_ts FROM stored)
    ASOF JOIN (SELECT DISTINCT ts FROM stored) ON run_ts >= ts),
held AS (
    SELECT *, lead(ts, 1, 'infinity') OVER (PARTITION BY unit_id ORDER BY ts) AS next_ts,
        if(nominal > 0 AND value < 0.2::DOUBLE * nominal, installation_date, NULL) AS low_installed
    FROM stored JOIN register USING (unit_id))
SELECT run_ts, latest_ts, count(low_installed) AS low_cohort_size,
    avg(epoch(run_ts - low_installed::TIMESTAMP)) / 86400 / 365.25 AS low_cohort_age,
    (SELECT count(*) FROM register) - count(*) FILTER (ts >= latest_ts - INTERVAL 2 MINUTE)
        AS missing_count
FROM runs LEFT JOIN held ON ts <= run_ts AND run_ts < next_ts
GROUP BY run_ts, latest_ts"""

LOW_SHARE_BY_AGE_AND_SERIES = f"""WITH {TABLE_CTES},
shares AS (
    SELECT unit_id, nominal, installation_date, characteristics, avg(is_low::INT) AS low_share
    FROM rated WHERE installation_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(
        json_extract_string(if(json_valid(characteristics), characteristics, NULL), '$.series'),
        'unknown') AS series,
    (floor(({NOW}::DATE - installation_date) / 365.25 / 10) * 10)::INT AS age_band,
    count(*) AS unit_count, sum(nominal) AS nominal_mw, avg(low_share) AS mean_low_share
FROM shares GROUP BY ALL"""

_EPISODES = f"""WITH {TABLE_CTES},
marked AS (
    SELECT *, count(*) FILTER (NOT is_low) OVER in_order AS healthy_before,
        lead(ts) OVER in_order AS next_ts
    FROM rated WINDOW in_order AS (PARTITION BY unit_id ORDER BY ts)),
episodes AS (
    SELECT unit_id, healthy_before, min(ts) AS start_ts, max(ts) AS last_low_ts,
        last(next_ts ORDER BY ts) AS recovered_ts,
        epoch(coalesce(recovered_ts, last_low_ts) - start_ts) / 3600 AS hours,
        count(*) AS readings, min(value) AS min_value
    FROM marked WHERE is_low GROUP BY unit_id, healthy_before)"""

LOW_OUTPUT_EPISODES = f"{_EPISODES} SELECT * EXCLUDE (healthy_before) FROM episodes"

RECOVERY_CURVE = f"""{_EPISODES},
durations AS (
    SELECT ceil(hours)::BIGINT AS hours, count(recovered_ts) AS recovered,
        count(*) - count(recovered_ts) AS still_open
    FROM episodes WHERE healthy_before > 0 GROUP BY 1),
exposed AS (
    SELECT hours, (sum(recovered + still_open) OVER (ORDER BY hours DESC))::BIGINT AS at_risk,
        recovered, still_open
    FROM durations)
SELECT *, product(1 - recovered / at_risk) OVER (ORDER BY hours) AS survival FROM exposed"""

LOST_ENERGY_RANKING = f"""WITH {TABLE_CTES},
openings AS (
    SELECT * FROM rated
    QUALIFY row_number() OVER (PARTITION BY unit_id, date_trunc('hour', ts) ORDER BY ts) = 1),
losses AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, unit_id, name, count(*) AS low_hours,
        round(sum(nominal - value), 3) AS lost_mwh
    FROM openings WHERE is_low GROUP BY ALL)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY lost_mwh DESC, unit_id)::INT AS place,
    unit_id, name, low_hours, lost_mwh
FROM losses QUALIFY place <= 10"""

SITE_OUTAGES = f"""WITH {TABLE_CTES},
at_sites AS (SELECT location, unit_id, ts, is_low FROM rated WHERE location <> 'Unknown'),
checks AS (
    SELECT * FROM (SELECT DISTINCT location, ts FROM at_sites)
    JOIN (SELECT DISTINCT location, unit_id FROM at_sites) USING (location)),
counts AS (
    SELECT checks.location, checks.ts, count(*) FILTER (is_low) AS down
    FROM checks ASOF JOIN at_sites USING (unit_id, ts) GROUP BY ALL),
marked AS (
    SELECT *, count(*) FILTER (down < 2) OVER in_order AS calm_before,
        lead(ts) OVER in_order AS next_ts
    FROM counts WINDOW in_order AS (PARTITION BY location ORDER BY ts))
SELECT location, min(ts) AS start_ts, last(next_ts ORDER BY ts) AS end_ts,
    max(down)::INT AS peak_units
FROM marked WHERE down >= 2 GROUP BY location, calm_before"""

SUDDEN_TRIPS = f"""WITH {TABLE_CTES},
trips AS (
    SELECT *, lag(ts) OVER in_order AS previous_ts, lag(value) OVER in_order AS previous_value
    FROM rated WINDOW in_order AS (PARTITION BY unit_id ORDER BY ts)
    QUALIFY is_low AND previous_value >= 0.8::DOUBLE * nominal
        AND previous_ts >= ts - INTERVAL 1 HOUR)
SELECT own.unit_id, own.ts, own.value, own.previous_ts, own.previous_value,
    count(DISTINCT sister.unit_id) AS sister_units
FROM trips own
LEFT JOIN trips sister ON sister.location = nullif(own.location, 'Unknown')
    AND sister.unit_id <> own.unit_id AND abs(epoch(sister.ts - own.ts)) <= 3600
GROUP BY ALL"""
