"""DuckDB SQL for the named queries on the current state of the fleet."""

from wattledger.plans.common_sql import (
    ISO_FORMAT,
    TABLE_CTES,
    to_paris_time,
    build_report_ctes,
)

_REPORT = f"WITH {TABLE_CTES}, {build_report_ctes('register', 'stored')}"

FLEET_SUMMARY = f"""{_REPORT}
SELECT report_ts AS latest_date, total_production, total_nominal,
    low_count AS low_production_count,
    (SELECT concat('[', string_agg(
        json_object('id', unit_id, 'name', name, 'value', value, 'nominal', nominal,
            'days_since_above_20', days_down), ',' ORDER BY unit_id), ']')
        FROM low_now) AS low_production_list,
    missing_count AS missing_units_count,
    (SELECT concat('[', string_agg(
        json_object('id', unit_id, 'name', name,
            'last_record_date', strftime(last_ts, {ISO_FORMAT})), ',' ORDER BY unit_id), ']')
        FROM missing) AS missing_units_list
FROM figures"""

SUMMARY_LIST_ENTRIES = f"""{_REPORT}
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY unit_id))::INT AS position,
    (SELECT report_ts FROM figures) AS latest_date, * EXCLUDE (list_name)
FROM (
    SELECT 'low' AS list_name, unit_id, name, value, nominal, days_down AS days_since_above_20
    FROM low_now
    UNION ALL BY NAME
    SELECT 'missing' AS list_name, unit_id, name, last_ts AS last_record_ts FROM missing)"""

FLEET_TOTALS = f"""{_REPORT}
SELECT report_ts, stored_readings, total_production, total_nominal, load_factor, low_count,
    missing_count
FROM figures"""

FLEET_REPORT = f"""{_REPORT}
SELECT report_ts, load_factor, spotlight_mw, low_count, missing_count, low_cohort_size,
    low_cohort_age, other_cohort_size, other_cohort_age, (FROM report_text) AS message
FROM figures"""

FLEET_REPORT_LINES = f"{_REPORT} SELECT * FROM report_lines"

UNIT_LATEST_STATUS = f"""{_REPORT}
SELECT unit_id, name, count(ts) AS readings, min(ts) AS first_ts, last_ts, u.value AS last_value,
    100 * u.value / nullif(nominal, 0) AS pct_of_nominal
FROM last_known u LEFT JOIN stored USING (unit_id)
GROUP BY ALL"""

LATEST_UNIT_VALUE = f"""{_REPORT}
SELECT 'VELMORAC 1' AS name, max(last_ts) AS last_ts, max(value) AS last_value
FROM last_known WHERE name = 'VELMORAC 1'"""

LOW_UNITS_LATEST = f"""{_REPORT}
SELECT unit_id, name, last_ts, value, nominal FROM last_known WHERE is_low"""

OTHER_UNITS = f"""{_REPORT}
SELECT unit_id, name, installation_date, value AS last_value, nominal
FROM last_known WHERE NOT is_low AND installation_date IS NOT NULL"""

COHORT_AGES = f"""{_REPORT}
SELECT cohort, count(age_days) AS unit_count, avg(age_days) / 365.25 AS avg_age_years,
    avg(floor(age_days)) / 365.25 AS avg_age_whole_days
FROM (VALUES ('low', true), ('other', false)) AS cohorts(cohort, is_low)
LEFT JOIN last_known USING (is_low)
GROUP BY cohort"""

FLEET_SNAPSHOT = f"""{_REPORT}
SELECT unit_id, name, ts, value, nominal, 100 * value / nullif(nominal, 0) AS pct_of_nominal,
    coalesce(value < 0.2::DOUBLE * nominal, false) AS is_low
FROM snapshot LEFT JOIN register USING (unit_id)"""

LOW_UNITS_DAYS_DOWN = f"""{_REPORT}
SELECT unit_id, name, value, nominal, coalesce(above_ts, first_ts) AS since_ts,
    above_ts IS NULL AS never_above, days_down AS days_since_above_20,
    floor(days_down)::INT AS whole_days
FROM low_now"""

MISSING_UNITS = f"""{_REPORT}
SELECT unit_id, name, last_ts,
    coalesce({to_paris_time("last_ts")}::DATE < {to_paris_time("(FROM latest) - INTERVAL 2 MINUTE")}::DATE, true)
        AS missing_by_day
FROM missing"""

SAVED_LOW_UNITS = """
SELECT DISTINCT name
FROM (
    SELECT unnest(json_extract_string(if(json_valid(content), content, NULL), '$[*]')) AS name
    FROM low_state_files)
WHERE name IS NOT NULL"""

LOW_STATE_CHANGES = f"""{_REPORT},
was_low AS ({SAVED_LOW_UNITS}),
now_low AS (SELECT name FROM last_known WHERE is_low)
SELECT name, 'entered' AS change FROM (FROM now_low EXCEPT FROM was_low)
UNION ALL
SELECT name, 'recovered' FROM (FROM was_low EXCEPT FROM now_low)"""
