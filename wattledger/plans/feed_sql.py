"""DuckDB SQL for the exact (non-approximate) named queries on the upstream feed."""

from wattledger.plans.common_sql import TABLE_CTES, deduplicate_readings_sql

FEED_UNIT_GAPS = f"""WITH {TABLE_CTES},
unit_times AS (SELECT DISTINCT unit_name, ts FROM published WHERE value IS NOT NULL),
steps AS (
    SELECT unit_name, ts AS gap_start, lead(ts) OVER (PARTITION BY unit_name ORDER BY ts) AS gap_end
    FROM unit_times QUALIFY gap_end > gap_start + INTERVAL 3 HOUR)
SELECT steps.*, date_diff('second', gap_start, gap_end) AS gap_seconds, ts = gap_end AS source_wide
FROM steps ASOF JOIN (SELECT DISTINCT ts FROM unit_times) ON gap_start < ts"""

RECONCILIATION = f"""WITH {TABLE_CTES},
ours AS (SELECT name AS unit_name, ts, value, reading_id FROM stored JOIN register USING (unit_id)),
theirs AS ({deduplicate_readings_sql("monitored")})
SELECT unit_name, count(*) FILTER (ours.value = theirs.value) AS matching,
    count(theirs.value) FILTER (reading_id IS NOT NULL AND ours.value IS DISTINCT FROM theirs.value)
        AS differing,
    count(*) - count(reading_id) AS feed_only, count(*) - count(theirs.value) AS store_only,
    max(abs(ours.value - theirs.value)) AS max_difference
FROM ours FULL JOIN theirs USING (unit_name, ts) GROUP BY unit_name"""

FEED_REVISIONS = f"""WITH {TABLE_CTES}
SELECT * FROM (
    SELECT unit_name, kind, ts, count(DISTINCT (published_at, value)) AS versions,
        first(value ORDER BY published_at, value) AS first_value,
        last(value ORDER BY published_at, value) AS last_value,
        min(published_at) AS first_published_at, max(published_at) AS last_published_at
    FROM published WHERE value IS NOT NULL GROUP BY ALL)
WHERE first_value <> last_value"""

HIDDEN_CONSUMPTION = f"""WITH {TABLE_CTES},
twins AS (
    SELECT unit_name, ts,
        last(value ORDER BY published_at, value) FILTER (kind = 'generation') AS made,
        last(value ORDER BY published_at, value) FILTER (kind = 'consumption') AS used
    FROM published WHERE value IS NOT NULL GROUP BY ALL)
SELECT unit_name, count(*) AS consumption_times, count(made) AS hidden_times,
    count(*) FILTER (made = 0) AS hidden_by_zero,
    avg(abs(used)) FILTER (made IS NOT NULL) AS mean_hidden_mw
FROM twins WHERE used IS NOT NULL GROUP BY unit_name"""

GENERATION_MIX = f"""WITH {TABLE_CTES},
kept AS (
    SELECT country, lower(trim(production_type, ' ')) AS fuel, unit_name, kind, ts,
        last(value ORDER BY published_at, value) AS mw
    FROM published WHERE value IS NOT NULL AND production_type IS NOT NULL GROUP BY ALL),
hourly AS (
    SELECT country, fuel, unit_name, kind, date_trunc('hour', ts) AS hour_ts,
        avg(if(kind = 'consumption', abs(mw), mw)) AS mwh
    FROM kept GROUP BY ALL),
daily AS (
    SELECT country, fuel AS production_type, hour_ts::DATE AS ts_date,
        count(DISTINCT unit_name) AS unit_count,
        sum(if(kind = 'generation', mwh, 0)) AS generated_mwh,
        sum(if(kind = 'consumption', mwh, 0)) AS consumed_mwh
    FROM hourly GROUP BY ALL)
SELECT *, 100 * generated_mwh / nullif(sum(generated_mwh) OVER (PARTITION BY country, ts_date), 0)
    AS share_pct
FROM daily"""
