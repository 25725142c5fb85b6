"""DuckDB SQL for the named model queries that have an exact result."""

from wattledger.plans.common_sql import TABLE_CTES

UNIT_CAPACITIES = f"""WITH RECURSIVE {TABLE_CTES},
positive AS (SELECT unit_id, value FROM stored WHERE value > 0),
steps AS (
    SELECT unit_id, 0 AS step, avg(value) AS estimate_mw, 0::BIGINT AS support
    FROM positive GROUP BY unit_id
    UNION ALL
    SELECT steps.unit_id, step + 1, coalesce(avg(value), estimate_mw), count(value)
    FROM steps
    LEFT JOIN positive ON positive.unit_id = steps.unit_id
        AND value BETWEEN 0.899999999 * estimate_mw AND 1.500000001 * estimate_mw
    WHERE step < 30 GROUP BY steps.unit_id, step, estimate_mw)
SELECT unit_id, nominal, estimate_mw, coalesce(support, 0) AS support
FROM register LEFT JOIN (FROM steps WHERE step = 30) USING (unit_id)"""
