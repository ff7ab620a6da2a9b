"""DuckDB reference SQL for the position queries."""

from tallybox.plans.inputs_sql import (
    BARE_VALUE_SQL,
    DIMENSIONS,
    TEMPLATE_COLUMNS,
    format_per_column,
)

POSITION_REPORT = f"""
SELECT period_end, bank_group, table_c AS tab_value, met AS metrics, mcy AS main_category, bas AS base,
    cud, cps, rcp, rpr, mcb, count(*) AS n_positions, sum(amount) AS sum_numeric_position
FROM (
    SELECT period_end, bank_group, {format_per_column(BARE_VALUE_SQL + " AS {0}", TEMPLATE_COLUMNS)}, sum_numeric_position AS amount FROM box_positions
)
GROUP BY ALL
"""

_SIGNATURE = (
    f"to_json([boxc, {format_per_column(BARE_VALUE_SQL, DIMENSIONS)}])::VARCHAR"
)

POSITION_PROBLEMS = f"""
SELECT position_id, boxc,
    CASE WHEN boxc IS NULL THEN 'NO_BOX'
        WHEN boxc NOT IN (SELECT boxc FROM box_mapping WHERE boxc IS NOT NULL) THEN 'UNKNOWN_BOX'
        WHEN {_SIGNATURE} NOT IN (SELECT {_SIGNATURE} FROM box_mapping) THEN 'OFF_SIGNATURE'
        WHEN sum_numeric_position IS NULL THEN 'NO_AMOUNT'
        WHEN n_copies > 1 THEN 'REPEATED' END AS problem,
    n_copies
FROM (SELECT *, count(*) AS n_copies FROM box_positions GROUP BY ALL)
WHERE problem IS NOT NULL
"""

MISSING_RETURNS = """
WITH filed AS (
    SELECT reporter_id, table_c, period_end, sum(sum_numeric_position) AS total FROM box_positions
    WHERE reporter_id IS NOT NULL AND table_c IS NOT NULL AND period_end IS NOT NULL
    GROUP BY ALL
),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY period_end) AS period_no FROM filed)
SELECT reporter_id, table_c, later.period_end, max(earlier.period_end) AS last_period,
    (later.period_no - max(earlier.period_no))::INT AS n_missed, arg_max_null(total, earlier.period_no) AS last_total
FROM numbered earlier
JOIN (SELECT DISTINCT period_end, period_no FROM numbered) later ON earlier.period_no <= later.period_no
GROUP BY reporter_id, table_c, later.period_end, later.period_no
HAVING n_missed > 0
"""
