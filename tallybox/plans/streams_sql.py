"""DuckDB SQL for the expected final results of the streaming queries."""

from tallybox.plans.inputs_sql import AGGREGATES, MEASURES, MATCHES, SUM_SCRIPTS

UNPUBLISHED_SCRIPTS = f"""
WITH {AGGREGATES},{SUM_SCRIPTS}
SELECT aggregate_name, row_id, script AS sql_query
FROM aggregates ANTI JOIN script_registry USING (aggregate_name) LEFT JOIN compiled USING (aggregate_name)
"""

LATEST_NOTEBOOKS = """
SELECT aggregate_name, max(entry_id) AS entry_id, arg_max(sql_query, entry_id) AS content, count(*) AS n_versions
FROM script_registry
WHERE aggregate_name IS NOT NULL AND sql_query IS NOT NULL
GROUP BY aggregate_name
"""

RUNNING_VALUES = f"""
WITH {MATCHES}
SELECT aggregate_name, period_end, {MEASURES}, max(received_at) AS last_received_at FROM matches GROUP BY ALL
"""

DAILY_ARRIVALS = """
SELECT received_day, bank_group, count(*) AS n_positions, count(*) FILTER (received_day - period_end > 30) AS n_late,
    sum(sum_numeric_position) AS total
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(received_at))::DATE AS received_day FROM box_positions)
GROUP BY ALL
"""
