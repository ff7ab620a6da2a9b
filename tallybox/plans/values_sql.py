"""DuckDB SQL for the queries that compute aggregate values."""

from tallybox.plans.inputs_sql import (
    AGGREGATES,
    BARE_VALUE_SQL,
    BOX_CODES_SQL,
    COLUMNS,
    DEPENDENCIES,
    DIMENSIONS,
    MEASURES,
    MATCHES,
    TEMPLATE_COLUMNS,
    format_per_column,
    build_matches_cte,
)

SIMPLE_VALUES = f"""
WITH {MATCHES},
figures AS (SELECT aggregate_name, {MEASURES} FROM sums LEFT JOIN matches USING (aggregate_name) GROUP BY ALL),
missing AS (
    SELECT aggregate_name, list_sort(list(boxc)) AS boxes FROM named ANTI JOIN box_mapping USING (boxc) GROUP BY ALL
)
SELECT aggregate_name, total, n_positions, coalesce(boxes, []) AS missing_boxes,
    CASE WHEN aggregate_name NOT IN (SELECT aggregate_name FROM pools) THEN 'UNMAPPED'
        WHEN n_positions = 0 THEN 'NO_FACTS' WHEN boxes IS NOT NULL THEN 'PARTIAL' ELSE 'OK' END AS status
FROM figures LEFT JOIN missing USING (aggregate_name)
"""

EXAMPLE_EQUATION_VALUE = f"""
WITH {AGGREGATES},
typed AS (SELECT 'typed' AS aggregate_name, 'BSOC' AS scope, unnest(['HPHJLbox1', 'HPHJLbox5']) AS boxc),
{build_matches_cte("typed")}
SELECT 'BSOC (HPHJLbox1 + HPHJLbox5)' AS equation,
    (SELECT count(*)::INT FROM typed SEMI JOIN box_mapping USING (boxc)) AS n_mapped, {MEASURES}
FROM matches
"""


def all_column_matches_sql(
    codes_table: str, mapping_table: str, positions_table: str
) -> str:
    """Build SQL joining each aggregate in ``codes_table`` to positions whose mapping values all occur in its boxes."""
    return f"""
    SELECT aggregate_name, p.*
    FROM (
        SELECT aggregate_name, unnest(list(DISTINCT boxc)) AS boxc, {format_per_column("list(DISTINCT [{0}]) AS {0}_pool", COLUMNS)}
        FROM {codes_table} JOIN {mapping_table} USING (boxc)
        GROUP BY aggregate_name
    ) JOIN {positions_table} p USING (boxc)
    WHERE {format_per_column("list_contains({0}_pool, [p.{0}])", COLUMNS, " AND ")}"""


FULL_SIGNATURE_VALUES = f"""
WITH {AGGREGATES},
unlabelled AS (SELECT * REPLACE ({format_per_column(BARE_VALUE_SQL + " AS {0}", DIMENSIONS)}) FROM box_positions),
literal AS ({all_column_matches_sql("named", "box_mapping", "box_positions")}),
bare AS ({all_column_matches_sql("named", "bare_mapping", "unlabelled")})
SELECT l.*, b.n_positions AS n_positions_bare, b.total AS total_bare
FROM (SELECT aggregate_name, {MEASURES} FROM sums LEFT JOIN literal USING (aggregate_name) GROUP BY ALL) l
JOIN (SELECT aggregate_name, {MEASURES} FROM sums LEFT JOIN bare USING (aggregate_name) GROUP BY ALL) b
    USING (aggregate_name)
"""

EXACT_AND_MIXED_VALUES = f"""
WITH {MATCHES},
own AS (
    SELECT DISTINCT aggregate_name, {format_per_column("[{0}] AS bare_{0}", TEMPLATE_COLUMNS)}, true AS fits
    FROM named JOIN bare_mapping USING (boxc)
),
marked AS (FROM matches LEFT JOIN own USING (aggregate_name, {format_per_column("bare_{0}", TEMPLATE_COLUMNS)}))
SELECT aggregate_name,
    count(position_id) FILTER (fits) AS n_exact, sum(sum_numeric_position) FILTER (fits) AS exact_total,
    count(position_id) FILTER (fits IS NULL) AS n_mixed, sum(sum_numeric_position) FILTER (fits IS NULL) AS mixed_total
FROM sums LEFT JOIN marked USING (aggregate_name)
GROUP BY ALL
"""

MATCHING_POSITIONS = f"""
WITH {MATCHES}
SELECT aggregate_name, position_id, reporter_id, bank_group, period_end, boxc, sum_numeric_position FROM matches
"""

SHEET_COVERAGE = f"""
WITH {MATCHES}
SELECT table_c, count(*) AS n_positions, count(*) FILTER (n IS NULL) AS n_uncovered,
    count(*) FILTER (n > 1) AS n_shared,
    sum(sum_numeric_position) FILTER (n IS NULL) AS uncovered_total
FROM bare_positions LEFT JOIN (SELECT row_no, count(*) AS n FROM matches GROUP BY ALL) USING (row_no)
GROUP BY ALL
"""

NESTED_VALUES = f"""
WITH RECURSIVE {AGGREGATES},{DEPENDENCIES},{build_matches_cte("own_codes")},
paths AS (
    SELECT aggregate_name, aggregate_name AS target FROM sums ANTI JOIN circular USING (aggregate_name)
    UNION ALL
    SELECT p.aggregate_name, e.target FROM paths p JOIN edges e ON p.target = e.aggregate_name
),
own AS (SELECT aggregate_name AS target, sum(sum_numeric_position) AS amount FROM matches GROUP BY ALL)
SELECT aggregate_name, coalesce(sum(amount), 0) AS total, false AS circular
FROM paths LEFT JOIN own USING (target)
GROUP BY aggregate_name
UNION ALL
SELECT aggregate_name, NULL, true FROM circular
"""

TIME_SERIES = f"""
WITH {MATCHES}
SELECT aggregate_name, period_end, {MEASURES},
    lag(period_end) OVER w AS previous_period, total - lag(total) OVER w AS change
FROM matches
WHERE period_end IS NOT NULL
GROUP BY aggregate_name, period_end
WINDOW w AS (PARTITION BY aggregate_name ORDER BY period_end)
"""

REVISED_VALUES = f"""
WITH {MATCHES}
SELECT aggregate_name, period_end, {MEASURES}, sum(sum_numeric_position) FILTER (on_time) AS previous_total,
    CASE WHEN bool_and(on_time) THEN 'KEPT' WHEN bool_or(on_time) THEN 'UPDATED' ELSE 'INSERTED' END AS action
FROM (SELECT *, received_at < TIMESTAMPTZ '2025-09-01 00:00:00+00' AS on_time FROM matches)
GROUP BY aggregate_name, period_end
"""

TREND_CHECK = f"""
WITH {MATCHES},
points AS (
    SELECT aggregate_name, period_end, period_end - DATE '2025-01-01' AS x, sum(sum_numeric_position) AS y,
        period_end = max(period_end) OVER w AS is_newest
    FROM matches
    WHERE period_end IS NOT NULL AND sum_numeric_position IS NOT NULL
    GROUP BY aggregate_name, period_end
    WINDOW w AS (PARTITION BY aggregate_name)
    QUALIFY count(*) OVER w >= 6
),
lines AS (
    SELECT aggregate_name, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points WHERE NOT is_newest GROUP BY ALL
)
SELECT aggregate_name, max(period_end) AS period_end, max(y) FILTER (is_newest) AS actual,
    max(intercept + slope * x) FILTER (is_newest) AS predicted,
    sqrt(avg(pow(y - intercept - slope * x, 2)) FILTER (NOT is_newest)) AS rmse
FROM points JOIN lines USING (aggregate_name)
GROUP BY aggregate_name
"""

BANK_GROUP_SPLIT = f"""
WITH {MATCHES}
SELECT aggregate_name, bank_group, count(DISTINCT reporter_id) AS n_reporters, sum(sum_numeric_position) AS total,
    total::DOUBLE / nullif(sum(total) OVER (PARTITION BY aggregate_name), 0)::DOUBLE AS share
FROM matches
GROUP BY aggregate_name, bank_group
"""

COUNTRY_SHARES = f"""
WITH {MATCHES},
totals AS (
    SELECT aggregate_name, group_name, sum(sum_numeric_position) AS total
    FROM matches JOIN (SELECT DISTINCT * FROM country_groups) USING (country)
    GROUP BY ALL
)
SELECT part.*, part.total::DOUBLE / nullif(whole.total, 0)::DOUBLE AS share
FROM totals part LEFT JOIN (FROM totals WHERE group_name = 'Total') whole USING (aggregate_name)
"""

BOX_CONTRIBUTIONS = f"""
WITH {MATCHES}
SELECT aggregate_name, boxc, coalesce(list_contains(codes, boxc), false) AS named, {MEASURES}
FROM matches JOIN sums USING (aggregate_name)
GROUP BY ALL
"""

TOP_REPORTERS = f"""
WITH {MATCHES},
totals AS (
    SELECT aggregate_name, reporter_id, sum(sum_numeric_position) AS total
    FROM matches WHERE reporter_id IS NOT NULL AND sum_numeric_position IS NOT NULL GROUP BY ALL
)
SELECT aggregate_name,
    (row_number() OVER (PARTITION BY aggregate_name ORDER BY abs(total) DESC, reporter_id))::INT AS place,
    reporter_id, total,
    abs(total)::DOUBLE / nullif(sum(abs(total)) OVER (PARTITION BY aggregate_name), 0)::DOUBLE AS share
FROM totals
QUALIFY place <= 3
"""

_PROFILED_DIMENSIONS = ("table_c", *DIMENSIONS[4:])
_DIMENSION_TEXTS = f"unnest([{format_per_column(repr('{0}'), _PROFILED_DIMENSIONS)}]) AS dimension, unnest([{format_per_column('{0}', _PROFILED_DIMENSIONS)}]) AS text"

EXAMPLE_EQUATION_PROFILE = f"""
WITH {AGGREGATES},
typed AS (SELECT 'typed' AS aggregate_name, 'BSOC' AS scope, unnest(['HPHJLbox1', 'HPHJLbox5', 'HPHJLbox900']) AS boxc),
{build_matches_cte("typed")},
profile AS (
    SELECT dimension, {BARE_VALUE_SQL.format("text")} AS bare_value, list_sort(list(DISTINCT boxc)) AS boxes,
        list_sort(list_distinct(list(text))) AS spellings
    FROM (SELECT boxc, {_DIMENSION_TEXTS} FROM box_mapping SEMI JOIN typed USING (boxc))
    GROUP BY ALL
),
figures AS (
    SELECT dimension AS summed, {BARE_VALUE_SQL.format("text")} AS value, {MEASURES}
    FROM (SELECT position_id, sum_numeric_position, {_DIMENSION_TEXTS} FROM matches)
    GROUP BY ALL
)
SELECT profile.*, (count(bare_value) OVER (PARTITION BY dimension))::INT AS n_distinct,
    coalesce(n_positions, 0) AS n_positions, total
FROM profile LEFT JOIN figures ON dimension = summed AND bare_value IS NOT DISTINCT FROM value
"""

RELEASE_REVISIONS = f"""
WITH {AGGREGATES},
wordings AS (
    SELECT DISTINCT equations AS aggregate_name, unnest({BOX_CODES_SQL.format("equations")}) AS boxc,
        CASE WHEN equations LIKE '%BSOC%' THEN 'BSOC' WHEN equations LIKE '%HSBB%' THEN 'HSBB' ELSE 'ALL' END AS scope
    FROM equation_list
),
{build_matches_cte("wordings")},
periods AS (SELECT DISTINCT period_end, epoch_us((period_end + 31)::TIMESTAMP) AS released FROM box_positions),
figures AS (
    SELECT aggregate_name AS equation, period_end,
        sum(sum_numeric_position) FILTER (epoch_us(received_at) < released) AS early,
        sum(sum_numeric_position) FILTER (epoch_us(received_at) >= released) AS late,
        sum(sum_numeric_position) AS whole
    FROM matches JOIN periods USING (period_end)
    GROUP BY ALL
),
known AS (
    SELECT aggregate_names AS aggregate_name, period_end, arg_max_null(equations, row_id) AS equation
    FROM equation_list JOIN periods ON epoch_us(uploaded_at) < released
    GROUP BY ALL
)
SELECT aggregate_name, known.period_end, coalesce(old.early, 0) AS released_total, coalesce(old.late, 0) AS late_total,
    coalesce(new.whole, 0) - coalesce(old.whole, 0) AS definition_effect, coalesce(new.whole, 0) AS current_total
FROM known JOIN sums USING (aggregate_name)
LEFT JOIN figures old ON old.equation = known.equation AND old.period_end = known.period_end
LEFT JOIN figures new ON new.equation = sums.equation AND new.period_end = known.period_end
WHERE NOT regexp_matches(known.equation, '[*/-]') AND coalesce(old.period_end, new.period_end) IS NOT NULL
"""
