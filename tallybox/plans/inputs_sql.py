"""DuckDB CTEs and SQL fragments shared by the reference queries.

These deliberately import nothing from the Spark code, so the two implementations cross-check each other.
"""

from collections.abc import Sequence

DIMENSIONS = (
    "table_c",
    "row_map",
    "col",
    "z",
    "met",
    "cud",
    "tya",
    "mcy",
    "bas",
    "cps",
    "rcp",
    "rpr",
    "mcb",
)
COLUMNS = ("boxc", *DIMENSIONS)
TEMPLATE_COLUMNS = ("table_c", "met", "mcy", "bas", "cud", "cps", "rcp", "rpr", "mcb")

BARE_VALUE_SQL = "trim(string_split({0}, '(')[1], ' ')"
BOX_CODES_SQL = "regexp_extract_all(coalesce({0}, ''), '[A-Za-z]+[0-9]+')"


def format_per_column(
    template: str, columns: Sequence[str], separator: str = ", "
) -> str:
    """Format a SQL template for each column and join the results; ``{0}`` is the column placeholder."""
    return separator.join(template.format(column) for column in columns)


AGGREGATES = f"""
aggregates AS (
    SELECT aggregate_names AS aggregate_name, row_id, uploaded_at, equations AS equation,
        list_sort(list_distinct({BOX_CODES_SQL.format("equations")})) AS codes,
        CASE WHEN equations LIKE '%BSOC%' THEN 'BSOC' WHEN equations LIKE '%HSBB%' THEN 'HSBB' ELSE 'ALL' END AS scope
    FROM equation_list
    WHERE aggregate_names IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY aggregate_names)
),
sums AS (SELECT * FROM aggregates WHERE NOT regexp_matches(equation, '[*/-]')),
named AS (SELECT aggregate_name, scope, unnest(codes) AS boxc FROM sums),
bare_mapping AS (SELECT boxc, {format_per_column(BARE_VALUE_SQL + " AS {0}", DIMENSIONS)} FROM box_mapping)"""

# Direct and transitive dependencies between simple aggregates.
DEPENDENCIES = """
edges AS (SELECT aggregate_name, boxc AS target FROM named WHERE boxc IN (SELECT aggregate_name FROM sums)),
own_codes AS (SELECT * FROM named WHERE boxc NOT IN (SELECT aggregate_name FROM sums)),
reaches AS (
    SELECT * FROM edges
    UNION
    SELECT r.aggregate_name, e.target FROM reaches r JOIN edges e ON r.target = e.aggregate_name
),
on_circle AS (SELECT aggregate_name FROM reaches WHERE aggregate_name = target),
circular AS (SELECT DISTINCT aggregate_name FROM reaches WHERE target IN (FROM on_circle))"""


def build_matches_cte(source_table: str) -> str:
    """Build the ``matches`` CTE, joining each aggregate in ``source_table`` to positions by template filter.

    Values are wrapped in lists to make comparisons null-safe.
    """
    return f"""
pools AS (
    SELECT aggregate_name, scope, {format_per_column("list(DISTINCT [{0}]) AS {0}_pool", TEMPLATE_COLUMNS)}
    FROM {source_table} JOIN bare_mapping USING (boxc)
    GROUP BY aggregate_name, scope
),
bare_positions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, {format_per_column("[" + BARE_VALUE_SQL + "] AS bare_{0}", TEMPLATE_COLUMNS)} FROM box_positions
),
matches AS (
    SELECT aggregate_name, p.*
    FROM (SELECT *, unnest(table_c_pool) AS sheet FROM pools) JOIN bare_positions p ON sheet = bare_table_c
    WHERE {format_per_column("list_contains({0}_pool, bare_{0})", TEMPLATE_COLUMNS, " AND ")}
        AND CASE scope WHEN 'BSOC' THEN bank_group IN ('BSOC', 'BKSX')
            WHEN 'HSBB' THEN bank_group = 'HSBB' ELSE true END
)"""


MATCHES = f"{AGGREGATES},{build_matches_cte('named')}"

MEASURES = "count(position_id) AS n_positions, sum(sum_numeric_position) AS total"


def predicate_group_sql(column: str, rendered_name: str) -> str:
    """Build an aggregate expression that renders a column's distinct values as an OR group for a WHERE clause."""
    predicate = f"coalesce('{rendered_name} = ''' || replace(v, '''', '''''') || '''', '{rendered_name} IS NULL')"
    values = f"list_sort(list(DISTINCT {column}), 'ASC', 'NULLS LAST')"
    return f"'(' || array_to_string([{predicate} FOR v IN {values}], ' OR ') || ')'"


SCRIPT_GROUPS = ", ".join(
    predicate_group_sql(column, column)
    for column in ("table_c", "boxc", *DIMENSIONS[1:])
)

SUM_SCRIPTS = f"""
compiled AS (
    SELECT aggregate_name,
        'SELECT SUM(sum_numeric_position) FROM box_positions WHERE ' || concat_ws(' AND ', {SCRIPT_GROUPS}) || ';'
            AS script
    FROM named JOIN box_mapping USING (boxc)
    GROUP BY aggregate_name
)"""
