"""DuckDB SQL for the script and model reply queries."""

from tallybox.plans.inputs_sql import (
    AGGREGATES,
    BOX_CODES_SQL,
    COLUMNS,
    SCRIPT_GROUPS,
    SUM_SCRIPTS,
    format_per_column,
    predicate_group_sql,
)
from tallybox.plans.values_sql import all_column_matches_sql

LOOKUP_STATEMENTS = f"""
WITH {AGGREGATES}
SELECT aggregate_name, len(codes)::INT AS n_codes,
    CASE WHEN n_codes > 0 THEN 'SELECT * FROM box_mapping WHERE boxc IN ('''
        || array_to_string([code FOR code, i IN written IF list_position(written, code) = i], ''', ''') || ''');'
    END AS sql_query
FROM (SELECT *, {BOX_CODES_SQL.format("equation")} AS written FROM aggregates)
"""

_REPORT_NAMES = {
    "met": "Metrics",
    "mcy": "main_category",
    "bas": "Base",
    "table_c": "tab_value",
}
_TEMPLATE_GROUPS = ", ".join(
    predicate_group_sql(column, _REPORT_NAMES.get(column, column.upper()))
    for column in ("met", "rcp", "mcy", "bas", "table_c", "cud", "cps", "rpr", "mcb")
)

TEMPLATE_SCRIPTS = f"""
WITH {AGGREGATES},
conditions AS (
    SELECT aggregate_name, concat_ws(' AND ', {_TEMPLATE_GROUPS}) AS text
    FROM named JOIN bare_mapping USING (boxc)
    GROUP BY aggregate_name
)
SELECT aggregate_name, 'select * from position_report where ' || text || CASE scope
    WHEN 'BSOC' THEN ' AND (Bank_Group =''BSOC'' OR Bank_Group = ''BKSX'')'
    WHEN 'HSBB' THEN ' AND (Bank_Group =''HSBB'')' ELSE '' END AS sql_query
FROM sums LEFT JOIN conditions USING (aggregate_name)
"""

_REPLIES = r"""
replies AS (
    SELECT *, CASE stage WHEN 'final' THEN regexp_extract_all(coalesce(reply, ''), 'SELECT \*[^;]*;')
        ELSE regexp_extract_all(coalesce(reply, ''), 'SELECT[^;]*;') END AS statements
    FROM model_replies
),
asked AS (
    SELECT reply_id, stage, i::INT AS entry_no, entries[i].aggregate_name AS aggregate_name,
        entries[i].equation AS equation, statements[i] AS statement
    FROM (SELECT *, generate_subscripts(entries, 1) AS i FROM replies)
)"""

HARVESTED_STATEMENTS = f"""
WITH {_REPLIES}
SELECT reply_id, i::INT AS statement_no, statements[i] AS statement, entries[i].aggregate_name AS aggregate_name
FROM (SELECT *, generate_subscripts(statements, 1) AS i FROM replies)
"""

PAIRING_AUDIT = f"""
WITH {_REPLIES},
mismatches AS (
    SELECT reply_id, count(DISTINCT entry_no) AS n
    FROM (SELECT *, unnest({BOX_CODES_SQL.format("equation")}) AS code FROM asked)
    WHERE NOT contains(statement, '''' || code || '''')
    GROUP BY ALL
)
SELECT stage, date_trunc('month', make_timestamp(epoch_us(replied_at)))::DATE AS month_start, count(*) AS n_replies,
    sum(len(entries))::BIGINT AS n_entries,
    sum(greatest(len(entries) - len(statements), 0))::BIGINT AS n_unanswered,
    sum(greatest(len(statements) - len(entries), 0))::BIGINT AS n_surplus,
    coalesce(sum(n), 0)::BIGINT AS n_mismatched
FROM replies LEFT JOIN mismatches USING (reply_id)
GROUP BY ALL
"""

PUBLISHED_REPLIES = f"""
WITH {_REPLIES}
SELECT reply_id, entry_no, aggregate_name, equation AS original_equation,
    replace(statement, 'SELECT *', 'SELECT SUM(sum_numeric_position)') AS sql_query
FROM asked
WHERE stage = 'final'
"""


def _regex_literal(pattern: str) -> str:
    """Quote a regex as a SQL literal, expanding ``~`` to optional whitespace and a space to required whitespace."""
    return "$$" + pattern.replace(" ", r"[ \t\r\n]+").replace("~", r"[ \t\r\n]*") + "$$"


_SINGLE_QUOTED = "'(?:[^']|'')*'"
_LOOKUP_PATTERN = _regex_literal(
    f"SELECT~[*]~FROM box_mapping WHERE boxc IN~[(]~{_SINGLE_QUOTED}(~,~{_SINGLE_QUOTED})*~[)]~;"
)

LOOKUP_OUTCOMES = f"""
WITH {_REPLIES},
lookups AS (SELECT *, regexp_full_match(statement, {_LOOKUP_PATTERN}) AS runs FROM asked WHERE stage = 'lookup'),
wanted AS (
    SELECT DISTINCT reply_id, entry_no, replace(text[2:-2], '''''', '''') AS boxc
    FROM (SELECT *, unnest(regexp_extract_all(statement, {_regex_literal(_SINGLE_QUOTED)})) AS text FROM lookups)
),
found AS (
    SELECT reply_id, entry_no, count(*) AS n, list_sort(list(DISTINCT boxc)) AS boxes
    FROM wanted JOIN box_mapping USING (boxc) GROUP BY ALL
)
SELECT reply_id, entry_no, aggregate_name,
    CASE runs WHEN true THEN 'OK' WHEN false THEN 'ERROR' ELSE 'NO_STATEMENT' END AS status,
    CASE WHEN runs THEN coalesce(n, 0) END AS n_rows, CASE WHEN runs THEN coalesce(boxes, []) END AS boxes_found,
    CASE status WHEN 'ERROR' THEN 'not a lookup of quoted codes in box_mapping: ' || statement
        WHEN 'NO_STATEMENT' THEN 'the reply has no statement for this entry' END AS error
FROM lookups LEFT JOIN found USING (reply_id, entry_no)
"""

_LATEST_ENTRIES = """
last_entries AS (
    SELECT *, count(*) OVER w AS n FROM script_registry WHERE aggregate_name IS NOT NULL
    WINDOW w AS (PARTITION BY aggregate_name)
    QUALIFY entry_id = max(entry_id) OVER w
)"""

_SAME_CODES = "list_sort(list_distinct([[code] FOR code IN r.equation.box_codes])) = [[code] FOR code IN codes]"

PUBLICATION_STATE = f"""
WITH {AGGREGATES},{_LATEST_ENTRIES}
SELECT aggregate_name, coalesce(n, 0) AS n_entries, entry_id AS last_entry_id,
    CASE WHEN n IS NULL THEN 'NEW' WHEN {_SAME_CODES} THEN 'SAME' ELSE 'CHANGED' END AS state
FROM aggregates LEFT JOIN last_entries r USING (aggregate_name)
"""

COMPACTED_REGISTRY = f"""
WITH {AGGREGATES},{_LATEST_ENTRIES},{SUM_SCRIPTS}
SELECT aggregate_name,
    CASE WHEN entry_id IS NULL THEN 'INSERTED'
        WHEN row_id IS NULL OR (r.sql_query IS NOT NULL AND {_SAME_CODES}) THEN 'KEPT' ELSE 'UPDATED' END AS action,
    CASE action WHEN 'KEPT' THEN r.sql_query ELSE script END AS sql_query
FROM sums LEFT JOIN compiled USING (aggregate_name) FULL JOIN last_entries r USING (aggregate_name)
"""

_PREDICATE_PATTERN = f"""(?:~=~({_SINGLE_QUOTED}|"(?:[^"]|"")*")| IS NULL\\b)"""
_GROUP_PATTERN = (
    "[(]~(?:"
    + format_per_column(
        f"(?i:{{0}}){_PREDICATE_PATTERN}(?:~OR (?i:{{0}}){_PREDICATE_PATTERN})*",
        COLUMNS,
        "|",
    )
    + ")~[)]"
)
_SCRIPT_PATTERN = f"~SELECT SUM~[(]~sum_numeric_position~[)]~FROM box_positions WHERE~{_GROUP_PATTERN}(?:~AND~{_GROUP_PATTERN})*~;~"

_SCRIPTS = f"""
scripts AS (SELECT *, regexp_full_match(sql_query, {_regex_literal(_SCRIPT_PATTERN)}) AS runs FROM script_registry),
last_scripts AS (
    FROM scripts WHERE aggregate_name IS NOT NULL AND sql_query IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY aggregate_name)
),
script_groups AS (
    SELECT entry_id, aggregate_name, generate_subscripts(found, 1)::INT AS group_no, unnest(found) AS text
    FROM (SELECT *, regexp_extract_all(sql_query, {_regex_literal(_GROUP_PATTERN)}) AS found FROM scripts WHERE runs)
),
tests AS (
    SELECT entry_id, group_no, generate_subscripts(found, 1)::INT AS test_no, aggregate_name,
        lower(regexp_extract(text, '[A-Za-z_]+')) AS column_name,
        unnest([CASE WHEN v <> '' THEN replace(v[2:-2], v[1] || v[1], v[1]) END FOR v IN found]) AS tested_value
    FROM (SELECT *, regexp_extract_all(text, {_regex_literal(_PREDICATE_PATTERN)}, 1) AS found FROM script_groups)
)"""

# Totals for the latest scripts. A signature is included only if it matches every predicate group in the script.
_SCRIPT_TOTALS = f"""
signatures AS MATERIALIZED (
    SELECT row_number() OVER () AS signature_no, {format_per_column("{0}", COLUMNS)},
        count(*) AS n, sum(sum_numeric_position) AS amount
    FROM box_positions GROUP BY {format_per_column("{0}", COLUMNS)}
),
cells AS ({format_per_column("SELECT signature_no, '{0}' AS column_name, [{0}] AS v FROM signatures", COLUMNS, " UNION ALL ")}),
wanted AS (
    SELECT entry_id, group_no, column_name, [tested_value] AS v, max(group_no) OVER w AS n_groups,
        arg_min(group_no, [column_name <> 'boxc', column_name <> 'table_c']) OVER w AS narrowest
    FROM tests SEMI JOIN last_scripts USING (entry_id)
    WINDOW w AS (PARTITION BY entry_id)
),
candidates AS MATERIALIZED (
    SELECT DISTINCT entry_id, signature_no FROM wanted JOIN cells USING (column_name, v) WHERE group_no = narrowest
),
candidate_cells AS MATERIALIZED (FROM candidates JOIN cells USING (signature_no)),
passed AS (
    SELECT entry_id, signature_no FROM candidate_cells JOIN wanted USING (entry_id, column_name, v)
    GROUP BY ALL HAVING count(DISTINCT group_no) = max(n_groups)
),
figures AS (
    SELECT entry_id, sum(n)::BIGINT AS n, sum(amount) AS total
    FROM passed JOIN signatures USING (signature_no) GROUP BY ALL
)"""

SCRIPT_PREDICATES = f"WITH {_SCRIPTS} SELECT * FROM tests"

SCRIPT_VERDICTS = f"""
WITH {_SCRIPTS},
tested AS (
    SELECT entry_id, list_sort(list_distinct(list(tested_value))) AS codes
    FROM tests WHERE column_name = 'boxc' GROUP BY ALL
)
SELECT entry_id, aggregate_name, prompt_version,
    CASE WHEN sql_query IS NULL THEN 'NO_SCRIPT' WHEN NOT runs THEN 'MALFORMED'
        WHEN r.equation.box_codes IS NULL THEN 'NO_EQUATION' WHEN codes IS NULL THEN 'NO_BOX_FILTER'
        WHEN {_SAME_CODES} THEN 'OK' ELSE 'WRONG_BOXES' END AS verdict
FROM scripts r LEFT JOIN tested USING (entry_id)
"""

SCRIPT_VALUES = f"""
WITH {_SCRIPTS},{_SCRIPT_TOTALS}
SELECT aggregate_name, entry_id, CASE WHEN runs THEN 'OK' ELSE 'ERROR' END AS status,
    CASE WHEN runs THEN coalesce(n, 0) END AS n_positions, total
FROM last_scripts LEFT JOIN figures USING (entry_id)
"""

_STORED_CODES = "stored AS (SELECT aggregate_name, unnest(equation.box_codes) AS boxc FROM last_scripts WHERE runs)"

RECONCILED_VALUES = f"""
WITH {_SCRIPTS},{_SCRIPT_TOTALS},
{_STORED_CODES},
today AS (
    SELECT aggregate_name, sum(sum_numeric_position) AS amount
    FROM ({all_column_matches_sql("stored", "box_mapping", "box_positions")}) GROUP BY ALL
)
SELECT aggregate_name, coalesce(total, 0) AS script_total, coalesce(amount, 0) AS mapping_total,
    script_total - mapping_total AS difference
FROM last_scripts LEFT JOIN figures USING (entry_id) LEFT JOIN today USING (aggregate_name)
WHERE runs
"""

STALE_VALUES = f"""
WITH {_SCRIPTS},
{_STORED_CODES},
boxes AS (FROM stored JOIN box_mapping USING (boxc)),
mapped AS ({format_per_column("SELECT aggregate_name, '{0}', {0} FROM boxes", COLUMNS, " UNION ")}),
tested AS (
    SELECT aggregate_name, column_name, tested_value AS filter_value
    FROM tests SEMI JOIN (FROM last_scripts WHERE equation.box_codes IS NOT NULL) USING (entry_id)
)
SELECT *, 'SCRIPT' AS only_in FROM (FROM tested EXCEPT FROM mapped)
UNION ALL
SELECT *, 'MAPPING' FROM (FROM mapped EXCEPT FROM tested)
"""

CATALOG_REGISTRY = rf"""
WITH seen AS (
    SELECT aggregate_names AS aggregate_name, run_no, arg_max_null(equations, row_id) AS equation
    FROM equation_list, (VALUES (1), (2)) runs(run_no)
    WHERE aggregate_names IS NOT NULL AND (run_no = 2 OR epoch_us(uploaded_at) < epoch_us(TIMESTAMP '2025-07-01'))
    GROUP BY ALL
),
added AS (
    SELECT aggregate_name, min(run_no) AS run_no, arg_min(equation, run_no) AS equation
    FROM seen ANTI JOIN script_registry USING (aggregate_name)
    WHERE NOT regexp_matches(equation, '[*/-]')
    GROUP BY aggregate_name
),
conditions AS (
    SELECT aggregate_name, concat_ws(' AND ', {SCRIPT_GROUPS}) AS text
    FROM (SELECT aggregate_name, unnest({BOX_CODES_SQL.format("equation")}) AS boxc FROM added) JOIN box_mapping USING (boxc)
    GROUP BY aggregate_name
)
SELECT aggregate_name, 0 AS run_no, equation.original_equation, sql_query FROM script_registry
UNION ALL
SELECT aggregate_name, run_no, equation,
    'SELECT SUM(sum_numeric_position) FROM stats.positions WHERE ' || replace(text, '\', '\\') || ';'
FROM added LEFT JOIN conditions USING (aggregate_name)
"""

IMPORT_REQUESTS = """
WITH names AS (
    SELECT aggregate_name, max(entry_id) FILTER (sql_query IS NOT NULL) AS entry_id,
        arg_max(sql_query, entry_id) AS text
    FROM script_registry WHERE aggregate_name IS NOT NULL GROUP BY aggregate_name
),
judged AS (
    SELECT *, CASE WHEN text IS NULL THEN 'NO_SCRIPT'
        WHEN aggregate_name IN ('', '.', '..') OR contains(aggregate_name, '/') THEN 'BAD_NAME' ELSE 'OK' END AS status
    FROM names
),
requests AS (
    SELECT aggregate_name, '/Workspace/Shared/Aggregate Scripts/' || aggregate_name AS path, 'SOURCE' AS format,
        'SQL' AS language, to_base64(encode(text)) AS content, true AS overwrite
    FROM judged WHERE status = 'OK'
)
SELECT * EXCLUDE (text) FROM judged LEFT JOIN requests USING (aggregate_name)
"""
