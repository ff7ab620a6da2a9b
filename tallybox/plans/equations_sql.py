"""DuckDB reference SQL for the equation queries."""

from tallybox.plans.inputs_sql import AGGREGATES, BOX_CODES_SQL, DEPENDENCIES

PARSED_EQUATIONS = f"""
SELECT row_id, aggregate_names AS aggregate_name, equations AS original_equation,
    [sign FOR sign IN ['*', '+', '-', '/'] IF contains(equations, sign)] AS operators,
    {BOX_CODES_SQL.format("equations")} AS box_codes,
    'summation' AS execution_order
FROM equation_list
"""

CURRENT_EQUATIONS = f"""
WITH {AGGREGATES}
SELECT aggregate_name, a.row_id, a.uploaded_at, equation,
    count(*) - 1 AS n_superseded,
    count(*) FILTER (equations IS DISTINCT FROM equation) AS n_conflicting
FROM aggregates a JOIN equation_list ON aggregate_names = aggregate_name
GROUP BY ALL
"""

EQUATION_CATEGORIES = r"""
SELECT row_id, aggregate_names AS aggregate_name,
    CASE regexp_matches(equations, '[*/-]') WHEN true THEN 'medium' WHEN false THEN 'simple' END AS category,
    translate(equations, '()[]{}', '') <> equations AS has_brackets,
    CASE WHEN equations LIKE '%BSOC%' THEN ['BSOC', 'BKSX'] WHEN equations LIKE '%HSBB%' THEN ['HSBB']
        WHEN equations IS NOT NULL THEN [] END AS bank_groups
FROM equation_list
"""

DECLUTTERED_EQUATIONS = r"""
SELECT row_id,
    trim(regexp_replace(equations, '[ \t\r\n]+', ' ', 'g'), ' ') AS clean_equation,
    trim(regexp_replace(clean_equation, '^[^(\[{]*[(\[{](.*)[)\]}][^)\]}]*$', '\1'), ' ') AS inner_text
FROM equation_list
"""

EQUATION_REVISIONS = f"""
WITH versions AS (
    SELECT row_id, aggregate_names AS aggregate_name, (row_number() OVER w)::INT AS revision,
        uploaded_at AS valid_from, lead(uploaded_at) OVER w AS valid_to,
        list_distinct({BOX_CODES_SQL.format("equations")}) AS codes,
        list_distinct({BOX_CODES_SQL.format("lag(equations) OVER w")}) AS earlier
    FROM equation_list
    WHERE aggregate_names IS NOT NULL
    WINDOW w AS (PARTITION BY aggregate_names ORDER BY row_id)
)
SELECT * EXCLUDE (codes, earlier),
    list_sort([code FOR code IN codes IF NOT list_contains(earlier, code)]) AS added,
    list_sort([code FOR code IN earlier IF NOT list_contains(codes, code)]) AS removed
FROM versions
"""

DUPLICATE_DEFINITIONS = f"""
WITH {AGGREGATES}
SELECT aggregate_name, scope, min(aggregate_name) OVER w AS canonical_name, count(*) OVER w AS group_size,
    len(codes)::INT AS n_codes
FROM sums
WHERE len(codes) > 0
WINDOW w AS (PARTITION BY scope, codes)
QUALIFY group_size > 1
"""

OVERLAPPING_AGGREGATES = f"""
WITH {AGGREGATES},
boxes AS (
    SELECT aggregate_name, boxc, count(*) OVER (PARTITION BY aggregate_name) AS size
    FROM named SEMI JOIN box_mapping USING (boxc)
)
SELECT a.aggregate_name AS name_a, b.aggregate_name AS name_b, count(*)::INT AS n_shared,
    (a.size + b.size - count(*))::INT AS n_union,
    CASE n_shared WHEN n_union THEN 'EQUAL' WHEN a.size THEN 'A_IN_B' WHEN b.size THEN 'B_IN_A' ELSE 'OVERLAP' END
        AS relation
FROM boxes a JOIN boxes b ON a.boxc = b.boxc AND a.aggregate_name < b.aggregate_name
GROUP BY name_a, name_b, a.size, b.size
HAVING 2 * n_shared >= n_union
"""

FLATTENED_AGGREGATES = f"""
WITH RECURSIVE {AGGREGATES},{DEPENDENCIES},
longest AS (SELECT max(n) AS steps FROM (SELECT count(*) AS n FROM reaches GROUP BY aggregate_name)),
walks AS (
    SELECT aggregate_name, aggregate_name AS target, 0 AS depth FROM sums
    UNION
    SELECT w.aggregate_name, e.target, depth + 1
    FROM walks w JOIN edges e ON w.target = e.aggregate_name
    WHERE depth < (FROM longest)
)
SELECT w.aggregate_name, boxc, min(depth) AS depth
FROM walks w JOIN own_codes o ON w.target = o.aggregate_name
GROUP BY ALL
"""

EXECUTION_ORDER = f"""
WITH RECURSIVE {AGGREGATES},{DEPENDENCIES},
heights AS (
    SELECT aggregate_name, 0 AS height FROM sums ANTI JOIN circular USING (aggregate_name)
    UNION
    SELECT e.aggregate_name, height + 1
    FROM heights h JOIN edges e ON e.target = h.aggregate_name
    WHERE e.aggregate_name NOT IN (FROM circular)
)
SELECT aggregate_name,
    (SELECT count(*)::INT FROM edges e WHERE e.aggregate_name = s.aggregate_name) AS n_references,
    CASE WHEN aggregate_name IN (FROM on_circle) THEN 'CYCLE' WHEN aggregate_name IN (FROM circular) THEN 'BLOCKED'
        ELSE 'OK' END AS status,
    (SELECT max(height) FROM heights h WHERE h.aggregate_name = s.aggregate_name) AS level
FROM sums s
"""
