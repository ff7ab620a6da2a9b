"""DuckDB reference SQL for the mapping queries."""

from tallybox.plans.inputs_sql import (
    AGGREGATES,
    BARE_VALUE_SQL,
    DIMENSIONS,
    format_per_column,
)

_CODED_DIMENSIONS = DIMENSIONS[4:]

BOX_DIMENSIONS = f"""
WITH {AGGREGATES}
SELECT * FROM (SELECT aggregate_name, unnest(codes) AS boxc FROM aggregates) JOIN box_mapping USING (boxc)
"""

CLEAN_MAPPING = f"SELECT boxc, {format_per_column(BARE_VALUE_SQL + ' AS {0}', DIMENSIONS)} FROM box_mapping"

DIMENSION_PROFILE = f"""
WITH {AGGREGATES},
cells AS ({format_per_column("SELECT boxc, '{0}' AS dimension, {0} AS v FROM bare_mapping", ("table_c", *_CODED_DIMENSIONS), " UNION ALL ")})
SELECT aggregate_name, dimension, count(DISTINCT v)::INT AS n_distinct,
    list_sort(list_distinct(list(v))) AS bare_values, bool_or(v IS NULL) AS has_null,
    CASE WHEN min(v) = max(v) THEN min(v) END AS single_value
FROM named JOIN cells USING (boxc)
GROUP BY aggregate_name, dimension
"""

CODE_LABELS = f"""
WITH both_tables AS (
    SELECT true AS mapped, {format_per_column("{0}", _CODED_DIMENSIONS)} FROM box_mapping
    UNION ALL
    SELECT false, {format_per_column("{0}", _CODED_DIMENSIONS)} FROM box_positions
),
spellings AS (
    SELECT dimension, {BARE_VALUE_SQL.format("v")} AS code, regexp_extract(v, '(?s)^[^(]*[(](.*)[)][^)]*$', 1) AS label,
        count(*) FILTER (mapped) AS n_mapping_rows, count(*) FILTER (NOT mapped) AS n_positions
    FROM (UNPIVOT both_tables ON {format_per_column("{0}", _CODED_DIMENSIONS)} INTO NAME dimension VALUE v)
    GROUP BY ALL
)
SELECT *, label <> '' AND 1 = row_number() OVER (
    PARTITION BY dimension, code ORDER BY label = '', n_mapping_rows DESC, n_positions DESC, label
) AS preferred
FROM spellings
"""

_NAME_IF_CODES_DIFFER = (
    "CASE WHEN count(DISTINCT [" + BARE_VALUE_SQL + "]) > 1 THEN '{0}' END"
)

MAPPING_CONFLICTS = f"""
WITH boxes AS (
    SELECT boxc, count(*) AS n_rows, count(DISTINCT [{format_per_column("{0}", DIMENSIONS)}]) AS n_spellings,
        list_sort(list_distinct([{format_per_column(_NAME_IF_CODES_DIFFER, DIMENSIONS)}])) AS conflicting
    FROM box_mapping
    WHERE boxc IS NOT NULL
    GROUP BY boxc
)
SELECT boxc, n_rows,
    CASE WHEN n_spellings = 1 THEN 'REPEAT' WHEN len(conflicting) = 0 THEN 'LABEL' ELSE 'CONFLICT' END AS kind,
    conflicting
FROM boxes
WHERE n_rows > 1
"""

INDISTINCT_BOXES = f"""
SELECT table_c, met, mcy, bas, cud, cps, rcp, rpr, mcb,
    list_sort(list(DISTINCT boxc)) AS boxes, count(DISTINCT boxc)::INT AS n_boxes
FROM ({CLEAN_MAPPING})
WHERE boxc IS NOT NULL
GROUP BY ALL
HAVING n_boxes > 1
"""

BOX_USAGE = f"""
WITH {AGGREGATES},
uses AS (
    SELECT unnest(codes) AS boxc, 'named' AS kind FROM aggregates
    UNION ALL SELECT boxc, 'mapped' FROM box_mapping
    UNION ALL SELECT boxc, 'reported' FROM box_positions
)
SELECT boxc, count(*) FILTER (kind = 'named') AS n_aggregates, count(*) FILTER (kind = 'mapped') AS n_mapping_rows,
    count(*) FILTER (kind = 'reported') AS n_positions,
    CASE 0 WHEN n_mapping_rows THEN 'UNMAPPED' WHEN n_aggregates THEN 'UNUSED' WHEN n_positions THEN 'UNREPORTED'
        ELSE 'OK' END AS status
FROM uses
WHERE boxc IS NOT NULL
GROUP BY boxc
"""

PROPOSED_MAPPING_ROWS = f"""
WITH reported AS (
    SELECT boxc, {format_per_column(BARE_VALUE_SQL + " AS {0}", DIMENSIONS)} FROM box_positions ANTI JOIN box_mapping USING (boxc)
    WHERE boxc IS NOT NULL
)
SELECT * EXCLUDE (n), (sum(n) OVER (PARTITION BY boxc))::BIGINT AS n_positions, n / n_positions AS support
FROM (SELECT *, count(*) AS n FROM reported GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY boxc ORDER BY n DESC, {format_per_column("{0} DESC NULLS LAST", DIMENSIONS)}) = 1
"""
