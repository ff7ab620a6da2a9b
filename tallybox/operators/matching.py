"""Match positions against many filters in a single join.

Evaluating every filter against every signature is quadratic. Enumerating all combinations a filter allows
is exponential: a few hundred boxes allow hundreds of millions. Instead, only the combinations on a *route*
(a small subset of the columns) become equi-join keys, and the remaining columns are checked after the
join. The choice of route affects performance, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallybox.operators.filters import (
    DIGEST_COLUMNS,
    compute_digest,
    get_filter_columns,
)
from tallybox.operators.keyed import salted_join
from tallybox.session import checkpoint
from tallybox.sizing import can_broadcast, estimate_row_bytes
from tallybox.skew import SALT, KeySalter, skew_aware_join, estimate_task_count
from tallybox.vocabulary import BOX, DIMENSIONS, SHEET, TEMPLATE_DIMENSIONS

Route = tuple[str, ...]

# A stored script may omit any column, so each column must be usable as the only join key.
_SINGLE_COLUMN_ROUTES = [(column,) for column in DIMENSIONS]

# Each filter uses the first route it fits. Coarse routes produce about one join key per filter; fine routes
# produce more keys, but far fewer filters share each one. mcy and cps have the highest cardinality.
COARSE_ROUTES = [(SHEET,), (BOX,), *_SINGLE_COLUMN_ROUTES[1:]]
FINE_ROUTES = [
    (BOX,),
    TEMPLATE_DIMENSIONS,
    (SHEET, "mcy", "cps"),
    *_SINGLE_COLUMN_ROUTES,
]

# A join key shared by more filters than this is considered a hot key.
MAX_FILTERS_PER_KEY = 1000

# Maximum number of join keys a filter may generate per value of its route's first column.
KEYS_PER_VALUE = 16

# Filters per salt bucket of a hot key. Detail rows are numerous, so they use larger buckets to limit replication.
_FILTERS_PER_SALT = 16
_FILTERS_PER_DETAIL_SALT = 512

_JOIN_KEY = ["_hash", "_route"]

# Columns that replace the signature in the results of :meth:`FilterMatcher.digested`.
DIGEST_KEY = [*DIGEST_COLUMNS, SALT]


class FilterMatcher:
    """Match any number of positions against filters that are checkpointed and profiled once.

    Coarse routes are used unless they produce a hot key, in which case fine routes are used. Filters are
    broadcast if their measured size is small enough. Otherwise they are shuffled with the positions, and
    keys that are skewed on either side are salted.
    """

    def __init__(self, filters: DataFrame):
        checkpointed = checkpoint(filters)
        self._columns = get_filter_columns(checkpointed)
        # Box filters always restrict the sheet, so skip generating expressions for the other routes.
        is_sheet_nullable = checkpointed.schema["allowed"].dataType[SHEET].nullable
        routes, subfilters, stats = self._routed(
            checkpointed, COARSE_ROUTES if is_sheet_nullable else COARSE_ROUTES[:1]
        )
        self.is_crowded = stats.most_filters > MAX_FILTERS_PER_KEY
        if self.is_crowded:
            routes, subfilters, stats = self._routed(checkpointed, FINE_ROUTES)
        self._routes_taken = {
            index: routes[index] for index in sorted(stats.routes) or [0]
        }
        self._parts = subfilters
        self._is_small = can_broadcast(filters.sparkSession, stats.n_bytes)

    def match(self, rows: DataFrame, detailed: bool = False) -> DataFrame:
        """Return each matching (filter, row) pair once, with the remaining columns of both.

        Set ``detailed`` when a signature may have many rows. If the filters are also skewed, they are
        evaluated on the distinct signatures only, and the matches are joined back to the rows.
        """
        if not (detailed and self.is_crowded):
            return self._passing(rows)
        # Put the hash first in the join keys because Spark sorts numbers much faster than structs.
        hashed = rows.withColumn("_signature_hash", F.xxhash64("signature"))
        join_keys = ["_signature_hash", "signature"]
        matches = checkpoint(self._passing(hashed.select(join_keys).distinct()))
        return salted_join(hashed, matches, join_keys, _FILTERS_PER_DETAIL_SALT).drop(
            "_signature_hash"
        )

    def digested(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows and the matching (filter, signature) pairs, for inputs with very many rows per signature.

        Both results have :data:`DIGEST_KEY` in place of the signature. The rows are repartitioned by that key,
        with hot signatures salted, so a subsequent aggregation and join need no further shuffle.
        """
        digest = compute_digest(F.col("signature"))
        counts = checkpoint(rows.groupBy("signature").count()).select("*", *digest)
        matches = checkpoint(self._passing(counts.drop("count")).drop("signature"))
        salter = KeySalter(counts, DIGEST_COLUMNS, "count")
        digest_rows = rows.select("*", *digest).drop("signature")
        n_tasks = estimate_task_count(
            rows.sparkSession, counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
        )
        salted_rows = salter.dealt(digest_rows, F.struct(*digest_rows.columns))
        return salted_rows.repartition(n_tasks, *DIGEST_KEY), salter.repeated(matches)

    def match_digested(self, rows: DataFrame, matches: DataFrame) -> DataFrame:
        """Like :meth:`match`, but for DataFrames derived from the two results of :meth:`digested`."""
        if self.is_crowded:
            return salted_join(rows, matches, DIGEST_KEY, _FILTERS_PER_DETAIL_SALT)
        return rows.join(matches.hint("merge"), DIGEST_KEY)

    def _passing(self, rows: DataFrame) -> DataFrame:
        key_exprs = [
            f"struct({index} AS _route, {_hash_sql(route, 'signature.{}')} AS _hash)"
            for index, route in self._routes_taken.items()
        ]
        predicates = [
            f"array_contains(allowed.{column}, signature.{column}) IS NOT FALSE"
            for column in self._columns
        ]
        candidates = self._with_parts(
            rows.selectExpr("*", f"inline(array({', '.join(key_exprs)}))")
        )
        return candidates.filter(" AND ".join(predicates)).drop(*_JOIN_KEY, "allowed")

    def _with_parts(self, keyed_rows: DataFrame) -> DataFrame:
        if self._is_small:
            return keyed_rows.join(F.broadcast(self._parts), _JOIN_KEY)
        if self.is_crowded:
            return salted_join(keyed_rows, self._parts, _JOIN_KEY, _FILTERS_PER_SALT)
        return skew_aware_join(keyed_rows, self._parts, _JOIN_KEY)

    def _routed(
        self, filters: DataFrame, candidate_routes: Sequence[Route]
    ) -> tuple[list[Route], DataFrame, Row]:
        """Return the usable routes, the filters split along them, and skew and size statistics for the join."""
        routes = [
            route for route in candidate_routes if set(route) <= set(self._columns)
        ]
        subfilters = _split_filters(filters, routes)
        key_stats = subfilters.groupBy(_JOIN_KEY).agg(
            F.count("*").alias("n"),
            F.sum(estimate_row_bytes(subfilters)).alias("bytes"),
        )
        stats = key_stats.selectExpr(
            "coalesce(max(n), 0) AS most_filters",
            "coalesce(sum(bytes), 0) AS n_bytes",
            "collect_set(_route) AS routes",
        )
        return routes, subfilters, stats.first()


def _split_filters(filters: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Split each filter into disjoint subfilters that allow a single value in each column of its route.

    Hash collisions are harmless because the subfilters are disjoint and fully evaluated after the join.
    """
    route_cases = " ".join(
        f"WHEN {_fits_route_sql(route)} THEN {index}"
        for index, route in enumerate(routes)
    )
    explode_exprs, allowed_fields = [], []
    for column in get_filter_columns(filters):
        on_route = " OR ".join(
            f"_route = {index}" for index, route in enumerate(routes) if column in route
        )
        if on_route:
            explode_exprs.append(
                f"explode(IF({on_route}, allowed.{column}, array(NULL))) AS _{column}"
            )
        allowed_expr = (
            f"IF({on_route}, array(_{column}), allowed.{column})"
            if on_route
            else f"allowed.{column}"
        )
        allowed_fields.append(f"{allowed_expr} AS {column}")
    subfilters = filters.selectExpr(
        "*", f"CASE {route_cases} END AS _route"
    ).selectExpr("*", *explode_exprs)
    return subfilters.selectExpr(
        *[column for column in filters.columns if column != "allowed"],
        "_route",
        f"array({', '.join(_hash_sql(route, '_{}') for route in routes)})[_route] AS _hash",
        f"struct({', '.join(allowed_fields)}) AS allowed",
    )


def _fits_route_sql(route: Route) -> str:
    """Build a SQL predicate checking that a filter restricts every route column, within :data:`KEYS_PER_VALUE`."""
    combinations = " * ".join(
        ["1D", *(f"array_size(allowed.{column})" for column in route[1:])]
    )
    return f"allowed.{route[0]} IS NOT NULL AND {combinations} <= {KEYS_PER_VALUE}"


def _hash_sql(route: Route, value: str) -> str:
    return f"xxhash64({', '.join(map(value.format, route))})"
