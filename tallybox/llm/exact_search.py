"""Exact top-k inner product search by norm-bucketed retrieval (LEMP: Teflioudi, Gemulla and Mykytiuk, 2015).

The rows of a tile are bucketed by norm and scanned in descending norm order. A query's current k-th best score,
divided by its norm and the bucket's maximum norm, gives the cosine threshold for that bucket. The query terminates
once the threshold exceeds 1. If the threshold is unreachable without the query's largest (focus) coordinates, rows
are pruned by those coordinates, and otherwise by norm. Inner products are computed for the remaining candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybox.llm.batches import distinct
from tallybox.llm.vectors import (
    QUERIES_PER_BLOCK,
    ROWS_PER_BLOCK,
    Hits,
    Vectors,
    search_in_tiles,
)

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_MAX_EXACT_DOUBLE = 2.0**52
# Components are clipped to this magnitude to keep norms finite.
_MAX_COMPONENT = 1e100

# Bounds are widened by this tolerance so that rounding errors never prune a tied row.
_TOLERANCE = 1e-6
_FOCUS_COORDINATES = 8
_SMALLEST_BUCKET, _LARGEST_BUCKET = 32, 512
_MIN_BUCKET_NORM_RATIO = 0.9


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    scale: float = 256,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` rows by inner product per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``. Each component ``x`` is quantised to ``floor(scale * x)``, so
    scores are exact integers, clamped to the int64 range. Ties are broken by ascending id.
    Each query searches all rows of the same dimension, excluding its own id, and returns fewer than ``k`` if fewer
    are eligible. Rows with a null id, a null vector, or a null or non-finite component are ignored.
    Duplicate ids are resolved by keeping the row with the greatest vector.
    """

    def search_tile(tile_queries: Vectors, tile_rows: Vectors) -> Hits:
        return BucketSearch(tile_queries, tile_rows, k, scale).run()

    return search_in_tiles(
        queries, rows, search_tile, k, pa.int64(), rows_per_block, queries_per_block
    )


class _QuantisedVectors:
    """Integer-valued vectors stored as doubles, with their norms and unit directions."""

    def __init__(self, vectors: Vectors, scale: float):
        self.ids = vectors.ids
        self.matrix = np.floor(
            scale * np.clip(vectors.matrix, -_MAX_COMPONENT, _MAX_COMPONENT)
        )
        self.lengths = np.linalg.norm(self.matrix, axis=1)
        self.directions = self.matrix / np.maximum(self.lengths, 1)[:, None]


class BucketSearch:
    """LEMP search over one tile. ``n_verified`` counts the inner products computed."""

    def __init__(self, queries: Vectors, rows: Vectors, k: int, scale: float):
        self.n_verified = 0
        self._queries = _QuantisedVectors(queries, scale)
        self._rows = _QuantisedVectors(rows, scale)
        self._nobody = len(rows.ids)
        self._best_scores = np.full((len(queries.ids), k), _LOWEST)
        self._best_rows = np.full((len(queries.ids), k), self._nobody)
        self._focus = np.argsort(-np.abs(self._queries.directions), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        self._in_focus = np.take_along_axis(
            self._queries.directions, self._focus, axis=1
        )
        self._beyond_focus = _residual_norm(self._in_focus)

    def run(self) -> Hits:
        """Return the top-k rows for each query."""
        for bucket in self._buckets():
            max_scores = (
                self._queries.lengths * self._rows.lengths[bucket[0]] * (1 + _TOLERANCE)
            )
            active = np.flatnonzero(max_scores >= self._best_scores[:, -1])
            if not len(active):
                break
            min_cosines = self._best_scores[active, -1] / np.maximum(
                max_scores[active], 1
            )
            use_coordinates = min_cosines > self._beyond_focus[active]
            self._prune_by_coordinates(
                active[use_coordinates], bucket, min_cosines[use_coordinates]
            )
            self._prune_by_length(active[~use_coordinates], bucket)
        queries, ranks = np.nonzero(self._best_rows != self._nobody)
        return Hits(
            queries, self._best_rows[queries, ranks], self._best_scores[queries, ranks]
        )

    def _buckets(self) -> Iterator[np.ndarray]:
        """Yield buckets of similar-norm rows by descending norm. Early buckets are small to raise thresholds quickly."""
        order = np.argsort(-self._rows.lengths, kind="stable")
        neg_norms = -self._rows.lengths[order]
        start = 0
        while start < len(order):
            n_similar = (
                np.searchsorted(
                    neg_norms, _MIN_BUCKET_NORM_RATIO * neg_norms[start], side="right"
                )
                - start
            )
            size = max(_SMALLEST_BUCKET, min(n_similar, start, _LARGEST_BUCKET))
            yield order[start : start + size]
            start += size

    def _prune_by_coordinates(
        self, queries: np.ndarray, bucket: np.ndarray, min_cosines: np.ndarray
    ) -> None:
        """Prune rows with a cosine upper bound: exact on the focus coordinates, Cauchy-Schwarz on the rest."""
        if len(queries):
            coordinates = self._rows.directions[bucket].T
            hits = []
            for query, min_cosine in zip(queries, min_cosines):
                focus_coords = coordinates[self._focus[query]]
                upper_bounds = self._in_focus[
                    query
                ] @ focus_coords + self._beyond_focus[query] * _residual_norm(
                    focus_coords.T
                )
                hits.append(
                    self._verified(
                        np.array([query]),
                        bucket[upper_bounds + _TOLERANCE >= min_cosine],
                    )
                )
            self._keep_best(Hits(*map(np.concatenate, zip(*hits))))

    def _prune_by_length(self, queries: np.ndarray, bucket: np.ndarray) -> None:
        """Prune rows by norm, batching verification for queries that need a bucket prefix of similar size."""
        min_norms = self._best_scores[queries, -1] / np.maximum(
            self._queries.lengths[queries] * (1 + _TOLERANCE), 1
        )
        n_candidates = np.searchsorted(
            -self._rows.lengths[bucket], -min_norms, side="right"
        )
        prefix_sizes = -(-n_candidates // _SMALLEST_BUCKET) * _SMALLEST_BUCKET
        for prefix_size in distinct(prefix_sizes):
            self._keep_best(
                self._verified(
                    queries[prefix_sizes == prefix_size], bucket[:prefix_size]
                )
            )

    def _verified(self, queries: np.ndarray, rows: np.ndarray) -> Hits:
        """Return the (query, row) pairs whose exact inner product outranks the query's current k-th best."""
        left = self._queries.matrix[queries]
        right = self._rows.matrix[rows]
        scores = np.clip(left @ right.T, -_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE).astype(
            np.int64
        )
        left_norms = self._queries.lengths[queries]
        right_norms = self._rows.lengths[rows]
        if left_norms.max() * right_norms.max(initial=0) > _MAX_EXACT_DOUBLE:
            for i, j in np.argwhere(
                np.outer(left_norms, right_norms) > _MAX_EXACT_DOUBLE
            ):
                scores[i, j] = min(
                    max(
                        sum(int(a) * int(b) for a, b in zip(left[i], right[j])), _LOWEST
                    ),
                    _HIGHEST,
                )
        self.n_verified += scores.size

        kth_score = self._best_scores[queries, -1:]
        kth_row = self._best_rows[queries, -1:]
        i, j = np.nonzero(
            (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
        )
        ids_differ = self._queries.ids[queries[i]] != self._rows.ids[rows[j]]
        return Hits(
            queries[i][ids_differ], rows[j][ids_differ], scores[i, j][ids_differ]
        )

    def _keep_best(self, hits: Hits) -> None:
        k = self._best_rows.shape[1]
        updated_queries = distinct(hits.queries)
        queries = np.concatenate([hits.queries, np.repeat(updated_queries, k)])
        rows = np.concatenate([hits.rows, self._best_rows[updated_queries].ravel()])
        scores = np.concatenate(
            [hits.scores, self._best_scores[updated_queries].ravel()]
        )
        order = np.lexsort((rows, ~scores, queries))
        top_k = order[
            np.searchsorted(queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self._best_rows[updated_queries], self._best_scores[updated_queries] = (
            rows[top_k],
            scores[top_k],
        )


def _residual_norm(coordinates: np.ndarray) -> np.ndarray:
    """Return the norm of each unit vector after excluding the given coordinates."""
    return np.sqrt(np.maximum(0, 1 - (coordinates * coordinates).sum(axis=1)))
