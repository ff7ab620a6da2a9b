"""Approximate top-k inner product search by query-aware collision counting (QALSH: Huang et al., 2015).

An extra coordinate maps all rows of a tile onto a sphere, reducing maximum inner product search to nearest
neighbour search. The index consists of one sorted array per random projection. A row collides with a query
in a projection if it lies in a window centred on the query, and is verified once it reaches the collision
threshold. Virtual rehashing widens the windows with the search radius, reusing the same arrays, until k verified
rows lie within that radius. The number of candidates is never capped.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybox.llm.vectors import (
    QUERIES_PER_BLOCK,
    ROWS_PER_BLOCK,
    Hits,
    Vectors,
    search_in_tiles,
)

# Window half-width, in standard deviations of the projected difference at the search radius.
_WINDOW = 1.6
# Distances on the unit sphere are at most 2, and about 1.41 between unrelated vectors.
_FIRST_RADIUS, _RADIUS_GROWTH = 0.75, 1.2

# Windows cover whole pages of the sorted arrays, so a row's page number and collision count take one byte each.
_PAGES = 256
_MAX_COUNTERS_PER_BATCH = 2**18


class LshConfig(NamedTuple):
    """Locality-sensitive hashing parameters.

    ``miss_probability`` approximately bounds the false negative rate within the search radius, so the expected
    recall is at least ``1 - miss_probability``. More projections (up to 255) leave fewer candidates to verify.
    """

    n_projections: int = 128
    miss_probability: float = 0.03
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    hashing: LshConfig = LshConfig(),
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the approximate top ``k`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``. Every row is indexed. The score is the inner product of
    the original vectors in double precision, with ties broken by ascending id. Each query searches the rows of the
    same dimension, excluding its own id, and returns fewer than ``k`` only if fewer are eligible. Rows with a null
    id, a null vector, or a zero or non-finite norm are ignored. Duplicate ids are resolved by keeping the row
    with the greatest vector.
    """
    if not 1 <= hashing.n_projections <= np.iinfo(np.uint8).max:
        raise ValueError("n_projections must be from 1 to 255")

    def search_tile(tile_queries: Vectors, tile_rows: Vectors) -> Hits:
        query_indices = _valid_norm_indices(tile_queries)
        row_indices = _valid_norm_indices(tile_rows)
        if not len(query_indices) or not len(row_indices):
            return Hits(query_indices[:0], row_indices[:0], np.empty(0))
        index = CollisionIndex(
            Vectors(tile_rows.ids[row_indices], tile_rows.matrix[row_indices]), hashing
        )
        hits = index.search(
            Vectors(
                tile_queries.ids[query_indices], tile_queries.matrix[query_indices]
            ),
            k,
        )
        return Hits(query_indices[hits.queries], row_indices[hits.rows], hits.scores)

    return search_in_tiles(
        queries, rows, search_tile, k, pa.float64(), rows_per_block, queries_per_block
    )


class CollisionIndex:
    """QALSH index for one tile. ``n_verified`` counts the inner products computed across searches."""

    def __init__(self, rows: Vectors, hashing: LshConfig):
        self.n_verified = 0
        self._rows = rows
        norms = np.linalg.norm(rows.matrix, axis=1)
        self._longest = norms.max()
        augmented = np.column_stack(
            [rows.matrix / self._longest, np.sqrt(1 - (norms / self._longest) ** 2)]
        )
        self._directions, self._needed = _generate_projections(
            augmented.shape[1], hashing
        )
        projected = self._directions @ augmented.T
        self._page_starts = np.sort(projected, axis=1)[
            :, np.arange(1, _PAGES) * len(norms) // _PAGES
        ]
        self._pages = self._pages_of(projected)

    def search(self, queries: Vectors, k: int) -> Hits:
        """Return the top ``k`` verified rows for each query."""
        batch_size = max(1, _MAX_COUNTERS_PER_BATCH // len(self._rows.ids))
        results = []
        for start in range(0, len(queries.ids), batch_size):
            results += self._search_together(
                Vectors(*(field[start : start + batch_size] for field in queries)), k
            )
        rows, scores = zip(*results)
        query_indices = np.repeat(np.arange(len(results)), list(map(len, rows)))
        return Hits(query_indices, np.concatenate(rows), np.concatenate(scores))

    def _search_together(
        self, queries: Vectors, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        norms = np.linalg.norm(queries.matrix, axis=1)
        centres = self._directions[:, :-1] @ (queries.matrix / norms[:, None]).T
        max_scores = norms * self._longest
        unseen = queries.ids[:, None] != self._rows.ids
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(norms)
        radii = np.full(len(norms), _FIRST_RADIUS)
        kth_distances = np.full(len(norms), np.inf)

        active = np.arange(len(norms))
        while len(active):
            is_new_candidate = (
                self._collisions(centres[:, active], radii[active]) >= self._needed
            ) & unseen[active]
            unseen[active] &= ~is_new_candidate
            for query, candidates in zip(active, map(np.flatnonzero, is_new_candidate)):
                if len(candidates):
                    top_k[query] = _, scores = self._verify(
                        queries.matrix[query], candidates, *top_k[query], k
                    )
                    if len(scores) == k:
                        kth_distances[query] = math.sqrt(
                            max(0, 2 - 2 * scores[-1] / max_scores[query])
                        )
            active = active[
                (kth_distances[active] > radii[active]) & unseen[active].any(axis=1)
            ]
            radii = np.minimum(radii * _RADIUS_GROWTH, kth_distances)
        return top_k

    def _pages_of(self, projected: np.ndarray) -> np.ndarray:
        pages = [
            np.searchsorted(starts, values, side="right")
            for starts, values in zip(self._page_starts, projected)
        ]
        return np.array(pages, np.uint8)

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each (query, row) pair, count the projections in which the row lies in the query's window."""
        edges = self._pages_of(
            np.hstack([centres - _WINDOW * radii, centres + _WINDOW * radii])
        )
        first_pages, last_pages = np.split(edges[:, :, None], 2, axis=1)
        counts = np.zeros((len(radii), len(self._rows.ids)), np.uint8)
        in_window = np.empty_like(counts)
        for pages, first_page, span in zip(
            self._pages, first_pages, last_pages - first_pages
        ):
            # Pages before the window wrap around to large uint8 values, so one comparison checks both bounds.
            np.subtract(pages, first_page, out=in_window)
            np.less_equal(in_window, span, out=in_window.view(bool))
            counts += in_window
        return counts

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        self.n_verified += len(candidates)
        # Avoid matmul: its rounding depends on row position, and identical vectors must get identical scores.
        scores = np.concatenate(
            [scores, (self._rows.matrix[candidates] * query).sum(axis=1)]
        )
        rows = np.concatenate([rows, candidates])
        top_k = np.lexsort((rows, -scores))[:k]
        return rows[top_k], scores[top_k]


def _valid_norm_indices(vectors: Vectors) -> np.ndarray:
    with np.errstate(over="ignore"):
        norms = np.linalg.norm(vectors.matrix, axis=1)
    return np.flatnonzero((norms > 0) & np.isfinite(norms))


def _generate_projections(dimension: int, hashing: LshConfig) -> tuple[np.ndarray, int]:
    """Return random directions and the collision threshold that gives ``miss_probability`` at the search radius.

    Directions are drawn in orthogonal frames, which gives the collision count much lower variance than independent
    directions. Its distribution is data-independent and is estimated by sampling random difference vectors.
    """
    rng = np.random.default_rng(hashing.seed)
    frame_size = min(dimension, hashing.n_projections)
    frames = np.linalg.qr(
        rng.normal(
            size=(math.ceil(hashing.n_projections / frame_size), dimension, frame_size)
        )
    ).Q
    directions = math.sqrt(dimension) * np.hstack(frames).T[: hashing.n_projections]
    differences = rng.normal(size=(dimension, 4096))
    counts = (
        np.abs(directions @ differences)
        <= _WINDOW * np.linalg.norm(differences, axis=0)
    ).sum(axis=0)
    return directions, int(
        np.quantile(counts, hashing.miss_probability, method="lower")
    )
