"""Verify near-duplicate candidates within tasks, without materializing the candidate pairs.

Within a *group*, each *probe* must be compared with every member outside its connected component.
Large groups are split into blocks, and each pair of blocks to compare forms a *tile*, which bounds the
number of documents a task holds regardless of group size. Tiles are processed in two passes: odd
sketches first prune members with no close match, then the full shingle sets verify the rest.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.llm.batches import (
    group_batches_by_key,
    columns,
    buffer_parts,
    lengths_to_offsets,
    concat_ranges,
)
from tallybox.llm.minhash import count_odd_bits
from tallybox.sizing import broadcast_if_small

# Fixed overhead added to each member's shingle count, to bound the number of members per block.
_MEMBER_WEIGHT = 512
_ROWS_PER_BATCH = 10_000
_TILE_KEY = ("group", "low_block", "high_block")


def find_verified_links(
    members: DataFrame,
    profiles: DataFrame,
    percent: int,
    max_odd_bits: float,
    block_shingles: int,
    by_band: bool,
) -> DataFrame:
    """Return enough ``source``/``target`` links to give the same components as comparing all candidate pairs.

    ``members`` has ``group``, ``doc_id``, ``n_shingles``, ``component`` and ``is_probe``; ``profiles`` has the
    ``sketch``, ``bands`` and ``shingles`` of each ``doc_id``. With ``by_band``, groups are LSH buckets and a
    pair is compared only in the bucket of its first matching band.
    """
    sketch_cols = ["sketch", "bands"] if by_band else ["sketch"]
    tiled = _assign_tiles(members, block_shingles)
    filter_fn = functools.partial(
        _filter_candidates, max_odd_bits=max_odd_bits, kept=tiled.columns
    )
    verify_fn = functools.partial(
        _verify_candidates, max_odd_bits=max_odd_bits, percent=percent
    )
    candidates = _partition_by_tile(
        tiled, profiles.select("doc_id", *sketch_cols)
    ).mapInArrow(filter_fn, tiled.schema)
    with_shingles = _partition_by_tile(
        candidates, profiles.select("doc_id", *sketch_cols, "shingles")
    )
    return with_shingles.mapInArrow(verify_fn, "source bigint, target bigint")


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each member to every tile that includes its block. Probe blocks are numbered first.

    Probes in the same block are compared with each other in the tile that pairs it with the next block.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_shingles") + _MEMBER_WEIGHT))
            / block_shingles
        )

    is_probe = F.col("is_probe")
    block_counts = members.groupBy("group").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("passive"),
    )
    n_probe_blocks = F.coalesce("probing", F.lit(1))
    n_passive_blocks = F.coalesce("passive", F.lit(1))
    id_hash = F.xxhash64("doc_id")
    return (
        members.join(
            broadcast_if_small(block_counts.filter("probing > 1 OR passive > 1")),
            "group",
            "left",
        )
        .withColumn(
            "block",
            F.when(is_probe, F.pmod(id_hash, n_probe_blocks)).otherwise(
                n_probe_blocks + F.pmod(id_hash, n_passive_blocks)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    n_probe_blocks
                    + F.when(is_probe, n_passive_blocks).otherwise(0)
                    - 1,
                )
            ),
        )
        .filter("other <> block")
        .selectExpr(
            "group",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
            "block",
            "doc_id",
            "component",
        )
    )


def _partition_by_tile(tiled: DataFrame, profiles: DataFrame) -> DataFrame:
    return (
        tiled.join(profiles, "doc_id")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "doc_id")
    )


class _Tile:
    def __init__(self, batches: Iterator[pa.RecordBatch], max_odd_bits: float):
        self.rows = pa.concat_batches(list(batches))
        self._group, low_block, high_block = (
            self.rows[name][0].as_py() for name in _TILE_KEY
        )
        self.doc_ids, blocks, components = columns(
            self.rows, "doc_id", "block", "component"
        )
        self.components = components.copy()
        self._n_probes = np.count_nonzero(blocks == low_block)
        self._compares_probes = high_block == low_block + 1
        self._max_odd_bits = max_odd_bits

    def plausible_partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with the targets in other components within the sketch distance limit, nearest first."""
        if not self._n_probes:
            return
        sketches = self._matrix("sketch")
        earlier_bands = None
        if "bands" in self.rows.column_names:
            bands = self._matrix("bands")
            earlier_bands = bands[:, : (bands == self._group).any(axis=0).argmax()]
        for probe in range(self._n_probes):
            targets = np.arange(
                probe + 1 if self._compares_probes else self._n_probes, len(self.rows)
            )
            targets = targets[self.components[targets] != self.components[probe]]
            distances = count_odd_bits(sketches[targets], sketches[probe])
            match_indices = np.flatnonzero(distances <= self._max_odd_bits)
            if earlier_bands is not None:
                match_indices = match_indices[
                    (earlier_bands[targets[match_indices]] != earlier_bands[probe]).all(
                        axis=1
                    )
                ]
            if len(match_indices):
                yield probe, targets[
                    match_indices[np.argsort(distances[match_indices], kind="stable")]
                ]

    def _matrix(self, name: str) -> np.ndarray:
        return self.rows[name].flatten().to_numpy().reshape(len(self.rows), -1)


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], max_odd_bits: float, kept: list[str]
) -> Iterator[pa.RecordBatch]:
    def filter_tiles() -> Iterator[pa.RecordBatch]:
        for tile_batches in group_batches_by_key(batches, *_TILE_KEY):
            tile = _Tile(tile_batches, max_odd_bits)
            has_candidate = np.zeros(len(tile.rows), bool)
            for probe, candidates in tile.plausible_partners():
                has_candidate[probe] = has_candidate[candidates] = True
            if has_candidate.any():
                yield tile.rows.select(kept).filter(has_candidate)

    return _coalesce_batches(filter_tiles())


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_odd_bits: float, percent: int
) -> Iterator[pa.RecordBatch]:
    def verify_tiles() -> Iterator[pa.RecordBatch]:
        for tile_batches in group_batches_by_key(batches, *_TILE_KEY):
            tile = _Tile(tile_batches, max_odd_bits)
            if links := list(_find_spanning_links(tile, percent)):
                sources, targets = tile.doc_ids[np.array(links).T]
                yield pa.record_batch({"source": sources, "target": targets})

    return _coalesce_batches(verify_tiles())


def _find_spanning_links(tile: _Tile, percent: int) -> Iterator[tuple[int, int]]:
    """Yield pairs whose exact Jaccard similarity meets the threshold, skipping pairs that are already connected."""
    shingles = tile.rows["shingles"].flatten().to_numpy().view(np.uint64)
    sizes = tile.rows["shingles"].value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    components = tile.components
    for probe, candidates in tile.plausible_partners():
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        chunk_size = 1
        while len(candidates):
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            chunk_shingles = shingles[concat_ranges(offsets[chunk], sizes[chunk])]
            is_shared = (
                probe_shingles[np.searchsorted(probe_shingles[:-1], chunk_shingles)]
                == chunk_shingles
            )
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[chunk])[:-1], dtype=np.int64
            )
            for target in chunk[
                100 * n_shared
                >= percent * (len(probe_shingles) + sizes[chunk] - n_shared)
            ]:
                if components[target] != components[probe]:
                    components[components == components[target]] = components[probe]
                    yield probe, target
            candidates = candidates[components[candidates] != components[probe]]
            chunk_size *= 8


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches to reduce Spark's per-batch overhead, since most tiles produce only a few rows."""
    return map(pa.concat_batches, buffer_parts(batches, _ROWS_PER_BATCH))
