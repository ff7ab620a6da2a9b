"""Cluster near-duplicate documents using MinHash LSH, odd sketches and exact Jaccard similarity.

1. Compute each text's shingle set digest, band keys and odd sketch in a single pass.
2. Deduplicate identical shingle sets, so a large group of copies costs no more than a single text.
3. Bucket documents by band key and compare each with the first document in its bucket,
   which connects almost all near-duplicates in linear time.
4. In buckets that still span several components, compare the remaining cross-component pairs.
   A link is therefore missed only if the pair matches in no band.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybox.llm.batches import (
    rebatch_by_text_size,
    limit_batches,
    to_list_array,
    lengths_to_offsets,
)
from tallybox.llm.link_tiles import find_verified_links
from tallybox.llm.minhash import MinHasher, odd_sketches, shingle_sets
from tallybox.llm.words import select_id_and_text, sanitized_text
from tallybox.operators.graphs import components
from tallybox.scratch import Scratch, store
from tallybox.sizing import broadcast_if_small
from tallybox.skew import lookup


class SimilarityConfig(NamedTuple):
    """Matching settings. Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``block_shingles`` is the size, in shingles, of each of the two blocks a task compares; it does not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    seed: int = 0
    block_shingles: int = 2**19


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    The component id is the minimum id in the connected component, and ``kept`` flags that document. Every
    link is verified against the full sets of 64-bit shingle hashes. The false negative rate is at most
    about 1 in 100,000 for a pair exactly at the threshold, and far lower for more similar pairs.

    Matching ignores ASCII case. A text shorter than a shingle counts as one shingle; a text with no words
    is never linked. Rows sharing an id are treated as one document. A row with a null id is never
    linked and is kept with a null component id. The result is materialized in the shared folder.
    """
    if not 0 < similarity.percent <= 100 or similarity.shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    limit_batches(docs.sparkSession)
    texts = select_id_and_text(docs)
    doc_id = F.col("doc_id")
    hasher = MinHasher(similarity.percent / 100, similarity.seed)
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(
            _compute_sketches(texts, hasher, similarity.shingle_words)
        )
        distinct_sets = scratch.store(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "n_shingles", "sketch", "bands")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
        )
        leaders = scratch.store(
            _cluster_shingle_sets(distinct_sets, texts, hasher, similarity, scratch)
        )
        component_stats = leaders.groupBy("leader").agg(
            F.min("node").alias("least"), F.count("*").alias("n_nodes")
        )
        labelled_nodes = lookup(
            leaders,
            scratch.store(component_stats),
            ["leader"],
            "n_nodes",
            F.col("node"),
        )
        digest_components = (
            distinct_sets.join(
                labelled_nodes.selectExpr("node AS doc_id", "least"), "doc_id", "left"
            )
            .filter("least IS NOT NULL OR n_copies > 1")
            .select("digest", "n_copies", F.coalesce("least", doc_id).alias("least"))
        )
        labelled_docs = lookup(
            sketches,
            scratch.store(digest_components),
            ["digest"],
            "n_copies",
            doc_id,
            "left",
        )
        component_id = F.when(doc_id.isNotNull(), F.coalesce("least", doc_id))
        output_cols = component_id.alias("component_id"), component_id.eqNullSafe(
            doc_id
        ).alias("kept")
        return store(
            labelled_docs.select("doc_id", "n_shingles", *output_cols),
            "near-duplicate-groups",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per group from :func:`near_duplicate_groups`, plus all rows with a null id.

    If several rows share a retained id, the one whose text sorts first is kept. Only ids with rows to drop
    are joined to the texts, so the texts are not shuffled as long as those ids fit the broadcast limit.
    """
    groups = near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = store(
        id_stats.filter("NOT kept OR n_rows > 1"), "near-duplicate-ids"
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )

    def join_ids(ids: DataFrame, how: str) -> DataFrame:
        return rows.filter("doc_id IS NOT NULL").join(
            broadcast_if_small(ids.select("doc_id")), "doc_id", how
        )

    deduplicated = join_ids(duplicate_ids, "left_anti").union(
        rows.filter("doc_id IS NULL")
    )
    if not duplicate_ids.filter("kept").isEmpty():
        duplicate_id_rows = join_ids(
            duplicate_ids.filter("kept"), "left_semi"
        ).withColumn("text", F.col("row.text"))
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id").agg(F.min_by("row", sanitized_text()))
        )
    return deduplicated.select("row.*")


def _compute_sketches(
    texts: DataFrame, hasher: MinHasher, shingle_words: int
) -> DataFrame:
    def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            signatures = hasher.samples(sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "sketch": matrix_to_list_array(odd_sketches(signatures)),
                    "bands": matrix_to_list_array(hasher.band_keys(signatures)),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>, bands array<bigint>",
    )


def _with_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(hashes) for hashes in sets]),
            )
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": digests, "shingles": shingles}
            )

    return texts.mapInArrow(
        shingle_partition, "doc_id bigint, digest binary, shingles array<bigint>"
    )


def _cluster_shingle_sets(
    distinct_sets: DataFrame,
    texts: DataFrame,
    hasher: MinHasher,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the component ``leader`` of each linked ``node``, where a node is the id of a distinct shingle set."""
    banded = distinct_sets.select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n_members")
    )
    candidate_buckets = scratch.store(buckets.filter("n_members > 1"))
    members = scratch.store(
        lookup(banded, candidate_buckets, ["bucket"], "n_members", F.col("doc_id"))
    )

    # Full shingle sets are as large as the texts, so recompute them only for the few candidate documents.
    candidates = texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    profiles = scratch.store(
        _with_shingles(candidates, similarity.shingle_words).join(
            distinct_sets, ["doc_id", "digest"]
        )
    )

    def find_links(groups: DataFrame, by_band: bool) -> DataFrame:
        return find_verified_links(
            groups,
            profiles,
            similarity.percent,
            hasher.max_odd_bits,
            similarity.block_shingles,
            by_band,
        )

    star_groups = members.selectExpr(
        "first AS group",
        "doc_id",
        "n_shingles",
        "doc_id AS component",
        "doc_id = first AS is_probe",
    )
    leaders = components(
        find_links(scratch.store(star_groups.distinct()), by_band=False)
    )
    unresolved = _find_unresolved_buckets(
        members.filter("doc_id <> first"), leaders, scratch
    )
    if unresolved.isEmpty():
        return leaders
    return components(
        find_links(unresolved, by_band=True).union(leaders.select("node", "leader"))
    )


def _find_unresolved_buckets(
    members: DataFrame, leaders: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return members of multi-component buckets, flagging those outside a bucket's largest component as probes."""
    labelled = scratch.store(
        members.join(
            leaders.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).selectExpr(
            "bucket AS group",
            "doc_id",
            "n_shingles",
            "coalesce(leader, doc_id) AS component",
        )
    )
    unresolved_buckets = (
        labelled.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.sum("count").alias("n"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
        .drop("parts")
    )
    unresolved_members = lookup(
        labelled, scratch.store(unresolved_buckets), ["group"], "n", F.col("doc_id")
    )
    return scratch.store(
        unresolved_members.withColumn("is_probe", F.expr("component <> largest")).drop(
            "largest"
        )
    )
