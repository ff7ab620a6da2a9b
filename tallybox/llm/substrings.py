"""Exact substring deduplication, using matching statistics against suffix automata of reference shards.

The corpus is matched against itself, and streaming every document through every shard would take quadratic
time. Instead, each window of words gets an anchor that identical windows share, and each recurring anchor is
assigned to one section of one document, its *owner*. The owner's windows with that anchor go into a reference
shard. All other windows with that anchor probe the shard's automaton, which finds the maximal matching spans
word by word.

Probe windows with no match in the shard can only be duplicates of each other. They are reprocessed with the
whole window as the anchor until none remain. Hashes only determine which windows are compared, so the
result is exact.
"""

import functools
import itertools
import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallybox.llm.batches import (
    group_batches_by_key,
    rebatch_by_text_size,
    limit_batches,
)
from tallybox.llm.reference_shards import (
    MATCH_SCHEMA,
    PASSAGE_KEY,
    RUN_SCHEMA,
    SEGMENT_SCHEMA,
    ReferenceShard,
    anchor_runs,
    stretches,
)
from tallybox.llm.words import sanitized_text, word_starts
from tallybox.scratch import Scratch, store
from tallybox.sizing import broadcast_if_small, can_broadcast, get_shuffle_partitions
from tallybox.skew import SALT, KeySalter, salted_lookup

_AUTOMATON_BYTES_PER_WORD = 500
# The low bits of an owner id hold the section index within its document.
_SECTION_BITS = 16
_SECTIONS_PER_SHARD = 8
_KEY, _TAG, _SPANS, _CUT = (
    f"_tallybox_{name}" for name in ("key", "tag", "spans", "cut")
)


class _ShardSizing(NamedTuple):
    window: int
    anchor_words: int
    shard_words: int


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = 100_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Repeats are detected on the original
    input using exact word comparison. Every row is returned with its deduplicated ``text``, original
    ``n_words``, ``n_removed`` and ``removed_spans`` (``start`` and ``stop`` word offsets). Remaining words
    keep their trailing whitespace.

    Null texts stay null, and texts shorter than a window are unchanged. Each row is treated as a document
    regardless of its id, so duplicate rows also count as repeats. ``shard_words`` sets the size of each
    task's automaton, at about 500 bytes per word; it does not affect the result.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    limit_batches(docs.sparkSession)
    keyed = docs.withColumns(
        {_KEY: F.xxhash64("doc_id", "text"), _TAG: F.hash("doc_id", "text")}
    )
    passages = keyed.select(
        F.col(_KEY).alias("key"),
        F.col(_TAG).alias("tag"),
        F.lit(0).alias("start"),
        sanitized_text(),
    )
    spans = _find_repeated_spans(passages, window, shard_words).toDF(_KEY, _TAG, _SPANS)
    cleaned = keyed.join(broadcast_if_small(spans), [_KEY, _TAG], "left").withColumn(
        _CUT, _remove_spans(F.col(_SPANS))
    )
    stats = {
        name: F.col(_CUT)[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    return cleaned.withColumns(
        {"text": F.coalesce(F.col(_CUT)["text"], "text"), **stats}
    ).drop(_KEY, _TAG, _SPANS, _CUT)


def _find_repeated_spans(
    passages: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return ``key``, ``tag`` and the sorted ``spans`` of each document with repeats. Spans may overlap."""
    with Scratch(passages.sparkSession, "repeated-passages") as scratch:
        sizing, span_dfs = _ShardSizing(window, math.ceil(window / 3), shard_words), []
        while not span_dfs or not passages.isEmpty():
            with Scratch(passages.sparkSession, "reference-shards") as round_scratch:
                results = scratch.store(
                    _match_segments(
                        _route_segments(passages, sizing, round_scratch),
                        sizing,
                        round_scratch,
                    )
                )
            span_dfs.append(results.where("text IS NULL"))
            passages, sizing = results.where("text IS NOT NULL").drop(
                "n_words"
            ), sizing._replace(anchor_words=window)
        spans = F.array_sort(F.collect_set(F.struct("start", "n_words"))).alias("spans")
        return store(
            functools.reduce(DataFrame.union, span_dfs)
            .groupBy("key", "tag")
            .agg(spans),
            "repeated-spans",
        )


def _route_segments(
    passages: DataFrame, sizing: _ShardSizing, scratch: Scratch
) -> DataFrame:
    """Return the passage segments with recurring anchors, each with its ``owner`` and ``is_reference`` flag."""
    find_runs = functools.partial(
        anchor_runs, window=sizing.window, anchor_words=sizing.anchor_words
    )
    section_words = math.ceil(sizing.shard_words / _SECTIONS_PER_SHARD)
    section = F.expr(
        f"shiftleft(key, {_SECTION_BITS}) ^ ((start + first) div {section_words})"
    )
    with Scratch(passages.sparkSession, "anchors") as anchor_scratch:
        runs = anchor_scratch.store(passages.mapInArrow(find_runs, RUN_SCHEMA))
        anchors = runs.groupBy("anchor").agg(
            F.min(section).alias("owner"), F.count("*").alias("n_runs")
        )
        recurring = salted_lookup(
            runs,
            anchor_scratch.store(anchors.where("n_runs > 1")),
            ["anchor"],
            "n_runs",
            section,
        )
        run = F.struct(
            "first",
            "n_windows",
            "owner",
            (section == F.col("owner")).alias("is_reference"),
        )
        routes = scratch.store(
            recurring.groupBy(PASSAGE_KEY).agg(
                F.sort_array(F.collect_set(run)).alias("runs")
            )
        )
    extract_segments = functools.partial(stretches, window=sizing.window)
    return scratch.store(
        passages.join(routes, PASSAGE_KEY).mapInArrow(extract_segments, SEGMENT_SCHEMA)
    )


def _match_segments(
    segments: DataFrame, sizing: _ShardSizing, scratch: Scratch
) -> DataFrame:
    """Match each segment against the automaton of its owner's shard.

    If all automata together fit within the broadcast limit, they are broadcast to avoid shuffling the probe
    segments. Otherwise, both sides are shuffled by shard, and hot shards are salted across several tasks.
    """
    spark = segments.sparkSession
    reference_words = (
        segments.where("is_reference").agg(F.zeroifnull(F.sum("n_words"))).first()[0]
    )
    n_shards = max(1, math.ceil(reference_words / sizing.shard_words))

    def assign_shards(n: int) -> DataFrame:
        return segments.withColumn("shard", F.pmod(F.xxhash64("owner"), F.lit(n))).drop(
            "owner"
        )

    if can_broadcast(spark, reference_words * _AUTOMATON_BYTES_PER_WORD):
        return _match_by_broadcast(assign_shards(n_shards), sizing.window)
    sharded = assign_shards(max(n_shards, 2 * get_shuffle_partitions(spark)))
    shard_sizes = scratch.store(
        sharded.groupBy("shard").agg(F.sum("n_words").alias("n_words"))
    )
    return _match_by_shuffle(
        sharded, KeySalter(shard_sizes, ["shard"], "n_words"), sizing.window
    )


def _match_by_broadcast(segments: DataFrame, window: int) -> DataFrame:
    def build_shard(reference: pa.Table) -> pa.Table:
        shard = ReferenceShard(pa.concat_batches(reference.to_batches()), window)
        return pa.table(
            {"shard": reference["shard"][:1], "automaton": [cloudpickle.dumps(shard)]}
        )

    spark = segments.sparkSession
    shards = (
        segments.where("is_reference")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, automaton binary")
    )
    automata = spark.sparkContext.broadcast(dict(shards.collect()))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_shard = functools.cache(
            lambda shard_id: pickle.loads(automata.value[shard_id])
        )
        for batch in rebatch_by_text_size(batches):
            for shard_id in pc.unique(batch["shard"]).to_pylist():
                yield from load_shard(shard_id).findings(
                    batch.filter(pc.equal(batch["shard"], shard_id))
                )

    def find_self_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in itertools.chain.from_iterable(
            batch["shard"].to_pylist() for batch in batches
        ):
            yield pickle.loads(automata.value[shard_id]).inner_findings()

    self_matches = (
        segments.where("is_reference")
        .select("shard")
        .distinct()
        .mapInArrow(find_self_matches, MATCH_SCHEMA)
    )
    return (
        segments.where("NOT is_reference")
        .mapInArrow(match_partition, MATCH_SCHEMA)
        .union(self_matches)
    )


def _match_by_shuffle(segments: DataFrame, salter: KeySalter, window: int) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for salted_group in group_batches_by_key(batches, "shard", SALT):
            sides = group_batches_by_key(salted_group, "is_reference")
            shard = ReferenceShard(pa.concat_batches(list(next(sides))), window)
            yield shard.inner_findings()
            for batch in rebatch_by_text_size(itertools.chain.from_iterable(sides)):
                yield from shard.findings(batch)

    probes = salter.dealt(segments.where("NOT is_reference"), F.struct(*PASSAGE_KEY))
    salted = (
        salter.repeated(segments.where("is_reference"))
        .unionByName(probes)
        .repartition("shard", SALT)
    )
    return salted.sortWithinPartitions(
        "shard", SALT, F.desc("is_reference")
    ).mapInArrow(match_partition, MATCH_SCHEMA)


def _remove_spans(spans: Column) -> Column:
    """Return a struct of the remaining text (null if nothing is removed), word counts and merged spans."""
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed_spans": pa.list_(span_type),
        }
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), span_lists.to_pylist())
        return pa.array(
            [
                _remove_spans_from_text(text.as_py(), spans or [])
                for text, spans in rows
            ],
            result_type,
        )

    # Marked nondeterministic so Spark does not re-evaluate the UDF for each struct field.
    return remove_spans_udf.asNondeterministic()(sanitized_text(), spans)


def _remove_spans_from_text(
    text: bytes, spans: list[dict]
) -> tuple[bytes | None, int, int, list[tuple[int, int]]]:
    byte_offsets = np.append(word_starts(text), len(text))
    merged = []
    for span in spans:
        start, stop = span["start"], span["start"] + span["n_words"]
        if merged and start <= merged[-1][1]:
            start, stop = merged[-1][0], max(stop, merged.pop()[1])
        merged.append((start, stop))
    bounds = [
        0,
        *(byte_offsets[word_index] for span in merged for word_index in span),
        len(text),
    ]
    remaining_text = (
        b"".join(text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2]))
        if merged
        else None
    )
    return (
        remaining_text,
        len(byte_offsets) - 1,
        sum(stop - start for start, stop in merged),
        merged,
    )
