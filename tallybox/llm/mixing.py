"""Mix sources to target weights using hash-based sampling.

Each document gets a sample hash derived from its id. A source is repeated for a whole number of epochs,
and documents that hash below its threshold get one extra copy. Thresholds come from histograms of size by
hash bucket, refining only the bucket in which the budget is reached. Documents are never sorted.

Input rows need ``doc_id``, ``source`` and, for planning, a ``size`` in words or tokens.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybox.operators.keyed import with_adjacent_rows, null_safe_join
from tallybox.session import checkpoint
from tallybox.sizing import broadcast_if_small
from tallybox.skew import lookup

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10
_KEY, _PLAN = "_tallybox_source", "_tallybox_plan"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    sources = docs.select("source", F.isnull("source").alias("is_null")).distinct()
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    weight = F.get(F.lit([float(value) for value in cycle]), cycle_index)
    return with_adjacent_rows(sources, [], ["is_null", "source"], ["source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Plan one mix for each budget, given as a multiple of the total size. ``sizes`` is scanned several times.

    Each budget is allocated in proportion to ``weight``. A source is capped at ``max_epochs`` times its size,
    and the excess is redistributed to the others. A null source is treated like any other, a source without
    a positive weight is allocated nothing, and a null or negative size counts as 0.

    Returns one row per ``budget`` and ``source`` with ``n_docs``, ``source_size``, ``target``, ``epochs``,
    ``threshold`` and ``seed``. Each source ends up within half a document of its target, where rows sharing
    an id count as one document. The sample for a smaller budget is a subset of the sample for a larger one.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size")
    hashed_docs = sizes.select("source", size, _sample_hash(F.lit(seed)).alias("draw"))
    totals = hashed_docs.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        null_safe_join(totals, source_weights, ["source"], "left").withColumn(
            "weight", F.expr("greatest(weight, 0)")
        )
    )

    targets = [
        _with_targets(sources, budget, max_epochs) for budget in sorted(set(budgets))
    ]
    allocations = functools.reduce(DataFrame.union, targets).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS missing",
    )
    thresholds = _compute_sampling_thresholds(
        hashed_docs,
        allocations.filter("missing > 0").select("budget", "source", "missing"),
    )
    plan = null_safe_join(allocations, thresholds, ["budget", "source"], "left").fillna(
        {"threshold": 0}
    )
    return checkpoint(plan.drop("weight", "missing").withColumn("seed", F.lit(seed)))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    ``plan`` must contain a single budget. Sources missing from the plan get zero copies.
    """
    plan_struct = F.struct(
        "source_size", "target", "epochs", "threshold", "seed"
    ).alias(_PLAN)
    # Wrap the join key in a struct to make the join null-safe.
    by_source = plan.select(F.struct("source").alias(_KEY), "n_docs", plan_struct)
    joined = lookup(
        docs.withColumn(_KEY, F.struct("source")),
        by_source,
        [_KEY],
        "n_docs",
        F.col("doc_id"),
        "left",
    )
    plan_col = F.col(_PLAN)
    copies = F.zeroifnull(
        plan_col["epochs"]
        + (_sample_hash(plan_col["seed"]) < plan_col["threshold"]).cast("int")
    )
    output_cols = {
        "source_size": plan_col["source_size"],
        "target": plan_col["target"],
        "copies": copies,
    }
    return joined.withColumns(output_cols).drop(_KEY, _PLAN)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Sample and replicate the rows of ``docs`` according to a single-budget ``plan``."""
    with_copies = with_copy_counts(
        docs.select("doc_id", "source", F.struct("*").alias("row")), plan
    )
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _sample_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(seed.cast("bigint"), F.col("doc_id").cast("bigint")),
        64 - _SAMPLE_HASH_BITS,
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit of weight until no more sources hit their cap."""
    size_cap = F.col("source_size") * float(max_epochs)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * size_per_weight >= size_cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, size_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(F.col("weight") * size_per_weight, size_cap)
            return sources.select(
                F.lit(float(budget)).alias("budget"), "*", target.alias("target")
            )
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the hash threshold, per budget and source, that brings the sampled size closest to ``missing``."""
    bucket_window = Window.partitionBy("budget", "source").orderBy("bucket")
    unresolved = remainders.withColumn("prefix", F.lit(0).cast("bigint"))
    resolved = []
    for suffix_bits in range(_SAMPLE_HASH_BITS, 0, -_BUCKET_BITS):
        candidates = hashed_docs.withColumn("prefix", F.shiftright("draw", suffix_bits))
        if resolved:
            candidates = null_safe_join(
                candidates,
                broadcast_if_small(unresolved),
                ["source", "prefix"],
                "left_semi",
            )
        bucket = F.shiftright("draw", suffix_bits - _BUCKET_BITS).alias("bucket")
        histogram = candidates.groupBy("source", "prefix", bucket).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        boundaries = checkpoint(
            null_safe_join(histogram, unresolved, ["source", "prefix"])
            .withColumn(
                "missing",
                F.col("missing") - F.sum("size").over(bucket_window) + F.col("size"),
            )
            .filter("missing >= 0 AND missing < size")
        )
        threshold_expr = "lowest + int(2 * missing >= size) AS threshold"
        resolved.append(
            boundaries.filter("lowest = highest").selectExpr(
                "budget", "source", threshold_expr
            )
        )
        unresolved = boundaries.filter("lowest < highest").selectExpr(
            "budget", "source", "missing", "bucket AS prefix"
        )
        if unresolved.isEmpty():
            break
    return functools.reduce(DataFrame.union, resolved)
