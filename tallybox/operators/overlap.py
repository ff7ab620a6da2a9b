"""Duplicate detection, overlap detection and clustering for simple aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.operators.equations import explode_box_codes
from tallybox.operators.graphs import components
from tallybox.operators.keyed import null_safe_join, salted_join
from tallybox.session import checkpoint
from tallybox.vocabulary import BOX, NAME

# Aggregates with identical box sets are paired in blocks of about this size to spread the join across tasks.
_BLOCK_SIZE = 500


def _get_mapped_boxes(aggregates: DataFrame, mapping: DataFrame) -> DataFrame:
    return null_safe_join(
        explode_box_codes(aggregates),
        mapping.select(BOX).distinct(),
        [BOX],
        "left_semi",
    )


def find_duplicates(aggregates: DataFrame) -> DataFrame:
    """Return aggregates with identical codes and scope, along with each group's canonical name."""
    definitions = aggregates.filter(F.size("codes") > 0).select(
        NAME, "scope", F.sort_array("codes").alias("codes")
    )
    duplicate_groups = (
        definitions.groupBy("scope", "codes")
        .agg(F.min(NAME).alias("canonical_name"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return null_safe_join(definitions, duplicate_groups, ["scope", "codes"]).select(
        NAME, "scope", "canonical_name", "group_size", F.size("codes").alias("n_codes")
    )


def cluster_by_shared_boxes(aggregates: DataFrame, mapping: DataFrame) -> DataFrame:
    """Assign each aggregate a ``family``: its connected component in the graph of shared mapped boxes."""
    boxes = checkpoint(_get_mapped_boxes(aggregates, mapping))
    # Linking a box's aggregates to the one with the smallest name connects them with one edge each.
    box_representatives = boxes.groupBy(BOX).agg(F.min(NAME).alias("target"))
    component_labels = components(
        null_safe_join(boxes, box_representatives, [BOX]).select(
            F.col(NAME).alias("source"), "target"
        )
    )
    labeled = (
        aggregates.join(component_labels.withColumnRenamed("node", NAME), NAME, "left")
        .join(
            box_representatives.groupBy(F.col("target").alias(NAME)).count(),
            NAME,
            "left",
        )
        .select(
            NAME,
            F.coalesce("leader", NAME).alias("leader"),
            F.zeroifnull("count").alias("n_used_first"),
        )
    )
    summaries = labeled.groupBy("leader").agg(
        F.min(NAME).alias("family"),
        F.count("*").alias("n_aggregates"),
        F.sum("n_used_first").alias("n_boxes"),
    )
    return null_safe_join(labeled.select(NAME, "leader"), summaries, ["leader"]).drop(
        "leader"
    )


def find_overlaps(aggregates: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return all pairs of aggregates whose mapped box sets have a Jaccard similarity of at least 0.5.

    Box sets are deduplicated before comparison, using the smallest aggregate name as ``set_id``.
    """
    boxes = _get_mapped_boxes(aggregates, mapping)
    rarest_first = F.sort_array(F.collect_list(F.struct("count", BOX)))[BOX].alias(
        "boxes"
    )
    box_sets = checkpoint(
        null_safe_join(boxes, boxes.groupBy(BOX).count(), [BOX])
        .groupBy(NAME)
        .agg(rarest_first)
    )
    distinct_sets = box_sets.groupBy("boxes").agg(
        F.min(NAME).alias("set_id"), F.count("*").alias("n_names")
    )

    self_pairs = distinct_sets.filter("n_names > 1").selectExpr(
        "set_id AS set_id_x", "set_id AS set_id_y"
    )
    pairs = _find_candidate_pairs(distinct_sets).unionByName(self_pairs)
    for side in "xy":
        pairs = pairs.join(_suffix_columns(distinct_sets, side), f"set_id_{side}")
    pairs = (
        pairs.withColumns({"size_x": F.size("boxes_x"), "size_y": F.size("boxes_y")})
        .withColumn("n_shared", F.size(F.array_intersect("boxes_x", "boxes_y")))
        .withColumn("n_union", F.expr("size_x + size_y - n_shared"))
        .filter("2 * n_shared >= n_union")
    )

    block = F.pmod(F.xxhash64(NAME), _n_blocks("n_names")).alias("block")
    names = null_safe_join(box_sets, distinct_sets, ["boxes"]).select(
        "set_id", block, F.col(NAME).alias("name")
    )
    for side in "xy":
        block_ids = F.explode(F.sequence(F.lit(0), _n_blocks(f"n_names_{side}") - 1))
        pairs = pairs.withColumn(f"block_{side}", block_ids)
        pairs = pairs.join(
            _suffix_columns(names, side), [f"set_id_{side}", f"block_{side}"]
        )
    return _format_overlap_pairs(
        pairs.filter("set_id_x <> set_id_y OR name_x < name_y")
    )


def _suffix_columns(rows: DataFrame, side: str) -> DataFrame:
    return rows.toDF(*[f"{column}_{side}" for column in rows.columns])


def _n_blocks(count_column: str) -> Column:
    return F.ceil(F.col(count_column) / _BLOCK_SIZE)


def _find_candidate_pairs(distinct_sets: DataFrame) -> DataFrame:
    """Find pairs of distinct sets that may reach a Jaccard similarity of 0.5 (prefix filtering, no false negatives).

    A qualifying pair shares at least a third of its combined size, so at least two thirds of the smaller set
    and half of the larger. Its rarest shared box is therefore in the first third of the smaller set and the
    first half of the larger. Very frequent boxes sort last, so they generate no candidates beyond those prefixes.
    """
    exploded = distinct_sets.select(
        "set_id",
        F.size("boxes").alias("size"),
        F.posexplode("boxes").alias("place", BOX),
    )
    smaller_prefixes = _suffix_columns(
        exploded.filter("3 * place <= size"), "x"
    ).withColumnRenamed(f"{BOX}_x", BOX)
    larger_prefixes = _suffix_columns(
        exploded.filter("2 * place <= size"), "y"
    ).withColumnRenamed(f"{BOX}_y", BOX)
    return (
        salted_join(smaller_prefixes, larger_prefixes, [BOX], _BLOCK_SIZE)
        .filter("size_x < size_y OR (size_x = size_y AND set_id_x < set_id_y)")
        .filter("3 * least(size_x - place_x, size_y - place_y) >= size_x + size_y")
        .select("set_id_x", "set_id_y")
        .distinct()
    )


def _format_overlap_pairs(pairs: DataFrame) -> DataFrame:
    sides = [
        F.struct(
            F.col(f"name_{side}").alias("name"), F.col(f"size_{side}").alias("size")
        )
        for side in "xy"
    ]
    n_shared = F.col("n_shared")
    relation = (
        F.when(n_shared == F.col("n_union"), "EQUAL")
        .when(n_shared == F.col("a.size"), "A_IN_B")
        .when(n_shared == F.col("b.size"), "B_IN_A")
        .otherwise("OVERLAP")
    )
    return pairs.withColumns({"a": F.least(*sides), "b": F.greatest(*sides)}).select(
        *[F.col(f"{suffix}.name").alias(f"name_{suffix}") for suffix in "ab"],
        "n_shared",
        "n_union",
        relation.alias("relation"),
    )
