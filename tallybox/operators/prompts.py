"""Prompts that ask a chat model for lookups and scripts.

A *request* consists of an aggregate's ``aggregate_name`` and ``equation``, the prompt ``stage``,
and a ``brief``: one line of JSON with all the context the model needs for that aggregate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybox.functions.equations import (
    extract_distinct_codes,
    is_medium,
    parse_equation,
)
from tallybox.functions.grammar import is_factor_chain, extract_scoped_codes
from tallybox.operators.keyed import null_safe_join
from tallybox.operators.replies import FINAL_STAGE, LOOKUP_STAGE, MEDIUM_STAGE
from tallybox.vocabulary import (
    AMOUNT,
    BANK_SCOPES,
    BOX,
    MAPPING_COLUMNS,
    MAPPING_TABLE,
    NAME,
    POSITION_TABLE,
    TEMPLATE_DIMENSIONS,
)

# Increment whenever the instructions or the ``brief`` format change.
PROMPT_VERSION = 1

_FORMAT_INSTRUCTIONS = (
    "Each line of the message describes one aggregate in JSON. Answer with exactly one Spark SQL statement "
    "per line, in the same order, each ending in a semicolon, and with nothing else. Put text in single "
    "quotes and double any apostrophe in it."
)
_BANK_RULES = "; otherwise ".join(
    f"if the equation contains {marker}, keep only bank_group {' or '.join(groups)}"
    for marker, groups in BANK_SCOPES.items()
)
INSTRUCTIONS = {
    LOOKUP_STAGE: (
        f"{_FORMAT_INSTRUCTIONS} The statement fetches the aggregate's box_codes and has the shape "
        f"SELECT * FROM {MAPPING_TABLE} WHERE {BOX} IN ('a', 'b');"
    ),
    FINAL_STAGE: (
        f"{_FORMAT_INSTRUCTIONS} Pool the values that the aggregate's boxes have in each column. Test every column against "
        f"its pool, in the shape SELECT * FROM {POSITION_TABLE} WHERE (x = 'a' OR x = 'b') AND (y IS NULL);"
    ),
    MEDIUM_STAGE: (
        f"{_FORMAT_INSTRUCTIONS} The statement works out the equation as one column named value, null for a zero divisor. "
        f"A factor is the {AMOUNT} in {POSITION_TABLE} of its added boxes less that of its subtracted boxes. "
        f"For a set of boxes, pool their values in each of {', '.join(TEMPLATE_DIMENSIONS)} and compare only "
        "the text before any parenthesis. Within [CountryGroup: G(...)], keep only the countries that "
        f"country_groups(group_name, country) lists under G. Also, {_BANK_RULES}."
    ),
}


def instructions_for(stage: Column) -> Column:
    """Return the prompt instructions for each row's stage."""
    return F.coalesce(
        *[F.when(stage == name, text) for name, text in INSTRUCTIONS.items()]
    )


def build_lookup_requests(current_equations: DataFrame) -> DataFrame:
    """Build a mapping lookup request for each aggregate that has box codes."""
    payload = F.to_json(
        F.struct(NAME, parse_equation(F.col("equation")).alias("equation"))
    )
    with_codes = current_equations.filter(
        F.size(extract_distinct_codes("equation")) > 0
    )
    return with_codes.select(
        NAME, "equation", F.lit(LOOKUP_STAGE).alias("stage"), payload.alias("brief")
    )


def build_script_requests(
    current_equations: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Build a script request for each simple or well-formed medium aggregate with a mapped box."""
    is_medium_equation = is_medium("equation")
    codes = F.when(~is_medium_equation, extract_distinct_codes("equation")).when(
        is_factor_chain("equation"), extract_scoped_codes("equation")[BOX]
    )
    aggregate_boxes = current_equations.select(
        NAME, "equation", F.explode(F.array_distinct(codes)).alias(BOX)
    )
    # Collect each box's distinct values per column. Wrapping them in a struct stops collect_set from dropping nulls.
    distinct_values = [
        F.expr(f"sort_array(collect_set(struct({name})).{name}) AS {name}")
        for name in MAPPING_COLUMNS
    ]
    return (
        null_safe_join(
            aggregate_boxes,
            mapping.groupBy(BOX).agg(F.struct(*distinct_values).alias("box")),
            [BOX],
        )
        .groupBy(NAME, "equation")
        .agg(F.sort_array(F.collect_list("box")).alias("boxes"))
        .select(
            NAME,
            "equation",
            F.when(is_medium_equation, MEDIUM_STAGE)
            .otherwise(FINAL_STAGE)
            .alias("stage"),
            F.to_json(F.struct(NAME, "equation", "boxes")).alias("brief"),
        )
    )


def batch_requests(
    requests: DataFrame,
    n_lanes: int,
    max_entries: int,
    max_characters: int,
    n_rounds: int = 1,
) -> DataFrame:
    """Batch requests into single-stage prompts, with their ``entries``, ``round_no`` and ``lane``.

    Requests are hash-partitioned into rounds and lanes, then batched in name order; ``batch_no`` is unique per
    round. A batch ends at ``max_entries`` or after exceeding ``max_characters``; a ``brief`` is never truncated.
    """
    min_entry_size = max(max_characters // max_entries, 1)
    entry_size = F.greatest(F.length("brief"), F.lit(min_entry_size))
    lane_window = Window.partitionBy("round_no", "lane")
    entry = F.struct(F.struct(NAME, "equation").alias("entry"), "brief")
    batches = (
        requests.withColumn("round_no", F.pmod(F.hash(NAME), F.lit(n_rounds)))
        .withColumn("lane", F.pmod(F.xxhash64(NAME), F.lit(n_lanes)).cast("int"))
        .withColumn(
            "chunk",
            F.floor(
                (
                    F.sum(entry_size).over(lane_window.orderBy("stage", NAME))
                    - entry_size
                )
                / (min_entry_size * max_entries)
            ),
        )
        .groupBy("round_no", "lane", "stage", "chunk")
        .agg(F.sort_array(F.collect_list(entry)).alias("asked"))
    )
    lane_batch_no = (
        F.row_number().over(lane_window.orderBy("stage", "chunk")).cast("bigint")
    )
    return batches.select(
        "round_no",
        "lane",
        ((lane_batch_no - 1) * n_lanes + F.col("lane") + 1).alias("batch_no"),
        "stage",
        F.col("asked.entry").alias("entries"),
        F.array_join("asked.brief", "\n").alias("prompt"),
    )
