"""Reporting, validation and profiling of the reported positions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybox.functions.dates import utc_date
from tallybox.functions.text import bare_value, identifier
from tallybox.operators.filters import FULL_WITHOUT_LABELS, get_box_signatures
from tallybox.operators.keyed import null_safe_join
from tallybox.session import checkpoint
from tallybox.skew import SALT, KeySalter, balanced_group_by
from tallybox.vocabulary import (
    AMOUNT,
    BOX,
    DIMENSIONS,
    MONEY,
    PERIOD,
    REPORT_COLUMNS,
    SHEET,
    TEMPLATE_DIMENSIONS,
)

# Distinct counts use a HyperLogLog sketch with 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

# The size of the KLL quantile sketch, for a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4096

PROFILED_COLUMNS = ("reporter_id", "country", BOX, *DIMENSIONS)
DEFAULT_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def report(positions: DataFrame) -> DataFrame:
    """Sum positions by period, bank group and template dimension codes, using the report's column names."""
    dimensions = [
        bare_value(name).alias(REPORT_COLUMNS[name].lower())
        for name in TEMPLATE_DIMENSIONS
    ]
    projected = positions.select(PERIOD, "bank_group", *dimensions, AMOUNT)
    measures = F.count("*").alias("n_positions"), F.sum(AMOUNT).cast(MONEY).alias(
        AMOUNT
    )
    return balanced_group_by(projected, projected.drop(AMOUNT).columns, *measures)


def preaggregate_positions(positions: DataFrame) -> DataFrame:
    """Sum amounts to the grain that equations use, reducing the row count without changing their results."""
    dimensions = [bare_value(name).alias(name) for name in TEMPLATE_DIMENSIONS]
    return positions.groupBy(BOX, "bank_group", "country", *dimensions).agg(
        F.sum(AMOUNT).alias(AMOUNT)
    )


def validate_positions(positions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Deduplicate positions, adding ``n_copies`` and the first failed check as ``problem`` (null if valid).

    A first pass counts rows per signature, so only distinct signatures are joined to the mapping. Positions
    are then shuffled once, by signature, with skewed signatures salted by position ID. The join to the
    validation results and the deduplication share that partitioning.
    """
    hash_columns = ["_digest", "_second_digest"]

    def with_signature_hashes(df: DataFrame, signature: Column) -> DataFrame:
        return df.withColumns(
            {name: F.xxhash64(F.lit(name), signature) for name in hash_columns}
        )

    mapped_signatures = get_box_signatures(mapping, FULL_WITHOUT_LABELS).withColumn(
        "fits", F.lit(True)
    )
    reported_signatures = (
        positions.groupBy(BOX, FULL_WITHOUT_LABELS.of_row())
        .count()
        .join(mapped_signatures, [BOX, "signature"], "left")
    )
    known_boxes = (
        mapping.filter(F.isnotnull(BOX))
        .select(BOX, F.lit(True).alias("known"))
        .distinct()
    )
    signature_error = (
        F.when(F.isnull(BOX), "NO_BOX")
        .when(F.isnull("known"), "UNKNOWN_BOX")
        .when(F.isnull("fits"), "OFF_SIGNATURE")
    )
    signature_checks = with_signature_hashes(
        null_safe_join(reported_signatures, known_boxes, [BOX], "left"),
        F.col("signature"),
    )
    signature_checks = checkpoint(
        signature_checks.select(*hash_columns, "count", signature_error.alias("fault"))
    )

    salter = KeySalter(signature_checks, hash_columns, "count")
    salted = salter.dealt(
        with_signature_hashes(positions, FULL_WITHOUT_LABELS.of_row()),
        F.col("position_id"),
    )
    validated = salted.join(
        salter.repeated(signature_checks.drop("count")).hint("merge"),
        [*hash_columns, SALT],
    )
    deduplicated = validated.groupBy(*map(identifier, validated.columns)).agg(
        F.count("*").alias("n_copies")
    )
    problem = F.coalesce(
        "fault",
        F.when(F.isnull(AMOUNT), "NO_AMOUNT").when(F.col("n_copies") > 1, "REPEATED"),
    )
    return deduplicated.select(
        *map(identifier, positions.columns), "n_copies", problem.alias("problem")
    )


def find_missing_returns(positions: DataFrame) -> DataFrame:
    """Find the periods in which a reporter omitted a sheet that it had previously filed.

    ``last_period`` and ``last_total`` come from the most recent prior return, and ``n_missed`` counts the
    periods since. Expected periods are those filed by any reporter; the calendar bounds the size of that list.
    """
    returns = checkpoint(
        positions.dropna(subset=["reporter_id", SHEET, PERIOD])
        .groupBy("reporter_id", SHEET, F.col(PERIOD).alias("last_period"))
        .agg(F.sum(AMOUNT).cast(MONEY).alias("last_total"))
    )
    periods = (
        returns.select("last_period")
        .distinct()
        .agg(F.sort_array(F.collect_list("last_period")))
        .scalar()
    )
    next_period = F.lead("last_period").over(
        Window.partitionBy("reporter_id", SHEET).orderBy("last_period")
    )
    missing_periods = F.expr(
        "filter(periods, period -> period > last_period AND (period < next_period) IS NOT FALSE)"
    )
    return (
        returns.withColumn("next_period", next_period)
        .withColumn("periods", periods)
        .select("*", F.posexplode(missing_periods).alias("index", PERIOD))
        .select(
            "reporter_id",
            SHEET,
            PERIOD,
            "last_period",
            (F.col("index") + 1).alias("n_missed"),
            "last_total",
        )
    )


def count_daily_arrivals(positions: DataFrame, days_allowed: int = 30) -> DataFrame:
    """Count received and late positions and sum the amounts per UTC day and bank group."""
    is_late = F.datediff("received_day", PERIOD) > days_allowed
    return (
        positions.withColumn("received_day", utc_date("received_at"))
        .groupBy("received_day", "bank_group")
        .agg(
            F.count("*").alias("n_positions"),
            F.count_if(is_late).alias("n_late"),
            F.sum(AMOUNT).cast(MONEY).alias("total"),
        )
    )


def estimate_cardinalities(
    positions: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Return the approximate distinct count and exact null count per period and column."""

    def profile_column(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)).alias(
                "n_distinct"
            ),
            F.count_if(F.isnull(name)).alias("n_null"),
        )

    period_profiles = positions.groupBy(PERIOD).agg(
        F.array(*map(profile_column, columns)).alias("profiles")
    )
    return period_profiles.select(PERIOD, F.inline("profiles"))


def compute_amount_ranges(
    positions: DataFrame, quantiles: Mapping[str, float] = DEFAULT_QUANTILES
) -> DataFrame:
    """Return the exact minimum and maximum and the approximate quantiles of the amounts per sheet.

    The sketch stores integer hundredths instead of doubles, so each estimate is an actual reported amount.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col(AMOUNT) * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    sheet_stats = (
        positions.filter(F.isnotnull(AMOUNT))
        .groupBy("table_c")
        .agg(
            F.count("*").alias("n_amounts"),
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
            F.kll_sketch_get_quantile_bigint(
                sketch, F.lit(list(quantiles.values()))
            ).alias("hundredths"),
        )
    )
    estimates = {
        name: (F.col("hundredths")[index].cast("decimal(18,0)") / 100).cast(
            "decimal(18,2)"
        )
        for index, name in enumerate(quantiles)
    }
    return sheet_stats.withColumns(estimates).drop("hundredths")
