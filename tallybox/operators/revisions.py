"""Point-in-time totals as of the release date, with later revisions broken down by cause."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybox.functions.dates import utc_date
from tallybox.functions.equations import is_medium
from tallybox.operators.equations import select_simple_aggregates
from tallybox.operators.keyed import get_latest_per_key
from tallybox.operators.simple import (
    Selection,
    sum_positions,
    template_keys,
    total_where,
)
from tallybox.session import checkpoint
from tallybox.vocabulary import MONEY, NAME, PERIOD


def compute_release_revisions(
    equations: DataFrame,
    mapping: DataFrame,
    positions: DataFrame,
    days_to_release: int = 31,
) -> DataFrame:
    """Split each simple aggregate's period total into the released total, late-arriving data and definition changes.

    A period is released ``days_to_release`` days after it ends, at midnight UTC. ``released_total`` and ``late_total``
    apply the equation in effect at release to positions received before and after it. ``current_total`` uses the
    current equation, and ``definition_effect`` is the remainder. Both equations must be simple.

    Each equation version is joined to the positions once, regardless of how many periods it was in effect for.
    """
    versions = checkpoint(_get_simple_equation_history(equations))
    release_date = F.date_add(PERIOD, days_to_release)
    is_effective = (F.col("known_on") < release_date) & (
        F.isnull("replaced_on") | (release_date <= F.col("replaced_on"))
    )
    is_current = F.isnull("replaced_on")
    is_on_time = F.col("on_time")

    received_before_release = (utc_date("received_at") < release_date).alias("on_time")
    cells = sum_positions(
        positions.filter(F.isnotnull(PERIOD)),
        *template_keys(),
        PERIOD,
        received_before_release
    )
    totals = (
        Selection.of(versions, mapping, "known_on", "replaced_on")
        .matches(cells, detailed=True)
        .filter(is_effective | is_current)
        .groupBy(NAME, PERIOD)
        .agg(
            total_where(is_effective & is_on_time).alias("released_total"),
            total_where(is_effective & ~is_on_time).alias("late_total"),
            total_where(is_current).alias("current_total"),
        )
    )
    validity_intervals = versions.select(
        F.col(NAME).alias("versioned"), "known_on", "replaced_on"
    )
    definition_effect = (
        F.expr("current_total - released_total - late_total")
        .cast(MONEY)
        .alias("definition_effect")
    )
    released = totals.join(
        validity_intervals,
        (F.col(NAME) == F.col("versioned")) & is_effective,
        "left_semi",
    )
    return released.select(
        NAME, PERIOD, "released_total", "late_total", definition_effect, "current_total"
    )


def _get_simple_equation_history(equations: DataFrame) -> DataFrame:
    """Return the end-of-day versions of simple equations, for aggregates whose current equation is simple.

    Uploads are first deduplicated to one per name and day, which bounds the size of each window partition.
    """
    uploads = equations.filter(F.isnotnull(NAME)).withColumn(
        "known_on", utc_date("uploaded_at")
    )
    latest_per_day = get_latest_per_key(
        uploads.select(NAME, "known_on", "row_id", "equation"),
        [NAME, "known_on"],
        ["row_id"],
    )
    version_window = Window.partitionBy(NAME).orderBy("known_on")
    full_history_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = (
        latest_per_day.withColumn("highest", F.max("row_id").over(version_window))
        .filter("row_id = highest")
        .withColumn("replaced_on", F.lead("known_on").over(version_window))
        .withColumn("current_equation", F.last("equation").over(full_history_window))
    )
    return select_simple_aggregates(
        versions.filter(~is_medium("current_equation"))
    ).drop("highest", "current_equation")
