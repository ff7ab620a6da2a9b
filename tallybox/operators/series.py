"""Time series of simple aggregates. Windows are partitioned by aggregate, so the number of periods bounds their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybox.operators.simple import (
    Selection,
    roll_up_cells,
    sum_positions,
    template_keys,
)
from tallybox.vocabulary import NAME, PERIOD


def compute_period_totals(selection: Selection, positions: DataFrame) -> DataFrame:
    """Compute ``n_positions``, ``total`` and ``last_received_at`` per aggregate and period with matching positions."""
    cells = sum_positions(
        positions,
        *template_keys(),
        PERIOD,
        further=[F.max("received_at").alias("received_at")]
    )
    matches = selection.matches(cells, detailed=True)
    return roll_up_cells(
        matches, NAME, PERIOD, further=[F.max("received_at").alias("last_received_at")]
    )


def with_period_changes(period_totals: DataFrame) -> DataFrame:
    """Add ``previous_period`` and the period-over-period ``change`` in each aggregate's total."""
    period_window = Window.partitionBy(NAME).orderBy(PERIOD)
    return period_totals.withColumns(
        {
            "previous_period": F.lag(PERIOD).over(period_window),
            "change": F.col("total") - F.lag("total").over(period_window),
        }
    )


def compare_to_trend(period_totals: DataFrame, min_periods: int = 6) -> DataFrame:
    """Compare each aggregate's latest total with the prediction of a linear regression on its earlier totals.

    ``rmse`` is computed directly from the residuals: deriving it from sums of squares would cause
    catastrophic cancellation when large amounts lie close to the fitted line.
    """
    series_window = Window.partitionBy(NAME)
    # Measure days relative to the latest period, so the intercept is the prediction.
    day_offset = F.nullifzero(
        F.datediff(PERIOD, F.max(PERIOD).over(series_window))
    ).cast("double")
    points = period_totals.dropna(subset=[PERIOD, "total"]).withColumns(
        {"x": day_offset, "y": F.col("total").cast("double")}
    )
    fitted = points.withColumns(
        {
            "slope": F.regr_slope("y", "x").over(series_window),
            "predicted": F.regr_intercept("y", "x").over(series_window),
        }
    )
    residual = F.col("y") - F.col("predicted") - F.col("slope") * F.col("x")
    trend_stats = fitted.groupBy(NAME).agg(
        F.max(PERIOD).alias(PERIOD),
        F.max_by("total", PERIOD).alias("actual"),
        F.max("predicted").alias("predicted"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
        F.count("*").alias("n_periods"),
    )
    return trend_stats.filter(F.col("n_periods") >= min_periods).drop("n_periods")
