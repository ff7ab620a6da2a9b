"""Compute and persist simple aggregate values, their time series, and the underlying tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.operators import simple
from tallybox.operators.equations import select_simple_aggregates
from tallybox.operators.forms import newest_of_each_form
from tallybox.operators.positions import report
from tallybox.operators.series import compute_period_totals, with_period_changes
from tallybox.session import checkpoint
from tallybox.sources.form_xml import (
    to_mapping_rows,
    form_source,
    parse_listed_forms,
    filter_valid_forms,
)
from tallybox.sources.stored import IdempotencyKey, StoredTable, store
from tallybox.vocabulary import MONEY, NAME, PERIOD, REPORT_TABLE


def publish_simple_values(
    current_equations: DataFrame, mapping: DataFrame, positions: DataFrame, output: str
) -> DataFrame:
    """Compute every simple aggregate, overwrite the table at ``output``, and return the stored result."""
    return store(
        simple.values(select_simple_aggregates(current_equations), mapping, positions),
        output,
    )


def preview_form_folder(
    folder: str, current_equations: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute every simple aggregate using only the latest forms in ``folder`` as the mapping."""
    source = form_source(positions.sparkSession, folder)
    forms = filter_valid_forms(parse_listed_forms(source, source.listing()))
    aggregates = select_simple_aggregates(current_equations)
    totals = simple.compute_totals(
        aggregates, checkpoint(to_mapping_rows(newest_of_each_form(forms))), positions
    )
    return aggregates.select(NAME).join(totals, NAME, "left").fillna({"n_positions": 0})


def publish_position_report(positions: DataFrame, folder: str) -> DataFrame:
    """Write the position report to a folder and register it as the temp view that template scripts query."""
    stored_report = store(report(positions), f"{folder}/{REPORT_TABLE}")
    stored_report.createOrReplaceTempView(REPORT_TABLE)
    return stored_report


class TimeSeries:
    """A table of simple aggregate totals, partitioned by period.

    Period-over-period changes are computed on read, so they stay correct when one period is recomputed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, partition_by=[PERIOD])

    def publish(
        self,
        aggregates: DataFrame,
        mapping: DataFrame,
        positions: DataFrame,
        period: datetime.date | None = None,
    ) -> None:
        """Compute and overwrite all periods, or only the partition for ``period`` if one is given."""
        period_filter = (
            f"{PERIOD} IS NOT NULL"
            if period is None
            else f"{PERIOD} = DATE '{period.isoformat()}'"
        )
        totals = simple.compute_totals(
            aggregates, mapping, positions.filter(period_filter), PERIOD
        ).hint("rebalance", PERIOD)
        if period is None:
            self._table.replace(totals)
        else:
            self._table.replace_where(totals, period_filter)

    def read(self) -> DataFrame:
        """Return every total with its change from the aggregate's previous period."""
        return with_period_changes(self._table.read())


class IncrementalAggregates:
    """Totals per aggregate and period, updated incrementally from batches of positions.

    A merge reads only the positions in the batch and writes only the affected totals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, key=[NAME, PERIOD])

    def merge(
        self,
        selection: simple.Selection,
        positions: DataFrame,
        batch_key: IdempotencyKey,
    ) -> None:
        """Add positions to the aggregates that select them, unless this batch was already merged."""
        batch_label = F.lit(str(batch_key))
        batch_totals = compute_period_totals(selection, positions).withColumns(
            {
                "previous_total": F.lit(None).cast(MONEY),
                "action": F.lit("INSERTED"),
                "changed_by": batch_label,
            }
        )
        is_existing = F.col("changed_by") != batch_label
        audit_columns = [
            F.max("last_received_at").alias("last_received_at"),
            F.sum(F.when(is_existing, F.col("total"))).alias("previous_total"),
            F.when(F.bool_or(is_existing), "UPDATED")
            .otherwise("INSERTED")
            .alias("action"),
            batch_label.alias("changed_by"),
        ]
        self._table.merge(
            batch_totals,
            lambda df: simple.roll_up_cells(df, NAME, PERIOD, further=audit_columns),
            batch_key,
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().select(
            NAME, PERIOD, "n_positions", "total", "last_received_at"
        )

    def revisions(self, last_batch_key: IdempotencyKey) -> DataFrame:
        """Return every total with its value before the last batch and the ``action`` that batch applied."""
        in_last_batch = F.col("changed_by") == str(last_batch_key)
        return self._table.read().select(
            NAME,
            PERIOD,
            "n_positions",
            "total",
            F.when(in_last_batch, F.col("previous_total"))
            .otherwise(F.col("total"))
            .alias("previous_total"),
            F.when(in_last_batch, F.col("action")).otherwise("KEPT").alias("action"),
        )
