"""Input table resolution for CLI commands."""

from argparse import Namespace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallybox.jobs.intake import filter_accepted, get_latest_complete_records
from tallybox.jobs.registry import Registry
from tallybox.operators.equations import get_latest_equations
from tallybox.session import build_session
from tallybox.sources.tables import (
    CATALOG_PREFIX,
    StreamSource,
    get_append_table,
    open_stream,
    open_table,
)

TABLE_OPTIONS = {
    "equation_list": "--equations",
    "box_mapping": "--mapping",
    "box_positions": "--positions",
    "country_groups": "--country-groups",
    "script_registry": "--entries",
    "model_replies": "--replies",
    "entry_batches": "--batches",
}


class UsageError(Exception):
    """Raised when a required command-line option is missing."""


class Inputs:
    """Lazy access to the Spark session and input tables of a command."""

    def __init__(self, options: Namespace):
        self._options = options

    @cached_property
    def spark(self) -> SparkSession:
        """The active Spark session, or a new one if none is active."""
        return SparkSession.getActiveSession() or build_session()

    def location(self, name: str) -> str:
        """Resolve a table's location from its CLI option, falling back to the data directory."""
        if not self._is_given(name):
            raise UsageError(
                f"this command reads {name}; give {TABLE_OPTIONS[name]} or --data"
            )
        return getattr(self._options, name) or f"{self._options.data}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table, excluding any rows quarantined by the upstream job."""
        location = self.location(name)
        return filter_accepted(open_table(self.spark, location))

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple input tables."""
        return [self.table(name) for name in names]

    def stream(self, name: str) -> StreamSource:
        """Open an input table as a streaming source."""
        location = self.location(name)
        return open_stream(self.spark, location, name)

    def current(self) -> DataFrame:
        """Return the latest equation for each aggregate, from an equation list or ingested upload records."""
        equations_df = self.table("equation_list")
        return (
            get_latest_equations(equations_df)
            if "row_id" in equations_df.columns
            else get_latest_complete_records(equations_df)
        )

    def position_table(self) -> str | None:
        """Return the table name for scripts to query, or None if the positions are not a catalog table."""
        location = self._options.box_positions or ""
        return (
            location.removeprefix(CATALOG_PREFIX)
            if location.startswith(CATALOG_PREFIX)
            else None
        )

    def registry(self, location: str) -> Registry:
        """Open the registry at ``location``. A new registry is seeded with the input entries, if provided."""
        should_seed = (
            self._is_given("script_registry")
            and not get_append_table(self.spark, location).exists()
        )
        seed_df = self.table("script_registry") if should_seed else None
        return Registry(self.spark, location, seed_df, self.position_table())

    def _is_given(self, name: str) -> bool:
        return bool(getattr(self._options, name) or self._options.data)
