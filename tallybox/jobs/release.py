"""End-to-end pipeline from uploaded equations and XML forms to published scripts and a table of values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybox.functions.equations import MEDIUM, SIMPLE, is_medium
from tallybox.functions.grammar import is_factor_chain
from tallybox.jobs.forms import StoredMapping
from tallybox.jobs.intake import get_latest_complete_records, load_uploads
from tallybox.jobs.registry import Registry, compiled_entry_columns
from tallybox.operators import arithmetic, medium, nesting, simple
from tallybox.operators.equations import (
    explode_box_codes,
    validation_status,
    with_codes,
)
from tallybox.operators.formulas import (
    NESTED,
    build_medium_formulas,
    build_nested_formulas,
    build_simple_formulas,
)
from tallybox.operators.keyed import find_unmatched_rows
from tallybox.operators.positions import preaggregate_positions
from tallybox.operators.published import get_latest_scripts
from tallybox.operators.rendering import formula_script
from tallybox.session import checkpoint
from tallybox.sources.files import Folder
from tallybox.sources.stored import StoredTable
from tallybox.vocabulary import BOX, NAME, POSITION_TABLE

COMPLEX = "complex"
INVALID = "invalid"


@dataclass(frozen=True)
class Release:
    """A resumable release pipeline that writes to the ``output`` folder.

    Equations are routed by category. ``simple`` and ``medium`` ones, and ``nested`` sums that reference other
    sums in the release, are evaluated using the mapping and get a script that returns the same value.
    ``complex`` ones, with nested brackets or numeric literals, are evaluated as arithmetic on box totals. ``invalid``
    ones report their validation result as their status, and nested sums that reach a cycle report ``CIRCULAR``.

    Each completed step writes a marker file to the folder, and :meth:`run` resumes from the first step
    without one. Every step is idempotent. New input requires a new output folder.
    """

    uploads: DataFrame
    form_files: DataFrame
    mapping: DataFrame
    positions: DataFrame
    country_groups: DataFrame
    registry: Registry
    output: str

    def run(self) -> DataFrame:
        """Run the remaining steps of the release and return its :meth:`summary`."""
        markers = Folder(f"{self.output}/finished_steps")
        markers.create()
        for step in (
            self.route_equations,
            self.merge_forms,
            self.compute_values,
            self.publish_scripts,
        ):
            if not markers.has(step.__name__):
                step()
                markers.write(step.__name__, "")
        return self.summary()

    def route_equations(self) -> None:
        """Load the uploads and categorize the latest equation for each name."""
        records = load_uploads(self.uploads, f"{self.output}/records").accepted()
        category = (
            F.when(F.col("verdict") != "OK", INVALID)
            .when(~is_medium("equation"), SIMPLE)
            .when(is_factor_chain("equation"), MEDIUM)
            .otherwise(COMPLEX)
        )
        categorized = checkpoint(
            get_latest_complete_records(records)
            .withColumn("verdict", validation_status())
            .withColumn("category", category)
        )
        edges = nesting.build_dependency_edges(
            with_codes(categorized.filter(F.col("category") == SIMPLE))
        )
        nested = edges.select(
            F.col("source").alias(NAME), F.lit(NESTED).alias("nested")
        ).distinct()
        recategorized = categorized.join(nested, NAME, "left").withColumn(
            "category", F.coalesce("nested", "category")
        )
        self._table("equations").replace(recategorized.drop("nested"))

    def merge_forms(self) -> None:
        """Merge the forms' boxes into the input mapping and snapshot the result for this release."""
        merged = StoredMapping(
            self.mapping.sparkSession, f"{self.output}/merge"
        ).start_from(self.mapping)
        merged.merge(self.form_files)
        self._table("mapping").replace(merged.read())

    def compute_values(self) -> None:
        """Compute and store every aggregate's ``value`` and ``status``; sums also get an exact ``total``."""
        mapping = self._table("mapping").read()
        positions = checkpoint(preaggregate_positions(self.positions))
        sums = simple.values(
            with_codes(self._equations(SIMPLE)), mapping, positions
        ).select(NAME, "total", "status")
        sums = sums.union(self._nested_values(mapping, positions))
        values = sums.select(
            NAME, F.col("total").cast("double").alias("value"), "total", "status"
        )
        for category_values in (
            medium.values(
                self._equations(MEDIUM), mapping, positions, self.country_groups
            ),
            arithmetic.values(self._equations(COMPLEX), positions, self.country_groups),
            self._equations(INVALID).select(NAME, F.col("verdict").alias("status")),
        ):
            values = values.unionByName(category_values, allowMissingColumns=True)
        self._table("values").replace(values)

    def _nested_values(self, mapping: DataFrame, positions: DataFrame) -> DataFrame:
        """Evaluate nested sums, and store their component sums for script generation."""
        nested = with_codes(self._equations(NESTED))
        referenced_names = (
            explode_box_codes(nested).select(F.col(BOX).alias(NAME)).distinct()
        )
        sums = checkpoint(
            nested.unionByName(
                with_codes(self._equations(SIMPLE)).join(
                    referenced_names, NAME, "left_semi"
                )
            )
        )
        values = checkpoint(
            nesting.values(sums, mapping, positions).join(nested, NAME, "left_semi")
        )

        parts = self._table("parts")
        parts.replace(
            nesting.parts(sums.join(values.filter("circular"), NAME, "left_anti"))
        )
        unmapped = find_unmatched_rows(explode_box_codes(parts.read()), mapping, [BOX])
        partial_flags = unmapped.select(NAME, F.lit(True).alias("partial")).distinct()
        overflow_flags = (
            parts.read()
            .groupBy(NAME)
            .agg(F.bool_or(F.isnull("weight")).alias("uncountable"))
        )
        status = (
            F.when(F.col("circular"), "CIRCULAR")
            .when(F.isnull("total") | F.col("uncountable"), "OVERFLOW")
            .when(F.col("partial"), "PARTIAL")
            .otherwise("OK")
        )
        flagged_values = values.join(partial_flags, NAME, "left").join(
            overflow_flags, NAME, "left"
        )
        return flagged_values.select(NAME, "total", status.alias("status"))

    def publish_scripts(self) -> None:
        """Store this release's scripts and publish those that differ from the latest script for their name."""
        mapping = self._table("mapping").read()
        evaluated_nested = self._equations(NESTED).join(
            self._table("values").read().filter("status IN ('OK', 'PARTIAL')"), NAME
        )
        parts = self._table("parts").read().join(evaluated_nested, NAME, "left_semi")
        formulas = (
            build_simple_formulas(with_codes(self._equations(SIMPLE)), mapping)
            .union(build_nested_formulas(parts, mapping))
            .union(
                build_medium_formulas(
                    self._equations(MEDIUM), mapping, self.country_groups
                )
            )
        )
        script = formula_script(self.registry.position_table or POSITION_TABLE)
        compiled = (
            self._table("equations")
            .read()
            .join(formulas, NAME)
            .withColumn("sql_query", script)
        )
        scripts = self._table("scripts")
        scripts.replace(compiled.select(*compiled_entry_columns(), "formula"))
        published = get_latest_scripts(self.registry.read().drop("equation", "formula"))
        self.registry.append(
            scripts.read().join(published, [NAME, "sql_query"], "left_anti")
        )

    def summary(self) -> DataFrame:
        """Return one row per aggregate with its equation, category, values, status and script."""
        return (
            self._table("equations")
            .read()
            .select(NAME, "equation", "category")
            .join(self._table("values").read(), NAME)
            .join(self._table("scripts").read().select(NAME, "sql_query"), NAME, "left")
        )

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.positions.sparkSession, f"{self.output}/{name}")

    def _equations(self, *categories: str) -> DataFrame:
        return (
            self._table("equations").read().filter(F.col("category").isin(*categories))
        )
