"""Streaming job for XML form files."""

from pyspark.sql import DataFrame, SparkSession

from tallybox.operators.forms import newest_of_each_form
from tallybox.sizing import ensure_scan_parallelism
from tallybox.sources.form_xml import (
    to_mapping_rows,
    parse_forms_eagerly,
    filter_invalid_forms,
    filter_valid_forms,
)
from tallybox.sources.stored import IdempotencyKey, StoredTable
from tallybox.streaming.base import StreamJob
from tallybox.vocabulary import MAPPING_COLUMNS


class MappingStreamJob(StreamJob):
    """Maintains the mapping rows from the latest file for each form.

    Each form is stored as one row with all its boxes, so a file with no boxes still replaces an older one.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._forms = StoredTable(spark, f"{output}/forms", key=["form_name"])
        self.quarantine = StoredTable(spark, f"{output}/quarantine")

    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        forms_df = parse_forms_eagerly(ensure_scan_parallelism(batch_df, "file_name"))
        self.quarantine.append(filter_invalid_forms(forms_df), idempotency_key)
        self._forms.merge(
            newest_of_each_form(filter_valid_forms(forms_df)),
            newest_of_each_form,
            idempotency_key,
        )

    def result(self) -> DataFrame:
        mapping_df = to_mapping_rows(self._forms.read(), "form_name", "version")
        return mapping_df.select("form_name", "row_no", "version", *MAPPING_COLUMNS)
