"""Read and write one CSV table per form version: a row number followed by every attribute the form uses.

Spark's CSV source applies one header to all files in a scan. Each of these files has its own header, so tasks
read and write them with the standard library instead.
"""

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallybox.session import pickle_module_by_value
from tallybox.sizing import limit_arrow_batch_size
from tallybox.sources.files import file_name_for, per_file, with_file_text, write_files
from tallybox.sources.form_xml import BOX_TABLE_FIELDS, explode_box_elements
from tallybox.vocabulary import MAPPING_COLUMNS

pickle_module_by_value(__name__)

_BOX_TABLE_TYPE = pa.struct(BOX_TABLE_FIELDS)


def _as_text(table: dict) -> str:
    text = io.StringIO()
    numbered_rows = ([row_no, *values] for row_no, values in enumerate(table["boxes"]))
    csv.writer(text).writerows([["row_no", *table["attributes"]], *numbered_rows])
    return text.getvalue()


def _as_table(text: str) -> dict:
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    header, *records = csv.reader(io.StringIO(text, newline=""))
    return {
        "attributes": header[1:],
        "boxes": [[value or None for value in record[1:]] for record in records],
    }


@F.arrow_udf(from_arrow_type(pa.string()))
def _encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for tables in batches:
        yield from per_file(_as_text, tables, pa.string())


@F.arrow_udf(from_arrow_type(_BOX_TABLE_TYPE))
def _decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for contents in batches:
        yield from per_file(_as_table, contents, _BOX_TABLE_TYPE)


def _csv_name() -> Column:
    return file_name_for("form_key", ".csv")


def write_form_tables(forms: DataFrame, folder: str) -> None:
    """Write one CSV file per parsed form, skipping any ``form_key`` that already has a file."""
    limit_arrow_batch_size(forms.sparkSession)
    files = forms.select(
        _csv_name().alias("file_name"),
        _encode_batches(F.struct(*BOX_TABLE_FIELDS)).alias("content"),
    )
    write_files(files, folder, replace=False)


def read_form_tables(form_keys: DataFrame, folder: str) -> DataFrame:
    """Read the CSV rows for each ``form_key`` as ``row_no``, the mapping columns and ``other_attributes``."""
    limit_arrow_batch_size(form_keys.sparkSession)
    files = with_file_text(form_keys.select("form_key"), folder, _csv_name())
    tables = files.select("form_key", _decode_batches("content").alias("table"))
    other_names = F.array_except(
        "table.attributes", F.lit(list(MAPPING_COLUMNS))
    ).alias("others")

    def format_attribute(name: Column) -> Column:
        return F.concat(
            name,
            F.lit("="),
            F.element_at("values", F.array_position("attributes", name).cast("int")),
        )

    other_attributes = F.sort_array(
        F.array_compact(F.transform("others", format_attribute))
    ).alias("other_attributes")
    rows = explode_box_elements(tables.select("form_key", "table.*", other_names))
    return rows.select("form_key", "row_no", *MAPPING_COLUMNS, other_attributes)
