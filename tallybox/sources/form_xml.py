"""Parse XML files that each define the boxes of one version of a statistical form.

Spark's XML source needs the root tag and all attribute names up front. Neither is known here,
so tasks parse each file with the standard library instead.
"""

from collections.abc import Iterator
from dataclasses import replace
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallybox.session import checkpoint, pickle_module_by_value
from tallybox.sizing import limit_arrow_batch_size, small_arrow_batches
from tallybox.sources.files import FileSource, per_file
from tallybox.vocabulary import MAPPING_COLUMNS

pickle_module_by_value(__name__)

# Form file layout, and the format of the key built from the form name, version and root tag.
FORM_SUFFIX = ".xml"
NAME_ATTRIBUTE = "formName"
VERSION_ATTRIBUTE = "version"
BOX_TAG = "boxCodeMapping"
FORM_KEY_FORMAT = "Form_%s_%s-%s"

# Sort order for form files, from oldest to newest.
FILE_ORDER = ("modified_at", "file_name")

# A form's boxes as a table: all attribute names, and each box's values in the same order.
BOX_TABLE_FIELDS = {
    "attributes": pa.list_(pa.string()),
    "boxes": pa.list_(pa.list_(pa.string())),
}

_FORM_TYPE = pa.struct(
    {
        "form_name": pa.string(),
        "version": pa.string(),
        "root_tag": pa.string(),
        **BOX_TABLE_FIELDS,
        "reason": pa.string(),
    }
)


def _describe(content: bytes | None) -> dict:
    try:
        document = (content or b"").decode()
    except UnicodeDecodeError:
        # Pass raw bytes so the parser uses the encoding in the XML declaration.
        document = content
    try:
        root = ElementTree.fromstring(document)
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        return {"reason": f"not well-formed XML: {error}"}
    missing = [
        name for name in (NAME_ATTRIBUTE, VERSION_ATTRIBUTE) if name not in root.attrib
    ]
    if missing:
        return {"reason": f"the root element lacks {' and '.join(missing)}"}
    boxes = [child.attrib for child in root if child.tag == BOX_TAG]
    attributes = list(dict.fromkeys(name for box in boxes for name in box))
    return {
        "form_name": root.get(NAME_ATTRIBUTE),
        "version": root.get(VERSION_ATTRIBUTE),
        "root_tag": root.tag,
        "attributes": attributes,
        "boxes": [[box.get(name) or None for name in attributes] for box in boxes],
    }


@F.arrow_udf(from_arrow_type(_FORM_TYPE))
def _parse_form_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for contents in batches:
        yield from per_file(_describe, contents, _FORM_TYPE)


def form_source(spark: SparkSession, folder: str) -> FileSource:
    """Create a batch or streaming source for the files in a form folder, excluding subfolders."""
    return FileSource(spark, folder, FORM_SUFFIX)


def read_form_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files from :func:`form_source` as ``file_name``, ``modified_at`` and ``content``."""
    return form_source(spark, folder).read()


def is_form_file() -> Column:
    """Return whether ``file_name`` is an XML file at the top level of the folder."""
    return F.col("file_name").endswith(FORM_SUFFIX) & ~F.col("file_name").contains("/")


def parse_forms(files: DataFrame) -> DataFrame:
    """Parse each form file into one row with its ``form_key``, ``form_name``, ``version`` and ``root_tag``.

    ``boxes`` contains one array per box element directly under the root, in document order. Each array has a
    value for each of the form's ``attributes``, or null if the attribute is missing or empty.
    For an invalid file, all of these columns are null and ``reason`` describes the error.
    """
    limit_arrow_batch_size(files.sparkSession)
    # Mark as nondeterministic so the optimizer does not inline the UDF into filters and reparse each file.
    form = _parse_form_batches.asNondeterministic()(F.col("content").cast("binary"))
    return _as_forms(files.where(is_form_file()), form)


def parse_listed_forms(source: FileSource, listing: DataFrame) -> DataFrame:
    """Like :func:`parse_forms`, but read and parse each file in ``listing`` in the same worker."""
    files = replace(source, conversion=(_describe, _FORM_TYPE)).with_content(
        listing.where(is_form_file())
    )
    return _as_forms(files, F.col("content"))


def _as_forms(files: DataFrame, form: Column) -> DataFrame:
    forms = files.select(*FILE_ORDER, form.alias("form")).select(*FILE_ORDER, "form.*")
    form_key = F.format_string(FORM_KEY_FORMAT, "form_name", "version", "root_tag")
    return forms.withColumn("form_key", F.when(F.col("reason").isNull(), form_key))


def parse_forms_eagerly(files: DataFrame) -> DataFrame:
    """Materialize :func:`parse_forms` using small Arrow batches, regardless of the session's batch size."""
    with small_arrow_batches(files.sparkSession):
        return checkpoint(parse_forms(files))


def filter_valid_forms(forms: DataFrame) -> DataFrame:
    """Return the forms that parsed successfully."""
    return forms.where(F.col("reason").isNull()).drop("reason")


def filter_invalid_forms(forms: DataFrame) -> DataFrame:
    """Return the invalid files, each with its failure ``reason``."""
    return forms.where(F.col("reason").isNotNull()).select(
        "file_name", "modified_at", "reason"
    )


def explode_box_elements(forms: DataFrame) -> DataFrame:
    """Explode to one row per box with its form's columns, zero-based ``row_no``, ``values`` and the mapping columns."""
    indices = ", ".join(
        f"int(array_position(attributes, '{column}')) - 1 AS {column}"
        for column in MAPPING_COLUMNS
    )
    indexed_forms = forms.selectExpr("*", f"struct({indices}) AS places")
    elements = indexed_forms.selectExpr("*", "posexplode(boxes) AS (row_no, values)")
    return elements.selectExpr(
        "*",
        *[f"get(values, places.{column}) AS {column}" for column in MAPPING_COLUMNS],
    )


def to_mapping_rows(forms: DataFrame, *kept: str) -> DataFrame:
    """Return one mapping row per box element, with its ``row_no`` and the form columns listed in ``kept``."""
    return explode_box_elements(forms).select(*kept, "row_no", *MAPPING_COLUMNS)
