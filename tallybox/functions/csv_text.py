"""Parsing of CSV records stored in a string column.

Spark's CSV source applies one schema to all files in a scan and provides no line numbers. Each upload has
its own header and row order matters, so its lines are parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybox.functions.text import empty_as_null, find_all, quoted_pattern, unquoted

_QUOTED_PATTERN = quoted_pattern('"')


def csv_values(record: Column) -> Column:
    """Split a CSV record into unquoted fields, converting empty fields to null."""

    def parse_field(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"')
        return empty_as_null(F.when(is_quoted, unquoted(field)).otherwise(field))

    return F.transform(
        find_all(F.concat(record, F.lit(",")), f"({_QUOTED_PATTERN}|[^,]*+),", 1),
        parse_field,
    )
