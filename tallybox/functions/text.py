"""Column functions for strings and labelled dimension codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Only these four characters count as whitespace; a non-breaking space does not.
WHITESPACE = r"[ \t\r\n]"
NON_WHITESPACE = r"[^ \t\r\n]"

# Placeholder for null in null-safe comparisons and set membership checks. Unicode reserves U+10FFFF
# for internal use, and as the highest code point it sorts after all other text.
NULL_SENTINEL = "\U0010ffffnull"


def identifier(name: str) -> str:
    """Quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern``, or the given capture group of each match."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def has_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``pattern`` matches anywhere in the text."""
    return F.regexp_like(text, F.lit(pattern))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire text."""
    return has_match(text, rf"\A(?:{pattern})\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return F.isnull(text) | ~has_match(text, NON_WHITESPACE)


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE}+", " "))


def quote_text(text: ColumnOrName, quote: str) -> Column:
    """Wrap the text in ``quote`` characters, escaping embedded ones by doubling them as in SQL and CSV."""
    return F.concat(
        F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote)
    )


def unquoted(text: Column) -> Column:
    """Reverse :func:`quote_text`, using the first character as the quote character."""
    quote = text.substr(1, 1)
    return F.replace(
        F.substring(text, 2, F.length(text) - 2), F.repeat(quote, 2), quote
    )


def quoted_pattern(quote: str) -> str:
    """Build a regex for :func:`quote_text` output. It never backtracks, so it is safe for text of any length."""
    return f"(?:{quote}[^{quote}]*+{quote})++"


def sentinel_to_null(value: ColumnOrName) -> Column:
    """Replace :data:`NULL_SENTINEL` with null."""
    return F.nullif(value, F.lit(NULL_SENTINEL))


def dimension_code_sql(column: str) -> str:
    """Return the Spark SQL expression for :func:`bare_value`."""
    return f"trim(substring_index({column}, '(', 1))"


def bare_value(column: str) -> Column:
    """Extract the code from a dimension column, e.g. ``k108`` from ``k108 (Owed)``."""
    return F.expr(dimension_code_sql(column))


def extract_dimension_label(value: ColumnOrName) -> Column:
    """Extract the label from a dimension value, e.g. ``Owed`` from ``k108 (Owed)``; empty if there is none."""
    return F.regexp_extract(value, r"(?s)\((.*)\)", 1)


def encode_base64(text: ColumnOrName) -> Column:
    """Encode the UTF-8 bytes as padded base64, removing the line breaks that Spark inserts."""
    return F.replace(F.base64(F.encode(text, "UTF-8")), F.lit("\r\n"))
