"""Builders for small test tables. All data is synthetic, including model replies and malformed files."""

import datetime
import os
import re
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybox.sources.tables import EQUATION_HEADERS, SCHEMAS
from tallybox.vocabulary import DIMENSIONS

SUM_WHERE = "SELECT SUM(sum_numeric_position) FROM box_positions WHERE "


def make_timestamp(month=1, day=1, hour=0):
    return datetime.datetime(2025, month, day, hour, tzinfo=datetime.timezone.utc)


def month_end(month):
    return datetime.date(2025 + month // 12, month % 12 + 1, 1) - datetime.timedelta(
        days=1
    )


def box(code, **dimensions):
    """Build a mapping row. Dimensions default to "x0" (not applicable), and table_c to "T1"."""
    return {
        "boxc": code,
        **dict.fromkeys(DIMENSIONS, "x0"),
        "table_c": "T1",
        **dimensions,
    }


def make_position(position_id, mapping_row, amount, **overrides):
    """Build a position with the box code and dimensions of a mapping row."""
    defaults = {
        "reporter_id": 1,
        "bank_group": "OTHR",
        "period_end": month_end(1),
        "received_at": make_timestamp(2, 10),
    }
    reported_values = {
        "country": "XA",
        "sum_numeric_position": None if amount is None else Decimal(str(amount)),
    }
    return {
        "position_id": position_id,
        **defaults,
        **mapping_row,
        **reported_values,
        **overrides,
    }


def make_equation_rows(pairs, first_id=1):
    """Build equation list rows with sequential IDs from (name, equation) pairs."""
    return [
        {
            "row_id": row_id,
            "uploaded_at": make_timestamp(1 + row_id % 3),
            "aggregate_names": name,
            "equations": equation,
        }
        for row_id, (name, equation) in enumerate(pairs, first_id)
    ]


def parsed(equation):
    codes = re.findall("[A-Za-z]+[0-9]+", equation)
    return {
        "original_equation": equation,
        "operators": ["+"],
        "box_codes": codes,
        "execution_order": "summation",
    }


def make_registry_entry(entry_id, name, equation, script):
    """Build a script registry row."""
    parsed_equation = equation and parsed(equation)
    return {
        "entry_id": entry_id,
        "aggregate_name": name,
        "equation": parsed_equation,
        "sql_query": script,
    }


def make_reply(reply_id, stage, pairs, text):
    """Build a model reply row for the given (name, equation) pairs."""
    entries = [
        {"aggregate_name": name, "equation": equation} for name, equation in pairs
    ]
    replied_at = make_timestamp(1 + reply_id % 2)
    return {
        "reply_id": reply_id,
        "stage": stage,
        "replied_at": replied_at,
        "entries": entries,
        "reply": text,
    }


def make_form_xml(name, version, boxes, tag="mapping", extra=""):
    def format_attributes(row):
        return " ".join(
            f"{key}={quoteattr(value)}"
            for key, value in row.items()
            if value is not None
        )

    children = "".join(f"<boxCodeMapping {format_attributes(row)}/>" for row in boxes)
    return f"<{tag} formName={quoteattr(name)} version={quoteattr(version)}>{children}{extra}</{tag}>"


def make_form_file(file_name, modified_at, content):
    return {"file_name": file_name, "modified_at": modified_at, "content": content}


def make_upload(file_name, uploaded_at, *lines, header="aggregate_names,equations"):
    return {
        "file_name": file_name,
        "uploaded_at": uploaded_at,
        "content": "\n".join([header, *lines]),
    }


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows)).withColumnsRenamed(
        EQUATION_HEADERS
    )


def write_table(data_dir, table_name, rows):
    pq.write_table(
        _to_arrow_table(table_name, rows), Path(data_dir, f"{table_name}.parquet")
    )


def append_table_file(data_dir, table_name, rows):
    """Append rows as a new Parquet file in the table's directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_files(output_dir, files):
    """Write (file name, modification time, content) records to disk as files."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, modified_at, content in (file.values() for file in files):
        path = Path(output_dir, name)
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
    return str(output_dir)
