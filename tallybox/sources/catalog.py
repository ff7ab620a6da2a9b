"""Append to tables in the session catalog and export their schemas for script authors."""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallybox.functions.sql_text import validate_table_name
from tallybox.functions.text import identifier
from tallybox.session import checkpoint
from tallybox.sources.files import Folder

SNAPSHOT_FILE = "schemas.json"

_VERSION_PROPERTY = "tallybox.version"


class CatalogTable:
    """A catalog table that can be queried by name in SQL and appended to like a ``StoredTable``.

    Append atomicity depends on the table format. A new table is created at ``location``, if given.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = validate_table_name(name)
        self._options = {"path": str(location)} if location else {}

    @property
    def version(self) -> int:
        """The number of writes started. The table's initial contents count as one write."""
        properties = (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
            if self.exists()
            else None
        )
        return 0 if properties is None else int(properties.get(_VERSION_PROPERTY, 1))

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Append rows with schema evolution. New columns are null in existing rows."""
        if not self.exists():
            rows.write.saveAsTable(self.name, **self._options)
            return
        # The input may be derived from this table, so materialize it before altering the table.
        rows, existing_columns = checkpoint(rows), {
            name.lower() for name in self.read().columns
        }
        if new_fields := [
            field
            for field in rows.schema.toNullable()
            if field.name.lower() not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{self.version + 1}')"
        )
        incoming = {name.lower() for name in rows.columns}
        columns = [
            F.col(identifier(name)) if name.lower() in incoming else F.lit(None)
            for name in self.read().columns
        ]
        rows.select(columns).write.insertInto(self.name)


def folder_schemas(
    spark: SparkSession, data_dir: str, wanted: Collection[str]
) -> dict[str, StructType]:
    """Return the schema of each ``<name>.parquet`` table in ``data_dir`` whose name is in ``wanted``."""
    available = {entry.base_name for entry in Folder(data_dir).entries()}
    table_names = [name for name in wanted if f"{name}.parquet" in available]
    return {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet").schema
        for name in table_names
    }


def catalog_schemas(
    spark: SparkSession, database: str, wanted: Collection[str]
) -> dict[str, StructType]:
    """Return the schema of each table or view in ``database`` whose name is in ``wanted``."""
    return {
        table.name: spark.table(
            table.name if table.isTemporary else f"{database}.{table.name}"
        ).schema
        for table in spark.catalog.listTables(database)
        if table.name in wanted
    }


def build_schema_document(schemas: Mapping[str, StructType]) -> str:
    """Build a JSON document mapping each table name to its column names, types and comments."""

    def describe_column(column: StructField) -> dict:
        data_type = column.dataType.simpleString()
        return {
            "col_name": column.name,
            "data_type": data_type,
            "comment": column.metadata.get("comment"),
        }

    return json.dumps(
        {
            table: list(map(describe_column, schema))
            for table, schema in schemas.items()
        },
        indent=2,
    )


def write_snapshot(
    spark: SparkSession, schemas: Mapping[str, StructType], folder: str
) -> DataFrame:
    """Write the :func:`schema_document` to ``schemas.json`` in a folder; return one row per column in it."""
    target = Folder(folder)
    target.create()
    target.write(SNAPSHOT_FILE, build_schema_document(schemas))
    tables = F.from_json(
        "value", "map<string,array<struct<col_name:string,data_type:string>>>"
    )
    return (
        spark.read.text(f"{folder}/{SNAPSHOT_FILE}", wholetext=True)
        .select(F.explode(tables).alias("table_name", "columns"))
        .select("table_name", F.posexplode("columns").alias("index", "described"))
        .select("table_name", (F.col("index") + 1).alias("column_no"), "described.*")
    )
