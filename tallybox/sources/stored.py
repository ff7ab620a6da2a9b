"""Output tables with atomic commits, which remain readable and writable after a job is interrupted.

Each write goes to a new folder and is then committed by a small manifest listing the folders that make
up the table. Files are never overwritten or deleted. A table supports one writer at a time; a write fails
if it detects that another has committed since it started.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybox.functions.text import identifier
from tallybox.operators.keyed import find_unmatched_rows, null_safe_join
from tallybox.session import checkpoint
from tallybox.sources.files import Folder

# Partition column that numbers a table's data folders. The name is reserved and cannot be used for a data column.
PART_COLUMN = "part_no"

# An upsert compacts the table first if reads would otherwise have to merge more than this many parts.
_MAX_MERGED_PARTS = 16

_WRITES_PER_BATCH = 100

# Effect of a write on existing rows: leaves them unchanged, replaces some or all, or only compacts them.
_ADDS = "adds"
_SUPERSEDES = "supersedes"
_COMPACTS = "compacts"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has modified the table. The write was not committed and can be retried."""


@dataclass
class _Manifest:
    version: int = 0
    effect: str = _ADDS
    file_format: str = "parquet"
    key: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    parts: list[int] = field(default_factory=list)
    withdrawn: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)

    def emptied(self) -> "_Manifest":
        """Return a manifest with no data or schema, keeping the version and applied idempotency keys."""
        return _Manifest(version=self.version, applied=self.applied)


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a write so that retrying it is a no-op. ``number`` must increase within each ``source``.

    ``restarts`` marks a full refresh: the write covers all source data so far and overwrites the table.
    """

    source: str
    number: int = 0
    restarts: bool = False

    def __str__(self) -> str:
        return f"{self.source}#{self.number}"


class StoredTable:
    """A table at ``path`` with atomic writes.

    If ``key`` is set, newly written rows replace all earlier rows with the same key. Readers need
    only the path: the manifest records the key, the format and the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._file_format = file_format
        self._data = f"{self.path}/data"
        self._manifests = Folder(f"{self.path}/manifests")

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest().version

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def has_applied(self, write_id: IdempotencyKey | None) -> bool:
        """Return whether the write with this idempotency key has already been committed."""
        return (
            write_id is not None
            and self._manifest().applied.get(write_id.source, -1) >= write_id.number
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the latest committed version. Later writes do not affect the result."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return self._read(self._manifest())

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the table, pruned to the partition values present in ``rows``."""
        df = self.read()
        for column in self._partition_by:
            values = [value for (value,) in rows.select(column).distinct().collect()]
            df = df.filter(
                F.col(column).isin(values) | (F.isnull(column) & F.lit(None in values))
            )
        return df

    def stream_writes(self) -> DataFrame:
        """Stream one row per commit. Streaming the data files directly would also pick up uncommitted writes."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", _WRITES_PER_BATCH)
        manifests = reader.json(
            f"{self.path}/manifests", "version int, effect string, parts array<int>"
        )
        return manifests.select(
            "version", "effect", F.element_at("parts", -1).alias(PART_COLUMN)
        )

    def changes(self, commits_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the rows added by a :meth:`stream_writes` micro-batch and whether consumers need a full refresh.

        A full refresh is needed if earlier rows were replaced. The rows are then a full snapshot as of that batch.
        """
        commits = sorted(commits_df.collect())
        if any(
            commit.effect == _SUPERSEDES and commit.version > 1 for commit in commits
        ):
            return (
                self._read(self._manifest_named(_manifest_name(commits[-1].version))),
                True,
            )
        parts = [
            commit[PART_COLUMN] for commit in commits if commit.effect != _COMPACTS
        ]
        return (
            self._read(replace(self._manifest(), parts=parts, key=[], withdrawn=[])),
            False,
        )

    def append(self, rows: DataFrame, write_id: IdempotencyKey | None = None) -> None:
        """Append rows with schema evolution. New columns are null in existing rows."""
        self._write(
            rows, self._manifest(), _SUPERSEDES if self.key else _ADDS, write_id
        )

    def replace(self, rows: DataFrame, write_id: IdempotencyKey | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, self._manifest().emptied(), _SUPERSEDES, write_id)

    def replace_where(self, rows: DataFrame, condition: str) -> None:
        """Replace the rows matching a SQL condition with ``rows``, leaving the rest unchanged."""
        manifest = self._manifest()
        if manifest.parts:
            manifest.withdrawn.append(
                f"{PART_COLUMN} <= {manifest.parts[-1]} AND ({condition})"
            )
        self._write(rows, manifest, _SUPERSEDES, None)

    def upsert(self, rows: DataFrame, write_id: IdempotencyKey | None = None) -> None:
        """Upsert ``rows`` by key. Only these rows are written unless the table needs compaction."""
        self._write(rows, self._ready_for_upsert(), _SUPERSEDES, write_id)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        write_id: IdempotencyKey,
    ) -> None:
        """Apply ``combine`` to ``changes`` (one row per key) and the matching stored rows, then upsert the result."""
        if self.has_applied(write_id):
            return
        manifest = self._ready_for_upsert()
        if manifest.parts and not write_id.restarts:
            changes = checkpoint(changes)
            matched_rows = null_safe_join(
                self._read(manifest), changes.select(*self.key), self.key, "left_semi"
            )
            changes = combine(matched_rows.unionByName(changes))
        self._write(changes, manifest, _SUPERSEDES, write_id)

    def unseen(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Anti-join ``rows`` against the table on ``columns``."""
        return (
            find_unmatched_rows(rows, self.read(), columns) if self.exists() else rows
        )

    def _ready_for_upsert(self) -> _Manifest:
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to upsert by")
        if len((manifest := self._manifest()).parts) < _MAX_MERGED_PARTS:
            return manifest
        self._write(self._read(manifest), manifest.emptied(), _COMPACTS, None)
        return self._manifest()

    def _manifest(self) -> _Manifest:
        names = [
            entry.base_name
            for entry in self._manifests.entries(missing_ok=True)
            if entry.extension == "json"
        ]
        return self._manifest_named(max(names)) if names else _Manifest()

    def _manifest_named(self, name: str) -> _Manifest:
        return _Manifest(**json.loads(self._manifests.read(name)))

    def _read(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        columns = [identifier(name) for name in schema.names]
        reader = self.spark.read.schema(schema.add(PART_COLUMN, "integer")).option(
            "basePath", self._data
        )
        rows = reader.load(
            [f"{self._data}/{PART_COLUMN}={part}" for part in manifest.parts],
            manifest.file_format,
        )
        for condition in manifest.withdrawn:
            rows = rows.filter(f"({condition}) IS NOT TRUE")
        if manifest.key and len(manifest.parts) > 1:
            updates = rows.filter(F.col(PART_COLUMN) > manifest.parts[0])
            latest = updates.groupBy(*manifest.key).agg(
                F.max(PART_COLUMN).alias("newest_part")
            )
            rows = null_safe_join(rows, latest, manifest.key, "left").filter(
                f"newest_part IS NULL OR newest_part = {PART_COLUMN}"
            )
        return rows.select(columns)

    def _write(
        self,
        rows: DataFrame,
        manifest: _Manifest,
        effect: str,
        write_id: IdempotencyKey | None,
    ) -> None:
        if self.has_applied(write_id):
            return
        if write_id is not None and write_id.restarts:
            manifest, effect = manifest.emptied(), _SUPERSEDES
        schema = _merge_schemas(StructType.fromJson(manifest.schema), rows.schema)
        # An interrupted write leaves an orphaned folder that no manifest references. Do not reuse its part number.
        existing_parts = [
            entry.base_name.partition("=")[2]
            for entry in Folder(self._data).entries(missing_ok=True)
        ]
        part = 1 + max(
            (int(number) for number in existing_parts if number.isdigit()), default=0
        )
        rows.write.save(
            f"{self._data}/{PART_COLUMN}={part}",
            self._file_format,
            partitionBy=self._partition_by,
        )

        manifest.version += 1
        manifest.effect, manifest.file_format, manifest.key = (
            effect,
            self._file_format,
            self.key,
        )
        manifest.schema = schema.jsonValue()
        manifest.parts.append(part)
        if write_id is not None:
            manifest.applied[write_id.source] = write_id.number
        self._publish(manifest)

    def _publish(self, manifest: _Manifest) -> None:
        self._manifests.create()
        if self._manifests.has(name := _manifest_name(manifest.version)):
            raise ConcurrentWriteError(
                f"The table at {self.path} was changed by another writer"
            )
        self._manifests.write(name, json.dumps(asdict(manifest)))


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if a column's type changes."""
    types = {column.name.lower(): column.dataType.simpleString() for column in existing}
    for column in incoming:
        expected = types.get(column.name.lower())
        if expected not in (None, column.dataType.simpleString()):
            raise TypeError(
                f"Column {column.name} is stored as {expected}, not {column.dataType.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name.lower() not in types),
        ]
    ).toNullable()
