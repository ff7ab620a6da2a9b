"""Read and write whole text files from Spark tasks.

Spark's batch file sources skip empty and hidden files, and its writers generate their own file names.
This project must account for every file and control file names, so tasks access files through Arrow
file systems instead: a shared mount, HDFS or an object store.
"""

import contextlib
import functools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

from tallybox.functions.text import ColumnOrName
from tallybox.session import checkpoint, resolve_hadoop_path, pickle_module_by_value
from tallybox.sizing import BATCH_BYTES, drop_size_estimate

pickle_module_by_value(__name__)

_TEMP_SUFFIX = ".draft"
_READABLE_NAME_LENGTH = 80
_FILES_PER_TASK = 2000


class Folder:
    """A serializable folder handle for use in tasks. Paths without a scheme use Spark's default file system."""

    def __init__(self, location: str):
        uri = resolve_hadoop_path(SparkSession.active(), str(location))[1].toUri()
        if uri.getScheme() == "file":
            self._system = fs.LocalFileSystem()
            self._path = uri.getPath()
        else:
            self._system, self._path = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", uri.toASCIIString())
            )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.create_dir(self._path)

    def entries(self, missing_ok: bool = False) -> list[fs.FileInfo]:
        """List this folder's files and subfolders, non-recursively."""
        return self._system.get_file_info(
            fs.FileSelector(self._path, allow_not_found=missing_ok)
        )

    def listing(self, subfolder: str) -> Iterator[pa.RecordBatch]:
        """Yield batches of the files and folders directly in ``subfolder``, with paths relative to this folder."""
        entries = self._system.get_file_info(
            fs.FileSelector(posixpath.join(self._path, subfolder).rstrip("/"))
        )
        for start in range(0, len(entries), _FILES_PER_TASK):
            rows = [
                (
                    posixpath.join(subfolder, entry.base_name),
                    entry.mtime_ns // 1000 if entry.is_file else None,
                )
                for entry in entries[start : start + _FILES_PER_TASK]
                if entry.is_file or entry.type == fs.FileType.Directory
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct({"path": "string", "micros": "int64"}))
            )

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.get_file_info(self._path).type == fs.FileType.Directory

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file with this name."""
        return self._system.get_file_info(f"{self._path}/{name}").is_file

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(f"{self._path}/{name}")

    def read(self, name: str) -> bytes:
        """Read a whole file as bytes."""
        with self.open(name) as file:
            return file.read()

    def contents(self, names: list[str | None]) -> Iterator[pa.Array]:
        """Yield file contents in order, in batches of about ``BATCH_BYTES``. A null name produces null."""
        buffer, n_bytes = [], 0
        for name in names:
            buffer.append(name and self.read(name))
            n_bytes += len(buffer[-1] or b"")
            if n_bytes >= BATCH_BYTES:
                yield pa.array(buffer, pa.binary())
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.array(buffer, pa.binary())

    @contextlib.contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and rename it on success, so readers never see a partial file."""
        if subfolder := posixpath.dirname(name):
            self._system.create_dir(f"{self._path}/{subfolder}")
        temp_path = f"{self._path}/.{uuid.uuid4().hex}{_TEMP_SUFFIX}"
        with self._system.open_output_stream(temp_path, compression=None) as file:
            yield file
        self._system.move(temp_path, f"{self._path}/{name}")

    def write(self, name: str, text: str) -> None:
        """Write a whole text file."""
        with self.writing(name) as file:
            file.write(text.encode())


def file_name_for(key: ColumnOrName, suffix: str) -> Column:
    """Build a safe file name from any key: a readable prefix followed by a hash for uniqueness.

    Keys may contain slashes, differ only by case or exceed file name length limits.
    """
    prefix = F.substring(
        F.regexp_replace(key, r"^[._]|[^A-Za-z0-9._-]+", "-"), 1, _READABLE_NAME_LENGTH
    )
    return F.concat(
        prefix, F.lit("."), F.substring(F.sha2(key, 256), 1, 32), F.lit(suffix)
    )


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List a folder's files as ``file_name`` and ``modified_at``. Recursive listing runs breadth-first in tasks."""
    source = Folder(folder)
    parallelism = spark.sparkContext.defaultParallelism
    if not source.exists():
        raise FileNotFoundError(f"The folder {folder} does not exist")

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subfolder in batch["path"].to_pylist():
                yield from source.listing(subfolder)

    pending = spark.range(0, 1, 1, 1).select(F.lit("").alias("path"))
    files_by_level = []
    while pending is not None:
        entries = checkpoint(
            pending.mapInArrow(list_partition, "path string, micros bigint")
        )
        files_by_level.append(entries.where("micros IS NOT NULL"))
        folders = entries.where("micros IS NULL")
        pending = (
            folders.repartition(parallelism)
            if recursive and not folders.isEmpty()
            else None
        )
    files = functools.reduce(DataFrame.union, files_by_level)
    return files.select(
        F.col("path").alias("file_name"),
        F.timestamp_micros("micros").alias("modified_at"),
    )


def read_file_text(folder: str, file_name: ColumnOrName) -> Column:
    """Read each row's file from ``folder`` as text, or null if the name is null. Intended for small files."""
    source = Folder(folder)

    @F.arrow_udf(BinaryType())
    def read_batch(names: pa.Array) -> pa.Array:
        return pa.array(
            [name and source.read(name) for name in names.to_pylist()], pa.binary()
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into filters and reread each file.
    return read_batch.asNondeterministic()(file_name).cast("string")


def with_file_text(df: DataFrame, folder: str, file_name: Column) -> DataFrame:
    """Add file text as ``content``. Unlike :func:`read_file_text`, a full batch of files need not fit in memory."""
    files = _with_content(
        df, folder, file_name, lambda contents: [contents], pa.binary()
    )
    return files.withColumn("content", F.col("content").cast("string"))


def _with_content(
    df: DataFrame,
    folder: str,
    file_name: Column,
    convert: Callable[[pa.Array], Iterable[pa.Array]],
    result_type: pa.DataType,
) -> DataFrame:
    source = Folder(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.drop_columns("_wanted")
            for contents in source.contents(batch["_wanted"].to_pylist()):
                for results in convert(contents):
                    yield remaining[: len(results)].append_column("content", results)
                    remaining = remaining[len(results) :]

    schema = StructType(
        [*df.schema, StructField("content", from_arrow_type(result_type))]
    )
    return df.withColumn("_wanted", file_name).mapInArrow(read_partition, schema)


def per_file(
    convert: Callable, files: pa.Array, result_type: pa.DataType
) -> Iterator[pa.Array]:
    """Apply ``convert`` to one value at a time, since Python objects use far more memory than Arrow values.

    A result can be much larger than its input file, so results are yielded in batches of about ``BATCH_BYTES``.
    """
    buffer, n_bytes = [], 0
    for file in files:
        buffer.append(pa.array([convert(file.as_py())], result_type))
        n_bytes += buffer[-1].get_total_buffer_size()
        if n_bytes >= BATCH_BYTES:
            yield pa.concat_arrays(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


@dataclass(frozen=True)
class FileSource:
    """A file source definition shared by batch and streaming jobs so that both read the same files.

    Files without the ``ending`` suffix are listed but not opened. ``content`` is the file's text, or the result of
    applying ``conversion`` (a function and its return type) to its bytes. The conversion runs in the Python worker
    that reads the file, which avoids a second worker.
    """

    spark: SparkSession
    folder: str
    ending: str = ""
    subfolders: bool = False
    time_column: str = "modified_at"
    conversion: tuple[Callable, pa.DataType] | None = None

    def listing(self) -> DataFrame:
        """List the ``file_name`` and modification time of each file currently in the folder."""
        return list_files(self.spark, self.folder, self.subfolders).withColumnRenamed(
            "modified_at", self.time_column
        )

    def with_content(self, listing: DataFrame) -> DataFrame:
        """Add a ``content`` column, opening only the files in ``listing``."""
        file_to_read = F.when(
            F.col("file_name").endswith(self.ending), F.col("file_name")
        )
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            listing.count() // _FILES_PER_TASK,
        )
        # Drop the listing's size estimate, or Spark would assume the contents are small enough to broadcast.
        files = drop_size_estimate(listing.repartition(n_partitions))
        if self.conversion is None:
            return with_file_text(files, self.folder, file_to_read)
        convert, result_type = self.conversion
        convert_batch = functools.partial(per_file, convert, result_type=result_type)
        return _with_content(
            files, self.folder, file_to_read, convert_batch, result_type
        )

    def read(self) -> DataFrame:
        """Return all files with their ``content``."""
        return self.with_content(self.listing())


def write_files(files: DataFrame, folder: str, replace: bool) -> None:
    """Write each row's ``content`` to its ``file_name``. Task retries are idempotent."""
    target = Folder(folder)
    target.create()

    def write_partition(rows: Iterator[Row]) -> None:
        for name, content in rows:
            if replace or not target.has(name):
                target.write(name, content)

    files.select("file_name", "content").foreachPartition(write_partition)
