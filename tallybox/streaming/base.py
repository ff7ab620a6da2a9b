"""Base class for streaming jobs."""

import functools
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybox.jobs.intake import filter_accepted
from tallybox.session import checkpoint
from tallybox.sources.files import FileSource, Folder
from tallybox.sources.stored import IdempotencyKey, StoredTable
from tallybox.sources.tables import StreamSource


class StreamJob(ABC):
    """Applies a stream to stored tables with exactly-once semantics.

    Late data must never be dropped, so a watermark could never evict anything from a state store. The stored
    table therefore serves as the state. Each micro-batch runs as a regular batch job, with pre-aggregation
    and skew handling, and its writes are tagged with the batch ID so that replays are idempotent.
    The streaming checkpoint lives in ``output`` and must be kept together with the tables there.

    If rows in a source table are overwritten, the job does a full refresh from the new table. Files in a
    source directory are tracked by name and processed once, so they must be complete when they appear.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)

    @abstractmethod
    def apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(
        self, source: StreamSource, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. It runs indefinitely given an ``interval`` such as ``1 minute``, else until caught up."""
        if isinstance(source, StoredTable):
            writer = source.stream_writes().writeStream.foreachBatch(
                functools.partial(self._take_writes, source)
            )
        elif isinstance(source, FileSource):
            # Spark's file source skips empty and hidden files, so use a rate stream purely to trigger polling.
            ticks_df = (
                self.spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            writer = ticks_df.writeStream.foreachBatch(
                lambda *_: self._take_new_files(source)
            )
        else:
            writer = source.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, IdempotencyKey("stream", batch_id)
                )
            )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def catch_up(self, source: StreamSource) -> DataFrame:
        """Process all data that has arrived since the last run and return the :meth:`result`."""
        self.start(source).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No files have arrived yet, so apply an empty batch to create the tables.
            self.apply(
                self.spark.createDataFrame([], source.schema),
                IdempotencyKey("empty start"),
            )
            return self.result()

    def _take_writes(
        self, table: StoredTable, writes_df: DataFrame, batch_id: int
    ) -> None:
        changes_df, is_full_refresh = table.changes(writes_df)
        self.apply(
            filter_accepted(changes_df),
            IdempotencyKey("stream", batch_id, is_full_refresh),
        )

    def _take_new_files(self, source: FileSource) -> None:
        """Process new files, logging them first so that an interrupted batch is retried with the same files."""
        file_log = StoredTable(self.spark, f"{self.output}/files_seen")
        commit_markers = Folder(f"{self.output}/finished_batches")
        commit_markers.create()

        def process_pending_batch() -> None:
            if (batch_id := file_log.version) and not commit_markers.has(str(batch_id)):
                batch_files_df = (
                    file_log.read()
                    .filter(F.col("batch_no") == batch_id)
                    .drop("batch_no")
                )
                self.apply(
                    source.with_content(batch_files_df),
                    IdempotencyKey("folder", batch_id),
                )
                commit_markers.write(str(batch_id), "")

        process_pending_batch()
        new_files_df = checkpoint(file_log.unseen(source.listing(), ["file_name"]))
        if not (file_log.exists() and new_files_df.isEmpty()):
            file_log.append(
                new_files_df.withColumn("batch_no", F.lit(file_log.version + 1))
            )
            process_pending_batch()
