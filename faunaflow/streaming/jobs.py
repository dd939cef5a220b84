"""Base classes for streaming jobs, each of which keeps its tables and checkpoint in one folder."""

from abc import ABC, abstractmethod
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faunaflow.operators.fan_out import cached
from faunaflow.sources.folders import Folder

# Default processing-time trigger interval.
LOAD_INTERVAL = "2 minutes"


class StreamJob(ABC):
    """Base class for a stream consumer.

    The checkpoint is stored in `folder` alongside the job's tables, so a job restarted on the same
    folder resumes where it stopped. Always move or delete the checkpoint and tables together.
    A job that needs only a subset of its input columns declares them in `columns`.
    """

    columns: tuple[str, ...] = ()

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before the sink."""

    @abstractmethod
    def _writer(self, transformed: DataFrame) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    def start(
        self, stream: DataFrame, interval: str | None = LOAD_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggered every `interval`, or with `availableNow` if it is None."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(self.transform(stream)).trigger(**trigger)
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()


class AppendJob(StreamJob):
    """A job that appends its transformed rows to one table using Spark's file sink."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder)
        self._table = folder / "rows"
        self._schema = schema

    def read(self) -> DataFrame:
        """Return the rows appended so far."""
        return self.folder.spark.read.schema(self._schema).parquet(
            self._table.create().path
        )

    def _writer(self, transformed: DataFrame) -> DataStreamWriter:
        return transformed.writeStream.format("parquet").option(
            "path", self._table.path
        )


class IncrementalJob(StreamJob):
    """A job that updates its tables from each micro-batch (increment) using `foreachBatch`.

    The micro-batch is cached during processing unless `reads_rows_once` is set.
    """

    output_mode = "append"
    reads_rows_once = False

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of transformed rows.

        Must be idempotent: after a restart, the last batch may be replayed with some of its writes
        already committed. Version writes by `batch_id`, and read state only from earlier batches.
        """

    def _writer(self, transformed: DataFrame) -> DataStreamWriter:
        return transformed.writeStream.outputMode(self.output_mode).foreachBatch(
            self._run_batch
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with nullcontext() if self.reads_rows_once else cached(batch_df):
            self.process(batch_df, batch_id)


def run_available_now(stream: DataFrame, *jobs: StreamJob) -> None:
    """Run `jobs` concurrently until each has consumed all currently available data."""
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(stream, interval=None))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
