"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridflow.session import scratch_scope


class LiveTable(ABC):
    """A table maintained by a streaming query. Its data and checkpoint are both stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that updates the table from `stream_df`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `"1 minute"`. If omitted, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` with each micro-batch and its ID, then removes its scratch tables."""
    return stream_df.writeStream.foreachBatch(scratch_scope()(write_batch))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch across actions. Lineage is preserved, so partitions can be recomputed after executor loss."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
