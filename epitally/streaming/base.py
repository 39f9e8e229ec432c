"""Base class defining the lifecycle of a streaming job.

Spark retries an interrupted batch with the same id. The jobs' stores let a batch read only earlier
batches' output and overwrite only its own, so retries are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epitally.sources import files
from epitally.sources.schemas import Table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and results under ``location``.

    ``inputs`` declares the schema of each input stream. ``needs_order`` indicates whether batches
    must be processed in arrival order.
    """

    inputs: tuple[Table, ...]
    needs_order = False
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. Filters and projections here are pushed down to the source."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes Spark's options, e.g. ``processingTime=``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def path(self, name: str) -> str:
        """Return the path of one of the job's datasets."""
        return files.join_path(self.location, name)
