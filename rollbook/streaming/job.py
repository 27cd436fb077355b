"""Base class for streaming jobs: a checkpointed query with a ``foreachBatch`` sink."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in one output directory.

    After a restart, Spark replays the last batch with the same batch ID, so ``apply`` must either be
    idempotent or pass the ID to ``KeyedTable.replace``.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored output with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored output."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` (e.g. "5 minutes"), it processes the available data and stops."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoints/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A stateful batch must be computed exactly once. It is read back in the job's own session because
        # the stream's session disables adaptive query execution, and therefore skew handling.
        with scratch_scope(self.spark):
            self.apply(materialize(batch, "batch", self.spark), batch_id)
        log.info("Stream %s has applied batch %d", self.name, batch_id)
