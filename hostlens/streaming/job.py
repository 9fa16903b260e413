"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hostlens.plans.scratch import scratch_scope
from hostlens.session import SHUFFLE_PARTITIONS, overridden, get_shuffle_partitions


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output table under ``folder``.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. ``store`` must write
    under that ID and read only earlier batches, which makes it idempotent and gives exactly-once results.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table_path = f"{folder}/table"
        self.checkpoint_path = f"{folder}/checkpoint"

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful aggregation."""
        return source

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval``, such as ``"1 minute"``.

        If ``interval`` is omitted, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with overridden(
            self.spark, {SHUFFLE_PARTITIONS: get_shuffle_partitions(self.spark)}
        ):
            return (
                self.transform(source)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._store_and_tidy)
                .option("checkpointLocation", self.checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(source).awaitTermination()
        return self.result()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)
