"""Streaming error monitoring for a factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from hostlens.operators.scoring import score_pairs
from hostlens.sources.models import FactorModel
from hostlens.sources.stored import SnapshotTable
from hostlens.streaming.job import StreamJob

_TOTAL_COLUMNS = ("n_ratings", "n_scored", "squared_error")


class DailyModelError(StreamJob):
    """Track a model's daily coverage and mean squared error on incoming ratings to decide when to retrain.

    Scoring runs per micro-batch so that the joins can adapt to the model's size and to skew from popular products.
    """

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self._model = model
        schema = (
            "rated_on date, n_ratings bigint, n_scored bigint, squared_error double"
        )
        self._days = SnapshotTable(spark, self.table_path, schema)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(col("rated_at").isNotNull()).withColumn(
            "rated_on", col("rated_at").cast("date")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_pairs(batch_df, self._model, "rated_on").select(
            "rated_on", *_TOTAL_COLUMNS
        )
        grouped_by_day = scored_df.unionByName(
            self._days.read(before=batch_id)
        ).groupBy("rated_on")
        self._days.replace(
            batch_id,
            grouped_by_day.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)),
        )

    def result(self) -> DataFrame:
        mse = try_divide("squared_error", "n_scored")
        return self._days.read().select(
            "rated_on", "n_ratings", "n_scored", mse.alias("mse")
        )
