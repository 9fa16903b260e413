"""Versioned storage for the current ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hostlens.operators.ratings import get_latest_ratings, merge_ratings
from hostlens.sources.rating_files import (
    filter_invalid_lines,
    parse_rating_lines,
    filter_valid_lines,
)
from hostlens.sources.stored import AppendTable, SnapshotTable


class RatingStore:
    """Stores one rating per user and product. Each merge writes a new version, so an interrupted merge has no effect."""

    def __init__(self, spark: SparkSession, store: str):
        self._ratings = SnapshotTable(
            spark,
            f"{store}/ratings",
            "user_id bigint, product_id bigint, rating int, outcome string",
        )
        self._rejects = AppendTable(
            spark, f"{store}/rejects", "file_name string, line string, problem string"
        )

    def initialize(self, history_df: DataFrame) -> None:
        """Load the latest rating per user and product from ``history_df``, unless the store already exists."""
        if not self._ratings.batches():
            self._ratings.replace(
                0, get_latest_ratings(history_df).withColumn("outcome", lit("inserted"))
            )

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert uploaded lines (``line_id``, ``file_name``, ``line``) and append invalid ones to the rejects table."""
        version = self._ratings.next_batch()
        parsed_df = parse_rating_lines(lines_df)
        self._rejects.append(version, filter_invalid_lines(parsed_df))
        self._ratings.replace(
            version,
            merge_ratings(
                self._ratings.read(before=version), filter_valid_lines(parsed_df)
            ),
        )

    def read(self) -> DataFrame:
        """Return the current ratings, each with its ``outcome`` from the latest merge."""
        return self._ratings.read()

    def rejects(self) -> DataFrame:
        """Return the lines rejected by completed merges, with the reason in ``problem``."""
        return self._rejects.read(before=self._ratings.next_batch())
