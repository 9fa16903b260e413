"""Streaming jobs that deduplicate or anonymize log lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sha2, unhex, when

from hostlens.functions.clock import (
    DEFAULT_YEAR,
    SECONDS_PER_HOUR,
    epoch_to_date,
    has_valid_timestamp,
    parse_epoch_seconds,
    floor_to_period,
)
from hostlens.jobs.incremental import PseudonymStore
from hostlens.operators.anonymize import WHOLE_WORD_RULE
from hostlens.plans.name_search import NameSearch
from hostlens.plans.scratch import materialize
from hostlens.sources.filesystem import batched_listing, escape_glob
from hostlens.sources.stored import AppendTable, CompactedTable
from hostlens.streaming.job import StreamJob


def _hour_in(hours: list[int]) -> Column:
    """Build an ``hour IN hours`` filter, split up because a long IN list is pushed down to Parquet as a min/max range."""
    if len(hours) <= 8:
        return col("hour").isin(hours)
    return _hour_in(hours[::2]) | _hour_in(hours[1::2])


class UniqueLines(StreamJob):
    """Drop duplicate log lines resent by a forwarder. Lines must arrive in ``line_id`` order.

    Only the first occurrence of each line is kept per host. Lines without a timestamp, such as blank
    ones, are all kept because resent duplicates can't be distinguished from legitimate repeats.

    A duplicate may arrive arbitrarily late, and streaming state for every line ever seen would be as
    large as the log itself. Instead, each micro-batch is anti-joined against a compacted index of line
    digests. Duplicates share a timestamp, so only the hours present in the batch are read from the index.
    """

    def __init__(self, spark: SparkSession, folder: str, year: int = DEFAULT_YEAR):
        super().__init__(spark, folder)
        self._year = year
        self._kept = AppendTable(
            spark,
            self.table_path,
            "line_id bigint, host string, line string, log_date date",
        )
        self._index = CompactedTable(
            spark, f"{folder}/index", "hour bigint, digest binary", ["hour", "digest"]
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        line = col("line")
        hour = when(
            has_valid_timestamp(line, self._year),
            floor_to_period(parse_epoch_seconds(line, self._year), SECONDS_PER_HOUR),
        )
        return source_df.select("line_id", "host", "line", hour.alias("hour"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        digest = unhex(sha2(concat_ws("\n", "host", "line"), 256)).alias("digest")
        untimed_id = when(col("hour").isNull(), col("line_id")).alias("untimed_id")
        deduped_df = batch_df.groupBy("hour", "host", "line", untimed_id).agg(
            F.min("line_id").alias("line_id")
        )
        if batch_id > 0:
            hours = [
                row.hour
                for row in batch_df.select("hour").dropna().distinct().collect()
            ]
            index_df = self._index.read(before=batch_id).filter(_hour_in(hours))
            deduped_df = deduped_df.select("*", digest).join(
                index_df, ["hour", "digest"], "left_anti"
            )
        appended_df = self._kept.append(
            batch_id,
            deduped_df.withColumn("log_date", epoch_to_date(col("hour"))),
            ["log_date"],
        )
        self._index.append(
            batch_id, self.transform(appended_df).select("hour", digest).dropna()
        )

    def result(self) -> DataFrame:
        return self._kept.read().drop("log_date")


class AnonymizedLines(StreamJob):
    """Replace whole-word matches of user names with pseudonyms. The mapping is not included in the output.

    If ``mapping`` is provided, it is never updated. Otherwise, each micro-batch first adds its new users
    to ``dictionary``, so a name is only anonymized from the batch containing its first session onward.

    Lines are written with their ``line_id`` to ``host=<host>/batch=<n>``; a replayed micro-batch
    overwrites only its own partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, mapping: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.dictionary = PseudonymStore(spark, f"{folder}/mapping")
        self._fixed = None if mapping is None else NameSearch(materialize(mapping))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._fixed is None:
            self.dictionary.extend(batch_df)
        name_search = self._fixed or NameSearch(self.dictionary.read())
        lines_df = batch_df.select("line_id", "host", "line")
        (
            name_search.rewrite_in_ranges(lines_df, WHOLE_WORD_RULE, ["line_id"])
            .withColumn("batch", lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("host", "batch")
            .parquet(self.table_path)
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(
            "line_id bigint, line string, host string, batch bigint"
        )
        with batched_listing(self.spark):
            return reader.parquet(escape_glob(self.table_path)).select(
                "line_id", "host", "line"
            )
