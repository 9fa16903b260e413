"""Crash-safe Parquet tables that are updated in numbered batches.

Each batch is written to its own ``batch=<n>`` directory and is committed once Spark writes the
``_SUCCESS`` marker. Rewriting a batch overwrites it, so micro-batch replays and reruns are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from hostlens.sources.filesystem import escape_glob, glob_paths


class _BatchedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{schema}, batch bigint")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        markers = glob_paths(self._spark, self._path, "batch=*/_SUCCESS")
        batch_ids = sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def _write(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        columns = [
            col(field.name).cast(field.dataType) for field in self._schema.fields[:-1]
        ]
        (
            df.select(*columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .partitionBy(*partition_by)
            .parquet(f"{self._path}/batch={batch_id}")
        )

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(*null_columns).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        batch_dirs = [
            escape_glob(f"{self._path}/batch={batch_id}") for batch_id in batch_ids
        ]
        return reader.parquet(*batch_dirs).select(*self._schema.names)


class AppendTable(_BatchedTable):
    """An append-only table in which each batch adds rows."""

    def append(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one batch and return its rows, read back from storage."""
        self._write(batch_id, df, partition_by)
        return self._read([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only those with IDs less than ``before``."""
        return self._read(self.batches(before)).drop("batch")


class CompactedTable(AppendTable):
    """An append-only table with tiered compaction, for many batches with consecutive IDs starting at 0.

    Every fourth batch is merged with the previous three, every sixteenth with the previous fifteen, and so on.
    A read therefore opens at most three directories per tier, and lists no others when ``before`` is
    given. Compacted batches are sorted by ``sort_by`` to enable data skipping on those columns.
    """

    FAN_IN = 4

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_by: Sequence[str] = ()
    ):
        super().__init__(spark, path, schema)
        self._sort_by = list(sort_by)

    def append(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one batch and return the rows in its directory, including any compacted from earlier batches."""
        if ids_to_compact := sorted(
            set(self._covering(batch_id)) - set(self._covering(batch_id + 1))
        ):
            df = df.select(*self._schema.names[:-1]).union(
                self._read(ids_to_compact).drop("batch")
            )
            if self._sort_by:
                df = df.repartitionByRange(*self._sort_by).sortWithinPartitions(
                    *self._sort_by
                )
            else:
                df = df.hint("rebalance")
        return super().append(batch_id, df, partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only those with IDs less than ``before``."""
        return self._read(
            self._covering(self.next_batch() if before is None else before)
        ).drop("batch")

    def _covering(self, num_batches: int) -> list[int]:
        """Return the IDs of the directories that together cover the first ``num_batches`` batches exactly once."""
        batch_ids, span = [], 1
        while num_batches:
            while num_batches % (span * self.FAN_IN) == 0:
                span *= self.FAN_IN
            batch_ids.append(num_batches - 1)
            num_batches -= span
        return batch_ids


class SnapshotTable(_BatchedTable):
    """A versioned table in which each batch is a full snapshot."""

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Write a new snapshot."""
        self._write(batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally prior to batch ``before``. The result is empty if there is none."""
        return self._read(self.batches(before)[-1:]).drop("batch")

    def history(self) -> DataFrame:
        """Read all snapshots, with a ``batch`` column identifying each."""
        return self._read(self.batches())


class UpsertTable(_BatchedTable):
    """A merge-on-read table: each batch stores changed rows, and reads return the latest row per key.

    A full snapshot is written every ``FULL_EVERY`` batches, so a read never merges more batches than that.
    ``deleted`` names an optional boolean tombstone column. A row where it is true deletes its key,
    and the tombstone is purged at the next full snapshot.
    """

    FULL_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        deleted: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._is_live = ~col(deleted) if deleted else lit(True)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` must contain at most one row per key."""
        if batch_id > 0 and batch_id % self.FULL_EVERY == 0:
            existing_df = self.read(before=batch_id).withColumn(
                "batch", lit(batch_id - 1)
            )
            df = self._latest(
                df.withColumn("batch", lit(batch_id)).unionByName(existing_df)
            ).filter(self._is_live)
        self._write(batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row for each key, optionally using only batches with IDs less than ``before``."""
        batch_ids = self.batches(before)
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % self.FULL_EVERY == 0),
            default=0,
        )
        ids_to_merge = [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        df = self._read(ids_to_merge)
        return (
            df.drop("batch") if len(ids_to_merge) <= 1 else self._latest(df)
        ).filter(self._is_live)

    def _latest(self, df: DataFrame) -> DataFrame:
        row_struct = struct(*self._schema.names[:-1])
        return (
            df.groupBy(*self._keys)
            .agg(max_by(row_struct, "batch").alias("row"))
            .select("row.*")
        )
