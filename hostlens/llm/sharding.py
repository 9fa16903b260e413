"""Shuffle a corpus uniformly at random into shards, using two passes over buckets that fit in memory."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from hostlens.llm.arrays import GOLDEN_RATIO_64, splitmix64
from hostlens.llm.frames import get_quoted_columns, unpack_row, with_random_keys
from hostlens.sources.filesystem import escape_glob

# Provides enough parallelism for small tables. Fixed so that the output order doesn't depend on the cluster.
_MIN_BUCKETS = 256


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` in uniformly random order.

    The first pass partitions rows by a seeded hash into buckets of about ``bucket_bytes``. The second
    shuffles each bucket in memory with Fisher-Yates. The buckets are then concatenated and split into
    shards whose row counts differ by at most one. The same input and seed give the same result on any cluster.

    Any schema is supported. Nulls and empty texts get no special handling, and a text longer than
    ``bucket_bytes`` just makes its bucket larger. Duplicate rows are preserved and shuffled
    independently. With fewer rows than shards the last shards are empty, and empty input gives empty
    output. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    keyed_df, key_sizes_df = with_random_keys(df, seed, size=_estimate_row_bytes(df))
    total_rows, total_bytes = key_sizes_df.agg(count("*"), F.sum("size")).first()
    bucket = pmod(
        "key", lit(max(_MIN_BUCKETS, math.ceil((total_bytes or 0) / bucket_bytes)))
    ).alias("bucket")
    schema = StructType([keyed_df.schema["row"]]).add("position", "long").toNullable()

    def shuffle_bucket(table: pa.Table) -> pa.Table:
        key_order = pc.sort_indices(table["key"], null_placement="at_end").to_numpy()
        plan = table["plan"][key_order[-1]].as_py()
        if plan is None or plan["count"] != table.num_rows - 1:
            raise RuntimeError(
                "the table changed between the two passes; store it before sharding it"
            )
        order = key_order[fisher_yates_permutation(plan["count"], plan["seed"])]
        positions = plan["first"] + np.arange(plan["count"])
        return pa.table({"row": table["row"].take(order), "position": positions}).cast(
            to_arrow_schema(schema)
        )

    # Pass each bucket's plan as an extra row with a null key. A second input would need its own sort buffer.
    plan_struct = struct("count", "first", xxhash64(lit(seed), "bucket").alias("seed"))
    plans_df = _compute_bucket_offsets(key_sizes_df.groupBy(bucket).count()).select(
        "bucket", plan_struct.alias("plan")
    )
    shuffled_df = (
        keyed_df.select("row", "key", bucket)
        .unionByName(plans_df, allowMissingColumns=True)
        .groupBy("bucket")
        .applyInArrow(shuffle_bucket, schema)
    )
    return unpack_row(
        shuffled_df.withColumns(_assign_shard_slots(total_rows, num_shards)),
        "shard",
        "slot",
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` as Parquet to the new directory ``path`` and read it back.

    Each shard is a ``shard=<n>`` partition. Each task writes the buckets it shuffled, in slot order.
    """
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(*get_quoted_columns(df))
    )


def fisher_yates_permutation(size: int, seed: int) -> list[int]:
    """Return a seeded permutation of ``range(size)`` that is stable across library versions."""
    draws = splitmix64(
        np.uint64(seed % (1 << 64))
        + np.arange(size, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)
    ).tolist()
    order = list(range(size))
    for i in range(size - 1, 0, -1):
        j = draws[i] % (i + 1)
        order[i], order[j] = order[j], order[i]
    return order


def _estimate_row_bytes(df: DataFrame) -> Column:
    sizes = (
        coalesce(octet_length(column.cast("string")), lit(0)) + 8
        for column in get_quoted_columns(df)
    )
    return sum(sizes, lit(64).cast("long"))


def _compute_bucket_offsets(counts_df: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset with a two-level prefix sum: within and across runs of buckets."""
    counts_df = counts_df.withColumn("run", shiftright("bucket", 12))
    runs_df = counts_df.groupBy("run").agg(F.sum("count").alias("rows"))
    runs_df = runs_df.select(
        "run", (F.sum("rows").over(Window.orderBy("run")) - col("rows")).alias("before")
    )
    offset_in_run = F.sum("count").over(
        Window.partitionBy("run").orderBy("bucket")
    ) - col("count")
    return counts_df.join(runs_df, "run").select(
        "bucket", "count", (col("before") + offset_in_run).alias("first")
    )


def _assign_shard_slots(total_rows: int, num_shards: int) -> dict[str, Column]:
    """Derive ``shard`` and ``slot`` from ``position``. The first shards each take one of the remainder rows."""
    base_size, remainder = divmod(total_rows, num_shards)
    large_shard_sql = f"position div {base_size + 1}"
    small_shard_sql = f"(position - {remainder}) div {max(base_size, 1)}"
    shard = greatest(expr(large_shard_sql), expr(small_shard_sql))
    return {
        "shard": shard.cast("int"),
        "slot": col("position") - shard * base_size - least(shard, lit(remainder)),
    }
