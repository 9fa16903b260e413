"""Joins and row expansion that tolerate hot keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from hostlens.plans.scratch import materialize
from hostlens.session import (
    BROADCAST_BYTES,
    TASK_ROWS,
    get_shuffle_partitions,
    get_size_limit,
)

_WORD_BYTES = 8
_COPIES_PER_CHUNK = 100_000


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed size of a row in bytes, including nested fields."""
    return sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in schema),
        lit(_WORD_BYTES).cast("long"),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        payload_bytes = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value) * word_bytes
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    else:
        return word_bytes
    return word_bytes + coalesce(payload_bytes, lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the table and tell whether it may be copied to every executor."""
    size_bytes = df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0
    return size_bytes <= get_size_limit(df.sparkSession, BROADCAST_BYTES)


class LookupJoiner:
    """Skew-tolerant join of ``rows`` to a lookup table with one row per join key.

    A lookup table within the broadcast limit is broadcast. Otherwise each hot key, one that exceeds the
    per-task row limit, is salted into as many buckets as it needs, and only those keys are replicated in
    the lookup table. The strategy is chosen once, so a loop can reuse it for successive versions of the table.
    If the lookup rows are large, pass a ``task_rows`` below the session's limit; this also disables broadcasting.
    """

    def __init__(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        task_rows: int | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._task_rows = task_rows or get_size_limit(rows.sparkSession, TASK_ROWS)
        self._hot_keys = (
            None
            if task_rows is None and fits_broadcast(lookup_df)
            else self._find_hot_keys()
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to ``lookup_df``. ``how`` may be ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self._hot_keys is None:
            return self._rows.join(broadcast(lookup_df), self._keys, how)
        n_salts = coalesce("_parts", lit(1))
        # Hashing the row with its partition id spreads duplicate rows and keeps the salt stable across task retries.
        # Floating-point columns are excluded, since a recomputed sum may differ in its last digits. So are maps and variants.
        hash_columns = [
            name
            for name, dtype in self._rows.dtypes
            if not re.search("double|float|map<|variant", dtype)
        ]
        rows = self._rows.withColumn("_origin", spark_partition_id())
        salted = self._salted(rows, pmod(xxhash64("_origin", *hash_columns), n_salts))
        replicated = self._salted(lookup_df, explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [*self._keys, "_salt"], how).drop(
            "_salt", "_origin"
        )

    def _find_hot_keys(self) -> DataFrame:
        n_salts = ceil(count("*") / self._task_rows)
        return materialize(
            self._rows.groupBy(*self._keys)
            .agg(n_salts.alias("_parts"))
            .filter(col("_parts") > 1)
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._hot_keys, self._keys, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key; see ``LookupJoiner``."""
    return LookupJoiner(rows, lookup_df, keys).join(lookup_df, how)


def join_aggregated(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a DataFrame just aggregated on ``keys``, leaving skew to adaptive query execution (AQE).

    Spark splits a skewed partition only if both sides come directly from their own shuffle,
    so the rebalance hint deliberately discards the aggregate's partitioning.
    """
    return rows.join(aggregated_df.hint("rebalance"), list(keys), how)


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across the whole cluster before a step that multiplies the row count.

    AQE sizes partitions by their input, so it would otherwise coalesce such a step into too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repeat_rows(
    rows: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row by its positive count in ``count_col``, splitting large counts across tasks."""
    columns = [name for name in rows.columns if name != count_col]
    chunks = rows.withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, lit(chunk)))
    )
    chunk_size = least(col(count_col) - col("_done"), lit(chunk)).cast("int")
    return (
        repartition_for_fanout(chunks, *columns, "_done")
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .select(*columns)
    )
