"""DataFrame helpers that handle arbitrary column names and duplicate rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    first,
    inline,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType
from pyspark.sql.pandas.types import to_arrow_schema

from hostlens.llm.arrays import SLICE_BYTES, iter_batch_slices
from hostlens.llm.tables import store
from hostlens.plans.joins import fits_broadcast, repartition_for_fanout

# The two halves of a 128-bit hash used as the join key for a text or row.
DIGEST_COLUMNS = ["digest_high", "digest_low"]

_DUPLICATES_PER_TASK = 1000

MetricsFn = Callable[..., Mapping[str, Sequence]]


def get_quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names with dots or backticks resolve correctly."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into the struct ``row`` to avoid name collisions with intermediate columns."""
    return struct(*get_quoted_columns(df)).alias("row")


def digest(*values: Column | str) -> list[Column]:
    """Hash ``values`` into the ``DIGEST_COLUMNS``."""
    return [xxhash64(lit(name), *values).alias(name) for name in DIGEST_COLUMNS]


def get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return row hash inputs. Spark's hash skips nulls and rejects maps, so add null flags and JSON-encode nested types."""
    hash_inputs = []
    for column, field in zip(get_quoted_columns(df), df.schema):
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        hash_inputs += [column.isNull(), to_json(column) if is_nested else column]
    return hash_inputs


def unpack_row(df: DataFrame, *added_columns: str) -> DataFrame:
    """Select the fields of ``row`` followed by ``added_columns``, which replace fields with the same names."""
    passthrough_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_fields), *added_columns
    )


def with_batch_metrics(
    df: DataFrame,
    inputs: Sequence[Column | str],
    schema: str,
    metrics_fn: MetricsFn,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` without a shuffle, replacing any with the same names.

    ``metrics_fn`` is called on about ``slice_bytes`` of text at a time, with one Arrow array per
    input; the first input is the text. It returns a mapping from each new column's name to its values.
    """
    metrics_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(metrics_schema))

    @arrow_udf(metrics_schema)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch.field(0), slice_bytes):
                metrics = metrics_fn(*batch[batch_slice].flatten())
                arrays = [
                    pa.array(metrics[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    passthrough_columns = [
        column
        for column, name in zip(get_quoted_columns(df), df.columns)
        if name.lower() not in metrics_schema.names
    ]
    # Emit the new columns through a generator (inline) so that filtering on them doesn't evaluate the UDF twice.
    return df.select(
        *passthrough_columns, inline(array(compute_metrics(struct(*inputs))))
    )


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row's values and emit the tuples it yields in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                for result in func(*(value.as_py() for value in row)):
                    buffer.append(result)
                    buffer_size += sum(
                        len(value)
                        for value in result
                        if isinstance(value, (str, bytes))
                    )
                    if buffer_size >= SLICE_BYTES:
                        yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                        buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def with_random_keys(
    df: DataFrame, seed: int, **metadata: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a seeded 64-bit ``key`` that is independent of row order and partitioning.

    Returns the input as ``row`` and ``key``, and a narrow index of ``key`` and the ``metadata`` columns,
    backed by a materialized table. Duplicate rows get distinct keys: they are counted, then
    re-expanded with a copy number. Input without duplicate rows is not shuffled.
    """
    metadata_columns = [column.alias(name) for name, column in metadata.items()]
    hashes = digest(*get_hashable_columns(df))
    index_df = store(
        df.select(*hashes, *metadata_columns)
        .groupBy(*DIGEST_COLUMNS, *metadata)
        .agg(count("*").alias("copies"))
    )
    max_copies = index_df.agg(F.max("copies")).first()[0] or 1

    def explode_with_keys(counts_df: DataFrame, *columns: str) -> DataFrame:
        chunks_df = counts_df.withColumn(
            "done",
            explode(sequence(lit(0), col("copies") - 1, lit(_DUPLICATES_PER_TASK))),
        )
        chunks_df = (
            repartition_for_fanout(chunks_df, *DIGEST_COLUMNS, "done")
            if max_copies > _DUPLICATES_PER_TASK
            else chunks_df
        )
        last_copy = least(col("done") + _DUPLICATES_PER_TASK, "copies") - 1
        copies_df = chunks_df.withColumn("copy", explode(sequence("done", last_copy)))
        return copies_df.select(*columns, _build_random_key(seed, col("copy")))

    def assign_duplicate_keys(duplicates_df: DataFrame) -> DataFrame:
        return explode_with_keys(
            duplicates_df.groupBy(*DIGEST_COLUMNS).agg(
                first("row").alias("row"), count("*").alias("copies")
            ),
            "row",
        )

    hashed_df = df.select(pack_row(df), *hashes)
    duplicate_digests_df = index_df.where(col("copies") > 1).select(*DIGEST_COLUMNS)
    if max_copies == 1:
        keyed_df = hashed_df.select("row", _build_random_key(seed, lit(0)))
    elif fits_broadcast(duplicate_digests_df):
        unique_df = hashed_df.join(
            broadcast(duplicate_digests_df), DIGEST_COLUMNS, "left_anti"
        ).select("row", _build_random_key(seed, lit(0)))
        keyed_df = unique_df.unionByName(
            assign_duplicate_keys(
                hashed_df.join(
                    broadcast(duplicate_digests_df), DIGEST_COLUMNS, "left_semi"
                )
            )
        )
    else:
        keyed_df = assign_duplicate_keys(hashed_df)
    return keyed_df, explode_with_keys(index_df, *metadata)


def _build_random_key(seed: int, copy_number: Column) -> Column:
    return xxhash64(lit(seed), *DIGEST_COLUMNS, copy_number.cast("long")).alias("key")
