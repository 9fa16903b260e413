"""Pack consecutive lines of a file into one row, so a shuffle moves their metadata once and their text compressed.

A block has the column values of its first line, except that ``line`` holds all of its lines joined
by newlines. Text is only ever split on newline bytes, so it needn't be valid UTF-8.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

_CODEC = "zstd"
_LINE_BREAK = "\n"


def pack_lines(logs: DataFrame, serial: str, block_bytes: int) -> DataFrame:
    """Pack rows with consecutive ``serial`` values into compressed blocks of about ``block_bytes`` of text.

    Rows in a block match on every other column except ``line``, which must not contain a newline.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # Sort by host, because rows from hosts that share a file are interleaved in the scan.
            yield _compress_batch(batch.sort_by("host"), serial, block_bytes)

    return logs.mapInArrow(
        pack_batches, logs.withColumn("line", col("line").cast("binary")).schema
    )


def _compress_batch(
    batch: pa.RecordBatch, serial: str, block_bytes: int
) -> pa.RecordBatch:
    lines = batch["line"].fill_null("")
    size_buckets = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // block_bytes
    is_boundary = (np.diff(size_buckets) != 0) | (
        np.diff(batch[serial].to_numpy()) != 1
    )
    for column in batch.drop_columns([serial, "line"]).columns:
        is_boundary |= (
            pc.not_equal(column[:-1], column[1:])
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
    starts = np.flatnonzero(np.append(True, is_boundary))
    blocks = [
        pa.compress(text.as_buffer(), _CODEC, asbytes=True)
        for text in concat_lines(lines, starts)
    ]
    return batch.take(starts).set_column(
        batch.schema.get_field_index("line"), "line", pa.array(blocks, pa.binary())
    )


def decompress_block(block: pa.BinaryScalar) -> pa.Array:
    """Decompress a block into an array of lines."""
    text = pa.input_stream(block.as_buffer(), compression=_CODEC).read()
    return (
        pc.split_pattern(pa.array([text], pa.binary()), _LINE_BREAK)
        .flatten()
        .view(pa.string())
    )


def concat_lines(lines: pa.Array, starts: Sequence[int] = (0,)) -> pa.Array:
    """Join lines with newlines into uncompressed blocks, one beginning at each index in ``starts``."""
    return pc.binary_join(
        pa.ListArray.from_arrays([*starts, len(lines)], lines),
        pa.scalar(_LINE_BREAK, lines.type),
    )


def explode_blocks(blocks: DataFrame, serial: str) -> DataFrame:
    """Explode uncompressed blocks into one row per line, restoring each line's ``serial`` value."""

    @arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pc.split_pattern(texts, _LINE_BREAK)

    lines = blocks.select("*", posexplode(split("line")).alias("_place", "_line"))
    return lines.withColumns(
        {serial: col(serial) + col("_place"), "line": col("_line")}
    ).select(*blocks.columns)
