"""Read and write archives with one gzip member per record, on any file system Spark supports."""

import gzip
import io
import zlib
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substr

from hostlens.sources.filesystem import batched_listing, escape_glob
from hostlens.sources.text_files import Paths, to_path_list

# Raised when reading a truncated or corrupt gzip stream from ``open_archive``.
DECOMPRESSION_ERRORS = (OSError, EOFError, zlib.error)

_READ_CHUNK_BYTES = 1 << 20


def read_archives(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each file under ``paths`` as ``path`` and ``content``. A file must fit in task memory and Spark's 2 GB limit."""
    with batched_listing(spark):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return reader.load([escape_glob(path) for path in to_path_list(paths)]).select(
            "path", "content"
        )


def open_archive(content: bytes) -> BinaryIO:
    """Open file content as a binary stream, decompressing it lazily if it is gzipped."""
    stream = io.BytesIO(content)
    return gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length can't trigger a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record so that it ends in a zero byte, as ``write_archives`` requires.

    A gzip member ends with the most significant byte of its uncompressed size, so only records of
    16 MB or more need an empty member appended.
    """
    member = gzip.compress(record, level, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def write_archives(members_df: DataFrame, output_dir: str, suffix: str) -> None:
    """Write each partition's ``member`` column to one file ending in ``suffix``, in the new ``output_dir``.

    Spark has no sink for raw bytes, but its text sink passes them through and commits safely when
    tasks fail. It appends a line separator to every row, which here supplies each member's last byte.
    """
    trimmed_df = members_df.select(
        substr("member", lit(1), F.length("member") - 1).cast("string")
    )
    trimmed_df.write.option("maxRecordsPerFile", 0).text(
        output_dir, compression="none", lineSep="\0"
    )
    spark = members_df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    for status in fs.globStatus(hadoop_path(f"{escape_glob(output_dir)}/part-*.txt")):
        part_path = status.getPath()
        if not fs.rename(
            part_path, hadoop_path(part_path.toString().removesuffix(".txt") + suffix)
        ):
            raise OSError(f"{part_path} could not be given the suffix {suffix}")
