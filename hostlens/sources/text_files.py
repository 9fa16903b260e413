"""Read text files, tracking the source file and position of each line."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from hostlens.plans.joins import lookup_join
from hostlens.plans.ranking import compute_block_offsets
from hostlens.plans.scratch import materialize, freeze_plan
from hostlens.sources.filesystem import batched_listing, escape_glob, is_file

Paths = str | PathLike | Sequence[str | PathLike]

# Sort key that restores the original line order within a file.
POSITION_COLUMNS = ("split_start", "serial")

_COMPRESSION_SUFFIXES = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")
HIDDEN_PREFIXES = (".", "_")
# Hadoop's default LocalFileSystem looks for a sidecar checksum file and can't build its path if the name has a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list of strings."""
    return [
        str(path) for path in ([paths] if isinstance(paths, (str, PathLike)) else paths)
    ]


def scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files and directories into one row per line, with ``file_uri``, ``POSITION_COLUMNS`` and ``line``.

    Files may be plain or compressed, with LF or CRLF line endings. A leading byte-order mark is
    stripped; any other U+FEFF is preserved. Spark can't read files whose names start with ``.`` or
    ``_``, so they are skipped inside directories and raise ``ValueError`` when passed explicitly.
    """
    return _load(spark, "text", paths).select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the ``file_uri`` of each non-empty file under the given paths without opening any files."""
    return _load(spark, "binaryFile", paths).select(
        col("_metadata.file_path").alias("file_uri")
    )


def number_lines(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Replace ``POSITION_COLUMNS`` with a 1-based ``line_no`` per file. ``file_key`` must uniquely identify a file.

    Large files are read in parallel splits. A first pass materializes only the per-split offsets.
    """
    # Freeze the plan: Spark otherwise recomputes splits for each action, so line positions could differ between scans.
    lines = freeze_plan(lines)
    split_key = [*file_key, "split_start"]
    offsets = materialize(
        compute_block_offsets(
            lines, [*file_key, "file_uri"], *POSITION_COLUMNS, start=1
        )
    )
    validate_unique_file_keys(offsets, file_key)
    joined_df = lookup_join(lines, offsets.drop("file_uri"), split_key)
    return joined_df.withColumn("line_no", col("serial") + col("_shift")).drop(
        *POSITION_COLUMNS, "_shift"
    )


def validate_unique_file_keys(files: DataFrame, file_key: Sequence[str]) -> None:
    """Raise ``ValueError`` if two different values of ``file_uri`` have the same ``file_key``."""
    uri_bounds = files.groupBy(*file_key).agg(
        F.min("file_uri").alias("one"), F.max("file_uri").alias("other")
    )
    if collision := uri_bounds.filter(col("one") != col("other")).first():
        raise ValueError(
            f"{collision.one} and {collision.other} would count as the same file;"
            " rename one, or give a folder above both if they lie in different ones"
        )


def file_name(uri: Column) -> Column:
    """Decode a percent-encoded file name and strip its compression suffix."""
    name = when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
    suffix_lengths = [
        when(uri.endswith(suffix), len(suffix)) for suffix in _COMPRESSION_SUFFIXES
    ]
    return left(name, length(name) - coalesce(*suffix_lengths, lit(0)))


def _load(spark: SparkSession, file_format: str, paths: Paths) -> DataFrame:
    for path in to_path_list(paths):
        if path.rpartition("/")[2].startswith(HIDDEN_PREFIXES) and is_file(spark, path):
            raise ValueError(
                f"Spark skips files whose names start with '.' or '_'; rename or link {path}"
            )
    with batched_listing(spark):
        reader = spark.read.format(file_format).options(
            recursiveFileLookup=True, **_NO_CHECKSUM_OPTIONS
        )
        return reader.load([escape_glob(path) for path in to_path_list(paths)])
