"""Read text logs from one file or directory per host, and write them partitioned by host."""

import os
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    substr,
    substring_index,
    when,
)

from hostlens.sources import text_files
from hostlens.sources.filesystem import (
    batched_listing,
    escape_glob,
    glob_paths,
    to_qualified_uris,
)
from hostlens.sources.tables import create_small_table

# Either paths whose last segment is the host name, or a mapping from host name to one or more paths.
LogPaths = text_files.Paths | Mapping[str, text_files.Paths]

# Sort key that orders a host's rows from ``scan_logs`` by file name, then by position in the file.
SCAN_ORDER = ("file_name", "file_uri", *text_files.POSITION_COLUMNS)


def group_paths_by_host(paths: LogPaths) -> dict[str, list[str]]:
    """Map each host to its paths. Raise ``ValueError`` if an inferred host name is empty or duplicated."""
    if isinstance(paths, Mapping):
        return {
            host: text_files.to_path_list(host_paths)
            for host, host_paths in paths.items()
        }
    host_path_pairs = [
        (path.rstrip("/").rpartition("/")[2], path)
        for path in text_files.to_path_list(paths)
    ]
    host_counts = Counter(host for host, _ in host_path_pairs)
    invalid_paths = [
        path for host, path in host_path_pairs if not host or host_counts[host] > 1
    ]
    if invalid_paths:
        raise ValueError(
            f"these paths have no host label of their own, so name their hosts: {invalid_paths}"
        )
    return {host: [path] for host, path in host_path_pairs}


def scan_logs(spark: SparkSession, paths: LogPaths) -> DataFrame:
    """Lazily read all hosts' logs in a single pass as ``host``, ``line`` and the ``SCAN_ORDER`` columns."""
    return _read_with_host_labels(spark, paths, text_files.scan_lines).select(
        "host", *SCAN_ORDER, "line"
    )


def read_logs(spark: SparkSession, paths: LogPaths) -> DataFrame:
    """Read all hosts' logs as ``host``, ``file_name``, ``line_no`` and ``line``, including blank lines.

    ``file_name`` is relative to the host's directory and has no compression suffix. Raises
    ``ValueError`` if two of a host's files map to the same name, such as ``messages.1`` and ``messages.1.gz``.
    """
    lines = _read_with_host_labels(spark, paths, text_files.scan_lines)
    return text_files.number_lines(lines, ["host", "file_name"]).select(
        "host", "file_name", "line_no", "line"
    )


def list_log_files(spark: SparkSession, paths: LogPaths) -> DataFrame:
    """List the ``host``, ``file_name`` and ``file_uri`` of each non-empty log file without reading its contents."""
    return _read_with_host_labels(spark, paths, text_files.list_files)


def scan_listed_files(files: DataFrame) -> DataFrame:
    """Read a subset of the files from ``list_log_files`` as ``host``, ``file_name`` and ``line``.

    The paths are collected to the driver to plan the scan; Spark already holds the full listing there.
    """
    paths = [
        unquote(uri)
        for uri in files.select("file_uri").toArrow()["file_uri"].unique().to_pylist()
    ]
    lines = text_files.scan_lines(files.sparkSession, paths)
    return lines.join(files, "file_uri").select("host", "file_name", "line")


def _read_with_host_labels(
    spark: SparkSession,
    paths: LogPaths,
    read_fn: Callable[[SparkSession, Sequence[str]], DataFrame],
) -> DataFrame:
    """Read the paths with ``read_fn`` and add ``host`` and ``file_name`` columns.

    Paths of equal depth share one scan, so the query plan doesn't grow with the number of hosts.
    """
    host_path_pairs = [
        (host, path)
        for host, host_paths in group_paths_by_host(paths).items()
        for path in host_paths
    ]
    roots_by_depth = defaultdict(set)
    for (host, _), uri in zip(
        host_path_pairs, to_qualified_uris(spark, [path for _, path in host_path_pairs])
    ):
        roots_by_depth[uri.count("/")].add((host, uri))
    scans = [
        _label_files(
            read_fn(spark, sorted({unquote(uri) for _, uri in roots})), roots, depth
        )
        for depth, roots in (roots_by_depth or {0: set()}).items()
    ]
    return reduce(DataFrame.unionByName, scans)


def _label_files(df: DataFrame, roots: set[tuple[str, str]], depth: int) -> DataFrame:
    """Join each row to the host whose root URI is a prefix of its ``file_uri``. Each root has ``depth`` slashes.

    The broadcast lookup table is small because it contains only the caller-supplied paths.
    """
    # These expressions run for every line, so strip the common URI prefix first.
    prefix = os.path.commonprefix([uri for _, uri in roots]).rpartition("/")[0] + "/"
    uri_suffix = substr(
        col("file_uri").cast("binary"), lit(len(prefix.encode()) + 1)
    ).cast("string")
    relative_roots = [(host, uri.removeprefix(prefix)) for host, uri in roots]
    host_lookup = create_small_table(
        df.sparkSession, relative_roots, "host string, root string"
    )
    path, root = col("rest"), col("root")
    name = when(path == root, substring_index(path, "/", -1)).otherwise(
        substr(path, length(root) + 2)
    )
    return (
        df.withColumn("rest", uri_suffix)
        .withColumn("root", substring_index(path, "/", depth + 1 - prefix.count("/")))
        .join(broadcast(host_lookup), "root", "left")
        .withColumn(
            "host", coalesce("host", raise_error(concat(lit("no host for "), path)))
        )
        .withColumn("file_name", name)
        .withColumn("file_name", text_files.file_name(col("file_name")))
        .drop("rest", "root")
    )


def write_logs(
    logs: DataFrame,
    path: str,
    order_by: Sequence[str] = ("line_id",),
    replace_all: bool = False,
) -> None:
    """Write logs as text under ``<path>/host=<host>/``, sorted by ``order_by`` across part files in name order.

    Range partitioning lets a high-volume host be written in parallel. Only the partitions of the
    hosts in ``logs`` are overwritten, unless ``replace_all`` is set.
    """
    write_partitioned_logs(
        logs.repartitionByRange("host", *order_by), path, order_by, replace_all
    )


def write_partitioned_logs(
    partitioned_logs: DataFrame, path: str, order_by: Sequence[str], replace_all: bool
) -> None:
    """Write logs that are already range-partitioned by ``host`` and ``order_by``. See ``write_logs``."""
    (
        partitioned_logs.sortWithinPartitions("host", *order_by)
        .select("host", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("host")
        .text(path)
    )


def read_written_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_logs`` under ``path`` as ``host`` and ``line``."""
    if not glob_paths(spark, path, "host=*"):
        return create_small_table(spark, [], "host string, line string")
    with batched_listing(spark):
        lines = spark.read.schema("line string, host string").text(escape_glob(path))
    return lines.select("host", "line")
