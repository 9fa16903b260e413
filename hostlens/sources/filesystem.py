"""Read-only helpers built on the Hadoop FileSystem API."""

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from hostlens.session import overridden

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to one task per core instead of one per directory."""
    return overridden(
        spark, {_LISTING_PARALLELISM: spark.sparkContext.defaultParallelism}
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path as a literal."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def to_qualified_uris(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Convert paths to absolute, percent-encoded URIs in the format of Spark's ``_metadata.file_path``."""
    hadoop_path, hadoop_conf = _get_hadoop_handles(spark)
    uris = []
    for path in map(hadoop_path, paths):
        qualified = path.getFileSystem(hadoop_conf).makeQualified(path)
        uris.append(hadoop_path(qualified.toString()).toUri().toString())
    return uris


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, or an empty list if it doesn't exist."""
    hadoop_path, hadoop_conf = _get_hadoop_handles(spark)
    glob = hadoop_path(f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString()
        for status in glob.getFileSystem(hadoop_conf).globStatus(glob) or ()
    ]


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """List a directory non-recursively as sorted ``(name, is_dir)`` pairs.

    Returns an empty list if ``folder`` is not an existing directory.
    """
    hadoop_path, hadoop_conf = _get_hadoop_handles(spark)
    path = hadoop_path(folder)
    filesystem = path.getFileSystem(hadoop_conf)
    statuses = filesystem.listStatus(path) if filesystem.isDirectory(path) else ()
    return sorted(
        (status.getPath().getName(), status.isDirectory()) for status in statuses
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a directory."""
    hadoop_path, hadoop_conf = _get_hadoop_handles(spark)
    return hadoop_path(path).getFileSystem(hadoop_conf).isFile(hadoop_path(path))


def _get_hadoop_handles(spark: SparkSession):
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )
