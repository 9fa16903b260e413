"""Spark session defaults and hostlens-specific configuration."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_BYTES = "spark.hostlens.broadcastBytes"
TASK_BYTES = "spark.hostlens.taskBytes"
TASK_ROWS = "spark.hostlens.taskRows"

_MAX_CONCURRENT_ACTIONS = 8
_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 32 << 20,
    TASK_BYTES: 64 << 20,
    TASK_ROWS: 5_000_000,
}

# Log directories contain many small files. Spark's default 4 MB open cost overestimates their size,
# which causes the few large files to be packed into a single task.
TEXT_SCAN_DEFAULTS = {"spark.sql.files.openCostInBytes": "64k"}

SESSION_DEFAULTS = {
    **TEXT_SCAN_DEFAULTS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults, overridden by ``settings``.

    All operators also work with a caller-provided session.
    """
    return (
        SparkSession.builder.appName("hostlens")
        .config(map=SESSION_DEFAULTS | dict(settings or {}))
        .getOrCreate()
    )


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the configured value of a size threshold used to select an execution strategy.

    ``BROADCAST_BYTES`` is the maximum size of a broadcast table. ``TASK_BYTES`` and ``TASK_ROWS``
    cap the data for a single key in one task; larger keys are split across tasks. These thresholds
    never affect which rows a job processes.
    """
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE can't tune, such as stateful streaming shuffles."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, one per item, and return the results in input order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
