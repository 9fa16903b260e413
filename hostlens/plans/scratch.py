"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hostlens.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A session in local mode that names none gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="hostlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so that Spark's iterative algorithms can truncate their lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/hostlens-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that ``new_scratch_path`` allocated inside the ``with`` block.

    DataFrames built in the block may read from those paths, so consume them before it exits.
    """
    scratch_paths = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch path as Parquet, then read it back.

    Besides truncating the lineage, this makes generated IDs stable, enables downstream column pruning
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def freeze_plan(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with its physical plan pinned, so that all actions reuse the same file splits and shuffles."""
    # Round-trip string columns as binary to preserve values that aren't valid UTF-8.
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    spark = rows.sparkSession
    jdf = rows.withColumns(
        {name: rows[name].cast("binary") for name in string_cols}
    )._jdf
    frozen_df = DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
    return frozen_df.withColumns(
        {name: frozen_df[name].cast("string") for name in string_cols}
    )
