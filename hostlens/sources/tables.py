"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostlens.sources.filesystem import escape_glob

SCHEMAS = {
    "host_logs": "line_id bigint, host string, file_name string, received_at timestamp_ntz, line string",
    "log_sources": "source_id bigint, log_path string",
    "rating_lines": "line_id bigint, file_name string, line string",
    "ratings": "user_id bigint, product_id bigint, rating int, rated_at timestamp_ntz",
    "user_factors": "user_id bigint, features array<float>",
    "product_factors": "product_id bigint, features array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a non-glob path to be a directory. A single-alternative glob also matches a file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as job arguments, whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
