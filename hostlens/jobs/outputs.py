"""Helpers for writing job output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hostlens.sources.filesystem import escape_glob


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(*df.columns)
    )
