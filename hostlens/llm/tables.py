"""Read corpus tables from a data directory and materialize intermediate tables for operators."""

from pyspark.sql import DataFrame, SparkSession

from hostlens.plans.scratch import new_scratch_path
from hostlens.session import overridden
from hostlens.sources.filesystem import escape_glob
from hostlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared scratch directory, and read it back.

    Downstream stages recover from this table after an executor loss, so Spark is configured to clean
    up the upstream shuffle files immediately instead of waiting for garbage collection. Arrow batches
    are kept small because each Python worker uses several times its batch size in memory.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with overridden(spark, _MATERIALIZE_CONF):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
