"""Write anonymized copies of the logs for sharing.

The anonymized text goes to ``<output>/anonymized``, partitioned by host. The pseudonym mapping, which
reverses the anonymization, goes to ``<output>/mapping`` so that the logs can be shared without it.
"""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hostlens.operators.pseudonyms import pseudonym_usage
from hostlens.plans.line_blocks import explode_blocks
from hostlens.plans.name_search import NameSearch, RewritePass
from hostlens.plans.scratch import materialize, freeze_plan
from hostlens.session import run_in_parallel, get_shuffle_partitions
from hostlens.sources.filesystem import batched_listing, escape_glob, glob_paths
from hostlens.sources.log_files import (
    SCAN_ORDER,
    read_written_logs,
    write_partitioned_logs,
)

LOGS_FOLDER = "anonymized"
MAPPING_FOLDER = "mapping"


def write_anonymized_logs(
    logs: DataFrame,
    mapping: DataFrame,
    rule: Sequence[RewritePass],
    output: str,
    sort_columns: Sequence[str] = ("line_id",),
    replace_all: bool = False,
    hosts: Collection[str] = (),
    drawn: DataFrame | None = None,
    reuse_rows: bool = False,
) -> DataFrame:
    """Anonymize ``logs`` with ``rule``, write them by ``sort_columns`` along with the mapping, and return the rows.

    With a per-host mapping, a rerun overwrites only the log and mapping partitions of the hosts in
    ``logs`` and in ``hosts``, even those with no new rows, unless ``replace_all`` is set. A fleet-wide
    mapping renumbers every user, so it always overwrites all partitions.

    Logs in ``SCAN_ORDER`` are scanned only once if ``drawn`` supplies lines sampled in an earlier pass
    for range partitioning; see ``NameSearch.rewrite_in_blocks``. For other logs, set ``reuse_rows``
    if the returned rows will be read, to avoid applying a broadcast mapping to them a second time.
    """
    spark = logs.sparkSession
    per_host = "host" in mapping.columns and not replace_all
    logs_path = f"{output}/{LOGS_FOLDER}"
    mapping_path = f"{output}/{MAPPING_FOLDER}"
    old_log_files, old_mapping_files = (
        _list_part_files(spark, path) if per_host else {}
        for path in (logs_path, mapping_path)
    )

    mapping = materialize(mapping)
    search = NameSearch(mapping)
    if tuple(sort_columns) == SCAN_ORDER:
        partitioned = freeze_plan(
            search.rewrite_in_blocks(logs, rule, sort_columns, drawn)
        )
        anonymized = explode_blocks(partitioned, sort_columns[-1])
    elif search.in_place and not reuse_rows:
        partitioned, anonymized = search.rewrite_in_ranges(
            logs, rule, sort_columns
        ), search.rewrite(logs, rule)
    else:
        # Downstream reads of the returned rows reuse the shuffle that the write requires.
        anonymized = partitioned = freeze_plan(
            search.rewrite_in_ranges(logs, rule, sort_columns, before_shuffle=True)
        )
    writes = [
        lambda: _write_mapping(mapping, mapping_path, per_host),
        lambda: write_partitioned_logs(
            partitioned, logs_path, sort_columns, replace_all=not per_host
        ),
    ]
    run_in_parallel(spark, lambda write: write(), writes)

    if old_log_files or old_mapping_files:
        target_hosts = {
            *hosts,
            *(
                host
                for file, host in _list_part_files(spark, logs_path).items()
                if file not in old_log_files
            ),
        }
        empty_logs = logs.select("line").limit(0)
        empty_mapping = mapping.drop("host").limit(0)
        for partition_dir in _find_stale_partitions(
            spark, logs_path, old_log_files, target_hosts
        ):
            empty_logs.write.mode("overwrite").text(partition_dir)
        for partition_dir in _find_stale_partitions(
            spark, mapping_path, old_mapping_files, target_hosts
        ):
            empty_mapping.write.mode("overwrite").parquet(partition_dir)
    return anonymized


def _list_part_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each part file under ``path`` to its host."""
    files = glob_paths(spark, path, "host=*/part-*")
    return {file: unquote(file.split("/")[-2].removeprefix("host=")) for file in files}


def _find_stale_partitions(
    spark: SparkSession, path: str, old_files: Collection[str], hosts: Collection[str]
) -> set[str]:
    """Find partitions of ``hosts`` that still contain old files; dynamic overwrite skips those with no new rows."""
    files = _list_part_files(spark, path)
    return {
        file.rpartition("/")[0]
        for file, host in files.items()
        if host in hosts and file in old_files
    }


def _write_mapping(mapping: DataFrame, path: str, dynamic_overwrite: bool) -> None:
    if "host" not in mapping.columns:
        mapping = mapping.withColumn("host", lit(None).cast("string"))
    (
        mapping.repartitionByRange(
            get_shuffle_partitions(mapping.sparkSession), "host", "user_name"
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static")
        .partitionBy("host")
        .parquet(path)
    )


def read_anonymized(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``host`` and ``line`` columns of the saved anonymized logs."""
    return read_written_logs(spark, f"{output}/{LOGS_FOLDER}")


def read_mapping(
    spark: SparkSession, output: str, hosts: Collection[str] = ()
) -> DataFrame:
    """Read the saved pseudonym mapping, optionally filtered to ``hosts``; ``host`` is null if it is fleet-wide."""
    reader = spark.read.schema(
        "user_name string, user_index bigint, pseudonym string, host string"
    )
    with batched_listing(spark):
        mapping = reader.parquet(escape_glob(f"{output}/{MAPPING_FOLDER}"))
    if hosts:
        mapping = mapping.filter(col("host").isin(*hosts) | col("host").isNull())
    return mapping.select("host", "user_name", "user_index", "pseudonym")


def deanonymize_pseudonyms(
    spark: SparkSession, output: str, hosts: Collection[str] = ()
) -> DataFrame:
    """Resolve each saved pseudonym to its user and count the lines containing it, to trace findings in shared logs.

    Reads only the saved output, pruned to the partitions of ``hosts`` if any are given. Nothing is modified.
    """
    lines = read_anonymized(spark, output)
    filtered_lines = lines.filter(col("host").isin(*hosts)) if hosts else lines
    return pseudonym_usage(read_mapping(spark, output, hosts), filtered_lines)
