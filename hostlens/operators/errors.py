"""Error line analysis: counts, messages, source processes and surrounding context."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    when,
)

from hostlens.functions.syslog import (
    ERROR_KEYWORD,
    extract_error_message,
    is_error,
    process_name,
)
from hostlens.operators.hosts import fill_missing_hosts
from hostlens.plans.neighbours import filter_by_neighbours, with_quantile_blocks
from hostlens.plans.ranking import top_k

DEFAULT_TOP_K = 5


def filter_errors(logs_df: DataFrame, keyword: str = ERROR_KEYWORD) -> DataFrame:
    """Return the lines that contain ``keyword``, ignoring case."""
    return logs_df.filter(is_error(col("line"), keyword))


def extract_error_messages(errors_df: DataFrame) -> DataFrame:
    """Add ``message``: the line without its timestamp and host, or null if it doesn't contain its host name."""
    return errors_df.withColumn(
        "message", extract_error_message(col("line"), col("host"))
    )


def error_messages(logs_df: DataFrame, keyword: str = ERROR_KEYWORD) -> DataFrame:
    """Return the error lines with a ``message`` column added."""
    return extract_error_messages(filter_errors(logs_df, keyword))


def error_totals(logs_df: DataFrame, hosts_df: DataFrame | None = None) -> DataFrame:
    """Count error lines per host, reporting 0 for hosts without errors."""
    return fill_missing_hosts(
        logs_df.groupBy("host").agg(count_if(is_error(col("line"))).alias("n_errors")),
        hosts_df,
    )


def message_counts(logs_df: DataFrame) -> DataFrame:
    """Count lines per host and error message as ``n``, including null messages. Supports streaming input."""
    return error_messages(logs_df).groupBy("host", "message").agg(count("*").alias("n"))


def error_frequencies(logs_df: DataFrame) -> DataFrame:
    """Return each host's error messages with their counts, most frequent first."""
    return message_counts(logs_df).orderBy("host", desc("n"), asc_nulls_last("message"))


def rank_messages(counts_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each host's top ``k`` rows of ``message_counts``. Ties are broken by ascending message, nulls last."""
    return top_k(
        counts_df, ["host"], [desc("n"), asc_nulls_last("message")], k, "error_rank"
    )


def top_errors(logs_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most frequent error messages for each host."""
    return rank_messages(message_counts(logs_df), k)


def process_error_rollup(logs_df: DataFrame) -> DataFrame:
    """Compute line count, error count and error rate by host and process. Subtotals have a null rolled-up column."""
    line = col("line")
    # Pre-aggregate so that the cube expands a few summary rows instead of every log line.
    counts_df = logs_df.groupBy("host", process_name(line).alias("process")).agg(
        count("*").alias("n_lines"), count_if(is_error(line)).alias("n_errors")
    )
    return (
        counts_df.cube("host", "process")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_errors").alias("n_errors"))
        .withColumn("error_rate", col("n_errors") / col("n_lines"))
    )


def error_context(logs_df: DataFrame, radius: int = 2) -> DataFrame:
    """Return the lines within ``radius`` lines of an error in the same file, with the ``distance`` to the nearest one."""
    file_key = ["host", "file_name"]
    lines_df = logs_df.select(
        "line_id", *file_key, "line", is_error(col("line")).alias("is_error")
    )

    def distance_to_nearest_error(window: WindowSpec) -> Column:
        return coalesce(
            when(col("is_error"), 0),
            *(
                when(
                    lag("is_error", offset).over(window)
                    | lead("is_error", offset).over(window),
                    offset,
                )
                for offset in range(1, radius + 1)
            ),
        )

    blocks_df = with_quantile_blocks(lines_df, "line_id", "block")
    context_df = filter_by_neighbours(
        blocks_df,
        file_key,
        "block",
        "line_id",
        radius,
        distance_to_nearest_error,
        "distance",
    )
    return context_df.select("line_id", *file_key, "line", "distance")
