"""Assemble multiline log events, such as a message with its stack trace."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    lead,
    lit,
    sort_array,
    struct,
)

from hostlens.functions.syslog import is_error
from hostlens.functions.text import trim_white_space
from hostlens.plans.neighbours import with_quantile_blocks

_FILE_KEY = ("host", "file_name")


def multiline_events(logs: DataFrame) -> DataFrame:
    """Merge lines that begin with a tab or space into the preceding line, so that a stack trace is one event.

    Each event has its first ``line_id``, ``host``, ``file_name``, ``n_lines``, its concatenated ``text``
    and ``is_error``. Blank lines are ignored, and a file's first line starts an event even if indented.

    Files are split into blocks that are processed in parallel. Only the first and last fragment of a block
    can belong to an event that crosses a block boundary, so only those are merged across blocks.
    """
    line = col("line")
    lines = with_quantile_blocks(
        logs.select("line_id", *_FILE_KEY, "line"), "line_id", "block"
    )
    lines = lines.filter(trim_white_space(line) != "").withColumns(
        {
            "text": line,
            "n_lines": lit(1),
            "opens": ~(line.startswith("\t") | line.startswith(" ")),
        }
    )
    block_window = Window.partitionBy(*_FILE_KEY, "block").orderBy("line_id")
    is_complete = col("opens") & lead("line_id").over(block_window).isNotNull()
    fragments = _merge_event_parts(lines, *_FILE_KEY, "block").withColumn(
        "is_whole", is_complete
    )
    columns = [
        "line_id",
        *_FILE_KEY,
        "n_lines",
        "text",
        is_error(col("text")).alias("is_error"),
    ]
    boundary_events = _merge_event_parts(fragments.filter(~col("is_whole")), *_FILE_KEY)
    return (
        fragments.filter("is_whole")
        .select(columns)
        .union(boundary_events.select(columns))
    )


def _merge_event_parts(parts: DataFrame, *partition_cols: str) -> DataFrame:
    """Within each partition, merge every part that starts an event (``opens``) with its continuation parts."""
    event_id = count_if("opens").over(
        Window.partitionBy(*partition_cols).orderBy("line_id")
    )
    return (
        parts.withColumn("event", event_id)
        .groupBy(*partition_cols, "event")
        .agg(
            F.min("line_id").alias("line_id"),
            F.sum("n_lines").alias("n_lines"),
            bool_or("opens").alias("opens"),
            _concat_ordered_text().alias("text"),
        )
    )


def _concat_ordered_text() -> Column:
    return array_join(sort_array(collect_list(struct("line_id", "text")))["text"], "\n")
