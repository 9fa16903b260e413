"""Read and validate headerless, tab-separated rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, substring_index, when

from hostlens.functions.evaluation import with_pushdown_barrier
from hostlens.functions.rating_fields import (
    FIELDS,
    has_integer_fields,
    parse_integer_field,
    get_reject_reason,
)
from hostlens.sources import text_files


class InvalidRatingError(ValueError):
    """Raised when a strict read encounters a malformed rating line."""


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``user_id``, ``product_id`` and ``rating``, with ``problem`` set only for invalid lines."""
    line = col("line")
    columns = {
        name: when(col("_integers"), parse_integer_field(line, index))
        for index, name in enumerate(FIELDS)
    }
    is_invalid = (
        col("user_id").isNull() | col("product_id").isNull() | col("rating").isNull()
    )
    return (
        lines.withColumn("_integers", has_integer_fields(line))
        .select(*lines.columns, with_pushdown_barrier(**columns))
        .withColumn("problem", when(is_invalid, get_reject_reason(line)))
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed.dropna(subset=FIELDS).drop("problem")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the rejection reason in ``problem``."""
    return parsed.filter(col("problem").isNotNull()).drop(*FIELDS)


def scan_rating_files(spark: SparkSession, paths: text_files.Paths) -> DataFrame:
    """Read raw rating lines as ``line_id``, ``file_name`` and ``line``.

    ``line_id`` is a struct that sorts by file name and then by position within the file.
    """
    file_name = text_files.file_name(substring_index("file_uri", "/", -1)).alias(
        "file_name"
    )
    return text_files.scan_lines(spark, paths).select(
        struct(file_name, "file_uri", *text_files.POSITION_COLUMNS).alias("line_id"),
        file_name,
        "line",
    )


def read_ratings(
    spark: SparkSession, paths: text_files.Paths, output: str | None = None
) -> DataFrame:
    """Load rating files as ``user_id``, ``product_id`` and ``rating``, ignoring any extra fields.

    Invalid lines are never dropped silently. If ``output`` is set, they are written to
    ``<output>/rejected_lines`` with their file name and rejection reason, overwriting any previous run.
    Otherwise the read is strict and an invalid line raises ``InvalidRatingError``.
    """
    parsed = parse_rating_lines(scan_rating_files(spark, paths).drop("line_id"))
    if output is not None:
        filter_invalid_lines(parsed).write.mode("overwrite").parquet(
            f"{output}/rejected_lines"
        )
    elif (row := filter_invalid_lines(parsed).first()) is not None:
        raise InvalidRatingError(
            f"{row.file_name} holds a line that isn't a rating ({row.problem}): {row.line!r}"
        )
    return filter_valid_lines(parsed).select(*FIELDS)
