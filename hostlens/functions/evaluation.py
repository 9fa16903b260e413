"""Helpers to avoid evaluating an expression more than once."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(**columns: Column) -> Column:
    """Select expensive columns behind a predicate pushdown barrier.

    Spark pushes filters below a plain projection, so both end up evaluating the expression. It
    can't push them below a generator, so the columns are wrapped in a single-row generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
