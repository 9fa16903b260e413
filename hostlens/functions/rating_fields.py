"""Parse and validate tab-separated rating lines: user id, product id and rating."""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, split, substring_index, when

from hostlens.functions.text import trim_white_space

FIELDS = ("user_id", "product_id", "rating")

# Reject reasons for unparseable lines, in the order they are checked.
BLANK = "blank"
SHORT = "short"
BAD_NUMBER = "bad_number"
REJECT_REASONS = (BLANK, SHORT, BAD_NUMBER)

_PADDING = r"[\p{IsWhite_Space}&&[^\t]]*+"
_THREE_INTEGERS_PATTERN = (
    "^" + "\t".join([f"{_PADDING}[+-]?[0-9]++{_PADDING}"] * len(FIELDS)) + r"(?:\t|\z)"
)


def has_integer_fields(line: Column) -> Column:
    """Check whether the first three fields are integers. Allows padding, signs and leading zeros, but not decimals."""
    return line.rlike(_THREE_INTEGERS_PATTERN)


def parse_integer_field(line: Column, index: int) -> Column:
    """Parse the field at zero-based ``index`` of a line that passes ``has_integer_fields``; null on 32-bit overflow."""
    return trim_white_space(
        substring_index(substring_index(line, "\t", index + 1), "\t", -1)
    ).try_cast("int")


def get_reject_reason(line: Column) -> Column:
    """Return the reject reason for a line that failed to parse."""
    return (
        when(trim_white_space(line) == "", BLANK)
        .when(array_size(split(line, "\t", len(FIELDS))) < len(FIELDS), SHORT)
        .otherwise(BAD_NUMBER)
    )
