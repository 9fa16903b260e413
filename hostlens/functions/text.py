"""General string expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, substring_index

# Characters with the Unicode White_Space property. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether the text contains the literal ``substring``, ignoring case."""
    return lower(text).contains(substring.lower())


def path_label(path: Column) -> Column:
    """Return the last segment of a path, ignoring trailing slashes; null if there is none."""
    return nullif(substring_index(btrim(path, lit("/")), "/", -1), lit(""))
