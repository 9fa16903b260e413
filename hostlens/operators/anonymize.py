"""Replace user names in log lines with pseudonyms.

Two rules are available. The whole-word rule replaces every known name that appears as a whole word and
is the recommended one. The first-match rule replaces only one name per pass, even inside other words, so
it can both leak names and corrupt text; ``audit_name_leaks`` measures the leaks. Both rules replace only
the names in the mapping.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from hostlens.functions.syslog import SU_MARKER
from hostlens.operators.pseudonyms import user_mapping
from hostlens.plans.name_matching import Hits, LineBatch, Matcher
from hostlens.plans.name_search import NameSearch, RewritePass

_LINE_BREAK = "\n"


def _replace_first_name_batch(
    lines: LineBatch, hits: Hits, matcher: Matcher
) -> pa.Array:
    first_entries = np.full(len(lines.offsets), len(matcher.keys))
    np.minimum.at(first_entries, hits.rows, hits.entries)
    return lines.replace(
        hits.take(hits.entries == first_entries[hits.rows]), matcher.pseudonyms
    )


def _replace_first_name_column(line: Column, hits: Column) -> Column:
    first_hit = array_min(hits)
    return coalesce(replace(line, first_hit["user_name"], first_hit["pseudonym"]), line)


def _replace_all_names_batch(
    lines: LineBatch, hits: Hits, matcher: Matcher
) -> pa.Array:
    return lines.replace(hits, matcher.pseudonyms)


def _replace_all_names_column(line: Column, hits: Column) -> Column:
    def make_state(text: Column, offset: Column) -> Column:
        return struct(text.alias("text"), offset.cast("long").alias("copied"))

    def copy_until(acc: Column, end: Column) -> Column:
        unchanged = substr(line.cast("binary"), acc["copied"] + 1, end - acc["copied"])
        return concat(acc["text"], unchanged.cast("string"))

    def apply_hit(acc: Column, hit: Column) -> Column:
        next_state = make_state(
            concat(copy_until(acc, hit["start"]), hit["pseudonym"]),
            hit["start"] - hit["minus_size"],
        )
        return when(hit["start"] >= acc["copied"], next_state).otherwise(acc)

    def to_sort_key(hit: Column) -> Column:
        negated_size = (-octet_length(hit["user_name"])).alias("minus_size")
        return struct(
            hit["start"].alias("start"),
            negated_size,
            hit["pseudonym"].alias("pseudonym"),
        )

    sorted_hits = sort_array(transform(hits, to_sort_key))
    initial_state = make_state(lit(""), lit(0))
    return coalesce(
        aggregate(
            sorted_hits,
            initial_state,
            apply_hit,
            lambda acc: copy_until(acc, octet_length(line)),
        ),
        line,
    )


def _list_names_batch(lines: LineBatch, hits: Hits, matcher: Matcher) -> pa.Array:
    rows, entries = np.divmod(
        np.unique(hits.rows * len(matcher.keys) + hits.entries), len(matcher.keys)
    )
    return pc.binary_join(
        lines.per_line(rows, matcher.names.take(entries).cast(pa.string())), _LINE_BREAK
    )


def _list_names_column(line: Column, hits: Column) -> Column:
    return concat_ws(_LINE_BREAK, array_distinct(hits["user_name"]))


_FIRST_NAME_PASS = RewritePass(_replace_first_name_batch, _replace_first_name_column)
_LIST_NAMES_PASS = RewritePass(_list_names_batch, _list_names_column, whole_words=True)

# su (switch user) lines contain two account names, so they get a second pass.
FIRST_MATCH_RULE = (_FIRST_NAME_PASS, _FIRST_NAME_PASS._replace(marker=SU_MARKER))
WHOLE_WORD_RULE = (
    RewritePass(_replace_all_names_batch, _replace_all_names_column, whole_words=True),
)


def replace_first_user(
    logs_df: DataFrame, mapping: DataFrame, marker: str = ""
) -> DataFrame:
    """Apply one pass of the first-match rule to lines that contain ``marker``.

    Of the names found in a line, the first in code-point order is replaced at every occurrence.
    """
    return NameSearch(mapping).rewrite(
        logs_df, [_FIRST_NAME_PASS._replace(marker=marker)]
    )


def anonymize_logs(logs_df: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Apply the first-match rule: one pass over every line, then a second where the result contains ``su:``."""
    return _build_name_search(logs_df, mapping).rewrite(logs_df, FIRST_MATCH_RULE)


def anonymize_tokens(logs_df: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Apply the whole-word rule: replace each name that is not adjacent to a letter, number, ``_`` or ``-``.

    Lines are scanned left to right. If several names start at the same position, the longest is replaced.
    """
    return _build_name_search(logs_df, mapping).rewrite(logs_df, WHOLE_WORD_RULE)


def audit_name_leaks(logs_df: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Count, per host and user name, the lines that still contain the name after the first-match rule."""
    lines_df = logs_df.select("line_id", "host", "line")
    leaked_names_df = _build_name_search(logs_df, mapping).rewrite(
        lines_df, [*FIRST_MATCH_RULE, _LIST_NAMES_PASS]
    )
    return (
        leaked_names_df.withColumn("user_name", explode(split("line", _LINE_BREAK)))
        .filter(col("user_name") != "")
        .groupBy("host", "user_name")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def _build_name_search(logs_df: DataFrame, mapping: DataFrame | None) -> NameSearch:
    return NameSearch(user_mapping(logs_df) if mapping is None else mapping)
