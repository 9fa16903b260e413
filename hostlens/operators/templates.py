"""Mine message templates from log lines.

Paths, state dumps and words containing a digit are masked by regex. Names look like any other word, so
they are inferred: a token position is variable if many messages from the same process differ only at
that position, and a word that often occurs in such positions is treated as a variable everywhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    instr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from hostlens.functions.clock import MONTHS
from hostlens.functions.evaluation import with_pushdown_barrier
from hostlens.functions.syslog import process_name
from hostlens.functions.text import trim_white_space
from hostlens.plans.joins import repartition_for_fanout, join_aggregated
from hostlens.plans.scratch import materialize

VARIABLE_PLACEHOLDER = "<*>"

_MIN_VARIABLE_SHARE = 0.25
_WORD_CHARS = r"\p{L}\p{M}\p{N}\p{So}_"
_PLACEHOLDER_PATTERN = r"<\*>"
_WORD_PATTERN = rf"[{_WORD_CHARS}](?:[{_WORD_CHARS}.:-]*[{_WORD_CHARS}])?"
_STATE_DUMP_PATTERN = (
    r"(?<!\S)[^\s=]++=\S++(?: [^\s=]++=\S++){7,}+"  # eight or more key=value pairs
)
_KNOWN_VARIABLE_PATTERN = "|".join(
    (
        rf"^(?:{'|'.join(MONTHS)}) [ 0-9:]*[0-9]",  # the timestamp of a line with a truncated header
        rf"(?<![{_WORD_CHARS}])/[^\s,;:()]++",  # an absolute path
        rf"(?<![{_WORD_CHARS}.:-])(?=[{_WORD_CHARS}.:-]*?[0-9])[.:-]*+{_WORD_PATTERN}",  # a word with a digit, such as an address
    )
)
_TOKEN_PATTERN = rf"(?s){_PLACEHOLDER_PATTERN}|{_WORD_PATTERN}|[^{_WORD_CHARS}<]++|."
_PLACEHOLDER_LIST_PATTERN = (
    rf"{_PLACEHOLDER_PATTERN}(?:[ =,]++{_PLACEHOLDER_PATTERN})++"
)


def mine_log_templates(
    logs: DataFrame, min_variants: int = 5, passes: int = 2
) -> DataFrame:
    """Count each host's lines by ``process`` and ``template``; every line is counted exactly once.

    A token position becomes a variable once it has ``min_variants`` distinct words. Each pass can merge
    messages that previously differed at several positions. ``template_id`` is stable across hosts.
    """
    line = col("line")
    template_keys = ["process", "shape"]
    counts = materialize(
        logs.groupBy(
            "host",
            process_name(line).alias("process"),
            _mask_known_variables(line).alias("shape"),
        ).agg(count("*").alias("n_lines"))
    )
    for _ in range(passes):
        templates = counts.groupBy(*template_keys).agg(
            F.sum("n_lines").alias("n_lines")
        )
        generalized = _generalize_templates(templates, min_variants)
        counts = materialize(
            counts.join(generalized, template_keys, "left")
            .groupBy(
                "host", "process", coalesce("general_shape", "shape").alias("shape")
            )
            .agg(F.sum("n_lines").alias("n_lines"))
        )
    return (
        counts.groupBy(
            "host",
            "process",
            regexp_replace(
                "shape", _PLACEHOLDER_LIST_PATTERN, VARIABLE_PLACEHOLDER
            ).alias("template"),
        )
        .agg(F.sum("n_lines").alias("n_lines"))
        .select(
            "host",
            xxhash64("process", "template").alias("template_id"),
            "process",
            "template",
            "n_lines",
        )
    )


def _mask_known_variables(line: Column) -> Column:
    """Strip the line's header, if it has one, and replace known variable patterns with the placeholder."""
    text = when(line.contains(": "), substr(line, instr(line, ": ") + 2)).otherwise(
        line
    )
    text = when(
        line.contains("="),
        regexp_replace(text, _STATE_DUMP_PATTERN, VARIABLE_PLACEHOLDER),
    ).otherwise(text)
    return regexp_replace(
        trim_white_space(text), _KNOWN_VARIABLE_PATTERN, VARIABLE_PLACEHOLDER
    )


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Map each template (``shape``) that has inferred variables to a ``general_shape`` with them masked."""
    token_hashes = transform("pieces", lambda token, pos: xxhash64(pos, token))
    tokenized = materialize(
        repartition_for_fanout(templates, "shape")
        .select(
            "*",
            with_pushdown_barrier(
                pieces=regexp_extract_all("shape", lit(_TOKEN_PATTERN), 0)
            ),
        )
        .withColumn(
            "checksum",
            aggregate(
                token_hashes, xxhash64("process"), lambda acc, x: acc.bitwiseXOR(x)
            ),
        )
        .withColumn("shape_id", monotonically_increasing_id())
    )
    constant_positions = array_except(
        sequence(lit(0), array_size("pieces") - 1), "places"
    )
    indexed_tokens = concat(
        transform(
            constant_positions,
            lambda pos: struct(pos.alias("place"), get("pieces", pos).alias("text")),
        ),
        transform(
            "places",
            lambda pos: struct(
                pos.alias("place"), lit(VARIABLE_PLACEHOLDER).alias("text")
            ),
        ),
    )
    return tokenized.join(
        _find_variable_positions(tokenized, min_variants), "shape_id"
    ).select(
        "process",
        "shape",
        array_join(sort_array(indexed_tokens)["text"], "").alias("general_shape"),
    )


def _find_variable_positions(tokenized: DataFrame, min_variants: int) -> DataFrame:
    """Return each template's token positions to mask, as ``places``.

    A word is masked if it is in a variable position, or often occurs in variable positions of other templates.
    """
    # XORing a token's hash out of the checksum gives a hash of its context in constant time.
    is_placeholder = col("word") == VARIABLE_PLACEHOLDER
    words = (
        tokenized.select(
            "shape_id",
            "n_lines",
            "checksum",
            posexplode("pieces").alias("place", "word"),
        )
        .filter(col("word").rlike(rf"^[{_WORD_CHARS}]") | is_placeholder)
        .withColumn(
            "surroundings", col("checksum").bitwiseXOR(xxhash64("place", "word"))
        )
    )
    is_variable_position = (count("*") >= min_variants) | (
        (count("*") > 1) & bool_or(is_placeholder)
    )
    variable_contexts = (
        words.groupBy("surroundings")
        .agg(is_variable_position.alias("is_open"))
        .filter("is_open")
    )
    flagged_words = materialize(
        join_aggregated(
            words.filter(~is_placeholder), variable_contexts, ["surroundings"], "left"
        ).drop("checksum", "surroundings")
    )
    is_variable_word = (
        F.sum(when(col("is_open"), col("n_lines"))) / F.sum("n_lines")
        >= _MIN_VARIABLE_SHARE
    )
    variable_words = (
        flagged_words.groupBy("word")
        .agg(is_variable_word.alias("is_value"))
        .filter("is_value")
    )
    return (
        join_aggregated(flagged_words, variable_words, ["word"], "left")
        .filter(col("is_open") | col("is_value"))
        .groupBy("shape_id")
        .agg(collect_list("place").alias("places"))
    )
