"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from hostlens.sources.tables import create_small_table

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "ka": ["ka", "mi", "to", "ru", "shi", "no", "ke", "a"],
    "ül": ["ül", "ber", "sch", "en", "ach", "ung", "ge", "ei"],
    "ño": ["ño", "la", "ci", "ón", "rr", "os", "que", "de"],
    "жа": ["жа", "во", "ст", "ри", "ен", "ко", "мы", "от"],
}


def generate_text(seed: int, n_words: int, lang: str = "ka") -> str:
    """Generate sentences in a synthetic language in which short words are frequent."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 1, 2, 3, 4, 5))))
        for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, n_words, 9)
    )


# Covers nulls in every column; empty, blank and very long texts; a duplicate ID; and a duplicate row.
EDGE_CASE_ROWS = [
    (901, None, "ka", "web"),
    (902, "", "ka", "web"),
    (903, " \t\n", None, None),
    (None, generate_text(904, 70), "ka", "web"),
    (None, None, None, None),
    (905, generate_text(905, 60_000), "ka", "books"),
    (906, generate_text(906, 80), None, "web"),
    (906, generate_text(907, 90), "ka", None),
    (908, "📈 \0 x\xa0y", "ka", "web"),
    *[(909, generate_text(909, 60), "ka", "books")] * 2,
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of at least ``(doc_id, text)``, defaulting ``lang`` and ``source``."""
    return create_small_table(
        spark,
        [
            (*row, "ka", "web")[:4] if len(row) == 2 else (*row, "web")[:4]
            for row in rows
        ],
        SCHEMA,
    )


def add_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, columns that collide with operator internals, a dotted name and a map column."""
    extra_columns = [
        *column_names,
        "row",
        "key",
        "digest_high",
        "copies",
        "count",
        "a.b",
    ]
    tags = create_map(lit(1), "lang").alias("tags")
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns), tags)
