"""Test quality metrics against a Python reference, and filtering on synthetic junk and labelled sample data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hostlens.llm.quality import apply_quality_rules, jensen_shannon_distance
from hostlens.llm.queries import document_quality
from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns, documents, generate_text
from tests.support import rows, sample_dir

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[6, 0], [0, 2], [1, 1], [0, 0]]), np.array([3.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), 1])


@pytest.mark.parametrize("empty", [False, True], ids=["odd", "empty"])
def test_counts_match_reference_with_edge_cases_and_column_name_collisions(
    spark, empty
):
    rng, fragments = random.Random(1), [
        "a",
        "A",
        "b",
        "é#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    random_rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(400))))
        for doc_id in range(300)
    ]
    input_rows = [] if empty else EDGE_CASE_ROWS + random_rows
    result = apply_quality_rules(
        add_extra_columns(documents(spark, input_rows), "kept", "n_words", "family")
    ).collect()
    assert len(result) == len(input_rows)
    for row in result:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            row.text or ""
        )
        assert row.kept is False or (row.kept is True and not row.base_failed)


def test_filters_junk_and_keeps_prose_when_a_third_of_corpus_is_near_duplicate_junk(
    spark,
):
    clean_rows = [
        (seed, generate_text(seed, 50 + seed, lang), lang)
        for seed in range(300)
        for lang in ("ka", "жа")
    ]
    clean_rows += [
        (300, generate_text(1, 200, "жа"), None),
        (301, generate_text(2, 200), "rare"),
    ]
    # Deliberately low-quality texts: all caps, symbols, numbers, and a keyword list without stop words.
    text = generate_text(7, 400)
    keywords = " ".join(word for word in text.split() if len(word) > 5)
    junk_texts = [
        text.upper(),
        text.replace(" ", "|| "),
        " ".join(map(str, range(400))),
        keywords,
    ]
    junk_texts += [
        f"{generate_text(8, 400).replace(' ', '$$$ ')} {i}" for i in range(300)
    ]
    result = (
        apply_quality_rules(
            documents(spark, clean_rows + [(-1, junk_text) for junk_text in junk_texts])
        )
        .drop("text")
        .collect()
    )
    assert [
        row for row in result if row.kept != (row.doc_id >= 0) or row.base_failed
    ] == []
    assert sorted(
        (row.doc_id, row.reference_lang) for row in result if row.doc_id >= 300
    ) == [(300, "жа"), (301, "ka")]


def test_applies_only_fixed_thresholds_without_reference_distribution(spark):
    result_df = apply_quality_rules(
        documents(spark, [(1, generate_text(1, 60).upper()), (2, generate_text(2, 49))])
    )
    assert rows(result_df, "doc_id", "kept", "char_distance") == [
        (1, True, None),
        (2, False, None),
    ]


def test_filter_decisions_agree_with_sample_labels(spark):
    labels_df = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    result = (
        document_quality(spark, sample_dir("sf0.01"))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in result if row.quality]) > 0.98
    assert np.mean([row.kept for row in result if not row.quality]) < 0.2
