"""Test Kneser-Ney against a recursive reference implementation, and language identification on held-out data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hostlens.llm.kneser_ney import (
    compute_cross_entropies,
    fit_kneser_ney,
    compute_probabilities,
)
from hostlens.llm.language_id import LanguageSettings, fit_language_identifier
from hostlens.llm.queries import document_languages
from hostlens.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns, documents, generate_text
from tests.support import physical_plan, rows, sample_dir

KNOWN_LANGUAGES = ["ka", "ül", "ño"]


def extract_trigrams(text):
    padded = "  " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    return documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 5 + doc_id, lang), lang)
            for doc_id in range(80)
            for lang in KNOWN_LANGUAGES
        ],
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(labelled)


def test_cross_entropies_match_reference_implementation():
    train_texts = [generate_text(seed, 30, "ül") for seed in range(3)]
    test_texts = [generate_text(9, 12, "ül"), generate_text(9, 12), "12 Ü!", "жа"]
    counts = Counter(ngram for text in train_texts for ngram in extract_trigrams(text))
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(counts, ngram))
                for ngram in extract_trigrams(text)
            ]
        )
        for text in test_texts
    ]
    actual, _ = compute_cross_entropies(
        [fit_kneser_ney([text.encode() for text in train_texts], 3)],
        [text.encode() for text in test_texts],
    )
    assert actual[:, 0] == pytest.approx(expected)


@pytest.mark.parametrize("context", ["kam", "xka", "xyz"])
def test_conditional_probabilities_sum_to_one(context):
    ngrams = np.array(
        [[*map(ord, context), code_point] for code_point in range(1 << 16)], np.uint32
    )
    assert compute_probabilities(
        [fit_kneser_ney([generate_text(1, 500).encode()], 4)], ngrams
    ).sum() == pytest.approx(1)


def test_accepts_known_languages_and_rejects_unknown(spark, identifier):
    rng = random.Random(1)
    known_rows = [
        (seed, generate_text(seed, 8 + seed % 200, lang), lang)
        for seed in range(1_000, 1_100)
        for lang in KNOWN_LANGUAGES
    ]
    unknown_rows = [
        (0, generate_text(1, 40, "жа"), None),
        (0, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)), None),
    ]
    result = identifier.identify(documents(spark, known_rows + unknown_rows)).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 and not row.rejected
        for row in result
        if row.lang
    )
    assert [
        (row.lang_pred in KNOWN_LANGUAGES, row.rejected)
        for row in result
        if not row.lang
    ] == [(True, True)] * 2


def test_prediction_uses_full_text_and_evaluates_udf_once(spark, identifier):
    text = f"{generate_text(1, 100_000, 'ül')} {generate_text(2, 400_000, 'ño')}"
    predictions_df = identifier.identify(documents(spark, [(1, text)])).filter(
        col("score") > 0
    )
    assert predictions_df.first().lang_pred == "ño"
    assert physical_plan(predictions_df).count("ArrowEvalPython") == 1


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, identifier
):
    settings = LanguageSettings(sample_chars=600)
    first, second = (
        fit_language_identifier(df, settings)
        for df in (labelled, labelled.repartition(5))
    )
    assert np.array_equal(first.models[0][-1].shares, second.models[0][-1].shares)
    assert len(first.models[0][-1].grams) < len(identifier.models[0][-1].grams)
    with pytest.raises(ValueError, match="bytes"):
        fit_language_identifier(labelled, LanguageSettings(max_model_bytes=100))


@pytest.mark.parametrize("gap", [" ", ""], ids=["spaced", "unspaced"])
def test_large_near_duplicate_cluster_does_not_cause_false_rejections(spark, gap):
    # The repeated page and its near-duplicates are synthetic.
    rng = random.Random(3)
    page_words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)
    ]
    near_duplicates = [
        gap.join(
            [
                *page_words[: n % 60],
                generate_text(n, 3).replace(" ", ""),
                *page_words[n % 60 + 1 :],
            ]
        )
        for n in range(5_000)
    ]
    clean_texts = [
        " ".join("".join(rng.choices("aeiklmnost", k=5)) for _ in range(60))
        for _ in range(200)
    ]
    df = documents(spark, enumerate(clean_texts + near_duplicates))
    settings = LanguageSettings(sample_chars=20_000)
    baseline_model, skewed_model = (
        fit_language_identifier(train_df, settings)
        for train_df in (df.filter("doc_id < 200"), df)
    )
    assert (
        skewed_model.identify(df.filter("doc_id < 200")).filter("rejected").count() == 0
    )
    assert skewed_model.usual == pytest.approx(baseline_model.usual, abs=0.1)


def test_rejection_threshold_is_calibrated_on_out_of_sample_texts(spark):
    # Every hundredth text ends in synthetic noise, each drawn from a distinct character range.
    noise = {
        seed: "".join(chr(0x4E00 + seed + offset) for offset in range(80))
        for seed in range(0, 2_000, 100)
    }
    df = documents(
        spark,
        [
            (seed, generate_text(seed, 40) + noise.get(seed, ""))
            for seed in range(2_000)
        ],
    )
    predictions_df = fit_language_identifier(
        df, LanguageSettings(sample_chars=3_000)
    ).identify(df)
    assert 1 <= predictions_df.filter("rejected").count() <= 4


def test_held_out_accuracy_on_sample_data(spark):
    labels_df = read_corpus_table(spark, sample_dir("sf0.01"), "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        document_languages(spark, sample_dir("sf0.01"))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert 280 < len(held_out) < 390
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02


@pytest.mark.parametrize("listed", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_column_name_collisions(spark, listed):
    df = add_extra_columns(documents(spark, listed), "score", "spot", "held_out")
    result = fit_language_identifier(df).identify(df).collect()
    assert len(result) == len(listed)
    for row in result:
        expected = ("ka", 1.0) if (row.text or "").strip() else ("und", 0.0)
        assert (row.lang_pred, row.score) == expected and (
            row.rejected or row.lang_pred != "und"
        )


def test_rejects_only_non_alphabetic_texts_without_labels(spark):
    df = documents(spark, [(1, "words", None), (2, "1234", "ka")])
    predictions_df = fit_language_identifier(df).identify(df)
    assert rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]
