"""Quality filters: fixed thresholds on length and repetition, followed by per-language outlier detection.

Each document has a character class histogram and a common word histogram. Both are compared with
the corpus-wide profile of its language using Jensen-Shannon distance.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from hostlens.llm.arrays import (
    LOWERCASE_ALNUM_TABLE,
    WHITESPACE_TABLE,
    WHITESPACE,
    TokenizedWords,
    lookup_sorted,
    tokenize_words,
    map_characters,
    mark_run_starts,
    iter_batch_slices,
    encode_utf8,
    hash_word_ngrams,
)
from hostlens.llm.frames import with_batch_metrics
from hostlens.llm.tables import store
from hostlens.plans.ranking import top_k

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "line break",
    "prose mark",
    "symbol",
    "control",
)

# Common sentence punctuation in Latin and East Asian scripts. Other punctuation is classified as symbols.
_PROSE_PUNCTUATION = ".,;:'\"()-–—‘’“”«»、。，"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# A near-duplicate cluster with more than 1 / _LARGE_CLUSTER_SIZE of all documents counts as one document in profiles.
_LARGE_CLUSTER_SIZE = 1000
_HISTOGRAM_STEPS = 1000
_COUNT_BATCH_BYTES = 16 << 20
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and settings for fitting language profiles.

    Distances range from 0 to 1. Short texts have more sampling noise, so both distance thresholds are
    relaxed by the divergence expected from sampling alone at the text's length. A language gets a
    profile of its ``common_words`` most frequent words if it has at least ``min_reference_words``
    words and is among the ``max_languages`` largest.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.3
    common_words: int = 32
    min_reference_words: int = 2000
    max_languages: int = 1000


class LanguageProfile(NamedTuple):
    """A language's median character class shares, and counts for its sorted ``words`` plus an out-of-vocabulary bin."""

    class_shares: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: dict[str, LanguageProfile] | None = None,
) -> DataFrame:
    """Add quality metrics computed over the full ``text``, and the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``
    (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` is true if a text has too few words
    or too many repeated words. Other texts are kept unless their ``char_distance`` or ``word_distance``
    from the ``reference_lang`` profile exceeds its threshold. By default, ``profiles`` are fitted on
    ``documents``.

    If ``lang`` is null or has no profile, the nearest profile is used. If there are no profiles, the
    distances are null and the distance checks pass. Null and empty texts have zero counts and fail.
    Duplicate rows get the same result, IDs are ignored, and empty input produces empty output. Existing
    columns with the same names as added columns are overwritten.
    """
    if profiles is None:
        profiles = fit_language_profiles(documents, rules)

    def compute_metrics(batch: pa.Array, languages: pa.Array) -> dict:
        texts = encode_utf8(batch)
        return _compute_base_counts(texts) | _compute_profile_distances(
            texts, languages.to_pylist(), profiles
        )

    def exceeds_threshold(
        distance_col: str, threshold: float, num_bins: int, size_col: str
    ) -> Column:
        expected_divergence = try_divide(
            lit((num_bins - 1) / (4 * math.log(2))), size_col
        )
        return coalesce(
            col(distance_col) > sqrt(threshold**2 + expected_divergence), lit(False)
        )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    is_char_outlier = exceeds_threshold(
        "char_distance", rules.max_char_distance, len(CHARACTER_CLASSES), "word_chars"
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.common_words + 1, "n_words"
    )
    metrics_df = with_batch_metrics(
        documents, ["text", "lang"], _METRICS_SCHEMA, compute_metrics
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        }
    )


def fit_language_profiles(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageProfile]:
    """Fit a profile per ``lang`` from character class and word counts over all documents.

    Each class's share is the median across documents, which is robust to low-quality outliers. A text
    with many duplicates or near-duplicates could still dominate its language's profile, so texts are
    clustered by the MinHash of their word n-grams and each large cluster is weighted as one document.
    """
    texts = documents.select("text", "lang").filter(col("lang").isNotNull())
    clustered = with_batch_metrics(
        texts,
        ["text"],
        "family bigint",
        lambda batch: {"family": _tokenize_and_minhash(encode_utf8(batch))[1]},
    )
    cluster_sizes = store(clustered.groupBy("family").count())
    num_docs = cluster_sizes.agg(F.sum("count")).first()[0] or 0
    large_cluster_sizes = dict(
        cluster_sizes.filter(col("count") * _LARGE_CLUSTER_SIZE > num_docs).collect()
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], _COUNT_BATCH_BYTES):
                yield from _aggregate_batch_counts(
                    batch[batch_slice], large_cluster_sizes
                ).to_batches()

    partial_counts = texts.mapInArrow(
        aggregate_partition, "lang string, is_word boolean, key bigint, weight double"
    )
    counts = store(
        partial_counts.groupBy("lang", "is_word", "key").agg(
            F.round(F.sum("weight"), 3).alias("weight")
        )
    )
    word_totals = (
        counts.filter("is_word").groupBy("lang").agg(F.sum("weight").alias("words"))
    )
    eligible_langs = word_totals.filter(col("words") >= rules.min_reference_words)
    total_words_by_lang = dict(
        eligible_langs.orderBy(desc("words"), "lang").take(rules.max_languages)
    )
    selected_counts = counts.filter(col("lang").isin(list(total_words_by_lang)))
    top_words = top_k(
        selected_counts.filter("is_word"),
        ["lang"],
        [desc("weight"), "key"],
        rules.common_words,
        "place",
    )
    entries = sort_array(collect_list(struct("key", "weight")))
    vocabularies = top_words.groupBy("lang").agg(
        entries["key"].alias("words"), entries["weight"].alias("counts")
    )
    return {
        lang: LanguageProfile(
            np.array(shares),
            np.array(word_hashes),
            np.append(
                word_counts, max(total_words_by_lang[lang] - sum(word_counts), 0.0)
            ),
        )
        for lang, word_hashes, word_counts, shares in vocabularies.join(
            _compute_median_class_fractions(selected_counts.filter("NOT is_word")),
            "lang",
        ).collect()
    }


def _compute_median_class_fractions(counts: DataFrame) -> DataFrame:
    """Compute each character class's median share per language from a weighted histogram of per-document shares."""
    class_window = Window.partitionBy("lang", "class")
    reaches_median = 2 * F.sum("weight").over(class_window.orderBy("key")) >= F.sum(
        "weight"
    ).over(class_window)
    return (
        counts.withColumn("class", floor(col("key") / _HISTOGRAM_STEPS))
        .withColumn("past_half", reaches_median)
        .groupBy("lang", "class")
        .agg(
            F.min(when(col("past_half"), col("key") % _HISTOGRAM_STEPS + 0.5)).alias(
                "step"
            )
        )
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("class", "step")))["step"].alias("shares"))
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance, from 0 to 1, between each row of ``counts`` and ``reference``. All-zero rows get 1."""
    totals = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(totals, 1)
    q = reference / reference.sum()
    divergence = (
        _compute_entropy((p + q) / 2) - (_compute_entropy(p) + _compute_entropy(q)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def _compute_entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        name = "line break" if character in "\n\r" else "space"
    elif category[0] in "LM":
        name = {"Ll": "lower", "Lu": "upper"}.get(category, "caseless")
    else:
        name = (
            "prose mark"
            if character in _PROSE_PUNCTUATION
            else {"N": "digit", "C": "control"}.get(category[0], "symbol")
        )
    return CHARACTER_CLASSES.index(name)


def _compute_class_histograms(texts: Sequence[bytes]) -> np.ndarray:
    classes, lengths = map_characters(texts, _classify_character)
    return _compute_row_histograms(
        np.repeat(np.arange(len(texts)), lengths),
        classes,
        len(texts),
        len(CHARACTER_CLASSES),
    )


def _compute_row_histograms(
    rows: np.ndarray, bins: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    return np.bincount(rows * num_bins + bins, minlength=num_rows * num_bins).reshape(
        num_rows, num_bins
    )


def _tokenize_and_minhash(texts: Sequence[bytes]) -> tuple[TokenizedWords, np.ndarray]:
    """Return the words without punctuation, and each text's 5-gram MinHash, which near-duplicates tend to share."""
    words = tokenize_words(texts, LOWERCASE_ALNUM_TABLE)
    row_starts = np.flatnonzero(mark_run_starts(words.rows))
    minhashes = np.zeros(len(texts), np.int64)
    minhashes[words.rows[row_starts]] = np.minimum.reduceat(
        hash_word_ngrams(words, 5)[0].view(np.int64), row_starts
    )
    return words, minhashes


def _aggregate_batch_counts(
    batch: pa.RecordBatch, large_cluster_sizes: dict[int, int]
) -> pa.Table:
    """Aggregate a batch by language into weighted word counts and histograms of character class shares."""
    languages = batch["lang"].dictionary_encode()
    tables = []
    for batch_slice in iter_batch_slices(batch["text"]):
        texts = encode_utf8(batch["text"][batch_slice])
        lang_indices = languages.indices[batch_slice].to_numpy()
        words, minhashes = _tokenize_and_minhash(texts)
        doc_weights = 1 / np.array(
            [large_cluster_sizes.get(minhash, 1) for minhash in minhashes.tolist()]
        )
        histograms = _compute_class_histograms(texts)
        share_bins = (
            histograms * _HISTOGRAM_STEPS // (histograms.sum(axis=1, keepdims=True) + 1)
        )
        has_words = np.bincount(words.rows, minlength=len(texts)) > 0
        rows, classes = np.broadcast_to(has_words[:, None], share_bins.shape).nonzero()
        for is_word, doc_indices, keys, weights in (
            (True, words.rows, words.hashes.view(np.int64), doc_weights[words.rows]),
            (
                False,
                rows,
                classes * _HISTOGRAM_STEPS + share_bins[rows, classes],
                doc_weights[rows],
            ),
        ):
            is_word_flags = np.full(len(keys), is_word)
            tables.append(
                pa.table(
                    {
                        "lang": lang_indices[doc_indices],
                        "is_word": is_word_flags,
                        "key": keys,
                        "weight": weights,
                    }
                )
            )
    groups = pa.concat_tables(tables).group_by(
        ["lang", "is_word", "key"], use_threads=False
    )
    sums = groups.aggregate([("weight", "sum")])
    lang_names = languages.dictionary.take(sums["lang"])
    return pa.table(
        {
            "lang": lang_names,
            "is_word": sums["is_word"],
            "key": sums["key"],
            "weight": sums["weight_sum"],
        }
    )


def _compute_base_counts(texts: Sequence[bytes]) -> dict:
    words = tokenize_words(texts, WHITESPACE_TABLE)
    ngrams, is_complete = hash_word_ngrams(words, _REPEAT_WINDOW)
    ngrams += words.rows.view(np.uint64)
    sorted_ngrams = np.sort(ngrams[is_complete])
    duplicate_ngrams = np.unique(sorted_ngrams[~mark_run_starts(sorted_ngrams)])
    is_repeat_start = is_complete & (
        lookup_sorted(duplicate_ngrams, ngrams) < len(duplicate_ngrams)
    )
    is_repeated = is_repeat_start.copy()
    for offset in range(1, _REPEAT_WINDOW):
        is_repeated[offset:] |= is_repeat_start[:-offset]
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip(WHITESPACE)] for text in texts
    )
    return {
        "n_words": np.bincount(words.rows, minlength=len(texts)),
        "word_chars": [
            len(text.translate(None, WHITESPACE).decode(errors="replace"))
            for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": np.bincount(words.rows[is_repeated], minlength=len(texts)),
    }


def _compute_profile_distances(
    texts: Sequence[bytes],
    languages: Sequence[str | None],
    profiles: dict[str, LanguageProfile],
) -> dict:
    """Compute character and word distances from each text's language profile, falling back to the nearest profile."""
    words = tokenize_words(texts, LOWERCASE_ALNUM_TABLE)
    class_histograms = _compute_class_histograms(texts)
    nearest_langs = np.full(len(texts), None)
    best_distances = np.full((2, len(texts)), math.inf)
    for profile_lang, profile in profiles.items():
        text_mask = np.array(
            [lang == profile_lang or lang not in profiles for lang in languages]
        )
        if not text_mask.any():
            continue
        word_mask = text_mask[words.rows]
        bins = lookup_sorted(profile.words, words.hashes[word_mask].view(np.int64))
        word_histograms = _compute_row_histograms(
            words.rows[word_mask], bins, len(texts), len(profile.word_counts)
        )
        pairs = (class_histograms, profile.class_shares), (
            word_histograms,
            profile.word_counts,
        )
        distances = np.array([jensen_shannon_distance(*pair) for pair in pairs])
        is_closer = text_mask & (distances.sum(axis=0) < best_distances.sum(axis=0))
        nearest_langs[is_closer], best_distances[:, is_closer] = (
            profile_lang,
            distances[:, is_closer],
        )
    char_distances, word_distances = (
        pa.array(column, mask=np.isinf(column)) for column in best_distances
    )
    return {
        "reference_lang": nearest_langs,
        "char_distance": char_distances,
        "word_distance": word_distances,
    }
