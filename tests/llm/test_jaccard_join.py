"""Tests comparing the Jaccard similarity join with a brute-force all-pairs implementation."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from hostlens.llm import jaccard_join, link_counts, shingles
from hostlens.llm.frames import DIGEST_COLUMNS, digest
from hostlens.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_near_duplicate_groups,
    find_similar_pairs,
)
from hostlens.llm.queries import near_duplicates
from hostlens.llm.tables import read_corpus_table
from hostlens.session import BROADCAST_BYTES, TASK_ROWS, overridden
from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns, documents, generate_text
from tests.support import assert_same_rows, rows, sample_dir


def shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def brute_force_jaccard_join(doc_rows, shingle_size, threshold):
    """Return ``(doc_id, n_shingles, component_id)`` per document and ``(a, b, overlap, jaccard)`` per similar pair."""
    shingle_sets = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in doc_rows
    }
    links, components = [], {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(sorted(shingle_sets.items()), 2):
        if (overlap := len(set_a & set_b)) and Fraction(
            overlap, len(set_a | set_b)
        ) >= Fraction(str(threshold)):
            links.append((id_a, id_b, overlap, overlap / len(set_a | set_b)))
            min_label, max_label = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in sorted(shingle_sets)
    ], links


@pytest.fixture(scope="module")
def drifting():
    """Generate distinct texts by mutating earlier ones over a small vocabulary, so many pairs are near the threshold."""
    rng = random.Random(1)
    texts = [
        rng.choices("abcdefG", k=size) for size in (1, 2, 3, 6, 12, 25, 40, 60, 90)
    ]
    for _ in range(500):
        words = list(rng.choice(texts[-40:]))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "abcdefg", k=rng.randint(0, 2)
            )
        texts.append(words)
    distinct_texts = sorted(set(map(" ".join, texts)))
    return list(zip(rng.sample(range(-500, 500), len(distinct_texts)), distinct_texts))


@pytest.mark.parametrize(
    ("similarity", "limits"),
    [
        (SimilarityConfig(4, 0.85), {}),
        (SimilarityConfig(3, 0.7, fragments=3), {BROADCAST_BYTES: 0, TASK_ROWS: 5}),
        (SimilarityConfig(2, 1.0, fragments=1), {}),
    ],
)
def test_connected_components_match_brute_force(spark, drifting, similarity, limits):
    doc_rows = drifting + [(1_000 + doc_id, text) for doc_id, text in drifting[::7]]
    expected, links = brute_force_jaccard_join(
        doc_rows, similarity.shingle_words, similarity.threshold
    )
    assert len(links) > 50
    with overridden(spark, limits):
        groups_df = assign_near_duplicate_groups(
            documents(spark, doc_rows).repartition(4), similarity
        )
        assert rows(groups_df, "doc_id", "n_shingles", "component_id") == expected


def test_exclusive_shingle_counts_are_exact_across_tasks_batches_and_duplicates(
    spark, drifting, monkeypatch
):
    shingle_sets = {text: shingle_set(text, 6) for _, text in drifting}
    doc_freq = Counter(
        shingle for doc_shingles in shingle_sets.values() for shingle in doc_shingles
    )
    expected = [
        (
            text,
            len(doc_shingles),
            sum(doc_freq[shingle] == 1 for shingle in doc_shingles),
        )
        for text, doc_shingles in shingle_sets.items()
    ]
    docs_df = (
        documents(spark, drifting + drifting[::2] * 3)
        .repartition(3)
        .select(*digest("text"), "text")
    )
    monkeypatch.setattr(shingles, "_SHINGLES_COMBINED", 500)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        counts_df = shingles.count_exclusive_shingles(docs_df, 6, Fraction(1), 5).join(
            docs_df.distinct(), DIGEST_COLUMNS
        )
        assert rows(counts_df, "text", "n_shingles", "n_own") == sorted(expected)


def test_finds_all_similar_pairs_with_exact_overlap(spark, drifting):
    _, links = brute_force_jaccard_join(drifting, 3, 0.75)
    assert any(jaccard == 0.75 for *_, jaccard in links)
    assert_same_rows(
        find_similar_pairs(
            documents(spark, drifting), SimilarityConfig(3, 0.75)
        ).collect(),
        links,
    )


def test_link_counts_are_exact_across_blocks_and_duplicates(
    spark, drifting, monkeypatch
):
    duplicate_texts = [text for _, text in drifting[::7] * 2] + [None, None, "", ""]
    doc_rows = drifting + list(enumerate(duplicate_texts, 1_000))
    degrees = Counter(
        doc_id
        for link in brute_force_jaccard_join(doc_rows, 3, 0.75)[1]
        for doc_id in link[:2]
    )
    monkeypatch.setattr(link_counts, "_BLOCK_SETS", 5)
    groups_df = assign_near_duplicate_groups(
        documents(spark, doc_rows), SimilarityConfig(3, 0.75), count_links=True
    )
    assert rows(groups_df, "doc_id", "n_links") == sorted(
        (doc_id, degrees[doc_id]) for doc_id, _ in doc_rows
    )


def test_sample_data_groups_match_brute_force(spark):
    doc_rows = rows(
        read_corpus_table(spark, sample_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    groups_df = near_duplicates(spark, sample_dir("sf0.001"))
    assert (
        rows(groups_df, "doc_id", "n_shingles", "component_id")
        == brute_force_jaccard_join(doc_rows, 4, 0.85)[0]
    )
    assert sum(row.n_links for row in groups_df.collect()) == 2 * len(
        brute_force_jaccard_join(doc_rows, 4, 0.85)[1]
    )


def test_large_groups_and_shared_passage_generate_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(2)
    base_words = generate_text(1, 200).split()
    passage = generate_text(2, 120)

    def make_near_duplicate(doc_id):
        typo_positions = rng.sample(range(len(base_words)), rng.randint(1, 2))
        return " ".join(
            f"typo{doc_id}" if i in typo_positions else word
            for i, word in enumerate(base_words)
        )

    shared_passage_texts = [
        f"{passage} {generate_text(seed, 40)}" for seed in range(9, 1_509)
    ]
    texts = [
        *map(make_near_duplicate, range(1_500)),
        *[generate_text(3, 50)] * 1_500,
        *shared_passage_texts,
    ]
    original_links = jaccard_join._links
    candidate_counts = []

    def links_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    deduped_df = drop_near_duplicates(documents(spark, enumerate(texts)))
    assert rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (0, 1_500, *range(3_000, 4_500))
    ]
    assert 1_499 <= sum(candidate_counts) < 10_000


@pytest.mark.parametrize("empty", [False, True], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_column_name_collisions(spark, empty):
    near_duplicate_rows = [
        (910, generate_text(904, 70).upper(), "ka", "web"),
        (911, generate_text(905, 59_000), "ka", "web"),
    ]
    doc_rows = [] if empty else EDGE_CASE_ROWS + near_duplicate_rows
    docs_df = add_extra_columns(
        documents(spark, doc_rows), "component_id", "size", "label", "keeper"
    )
    component_by_duplicate = {
        generate_text(904, 70): 910,
        generate_text(905, 59_000): 905,
    }
    expected = [
        (doc_id, component_by_duplicate.get(text, doc_id), "extra")
        for doc_id, text, *_ in doc_rows
    ]
    assert_same_rows(
        assign_near_duplicate_groups(docs_df)
        .select("doc_id", "component_id", "label")
        .collect(),
        expected,
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        {row[:2] for row in doc_rows if row[1] not in component_by_duplicate},
    )
