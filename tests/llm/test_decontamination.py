"""Tests comparing spaced-seed decontamination with a brute-force match of all document and benchmark windows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from hostlens.llm.decontamination import SpacedSeedScheme, flag_contamination
from hostlens.llm.queries import benchmark_overlaps
from hostlens.llm.tables import SCHEMAS, read_corpus_table
from hostlens.session import BROADCAST_BYTES, TASK_ROWS, overridden
from hostlens.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns, documents, generate_text
from tests.support import physical_plan, rows, sample_dir

PASSAGE = [f"w{i}" for i in range(13)]


def make_benchmark(spark, texts):
    return create_small_table(spark, enumerate(texts), SCHEMAS["benchmark"])


def find_overlaps_brute_force(words, items):
    overlaps = []
    for item_id, item in enumerate(items):
        match_matrix = np.equal.outer(np.array(item, object), np.array(words, object))
        for offset in range(-len(item), len(words)):
            diagonal = match_matrix.diagonal(offset).tolist()
            starts = [
                start
                for start in range(len(diagonal) - 12)
                if sum(diagonal[start : start + 13]) >= 11
            ]
            if matched_positions := [
                i + max(offset, 0)
                for start in starts
                for i in range(start, start + 13)
                if diagonal[i]
            ]:
                overlaps.append(
                    (
                        item_id,
                        min(matched_positions),
                        max(matched_positions) + 1,
                        min(matched_positions) - offset,
                    )
                )
    return sorted(overlaps)


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES: 0, TASK_ROWS: 5}], ids=["broadcast", "shuffled"]
)
def test_overlap_spans_match_brute_force(spark, limits):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(13, 40)) for _ in range(8)]
    texts = []
    for _ in range(200):
        excerpt = rng.choice(items)[rng.randrange(6) :][: rng.randint(9, 30)]
        excerpt = [word if rng.random() < 0.85 else "x" for word in excerpt]
        prefix, suffix = (rng.choices("abcd", k=rng.randrange(9)) for _ in range(2))
        texts.append(prefix + excerpt + suffix)
    expected = [find_overlaps_brute_force(words, items) for words in texts]
    assert 60 < sum(map(bool, expected)) < 180
    with overridden(spark, limits):
        docs_df = documents(spark, enumerate(map(" ".join, texts)))
        flagged_df = flag_contamination(
            docs_df, make_benchmark(spark, map(" ".join, items))
        )
        assert [
            list(map(tuple, row.overlaps))
            for row in flagged_df.orderBy("doc_id").collect()
        ] == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(flagged_df)
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ", ".join(
            "other" if i in positions else word.upper()
            for i, word in enumerate(PASSAGE)
        )
        for positions in substitutions
    ]
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)), make_benchmark(spark, [" ".join(PASSAGE)])
    )
    assert rows(flagged_df, "doc_id", "contaminated") == [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]


def test_short_items_require_full_length_match(spark):
    texts = [
        "so a b c d e f g h i then",
        "a b c d e f g h x",
        "yes or no",
        "a b c d e f g h",
        "yes or not",
    ]
    benchmark_df = make_benchmark(spark, ["a b c d e f g h i", "yes or no"])
    flagged_df = flag_contamination(documents(spark, enumerate(texts)), benchmark_df)
    assert rows(flagged_df, "doc_id", "item_ids") == [
        (0, [0]),
        (1, [0]),
        (2, [1]),
        (3, []),
        (4, []),
    ]


def test_substitution_tolerance_scales_with_short_item_length(spark):
    items = [[f"s{size}w{i}" for i in range(size)] for size in range(1, 13)]
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        for substituted in (
            positions
            for count in range(3)
            for positions in combinations(range(len(item)), count)
        ):
            texts.append(
                " ".join(
                    [
                        "so",
                        *(
                            "other" if i in substituted else word
                            for i, word in enumerate(item)
                        ),
                    ]
                )
            )
            unchanged = [i for i in range(len(item)) if i not in substituted]
            expected.append(
                [(item_id, unchanged[0] + 1, unchanged[-1] + 2, unchanged[0])]
                if len(substituted) <= (len(item) >= 7)
                else []
            )
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)), make_benchmark(spark, map(" ".join, items))
    )
    assert [
        list(map(tuple, row.overlaps)) for row in flagged_df.orderBy("doc_id").collect()
    ] == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeedScheme(masks=("111111",))


def test_flags_benchmark_passages_in_sample_data(spark):
    doc_rows, item_rows = (
        rows(read_corpus_table(spark, sample_dir("sf0.01"), name))
        for name in ("documents", "benchmark")
    )
    exact_match_ids = {
        doc_id
        for doc_id, text, *_ in doc_rows
        if any(item in text for _, item in item_rows)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_overlaps(spark, sample_dir("sf0.01")).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(doc_rows)
    )


@pytest.mark.parametrize(
    ("n_documents", "n_items"),
    [(99, 99), (99, 0), (0, 99)],
    ids=["odd", "no items", "empty"],
)
def test_handles_edge_case_rows_and_column_name_collisions(spark, n_documents, n_items):
    passage = " ".join(PASSAGE)
    doc_rows = [
        *EDGE_CASE_ROWS,
        (None, passage),
        (906, f"{generate_text(1, 100_000)} {passage}"),
        *[(1, passage)] * 2,
    ][:n_documents]
    item_rows = [(1, None), (2, ""), (None, passage), (3, passage), (3, passage)][
        :n_items
    ]
    docs_df = add_extra_columns(
        documents(spark, doc_rows), "overlaps", "seed", "words", "item_id"
    )
    result = flag_contamination(
        docs_df, create_small_table(spark, item_rows, SCHEMAS["benchmark"])
    ).collect()
    assert len(result) == len(doc_rows)
    for row in result:
        is_contaminated = bool(item_rows) and passage in (row.text or "")
        assert (row.contaminated, row.item_ids, row.seed) == (
            is_contaminated,
            [None, 3] if is_contaminated else [],
            "extra",
        )
