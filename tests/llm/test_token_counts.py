"""Test incremental token counts against fully re-encoding each edited text with a reference tokenizer."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hostlens.llm.token_counts import TokenCounter
from hostlens.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns, documents, generate_text
from tests.support import rows

EDITS_SCHEMA = "doc_id bigint, start bigint, end bigint, replacement string"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "'",
    "re",
    "ll",
    "s",
    "the",
    "é",
    "漢字",
    "。",
    "12",
    ",",
    "📈",
    "\xa0",
    "\x1c",
]


@pytest.fixture(scope="module")
def full_count():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("leaf_chars", [1, 6])
def test_successive_random_edits_keep_texts_counts_and_segment_tree_consistent(
    spark, full_count, leaf_chars
):
    rng = random.Random(leaf_chars)
    counter = TokenCounter(leaf_chars=leaf_chars)

    def generate_random_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {doc_id: generate_random_text(60) for doc_id in range(300)}
    indexed_df = counter.index(documents(spark, texts.items()))
    for _ in range(3):
        edits = []
        for doc_id, text in texts.items():
            boundaries = sorted(
                rng.sample(range(len(text) + 2), min(len(text) + 2, rng.randint(0, 8)))
            )
            for start, next_boundary in reversed(
                list(zip(boundaries[::2], boundaries[1::2]))
            ):
                end = rng.choice([start, next_boundary - 1])
                edits.append(
                    (doc_id, start, end, generate_random_text(rng.choice([0, 2, 30])))
                )
                texts[doc_id] = (
                    texts[doc_id][:start] + edits[-1][3] + texts[doc_id][end:]
                )
        indexed_df = counter.apply_edits(
            indexed_df, create_small_table(spark, edits, EDITS_SCHEMA)
        )
    result = indexed_df.collect()
    assert {row.doc_id: row.text for row in result} == texts
    for row in result:
        assert (row.n_tokens, row.char_sums[1], row.n_refused) == (
            full_count(row.text),
            len(row.text),
            0,
        )
        sums = row.token_sums
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_small_edit_to_long_text_reencodes_only_a_small_span(spark, full_count):
    counter = TokenCounter()
    edits_df = create_small_table(
        spark, [(1, 50_000, 50_003, "<|endoftext|>")], EDITS_SCHEMA
    )
    edited_row = counter.apply_edits(
        counter.index(documents(spark, [(1, generate_text(1, 30_000))])), edits_df
    ).first()
    assert edited_row.n_tokens == full_count(edited_row.text)
    assert edited_row.n_reencoded < 400


def test_invalid_and_conflicting_edits_are_rejected_and_counted(spark):
    edits = [
        (1, 0, 3, "A"),
        (1, 0, 3, "A"),
        (1, 2, 5, "B"),
        (1, 4, 7, None),
        (1, 8, 99, "C"),
        (1, -1, 0, "D"),
    ]
    edits += [
        (1, None, 2, "E"),
        (1, 7, 6, "F"),
        (2, 0, 0, "new"),
        (None, 0, 0, "G"),
        (7, 0, 0, "H"),
    ]
    counter = TokenCounter()
    indexed_df = counter.index(
        documents(spark, [(1, "one two three"), (2, None), (3, None)])
    )
    edited_df = counter.apply_edits(
        indexed_df, create_small_table(spark, edits, EDITS_SCHEMA)
    )
    assert rows(edited_df, "doc_id", "text", "n_applied", "n_refused") == [
        (1, "A  three", 2, 6),
        (2, "new", 1, 0),
        (3, None, 0, 0),
    ]


@pytest.mark.parametrize(
    "listed", [[*EDGE_CASE_ROWS, (1, "ab" * 60_000)], []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows_and_column_name_collisions(spark, full_count, listed):
    counter = TokenCounter()
    indexed_df = counter.index(
        add_extra_columns(documents(spark, listed), "N_Tokens", "edits", "start")
    )
    result = counter.apply_edits(
        indexed_df, create_small_table(spark, [(906, 0, 0, "So ")], EDITS_SCHEMA)
    ).collect()
    assert len(result) == len(listed)
    for row in result:
        assert (row.n_tokens, row.n_applied, row.edits) == (
            full_count(row.text),
            row.doc_id == 906,
            "extra",
        )
