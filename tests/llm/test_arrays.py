"""Property-based tests comparing batch tokenization and shingling with plain Python equivalents."""

from hypothesis import given
from hypothesis import strategies as st

from hostlens.llm.arrays import LOWERCASE_WHITESPACE_TABLE, tokenize_words
from hostlens.llm.shingles import build_shingle_sets

TEXTS = st.lists(st.text("aAb \n\x0b\0é\xa0", max_size=40).map(str.encode), max_size=6)


@given(TEXTS)
def test_token_spans_match_split_and_hashes_identify_words(texts):
    tokens = tokenize_words(texts, LOWERCASE_WHITESPACE_TABLE)
    actual = [
        (row, texts[row][start:end].lower())
        for row, start, end in zip(tokens.rows, tokens.starts, tokens.ends)
    ]
    assert actual == [
        (row, word) for row, text in enumerate(texts) for word in text.lower().split()
    ]
    words = [word for _, word in actual]
    assert (
        len(set(zip(words, tokens.hashes)))
        == len(set(words))
        == len(set(tokens.hashes))
    )


@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_intersections_match_reference(texts, shingle_size):
    hashes, row_indices = build_shingle_sets(texts, shingle_size)
    actual_sets = [set(hashes[row_indices == row]) for row in range(len(texts))]
    tokenized_texts = [text.lower().split() for text in texts]
    expected_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized_texts
    ]
    assert len(hashes) == sum(map(len, expected_sets))
    assert [[len(a & b) for a in actual_sets] for b in actual_sets] == [
        [len(a & b) for a in expected_sets] for b in expected_sets
    ]
