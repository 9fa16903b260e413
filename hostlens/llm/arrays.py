"""Convert texts to NumPy arrays of word hashes or code points, for use on executors.

These functions take a slice of a batch, as UTF-8 bytes, and are vectorized over all of its texts.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_SPACE = ord(" ")
_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Translation tables for tokenization. Each maps separator bytes to spaces; the last two also lowercase A to Z.
WHITESPACE_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
LOWERCASE_WHITESPACE_TABLE = WHITESPACE_TABLE.lower()
LOWERCASE_ALNUM_TABLE = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
).lower()


class TokenizedWords(NamedTuple):
    """Parallel arrays with one entry per word, in order: its hash, its text's index and its byte span in that text."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about ``slice_bytes``, so memory scales with the longest text, not the batch."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        mark_run_starts((np.cumsum(lengths) - lengths) // slice_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first position and each one that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def lookup_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    indices = np.searchsorted(keys, values)
    if len(keys):
        indices[keys.take(indices, mode="clip") != values] = len(keys)
    return indices


def tokenize_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedWords:
    """Tokenize texts using one of the translation tables above and hash each word in 8-byte chunks."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    chunk_counts = (ends - starts + 7) >> 3
    chunk_ends = np.cumsum(chunk_counts)
    chunk_offsets = np.repeat(
        starts - 8 * (chunk_ends - chunk_counts), chunk_counts
    ) + 8 * np.arange(chunk_counts.sum())
    bytes_left = np.repeat(ends, chunk_counts) - chunk_offsets
    values = (
        np.ndarray(len(data) - 7, "<u8", data, strides=1)[chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    prefix_sums = np.cumsum(
        splitmix64(values + bytes_left.view(np.uint64) * np.uint64(GOLDEN_RATIO_64))
    )
    hashes = np.diff(prefix_sums[chunk_ends - 1], prepend=np.uint64(0))

    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    return TokenizedWords(
        hashes,
        row_indices,
        starts - text_offsets[row_indices],
        ends - text_offsets[row_indices],
    )


def hash_word_ngrams(words: TokenizedWords, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and a mask of the n-grams that fit within their text."""
    hashes = words.hashes.copy()
    is_complete = np.ones(len(words.hashes), bool)
    for offset in range(1, n):
        is_complete[-offset:] = False
        is_complete[:-offset] = words.rows[offset:] == words.rows[:-offset]
        hashes[:-offset] += (
            words.hashes[offset:]
            * np.uint64(pow(GOLDEN_RATIO_64, offset, 1 << 64))
            * is_complete[:-offset]
        )
    return splitmix64(hashes), is_complete


def map_characters(
    texts: Sequence[bytes], encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return every character's code and each text's length, calling ``encode_char`` once per distinct character."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    alphabet = [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points >= 128])).tolist(),
    ]
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup_table[alphabet] = [encode_char(chr(code_point)) for code_point in alphabet]
    return lookup_table.take(code_points), np.array(
        [len(text) for text in decoded], np.int64
    )
