"""Exact multi-pattern string search that uses little more memory than the names themselves.

A trie needs about 50 bytes for each byte that a name doesn't share with another, in every worker.
This index stores one sorted array per name length instead. Two bounded-size hash tables, for name
prefixes and suffixes, filter out nearly all text positions; the rest are checked by binary search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps hash width in bytes to (prefix table, suffix table, [(sorted names, name IDs) for each name length]).
# Uses only plain types so that workers can deserialize it from a broadcast without this package.
NameIndex = dict[
    int, tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]
]

_MAX_HASHED_BYTES = 8
_SLOTS_PER_NAME = 256
_MAX_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COMPARE_BATCH_BYTES = 1 << 20


def build_name_index(names: pa.Array) -> NameIndex:
    """Build an index of distinct names sorted in ascending order. A name's ID is its position in ``names``."""
    lengths = pc.binary_length(names).to_numpy()
    ids_by_length = np.argsort(lengths, kind="stable").astype(np.int32)
    unique_lengths, group_starts = np.unique(lengths[ids_by_length], return_index=True)
    by_width = {}
    for length, name_ids in zip(
        unique_lengths.tolist(), np.split(ids_by_length, group_starts[1:])
    ):
        if length:
            width = min(1 << length.bit_length() - 1, _MAX_HASHED_BYTES)
            patterns = np.frombuffer(
                names.take(name_ids).buffers()[2], f"S{length}", len(name_ids)
            )
            by_width.setdefault(width, []).append((patterns, name_ids))
    return {
        width: (
            *_build_hash_tables(width, [patterns for patterns, _ in groups]),
            groups,
        )
        for width, groups in by_width.items()
    }


def find_occurrences(
    index: NameIndex, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and name ID of every match in the byte array ``data``, including overlapping ones."""
    empty = np.empty(0, np.int64)
    starts, name_ids = zip((empty, empty), *_find_occurrences_by_length(index, data))
    return np.concatenate(starts), np.concatenate(name_ids)


def _find_occurrences_by_length(
    index: NameIndex, data: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for width, (prefix_table, suffix_table, groups) in index.items():
        slots = _hash_to_slots(_sliding_windows(data, f"u{width}"), prefix_table)
        prefix_masks = prefix_table.take(slots)
        positions = np.flatnonzero(prefix_masks != 0)
        prefix_masks = prefix_masks[positions]
        for patterns, name_ids in groups:
            windows = _sliding_windows(data, patterns.dtype)
            length_bit = _length_bitmask(patterns)
            candidates = positions[prefix_masks & length_bit != 0]
            candidates = candidates[candidates < len(windows)]
            candidates = candidates[
                suffix_table[slots[candidates + patterns.itemsize - width]] & length_bit
                != 0
            ]
            batch_size = _COMPARE_BATCH_BYTES // patterns.itemsize + 1
            for batch_start in range(0, len(candidates), batch_size):
                starts = candidates[batch_start : batch_start + batch_size]
                substrings = windows[starts]
                indices = np.searchsorted(patterns[:-1], substrings)
                is_match = patterns[indices] == substrings
                yield starts[is_match], name_ids[indices[is_match]]


def _build_hash_tables(
    width: int, pattern_groups: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the tables that map hashed ``width``-byte prefixes and suffixes to bitmasks of name lengths."""
    slot_bits = min(
        (sum(map(len, pattern_groups)) * _SLOTS_PER_NAME).bit_length(), _MAX_SLOT_BITS
    )
    prefix_table, suffix_table = np.zeros((2, 1 << slot_bits), np.uint8)
    for patterns in pattern_groups:
        windows = _sliding_windows(patterns.view(np.uint8), f"u{width}")
        length = patterns.itemsize
        prefix_table[
            _hash_to_slots(windows[::length], prefix_table)
        ] |= _length_bitmask(patterns)
        suffix_table[
            _hash_to_slots(windows[length - width :: length], suffix_table)
        ] |= _length_bitmask(patterns)
    return prefix_table, suffix_table


def _length_bitmask(patterns: np.ndarray) -> int:
    """Return the single-bit mask that encodes the length of these names, modulo 8."""
    return 1 << patterns.itemsize % 8


def _hash_to_slots(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    hashes = values.astype(np.uint64)
    hashes *= _HASH_MULTIPLIER
    hashes >>= np.uint64(65 - len(table).bit_length())
    return hashes.view(np.int64)


def _sliding_windows(data: np.ndarray, dtype: str | np.dtype) -> np.ndarray:
    """Return a strided view of ``data`` with one ``dtype`` value starting at each byte offset."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )
