"""Vectorized search and replace over an Arrow batch of lines, run inside a task.

The batch's bytes are searched as one contiguous buffer. All later steps, from mapping hits to
lines to splicing in replacements, are array operations, so no Python code runs per line or per hit.
"""

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hostlens.plans.name_index import NameIndex, build_name_index, find_occurrences

_IS_ASCII_WORD_CHAR = np.array(
    [code < 128 and (chr(code).isalnum() or chr(code) in "_-") for code in range(256)]
)


class LineBatch:
    """A batch of lines stored as contiguous UTF-8 ``data``, with ``offsets`` for each line start and the final end."""

    def __init__(self, lines: pa.Array):
        # take() copies the lines, so the buffers start at the first line even if the batch is a slice.
        _, offsets, data = (
            lines.cast(pa.large_string())
            .fill_null("")
            .take(np.arange(len(lines)))
            .buffers()
        )
        self.offsets = np.frombuffer(offsets, np.int64, len(lines) + 1)
        self.data = np.frombuffer(data or b"", np.uint8, self.offsets[-1])

    def search(self, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end offset and pattern ID of every automaton match, including overlapping ones."""
        matches = automaton.iter(str(self.data, "latin-1")) if len(automaton) else ()
        inclusive_ends, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        return inclusive_ends + 1, pattern_ids

    def hits(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        entries: np.ndarray,
        whole_words: bool,
    ) -> "Hits":
        """Return the spans that lie within a single line.

        With ``whole_words``, exclude spans adjacent to a letter, number, ``_`` or ``-``.
        """
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        hits = Hits(rows, starts, ends, entries).take(ends <= self.offsets[rows + 1])
        if not whole_words:
            return hits
        is_word_byte = np.append(self._word_bytes(), False)
        has_word_before = is_word_byte[hits.starts - 1] & (
            hits.starts > self.offsets[hits.rows]
        )
        has_word_after = is_word_byte[hits.ends] & (
            hits.ends < self.offsets[hits.rows + 1]
        )
        return hits.take(~(has_word_before | has_word_after))

    def replace(self, hits: "Hits", replacements: pa.Array) -> pa.Array:
        """Return the lines with each leftmost-longest hit replaced by the replacement for its entry."""
        hits = hits.leftmost_longest()
        boundaries = np.concatenate(
            [[0], np.column_stack([hits.starts, hits.ends]).ravel(), [len(self.data)]]
        )
        segments = _strings_from_buffers(boundaries, self.data)
        inserted = replacements.take(hits.entries).cast(pa.large_string())
        order = np.arange(len(segments))
        order[1::2] = len(segments) + np.arange(len(inserted))
        offset_shifts = np.append(
            0,
            np.cumsum(
                pc.binary_length(inserted).to_numpy() - (hits.ends - hits.starts)
            ),
        )
        offsets = (
            self.offsets
            + offset_shifts[np.searchsorted(hits.rows, np.arange(len(self.offsets)))]
        )
        return _strings_from_buffers(
            offsets, pa.concat_arrays([segments, inserted]).take(order).buffers()[2]
        )

    def per_line(self, row_indices: np.ndarray, values: pa.Array) -> pa.Array:
        """Group ``values`` into one list per line by ``row_indices``, which must be in ascending order."""
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(self.offsets))), values
        )

    def _word_bytes(self) -> np.ndarray:
        is_word_byte = _IS_ASCII_WORD_CHAR[self.data]
        non_ascii = np.flatnonzero(self.data >= 128)
        char_starts = np.flatnonzero(self.data[non_ascii] >= 0xC0)
        char_offsets = np.concatenate(
            [[0], char_starts[char_starts > 0], [len(non_ascii)]]
        )
        is_alnum = pc.match_substring_regex(
            _strings_from_buffers(char_offsets, self.data[non_ascii]), r"[\pL\pN]"
        )
        is_word_byte[non_ascii] = np.repeat(
            is_alnum.to_numpy(zero_copy_only=False), np.diff(char_offsets)
        )
        return is_word_byte


class Hits(NamedTuple):
    """Name matches as parallel arrays: line index, byte span in the batch and dictionary entry index."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray

    def take(self, indexer: np.ndarray) -> "Hits":
        """Select hits by index array or boolean mask."""
        return Hits(*(column[indexer] for column in self))

    def leftmost_longest(self) -> "Hits":
        """Select non-overlapping hits from left to right, preferring the longest at each position.

        Hits that no earlier hit overlaps are always selected, so they seed the scan.
        """
        hits = self.take(np.lexsort((-self.ends, self.starts)))
        next_indices = np.searchsorted(hits.starts, hits.ends)
        is_selected = np.ones(len(hits.rows) + 1, bool)
        is_selected[1:-1] = hits.starts[1:] >= np.maximum.accumulate(hits.ends)[:-1]
        frontier = next_indices[is_selected[:-1]]
        while len(frontier := frontier[~is_selected[frontier]]):
            is_selected[frontier] = True
            frontier = next_indices[frontier]
        return hits.take(is_selected[:-1])


class Matcher(NamedTuple):
    """A name dictionary indexed for searching, with entries sorted by scope and then name."""

    name_index: NameIndex
    name_bytes: np.ndarray
    scopes: pa.Array
    keys: np.ndarray
    names: pa.Array
    pseudonyms: pa.Array

    @classmethod
    def of(cls, dictionary: pa.Table) -> "Matcher":
        """Build a matcher from a table of ``_scope``, ``user_name`` and ``pseudonym``. All scopes share one index."""
        sorted_table = dictionary.sort_by(
            [("_scope", "ascending"), ("user_name", "ascending")]
        )
        scopes, names, pseudonyms = (
            sorted_table[col].combine_chunks()
            for col in ("_scope", "user_name", "pseudonym")
        )
        ranks = pc.rank(names, tiebreaker="dense").to_numpy().view(np.int64)
        unique_names = names.take(np.unique(ranks, return_index=True)[1])
        unique_scopes = scopes.unique()
        keys = _lookup_indices(scopes, unique_scopes) * len(unique_names) + ranks - 1
        return cls(
            build_name_index(unique_names),
            pc.binary_length(unique_names).to_numpy(),
            unique_scopes,
            keys,
            names,
            pseudonyms,
        )

    def find(self, lines: LineBatch, scopes: pa.Array, whole_words: bool) -> Hits:
        """Find all matches in each line of the names that belong to that line's scope."""
        starts, name_ids = find_occurrences(self.name_index, lines.data)
        hits = lines.hits(
            starts, starts + self.name_bytes[name_ids], name_ids, whole_words
        )
        keys = (
            _lookup_indices(scopes, self.scopes)[hits.rows] * len(self.name_bytes)
            + hits.entries
        )
        entries = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return hits._replace(entries=entries).take(self.keys[entries] == keys)


BatchRewrite = Callable[[LineBatch, Hits, Matcher], pa.Array]


def build_automaton(patterns: Sequence[bytes]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton for ``LineBatch.search``, using each pattern's index as its ID."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(patterns):
        automaton.add_word(pattern.decode("latin-1"), pattern_id)
    automaton.make_automaton()
    return automaton


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _strings_from_buffers(
    offsets: np.ndarray, data: np.ndarray | pa.Buffer
) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
