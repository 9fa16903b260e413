"""Detect license text in documents, even when it is reflowed, commented out or slightly modified.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects each template's fingerprints for an
inverted index. When a document matches enough fingerprints, a word-level banded Smith-Waterman
alignment measures its coverage of the template.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hostlens.llm.arrays import (
    LOWERCASE_ALNUM_TABLE,
    TokenizedWords,
    lookup_sorted,
    tokenize_words,
    encode_utf8,
    hash_word_ngrams,
)
from hostlens.llm.frames import with_batch_metrics
from hostlens.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

NGRAM_SIZE = 3
WINNOWING_WINDOW = 4

_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Short templates use a smaller window and keep more n-grams, so one changed word can't prevent a match.
_NGRAMS_PER_WINDOW_STEP = 8
_MIN_FINGERPRINT_FRACTION = 0.1
_MATCHES_SCHEMA = "licenses array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


class Alignment(NamedTuple):
    """A local alignment: its score, its word span in the document, and a bitmask of matched template words."""

    score: int = 0
    start: int = 0
    end: int = 0
    matched: int = 0


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    reversed_windows = sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


def compute_banded_alignment(
    template: Sequence[int], text: Sequence[int], diagonals: range
) -> Alignment:
    """Return the best local alignment, comparing template word ``i`` only with text words ``i + diagonal``."""
    empty_cell = best = (0, 0, 0, 0)
    prev_row = {}
    for template_pos, word in enumerate(template):
        row = {}
        for text_pos in range(
            max(0, template_pos + diagonals.start),
            min(len(text), template_pos + diagonals.stop),
        ):
            score, start, end, matched = prev_row.get(text_pos - 1, empty_cell)
            if text[text_pos] == word:
                cell = (
                    score + _MATCH,
                    start if score else text_pos,
                    text_pos + 1,
                    matched | 1 << template_pos,
                )
                best = cell if cell[0] > best[0] else best
            else:
                gap_cell = max(
                    prev_row.get(text_pos, empty_cell),
                    row.get(text_pos - 1, empty_cell),
                )
                cell = max(
                    (score + _MISMATCH, start, end, matched),
                    (gap_cell[0] + _GAP, *gap_cell[1:]),
                )
            if cell[0] > 0:
                row[text_pos] = cell
        prev_row = row
    return Alignment(*best)


class LicenseScanner:
    """Match documents against an inverted index of ``templates``.

    A match must cover at least ``min_coverage`` of a template's words and contain its required phrase.
    The alignment may deviate from the fingerprint hits by up to ``band`` words, which bounds the length
    of a single insertion or deletion.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
        min_coverage: float = 0.6,
        band: int = 16,
    ):
        self._min_coverage = min_coverage
        self._band = band
        self._licenses = [template.license for template in templates]
        self._words = []
        self._required = []
        self._least_hits = []
        postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            words = tokenize_words([template.text.encode()], LOWERCASE_ALNUM_TABLE)
            ngrams, is_complete = hash_word_ngrams(words, NGRAM_SIZE)
            if not is_complete.any():
                raise ValueError(
                    f"a template needs at least {NGRAM_SIZE} words: {template.text!r}"
                )
            positions = winnow(
                ngrams[is_complete],
                min(WINNOWING_WINDOW, 1 + is_complete.sum() // _NGRAMS_PER_WINDOW_STEP),
            ).tolist()
            for template_pos in positions:
                postings[ngrams[template_pos]].append((template_id, template_pos))
            self._words.append(words.hashes.tolist())
            self._required.append(
                _find_phrase_positions(self._words[-1], template.required)
            )
            self._least_hits.append(len(positions) * _MIN_FINGERPRINT_FRACTION)
        self._fingerprints = np.array(sorted(postings), np.uint64)
        self._postings = [postings[fingerprint] for fingerprint in self._fingerprints]

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add ``licenses``: each match's ``license``, ``coverage`` and code point span, ordered by position.

        Matching ignores punctuation, line breaks and ASCII case. When matches overlap, the highest
        alignment score is kept, with ties broken by higher coverage and then by template order.

        Null and empty texts have no matches, and long texts are scanned in full. Nulls in other columns
        and duplicate rows do not affect the result. Empty input produces empty output. An existing
        ``licenses`` column is overwritten.
        """
        return with_batch_metrics(
            documents, ["text"], _MATCHES_SCHEMA, self._scan_batch
        )

    def _scan_batch(self, batch: pa.Array) -> dict:
        texts = encode_utf8(batch)
        words = tokenize_words(texts, LOWERCASE_ALNUM_TABLE)
        row_offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1)).tolist()
        ngrams, is_complete = hash_word_ngrams(words, NGRAM_SIZE)
        fingerprint_indices = lookup_sorted(self._fingerprints, ngrams)
        hits = defaultdict(lambda: defaultdict(list))
        for position in np.flatnonzero(
            is_complete & (fingerprint_indices < len(self._fingerprints))
        ).tolist():
            row = words.rows[position]
            for template_id, template_pos in self._postings[
                fingerprint_indices[position]
            ]:
                hits[row][template_id].append(
                    (position - row_offsets[row] - template_pos, template_pos)
                )
        matches = [[] for _ in texts]
        for row, hits_by_template in hits.items():
            row_words = TokenizedWords(
                *(column[row_offsets[row] : row_offsets[row + 1]] for column in words)
            )
            matches[row] = _to_code_point_spans(
                texts[row],
                row_words,
                self._best_matches(row_words.hashes, hits_by_template),
            )
        return {"licenses": matches}

    def _best_matches(
        self, text: np.ndarray, hits_by_template: dict[int, list]
    ) -> list[tuple[int, int, str, float]]:
        """Return the best non-overlapping matches in a text as ``(start, end, license, coverage)`` tuples."""
        candidates = sorted(
            (-alignment.score, -coverage, template_id, alignment)
            for template_id, template_hits in hits_by_template.items()
            for alignment, coverage in self._alignments(
                template_id, text, template_hits
            )
        )
        is_covered = np.zeros(len(text), bool)
        matches = []
        for _, neg_coverage, template_id, alignment in candidates:
            if not is_covered[alignment.start : alignment.end].any():
                is_covered[alignment.start : alignment.end] = True
                matches.append(
                    (
                        alignment.start,
                        alignment.end,
                        self._licenses[template_id],
                        -neg_coverage,
                    )
                )
        return sorted(matches)

    def _alignments(
        self, template_id: int, text: np.ndarray, hits: list
    ) -> Iterator[tuple[Alignment, float]]:
        template = self._words[template_id]
        required_positions = self._required[template_id]
        band = min(self._band, len(template) // 2)
        for diagonals in _chain_hits(hits, band):
            offset = max(0, diagonals[0] - band)
            region = text[offset : diagonals[-1] + band + len(template)].tolist()
            if len(diagonals) < self._least_hits[template_id] or any(
                template[pos] not in region for pos in required_positions
            ):
                continue
            band_diagonals = range(
                diagonals[0] - band - offset, diagonals[-1] + band + 1 - offset
            )
            alignment = compute_banded_alignment(template, region, band_diagonals)
            coverage = alignment.matched.bit_count() / len(template)
            if coverage >= self._min_coverage and all(
                alignment.matched >> pos & 1 for pos in required_positions
            ):
                yield alignment._replace(
                    start=offset + alignment.start, end=offset + alignment.end
                ), coverage


def _find_phrase_positions(words: list[int], phrase: str) -> range:
    phrase_hashes = tokenize_words(
        [phrase.encode()], LOWERCASE_ALNUM_TABLE
    ).hashes.tolist()
    for start in range(len(words)):
        if words[start : start + len(phrase_hashes)] == phrase_hashes:
            return range(start, start + len(phrase_hashes))
    raise ValueError(f"the required phrase {phrase!r} isn't in its template")


def _chain_hits(hits: list[tuple[int, int]], band: int) -> Iterator[list[int]]:
    """Group ``(diagonal, template position)`` hits into chains of nearby diagonals with no repeated position."""
    diagonals, seen_positions = [], set()
    for diagonal, template_pos in sorted(hits):
        if diagonals and (
            diagonal - diagonals[-1] > band or template_pos in seen_positions
        ):
            yield diagonals
            diagonals, seen_positions = [], set()
        diagonals.append(diagonal)
        seen_positions.add(template_pos)
    yield diagonals


def _to_code_point_spans(
    text: bytes, words: TokenizedWords, matches: list[tuple[int, int, str, float]]
) -> list[tuple]:
    code_point_offsets = np.append(
        0, np.cumsum(np.frombuffer(text, np.uint8) >> 6 != 0b10)
    )
    return [
        (
            license_id,
            coverage,
            code_point_offsets[words.starts[start]],
            code_point_offsets[words.ends[end - 1]],
        )
        for start, end, license_id, coverage in matches
    ]
