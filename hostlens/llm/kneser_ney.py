"""Interpolated Kneser-Ney character models in sorted hash arrays, estimated and applied inside tasks.

The smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hostlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lookup_sorted,
    map_characters,
    mark_run_starts,
    splitmix64,
)

_SEPARATOR_CODE_POINT = ord(" ")
_ALPHABET_SIZE = 1 << 16
_NGRAM_BATCH_SIZE = 1 << 21


class NgramLevel(NamedTuple):
    """One order of a model: sorted hashes of n-grams and of contexts, each beside its values.

    A character's probability is its n-gram's discounted ``share`` plus its context's ``backoff``
    times the probability at the order below. Both value arrays end with the entry for unseen keys.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def fit_kneser_ney(texts: Sequence[bytes], order: int) -> list[NgramLevel]:
    """The levels of a model of some texts that have letters, from single characters up to ``order``.

    The top level counts occurrences. Each lower one counts how many different characters precede an n-gram.
    """
    grams, rows = _extract_char_ngrams(texts, order)
    grams, levels = grams[rows < len(texts)], []
    for _ in range(order):
        keys, examples, counts = np.unique(
            _hash_ngrams(grams), return_index=True, return_counts=True
        )
        grams = grams[examples]
        once = np.count_nonzero(counts == 1) + 1
        twice = np.count_nonzero(counts == 2) + 1
        discount = once / (once + 2 * twice)
        contexts, context_of, followers = np.unique(
            _hash_ngrams(grams[:, :-1]), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_of, counts)
        shares = (counts - discount) / totals[context_of]
        backoffs = discount * followers / totals
        levels.append(
            NgramLevel(keys, np.append(shares, 0.0), contexts, np.append(backoffs, 1.0))
        )
        grams = grams[:, 1:]
    return levels[::-1]


def compute_probabilities(
    models: Sequence[Sequence[NgramLevel]], grams: np.ndarray
) -> np.ndarray:
    """For each model, the probability of the last code point in each row of ``grams`` after those before it."""
    result = np.full((len(models), len(grams)), 1 / _ALPHABET_SIZE)
    for length, levels in enumerate(zip(*models), start=1):
        suffixes, suffix_of = _deduplicate_ngrams(grams[:, -length:])
        keys = _hash_ngrams(suffixes)
        contexts = _hash_ngrams(suffixes[:, :-1])
        for lower, level in zip(result, levels):
            lower *= level.backoffs[lookup_sorted(level.contexts, contexts)][suffix_of]
            lower += level.shares[lookup_sorted(level.grams, keys)][suffix_of]
    return result


def compute_cross_entropies(
    models: Sequence[Sequence[NgramLevel]], texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Bits per character of each whole text under each model, and the number of characters scored in each text."""
    grams, rows = _extract_char_ngrams(texts, len(models[0]))
    bits = np.zeros((len(models), len(texts) + 1))
    for start in range(0, len(grams), _NGRAM_BATCH_SIZE):
        part = slice(start, start + _NGRAM_BATCH_SIZE)
        distinct, gram_of = _deduplicate_ngrams(grams[part])
        for total, chances in zip(bits, compute_probabilities(models, distinct)):
            total -= np.bincount(rows[part], np.log2(chances).take(gram_of), len(total))
    lengths = np.bincount(rows, minlength=len(texts) + 1)[:-1]
    return (bits[:, :-1] / np.maximum(lengths, 1)).T, lengths


def compute_minhash_signatures(
    texts: Sequence[bytes], order: int, count: int
) -> np.ndarray:
    """For each text, the least of its n-grams under each of ``count`` hashes. Near copies agree in most of them."""
    grams, rows = _extract_char_ngrams(texts, order)
    hashes = splitmix64(_hash_ngrams(grams).view(np.uint64))
    starts = np.flatnonzero(mark_run_starts(rows))
    least = np.zeros((len(texts) + 1, count), np.int64)
    for column in least.T:
        hashes *= np.uint64(GOLDEN_RATIO_64)
        column[rows[starts]] = np.minimum.reduceat(hashes.view(np.int64), starts)
    return least[:-1]


def _extract_char_ngrams(
    texts: Sequence[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """A row of code points per n-gram, and the index of its text; that is ``len(texts)`` between texts.

    Letters are put in lower case, and each run of anything else becomes one gap. Texts start and end with a gap.
    """
    symbols, lengths = map_characters(
        [b" " * order + text + b" " for text in texts], _normalize_character
    )
    rows = np.repeat(np.arange(len(texts)), lengths)
    rows[(np.cumsum(lengths) - lengths)[:, None] + np.arange(order)] = len(texts)
    kept = (rows == len(texts)) | (symbols != _SEPARATOR_CODE_POINT)
    kept[1:] |= symbols[:-1] != _SEPARATOR_CODE_POINT
    return sliding_window_view(symbols[kept], order), rows[kept][order - 1 :]


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SEPARATOR_CODE_POINT
    )


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        hashes += column
        hashes *= np.uint64(GOLDEN_RATIO_64)
    return hashes.view(np.int64)


def _deduplicate_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and which of them each row is. Texts repeat their n-grams, so this saves most lookups."""
    encoded = pa.array(_hash_ngrams(grams)).dictionary_encode()
    numbers = encoded.indices.to_numpy().astype(np.intp)
    examples = np.empty(len(encoded.dictionary), np.intp)
    examples[numbers] = np.arange(len(numbers))
    return grams[examples], numbers
