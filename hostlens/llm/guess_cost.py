"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into common patterns.

The model follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). All costs are
base-10 logarithms of guess counts, so segment costs are additive.
"""

import heapq
import math
import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# US keyboard rows as (unshifted, shifted). Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for keys in layers
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

# Map common leetspeak substitutions and uppercase letters to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    "4@3!105$7" + string.ascii_uppercase, "aaeiiosst" + string.ascii_lowercase
)

_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)?[0-9]{2}"
_YEAR_COUNT = 100
# Date formats, each paired with the number of guesses needed to enumerate it.
_DATE_PATTERNS = (
    (re.compile("(?:19|20)[0-9]{2}"), _YEAR_COUNT),
    *(
        (re.compile(rf"{first}([-/._]?){second}\1{third}"), 365 * _YEAR_COUNT)
        for first, second, third in (
            (_DAY, _MONTH, _YEAR),
            (_MONTH, _DAY, _YEAR),
            (_YEAR, _MONTH, _DAY),
        )
    ),
)
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1+", re.DOTALL)

_CHARACTER_COST = 1.0
_SEGMENT_COST = math.log10(2)
_VARIANT_COST = math.log10(2)
_TURN_COST = math.log10(len(_ADJACENT_KEY_OFFSETS) - 1)
_MAX_KEYBOARD_WALK_LENGTH = 32


class Segment(NamedTuple):
    """A pattern match over ``password[start:end]``, with its pattern ``kind`` and guess ``cost``."""

    kind: str
    start: int
    end: int
    cost: float


class _Reading(NamedTuple):
    """A segmentation of a password prefix: total ``cost``, last segment's ``kind`` and backpointer ``before``."""

    cost: float
    kind: str | None = None
    before: "_Reading | None" = None


class PasswordStrengthEstimator:
    """Estimates guess costs using a dictionary of lowercase ``words``, ranked in the order an attacker tries them."""

    def __init__(self, words: Iterable[str]):
        self._costs = {
            word: math.log10(rank)
            for rank, word in enumerate(dict.fromkeys(words), start=2)
        }
        self._longest_word = max(map(len, self._costs), default=0)

    def cheapest(self, password: str) -> tuple[float, list[str]]:
        """Return the total cost and segment kinds of the minimum-cost segmentation.

        Each segment after the first adds a small penalty. Brute force has a constant cost per
        character, so tracking its best start position keeps the runtime linear in the password length.
        Only the best segmentation per upcoming end position is stored, however many patterns overlap.
        """
        segments = self.patterns(password)
        unreachable = _Reading(math.inf)
        segment = next(segments, None)
        best = _Reading(-_SEGMENT_COST)
        brute_force = unreachable
        best_by_end = {}
        for position in range(len(password)):
            base_cost = best.cost + _SEGMENT_COST
            while segment and segment.start == position:
                if (
                    base_cost + segment.cost
                    < best_by_end.get(segment.end, unreachable).cost
                ):
                    best_by_end[segment.end] = _Reading(
                        base_cost + segment.cost, segment.kind, best
                    )
                segment = next(segments, None)
            if base_cost < brute_force.cost:
                brute_force = _Reading(base_cost, "brute force", best)
            brute_force = _Reading(
                brute_force.cost + _CHARACTER_COST, brute_force.kind, brute_force.before
            )
            best = min(
                brute_force,
                best_by_end.pop(position + 1, unreachable),
                key=lambda candidate: candidate.cost,
            )
        cost, kinds = max(best.cost, 0.0), []
        while best.before:
            kinds.append(best.kind)
            best = best.before
        return cost, kinds[::-1]

    def patterns(self, password: str) -> Iterator[Segment]:
        """Every word, date, keyboard walk and repeat in a password, in the order of their starts."""
        return heapq.merge(
            self._short_patterns(password),
            self._repeats(password),
            key=lambda segment: segment.start,
        )

    def _short_patterns(self, password: str) -> Iterator[Segment]:
        normalized = password.translate(_LEET_TRANSLATION)
        for start in range(len(password)):
            for end in range(
                start + 3, min(len(password), start + self._longest_word) + 1
            ):
                if (word := normalized[start:end]) in self._costs:
                    yield Segment(
                        "word",
                        start,
                        end,
                        self._costs[word]
                        + _compute_variant_cost(password[start:end], word),
                    )
            if password[start] in string.digits:
                for pattern, guesses in _DATE_PATTERNS:
                    if date_match := pattern.match(password, start):
                        yield Segment(
                            "date", start, date_match.end(), math.log10(guesses)
                        )
            yield from _find_keyboard_walks(password, start)

    def _repeats(self, password: str) -> Iterator[Segment]:
        for repeat in _REPEAT_PATTERN.finditer(password):
            unit = repeat[1]
            unit_cost = (
                self.cheapest(unit)[0] if len(unit) > 2 else len(unit) * _CHARACTER_COST
            )
            yield Segment(
                "repeat",
                *repeat.span(),
                unit_cost + math.log10(len(repeat[0]) / len(unit)),
            )


def _compute_variant_cost(variant: str, word: str) -> float:
    """Return the added cost of a variant: each changed character doubles the guesses, but all caps counts only once."""
    return _VARIANT_COST * (
        1
        if variant == word.upper()
        else sum(actual != expected for actual, expected in zip(variant, word))
    )


def _find_keyboard_walks(password: str, start: int) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys from ``start``, with costs based on first key, length and turns."""
    direction, turns = None, 0
    for end in range(
        start + 2, min(len(password), start + _MAX_KEYBOARD_WALK_LENGTH) + 1
    ):
        prev_pos = _KEY_POSITIONS.get(password[end - 2])
        curr_pos = _KEY_POSITIONS.get(password[end - 1])
        offset = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if offset not in _ADJACENT_KEY_OFFSETS:
            return
        direction, turns = offset, turns + (offset != direction)
        if end - start >= 3:
            yield Segment(
                "keyboard walk",
                start,
                end,
                math.log10(len(_KEY_POSITIONS) / 2 * (end - start))
                + turns * _TURN_COST,
            )
