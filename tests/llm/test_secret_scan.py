"""Test password pattern detection, segmentation optimality and memory use. All credentials here are fake."""

import hashlib
import math
import random
import re
import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hostlens.llm.guess_cost import PasswordStrengthEstimator
from tests.llm.corpus import documents
from tests.support import rows

GUESSER = PasswordStrengthEstimator(["the", "summer", "password", "horse"])
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


@pytest.mark.parametrize(
    ("password", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("Summer24.12.1999", ["word", "date"]),
        ("qwertyhorse", ["keyboard walk", "word"]),
        ("x9!x9!x9!x9!", ["repeat"]),
        ("horseQ7%m2Vz1987", ["word", "brute force", "date"]),
        ("", []),
    ],
)
def test_segments_passwords_into_expected_patterns(password, kinds):
    assert GUESSER.cheapest(password)[1] == kinds


@given(
    st.lists(
        st.sampled_from(["the", "qwe", "r", "19", "99", "1", "X", "aa", "é"]),
        max_size=5,
    ).map("".join)
)
def test_finds_minimum_cost_segmentation(password):
    spans = [
        (start, end, end - start)
        for end in range(len(password) + 1)
        for start in range(end)
    ]
    spans += [segment[1:] for segment in GUESSER.patterns(password)]

    def compute_suffix_costs(position):
        if position == len(password):
            return [-math.log10(2)]
        return [
            cost + math.log10(2) + min(suffix_costs[end])
            for start, end, cost in spans
            if start == position
        ]

    suffix_costs = {}
    for position in reversed(range(len(password) + 1)):
        suffix_costs[position] = compute_suffix_costs(position)
    assert GUESSER.cheapest(password)[0] == pytest.approx(max(min(suffix_costs[0]), 0))


def test_memory_is_bounded_for_long_value_with_overlapping_keyboard_walks():
    tracemalloc.start()
    try:
        assert GUESSER.cheapest("as" * 1_000)[1] == ["repeat"]
        assert tracemalloc.get_traced_memory()[1] < 1 << 20
    finally:
        tracemalloc.stop()
