"""Tests for secret scanning. All credentials are fake."""

import hashlib
import re
from math import log10

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.llm import guess_cost
from shelflife.llm.guess_cost import SEGMENT_COST, min_cost_segmentation
from tests.comparing import values

WORD_RANKS = {"password": 1, "summer": 20, "horse": 100}


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Summer1987", ["word", "date"]),
        ("24.12.1999", ["date"]),
        ("zxcvbnm", ["walk"]),
        ("horsehorsehorse", ["repeat"]),
        ("k9#Xp2", ["brute"]),
        ("horse%q7asdfgh88888888", ["word", "brute", "walk", "repeat"]),
    ],
)
def test_recognises_password_patterns(value, kinds):
    assert [kind for _, _, kind in min_cost_segmentation(value, WORD_RANKS)[1]] == kinds


def test_guess_counts_multiply_across_segments():
    assert min_cost_segmentation("Summer1987", WORD_RANKS)[0] == pytest.approx(
        log10(20 * 2 * 5 * 200)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["horse", "1999", "qwe", "aa", "7", "é"]),
        min_size=1,
        max_size=3,
    )
)
def test_min_cost_segmentation_matches_exhaustive_search(parts):
    value = "".join(parts)
    matches = [
        *guess_cost._words(value, WORD_RANKS),
        *guess_cost._match_dates(value),
        *guess_cost._match_repeats(value, WORD_RANKS),
        *guess_cost._match_keyboard_walks(value),
    ]
    for start in range(len(value)):
        for end in range(start + 1, len(value) + 1):
            matches.append(
                (
                    start,
                    end,
                    "",
                    sum(map(guess_cost._brute_force_cost, value[start:end])),
                )
            )

    def enumerate_costs(offset: int) -> list[float]:
        if offset == len(value):
            return [-SEGMENT_COST]
        candidates = [match for match in matches if match[0] == offset]
        return [
            cost + SEGMENT_COST + rest
            for _, end, _, cost in candidates
            for rest in enumerate_costs(end)
        ]

    assert min_cost_segmentation(value, WORD_RANKS)[0] == pytest.approx(
        min(enumerate_costs(0))
    )
