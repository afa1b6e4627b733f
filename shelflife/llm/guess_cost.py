"""Estimate password strength by minimum-cost segmentation into patterns (after Wheeler, 2016).

Costs are log10 of the number of guesses, so segment costs are additive.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from math import inf, log10

# Common passwords and words, in the order an attacker would try them.
COMMON_WORDS = """
    password 123456 qwerty admin letmein welcome secret login master iloveyou monkey dragon abc
    root test guest hello love sunshine princess football baseball shadow superman batman trustno
    summer winter spring autumn freedom flower orange purple silver golden house horse battery
    staple correct michael jennifer jordan charlie daniel maria thomas pass word user change token
""".split()
# US keyboard rows (unshifted, shifted), padded so each is offset half a key right of the one above.
KEYBOARD_LAYOUT = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
MAX_WORD_LENGTH = 24
MAX_PERIOD = 16
# Cost of guessing the pattern type of each additional segment.
SEGMENT_COST = log10(5)

_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(KEYBOARD_LAYOUT)
    for layer in layers
    for column, key in enumerate(layer)
    if key != " "
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_YEAR = "(?:19|20)?[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_PATTERN_COSTS = {re.compile("(?=((?:19|20)[0-9]{2}))"): log10(200)} | {
    re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"): log10(200 * 366)
    for first, second, third in [
        (_YEAR, _MONTH, _DAY),
        (_DAY, _MONTH, _YEAR),
        (_MONTH, _DAY, _YEAR),
    ]
}

Match = tuple[int, int, str, float]


def _words(password: str, word_ranks: dict[str, int]) -> Iterator[Match]:
    for start in range(len(password)):
        for end in range(start + 2, min(start + MAX_WORD_LENGTH, len(password)) + 1):
            token = password[start:end]
            lower = token.lower()
            word = lower if lower in word_ranks else lower.translate(_LEET_TRANSLATION)
            if word in word_ranks:
                has_common_casing = token in (lower.upper(), lower.capitalize())
                case_bits = min(
                    sum(map(str.isupper, token)), 1 if has_common_casing else inf
                )
                leet_bits = sum(a != b for a, b in zip(lower, word))
                yield start, end, "word", log10(word_ranks[word]) + (
                    case_bits + leet_bits
                ) * log10(2)


def _match_dates(password: str) -> Iterator[Match]:
    for pattern, cost in _DATE_PATTERN_COSTS.items():
        for match in pattern.finditer(password):
            yield *match.span(1), "date", cost


def _match_repeats(password: str, word_ranks: dict[str, int]) -> Iterator[Match]:
    for period in range(1, min(MAX_PERIOD, len(password) // 2) + 1):
        for match in re.finditer(rf"(.{{{period}}})\1+", password, re.DOTALL):
            unit = match[1]
            if unit not in (unit * 2)[1:-1]:
                cost = min_cost_segmentation(unit, word_ranks)[0] + log10(
                    len(match[0]) // period
                )
                yield *match.span(), "repeat", cost


def _match_keyboard_walks(password: str) -> Iterator[Match]:
    position_pairs = pairwise(map(_KEY_POSITIONS.get, password))
    offsets = [a and b and (b[0] - a[0], b[1] - a[1]) for a, b in position_pairs]
    start = 0
    for is_walk, run in groupby(offsets, _NEIGHBOUR_OFFSETS.__contains__):
        steps = list(run)
        if is_walk and len(steps) >= 2:
            direction_count = sum(1 for _ in groupby(steps))
            cost = log10(len(_KEY_POSITIONS) * len(steps)) + direction_count * log10(
                len(_NEIGHBOUR_OFFSETS)
            )
            yield start, start + len(steps) + 1, "walk", cost
        start += len(steps)


def _brute_force_cost(character: str) -> float:
    if not character.isascii():
        return 2.0
    return 1.0 if character.isdigit() else log10(26 if character.isalpha() else 33)


def min_cost_segmentation(
    password: str, word_ranks: dict[str, int]
) -> tuple[float, list[tuple[int, int, str]]]:
    """Return the minimum cost of guessing ``password`` and its ``(start, end, kind)`` segments.

    ``word_ranks`` maps lowercase words to 1-based ranks. Runtime is linear in the password length.
    """
    matches_by_end = defaultdict(list)
    for match in chain(
        _words(password, word_ranks),
        _match_dates(password),
        _match_repeats(password, word_ranks),
        _match_keyboard_walks(password),
    ):
        matches_by_end[match[1]].append(match)

    best = [(-SEGMENT_COST, 0, "")]
    brute_cost, brute_start = inf, 0
    for end, character in enumerate(password, 1):
        brute_cost, brute_start = min(
            (brute_cost, brute_start), (best[-1][0] + SEGMENT_COST, end - 1)
        )
        brute_cost += _brute_force_cost(character)
        candidates = [
            (best[s][0] + SEGMENT_COST + cost, s, kind)
            for s, _, kind, cost in matches_by_end[end]
        ]
        best.append(min([(brute_cost, brute_start, "brute"), *candidates]))

    segments, end = [], len(password)
    while end:
        _, start, kind = best[end]
        segments.append((start, end, kind))
        end = start
    return max(0.0, best[-1][0]), segments[::-1]
