"""SentencePiece BPE encoding by dynamic programming, without applying merges to the text.

A token sequence is the encoding of a text if and only if every adjacent pair re-encodes to itself.
Each prefix of a text therefore has exactly one possible last token: of the tokens ending there,
the one that is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
finds the candidates, a table stores the choice per prefix, and backtracking recovers the ids.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import inf

import ahocorasick

MAX_CACHED_PAIRS = 1 << 19

# One step in a token's merge history: the score of the next merge, and the first and last symbol.
_State = tuple[float, str, str]


class PrefixTableEncoder:
    """A BPE encoder with per-piece ``scores`` and ``ids``, and byte fallback to ``byte_ids``."""

    def __init__(
        self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int]
    ):
        self._scores = scores
        self._ids = ids
        self._byte_ids = byte_ids
        self._histories: dict[str, list[_State] | None] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def _history(self, token: str) -> list[_State] | None:
        """Return the merge states that build ``token`` from characters, or None if unreachable."""
        if token not in self._histories:
            symbols, states = list(token), []
            while True:
                merge_scores = [
                    self._scores.get(a + b, -inf) for a, b in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-inf)
                states.append((best_score, symbols[0], symbols[-1]))
                if best_score == -inf:
                    break
                pos = merge_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[token] = states if len(symbols) == 1 else None
        return self._histories[token]

    def compatible(self, left: str, right: str) -> bool:
        """Return whether both tokens are fully merged before any merge crosses their boundary.

        Ties go to the leftmost merge. An empty ``left`` denotes the start of the text.
        """
        right_states = self._history(right)
        if not left or not right_states:
            return bool(right_states)
        left_states, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_states[i],
                right_states[j],
            )
            boundary_score = self._scores.get(last + first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _extend(self, table: list[str], word: str) -> None:
        """Append the last token of each prefix of ``word`` that is not yet in ``table``."""
        pair_cache = self._pairs
        prefix_len = len(table) - 1
        for pos, token in self._automaton.iter(word):
            if pos < prefix_len:
                continue
            if pos > prefix_len:
                # No piece ends at these characters, so each becomes its own token.
                table.extend(word[prefix_len:pos])
                prefix_len = pos
            pair = table[-len(token)], token
            is_compatible = pair_cache.get(pair)
            if is_compatible is None:
                if len(pair_cache) == MAX_CACHED_PAIRS:
                    pair_cache.clear()
                is_compatible = pair_cache[pair] = self.compatible(*pair)
            if is_compatible:
                table.append(token)
                prefix_len += 1
        table.extend(word[prefix_len:])

    def encode(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's ids, reusing the table for the prefix shared with the previous word."""
        table = [""]
        previous = ""
        get_piece_id = self._ids.get
        for word in words:
            common_prefix_len = 0
            for previous_char, char in zip(previous, word):
                if previous_char != char:
                    break
                common_prefix_len += 1
            del table[common_prefix_len + 1 :]
            self._extend(table, word)
            ids, end, previous = [], len(word), word
            while end:
                token = table[end]
                if (piece_id := get_piece_id(token)) is None:
                    ids.extend(
                        self._byte_ids[byte] for byte in reversed(token.encode())
                    )
                else:
                    ids.append(piece_id)
                end -= len(token)
            ids.reverse()
            yield ids
