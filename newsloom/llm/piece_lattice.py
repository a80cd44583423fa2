"""Single-pass Viterbi segmentation of a string into vocabulary pieces.

An Aho-Corasick automaton reports, through its output links, every piece that ends at the current
position, and each match relaxes the best score for that position.

A unigram vocabulary scores a path by the sum of its pieces' log probabilities. Byte-pair encoding
(BPE) scores are merge priorities and cannot be summed. For BPE, a transition scores zero if the
merges would leave the piece and its predecessor as adjacent tokens, and negative infinity
otherwise. Exactly one path has a finite score: the one BPE would produce for the whole string.
"""

import math
from collections.abc import Mapping

import ahocorasick

_MAX_CACHED_PAIRS = 500_000


class Lattice:
    """Segments strings into pieces. Every input character must itself be in the vocabulary."""

    def __init__(self, scores: Mapping[str, float], byte_pair: bool) -> None:
        merges = _Merges(scores)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            transition = (
                (0.0, _PredecessorCache(piece, merges)) if byte_pair else (score, None)
            )
            self._automaton.add_word(piece, (piece, len(piece), *transition))
        self._automaton.make_automaton()

    def best_path(self, text: str) -> list[str]:
        best_scores = [0.0] + [-math.inf] * len(text)
        last_pieces = [""] * len(best_scores)
        for position, (piece, length, score, can_follow) in self._automaton.iter(text):
            end = position + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and (
                can_follow is None or can_follow[last_pieces[end - length]]
            ):
                best_scores[end], last_pieces[end] = path_score, piece

        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]


class _PredecessorCache(dict):
    """Memoizes whether each piece is a valid predecessor of a given piece."""

    __slots__ = ("_merges", "_piece")

    def __init__(self, piece: str, merges: "_Merges") -> None:
        self._piece, self._merges = piece, merges

    def __missing__(self, left: str) -> bool:
        caches = self._merges.answered
        if len(caches) >= _MAX_CACHED_PAIRS:
            while caches:
                caches.pop().clear()
        caches.append(self)
        self[left] = self._merges.leaves_apart(left, self._piece)
        return self[left]


class _Merges:
    def __init__(self, priorities: Mapping[str, float]) -> None:
        self._priorities = priorities
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        # The owning cache of each memoized pair, used to bound the total size and to evict.
        self.answered: list[_PredecessorCache] = []

    def leaves_apart(self, left: str, right: str) -> bool:
        """Check whether applying BPE to two concatenated pieces returns the same two pieces.

        ``left`` is empty at the start of a string.
        """
        is_reachable = self._history(right)[-1][0] == right
        return is_reachable and not (left and self._merge_across(left, right))

    def _merge_across(self, left: str, right: str) -> bool:
        """Replay both pieces' merges by priority and check whether one crosses their boundary."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, left_symbol, left_priority), (right_symbol, _, right_priority) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_priority = self._priorities.get(
                left_symbol + right_symbol, -math.inf
            )
            # Priority ties are broken in favour of the leftmost merge.
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return True
            if left_priority == right_priority == -math.inf:
                return False
            if left_priority >= right_priority:
                _, left_symbol, left_priority = next(left_steps)
            else:
                right_symbol, _, right_priority = next(right_steps)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next priority) per BPE step on the piece alone."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while True:
                pairs = map(str.__add__, symbols, symbols[1:])
                priorities = [self._priorities.get(pair, -math.inf) for pair in pairs]
                max_priority = max(priorities, default=-math.inf)
                steps.append((symbols[0], symbols[-1], max_priority))
                if max_priority == -math.inf:
                    break
                i = priorities.index(max_priority)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[piece] = steps
        return self._histories[piece]
