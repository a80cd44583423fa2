"""Byte-level prediction by partial matching (PPM) with a static model.

A byte is coded in the longest context in which it was observed. Each longer context that was
observed without that byte costs an escape, whose count is the context's number of distinct bytes
(method C), and its bytes are excluded from the shorter contexts. A byte not observed in any context
gets a uniform share of the final escape probability among all unseen bytes.

An n-gram (``grams``) is a byte and the ``order`` bytes before it, packed into an integer with the
most recent byte in the lowest bits. The node of a shorter context can therefore be found with a
bit mask.
"""

from dataclasses import dataclass

import numpy as np

# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_START_MARKER = b"\xff"


def extract_byte_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte of each text, in input order."""
    stream = np.frombuffer(
        b"".join(_START_MARKER * order + text for text in texts), np.uint8
    )
    grams = stream.astype(np.int64)
    for lag in range(1, order + 1):
        grams[lag:] |= stream[:-lag].astype(np.int64) << 8 * lag
    run_lengths = [length for text in texts for length in (order, len(text))]
    return grams[np.repeat(np.tile([False, True], len(texts)), run_lengths)]


@dataclass(frozen=True)
class _TreeLevel:
    """The context nodes at one depth and their outgoing byte edges, as sorted arrays."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # Total count of each context's bytes in the next shorter context, used for exclusion.
    totals_below: np.ndarray


class ContextTree:
    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            level_grams, gram_idx = np.unique(
                _ngram_suffixes(grams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(gram_idx, counts)
            contexts, node_idx, n_distinct = np.unique(
                level_grams >> 8, return_inverse=True, return_counts=True
            )
            counts_below = np.zeros_like(level_counts)
            if depth:
                lower_level = self._levels[-1]
                counts_below = lower_level.counts[
                    lower_level.grams.searchsorted(_ngram_suffixes(level_grams, depth))
                ]
            totals = np.bincount(node_idx, level_counts)
            totals_below = np.bincount(node_idx, counts_below)
            self._levels.append(
                _TreeLevel(
                    level_grams,
                    level_counts,
                    contexts,
                    totals,
                    n_distinct,
                    totals_below,
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        probs = np.ones(len(grams))
        pending = np.arange(len(grams))
        excluded_total = np.zeros(len(grams))
        excluded_distinct = np.zeros(len(grams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _ngram_suffixes(grams[pending], depth + 1)
            node_idx, has_context = _search_sorted_keys(level.contexts, suffixes >> 8)
            edge_idx, has_byte = _search_sorted_keys(level.grams, suffixes)
            n_distinct = level.kinds[node_idx] - excluded_distinct[pending]
            total = level.totals[node_idx] - excluded_total[pending] + n_distinct
            # A context whose bytes are all excluded is skipped with no escape cost.
            is_coded = has_context & (n_distinct > 0)
            symbol_count = np.where(has_byte, level.counts[edge_idx], n_distinct)
            probs[pending[is_coded]] *= symbol_count[is_coded] / total[is_coded]
            excluded_total[pending] = np.where(
                has_context, level.totals_below[node_idx], 0
            )
            excluded_distinct[pending] = np.where(has_context, level.kinds[node_idx], 0)
            pending = pending[~has_byte]
        probs[pending] /= 256 - excluded_distinct[pending]
        return -np.log2(probs)


def _ngram_suffixes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & ((1 << 8 * n_bytes) - 1)


def _search_sorted_keys(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(keys.searchsorted(targets), len(keys) - 1)
    return idx, keys[idx] == targets
