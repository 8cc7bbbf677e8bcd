"""A Bloom filter over word windows (n-grams), used to rule out texts that contain none of them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from comanda.llm.words import Words, rolling_hashes, word_hashes

MAX_FILTER_BYTES = 64 << 20

# At four bytes per window, this gives a false positive rate of about six per million windows.
_NUM_PROBES = 8
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class WindowFilter:
    """A Bloom filter for windows of any width, using `size` bytes capped at `MAX_FILTER_BYTES`.

    The false positive rate rises as the filter fills up; there are no false negatives.
    """

    def __init__(self, size: int):
        self.bits = np.zeros(min(max(size, 1), MAX_FILTER_BYTES), np.uint8)
        self.widths: set[int] = set()

    def add(self, words: Words, width_fn: Callable[[int], int]) -> None:
        """Add every window of each text; `width_fn` maps a text's word count to a window width."""
        hashes = _hash_words(words)
        widths = np.array([width_fn(length) for length in words.counts.tolist()])[
            words.rows
        ]
        for width in np.unique(widths).tolist():
            self.widths.add(width)
            starts = words.window_starts(width)
            keys = rolling_hashes(hashes, starts[widths[starts] == width], width)
            for _ in range(_NUM_PROBES):
                keys, byte_indices, bit_masks = self._probe(keys)
                np.bitwise_or.at(self.bits, byte_indices, bit_masks)

    def passes(self, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a window in the filter."""
        hashes = _hash_words(words)
        is_candidate = np.zeros(len(words.counts), bool)
        for width in self.widths:
            starts = words.window_starts(width)
            keys = rolling_hashes(hashes, starts, width)
            for _ in range(_NUM_PROBES):
                keys, byte_indices, bit_masks = self._probe(keys)
                hits = np.flatnonzero(self.bits[byte_indices] & bit_masks)
                starts, keys = starts[hits], keys[hits]
            is_candidate[words.rows[starts]] = True
        return is_candidate

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rehash the keys and return them with their byte indices and bit masks."""
        keys = (keys ^ (keys >> 32)) * _HASH_MULTIPLIER
        return keys, (keys >> 16) % len(self.bits), 1 << (keys >> 61).astype(np.uint8)


def _hash_words(words: Words) -> np.ndarray:
    codes, dictionary = words.encode()
    return word_hashes(dictionary)[0][codes]
