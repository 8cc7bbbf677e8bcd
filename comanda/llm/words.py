"""Tokenize a batch of texts into flat word arrays and hash sliding windows over them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from comanda.llm.batches import split_bytes, flatten_bytes

# Bytes that separate words. Both sets are ASCII, so they never occur inside a UTF-8 character.
SPACES = b" \t\n\v\f\r"
SPACES_AND_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

# Spark regex that matches a word delimited by `SPACES`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """A tokenized batch of texts, with words indexed across the batch. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]` and belongs to text `rows[i]`. Text `r` begins at
    `offsets[r]`, and has the words from `bounds[r]` up to `bounds[r + 1]`. In `data`, every
    text is followed by a line feed, which must be among the separators.
    """

    def __init__(self, texts: pa.Array, separators: bytes = SPACES):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.offsets = flatten_bytes(terminated)
        in_word = self.data.translate(
            bytes(code not in separators for code in range(256))
        )
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(in_word, bool), prepend=False)
        )
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        return split_bytes(self.data, self._edges).take(
            np.arange(0, len(self._edges), 2)
        )

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all `width`-word windows that fit within a single text."""
        return np.flatnonzero(
            np.arange(len(self.rows)) + width <= self.bounds[1:][self.rows]
        )

    def per_text(
        self, selected: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count or total weight of the selected words in each text."""
        return np.bincount(self.rows[selected], weights, len(self.counts)).astype(
            np.int64
        )

    def text_without(self, row: int, spans: Iterable[tuple[int, int]]) -> str:
        """Return a text with sorted, disjoint word spans and their trailing separators removed."""
        starts = self.starts[self.bounds[row] : self.bounds[row + 1]]
        offset = self.offsets[row]
        text_end = self.offsets[row + 1] - 1
        chunks = []
        for span_start, span_end in spans:
            chunks.append(self.data[offset : starts[span_start]])
            offset = starts[span_end] if span_end < len(starts) else text_end
        return b"".join([*chunks, self.data[offset:text_end]]).decode(errors="replace")


def word_hashes(dictionary: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape (2, n)."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, dictionary.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def rolling_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of the `width` values at each start index.

    Each window's polynomial is a difference of prefix sums, rescaled to cancel its start offset,
    so the cost does not depend on the width.
    """
    powers = np.cumprod(np.full(len(values), _ROLLING_HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(values), pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across the given columns."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    tie_indices = np.flatnonzero(np.diff(values[order]) == 0)
    duplicate_mask = np.zeros(len(values), bool)
    duplicate_mask[order[tie_indices]] = duplicate_mask[order[tie_indices + 1]] = True
    return duplicate_mask
