"""Per-document counts and ratios used as text quality metrics.

Words are split on ASCII whitespace. Null text is treated as empty.
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from comanda.llm.batches import make_text_udf
from comanda.llm.words import (
    SPACES,
    Words,
    is_duplicated,
    rolling_hashes,
    find_run_starts,
    word_hashes,
)

REPEAT_WINDOW = 8

# UTF-8 leading bytes of each character class. All non-ASCII characters count as letters.
_NON_ASCII = bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": bytes(code for code in range(0x80) if code not in SPACES)
    + _NON_ASCII,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _NON_ASCII,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
COUNTS = (
    *_CHARACTER_CLASSES,
    "n_words",
    "n_short_words",
    "n_top_word",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of all `COUNTS` for a text. All counts are zero if it has no words.

    Characters are code points. `n_lines` counts non-blank lines, and `n_dup_lines` those that
    duplicate an earlier line. `n_repeat_words` counts words covered by `REPEAT_WINDOW`-word windows
    that occur more than once in the text. `n_doubled_words` counts words equal to the previous one.
    """
    return make_text_udf(
        _compute_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )(text)


def text_statistics(counts: Column) -> dict[str, Column]:
    """Compute `n_words` and all `RATIOS` from a struct of counts, treating 0 / 0 as 0."""
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    counts = _character_counts(words) | _word_counts(words) | _line_counts(texts, words)
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    data = np.frombuffer(words.data, np.uint8)
    histograms = [
        np.bincount(data[start:end], minlength=256)
        for start, end in pairwise(words.offsets)
    ]
    byte_counts = np.array(histograms, np.int64).reshape(-1, 256)
    return {
        name: byte_counts[:, list(codes)].sum(1)
        for name, codes in _CHARACTER_CLASSES.items()
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    codes, dictionary = words.encode()
    _, max_frequencies = _distinct_per_text(words.rows, codes, len(words.counts))

    starts = words.window_starts(REPEAT_WINDOW)
    hashes = rolling_hashes(word_hashes(dictionary)[0][codes], starts, REPEAT_WINDOW)
    dup_starts = starts[is_duplicated(hashes + words.rows[starts].astype(np.uint64))]
    newly_covered = np.minimum(
        np.diff(dup_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return {
        "n_words": words.counts,
        "n_short_words": words.per_text(words.ends - words.starts <= 3),
        "n_top_word": max_frequencies,
        "n_doubled_words": words.counts
        - words.per_text(find_run_starts(words.rows, codes)),
        "n_repeat_words": words.per_text(dup_starts, newly_covered),
    }


def _line_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    lines = Words(texts, separators=b"\n")
    has_words = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    distinct_counts, _ = _distinct_per_text(
        lines.rows[has_words], lines.encode()[0][has_words], len(texts)
    )
    return {
        "n_lines": lines.per_text(has_words),
        "n_dup_lines": lines.per_text(has_words) - distinct_counts,
    }


def _distinct_per_text(
    rows: np.ndarray, codes: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct codes and the highest code frequency for each text."""
    pairs = np.sort(rows << 32 | codes)
    run_starts = find_run_starts(pairs)
    max_frequencies = np.zeros(texts, np.int64)
    np.maximum.at(
        max_frequencies, pairs[run_starts] >> 32, np.diff(run_starts, append=len(pairs))
    )
    return np.bincount(pairs[run_starts] >> 32, minlength=texts), max_frequencies
