"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton. Each task streams its documents' words
through it, which avoids shuffling the documents. Text is tokenized on ASCII whitespace and
punctuation, and only ASCII letters are lowercased.

A benchmark too large for one automaton is split into blocks. A Bloom filter over all its windows
then selects candidate texts, and the automata for the remaining blocks scan only those. The corpus
is therefore scanned at most twice, regardless of benchmark size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.batches import make_text_udf
from comanda.llm.frames import join_as_struct, temp_column_name, store
from comanda.llm.suffix_automaton import SuffixAutomaton
from comanda.llm.window_filter import WindowFilter
from comanda.llm.words import SPACES_AND_PUNCTUATION, Words
from comanda.operators.joins import union_all
from comanda.storage.scratch import ScratchSpace

_HITS = "spans: array<struct<start: bigint, end: bigint>>, item_ids: array<string>"
_OVERLAP = f"struct<n_words: bigint, n_hit: bigint, {_HITS}, clean_text: string>"

_ItemBlock = Sequence[tuple[str | None, str]]


@dataclass(frozen=True)
class OverlapLimits:
    """Match length thresholds and the automaton size limit.

    A word sequence shared with an item is a match if it has at least `min_words` words or covers
    at least the fraction `min_coverage` of the item. Each automaton holds `block_bytes` of item
    text and uses about 120 times that much memory per task.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    block_bytes: int = 1 << 20

    def window(self, item_word_count: int) -> int:
        """Return the minimum match length for an item, in words."""
        return max(
            1,
            min(
                self.min_words,
                math.ceil(self.min_coverage * item_word_count),
                item_word_count,
            ),
        )


DEFAULT_LIMITS = OverlapLimits()


def find_overlap(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapLimits = DEFAULT_LIMITS,
    output_col: str = "overlap",
) -> DataFrame:
    """Add a struct column `output_col` with each text's overlap with `items` (`item_id`, `text`).

    The struct has `n_words`, `n_hit`, the maximal matched word ranges `spans` (`start`, exclusive
    `end`), the distinct `item_ids` as sorted strings and, if any word matches, the `clean_text`
    with those spans removed.

    Each row is evaluated independently on its full text, and a null text has no words. Duplicate
    items count once, an item without words matches nothing, and an item with a null id can match
    but is omitted from `item_ids`. If `items` is empty, nothing matches.
    """
    text = F.col("text")
    lookup_col = temp_column_name()
    extra_hits = _empty_hits()
    with ScratchSpace(docs.sparkSession) as scratch:
        items = items.select(F.col("item_id").cast("string"), "text").dropna(
            subset="text"
        )
        items = store(items.distinct(), scratch)
        blocks = _iter_item_blocks(items, limits.block_bytes)
        first_block = next(blocks)
        if second_block := next(blocks, None):
            candidates = store(_find_candidate_texts(docs, items, limits), scratch)
            hits = store(
                _find_hits_by_text(
                    candidates, chain([second_block], blocks), limits, scratch
                )
            )
            docs = join_as_struct(docs, lookup_col, hits, {"digest": F.sha2(text, 256)})
            extra_hits = F.coalesce(F.col(lookup_col)["hits"], _empty_hits())
    return docs.withColumn(
        output_col, _Matcher(first_block, limits).overlap(text, extra_hits)
    ).drop(lookup_col)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapLimits = DEFAULT_LIMITS,
    max_hit_fraction: float = 0.5,
) -> DataFrame:
    """Remove the spans found by `find_overlap` from `text`, matching on the original text only.

    A document is dropped if more than `max_hit_fraction` of its words match. Documents without
    matches, including null and empty ones, are returned unchanged.
    """
    overlap_col = temp_column_name()
    overlap = F.col(overlap_col)
    return (
        find_overlap(docs, items, limits, overlap_col)
        .filter(overlap["n_hit"] <= max_hit_fraction * overlap["n_words"])
        .withColumn("text", F.coalesce(overlap["clean_text"], F.col("text")))
        .drop(overlap_col)
    )


def _empty_hits() -> Column:
    return F.array().cast(f"array<struct<{_HITS}>>")


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), SPACES_AND_PUNCTUATION)


def _tokenize_block(block: _ItemBlock) -> Words:
    return _tokenize_lowercase(pa.array([text for _, text in block], pa.string()))


def _find_candidate_texts(
    docs: DataFrame, items: DataFrame, limits: OverlapLimits
) -> DataFrame:
    """Return the distinct texts that may match, using a Bloom filter sized to the items' text."""
    bloom_filter = WindowFilter(items.agg(F.sum(F.octet_length("text"))).first()[0])
    for block in _iter_item_blocks(items, limits.block_bytes):
        bloom_filter.add(_tokenize_block(block), limits.window)
    may_match = make_text_udf(
        lambda texts: bloom_filter.passes(_tokenize_lowercase(texts)), "boolean"
    )
    return docs.select("text").filter(may_match(F.col("text"))).distinct()


def _find_hits_by_text(
    texts: DataFrame,
    blocks: Iterable[_ItemBlock],
    limits: OverlapLimits,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `digest` and `hits` of each matching text, with at most one entry per block."""
    block_hits = []
    for block in blocks:
        overlap = _Matcher(block, limits).overlap(F.col("text"), _empty_hits())
        overlaps = texts.select(
            F.sha2("text", 256).alias("digest"), overlap.alias("found")
        )
        hits = F.struct("found.spans", "found.item_ids").alias("hits")
        block_hits.append(
            store(
                overlaps.filter(F.col("found.n_hit") > 0).select("digest", hits),
                scratch,
            )
        )
    return (
        union_all(block_hits)
        .groupBy("digest")
        .agg(F.collect_list("hits").alias("hits"))
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[_ItemBlock]:
    """Yield at least one block of items, fetching one partition at a time.

    An item larger than `block_bytes` gets its own block.
    """
    block, total_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text.encode()) + 1
        if block and total_bytes + item_bytes > block_bytes:
            yield block
            block, total_bytes = [], 0
        block.append((item_id, text))
        total_bytes += item_bytes
    yield block


class _Matcher:
    """A suffix automaton for one block of items, with a vocabulary mapping words to token ids."""

    def __init__(self, block: _ItemBlock, limits: OverlapLimits):
        words = _tokenize_block(block)
        tokens, self.vocabulary = words.encode()
        self.automaton = SuffixAutomaton(
            [
                (item_id, tokens[start:end].tolist(), limits.window(end - start))
                for (item_id, _), (start, end) in zip(
                    block, pairwise(words.bounds.tolist())
                )
                if end > start
            ]
        )

    def overlap(self, text: Column, prior_hits: Column) -> Column:
        """Return a text's overlap with this block, merged with its hits from earlier blocks."""
        return make_text_udf(self._overlaps, _OVERLAP)(text, prior_hits)

    def _overlaps(self, texts: pa.Array, prior_hits: pa.Array) -> list[tuple]:
        words = Words(texts, SPACES_AND_PUNCTUATION)
        spans = [[] for _ in words.counts]
        windows = [set() for _ in words.counts]
        for row, end, state, length in self._occurrences(words):
            spans[row].append((end - length, end))
            windows[row].add((state, length))

        overlaps = []
        for row, hits in enumerate(prior_hits.to_pylist()):
            ids_per_window = [
                self.automaton.windows[state][length] for state, length in windows[row]
            ]
            item_ids = set().union(
                *ids_per_window, *[hit["item_ids"] for hit in hits]
            ) - {None}
            prior_spans = [
                (span["start"], span["end"]) for hit in hits for span in hit["spans"]
            ]
            merged = _merge_spans(spans[row] + prior_spans)
            n_hit = sum(end - start for start, end in merged)
            clean_text = words.text_without(row, merged) if merged else None
            overlaps.append(
                (words.counts[row], n_hit, merged, sorted(item_ids), clean_text)
            )
        return overlaps

    def _occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row index, end offset, automaton state and length of each matched window.

        An out-of-vocabulary word resets the automaton, so the segments between such words are
        scanned separately. Segments too short to contain a window are skipped.
        """
        lowercased = pc.ascii_lower(words.values().view(pa.large_string())).view(
            pa.large_binary()
        )
        tokens = pc.index_in(lowercased, self.vocabulary).fill_null(-1).to_numpy()
        is_boundary = np.diff(tokens >= 0, prepend=False, append=False)
        is_boundary[words.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        may_match = (np.diff(bounds) >= self.automaton.shortest_window) & (
            tokens[bounds[:-1]] >= 0
        )
        for start, stop in zip(
            bounds[:-1][may_match].tolist(), bounds[1:][may_match].tolist()
        ):
            for end, state, length in self.automaton.occurrences(
                tokens[start:stop].tolist()
            ):
                row = words.rows[start]
                yield row, start + end - int(words.bounds[row]), state, length


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
