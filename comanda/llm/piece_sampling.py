"""Sample distinct SentencePiece segmentations without replacement, and decode them.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples them
without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). A* search finds
the top k without enumerating the rest by sampling the noise top-down (Maddison et al.,
"A* Sampling", 2014), using the lattice's backward sums as an exact heuristic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comanda.llm.batches import lengths_to_offsets, slice_by_bytes
from comanda.llm.piece_lattice import Lattice, Vocabulary

SAMPLES = 3

_DECODED_ROWS = 256
_NO_EDGES = np.zeros(0, np.intp)
_SAMPLE = "sample_no int, piece_ids array<int>, log_prob double, log_inclusion double, lossless boolean"


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = SAMPLES,
    sharpness: float = 0.5,
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Draw `samples` distinct segmentations of each full text, or all of them if it has fewer.

    Returns one row per sample. `key_col` is the only input column retained, followed by
    `sample_no` (zero-based, in sampling order), `piece_ids`, `log_prob`, `log_inclusion` and
    `lossless` (whether decoding the pieces reproduced the text). `log_inclusion` is the log
    inclusion probability, conditional on the highest unsampled score. Weighting by
    `exp(log_prob - log_inclusion)` makes sums over the samples unbiased.

    Sampling is deterministic given the row's key, its text and `seed`, so duplicate rows and task
    retries produce the same results. A null key is treated as a regular key. A null or empty text
    has a single, empty segmentation. A lower `sharpness` gives more diverse segmentations.
    """
    if samples < 1:
        raise ValueError("at least one sample must be drawn")
    seeded_df = docs.select(
        key_col, F.xxhash64(key_col, F.lit(seed)), F.coalesce("text", F.lit(""))
    )
    schema = StructType([seeded_df.schema[0], *StructType.fromDDL(_SAMPLE)])
    sampler = partial(_sample_batches, vocabulary, samples, sharpness, schema.names)
    return seeded_df.toDF("key", "seed", "text").mapInArrow(sampler, schema)


def decode_pieces(piece_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces decode to an empty string, null or out-of-vocabulary ids map to the unknown
    piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists[i : i + _DECODED_ROWS]
            for i in range(0, len(id_lists), _DECODED_ROWS)
        )
        return pa.array(
            [text for batch in batches for text in vocabulary.decode(batch)],
            pa.string(),
        )

    return F.arrow_udf(decode, "string")(piece_ids)


class _SearchRegion(NamedTuple):
    """The paths that extend `prefix` with one of `edges`, and their highest perturbed score."""

    score: float
    prefix: np.ndarray
    prefix_log_prob: float
    edges: list[int]


class _AStarSearch:
    """A* search state for one text. Regions on the agenda are disjoint and exclude sampled paths."""

    def __init__(self, lattice: Lattice, row: int, seed: int, samples: int):
        self.lattice = lattice
        self.row = row
        self.samples = samples
        self.random = np.random.default_rng(seed % (1 << 64))
        self.drawn: list[tuple[np.ndarray, float]] = []
        self.agenda: list[_SearchRegion] = []
        if lattice.offsets[row] == lattice.offsets[row + 1]:
            self.drawn.append((_NO_EDGES, 0.0))
        else:
            edges = lattice.edges_of(lattice.first_node(row))
            self.agenda.append(
                _SearchRegion(self.random.gumbel(), _NO_EDGES, 0.0, edges)
            )

    def enter_best_region(self) -> tuple[int, int]:
        """Pop the best region, sample its next edge, and return the byte offset and node reached.

        A region's best path is an ordinary sample from that region, independent of its score.
        """
        lattice, self._region = self.lattice, self.agenda.pop(0)
        edges = self._region.edges
        perturbed = lattice.log_prob[edges] + self.random.gumbel(size=len(edges))
        self._step = edges[perturbed.argmax()]
        consumed_bytes = (
            lattice.length[self._region.prefix].sum() + lattice.length[self._step]
        )
        return lattice.offsets[self.row] + consumed_bytes, lattice.target[self._step]

    def accept(self, suffix: np.ndarray) -> None:
        """Record the completed path and partition the rest of its region by branching point."""
        lattice, region = self.lattice, self._region
        path = np.concatenate([region.prefix, [self._step], suffix])
        prefix_len = len(region.prefix)
        cum_log_probs = np.cumsum(
            np.append(region.prefix_log_prob, lattice.log_prob[path[prefix_len:]])
        )
        self.drawn.append((path, cum_log_probs[-1]))

        unexplored_edges = [edge for edge in region.edges if edge != self._step]
        branch_log_probs = lattice.log_prob_of_others[path[prefix_len:]]
        branch_log_probs[0] = np.logaddexp.reduce(lattice.log_prob[unexplored_edges])
        perturbed = (
            cum_log_probs[:-1]
            + branch_log_probs
            - np.log(self.random.standard_exponential(len(branch_log_probs)))
        )
        beam_size = self.samples + 1 - len(self.drawn)
        for step in np.argpartition(-perturbed, min(beam_size, len(perturbed) - 1))[
            :beam_size
        ].tolist():
            if perturbed[step] > -np.inf:
                path_edge = path[prefix_len + step]
                siblings = [
                    edge
                    for edge in lattice.edges_of(lattice.source[path_edge])
                    if edge != path_edge
                ]
                # Truncated Gumbel, bounded above by the score of the path just sampled.
                score = -np.logaddexp(-perturbed[step], -region.score)
                edges = siblings if step else unexplored_edges
                self.agenda.append(
                    _SearchRegion(
                        score, path[: prefix_len + step], cum_log_probs[step], edges
                    )
                )
        self.agenda = sorted(self.agenda, key=lambda region: -region.score)[:beam_size]


def _sample_batches(
    vocabulary: Vocabulary,
    samples: int,
    sharpness: float,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def sample_slice(docs: pa.RecordBatch) -> list[pa.Array]:
        texts = docs["text"].cast(pa.string())
        lattice = Lattice(vocabulary, texts, sharpness)
        searches = _run_batched_search(lattice, docs["seed"].to_pylist(), samples)
        return _build_sample_columns(vocabulary, searches, docs["key"], texts)

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield pa.RecordBatch.from_arrays(sample_slice(batch[row_slice]), names)


def _run_batched_search(
    lattice: Lattice, seeds: list[int], samples: int
) -> list[_AStarSearch]:
    """Run the searches for all texts in lockstep, so that path completion can be vectorized."""
    searches = [
        _AStarSearch(lattice, row, seed, samples) for row, seed in enumerate(seeds)
    ]
    uniforms = np.zeros(lattice.offsets[-1])
    for _ in range(samples):
        active_searches = [search for search in searches if search.agenda]
        if not active_searches:
            break
        offsets = lattice.offsets[1:].copy()
        nodes = np.full(len(seeds), lattice.end)
        for search in active_searches:
            row = search.row
            offsets[row], nodes[row] = search.enter_best_region()
            search.random.random(out=uniforms[offsets[row] : lattice.offsets[row + 1]])
        suffixes = lattice.finish(offsets, nodes, uniforms)
        for search in active_searches:
            search.accept(suffixes[search.row])
    return searches


def _build_sample_columns(
    vocabulary: Vocabulary,
    searches: list[_AStarSearch],
    keys: pa.Array,
    texts: pa.Array,
) -> list[pa.Array]:
    samples = [
        (search, n, *sample)
        for search in searches
        for n, sample in enumerate(search.drawn)
    ]
    sample_searches, sample_numbers, paths, log_probs = zip(*samples)
    rows = [search.row for search in sample_searches]
    pieces = searches[0].lattice.piece[np.concatenate(paths)]
    piece_ids = pa.ListArray.from_arrays(
        lengths_to_offsets([len(path) for path in paths]), pieces
    )

    thresholds = [
        search.agenda[0].score if search.agenda else -np.inf
        for search in sample_searches
    ]
    margin = np.array(log_probs) - thresholds
    # Compute log(1 - exp(-exp(margin))), using `margin` itself when very negative to avoid underflow.
    log_inclusion = np.where(
        margin < -40, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -40, 40))))
    )
    decoded = pa.array(vocabulary.decode(piece_ids), pa.string())
    return [
        keys.take(rows),
        pa.array(sample_numbers, pa.int32()),
        piece_ids,
        pa.array(log_probs, pa.float64()),
        pa.array(log_inclusion),
        pc.equal(decoded, texts.take(rows)),
    ]
