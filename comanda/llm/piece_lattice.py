"""SentencePiece vocabulary and the segmentation lattice for a batch of texts."""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from comanda.llm.batches import split_bytes, flatten_bytes, lengths_to_offsets
from comanda.llm.words import find_run_starts

# SentencePiece's whitespace marker and the decoded form of its unknown piece.
_SPACE = "▁"
_UNKNOWN = " ⁇ "


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, and their log-probabilities.

    Unigram models provide log-probabilities directly. BPE models only rank their pieces, so
    probabilities are derived using Zipf's law. Texts are not normalised, which keeps decoding
    lossless. The model file is read once, on the driver.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(piece) for piece in self.byte_ids.tolist()):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot spell every text"
            )
        self.unknown_id = model.unk_id()
        self.prefix = " " if model.normalize("a").startswith(_SPACE) else ""

        surfaces = [_piece_to_bytes(model, piece) for piece in ids]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.array([len(surface) for surface in surfaces], np.int32)
        self.is_character = np.array(
            [len(model.id_to_piece(piece)) == 1 for piece in ids]
        )

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        scores = _log_probabilities(
            np.array([model.get_score(piece) for piece in normal_ids])
        )
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[normal_ids] = scores
        self._index_pieces({piece: surfaces[piece] for piece in normal_ids})

    def _index_pieces(self, surfaces: dict[int, bytes]) -> None:
        """Build a byte trie and record which adjacent byte pairs occur within a piece.

        Transition `n` of the trie leads to node `n + 1`.
        """
        transitions: dict[int, int] = {}
        terminal_nodes = []
        self.inside_a_piece = np.zeros(256 * 256, bool)
        for surface in surfaces.values():
            node = 0
            for byte in surface:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
            self.inside_a_piece[[256 * a + b for a, b in pairwise(surface)]] = True
        self.trie_steps = pd.Index(list(transitions))
        self.piece_at_node = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at_node[terminal_nodes] = list(surfaces)

    def decode(self, piece_ids: pa.ListArray) -> list[str | None]:
        """Decode each list of piece ids, mapping out-of-vocabulary ids to the unknown piece."""
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.lengths)), ids, self.unknown_id)
        data, offsets = flatten_bytes(self.surfaces.take(ids))
        sizes = pc.list_value_length(piece_ids)
        bounds = pairwise(
            offsets[lengths_to_offsets(sizes.fill_null(0).to_numpy())].tolist()
        )
        return [
            (
                None
                if size is None
                else data[start:end].decode(errors="replace").removeprefix(self.prefix)
            )
            for size, (start, end) in zip(sizes.to_pylist(), bounds)
        ]


class Lattice:
    """All segmentations of a batch of texts, with edge probabilities conditional on the source.

    Texts are split into *chunks* at boundaries no piece can span, mostly between words, and
    identical chunks share their nodes. A node is a byte position in a chunk. Its outgoing edges
    are numbered from `first_edge[node]`, and an edge that ends its chunk has the target `end`. An
    *offset* is a byte position in the concatenated texts: text `r` starts at `offsets[r]`, and
    chunks start at `chunk_places`. A segmentation's probability is proportional to the product of
    its pieces' probabilities, raised to the power `sharpness`.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, sharpness: float):
        prefixed = pc.binary_join_element_wise(vocabulary.prefix, texts, "")
        data, self.offsets = flatten_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.inside_a_piece[
            byte_values[:-1] << 8 | byte_values[1:]
        ]
        is_boundary[self.offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        chunks = split_bytes(data, split_offsets).dictionary_encode()

        chunk_data, bounds = flatten_bytes(chunks.dictionary)
        dist_to_end = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            len(chunk_data)
        )
        dist_to_end = dist_to_end.astype(np.min_scalar_type(dist_to_end.max(initial=0)))
        # Number nodes by distance to the chunk's end, so edges point to lower-numbered nodes.
        positions = np.argsort(dist_to_end, kind="stable")
        self.end = len(chunk_data)
        node_by_position = np.full(self.end + 1, self.end, np.int32)
        node_by_position[positions] = np.arange(self.end)
        dist_to_end = dist_to_end[positions]
        self.chunk_places = split_offsets[:-1]
        self.chunk_nodes = node_by_position[bounds[:-1]][chunks.indices.to_numpy()]

        self.source, self.piece = _edges(vocabulary, chunk_data, positions, dist_to_end)
        self.length = vocabulary.lengths[self.piece]
        self.first_edge = lengths_to_offsets(
            np.bincount(self.source, minlength=self.end)
        )
        self.target = node_by_position[positions[self.source] + self.length]
        self.target[self.length == dist_to_end[self.source]] = self.end
        self._normalize(
            sharpness * vocabulary.log_probs[self.piece], find_run_starts(dist_to_end)
        )

    def _normalize(self, weights: np.ndarray, level_starts: np.ndarray) -> None:
        """Run the backward pass, weighting each edge by all paths from it to the chunk's end."""
        log_backward = np.zeros(self.end + 1)
        for start, stop in pairwise([*level_starts.tolist(), self.end]):
            bounds = self.first_edge[start : stop + 1]
            edges = slice(bounds[0], bounds[-1])
            weights[edges] += log_backward[self.target[edges]]
            log_backward[start:stop] = np.logaddexp.reduceat(
                weights[edges], bounds[:-1] - bounds[0]
            )
        self.log_prob = weights - log_backward[self.source]
        with np.errstate(divide="ignore"):
            self.log_prob_of_others = np.log(-np.expm1(self.log_prob))
        # Each node's last edge absorbs any floating-point rounding error.
        self._share = np.exp(self.log_prob)
        self._share[self.first_edge[1:] - 1] = np.inf

    def edges_of(self, node: int) -> list[int]:
        """Return the outgoing edges of a node."""
        return list(range(self.first_edge[node], self.first_edge[node + 1]))

    def first_node(self, row: int) -> int:
        """Return the start node of a non-empty text."""
        return self.chunk_nodes[self.chunk_places.searchsorted(self.offsets[row])]

    def finish(
        self, offsets: np.ndarray, nodes: np.ndarray, uniforms: np.ndarray
    ) -> list[np.ndarray]:
        """Sample a path of edges from each text's given offset and node to the end of the text.

        `uniforms` holds one uniform random number per byte offset. Sampling is vectorized across
        all chunks.
        """
        chunk_counts = np.diff(self.chunk_places.searchsorted(self.offsets))
        is_pending = self.chunk_places >= np.repeat(offsets, chunk_counts)
        in_chunk = nodes != self.end
        offsets = np.concatenate([self.chunk_places[is_pending], offsets[in_chunk]])
        nodes = np.concatenate([self.chunk_nodes[is_pending], nodes[in_chunk]])
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        while len(offsets):
            sampled_edges[offsets] = edges = self._choose(nodes, uniforms[offsets])
            active = np.flatnonzero(self.target[edges] != self.end)
            edges = edges[active]
            offsets = offsets[active] + self.length[edges]
            nodes = self.target[edges]
        offsets = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[offsets].astype(np.intp),
            offsets.searchsorted(self.offsets[1:-1]),
        )

    def _choose(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        edges = self.first_edge[nodes]
        pending = np.arange(len(nodes))
        residual = uniforms - self._share[edges]
        while len(active := np.flatnonzero(residual >= 0)):
            pending = pending[active]
            edges[pending] += 1
            residual = residual[active] - self._share[edges[pending]]
        return edges


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id):
        return b""
    return (
        _UNKNOWN if model.is_unknown(piece_id) else piece.replace(_SPACE, " ")
    ).encode()


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if not np.array_equal(scores, np.round(scores)):
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


def _edges(
    vocabulary: Vocabulary,
    chunk_data: bytes,
    positions: np.ndarray,
    dist_to_end: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's source node and piece id, sorted by source, then longest piece first.

    Characters without a piece of their own fall back to byte pieces.
    """
    data = np.frombuffer(chunk_data, np.uint8)
    sources, pieces = [], []
    has_char_piece = np.zeros(len(data), bool)
    nodes = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    for depth in count():
        states = (
            vocabulary.trie_steps.get_indexer(
                256 * states + data[positions[nodes] + depth]
            )
            + 1
        )
        piece_ids = vocabulary.piece_at_node[states]
        matched = np.flatnonzero(piece_ids >= 0)
        sources.append(nodes[matched])
        pieces.append(piece_ids[matched])
        has_char_piece[sources[-1][vocabulary.is_character[pieces[-1]]]] = True
        active = np.flatnonzero((states > 0) & (dist_to_end[nodes] > depth + 1))
        nodes, states = nodes[active], states[active]
        if not len(nodes):
            break
    sources.append(np.flatnonzero(~has_char_piece))
    pieces.append(vocabulary.byte_ids[data[positions[sources[-1]]]])
    source = np.concatenate(sources[::-1])
    piece = np.concatenate(pieces[::-1])
    order = np.argsort(source, kind="stable")
    return source[order], piece[order].astype(np.int32)
