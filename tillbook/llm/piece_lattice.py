"""Subword segmentation lattices and N-best path search.

A forward Viterbi pass computes the best score from the start to each node. A backward A* search
uses these scores as an exact heuristic, so it yields complete paths in score order
(Soong and Huang, "A tree-trellis based fast search for finding the N best hypotheses", 1991).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd

from tillbook.llm.arrays import counts_to_offsets

# Scores are fixed-point integers (millionths), so sums and ties are exact.
SCORE_UNIT = 10**6

_UNREACHABLE_SCORE = -(2**60)
_NO_PIECE = -1
_SEPARATOR = 256
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class PieceIndex:
    """A byte-level trie of pieces that supports vectorized traversal from many positions."""

    branches: pd.Index
    piece_at: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def of(
        cls, pieces: dict[int, bytes], scores: dict[int, float], byte_ids: list[int]
    ) -> "PieceIndex":
        """Index pieces by id. Out-of-vocabulary characters fall back to `byte_ids` with a penalty."""
        nodes, terminals = {}, {}
        adjacent = np.zeros((256, 256), bool)
        for piece_id, piece_bytes in pieces.items():
            node = 0
            for byte in piece_bytes:
                node = nodes.setdefault(node << 9 | byte, len(nodes) + 1)
            terminals[node] = piece_id
            for pair in zip(piece_bytes, piece_bytes[1:]):
                adjacent[pair] = True
        # Never split before a UTF-8 continuation byte, which is part of the preceding character.
        adjacent[:, 0x80:0xC0] = True
        piece_at = np.full(len(nodes) + 1, _NO_PIECE, np.int32)
        piece_at[list(terminals)] = list(terminals.values())

        scaled_scores = np.full(max(*pieces, *byte_ids) + 2, _UNREACHABLE_SCORE)
        scaled_scores[list(scores)] = [
            round(score * SCORE_UNIT) for score in scores.values()
        ]
        scaled_scores[byte_ids] = round(
            (min(scores.values()) - _UNKNOWN_PENALTY) * SCORE_UNIT
        )
        return cls(
            pd.Index(list(nodes)), piece_at, scaled_scores, np.array(byte_ids), adjacent
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text `offsets` plus split points between characters never adjacent in a piece.

        Every path passes through these boundaries, so the chunks can be searched independently.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


class Lattice:
    """Concatenated lattices for a batch of chunks, each with a start node and a node after every byte.

    `scores` holds each chunk's best score, and `margins` the gap to its second-best path.
    """

    def __init__(self, index: PieceIndex, data: np.ndarray, offsets: np.ndarray):
        self._piece_scores = index.scores
        self._starts = offsets[:-1] + np.arange(len(offsets) - 1)
        self._ends = self._starts + np.diff(offsets)
        self._edges = _find_edges(
            index, np.insert(data.astype(np.int64), offsets, _SEPARATOR)
        )
        self._forward, self._steps, margins = self._viterbi()
        self.scores, self.margins = self._forward[self._ends], margins[self._ends]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on each chunk's best path, and the per-chunk offsets."""
        on_path = np.zeros(len(self._steps), bool)
        nodes = self._ends
        while len(nodes := nodes[self._steps[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self._steps[nodes]
        nodes = np.flatnonzero(on_path)
        counts = np.diff(np.searchsorted(nodes, self._ends, "right"), prepend=0)
        return self._edges[self._steps[nodes] - 1, nodes], counts_to_offsets(counts)

    def paths(self, chunk: int) -> Iterator[tuple[int, list[int]]]:
        """Yield (score, piece ids) for every path through a chunk, best first, using backward A*."""
        nodes = slice(self._starts[chunk], self._ends[chunk] + 1)
        forward = self._forward[nodes].tolist()
        edges = self._edges[:, nodes]
        # Break ties by the node closest to the start, so equal estimates do not fan out the search.
        insertion_order = count()
        heap = [(-forward[-1], len(forward) - 1, next(insertion_order), 0, None)]
        while heap:
            _, node, _, suffix_score, suffix = heapq.heappop(heap)
            if node == 0:
                yield suffix_score, list(_iter_linked_pieces(suffix))
                continue
            for length, piece_id in enumerate(edges[:, node].tolist(), start=1):
                if piece_id != _NO_PIECE:
                    score = suffix_score + int(self._piece_scores[piece_id])
                    prev_node = node - length
                    estimate = forward[prev_node] + score
                    entry = (
                        -estimate,
                        prev_node,
                        next(insertion_order),
                        score,
                        (piece_id, suffix),
                    )
                    heapq.heappush(heap, entry)

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best score, last piece length and margin over the second-best path."""
        max_length, num_nodes = self._edges.shape
        forward = np.zeros(num_nodes, np.int64)
        steps = np.zeros(num_nodes, np.int64)
        margins = np.full(num_nodes, -_UNREACHABLE_SCORE)
        lengths = np.arange(1, max_length + 1)[:, None]
        nodes, ends = self._starts, self._ends
        for pos in count(1):
            active = nodes < ends
            nodes, ends = nodes[active] + 1, ends[active]
            if not len(nodes):
                return forward, steps, margins
            piece_ids = self._edges[:pos].take(nodes, axis=1)
            candidate_scores = forward.take(
                nodes - lengths[:pos]
            ) + self._piece_scores.take(piece_ids)
            best_idx = candidate_scores.argmax(axis=0), np.arange(len(nodes))
            best_scores = candidate_scores[best_idx]
            step = best_idx[0] + 1
            candidate_scores[best_idx] = _UNREACHABLE_SCORE
            margins[nodes] = np.minimum(
                margins[nodes - step], best_scores - candidate_scores.max(axis=0)
            )
            forward[nodes], steps[nodes] = best_scores, step


def _find_edges(index: PieceIndex, codes: np.ndarray) -> np.ndarray:
    """Return the ids of the pieces ending at each node, indexed by [length - 1, node]."""
    matches_by_length = []
    positions = np.arange(len(codes))
    nodes = np.zeros(len(codes), np.int64)
    while len(positions):
        nodes = index.branches.get_indexer(nodes << 9 | codes[positions]) + 1
        active = np.flatnonzero(nodes)
        positions = positions[active]
        nodes = nodes[active]
        matches_by_length.append((positions, index.piece_at[nodes]))
        positions = positions + 1
    edges = np.full(
        (max(4, len(matches_by_length) - 1), len(codes)), _NO_PIECE, np.int32
    )
    for row, (positions, piece_ids) in zip(edges, matches_by_length):
        row[positions] = piece_ids

    char_starts = np.flatnonzero(codes >> 6 != 0b10)
    char_widths = np.diff(char_starts, append=len(codes))
    is_unknown = np.repeat(
        edges[char_widths - 1, char_starts + char_widths - 1] == _NO_PIECE, char_widths
    )
    is_unknown &= codes != _SEPARATOR
    edges[0, is_unknown] = index.byte_ids[codes[is_unknown]]
    return edges


def _iter_linked_pieces(suffix: tuple | None) -> Iterator[int]:
    while suffix:
        piece_id, suffix = suffix
        yield piece_id
