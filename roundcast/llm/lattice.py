"""Subword segmentation lattices with Viterbi and n-best decoding.

A forward Viterbi pass computes the best path score to each node. That score is an exact heuristic
for a backward A* search, which therefore yields complete paths in score order without wasted
expansions (Nagata, 1994; Kudo, 2018).

Scores are integers, so ties are exact and are broken deterministically.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import count

import numpy as np

from roundcast.llm.arrays import groups, concat_ranges, compute_start_offsets

# Sentinel that represents infinity in integer scores and losses.
is_utf8_start_byte = np.iinfo(np.int64).max


def starts_character(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


class PieceTrie:
    """An array-backed vocabulary trie for vectorised matching at every position of a text."""

    def __init__(
        self, pieces: Mapping[int, bytes], byte_ids: Sequence[int], scores: np.ndarray
    ) -> None:
        """``byte_ids`` is the byte fallback for unknown characters; ``scores`` is indexed by id."""
        self.scores = scores
        self.byte_ids = np.array(byte_ids, np.int32)
        # Node 0 is the dead state and node 1 is the root.
        nodes = {b"": 1}
        for piece in pieces.values():
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes) + 1)
        self._children = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        self._is_inner_pair = np.zeros(256 * 256, bool)
        for prefix, node in nodes.items():
            if prefix:
                self._children[nodes[prefix[:-1]], prefix[-1]] = node
            if len(prefix) > 1:
                self._is_inner_pair[256 * prefix[-2] + prefix[-1]] = True
        self._piece_at = np.full(len(nodes) + 1, -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces.values()]] = list(pieces)

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes preceded by a forced boundary, which no piece can span."""
        is_boundary = starts_character(data)
        is_boundary[1:] &= ~self._is_inner_pair[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def edges(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of each piece in ``data`` that fits ``remaining_bytes``."""
        edge_batches = []
        is_char_start = starts_character(data)
        char_index = np.cumsum(is_char_start)
        has_piece = np.zeros(len(data) + 1, bool)
        starts = np.flatnonzero(is_char_start & (remaining_bytes > 0)).astype(np.int32)
        nodes = np.ones(len(starts), np.int32)
        for length in count(1):
            nodes = self._children[nodes, data[starts + (length - 1)]]
            ids = self._piece_at[nodes]
            match_starts = starts[ids >= 0]
            edge_batches.append((match_starts, match_starts + length, ids[ids >= 0]))
            if length <= 4:
                is_single_char = (
                    char_index[match_starts] == char_index[match_starts + (length - 1)]
                )
                has_piece[char_index[match_starts[is_single_char]]] = True
            is_active = (nodes > 0) & (remaining_bytes[starts] > length)
            starts = starts[is_active]
            nodes = nodes[is_active]
            if len(starts) == 0:
                break
        oov_starts = np.flatnonzero(
            ~has_piece[char_index] & (remaining_bytes > 0)
        ).astype(np.int32)
        edge_batches.append(
            (oov_starts, oov_starts + 1, self.byte_ids[data[oov_starts]])
        )
        return tuple(
            np.concatenate(column) for column in zip(*edge_batches, strict=True)
        )


class Lattice:
    """The concatenated lattices of one or more texts, with their forward Viterbi scores.

    The nodes of text i are the byte positions from ``firsts[i]`` to ``lasts[i]``.
    """

    def __init__(self, trie: PieceTrie, texts: Sequence[bytes]) -> None:
        n_nodes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.firsts = compute_start_offsets(n_nodes)
        self.lasts = self.firsts + n_nodes - 1
        offsets = concat_ranges(np.zeros_like(n_nodes), n_nodes)
        data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        remaining_bytes = np.repeat(n_nodes - 1, n_nodes) - offsets
        self.starts, self.ends, self.ids = trie.edges(data, remaining_bytes)
        self.scores = trie.scores[self.ids]

        self.forward = np.where(offsets == 0, 0, -is_utf8_start_byte // 2)
        for _, edges in groups(offsets[self.ends]):
            candidate_scores = self.forward[self.starts[edges]] + self.scores[edges]
            np.maximum.at(self.forward, self.ends[edges], candidate_scores)

    def _losses(self) -> np.ndarray:
        """Return the score lost by taking each edge instead of the best path to its end node."""
        return self.forward[self.ends] - self.forward[self.starts] - self.scores

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best paths' concatenated ids, lengths, and margins over the second best."""
        losses = self._losses()
        optimal_edges = np.flatnonzero(losses == 0)
        best_edge = np.full(len(self.forward), -1)
        np.maximum.at(best_edge, self.ends[optimal_edges], optimal_edges)
        losses[best_edge[best_edge >= 0]] = is_utf8_start_byte
        min_loss = np.full(len(self.forward), is_utf8_start_byte)
        np.minimum.at(min_loss, self.ends, losses)

        is_piece_end = np.zeros(len(self.forward), bool)
        nodes = self.lasts
        while len(nodes := nodes[best_edge[nodes] >= 0]):
            is_piece_end[nodes] = True
            nodes = self.starts[best_edge[nodes]]
        lengths = np.add.reduceat(is_piece_end, self.firsts, dtype=np.int64)
        margins = np.minimum.reduceat(
            np.where(is_piece_end, min_loss, is_utf8_start_byte), self.firsts
        )
        return self.ids[best_edge[is_piece_end]], lengths, margins

    @cached_property
    def _arriving(self) -> list[list[tuple[int, int, int]]]:
        """The incoming edges of each node, as (start, piece id, loss) tuples."""
        incoming = [[] for _ in range(len(self.forward))]
        edges = zip(
            self.starts.tolist(),
            self.ids.tolist(),
            self._losses().tolist(),
            strict=True,
        )
        for end, edge in zip(self.ends.tolist(), edges, strict=True):
            incoming[end].append(edge)
        return incoming

    def ranked_paths(
        self, text_indices: range
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (loss, piece ids per text) for every path through consecutive texts, best first.

        A partial path's priority is its own score plus the forward score of its current node,
        stored as the loss relative to the best path. Ties are broken in LIFO order.
        """
        incoming = self._arriving
        tie_breaker = count(0, -1)
        goal = int(self.firsts[text_indices[0]])
        frontier = [(0, next(tie_breaker), int(self.lasts[text_indices[-1]]), None)]
        while frontier:
            loss, _, node, tail = heapq.heappop(frontier)
            if node == goal:
                paths = [[]]
                while tail:
                    piece, tail = tail
                    if piece is None:
                        paths.append([])
                    else:
                        paths[-1].append(piece)
                yield loss, paths
                continue
            # Only a text's first node has no incoming edges. From there, move to the previous text.
            for start, piece, edge_loss in incoming[node] or [(node - 1, None, 0)]:
                heapq.heappush(
                    frontier,
                    (loss + edge_loss, next(tie_breaker), start, (piece, tail)),
                )
