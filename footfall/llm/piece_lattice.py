"""SentencePiece BPE encoding as a best-path search over a piece lattice, vectorised across texts or chunks.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's text on its own returns the same two pieces. If compatible transitions score -1 and all others negative
infinity, the best path matches the model's encoding, and paths can be combined in the max-plus algebra. The
SentencePiece encoder is only called to check whether two pieces are compatible.

A *seam* is a position that no piece spans. All paths pass through it, so the segments between seams are searched in
parallel, each advancing one character per step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from footfall.llm.batches import list_array, counts_to_offsets, slice_by_size

SPACE_MARK = "▁"

# A serialised model that only sets normalizer_spec.add_dummy_prefix to false. Append it to a model to override that field.
_WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# A lone surrogate never occurs in a text or piece, so it can safely delimit texts in the same batch.
_TEXT_SEPARATOR = "\ud800"
_CHARS_PER_BATCH = 2**15

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = [0x80, 0x800, 0x10000]


class Chunk(NamedTuple):
    """The span ``text[first:last]``, where ``text`` includes one piece length of context on each side.

    A piece belongs to the chunk in which it starts.
    """

    text: str
    first: int
    last: int


class _BoundaryState(NamedTuple):
    """Lattice state at a chunk boundary: the piece that ends at or spans the boundary."""

    piece: int
    end: int


class _Backpointers(NamedTuple):
    """The best path's incoming piece at each position, for concatenated texts starting at offsets ``firsts``."""

    codes: np.ndarray
    firsts: np.ndarray
    arrivals: np.ndarray
    seams: np.ndarray


class PieceLattice:
    """Lattice encoder for a BPE model with byte fallback whose normaliser only escapes spaces and adds a dummy prefix."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(
            model_proto=model + _WITHOUT_DUMMY_PREFIX
        )
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        normal_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        self._ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in normal_ids
        }
        self._spellings = {piece_id: piece for piece, piece_id in self._ids.items()}
        if not set("".join(self._ids)) <= self._ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self._inner_pairs = {
            piece[pos : pos + 2] for piece in self._ids for pos in range(len(piece) - 1)
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.longest = max(map(len, self._ids))

        # ``_unknown`` marks both out-of-vocabulary characters (until byte fallback) and the start-of-text state.
        self._unknown = processor.unk_id()
        self._none = len(processor)
        self._lengths = np.array(
            [
                len(self._spellings.get(piece_id, "?"))
                for piece_id in range(self._none + 1)
            ]
        )
        # Trie nodes for pieces reuse the piece ids; the remaining prefixes are numbered after them.
        prefixes = {piece[:end] for piece in self._ids for end in range(len(piece))}
        nodes = self._ids | dict(
            zip(sorted(prefixes - self._ids.keys()), count(self._none + 1))
        )
        children = {
            (nodes[prefix[:-1]], ord(prefix[-1])): node
            for prefix, node in nodes.items()
            if prefix
        }
        self._root, self._child = nodes[""], _MemoizedPairFunction(
            lambda *edge: children.get(edge, self._none)
        )
        self._is_inner = np.isin(
            np.arange(max(nodes.values()) + 1), [nodes[prefix] for prefix in prefixes]
        )
        self._fit = _MemoizedPairFunction(self._pieces_fit)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode normalised texts to token ids, treating each text as a single chunk."""
        return self._traced(texts, [self._unknown] * len(texts))

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Return the best score from each of the chunk's entry states to each exit state, up to a common constant.

        The text between the first and last seams adds the same score to every path, so it is skipped.
        """
        text, positions = chunk.text, range(max(chunk.first, 1), chunk.last)
        entries = self._states(text, chunk.first)
        exits = self._states(text, chunk.last)

        def find_seam(candidates: Iterator[int]) -> int | None:
            return next(
                (
                    pos
                    for pos in candidates
                    if chunk.text[pos - 1 : pos + 1] not in self._inner_pairs
                ),
                None,
            )

        if first_seam := find_seam(iter(positions)):
            text = (
                text[:first_seam]
                + _TEXT_SEPARATOR
                + text[find_seam(reversed(positions)) :]
            )
        shift, scores = len(text) - len(chunk.text), []
        for paths in self._searches(
            [text[entry.end :] for entry in entries], [entry.piece for entry in entries]
        ):
            for start, entry in zip(paths.firsts[:-1], entries[len(scores) :]):
                offset = start + shift - entry.end
                scores.append(
                    [
                        self._score(paths, start, offset + end, piece_id)
                        for piece_id, end in exits
                    ]
                )
        return np.array(scores)

    def backtrace(
        self,
        chunks: Sequence[Chunk],
        entry_indices: Sequence[int],
        exit_indices: Sequence[int],
    ) -> pa.ListArray:
        """Return each chunk's token ids along the best path between the given entry and exit states."""
        entries = [
            self._states(chunk.text, chunk.first)[idx]
            for chunk, idx in zip(chunks, entry_indices)
        ]
        ends = [
            self._states(chunk.text, chunk.last)[idx].end
            for chunk, idx in zip(chunks, exit_indices)
        ]
        texts = [
            chunk.text[entry.end : end]
            for chunk, entry, end in zip(chunks, entries, ends)
        ]
        return self._traced(texts, [entry.piece for entry in entries])

    def _states(self, text: str, boundary: int) -> list[_BoundaryState]:
        spans = (
            (text[start:end], end)
            for start in range(max(boundary - self.longest, 0), boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
        )
        states = [
            _BoundaryState(self._ids[piece], end)
            for piece, end in spans
            if piece in self._ids
        ]
        return states or [_BoundaryState(self._unknown, boundary)]

    def _searches(
        self, texts: Sequence[str], entry_pieces: Sequence[int]
    ) -> Iterator[_Backpointers]:
        """Run the forward pass in batches. ``entry_pieces`` holds the id of the piece preceding each text."""
        for batch in slice_by_size(
            np.array([len(text) + 1 for text in texts]), _CHARS_PER_BATCH
        ):
            joined = _TEXT_SEPARATOR.join([*texts[batch], ""]).encode(
                "utf-32-le", "surrogatepass"
            )
            code_points = np.frombuffer(joined, "<u4").astype(np.int64)
            yield self._search(
                code_points,
                counts_to_offsets(np.array([len(text) + 1 for text in texts[batch]])),
                entry_pieces[batch],
            )

    def _search(
        self,
        code_points: np.ndarray,
        text_offsets: np.ndarray,
        entry_pieces: Sequence[int],
    ) -> _Backpointers:
        starts, pieces, max_ends = self._edges(code_points)
        positions = np.arange(len(code_points) + 1)
        is_seam = np.concatenate([[0], np.maximum.accumulate(max_ends)]) == positions
        depths = positions - np.maximum.accumulate(positions * is_seam)
        depths = depths.astype(np.min_scalar_type(depths.max())).take(starts)
        order = np.argsort(depths, kind="stable")
        starts = starts.take(order)
        pieces = pieces.take(order)

        # Only a prefix's BPE encoding has a finite score, so each position has at most one compatible incoming edge.
        backpointers = np.full(len(positions), self._none)
        prev_pieces = np.full(len(positions), self._unknown)
        prev_pieces[text_offsets[:-1]] = entry_pieces
        for lo, hi in pairwise(counts_to_offsets(np.bincount(depths)).tolist()):
            compatible = lo + np.flatnonzero(
                self._fit(prev_pieces.take(starts[lo:hi]), pieces[lo:hi])
            )
            selected = pieces.take(compatible)
            backpointers[starts.take(compatible) + self._lengths.take(selected)] = (
                selected
            )
            prev_pieces = backpointers
        backpointers[text_offsets[:-1]] = entry_pieces
        return _Backpointers(code_points, text_offsets, backpointers, is_seam)

    def _edges(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and id of every matching piece, and the end of the longest match at each position."""
        positions = np.arange(len(code_points))
        nodes = self._child(np.full(len(code_points), self._root), code_points)
        starts = [positions]
        pieces = [np.where(nodes < self._none, nodes, self._unknown)]
        max_ends = positions + 1
        while len(active := np.flatnonzero(self._is_inner.take(nodes))):
            positions = positions.take(active)
            nodes = self._child(
                nodes.take(active), code_points.take(positions + len(starts))
            )
            matches = np.flatnonzero(nodes < self._none)
            starts.append(positions.take(matches))
            pieces.append(nodes.take(matches))
            max_ends[starts[-1]] = starts[-1] + len(starts)
        return np.concatenate(starts), np.concatenate(pieces), max_ends

    def _score(
        self, paths: _Backpointers, start: int, pos: int, piece_id: int
    ) -> float:
        """Return the score of the path from ``start`` to ``pos`` that ends with ``piece_id``."""
        score = 0.0 if pos >= start and paths.arrivals[pos] == piece_id else -np.inf
        while pos > start and score > -np.inf:
            score -= 1 if paths.arrivals[pos] != self._none else np.inf
            pos -= self._lengths[paths.arrivals[pos]]
        return score

    def _traced(
        self, texts: Sequence[str], entry_pieces: Sequence[int]
    ) -> pa.ListArray:
        return pa.concat_arrays(
            [self._ids_along(paths) for paths in self._searches(texts, entry_pieces)]
        )

    def _ids_along(self, paths: _Backpointers) -> pa.ListArray:
        """Recover the token ids by backtracking from all seams in parallel."""
        on_path = paths.seams.copy()
        on_path[paths.firsts] = False
        positions = np.flatnonzero(on_path)
        while len(positions):
            positions = positions - self._lengths.take(paths.arrivals.take(positions))
            positions = positions[~paths.seams.take(positions)]
            on_path[positions] = True
        ends = np.flatnonzero(on_path)
        pieces = paths.arrivals.take(ends)
        if (pieces == self._none).any():
            raise ValueError(
                "no path spells the text, so this is not a plain BPE model"
            )

        oov_code_points = paths.codes[ends[pieces == self._unknown] - 1]
        n_ids = np.ones(len(pieces), np.int64)
        n_ids[pieces == self._unknown] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, oov_code_points, side="right"
        )
        ids = np.repeat(pieces, n_ids)
        fallback_bytes = (
            oov_code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return list_array(
            counts_to_offsets(n_ids)[np.searchsorted(ends, paths.firsts)],
            ids.astype(np.int32),
        )

    def _pieces_fit(self, left: int, right: int) -> bool:
        known_ids = [
            piece_id for piece_id in (left, right) if piece_id != self._unknown
        ]
        return (
            left != self._none
            and self._library.encode("".join(map(self._spellings.get, known_ids)))
            == known_ids
        )


class _MemoizedPairFunction:
    """Apply a function of two integers element-wise with a fixed-size cache. Inputs and results must be below 2**21."""

    _BITS, _MIXER = 21, np.int64(0x2545F4914F6CDD1D)

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        self._entries = np.full(2**22, -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << self._BITS | right
        slots = (keys * self._MIXER >> 42) + len(self._entries) // 2
        entries = self._entries.take(slots)
        if len(misses := np.flatnonzero(entries >> self._BITS != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values = np.array(
                [
                    self._function(*divmod(key, 2**self._BITS))
                    for key in new_keys.tolist()
                ]
            )
            self._entries[slots[misses]] = entries[misses] = (
                new_keys << self._BITS | values
            )[inverse]
        return entries & (2**self._BITS - 1)


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product (max replaces addition, addition replaces multiplication). It is associative."""
    return (left[:, :, None] + right).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the state at each boundary, including both ends, on the best path through consecutive transfer matrices.

    Adjacent matrices are multiplied in a pairwise tree reduction. As the recursion unwinds, each level recovers the
    state between the two matrices of each pair.
    """
    if len(matrices) == 1:
        if not np.isfinite(matrices[0].max()):
            raise ValueError(
                "no path spells the text, so this is not a plain BPE model"
            )
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = boundary_states(
        [max_plus(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]
