"""Pack tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from footfall.llm.batches import binary_array, counts_to_offsets, split_batches
from footfall.llm.corpus import read_table, get_tokenizer_path
from footfall.llm.per_worker import cache_per_worker
from footfall.llm.tokenizing import TextEncoder

VOCABULARY = "word_bpe_49k.json"

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> Piece:
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 1,
    max_padding: int = 16,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenise each full ``text``, append ``eos_token_id``, and pack into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` within that sequence, and ``ids`` encoded as little-endian uint32. Each token belongs
    to exactly one piece.

    Each partition is packed independently in a single pass, with no shuffle. A document first fills whole sequences,
    and its remainder is placed as one piece in the window chosen by ``SumOfSquaresPacker``. When more than
    ``max_open`` windows are partially filled, the fullest is filled and evicted. At the end of the partition, the
    emptiest windows are split to fill the others. Every sequence therefore either needs at most ``max_padding``
    padding tokens, or has a power-of-two length and needs none. Rows are processed in ``doc_id`` order, so task
    retries produce the same sequences.

    A null or empty text yields only the EOS token. Duplicate rows are packed separately, a null ``doc_id`` stays
    null, and other columns are ignored. Empty input yields empty output.
    """
    if not 0 <= max_padding < capacity:
        raise ValueError(
            f"max_padding must be at least 0 and below the capacity, got {max_padding}"
        )
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches):
            token_ids, offsets = get_encoder().encode(batch["text"])
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                yield Piece(
                    doc_id,
                    end - start + 1,
                    0,
                    np.append(token_ids[start:end], np.uint32(eos_token_id)),
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_stream(tokenize(batches), capacity, max_padding, max_open)
        windows_with_ids = zip(count(TaskContext.get().partitionId() << 32), windows)
        while sequences := list(islice(windows_with_ids, _SEQUENCES_PER_BATCH)):
            yield _to_piece_batch(sequences)

    sorted_docs = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", xxhash64("text")
    )
    return sorted_docs.mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


class SumOfSquaresPacker:
    """Online bin packer that places each piece to minimise the sum of squared open-window counts per fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.n_open = 0
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the best fill level to add ``size`` tokens to, preferring the highest on ties. 0 is a new window."""
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        # Decrementing a count n changes the sum by 1 - 2n, incrementing by 1 + 2n. Empty and full windows are excluded.
        deltas = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts + 1),
            np.iinfo(np.int32).max,
        )
        deltas[0] = 2 * target_counts[0] + 1
        deltas[-1] -= 1
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add the piece to a window, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        if level + len(piece.ids) == self.capacity:
            return window
        self._put(window, level + len(piece.ids))
        return None

    def evict(self, max_padding: int) -> Window | None:
        """Remove and return the fullest window, filled with tokens from the emptiest. Other windows are unchanged.

        If the open windows hold too few tokens in total to fill one, merge them and return None.
        """
        level = int(np.flatnonzero(self.counts)[-1])
        window = self._take(level)
        while self.capacity - level > max_padding:
            if not self.n_open:
                self._put(window, level)
                return None
            donor_level = int(np.flatnonzero(self.counts)[0])
            *donor, piece = self._take(donor_level)
            size = min(self.capacity - level, len(piece.ids))
            window.append(piece.part(0, size))
            level += size
            if donor_level > size:
                self._put(
                    [*donor, piece.part(size)] if size < len(piece.ids) else donor,
                    donor_level - size,
                )
        return window

    def open_windows(self) -> list[Window]:
        """Return the partially filled windows in ascending order of fill level."""
        return [window for windows in self._windows for window in windows]

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()

    def _put(self, window: Window, level: int) -> None:
        self.counts[level] += 1
        self.n_open += 1
        self._windows[level].append(window)


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_padding: int, max_open: int
) -> Iterator[Window]:
    """Yield packed windows from a stream of whole documents, keeping at most ``max_open`` open windows in memory."""
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, document.doc_tokens, capacity):
            if full_window := packer.place(document.part(start, start + capacity)):
                yield full_window
        if packer.n_open > max_open and (evicted := packer.evict(max_padding)):
            yield evicted
    yield from _close_windows(packer.open_windows(), capacity, max_padding)


def _close_windows(
    sorted_windows: list[Window], capacity: int, max_padding: int
) -> Iterator[Window]:
    """Fill the fullest windows with pieces from the emptiest, then split the remainder into power-of-two lengths.

    ``sorted_windows`` must be in ascending order of fill level.
    """
    windows, buffer = deque(sorted_windows), deque()

    def take_tokens(n_needed: int) -> Iterator[Piece]:
        while n_needed and (buffer or windows):
            buffer.extend(() if buffer else windows.popleft())
            piece = buffer.popleft()
            if len(piece.ids) > n_needed:
                buffer.appendleft(piece.part(n_needed))
                piece = piece.part(0, n_needed)
            n_needed -= len(piece.ids)
            yield piece

    while windows or buffer:
        window = windows.pop() if windows else []
        if capacity - _fill_level(window) > max_padding:
            window += take_tokens(capacity - _fill_level(window))
        if capacity - (level := _fill_level(window)) <= max_padding:
            yield window
        else:
            buffer.extend(window)
            yield from (
                list(take_tokens(1 << bit))
                for bit in reversed(range(level.bit_length()))
                if level >> bit & 1
            )


def _fill_level(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


def _to_piece_batch(sequences: list[tuple[int, Window]]) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, token_ids = zip(
        *(piece for _, window in sequences for piece in window)
    )
    n_pieces = np.array([len(window) for _, window in sequences])
    offsets = counts_to_offsets(np.array([len(ids) for ids in token_ids]))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": pa.array(starts, pa.int64()),
            "length": np.diff(offsets),
            "doc_tokens": pa.array(doc_tokens, pa.int64()),
            "sequence_id": np.repeat(
                [sequence_id for sequence_id, _ in sequences], n_pieces
            ),
            "offset": offsets[:-1]
            - np.repeat(offsets[counts_to_offsets(n_pieces)[:-1]], n_pieces),
            "ids": binary_array(offsets, np.concatenate(token_ids, dtype="<u4")),
        }
    )


def packed_pieces_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with a checksum in place of its token ids."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), get_tokenizer_path(VOCABULARY)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
