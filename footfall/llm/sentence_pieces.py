"""SentencePiece encoding and decoding, with long documents encoded by a max-plus parallel scan.

Long texts are split into fixed-size chunks, regardless of token boundaries, and distributed across the cluster. Each
chunk yields a transfer matrix between the states at its two boundaries. Multiplying a document's matrices determines
the state at every boundary, so each chunk can then backtrace its pieces independently from its entry and exit states.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    get,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from footfall.llm.batches import split_batches
from footfall.llm.corpus import read_documents, get_tokenizer_path
from footfall.llm.expressions import bind, constant_array
from footfall.llm.per_worker import cache_per_worker
from footfall.llm.piece_lattice import SPACE_MARK, Chunk, PieceLattice, boundary_states

MODEL = "piece_bpe_32k.model"

_ROW_KEY = ["doc_id", "text_hash"]
_CHUNK_KEY = [*_ROW_KEY, "chunk"]
_CHUNK_KEY_SCHEMA = "doc_id long, text_hash long, chunk int"


def encode_documents(
    docs: DataFrame, model_path: str, chunk_chars: int = 16_384
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` (``xxhash64`` of the text) and token ``ids``, matching SentencePiece.

    The model must be BPE with byte fallback and must not normalise text, apart from marking spaces. A text shorter
    than ``chunk_chars`` is a single chunk with known boundary states, so it is encoded without a shuffle.

    Null or empty text yields no ids. Duplicate rows are preserved, a null ``doc_id`` stays null, and other columns
    are ignored. Empty input gives empty output. There are no ties, since only one path has a finite score.
    """
    model = _load_model(model_path)
    get_lattice = cache_per_worker(docs.sparkSession, PieceLattice, model)
    context_chars = PieceLattice(model).longest
    if chunk_chars < context_chars:
        raise ValueError(
            f"chunk_chars must be at least the length of the longest piece, {context_chars}"
        )
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    is_long = coalesce(length("text"), lit(0)) >= chunk_chars

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = get_lattice().encode(
                [_normalize_text(text) for text in batch["text"].to_pylist()]
            )
            yield batch.select(_ROW_KEY).append_column("ids", ids)

    encoded_short = texts.filter(~is_long).mapInArrow(
        encode_short_texts, "doc_id long, text_hash long, ids array<int>"
    )
    return encoded_short.unionByName(
        _scan(
            _split_into_chunks(texts.filter(is_long), chunk_chars, context_chars),
            get_lattice,
        )
    )


def decode_documents(
    encoded: DataFrame, model_path: str, output_col: str = "text"
) -> DataFrame:
    """Decode each row's ``ids`` into ``output_col``, replacing that column if it exists. A null array decodes to null.

    This restores the original text, except that the model's space marker, U+2581, is decoded as a space.
    Control, unknown and null ids are skipped, and invalid UTF-8 bytes become U+FFFD. Runs entirely in the JVM.
    """
    processor = SentencePieceProcessor(model_proto=_load_model(model_path))

    def piece_to_hex(piece_id: int) -> str:
        piece = processor.id_to_piece(piece_id)
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return ""
        return (
            piece[3:5]
            if processor.is_byte(piece_id)
            else piece.replace(SPACE_MARK, " ").encode().hex()
        )

    hex_pieces = constant_array(
        [piece_to_hex(piece_id) for piece_id in range(len(processor))], "string"
    )
    text_bytes = unhex(
        array_join(transform("ids", lambda piece_id: get(hex_pieces, piece_id)), "")
    )
    unprefixed = bind(
        text_bytes,
        lambda text: substr(text, when(substring(text, 1, 1) == b" ", 2).otherwise(1)),
    )
    return encoded.withColumn(output_col, make_valid_utf8(unprefixed.cast("string")))


def _load_model(model_path: str) -> bytes:
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    probe = " Ａ  ﬁ\t\U0010ffff "
    only_marks_spaces = processor.normalize(probe) == _normalize_text(probe)
    if not only_marks_spaces or processor.unk_id() in processor.encode(probe):
        raise ValueError(
            f"{model_path} must have byte fallback and a dummy prefix, and must not normalise text"
        )
    return model


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, context_chars: int
) -> DataFrame:
    """Split normalised texts into deduplicated, evenly partitioned chunks, each with a ``key`` and ``copies`` count."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, chunks = [], []
            for row_idx, text in enumerate(batch["text"].to_pylist()):
                normalized = _normalize_text(text)
                for chunk_idx, start in enumerate(
                    range(0, len(normalized), chunk_chars)
                ):
                    overlap = min(start, context_chars)
                    end = min(start + chunk_chars, len(normalized))
                    row_indices.append(row_idx)
                    chunks.append(
                        (
                            chunk_idx,
                            normalized[start - overlap : end + context_chars],
                            overlap,
                            overlap + end - start,
                        )
                    )
            arrow_types = (pa.int32(), pa.string(), pa.int32(), pa.int32())
            columns = [
                *batch.select(_ROW_KEY).take(row_indices).columns,
                *map(pa.array, zip(*chunks), arrow_types),
            ]
            yield pa.record_batch(columns, [*_CHUNK_KEY, *Chunk._fields])

    chunks = texts.mapInArrow(
        split_texts, f"{_CHUNK_KEY_SCHEMA}, text string, first int, last int"
    )
    # Wrap the key in a struct so that comparisons on the id are null-safe.
    grouped = chunks.groupBy(struct(*_CHUNK_KEY).alias("key"))
    return grouped.agg(
        *[first(name).alias(name) for name in chunks.columns],
        count("*").alias("copies"),
    )


def _scan(chunks: DataFrame, get_lattice: Callable[[], PieceLattice]) -> DataFrame:
    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrices = [
                get_lattice().transfer_matrix(chunk).tolist()
                for chunk in _chunks_from_batch(batch)
            ]
            yield batch.select(_CHUNK_KEY).append_column(
                "matrix", pa.array(matrices, pa.list_(pa.list_(pa.float64())))
            )

    @arrow_udf("array<int>")
    def find_boundary_states(documents: pa.Array) -> pa.Array:
        states = [
            boundary_states([np.array(matrix) for matrix in matrices.as_py()])
            for matrices in documents
        ]
        return pa.array(states, pa.list_(pa.int32()))

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = get_lattice().backtrace(
                _chunks_from_batch(batch),
                batch["entry"].to_pylist(),
                batch["exit"].to_pylist(),
            )
            yield batch.select([*_CHUNK_KEY, "copies"]).append_column("ids", ids)

    def collect_in_chunk_order(column: str) -> Column:
        return sort_array(collect_list(struct("chunk", column)))[column]

    matrices = chunks.drop("key").mapInArrow(
        compute_matrices, f"{_CHUNK_KEY_SCHEMA}, matrix array<array<double>>"
    )
    by_document = matrices.groupBy(*_ROW_KEY).agg(
        collect_in_chunk_order("matrix").alias("matrices")
    )
    states = by_document.select(
        *_ROW_KEY, find_boundary_states("matrices").alias("states")
    )
    transitions = arrays_zip(
        col("states").alias("entry"), F.slice("states", 2, size("states")).alias("exit")
    )
    chunk_states = states.select(
        *_ROW_KEY, posexplode(transitions).alias("chunk", "step")
    )
    joined = chunks.join(
        chunk_states.select(struct(*_CHUNK_KEY).alias("key"), "step.*"), "key"
    ).drop("key")
    encoded_chunks = joined.mapInArrow(
        backtrace, f"{_CHUNK_KEY_SCHEMA}, copies long, ids array<int>"
    )
    encoded = encoded_chunks.groupBy(*_ROW_KEY, "copies").agg(
        flatten(collect_in_chunk_order("ids")).alias("ids")
    )
    return encoded.withColumn("copy", explode(sequence(lit(1), "copies"))).drop(
        "copies", "copy"
    )


def _normalize_text(text: str | None) -> str:
    return f" {text}".replace(" ", SPACE_MARK) if text else ""


def _chunks_from_batch(batch: pa.RecordBatch) -> list[Chunk]:
    return list(map(Chunk, *(batch[name].to_pylist() for name in Chunk._fields)))


def piece_round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's piece ids and whether they decode to the original text. Null text is treated as empty."""
    docs = read_documents(spark, folder).withColumn("text", coalesce("text", lit("")))
    decoded = decode_documents(
        encode_documents(docs, get_tokenizer_path(MODEL)), get_tokenizer_path(MODEL)
    )
    round_trip = (xxhash64("text") == col("text_hash")).alias("round_trip")
    return decoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", round_trip
    )
