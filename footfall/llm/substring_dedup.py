"""Substring deduplication: remove passages that occur more than once in a corpus, using a count-min sketch prefilter.

1. Count every window of words in a count-min sketch, merging the per-partition sketches page by page.
2. Group the candidates (windows the sketch estimates to be duplicates) exactly, by a SHA-256 digest of their words.
3. Exclude the few false positives and remove the words of all remaining candidates.

A window is counted by its *anchor* (minimizer), the shorter n-gram within it that has the minimum hash. Identical
windows have the same anchor wherever they occur, so the sketch still never underestimates. About a dozen consecutive
windows share one anchor, which shrinks the sketch and its lookups by that factor. Such a sequence is called a *run*.

Step 3 joins back the false positives rather than the duplicates to avoid skew: a passage found in a third of all
documents is only aggregated, never joined to its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)

from footfall.llm.batches import (
    WordSpans,
    binary_array,
    digest_ranges,
    ngram_hashes,
    list_array,
    counts_to_offsets,
    sliding_argmin,
    concat_ranges,
    mix64,
    split_batches,
)
from footfall.llm.corpus import read_documents
from footfall.llm.count_min import filter_duplicate_candidates
from footfall.llm.expressions import split_words
from footfall.operators.frames import column_named
from footfall.sinks.scratch import materialize, staged

_ROW_KEY_COLUMNS = ["id_key", "text_key"]
_DIGEST_COLUMNS = ["high", "low"]
_COUNT_COLUMNS = ("n_words", "n_removed")


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, with_counts: bool = True
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs at another position in any document.

    All occurrences are removed, and duplicates are detected on the original input. Each word is removed with its
    trailing whitespace; the rest of the text is preserved. ``with_counts`` adds ``n_words`` and ``n_removed``,
    replacing any existing columns with those names.

    A null text stays null and has no words; texts shorter than the window are unchanged. Each row is a separate
    document regardless of its ``doc_id`` (even null), so duplicate rows match each other. Other columns pass through.
    Each text is loaded in full and needs about 30 times its size in memory. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"window must be positive, got {window}")
    count_cols = _COUNT_COLUMNS if with_counts else ()
    input_cols = [name for name in docs.columns if name.lower() not in count_cols]
    aliases = [
        "text" if name.lower() == "text" else f"other_{i}"
        for i, name in enumerate(input_cols)
    ]
    keyed_docs = docs.select(
        coalesce(col("doc_id").cast("long"), lit(-1)).alias("id_key"),
        xxhash64("text").alias("text_key"),
        *[column_named(name).alias(alias) for name, alias in zip(input_cols, aliases)],
    )
    docs_with_candidates = keyed_docs.join(
        _find_candidate_runs(keyed_docs, window), _ROW_KEY_COLUMNS, "left"
    )
    annotated_docs = docs_with_candidates.join(
        _find_false_positive_windows(keyed_docs, docs_with_candidates, window),
        _ROW_KEY_COLUMNS,
        "left",
    )
    schema = (
        keyed_docs.drop(*_ROW_KEY_COLUMNS)
        .withColumns({name: lit(None).cast("long") for name in _COUNT_COLUMNS})
        .schema
    )
    return (
        annotated_docs.mapInArrow(
            partial(_remove_repeated_windows, window=window), schema
        )
        .select(*aliases, *count_cols)
        .toDF(*input_cols, *count_cols)
    )


def _find_candidate_runs(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Collect the runs the sketch estimates to be duplicates into ``suspects``, omitting rows that have none."""
    runs_schema = "id_key long, text_key long, runs array<struct<anchor: long, first: int, n_windows: int>>"
    with staged(
        keyed_docs.select(*_ROW_KEY_COLUMNS, "text").mapInArrow(
            partial(_extract_runs, window=window), runs_schema
        )
    ) as runs_by_doc:
        runs = runs_by_doc.select(*_ROW_KEY_COLUMNS, inline("runs"))
        grouped_candidates = filter_duplicate_candidates(
            runs, "anchor", runs.count()
        ).groupBy(*_ROW_KEY_COLUMNS)
        return materialize(
            grouped_candidates.agg(
                collect_set(struct("first", "n_windows")).alias("suspects")
            )
        )


def _find_false_positive_windows(
    keyed_docs: DataFrame, docs_with_candidates: DataFrame, window: int
) -> DataFrame:
    """Collect the start indices of candidate windows that occur only once into ``cleared``, omitting rows with none."""
    position_cols = [*_ROW_KEY_COLUMNS, "first"]
    digest_schema = "id_key long, text_key long, first int, high long, low long"

    # Most candidates are duplicates of an entire run, so deduplicate runs before expanding them into windows.
    runs = docs_with_candidates.mapInArrow(
        partial(_digest_runs, window=window), f"{digest_schema}, n_windows int"
    )
    representative_run = F.min(struct(*position_cols, "n_windows")).alias("run")
    distinct_runs = (
        runs.groupBy(*_DIGEST_COLUMNS)
        .agg(representative_run, (count("*") > 1).alias("copied"))
        .select("run.*", "copied")
    )
    runs_by_doc = distinct_runs.groupBy(*_ROW_KEY_COLUMNS).agg(
        collect_list(struct("first", "n_windows", "copied")).alias("suspects")
    )
    windows = keyed_docs.join(runs_by_doc, _ROW_KEY_COLUMNS, "left").mapInArrow(
        partial(_digest_windows, window=window), digest_schema
    )

    unique_positions = windows.groupBy(*_DIGEST_COLUMNS).agg(
        *[when(count("*") == 1, F.min(name)).alias(name) for name in position_cols]
    )
    return (
        unique_positions.filter(col("first").isNotNull())
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(collect_list("first").alias("cleared"))
    )


def _extract_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = window // 3 + 1
    for batch in split_batches(batches):
        words = WordSpans.of(batch["text"])
        hashes = ngram_hashes(words.hashes(), anchor_words)
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )
        anchor_indices = sliding_argmin(hashes, window - anchor_words + 1)[
            window_starts
        ]
        run_starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
        offsets = np.searchsorted(window_starts[run_starts], words.offsets)
        fields = {
            "anchor": mix64(hashes[anchor_indices[run_starts]]).view(np.int64),
            "first": (
                window_starts[run_starts]
                - np.repeat(words.offsets[:-1], np.diff(offsets))
            ).astype(np.int32),
            "n_windows": np.diff(run_starts, append=len(window_starts)).astype(
                np.int32
            ),
        }
        runs = list_array(
            offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
        )
        yield batch.select(_ROW_KEY_COLUMNS).append_column("runs", runs)


def _digest_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in _filter_candidate_batches(batches):
        row_indices, (starts, n_windows) = (
            _parent_row_indices(batch["suspects"]),
            batch["suspects"].flatten().flatten(),
        )
        digests = _compute_span_digests(
            batch["text"],
            row_indices,
            starts.to_numpy(),
            n_windows.to_numpy() + (window - 1),
        )
        columns = {name: batch[name].take(row_indices) for name in _ROW_KEY_COLUMNS}
        yield pa.record_batch(
            columns | {"first": starts} | digests | {"n_windows": n_windows}
        )


def _digest_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate window's digest. Windows of duplicated runs cannot be unique, so their position is null."""
    for batch in _filter_candidate_batches(batches):
        starts, n_windows, is_duplicated = (
            field.to_numpy(False) for field in batch["suspects"].flatten().flatten()
        )
        row_indices, starts = np.repeat(
            _parent_row_indices(batch["suspects"]), n_windows
        ), concat_ranges(starts, n_windows)
        null_mask = np.repeat(is_duplicated, n_windows)
        columns = {
            name: batch[name].take(pa.array(row_indices, mask=null_mask))
            for name in _ROW_KEY_COLUMNS
        }
        columns["first"] = pa.array(starts, pa.int32(), mask=null_mask)
        yield pa.record_batch(
            columns | _compute_span_digests(batch["text"], row_indices, starts, window)
        )


def _filter_candidate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return split_batches(
        batch.filter(batch["suspects"].is_valid()) for batch in batches
    )


def _compute_span_digests(
    texts: pa.Array,
    row_indices: np.ndarray,
    starts: np.ndarray,
    n_words: np.ndarray | int,
) -> dict:
    """Compute the digests of word spans after normalizing whitespace."""
    normalized = WordSpans.of(
        pa.array(
            [
                b" ".join(text.split())
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    )
    starts = normalized.offsets[row_indices] + starts
    digests = digest_ranges(
        normalized.data.tobytes(),
        normalized.starts[starts],
        normalized.ends[starts + n_words - 1],
    )
    return dict(zip(_DIGEST_COLUMNS, digests.T))


def _remove_repeated_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordSpans.of(batch["text"])
        is_duplicate_start = np.zeros(len(words.starts), bool)
        is_duplicate_start[_candidate_start_indices(words, batch["suspects"])] = True
        is_duplicate_start[
            words.offsets[_parent_row_indices(batch["cleared"])]
            + batch["cleared"].flatten().to_numpy()
        ] = False
        prefix_sums = counts_to_offsets(is_duplicate_start)
        remove_mask = (
            prefix_sums[1:]
            > prefix_sums[np.maximum(np.arange(1, len(prefix_sums)) - window, 0)]
        )

        columns = {
            name: batch[name]
            for name in batch.column_names
            if name not in (*_ROW_KEY_COLUMNS, "suspects", "cleared")
        }
        texts = pc.if_else(
            batch["text"].is_valid(), _remove_words(words, remove_mask), None
        ).cast(batch["text"].type)
        n_removed = np.diff(counts_to_offsets(remove_mask)[words.offsets])
        yield pa.record_batch(
            columns | {"text": texts, "n_words": words.counts, "n_removed": n_removed}
        )


def _remove_words(words: WordSpans, remove_mask: np.ndarray) -> pa.Array:
    """Return the texts without the words selected by ``remove_mask`` and their trailing whitespace."""
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[1:],
        np.repeat(words.text_offsets[1:], words.counts),
    )
    removed_lengths = (span_ends - words.starts) * remove_mask
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        concat_ranges(words.starts[remove_mask], removed_lengths[remove_mask])
    ] = False
    return binary_array(
        words.text_offsets - counts_to_offsets(removed_lengths)[words.offsets],
        words.data[keep_mask],
    ).view(pa.string())


def _candidate_start_indices(words: WordSpans, candidates: pa.ListArray) -> np.ndarray:
    """Return the index into ``words`` of each candidate window's first word."""
    starts, n_windows = candidates.flatten().flatten()
    return concat_ranges(
        words.offsets[_parent_row_indices(candidates)] + starts.to_numpy(),
        n_windows.to_numpy(),
    )


def _parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each list element."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word windows and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text")
    )
    digest = sha2(array_join(split_words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
