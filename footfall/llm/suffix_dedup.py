"""Byte-level substring deduplication using suffix arrays and longest previous factors.

A *window* is ``min_bytes`` consecutive bytes. It duplicates an earlier window if and only if the longest previous
factor of its suffix is at least that long. Instead of one suffix array for the whole corpus, this needs only one for
each set of potentially equal windows:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so equal windows have equal anchors.
   Consecutive windows usually share an anchor, and together form a *segment* of the text.
2. A segment whose anchor occurs only once has no duplicate windows. The rest are shuffled as digests, and text is
   fetched only for the earliest of equal segments. If it has duplicates, a second entry represents all of them.
3. Segments with the same anchor are grouped into one block, whose suffix array identifies their duplicate windows.
4. If an anchor is skewed (too many distinct segments for a block, as at the boundary of a very common passage), its
   segments are processed recursively with longer anchors. A whole-window anchor cannot be skewed, ending the recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.batches import (
    binary_array,
    digest_ranges,
    counts_to_offsets,
    sliding_argmin,
    concat_ranges,
    get_bytes_and_offsets,
    mix64,
    split_batches,
)
from footfall.llm.corpus import read_documents
from footfall.llm.count_min import filter_duplicate_candidates
from footfall.llm.suffix_array import longest_previous_factors
from footfall.operators.bloom import bloom_filtered_join
from footfall.operators.frames import column_named
from footfall.sinks.scratch import materialize, staged

_ADDED_COLUMNS = ("n_bytes", "n_removed", "spans", "kept_bytes")

# Intermediate arrays are many times larger than the input, so texts are processed in chunks of this many bytes.
_CHUNK_BYTES = 2**16
_BLOCK_BYTES = 2**17
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class _SearchConfig:
    """Search settings. ``reach`` is the number of anchor candidates per window and the maximum windows per segment."""

    min_bytes: int
    keep_first: bool
    max_anchor_bytes: int
    reach: int


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    max_anchor_bytes: int = 2**20,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by byte offset. Matches may overlap but never cross
    documents, and are detected on the original input. If ``keep_first`` is false, the first occurrence is also removed.
    ``max_anchor_bytes`` limits the amount of text per suffix array and does not affect the result.

    Adds or replaces ``n_bytes``, ``n_removed``, ``spans`` (``start`` and ``end`` of each maximal removed range) and
    ``kept_bytes``; other columns pass through. ``text`` holds the remaining bytes without partial UTF-8 characters.

    A null text stays null and has no bytes; texts shorter than ``min_bytes`` are unchanged. Long texts are processed
    in chunks. Rows with the same id and text tie in the ordering, so they match each other only if ``keep_first`` is
    false. Different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, got {min_bytes}")
    doc_id = col("doc_id").cast("long")
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_key = struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64("text").alias("hash"),
    )
    original_row = struct(
        *[
            column_named(name)
            for name in docs.columns
            if name.lower() not in _ADDED_COLUMNS
        ]
    )
    keyed_docs = docs.select(
        doc_key.alias("place"), text_bytes.alias("text"), original_row.alias("own")
    )

    config = _SearchConfig(
        min_bytes, keep_first, max_anchor_bytes, reach=max(3 * min_bytes // 4, 1)
    )
    spans = materialize(
        _merge_windows_into_spans(
            _find_duplicate_windows(keyed_docs.drop("own"), config), min_bytes
        )
    )
    docs_with_spans = bloom_filtered_join(
        keyed_docs, spans, ["place"], "left"
    ).withColumn("spans", coalesce("spans", array()))
    cleaned_text = when(
        col("own.text").isNotNull(), _text_outside_spans(whole_characters=True)
    )
    deduplicated = docs_with_spans.select(
        col("own").withField("text", cleaned_text).alias("row"),
        F.length("text").cast("long").alias("n_bytes"),
        aggregate("spans", lit(0), lambda acc, span: acc + span.end - span.start)
        .cast("long")
        .alias("n_removed"),
        "spans",
        _text_outside_spans(whole_characters=False).cast("binary").alias("kept_bytes"),
    )
    return deduplicated.select("row.*", *_ADDED_COLUMNS)


def _find_duplicate_windows(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Find runs of windows to remove from binary ``text`` ordered by ``place``, as ``place``, ``first``, ``n_windows``."""
    run_schema = f"place {texts.schema['place'].dataType.simpleString()}, first int, n_windows int"
    extract_segments = partial(
        _extract_anchored_segments, min_bytes=config.min_bytes, reach=config.reach
    )
    extracted = _split_into_chunks(texts, config).mapInArrow(
        extract_segments, f"{run_schema}, anchor long, digest binary, periodic boolean"
    )
    with staged(extracted) as segments:
        # A periodic segment contains its anchor several times, so its windows may duplicate each other.
        aperiodic_candidates = filter_duplicate_candidates(
            segments, "anchor", segments.count()
        ).filter(~col("periodic"))
        candidates = materialize(
            aperiodic_candidates.union(segments.filter("periodic")).drop("periodic")
        )
    candidates = candidates.withColumn("here", struct("place", "first"))

    matches = _match_windows_by_anchor(
        _entries(candidates, texts, config), config
    ).select("place.*", "first", "n_windows")
    matches = matches.withColumnRenamed("first", "offset")
    candidate_matches = candidates.drop("n_windows").join(matches, "digest")
    duplicates = candidate_matches.filter(
        col("for_copies") == (col("here") != col("earliest"))
    )
    return duplicates.select(
        "place", (col("first") + col("offset")).alias("first"), "n_windows"
    )


def _split_into_chunks(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Split texts into overlapping chunks so that each window belongs to exactly one chunk."""
    last_start = F.length("text") - config.min_bytes
    offsets = sequence(lit(0), last_start, lit(_CHUNK_BYTES))
    chunks = texts.filter(last_start >= 0).withColumn("offset", explode(offsets))
    return chunks.withColumn(
        "text",
        substr("text", col("offset") + 1, lit(_CHUNK_BYTES + config.min_bytes - 1)),
    )


def _entries(
    candidates: DataFrame, texts: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Fetch each distinct segment's ``text``, with one ``place`` for its first occurrence and one for all later ones."""
    distinct_segments = candidates.groupBy("anchor", "digest", "n_windows").agg(
        F.min("here").alias("earliest"), (count("*") > 1).alias("copied")
    )
    with staged(
        distinct_segments.groupBy("earliest.place").agg(
            collect_list(struct("*")).alias("pieces")
        )
    ) as segments_by_text:
        source_texts = bloom_filtered_join(
            texts, segments_by_text, ["place"], "inner"
        ).dropDuplicates(["place"])
        segment_text = substr(
            "text", col("earliest.first") + 1, col("n_windows") + (config.min_bytes - 1)
        )
        segments = materialize(
            source_texts.select("text", inline("pieces")).withColumn(
                "text", segment_text
            )
        )
    entries = segments.withColumn(
        "for_copies", explode(array_distinct(array(lit(False), "copied")))
    )
    return entries.select(
        "anchor",
        struct("earliest", "for_copies", "digest").alias("place"),
        "n_windows",
        "text",
    )


def _match_windows_by_anchor(entries: DataFrame, config: _SearchConfig) -> DataFrame:
    """Like ``_find_duplicate_windows``, but for segments, whose windows can only match within the same ``anchor``."""

    def match_with_suffix_arrays(df: DataFrame) -> DataFrame:
        match = partial(
            _match_blocks, min_bytes=config.min_bytes, keep_first=config.keep_first
        )
        run_schema = df.select(
            "place", col("n_windows").alias("first"), "n_windows"
        ).schema
        return (
            df.repartition("anchor")
            .sortWithinPartitions("anchor", "place")
            .mapInArrow(match, run_schema)
        )

    anchor_sizes = entries.groupBy("anchor").agg(
        F.sum(col("n_windows") + config.min_bytes).alias("size")
    )
    skewed_anchors = materialize(
        anchor_sizes.filter(
            (col("size") > config.max_anchor_bytes) & (config.reach > 1)
        ).select("anchor")
    )
    if skewed_anchors.isEmpty():
        return match_with_suffix_arrays(entries)
    skewed_entries = entries.join(skewed_anchors, "anchor", "left_semi").select(
        "place", "text"
    )
    skewed_matches = _find_duplicate_windows(
        skewed_entries, replace(config, reach=max(config.reach // 16, 1))
    )
    return match_with_suffix_arrays(
        entries.join(skewed_anchors, "anchor", "left_anti")
    ).union(skewed_matches)


def _merge_windows_into_spans(windows: DataFrame, min_bytes: int) -> DataFrame:
    """Merge overlapping or adjacent ``windows`` into maximal byte ranges, grouped by ``place``."""
    end = col("first") + col("n_windows") + (min_bytes - 1)
    intervals = sort_array(
        collect_set(struct(col("first").alias("start"), end.alias("end")))
    )

    def has_gap_before(index: Column) -> Column:
        return coalesce(
            get("covered", index).start > get("covered", index - 1).end, lit(True)
        )

    first_intervals = F.filter("covered", lambda _, i: has_gap_before(i))
    last_intervals = F.filter("covered", lambda _, i: has_gap_before(i + 1))
    spans = zip_with(
        first_intervals,
        last_intervals,
        lambda first, last: first.withField("end", last.end),
    )
    return (
        windows.groupBy("place")
        .agg(intervals.alias("covered"))
        .select("place", spans.alias("spans"))
    )


def _text_outside_spans(whole_characters: bool) -> Column:
    """Concatenate the parts of the binary ``text`` outside ``spans`` into a string."""

    def align_to_char_boundary(offset: Column, step: int) -> Column:
        def is_continuation_byte(position: Column) -> Column:
            return substr("text", position + 1, lit(1)).between(b"\x80", b"\xbf")

        return coalesce(
            *[
                when(~is_continuation_byte(offset + step * n), offset + step * n)
                for n in range(3)
            ],
            offset + 3 * step,
        )

    def slice_text(start: Column, end: Column) -> Column:
        if whole_characters:
            start = align_to_char_boundary(start, 1)
            end = align_to_char_boundary(end, -1)
        return substr("text", start + 1, greatest(end - start, lit(0))).cast("string")

    slices = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", F.length("text")),
        slice_text,
    )
    return array_join(slices, "")


def _extract_anchored_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        hashes = _substring_hashes(data, min_bytes - reach + 1)
        anchor_indices = sliding_argmin(hashes, reach)
        anchors = hashes.take(anchor_indices)
        start_limits = offsets[1:] - (min_bytes - 1)
        run_starts = np.union1d(
            np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets[:-1]
        )
        row_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        run_ends = np.minimum(
            np.append(run_starts[1:], len(anchors)), start_limits[row_indices]
        )
        # Only periodic text has the same anchor for more than ``reach`` consecutive windows.
        n_segments = np.maximum(-((run_starts - run_ends) // reach), 0)
        starts = np.repeat(run_starts, n_segments) + reach * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        row_indices = np.repeat(row_indices, n_segments)
        n_windows = np.minimum(np.repeat(run_ends, n_segments) - starts, reach)
        digests = digest_ranges(
            data.tobytes(), starts, starts + n_windows + (min_bytes - 1)
        )
        yield pa.record_batch(
            {
                "place": batch["place"].take(row_indices),
                "first": (
                    starts
                    - offsets[row_indices]
                    + batch["offset"].to_numpy()[row_indices]
                ).astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "anchor": (
                    mix64(anchors[starts]).view(np.int64)
                    if reach > 1
                    else digests[:, 0]
                ),
                "digest": binary_array(
                    np.arange(0, digests.size + 1, 2), digests.ravel()
                ),
                "periodic": anchor_indices[starts]
                != anchor_indices[starts + n_windows - 1],
            }
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every substring of ``length`` bytes."""
    powers, inverses = (
        np.cumprod(np.full(len(data), pow(_HASH_BASE, exponent, 2**64), np.uint64))
        for exponent in (1, -1)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers * data)])
    return mix64(
        (prefix_sums[length:] - prefix_sums[:-length])
        * inverses[: len(data) - length + 1]
    )


def _match_blocks(
    batches: Iterator[pa.RecordBatch], min_bytes: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    for block in _batch_by_anchor(batches):
        counts = block["n_windows"].to_numpy()
        match_lengths, match_indices = longest_previous_factors(block["text"], counts)
        is_duplicate = match_lengths >= min_bytes
        if not keep_first:
            # A second occurrence can only match the first, so this marks every first occurrence.
            is_duplicate[match_indices[is_duplicate]] = True
        offsets = counts_to_offsets(counts)
        boundaries = np.union1d(
            np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]) + 1, offsets
        )
        starts = boundaries[:-1][is_duplicate[boundaries[:-1]]]
        n_windows = np.diff(boundaries)[is_duplicate[boundaries[:-1]]]
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        runs = {
            "first": (starts - offsets[row_indices]).astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
        }
        yield pa.record_batch({"place": block["place"].take(row_indices), **runs})


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, never splitting an anchor across batches."""
    pending = []
    for batch in split_batches(batches, _BLOCK_BYTES):
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        if n_complete := int(np.searchsorted(anchors, anchors[-1])):
            yield rows[:n_complete]
        pending = [rows[n_complete:]]
    yield from pending


def repeated_bytes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of bytes in duplicate 400-byte windows and a digest of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_documents(spark, folder).select("doc_id", "text"), keep_first=False
    )
    n_spans = size("spans").cast("long")
    digest = sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )
