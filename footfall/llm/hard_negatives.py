"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

Every vector is stored with the means and deviations of its segments. Anchors and rows are hash-partitioned into blocks
of bounded size. Each pair of an anchor block and a row block forms a tile, where those summaries prune most pairs.
A tile emits only its top-k rows per anchor, so the cross product is never shuffled, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from footfall.llm.segment_bounds import top_k_in_tile, summary_columns, with_summaries
from footfall.sinks.scratch import materialize

# The inner product of two vectors is bounded by the larger of their squared norms, which must stay below this limit.
_SCORE_LIMIT = 2**62
_MIN_ROWS_PER_BLOCK = 1024


@dataclass(frozen=True)
class SegmentIndex:
    """Tuning parameters for summarizing and tiling vectors. They do not affect the result.

    Attributes:
        lengths: Number of components per segment at each level, from coarse to fine.
        block_components: Approximate total number of vector components per block.
    """

    lengths: Sequence[int] = (16, 4, 2)
    block_components: int = 2**21


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: int = 256,
    index: SegmentIndex = SegmentIndex(),
) -> DataFrame:
    """Mine training triplets from rows with a ``vec_id``, an ``embedding`` and a ``label``.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its exact inner product with the anchor.
    An anchor's positives are the top ``n_positives`` other rows with the same label. For each positive, the negatives
    are the top ``n_negatives`` rows with other labels that score within ``percent_range`` of it, so a positive with a
    score below 0 has none. Ties go to the smaller id. The output columns are ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label, vector or any component is null, if a component is not finite, or if its norm
    is so large that scores could overflow 64 bits. Vectors with fewer dimensions, even empty ones, are treated as
    zero-padded. Rows are deduplicated by id, keeping the greatest by label and vector. Other columns are only used by
    ``is_anchor``. Input without anchors, including empty input, produces no triplets.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "at least one positive and one negative must be asked for, within 0 to 100 percent"
        )
    vectors = materialize(_summarize_embeddings(embeddings, is_anchor, scale, index))
    search = partial(
        _top_k_per_band,
        vectors.drop("anchor"),
        index,
        _choose_block_counts(vectors, index),
    )
    anchors = vectors.filter("anchor").drop("anchor")

    full_range = array(
        struct(lit(-_SCORE_LIMIT).alias("low"), lit(_SCORE_LIMIT).alias("high"))
    )
    positives = search(
        anchors.withColumn("bands", full_range), same_label=True, count=n_positives
    )

    low, high = (
        col("score").cast("decimal(20,0)") * percent / 100 for percent in percent_range
    )
    band = struct(
        "vec_id",
        "score",
        ceil(low).cast("long").alias("low"),
        floor(high).cast("long").alias("high"),
    )
    bands = (
        positives.filter(low <= high)
        .groupBy("anchor_id")
        .agg(collect_list(band))
        .toDF("vec_id", "bands")
    )
    return search(
        anchors.join(bands, "vec_id"), same_label=False, count=n_negatives
    ).select(
        "anchor_id",
        col("band.vec_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        col("band.score").alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _summarize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int, index: SegmentIndex
) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # Null if any component is null, and Spark orders NaN above every number, so both fail the limit check below.
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, component: acc + (F.abs(component) + 1) ** 2
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & (squared_norm < _SCORE_LIMIT)
    )
    vector = transform(scaled, lambda component: floor(component).cast("int"))
    row = struct("label", vector.alias("vector"), is_anchor.alias("anchor"))
    valid_rows = embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), row.alias("row")
    )
    deduplicated = (
        valid_rows.groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .select("vec_id", "row.*")
    )
    summaries = dict.fromkeys(
        summary_columns(index.lengths), lit(None).cast("array<float>")
    )
    return deduplicated.mapInArrow(
        partial(with_summaries, lengths=index.lengths),
        deduplicated.withColumns(summaries).schema,
    )


def _choose_block_counts(vectors: DataFrame, index: SegmentIndex) -> tuple[int, int]:
    """Choose anchor and row block counts that bound the tile size and use the cluster's parallelism."""
    n_anchors, n_rows, max_dim = vectors.agg(
        count_if("anchor"), F.count("*"), F.max(size("vector"))
    ).first()
    blocks_by_size = [
        count * (max_dim or 1) // index.block_components + 1
        for count in (n_anchors, n_rows)
    ]
    blocks_by_cores = min(
        vectors.sparkSession.sparkContext.defaultParallelism // blocks_by_size[0],
        n_rows // _MIN_ROWS_PER_BLOCK,
    )
    return blocks_by_size[0], max(blocks_by_size[1], blocks_by_cores)


def _top_k_per_band(
    rows: DataFrame,
    index: SegmentIndex,
    n_blocks: tuple[int, int],
    anchors: DataFrame,
    same_label: bool,
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows, with ``score`` and ``rank``, for each of an anchor's score ``bands``."""

    def replicate_to_tiles(df: DataFrame, axis: int) -> DataFrame:
        block_id = pmod(F.hash("vec_id"), lit(n_blocks[axis]))
        other_block_ids = explode(sequence(lit(0), lit(n_blocks[1 - axis] - 1)))
        return df.withColumn(f"block_{axis}", block_id).withColumn(
            f"block_{1 - axis}", other_block_ids
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return top_k_in_tile(tile, index.lengths, same_label, count)

    tiles = replicate_to_tiles(anchors, 0).unionByName(
        replicate_to_tiles(rows, 1), allowMissingColumns=True
    )
    null_long = lit(None).cast("long")
    schema = (
        tiles.select(null_long, get("bands", 0), null_long, null_long)
        .toDF("anchor_id", "band", "vec_id", "score")
        .schema
    )
    candidates = tiles.groupBy("block_0", "block_1").applyInArrow(search_tile, schema)
    rank = row_number().over(
        Window.partitionBy("anchor_id", "band").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= count)
