"""Exact id sets stored as bitmaps, which support union and difference without access to the source rows.

A set has one row per non-empty *block* of 32,768 consecutive ids, with a 4 KiB bitmap in ``bits``. Unlike a sketch it
supports removing ids, and unlike an id list it is most compact when dense. It works best for sequential ids. Sparse
ids are still counted exactly, but each needs a row of mostly zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    bitwise_not,
    coalesce,
    col,
    conv,
    explode,
    lit,
    lpad,
    sequence,
    substring,
    transform,
    unhex,
    when,
)

BLOCK, BITS = "id_block", "bits"

_BLOCK_BYTES, _WORD_BYTES = 4096, 4


def build_bitmaps(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Build id bitmaps grouped by ``keys``. A null id sets no bit, but produces a row with a null block."""
    position_cols = [
        bitmap_bucket_number(id_column).alias(BLOCK),
        bitmap_bit_position(id_column).alias("position"),
    ]
    # Per-task partial bitmaps would be larger than the ids they hold, so shuffle the ids and build each bitmap once.
    ids = df.select(*keys, *position_cols).distinct().repartition(*keys, BLOCK)
    return ids.groupBy(*keys, BLOCK).agg(bitmap_construct_agg("position").alias(BITS))


def union_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union all sets with the same ``keys``. This is idempotent: duplicate sets have no effect."""
    return bitmaps.groupBy(*keys, BLOCK).agg(bitmap_or_agg(BITS).alias(BITS))


def subtract_bitmaps(
    bitmaps: DataFrame, keys: Sequence[str], to_remove: DataFrame
) -> DataFrame:
    """Subtract from each set the single set in ``to_remove`` with the same ``keys``, using null-safe equality.

    Blocks that become empty are dropped, as is the row of a removed null id. Unmatched blocks pass through unchanged.
    """
    join_keys = [*keys, BLOCK]
    masks = to_remove.select(
        *[col(name).alias(f"_removed_{name}") for name in [*join_keys, BITS]]
    )
    joined = bitmaps.join(
        masks,
        [col(name).eqNullSafe(col(f"_removed_{name}")) for name in join_keys],
        "left",
    )
    mask = col(f"_removed_{BITS}")
    result = joined.withColumn(
        BITS, when(mask.isNull(), col(BITS)).otherwise(_bitmap_and_not(col(BITS), mask))
    )
    return result.filter(mask.isNull() | (bitmap_count(BITS) > 0)).select(
        *bitmaps.columns
    )


def count_ids_excluding(
    bitmaps: DataFrame, keys: Sequence[str], mask: DataFrame
) -> DataFrame:
    """Count distinct ids per ``keys`` and block as ``n_ids``, excluding the ids in ``mask``."""
    joined = union_bitmaps(bitmaps, keys).join(mask.toDF(BLOCK, "mask"), BLOCK, "left")
    n_masked = coalesce(bitmap_count("mask"), lit(0)).alias("n_masked")
    exploded = joined.select(
        *keys, BLOCK, n_masked, explode(array(BITS, "mask")).alias(BITS)
    )
    return exploded.groupBy(*keys, BLOCK).agg(
        (bitmap_count(bitmap_or_agg(BITS)) - F.max("n_masked")).alias("n_ids")
    )


def _bitmap_and_not(bits: Column, mask: Column) -> Column:
    """Compute ``bits & ~mask`` word by word, since Spark's bitwise operators only support integers."""

    def and_not_word(start_byte: Column) -> Column:
        bits_word, mask_word = (
            conv(F.hex(substring(bitmap, start_byte, _WORD_BYTES)), 16, 10).cast("long")
            for bitmap in (bits, mask)
        )
        return lpad(
            F.hex(bits_word.bitwiseAND(bitwise_not(mask_word))), 2 * _WORD_BYTES, "0"
        )

    start_bytes = sequence(lit(1), lit(_BLOCK_BYTES), lit(_WORD_BYTES))
    return unhex(array_join(transform(start_bytes, and_not_word), ""))
