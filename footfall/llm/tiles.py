"""Split pairwise comparisons within buckets into bounded tiles, pruning pairs that need no comparison.

An *entry* assigns an ``id`` to the bucket keyed by ``probe`` and ``bucket``. Two entries need no comparison if they
have the same ``group``, or if both are ``passive``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.operators.frames import skew_aware_join

BUCKET_KEYS = ["probe", "bucket"]


def filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of buckets that need at least one comparison, with the bucket's ``size`` and ``n_active``.

    A bucket's largest group, or its passive members if they outnumber it, is marked ``resting`` and compared only
    with the remaining, active members. A mostly resolved bucket therefore takes linear work, regardless of its size.
    """
    groups = entries.groupBy(*BUCKET_KEYS, "group").agg(
        count("*").alias("size"), count_if("passive").alias("n_passive")
    )
    totals = [F.sum(name).alias(name) for name in ("size", "n_passive")]
    buckets = groups.groupBy(*BUCKET_KEYS).agg(
        F.max(struct("size", "group")).alias("largest"), *totals
    )
    buckets = buckets.withColumn(
        "n_active", col("size") - greatest("largest.size", "n_passive")
    )
    in_largest_group = col("group") == col("largest.group")
    is_inactive = when(
        col("n_passive") > col("largest.size"), col("passive")
    ).otherwise(in_largest_group)
    members = skew_aware_join(
        entries, buckets.filter(col("n_active") > 0), BUCKET_KEYS, "inner"
    )
    return members.select(
        *BUCKET_KEYS, "id", "group", is_inactive.alias("resting"), "size", "n_active"
    )


def assign_tiles(members: DataFrame, details: DataFrame, tile_size: int) -> DataFrame:
    """Join ``filter_candidate_buckets`` rows to ``details`` by id and assign them to tiles of about ``tile_size`` per side.

    Each tile has a ``probe`` and a list of members in ``seats``. Each pair of an active member (left side) and any
    member of the same bucket (right side) appears in exactly one tile.
    """

    def hash_partition(n_members: Column) -> tuple[Column, Column]:
        n_partitions = ceil(n_members / tile_size)
        return pmod(xxhash64("id"), n_partitions), sequence(
            lit(0).cast("long"), n_partitions - 1
        )

    def build_assignment(row: Column, column: Column, on_left: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(on_left).alias("on_left")
        )

    member_row, all_rows = hash_partition(col("n_active"))
    member_column, all_columns = hash_partition(col("size"))
    right_assignments = transform(
        all_rows, lambda row: build_assignment(row, member_column, False)
    )
    left_assignments = transform(
        all_columns, lambda column: build_assignment(member_row, column, True)
    )
    assignments = inline(
        when(col("resting"), right_assignments).otherwise(
            concat(right_assignments, left_assignments)
        )
    )
    member_struct = struct("on_left", "group", "resting", *details.columns)
    tiles = (
        members.join(details, "id")
        .select("*", assignments)
        .groupBy(*BUCKET_KEYS, "row", "column")
    )
    return tiles.agg(collect_list(member_struct).alias("seats")).select(
        "probe", "seats"
    )
