"""Operators for the blocklist of frozen members and the change log that updates it.

The blocklist grows with the membership, so these joins have no broadcast hints: Spark broadcasts it while its
measured size allows, and shuffles otherwise. Callers pre-aggregate by member where possible. Callers that need
row-level data avoid grouping by member afterwards, so that Spark can still split skewed join partitions.
Full-history inputs are prefiltered with a Bloom filter of the blocklist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from footfall.functions.predicates import holds, is_frozen
from footfall.operators.bloom import bloom_filtered_join


def get_frozen_member_ids(members: DataFrame) -> DataFrame:
    """Return the ids of currently frozen members. A freeze applies to a member's entire history."""
    return members.filter(is_frozen()).select("member_id")


def exclude_frozen(df: DataFrame, members: DataFrame) -> DataFrame:
    """Drop the rows of frozen members. Rows with a null or unknown member are kept."""
    return df.join(get_frozen_member_ids(members), "member_id", "left_anti")


def keep_only_frozen(df: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the rows of frozen members."""
    return df.join(get_frozen_member_ids(members), "member_id", "left_semi")


def bloom_filter_by_frozen_status(
    df: DataFrame, members: DataFrame, keep_frozen: bool = False
) -> DataFrame:
    """Filter like ``exclude_frozen`` or ``keep_only_frozen``, for a very large ``df`` read directly from files.

    If the blocklist is too large to broadcast, only rows that pass its Bloom filter are shuffled for the join.
    """
    return bloom_filtered_join(
        df,
        get_frozen_member_ids(members),
        ["member_id"],
        "left_semi" if keep_frozen else "left_anti",
    )


def keep_in_good_standing(df: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the rows whose member exists in ``members`` and is not frozen."""
    return df.join(members.filter(~holds(is_frozen())), "member_id", "left_semi")


def with_frozen_flag(
    df: DataFrame, members: DataFrame, output_col: str = "frozen"
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's member is frozen."""
    flags = get_frozen_member_ids(members).withColumn(output_col, lit(True))
    return df.join(flags, "member_id", "left").fillna({output_col: False})


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each member's latest change by timestamp, breaking ties by id. Also supports streaming DataFrames."""
    change = struct("changed_datetime", "change_id", "change_type", "status")
    return (
        changes.groupBy("member_id")
        .agg(F.max(change).alias("last"))
        .select("member_id", "last.*")
    )
