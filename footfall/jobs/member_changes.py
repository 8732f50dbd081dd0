"""Apply the member change log (CDC). Handles out-of-order changes, arbitrary batching and duplicate delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from footfall.functions.dates import time_bucket
from footfall.functions.predicates import is_deletion, is_frozen
from footfall.operators.sequences import SLOT_DURATION, with_adjacent_value
from footfall.sinks.ranges import ID_RANGE_COLUMN, IDS_PER_RANGE, IdRanges
from footfall.sinks.store import Dataset, Store
from footfall.sources.tables import Tables

# Deleted members are kept as tombstones, so that a late-arriving older update cannot restore them.
MEMBERS = Dataset(
    "members",
    """member_id long, member_source string, status int, created_datetime timestamp_ntz, last_change_id long,
    changed_datetime timestamp_ntz, deleted boolean, preloaded boolean, id_range int""",
    key=("member_id",),
    partition_by=ID_RANGE_COLUMN,
)

STATE_CHANGES = Dataset(
    "state_changes",
    "member_id long, changed_datetime timestamp_ntz, change_id long, state string, id_range int",
    partition_by=ID_RANGE_COLUMN,
)
STATUS_HISTORY = Dataset(
    "status_history",
    "member_id long, state string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, id_range int",
    key=("member_id", "valid_from"),
    partition_by=ID_RANGE_COLUMN,
)


def preload_members(
    members: DataFrame, store: Store, ids_per_range: int = IDS_PER_RANGE
) -> None:
    """Initialise the stored member table from ``members``, partitioned by id range, if it does not exist."""
    if MEMBERS not in store:
        defaults = {
            "last_change_id": None,
            "changed_datetime": None,
            "deleted": False,
            "preloaded": True,
        }
        initial_df = members.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
        ranges = IdRanges.fitted(members, "member_id", ids_per_range)
        with store.revise(**ranges.notes) as revision:
            revision.replace(MEMBERS, ranges.placed(initial_df))


def merge_member_changes(
    changes: DataFrame, store: Store, **notes: object
) -> DataFrame:
    """Apply each member's latest change as an insert, update or delete, and return the merged table.

    Preloaded members keep their ``created_datetime``; other members use the timestamp of their earliest change.
    The merge reads only the id range partitions affected by the changes.
    """
    ranges = IdRanges.of(store)
    versions = changes.select(
        "member_id",
        "member_source",
        "status",
        col("changed_datetime").alias("created_datetime"),
        col("change_id").alias("last_change_id"),
        "changed_datetime",
        is_deletion().alias("deleted"),
        lit(False).alias("preloaded"),
    )
    merged = (
        store.read(
            MEMBERS,
            ranges.touched_by(changes),
            matching=changes.select("member_id").distinct(),
        )
        .drop(ID_RANGE_COLUMN)
        .unionByName(versions)
        .groupBy("member_id")
        .agg(
            F.max(
                struct(
                    "changed_datetime",
                    "last_change_id",
                    "deleted",
                    "member_source",
                    "status",
                )
            ).alias("latest"),
            bool_or("preloaded").alias("preloaded"),
            F.min(when(col("preloaded"), col("created_datetime"))).alias(
                "on_file_since"
            ),
            F.min("created_datetime").alias("first_seen"),
        )
    )
    created_at = when(col("preloaded"), col("on_file_since")).otherwise(
        col("first_seen")
    )
    upserts = merged.select(
        "member_id", "latest.*", "preloaded", created_at.alias("created_datetime")
    )
    with store.revise(**notes) as revision:
        revision.upsert(MEMBERS, ranges.placed(upserts))
    return (
        store.read(MEMBERS)
        .filter(~col("deleted"))
        .drop("changed_datetime", "deleted", "preloaded", ID_RANGE_COLUMN)
    )


def upsert_members(tables: Tables, store: Store) -> DataFrame:
    """Merge the change log into the stored member table, initialising it from the source on the first run."""
    preload_members(tables["members"], store)
    return merge_member_changes(tables["member_changes"], store)


def build_status_intervals(state_changes: DataFrame) -> DataFrame:
    """Collapse each member's consecutive same-state changes into intervals. Break timestamp ties by highest change id."""
    deduplicated = state_changes.groupBy(
        "member_id", col("changed_datetime").alias("valid_from")
    ).agg(max_by("state", "change_id").alias("state"))
    window_args = (
        ["member_id"],
        [time_bucket("valid_from", SLOT_DURATION)],
        "valid_from",
    )
    transitions = with_adjacent_value(
        deduplicated, *window_args, col("state"), "was"
    ).filter(~col("state").eqNullSafe(col("was")))
    intervals = with_adjacent_value(
        transitions, *window_args, col("valid_from"), "valid_to", following=True
    )
    return intervals.select(
        "member_id",
        "state",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def update_status_history(changes: DataFrame, store: Store) -> DataFrame:
    """Update and return the SCD Type 2 history of member states (active, frozen or deleted).

    For each member with a new change, all intervals are rebuilt from the stored change log, so a late-arriving change
    can split or merge existing intervals. Other members' intervals are not rewritten.
    """
    state = (
        when(is_deletion(), "deleted").when(is_frozen(), "frozen").otherwise("active")
    )
    incoming_changes = changes.select(
        "member_id", "changed_datetime", "change_id", state.alias("state")
    ).distinct()
    ranges = IdRanges.of_or_fitted(store, changes, "member_id")
    with store.revise(**ranges.notes) as revision:
        new_changes = revision.append_new(
            STATE_CHANGES, ranges.placed(incoming_changes), by=["change_id"]
        )
        read_filters = (
            ranges.touched_by(new_changes),
            new_changes.select("member_id").distinct(),
        )
        intervals = build_status_intervals(revision.read(STATE_CHANGES, *read_filters))
        revision.upsert(
            STATUS_HISTORY,
            ranges.placed(intervals),
            replacing=store.read(STATUS_HISTORY, *read_filters),
        )
    return store.read(STATUS_HISTORY).drop(ID_RANGE_COLUMN)


def member_upsert_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store the members, merge the change log into them, and return the merged table."""
    return upsert_members(
        Tables.from_folder(spark, folder), Store.scratch(spark, "members")
    )


def member_status_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the status history built from the full change log."""
    changes = Tables.from_folder(spark, folder)["member_changes"]
    return update_status_history(changes, Store.scratch(spark, "status-history"))
