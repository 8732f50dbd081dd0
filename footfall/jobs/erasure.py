"""Erase deleted members, keeping their sales, points and coupons as anonymised rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    when,
)

from footfall.functions.measures import total
from footfall.functions.predicates import is_deletion
from footfall.operators.frames import (
    column_named,
    collect_distinct_values,
    single_row_df,
    union_by_name,
)
from footfall.operators.members import get_latest_changes
from footfall.session import run_concurrently
from footfall.sinks.archive import Shelf
from footfall.sinks.scratch import staged
from footfall.sinks.store import Dataset
from footfall.sources.tables import Tables

log = logging.getLogger(__name__)

# These tables describe the members themselves, so matching rows are deleted.
TABLES_TO_DELETE_FROM = ("members", "member_changes")
# In the other tables, only columns that could identify a member are set to null.
COLUMNS_TO_NULLIFY = {
    "shop_sales": ("member_id", "remark"),
    "point_issues": ("member_id",),
    "coupons": ("member_id",),
}
TABLES = (*TABLES_TO_DELETE_FROM, *COLUMNS_TO_NULLIFY)


def erase_members(tables: Tables, shelf: Shelf) -> DataFrame:
    """Publish copies of the tables that reference members, erasing members whose latest change is a deletion.

    The copies preserve all columns and duplicate rows. They are read back to verify that no erased ids remain, then
    published atomically. The source tables are not modified. Returns summary counts for each copy.

    Copies from earlier runs in the same folder may still contain members who have since been deleted. They are logged
    and listed by ``find_copies_to_expire`` but not removed. Erasure is complete only once they are deleted.
    """
    tables.check(TABLES)
    deleted_ids = (
        get_latest_changes(tables["member_changes"])
        .filter(is_deletion())
        .select("member_id")
    )
    with staged(deleted_ids) as erased_ids, shelf.revise(
        to_expire=_find_revisions_with_erased_ids(erased_ids, shelf)
    ) as revision:
        run_concurrently(
            tables.spark,
            lambda name: revision.replace(
                Dataset(name), _erase_from_table(tables, name, erased_ids)
            ),
            TABLES,
        )
        remaining_ids = union_by_name(
            revision.read(Dataset(name)).select("member_id") for name in TABLES
        ).distinct()
        if n_leaked := erased_ids.join(remaining_ids, "member_id", "left_semi").count():
            raise RuntimeError(
                f"{n_leaked} erased members are still in the copies, which were therefore not published"
            )
    if stale_copies := find_copies_to_expire(shelf):
        log.warning(
            "Expire these older copies, in which erased members may still be read: %s",
            ", ".join(stale_copies),
        )
    return _summarize_erasure(tables, shelf)


def find_copies_to_expire(shelf: Shelf) -> list[str]:
    """Return the existing folders from earlier runs that may contain members erased by the latest run."""
    folders = (shelf.root / name for name in shelf.notes.get("to_expire", []))
    return [folder.path for folder in folders if folder.exists()]


def _find_revisions_with_erased_ids(erased_ids: DataFrame, shelf: Shelf) -> list[str]:
    """Return revisions that contain an erased id, plus uncommitted revisions, whose files may be unreadable."""
    uncommitted_revisions, committed_paths = [], []
    for revision in shelf.root.names("revision="):
        folders = [
            folder.path
            for name in TABLES
            if (folder := shelf.root / revision / f"dataset={name}").exists()
        ]
        if shelf.manifest(int(revision.removeprefix("revision="))).exists():
            committed_paths += folders
        elif folders:
            uncommitted_revisions.append(revision)
    if not committed_paths:
        return uncommitted_revisions
    ids = (
        shelf.spark.read.schema("member_id long")
        .option("recursiveFileLookup", True)
        .parquet(*committed_paths)
    )
    revision_col = regexp_extract(
        "_metadata.file_path", ".*/(revision=[0-9]+)/", 1
    ).alias("revision")
    matches = (
        ids.select("member_id", revision_col)
        .distinct()
        .join(erased_ids, "member_id", "left_semi")
    )
    return sorted(
        [*uncommitted_revisions, *collect_distinct_values(matches, "revision")]
    )


def _erase_from_table(tables: Tables, name: str, erased_ids: DataFrame) -> DataFrame:
    df = tables[name]
    is_retained = col("_erased").isNull()
    flagged = df.join(erased_ids.withColumn("_erased", lit(True)), "member_id", "left")
    if name in TABLES_TO_DELETE_FROM:
        flagged = flagged.filter(is_retained)
    pii_columns = [
        column for column in COLUMNS_TO_NULLIFY.get(name, ()) if column in df.columns
    ]
    cleaned = flagged.withColumns(
        {column: when(is_retained, col(column)) for column in pii_columns}
    )
    return cleaned.select(*map(column_named, df.columns))


def _summarize_erasure(sources: Tables, shelf: Shelf) -> DataFrame:
    """Return counts per table, deriving removed and anonymised rows from the difference between source and copy."""
    dfs = [
        single_row_df(shelf.spark).select(
            explode(lit(list(TABLES))).alias("table_name")
        )
    ]
    for name in TABLES:
        for counter, df in (
            ("in_source", sources[name]),
            ("in_copy", shelf.read(Dataset(name))),
        ):
            dfs.append(
                df.select(
                    lit(name).alias("table_name"), "member_id", lit(1).alias(counter)
                )
            )
    counts = [count(counter).alias(counter) for counter in ("in_source", "in_copy")]
    member_counts = union_by_name(dfs).groupBy("table_name", "member_id").agg(*counts)
    is_anonymous = col("member_id").isNull()
    return member_counts.groupBy("table_name").agg(
        total("in_copy").alias("n_rows"),
        count_if(~is_anonymous & (col("in_copy") > 0)).alias("n_members"),
        total("in_copy", is_anonymous).alias("n_anonymous"),
        total(col("in_source") - col("in_copy")).alias("n_removed"),
        total(col("in_copy") - col("in_source"), is_anonymous).alias("n_anonymised"),
    )


def member_erasure_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five tables with deleted members erased, and return summary counts for the copies."""
    return erase_members(
        Tables.from_folder(spark, folder), Shelf.scratch(spark, "erased")
    )
