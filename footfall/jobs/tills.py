"""Ingest the lines uploaded by tills: new sales, amendments to earlier sales, and malformed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    max_by,
    min_by,
    split,
    struct,
    trim,
    when,
)

from footfall.functions.dates import month_start
from footfall.functions.parsing import parse_amount, parse_exact_timestamp, parse_id
from footfall.functions.predicates import holds
from footfall.operators.frames import union_by_name
from footfall.operators.sales import (
    INVOICED_AMOUNT,
    PAID_AMOUNT,
    SALE_COLUMNS,
    SOLD_AT,
    deduplicate_sales,
)
from footfall.sinks.ranges import ID_RANGE_COLUMN, IDS_PER_RANGE, IdRanges
from footfall.sinks.scratch import staged
from footfall.sinks.store import Dataset, Revision, Store
from footfall.sources.tables import Tables

# Maps each field of a line to its parser and the reject reason used if parsing fails.
FIELD_PARSERS = {
    "sales_id": (parse_id, "id"),
    "shop_id": (parse_id, "id"),
    "member_id": (parse_id, "id"),
    SOLD_AT: (parse_exact_timestamp, "time"),
    INVOICED_AMOUNT: (parse_amount, "amount"),
    PAID_AMOUNT: (parse_amount, "amount"),
}
NULLABLE_FIELDS = ("member_id", PAID_AMOUNT)

ACCEPTED_LINES = Dataset("accepted_lines", partition_by="received_month")
REJECTED_LINES = Dataset("rejected_lines", partition_by="received_month")

# Each sale records the line that last wrote it, so an older line arriving out of order cannot overwrite it.
SALES = Dataset(
    "sales",
    """sales_id long, shop_id long, member_id long, transaction_datetime timestamp_ntz,
    invoice_original_amount decimal(18,4), sales_settlement_amount decimal(18,4),
    received_datetime timestamp_ntz, line_id long, preloaded boolean, id_range int""",
    key=("sales_id",),
    partition_by=ID_RANGE_COLUMN,
)

# Change log: ``before`` (null for inserts) and ``after`` images of each upserted sale, partitioned by merge revision.
SALE_CHANGES = Dataset("sale_changes", partition_by="merged_in")


def parse_till_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the six sale columns and ``reject_reason``. Rejected lines get the first reason and nulls."""
    fields = col("fields")

    def get_field(position: int) -> Column:
        return trim(get(fields, position))

    parsed_columns = {}
    reason = when(~holds(array_size(fields) == len(FIELD_PARSERS)), "fields")
    for position, (name, (parser, error_code)) in enumerate(FIELD_PARSERS.items()):
        parsed_columns[name] = parser(get_field(position))
        is_null = col(name).isNull()
        reason = reason.when(
            (
                is_null & (get_field(position) != "")
                if name in NULLABLE_FIELDS
                else is_null
            ),
            error_code,
        )
    return (
        lines.select(
            "line_id",
            "received_datetime",
            "raw_line",
            split("raw_line", ",").alias("fields"),
        )
        .withColumns(parsed_columns)
        .withColumn("reject_reason", reason)
        .withColumns({name: when(_is_accepted(), col(name)) for name in FIELD_PARSERS})
        .drop("fields")
    )


def ingest_till_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Append valid lines to the accepted table and quarantine invalid ones, skipping lines already stored.

    Returns all stored lines, both accepted and rejected.
    """
    with staged(parse_till_lines(lines)) as parsed, store.revise() as revision:
        _append_new_lines(
            revision,
            ACCEPTED_LINES,
            parsed.filter(_is_accepted()).drop("raw_line", "reject_reason"),
        )
        _quarantine(revision, parsed)
    stored_lines = store.read(ACCEPTED_LINES).unionByName(
        store.read(REJECTED_LINES), allowMissingColumns=True
    )
    return stored_lines.select("line_id", *SALE_COLUMNS, "reject_reason")


def preload_sales(
    sales: DataFrame, store: Store, ids_per_range: int = IDS_PER_RANGE
) -> None:
    """Initialise the sales table from deduplicated ``sales``, partitioned by id range, unless it already exists."""
    if SALES not in store:
        ranges = IdRanges.fitted(sales, "sales_id", ids_per_range)
        lineage = {
            "received_datetime": lit(None),
            "line_id": lit(None),
            "preloaded": lit(True),
        }
        with store.revise(**ranges.notes) as revision:
            revision.replace(
                SALES,
                ranges.placed(deduplicate_sales(sales, *SALE_COLUMNS[1:])).withColumns(
                    lineage
                ),
            )


def merge_till_lines(lines: DataFrame, store: Store, **notes: object) -> DataFrame:
    """Upsert the latest valid line for each sale into the preloaded table, and quarantine invalid lines.

    Only the id ranges referenced by the lines are read, and only changed sales are written. The same commit logs
    the changes for ``sale_changes_since``. Returns the full table, with the ``origin`` of each sale.
    """
    ranges = IdRanges.of(store)
    version = _version_struct()
    with staged(parse_till_lines(lines)) as parsed, store.revise(**notes) as revision:
        valid = (
            parsed.filter(_is_accepted())
            .drop("raw_line", "reject_reason")
            .withColumn("preloaded", lit(False))
        )
        existing = store.read(
            SALES,
            ranges.touched_by(valid),
            matching=valid.select("sales_id").distinct(),
        )
        changes = (
            union_by_name([existing.withColumn("before", version), valid])
            .groupBy("sales_id")
            .agg(
                F.max(version).alias("after"),
                *[F.max(name).alias(name) for name in ("before", "preloaded")],
            )
            .filter(~col("after.line_id").eqNullSafe(col("before.line_id")))
        )
        logged_changes = revision.append(
            SALE_CHANGES, changes.withColumn("merged_in", lit(revision.number))
        )
        revision.upsert(
            SALES,
            ranges.placed(logged_changes.select("sales_id", "after.*", "preloaded")),
        )
        _quarantine(revision, parsed)
    origin = (
        when(~col("preloaded"), "inserted")
        .when(col("line_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    return store.read(SALES).select(*SALE_COLUMNS, origin.alias("origin"))


def sale_changes_since(store: Store, revision: int) -> DataFrame:
    """Return one row per sale upserted after ``revision``, with its state then (``before``) and now (``after``).

    ``before`` is null for sales inserted since. Only the change log partitions of later merges are read.
    """
    if SALE_CHANGES not in store:
        return store.read(SALES, []).select(
            "sales_id",
            _version_struct().alias("before"),
            _version_struct().alias("after"),
        )
    later_revisions = [
        partition
        for partition in store.partitions(SALE_CHANGES)
        if int(partition) > revision
    ]
    by_sale = store.read(SALE_CHANGES, later_revisions).groupBy("sales_id")
    return by_sale.agg(
        min_by("before", "merged_in").alias("before"),
        max_by("after", "merged_in").alias("after"),
    )


def upsert_till_sales(tables: Tables, store: Store) -> DataFrame:
    """Merge the uploaded lines into the stored sales table, initialising it from the source sales on the first run."""
    preload_sales(tables["shop_sales"], store)
    return merge_till_lines(tables["till_lines"], store)


def _version_struct() -> Column:
    """Build a struct of a sale's values, led by received time and line id so that ``max`` picks the latest version."""
    return struct("received_datetime", "line_id", *SALE_COLUMNS[1:])


def _is_accepted() -> Column:
    return col("reject_reason").isNull()


def _quarantine(revision: Revision, parsed: DataFrame) -> None:
    _append_new_lines(
        revision, REJECTED_LINES, parsed.filter(~_is_accepted()).drop(*SALE_COLUMNS)
    )


def _append_new_lines(revision: Revision, dataset: Dataset, lines: DataFrame) -> None:
    revision.append_new(
        dataset,
        lines.withColumn("received_month", month_start("received_datetime")),
        by=["line_id"],
    )


def till_file_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the uploaded lines, and return both the accepted and the rejected ones."""
    return ingest_till_lines(
        Tables.from_folder(spark, folder)["till_lines"],
        Store.scratch(spark, "till-lines"),
    )


def till_sales_upsert_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales, merge the uploaded lines into them, and return the merged table."""
    return upsert_till_sales(
        Tables.from_folder(spark, folder), Store.scratch(spark, "till-sales")
    )
