"""Impact of member freezes on reported metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, struct, when

from footfall.functions.measures import total_amount
from footfall.functions.predicates import (
    holds,
    is_corrected,
    is_invoiced,
    is_frozen_after_change,
)
from footfall.operators.members import (
    get_latest_changes,
    keep_only_frozen,
    bloom_filter_by_frozen_status,
    with_frozen_flag,
)
from footfall.operators.sales import (
    PAID_AMOUNT,
    SALE_COLUMNS,
    SOLD_AT,
    deduplicate_sales,
    aggregate_by_member,
    filter_purchases,
)
from footfall.operators.sequences import as_of
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sinks.scratch import materialize
from footfall.sources.tables import Tables


def unfrozen_sales(tables: Tables) -> DataFrame:
    """Return invoiced sales over all history, excluding frozen members. Duplicate rows are preserved."""
    return bloom_filter_by_frozen_status(
        tables["shop_sales"].filter(is_invoiced()), tables["members"]
    ).select(*SALE_COLUMNS)


def frozen_purchases(tables: Tables) -> DataFrame:
    """Return the deduplicated purchases of currently frozen members."""
    purchase_rows = bloom_filter_by_frozen_status(
        filter_purchases(tables["shop_sales"]), tables["members"], keep_frozen=True
    )
    return deduplicate_sales(
        purchase_rows, "member_id", "shop_id", SOLD_AT, PAID_AMOUNT
    )


def frozen_member_sales(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the purchases of currently frozen members, as-of joined to the member change log.

    Each row includes the member's latest change at the time of sale, whether the card was frozen after that change,
    and whether a correction rule restores the purchase to the tenant report.
    """
    purchases = materialize(frozen_purchases(tables))
    changes = keep_only_frozen(tables["member_changes"], tables["members"]).select(
        "member_id",
        col("changed_datetime").alias(SOLD_AT),
        struct(
            "changed_datetime", "change_id", is_frozen_after_change().alias("frozen")
        ).alias("change"),
    )
    return as_of(purchases, changes, "member_id", SOLD_AT, "change").select(
        *purchases.columns,
        "change.change_id",
        holds(col("change.frozen")).alias("frozen_at_sale"),
        holds(is_corrected(rules)).alias("readmitted"),
    )


def freeze_restatement(tables: Tables) -> DataFrame:
    """Compute how each shop's lifetime buyers and spend will change once the member change log is applied.

    Only shops with a buyer who is about to be frozen or unfrozen are returned.
    """
    purchases = deduplicate_sales(
        filter_purchases(tables["shop_sales"], having=["shop_id"]),
        "shop_id",
        "member_id",
        PAID_AMOUNT,
    )
    pending_changes = get_latest_changes(tables["member_changes"]).select(
        "member_id", is_frozen_after_change().alias("pending")
    )
    buyers = with_frozen_flag(
        aggregate_by_member(purchases, "shop_id"), tables["members"]
    ).join(pending_changes, "member_id", "left")
    was_frozen = col("frozen")
    will_be_frozen = coalesce("pending", "frozen")
    conditions = {
        "removed": ~was_frozen & will_be_frozen,
        "restored": was_frozen & ~will_be_frozen,
        "after": ~will_be_frozen,
    }
    return (
        buyers.groupBy("shop_id")
        .agg(
            *[
                count(when(condition, col("member_id"))).alias(f"buyers_{name}")
                for name, condition in conditions.items()
            ],
            *[
                total_amount("amount", condition).alias(f"amount_{name}")
                for name, condition in conditions.items()
            ],
        )
        .filter(col("buyers_removed") + col("buyers_restored") > 0)
    )


def frozen_member_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return all purchases of currently frozen members."""
    return frozen_member_sales(Tables.from_folder(spark, folder))


def freeze_restatement_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the impact of pending freezes and unfreezes on each shop's lifetime metrics."""
    return freeze_restatement(Tables.from_folder(spark, folder))
