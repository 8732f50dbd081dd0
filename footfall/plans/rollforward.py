"""Weekly roll-forward of each shop's lifetime spend, as known on each report date.

Past weeks are never restated. A purchase produces one movement in the week it becomes known, and another each time
its member is subsequently frozen or unfrozen. Balances are running totals of these movements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions.dates import before, week_end_date
from footfall.functions.measures import TOTAL_AMOUNT, total_amount
from footfall.functions.predicates import holds, is_frozen_after_change
from footfall.operators.members import get_frozen_member_ids
from footfall.operators.sales import (
    PAID_AMOUNT,
    SOLD_AT,
    deduplicate_sales,
    filter_purchases,
)
from footfall.operators.series import WEEKLY, fill_gaps, running_total
from footfall.periods import Period
from footfall.presets import ALL_WEEKS
from footfall.sources.tables import Tables

CAUSES = ("week", "late", "released", "frozen")


def lifetime_rollforward(tables: Tables, weeks: Period) -> DataFrame:
    """Compute opening and closing lifetime spend per shop and week, with the four movements that reconcile them.

    A purchase is known once it has been both made and posted, and counts while its member is not frozen.
    ``week_amount`` covers purchases made and known in the same week, and ``late_amount`` covers late-arriving
    purchases from earlier weeks. ``released_amount`` and ``frozen_amount`` cover previously known purchases that
    were restored or removed because their member was unfrozen or frozen.
    """
    tables.require("shop_sales", "posted_datetime")
    purchases = filter_purchases(
        tables.before("shop_sales", weeks.end), having=["shop_id"]
    )
    purchases = purchases.withColumn(
        "known_at", greatest(SOLD_AT, "posted_datetime")
    ).filter(before("known_at", weeks.end))
    known_week = week_end_date("known_at", weeks)
    arrival_type = when(week_end_date(SOLD_AT, weeks) == known_week, "week").otherwise(
        "late"
    )
    arrival_totals = (
        deduplicate_sales(
            purchases,
            "shop_id",
            "member_id",
            known_week.alias("known"),
            arrival_type.alias("arrival"),
            PAID_AMOUNT,
        )
        .groupBy("shop_id", "member_id", "known", "arrival")
        .agg(total_amount(PAID_AMOUNT).alias("amount"))
        .join(_get_status_transitions(tables, weeks), "member_id", "left")
    )
    by_week = (
        arrival_totals.select(
            "shop_id", "amount", inline(_amount_movements(coalesce("turns", array())))
        )
        .groupBy("shop_id", "period_end")
        .agg(
            *[
                total_amount("amount", col("cause") == cause).alias(f"{cause}_amount")
                for cause in CAUSES
            ]
        )
    )
    movement_cols = [f"{cause}_amount" for cause in CAUSES]
    net_change = (sum(map(col, movement_cols[:-1])) - col("frozen_amount")).cast(
        TOTAL_AMOUNT
    )
    closing = running_total(net_change, ["shop_id"], "period_end").cast(TOTAL_AMOUNT)
    opening = (closing - net_change).cast(TOTAL_AMOUNT)
    return (
        fill_gaps(by_week, ["shop_id"], "period_end", WEEKLY, last=weeks.end)
        .select(
            "period_end",
            "shop_id",
            opening.alias("opening_amount"),
            *movement_cols,
            closing.alias("closing_amount"),
        )
        .filter(col("period_end") > weeks.start)
    )


def _get_status_transitions(tables: Tables, weeks: Period) -> DataFrame:
    """Return the report dates on which each member's frozen status changed.

    Transitions alternate between frozen and unfrozen, starting with frozen. Members with no change log entries
    are assumed to have always had their current status.
    """
    changes = tables["member_changes"]
    latest_change = F.max(
        struct(
            "changed_datetime", "change_id", is_frozen_after_change().alias("frozen")
        )
    )
    weekly_status = changes.groupBy(
        "member_id", week_end_date("changed_datetime", weeks).alias("day")
    ).agg(latest_change.alias("last"))
    states = sort_array(
        collect_list(when(col("day") <= weeks.end, struct("day", "last.frozen")))
    )
    transition_dates = F.filter(
        "states", lambda state, i: state.frozen != holds(get("states", i - 1).frozen)
    ).day
    logged_transitions = (
        weekly_status.groupBy("member_id")
        .agg(states.alias("states"))
        .select("member_id", transition_dates.alias("turns"))
    )
    always_frozen = get_frozen_member_ids(tables["members"]).join(
        changes.select("member_id").distinct(), "member_id", "left_anti"
    )
    return logged_transitions.unionByName(
        always_frozen.withColumn("turns", array(lit(weeks.start)))
    )


def _amount_movements(transition_dates: Column) -> Column:
    """Build the array of movements for an amount that became ``known`` on a given report date.

    The arrival movement has a null cause if the member was frozen on that date.
    """

    def build_movement(period_end: Column, cause: Column) -> Column:
        return struct(period_end.alias("period_end"), cause.alias("cause"))

    unfrozen_on_arrival = (
        size(F.filter(transition_dates, lambda day: day <= col("known"))) % 2 == 0
    )
    status_movements = transform(
        transition_dates,
        lambda day, i: build_movement(
            day, when(i % 2 == 0, "frozen").otherwise("released")
        ),
    )
    later_movements = F.filter(
        status_movements, lambda movement: movement.period_end > col("known")
    )
    return array_append(
        later_movements,
        build_movement(col("known"), when(unfrozen_on_arrival, col("arrival"))),
    )


def lifetime_rollforward_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop's weekly lifetime spend roll-forward over the full sales history."""
    return lifetime_rollforward(Tables.from_folder(spark, folder), ALL_WEEKS)
