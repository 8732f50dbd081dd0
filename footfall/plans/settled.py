"""Settled spend: pre-aggregated totals per shop and member up to a cutoff date, used in place of the raw sales.

A sale is *settled* if it was both made and posted before the cutoff. Duplicate rows share both timestamps, so they
settle together, and every sale is either counted once in the totals or left in the raw rows that a report reads.

Member freezes, contracts and shop exclusions are applied at report time, so they apply retroactively to all history.
Only the correction rules are applied during aggregation, because they depend on each sale's timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from footfall.functions.dates import before
from footfall.functions.measures import total, total_amount
from footfall.functions.predicates import is_corrected
from footfall.operators.sales import (
    PAID_AMOUNT,
    SOLD_AT,
    deduplicate_sales,
    filter_purchases,
)
from footfall.periods import Period
from footfall.rules import Correction, Rules
from footfall.sources.tables import Tables

POSTED_AT = "posted_datetime"


@dataclass(frozen=True)
class SettledSpend:
    """Output of ``aggregate_settled_spend`` for all history before ``until``.

    ``totals`` may contain multiple rows per shop and member.
    """

    totals: DataFrame
    until: date
    corrections: Sequence[Correction]

    def check(self, period: Period, rules: Rules) -> None:
        """Raise ``ValueError`` if the totals extend past the period start or use different correction rules."""
        if self.until > period.start:
            raise ValueError(
                f"cannot report on {period}: the spend is already settled up to {self.until}"
            )
        if set(self.corrections) != set(rules.corrections):
            raise ValueError(
                "the spend was settled under other correction rules; start a new ledger"
            )


def is_unsettled(cutoff: date) -> Column:
    """Return whether a sale was made or posted on or after ``cutoff``. A null posting time counts as the sale time."""
    return (
        lit(True)
        if cutoff == date.min
        else ~before(SOLD_AT, cutoff) | ~before(POSTED_AT, cutoff)
    )


def aggregate_settled_spend(
    tables: Tables, since: date, until: date, rules: Rules
) -> DataFrame:
    """Aggregate deduplicated purchases that settled between ``since`` and ``until``, by shop and member.

    ``amount`` and ``transactions`` cover all of these purchases. ``corrected_amount`` and ``corrected_transactions``
    cover only those that would still count if the member were frozen.
    """
    is_posted = col(POSTED_AT).isNull() | before(POSTED_AT, until)

    def get_newly_settled_sales(subset: Tables) -> DataFrame:
        purchases = filter_purchases(
            subset.before("shop_sales", until), having=["shop_id"]
        ).filter(is_posted & is_unsettled(since))
        return deduplicate_sales(
            purchases,
            "shop_id",
            "member_id",
            PAID_AMOUNT,
            is_corrected(rules).alias("corrected"),
        )

    grouped_sales = tables.per_sale(get_newly_settled_sales).groupBy(
        "shop_id", "member_id"
    )
    return grouped_sales.agg(
        total_amount(PAID_AMOUNT).alias("amount"),
        count("*").alias("transactions"),
        total_amount(PAID_AMOUNT, col("corrected")).alias("corrected_amount"),
        total(lit(1), col("corrected")).alias("corrected_transactions"),
    )
