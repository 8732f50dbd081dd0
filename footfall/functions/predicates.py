"""Column predicates for the business rules used to filter rows."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from footfall.functions.dates import in_period
from footfall.rules import Rules


def holds(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return coalesce(condition, lit(False))


def is_frozen() -> Column:
    """Whether a card is frozen (non-zero status). A null status yields null, which a filter treats as not frozen."""
    return col("status") != 0


def is_deletion() -> Column:
    """Whether a change log row is a member deletion."""
    return col("change_type") == "D"


def is_frozen_after_change() -> Column:
    """Whether a member is frozen after a change log row is applied. Never null."""
    return holds(~is_deletion() & is_frozen())


def is_invoiced() -> Column:
    """Whether the invoice amount is positive. Reports exclude refunds and zero invoices instead of netting them."""
    return col("invoice_original_amount") > 0


def is_purchase() -> Column:
    """Whether a sale is invoiced and has a transaction timestamp."""
    return is_invoiced() & col("transaction_datetime").isNotNull()


def is_non_shop(rules: Rules) -> Column:
    """Whether ``shop_id`` is a service desk or test till."""
    return col("shop_id").isin(*rules.non_shops)


def is_real_mall() -> Column:
    """Whether a site is a mall, rather than an online shop or an office."""
    return col("is_mall") == 1


def is_corrected(rules: Rules) -> Column:
    """Whether a sale matches the shop and period of any correction rule."""
    matches = [
        (col("shop_id") == correction.shop_id)
        & in_period("transaction_datetime", correction.period)
        for correction in rules.corrections
    ]
    return reduce(operator.or_, matches, lit(False))
