"""Level-wise frequent itemset mining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
)

from footfall.operators.frames import skew_aware_join, union_by_name
from footfall.operators.pairs import count_common_owners
from footfall.sinks.scratch import Passes, materialize


def find_frequent_itemsets(baskets: DataFrame, needed: int) -> DataFrame:
    """Return every set of two or more ``items`` found in at least ``needed`` baskets, with its support ``n_baskets``.

    ``baskets`` has a ``basket`` id and a sorted array of distinct ``items``, and should be materialized.

    Each search branch represents the baskets containing the itemset ``prefix``, and lists the later items that are
    candidate extensions in ``options``. Each iteration prunes infrequent candidates, extends the prefix with the rest,
    merges identical branches and counts support. This is the FP-growth search, run on rows that Spark can spill and
    distribute. MLlib instead keeps a tree in a single task's memory, which grows with the number of baskets.
    """
    baskets = baskets.filter(array_size("items") > 1)
    basket_items = baskets.select("basket", explode("items").alias("item"))
    pairs = count_common_owners(basket_items, "basket", "item", at_least=needed)
    candidates = pairs.select(array("item_a"), "item_b", "n_common").toDF(
        "prefix", "item", "n_baskets"
    )
    roots = baskets.select(array().cast("array<long>"), "items", lit(1)).toDF(
        "prefix", "options", "n_baskets"
    )
    branches = _extend_prefixes(roots)
    support = F.sum("n_baskets").alias("n_baskets")
    itemsets_by_size, passes = [], Passes()
    while True:
        frequent = materialize(candidates.filter(col("n_baskets") >= needed))
        itemsets_by_size.append(frequent)
        extensions = frequent.groupBy("prefix").agg(
            collect_list("item").alias("frequent_options")
        )
        extensions = extensions.filter(array_size("frequent_options") > 1)
        if extensions.isEmpty():
            return union_by_name(itemsets_by_size).select(
                array_append("prefix", col("item")).alias("items"), "n_baskets"
            )
        frequent_options = sort_array(array_intersect("options", "frequent_options"))
        extendable = branches.filter(array_size("options") > 1)
        pruned = skew_aware_join(extendable, extensions, "prefix", "inner").withColumn(
            "options", frequent_options
        )
        branches = passes.store(
            _extend_prefixes(pruned).groupBy("prefix", "options").agg(support)
        )
        candidates = (
            branches.withColumn("item", explode("options"))
            .groupBy("prefix", "item")
            .agg(support)
        )


def _extend_prefixes(branches: DataFrame) -> DataFrame:
    """Extend each prefix with every candidate except the last, keeping the subsequent candidates as ``options``."""
    n_remaining = array_size("options") - col("position") - 1
    return (
        branches.select(
            "prefix",
            "options",
            "n_baskets",
            posexplode("options").alias("position", "item"),
        )
        .filter(n_remaining > 0)
        .select(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("options", col("position") + 2, n_remaining).alias("options"),
            "n_baskets",
        )
    )
