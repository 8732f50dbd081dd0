"""Co-occurrence counts and pairwise comparisons of shops, malls or categories."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
)

from footfall.functions.dates import wall_clock_micros
from footfall.functions.measures import total
from footfall.operators.kernels import count_shared_owners
from footfall.sinks.scratch import materialize


def count_common_owners(
    holdings: DataFrame,
    owner_col: str,
    item_col: str,
    time_col: str | None = None,
    at_least: int = 1,
    rows_per_slab: int = 500_000,
    items_per_tile: int = 1024,
) -> DataFrame:
    """Count the owners shared by each pair ``item_a < item_b``, keeping pairs with ``n_common >= at_least``.

    ``holdings`` has one row per owner and item, and should be materialized because it is read twice. With
    ``time_col``, ``n_first_at_a`` counts the shared owners whose timestamp is strictly earlier for ``item_a``.

    Per-owner pairs are never exploded into rows. The counts come from a block multiplication of the sparse
    owner-by-item matrix with its transpose, hash-partitioned by owner (``slab``) and by item (``tile``). Each block
    has a bounded size, and only its partial counts are shuffled.
    """
    # Items below the threshold cannot be in a qualifying pair. Pruning them also removes any long tail of spurious ids.
    eligible_items = materialize(
        holdings.groupBy(item_col).count().filter(col("count") >= at_least)
    )
    n_rows, n_items = eligible_items.agg(total("count"), count("*")).first()
    n_slabs = max(
        holdings.sparkSession.sparkContext.defaultParallelism,
        ceil(n_rows / rows_per_slab),
    )
    n_tiles = max(1, ceil(n_items / items_per_tile))
    entries = holdings.join(eligible_items, item_col, "left_semi").select(
        col(owner_col).alias("owner"),
        col(item_col).alias("item"),
        *([wall_clock_micros(time_col).alias("since")] if time_col else []),
        pmod(F.hash(owner_col), lit(n_slabs)).alias("slab"),
        pmod(F.hash(item_col), lit(n_tiles)).alias("tile"),
    )
    # Replicate each entry for every tile in which its owner has an item.
    owner_tiles = (
        collect_set("tile").over(Window.partitionBy("slab", "owner"))
        if n_tiles > 1
        else array("tile")
    )
    count_cols = ["n_common", "n_first_at_a"] if time_col else ["n_common"]
    return (
        entries.repartitionById(n_slabs, "slab")
        .withColumn("partner", owner_tiles)
        .withColumn("partner", explode("partner"))
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
            }
        )
        .drop("partner")
        .groupBy("slab", "low_tile", "high_tile")
        .applyInArrow(
            count_shared_owners,
            "item_a long, item_b long, n_common long, n_first_at_a long",
        )
        .groupBy("item_a", "item_b")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter(col("n_common") >= at_least)
    )


def build_pairwise_comparison(summary: DataFrame, key: str) -> DataFrame:
    """Pair each row of ``summary`` with every row that has a greater ``key``, suffixing columns ``_a`` and ``_b``.

    The output is quadratic, so use this only with one row per mall or category, for reports that need every pair.
    """
    key_window = Window.orderBy(key)
    numbered = summary.withColumn("_number", row_number().over(key_window))
    preceding_numbers = explode(sequence(lit(0), col("_number") - 1)).alias("_number")
    left = numbered.select(
        "_number", *[col(name).alias(f"{name}_a") for name in summary.columns]
    )
    right = numbered.select(
        preceding_numbers, *[col(name).alias(f"{name}_b") for name in summary.columns]
    )
    return left.join(right, "_number").drop("_number")
