"""General-purpose helpers for joining, unioning and inspecting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.measures import total


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to ``agg_df``, which was just aggregated by that key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's own
    shuffle. ``agg_df`` would retain the partitioning of its aggregation and prevent that, so it is rebalanced
    first.
    """
    return df.join(agg_df.hint("rebalance"), key, how)


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all of its columns, using null-safe equality."""
    return _null_safe_join(df, keys, "left_semi")


def null_safe_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys``: the complement of ``null_safe_semi_join``."""
    return _null_safe_join(df, keys, "left_anti")


def _null_safe_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    conditions = [col(name).eqNullSafe(col(f"_other_{name}")) for name in keys.columns]
    return df.join(
        keys.toDF(*[f"_other_{name}" for name in keys.columns]), conditions, how
    )


def collect_distinct_values(df: DataFrame, column: Column | str) -> list[str | None]:
    """Collect distinct values to the driver as strings. Only for low-cardinality columns: days, weeks or months."""
    return [
        row[0]
        for row in df.select(column)
        .toDF("value")
        .distinct()
        .selectExpr("string(value)")
        .collect()
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union ``dfs`` and sum all non-key columns by ``keys``. Missing columns contribute nothing to the sums."""
    combined = union_by_name(dfs)
    return combined.groupBy(*keys).agg(
        *[total(name).alias(name) for name in combined.columns if name not in keys]
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without scanning it. It is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting or exploding literals."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted because source column names may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
