"""Forecast daily purchase counts per mall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    greatest,
    lit,
    when,
)

from footfall.functions.dates import to_local_date
from footfall.functions.measures import safe_divide
from footfall.operators.sales import SOLD_AT, deduplicate_sales, filter_purchases
from footfall.operators.series import fill_gaps
from footfall.operators.shops import join_malls
from footfall.periods import Period
from footfall.presets import ALL_WEEKS
from footfall.sources.tables import Tables

BASELINE_DAYS = 28

# Purchase count at which a mall's own weekday seasonality gets the same weight as the pooled all-mall estimate.
_POOLED_PATTERN_WEIGHT = 1000

# The slope is halved when the training days have this standard deviation, and shrinks rapidly towards zero below it.
_TREND_SHRINKAGE_DAYS = 14


def mall_traffic_forecast(
    tables: Tables, period: Period, half_life_days: float = 56
) -> DataFrame:
    """Return the daily ``forecast``, ``baseline`` and ``actual`` over the period for each mall with earlier sales.

    The forecast is a linear trend multiplied by a weekday factor. The trend is fitted to the mall's daily counts by
    weighted least squares, with weights halving every ``half_life_days``. The baseline is the prior four-week mean.

    Purchases are aggregated first, so all window functions run over one row per mall and day.
    """
    purchases = join_malls(
        filter_purchases(tables.before("shop_sales", period.end)), tables
    )
    counts = (
        deduplicate_sales(purchases, "mall_id", to_local_date(SOLD_AT).alias("mydate"))
        .groupBy("mall_id", "mydate")
        .count()
    )
    series = fill_gaps(
        counts.withColumnRenamed("count", "actual"),
        ["mall_id"],
        "mydate",
        last=period.last_day,
    )
    # Days are offsets from the period start. To avoid leakage, only the counts in "seen" may be used for training.
    day_offset = datediff("mydate", lit(period.start))
    daily_df = series.withColumns(
        {"day": day_offset, "seen": when(day_offset < 0, col("actual"))}
    )

    recent_count = when(col("day") >= -BASELINE_DAYS, col("seen"))
    return (
        _with_trend_line(_with_weekday_factor(daily_df), half_life_days)
        .withColumn("forecast", greatest(col("line") * col("factor"), lit(0.0)))
        .withColumn(
            "baseline",
            F.sum(recent_count).over(Window.partitionBy("mall_id")) / BASELINE_DAYS,
        )
        .filter((col("day") >= 0) & col("baseline").isNotNull())
        .select("mall_id", "mydate", "forecast", "baseline", "actual")
    )


def _with_weekday_factor(daily_df: DataFrame) -> DataFrame:
    """Add ``factor``: the mall's weekday seasonality, shrunk towards the all-mall estimate where data is sparse."""
    mall_mean = when(col("day") < 0, avg("seen").over(Window.partitionBy("mall_id")))
    pooled_window = Window.partitionBy("weekday")
    mall_window = Window.partitionBy("weekday", "mall_id")
    pooled = coalesce(
        safe_divide(
            F.sum("seen").over(pooled_window), F.sum("usual").over(pooled_window)
        ),
        lit(1.0),
    )
    observed = (
        coalesce(F.sum("seen").over(mall_window), lit(0))
        + _POOLED_PATTERN_WEIGHT * pooled
    )
    expected = (
        coalesce(F.sum("usual").over(mall_window), lit(0)) + _POOLED_PATTERN_WEIGHT
    )
    with_weekday = daily_df.withColumns(
        {"weekday": dayofweek("mydate"), "usual": mall_mean}
    )
    return with_weekday.withColumn("factor", observed / expected)


def _with_trend_line(daily_df: DataFrame, half_life_days: float) -> DataFrame:
    """Add ``line``: the weighted least-squares trend of the mall's deseasonalised counts."""
    mall_window = Window.partitionBy("mall_id")
    x = col("day").cast("double")
    y = safe_divide("seen", "factor")
    weight = when(x < 0, F.pow(lit(2.0), x / half_life_days) * col("factor"))
    means = {
        f"mean_{name}": safe_divide(
            F.sum(weight * value).over(mall_window), F.sum(weight).over(mall_window)
        )
        for name, value in {"x": x, "y": y, "xx": x * x, "xy": x * y}.items()
    }
    mean_x, mean_y, mean_xx, mean_xy = map(col, means)
    slope = (mean_xy - mean_x * mean_y) / (
        mean_xx - mean_x * mean_x + _TREND_SHRINKAGE_DAYS**2
    )
    return daily_df.withColumns(means).withColumn("line", mean_y + slope * (x - mean_x))


def mall_traffic_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last two weeks of sales."""
    return mall_traffic_forecast(
        Tables.from_folder(spark, folder), Period.ending(ALL_WEEKS.end, 14)
    )
