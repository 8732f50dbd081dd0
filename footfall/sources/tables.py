"""Access to the programme's tables by name, with reads optimized for their storage layout."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import before, month_overlaps, in_period
from footfall.operators.frames import union_by_name
from footfall.periods import Period
from footfall.session import run_concurrently
from footfall.sources.schemas import (
    SALE_KEYS,
    SCHEMAS,
    TIME_COLUMNS,
    SchemaError,
    enforce_schema,
)

# The partition column of a table that is partitioned by month. It holds the first day of each row's month.
MONTH_COLUMNS = {
    name: f"{time_column}_month" for name, time_column in TIME_COLUMNS.items()
}


class Tables:
    """The input of every plan and job: ``tables["shop_sales"]`` is a lazy, schema-validated DataFrame.

    Tables are loaded on first use, so a source only has to provide those that a job reads. Plans are independent of
    the storage layout. They filter by time through ``during``, ``before`` or ``around``, which prune monthly
    partitions, and join on the sale id inside ``per_sale``, which preserves the stored bucketing.

    Attributes:
        whole_files: The tables known to be direct, unfiltered scans of their files.
        bucketed: Whether sales, point issues and coupons are co-bucketed by sale id, with no heavy skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        whole_files: Collection[str] = (),
        parts: Sequence[Tables] = (),
        bucketed: bool = False,
    ):
        self.spark = spark
        self.whole_files = frozenset(whole_files)
        self.bucketed = bucketed
        self._open_table = load_table
        self._parts = parts
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Read tables from ``<folder>/<name>.parquet``, each either a single file or a folder of files."""
        return cls(
            spark,
            lambda name: spark.read.parquet(f"{folder}/{name}.parquet"),
            whole_files=SCHEMAS,
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dataframes: Mapping[str, DataFrame]
    ) -> Tables:
        """Wrap existing DataFrames, for example from a catalog or another file format."""
        return cls(spark, dataframes.__getitem__)

    @classmethod
    def from_parts(cls, *parts: Tables) -> Tables:
        """Combine shards that each hold a subset of the sales with their point issues and coupons.

        All other tables are assumed to be identical across ``parts``.
        """

        def union_parts(name: str) -> DataFrame:
            return union_by_name(
                part._stored(name)
                for part in (parts if name in SALE_KEYS else parts[:1])
            )

        return cls(parts[0].spark, union_parts, parts=parts)

    def __getitem__(self, name: str) -> DataFrame:
        return self.around(name)

    def during(self, name: str, period: Period) -> DataFrame:
        """Return the rows whose event time is within ``period``."""
        return self.around(name, period).filter(in_period(TIME_COLUMNS[name], period))

    def before(self, name: str, cutoff_date: date) -> DataFrame:
        """Return the rows whose event time is before the start of ``cutoff_date``."""
        return self.around(name, Period(date.min, cutoff_date)).filter(
            before(TIME_COLUMNS[name], cutoff_date)
        )

    def around(self, name: str, *periods: Period) -> DataFrame:
        """Read the table, pruning partitions outside ``periods`` if given. Callers apply their own row filter."""
        df = self._stored(name)
        month_column = MONTH_COLUMNS.get(name)
        if (month_column, "date") not in df.dtypes:
            return df
        if periods:
            df = df.filter(
                reduce(
                    operator.or_,
                    [month_overlaps(month_column, period) for period in periods],
                )
            )
        return df.drop(month_column)

    def per_sale(self, transform: Callable[[Tables], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each shard and union the results.

        It must only combine sales, point issues and coupons that have the same sale id.
        """
        return union_by_name(map(transform, self._parts or [self]))

    def check(self, names: Iterable[str]) -> None:
        """Validate the named tables eagerly, so that a bad schema fails the job before it writes anything."""
        run_concurrently(
            self.spark,
            self._stored,
            [name for name in names if name not in self._opened],
        )

    def require(self, name: str, column: str) -> None:
        """Raise ``SchemaError`` if the table is missing an otherwise optional column that the job needs."""
        if column not in self[name].columns:
            raise SchemaError(f"table {name}: column {column} is missing")

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, for example by a streaming micro-batch."""

        def load_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self._stored(name)

        sales_unchanged = overrides.keys().isdisjoint(SALE_KEYS)
        parts = [part.replacing(**overrides) for part in self._parts if sales_unchanged]
        return Tables(
            self.spark,
            load_table,
            self.whole_files.difference(overrides),
            parts,
            self.bucketed and sales_unchanged,
        )

    def _stored(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = enforce_schema(self._open_table(name), name)
        return self._opened[name]
