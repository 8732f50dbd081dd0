"""JDBC source that reads tables directly from the programme's database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from footfall.sources.splitting import build_partition_predicates
from footfall.sources.tables import Tables

# Maps logical table names to their names in the source database.
SOURCE_TABLE_NAMES = {
    "members": "member",
    "shop_sales": "sales",
    "point_issues": "sales_point_issue",
    "coupons": "coupon",
    "shops": "shop",
    "malls": "mall",
    "shop_categories": "category",
    "contracts": "contract",
    "contract_shops": "contract_shop_mapping",
}

# The id column used to range-partition each growing table for parallel reads.
SPLIT_COLUMNS = {
    "members": "member_id",
    "shop_sales": "sales_id",
    "point_issues": "sales_id",
    "coupons": "coupon_id",
    "member_changes": "change_id",
    "till_lines": "line_id",
}


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC connection settings. The URL and properties are never logged or persisted.

    Attributes:
        properties: JDBC properties and Spark JDBC options, such as the user and password.
        names: Maps a logical name, where it differs, to a source table or a parenthesized subquery with an alias.
        connections: The number of id ranges, with roughly equal row counts, read in parallel from a growing table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=SOURCE_TABLE_NAMES.copy)
    connections: int = 16

    def tables(self, spark: SparkSession) -> Tables:
        return Tables(spark, lambda name: self._open(spark, name))

    def _open(self, spark: SparkSession, name: str) -> DataFrame:
        table, predicates = self.names.get(name, name), []
        # Without a fetch size, some JDBC drivers buffer a task's entire result set before returning the first row.
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }

        def run_query(query: str) -> list[Row]:
            return (
                spark.read.format("jdbc")
                .options(url=self.url, query=query, **options)
                .load()
                .collect()
            )

        if name in SPLIT_COLUMNS and self.connections > 1:
            predicates = build_partition_predicates(
                run_query, table, SPLIT_COLUMNS[name], self.connections
            )
        df = spark.read.options(**options).jdbc(
            self.url, table, predicates=predicates or None
        )
        return df.toDF(*[column.lower() for column in df.columns])
