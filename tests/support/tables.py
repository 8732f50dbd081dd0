"""Helpers for building small test tables from inline rows."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.schemas import SCHEMAS

Rows = Sequence[Sequence]


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write every source table. Those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def append_table_file(folder: Path | str, name: str, rows: Rows) -> None:
    """Atomically append one Parquet file to a table, so a running stream never reads a partial file."""
    target = Path(folder) / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(SCHEMAS[name], rows), target / "_arriving")
    (target / "_arriving").rename(target / f"{uuid.uuid4().hex}.parquet")


def create_df(spark: SparkSession, schema_spec: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema_spec`` is either a DDL string or a source table name."""
    schema = (
        SCHEMAS[schema_spec]
        if schema_spec in SCHEMAS
        else StructType.fromDDL(schema_spec)
    )
    return spark.createDataFrame(_build_arrow_table(schema, rows), schema)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _build_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table. Rows may use ISO strings for timestamps, numbers for decimals, and omit trailing nulls."""
    fields = to_arrow_schema(schema)
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip_longest(fields, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def _coerce_value(value: object, dtype: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return at(value)
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    return value
