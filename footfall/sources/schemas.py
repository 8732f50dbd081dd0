"""Declared schemas of the input tables, and the validation applied to every table on load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, raise_error, when
from pyspark.sql.types import (
    ByteType,
    CharType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

_ID_TYPE = _POINTS = LongType()
_CODE_TYPE = IntegerType()
_TEXT_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()
AMOUNT_TYPE = DecimalType(18, 4)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "members": _schema(
        member_id=_ID_TYPE,
        member_source=_TEXT_TYPE,
        status=_CODE_TYPE,
        created_datetime=_TIMESTAMP_TYPE,
    ),
    "shop_sales": _schema(
        sales_id=_ID_TYPE,
        shop_id=_ID_TYPE,
        member_id=_ID_TYPE,
        transaction_datetime=_TIMESTAMP_TYPE,
        invoice_original_amount=AMOUNT_TYPE,
        sales_settlement_amount=AMOUNT_TYPE,
        posted_datetime=_TIMESTAMP_TYPE,
        remark=_TEXT_TYPE,
    ),
    "point_issues": _schema(
        sales_id=_ID_TYPE,
        member_id=_ID_TYPE,
        point=_POINTS,
        created_datetime=_TIMESTAMP_TYPE,
    ),
    "coupons": _schema(
        coupon_id=_ID_TYPE,
        member_id=_ID_TYPE,
        point_cost=_POINTS,
        issue_datetime=_TIMESTAMP_TYPE,
        redeem_sales_id=_ID_TYPE,
        coupon_redeem_datetime=_TIMESTAMP_TYPE,
    ),
    "member_changes": _schema(
        change_id=_ID_TYPE,
        member_id=_ID_TYPE,
        change_type=_TEXT_TYPE,
        member_source=_TEXT_TYPE,
        status=_CODE_TYPE,
        created_text=_TEXT_TYPE,
        changed_datetime=_TIMESTAMP_TYPE,
    ),
    "till_lines": _schema(
        line_id=_ID_TYPE, received_datetime=_TIMESTAMP_TYPE, raw_line=_TEXT_TYPE
    ),
    "shops": _schema(
        shop_id=_ID_TYPE,
        shop_code=_TEXT_TYPE,
        name_sc=_TEXT_TYPE,
        mall_id=_ID_TYPE,
        category_id=_ID_TYPE,
    ),
    "malls": _schema(mall_id=_ID_TYPE, name_sc=_TEXT_TYPE, is_mall=_CODE_TYPE),
    "shop_categories": _schema(category_id=_ID_TYPE, name_sc=_TEXT_TYPE),
    "contracts": _schema(
        contract_id=_ID_TYPE, contract_type=_CODE_TYPE, status=_CODE_TYPE
    ),
    "contract_shops": _schema(contract_id=_ID_TYPE, shop_id=_ID_TYPE),
}

# Columns that no report needs, so a source may omit them.
OPTIONAL_COLUMNS = {("shop_sales", "posted_datetime"), ("shop_sales", "remark")}

# Each table's event-time column, used for report filters and optional monthly partitioning.
TIME_COLUMNS = {
    "shop_sales": "transaction_datetime",
    "point_issues": "created_datetime",
    "coupons": "coupon_redeem_datetime",
    "member_changes": "changed_datetime",
    "till_lines": "received_datetime",
}

# The sale id join key of each table whose rows belong to a sale.
SALE_KEYS = {
    "shop_sales": "sales_id",
    "point_issues": "sales_id",
    "coupons": "redeem_sales_id",
}

# The input tables of the member, mall and tenant reports.
REPORT_TABLES = (
    "shop_sales",
    "members",
    "shops",
    "malls",
    "shop_categories",
    "contracts",
    "contract_shops",
    "point_issues",
)

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaError(ValueError):
    """An input table is missing a required column, or has a column whose type could change results."""


class AmountPrecisionError(SchemaError):
    """A table has amounts that would be rounded or overflow when cast. ``counts`` gives the number per column."""

    def __init__(self, table: str, counts: dict[str, int]):
        super().__init__(
            "; ".join(
                _precision_error_message(table, column, count)
                for column, count in counts.items()
            )
        )
        self.counts = counts


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` and cast it to the schema declared for ``name``, keeping any extra columns.

    Narrower types are upcast. Amounts may have any decimal or integer type; if it is wider than the declared type,
    the values are scanned once to verify that the cast is lossless. All other lossy types are rejected, such as
    floating-point amounts, source codes that have lost their leading zeros, or time zone-aware timestamps, whose
    dates would depend on the session time zone.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts, lossy_checks = [], {}, {}
    for field in SCHEMAS[name]:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            if (name, field.name) not in OPTIONAL_COLUMNS:
                errors.append(f"column {field.name} is missing")
        elif _can_cast_losslessly(actual, expected):
            if actual != expected:
                casts[field.name] = col(field.name).cast(expected)
        elif expected == AMOUNT_TYPE and isinstance(actual, (DecimalType, LongType)):
            amount = col(field.name)
            lossy_checks[field.name] = _is_lossy_cast(amount, actual)
            # A stream, or a database that changes after validation, may still deliver a value that does not fit.
            error_expr = raise_error(_precision_error_message(name, field.name, "some"))
            casts[field.name] = when(lossy_checks[field.name], error_expr).otherwise(
                amount.try_cast(AMOUNT_TYPE)
            )
        else:
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {name}: " + "; ".join(errors))
    if lossy_checks and not df.isStreaming:
        counts = df.agg(
            *[count_if(condition) for condition in lossy_checks.values()]
        ).first()
        if any(counts):
            raise AmountPrecisionError(
                name,
                {column: count for column, count in zip(lossy_checks, counts) if count},
            )
    return df.withColumns(casts) if casts else df


def _is_lossy_cast(amount: Column, actual: DataType) -> Column:
    return ~amount.try_cast(AMOUNT_TYPE).try_cast(actual).eqNullSafe(amount)


def _precision_error_message(table: str, column: str, count: int | str) -> str:
    return f"table {table}: column {column} has {count} values that {AMOUNT_TYPE.simpleString()} cannot hold exactly"


def _can_cast_losslessly(actual: DataType, expected: DataType) -> bool:
    """Return whether every value of the actual type can be cast to the expected type without loss."""
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    if isinstance(expected, DecimalType):
        if isinstance(actual, DecimalType):
            integer_digits_fit = (
                actual.precision - actual.scale <= expected.precision - expected.scale
            )
            return integer_digits_fit and actual.scale <= expected.scale
        return isinstance(actual, (ByteType, ShortType, IntegerType))
    return actual == expected or (
        expected == _TEXT_TYPE and isinstance(actual, (CharType, VarcharType))
    )
