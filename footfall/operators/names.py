"""Locale-aware sorting of names."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, collate, lit

from footfall.operators.frames import single_row_df


def name_sort_keys(
    spark: SparkSession, name_col: str, locale: str | None
) -> list[Column]:
    """Return sort keys that order ``name_col`` by the locale's Unicode collation, then by code point, nulls last.

    Example locales are ``zh`` (pinyin), ``sv`` and ``zh_Hant_TWN``. Without a locale, names sort by code point only.
    The collation affects only sorting, so names that collate as equal remain distinct grouping and join keys.
    """
    if locale is None:
        return [asc_nulls_last(name_col)]
    try:
        single_row_df(spark).select(collate(lit(""), locale))
    except Py4JJavaError as error:
        raise ValueError(
            f"unknown locale {locale!r}; Spark's collations() lists the known ones"
        ) from error
    return [collate(name_col, locale).asc_nulls_last(), asc_nulls_last(name_col)]


def sort_by_name(
    df: DataFrame, name_col: str, locale: str | None, *tiebreakers: Column | str
) -> DataFrame:
    """Sort ``df`` by ``name_sort_keys``, then by ``tiebreakers``."""
    return df.orderBy(*name_sort_keys(df.sparkSession, name_col, locale), *tiebreakers)
