"""String and array column expressions that run entirely in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def split_words(text: Column) -> Column:
    """Split ``text`` into words on whitespace. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE_CHARS}]"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    A plain alias does not guarantee this: the optimizer may inline its expression into a filter or into the lambda of
    an array function, where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements below ``value`` in an ascending array by binary search. Use ``bind`` for both arguments."""
    n_bits = floor(log2(size(sorted_array) + lit(1))).cast("int")

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(acc)

    return aggregate(sequence(n_bits, lit(0), lit(-1)), lit(0), search_step)


def constant_array(
    values: Sequence[int] | Sequence[str], element_type: str = "bigint"
) -> Column:
    """Build a large constant array from a single literal in the query plan. Strings must not contain commas."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
