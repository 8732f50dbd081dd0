"""Selective joins that use a Bloom filter to keep most non-matching rows out of the shuffle.

Spark injects runtime Bloom filters only into some inner and semi joins. This module also supports left and anti
joins: rows that definitely have no match bypass the join, at the cost of an extra scan.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from footfall.operators.frames import estimate_size_bytes

MAX_FILTER_BYTES = 32 * 2**20

# Each key sets four bits of one 64-bit word. The false positive rate is 1/200 at normal load and 1/6 at maximum load.
_BITS_SET_PER_KEY = 4
_USUAL_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16

_KEEPS_UNMATCHED = {"inner": False, "left_semi": False, "left": True, "left_anti": True}


def bloom_filtered_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    max_bytes: int = MAX_FILTER_BYTES,
    screen_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` with Bloom pre-filtering, for an inner, left, semi or anti join.

    The plan depends on the size of ``right``. If Spark can broadcast it, there is no shuffle to reduce. Otherwise it
    is scanned twice more to build a filter of at most ``max_bytes``. If it has too many keys for that, all of
    ``left`` is shuffled. The filter has no false negatives and the join resolves false positives, so results are exact.
    Use ``screen_by`` to build the filter on a subset of the join keys when the others are expensive to compute.
    """
    keys = right.select(*(screen_by or on))
    keeps_unmatched = _KEEPS_UNMATCHED[how]
    # Key types must match, because equal numbers of different types hash differently.
    use_filter = keys.dtypes == left.select(
        *keys.columns
    ).dtypes and not _will_be_broadcast(right)
    may_match = build_bloom_filter(keys, max_bytes) if use_filter else None
    if may_match is None:
        return left.join(right, list(on), how)
    joined = left.filter(may_match).join(right, list(on), how)
    return (
        joined.unionByName(left.filter(~may_match), allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )


def build_bloom_filter(
    keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Column | None:
    """Build a never-null predicate that matches every null-free row of ``keys``, with few false positives.

    Return ``None`` if there are too many keys for a filter of ``max_bytes``.
    """
    n_keys = keys.count()
    n_words = min(n_keys // _USUAL_KEYS_PER_WORD + 1, max_bytes // 8)
    if n_keys >= n_words * _MOST_KEYS_PER_WORD:
        return None
    key_hash = xxhash64(*keys.columns)
    word_index = (shiftrightunsigned(key_hash, 6 * _BITS_SET_PER_KEY) % n_words).cast(
        "int"
    )
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    nonzero_words = (
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    # A scalar subquery sends the filter to tasks like a literal, without inlining it in every copy of the plan.
    filter_df = keys.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, n_words], words)})
    )
    keys_not_null = reduce(
        operator.and_, [col(name).isNotNull() for name in keys.columns]
    )
    return keys_not_null & (
        get(filter_df.scalar(), word_index).bitwiseAND(mask) == mask
    )


def _will_be_broadcast(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
