"""Tests that a Bloom-filtered join returns the same rows as a regular join, regardless of filter size."""

import pytest
from pyspark.sql.functions import col, count, count_if

from footfall.operators.bloom import build_bloom_filter, bloom_filtered_join
from tests.support.compare import assert_same_rows
from tests.support.plans import NO_BROADCASTS


@pytest.mark.parametrize(
    ("how", "max_bytes", "key_type"),
    [
        *((how, 1000, "long") for how in ("inner", "left", "left_semi", "left_anti")),
        ("left_anti", 64, "long"),
        ("left_anti", 8, "long"),
        ("left_anti", 1000, "int"),
    ],
)
def test_bloom_filtered_join_matches_regular_join(
    spark, configure, how, max_bytes, key_type
):
    configure(NO_BROADCASTS)
    left_df = spark.range(-500, 500).selectExpr(
        "id", "nullif(id % 300, 7) AS key", "string(id % 2) AS part"
    )
    right_df = spark.range(100).selectExpr(
        f"nullif(id * 3 % 250, 9)::{key_type} AS key", "'0' AS part", "id AS value"
    )
    join_keys = ["key", "part"]
    assert_same_rows(
        bloom_filtered_join(left_df, right_df, join_keys, how, max_bytes),
        left_df.join(right_df, join_keys, how),
    )


def test_filter_has_no_false_negatives_few_false_positives_and_bounded_size(spark):
    might_contain = build_bloom_filter(spark.range(20_000))
    match_counts = (
        spark.range(220_000)
        .filter(might_contain)
        .agg(count_if(col("id") < 20_000), count("*"))
        .first()
    )
    assert match_counts[0] == 20_000 and match_counts[1] < 20_000 + 200_000 / 150
    assert build_bloom_filter(spark.range(20_000), max_bytes=8000) is None
    assert spark.range(100).filter(build_bloom_filter(spark.range(0))).count() == 0
