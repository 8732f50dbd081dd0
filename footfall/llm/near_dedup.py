"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Compute a signature for each text and collapse exact duplicates into one representative.
2. Compare each member of an index bucket with the bucket's leader. This connects large groups of near duplicates
   with a linear number of comparisons.
3. Compare bucket members that are still in different components pairwise, so a pair within the index's radius is
   skipped only if it is already connected or provably below the similarity threshold. Buckets with many such
   members, typically pages generated from one template, are first split with an exact prefix filter.

A candidate pair becomes an edge only after its similarity is verified on the full shingle sets, using the actual words.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    sha2,
    struct,
    unhex,
)

from footfall.llm.corpus import read_documents
from footfall.llm.hamming_index import NO_PROBE, HammingIndex
from footfall.llm.prefix_filter import build_prefix_index
from footfall.llm.shingles import confirm, may_be_alike, sign
from footfall.llm.tiles import filter_candidate_buckets
from footfall.operators.bloom import bloom_filtered_join
from footfall.operators.frames import column_named, skew_aware_join
from footfall.operators.graphs import connected_components
from footfall.sinks.scratch import materialize, staged

_SIGNATURE_SCHEMA = "n_shingles long, signature array<smallint>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Each document is represented as its set of ``shingle_words``-word shingles, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least ``min_percent``
    and their signatures are within the index's radius. The default index has 100 symbols and radius 39, which misses
    a pair at exactly 80 percent with probability 4 in a million. Use more chunks or errors for a lower threshold.

    Null texts and texts with no words have no shingles and are never linked. Long texts are not truncated and need
    about 30 times their size in memory. Duplicate rows get identical results. A row with a null ``doc_id`` is assigned
    the component of an exact duplicate that has an id; if there is none, its component is null and the row is kept.
    Different texts with the same id are compared separately, and their components are merged. Other columns are
    ignored. Empty input yields empty output.
    """
    return _assign_components(docs, shingle_words, min_percent, index).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, deduplicated on ``doc_id`` and ``text``.

    The input columns are preserved. Only rows that may be dropped or duplicated are shuffled.
    """
    # Wrapping the id in a struct makes the join key null-safe.
    id_struct = struct(col("doc_id").cast("long").alias("id")).alias("owner")
    join_keys = ["owner", "digest"]
    counts = (
        _assign_components(docs, shingle_words, min_percent, index)
        .groupBy(id_struct, "digest", "kept")
        .count()
    )
    affected = materialize(counts.filter(~col("kept") | (col("count") > 1)))
    keyed = docs.select(
        id_struct, _text_digest(), struct(*map(column_named, docs.columns)).alias("row")
    )
    deduped = bloom_filtered_join(
        keyed, affected, join_keys, "left_anti", screen_by=["owner"]
    )
    if not (duplicates := affected.filter("kept")).isEmpty():
        deduped = deduped.union(
            bloom_filtered_join(
                keyed, duplicates, join_keys, "left_semi", screen_by=["owner"]
            ).dropDuplicates(join_keys)
        )
    return deduped.select("row.*")


def _text_digest() -> Column:
    return unhex(sha2(concat_ws(":", col("text").isNull(), "text"), 256)).alias(
        "digest"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, min_percent: int, index: HammingIndex
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent above 0 and at most 100"
        )
    texts = docs.select(col("doc_id").cast("long"), _text_digest(), "text")
    minhash = partial(sign, length=shingle_words, n_symbols=index.length)
    signatures = materialize(
        texts.mapInArrow(
            partial(minhash, in_full=False),
            f"doc_id long, digest binary, {_SIGNATURE_SCHEMA}",
        )
    )
    eligible = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    representatives = materialize(
        eligible.groupBy("digest", "signature").agg(F.min("doc_id").alias("id"))
    )

    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        candidate_ids = stage(index.ids_with_neighbours(representatives))
        candidate_texts = bloom_filtered_join(
            texts.select(col("doc_id").alias("id"), "text"),
            candidate_ids,
            ["id"],
            "inner",
        )
        candidate_schema = f"id long, text string, n_shared long, {_SIGNATURE_SCHEMA}, parities array<long>"
        candidates = stage(
            candidate_texts.distinct().mapInArrow(
                partial(minhash, in_full=True), candidate_schema
            )
        )
        components = _find_linked_components(
            candidates.filter(col("n_shingles") > 0),
            shingle_words,
            min_percent,
            index,
            stage,
        )

    min_ids = components.groupBy("group").agg(F.min("id").alias("least"))
    by_digest = representatives.select("digest", "id").join(
        skew_aware_join(components, min_ids, "group"), "id", "left"
    )
    assigned = signatures.join(by_digest, "digest", "left").withColumn(
        "component_id", coalesce("least", "id", "doc_id")
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return assigned.select("doc_id", "digest", "n_shingles", "component_id", is_kept)


def _find_linked_components(
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
    index: HammingIndex,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Given ``texts`` with signatures, return each linked ``id`` and its component's representative id as ``group``."""

    def merge_components(pairs: DataFrame, *existing: DataFrame) -> DataFrame:
        edges = _confirmed(pairs, texts, shingle_words, min_percent)
        return connected_components(edges.union(*existing) if existing else edges).toDF(
            "id", "group"
        )

    followers = stage(index.followers(texts))
    leader_pairs = stage(index.pairs_with_leaders(followers, texts))
    components = merge_components(leader_pairs)

    members = stage(
        filter_candidate_buckets(
            _with_group(followers, components).withColumn("passive", lit(False))
        )
    )
    hot_bucket_members = members.filter(col("n_active") > index.crowd_size).select("id")
    if not hot_bucket_members.isEmpty():
        hot_bucket_texts = stage(
            texts.select("id", "text", "n_shingles").join(
                hot_bucket_members.distinct(), "id", "left_semi"
            )
        )
        rebucketed = build_prefix_index(hot_bucket_texts, shingle_words, min_percent)
        rebucketed = stage(
            _with_group(rebucketed, components).withColumn(
                "probe", lit(NO_PROBE).cast("short")
            )
        )
        members = members.filter(col("n_active") <= index.crowd_size).unionByName(
            filter_candidate_buckets(rebucketed)
        )
    candidate_pairs = index.pairs_across_groups(
        members, texts, partial(may_be_alike, min_percent=min_percent)
    ).distinct()
    pending = stage(
        candidate_pairs.join(
            leader_pairs.select(least(*"ab"), greatest(*"ab")).toDF(*"ab"),
            [*"ab"],
            "left_anti",
        )
    )

    # When pairs outnumber texts, a few edges make most pairs redundant, so verify each text's nearest neighbour first.
    n_texts = texts.count()
    n_pending = pending.count()
    n_previous = inf
    while n_texts < n_pending < 0.75 * n_previous:
        endpoints = pending.select(
            explode(array(*"ab")).alias("id"), struct("distance", *"ab").alias("pair")
        )
        nearest = stage(
            endpoints.groupBy("id")
            .agg(F.min("pair").alias("pair"))
            .select("pair.a", "pair.b")
            .distinct()
        )
        components = merge_components(nearest, components)
        unverified = pending.join(nearest, [*"ab"], "left_anti")
        for side in "ab":
            unverified = _with_group(unverified, components, side, f"group_{side}")
        pending = stage(
            unverified.filter(col("group_a") != col("group_b")).select(*pending.columns)
        )
        n_pending, n_previous = pending.count(), n_pending
    return merge_components(pending, components) if n_pending else components


def _with_group(
    df: DataFrame, components: DataFrame, id_col: str = "id", group_col: str = "group"
) -> DataFrame:
    return df.join(components.toDF(id_col, group_col), id_col, "left").withColumn(
        group_col, coalesce(group_col, id_col)
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the ``pairs`` whose exact Jaccard similarity is at least ``min_percent``."""
    # Join on column "a" last to co-locate each leader's pairs, so its text is shingled only once for all of them.
    for side in "ba":
        pairs = pairs.join(texts.select("id", "text").toDF(side, f"text_{side}"), side)
    return pairs.mapInArrow(
        partial(confirm, length=shingle_words, min_percent=min_percent),
        "a long, b long",
    )


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80 percent similarity threshold."""
    return near_duplicate_groups(read_documents(spark, folder), shingle_words=4)
