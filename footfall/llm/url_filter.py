"""Classify URLs with static rules, falling back to a per-host tree of path templates learned from labelled pages.

The tree is built to the full path depth, for all hosts at once. Under each node, a segment keeps its own branch only
if it is frequent and is either the only child or differs significantly from its siblings in bad-page rate. All
other segments, and their subtrees, are merged into the wildcard ``*``. Significant branches with similar rates are
merged with each other, as in ``ads|...``. A final template is blocked if its bad-page rate, smoothed towards the
global rate, exceeds a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from footfall.llm.corpus import read_table
from footfall.llm.expressions import ascii_lower, indices
from footfall.operators.frames import column_named, skew_aware_join, union_by_name
from footfall.sinks.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_NODE_KEYS = ["host", "template"]
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "template", "bad_share")


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains with the path prefix ``path``. The longest match wins."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for template learning.

    Attributes:
        min_urls: Minimum URL count for a segment under its node. Rarer segments become wildcards.
        min_z: Minimum absolute z-score of a branch's bad-page rate against its siblings' for it to stay separate.
        band_width: Separate siblings are merged if their bad-page rates round to the same multiple of this value.
        prior_weight: Weight of the global bad-page rate when smoothing a template, as a pseudo-count of labelled pages.
        max_bad_share: Templates whose smoothed bad-page rate exceeds this threshold are blocked.
    """

    min_urls: int = 5
    min_z: float = 3.0
    band_width: float = 0.1
    prior_weight: float = 5.0
    max_bad_share: float = 0.7


def classify_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[UrlRule] = DEFAULT_RULES,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``bad_share``.

    ``labelled`` has a ``url`` and a boolean ``bad``; null labels are ignored. The verdict comes from the longest
    matching rule (the first listed on ties), or else from the template. Without any labels, no template is blocked.

    URLs that are null or lack ``://`` get an empty host and path, and share one template. Duplicate rows are each
    counted and classified. Other columns pass through, but any that share a name with an added column are replaced.
    There is no limit on path depth, and empty input produces empty output.
    """
    passthrough = struct(
        *[
            column_named(name)
            for name in pages.columns
            if name.lower() not in _ADDED_COLUMNS
        ]
    )
    parsed = _parse_urls(pages, passthrough.alias("page"))
    templates = learn_templates(pages, labelled, settings)
    matched = parsed.withColumn("fitting", _longest_matching_rule(rules)).join(
        templates, ["host", "shape"]
    )
    template_verdict = when(col("bad_share") > settings.max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("fitting.verdict", template_verdict).alias("verdict")
    return matched.select(
        "page.*", "host", "path", "fitting.rule", verdict, "template", "bad_share"
    )


def learn_templates(
    pages: DataFrame, labelled: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a ``template`` and ``bad_share`` for each ``host`` and ``shape`` (path segments with numbers masked)."""
    bad_flag = col("bad").cast("int")
    page_counts = _parse_urls(pages, *map(lit, (1, 0, 0)))
    label_counts = _parse_urls(
        labelled.filter(bad_flag.isNotNull()), lit(0), lit(1), bad_flag
    )
    counts = page_counts.union(label_counts).toDF(
        "host", "path", "shape", *_COUNT_COLUMNS
    )
    pending = materialize(
        _sum_counts(counts, ["host", "shape"]).withColumns(
            {"template": lit(""), "depth": lit(0)}
        )
    )
    prior = pending.agg(try_divide(F.sum("n_bad"), F.sum("n_labelled"))).first()[0]

    finished = []
    is_finished = col("depth") == size("shape")
    while not finished or not pending.isEmpty():
        extended = materialize(_extend_to_next_split(pending, settings))
        finished.append(extended.filter(is_finished).drop("depth"))
        pending = extended.filter(~is_finished)
    shapes = union_by_name(finished)
    weight = settings.prior_weight
    smoothed_rate = try_divide(
        col("n_bad") + weight * (prior or 0.0), col("n_labelled") + weight
    )
    template_rates = _sum_counts(shapes, _NODE_KEYS).select(
        *_NODE_KEYS, smoothed_rate.alias("bad_share")
    )
    return skew_aware_join(
        shapes.drop(*_COUNT_COLUMNS), template_rates, _NODE_KEYS, "inner"
    )


def _extend_to_next_split(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template to the first level at which its node splits, or to the end of the path.

    A node's URLs stay in one group until it splits, so all levels up to the split can be evaluated in one pass. The
    number of passes therefore depends on the number of splits along a path rather than on its depth.
    """
    segments = shapes.select("*", posexplode("shape").alias("level", "segment")).filter(
        col("level") >= col("depth")
    )
    level_keys = [*_NODE_KEYS, "level"]
    branches = _sum_counts(segments, [*level_keys, "segment"])
    totals = _sum_counts(branches, level_keys).toDF(
        *level_keys, "node_urls", "node_labelled", "node_bad"
    )
    frequent = skew_aware_join(
        branches.filter(col("n_urls") >= settings.min_urls), totals, level_keys, "inner"
    )

    # Two-proportion z-test of the branch against all its siblings combined.
    pooled = try_divide("node_bad", "node_labelled")
    variance = (
        col("n_labelled")
        * pooled
        * (1 - pooled)
        * (1 - try_divide("n_labelled", "node_labelled"))
    )
    z = try_divide(col("n_bad") - col("n_labelled") * pooled, sqrt(variance))
    is_only_child = (col("n_urls") == col("node_urls")) & (
        col("n_labelled") == col("node_labelled")
    )
    retained = materialize(
        frequent.withColumn("sole", is_only_child).filter(
            col("sole") | (F.abs(z) >= settings.min_z)
        )
    )

    nodes = retained.groupBy(*_NODE_KEYS).agg(
        collect_set(when(col("sole"), col("level"))).alias("sole_levels"),
        F.min(when(~col("sole"), col("level"))).alias("level"),
    )
    at_split = skew_aware_join(shapes, nodes, _NODE_KEYS).withColumn(
        "segment", get("shape", "level")
    )
    names = _merge_sibling_names(
        retained.filter(~col("sole")), level_keys, settings
    ).select(*level_keys, "segment", "name")

    def template_segment(level: Column) -> Column:
        shared_segment = when(array_contains("sole_levels", level), get("shape", level))
        return coalesce(
            when(level == col("level"), col("name")), shared_segment, lit("*")
        )

    new_depth = least(col("level") + 1, size("shape"))
    new_segments = transform(
        indices(new_depth - col("depth")), lambda i: template_segment(col("depth") + i)
    )
    updates = {"template": concat_ws("/", "template", new_segments), "depth": new_depth}
    return (
        at_split.join(names, [*level_keys, "segment"], "left")
        .withColumns(updates)
        .select(*shapes.columns)
    )


def _merge_sibling_names(
    branches: DataFrame, node_keys: Sequence[str], settings: TreeSettings
) -> DataFrame:
    """Assign a shared ``name`` to siblings in the same bad-page rate band, based on the segment that sorts first."""
    band = F.round(try_divide("n_bad", "n_labelled") / settings.band_width).cast("int")
    banded = branches.withColumn("band", band)
    name = concat_ws("|", F.min("segment"), when(count("*") > 1, "...")).alias("name")
    return skew_aware_join(
        banded,
        banded.groupBy(*node_keys, "band").agg(name),
        [*node_keys, "band"],
        "inner",
    )


def _sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _parse_urls(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse ``url`` into ``host``, ``path`` and ``shape`` columns, followed by ``extra_cols``."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    masked = replace(path, lit("*"), lit("%2A"))
    masked = regexp_replace(
        regexp_replace(masked, "[0-9a-fA-F-]{16,}", "{id}"), "[0-9]+", "{n}"
    )
    shape = regexp_extract_all(masked, lit("/([^/]*)"), 1)
    return df.select(
        ascii_lower(host).alias("host"),
        path.alias("path"),
        shape.alias("shape"),
        *extra_cols,
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def url_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict for every page URL.

    A page is labelled if its path ends in the numeric id of a labelled document, and it is bad if that document is
    low quality or toxic.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        "url", r"^[^?#]*/([0-9]+)(?:\.\w+|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    joined = pages.withColumn("doc_id", doc_id).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    labelled = joined.select(
        "url", ((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    )
    return classify_urls(pages, labelled).drop("url")
