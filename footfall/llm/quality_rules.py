"""Heuristic quality rules, applied as a short-circuiting cascade ordered by rejections per unit of cost.

Everything here is a Spark SQL expression; no text passes through Python, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.corpus import read_documents
from footfall.llm.expressions import WHITESPACE_CHARS, bind, indices, split_words

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class DocumentContext:
    """The input to a rule. ``text[name]`` returns one of the ``MEASURES``, evaluated lazily."""

    content: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, measure: str) -> Column:
        return (
            self.known[measure]
            if measure in self.known
            else MEASURES[measure](self).cast("long")
        )


def _char_count_measure(pattern: str) -> Callable[[DocumentContext], Column]:
    return lambda text: regexp_count(text.content, lit(pattern))


def _non_blank_lines(text: DocumentContext) -> Column:
    return F.filter(
        split(text.content, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind(values, lambda array: size(array) - size(array_distinct(array)))


def _count_consecutive_repeats(text: DocumentContext) -> Column:
    return size(F.filter(text.words, lambda word, i: word == get(text.words, i - 1)))


def _count_words_in_repeats(text: DocumentContext) -> Column:
    """Count words in repeated n-grams. Hashes rule out most texts; the rest are checked by sorting their n-grams."""
    starts = indices(size(text.words) - (REPEAT_WINDOW - 1))

    def ngram_at(start: Column) -> Column:
        return F.slice(text.words, start + 1, REPEAT_WINDOW)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(offsets: Column) -> Column:
        increments = transform(
            offsets,
            lambda start, i: least(start - get(offsets, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    hashes = transform(starts, lambda start: xxhash64(ngram_at(start)))
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", ngram_at(i)).alias("words"), i.alias("start")),
    )
    return when(_count_duplicates(hashes) == 0, 0).otherwise(
        bind(bind(sort_array(ngrams), find_repeat_starts), count_covered_words)
    )


MEASURES: dict[str, Callable[[DocumentContext], Column]] = {
    "n_words": lambda text: size(text.words),
    # Total length of all words, in code points.
    "word_chars": lambda text: length(concat_ws("", text.words)),
    "n_symbols": _char_count_measure("[#*$%&|<>]"),
    "n_capitals": _char_count_measure(r"\p{Lu}"),
    "n_digits": _char_count_measure("[0-9]"),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: _count_duplicates(_non_blank_lines(text)),
    # Words that repeat the previous word.
    "n_stutters": _count_consecutive_repeats,
    # Words covered by an n-gram of REPEAT_WINDOW words that occurs more than once, including its first occurrence.
    "n_repeat_words": _count_words_in_repeats,
}


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects documents for which ``rejects`` is true; null is treated as false."""

    name: str
    rejects: Callable[[DocumentContext], Column]


def _exceeds_percent(
    percent: int, numerator: str, denominator: str
) -> Callable[[DocumentContext], Column]:
    return lambda text: 100 * text[numerator] > percent * text[denominator]


def _mean_word_length_outside(
    min_length: int, max_length: int
) -> Callable[[DocumentContext], Column]:
    return lambda text: bind(
        text["word_chars"],
        lambda chars: ~chars.between(
            min_length * text["n_words"], max_length * text["n_words"]
        ),
    )


TOO_SHORT = Rule("too_short", lambda text: text["n_words"] < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages", _exceeds_percent(30, "n_repeat_words", "n_words")
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("symbols", _exceeds_percent(10, "n_symbols", "n_words")),
    Rule("odd_word_length", _mean_word_length_outside(2, 12)),
    Rule("repeated_lines", _exceeds_percent(50, "n_dup_lines", "n_lines")),
    Rule("stuttering", _exceeds_percent(30, "n_stutters", "n_words")),
    Rule("shouting", _exceeds_percent(50, "n_capitals", "word_chars")),
    Rule("mostly_digits", _exceeds_percent(50, "n_digits", "word_chars")),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    selectivity: float
    nanoseconds: float

    @property
    def rejections_per_cost(self) -> float:
        return self.selectivity / max(self.nanoseconds, 1.0)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` documents and sort the results by rejections per cost, descending.

    Each evaluation is timed on the executor, so I/O and scheduling are excluded. So are the measures in ``report``,
    which are computed anyway. Ties, such as on empty input, preserve the given order.
    """

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(rule: Rule, text: DocumentContext) -> Column:
        def evaluate(start: Column) -> Column:
            rejected = when(rule.rejects(text), 1.0).otherwise(0.0)
            return bind(
                rejected,
                lambda flag: struct(
                    flag.alias("rejected"), (nano_time() - start).alias("took")
                ),
            )

        return bind(nano_time(), evaluate)

    if not rules or not sample_rows:
        return [RuleProfile(rule, 0.0, 0.0) for rule in rules]
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    timings = sample.select(
        _with_document_context(
            report, lambda text: F.array(*[time_rule(rule, text) for rule in rules])
        ).alias("all")
    )
    means = [
        F.array(*[avg(col("all")[i][metric]) for metric in ("rejected", "took")])
        for i in range(len(rules))
    ]
    rule_stats = zip(rules, timings.agg(*means).first())
    profiles = [
        RuleProfile(rule, selectivity or 0.0, mean_ns or 0.0)
        for rule, (selectivity, mean_ns) in rule_stats
    ]
    return sorted(profiles, key=lambda profile: -profile.rejections_per_cost)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add the measures named in ``report``, ``rejected_by`` (the first rule that rejects, or null) and ``kept``.

    Rules run in the order given by ``profile_rules`` and short-circuit at the first rejection. That order depends on
    timings, so ``rejected_by`` may differ between calls when several rules match; ``kept`` is deterministic.
    To reproduce a run, pass the rules in the order of its stored profile and set ``sample_rows`` to 0 to skip profiling.

    Each row is evaluated independently on its full ``text``, so duplicate rows and nulls in other columns pass through.
    Null text is treated as empty, so all its measures are 0. Existing columns with the same names are replaced.
    """
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, report, sample_rows)
    ]

    def build_result(text: DocumentContext) -> Column:
        measures = [text[name].alias(name) for name in report]
        return struct(
            *measures, _first_rejection(ordered_rules, text).alias("rejected_by")
        )

    evaluated = docs.drop(*report, "rejected_by", "kept").select(
        "*", inline(F.array(_with_document_context(report, build_result)))
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def filter_passing_documents(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000
) -> DataFrame:
    """Return the rows that ``evaluate_rules`` would mark as ``kept``, with their columns unchanged."""
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, sample_rows=sample_rows)
    ]
    return docs.filter(
        _with_document_context(
            (), lambda text: _first_rejection(ordered_rules, text).isNull()
        )
    )


def _first_rejection(rules: Sequence[Rule], text: DocumentContext) -> Column:
    return coalesce(
        *[when(rule.rejects(text), rule.name) for rule in rules],
        lit(None).cast("string"),
    )


def _with_document_context(
    report: Sequence[str], func: Callable[[DocumentContext], Column]
) -> Column:
    """Apply ``func`` to each row's ``DocumentContext``, precomputing its words and the measures in ``report`` once."""
    content = coalesce(col("text"), lit(""))

    def with_words(words: Column) -> Column:
        measures = struct(
            *[DocumentContext(content, words)[name].alias(name) for name in report]
        )
        return bind(
            measures,
            lambda cached: func(
                DocumentContext(content, words, {name: cached[name] for name in report})
            ),
        )

    return bind(split_words(content), with_words)


def quality_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic measures and ``kept`` flag; ``base_failed`` marks short or repetitive texts."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_rules(
        read_documents(spark, folder).select("doc_id", "text"), report=report
    )
    context = DocumentContext(
        col("text"), split_words(col("text")), {name: col(name) for name in report}
    )
    base_failed = TOO_SHORT.rejects(context) | REPEATED_PASSAGES.rejects(context)
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")
