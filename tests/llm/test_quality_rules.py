"""Tests for text quality metrics, individual rules and short-circuiting on the first rejection."""

import random
import re
import unicodedata
from collections import Counter

from pyspark.sql.functions import assert_true, lit

from footfall.llm.corpus import read_table
from footfall.llm.quality_rules import (
    DEFAULT_RULES,
    REPEATED_PASSAGES,
    TOO_SHORT,
    Rule,
    evaluate_rules,
    filter_passing_documents,
    profile_rules,
    quality_verdicts_query,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    create_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

REPORT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def passes_all_rules(text):
    words, text = split_words(text), text or ""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = measures(text)
    ratio_limits = [
        (n_repeat_words, 30, n_words),
        (n_symbols, 10, n_words),
        (n_dup_lines, 50, sum(map(bool, map(split_words, text.split("\n"))))),
        (
            sum(word == next_word for word, next_word in zip(words, words[1:])),
            30,
            n_words,
        ),
        (sum(unicodedata.category(char) == "Lu" for char in text), 50, n_chars),
        (len(re.findall("[0-9]", text)), 50, n_chars),
    ]
    has_valid_lengths = n_words >= 20 and 2 * n_words <= n_chars <= 12 * n_words
    return has_valid_lengths and all(
        100 * count <= max_percent * total for count, max_percent, total in ratio_limits
    )


def test_rejection_reason_follows_rule_order_without_sampling(spark):
    docs = create_documents_df(spark, ["x " * 15])
    for rules in ([TOO_SHORT, REPEATED_PASSAGES], [REPEATED_PASSAGES, TOO_SHORT]):
        assert (
            evaluate_rules(docs, rules, sample_rows=0).first().rejected_by
            == rules[0].name
        )


def test_metrics_match_reference_for_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b\n", "<#> "], [5, 5, 1], k=count))
        for count in range(0, 90, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 8,
        "x " * 9,
        "l\nl\r\nl\n \n \nl",
        f"{generate_text(0, 60_000)} {generate_text(0, 9)}",
    ]
    actual = evaluate_rules(
        with_clashing_columns(create_documents_df(spark, texts), "n_words", "kept"),
        report=REPORT_COLUMNS,
    )
    assert_same_rows(
        actual.select("doc_id", *REPORT_COLUMNS),
        [(i, *measures(text)) for i, text in enumerate(texts)],
    )


def test_each_rule_rejects_its_target_defect(spark):
    # Synthetic texts, deliberately corrupted to trigger each rule.
    words = generate_words(0, 100)
    texts = {
        None: " ".join(words),
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:30]),
        "symbols": " | ".join(words),
        "odd_word_length": " ".join(word * 5 for word in words),
        "repeated_lines": "\n".join(f"{word}\nhome\nshop" for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "shouting": " ".join(words).upper(),
        "mostly_digits": " ".join(str(1000 + i) for i in range(100)),
    }
    assert set(texts) == {None, *(rule.name for rule in DEFAULT_RULES)}
    actual = evaluate_rules(
        create_df(spark, list(texts.items()), "kind string, text string")
    )
    assert_same_rows(
        actual.drop("text"),
        [(rule_name, rule_name, rule_name is None) for rule_name in texts],
    )


def test_cheap_and_selective_rules_come_first(spark):
    docs = create_documents_df(
        spark,
        [generate_text(seed, 2000) * 2 if seed % 2 else "short" for seed in range(40)],
    )
    noop_rule = Rule("never", lambda text: lit(None).cast("boolean"))
    profiles = profile_rules(docs, [noop_rule, REPEATED_PASSAGES, TOO_SHORT])
    actual = [(profile.rule.name, profile.selectivity) for profile in profiles]
    assert actual == [("too_short", 0.5), ("repeated_passages", 0.5), ("never", 0.0)]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda text: assert_true(text["n_words"] >= 20).isNotNull()
    )
    assert (
        filter_passing_documents(
            create_documents_df(spark, ["short", generate_text(0, 50)]),
            [TOO_SHORT, raising_rule],
            sample_rows=0,
        ).count()
        == 1
    )


def test_filter_returns_valid_rows_unchanged_and_handles_empty_input(spark):
    valid_rows = [
        (1, generate_text(0, 50)),
        (1, generate_text(0, 50)),
        (None, generate_text(1, 50)),
    ]
    docs = with_clashing_columns(
        create_df(spark, [*valid_rows, (2, None), (3, "")]), "kept"
    )
    assert_same_rows(
        filter_passing_documents(docs),
        [(*row, "mine", "mine", "mine") for row in valid_rows],
    )
    assert filter_passing_documents(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_and_labels_on_sample(spark, sample_folder):
    verdicts = {
        row[0]: row[1:]
        for row in collect_rows(quality_verdicts_query(spark, sample_folder))
    }
    for doc_id, text in collect_rows(
        read_table(spark, sample_folder, "documents").select("doc_id", "text")
    ):
        counts = measures(text)
        assert verdicts[doc_id][:6] == (
            *counts,
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0],
        )
        assert verdicts[doc_id][6] == passes_all_rules(text)
    assert not any(base_failed and kept for *_, base_failed, kept in verdicts.values())
    labels = collect_rows(
        read_table(spark, sample_folder, "labels").select("doc_id", "quality")
    )
    is_correct = [
        verdicts[doc_id][6] == quality
        for doc_id, quality in labels
        if not verdicts[doc_id][5]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
