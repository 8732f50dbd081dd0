"""Tests that URLs are classified by the longest matching rule, falling back to templates learned from labels."""

import math
import random
import re
from collections import defaultdict

from footfall.llm.corpus import read_table
from footfall.llm.url_filter import (
    DEFAULT_RULES,
    UrlRule,
    classify_urls,
    url_verdicts_query,
)
from tests.llm.corpora import create_df, generate_words, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows

LABELLED_URL_COLUMNS = "url string, bad boolean"


def reference_url_verdict(url):
    host_and_path = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        rule
        for rule in DEFAULT_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matches, key=lambda rule: len(str(rule)), default=None)
    return host, path, rule and str(rule), rule and rule.verdict


def fit_reference_tree(urls, labels):
    """Build the template tree recursively and return each URL's template and smoothed bad-label rate."""
    prior = sum(is_bad for _, is_bad in labels) / max(len(labels), 1)
    results = {}

    def count_labels(rows):
        row_labels = [is_bad for _, _, is_bad in rows]
        return (
            row_labels.count(None),
            len(row_labels) - row_labels.count(None),
            row_labels.count(True),
        )

    def build_subtree(rows, template, level):
        branches = defaultdict(list)
        buckets = defaultdict(list)
        for row in rows:
            branches[row[1][level] if level < len(row[1]) else None].append(row)
        _, n_labelled, n_bad = count_labels(terminal_rows := branches.pop(None, []))
        results.update(
            {
                url: (template, (n_bad + 5 * prior) / (n_labelled + 5))
                for url, _, _ in terminal_rows
            }
        )
        _, total_labelled, total_bad = count_labels(sum(branches.values(), []))
        for segment, branch_rows in branches.items():
            (n_urls, n_labelled, n_bad), pooled_rate = count_labels(
                branch_rows
            ), total_bad / max(total_labelled, 1)
            std_error = math.sqrt(
                n_labelled
                * pooled_rate
                * (1 - pooled_rate)
                * (1 - n_labelled / max(total_labelled, 1))
            )
            should_split = n_urls >= 5 and (
                len(branches) == 1
                or abs(n_bad - n_labelled * pooled_rate) >= 3 * std_error > 0
            )
            buckets[
                int(n_bad / max(n_labelled, 1) / 0.1 + 0.5) if should_split else None
            ].append(segment)
        for bucket, segments in buckets.items():
            name = (
                "*" if bucket is None else min(segments) + "|..." * (len(segments) > 1)
            )
            build_subtree(
                [row for segment in segments for row in branches[segment]],
                f"{template}/{name}",
                level + 1,
            )

    rows_by_host = defaultdict(list)
    for url, is_bad in [*((url, None) for url in urls), *labels]:
        host, path, *_ = reference_url_verdict(url)
        masked_path = re.sub("[0-9]+", "{n}", re.sub("[0-9a-fA-F-]{16,}", "{id}", path))
        rows_by_host[host].append((url, masked_path.split("/")[1:], is_bad))
    for rows in rows_by_host.values():
        build_subtree(rows, "", 0)
    return results


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    # All URLs are synthetic.
    urls = [
        None,
        None,
        "",
        "example.com/en/",
        "://",
        "x://com",
        "x://com/",
        "x://a.NET/es/1?q=/fr/#/",
        "x://net/es",
    ]
    urls += [
        "x://WWW.Example.com/en/A",
        "x://a.www.example.com/en/",
        "x://m.example.com/en/",
        "x://anexample.com/en/",
    ]
    urls += [
        "x://ÉCOLE.İ.net?a/fr/",
        "x://u@a.net:80/fr/",
        "x://a.org/b://c.net/fr/\n*",
        f"x://a.com{'/deep' * 2000}",
    ]
    pages_df = with_clashing_columns(
        create_df(spark, [(url,) for url in urls], "url string"),
        "host",
        "shape",
        "fitting",
    )
    classified_df = classify_urls(pages_df, create_df(spark, [], LABELLED_URL_COLUMNS))
    expected = [
        (
            url,
            "mine",
            *reference_url_verdict(url)[:3],
            reference_url_verdict(url)[3] or "allow",
        )
        for url in urls
    ]
    assert_same_rows(
        classified_df.select("url", "shape", "host", "path", "rule", "verdict"),
        expected,
    )


def test_templates_generalise_to_unlabelled_urls_on_same_host(spark):
    # A synthetic host where user shop pages are spam but notes pages are not, plus another host with the same paths.
    users = [
        f"{word}{letter}"
        for word, letter in zip(generate_words(0, 26), "abcdefghijklmnopqrstuvwxyz")
    ]
    labels = [
        (f"x://a.org/u/{user}/{section}/7", section == "shop")
        for user in users
        for section in ("shop", "notes")
    ]
    labels += [
        (f"x://a.org/{section}/{i}", i == 0)
        for section in ("news", "sport", "arts")
        for i in range(12)
    ]
    labels += [
        ("x://tiny.org/1", True),
        ("x://tiny.org/2", None),
        *[(f"x://spam.com/{i}", True) for i in range(20)],
    ]
    section_labels = {"ads": True, "promo": True, "docs": False, "help": False}
    labels += [
        (f"x://c.org/{section}/{i}", is_bad)
        for section, is_bad in section_labels.items()
        for i in range(10)
    ]
    expected = {
        "x://c.org/promo/99": ("/ads|.../{n}", "block"),
        "x://c.org/help/99": ("/docs|.../{n}", "allow"),
        "x://a.org/u/newcomer/shop/123": ("/u/*/shop/{n}", "block"),
        "x://a.org/u/newcomer/notes/123": ("/u/*/notes/{n}", "allow"),
        "x://a.org/sport/99": ("/*/{n}", "allow"),
        "x://b.org/u/newcomer/shop/123": ("/*/*/*/*", "allow"),
        "x://tiny.org/3": ("/*", "allow"),
        "x://spam.com/99": ("/{n}", "allow"),
    }
    pages_df = create_df(
        spark, [(url,) for url in (*dict(labels), *expected)], "url string"
    )
    rows_by_url = {
        row.url: row
        for row in classify_urls(
            pages_df, create_df(spark, labels, LABELLED_URL_COLUMNS)
        ).collect()
    }
    assert {
        url: (rows_by_url[url].template, rows_by_url[url].verdict) for url in expected
    } == expected
    assert (
        rows_by_url["x://spam.com/99"].bad_share > 0.7
        and rows_by_url["x://spam.com/99"].rule == "com/"
    )


def test_template_tree_matches_reference(spark):
    # Synthetic hosts where a page is likely to be bad if its second and fourth segments after /site are both "x".
    rng, labels = random.Random(0), []
    for _ in range(3000):
        path = rng.choices(["x", "y", "7", "rare"], [9, 9, 9, 0.1], k=rng.randrange(7))
        is_bad = rng.random() < (
            0.9 if path[1:2] == path[3:4] == ["x"] else 0.5 if "7" in path else 0.1
        )
        labels.append(
            (
                f"x://{rng.choice('aab')}.org/site{''.join(f'/{segment}' for segment in path)}",
                is_bad,
            )
        )
    urls, labels = [url for url, _ in labels], labels[::2]
    classified_df = classify_urls(
        create_df(spark, [(url,) for url in urls], "url string"),
        create_df(spark, labels, LABELLED_URL_COLUMNS),
    )
    expected = fit_reference_tree(urls, labels)
    assert_same_rows(
        classified_df.select("url", "template", "bad_share"),
        [(url, *expected[url]) for url in urls],
    )


def test_query_blocks_spam_identified_by_deep_path_segment(spark, tmp_path):
    # Synthetic hosts where good and bad pages differ only in the 7th or 301st path segment.
    urls = [
        f"x://{n % 2}.org{'/p' * [6, 300][n % 2]}/{'spam' if n < 100 else 'good'}/{n}"
        for n in range(200)
    ]
    create_df(spark, list(enumerate(urls)), "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    labels = [(n, int(n >= 100), 0) for n in range(20, 180)]
    create_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    verdicts_df = url_verdicts_query(spark, str(tmp_path)).select("page_id", "verdict")
    assert_same_rows(
        verdicts_df, [(n, "block" if n < 100 else "allow") for n in range(200)]
    )


def test_first_rule_wins_on_length_tie(spark):
    rules = [UrlRule("block", "org", "/ab"), UrlRule("allow", "a.org", "/")]
    classified_df = classify_urls(
        create_df(spark, [("x://a.org/abc",)], "url string"),
        create_df(spark, [], LABELLED_URL_COLUMNS),
        rules,
    )
    assert collect_rows(classified_df.select("rule", "verdict")) == [
        ("org/ab", "block")
    ]


def test_empty_input(spark):
    assert (
        classify_urls(
            create_df(spark, [], "url string"),
            create_df(spark, [], LABELLED_URL_COLUMNS),
        ).collect()
        == []
    )


def test_query_on_sample_data(spark, sample_folder):
    pages = collect_rows(
        read_table(spark, sample_folder, "pages").select("page_id", "url")
    )
    doc_labels = dict(
        collect_rows(
            read_table(spark, sample_folder, "labels").selectExpr(
                "doc_id", "quality = 0 OR toxic = 1"
            )
        )
    )
    id_matches = [
        (url, re.search(r"/([0-9]+)(\.\w+|/)?$", reference_url_verdict(url)[1]))
        for _, url in pages
    ]
    labels = [
        (url, doc_labels[int(match[1])])
        for url, match in id_matches
        if match and int(match[1]) in doc_labels
    ]
    tree = fit_reference_tree([url for _, url in pages], labels)
    expected = []
    for page_id, url in pages:
        *url_fields, verdict = reference_url_verdict(url)
        expected.append(
            (
                page_id,
                *url_fields,
                verdict or ("block" if tree[url][1] > 0.7 else "allow"),
                *tree[url],
            )
        )
    assert_same_rows(url_verdicts_query(spark, sample_folder), expected)
    assert {row[4] for row in expected} == {"allow", "block"}
