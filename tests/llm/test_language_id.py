"""Tests for language identification on held-out texts and rejection of ambiguous texts."""

import pytest
import zstandard
from pyspark.sql.functions import avg, col

from footfall.llm.corpus import read_table
from footfall.llm.language_id import (
    identify_languages,
    filter_known_language,
    language_predictions_query,
    train_dictionaries,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generate_text(seed, 100, lang))
        for lang in LANGUAGES
        for seed in range(40)
    ]
    return create_df(
        spark,
        [*rows, *rows, (None, "unlabelled"), ("dd", None), ("ee", "123")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def dictionaries(examples):
    return train_dictionaries(examples)


def predict_languages(spark, texts, dictionaries):
    predictions = identify_languages(
        with_clashing_columns(create_documents_df(spark, texts), "score", "lang"),
        dictionaries,
    )
    return [
        row[1:]
        for row in sorted(
            collect_rows(predictions.select("doc_id", "lang_pred", "score", "kept"))
        )
    ]


def test_model_is_bounded_and_independent_of_partitioning(examples, dictionaries):
    assert sorted(dictionaries) == list(LANGUAGES)
    assert train_dictionaries(examples.repartition(7)) == dictionaries
    assert (
        len(train_dictionaries(examples, docs_per_language=3, excerpt_chars=10)["aa"])
        == 32
    )


def test_learns_rare_labels_without_displacing_common_languages(spark, examples):
    rare_examples = [
        (f"x{n}", "".join(chr(0x4E00 + 30 * n + i) for i in range(30)))
        for n in range(400)
    ]
    examples = examples.union(
        create_df(spark, rare_examples, "lang string, text string")
    )
    cases = [
        *rare_examples[::57],
        *((lang, generate_text(99, 80, lang)) for lang in LANGUAGES),
    ]
    predictions = predict_languages(
        spark, [text for _, text in cases], train_dictionaries(examples)
    )
    assert [lang for lang, _, _ in predictions] == [lang for lang, _ in cases]
    assert sorted(train_dictionaries(examples, max_excerpts=20)) == list(LANGUAGES)


def test_predictions_and_margins_match_reference_implementation(spark, dictionaries):
    def compressed_size(text, lang):
        dictionary = zstandard.ZstdCompressionDict(
            dictionaries[lang], zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=6)
        compressor = zstandard.ZstdCompressor(
            6, dictionary, write_content_size=False, write_dict_id=False
        )
        return sum(
            len(compressor.compress(text[i : i + 4096] + bytes(64)))
            for i in range(0, len(text), 4096)
        )

    texts = [
        f"{generate_text(50, count, lang)} {generate_text(51, 30)}"
        for lang in LANGUAGES
        for count in (5, 30, 2000)
    ]
    ranked = [
        sorted((compressed_size(text.encode(), lang), lang) for lang in LANGUAGES)
        for text in texts
    ]
    expected = [
        (lang, 1 - best_size / second_size)
        for (best_size, lang), (second_size, _), _ in ranked
    ]
    assert [
        row[:2] for row in predict_languages(spark, texts, dictionaries)
    ] == expected


def test_identifies_unseen_texts_of_any_length_and_case(spark, dictionaries):
    cases = [
        (lang, generate_text(100 + count, count, lang))
        for lang in LANGUAGES
        for count in (12, 300, 50_000)
    ]
    cases += [
        ("bb", generate_text(99, 50, "bb").upper()),
        ("cc", f"{generate_text(98, 3000, 'aa')} {generate_text(98, 30_000, 'cc')}"),
    ]
    predictions = predict_languages(spark, [text for _, text in cases], dictionaries)
    assert [(lang, kept) for lang, _, kept in predictions] == [
        (lang, True) for lang, _ in cases
    ]


def test_rejects_texts_with_no_letters_or_low_margin(spark, dictionaries):
    predictions = dict(
        zip(
            [*EDGE_CASE_TEXTS, "汉字的文章"],
            predict_languages(spark, [*EDGE_CASE_TEXTS, "汉字的文章"], dictionaries),
        )
    )
    for text, (lang, score, kept) in predictions.items():
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in LANGUAGES and 0 <= score <= 1
            if has_letter
            else (lang, score, kept) == ("und", 0, False)
        )
    assert predictions["汉字的文章"] == ("aa", 0, False)


def test_handles_single_language_empty_model_and_empty_input(
    spark, examples, dictionaries
):
    assert predict_languages(spark, ["word"], {"bb": dictionaries["bb"]}) == [
        ("bb", 1, True)
    ]
    assert predict_languages(spark, ["word"], {"tiny": b"a", "void": b""}) == [
        ("tiny", 0, False)
    ]
    assert predict_languages(
        spark, ["word"], train_dictionaries(examples.limit(0))
    ) == [("und", 0, False)]
    assert predict_languages(spark, [], dictionaries) == []


def test_filter_returns_valid_rows_unchanged(spark, dictionaries):
    valid_rows = [
        (1, generate_text(77, 50)),
        (1, generate_text(77, 50)),
        (None, generate_text(78, 50, "cc")),
    ]
    docs = with_clashing_columns(create_df(spark, [*valid_rows, (2, None)]), "kept")
    assert_same_rows(
        filter_known_language(docs, dictionaries),
        [(*row, "mine", "mine", "mine") for row in valid_rows],
    )


def test_held_out_accuracy_on_sample(spark, sample_folder):
    docs = read_table(spark, sample_folder, "documents")
    held_out = (
        language_predictions_query(spark, sample_folder)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )
