"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import corpus_pipeline
from footfall.sinks.scratch import materialize
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import encode_texts


def test_each_stage_removes_only_expected_documents(spark):
    passage = generate_text(100, 60)
    duplicate_text = generate_text(101, 300)
    clean = [
        (i, generate_text(i, 150, lang), lang)
        for i, lang in enumerate(["aa", "bb"] * 10)
    ]
    clean += [
        (20, generate_text(20, 150), None),
        (None, generate_text(21, 150), "aa"),
        (22, generate_text(22, 30_000), "aa"),
    ]
    low_quality = [
        (30, None, None),
        (31, "", "aa"),
        (32, generate_text(32, 90).replace(" ", " | "), "aa"),
    ]
    unknown_language = [
        (
            40,
            "".join(chr(0x4E00 + i * 37) + " " * (i % 3 == 0) for i in range(150)),
            None,
        )
    ]
    duplicates = [
        (50, duplicate_text, "aa"),
        (50, duplicate_text, "aa"),
        (51, f"{duplicate_text} more", "aa"),
        (52, duplicate_text.title(), "aa"),
    ]
    overlapping = [
        (60, f"{generate_text(60, 150)} {passage}", "aa"),
        (61, f"{passage}\n{generate_text(61, 150)}", "aa"),
    ]
    overlapping.append((62, f" {passage} ", "aa"))
    rows = [
        (*row, None, None)
        for row in clean + low_quality + unknown_language + duplicates + overlapping
    ]
    docs = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_COLUMNS), "kept", "n_words", "score", "ids"
    )
    columns = docs.columns
    expected_ids = {row[0] for row in rows}

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        cleaning_stages, [{30, 31, 32}, {40}, {51, 52}, {62}], strict=True
    ):
        docs = materialize(stage(spark, docs, ""))
        expected_ids = expected_ids - dropped_ids
        remaining = docs.collect()
        assert (
            docs.columns == columns
            and {row.doc_id for row in remaining} == expected_ids
        )

    texts = {row[0]: row[1] for row in clean} | {
        50: duplicate_text,
        60: f"{generate_text(60, 150)} ",
        61: generate_text(61, 150),
    }
    assert len(remaining) == len(texts)
    assert all(
        (row.text, row.n_chars, row.n_words)
        == (texts[row.doc_id], len(row.text), "mine")
        for row in remaining
    )
    n_tokens = dict(pack(spark, docs, "").groupBy("doc_id").sum("length").collect())
    assert n_tokens == dict(zip(texts, map(len, encode_texts(texts.values()))))


def test_empty_input_returns_no_pieces(spark, tmp_path):
    create_df(spark, [], DOCUMENT_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
