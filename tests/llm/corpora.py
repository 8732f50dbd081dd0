"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Covers null, empty and blank text, every delimiter, non-delimiting whitespace, and characters of every byte width.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One\ttwo\vthree\ffour\rfive\nsix",
    "no break space\x1cor\x85separator here",
    "nul\x00inside \x00",
    "İstanbul ÉCOLE Straße ΟΔΟΣ é ́e",
    "汉字 😀😀 𝔘𝔫𝔦",
    "x" * 5000,
    "12345 67890 !!!",
]

# Constructed to collide under the fast hash, so only a byte comparison distinguishes them.
COLLIDING_WORDS = ("internationalise", "pctmbvgy3+!9nemn")

_SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "va", "ze", "ku", "le"],
    "bb": [
        "sch",
        "ung",
        "ach",
        "ört",
        "pf",
        "eit",
        "zw",
        "über",
        "ick",
        "hn",
        "äss",
        "dr",
    ],
    "cc": ["ко", "ст", "ва", "ни", "пр", "ов", "ле", "да", "жи", "мы", "ря", "ще"],
}


def generate_words(seed: int, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int, lang: str = "aa") -> str:
    return " ".join(generate_words(seed, count, lang))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0, coalesced to three partitions."""
    return create_df(spark, list(enumerate(texts)))


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each name, plus two columns whose names require quoting."""
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*names, "a.b", "two words")]
    )
