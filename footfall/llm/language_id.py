"""Compression-based language identification: a text compresses best with a dictionary built from its own language."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    crc32,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from footfall.llm.batches import slice_texts
from footfall.llm.corpus import read_documents, read_table

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Lower levels use greedy matching, which is much worse at distinguishing languages.
_COMPRESSION_LEVEL = 6
# Compress in independent frames; otherwise a long text would mostly match against itself instead of the dictionary.
_FRAME_BYTES = 4096
# An incompressible frame is stored raw, with the same size for every dictionary. Padding makes it compressible.
_PADDING = bytes(64)
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_ASCII_NON_LETTERS = bytes(
    code
    for code in range(128)
    if not (bytes([code]).isalpha() or bytes([code]).isspace())
)


def train_dictionaries(
    examples: DataFrame,
    docs_per_language: int = 256,
    excerpt_chars: int = 512,
    max_excerpts: int = 65_536,
) -> dict[str, bytes]:
    """Build a zstandard raw-content dictionary for each ``lang`` in ``examples``.

    The middle ``excerpt_chars`` characters of each text are hashed into ``docs_per_language`` buckets per language,
    and the excerpt with the lowest hash in each bucket is sampled. Rows with no language or no letters are ignored,
    and duplicate excerpts are sampled at most once. Empty input yields no dictionaries.

    Any number of languages is supported. ``max_excerpts`` caps the total sample size. When the cap applies, each
    language's share is proportional to the square root of its row count, so noisy labels cannot displace a real language.
    """
    start = greatest(lit(1), ((length("text") - excerpt_chars) / 2).cast("int"))
    valid_examples = examples.filter(col("lang").isNotNull() & _has_letter(col("text")))
    excerpts = valid_examples.select(
        "lang", col("text").substr(start, lit(excerpt_chars)).alias("excerpt")
    )
    buckets = excerpts.groupBy(
        "lang", pmod(xxhash64("excerpt"), lit(docs_per_language)).alias("lot")
    )
    sampled = buckets.agg(
        min_by("excerpt", xxhash64("excerpt")).alias("excerpt"),
        count("*").alias("n_rows"),
    )
    # Each window partition holds only one row per bucket.
    lang_window = Window.partitionBy("lang")
    weighted_rank = row_number().over(lang_window.orderBy("lot")) / sqrt(
        F.sum("n_rows").over(lang_window)
    )

    excerpts_by_lang = defaultdict(list)
    for row in (
        sampled.withColumn("turn", weighted_rank)
        .orderBy("turn", "lang")
        .limit(max_excerpts)
        .collect()
    ):
        excerpts_by_lang[row.lang].append(row.excerpt)
    return {
        lang: b" ".join(_normalize_texts(pa.array(texts)))
        for lang, texts in excerpts_by_lang.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``kept`` columns, computed only from the full ``text``.

    ``lang_pred`` is the language whose dictionary gives the smallest compressed size, with ties broken by name.
    ``score`` is its margin: the relative size reduction over the runner-up, or 1 if there is only one language. A
    document is rejected (``kept`` is false) if its margin is below ``min_margin``, as with mixed or unknown languages.

    Null texts, texts with no letters, and all texts when there are no dictionaries are labelled ``und``, score 0 and
    are rejected. Duplicate rows and nulls in other columns pass through. Existing columns with the output names are
    overwritten. Long texts are compressed in frames without truncation. Empty input yields empty output.
    """
    prediction = _predict_language(docs.sparkSession, dictionaries, min_margin)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "kept")}
    )


def filter_known_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that ``identify_languages`` marks as ``kept``, preserving the input schema."""
    return docs.filter(
        _predict_language(docs.sparkSession, dictionaries, min_margin)["kept"]
    )


def _predict_language(
    spark: SparkSession, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    languages = sorted(dictionaries)
    broadcast_dicts = spark.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    @arrow_udf("lang_pred string, score double, kept boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False) & bool(languages)
            best_idx = np.full(len(texts), len(languages))
            margins = np.zeros(len(texts))
            best_idx[is_valid], margins[is_valid] = _find_best_dictionary(
                texts.filter(is_valid), broadcast_dicts.value
            )
            columns = [
                pa.array([*languages, UNDETERMINED]).take(best_idx),
                margins,
                is_valid & (margins >= min_margin),
            ]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "kept"])

    return predict(when(_has_letter(col("text")), col("text")))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Lowercase each text and strip ASCII digits and punctuation, which reflect its source more than its language."""
    for row_slice in slice_texts(texts):
        for text in (
            pc.utf8_lower(texts[row_slice].fill_null(""))
            .cast(pa.large_binary())
            .to_pylist()
        ):
            yield text.translate(_WHITESPACE_TO_SPACES, _ASCII_NON_LETTERS)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=dictionary,
        write_content_size=False,
        write_dict_id=False,
    )


def _find_best_dictionary(
    texts: pa.Array, dictionaries: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the dictionary that compresses each text best, and its margin over the runner-up.

    Dictionaries are evaluated one at a time, so memory use does not grow with the number of languages.
    """
    frames_by_text = [
        [
            text[offset : offset + _FRAME_BYTES] + _PADDING
            for offset in range(0, len(text), _FRAME_BYTES)
        ]
        for text in _normalize_texts(texts)
    ]
    best_idx, (smallest, runner_up) = np.zeros(len(frames_by_text), np.int64), np.full(
        (2, len(frames_by_text)), np.inf
    )
    for dict_idx, content in enumerate(dictionaries):
        compress = _build_compressor(content).compress
        sizes = np.array(
            [sum(len(compress(frame)) for frame in frames) for frames in frames_by_text]
        )
        best_idx[sizes < smallest] = dict_idx
        smallest, runner_up = np.minimum(smallest, sizes), np.minimum(
            runner_up, np.maximum(smallest, sizes)
        )
    return best_idx, 1 - smallest / runner_up


def language_predictions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    dictionaries = train_dictionaries(
        read_table(spark, folder, "documents").filter(~held_out)
    )
    predictions = identify_languages(
        read_documents(spark, folder).select("doc_id", "text"), dictionaries
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "kept"
    )
