"""Preprocess raw documents into packed training sequences.

    spark-submit --py-files footfall.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

Each stage takes the session, the previous stage's output, and the source directory. Its result is checkpointed
as Parquet in the shared directory, so losing an executor recomputes at most the current stage.

All stages except the last preserve their input columns, including extra ones, and empty input produces empty
output. See the operator docstrings for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from footfall.llm.corpus import read_documents, get_tokenizer_path
from footfall.llm.expressions import WHITESPACE_CHARS
from footfall.llm.language_id import filter_known_language, train_dictionaries
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.packing import VOCABULARY, pack_documents
from footfall.llm.quality_rules import filter_passing_documents
from footfall.llm.substring_dedup import remove_repeated_passages
from footfall.session import get_or_create_session, tune_shuffle_partitions
from footfall.sinks.files import Location
from footfall.sinks.scratch import Passes


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts are dropped as too short."""
    return filter_passing_documents(docs)


def require_known_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language dictionaries on the labelled rows and drop documents without a confident language match.

    Rows with a null ``lang`` are classified like any other. If no row is labelled, all documents are dropped.
    """
    return filter_known_language(docs, train_dictionaries(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 35 or more words and recompute ``n_chars``.

    Documents with no words left are dropped, as they would be packed as just an end-of-text token. Any other
    remaining text is kept regardless of length, because it is unique.
    """
    deduped_df = remove_repeated_passages(docs, with_counts=False).filter(
        col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with their token ids and a checksum of the ids."""
    return pack_documents(docs, get_tokenizer_path(VOCABULARY)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", require_known_language),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    checkpoints = Passes()
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = get_or_create_session("corpus_pipeline")
    tune_shuffle_partitions(
        spark, Location(spark, f"{args.source}/documents.parquet").size()
    )
    run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
