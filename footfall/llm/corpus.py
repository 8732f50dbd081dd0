"""Table readers and tokenizer paths for the built-in queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from footfall.sinks.files import Location

_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if there are too few input splits to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    files = docs.inputFiles()
    if (
        len(files) < parallelism
        and Location(spark, f"{data_dir}/documents.parquet").size()
        < parallelism * _ROW_GROUP_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
