"""Streaming Parquet file sources for the programme's tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sinks.files import Location
from footfall.sources.schemas import AMOUNT_TYPE, SCHEMAS, enforce_schema


@dataclass(frozen=True)
class Feeds:
    """``feeds["shop_sales"]`` streams the files that arrive in ``<folder>/shop_sales.parquet``.

    Attributes:
        files_per_batch: The most files of one table that a batch takes, so that a backlog is worked off in steps.
        poll_every: An interval such as ``"5 minutes"`` keeps a job running. By default a job stops once it has
            caught up, and its next run goes on from there.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    poll_every: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        location = Location(self.spark, self.folder) / f"{name}.parquet"
        if not location.exists():
            raise FileNotFoundError(f"{location.path} does not exist")
        # By default Spark skips files a week older than the latest one, but late-arriving files must be processed.
        reader = self.spark.readStream.schema(
            self._stored_schema(location, name)
        ).option("maxFileAge", "36500d")
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream requires a folder or a glob, so a single file is passed as a glob that matches only itself.
        return enforce_schema(
            reader.parquet(
                location.path
                if location.is_folder()
                else f"{self.folder}/{{{name}}}.parquet"
            ),
            name,
        )

    def _stored_schema(self, location: Location, name: str) -> StructType:
        """Return the declared schema, taking the types of amount columns from the existing files, if any.

        With an explicit schema a missing column would read as null, so the existing files are also validated.
        """
        try:
            existing_df = self.spark.read.parquet(location.path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return SCHEMAS[name]
        enforce_schema(existing_df.limit(0), name)
        return StructType(
            [
                (
                    existing_df.schema[field.name]
                    if field.dataType == AMOUNT_TYPE
                    else field
                )
                for field in SCHEMAS[name]
            ]
        )
