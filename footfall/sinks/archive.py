"""An archive of published results, which users and tools must be able to find and read without this library.

::

    <archive>/run_date=2016-02-13/current.txt
    <archive>/run_date=2016-02-13/sales_report.current.txt
    <archive>/run_date=2016-02-13/_files/revision=2/dataset=sales_report/part-....csv

``current.txt`` is the *index*. Each entry is a dataset name and a folder of its current files, separated by a tab.
Replacing this file is the only step of a run visible to readers, so commits are atomic: readers see either all the old
datasets or all the new ones. ``NAME.current.txt`` is a stable pointer file that always contains ``current.txt#NAME``.

Spark, Hive and Arrow skip folders that start with an underscore, so reading the archive or one date partition cannot
silently include a superseded or uncommitted revision.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from footfall.operators.frames import union_by_name
from footfall.sinks.files import Location
from footfall.sinks.formats import FORMATS
from footfall.sinks.store import Dataset, Revision, Store

INDEX_FILE = "current.txt"
_REVISION_HEADER = "# revision="


class Shelf(Store):
    """A store that keeps revisions in a hidden subfolder of ``folder`` and tracks the current one in an index file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder)
        self._indexes: dict[int, str] = {}
        super().__init__(spark, (self.folder / "_files").path)

    def pointer(self, name: str) -> Location:
        """Return the stable location of a dataset's pointer file."""
        return self.folder / f"{name}.{INDEX_FILE}"

    def follow(self, pointer: Location) -> list[str]:
        """Resolve ``pointer`` to data folders as an external reader would, using the index of this store's revision."""
        dataset_name = pointer.read_text().strip().removeprefix(f"{INDEX_FILE}#")
        entries = (
            line.split("\t")
            for line in self._indexes.get(self.revision, "").splitlines()[1:]
        )
        return [
            (self.folder / folder).path
            for name, folder in entries
            if name == dataset_name
        ]

    def manifest(self, revision: int) -> Location:
        return self._folder(revision) / "_manifest.json"

    def _newest(self, revisions: list[int]) -> int:
        if not (self.folder / INDEX_FILE).exists():
            return 0
        index = (self.folder / INDEX_FILE).read_text()
        revision_number = int(index.splitlines()[0].removeprefix(_REVISION_HEADER))
        self._indexes[revision_number] = index
        return revision_number

    def _commit(self, revision: Revision, manifest: str) -> None:
        """Commit the revision, writing the index last. A new dataset's pointer resolves only once it is indexed."""
        super()._commit(revision, manifest)
        lines = [f"{_REVISION_HEADER}{revision.number}\n"]
        for name, entry in revision.datasets.items():
            pointer, target = self.pointer(name), f"{INDEX_FILE}#{name}\n"
            if not pointer.exists() or pointer.read_text() != target:
                pointer.replace_at_once(target)
            lines += [f"{name}\t_files/{folder}\n" for folder in entry["folders"]]
        self._indexes[revision.number] = "".join(lines)
        (self.folder / INDEX_FILE).replace_at_once(self._indexes[revision.number])


class Archive:
    """An archive with one store per date, in ``<root>/<date_column>=<date>``. Rewriting a date affects no others."""

    def __init__(self, spark: SparkSession, root: str, date_column: str = "run_date"):
        self.spark = spark
        self.root = Location(spark, root)
        self._date_column = date_column

    def __getitem__(self, day: date) -> Shelf:
        return Shelf(self.spark, (self.root / f"{self._date_column}={day}").path)

    def shelves(self) -> dict[date, Shelf]:
        """Return the stores that have a committed revision, keyed and ordered by date."""
        prefix = f"{self._date_column}="
        days = [
            date.fromisoformat(name.removeprefix(prefix))
            for name in self.root.names(prefix)
        ]
        return {day: store for day in days if (store := self[day]).revision}

    def dates(self) -> list[date]:
        return list(self.shelves())

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset across all date partitions, with the date as the first column.

        Files are resolved through the dataset's pointers. Dates with the same format and schema are read in a single
        scan, so the query plan does not grow with the archive.
        """
        if dataset.key or dataset.partition_by:
            raise ValueError(
                f"dataset {dataset.name} has a key or partitions, so it must be read date by date"
            )
        path_groups = defaultdict(list)
        for store in self.shelves().values():
            if entry := store.datasets.get(dataset.name):
                path_groups[
                    entry["format"], json.dumps(entry["schema"])
                ] += store.follow(store.pointer(dataset.name))
        if not path_groups:
            raise FileNotFoundError(
                f"no complete {dataset.name} is filed in {self.root.path}"
            )
        return union_by_name(
            self._scan(paths, source, schema_json)
            for (source, schema_json), paths in path_groups.items()
        )

    def _scan(self, paths: list[str], source: str, schema_json: str) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema_json)))
        df = reader.options(
            **FORMATS[source].read_options, recursiveFileLookup=True
        ).load(paths, source)
        partition_date = regexp_extract(
            "_metadata.file_path", f".*/{self._date_column}=([0-9-]+)/_files/", 1
        )
        return df.select(partition_date.cast("date").alias(self._date_column), "*")
