"""Versioned storage with atomic commits across multiple datasets.

Spark's built-in overwrite deletes the old files before the new ones are complete, and leaves a stale partition
when the new result has no rows for it. A store instead writes each change to its own revision folder::

    <root>/revision=7/dataset=sales/sale_month=2016-02-01/part-....parquet
    <root>/revision=7/_SUCCESS

``_SUCCESS`` is the manifest and is written last. It lists the folders, from this and earlier revisions, that make up
each dataset, and records the job's progress. Readers use the latest revision with a manifest, so an interrupted run
has no effect and is safe to retry. Nothing is deleted; ``Store.superseded`` lists the folders that can be expired.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import count, takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from footfall.functions.predicates import holds
from footfall.operators.frames import (
    column_named,
    collect_distinct_values,
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)
from footfall.sinks.buckets import BucketSpec
from footfall.sinks.files import Location
from footfall.sinks.formats import FORMATS, PARQUET, FileFormat
from footfall.sinks.scratch import create_scratch_folder, staged

Partitions = Collection[date | int | str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REMOVED = "_removed"

# A dataset must not appear complete before its revision is committed.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class Dataset:
    """The definition of a table in a store.

    Attributes:
        columns: The schema as DDL. If set, rows are cast to it, and the dataset reads as empty until written.
        key: The primary key. If set, a row replaces any row with the same key from an earlier revision.
        partition_by: A date or integer partition column. All rows with the same key must be in the same partition.
        file_format: The output format. It is recorded in the manifest, so readers need not specify it.
        buckets: How to bucket each partition. Only for datasets that are always fully overwritten.
    """

    name: str
    columns: str | None = None
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    file_format: FileFormat = PARQUET
    buckets: BucketSpec | None = None


class DatasetReader:
    """Read access to datasets, given the schema and the folders of each."""

    def __init__(self, spark: SparkSession, root: Location, datasets: dict[str, dict]):
        self.spark = spark
        self.root = root
        self.datasets = datasets

    def __contains__(self, dataset: Dataset) -> bool:
        return dataset.name in self.datasets

    def read(
        self,
        dataset: Dataset,
        partitions: Partitions | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally restricted to ``partitions`` or to the keys in ``matching``."""
        return self._visible(
            dataset, self._merged(dataset, self._folders(dataset, partitions), matching)
        )

    def unseen(self, dataset: Dataset, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Anti-join ``df`` with the stored rows on ``by``. ``df`` is evaluated several times, so stage it first.

        Only the partitions present in ``df`` are read, and stored rows are not shuffled as long as ``df`` is small.
        """
        if not self._folders(dataset):
            return df
        partitions = (
            collect_distinct_values(df, dataset.partition_by)
            if dataset.partition_by
            else None
        )
        return null_safe_anti_join(
            df, self.read(dataset, partitions, matching=df.select(*by)).select(*by)
        )

    def partitions(self, dataset: Dataset) -> list[str]:
        """Return the values of the partitions that contain files, as sorted strings."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._folders(dataset)}
        )

    def paths(self, dataset: Dataset) -> list[str]:
        """Return the dataset's current folder paths, for tools that read the files directly."""
        return [f"{self.root.path}/{folder}" for folder in self._folders(dataset)]

    def format_of(self, dataset: Dataset) -> FileFormat:
        """Return the file format that the dataset was written in."""
        return FORMATS[self.datasets[dataset.name]["format"]]

    def _folders(
        self, dataset: Dataset, partitions: Partitions | None = None
    ) -> list[str]:
        folders = self.datasets.get(dataset.name, {}).get("folders", [])
        if partitions is None:
            return folders
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _schema(self, dataset: Dataset) -> StructType:
        if dataset in self:
            return StructType.fromJson(self.datasets[dataset.name]["schema"])
        if dataset.columns:
            return StructType.fromDDL(dataset.columns)
        raise FileNotFoundError(
            f"{self.root.path} holds no complete dataset {dataset.name}"
        )

    def _scan(self, dataset: Dataset, folders: list[str]) -> DataFrame:
        schema = self._schema(dataset)
        if dataset.key:
            schema.add(_REMOVED, "boolean")
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).filter(lit(False))
        file_format = self.format_of(dataset)
        reader = self.spark.read.schema(schema).options(**file_format.read_options)
        if dataset.key or dataset.partition_by:
            # Partition discovery turns folders below basePath into columns, shadowing data columns of the same name.
            parent, *other_parents = {folder.rpartition("/")[0] for folder in folders}
            reader = reader.option(
                "basePath",
                (
                    self.root if dataset.key or other_parents else self.root / parent
                ).path,
            )
        return reader.load(
            [f"{self.root.path}/{folder}" for folder in folders], file_format.source
        )

    def _merged(
        self, dataset: Dataset, folders: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``folders`` on read, keeping the rows and tombstones that no later revision among them supersedes."""

        def scan(selected_folders: list[str]) -> DataFrame:
            df = self._scan(dataset, selected_folders)
            return df if matching is None else null_safe_semi_join(df, matching)

        revisions = sorted({_parse_revision(folder) for folder in folders})
        if not dataset.key or len(revisions) < 2:
            return scan(folders)
        # The base revision usually holds most rows, so it is only filtered; the deltas are deduplicated by key.
        base_df = scan(
            [folder for folder in folders if _parse_revision(folder) == revisions[0]]
        )
        delta_df = scan(
            [folder for folder in folders if _parse_revision(folder) != revisions[0]]
        )
        unchanged_df = null_safe_anti_join(base_df, delta_df.select(*dataset.key))
        if len(revisions) > 2:
            latest_row = max_by(struct("*"), struct("revision", ~col(_REMOVED)))
            delta_df = (
                delta_df.groupBy(*dataset.key)
                .agg(latest_row.alias("newest"))
                .select("newest.*")
            )
        return unchanged_df.unionByName(delta_df)

    def _visible(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        active_df = df.filter(~col(_REMOVED)) if dataset.key else df
        return active_df.select(*map(column_named, self._schema(dataset).names))


class Store(DatasetReader):
    """The datasets under ``root``, as of the latest committed revision. Assumes a single writer at a time.

    When a partition spans more than ``max_fragments`` revisions, its newer fragments are compacted.
    """

    def __init__(self, spark: SparkSession, root: str, max_fragments: int = 16):
        super().__init__(spark, Location(spark, root), {})
        self._max_fragments = max(max_fragments, 1)
        self.notes: dict[str, Any] = {}
        self.revision = self._newest(self._revisions())
        if self.revision:
            manifest = json.loads(self.manifest(self.revision).read_text())
            self.datasets = manifest["datasets"]
            self.notes = manifest["notes"]

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create a store in the shared scratch space that exists for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, label))

    @property
    def path(self) -> str:
        """The folder of the latest committed revision."""
        return self._folder(self.revision).path

    def manifest(self, revision: int) -> Location:
        """Return the location of a revision's manifest, which exists only once all its data files are written."""
        return self._folder(revision) / "_SUCCESS"

    @contextmanager
    def revise(self, **notes: Any) -> Iterator[Revision]:
        """Update datasets and the ``notes`` metadata atomically, committing only if the block exits without error."""
        revision = Revision(
            self, max(self._later_attempts(), default=self.revision) + 1
        )
        (revision.folder / "_STARTED").create()
        yield revision
        if self._newest(self._later_attempts()) > self.revision:
            raise RuntimeError(
                f"another run changed {self.root.path} meanwhile; start this one again"
            )
        notes = self.notes | notes
        self._commit(
            revision, json.dumps({"notes": notes, "datasets": revision.datasets})
        )
        self.revision, self.datasets, self.notes = (
            revision.number,
            revision.datasets,
            notes,
        )
        for dataset in revision.changed:
            self._compact(dataset)

    def superseded(self) -> list[str]:
        """Return the folders of earlier revisions that no dataset references, for a retention policy to expire."""
        referenced = {
            _parse_revision(folder)
            for entry in self.datasets.values()
            for folder in entry["folders"]
        }
        unreferenced = [
            number
            for number in self._revisions()
            if number < self.revision and number not in referenced
        ]
        return [self._folder(number).path for number in unreferenced]

    def _compact(self, dataset: Dataset) -> None:
        """Compact fragmented partitions.

        A folder larger than all later ones combined is skipped, so small changes do not rewrite a large table.
        """
        folders_to_merge = []
        for partition in self.partitions(dataset):
            folders = self._folders(dataset, [partition])
            if len(folders) > self._max_fragments:
                sizes = [(self.root / folder).size() for folder in folders]
                while len(sizes) > 2 and sizes[0] > sum(sizes[1:]):
                    del sizes[0]
                folders_to_merge += folders[-len(sizes) :]
        if folders_to_merge:
            with self.revise() as revision:
                revision.merge_folders(dataset, folders_to_merge)

    def _folder(self, revision: int) -> Location:
        return self.root / f"revision={revision}"

    def _revisions(self) -> list[int]:
        return sorted(_parse_revision(name) for name in self.root.names("revision="))

    def _later_attempts(self) -> list[int]:
        """Return the revisions started after the current one. Numbers are contiguous, so no full listing is needed."""
        return list(
            takewhile(
                lambda number: self._folder(number).exists(), count(self.revision + 1)
            )
        )

    def _newest(self, revisions: list[int]) -> int:
        """Return the latest committed revision in ``revisions``, or 0 if there is none."""
        return next(
            (
                number
                for number in reversed(revisions)
                if self.manifest(number).exists()
            ),
            0,
        )

    def _commit(self, revision: Revision, manifest: str) -> None:
        self.manifest(revision.number).create_at_once(manifest)


class Revision(DatasetReader):
    """A transaction opened by ``Store.revise``. Reads from it include its uncommitted changes.

    Each dataset can be written only once per revision.
    """

    def __init__(self, store: Store, number: int):
        super().__init__(store.spark, store.root, dict(store.datasets))
        self.number = number
        self.folder = store.root / f"revision={number}"
        self.changed: list[Dataset] = []

    def replace(
        self, dataset: Dataset, df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Overwrite the whole dataset, or the given partitions, including those for which ``df`` has no rows."""
        replaced_folders = set(self._folders(dataset, partitions))
        self._write(
            dataset,
            df,
            [
                folder
                for folder in self._folders(dataset)
                if folder not in replaced_folders
            ],
        )

    def withdraw(self, dataset: Dataset) -> None:
        """Drop the dataset from the manifest, if present, without deleting its files."""
        self.datasets.pop(dataset.name, None)

    def replace_split(
        self, df: DataFrame, condition: Column, matched: Dataset, rest: Dataset
    ) -> None:
        """Overwrite two datasets in one pass: rows that meet ``condition`` go to ``matched``, others to ``rest``."""
        if (
            rest
            != Dataset(
                rest.name,
                partition_by=matched.partition_by,
                file_format=matched.file_format,
            )
            or matched.key
        ):
            raise ValueError(
                f"datasets {matched.name} and {rest.name} must be laid out alike, and have no key"
            )
        tagged_df = df.withColumn(
            "dataset", when(condition, matched.name).otherwise(rest.name)
        )
        _save(tagged_df, matched, self.folder, ["dataset"])
        for dataset in (matched, rest):
            self._register(dataset, df.schema, [])

    def append(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows read back from storage, so downstream steps need not recompute them."""
        return self._visible(
            dataset,
            self._scan(dataset, self._write(dataset, df, self._folders(dataset))),
        )

    def append_new(
        self, dataset: Dataset, df: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Append and return the rows of ``df`` that match no stored row on the ``by`` columns."""
        if not self._folders(dataset):
            return self.append(dataset, df)
        with staged(df) as staged_df:
            return self.append(dataset, self.unseen(dataset, staged_df, by))

    def upsert(
        self,
        dataset: Dataset,
        df: DataFrame,
        remove_if: Column | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key, deleting the keys whose rows meet ``remove_if``.

        The keys of the stored rows in ``replacing`` are also deleted, unless ``df`` reinserts them. Rows with other
        keys are not rewritten.
        """
        if not dataset.key:
            raise ValueError(f"dataset {dataset.name} has no key to upsert by")
        if remove_if is not None:
            df = df.withColumn(_REMOVED, remove_if)
        if replacing is not None:
            tombstone_columns = dict.fromkeys(
                name for name in (*dataset.key, dataset.partition_by) if name
            )
            df = union_by_name(
                [df, replacing.select(*tombstone_columns, lit(True).alias(_REMOVED))]
            )
        self._write(dataset, df, self._folders(dataset))

    def merge_folders(self, dataset: Dataset, folders: list[str]) -> None:
        """Compact ``folders``, the latest of their partitions, into one per partition without changing any data."""
        df = self._merged(dataset, folders)
        if len(folders) == len(
            self._folders(
                dataset, {_parse_partition_value(folder) for folder in folders}
            )
        ):
            df = self._visible(dataset, df)
        self._write(
            dataset,
            df,
            [folder for folder in self._folders(dataset) if folder not in folders],
        )

    def _write(self, dataset: Dataset, df: DataFrame, kept: list[str]) -> list[str]:
        schema = (
            StructType.fromDDL(dataset.columns)
            if dataset.columns
            else df.drop(_REMOVED).schema
        )
        columns = [column_named(field.name).cast(field.dataType) for field in schema]
        if dataset.key:
            columns.append(
                (holds(col(_REMOVED)) if _REMOVED in df.columns else lit(False)).alias(
                    _REMOVED
                )
            )
        _save(df.select(*columns), dataset, self.folder / f"dataset={dataset.name}")
        return self._register(dataset, schema, kept)

    def _register(
        self, dataset: Dataset, schema: StructType, kept: list[str]
    ) -> list[str]:
        """Record ``kept`` and the newly written folders in the dataset's manifest entry, and return the new ones."""
        if dataset in self.changed:
            raise ValueError(
                f"dataset {dataset.name} was written twice in one revision"
            )
        folder = f"revision={self.number}/dataset={dataset.name}"
        new_folders = [folder]
        if dataset.partition_by:
            new_folders = [
                f"{folder}/{name}"
                for name in (self.root / folder).names(f"{dataset.partition_by}=")
            ]
        self.datasets[dataset.name] = {
            "format": dataset.file_format.source,
            "schema": schema.jsonValue(),
            "folders": kept + new_folders,
        }
        self.changed.append(dataset)
        return new_folders


def _save(
    df: DataFrame, dataset: Dataset, target: Location, partition_by: Sequence[str] = ()
) -> None:
    partition_by = [*partition_by, *filter(None, [dataset.partition_by])]
    if dataset.buckets:
        return dataset.buckets.save(
            df, target.address, partition_by, **_NO_SUCCESS_FILE_OPTIONS
        )
    # Rebalancing coalesces a small partition into one file, and still splits a large one across many tasks.
    writer = (
        df.hint("rebalance", *partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    writer = writer.options(
        **dataset.file_format.write_options, **_NO_SUCCESS_FILE_OPTIONS
    )
    return writer.save(target.path, dataset.file_format.source, mode="append")


def _parse_partition_value(folder: str) -> str:
    """Return the folder's partition value. An unpartitioned dataset uses its name, so it acts as one partition."""
    return folder.rpartition("=")[2]


def _parse_revision(folder: str) -> int:
    return int(folder.split("/")[0].removeprefix("revision="))
