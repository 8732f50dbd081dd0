"""Range partitioning by id, so that a small update reads only a few of a table's files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, percentile_approx, pmod, shiftright

from footfall.operators.frames import collect_distinct_values
from footfall.sinks.store import Store

ID_RANGE_COLUMN = "id_range"
IDS_PER_RANGE = 4_000_000

# Range numbers wrap around so that outlier ids cannot create an unbounded number of partitions. The table can grow
# to this multiple of its initial size before two ranges share a partition.
_GROWTH_HEADROOM = 32


@dataclass(frozen=True)
class IdRanges:
    """Ranges of ``2 ** bits`` consecutive values of ``column``. A store's ranges are fixed at its initial load."""

    column: str
    bits: int
    n_folders: int

    @classmethod
    def fitted(
        cls, df: DataFrame, column: str, ids_per_range: int = IDS_PER_RANGE
    ) -> IdRanges:
        """Size ranges to about ``ids_per_range`` ids each, based on the id density in the interquartile range."""
        n_rows, quartiles = df.agg(
            count(column), percentile_approx(column, [0.25, 0.75], 1000)
        ).first()
        q1, q3 = quartiles or (0, 0)
        width = max(2 * (q3 - q1) * ids_per_range // max(n_rows, 1), ids_per_range)
        return cls(
            column,
            min((width - 1).bit_length(), 63),
            _GROWTH_HEADROOM * (n_rows // ids_per_range + 1),
        )

    @classmethod
    def of(cls, store: Store) -> IdRanges:
        """Return the ranges saved in the metadata of ``store`` at its initial load."""
        if "id_ranges" not in store.notes:
            raise FileNotFoundError(
                f"{store.root.path} holds no table that is divided by id; load it first"
            )
        return cls(**store.notes["id_ranges"])

    @classmethod
    def of_or_fitted(
        cls,
        store: Store,
        df: DataFrame,
        column: str,
        ids_per_range: int = IDS_PER_RANGE,
    ) -> IdRanges:
        """Return the saved ranges of ``store``, or compute them from ``df`` on the initial load."""
        return (
            cls.of(store) if store.revision else cls.fitted(df, column, ids_per_range)
        )

    @property
    def notes(self) -> dict[str, dict]:
        return {"id_ranges": vars(self)}

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column ``ID_RANGE_COLUMN`` to ``df``. It is null for a null id."""
        range_number = pmod(shiftright(self.column, self.bits), lit(self.n_folders))
        return df.withColumn(ID_RANGE_COLUMN, range_number.cast("int"))

    def touched_by(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values for the rows in ``df``."""
        return collect_distinct_values(self.placed(df), ID_RANGE_COLUMN)
