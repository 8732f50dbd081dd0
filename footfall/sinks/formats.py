"""Supported file formats for stored datasets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class FileFormat:
    """A Spark data source with the write and read options needed for a lossless round trip."""

    source: str
    write_options: Mapping[str, str | bool] = field(default_factory=dict)
    read_options: Mapping[str, str | bool] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# Spreadsheet-compatible dialect: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless nullValue is set to a
# sentinel, so use a Unicode noncharacter, which is reserved for this kind of internal use.
CSV = FileFormat(
    "csv",
    write_options=_CSV_DIALECT,
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "nullValue": "\uffff",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
)

FORMATS = {file_format.source: file_format for file_format in (PARQUET, CSV)}
