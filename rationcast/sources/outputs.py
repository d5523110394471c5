"""Versioned output publishing that replaces earlier results without exposing failed writes.

An output is a folder that any tool can read. Each new result is first written to a version folder
that readers ignore, and is committed once its marker file exists. Its files are then swapped with
those of the previous version::

    district_plan/part-*.csv                                  the current result
    district_plan/_versions/v000001/part-*.csv, _COMMITTED    superseded
    district_plan/_versions/v000002/_COMMITTED                lists the files of the current result
    district_plan/_versions/v000003/part-*.csv                an uncommitted write; ignored

Unlike Spark's overwrite mode, this preserves the last good result if a run fails. A run deletes
only the superseded versions that it wrote itself; those of earlier runs are left to a retention
policy. Models and keyed tables, which only this library reads, stay in their version folders.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rationcast.functions.numbers import quoted
from rationcast.sources import files

_MARKER = "_COMMITTED"
_VERSIONS = "_versions"
_DOCUMENT = "document.json"
_NOT_HIDDEN = "[!_.]*"

# Version folders created by this run.
_made_here: set[str] = set()

# RFC 4180 quoting with no whitespace trimming, so strings round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingOutputError(FileNotFoundError):
    """Raised when a required upstream output has not been published."""

    def __init__(self, path: str) -> None:
        super().__init__(
            f"Nothing is published at {path}; run the job that writes it first"
        )


@dataclass(frozen=True)
class Version:
    """A version of an output, with its commit metadata in ``note``."""

    number: int
    path: str
    note: dict[str, Any]


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    names = files.list_child_names(spark, f"{path}/{_VERSIONS}", "v[0-9]*")
    return sorted((int(name[1:]) for name in names if name[1:].isdigit()), reverse=True)


def version_folder(path: str, number: int) -> str:
    """Return the folder path for the given version of an output."""
    return f"{path.rstrip('/')}/{_VERSIONS}/v{number:06d}"


def _iter_committed_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the committed versions, newest first."""
    for number in _list_version_numbers(spark, path):
        folder = version_folder(path, number)
        if files.exists(spark, marker := f"{folder}/{_MARKER}"):
            yield Version(number, folder, json.loads(files.read_text(spark, marker)))


def _promote_latest_version(spark: SparkSession, path: str) -> None:
    """Swap the latest version's files into the output folder, or resume an interrupted swap."""
    latest, *previous = islice(_iter_committed_versions(spark, path), 2)
    expected = set(latest.note["entries"])
    pending = set(files.list_child_names(spark, latest.path))
    other_entries = set(files.list_child_names(spark, path)) - (expected - pending)
    for version in previous:
        for name in other_entries.intersection(version.note.get("entries", ())):
            files.move(spark, f"{path}/{name}", f"{version.path}/{name}")
    for name in expected & pending:
        files.move(spark, f"{latest.path}/{name}", f"{path}/{name}")


def live_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return the latest full version and subsequent change sets, oldest first."""
    versions = []
    for version in _iter_committed_versions(spark, path):
        if "entries" in version.note:
            if not versions:
                _promote_latest_version(spark, path)
            version = replace(version, path=path)
        versions.append(version)
        if not version.note.get("changes_only"):
            break
    return versions[::-1]


def current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, if any."""
    versions = live_versions(spark, path)
    return versions[-1] if versions else None


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the version folders that new readers no longer use, for retention cleanup."""
    oldest_live, *_ = live_versions(spark, path) or [Version(0, path, {})]
    referenced_versions = set(map(int, oldest_live.note.get("borrows", ())))
    numbers = sorted(set(_list_version_numbers(spark, path)) - referenced_versions)
    return [
        version_folder(path, number)
        for number in numbers
        if number < oldest_live.number
    ]


def remove_superseded_versions(spark: SparkSession, path: str) -> None:
    """Delete the superseded versions written by the current run."""
    for folder in _made_here.intersection(superseded_folders(spark, path)):
        files.remove_folder(spark, folder)
        _made_here.remove(folder)


@contextmanager
def new_version(spark: SparkSession, path: str, **metadata: Any) -> Iterator[Version]:
    """Allocate the next version and commit it if the ``with`` block succeeds.

    Concurrent writes to the same output are not supported.
    """
    number = max(_list_version_numbers(spark, path), default=0) + 1
    version = Version(number, version_folder(path, number), metadata)
    _made_here.add(version.path)
    yield version
    files.create_text_file_atomically(
        spark, f"{version.path}/{_MARKER}", json.dumps(metadata)
    )


@contextmanager
def _overwrite_version(
    spark: SparkSession, path: str, **metadata: Any
) -> Iterator[Version]:
    """Like ``new_version``, but promote the files to ``path``, replacing the previous version's."""
    previous = current_version(spark, path)
    untracked = set(files.list_child_names(spark, path, _NOT_HIDDEN))
    if untracked := untracked.difference(
        previous.note.get("entries", ()) if previous else ()
    ):
        raise FileExistsError(
            f"{path} holds files that weren't published there: {min(untracked)}"
        )
    with new_version(spark, path, **metadata) as version:
        yield version
        version.note["entries"] = files.list_child_names(
            spark, version.path, _NOT_HIDDEN
        )
    _promote_latest_version(spark, path)
    remove_superseded_versions(spark, path)


def resolve_version(
    spark: SparkSession, path: str, *, optional: bool = False
) -> Version | None:
    """Resolve a path to its current version, or to unversioned files written by another tool."""
    if _list_version_numbers(spark, path):
        version = current_version(spark, path)
    else:
        version = Version(0, path, {}) if files.exists(spark, path) else None
    if version is None and not optional:
        raise MissingOutputError(path)
    return version


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune work on it."""
    return spark.createDataFrame([], schema).limit(0)


def publish_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the output with ``rows`` as Parquet and read the result back."""
    spark = rows.sparkSession
    with _overwrite_version(spark, path, schema=rows.schema.jsonValue()) as version:
        rows.write.parquet(version.path, partitionBy=list(partition_by))
    return read_parquet(spark, path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet output with the schema that it was published with."""
    version = resolve_version(spark, path)
    if version.note.get("changes_only"):
        raise ValueError(
            f"{path} is a keyed table, whose newest version holds only changes"
        )
    if "schema" not in version.note:
        return spark.read.parquet(version.path)
    schema = StructType.fromJson(version.note["schema"])
    # Restore the column order, since Spark puts partition columns last.
    return (
        spark.read.schema(schema)
        .parquet(version.path)
        .selectExpr(*map(quoted, schema.names))
    )


def publish_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the output with ``rows`` as CSV with a header and read the result back."""
    spark = rows.sparkSession
    observation = Observation()
    row_text = F.concat_ws(
        "", *(quoted(name) for name, dtype in rows.dtypes if dtype == "string")
    )
    is_multiline = F.bool_or(row_text.contains("\n") | row_text.contains("\r")).alias(
        "line_breaks"
    )
    with _overwrite_version(spark, path, header=rows.columns, line_end="\n") as version:
        rows.observe(observation, is_multiline).write.options(**CSV_OPTIONS).csv(
            version.path, lineSep="\n"
        )
        version.note["line_breaks"] = bool(observation.get["line_breaks"])
        version.note["metadata"] = {
            f.name: f.metadata for f in rows.schema if f.metadata
        }
    return read_csv(spark, path, rows.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, optional: bool = False
) -> DataFrame:
    """Read a CSV output with a declared schema; empty strings are read as null.

    A header that doesn't match the schema fails immediately for published outputs and lazily for
    unversioned files. A missing ``optional`` output returns an empty DataFrame.
    """
    version = resolve_version(spark, path, optional=optional)
    if version is None:
        return empty_table(spark, schema)
    if (header := version.note.get("header", schema.names)) != schema.names:
        raise ValueError(
            f"The header of {path} is {header}, but {schema.names} was expected"
        )
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST")
    is_multiline = has_line_breaks(spark, version)
    line_sep = version.note.get("line_end")
    return reader.csv(
        version.path, multiLine=is_multiline, enforceSchema=False, lineSep=line_sep
    )


def has_line_breaks(spark: SparkSession, version: Version) -> bool:
    """Return whether the CSV files may have multiline fields, which prevent file splitting.

    Published outputs record this in their commit metadata. Other files are scanned in parallel for
    a quote that isn't part of a quoted field opened and closed on the same line.
    """
    if "line_breaks" in version.note:
        return version.note["line_breaks"]
    lines_df = spark.read.text(version.path).filter(F.col("value").contains('"'))
    unquoted = F.regexp_replace("value", r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])', "")
    return not lines_df.filter(unquoted.contains('"')).isEmpty()


def publish_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the output with ``rows`` as JSON Lines and read the result back."""
    spark = rows.sparkSession
    with _overwrite_version(spark, path, one_per_line=True) as version:
        rows.write.json(version.path, ignoreNullFields=False)
    return read_json(spark, path, rows.schema)


def read_json(
    spark: SparkSession, path: str, schema: StructType, *, optional: bool = False
) -> DataFrame:
    """Read a JSON output or an unversioned multiline JSON file with a declared schema.

    Missing fields are read as null. A missing ``optional`` output returns an empty DataFrame.
    """
    version = resolve_version(spark, path, optional=optional)
    if version is None:
        return empty_table(spark, schema)
    is_multiline = not version.note.get("one_per_line")
    return spark.read.json(
        version.path, schema, multiLine=is_multiline, mode="FAILFAST"
    )


def publish_document(spark: SparkSession, document: dict[str, Any], path: str) -> None:
    """Overwrite the output with a small JSON document, such as settings or a manifest."""
    with _overwrite_version(spark, path) as version:
        files.create_text_file_atomically(
            spark, f"{version.path}/{_DOCUMENT}", json.dumps(document, indent=2)
        )


def read_document(
    spark: SparkSession, path: str, *, optional: bool = False
) -> dict[str, Any]:
    """Read a published document, or return an empty dict if it is ``optional`` and missing."""
    version = resolve_version(spark, path, optional=optional)
    return (
        json.loads(files.read_text(spark, f"{version.path}/{_DOCUMENT}"))
        if version
        else {}
    )
