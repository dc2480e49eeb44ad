"""Versioned Parquet tables with atomic writes.

Every write goes to a new numbered directory and is committed only when Spark writes its ``_SUCCESS``
marker. A table consists of its latest committed snapshot plus all later committed writes::

    daily_prices/00000001-snapshot/
    daily_prices/00000002-append/

A ``merged`` write supersedes all appends between the snapshot and itself.
Nothing is overwritten or deleted, so concurrent readers are unaffected. A single writer is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from factorsieve.folders import Folder, materialise
from factorsieve.operators.keyed import get_last_per_key, filter_by_keys
from factorsieve.operators.reshape import union_all
from factorsieve.session import create_local_df

_WRITE_FOLDER_PATTERN = re.compile(r"(\d{8})-(snapshot|append|merged|upsert)(?:-(.+))?")


class _Write(NamedTuple):
    folder: str
    number: int
    kind: str
    label: str | None


class Table:
    """A versioned Parquet table stored at ``path``.

    If ``schema`` is given, writes are conformed to it and a table with no writes reads as empty.
    ``key`` is required for ``upsert`` and ``append_absent``. ``layout`` defines derived partition
    columns, which are not returned on read. If ``max_writes`` is set, the table merges its appends
    or compacts its upserts whenever a read would scan more than that many write directories.

    Each write method returns the written rows, read back from storage. A write with a ``label``
    is skipped if that label has already been committed, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        layout: Mapping[str, Column] | None = None,
        max_writes: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._layout = dict(layout or {})
        self._max_writes = max_writes
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return bool(self._current_writes())

    def read(
        self, matching: DataFrame | None = None, folders: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally semi-joined to ``matching`` on all of that DataFrame's columns.

        ``folders`` is a predicate on the partition columns, used for best-effort partition pruning.
        """
        writes = self._current_writes()

        def filter_matching(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").select(df.columns)

        if all(write.kind != "upsert" for write in writes):
            if writes and folders is not None:
                return filter_matching(
                    union_all(self._scan_folders(write, folders) for write in writes)
                )
            return filter_matching(self._scan(*writes))
        versioned_df = union_all(
            self._scan(write).withColumn("_write", lit(write.number))
            for write in writes
        )
        return get_last_per_key(filter_matching(versioned_df), self.key, "_write").drop(
            "_write"
        )

    def version(self) -> int:
        """Return the table version, which increases with every committed write."""
        return max((write.number for write in self._current_writes()), default=0)

    def newest_label(self) -> str | None:
        return next((write.label for write in self._current_writes()), None)

    def appended_since(self, version: int) -> DataFrame | None:
        """Return all rows appended after ``version``, possibly along with some older rows.

        Return ``None`` if a later snapshot or upsert may have changed existing rows.
        """
        newer_writes = [
            write for write in self._current_writes() if write.number > version
        ]
        return (
            self._scan(*newer_writes)
            if all(write.kind in ("append", "merged") for write in newer_writes)
            else None
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        return self._write(df, "snapshot", label)

    def replace_if_changed(self, df: DataFrame) -> DataFrame:
        """Like ``replace``, but skip the write if the table already contains exactly these rows."""
        if self.exists() and _have_same_rows(self.read(), df):
            return self.read()
        return self.replace(df)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return self._write(df, "append", label)

    def append_absent(self, df: DataFrame) -> DataFrame:
        """Append rows whose key is not already in the table. ``df`` must be unique by key.

        The anti-join uses only the stored rows that match ``df`` on the first key column.
        """
        df = materialise(df)
        existing_df = filter_by_keys(self.read(), df, self.key[0])
        return self.append(
            df.join(existing_df, self.key, "left_anti").select(df.columns)
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Insert or update rows by key without rewriting existing files."""
        return self._write(df, "upsert", label)

    def compact(self) -> None:
        """Rewrite the table as one snapshot so that reads scan a single write directory."""
        if len(self._current_writes()) > 1:
            self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by later writes, which a retention policy may delete."""
        current_writes = self._current_writes()
        latest_version = self.version()
        superseded = [
            write
            for write in self._writes()
            if write.number < latest_version and write not in current_writes
        ]
        return [f"{self.path}/{write.folder}" for write in superseded]

    def _writes(self) -> list[_Write]:
        matches = filter(
            None, map(_WRITE_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return [
            _Write(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _is_finished(self, write: _Write) -> bool:
        return self._folder.holds(f"{write.folder}/_SUCCESS")

    def _current_writes(self) -> list[_Write]:
        current_writes = []
        for write in reversed(self._writes()):
            is_superseded = (
                current_writes
                and current_writes[-1].kind == "merged"
                and write.kind != "snapshot"
            )
            if not is_superseded and self._is_finished(write):
                current_writes.append(write)
                if write.kind == "snapshot":
                    break
        return current_writes

    def _scan(self, *writes: _Write) -> DataFrame:
        if not writes:
            if self.schema is None:
                raise FileNotFoundError(f"no finished write in {self.path}")
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.option("recursiveFileLookup", True)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*[f"{self.path}/{write.folder}" for write in writes])

    def _scan_folders(self, write: _Write, partition_filter: Column) -> DataFrame:
        # Partition discovery supports only one root path at a time, so scan each write separately.
        partitioned_schema = self._scan().withColumns(self._layout).schema
        df = self.spark.read.schema(partitioned_schema).parquet(
            f"{self.path}/{write.folder}"
        )
        return df.filter(partition_filter).drop(*self._layout)

    def _write(self, df: DataFrame, kind: str, label: str | None = None) -> DataFrame:
        if self.schema is None:
            self.schema = df.schema.toNullable()
        existing_writes = self._writes()
        for write in existing_writes:
            if label is not None and write.label == label and self._is_finished(write):
                return self._scan(write)

        next_version = existing_writes[-1].number + 1 if existing_writes else 1
        write = _Write(
            "-".join(filter(None, [f"{next_version:08d}", kind, label])),
            next_version,
            kind,
            label,
        )
        df = df.to(self.schema)
        if self._layout:
            # Spark sorts by the partition columns anyway. Also sorting by the key enables data skipping on it.
            df = df.withColumns(self._layout).sortWithinPartitions(
                *self._layout, *self.key
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*self._layout).parquet(f"{self.path}/{write.folder}")
        if (
            self._max_writes is not None
            and kind != "merged"
            and len(self._current_writes()) > self._max_writes
        ):
            current_writes = self._current_writes()
            if any(entry.kind == "upsert" for entry in current_writes):
                self.compact()
            else:
                self._write(
                    self._scan(
                        *[entry for entry in current_writes if entry.kind != "snapshot"]
                    ),
                    "merged",
                )
        return self._scan(write)


def save(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the rows read back from storage."""
    return Table(df.sparkSession, path).replace(df)


def _have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    if left_df.dtypes != right_df.dtypes:
        return False
    union_df = left_df.withColumn("_side", lit(1)).union(
        right_df.withColumn("_side", lit(-1))
    )
    return (
        union_df.groupBy(left_df.columns)
        .agg(F.sum("_side").alias("_surplus"))
        .filter("_surplus != 0")
        .isEmpty()
    )
