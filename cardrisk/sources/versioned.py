"""Versioned Parquet datasets with idempotent writes.

Each version is a ``version=N`` subfolder. It is committed once its marker file exists and is
immutable after that. A dataset has one writer at a time, which must use consecutive versions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from cardrisk.sources.folders import Folder

_COMMITTED = "_COMMITTED"
_VERSION_COLUMN = "version"
_IS_KEY_METADATA = "cardrisk.is_key"


class VersionFolders:
    """Reads and writes the ``version=N`` subfolders of a folder."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, df: DataFrame, version: int) -> None:
        """Write and commit a version, unless it is already committed."""
        if self.has(version):
            # A replayed micro-batch must still run, or its stream would not commit its state.
            df.write.format("noop").mode("append").save()
        else:
            df.write.parquet(self._folder_of(version).path, mode="overwrite")
            self._folder_of(version).mark(_COMMITTED)

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return self._folder_of(version).has_mark(_COMMITTED)

    def listed(self) -> list[int]:
        """Return all committed versions, oldest first."""
        names = self.folder.marked_children(_COMMITTED)
        return sorted(int(name.removeprefix(f"{_VERSION_COLUMN}=")) for name in names)

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        if not versions:
            raise FileNotFoundError(
                f"nothing has been stored in {self.folder.path} yet"
            )
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        return reader.parquet(*self.paths(versions))

    def paths(self, versions: Sequence[int]) -> list[str]:
        """Return the folder paths of the given versions."""
        return [self._folder_of(version).path for version in versions]

    def _folder_of(self, version: int) -> Folder:
        return self.folder / f"{_VERSION_COLUMN}={version}"


class VersionedTable(ABC):
    """Base class for tables stored as small incremental versions and larger compacted versions."""

    def __init__(self, changes: Folder, compacted: Folder):
        self._changes = VersionFolders(changes)
        self._compacted = VersionFolders(compacted)

    def write(self, df: DataFrame, version: int) -> None:
        """Write and commit a version, unless it is already committed."""
        self._changes.write(df, version)

    def versions(self) -> list[int]:
        """Return the live versions that a read scans, oldest first."""
        compacted, changes = self._live_versions()
        return compacted + changes

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def compact(self) -> list[str]:
        """Merge the versions written since the last compaction, so that reads can skip them.

        Returns the paths of obsolete folders. They are left in place for in-flight readers, and
        for the storage retention policy to delete.
        """
        compacted, changes = self._live_versions()
        if changes:
            self._compacted.write(self._compaction(compacted, changes), changes[-1])
        live, _ = self._live_versions()
        merged = [
            version
            for version in self._changes.listed()
            if version <= max(live, default=-1)
        ]
        superseded = [
            version for version in self._compacted.listed() if version not in live
        ]
        return self._changes.paths(merged) + self._compacted.paths(superseded)

    def _live_versions(self) -> tuple[list[int], list[int]]:
        """Return the live compacted versions and later changes, without listing older changes."""
        if compacted := self._live_compactions():
            return compacted, list(
                takewhile(self._changes.has, count(compacted[-1] + 1))
            )
        return [], self._changes.listed()

    def _stored_rows(self, compacted: list[int], changes: list[int]) -> DataFrame:
        if not compacted:
            return self._changes.read(changes)
        df = self._compacted.read(compacted)
        return df.unionByName(self._changes.read(changes)) if changes else df

    @abstractmethod
    def _live_compactions(self) -> list[int]:
        """Return the compacted versions that have not been superseded."""

    @abstractmethod
    def _compaction(self, compacted: list[int], changes: list[int]) -> DataFrame:
        """Return the rows to write as the next compacted version."""


class AppendTable(VersionedTable):
    """An append-only table: the union of all its versions. Compaction rewrites a row only once."""

    def __init__(self, folder: Folder):
        super().__init__(folder, folder / "merged")

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._stored_rows(*self._live_versions()).drop(_VERSION_COLUMN)

    def _live_compactions(self) -> list[int]:
        return self._compacted.listed()

    def _compaction(self, compacted: list[int], changes: list[int]) -> DataFrame:
        return self._changes.read(changes).drop(_VERSION_COLUMN).hint("rebalance")


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, in which later versions replace earlier ones.

    A write stores only the changed rows, so its cost is independent of the table size.
    A read selects the latest row for each key. Null is treated as a regular key value.
    """

    def __init__(self, folder: Folder, keys: Sequence[str]):
        super().__init__(folder / "changes", folder / "snapshots")
        self.keys = list(keys)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> UpsertTable:
        """Open an existing table, reading its key columns from the schema metadata."""
        folder = Folder(spark, path)
        unkeyed_table = cls(folder, keys=[])
        schema = unkeyed_table._stored_rows(*unkeyed_table._live_versions()).schema
        keys = [field.name for field in schema if field.metadata.get(_IS_KEY_METADATA)]
        if not keys:
            raise ValueError(f"the files in {path} name no key columns")
        return cls(folder, keys)

    def write(self, df: DataFrame, version: int) -> None:
        """Upsert rows (at most one per key), unless the version is already committed."""
        for key in self.keys:
            df = df.withMetadata(key, {_IS_KEY_METADATA: True})
        super().write(df, version)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._compaction(*self._live_versions())
        for key in self.keys:
            df = df.withMetadata(key, {})
        return df

    def _live_compactions(self) -> list[int]:
        return self._compacted.listed()[-1:]

    def _compaction(self, compacted: list[int], changes: list[int]) -> DataFrame:
        df = self._stored_rows(compacted, changes)
        if len(compacted + changes) > 1:
            row_num = row_number().over(
                Window.partitionBy(self.keys).orderBy(desc(_VERSION_COLUMN))
            )
            df = df.withColumn("_age", row_num).filter(col("_age") == 1)
        return df.drop(_VERSION_COLUMN, "_age")


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table at ``path``, detecting whether it is an append or an upsert table."""
    append_table = AppendTable(Folder(spark, path))
    return append_table if append_table.versions() else UpsertTable.open(spark, path)
