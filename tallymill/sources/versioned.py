"""Versioned Parquet tables for merges and streaming writes.

Each write attempt uses its own folder and is committed only once Spark writes the success marker.
Partial writes are therefore invisible, commits are idempotent, and data is never modified during a
read. Each table supports one writer at a time.

Reads scan a bounded number of folders regardless of history length. Recent versions are
periodically compacted, and a pointer file lists the live folders.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, min_by, struct
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.arguments import Names, as_names, require_positive
from tallymill.operators.relational import union_all
from tallymill.plans.shaping import create_empty_df
from tallymill.plans.skew import prefilter_lookup

_WHOLE = "whole"
_CHANGES = "changes"
_SINCE = "since"
_LIVE_VERSION_POINTER = "_live"

# Side outputs committed atomically with a version, keyed by subfolder name (must start with "_").
Attachments = Mapping[str, DataFrame] | None


@dataclass(frozen=True)
class Version:
    """A folder holding the changes from versions ``first`` to ``number``, or a full snapshot."""

    number: int
    first: int
    is_whole: bool
    path: str

    @classmethod
    def at(cls, path: str) -> Self:
        """Parse a version from its folder name."""
        version_number, kind, _ = path.rpartition("/v")[2].split("-")
        first_number = {_WHOLE: 0, _CHANGES: version_number}.get(
            kind, kind.removeprefix(_SINCE)
        )
        return cls(int(version_number), int(first_number), kind == _WHOLE, path)


class VersionedTable:
    """A versioned table that supports appends and atomic overwrites.

    A read scans at most ``compact_every`` folders.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, compact_every: int = 16
    ):
        require_positive(compact_every=compact_every)
        self.spark = spark
        self.path = path
        self.schema = schema
        self.compact_every = compact_every

    def versions(self) -> Iterator[Version]:
        """Yield all committed versions, newest first, by listing the table folder."""
        previous_number = None
        for folder in storage.matching(self.spark, f"{self.path}/v[0-9]*-*-*"):
            version = Version.at(folder)
            if version.number != previous_number and storage.is_committed(
                self.spark, folder
            ):
                previous_number = version.number
                yield version

    def live(self) -> list[Version]:
        """Return the versions that make up the current table state, newest first."""
        live_versions = []
        for version in self._pointed_to() or self.versions():
            if not live_versions or version.number < live_versions[-1].first:
                live_versions.append(version)
            if version.is_whole:
                break
        return live_versions

    def latest(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((version.number for version in self.live()), -1)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan([version.path for version in self.live()], self.schema)

    def append(
        self, df: DataFrame, version_number: int, attachments: Attachments = None
    ) -> None:
        """Append rows as a new version. No-op if the table is at or past that version."""
        live_versions = self.live()
        if len(live_versions) < self.compact_every:
            self._commit(df, version_number, _CHANGES, attachments)
            return
        to_compact = self._to_absorb(live_versions, version_number)
        kind = (
            _WHOLE if to_compact == live_versions else f"{_SINCE}{to_compact[-1].first}"
        )
        merged_df = self._merged([self._typed(df), *self._layers(to_compact)])
        self._commit(merged_df, version_number, kind, attachments)

    def replace(
        self, df: DataFrame, version_number: int, attachments: Attachments = None
    ) -> None:
        """Overwrite the table as a new version. No-op if the table is at or past that version."""
        self._commit(df, version_number, _WHOLE, attachments)

    def attachments(self, name: str, schema: str) -> DataFrame:
        """Read the named attachment across all committed versions, including superseded ones."""
        committed_paths = {f"{version.path}/{name}" for version in self.versions()}
        folders = committed_paths.intersection(
            storage.matching(self.spark, f"{self.path}/v*/{name}")
        )
        return self._scan([f"{folder}/part-*" for folder in folders], schema)

    def latest_attachment(self, name: str, schema: str) -> DataFrame:
        """Read the named attachment from the latest version. All versions after 0 must have it."""
        latest = [version for version in self.live()[:1] if version.number > 0]
        return self._scan(
            [f"{version.path}/{name}/part-*" for version in latest], schema
        )

    def superseded(self) -> list[str]:
        """List superseded folders, whose top-level part files a retention policy can delete."""
        live_numbers = {version.number for version in self.live()}
        return [
            version.path
            for version in self.versions()
            if version.number not in live_numbers
        ]

    def _commit(
        self, df: DataFrame, version_number: int, kind: str, attachments: Attachments
    ) -> None:
        live_versions = self.live()
        if live_versions and version_number <= live_versions[0].number:
            return
        folder = f"{self.path}/v{version_number:010d}-{kind}-{uuid.uuid4().hex}"
        folder_names = [
            path.rpartition("/")[2]
            for path in (folder, *(version.path for version in live_versions))
        ]
        storage.write_metadata_file(
            self.spark,
            f"{self.path}/{_LIVE_VERSION_POINTER}",
            " ".join(folder_names) + "\n",
        )
        for name, attachment_df in (attachments or {}).items():
            attachment_df.write.parquet(f"{folder}/{name}")
        storage.save(self._typed(df), folder, "parquet", "append")

    def _pointed_to(self) -> list[Version]:
        """Return the committed versions in the pointer file, or [] if it is missing or truncated.

        The pointer is written before the data, so only its first entry can be uncommitted.
        """
        try:
            content = storage.read_metadata_file(
                self.spark, f"{self.path}/{_LIVE_VERSION_POINTER}"
            )
        except Py4JJavaError:
            # The writer is replacing the pointer. Falling back to a listing gives the same result.
            return []
        folders = (
            [f"{self.path}/{name}" for name in content.split()]
            if content.endswith("\n")
            else []
        )
        if folders and not storage.is_committed(self.spark, folders[0]):
            del folders[0]
        return list(map(Version.at, folders))

    def _to_absorb(
        self, live_versions: list[Version], version_number: int
    ) -> list[Version]:
        """Select the newest folders for compaction.

        Stop before the first folder that spans more versions than all newer ones combined. As in
        a binary counter, each row is rewritten a logarithmic number of times.
        """
        to_compact = live_versions[:1]
        for candidate in live_versions[1:]:
            if candidate.number - candidate.first >= version_number - candidate.number:
                break
            to_compact.append(candidate)
        return to_compact

    def _merged(self, version_dfs: list[DataFrame]) -> DataFrame:
        return union_all(*version_dfs).hint("rebalance")

    def _layers(self, versions: list[Version]) -> list[DataFrame]:
        return [self._scan([version.path], self.schema) for version in versions]

    def _typed(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return df.select(*(col(field.name).cast(field.dataType) for field in fields))

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads keep the latest row per key. To limit read cost, every ``compact_every``-th version is a
    full snapshot. A row that fails the SQL predicate ``exists`` is a tombstone for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Names,
        compact_every: int = 16,
        exists: str = "true",
    ):
        super().__init__(spark, path, schema, compact_every)
        self.keys = as_names(keys)
        self.exists = exists

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._merged(self._layers(self.live()))

    def upsert(
        self, df: DataFrame, version_number: int, attachments: Attachments = None
    ) -> None:
        """Upsert rows as a new version. Keys must be unique within ``df``."""
        self.append(df, version_number, attachments)

    def plus(self, increments: DataFrame) -> DataFrame:
        """Return each increment plus its stored total. ``was_stored`` flags existing keys."""
        keys = self.keys
        measures = [name for name in increments.columns if name not in keys]
        version_dfs = [
            prefilter_lookup(df, increments, keys) for df in self._layers(self.live())
        ]
        stored_df = self._merged(version_dfs).select(
            *keys, struct(*measures).alias("stored")
        )
        return increments.join(stored_df, keys, "left").select(
            *keys,
            *((col(m) + coalesce(f"stored.{m}", lit(0))).alias(m) for m in measures),
            isnotnull("stored").alias("was_stored"),
        )

    def _to_absorb(
        self, live_versions: list[Version], version_number: int
    ) -> list[Version]:
        return live_versions

    def _merged(self, version_dfs: list[DataFrame]) -> DataFrame:
        if len(version_dfs) < 2:
            return (
                version_dfs[0] if version_dfs else self._scan([], self.schema)
            ).filter(self.exists)
        columns = version_dfs[0].columns
        dfs_with_age = [
            df.withColumn("_age", lit(age)) for age, df in enumerate(version_dfs)
        ]
        latest_values = [
            min_by(name, "_age").alias(name)
            for name in columns
            if name not in self.keys
        ]
        return (
            union_all(*dfs_with_age)
            .groupBy(*self.keys)
            .agg(*latest_values)
            .select(*columns)
            .filter(self.exists)
        )
