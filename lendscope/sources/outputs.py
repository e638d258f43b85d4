"""Versioned storage for job outputs.

Every write goes to a new version directory, such as `loans/000002-full`, and is committed once Spark
writes its `_SUCCESS` marker. A job that fails mid-write therefore leaves the previous result readable,
and a rerun supersedes that result instead of appending to it. Nothing is ever deleted: superseded
versions are left to the storage retention policy. Concurrent writers to a directory are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from lendscope.operators.joins import dedupe_keep_last
from lendscope.sources.delimited import append_rows, write_csv
from lendscope.sources.folders import SUCCESS_MARKER_OPTIONS, list_names, new_run_folder

FULL = "full"
CHANGES = "changes"

# Compact a table into a full snapshot after this many incremental versions to bound the read cost.
CHANGES_PER_COMPACTION = 64


class OutputVersions:
    """The version directories of a single output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def finished(self) -> list[str]:
        """Return the directory names of the committed versions, oldest first."""
        return sorted(
            list_names(self.spark, self.path, holding="_SUCCESS"),
            key=_parse_version_number,
        )

    def last_finished(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(map(_parse_version_number, self.finished()), default=0)

    def current(self) -> list[str]:
        """Return the paths of the latest full snapshot and all versions committed after it."""
        names = self.finished()
        snapshot_idx = max(
            (i for i, name in enumerate(names) if name.endswith(FULL)), default=0
        )
        return [f"{self.path}/{name}" for name in names[snapshot_idx:]]

    def next(self, kind: str) -> str:
        """Return the path for the next version. Uncommitted version numbers are not reused."""
        last_version = max(
            map(_parse_version_number, list_names(self.spark, self.path)), default=0
        )
        return f"{self.path}/{last_version + 1:06d}-{kind}"


class StoredTable:
    """A Parquet table with atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.versions = OutputVersions(spark, path)
        self._schema = StructType.fromDDL(schema) if schema else None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.finished())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read a snapshot that is unaffected by later writes. Given a schema, the table need not exist yet."""
        return self._read(self.versions.current(), schema or self._schema)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self._write(df, FULL, partition_by)
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._write(df, CHANGES)

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose key is not in the table yet.

        The new keys are materialized first so that, if they are few, Spark broadcasts them instead of shuffling `df`.
        """
        if not self.exists():
            return df
        new_keys = (
            df.select(key).join(self.read().select(key), key, "left_anti").distinct()
        )
        return df.join(
            StoredTable(self.spark, f"{self.versions.path}_new_keys").replace(new_keys),
            key,
            "left_semi",
        )

    def _read(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(*paths)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _write(
        self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._schema = df.schema
        df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
            self.versions.next(kind)
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    Duplicate keys are resolved by last-write-wins, unless `combine` provides a custom merge.
    That function must be idempotent and independent of write order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path)
        self._keys = keys
        self._combine = combine or self._last_written

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and update existing ones. `df` must have one row per key."""
        self.append(df)
        if len(self.versions.current()) > CHANGES_PER_COMPACTION:
            self.replace(self.read())

    def _read(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        rows = super()._read(paths, schema)
        return self._combine(rows).select(*rows.columns) if len(paths) > 1 else rows

    def _last_written(self, rows: DataFrame) -> DataFrame:
        relative_path = substring_index("_metadata.file_path", "/", -2)
        versioned_rows = rows.withColumn(
            "_version", substring_index(relative_path, "-", 1).cast("bigint")
        )
        return dedupe_keep_last(versioned_rows, self._keys, ["_version"])


class JobOutput:
    """A job's output directory: `out_dir` if given, otherwise a new one under the session's shared directory."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.folder = str(out_dir) if out_dir else new_run_folder(spark, job)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def versions(self, name: str) -> OutputVersions:
        """Return the versions of the named output."""
        return OutputVersions(self.spark, self.path(name))

    def table(self, name: str, schema: str | None = None) -> StoredTable:
        """Return a handle to the named table, which need not exist yet."""
        return StoredTable(self.spark, self.path(name), schema)

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> KeyedTable:
        """Return a handle for upserting into the named table."""
        return KeyedTable(self.spark, self.path(name), keys, combine)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table with `df` and read it back, which also truncates the lineage."""
        return self.table(name).replace(df, partition_by)

    def export(self, name: str, df: DataFrame, header: bool = True) -> str:
        """Write `df` as the current version of a CSV output and return its directory."""
        version_dir = self.versions(name).next(FULL)
        write_csv(df, version_dir, header)
        return version_dir

    def export_appended(
        self, name: str, table: StoredTable, columns: Sequence[str]
    ) -> None:
        """Incrementally export an append-only table to headerless CSV, writing each version once."""
        exported_versions = set(self.versions(name).finished())
        for version in table.versions.finished():
            if version not in exported_versions:
                rows = self.spark.read.parquet(f"{table.versions.path}/{version}")
                append_rows(rows.select(*columns), f"{self.path(name)}/{version}")


def _parse_version_number(version: str) -> int:
    prefix = version.partition("-")[0]
    return int(prefix) if prefix.isdigit() else 0
