"""Parquet tables with idempotent writes, so a restarted job neither loses nor duplicates rows.

Every write has a sequence number, usually the micro-batch id. A write whose number is already
stored is skipped, and stored data is never overwritten or deleted.
"""

import sys
from collections.abc import Callable, Container

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faunaflow.sources.folders import Folder

NO_STORED_INCREMENT = -1

_MAX_KEY_RANGES = 31


class AppendTable:
    """An append-only table that stores each increment in an `increment=<n>` partition.

    With `split_by`, each value of that column gets its own subtable, `<column>=<value>`.
    Subtables are written in one pass and can be read separately or together. With `bucket_by`,
    each increment is further partitioned by that column to enable partition pruning.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        split_by: str | None = None,
        bucket_by: str | None = None,
        rows_per_file: int = 0,
    ):
        self.folder = folder
        self._schema = schema
        self._split_by = [split_by] if split_by else []
        self._layout = [
            *self._split_by,
            "increment",
            *([bucket_by] if bucket_by else []),
        ]
        self._rows_per_file = rows_per_file

    def append(self, df: DataFrame, increment: int, sort_by: str | None = None) -> None:
        """Append `df`, conformed to the table schema. An empty increment creates no partition."""
        partition_name = f"increment={increment}"
        if (self.folder / partition_name).exists():
            return
        typed_df = df.to(StructType.fromDDL(self._schema)).withColumn(
            "increment", F.lit(increment)
        )
        if sort_by:
            typed_df = typed_df.sortWithinPartitions(*self._layout, sort_by)
        with self.folder.draft() as staging:
            writer = typed_df.write.option("maxRecordsPerFile", self._rows_per_file)
            writer.partitionBy(*self._layout).parquet(staging.path)
            for partition in self._parts(staging):
                (staging / partition).publish_as(self.folder / partition)

    def increments(self) -> list[int]:
        """Return the stored increment numbers in ascending order."""
        return sorted(
            {
                _parse_partition_number(partition)
                for partition in self._parts(self.folder)
            }
        )

    def last_increment(self) -> int:
        """Return the highest stored increment, or `NO_STORED_INCREMENT`."""
        return max(self.increments(), default=NO_STORED_INCREMENT)

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self.read_numbered().select(*StructType.fromDDL(self._schema).names)

    def read_numbered(self) -> DataFrame:
        """Read all stored rows with the `increment` column; filtering on it prunes partitions."""
        reader = self.folder.spark.read.schema(f"{self._schema}, increment bigint")
        return reader.parquet(self.folder.create().path)

    def read_increments(self, increments: Container[int]) -> DataFrame:
        """Read the given increments without listing the files of other partitions."""
        partitions = (
            p
            for p in self._parts(self.folder.create())
            if _parse_partition_number(p) in increments
        )
        reader = self.folder.spark.read.schema(self._schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*((self.folder / p).path for p in partitions)).drop(
            "increment"
        )

    def read_stream(self, **options: object) -> DataFrame:
        """Read the table as a stream of appended rows. Each consumer tracks its own offset."""
        # Put partition columns last, even if the stream starts before any partition exists.
        schema = StructType.fromDDL(f"{self._schema}, increment bigint")
        columns = [
            name for name in schema.names if name not in self._layout
        ] + self._layout
        reader = self.folder.spark.readStream.schema(
            StructType([schema[name] for name in columns])
        )
        return (
            reader.options(**options)
            .parquet(self.folder.create().path)
            .drop("increment")
        )

    def _tables(self, root: Folder) -> list[str]:
        if not self._split_by:
            return [""]
        return [f"{name}/" for name in root.names(f"{self._split_by[0]}=")]

    def _parts(self, root: Folder) -> list[str]:
        prefixes = self._tables(root)
        return [
            prefix + name
            for prefix in prefixes
            for name in (root / prefix).names("increment=")
        ]


class VersionedTable:
    """A table that stores each write as a full snapshot in a `version=<n>` directory."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._schema = schema

    def write(
        self, df: DataFrame, version: int | None = None, split_by: str | None = None
    ) -> None:
        """Write `df` as `version`, by default the next one. Older versions remain readable."""
        if version is None:
            version = self.last_version() + 1
        target = self.folder / f"version={version}"
        if target.exists():
            return
        with self.folder.draft() as staging:
            typed_df = df.to(StructType.fromDDL(self._schema))
            typed_df.write.parquet(staging.path, partitionBy=split_by)
            staging.publish_as(target)

    def last_version(self, before: int | None = None) -> int:
        """Return the highest stored version (below `before`, if given), or `NO_STORED_INCREMENT`."""
        versions = map(_parse_partition_number, self.folder.names("version="))
        return max(
            (v for v in versions if before is None or v < before),
            default=NO_STORED_INCREMENT,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read `last_version(before)`, or return an empty DataFrame if there is no such version."""
        version = self.last_version(before)
        paths = (
            []
            if version == NO_STORED_INCREMENT
            else [f"{self.folder.path}/version={version}"]
        )
        return self.folder.spark.read.schema(self._schema).parquet(*paths)


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with the increment, not the table.

    `merge` reduces rows to one per key, for example by summing or taking the latest value. It
    must be associative and commutative. Each increment is merged individually on write, and
    increments are merged with each other on read. A snapshot is written every `snapshot_every`
    increments, so a read never merges more than that many.

    With `sorted_by`, an integer key, files are range-partitioned and sorted by that key, so reads
    for specific keys can skip unrelated Parquet pages. With `keep_history`, increments are stored
    unmerged.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 30,
        sorted_by: str | None = None,
        keep_history: bool = False,
    ):
        self._upserts = AppendTable(folder / "upserts", schema)
        self._snapshots = VersionedTable(folder / "snapshots", schema)
        self._merge = merge
        self._snapshot_every = snapshot_every
        self._sorted_by = sorted_by
        self._keep_history = keep_history

    def upsert(self, df: DataFrame, increment: int) -> None:
        """Merge `df` into the table, unless `increment` has already been applied."""
        snapshot = self._snapshots.last_version()
        if increment < snapshot and increment not in self._upserts.increments():
            raise ValueError(
                f"increment {increment} is new but older than snapshot {snapshot}"
            )
        increment_df = df if self._keep_history else self._merge(df)
        self._upserts.append(
            self._in_key_order(increment_df), increment, self._sorted_by
        )
        if increment - snapshot >= self._snapshot_every:
            self._snapshots.write(
                self._in_key_order(self.read(before=increment + 1)), increment
            )

    def last_increment(self) -> int:
        """Return the highest non-empty increment, or `NO_STORED_INCREMENT`."""
        return self._upserts.last_increment()

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read one row per key, optionally limited to increments below `before` and to `keys`."""
        end = sys.maxsize if before is None else before
        recent_upserts = self._upserts.read_increments(
            range(self._snapshots.last_version(end) + 1, end)
        )
        df = self._snapshots.read(end).unionByName(recent_upserts)
        if keys is not None:
            if self._sorted_by:
                df = df.filter(_build_key_range_predicate(keys, self._sorted_by))
            df = df.join(keys, keys.columns, "left_semi")
        return self._merge(df)

    def history(self) -> DataFrame:
        """Read all stored rows without merging across increments."""
        return self._upserts.read()

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        sort_key = self._sorted_by
        return (
            df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
            if sort_key
            else df
        )


def _build_key_range_predicate(keys: DataFrame, key_column: str) -> str:
    """Build a SQL predicate of a few ranges covering `keys`; selective for few or clustered keys."""
    buckets = keys.dropna(subset=key_column).groupBy(
        F.pmod(F.shiftright(key_column, 10), _MAX_KEY_RANGES)
    )
    ranges = buckets.agg(F.min(key_column), F.max(key_column)).collect()
    return " or ".join(
        [
            f"{key_column} is null",
            *(f"{key_column} between {lo} and {hi}" for _, lo, hi in ranges),
        ]
    )


def _parse_partition_number(folder_name: str) -> int:
    return int(folder_name.rpartition("=")[2])
