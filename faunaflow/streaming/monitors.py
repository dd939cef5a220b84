"""Streaming monitors for the staging feed, the API and its catalogs.

Rows can arrive days late and must never be dropped, so no watermark could safely close a window.
The monitors therefore keep their state in Parquet tables instead of the executors' state stores.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faunaflow.functions.statuses import is_success
from faunaflow.functions.times import MICROS_PER_SECOND, epoch_micros, time_bucket
from faunaflow.operators.fan_out import cached
from faunaflow.operators.joins import join_lookup
from faunaflow.operators.ordering import with_previous_row
from faunaflow.plans.warehouse.records import DELETE, is_insert
from faunaflow.registry import job
from faunaflow.sources.folders import Folder
from faunaflow.sources.scratch import scratch_scope, resolve_work_folder
from faunaflow.sources.stored import AppendTable, UpsertTable, VersionedTable
from faunaflow.streaming.jobs import LOAD_INTERVAL, IncrementalJob
from faunaflow.streaming.replay import replay_table

OUTAGE_GAP_SECONDS = 120

_CHANGE_COUNT_COLUMNS = ("change_count", "insert_count", "delete_count")
_SNAPSHOT_ORDER = ("fetched_at", "page_id")
_SNAPSHOT_SCHEMA = "page_id bigint, catalog_url string, fetched_at timestamp_ntz, declared_count bigint"


class LoadWindowsJob(IncrementalJob):
    """Counts changes per load window, kind and file."""

    columns = ("kind", "change_action", "filename", "amnd_date")
    reads_rows_once = True

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._files = UpsertTable(
            folder / "window_files",
            "window_start timestamp_ntz, kind string, filename string, "
            "change_count bigint, insert_count bigint, delete_count bigint",
            lambda df: df.groupBy("window_start", "kind", "filename").agg(
                *_sum_change_counts()
            ),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            F.window("amnd_date", LOAD_INTERVAL)["start"].alias("window_start"),
            "kind",
            "filename",
            F.lit(1).alias("change_count"),
            is_insert().cast("int").alias("insert_count"),
            (F.col("change_action") == DELETE).cast("int").alias("delete_count"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._files.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the change counts and exact file count per window and kind."""
        windows = self._files.read().groupBy("window_start", "kind")
        return windows.agg(*_sum_change_counts(), F.count("*").alias("file_count"))


def _sum_change_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _CHANGE_COUNT_COLUMNS]


class FetchOutagesJob(IncrementalJob):
    """Sessionizes each kind's failed requests into outages, split at gaps over `gap_seconds`.

    Time is bucketed into slots of `gap_seconds`, so failures in one slot always belong to the same
    outage. Only slots and existing outages are sorted, and their number scales with elapsed time
    rather than request volume. Distinct URLs are recounted only for outages that changed.
    """

    columns = ("kind", "url", "fetched_at", "http_status")

    def __init__(self, folder: Folder, gap_seconds: int = OUTAGE_GAP_SECONDS):
        super().__init__(folder)
        self._gap_seconds = gap_seconds
        self._urls = AppendTable(
            folder / "failed_urls", "kind string, slot bigint, url string"
        )
        self.outages = VersionedTable(
            folder / "outages",
            "kind string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "failure_count bigint, url_count bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        slot = self._slot("fetched_at").alias("slot")
        return stream.filter(~is_success()).select("kind", "url", "fetched_at", slot)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._urls.append(batch_df.drop("fetched_at").distinct(), batch_id)
        slots = batch_df.groupBy("kind", "slot").agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failure_count"),
            F.lit(None).cast("bigint").alias("url_count"),
        )
        intervals = self.outages.read(before=batch_id).unionByName(slots.drop("slot"))
        with cached(self._merge(intervals)) as outages:
            recounted = self._count_urls(outages.filter("url_count is null"))
            unchanged = outages.filter("url_count is not null")
            self.outages.write(unchanged.unionByName(recounted), batch_id)

    def _count_urls(self, outages: DataFrame) -> DataFrame:
        first_slot = self._slot("started_at")
        last_slot = self._slot("ended_at")
        # Predicate pushdown on Parquet statistics skips files that predate the changed outages.
        [min_slot] = outages.agg(F.min(first_slot)).first()
        return (
            outages.withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
            .join(
                self._urls.read().filter(F.col("slot") >= F.lit(min_slot)),
                ["kind", "slot"],
            )
            .groupBy("kind", "started_at", "ended_at", "failure_count")
            .agg(F.count_distinct("url").alias("url_count"))
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals at most `gap_seconds` apart, setting `url_count` to null where stale."""
        by_start = Window.partitionBy("kind").orderBy("started_at")
        preceding = by_start.rowsBetween(Window.unboundedPreceding, -1)
        gap = epoch_micros(F.col("started_at")) - epoch_micros(
            F.max("ended_at").over(preceding)
        )
        within_gap = gap <= self._gap_seconds * MICROS_PER_SECOND
        return (
            intervals.withColumn(
                "opened", F.when(within_gap, None).otherwise(F.col("started_at"))
            )
            .withColumn("started_at", F.max("opened").over(by_start))
            .groupBy("kind", "started_at")
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("failure_count").alias("failure_count"),
                F.when(F.count("*") == 1, F.max("url_count")).alias("url_count"),
            )
        )

    def _slot(self, time_col: str) -> Column:
        return time_bucket(epoch_micros(F.col(time_col)), self._gap_seconds)


class CatalogCountChangesJob(IncrementalJob):
    """Tracks the first-page snapshots at which a catalog's declared count changed.

    A late snapshot can add, modify or retract a change, so each affected catalog is recomputed
    from the snapshot just before its earliest new one. Older changes are retained as they are.
    """

    columns = ("page_id", "catalog_url", "url", "fetched_at", "declared_count")

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._snapshots = AppendTable(folder / "snapshots", _SNAPSHOT_SCHEMA)
        self.changes = VersionedTable(
            folder / "count_changes", f"{_SNAPSHOT_SCHEMA}, previous_count bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        first_pages = stream.filter("url = catalog_url and declared_count is not null")
        return first_pages.select(
            "page_id", "catalog_url", "fetched_at", "declared_count"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._snapshots.append(batch_df, batch_id)
        affected = batch_df.groupBy("catalog_url").agg(
            F.min("fetched_at").alias("since")
        )
        snapshots = join_lookup(
            self._snapshots.read(), affected, ["catalog_url"], "inner"
        )
        older = snapshots.filter("fetched_at < since").groupBy("catalog_url")
        last_before = older.agg(F.max("fetched_at").alias("last_before"))
        recent = join_lookup(snapshots, last_before, ["catalog_url"]).filter(
            "fetched_at >= coalesce(last_before, since)"
        )
        existing = join_lookup(
            self.changes.read(before=batch_id), affected, ["catalog_url"]
        )
        retained = existing.filter("since is null or fetched_at < since").drop("since")
        with scratch_scope(self.folder.spark):
            recomputed = (
                with_previous_row(
                    recent, ["declared_count"], _SNAPSHOT_ORDER, ["catalog_url"]
                )
                .filter(
                    "fetched_at >= since and declared_count != previous.declared_count"
                )
                .selectExpr(
                    *batch_df.columns, "previous.declared_count as previous_count"
                )
            )
            self.changes.write(retained.unionByName(recomputed), batch_id)


@job
def stream_load_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count records and files per kind in each two-minute load window, including late rows."""
    monitor = LoadWindowsJob(resolve_work_folder(spark, work_dir))
    replay_table(data_dir, "staged_changes", monitor.folder, monitor)
    return monitor.read()


@job
def stream_fetch_outages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group failed requests into outages to identify the time ranges that need refetching."""
    monitor = FetchOutagesJob(resolve_work_folder(spark, work_dir))
    replay_table(data_dir, "api_responses", monitor.folder, monitor)
    return monitor.outages.read()


@job
def stream_catalog_count_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect changes in each catalog's declared count, e.g. when a new generation is added."""
    monitor = CatalogCountChangesJob(resolve_work_folder(spark, work_dir))
    replay_table(data_dir, "catalog_pages", monitor.folder, monitor)
    return monitor.changes.read()
