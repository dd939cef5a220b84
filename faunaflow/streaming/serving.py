"""Refresh the marts' SQL views while the warehouse load runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators.fan_out import run_concurrently
from faunaflow.operators.joins import union_by_name
from faunaflow.plans.warehouse.marts import create_views
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.registry import job
from faunaflow.sources.folders import Folder
from faunaflow.sources.scratch import resolve_work_folder
from faunaflow.sources.stored import VersionedTable
from faunaflow.sources.tables import read_table
from faunaflow.streaming.inbox import Inbox
from faunaflow.streaming.replay import deliver_landing_files
from faunaflow.streaming.warehouse import WarehouseLoad

SNAPSHOT_CUTOFF = datetime(2025, 3, 1)

_TYPE_COUNTS_SQL = """
    select type_name, generation_id, count(*) as creature_count
    from labelled_type_history group by type_name, generation_id
"""
_SNAPSHOT_SCHEMA = (
    "reading int, type_name string, generation_id bigint, creature_count bigint"
)


class QueryableLoad(WarehouseLoad):
    """A warehouse load that registers its mart and history views in the session on creation.

    A view's file listing is fixed when it is created, so it never exposes a partial micro-batch.
    After each micro-batch, the views are recreated and the bridge table sizes are reported.
    """

    def __init__(
        self, folder: Folder, stored: Warehouse | None = None, strict: bool = False
    ):
        super().__init__(folder, stored, strict)
        create_views(self.warehouse)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        run_concurrently(
            self.folder.spark, lambda: create_views(self.warehouse), self.report_sizes
        )


@job
def live_mart_views(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = SNAPSHOT_CUTOFF,
) -> DataFrame:
    """Count creatures per type and generation from a live view before, during and after a load.

    The `reading` column identifies the snapshot: 0 is the stored warehouse, 1 adds the files that
    arrived before `cutoff`, and 2 includes all files. A rerun keeps the first two snapshots, which
    can no longer be reproduced, and recomputes the last.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    load = QueryableLoad(work_folder / "warehouse", stored=Warehouse(spark, data_dir))
    inbox = Inbox(work_folder / "landing", load.folder)
    files = read_table(spark, data_dir, "landing_files")
    is_before_cutoff = F.col("arrived_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )

    def take_snapshot(snapshot_id: int, version: int | None) -> DataFrame:
        table = VersionedTable(
            work_folder / f"readings/{snapshot_id}", _SNAPSHOT_SCHEMA
        )
        table.write(
            spark.sql(_TYPE_COUNTS_SQL).withColumn("reading", F.lit(snapshot_id)),
            version,
        )
        return table.read()

    before_load = take_snapshot(0, version=0)
    deliver_landing_files(files.filter(is_before_cutoff), inbox, load)
    during_load = take_snapshot(1, version=0)
    deliver_landing_files(files.filter(~is_before_cutoff), inbox, load)
    return union_by_name([before_load, during_load, take_snapshot(2, version=None)])
