"""Stream landing files through a staging change feed to independently checkpointed consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.kinds import LOADED_KINDS
from faunaflow.operators.joins import union_by_name
from faunaflow.plans.warehouse.records import BRIDGES
from faunaflow.registry import job
from faunaflow.sources.scratch import resolve_work_folder
from faunaflow.sources.tables import read_table
from faunaflow.streaming.dimensions import DimensionLoad
from faunaflow.streaming.flattening import FlattenListJob
from faunaflow.streaming.inbox import Inbox
from faunaflow.streaming.jobs import run_available_now
from faunaflow.streaming.live_marts import CurrentRatingsJob
from faunaflow.streaming.replay import (
    deliver_landing_files,
    split_landing_files_by_arrival,
)
from faunaflow.streaming.staging import StagingLoad, file_number


@job
def stream_landing_to_consumers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage landing files as a change feed and summarize each consumer's output per file.

    The consumers maintain the five dimensions, the four flattened lists and the current ratings.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    inbox = Inbox(work_folder / "landing", work_folder)
    staging = StagingLoad(work_folder)
    dimensions = DimensionLoad(work_folder / "dimensions", LOADED_KINDS)
    list_jobs = [
        FlattenListJob(work_folder / "flattened", bridge) for bridge in BRIDGES
    ]
    ratings = CurrentRatingsJob(work_folder / "ratings")
    for delivery in split_landing_files_by_arrival(
        read_table(spark, data_dir, "landing_files")
    ):
        deliver_landing_files(delivery, inbox, staging)
        run_available_now(
            staging.change_feed(with_record=True), dimensions, *list_jobs, ratings
        )

    outputs = {
        "dimension_rows": union_by_name(
            t.read().select("change_id") for t in dimensions.tables.values()
        ),
        **{f"{j.bridge.list_name.removesuffix('s')}_rows": j.read() for j in list_jobs},
        "current_count": ratings.read(),
    }
    flagged_dfs = (df.withColumn(name, F.lit(True)) for name, df in outputs.items())
    metrics = _aggregate_per_file(
        union_by_name(flagged_dfs, fill_missing=True),
        *(F.count(name).alias(name) for name in outputs),
        F.sum("stat_rating").alias("current_rating"),
    )
    change_count = F.count("*").alias("change_count")
    files = _aggregate_per_file(
        staging.records.read(), change_count, by=("filename", "kind")
    )
    return (
        files.join(metrics, "file_number", "left")
        .drop("file_number")
        .fillna(0, [*outputs])
    )


def _aggregate_per_file(
    df: DataFrame, *aggs: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    return df.groupBy(file_number().alias("file_number"), *by).agg(*aggs)
