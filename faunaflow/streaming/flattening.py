"""Flatten the creature change feed into one staging table per list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.kinds import CREATURE
from faunaflow.operators.joins import union_by_name
from faunaflow.plans.warehouse.model import name_column
from faunaflow.plans.warehouse.records import BRIDGES, Bridge, parse_inserted_records
from faunaflow.registry import job
from faunaflow.sources.folders import Folder
from faunaflow.sources.scratch import resolve_work_folder
from faunaflow.streaming.jobs import AppendJob
from faunaflow.streaming.replay import replay_table


class FlattenListJob(AppendJob):
    """Flattens one list field of each inserted creature and appends the resulting fact rows.

    Each list's job has its own checkpoint, so it can stop and catch up independently.
    """

    def __init__(self, folder: Folder, bridge: Bridge):
        super().__init__(
            folder / bridge.list_name, f"change_id bigint, {bridge.fact_schema}"
        )
        self.bridge = bridge

    def transform(self, stream: DataFrame) -> DataFrame:
        records = parse_inserted_records(stream, CREATURE, keys=[self.bridge.list_name])
        return self.bridge.flatten(records, "change_id")


@job
def stream_flatten_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fan out the creature feed to independent jobs for types, moves, stats and past types."""
    work_folder = resolve_work_folder(spark, work_dir)
    consumers = [FlattenListJob(work_folder, bridge) for bridge in BRIDGES]
    replay_table(data_dir, "staged_changes", work_folder, *consumers)
    tables = (
        consumer.read()
        .withColumnRenamed(name_column(consumer.bridge.named_kinds[-1]), "element_name")
        .withColumn("target", F.lit(consumer.bridge.list_name))
        for consumer in consumers
    )
    return union_by_name(tables, fill_missing=True).select(
        "target",
        "change_id",
        "creature_id",
        "element_name",
        "stat_value",
        "generation_name",
    )
