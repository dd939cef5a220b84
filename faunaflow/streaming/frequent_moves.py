"""Track the most frequent move names (heavy hitters) in the feed with a fixed-size summary."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faunaflow.kinds import CREATURE
from faunaflow.plans.warehouse.records import MOVES_BRIDGE, parse_inserted_records
from faunaflow.registry import job
from faunaflow.sources.folders import Folder
from faunaflow.sources.scratch import resolve_work_folder
from faunaflow.sources.stored import VersionedTable
from faunaflow.streaming.jobs import IncrementalJob
from faunaflow.streaming.replay import replay_table


class FrequentMovesJob(IncrementalJob):
    """A Misra-Gries summary of move names (Agarwal et al., "Mergeable summaries", 2012).

    Each micro-batch is counted exactly and merged into the summary, which is then pruned to the
    top `counters` counts, each decremented by the largest pruned count. It never overestimates,
    and underestimates by at most total mentions / `counters`, regardless of batching.
    """

    def __init__(self, folder: Folder, counters: int = 1_000):
        super().__init__(folder)
        self._counters = counters
        # The row with a null name holds the total mention count.
        self.summary = VersionedTable(
            folder / "summary", "move_name string, mentions bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            MOVES_BRIDGE.flatten(parse_inserted_records(stream, CREATURE))
            .select("move_name")
            .dropna()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = batch_df.rollup("move_name").agg(F.count("*").alias("mentions"))
        merged = (
            self.summary.read(before=batch_id)
            .unionByName(batch_counts)
            .groupBy("move_name")
            .agg(F.sum("mentions").alias("mentions"))
        )
        top_counts = (
            merged.dropna()
            .orderBy(F.desc("mentions"), "move_name")
            .limit(self._counters + 1)
        )
        window = Window.partitionBy()
        decrement = F.when(
            F.count("*").over(window) > self._counters, F.min("mentions").over(window)
        )
        decremented = top_counts.withColumn(
            "mentions", F.col("mentions") - decrement.otherwise(0)
        )
        total = merged.filter("move_name is null")
        self.summary.write(
            decremented.filter("mentions > 0").unionByName(total), batch_id
        )

    def read(self, min_share: float) -> DataFrame:
        """Return every name whose share of mentions may reach `min_share`, allowing for error."""
        error_bound = 1 / (self._counters + 1)
        if min_share <= error_bound:
            raise ValueError(
                f"{self._counters} counters cannot tell a share of {min_share}"
            )
        summary = self.summary.read()
        total = summary.filter("move_name is null").select("mentions").scalar()
        return (
            summary.dropna()
            .select("move_name", F.col("mentions").alias("mention_estimate"))
            .withColumn("total_mentions", total)
            .filter(
                F.col("mention_estimate")
                >= F.col("total_mentions") * (min_share - error_bound)
            )
        )


@job
def stream_frequent_moves(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_share: float = 0.005,
) -> DataFrame:
    """Estimate the feed's most frequent move names, before ID resolution, using bounded state."""
    tracker = FrequentMovesJob(resolve_work_folder(spark, work_dir))
    replay_table(data_dir, "staged_changes", tracker.folder, tracker)
    return tracker.read(min_share)
