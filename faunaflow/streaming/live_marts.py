"""Marts maintained incrementally from the change feed, at a fraction of the cost of a rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.lists import length
from faunaflow.kinds import CREATURE, GENERATION, MOVE, is_kind
from faunaflow.operators.fan_out import cached, run_concurrently
from faunaflow.operators.history import explode_periods, value_spans
from faunaflow.plans.warehouse.marts import link_counts, popularity, rank_moves
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.plans.warehouse.records import (
    parse_creature_changes,
    creature_field,
    deciding_changes,
    parse_inserted_records,
    is_insert,
)
from faunaflow.registry import job
from faunaflow.sources.folders import Folder
from faunaflow.sources.scratch import resolve_work_folder
from faunaflow.sources.stored import NO_STORED_INCREMENT, UpsertTable, VersionedTable
from faunaflow.streaming.jobs import IncrementalJob
from faunaflow.streaming.replay import replay_table


class MovePopularityJob(IncrementalJob):
    """Incrementally updates the move popularity mart of a `stored` warehouse from inserts.

    Streaming state counts mentions by name and move records by ID and name. It therefore grows
    with the number of moves rather than creatures, and a late-arriving move joins to mentions
    that are already counted.
    """

    output_mode = "complete"

    def __init__(self, folder: Folder, stored: Warehouse):
        super().__init__(folder)
        self._stored = stored
        self._stored_links = VersionedTable(
            folder / "stored_links", "move_id bigint, creature_count bigint"
        )
        self._mart = VersionedTable(
            folder / "move_popularity",
            "move_name string, creature_count bigint, diff_to_next bigint, diff_to_prev bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        move_names = F.when(is_kind(MOVE), F.array("name")).otherwise(
            creature_field("moves")
        )
        return (
            parse_inserted_records(stream, CREATURE, MOVE)
            .filter("id is not null")
            .withColumn("move_name", F.explode(move_names))
            .groupBy(F.when(is_kind(MOVE), F.col("id")).alias("move_id"), "move_name")
            .count()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation: state is only committed if the batch is read, which a replay would skip.
        batch_df.count()
        # The stored bridge is counted only once; later batches skip this as version 0 exists.
        self._stored_links.write(
            link_counts(self._stored.table("creature_moves"), MOVE), 0
        )
        new_moves = batch_df.filter("move_id is not null").selectExpr(
            "move_id", "explode(array_repeat(move_name, int(count))) as move_name"
        )
        moves = self._stored.dimension(MOVE).unionByName(new_moves)
        mentions = batch_df.filter("move_id is null").selectExpr(
            "move_name", "count as creature_count"
        )
        new_links = mentions.join(moves, "move_name").drop("move_name")
        links = self._stored_links.read().unionByName(new_links)
        self._mart.write(popularity(links, moves, MOVE, descending=True), batch_id)

    def read(self) -> DataFrame:
        """Return the latest mart, or the stored warehouse's mart before the first micro-batch."""
        if self._mart.last_version() == NO_STORED_INCREMENT:
            return rank_moves(self._stored)
        return self._mart.read()


class TypeCountsJob(IncrementalJob):
    """Maintains staged creature counts per type and generation across inserts, updates and deletes.

    Each micro-batch retracts the counts of a changed creature's previous record and adds those of
    its latest one. Generations come from the `stored` warehouse and must not change.
    """

    def __init__(self, folder: Folder, stored: Warehouse):
        super().__init__(folder)
        self._stored = stored
        self._creatures = UpsertTable(
            folder / "creatures",
            "creature_id bigint, change_id bigint, debut bigint, types array<string>, "
            "past_types array<struct<generation_name: string, types: array<string>>>",
            deciding_changes,
            sorted_by="creature_id",
        )
        self.counts = VersionedTable(
            folder / "type_counts",
            "type_name string, generation_id bigint, creature_count bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # A deleted creature is kept as a tombstone with a null debut, so it is not counted.
        debut = F.when(is_insert(), creature_field("generation")).alias("debut")
        return parse_creature_changes(stream).select(
            "creature_id",
            "change_id",
            debut,
            creature_field("types"),
            creature_field("past_types"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self._creatures.read(
            before=batch_id, keys=batch_df.select("creature_id").distinct()
        )
        latest = deciding_changes(previous.unionByName(batch_df))
        deltas = previous.withColumn("copies", F.lit(-1)).unionByName(
            latest.withColumn("copies", F.lit(1))
        )
        with cached(deltas):
            counts = (
                self.counts.read(before=batch_id)
                .unionByName(self._holders(deltas))
                .groupBy("type_name", "generation_id")
                .agg(F.sum("creature_count").alias("creature_count"))
                .filter("creature_count > 0")
            )
            run_concurrently(
                self.folder.spark,
                lambda: self.counts.write(counts, batch_id),
                lambda: self._creatures.upsert(batch_df, batch_id),
            )

    def _holders(self, records: DataFrame) -> DataFrame:
        """Return count deltas by type and generation; records with `copies` = -1 subtract."""
        calendar = self._stored.calendar
        current_types = records.select(
            "change_id", F.explode("types").alias("type_name")
        ).dropna()
        past_types = (
            records.select("change_id", F.inline("past_types"))
            .join(self._stored.dimension(GENERATION), "generation_name")
            .selectExpr(
                "change_id", "generation_id as through", "explode(types) as type_name"
            )
            .dropna()
        )
        debuts = records.select("change_id", "debut", "copies")
        span_counts = (
            value_spans(
                debuts, current_types, past_types, "change_id", "type_name", calendar
            )
            .filter("type_name is not null")
            .groupBy("type_name", "first", "last")
            .agg(F.expr("sum(if(copies > 0, 1, -1))").alias("creature_count"))
        )
        per_generation = explode_periods(span_counts, calendar, "generation_id")
        return per_generation.select("type_name", "generation_id", "creature_count")


class CurrentRatingsJob(IncrementalJob):
    """Maintains each staged creature's current rating, upserting corrections and applying deletes.

    Deletes are kept as tombstones so that an older, late-arriving change cannot undo them.
    """

    reads_rows_once = True

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._ratings = UpsertTable(
            folder / "ratings",
            "creature_id bigint, change_id bigint, name string, stat_count int, "
            "stat_rating bigint, is_deleted boolean",
            deciding_changes,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        stat_values = F.array_compact(creature_field("stats")["stat_value"])
        stat_total = F.expr(
            "aggregate(stat_values, 0L, (total, value) -> total + value)"
        )
        return (
            parse_creature_changes(stream, keys=["stats"])
            .withColumn("stat_values", stat_values)
            .select(
                "creature_id",
                "change_id",
                "name",
                length("stat_values").alias("stat_count"),
                F.when(length("stat_values") > 0, stat_total).alias("stat_rating"),
                (~is_insert()).alias("is_deleted"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ratings.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current rating of each non-deleted creature."""
        return self._ratings.read().filter("not is_deleted").drop("is_deleted")


@job
def stream_move_popularity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update move popularity as new creatures and moves stream into a populated warehouse."""
    mart = MovePopularityJob(
        resolve_work_folder(spark, work_dir), Warehouse(spark, data_dir)
    )
    replay_table(data_dir, "staged_changes", mart.folder, mart)
    return mart.read()


@job
def stream_type_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update creature counts per type and generation from inserts, corrections and deletes."""
    mart = TypeCountsJob(
        resolve_work_folder(spark, work_dir), Warehouse(spark, data_dir)
    )
    replay_table(data_dir, "staged_changes", mart.folder, mart)
    return mart.counts.read()


@job
def stream_current_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each staged creature's current rating as corrections and deletes stream in."""
    mart = CurrentRatingsJob(resolve_work_folder(spark, work_dir))
    replay_table(data_dir, "staged_changes", mart.folder, mart)
    return mart.read()
