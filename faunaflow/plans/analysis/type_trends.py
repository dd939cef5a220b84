"""Trends in type membership across generations.

Unlike the history views, these jobs count each creature once, starting from its earliest debut.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators.history import explode_periods, merge_adjacent_spans
from faunaflow.operators.ranking import top_n_per_group, with_neighbour_gaps
from faunaflow.plans.warehouse.history import type_spans
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.registry import job


def build_type_intervals(warehouse: Warehouse) -> DataFrame:
    """Return non-overlapping validity intervals for each creature and type."""
    intervals = type_spans(warehouse, warehouse.debuts().withColumn("copies", F.lit(1)))
    return intervals.filter("type_id is not null").drop("copies")


def _merge_adjacent_type_intervals(warehouse: Warehouse) -> DataFrame:
    return merge_adjacent_spans(
        build_type_intervals(warehouse), ["creature_id", "type_id", "debut_position"]
    )


@job
def type_popularity_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank types by creature count in each generation, including the gaps to adjacent entries.

    `share` is relative to all creatures that existed in that generation, including untyped ones.
    """
    warehouse = Warehouse(spark, data_dir)
    calendar = warehouse.calendar

    def count_per_generation(
        intervals: DataFrame, output_col: str, *group_cols: str
    ) -> DataFrame:
        interval_counts = intervals.groupBy(*group_cols, "first", "last").count()
        exploded_counts = explode_periods(interval_counts, calendar, "generation_id")
        return exploded_counts.groupBy("generation_id", *group_cols).agg(
            F.sum("count").alias(output_col)
        )

    active_intervals = warehouse.debuts().select(
        calendar.first_position_from(F.col("debut")).alias("first"),
        F.lit(len(calendar)).alias("last"),
    )
    shares = (
        count_per_generation(
            build_type_intervals(warehouse), "creature_count", "type_id"
        )
        .join(
            count_per_generation(
                active_intervals.filter("first <= last"), "population"
            ),
            "generation_id",
        )
        .withColumn("share", F.expr("creature_count / population"))
        .drop("population")
    )
    return with_neighbour_gaps(
        shares, "creature_count", "type_id", within=["generation_id"]
    )


@job
def type_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type history as an SCD Type 2 table with inclusive generation ranges."""
    warehouse = Warehouse(spark, data_dir)
    calendar = warehouse.calendar
    return _merge_adjacent_type_intervals(warehouse).select(
        "creature_id",
        "type_id",
        calendar.period_at("first").alias("from_generation"),
        calendar.period_at("last").alias("to_generation"),
        (F.col("last") == len(calendar)).alias("is_latest"),
    )


@job
def type_gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creatures that debuted with, kept, gained or lost each type in each generation."""
    warehouse = Warehouse(spark, data_dir)
    calendar = warehouse.calendar
    # Extend each interval by one generation to include the one in which the type is lost.
    interval_counts = (
        _merge_adjacent_type_intervals(warehouse)
        .groupBy(
            "type_id", "debut_position", "first", F.col("last").alias("held_through")
        )
        .count()
        .withColumn("last", F.least(F.col("held_through") + 1, F.lit(len(calendar))))
    )
    position = F.col("period_position")
    change_category = (
        F.when(position == F.col("debut_position"), "debut_count")
        .when(position == F.col("first"), "gained_count")
        .when(position <= F.col("held_through"), "kept_count")
        .otherwise("lost_count")
    )
    return (
        explode_periods(interval_counts, calendar, "generation_id")
        .withColumn("movement", change_category)
        .groupBy("generation_id", "type_id")
        .pivot("movement", ["debut_count", "kept_count", "gained_count", "lost_count"])
        .sum("count")
        .fillna(0)
    )


@job
def top_rated_per_type_and_generation(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top-rated creatures per type and generation, using point-in-time types."""
    warehouse = Warehouse(spark, data_dir)

    def get_top_rated(df: DataFrame, *group_cols: str) -> DataFrame:
        return top_n_per_group(df, group_cols, "stat_rating", "creature_id", count)

    rated_intervals = build_type_intervals(warehouse).join(
        warehouse.ratings(), "creature_id"
    )
    # Prune before exploding: a generation's top N are also in the top N for their type and interval.
    candidates = get_top_rated(rated_intervals, "type_id", "first", "last")
    candidates_by_generation = explode_periods(
        candidates, warehouse.calendar, "generation_id"
    )
    return get_top_rated(candidates_by_generation, "generation_id", "type_id").select(
        "generation_id", "type_id", "position", "creature_id", "stat_rating"
    )
