"""Data quality audits for the marts: missing creatures, inflated counts and unused history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faunaflow.kinds import MOVE, TYPE, DocumentKind
from faunaflow.operators.history import explode_periods
from faunaflow.operators.joins import union_by_name
from faunaflow.plans.warehouse.history import loaded_debuts, type_spans
from faunaflow.plans.warehouse.marts import GENERATION_COLUMNS
from faunaflow.plans.warehouse.model import Warehouse, id_column, name_column
from faunaflow.registry import job


@job
def creatures_missing_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each mart, the stored creatures that its inner joins silently drop."""
    warehouse = Warehouse(spark, data_dir)

    def filter_to_known_ids(df: DataFrame, kind: DocumentKind) -> DataFrame:
        return df.join(warehouse.dimension(kind), id_column(kind), "left_semi")

    spans = type_spans(warehouse, loaded_debuts(warehouse))
    generation_types = explode_periods(spans, warehouse.calendar, "generation_id")
    matrix_types = generation_types.filter(
        F.col("generation_id").isin(*GENERATION_COLUMNS)
    )
    mart_inputs = {
        "type_popularity": filter_to_known_ids(warehouse.table("creature_types"), TYPE),
        "move_popularity": filter_to_known_ids(warehouse.table("creature_moves"), MOVE),
        "creature_rating": warehouse.table("creature_stats"),
        "type_generation_matrix": filter_to_known_ids(matrix_types, TYPE),
    }
    creatures = warehouse.table("creatures").select("creature_id").distinct()
    return union_by_name(
        creatures.join(
            df.select("creature_id").distinct(), "creature_id", "left_anti"
        ).select("creature_id", F.lit(mart).alias("mart"))
        for mart, df in mart_inputs.items()
    )


@job
def popularity_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and move names whose mart count exceeds their distinct creature count."""
    warehouse = Warehouse(spark, data_dir)

    def count_by_name(bridge_table: str, kind: DocumentKind) -> DataFrame:
        links = warehouse.table(bridge_table).join(
            warehouse.dimension(kind), id_column(kind)
        )
        return links.groupBy(
            F.lit(kind.name).alias("kind"), F.col(name_column(kind)).alias("name")
        ).agg(
            F.count("*").alias("mart_count"),
            F.count_distinct("creature_id").alias("creature_count"),
        )

    return (
        union_by_name(
            [
                count_by_name("creature_types", TYPE),
                count_by_name("creature_moves", MOVE),
            ]
        )
        .filter("mart_count > creature_count")
        .withColumn("inflation", F.expr("mart_count / creature_count - 1"))
    )


@job
def idle_past_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past type sets that do not affect the history, which indicates an upstream issue.

    `reason` is the first match among 'unknown_generation', 'no_debut', 'before_debut' and
    'no_change' (the set equals the next version).
    """
    warehouse = Warehouse(spark, data_dir)
    is_known_generation = warehouse.calendar.position_of(F.col("generation_id")) > 0
    version_window = Window.partitionBy("creature_id", is_known_generation).orderBy(
        "generation_id"
    )
    next_type_ids = F.coalesce(F.lead("past_ids").over(version_window), "type_ids")
    reason = (
        F.when(~is_known_generation, "unknown_generation")
        .when(F.isnull("debut"), "no_debut")
        .when(F.expr("generation_id < debut"), "before_debut")
        .when(F.col("past_ids") == next_type_ids, "no_change")
    )
    return (
        warehouse.table("creature_past_types")
        .groupBy("creature_id", "generation_id")
        .agg(F.sort_array(F.collect_set("type_id")).alias("past_ids"))
        .join(warehouse.debuts(), "creature_id", "left")
        .join(warehouse.type_sets(), "creature_id", "left")
        .select("creature_id", "generation_id", reason.alias("reason"))
        .filter("reason is not null")
    )
