"""Load lineage and entity resolution for the creature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators.components import with_component
from faunaflow.operators.joins import join_lookup
from faunaflow.registry import job
from faunaflow.sources.scratch import materialize
from faunaflow.sources.tables import read_table


@job
def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each source file of the creature table, including how many creatures it reloaded.

    A creature's first load is the file of its earliest row. Any other file containing that creature
    counts as a reload.
    """
    creatures = read_table(spark, data_dir, "creatures")
    first_load_counts = (
        creatures.groupBy("creature_id")
        .agg(F.min(F.struct("amnd_date", "filename"))["filename"].alias("filename"))
        .groupBy("filename")
        .agg(F.count("*").alias("first_count"))
    )
    file_stats = creatures.groupBy("filename").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("creature_id").alias("creature_count"),
        F.min(F.struct("amnd_date", "amnd_user")).alias("earliest"),
        F.max("amnd_date").alias("last_loaded_at"),
    )
    return file_stats.join(first_load_counts, "filename", "left").selectExpr(
        "filename",
        "row_count",
        "creature_count",
        "creature_count - coalesce(first_count, 0) as reloaded_count",
        "earliest.amnd_user as loaded_by",
        "earliest.amnd_date as first_loaded_at",
        "last_loaded_at",
    )


@job
def creature_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creature ids connected by renames or shared names, since the marts merge by name.

    Each id is linked only to the smallest id with the same name, so a widely shared name adds one
    edge per id rather than one per pair. `group_id` is the smallest id in the connected component.
    """
    id_name_pairs = (
        read_table(spark, data_dir, "creatures")
        .select("creature_id", "name")
        .distinct()
    )
    non_null_pairs = id_name_pairs.filter("name is not null")
    min_id_per_name = non_null_pairs.groupBy("name").agg(
        F.min("creature_id").alias("owner_id")
    )
    edges = materialize(
        join_lookup(id_name_pairs, min_id_per_name, ["name"]).drop("name")
    )
    # Each name maps to one `owner_id`, so summing `owned_names` counts a group's distinct names.
    vertices = edges.groupBy("creature_id").agg(
        F.count_if(F.col("owner_id") == F.col("creature_id")).alias("owned_names")
    )
    components = with_component(vertices, "creature_id", edges, "group_id")
    group_stats = components.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("owned_names").alias("name_count")
    )
    return join_lookup(components, group_stats, ["group_id"]).drop("owned_names")
