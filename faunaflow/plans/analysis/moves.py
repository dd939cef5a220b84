"""Move analytics: co-occurrence, type affinity, frequent itemsets and move set similarity."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faunaflow.functions.lists import as_text
from faunaflow.operators.components import with_component
from faunaflow.operators.itemsets import frequent_itemsets, item_counts, pair_counts
from faunaflow.operators.joins import join_lookup
from faunaflow.operators.similar_sets import (
    deduplicate_sets,
    find_immediate_subsets,
    find_similar_pairs,
)
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.registry import job
from faunaflow.sources.scratch import materialize

# Smaller move sets match by chance too often to indicate that two creatures are related.
MIN_MOVES = 8


@job
def move_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared creature count, Jaccard similarity and lift for each pair of moves."""
    move_sets = materialize(Warehouse(spark, data_dir).move_sets())
    move_counts = item_counts(move_sets, "move_ids")
    expected_count = (
        F.col("count_a").cast("double") * F.col("count_b") / move_sets.count()
    )
    return (
        pair_counts(move_sets, "move_ids")
        .toDF("move_id_a", "move_id_b", "shared_count")
        .join(move_counts.toDF("move_id_a", "count_a"), "move_id_a")
        .join(move_counts.toDF("move_id_b", "count_b"), "move_id_b")
        .select(
            "move_id_a",
            "move_id_b",
            "shared_count",
            F.expr("shared_count / (count_a + count_b - shared_count)").alias(
                "jaccard"
            ),
            (F.col("shared_count") / expected_count).alias("lift"),
        )
    )


@job
def type_move_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank moves by frequency within each type and compute their lift over the overall frequency.

    The population is limited to creatures with at least one type and one move.
    """
    warehouse = Warehouse(spark, data_dir)
    # Append a null type and a null move to each creature to get marginal totals in the same pass.
    counts = materialize(
        warehouse.type_sets()
        .join(warehouse.move_sets(), "creature_id")
        .withColumn("type_id", F.explode(F.array_append("type_ids", None)))
        .withColumn("move_id", F.explode(F.array_append("move_ids", None)))
        .groupBy("type_id", "move_id")
        .count()
    )
    type_totals = counts.filter("move_id is null").selectExpr(
        "type_id", "count as type_count"
    )
    move_totals = counts.filter("type_id is null").selectExpr(
        "move_id", "count as move_count"
    )
    total_creatures = (
        counts.filter("type_id is null and move_id is null").select("count").scalar()
    )
    share_of_type = F.expr("count / type_count")
    type_window = Window.partitionBy("type_id").orderBy(F.desc("count"), "move_id")
    return (
        counts.join(move_totals, "move_id")
        .join(type_totals, "type_id")
        .select(
            "type_id",
            "move_id",
            F.col("count").alias("creature_count"),
            share_of_type.alias("share_of_type"),
            (share_of_type / (F.col("move_count") / total_creatures)).alias("lift"),
            F.row_number().over(type_window).alias("position"),
        )
    )


@job
def frequent_move_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.005,
    min_creatures: int = 50,
) -> DataFrame:
    """Find frequent move itemsets of any size that meet both `min_support` and `min_creatures`."""
    move_sets = materialize(Warehouse(spark, data_dir).move_sets())
    total_creatures = move_sets.count()
    min_support_count = math.ceil(Fraction(str(min_support)) * total_creatures)
    return frequent_itemsets(
        move_sets, "move_ids", max(min_support_count, min_creatures)
    ).select(
        as_text(F.col("itemset")).alias("move_ids"),
        F.size("itemset").alias("set_size"),
        F.col("count").alias("creature_count"),
        (F.col("count") / total_creatures).alias("support"),
    )


@job
def approx_creatures_per_move(
    spark: SparkSession, data_dir: str, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct creatures per move, by debut generation and overall (null generation).

    Duplicate loads do not affect the counts. Theta sketches are exact up to 2**sketch_bits
    creatures; above that, the error is about 1% at the default size. The per-debut sketches are
    merged to get the total, so the bridge table is scanned only once.
    """
    warehouse = Warehouse(spark, data_dir)
    return (
        join_lookup(
            warehouse.table("creature_moves"), warehouse.debuts(), ["creature_id"]
        )
        .groupBy("move_id", "debut")
        .agg(F.theta_sketch_agg("creature_id", sketch_bits).alias("sketch"))
        .withColumn(
            "debut_generation", F.expr("explode(array_distinct(array(debut, null)))")
        )
        .groupBy("move_id", "debut_generation")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits)).alias(
                "creature_estimate"
            )
        )
    )


@job
def moveset_families(
    spark: SparkSession, data_dir: str, min_moves: int = MIN_MOVES
) -> DataFrame:
    """Infer families of related forms from move sets, since the warehouse has no species data.

    Two creatures with at least `min_moves` moves share an edge if their sets are equal or differ
    by one added move. A family is a connected component, identified by its smallest creature id.
    """
    move_sets = materialize(Warehouse(spark, data_dir).move_sets().toDF("id", "items"))
    distinct_sets = deduplicate_sets(move_sets.filter(F.size("items") >= min_moves))
    components = with_component(
        distinct_sets, "set_id", find_immediate_subsets(distinct_sets), "family_id"
    )
    family_sizes = components.groupBy("family_id").agg(
        F.sum("copies").alias("family_size")
    )
    return join_lookup(
        move_sets, join_lookup(components, family_sizes, ["family_id"]), ["items"]
    ).selectExpr(
        "id as creature_id",
        "size(items) as move_count",
        "coalesce(family_id, id) as family_id",
        "coalesce(family_size, 1) as family_size",
    )


@job
def similar_movesets(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: float = 0.8,
    min_moves: int = MIN_MOVES,
) -> DataFrame:
    """Find creature pairs with near-duplicate move sets, such as alternate forms or duplicate loads.

    All pairs with identical sets are found. Expected recall for the other pairs is at least 98%.
    """
    move_sets = Warehouse(spark, data_dir).move_sets().toDF("id", "items")
    pairs = find_similar_pairs(move_sets, min_jaccard, min_moves)
    return pairs.toDF("creature_id_a", "creature_id_b", "shared_count", "jaccard")
