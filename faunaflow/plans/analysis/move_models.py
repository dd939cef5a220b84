"""Models trained on the creatures' move sets.

Each model excludes a holdout set from training so that its predictions can be evaluated.
Pass `hold_out_every=0` to train on the full dataset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators.joins import join_lookup
from faunaflow.operators.recommendation import recommend
from faunaflow.plans.analysis.holdout import HOLDOUT_MODULUS, is_held_out
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.registry import job
from faunaflow.sources.scratch import materialize


@job
def predict_type_from_moves(
    spark: SparkSession, data_dir: str, hold_out_every: int = HOLDOUT_MODULUS
) -> DataFrame:
    """Predict a type for each unlabelled or held-out creature from move-type co-occurrence.

    Each move votes for the types of the training creatures that have it, weighted by the square of
    each type's share, so that one discriminative move outweighs many common ones. `confidence` is
    the predicted type's share of all votes. If none of a creature's moves appear in the training
    set, the prediction falls back to the most common type with confidence 0.
    """
    warehouse = Warehouse(spark, data_dir)
    has_type = F.col("type_ids").isNotNull()
    creatures = materialize(
        warehouse.move_sets()
        .join(warehouse.type_sets(), "creature_id", "left")
        .withColumn("is_held_out", has_type & is_held_out(hold_out_every))
    )
    train_df = creatures.filter(has_type & ~F.col("is_held_out"))
    inference_df = creatures.filter(~has_type | F.col("is_held_out"))

    type_counts = (
        train_df.select(F.explode("type_ids").alias("type_id"))
        .groupBy("type_id")
        .count()
    )
    most_common_type = (
        type_counts.orderBy(F.desc("count"), "type_id")
        .select("type_id")
        .limit(1)
        .scalar()
    )
    inference_moves = inference_df.select(
        "creature_id", "is_held_out", F.explode("move_ids").alias("move_id")
    )
    return (
        join_lookup(inference_moves, _compute_move_votes(train_df), ["move_id"])
        .groupBy("creature_id", "is_held_out", "type_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("creature_id", "is_held_out")
        .agg(
            F.max_by("type_id", F.struct("votes", "type_id")).alias("winner"),
            (F.max("votes") / F.sum("votes")).alias("vote_share"),
        )
        .select(
            "creature_id",
            "is_held_out",
            F.coalesce("winner", most_common_type).alias("predicted_type_id"),
            F.coalesce("vote_share", F.lit(0.0)).alias("confidence"),
        )
        .filter("predicted_type_id is not null")
    )


def _compute_move_votes(train_df: DataFrame) -> DataFrame:
    """Return (move_id, type_id, vote), with votes scaled by 1e6 to integers so sums are exact."""
    exploded_moves = train_df.select("type_ids", F.explode("move_ids").alias("move_id"))
    move_counts = exploded_moves.groupBy("move_id").agg(F.count("*").alias("knowers"))
    by_move_and_type = exploded_moves.withColumn(
        "type_id", F.explode("type_ids")
    ).groupBy("move_id", "type_id")
    return materialize(
        by_move_and_type.count()
        .join(move_counts, "move_id")
        .selectExpr(
            "move_id", "type_id", "ceil(1e6 * pow(count / (knowers + 1), 2)) as vote"
        )
    )


@job
def recommend_moves(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    hold_out_every: int = HOLDOUT_MODULUS,
) -> DataFrame:
    """Recommend additional moves for each creature based on move co-occurrence.

    For held-out creatures with at least two moves, one move is masked, selected by creature id.
    """
    input_moves = F.col("move_ids")
    if hold_out_every:
        masked_move = F.expr(
            f"move_ids[int(pmod(creature_id div {hold_out_every:d}, size(move_ids)))]"
        )
        should_mask = is_held_out(hold_out_every) & (F.size("move_ids") >= 2)
        input_moves = F.when(
            should_mask, F.array_remove("move_ids", masked_move)
        ).otherwise(input_moves)
    baskets = Warehouse(spark, data_dir).move_sets().select("creature_id", input_moves)
    recommendations = recommend(baskets.toDF("id", "items"), count)
    return recommendations.toDF("creature_id", "position", "move_id", "score")
