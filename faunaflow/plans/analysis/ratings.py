"""Rankings and summary statistics for ratings and stat values across creatures and types.

Exact medians and percentiles are computed from a histogram of the values, so no single task has
to sort or hold an entire group.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.lists import as_text
from faunaflow.operators.joins import join_lookup
from faunaflow.operators.ordering import with_running_total
from faunaflow.operators.ranking import build_leaderboard
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.registry import job
from faunaflow.sources.scratch import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


@job
def rating_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all creatures by rating, including the gaps to the entries above and below."""
    ranked = build_leaderboard(
        Warehouse(spark, data_dir).ratings(), "stat_rating", "creature_id"
    )
    return ranked.withColumnRenamed("rank", "rating_rank")


@job
def rating_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by current type and debut generation, with null marking subtotal rows.

    Each creature is counted once per group. A plain cube would count it once per type in the
    subtotals across types, so a null type is appended to each creature instead.
    """
    warehouse = Warehouse(spark, data_dir)
    histogram = (
        warehouse.rated_type_sets()
        .join(warehouse.debuts(), "creature_id")
        .withColumn("type_id", F.explode(F.array_append("type_ids", None)))
        .withColumn("debut_generation", F.explode(F.array("debut", F.lit(None))))
        .groupBy(F.struct("type_id", "debut_generation").alias("cell"), "stat_rating")
        .count()
    )

    def rating_at_rank(rank_expr: str) -> Column:
        contains_rank = F.expr(
            f"{rank_expr} between total_before + 1 and total_before + count"
        )
        return F.max(F.when(contains_rank, F.col("stat_rating").cast("double")))

    middle_ratings_sum = rating_at_rank("(group_total + 1) div 2") + rating_at_rank(
        "group_total div 2 + 1"
    )
    return (
        with_running_total(histogram, "count", ["stat_rating"], within=["cell"])
        .groupBy("cell.type_id", "cell.debut_generation")
        .agg(
            F.sum("count").alias("creature_count"),
            F.min("stat_rating").alias("min_rating"),
            F.max("stat_rating").alias("max_rating"),
            _weighted_mean("stat_rating").alias("mean_rating"),
            (middle_ratings_sum / 2).alias("median_rating"),
        )
    )


@job
def type_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the creature count, share and mean rating for each combination of current types."""
    combinations = materialize(
        Warehouse(spark, data_dir)
        .rated_type_sets("left")
        .groupBy(as_text(F.col("type_ids")).alias("type_ids"))
        .agg(
            F.count("*").alias("creature_count"),
            F.avg("stat_rating").alias("mean_rating"),
        )
    )
    share = (
        F.col("creature_count") / combinations.select(F.sum("creature_count")).scalar()
    )
    return combinations.select(
        "type_ids", "creature_count", share.alias("share"), "mean_rating"
    )


@job
def stat_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's percentile rank and z-score within its stat, so stats are comparable."""
    stat_values = Warehouse(spark, data_dir).stat_values()
    histogram = materialize(stat_values.groupBy("stat_id", "stat_value").count())
    means = histogram.groupBy("stat_id").agg(_weighted_mean("stat_value").alias("mean"))
    stddevs = (
        join_lookup(histogram, means, ["stat_id"])
        .groupBy("stat_id", "mean")
        .agg(
            F.expr("sqrt(sum(count * pow(stat_value - mean, 2)) / sum(count))").alias(
                "deviation"
            )
        )
    )
    cumulative_counts = with_running_total(
        histogram, "count", ["stat_value"], within=["stat_id"]
    )
    scores = join_lookup(cumulative_counts, stddevs, ["stat_id"]).selectExpr(
        "stat_id",
        "stat_value",
        "total_before / greatest(group_total - 1, 1) as percentile_rank",
        "if(count < group_total, try_divide(stat_value - mean, deviation), null) as z_score",
    )
    return join_lookup(stat_values, scores, ["stat_id", "stat_value"])


@job
def approx_stat_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate p10, p50, p90 and p99 values for each type and stat.

    The relative rank error is at most 1 / `accuracy`.
    """
    warehouse = Warehouse(spark, data_dir)
    approx_quantiles = F.percentile_approx(
        "stat_value", list(QUANTILES.values()), accuracy
    )
    return (
        warehouse.stat_values()
        .join(warehouse.table("creature_types").distinct(), "creature_id")
        .groupBy("type_id", "stat_id")
        .agg(F.count("*").alias("creature_count"), approx_quantiles.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def _weighted_mean(value_col: str) -> Column:
    """Return the count-weighted mean, summing as decimals to avoid overflow on extreme values."""
    return F.expr(
        f"double(sum(cast({value_col} as decimal(19, 0)) * count)) / sum(count)"
    )
