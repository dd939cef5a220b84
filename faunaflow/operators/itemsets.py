"""Item co-occurrence counts and frequent itemset mining.

A basket is a row with an ascending list of distinct integer items. Counts are partially aggregated
before the shuffle, so a very common item or itemset does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.joins import join_lookup, union_by_name
from faunaflow.operators.partitioning import repartition_by_keys
from faunaflow.sources.scratch import materialize

# Identical basket suffixes are merged across this many tasks, so a common one is not a hot key.
_TASKS_PER_MERGE = 16


def item_counts(baskets: DataFrame, items: str) -> DataFrame:
    """Return (item, count) with the number of baskets containing each item."""
    return baskets.select(F.explode(items).alias("item")).groupBy("item").count()


def pair_counts(baskets: DataFrame, items: str) -> DataFrame:
    """Return (item_a, item_b, count) for each pair of co-occurring items, with item_a < item_b."""
    return (
        _explode_with_suffix(baskets.select(F.col(items).alias("items")))
        .selectExpr("item as item_a", "explode(later) as item_b")
        .groupBy("item_a", "item_b")
        .count()
    )


def frequent_itemsets(baskets: DataFrame, items: str, min_count: int) -> DataFrame:
    """Return (itemset, count) for every itemset, of any size, in at least `min_count` baskets.

    Itemsets grow by one item per level. Each frequent itemset keeps a projected database
    (`remainders`): its baskets' suffixes, pruned to the items that are frequent with it. Identical
    suffixes are merged and empty ones dropped, so the data shrinks at each level. FP-growth does
    the same, but processes all baskets of a common item in one task.
    """
    remainders = baskets.selectExpr(
        "cast(array() as array<bigint>) as itemset", f"{items} as items", "1L as copies"
    )
    levels = []
    while True:
        frequent = materialize(
            remainders.withColumn("item", F.explode("items"))
            .groupBy("itemset", "item")
            .agg(F.sum("copies").alias("count"))
            .filter(F.col("count") >= min_count)
        )
        levels.append(
            frequent.selectExpr("array_append(itemset, item) as itemset", "count")
        )
        remainders = materialize(_next_remainders(remainders, frequent))
        if remainders.isEmpty():
            return union_by_name(levels)


def _next_remainders(remainders: DataFrame, frequent: DataFrame) -> DataFrame:
    extensions = frequent.groupBy("itemset").agg(
        F.collect_list("item").alias("frequent")
    )
    extensions = materialize(extensions.filter("size(frequent) > 1"))
    pruned = join_lookup(remainders, extensions, ["itemset"], "inner").selectExpr(
        "itemset", "copies", "sort_array(array_intersect(frequent, items)) as items"
    )
    extended = _explode_with_suffix(pruned).selectExpr(
        "array_append(itemset, item) as itemset",
        "later as items",
        f"spark_partition_id() div {_TASKS_PER_MERGE} as origin",
        "copies",
    )
    # Upper bound: a frequent itemset has at most one suffix per basket that contains it.
    [max_rows] = frequent.agg(F.sum("count")).first()
    keys = "itemset", "items", "origin"
    grouped = repartition_by_keys(extended, *keys, rows=max_rows or 0).groupBy(*keys)
    return grouped.agg(F.sum("copies").alias("copies")).drop("origin")


def _explode_with_suffix(baskets: DataFrame) -> DataFrame:
    """Emit a row for each `item` in a basket except the last, with the items after it in `later`."""
    return (
        baskets.select("*", F.posexplode_outer("items").alias("place", "item"))
        .filter("place + 1 < size(items)")
        .withColumn("later", F.expr("slice(items, place + 2, size(items))"))
    )
