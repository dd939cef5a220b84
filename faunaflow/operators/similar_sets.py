"""Set similarity joins for finding duplicate and near-duplicate sets of items.

The input has the columns `id` and `items`, an ascending list of distinct items. Sets are
deduplicated first, so a set with many duplicates is searched for only once.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.operators.joins import join_lookup
from faunaflow.operators.ordering import chunk_number
from faunaflow.operators.partitioning import repartition_by_keys
from faunaflow.sources.scratch import materialize

SKETCH_SIZE = 6
ROWS_PER_TILE = 1_000

_PAIR_ID_EXPRS = ("member_a.set_id as set_id_a", "member_b.set_id as set_id_b")


def deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Materialize the distinct sets as (items, set_id, copies); `set_id` is each set's smallest id."""
    groups = sets.groupBy("items")
    return materialize(
        groups.agg(F.min("id").alias("set_id"), F.count("*").alias("copies"))
    )


def find_immediate_subsets(distinct_sets: DataFrame) -> DataFrame:
    """Return (set_id, subset_id) for each pair of sets where one is the other plus one item.

    The input is the result of `deduplicate_sets`. A set's hash is the XOR of its items' hashes, so
    removing an item from the hash takes a single XOR. Each such hash matches at most one set,
    barring collisions, which are filtered out.
    """
    zero = F.lit(0).cast("bigint")
    digest = F.aggregate(
        "items", zero, lambda acc, item: acc.bitwiseXOR(F.xxhash64(item))
    )
    hashed = distinct_sets.withColumn("digest", digest)
    leave_one_out = hashed.select(
        "set_id", "digest", F.explode("items").alias("item")
    ).withColumn("digest", F.col("digest").bitwiseXOR(F.xxhash64("item")))
    subsets = hashed.selectExpr("digest", "set_id as subset_id", "items as subset")
    return (
        leave_one_out.join(subsets, "digest")
        .join(distinct_sets, "set_id")
        .filter("array_remove(items, item) = subset")
        .select("set_id", "subset_id")
    )


def find_similar_pairs(
    sets: DataFrame, min_jaccard: float, min_size: int, recall: float = 0.98
) -> DataFrame:
    """Return (id_a, id_b, shared_count, jaccard) for pairs that meet `min_size` and `min_jaccard`.

    Every returned pair is verified exactly, and all pairs of identical sets are returned. Any other
    pair is found with probability `recall` at the thresholds, and with higher probability above them.
    """
    if not (0 < min_jaccard <= 1 and 0 < recall < 1 and min_size >= 1):
        raise ValueError("need 0 < min_jaccard <= 1, 0 < recall < 1 and min_size >= 1")
    threshold = Fraction(min_jaccard).limit_denominator()
    sets = materialize(sets.filter(F.size("items") >= min_size))
    distinct_sets = deduplicate_sets(sets)
    members = materialize(
        join_lookup(sets, distinct_sets, ["items"]).select(
            "id", "set_id", "copies", F.size("items")
        )
    ).toDF("id", "set_id", "copies", "shared_count")

    exact_duplicates = _tiled_self_join(members, "set_id", "id", F.col("copies"))
    set_pairs = _verify_pairs(
        _generate_candidate_pairs(distinct_sets, threshold, min_size, recall),
        distinct_sets,
        threshold,
    )
    near_duplicates = _expand_to_members(set_pairs, members)
    return exact_duplicates.selectExpr(
        "id_a", "id_b", "shared_count", "1d as jaccard"
    ).union(
        near_duplicates.selectExpr(
            "least(one, other)", "greatest(one, other)", "shared_count", "jaccard"
        )
    )


def _expand_to_members(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each pair of sets to the cross product of their member ids, as `one` and `other`.

    Both sides are split into tiles, and the tile pairs are repartitioned before being exploded.
    The partition count is fixed because adaptive query execution would coalesce such small inputs.
    """
    tile = F.pmod(F.xxhash64("id"), chunk_number(F.col("copies"), ROWS_PER_TILE))
    tiles = members.groupBy("set_id", tile).agg(F.collect_list("id"))
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        set_pairs.join(tiles.toDF("set_id_a", "tile_a", "ids_a"), "set_id_a")
        .join(tiles.toDF("set_id_b", "tile_b", "ids_b"), "set_id_b")
        .repartition(num_partitions, "set_id_a", "tile_a", "set_id_b", "tile_b")
        .withColumn("one", F.explode("ids_a"))
        .withColumn("other", F.explode("ids_b"))
    )


def _generate_candidate_pairs(
    distinct_sets: DataFrame, threshold: Fraction, min_size: int, recall: float
) -> DataFrame:
    """Return pairs of sets with the same bottom-k sketch under any of several random permutations.

    Unlike a band of independent MinHashes, such a sketch cannot be filled by one very common item.
    Chance collisions still grow quadratically with the number of sets, so pairs are generated in the
    task that holds each bucket. Only those passing the size and bitmap filter are shuffled or stored.
    """
    sketch_size, num_permutations = _choose_sketch_params(threshold, min_size, recall)
    sorted_hashes = F.sort_array(
        F.transform("items", lambda item: F.xxhash64(item, "seed"))
    )
    signature = {
        "size": F.size("items"),
        "low": _parity_bitmap_word(0),
        "high": _parity_bitmap_word(1),
    }
    with_signature = distinct_sets.withColumns(signature)
    member = F.struct("set_id", *signature)
    sketches = with_signature.withColumn(
        "seed", F.explode(F.sequence(F.lit(1), F.lit(num_permutations)))
    ).select(
        "set_id",
        *signature,
        F.xxhash64(F.slice(sorted_hashes, 1, sketch_size)).alias("sketch"),
    )
    # Members of an oversized bucket pass through as self-pairs and are handled separately below.
    collisions = materialize(
        repartition_by_keys(
            sketches, "sketch", rows=distinct_sets.count() * num_permutations
        )
        .withColumn("count", F.count("*").over(Window.partitionBy("sketch")))
        .filter("count > 1")
        .withColumn("crowded", F.col("count") > ROWS_PER_TILE)
        .groupBy(
            "sketch",
            "crowded",
            F.when(F.col("crowded"), F.col("set_id")).alias("alone"),
        )
        .agg(F.collect_list(member).alias("members"))
        .withColumn("member_a", F.explode("members"))
        .withColumn("member_b", F.explode("members"))
        .filter(F.col("crowded") | _may_be_similar(threshold))
        .selectExpr(*_PAIR_ID_EXPRS, "if(crowded, sketch, null) as sketch")
    )
    pairs = collisions.filter("sketch is null").drop("sketch")
    oversized_buckets = collisions.filter("sketch is not null").selectExpr(
        "set_id_a as set_id", "sketch"
    )
    if not oversized_buckets.isEmpty():
        buckets = _find_colliding_buckets(
            _split_by_rare_items(oversized_buckets, distinct_sets, threshold)
        )
        buckets = buckets.join(
            with_signature.select("set_id", member.alias("member")), "set_id"
        )
        tiled_pairs = _tiled_self_join(buckets, "sketch", "member", F.col("count"))
        pairs = pairs.union(
            tiled_pairs.filter(_may_be_similar(threshold)).selectExpr(*_PAIR_ID_EXPRS)
        )
    return pairs.distinct()


def _parity_bitmap_word(word_index: int) -> Column:
    """Return one 64-bit word of a 128-bit bitmap in which each of the `items` flips one bit."""

    def flip_bit(bitmap: Column, item: Column) -> Column:
        bit_index = F.pmod(F.hash(item), 128)
        in_word = (F.shiftright(bit_index, 6) == word_index).cast("bigint")
        return bitmap.bitwiseXOR(F.call_function("shiftleft", in_word, bit_index % 64))

    return F.aggregate("items", F.lit(0).cast("bigint"), flip_bit)


def _may_be_similar(threshold: Fraction) -> Column:
    """Return whether `member_a` precedes `member_b` and the pair passes the size and bitmap filter.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, 2020), so the filter has no false negatives.
    """
    hamming_distance = "bit_count(member_a.low ^ member_b.low) + bit_count(member_a.high ^ member_b.high)"
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return F.expr(f"""member_a.set_id < member_b.set_id
        and greatest({hamming_distance}, abs(member_a.size - member_b.size)) * {max_diff_ratio.denominator}L
            <= (member_a.size + member_b.size) * {max_diff_ratio.numerator}L""")


def _find_colliding_buckets(sketches: DataFrame) -> DataFrame:
    """Return the (set_id, sketch) rows whose sketch is shared, with the bucket size as `count`."""
    bucket_sizes = sketches.groupBy("sketch").count().filter("count > 1")
    return materialize(join_lookup(sketches, bucket_sizes, ["sketch"], "inner"))


def _split_by_rare_items(
    buckets: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split buckets inflated by common items using prefix filtering, without losing similar pairs.

    The threshold bounds how many of a set's items a similar set can lack. If each set's prefix
    holds that many of its rarest items plus one, two similar sets always share a prefix item.
    """
    members = distinct_sets.join(
        buckets.select("set_id").distinct(), "set_id", "left_semi"
    )
    max_unshared = F.expr(
        f"size(items) * {(1 - threshold).numerator}L div {threshold.denominator}"
    )
    items = members.select(
        "set_id", max_unshared.alias("spare"), F.explode("items").alias("item")
    )
    prefix_items = (
        join_lookup(items, items.groupBy("item").count(), ["item"])
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("set_id").orderBy("count", "item"))
        )
        .filter("rank <= spare + 1")
    )
    return buckets.join(prefix_items, "set_id").selectExpr(
        "set_id", "xxhash64(sketch, item) as sketch"
    )


def _choose_sketch_params(
    threshold: Fraction, min_size: int, recall: float
) -> tuple[int, int]:
    """Return the sketch size and permutation count that reach `recall` for the worst-case pair."""
    min_overlap = math.ceil(2 * threshold / (1 + threshold) * min_size)
    size = min(SKETCH_SIZE, math.ceil(min_overlap * threshold))
    # The probability that the first `size` items of the union are all in the intersection.
    match_prob = math.prod(
        (min_overlap - i) / (min_overlap / threshold - i) for i in range(size)
    )
    return size, (
        1
        if match_prob == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - match_prob))
    )


def _verify_pairs(
    pairs: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    intersection_size = F.col("shared_count").cast("bigint")
    union_size = F.size("items_a") + F.size("items_b") - intersection_size
    return (
        pairs.join(
            distinct_sets.selectExpr("set_id as set_id_a", "items as items_a"),
            "set_id_a",
        )
        .join(
            distinct_sets.selectExpr("set_id as set_id_b", "items as items_b"),
            "set_id_b",
        )
        .withColumn("shared_count", F.size(F.array_intersect("items_a", "items_b")))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "set_id_a",
            "set_id_b",
            "shared_count",
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def _tiled_self_join(
    rows: DataFrame, key: str, member_col: str, group_size: Column
) -> DataFrame:
    """Self-join `rows` on `key`, returning the pairs with `<member_col>_a` < `<member_col>_b`.

    A large group is salted into tiles that each join the whole group, spreading it across tasks.
    """
    rows = rows.filter(group_size > 1)
    num_tiles = chunk_number(group_size, ROWS_PER_TILE)
    left = rows.withColumn("tile", F.pmod(F.xxhash64(member_col), num_tiles))
    right = rows.select(
        key, member_col, F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile")
    )
    return (
        left.withColumnRenamed(member_col, f"{member_col}_a")
        .join(right.withColumnRenamed(member_col, f"{member_col}_b"), [key, "tile"])
        .filter(f"{member_col}_a < {member_col}_b")
    )
