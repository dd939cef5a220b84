"""Mix data sources to target weights using Sainte-Laguë apportionment.

Each source's documents are put in seeded random order and treated as a ring buffer of words,
split into equal-sized blocks. Each block of the mix is a seat, allocated to the source with the
highest quotient target / (2 * seats + 1). Adding seats never reduces a source's allocation, so
apportioning one more shard at a time gives integer quotas per shard, and every prefix of the
shards approximates the target mix.

A source fills its quotas with consecutive blocks from a seeded start block, wrapping around when
it is upsampled. Because the order is random, this yields a random sample while splitting
documents only at quota boundaries. Only ids and sizes are shuffled, never the text.
"""

import heapq
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm.corpus import sum_by_source
from faunaflow.llm.texts import sanitize_text
from faunaflow.operators.joins import join_lookup
from faunaflow.operators.ordering import with_running_total
from faunaflow.sources.scratch import materialize

# Reduce the block size until the smallest target spans this many blocks, to bound rounding error.
_MIN_BLOCKS = 200


@dataclass(frozen=True)
class MixConfig:
    """Data mix settings. Sources without a weight are excluded; the key None is the null source.

    The mix contains `budget` times the corpus word count, with each source used at most
    `max_epochs` times. It is split across `shards` shards in blocks of up to `block_words` words.
    """

    weights: Mapping[str | None, float]
    budget: float = 1.0
    max_epochs: int = 2
    shards: int = 16
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self):
        if min([self.budget, *self.weights.values()]) < 0:
            raise ValueError("the budget and the weights must not be negative")
        if min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError("max_epochs, shards and block_words must be at least 1")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, taken, draws) for each row of `docs`.

    Sizes are word counts. `draws` lists the word ranges (shard, first_word, words) sampled from
    the document, and `taken` is their total length. The plan is independent of input partitioning.

    Null or blank texts have size 0 and no draws, and long texts may span shards. A null source is
    treated like any other. Rows with null or duplicate ids, and duplicate rows, each count as a
    separate document. Other columns are ignored, and empty input produces an empty plan.
    """
    offsets_df = _assign_ring_offsets(docs, config).withColumn(
        "draws", _shard_word_ranges(config)
    )
    sampled_words = F.aggregate(
        "draws.words", F.lit(0).cast("long"), lambda acc, words: acc + words
    )
    return offsets_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "draws",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample whole rows of `docs`, emitting one copy each time `plan_mix` takes the middle word.

    The selected blocks form one contiguous range of each ring buffer, so two boundary ranks per
    source determine every row's copy count. All columns are preserved, and texts without words
    are dropped. Rows with the same id and text share a rank and get the same number of copies.
    Other edge cases are handled as in `plan_mix`.
    """
    offsets_df = _assign_ring_offsets(docs, config).filter("size > 0")
    midpoint = F.expr("total_before + size div 2")

    def boundary_at(position: Column) -> Column:
        """Return the full epochs before `position` and the last rank in the partial epoch."""
        full_epochs = F.call_function("div", position, F.col("source_size"))
        included_rank = F.when(
            midpoint < position % F.col("source_size"), F.col("rank")
        )
        return F.struct(
            F.max(full_epochs).alias("laps"), F.max(included_rank).alias("rank")
        )

    bounds_df = materialize(
        offsets_df.groupBy("source").agg(
            boundary_at(F.array_min("cuts")).alias("start"),
            boundary_at(F.array_max("cuts")).alias("end"),
        )
    )

    def count_occurrences(boundary: Column) -> Column:
        return boundary["laps"] + F.when(
            _shuffle_key(docs, config) <= boundary["rank"], 1
        ).otherwise(0)

    num_copies = (
        count_occurrences(bounds_df["end"]) - count_occurrences(bounds_df["start"])
    ).cast("int")
    return (
        docs.filter(docs["text"].rlike(r"\S"))
        .join(F.broadcast(bounds_df), docs["source"].eqNullSafe(bounds_df["source"]))
        .select(docs["*"], F.explode(F.array_repeat(F.lit(0), num_copies)))
        .select(docs["*"])
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap to shares below theirs."""
    shares = [Fraction(0)] * len(weights)
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: caps[index] / nonzero_weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), total * nonzero_weights[index] / remaining_weight
        )
        total -= shares[index]
        remaining_weight -= nonzero_weights[index]
    return shares


def apportion_sainte_lague(votes: Sequence[Fraction | int], seats: int) -> list[int]:
    """Return each party's seat count by highest quotient, breaking ties by lowest index.

    Quotients above a conservative divisor are allocated in bulk, so the running time does not
    grow with `seats`.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    min_seats_per_vote = Fraction(max(0, seats - len(votes)), total_votes)
    allocation = [
        math.floor(vote * min_seats_per_vote + Fraction(1, 2)) for vote in votes
    ]

    def heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * allocation[party] + 1), party

    heap = sorted(map(heap_entry, range(len(votes))))
    for _ in range(seats - sum(allocation)):
        _, party = heap[0]
        allocation[party] += 1
        heapq.heapreplace(heap, heap_entry(party))
    return allocation


def _shuffle_key(docs: DataFrame, config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), docs["doc_id"], docs["text"])


def _assign_ring_offsets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's `size`, `rank` and word offset in its source, and join source quotas."""
    sizes_df = materialize(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(sanitize_text(), F.lit(r"\S+")).cast("long").alias("size"),
            _shuffle_key(docs, config).alias("rank"),
            # Only breaks ties between interchangeable rows, so many duplicates can be split up.
            F.monotonically_increasing_id().alias("tie"),
        )
    )
    quotas_df = _compute_source_quotas(
        docs.sparkSession, sum_by_source(sizes_df, F.col("size")), config
    )
    keyed_df = sizes_df.withColumn("ring", F.struct("source"))
    offsets_df = with_running_total(
        keyed_df, "size", ["rank", "doc_id", "tie"], ["ring"]
    )
    return join_lookup(offsets_df, materialize(quotas_df), ["source"], "inner")


def _compute_source_quotas(
    spark: SparkSession, sizes: Mapping[str | None, int], config: MixConfig
) -> DataFrame:
    """Return each source's target and `cuts`, its shard boundaries as unwrapped word offsets."""
    caps = [config.max_epochs * size for size in sizes.values()]
    weights = [config.weights.get(source, 0) for source in sizes]
    targets = allocate_capped_shares(
        Fraction(config.budget) * sum(sizes.values()), weights, caps
    )
    min_target = min(filter(None, targets), default=0)
    block_size = max(1, min(config.block_words, min_target // _MIN_BLOCKS))
    total_blocks = round(sum(targets) / block_size)
    allocations = [
        apportion_sainte_lague(targets, total_blocks * n // config.shards)
        for n in range(config.shards + 1)
    ]

    rows = []
    for (source, size), target, cap, cumulative_blocks in zip(
        sizes.items(), targets, caps, zip(*allocations)
    ):
        first_block = random.Random(repr((config.seed, source))).randrange(
            size // block_size or 1
        )
        boundaries = [
            first_block * block_size + min(blocks * block_size, cap)
            for blocks in cumulative_blocks
        ]
        rows.append((source, size, float(target), boundaries))
    schema = "source string, source_size bigint, target double, cuts array<bigint>"
    return spark.createDataFrame(rows, schema).coalesce(1)


def _shard_word_ranges(config: MixConfig) -> Column:
    def ranges_for_epoch(epoch: int) -> Column:
        doc_start = F.col("total_before") + epoch * F.col("source_size")

        def intersect_shard(shard_start: Column, shard: Column) -> Column:
            start = F.greatest(shard_start, doc_start)
            end = F.least(F.col("cuts")[shard + 1], doc_start + F.col("size"))
            return F.struct(
                shard.alias("shard"),
                (start - doc_start).alias("first_word"),
                (end - start).alias("words"),
            )

        return F.transform(F.slice("cuts", 1, config.shards), intersect_shard)

    word_ranges = F.concat(*map(ranges_for_epoch, range(config.max_epochs + 1)))
    return F.filter(word_ranges, lambda word_range: word_range["words"] > 0)
