"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance d agree on at least one of d + 1 bit blocks (Manku, Jain
and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Distinct fingerprints are
therefore bucketed by each block, and distances are verified only within a bucket.

Members of an oversized bucket agree on its key bits, so the same argument applies to the remaining
bits, which are split into d + 1 blocks again until every bucket is small enough. No edge is lost,
and bucket keys grow as needed for the size of the corpus or of a near-duplicate cluster.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.llm.texts import map_text, concat_ranges, split_words
from faunaflow.operators.components import local_connected_components, with_component
from faunaflow.operators.joins import join_lookup, union_by_name
from faunaflow.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 512

_HASH_SEED = 42
_BUCKETS_PER_BATCH = 16
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle. A null or blank text has fingerprint 0.
    """
    return map_text(partial(_compute_fingerprints, shingle_words), pa.int64(), text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, component_id, is_first) for every row of `docs`.

    Rows are connected if their fingerprints differ in at most `max_distance` bits. `component_id`
    is the smallest id in the connected component. `is_first` flags the row with that id, with ties
    broken by the smallest `text_hash`; exact duplicates of that row are flagged too.

    Texts are never truncated. Null and blank texts share fingerprint 0 and so form one group.
    Sharing an id does not connect rows, and null ids sort last. Other columns are ignored, and
    empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = link_similar_fingerprints(distinct_fingerprints, max_distance, bucket_size)
    components = with_component(
        distinct_fingerprints, "fingerprint", edges, "component"
    )
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    labels = join_lookup(components.drop("first"), representatives, ["component"])
    return join_lookup(fingerprints, labels, ["fingerprint"]).select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from `near_duplicate_groups`, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representative_keys = groups.filter("is_first").select(_row_key(F.col("text_hash")))
    keyed_df = docs.select(_row_key(F.xxhash64("text")), F.struct("*").alias("row"))
    # Spark also applies this limit before the shuffle, so heavily duplicated rows cause no skew.
    dedup_window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    deduped_df = keyed_df.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).filter("repeat = 1")
    return deduped_df.join(representative_keys.distinct(), "key", "left_semi").select(
        "row.*"
    )


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (fingerprint, other) with the same components as all pairs within `max_distance`.

    `distinct_fingerprints` must be unique on `fingerprint`. Each bucket, of at most `bucket_size`
    members, is verified in one task, which emits at most one edge per member instead of all pairs.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError("a bucket must have room for 2 ** max_distance fingerprints")
    extend_mask = partial(_extend_mask_by_block, max_distance + 1)
    masks = F.array(*(F.lit(mask).cast("long") for mask in extend_mask(0)))
    members = distinct_fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    )
    bucket_keys = ["mask", "bits"]
    small_bucket_dfs = []
    while True:
        members = members.withColumn("bits", F.expr("fingerprint & mask"))
        oversized_buckets = materialize(
            members.groupBy(*bucket_keys).count().filter(F.col("count") > bucket_size)
        )
        if oversized_buckets.isEmpty():
            break
        small_bucket_dfs.append(
            join_lookup(members, oversized_buckets, bucket_keys, "left_anti")
        )
        extended_masks = oversized_buckets.withColumn(
            "masks", F.udf(extend_mask, "array<bigint>", useArrow=True)("mask")
        )
        members = materialize(
            join_lookup(members, extended_masks, bucket_keys, "inner")
            .select("fingerprint", F.explode("masks").alias("mask"))
            .distinct()
        )
    return (
        union_by_name([*small_bucket_dfs, members])
        .groupBy(*bucket_keys)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .mapInArrow(
            partial(_verify_buckets, max_distance), "fingerprint bigint, other bigint"
        )
    )


def _row_key(text_hash: Column) -> Column:
    """Build a string join key, since Spark would cast a struct key and reshuffle the texts."""
    return F.concat_ws(" ", text_hash, "doc_id").alias("key")


def _extend_mask_by_block(blocks: int, mask: int) -> list[int]:
    """Split the bits not set in `mask` into `blocks` blocks and return `mask` ORed with each."""
    bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    return [
        mask | int(block.sum())
        for block in np.array_split(bits[bits & mask == 0], blocks)
    ]


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = range(0, batch.num_rows, _BUCKETS_PER_BATCH)
        chunks = (batch["members"].slice(start, _BUCKETS_PER_BATCH) for start in starts)
        yield pa.concat_batches(
            [_spanning_forest_edges(buckets, max_distance) for buckets in chunks]
        )


def _spanning_forest_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    indices = np.arange(len(fingerprints))
    pair_counts = np.repeat(np.cumsum(sizes), sizes) - indices - 1
    left = np.repeat(indices, pair_counts)
    right = concat_ranges(indices + 1, pair_counts)
    is_similar = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    roots = local_connected_components(
        left[is_similar], right[is_similar], len(fingerprints)
    )
    is_non_root = roots != indices
    return pa.record_batch(
        {
            "fingerprint": fingerprints[is_non_root],
            "other": fingerprints[roots[is_non_root]],
        }
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, row_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(row_indices, minlength=len(texts))
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    widths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    flat_words = words.take(
        concat_ranges(
            concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts), widths
        )
    )
    word_lists = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(widths)), flat_words
    )
    shingles = pc.binary_join(word_lists, pa.scalar(" ", words.type)).cast(
        pa.large_binary()
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(_HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(hashes, np.uint64, len(shingles)).view(np.uint8).reshape(-1, 8)
    )

    # Building byte histograms first takes 8 passes over the shingles instead of 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )
