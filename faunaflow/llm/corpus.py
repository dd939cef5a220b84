"""Corpus table schemas, plus bounded aggregates and samples that are safe to collect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
# Sources are the named components of a training mix. Higher cardinality suggests the wrong column.
MAX_SOURCES = 10_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels` or `pages` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether a row is in the 20% of ids held out from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sum_by_source(rows: DataFrame, size: Column) -> dict[str | None, int]:
    """Collect the sum of `size` per source, ordered by code point with nulls last.

    Raises ValueError if there are more than `MAX_SOURCES` sources.
    """
    totals_df = rows.groupBy("source").agg(F.sum(size))
    totals = (
        totals_df.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before mixing or packing"
        )
    return dict(map(tuple, totals))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return (text, label) for a deterministic, hash-based sample of at most `limit` labelled ids.

    Only the sampled labels are broadcast, so the corpus is not shuffled. Null ids and labels are
    dropped. Duplicate ids resolve to the highest label and the lexicographically smallest text.
    """
    non_null_df = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    deduplicated_df = non_null_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_df = deduplicated_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )
