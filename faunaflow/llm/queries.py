"""Queries that run each operator on its full input table with production settings."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm import (
    credentials,
    mixing,
    packing,
    personal_data,
    quality,
    search,
    simhash,
    toxicity,
    wrappers,
)
from faunaflow.llm.corpus import is_held_out, read_corpus_table, sum_by_source
from faunaflow.llm.labelers import HIGH_CONFIDENCE_KINDS
from faunaflow.llm.spans import span_summary_columns

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
# Documents whose id is divisible by this value are used as search queries.
QUERY_ID_MODULUS = 20


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and the number of credentials they are linked into."""
    secrets_df = credentials.find_secrets(_read_documents(spark, data_dir))
    credential_count = F.coalesce(F.array_max("secrets.credential"), F.lit(0)).cast(
        "long"
    )
    return secrets_df.select(
        "doc_id",
        *span_summary_columns("secrets", credentials.STRONG_KINDS),
        credential_count.alias("n_credentials")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples per document, and the target shards."""
    docs = _read_documents(spark, data_dir)
    shards = F.array_join(F.array_distinct("draws.shard").cast("array<string>"), ",")
    return mixing.plan_mix(docs, build_production_mix_config(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        shards.alias("shards"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability with a model trained without held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return simhash.near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for the full text of every 20th id, including self-matches."""
    docs = _read_documents(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % QUERY_ID_MODULUS == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search.search(search.build_index(docs), queries)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in the packed sequences, with checksums."""
    return packing.pack_documents(_read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = wrappers.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, using a classifier trained on the same corpus."""
    docs = _read_documents(spark, data_dir)
    pii_df = personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )
    return pii_df.select(
        "doc_id", *span_summary_columns("personal_data", HIGH_CONFIDENCE_KINDS)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 to 2) and whether it is likely above grade 0."""
    model = fit_production_quality_model(spark, data_dir)
    return quality.grade_documents(_read_documents(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def fit_production_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.OrdinalModel:
    """Fit an ordinal model on three grades: low quality, good but toxic, and good and non-toxic."""
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2)
    )
    ratings = _read_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    return quality.fit_ordinal_model(
        _read_documents(spark, data_dir), ratings, top_grade=2
    )


def build_production_mix_config(docs: DataFrame) -> mixing.MixConfig:
    """Configure a mix of 1.5x the corpus, cycling `SOURCE_WEIGHT_CYCLE` over sources by name."""
    weights = dict(zip(sum_by_source(docs, F.lit(1)), cycle(SOURCE_WEIGHT_CYCLE)))
    return mixing.MixConfig(weights, budget=1.5, max_epochs=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
