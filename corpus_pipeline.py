"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where `docs` is the output of the previous
stage. All but the last return the `documents` schema; extra columns are dropped. Each stage
handles nulls, empty and long texts, ties and duplicate rows as documented by its operator, and
returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm import mixing, packing, personal_data, quality, simhash
from faunaflow.llm.corpus import read_corpus_table
from faunaflow.llm.queries import (
    fit_production_quality_model,
    build_production_mix_config,
)
from faunaflow.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality texts, using a model fit on the labelled documents in `sf_dir`."""
    model = fit_production_quality_model(spark, sf_dir)
    return quality.select_documents(docs.select(DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    docs = docs.select(DOCUMENT_COLUMNS)
    redacted_df = personal_data.redact_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to two times to match the source mix.

    Ids are preserved, and texts with no words are dropped.
    """
    return mixing.mix_documents(
        docs.select(DOCUMENT_COLUMNS), build_production_mix_config(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into windows that each preserve the source mix.

    Every row is packed, including duplicates and null texts.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed chunks of `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
