"""Streaming deduplication of redelivered staged records."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.json_text import get_integer_field, parse_json_strict
from faunaflow.plans.warehouse.records import is_insert
from faunaflow.registry import job
from faunaflow.sources.folders import Folder
from faunaflow.sources.scratch import resolve_work_folder
from faunaflow.streaming.jobs import AppendJob
from faunaflow.streaming.replay import replay_table


class DeduplicateInsertsJob(AppendJob):
    """Appends inserted records, deduplicated by kind and exact JSON text.

    A redelivery can arrive at any time, so there is no watermark. The state store holds SHA-256
    digests rather than payloads. Spark shuffles every duplicate to the state store, so each Arrow
    batch is deduplicated first to keep a frequently redelivered record from causing skew.
    """

    def __init__(self, folder: Folder):
        super().__init__(
            folder,
            "kind string, json_data string, id bigint, change_id bigint, filename string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        dedup_key = F.concat(
            F.unhex(F.sha2("json_data", 256)), F.col("kind").cast("binary")
        )
        inserts = (
            stream.filter(is_insert())
            .withColumn("record", parse_json_strict("json_data"))
            .withColumn("id", get_integer_field("record", "id"))
            .filter("id is not null")
            .select(
                "kind",
                "json_data",
                "id",
                "change_id",
                "filename",
                dedup_key.alias("delivery"),
            )
        )
        locally_deduped = inserts.mapInArrow(
            _deduplicate_within_batches, inserts.schema
        )
        return locally_deduped.dropDuplicates(["delivery"]).drop("delivery")


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["delivery"].unique(), batch["delivery"]))


@job
def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate staged records so that files staged twice do not inflate the marts."""
    dedup_job = DeduplicateInsertsJob(resolve_work_folder(spark, work_dir))
    replay_table(data_dir, "staged_changes", dedup_job.folder, dedup_job)
    return dedup_job.read()
