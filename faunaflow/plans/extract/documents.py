"""Parse, validate and project fetched documents into raw records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.json_text import is_object, parse_json_strict
from faunaflow.functions.lists import as_text
from faunaflow.functions.shapes import matches_schema
from faunaflow.functions.statuses import failure_reason, is_success
from faunaflow.kinds import CREATURE, DocumentKind, dispatch_by_kind, is_kind
from faunaflow.registry import job
from faunaflow.sources.scratch import resolve_work_folder
from faunaflow.sources.stored import VersionedTable
from faunaflow.sources.tables import read_table

FETCH_ORDER = ["fetched_at", "response_id"]
REASON_UNREADABLE = "unreadable"
REASON_INCOMPLETE = "incomplete"


def with_parsed_document(responses: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `document`, which is null for failed requests or invalid JSON."""
    document = parse_json_strict(F.when(is_success(), F.col("body")))
    return responses.withColumn("document", document).drop("body")


def validate_and_project_documents(
    responses: DataFrame, kinds: Sequence[DocumentKind]
) -> DataFrame:
    """Validate and project the responses for all `kinds` in a single pass.

    Each output row has either a raw `record` (VARIANT) or a rejection `reason`.
    """
    typed_document_cols = {
        f"_{kind.name}": F.when(
            is_kind(kind) & _is_accepted(kind), _cast_document(kind)
        )
        for kind in kinds
    }

    def build_raw_record(kind: DocumentKind) -> Column:
        document = F.col(f"_{kind.name}")
        return F.when(document.isNotNull(), F.to_variant_object(kind.project(document)))

    validation_error = F.when(is_object("document"), REASON_INCOMPLETE).otherwise(
        REASON_UNREADABLE
    )
    return (
        with_parsed_document(responses.filter(is_kind(*kinds)))
        .withColumns(typed_document_cols)
        .withColumn("record", dispatch_by_kind(kinds, build_raw_record))
        .withColumn(
            "reason",
            F.when(F.isnull("record"), F.coalesce(failure_reason(), validation_error)),
        )
        .drop("document", *typed_document_cols)
    )


def get_typed_records(responses: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return fetched_at, response_id and the record fields for each valid response of `kind`."""
    return (
        with_parsed_document(responses.filter(is_kind(kind) & is_success()))
        .filter(_is_accepted(kind))
        .select(*FETCH_ORDER, _cast_document(kind).alias("document"))
        .select(*FETCH_ORDER, kind.project(F.col("document")).alias("record"))
        .select(*FETCH_ORDER, "record.*")
    )


def _cast_document(kind: DocumentKind) -> Column:
    return F.col("document").try_cast(kind.document)


def _is_accepted(kind: DocumentKind) -> Column:
    if kind.accepts is None:
        return matches_schema("document", kind.document)
    return is_object("document") & kind.accepts(_cast_document(kind))


@job
def project_creature_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Project each valid creature document to a typed record with arrays of names and values.

    The records are written with nested arrays as a new version of `<work_dir>/creature_records`.
    In the returned DataFrame, those arrays are formatted as strings.
    """
    records = get_typed_records(read_table(spark, data_dir, "api_responses"), CREATURE)
    table = VersionedTable(
        resolve_work_folder(spark, work_dir) / "creature_records",
        records.schema.toNullable().toDDL(),
    )
    table.write(records)

    def format_stat(stat: Column) -> Column:
        return as_text(
            F.array(stat["stat_name"], stat["stat_value"].cast("string")), "="
        )

    def format_past_types(entry: Column) -> Column:
        return as_text(
            F.array(entry["generation_name"], as_text(entry["types"], "+")), ":"
        )

    return table.read().select(
        "response_id",
        F.col("id").alias("creature_id"),
        "name",
        "species",
        as_text(F.col("types")).alias("types"),
        as_text(F.col("moves")).alias("moves"),
        as_text(F.transform("stats", format_stat)).alias("stats"),
        as_text(F.transform("past_types", format_past_types)).alias("past_types"),
    )
