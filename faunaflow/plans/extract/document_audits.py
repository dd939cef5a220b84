"""Audits of API responses: missing keys and documents, schema drift and changed creatures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.json_text import is_object
from faunaflow.functions.shapes import (
    matches_schema,
    find_schema_violations,
    make_violation,
)
from faunaflow.functions.statuses import is_success
from faunaflow.kinds import CREATURE, LOADED_KINDS, dispatch_by_kind, is_kind
from faunaflow.operators.constraints import enforce_constraint
from faunaflow.operators.joins import join_lookup
from faunaflow.operators.ordering import with_previous_row
from faunaflow.plans.extract.catalogs import listed_requests
from faunaflow.plans.extract.documents import (
    FETCH_ORDER,
    REASON_UNREADABLE,
    validate_and_project_documents,
    get_typed_records,
    with_parsed_document,
)
from faunaflow.registry import job
from faunaflow.sources.scratch import materialize
from faunaflow.sources.tables import read_table


@job
def check_required_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report required keys missing from fetched documents, at any depth. Null scalars are valid.

    A body that is not a JSON object is reported once, at path `$`. In strict mode, any violation
    raises an error.
    """
    responses = read_table(spark, data_dir, "api_responses")
    is_valid = dispatch_by_kind(
        LOADED_KINDS, lambda kind: matches_schema("document", kind.document)
    )
    key_violations = dispatch_by_kind(
        LOADED_KINDS, lambda kind: find_schema_violations("document", kind.document)
    )
    violations = F.when(is_object("document"), key_violations).otherwise(
        make_violation("$", REASON_UNREADABLE)
    )
    violation_counts = (
        with_parsed_document(responses.filter(is_kind(*LOADED_KINDS) & is_success()))
        # Nearly all documents are valid, so run the cheap check first to skip per-key validation.
        .filter(~is_valid)
        .select("response_id", F.inline(violations))
        .groupBy("response_id", "key_path", "problem")
        .agg(F.count("*").alias("occurrences"))
    )
    return enforce_constraint(
        violation_counts, "a document lacks a required key", strict
    )


@job
def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed URLs that produced no valid document in any run and need to be refetched.

    `reason` is the failure reason of the latest attempt, or 'never_requested'.
    """
    pages = read_table(spark, data_dir, "catalog_pages").filter(is_kind(*LOADED_KINDS))
    listed_urls = (
        listed_requests(pages)
        .groupBy("kind", "url")
        .agg(F.count("*").alias("listing_runs"))
    )
    attempts = (
        validate_and_project_documents(
            read_table(spark, data_dir, "api_responses"), LOADED_KINDS
        )
        .groupBy("kind", "url")
        .agg(
            F.count("*").alias("attempt_count"),
            F.count("reason").alias("rejected_count"),
            F.max_by("reason", F.struct(*FETCH_ORDER)).alias("reason"),
        )
    )
    return (
        listed_urls.join(attempts, ["kind", "url"], "left")
        .filter("attempt_count <=> rejected_count")
        .drop("rejected_count")
        .fillna({"attempt_count": 0, "reason": "never_requested"})
    )


@job
def document_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level keys of each document kind to detect new, removed or rare fields."""
    responses = read_table(spark, data_dir, "api_responses")
    entries = F.map_entries(F.col("document").try_cast("map<string, variant>"))
    # Append a null entry to each object to count documents in the same pass as their keys.
    key_stats = materialize(
        with_parsed_document(responses.filter(is_success()))
        .select("kind", "fetched_at", F.inline(F.array_append(entries, None)))
        .groupBy("kind", F.col("key").alias("key_name"))
        .agg(
            F.count("*").alias("document_count"),
            F.count_if(F.is_variant_null("value")).alias("null_count"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    kind_totals = key_stats.filter("key_name is null").selectExpr(
        "kind", "document_count as kind_count"
    )
    return join_lookup(
        key_stats.filter("key_name is not null"), kind_totals, ["kind"]
    ).selectExpr(
        "kind",
        "key_name",
        "document_count",
        "null_count",
        "document_count / kind_count as share",
        "first_seen_at",
        "last_seen_at",
    )


@job
def creature_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive fetches of each creature to find changes an append-only load would miss.

    Fields are compared as sets, so element order, duplicates and JSON formatting are ignored.
    """
    records = get_typed_records(read_table(spark, data_dir, "api_responses"), CREATURE)
    field_arrays = {
        "name": F.array("name"),
        "species": F.array("species"),
        "types": F.col("types"),
        "moves": F.col("moves"),
        "stats": F.col("stats"),
        "past_types": F.flatten(F.transform("past_types", _generation_type_pairs)),
    }
    snapshots = materialize(records.filter("id is not null").withColumns(field_arrays))
    field_diffs = F.array(
        *(
            F.struct(
                F.lit(field).alias("field_name"),
                F.size(F.array_except(field, f"previous.{field}")).alias("added_count"),
                F.size(F.array_except(f"previous.{field}", field)).alias(
                    "removed_count"
                ),
            )
            for field in field_arrays
        )
    )
    return (
        with_previous_row(
            snapshots, ["response_id", *field_arrays], FETCH_ORDER, within=["id"]
        )
        .filter("previous is not null")
        .select("response_id", "id", "previous", F.inline(field_diffs))
        .filter("added_count + removed_count > 0")
        .selectExpr(
            "response_id",
            "field_name",
            "id as creature_id",
            "previous.response_id as previous_response_id",
            "added_count",
            "removed_count",
        )
    )


def _generation_type_pairs(entry: Column) -> Column:
    return F.transform(
        entry["types"], lambda type_name: F.array(entry["generation_name"], type_name)
    )
