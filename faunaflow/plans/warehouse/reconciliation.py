"""Reconcile the append-only warehouse with the latest API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.kinds import CREATURE
from faunaflow.operators.joins import union_by_name
from faunaflow.operators.latest import latest_per_key
from faunaflow.plans.extract.documents import (
    FETCH_ORDER,
    validate_and_project_documents,
)
from faunaflow.plans.warehouse.export import with_names
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.plans.warehouse.records import BRIDGES, with_id_and_name
from faunaflow.registry import job
from faunaflow.sources.scratch import materialize
from faunaflow.sources.tables import read_table


@job
def reconcile_warehouse_with_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each creature matches the API, differs, or was not loaded or not fetched.

    Names, types, moves, stats and past types are compared as sets, by name and ignoring nulls.
    """
    warehouse = Warehouse(spark, data_dir)
    records = with_id_and_name(
        validate_and_project_documents(
            read_table(spark, data_dir, "api_responses"), [CREATURE]
        )
    ).select("kind", "id", "name", "record", *FETCH_ORDER)
    documents = materialize(latest_per_key(records, ["id"], FETCH_ORDER)).filter(
        "id is not null"
    )

    fetched = documents.selectExpr("id as creature_id", "true as fetched")
    loaded = (
        warehouse.table("creatures")
        .selectExpr("creature_id", "true as loaded")
        .distinct()
    )
    creatures = materialize(fetched.join(loaded, "creature_id", "full"))
    matched_ids = creatures.filter("fetched and loaded").select("creature_id")

    fact_dfs = [
        _normalize_facts(documents.select("id", "name"), "names", stored=False),
        _normalize_facts(warehouse.dimension(CREATURE), "names", stored=True),
    ]
    for bridge in BRIDGES:
        links = with_names(
            warehouse.table(bridge.table), warehouse, *bridge.named_kinds
        )
        fact_dfs += [
            _normalize_facts(bridge.flatten(documents), bridge.list_name, stored=False),
            _normalize_facts(
                links.select(*bridge.fact_columns), bridge.list_name, stored=True
            ),
        ]
    diff_counts = (
        union_by_name(fact_dfs)
        .join(matched_ids, "creature_id", "left_semi")
        .groupBy("creature_id", "list_name", "member")
        .agg(
            F.every(~F.col("stored")).alias("missing"),
            F.every("stored").alias("surplus"),
        )
        .groupBy("creature_id")
        .agg(
            F.count_if("missing").alias("missing"),
            F.count_if("surplus").alias("surplus"),
        )
    )
    status = (
        F.when(F.isnull("loaded"), "not_loaded")
        .when(F.isnull("fetched"), "not_fetched")
        .when(F.expr("missing + surplus > 0"), "differs")
        .otherwise("equal")
    )
    return creatures.join(diff_counts, "creature_id", "left").select(
        "creature_id",
        status.alias("status"),
        F.expr("if(fetched and loaded, coalesce(missing, 0), null) as missing_count"),
        F.expr("if(fetched and loaded, coalesce(surplus, 0), null) as surplus_count"),
    )


def _normalize_facts(facts: DataFrame, list_name: str, stored: bool) -> DataFrame:
    """Drop facts with nulls and map to a common schema. The first column must be the creature id."""
    creature_id, *fields = map(F.col, facts.columns)
    return facts.dropna().select(
        creature_id.alias("creature_id"),
        F.lit(list_name).alias("list_name"),
        F.array(*(field.cast("string") for field in fields)).alias("member"),
        F.lit(stored).alias("stored"),
    )
