"""Ability ingestion: an example of adding a document kind without changing the extraction code.

A new kind only needs a schema and a projection. Its record must include `name`, which the raw
store uses as the key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.functions.lists import length
from faunaflow.functions.shapes import (
    BOOLEAN,
    INTEGER,
    TEXT,
    array_schema,
    object_schema,
)
from faunaflow.kinds import NAMED_RESOURCE_SCHEMA, DocumentKind
from faunaflow.plans.extract.raw_store import RawStore
from faunaflow.registry import job
from faunaflow.sources.scratch import resolve_work_folder
from faunaflow.sources.tables import read_table

EFFECT_LANGUAGE = "common"


def _project_ability(document: Column) -> Column:
    effects = document["effects"]
    effects_in_language = F.filter(
        effects, lambda effect: effect["language"]["name"] == EFFECT_LANGUAGE
    )
    return F.struct(
        document["id"].alias("id"),
        document["name"].alias("name"),
        document["is_passive"].alias("is_passive"),
        document["generation"]["name"].alias("generation_name"),
        length(effects).alias("effect_count"),
        F.get(effects_in_language, 0)["text"].alias("effect_text"),
    )


ABILITY = DocumentKind(
    "ability",
    document=object_schema(
        id=INTEGER,
        name=TEXT,
        is_passive=BOOLEAN,
        generation=NAMED_RESOURCE_SCHEMA,
        effects=array_schema(object_schema(language=NAMED_RESOURCE_SCHEMA, text=TEXT)),
    ),
    record=object_schema(
        id=INTEGER,
        name=TEXT,
        is_passive=BOOLEAN,
        generation_name=TEXT,
        effect_count=INTEGER,
        effect_text=TEXT,
    ),
    project=_project_ability,
    accepts=lambda document: document["name"].isNotNull(),
)


@job
def custom_projection(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert abilities into the raw store and return the latest record for each."""
    store = RawStore(resolve_work_folder(spark, work_dir), kinds=[ABILITY])
    responses = read_table(spark, data_dir, "api_responses")
    store.upsert(responses, store.next_increment())
    abilities = store.records.read().select(
        F.col("record").try_cast(ABILITY.record).alias("it")
    )
    return abilities.selectExpr(
        "it.name",
        "it.id as ability_id",
        "it.is_passive",
        "it.generation_name",
        "int(it.effect_count) as effect_count",
        "it.effect_text",
    )
