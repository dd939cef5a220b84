"""Parse staged records from the change feed and flatten creature lists into facts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.json_text import (
    get_integer_field,
    parse_json_strict,
    get_string_field,
    select_keys_as_json,
)
from faunaflow.kinds import CREATURE, DocumentKind, is_kind
from faunaflow.operators.latest import latest_per_key
from faunaflow.plans.warehouse.model import BRIDGE_DIMENSIONS, name_column

INSERT = "INSERT"
DELETE = "DELETE"


def is_insert() -> Column:
    """Return a predicate that matches inserts in the change feed."""
    return F.col("change_action") == INSERT


def with_id_and_name(records: DataFrame) -> DataFrame:
    """Add `id` and `name` columns from the VARIANT `record`; missing fields are null."""
    return records.withColumns(
        {
            "id": get_integer_field("record", "id"),
            "name": get_string_field("record", "name"),
        }
    )


def parse_inserted_records(
    changes: DataFrame, *kinds: DocumentKind, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return inserts of the given kinds, with the parsed `record` and its `id` and `name`.

    If given, `keys` lists the JSON keys needed besides `id` and `name`; others may be pruned.
    """
    return _parse_change_records(changes.filter(is_insert() & is_kind(*kinds)), keys)


def parse_creature_changes(
    changes: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return inserts and deletes that have a `creature_id`, with the parsed `record` and `name`.

    See `parse_inserted_records` for `keys`.
    """
    creature_changes = changes.filter(
        is_kind(CREATURE) & F.col("change_action").isin(INSERT, DELETE)
    )
    return (
        _parse_change_records(creature_changes, keys)
        .filter("id is not null")
        .withColumnRenamed("id", "creature_id")
    )


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return each creature's latest change by `change_id`, since deletes reuse old timestamps."""
    return latest_per_key(changes, ["creature_id"], ["change_id"])


def creature_field(key: str) -> Column:
    """Extract a field from the creature `record` as its declared type; null if it is missing."""
    data_type = CREATURE.record[key].dataType
    return F.try_variant_get("record", f"$.{key}", data_type.simpleString()).alias(key)


def _parse_change_records(changes: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    json_text = F.col("json_data")
    if keys is not None and ("record", "variant") in changes.dtypes:
        # Round-trip through JSON so that a number like 1e2 parses as it would from `json_data`.
        json_text = select_keys_as_json("record", "id", "name", *keys)
    return with_id_and_name(changes.withColumn("record", parse_json_strict(json_text)))


@dataclass(frozen=True)
class Bridge:
    """Maps a list field of a creature record to the bridge table that it populates.

    A *fact* is one element of the list, which still references dimensions by name instead of id.
    """

    list_name: str
    measures: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The name of the bridge table."""
        return f"creature_{self.list_name}"

    @property
    def named_kinds(self) -> tuple[DocumentKind, ...]:
        """The dimensions that a fact references by name."""
        return BRIDGE_DIMENSIONS[self.table][1:]

    @property
    def fact_columns(self) -> dict[str, str]:
        """A mapping of fact column names to SQL types."""
        return {
            "creature_id": "bigint",
            **{name_column(kind): "string" for kind in self.named_kinds},
            **dict.fromkeys(self.measures, "bigint"),
        }

    @property
    def fact_schema(self) -> str:
        """`fact_columns` as a DDL schema string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.fact_columns.items()
        )

    def flatten(self, records: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Explode creature `records` into one row per fact, keeping `passthrough_columns`.

        Null and duplicate elements are preserved; a null or empty list produces no rows.
        `records` may also be the output of `parse_bridge_lists`.
        """
        creatures = records.filter(is_kind(CREATURE)).withColumnRenamed(
            "id", "creature_id"
        )
        is_parsed = self.table in records.columns
        elements = F.col(self.table) if is_parsed else creature_field(self.list_name)
        if self == STATS_BRIDGE:
            facts = creatures.select("*", F.inline(elements))
        elif self == PAST_TYPES_BRIDGE:
            entries = creatures.select("*", F.inline(elements))
            facts = entries.withColumn("type_name", F.explode("types"))
        else:
            facts = creatures.withColumn(
                name_column(*self.named_kinds), F.explode(elements)
            )
        return facts.select(*passthrough_columns, *self.fact_columns)


TYPES_BRIDGE = Bridge("types")
MOVES_BRIDGE = Bridge("moves")
STATS_BRIDGE = Bridge("stats", measures=("stat_value",))
PAST_TYPES_BRIDGE = Bridge("past_types")
BRIDGES = (TYPES_BRIDGE, MOVES_BRIDGE, STATS_BRIDGE, PAST_TYPES_BRIDGE)


def parse_bridge_lists(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each creature's kind, id, `passthrough_columns` and a typed array per bridge table."""
    array_columns = (
        creature_field(bridge.list_name).alias(bridge.table) for bridge in BRIDGES
    )
    return records.filter(is_kind(CREATURE)).select(
        "kind", "id", *passthrough_columns, *array_columns
    )
