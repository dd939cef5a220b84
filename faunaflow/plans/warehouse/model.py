"""The warehouse model: five dimensions, four bridges and the derived tables most reports use.

The tables are append-only and their keys are not enforced, so a creature may have been loaded
twice. Each derived table applies one consistent deduplication rule.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.kinds import (
    CREATURE,
    GENERATION,
    LOOKUP_KINDS,
    MOVE,
    STAT,
    TYPE,
    DocumentKind,
    is_kind,
)
from faunaflow.operators.history import PeriodCalendar
from faunaflow.operators.joins import union_by_name
from faunaflow.operators.latest import latest_per_key
from faunaflow.operators.partitioning import repartition_by_keys
from faunaflow.sources.tables import read_table

# The dimensions that each bridge links. Their ids, in this order, form its composite key.
BRIDGE_DIMENSIONS = {
    "creature_types": (CREATURE, TYPE),
    "creature_moves": (CREATURE, MOVE),
    "creature_stats": (CREATURE, STAT),
    "creature_past_types": (CREATURE, GENERATION, TYPE),
}


def id_column(kind: DocumentKind) -> str:
    """Return the foreign key column that bridge tables use for this dimension."""
    return f"{kind.name}_id"


def name_column(kind: DocumentKind) -> str:
    """Return the name column that flattened records and reports use for this dimension."""
    return f"{kind.name}_name"


def dimension_table(kind: DocumentKind) -> str:
    """Return the table name for this dimension. Types, moves and stats share one table."""
    return "lookups" if kind in LOOKUP_KINDS else f"{kind.name}s"


def bridge_key_columns(table: str) -> list[str]:
    """Return the columns of a bridge table's declared unique key."""
    return [id_column(kind) for kind in BRIDGE_DIMENSIONS[table]]


class Warehouse:
    """Reads tables from one data directory or the union of several, such as old and new loads."""

    def __init__(self, spark: SparkSession, *data_dirs: str):
        self.spark = spark
        self.data_dirs = data_dirs

    def table(self, name: str) -> DataFrame:
        """Read a stored table, including any duplicates."""
        return union_by_name(
            read_table(self.spark, data_dir, name) for data_dir in self.data_dirs
        )

    def dimension(self, kind: DocumentKind) -> DataFrame:
        """Return (<kind>_id, <kind>_name) for every stored row of a dimension."""
        df = self.table(dimension_table(kind))
        if kind in LOOKUP_KINDS:
            df = df.filter(is_kind(kind)).withColumnRenamed(
                "lookup_id", id_column(kind)
            )
        return df.select(id_column(kind), F.col("name").alias(name_column(kind)))

    def members(self, kinds: Sequence[DocumentKind]) -> DataFrame:
        """Return (kind, id, name) for every stored row of the given dimensions."""
        return union_by_name(
            self.dimension(kind)
            .select(F.lit(kind.name), "*")
            .toDF("kind", "id", "name")
            for kind in kinds
        )

    @cached_property
    def calendar(self) -> PeriodCalendar:
        """The period calendar for history, with one period per generation."""
        return PeriodCalendar.of(self.table("generations"), "generation_id")

    def latest_creatures(self, **aggregates: Column) -> DataFrame:
        """Return each creature's latest row, breaking ties by greatest name, then generation."""
        order_by = ["amnd_date", "name", "generation_id"]
        return latest_per_key(
            self.table("creatures"), ["creature_id"], order_by, **aggregates
        )

    def debuts(self) -> DataFrame:
        """Return (creature_id, debut): each creature's earliest generation across all loads."""
        with_generation = self.table("creatures").filter("generation_id is not null")
        return with_generation.groupBy("creature_id").agg(
            F.min("generation_id").alias("debut")
        )

    def stat_values(self, rows: int | None = None) -> DataFrame:
        """Return (creature_id, stat_id, stat_value), keeping the maximum value among duplicates.

        Pass the bridge's approximate row count as `rows` to avoid an extra scan to count it.
        """
        [stats] = self._by_creature("creature_stats", rows=rows)
        return _get_max_stat_values(stats)

    def ratings(self) -> DataFrame:
        """Return (creature_id, stat_rating): the sum of each creature's `stat_values`."""
        return _ratings(self.stat_values())

    def type_sets(self) -> DataFrame:
        """Return (creature_id, type_ids): the distinct current type ids, sorted ascending."""
        return _collect_ids_per_creature(self.table("creature_types"), "type_id")

    def move_sets(self) -> DataFrame:
        """Return (creature_id, move_ids): the distinct move ids, sorted ascending."""
        return _collect_ids_per_creature(self.table("creature_moves"), "move_id")

    def rated_type_sets(self, how: str = "inner") -> DataFrame:
        """Join `type_sets` with `ratings`, aggregating and joining in the same bounded partitions."""
        types, stats = self._by_creature("creature_types", "creature_stats")
        # Each partition's ratings fit in a hash table, so the join needs no sort or broadcast.
        ratings = _ratings(_get_max_stat_values(stats)).hint("shuffle_hash")
        return _collect_ids_per_creature(types, "type_id").join(
            ratings, "creature_id", how
        )

    def _by_creature(self, *bridges: str, rows: int | None = None) -> list[DataFrame]:
        """Co-partition bridges by `creature_id`, sizing the partition count for the largest."""
        tables = [self.table(bridge) for bridge in bridges]
        if rows is None:
            rows = max(table.count() for table in tables)
        return [
            repartition_by_keys(table, "creature_id", rows=rows) for table in tables
        ]


def _get_max_stat_values(stats: DataFrame) -> DataFrame:
    return stats.groupBy("creature_id", "stat_id").agg(
        F.max("stat_value").alias("stat_value")
    )


def _ratings(stat_values: DataFrame) -> DataFrame:
    return stat_values.groupBy("creature_id").agg(
        F.sum("stat_value").alias("stat_rating")
    )


def _collect_ids_per_creature(bridge: DataFrame, column: str) -> DataFrame:
    # collect_set deduplicates as it aggregates, so each set is bounded by the distinct id count.
    ids = F.sort_array(F.collect_set(column))
    return bridge.groupBy("creature_id").agg(ids.alias(f"{column}s"))
