"""Maintenance jobs that apply corrections to the append-only warehouse and deduplicate it.

Every job writes new tables and leaves its input unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faunaflow.kinds import MOVE
from faunaflow.operators.fan_out import run_concurrently
from faunaflow.operators.joins import join_lookup, union_by_name
from faunaflow.plans.warehouse.model import (
    BRIDGE_DIMENSIONS,
    Warehouse,
    bridge_key_columns,
)
from faunaflow.plans.warehouse.records import (
    parse_creature_changes,
    creature_field,
    deciding_changes,
    parse_inserted_records,
    is_insert,
)
from faunaflow.registry import job
from faunaflow.sources.folders import Folder
from faunaflow.sources.scratch import materialize, resolve_work_folder
from faunaflow.sources.stored import VersionedTable
from faunaflow.sources.tables import AUDIT_COLUMNS, SCHEMAS, read_table

_CREATURE_VALUE_COLUMNS = ("name", "generation_id", *AUDIT_COLUMNS)
_MOVE_LINK_KEY = ["creature_id", "move_id"]


def apply_creature_changes(creatures: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to `creatures` (one row per id) and add an `origin` column.

    Only each creature's latest change applies: an insert upserts it and a delete removes it.
    """
    latest_changes = deciding_changes(
        parse_creature_changes(changes)
        .withColumn("generation_id", creature_field("generation"))
        .select(
            "creature_id",
            "change_id",
            F.when(is_insert(), F.struct(*_CREATURE_VALUE_COLUMNS)).alias("inserted"),
        )
    )
    existing = creatures.select(
        "creature_id", F.struct(*_CREATURE_VALUE_COLUMNS).alias("stored")
    )
    origin = (
        F.when(F.isnull("change_id"), "kept")
        .when(F.isnull("stored"), "inserted")
        .otherwise("updated")
    )
    return (
        existing.join(latest_changes, "creature_id", "full")
        .filter("change_id is null or inserted is not null")
        .withColumns({"merged": F.coalesce("inserted", "stored"), "origin": origin})
        .select("creature_id", "merged.*", "origin")
    )


def compute_move_link_changes(
    bridge: DataFrame, moves: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the links to 'add' to or 'remove' from the move `bridge` to match the change feed.

    Move names are resolved against the stored `moves` and any moves that the feed inserts.
    """
    latest_changes = materialize(
        deciding_changes(
            parse_creature_changes(changes).select(
                "creature_id",
                "change_id",
                F.when(is_insert(), creature_field("moves")).alias("moves"),
            )
        )
    )
    new_moves = parse_inserted_records(changes, MOVE).filter("id is not null")
    all_moves = moves.unionByName(
        new_moves.selectExpr("id as move_id", "name as move_name")
    ).distinct()
    move_names = latest_changes.select(
        "creature_id", F.explode("moves").alias("move_name")
    )
    desired_links = move_names.join(all_moves, "move_name").select(
        *_MOVE_LINK_KEY, F.lit(True).alias("wanted")
    )
    existing_links = join_lookup(bridge, latest_changes, ["creature_id"], "left_semi")
    link_change = F.when(F.bool_and("wanted"), "add").when(
        ~F.bool_or("wanted"), "remove"
    )
    return (
        desired_links.unionByName(existing_links.withColumn("wanted", F.lit(False)))
        .groupBy(*_MOVE_LINK_KEY)
        .agg(link_change.alias("link_change"))
        .filter("link_change is not null")
    )


def apply_link_changes(bridge: DataFrame, link_changes: DataFrame) -> DataFrame:
    """Apply `compute_move_link_changes` output to the move `bridge`; other rows are unchanged."""
    removed = link_changes.filter("link_change = 'remove'")
    added = link_changes.filter("link_change = 'add'").drop("link_change")
    return join_lookup(bridge, removed, _MOVE_LINK_KEY, "left_anti").unionByName(added)


@job
def merge_creature_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the creature table, applying corrections without a rebuild.

    The result is written as the next version of `<work_dir>/creatures`.
    """
    creatures = Warehouse(spark, data_dir).latest_creatures()
    changes = read_table(spark, data_dir, "staged_changes")
    output_table = VersionedTable(
        resolve_work_folder(spark, work_dir) / "creatures",
        f"{SCHEMAS['creatures']}, origin string",
    )
    output_table.write(apply_creature_changes(creatures, changes))
    return output_table.read().select(
        "creature_id", "name", "generation_id", "amnd_date", "origin"
    )


@job
def replace_changed_moves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync the move bridge with corrected and deleted creatures and return the link changes.

    The updated bridge is written as the next version of `<work_dir>/creature_moves`.
    """
    warehouse = Warehouse(spark, data_dir)
    bridge = warehouse.table("creature_moves")
    changes = read_table(spark, data_dir, "staged_changes")
    link_changes = materialize(
        compute_move_link_changes(bridge, warehouse.dimension(MOVE), changes)
    )
    output_table = VersionedTable(
        resolve_work_folder(spark, work_dir) / "creature_moves",
        SCHEMAS["creature_moves"],
    )
    output_table.write(apply_link_changes(bridge, link_changes))
    return link_changes


@job
def repair_double_loads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the creature and bridge tables by key and report the counts for each table.

    `work_dir` becomes a data directory with the five repaired tables; earlier output is archived.
    A key is conflicting if its rows differ in any non-audit column.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    if folder.uri == Folder(spark, data_dir).uri:
        raise ValueError("the repaired tables need a folder of their own")
    repair_tasks = (
        partial(_repair_table, warehouse, table, folder)
        for table in ("creatures", *BRIDGE_DIMENSIONS)
    )
    return union_by_name(run_concurrently(spark, *repair_tasks))


def _repair_table(warehouse: Warehouse, table: str, folder: Folder) -> DataFrame:
    """Write one deduplicated table, observing metrics during the write, and return its report row."""
    observation = Observation()
    deduplicated = _deduplicate_by_key(warehouse, table).observe(
        observation,
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_before"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count_if("conflicting").alias("conflicting_keys"),
    )
    with folder.draft() as staging:
        deduplicated.drop("copies", "conflicting").write.parquet(staging.path)
        staging.replace(folder / f"{table}.parquet")
    metrics = {
        name: F.lit(value).cast("bigint") for name, value in observation.get.items()
    }
    return (
        read_table(warehouse.spark, folder.path, table)
        .agg(F.count("*").alias("rows_after"))
        .withColumns({"table_name": F.lit(table), **metrics})
        .select(
            "table_name",
            "rows_before",
            "rows_after",
            "repeated_keys",
            "conflicting_keys",
        )
    )


def _deduplicate_by_key(warehouse: Warehouse, table: str) -> DataFrame:
    """Return one row per key, with its original row count (`copies`) and a `conflicting` flag."""
    if table == "creatures":
        content = F.struct("name", "generation_id")
        return warehouse.latest_creatures(
            copies=F.count("*"), conflicting=F.min(content) != F.max(content)
        )
    grouped = warehouse.table(table).groupBy(*bridge_key_columns(table))
    if table == "creature_stats":
        return grouped.agg(
            F.max("stat_value").alias("stat_value"),
            F.count("*").alias("copies"),
            (F.min("stat_value") != F.max("stat_value")).alias("conflicting"),
        )
    return grouped.agg(F.count("*").alias("copies"), F.lit(False).alias("conflicting"))
