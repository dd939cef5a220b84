"""Tests for streaming jobs with late-arriving data, restarts and mid-increment failures."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.plans.warehouse.records import MOVES_BRIDGE, TYPES_BRIDGE
from faunaflow.registry import get_all_jobs
from faunaflow.sources import scratch
from faunaflow.sources.tables import SCHEMAS
from faunaflow.sql_twins import get_equivalent_sql
from faunaflow.streaming.flattening import FlattenListJob
from faunaflow.streaming.frequent_moves import FrequentMovesJob, stream_frequent_moves
from faunaflow.streaming.jobs import run_available_now
from faunaflow.streaming.live_marts import CurrentRatingsJob, TypeCountsJob
from faunaflow.streaming.monitors import (
    CatalogCountChangesJob,
    FetchOutagesJob,
    LoadWindowsJob,
)
from faunaflow.streaming.redeliveries import (
    DeduplicateInsertsJob,
    stream_drop_redeliveries,
)
from tests.made_up import (
    AUDIT_VALUES,
    at,
    change,
    creature,
    landing_file,
    page,
    response,
    write_rows,
)
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new source file and runs jobs on all available data."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def write_and_process(rows, *jobs, table="staged_changes"):
        if rows:
            write_rows(
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet", table, rows
            )
        run_available_now(
            spark.readStream.schema(SCHEMAS[table]).parquet(str(source_dir)), *jobs
        )

    return write_and_process


def test_consumers_catch_up_independently(folder, deliver):
    types_job = FlattenListJob(folder, TYPES_BRIDGE)
    moves_job = FlattenListJob(folder, MOVES_BRIDGE)
    deliver(
        [change(1, "creature", creature(1, types="t", moves="m"))], types_job, moves_job
    )
    deliver([change(2, "creature", creature(2, types="u", moves="n"))], types_job)
    assert (types_job.read().count(), moves_job.read().count()) == (2, 1)
    deliver([], types_job, moves_job)
    assert collect_sorted_rows(types_job.read()) == [(1, 1, "t"), (2, 2, "u")]
    assert collect_sorted_rows(moves_job.read()) == [(1, 1, "m"), (2, 2, "n")]


def test_late_change_does_not_override_newer_update_or_delete(
    spark, tables, folder, deliver
):
    warehouse = Warehouse(
        spark, tables(generations=[(1, "g1", *AUDIT_VALUES), (2, "g2", *AUDIT_VALUES)])
    )
    ratings_job = CurrentRatingsJob(folder / "ratings")
    types_job = TypeCountsJob(folder / "types", warehouse)

    def make_change(change_id, creature_id, type_name, action="INSERT"):
        stats = [("hp", change_id)]
        past_types = [("g1", ["was"])]
        record = creature(
            creature_id, types=[type_name] * 2, stats=stats, past=past_types
        )
        return change(change_id, "creature", record, action)

    deliver(
        [make_change(2, 1, "first"), make_change(3, 2, "first")], ratings_job, types_job
    )
    assert collect_sorted_rows(types_job.counts.read()) == [
        ("first", 2, 2),
        ("was", 1, 2),
    ]
    deliver(
        [make_change(8, 1, "corrected"), make_change(9, 2, "first", "DELETE")],
        ratings_job,
        types_job,
    )
    deliver(
        [make_change(5, 1, "late"), make_change(6, 2, "late")], ratings_job, types_job
    )
    assert collect_sorted_rows(ratings_job.read(), "creature_id", "stat_rating") == [
        (1, 8)
    ]
    assert collect_sorted_rows(types_job.counts.read()) == [
        ("corrected", 2, 1),
        ("was", 1, 1),
    ]


def test_late_failure_merges_adjacent_outages(folder, deliver):
    monitor = FetchOutagesJob(folder)

    def process_failures(*failures):
        rows = [
            response(0, "move", None, 503, url, seconds=seconds)
            for seconds, url in failures
        ]
        deliver(rows, monitor, table="api_responses")
        return collect_sorted_rows(monitor.outages.read().drop("kind"))

    assert len(process_failures((0, "a"), (240, "b"), (360.000001, "c"))) == 3
    assert process_failures((120, "a"), (0, "a")) == [
        (at(0), at(240), 4, 2),
        (at(360.000001), at(360.000001), 1, 1),
    ]


def test_row_arriving_days_late_is_counted_in_its_window(folder, deliver):
    monitor = LoadWindowsJob(folder)
    deliver([change(1, "move", {}), change(2, "move", {}, seconds=864_000)], monitor)
    deliver(
        [change(3, "move", {}, "DELETE"), change(119, "move", {}, filename="other")],
        monitor,
    )
    assert collect_sorted_rows(monitor.read())[0] == (at(0), "move", 3, 2, 1, 2)


def test_late_snapshot_retracts_count_change(folder, deliver):
    monitor = CatalogCountChangesJob(folder)

    def process_snapshots(catalog, counts):
        pages = [
            page(page_id, catalog, None, [], catalog, count=count)
            for page_id, count in counts.items()
        ]
        deliver(pages, monitor, table="catalog_pages")
        return collect_sorted_rows(
            monitor.changes.read(), "page_id", "previous_count", "declared_count"
        )

    assert process_snapshots("a", {1: 8, 3: 9}) == [(3, 8, 9)]
    assert process_snapshots("b", {5: 1, 6: 2}) == [(3, 8, 9), (6, 1, 2)]
    assert process_snapshots("a", {2: 9}) == [(2, 8, 9), (6, 1, 2)]


def test_catalog_monitor_cleans_up_scratch_tables(folder, deliver, monkeypatch):
    monkeypatch.setattr(
        scratch, "_application_folder", lambda spark: folder / "scratch"
    )
    monitor = CatalogCountChangesJob(folder / "monitor")
    for page_id in range(2):
        deliver(
            [page(page_id, "first", None, [], count=page_id)],
            monitor,
            table="catalog_pages",
        )
        assert (folder / "scratch").exists() and (folder / "scratch").names() == []


@pytest.mark.parametrize(
    "name", ["stream_fetch_outages", "stream_catalog_count_changes"]
)
def test_monitor_input_excludes_body_and_results_columns(spark, tables, folder, name):
    data_dir = tables(
        api_responses=[response(1, "move", {})], catalog_pages=[page(1, "a", None, "b")]
    )
    get_all_jobs()[name](spark, data_dir, folder.path)
    assert not {"body", "results"} & {
        *spark.read.parquet(f"{folder.path}/feed").columns
    }


def test_deduplicates_redeliveries_across_restart(spark, unruly_dir):
    inserts = connect_duckdb(unruly_dir).sql(get_equivalent_sql("staged_inserts"))
    input_rows = set(
        inserts.select("kind, json_data, id, change_id, filename").fetchall()
    )
    output_rows = collect_sorted_rows(stream_drop_redeliveries(spark, unruly_dir))
    assert set(output_rows) < input_rows
    assert [row[:2] for row in output_rows] == sorted({row[:2] for row in input_rows})


def test_hot_key_is_deduplicated_before_reaching_state_store(spark, folder, tables):
    changes = [change(change_id, "creature", creature(1)) for change_id in range(500)]
    data_dir = tables(staged_changes=[*changes, change(500, "move", creature(1))])
    reader = spark.readStream.schema(SCHEMAS["staged_changes"])
    dedup_job = DeduplicateInsertsJob(folder)
    query = dedup_job.start(
        reader.parquet(f"{data_dir}/staged_changes.*"), interval=None
    )
    query.awaitTermination()
    [state] = query.recentProgress[0].stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )
    assert collect_sorted_rows(dedup_job.read(), "kind", "id") == [
        ("creature", 1),
        ("move", 1),
    ]


def test_frequent_moves_summary_respects_size_and_error_bounds(folder, deliver):
    job = FrequentMovesJob(folder, counters=19)
    rng = random.Random(3)
    exact_counts = Counter()
    for change_id, heavy_hitter in enumerate(["early", "steady", "late"]):
        moves = [f"rare-{rng.randrange(500)}" for _ in range(300)]
        moves += [heavy_hitter] * 150 + ["steady"] * 20
        exact_counts.update(moves)
        deliver(
            [change(change_id, "creature", creature(None, moves=[*moves, None]))], job
        )
        assert job.summary.read().dropna().count() <= 19
    reported = job.read(min_share=0.1).collect()
    assert {row.move_name for row in reported} == {"early", "steady", "late"}
    for name, estimate, total in reported:
        assert (
            total == exact_counts.total()
            and 0 <= exact_counts[name] - estimate <= total / 20
        )


def test_frequent_moves_approximates_exact_counts_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    inserts = (
        connect_duckdb(data_dir)
        .sql(get_equivalent_sql("staged_records"))
        .filter("change_action = 'INSERT'")
    )
    mentions = inserts.filter("kind = 'creature'").select("unnest(moves)").fetchall()
    exact_counts = Counter(name for (name,) in mentions if name is not None)
    total = exact_counts.total()
    reported = stream_frequent_moves(spark, data_dir).collect()
    assert {name for name in exact_counts if exact_counts[name] >= 0.005 * total} <= {
        row[0] for row in reported
    }
    for name, estimate, total_mentions in reported:
        assert (
            exact_counts[name] >= 0.004 * total
            and abs(estimate - exact_counts[name]) <= 0.001 * total
        )
        assert total_mentions == total
