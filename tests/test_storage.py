"""Tests for stored tables and text file output, including failure recovery and replays."""

import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from faunaflow.sources import text_files
from faunaflow.sources.scratch import resolve_work_folder
from faunaflow.sources.stored import AppendTable, UpsertTable, VersionedTable
from faunaflow.sources.text_files import read_text_files, write_text_files
from tests.support import collect_sorted_rows, stopping_at

SCHEMA = "key string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


def test_append_is_idempotent_and_skips_empty_increments(folder, rows):
    table = AppendTable(folder / "table", SCHEMA)
    assert table.read().isEmpty()
    for increment, batch_df in [
        (0, rows(a=1)),
        (1, rows()),
        (2, rows(a=2)),
        (2, rows(a=2)),
    ]:
        table.append(batch_df, increment)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert table.folder.names() == ["increment=0", "increment=2"]


def test_retry_completes_interrupted_partitioned_append(folder, rows):
    table = AppendTable(folder, SCHEMA, split_by="key")
    with stopping_at(2):
        table.append(rows(a=1, b=2), 0)
    table.append(rows(a=1, b=2), 0)
    table.append(rows(b=3), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("b", 3)]
    assert collect_sorted_rows(table.read_increments([1]), "key", "n") == [("b", 3)]
    assert table.read_increments([7]).isEmpty()


def test_failed_write_preserves_previous_version(folder, rows):
    table = VersionedTable(folder, SCHEMA)
    table.write(rows(a=1))
    with pytest.raises(PySparkException):
        table.write(
            rows(a=2, b=0).withColumn("n", F.expr("if(n = 0, raise_error('stop'), n)"))
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.write(rows())
    assert table.read().isEmpty()
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]
    assert folder.names() == ["version=0", "version=1"]


def test_snapshots_preserve_upsert_table_contents(folder, rows):
    table = UpsertTable(
        folder, SCHEMA, lambda df: df.groupBy("key").agg(F.sum("n").alias("n")), 2
    )
    for increment in (0, 1, 1, 3, 4, 0):
        table.upsert(rows(a=1, b=10**increment), increment)
    assert (folder / "snapshots").names() == ["version=1", "version=3"]
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 11_011)]
    assert collect_sorted_rows(table.read(before=3, keys=rows(b=0).select("key"))) == [
        ("b", 11)
    ]
    with pytest.raises(ValueError, match="older than snapshot"):
        table.upsert(rows(a=1), 2)


def test_key_lookup_skips_most_rows_of_sorted_table(spark, folder, configure):
    table = UpsertTable(folder, "id bigint, n bigint", lambda df: df, 2, sorted_by="id")
    for increment in range(3):
        batch_df = spark.range(200_000).selectExpr(
            "id * 7919 % 200000 as id", f"{increment}L as n"
        )
        table.upsert(batch_df, increment)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.exchange.reuse": "false"}
    )
    result_df = table.read(keys=spark.range(123_456, 123_457))
    assert sorted(result_df.collect()) == [(123_456, n) for n in range(3)]
    scans = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    row_counts = [
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    ]
    assert sum(row_counts) < 50_000


def test_special_file_names_round_trip_without_path_traversal(spark, folder):
    names = [
        "plain.json",
        "../../up",
        "/root",
        "_a",
        ".b",
        "c d+%41:*?[",
        "é" * 300,
        "x.gz.json",
    ]
    files = [("move", name, f"line one\nof {name}") for name in names]
    target = folder / "odd place" / "files"
    schema = "kind string, file_path string, file_text string"
    write_text_files(spark.createDataFrame(files, schema), target)
    assert collect_sorted_rows(read_text_files(target)) == sorted(files)
    written_paths = [path for path in Path(folder.path).rglob("*") if path.is_file()]
    assert len(written_paths) == len(names)
    assert all(path.is_relative_to(f"{target.path}/move") for path in written_paths)


def test_cluster_work_folder_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    work_folder = resolve_work_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), None
    )
    assert work_folder.path.startswith("hdfs:///shared/faunaflow-app/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_work_folder(make_cluster_session({}), None)


def test_write_text_files_bounds_task_memory(spark, folder, monkeypatch):
    original_write = text_files._write_files
    peak_bytes = spark.sparkContext.accumulator(0)

    def write_with_memory_tracing(*args):
        tracemalloc.start()
        yield from original_write(*args)
        peak_bytes.add(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()

    monkeypatch.setattr(text_files, "_write_files", write_with_memory_tracing)
    files_df = spark.range(0, 600, 1, 1).selectExpr(
        "string(id % 6) as kind",
        "string(id) as file_path",
        "rpad(id, 100000, 'x') as file_text",
    )
    digests_df = files_df.groupBy("kind").agg(
        F.hex(F.bit_xor(F.xxhash64("file_path", "file_text")))
    )
    assert write_text_files(files_df, folder) == dict(collect_sorted_rows(digests_df))
    assert 0 < peak_bytes.value < 20_000_000
