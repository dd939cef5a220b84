"""Check that the operators for large partitions match the window functions they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from faunaflow.operators.ordering import (
    number_rows,
    split_by_time,
    with_previous_row,
    with_running_total,
)
from faunaflow.operators.ranking import ROWS_PER_TASK, rank_with_gaps
from tests.made_up import at
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def rows(spark):
    """Return skewed data: most rows are in one group, which must span several partitions."""
    return spark.range(400).selectExpr(
        "id", "if(id % 4 = 0, id % 23, 11) as team", "id % 7 as n"
    )


def team_window():
    return Window.partitionBy("team").orderBy(F.desc("id"))


def test_row_numbers_match_window_row_number(rows):
    expected_df = rows.select(
        "*",
        F.row_number().over(team_window()),
        F.count("*").over(Window.partitionBy("team")),
    )
    assert collect_sorted_rows(
        number_rows(rows, [F.desc("id")], ["team"])
    ) == collect_sorted_rows(expected_df)


def test_running_totals_match_window_sum(rows):
    expected_df = rows.select(
        "*",
        F.sum("n").over(team_window()) - F.col("n"),
        F.sum("n").over(Window.partitionBy("team")),
    )
    assert collect_sorted_rows(
        with_running_total(rows, "n", [F.desc("id")], ["team"])
    ) == collect_sorted_rows(expected_df)


def test_previous_row_matches_window_lag(rows):
    rows = rows.withColumn("n", F.nullif("n", F.lit(0)))
    expected_df = rows.select("*", F.lag(F.struct("n")).over(team_window()))
    actual_df = with_previous_row(rows, ["n"], [F.desc("id")], ["team"])
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


@pytest.mark.parametrize("descending", [False, True])
def test_distributed_ranking_matches_single_task_ranking(rows, descending):
    totals_df = rows.select(
        F.nullif("id", F.lit(3)).alias("id"), F.expr("n * n").alias("n")
    )
    single_task_rows, distributed_rows = (
        collect_sorted_rows(rank_with_gaps(totals_df, "n", "id", descending, max_rows))
        for max_rows in (ROWS_PER_TASK, ROWS_PER_TASK + 1)
    )
    assert distributed_rows == single_task_rows


def test_split_by_time_assigns_each_row_to_one_period(spark):
    times_df = spark.createDataFrame(
        [(at(s),) for s in (0, 0, 1, 5, 9)], "time timestamp_ntz"
    )
    assert [period_df.count() for period_df in split_by_time(times_df, "time", 3)] == [
        3,
        1,
        1,
    ]
    assert [
        period_df.count() for period_df in split_by_time(times_df.limit(0), "time", 3)
    ] == [0]
