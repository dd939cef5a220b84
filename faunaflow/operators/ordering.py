"""Row numbers, running totals and lag that scale to groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows, compute within each partition (`_slice`), and combine small per-partition summaries.

For all of them, `order` must be unique within a group, and the `within` columns must not be
null. To group by nullable columns, wrap them in a struct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.functions.times import epoch_micros
from faunaflow.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def number_rows(
    df: DataFrame, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add `row_number`, 1-based within each group, and `row_total`, the size of the group."""
    sorted_df = _range_partition_sorted(df, order, within)
    group_window = Window.partitionBy(*within)
    rows_before = F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")
    offsets = (
        sorted_df.groupBy("_slice", *within)
        .agg(F.count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(
            "_slice",
            *within,
            (rows_before - F.col("_first") + 1).alias("_shift"),
            F.sum("_size").over(group_window).alias("row_total"),
        )
    )
    return (
        sorted_df.join(materialize(offsets), ["_slice", *within])
        .withColumn("row_number", F.col("_serial") + F.col("_shift"))
        .select(*df.columns, "row_number", "row_total")
    )


def with_running_total(
    df: DataFrame, weight_col: str, order: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Add sums of `weight_col`: `total_before` over preceding rows, `group_total` over the group."""
    sorted_df = _range_partition_sorted(df, order, within)
    group_window = Window.partitionBy(*within)
    offsets = (
        sorted_df.groupBy("_slice", *within)
        .agg(F.sum(weight_col).alias("_sum"))
        .select(
            "_slice",
            *within,
            (F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_carried"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    slice_window = Window.partitionBy("_slice", *within).orderBy("_serial")
    return (
        sorted_df.withColumn(
            "_local", F.sum(weight_col).over(slice_window) - F.col(weight_col)
        )
        .join(offsets, ["_slice", *within])
        .withColumn("total_before", F.col("_carried") + F.col("_local"))
        .select(*df.columns, "total_before", "group_total")
    )


def with_previous_row(
    df: DataFrame, columns: Sequence[str], order: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `columns`; null for a group's first row."""
    sorted_df = _range_partition_sorted(df, order, within)
    last_row = F.max_by(
        F.struct(*within, F.struct(*columns).alias("_carried")), "_serial"
    )
    boundary_rows = (
        sorted_df.groupBy("_slice")
        .agg(last_row.alias("_last"))
        .select(
            F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"), "_last.*"
        )
    )
    slice_window = Window.partitionBy("_slice", *within).orderBy("_serial")
    return (
        sorted_df.withColumn("_local", F.lag(F.struct(*columns)).over(slice_window))
        .join(boundary_rows, ["_slice", *within], "left")
        .select(*df.columns, F.coalesce("_local", "_carried").alias("previous"))
    )


def split_by_time(df: DataFrame, time_col: str, num_periods: int) -> list[DataFrame]:
    """Split `df` into `num_periods` equal ranges of `time_col`. Every row is in exactly one."""
    micros = epoch_micros(F.col(time_col))
    start, end = df.agg(F.min(micros), F.max(micros)).first()
    if start is None:
        return [df]
    period = chunk_number(micros - start + 1, (end - start) // num_periods + 1)
    return [df.filter(period == number) for number in range(1, num_periods + 1)]


def chunk_number(row_number: Column, size: Column | int) -> Column:
    """Return the 1-based chunk number of a 1-based `row_number`, for chunks of `size` rows."""
    return F.call_function("div", row_number - 1, F.lit(size)) + 1


def chunk_position(row_number: Column, size: Column | int) -> Column:
    """Return the row's 1-based position within its chunk."""
    return (row_number - 1) % size + 1


def _range_partition_sorted(
    df: DataFrame, order: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Sort `df`, adding the partition id `_slice` and a `_serial` that is consecutive within it.

    Range boundaries are sampled and differ between runs, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
