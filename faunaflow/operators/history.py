"""Reconstruct the history of a multi-valued attribute over periods with a forward as-of join.

An entity has current values and may have past versions. A version tagged with period P is valid up
to and including P, and fully overrides the current values. In each period from its debut onwards,
an entity therefore takes the version with the nearest tag at or after that period, falling back to
its current values.

History is represented as *spans*: validity intervals from calendar position `first` to `last`,
inclusive. Most entities have one span per value, and counts can be aggregated per span, which
avoids shuffling a row per entity and period. Duplicate input rows are tracked as a `copies` count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PERIODS = 10_000
_COPY_CHUNK_SIZES = (1_000_000, 1_000)


@dataclass(frozen=True)
class PeriodCalendar:
    """The distinct periods in ascending order, with the row count of each.

    A period's *position* is its 1-based index in that order, so gaps in the ids do not matter.
    """

    periods: Sequence[int]
    copies: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, period_col: str) -> PeriodCalendar:
        """Build a calendar from `df`. Periods become query plan literals, so their count is capped."""
        rows = df.groupBy(period_col).count().orderBy(period_col).take(MAX_PERIODS + 1)
        if len(rows) > MAX_PERIODS:
            raise ValueError(
                f"a calendar holds at most {MAX_PERIODS} distinct values of {period_col}"
            )
        return cls([row[period_col] for row in rows], [row["count"] for row in rows])

    def __len__(self) -> int:
        return len(self.periods)

    def position_of(self, period: Column) -> Column:
        """Return the position of `period`, or 0 if it is not in the calendar."""
        return F.array_position(_bigint_array_literal(self.periods), period).cast("int")

    def first_position_from(self, period: Column) -> Column:
        """Return the first position at or after `period`, which need not be in the calendar."""
        sorted_periods = F.sort_array(
            F.array_append(_bigint_array_literal(self.periods), period)
        )
        return F.array_position(sorted_periods, period).cast("int")

    def period_at(self, position_col: str) -> Column:
        """Return the period at a position, or null if it is past the end."""
        return F.try_element_at(_bigint_array_literal(self.periods), position_col)

    def copies_at(self, position_col: str) -> Column:
        """Return the row count of the period at a position."""
        return F.try_element_at(_bigint_array_literal(self.copies), position_col)


def version_spans(
    debuts: DataFrame, past: DataFrame, key: str, calendar: PeriodCalendar
) -> DataFrame:
    """Return each version's validity span as (key, version, debut_position, first, last, copies).

    `debuts` has (key, debut, copies) and `past` has (key, through). `version` is the position
    of the version's tag, or one past the calendar's end for the current values. Tags that are
    not in the calendar are ignored, and a null debut produces no rows.
    """
    tags = (
        _with_version(past, calendar)
        .groupBy(key)
        .agg(F.collect_set("version").alias("_tags"))
    )
    past_versions = F.sort_array(F.coalesce("_tags", F.array()))
    version_bounds = F.arrays_zip(
        F.array_prepend(past_versions, 0).alias("_after"),
        F.array_append(past_versions, len(calendar) + 1).alias("version"),
    )
    return (
        debuts.filter(F.col("debut").isNotNull())
        .join(tags, key, "left")
        .withColumn("debut_position", calendar.first_position_from(F.col("debut")))
        .select(key, "debut_position", "copies", F.inline(version_bounds))
        .select(
            key,
            "version",
            "debut_position",
            F.greatest("debut_position", F.col("_after") + 1).alias("first"),
            F.least("version", F.lit(len(calendar))).alias("last"),
            "copies",
        )
        .filter("first <= last")
    )


def value_spans(
    debuts: DataFrame,
    current: DataFrame,
    past: DataFrame,
    key: str,
    value: str,
    calendar: PeriodCalendar,
) -> DataFrame:
    """Return each value's validity spans as (key, value, debut_position, first, last, copies).

    `current` has (key, value) and `past` has (key, through, value). An interval in which an
    entity has no values produces one span with a null value.
    """
    current_values = current.select(
        key, F.lit(len(calendar) + 1).alias("version"), value
    )
    past_values = _with_version(past, calendar).select(key, "version", value)
    value_counts = (
        current_values.unionByName(past_values).groupBy(key, "version", value).count()
    )
    # Compare versions by subtraction so they are not a join key and the spans keep their partitioning.
    join_condition = F.expr(f"{key} = _owner and version - _version = 0")
    return (
        version_spans(debuts, past, key, calendar)
        .join(
            value_counts.toDF("_owner", "_version", value, "count"),
            join_condition,
            "left",
        )
        .withColumn("copies", F.col("copies") * F.coalesce("count", F.lit(1)))
        .select(key, value, "debut_position", "first", "last", "copies")
    )


def merge_adjacent_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's adjacent spans into (keys, first, last). Spans must not overlap."""
    # Gaps and islands: within a contiguous run, the number of earlier uncovered positions is constant.
    covered_count = F.sum(F.expr("last - first + 1")).over(
        Window.partitionBy(*keys).orderBy("first")
    )
    return (
        spans.withColumn("_uncovered", F.col("last") - covered_count)
        .groupBy(*keys, "_uncovered")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("_uncovered")
    )


def explode_periods(
    spans: DataFrame, calendar: PeriodCalendar, period_col: str
) -> DataFrame:
    """Explode spans to one row per period, adding `period_position` and the id as `period_col`."""
    positions = spans.withColumn(
        "period_position", F.explode(F.sequence("first", "last"))
    )
    return positions.withColumn(period_col, calendar.period_at("period_position"))


def explode_copies(
    spans: DataFrame, calendar: PeriodCalendar, period_col: str
) -> DataFrame:
    """Like `explode_periods`, but emit a row for every copy of a span and of a period.

    To avoid skew, a span with many copies is first split into chunks that are spread across tasks.
    The `piece` column identifies the chunk, so a later sort can keep duplicate rows spread out too.
    """
    chunks = spans.withColumn("piece", F.lit(0))
    for chunk_size in _COPY_CHUNK_SIZES:
        chunks = _split_copies(chunks, chunk_size)
    periods = explode_periods(chunks.repartition(*chunks.columns), calendar, period_col)
    copy_numbers = F.sequence(
        F.lit(1), F.col("copies") * calendar.copies_at("period_position")
    )
    return periods.withColumn("_copy", F.explode(copy_numbers)).drop("_copy", "copies")


def _split_copies(spans: DataFrame, chunk_size: int) -> DataFrame:
    """Split spans into chunks of at most `chunk_size` copies, with the start offset in `piece`."""
    chunks = spans.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {chunk_size})) as _cut"
    )
    chunk_exprs = {
        "copies": f"least(copies - _cut, {chunk_size})",
        "piece": "piece + _cut",
    }
    return chunks.selectExpr(
        *(f"{chunk_exprs.get(name, name)} as {name}" for name in spans.columns)
    )


def _with_version(past: DataFrame, calendar: PeriodCalendar) -> DataFrame:
    return past.withColumn("version", calendar.position_of(F.col("through"))).filter(
        "version > 0"
    )


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return F.expr(
        f"cast(array({', '.join(f'{value}L' for value in values)}) as array<bigint>)"
    )
