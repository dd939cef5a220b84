"""Rankings that include the difference (gap) between each row and its neighbours.

In either sort direction, `diff_to_next` is never negative and `diff_to_prev` is never positive.
Each is null if there is no such neighbour. Ties are ordered by `tie_break` ascending, nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.operators.joins import join_lookup
from faunaflow.operators.ordering import number_rows
from faunaflow.sources.scratch import materialize

ROWS_PER_TASK = 1_000_000


def rank_with_gaps(
    totals: DataFrame, value_col: str, tie_break: str, descending: bool, max_rows: int
) -> DataFrame:
    """Add the gaps for a global ranking, using a single task only if `max_rows` rows fit in one."""
    if max_rows <= ROWS_PER_TASK:
        return with_neighbour_gaps(totals, value_col, tie_break, descending)
    with_sort_key = totals.withColumn(
        "_falling", F.col(value_col) if descending else -F.col(value_col)
    )
    return build_leaderboard(with_sort_key, "_falling", tie_break).drop(
        "_falling", "position", "rank"
    )


def with_neighbour_gaps(
    totals: DataFrame,
    value_col: str,
    tie_break: str,
    descending: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the gaps to totals with one row per member of a dimension, such as a type or a move.

    Each ranking is sorted in a single task. For unbounded row counts, use `build_leaderboard`.
    """
    sort_key = -F.col(value_col) if descending else F.col(value_col)
    window = Window.partitionBy(*within).orderBy(sort_key, F.asc_nulls_last(tie_break))
    return totals.withColumns(
        {
            "diff_to_next": F.lead(sort_key).over(window) - sort_key,
            "diff_to_prev": F.lag(sort_key).over(window) - sort_key,
        }
    )


def build_leaderboard(df: DataFrame, value_col: str, tie_break: str) -> DataFrame:
    """Rank any number of rows by `value_col` descending, adding `position`, `rank` and the gaps.

    Tied rows form a tier. Gaps within a tier are zero, so only tiers, rather than individual
    rows, are joined to their neighbours.
    """
    numbered = number_rows(df, [F.desc(value_col), F.asc_nulls_last(tie_break)])
    position = F.col("row_number")
    score = F.col(value_col)
    tiers = materialize(
        numbered.groupBy(value_col).agg(
            F.min(position).alias("rank"), F.max(position).alias("_end")
        )
    )
    next_tiers = tiers.select((F.col("rank") - 1).alias("_end"), score.alias("_below"))
    previous_tiers = tiers.select(
        (F.col("_end") + 1).alias("rank"), score.alias("_above")
    )
    tiers = tiers.join(next_tiers, "_end", "left").join(previous_tiers, "rank", "left")
    next_score = F.when(position == F.col("_end"), F.col("_below")).otherwise(score)
    previous_score = F.when(position == F.col("rank"), F.col("_above")).otherwise(score)
    return join_lookup(numbered, tiers, [value_col]).select(
        *df.columns,
        position.alias("position"),
        "rank",
        (score - next_score).alias("diff_to_next"),
        (score - previous_score).alias("diff_to_prev"),
    )


def top_n_per_group(
    df: DataFrame, within: Sequence[str], value_col: str, tie_break: str, n: int
) -> DataFrame:
    """Return the top `n` rows of each group by `value_col`, with their 1-based `position`.

    Spark applies the limit in every task before the shuffle, so a hot group stays small.
    """
    window = Window.partitionBy(*within).orderBy(
        F.desc(value_col), F.asc_nulls_last(tie_break)
    )
    return df.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= n
    )
