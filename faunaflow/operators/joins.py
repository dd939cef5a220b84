"""Join and union helpers for tables with potentially skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup` using null-safe equality.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution splits
    hot keys across tasks, but only in a join that has two shuffles of its own. A plain join on
    an aggregation's grouping key reuses that aggregation's shuffle and is never split. Null-safe
    keys hash differently from plain ones, so this join always gets its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union `dfs` by column name. With `fill_missing`, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
