"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order` for each key, treating null as smallest.

    `aggregates` are computed over all of a key's rows and replace columns of the same name.
    This uses an aggregation rather than a window, so a hot key is reduced to one row per task
    before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_latest.*", *aggregates)
    )
