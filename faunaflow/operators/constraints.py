"""Data quality constraints, expressed as queries that return their violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised in strict mode when the data violates a constraint."""


def enforce_constraint(
    violations: DataFrame, message: str, strict: bool = True
) -> DataFrame:
    """Return `violations`. In strict mode, raise with an example row if there are any."""
    if strict and (example := violations.first()) is not None:
        raise DataQualityError(f"{message}: {example.asDict()}")
    return violations


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return (key_cols, row_count) for each duplicate key. Keys containing a null are ignored."""
    counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return (column, row_count) for each foreign key in `child` with no match in `parent`."""
    child_key_counts = child.groupBy(column).agg(F.count("*").alias("row_count"))
    return child_key_counts.join(parent.select(column).distinct(), column, "left_anti")
