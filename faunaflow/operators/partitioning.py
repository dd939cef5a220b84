"""Repartitioning helpers that keep partition size bounded as a table grows."""

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 500_000

# A heuristic for rows of a few dictionary-encoded integers. Inaccuracy affects only task size.
_STORED_BYTES_PER_ROW = 3


def repartition_by_keys(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """Repartition about `rows` rows by `keys`, ahead of a high-cardinality aggregation.

    By default, Spark partially aggregates each whole input split in memory and then coalesces
    partitions by compressed size. Either can put tens of millions of narrow rows in one task.
    Subsequent groupings that include `keys` need no further shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, -(-rows // ROWS_PER_PARTITION)), *keys)


def estimate_row_count(table: DataFrame) -> int:
    """Estimate the row count of a narrow Parquet table from its file sizes, without a scan."""
    stored_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return stored_bytes // _STORED_BYTES_PER_ROW
