"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from faunaflow.sources.folders import Folder

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> Folder:
    """Return a job's working directory: `work_dir` if given, otherwise a new shared path."""
    if work_dir:
        return Folder(spark, work_dir)
    return _application_folder(spark) / f"work-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Eagerly write `frame` to Parquet in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning, and Spark chooses between broadcast and shuffle joins from the table's actual size.
    The table is kept until the application or the enclosing `scratch_scope` exits. Set
    `rows_per_file` for very large rows, since files are read in batches of thousands of rows.
    """
    spark = frame.sparkSession
    scope = _scratch_scope.get()
    folder = (
        scope / uuid.uuid4().hex if scope else _application_folder(spark).temporary()
    )
    path = (folder / "rows").path
    frame.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote in the block. Streaming jobs need this."""
    with _application_folder(spark).draft() as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def _application_folder(spark: SparkSession) -> Folder:
    return (
        Folder(spark, _get_shared_scratch_root(spark))
        / f"faunaflow-{spark.sparkContext.applicationId}"
    )


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faunaflow-"))
    return sc.getCheckpointDir()
