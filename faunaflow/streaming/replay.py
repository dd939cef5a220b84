"""Backfill streaming jobs by replaying a recorded table in arrival order.

The full table is delivered unmodified, split into a few equal time ranges. The jobs drain each
delivery and stop, so they go through micro-batches and restarts as they would on a live feed.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.functions.file_names import base_name
from faunaflow.operators.ordering import split_by_time
from faunaflow.plans.extract.landing import publish
from faunaflow.sources.folders import Folder
from faunaflow.sources.stored import NO_STORED_INCREMENT, AppendTable
from faunaflow.sources.tables import read_table
from faunaflow.sources.text_files import DELIVERY_PREFIX
from faunaflow.streaming.inbox import Inbox
from faunaflow.streaming.jobs import StreamJob, run_available_now

DEFAULT_NUM_DELIVERIES = 2

_KEY_AND_TIME_COLUMNS = {
    "staged_changes": ("change_id", "amnd_date"),
    "api_responses": ("response_id", "fetched_at"),
    "catalog_pages": ("page_id", "fetched_at"),
}


def replay_table(
    data_dir: str,
    table: str,
    work_folder: Folder,
    *jobs: StreamJob,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Append the rows of `table` to a feed in `work_folder`, which `jobs` consume as a stream.

    The feed is pruned to the key, the arrival time and the columns that the jobs declare. Rows
    already in the feed are skipped, so the table may grow between calls.
    """
    df = read_table(work_folder.spark, data_dir, table)
    key_col, time_col = _KEY_AND_TIME_COLUMNS[table]
    required_cols = {key_col, time_col}.union(
        *(job.columns or df.columns for job in jobs)
    )
    df = df.select(*(name for name in df.columns if name in required_cols))
    feed = AppendTable(work_folder / "feed", df.schema.toDDL())
    last_batch_id = feed.last_increment()
    if last_batch_id != NO_STORED_INCREMENT:
        df = df.join(feed.read(), key_col, "left_anti")
    for batch_id, delivery in enumerate(
        split_by_time(df, time_col, num_deliveries), last_batch_id + 1
    ):
        feed.append(delivery, batch_id)
        run_available_now(feed.read_stream(), *jobs)


def split_landing_files_by_arrival(
    files: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split recorded landing files into deliveries by arrival time."""
    return split_by_time(files, "arrived_at", num_deliveries)


def deliver_landing_files(files: DataFrame, inbox: Inbox, *jobs: StreamJob) -> None:
    """Write the recorded `files` missing from the landing folder, then load them with `jobs`."""
    missing_files = files.filter((base_name("file_path") != "") & (F.col("kind") != ""))
    if inbox.landing.names():
        missing_files = missing_files.join(
            inbox.files(), ["kind", "file_path"], "left_anti"
        )
    publish(missing_files, inbox.landing, f"{DELIVERY_PREFIX}{uuid.uuid4().hex}")
    inbox.load(*jobs, arrivals=files)
