"""Crawl the live service over the network.

Pages and responses are written to the `catalog_pages` and `api_responses` tables in the work
folder, so any audit or monitoring job can be run against that folder afterwards.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.constraints import enforce_constraint
from faunaflow.operators.lanes import DEFAULT_THROTTLE, Throttle
from faunaflow.plans.extract.extraction import Extraction
from faunaflow.sources.folders import Folder
from faunaflow.sources.scratch import materialize
from faunaflow.sources.service import LiveService
from faunaflow.sources.stored import AppendTable
from faunaflow.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)


def get_known_catalogs(pages: DataFrame) -> DataFrame:
    """Return the distinct (kind, catalog_url) pairs of all previously fetched catalogs."""
    return pages.select("kind", "catalog_url").distinct()


def check_catalogs(
    catalogs: DataFrame, service: LiveService, work_folder: Folder
) -> None:
    """Run the daily check by fetching and storing the first page of each catalog."""
    _store_crawled_pages(
        service.catalog_pages(_build_first_page_requests(catalogs), run_id=None),
        work_folder,
        strict=False,
    )


def crawl(
    catalogs: DataFrame,
    service: LiveService,
    extraction: Extraction,
    run_id: int,
    throttle: Throttle = DEFAULT_THROTTLE,
) -> DataFrame:
    """Paginate through `catalogs`, fetch their documents, then publish and return the new records.

    A failed page is written to `rejects/catalog_pages` and ends pagination for its catalog; in
    strict mode, it raises before any document is fetched. Rerunning with the same `run_id` resumes
    from failed pages or after an interruption, without repeating any stored page or request.
    """
    pages_table = _get_catalog_pages_table(extraction.work)
    is_current_run = F.col("run_id") == run_id
    stored_pages = (
        pages_table.read()
        .filter(is_current_run)
        .join(catalogs, "catalog_url", "left_semi")
    )
    next_requests = stored_pages.selectExpr(
        "kind", "catalog_url", "next_url as url"
    ).dropna()
    pending_requests = (
        _build_first_page_requests(catalogs)
        .union(next_requests)
        .subtract(stored_pages.select(next_requests.columns))
    )
    _store_crawled_pages(
        service.catalog_pages(pending_requests, run_id, throttle),
        extraction.work,
        extraction.strict,
    )
    extraction.fetch_catalogs(
        pages_table.read().filter(is_current_run), service, throttle
    )
    return extraction.publish_new()


def get_failed_pages_table(work_folder: Folder) -> AppendTable:
    """Return the table of failed catalog page requests."""
    return AppendTable(
        work_folder / "rejects/catalog_pages",
        "run_id bigint, kind string, catalog_url string, url string, fetched_at timestamp_ntz, "
        "http_status int, reason string",
    )


def _build_first_page_requests(catalogs: DataFrame) -> DataFrame:
    return catalogs.selectExpr("kind", "catalog_url", "catalog_url as url")


def _store_crawled_pages(
    crawled_pages: DataFrame, work_folder: Folder, strict: bool
) -> None:
    responses = materialize(crawled_pages)
    successful_df = responses.filter("reason is null")
    failed_df = responses.filter("reason is not null")
    for table, df in (
        (_get_catalog_pages_table(work_folder), successful_df),
        (get_failed_pages_table(work_folder), failed_df),
    ):
        table.append(df, table.last_increment() + 1)
    enforce_constraint(
        failed_df.select("url", "http_status", "reason"),
        "a catalog page failed",
        strict,
    )
    if failure_count := failed_df.count():
        logger.warning(
            "%d catalog pages failed; see %s",
            failure_count,
            get_failed_pages_table(work_folder).folder.path,
        )


def _get_catalog_pages_table(work_folder: Folder) -> AppendTable:
    return AppendTable(work_folder / "catalog_pages.parquet", SCHEMAS["catalog_pages"])
