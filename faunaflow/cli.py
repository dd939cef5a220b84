"""Command-line interface. See `python -m faunaflow --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from faunaflow.operators.lanes import DEFAULT_THROTTLE, Throttle
from faunaflow.plans.extract import live_crawl
from faunaflow.plans.extract.catalogs import daily_catalog_count
from faunaflow.plans.extract.extraction import Extraction
from faunaflow.plans.extract.landing import RECORDS_PER_FILE
from faunaflow.plans.warehouse.checks import bridge_sizes
from faunaflow.plans.warehouse.marts import create_views
from faunaflow.plans.warehouse.model import Warehouse
from faunaflow.registry import get_all_jobs
from faunaflow.session import build_session
from faunaflow.sources.folders import Folder
from faunaflow.sources.service import LiveService
from faunaflow.sources.tables import read_table
from faunaflow.streaming.inbox import Inbox
from faunaflow.streaming.serving import QueryableLoad
from faunaflow.streaming.warehouse import load_landing_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to `--output`, or show the first rows if that is unset."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job_fn in get_all_jobs().items():
            print(f"{name}: {inspect.getdoc(job_fn).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("faunaflow").setLevel(logging.INFO)
    result_df = options.action(build_session(options.master), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=80)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_fn = get_all_jobs()[options.job]
    job_kwargs = {"work_dir": options.work, "strict": options.strict}
    job_kwargs = {name: value for name, value in job_kwargs.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job_fn).parameters.keys():
        raise SystemExit(
            f"{options.job} takes no {' and no '.join(sorted(unsupported))}"
        )
    return job_fn(spark, options.data, **job_kwargs)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    create_views(Warehouse(spark, *options.data))
    return spark.sql(options.statement)


def _run_crawl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    extraction = Extraction(
        Folder(spark, options.work),
        Folder(spark, options.landing),
        records_per_file=options.records_per_file,
        strict=options.strict,
    )
    throttle = Throttle(options.lanes, options.rate)
    catalogs_df = _run_list_catalogs(spark, options)
    published_df = live_crawl.crawl(
        catalogs_df, LiveService(), extraction, options.run_id, throttle
    )
    return published_df.groupBy("kind").count()


def _run_check_catalogs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    live_crawl.check_catalogs(
        _run_list_catalogs(spark, options), LiveService(), Folder(spark, options.work)
    )
    return daily_catalog_count(spark, options.work).orderBy(
        "check_date", ascending=False
    )


def _run_list_catalogs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.catalog:
        return spark.createDataFrame(options.catalog, "kind string, catalog_url string")
    return live_crawl.get_known_catalogs(
        read_table(spark, options.work, "catalog_pages")
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    landing_folder = Folder(spark, options.landing)
    warehouse_folder = Folder(spark, options.warehouse)
    existing_warehouse = Warehouse(spark, options.stored) if options.stored else None
    if options.follow:
        load = QueryableLoad(warehouse_folder, existing_warehouse, options.strict)
        Inbox(landing_folder, warehouse_folder).follow(load, stop=Event())
    else:
        load = load_landing_folder(
            landing_folder, warehouse_folder, existing_warehouse, options.strict
        )
    return bridge_sizes(load.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faunaflow")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that `run` knows")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(action=action)
        command_parser.add_argument("--master", help="Spark master, such as local[8]")
        command_parser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        return command_parser

    run_parser = add_command("run", _run, "run one job over a folder of tables")
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--work", help="where the job keeps its tables, files and checkpoint"
    )

    sql_parser = add_command(
        "sql", _run_sql, "query the marts and history views by name"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--data", required=True, nargs="+", help="the warehouse's folders"
    )

    crawl_parser = add_command(
        "crawl", _run_crawl, "fetch the live service and publish its new records"
    )
    crawl_parser.add_argument(
        "--landing", required=True, help="where files are published"
    )
    crawl_parser.add_argument(
        "--run-id", required=True, type=int, help="repeat it to resume a run"
    )
    crawl_parser.add_argument("--lanes", type=int, default=DEFAULT_THROTTLE.lanes)
    crawl_parser.add_argument(
        "--rate", type=int, default=DEFAULT_THROTTLE.requests_per_second
    )
    crawl_parser.add_argument("--records-per-file", type=int, default=RECORDS_PER_FILE)

    check_parser = add_command(
        "check-catalogs", _run_check_catalogs, "record the size each catalog declares"
    )

    load_parser = add_command(
        "load", _run_load, "load newly arrived landing files into a warehouse"
    )
    load_parser.add_argument("--landing", required=True, help="the folder to watch")
    load_parser.add_argument(
        "--warehouse", required=True, help="the folder to append to"
    )
    load_parser.add_argument(
        "--stored", help="an earlier warehouse that the load adds to"
    )
    load_parser.add_argument(
        "--follow", action="store_true", help="go on loading every two minutes"
    )

    for subparser in (crawl_parser, check_parser):
        subparser.add_argument(
            "--work", required=True, help="where pages and answers are kept"
        )
        subparser.add_argument(
            "--catalog",
            action="append",
            nargs=2,
            metavar=("KIND", "URL"),
            help="a catalog's first page; by default, all that the work folder knows",
        )
    for subparser in (run_parser, crawl_parser, load_parser):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on faulty data"
        )
    return parser
