"""Clickstream and ad-click jobs for an online shop."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import UTC_ZONE
from shoptrail.jobs import crawlers, erasure, reports
from shoptrail.jobs.incremental import DailyCategoryTable, SessionTable
from shoptrail.jobs.warehouse import NotLoaded, Warehouse
from shoptrail.operators import sampling
from shoptrail.operators.fraud import DAILY_LIMIT
from shoptrail.plans.index import discover_queries
from shoptrail.session import build_session
from shoptrail.sinks.jdbc import JdbcStore
from shoptrail.sinks.journal import JournalStore
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sinks.tables import Store
from shoptrail.sources import schemas
from shoptrail.sources.shop import SchemaMismatch, Shop
from shoptrail.sources.streams import read_parquet_stream, read_kafka_stream
from shoptrail.sources.tasks import InvalidTask
from shoptrail.streaming.ad_job import LIVE_INTERVAL, AdJob


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    if options.command == "ad-stream" and options.brokers and not options.topic:
        parser.error("--brokers needs --topic")
    if options.command == "query" and options.output:
        if (
            "output"
            not in inspect.signature(discover_queries()[options.name]).parameters
        ):
            parser.error(f"{options.name} writes no tables; use --save for its result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        options.run(
            build_session(f"shoptrail {options.command}", options.master), options
        )
    except (InvalidTask, NotLoaded, SchemaMismatch) as refusal:
        parser.exit(2, f"shoptrail {options.command}: {refusal}\n")


def session_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a task's session distribution, sample, top categories and top sessions."""
    shop = _create_shop(spark, options)
    store = _store(spark, options)
    print(
        reports.run_session_report(
            shop, store, options.task, options.sample_size, options.seed
        ).run_id
    )


def page_conversion(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the conversion rates of a task's page flow."""
    print(
        reports.run_page_conversion(
            _create_shop(spark, options), _store(spark, options), options.task
        ).run_id
    )


def area_top_products(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append each area's three most clicked products of a task's period."""
    print(
        reports.run_area_top_products(
            _create_shop(spark, options), _store(spark, options), options.task
        ).run_id
    )


def task_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the session distribution of every task in the task table."""
    print(
        reports.run_requested_session_reports(
            _create_shop(spark, options), _store(spark, options)
        ).run_id
    )


def task_rankings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the top categories and top sessions of every task in the task table."""
    print(
        reports.run_requested_rankings(
            _create_shop(spark, options), _store(spark, options)
        ).run_id
    )


def load_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the action, user and product files into catalog tables, replacing earlier versions."""
    Warehouse(spark, options.location, options.into).load(Shop(spark, options.data))


def filter_crawlers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the action log without crawlers, for the --actions of the report jobs, and quarantine the rest."""
    crawlers.filter_crawlers(
        _create_shop(spark, options).raw(schemas.ACTIONS), options.output
    )
    print(f"{options.output}/{crawlers.CLEAN_LOG}")


def erase_accounts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the two logs and the click totals without closed accounts, and a report of what was erased."""
    erasure.erase_closed_accounts(_create_shop(spark, options), options.output)


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take the days filed since the last refresh into the session table and the daily category counts."""
    store = ParquetStore(spark, options.output)
    for table in (SessionTable(store), DailyCategoryTable(store)):
        table.catch_up(_create_shop(spark, options), [options.through])


def ad_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the blacklist and the ad reports current from a Kafka topic or a folder of messages."""
    job = AdJob(_store(spark, options, JournalStore), options.limit, options.zone)
    if options.seed_from:
        job.seed(Shop(spark, options.seed_from))
    if options.brokers:
        messages = read_kafka_stream(
            spark, options.brokers, options.topic, options.max_per_batch
        )
    else:
        messages = read_parquet_stream(
            spark, options.inbox, schemas.SCHEMAS[schemas.AD_LOG]
        )
    interval = None if options.once else options.interval
    job.start(
        messages, checkpoint=options.checkpoint, interval=interval
    ).awaitTermination()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query, and save its result or show the first rows."""
    places = {"output": options.output} if options.output else {}
    _save_or_show(
        discover_queries()[options.name](spark, options.data, **places), options.save
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the current rows of a stream's table as plain Parquet, or show the first ones."""
    _save_or_show(JournalStore(spark, options.store).read(options.table), options.save)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    files, catalog, task, store = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    files.add_argument("--data", required=True, help="the folder of the input tables")
    catalog.add_argument(
        "--database", help="read actions, users and products from this catalog database"
    )
    catalog.add_argument(
        "--location", help="read them from the warehouse that was loaded at this place"
    )
    catalog.add_argument("--actions", help="read this action log instead")
    task.add_argument(
        "--task",
        required=True,
        type=_text_or_file,
        help="JSON parameters, or @FILE that holds them",
    )
    target = store.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="the folder of the output tables")
    target.add_argument("--jdbc-url", help="the database of the output tables")
    store.add_argument(
        "--jdbc-options",
        type=_properties,
        help="a file of name=value lines, such as user and password",
    )

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    sessions = command(session_report, files, catalog, task, store)
    sessions.add_argument("--sample-size", type=int, default=sampling.SAMPLE_SIZE)
    sessions.add_argument("--seed", type=int, default=sampling.SEED)
    command(page_conversion, files, catalog, task, store)
    command(area_top_products, files, catalog, task, store)
    command(task_reports, files, catalog, store)
    command(task_rankings, files, catalog, store)
    for cleaning in (filter_crawlers, erase_accounts):
        command(cleaning, files, catalog).add_argument(
            "--output", required=True, help="a new folder for the tables"
        )

    warehouse = command(load_warehouse, files)
    warehouse.add_argument("--into", default="shop", help="the catalog database")
    warehouse.add_argument(
        "--location", help="where to keep it, if not in Spark's warehouse folder"
    )

    nightly = command(refresh, files, catalog)
    nightly.add_argument(
        "--output", required=True, help="the folder of the output tables"
    )
    nightly.add_argument(
        "--through",
        required=True,
        type=date.fromisoformat,
        help="the last complete filing day",
    )

    stream = command(ad_stream, store)
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument(
        "--inbox", help="a folder in which Parquet files of messages arrive"
    )
    stream.add_argument("--topic")
    stream.add_argument(
        "--max-per-batch", type=int, help="the most Kafka messages to take in one batch"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="a shared folder from which the job resumes"
    )
    stream.add_argument(
        "--seed-from",
        help="a folder with the blacklist and the counts from before the stream",
    )
    stream.add_argument(
        "--limit",
        type=int,
        default=DAILY_LIMIT,
        help="clicks allowed per user, ad and day",
    )
    stream.add_argument(
        "--zone",
        default=UTC_ZONE,
        help="where days turn over, such as Asia/Shanghai or +08:00",
    )
    stream.add_argument("--interval", default=LIVE_INTERVAL)
    stream.add_argument(
        "--once", action="store_true", help="stop when the messages at hand are used up"
    )

    ready_made = command(query, files)
    ready_made.add_argument("name", choices=discover_queries(), metavar="NAME")
    ready_made.add_argument(
        "--output",
        help="the folder of the tables that it writes; a stream resumes from there",
    )
    snapshot = command(export)
    snapshot.add_argument("table")
    snapshot.add_argument("--store", required=True, help="the stream's output folder")
    for reader in (ready_made, snapshot):
        reader.add_argument("--save", help="a new folder for the result")
    commands.add_parser("list", help="Name the ready-made queries.")
    return parser


def _create_shop(spark: SparkSession, options: argparse.Namespace) -> Shop:
    database = options.database
    if options.location or (database and not spark.catalog.databaseExists(database)):
        database = (
            Warehouse(spark, options.location, database).open(options.data).database
        )
    return Shop(spark, options.data, database, options.actions)


def _store(
    spark: SparkSession,
    options: argparse.Namespace,
    in_folder: type[Store] = ParquetStore,
) -> Store:
    if options.jdbc_url:
        return JdbcStore(spark, options.jdbc_url, options.jdbc_options)
    return in_folder(spark, options.output)


def _save_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=40)


def _text_or_file(argument: str) -> str:
    return (
        Path(argument[1:]).read_text(encoding="utf-8")
        if argument.startswith("@")
        else argument
    )


def _properties(path: str) -> dict[str, str]:
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, value in pairs}
