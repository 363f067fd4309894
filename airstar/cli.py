"""Collect weather and air quality into a star schema, and report on it."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from airstar.jobs import JOBS, JOBS_BY_TOPIC
from airstar.plans.extract import CachingGeocoder
from airstar.plans.facts import AppendMode
from airstar.plans.hourly import Lake
from airstar.plans.migrate import migrate
from airstar.runtime import build_session
from airstar.schemas import CITY_LIST, POLLUTION, WEATHER
from airstar.sources.inputs import Inputs
from airstar.sources.live_service import LiveService
from airstar.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse
from airstar.streaming.refresh import IncrementalLake
from airstar.streaming.runner import run_periodically

# Read secrets from environment variables to keep them out of the process list.
ACCESS_KEY_ENV_VAR = "AIRSTAR_ACCESS_KEY"
JDBC_ENV_VARS = {"user": "AIRSTAR_JDBC_USER", "password": "AIRSTAR_JDBC_PASSWORD"}

STAGE_COMMANDS = {
    "run": (
        ("extract", "transform", "load"),
        "extract, transform and load, in this order",
    ),
    "extract": (("extract",), "poll the live service and append to the raw logs"),
    "transform": (("transform",), "fold the raw logs into the star"),
    "load": (("load",), "publish the star to a warehouse"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        _list_jobs()
        return
    if "extract" in getattr(args, "stages", ()) and not os.environ.get(
        ACCESS_KEY_ENV_VAR
    ):
        parser.error(f"set {ACCESS_KEY_ENV_VAR} to the service's access key")
    args.action(spark or build_session(f"airstar {args.command}"), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="airstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, (stages, help_text) in STAGE_COMMANDS.items():
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(action=_run_stages, stages=stages)
        command.add_argument(
            "lake",
            help="shared folder for the raw logs, the star, staging and the quarantine",
        )
        command.add_argument(
            "--base",
            help="read-only data folder whose logs and star a new lake continues",
        )
        mode_group = command.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--incremental",
            action="store_true",
            help="locate, process and load only what is new",
        )
        mode_group.add_argument(
            "--reappend",
            action="store_true",
            help="append all logged facts, stored before or not",
        )
        command.add_argument(
            "--widen",
            action="store_true",
            help="add fact columns for measures that are newly sent",
        )
        command.add_argument(
            "--hourly",
            action="store_true",
            help="keep running, once at the start of every hour",
        )
        if "extract" in stages:
            command.add_argument(
                "--service-url",
                required=True,
                help="scheme and host of the feed service",
            )
            command.add_argument(
                "--connections",
                type=int,
                default=1,
                help="requests in flight at once (default: 1)",
            )
            city_group = command.add_mutually_exclusive_group(required=True)
            city_group.add_argument(
                "--city", action="append", help="a city to poll; may be repeated"
            )
            city_group.add_argument(
                "--city-list", help="Parquet table with the columns city_pos and city"
            )
        if "load" in stages:
            command.add_argument(
                "--database",
                required=True,
                help="catalog database or JDBC schema to load into",
            )
            command.add_argument(
                "--jdbc-url", help="load into this database instead of Spark's catalog"
            )

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job on a data folder"
    )
    job_parser.set_defaults(action=_run_job)
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output",
        help="new Parquet folder for the result (default: show the first rows)",
    )

    migrate_parser = subparsers.add_parser(
        "migrate", help="make a data folder from a CSV star and JSON log files"
    )
    migrate_parser.set_defaults(action=_migrate)
    for name in ("csv_folder", "weather_log", "pollution_log", "data_dir"):
        migrate_parser.add_argument(name)

    compact_parser = subparsers.add_parser(
        "compact",
        help="merge a lake's commits into a data folder, the base of a new lake",
    )
    compact_parser.set_defaults(
        action=lambda spark, args: _open_lake(spark, args).compact_into(args.data_dir)
    )
    compact_parser.set_defaults(base=None, reappend=False, widen=False)
    compact_parser.add_argument("lake")
    compact_parser.add_argument("data_dir")
    compact_parser.add_argument(
        "--incremental",
        action="store_true",
        help="take the star of the incremental runs",
    )
    return parser


def _list_jobs() -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:31}{job.__doc__}")


def _run_job(spark: SparkSession, args: Namespace) -> None:
    result = JOBS[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _migrate(spark: SparkSession, args: Namespace) -> None:
    log_paths = {WEATHER: args.weather_log, POLLUTION: args.pollution_log}
    migrate(spark, args.csv_folder, log_paths, args.data_dir)


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    base = Inputs(spark, args.base) if args.base else None
    if args.incremental:
        return IncrementalLake(spark, args.lake, base, widen=args.widen)
    mode = AppendMode.REAPPEND if args.reappend else AppendMode.NEW_ONLY
    return Lake(spark, args.lake, base, mode, args.widen)


def _run_stages(spark: SparkSession, args: Namespace) -> None:
    lake = _open_lake(spark, args)
    stages: dict[str, Callable[[], object]] = {
        "extract": partial(_extract, lake, args),
        "transform": lake.transform,
        "load": lambda: lake.load(_create_warehouse(spark, args)),
    }

    def run_once() -> None:
        for stage in args.stages:
            stages[stage]()

    if args.hourly:
        run_periodically(
            spark, run_once, f"{args.lake}/clock/{args.command}"
        ).awaitTermination()
    else:
        run_once()


def _extract(lake: Lake, args: Namespace) -> None:
    service = LiveService(
        args.service_url, os.environ[ACCESS_KEY_ENV_VAR], args.connections
    )
    if args.city_list:
        city_list = lake.spark.read.parquet(args.city_list)
    else:
        city_list = lake.spark.createDataFrame(list(enumerate(args.city)), CITY_LIST)
    geocoder = (
        CachingGeocoder(lake.spark, service, f"{lake.path}/places")
        if args.incremental
        else service
    )
    num_polled = lake.extract(city_list, geocoder, service).count()
    num_cities = city_list.select("city").distinct().count()
    if num_cities and not num_polled:
        raise ConnectionError(
            "No city could be polled. Check the service's address and the access key."
        )
    print(f"Polled {num_polled} of {num_cities} cities.")


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not args.jdbc_url:
        return CatalogWarehouse(spark, args.database)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in JDBC_ENV_VARS.items()
        if env_var in os.environ
    }
    return JdbcWarehouse(spark, args.jdbc_url, args.database, credentials)
