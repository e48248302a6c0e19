"""Run Strongroom's jobs against a warehouse, a topic and a database."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import get_args

from pyspark.sql import SparkSession

from strongroom.catalog import all_queries
from strongroom.functions.times import utc_now
from strongroom.ingest.archive import archive_stage, read_with_archives
from strongroom.ingest.messages import encode_events
from strongroom.ingest.offsets import STAGE_LOADER_GROUP, resume_staging, start_offsets
from strongroom.ingest.replay import replay_repairs, build_replay_report
from strongroom.ingest.staging import stage_json_lines
from strongroom.plans.feeds import DEFAULT_RECORD_SOURCE, Stamp, VaultTable
from strongroom.plans.layouts import (
    APP_EVENTS,
    CONSUMER_OFFSETS,
    DEAD_LETTERS,
    LOAD_RUNS,
    MESSAGE_REPAIRS,
    QUARANTINE,
    STG_EVENTS,
    Layout,
)
from strongroom.plans.model import ALL_TABLES, LOAD_INTERVAL, REGULAR_TABLES
from strongroom.session import build_session
from strongroom.sources.database import Database
from strongroom.sources.files import Folder
from strongroom.sources.inputs import read_table
from strongroom.sources.lease import LeaseHeldError
from strongroom.sources.tables import TARGET_FILE_BYTES
from strongroom.sources.topics import open_topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.database import DatabaseStageLoader
from strongroom.streaming.journeys import LoginConversions, UserSessions
from strongroom.streaming.profiles import CurrentProfiles, ProfileHistory
from strongroom.streaming.traffic import EventCounts
from strongroom.streaming.vault import StageLoader, VaultService, publish_and_consume
from strongroom.vault.delivery import load_from_database, mirror_vault
from strongroom.vault.load import (
    OnError,
    UnloadableRowsError,
    load_pending,
    load_rows,
    quarantine_unloadable_rows,
)
from strongroom.vault.schedule import LoadSchedule
from strongroom.vault.upkeep import TABLES_WITH_USERS, compact_tables, erase_users

PASSWORD_ENV_VAR = "STRONGROOM_DB_PASSWORD"

_STREAMING_TABLES = {
    job.name: job
    for job in (
        ProfileHistory,
        CurrentProfiles,
        EventCounts,
        UserSessions,
        LoginConversions,
    )
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the stage and the vault tables where they are absent."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.exports:
        exports = Folder(spark, args.exports)
        found = [
            t
            for t in (STG_EVENTS, CONSUMER_OFFSETS, *ALL_TABLES)
            if exports.exists(f"{t.name}.parquet")
        ]
        warehouse.import_tables(
            {table: read_table(spark, args.exports, table) for table in found}
        )
    warehouse.initialise()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet table of typed events to the topic, and optionally consume it into a stage."""
    events = spark.read.schema(APP_EVENTS.schema).parquet(args.events)
    topic = open_topic(spark, args.topic)
    if args.stage_into:
        publish_and_consume(events, topic, Warehouse(spark, args.stage_into))
    else:
        topic.publish(encode_events(events))


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume what the topic holds now into the stage, from the stream's recorded progress."""
    StageLoader(Warehouse(spark, args.warehouse)).catch_up(
        open_topic(spark, args.topic)
    )


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep consuming the topic into a stage in a database, from a consumer group's committed offsets."""
    loader = DatabaseStageLoader(
        Warehouse(spark, args.warehouse), _database(spark, args), args.group
    )
    loader.start(open_topic(spark, args.topic), _get_interval(args)).awaitTermination()


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage what a consumer group hasn't read, going by its committed offsets."""
    warehouse = Warehouse(spark, args.warehouse)
    topic = open_topic(spark, args.topic).starting_at(
        start_offsets(warehouse.commits.read(), args.group)
    )
    resume_staging(warehouse, topic.read(), args.group)


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the dead letters for which a Parquet table holds sound repairs."""
    warehouse = Warehouse(spark, args.warehouse)
    replay_repairs(
        warehouse, spark.read.schema(MESSAGE_REPAIRS.schema).parquet(args.repairs)
    )
    build_replay_report(warehouse).groupBy("status", "reason").count().show(
        truncate=False
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a folder of JSON-lines dumps."""
    stage_json_lines(Warehouse(spark, args.warehouse), args.folder, args.label)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the pending rows of the warehouse's stage, or of a stage in a database, into the vault."""
    warehouse = Warehouse(spark, args.warehouse)
    stamp = Stamp(args.load_time, args.record_source)
    if database := _database(spark, args):
        report = load_from_database(
            database, warehouse, stamp, _select_tables(args), args.on_error
        )
    else:
        report = load_pending(warehouse, stamp, _select_tables(args), args.on_error)
    print(f"Took {report.rows} stage rows and quarantined {report.bad_rows}")


def schedule(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep loading whatever is staged, on the clock and without a topic."""
    service = _build_service(spark, args)
    LoadSchedule(service.warehouse, service.load, timedelta(seconds=args.every)).serve()


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a database the rows of all vault tables that it hasn't had."""
    print(
        f"Sent {mirror_vault(Warehouse(spark, args.warehouse), _database(spark, args), ALL_TABLES)} rows"
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the pending rows that a load in failing mode refuses to the quarantine."""
    report = quarantine_unloadable_rows(
        Warehouse(spark, args.warehouse), tables=_select_tables(args)
    )
    print(f"Set aside {report.bad_rows} stage rows")


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every stage row, archived or not, into the vault at another location."""
    rows = read_with_archives(Warehouse(spark, args.warehouse).stage, args.archive)
    report = load_rows(
        Warehouse(spark, args.target),
        rows,
        Stamp(args.load_time, args.record_source),
        _select_tables(args),
    )
    print(f"Took {report.rows} stage rows and quarantined {report.bad_rows}")


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep staging the topic and loading the vault, and optionally a database."""
    service = _build_service(spark, args)
    topic = open_topic(spark, args.topic)
    if args.once:
        service.catch_up(topic)
        service.load(utc_now())
    else:
        service.serve(topic, timedelta(seconds=args.every))


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one of the streaming tables up to date from the topic."""
    job = _STREAMING_TABLES[args.table](Warehouse(spark, args.warehouse))
    job.start(open_topic(spark, args.topic), _get_interval(args)).awaitTermination()


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old processed stage rows to a dated archive."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.load_lease(), warehouse.staging_lease():
        print(
            f"Archived {archive_stage(warehouse.stage, args.archive, args.before)} stage rows"
        )
    _print_replaced_folders(warehouse, [STG_EVENTS])


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold small files together, and list the folders that no table uses any more."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = (
        STG_EVENTS,
        *ALL_TABLES,
        DEAD_LETTERS,
        QUARANTINE,
        CONSUMER_OFFSETS,
        LOAD_RUNS,
    )
    compact_tables(warehouse, tables, args.file_mib << 20)
    _print_replaced_folders(warehouse, tables)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the users in a Parquet table's column user_id, and list the folders that still hold their rows."""
    warehouse = Warehouse(spark, args.warehouse)
    print(f"Erased {erase_users(warehouse, spark.read.parquet(args.requests))} rows")
    _print_replaced_folders(warehouse, TABLES_WITH_USERS)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a warehouse or a folder of exports."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strongroom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positional: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for name in positional:
            options.add_argument(
                name,
                help="kafka://HOST:PORT/NAME, or a folder" if name == "topic" else None,
            )
        if command in (load, rebuild):
            options.add_argument(
                "--load-time",
                type=datetime.fromisoformat,
                default=utc_now(),
                help="default: now",
            )
        if command in (load, rebuild, schedule, serve):
            options.add_argument("--record-source", default=DEFAULT_RECORD_SOURCE)
        if command in (load, repair, rebuild, schedule, serve):
            options.add_argument(
                "--all-tables",
                action="store_true",
                help="feed the platform satellite too",
            )
        if command in (schedule, serve, follow, consume):
            options.add_argument(
                "--every",
                type=float,
                default=LOAD_INTERVAL.total_seconds(),
                metavar="SECONDS",
            )
        if command in (serve, follow, consume):
            options.add_argument(
                "--once", action="store_true", help="stop when the topic is read"
            )
        if command in (resume, consume):
            options.add_argument("--group", default=STAGE_LOADER_GROUP)
        if command in (load, schedule, serve, consume, deliver):
            about = f"a JDBC URL; the password is read from {PASSWORD_ENV_VAR}"
            options.add_argument(
                "--database-url", help=about, required=command in (consume, deliver)
            )
            options.add_argument("--database-user")
        return options

    add(init, "warehouse").add_argument(
        "--exports", help="start from the <table>.parquet exports in this folder"
    )
    add(publish, "events", "topic").add_argument("--stage-into", metavar="WAREHOUSE")
    add(stage, "topic", "warehouse")
    add(consume, "topic", "warehouse")
    add(resume, "topic", "warehouse")
    add(replay, "repairs", "warehouse")
    add(backfill, "folder", "warehouse").add_argument(
        "--label", default="", help="stage once under this name"
    )
    add(load, "warehouse").add_argument(
        "--on-error", choices=get_args(OnError), default="quarantine"
    )
    add(repair, "warehouse")
    add(schedule, "warehouse")
    add(deliver, "warehouse")
    add(rebuild, "warehouse", "target").add_argument(
        "--archive", action="append", help="where an archive has moved"
    )
    add(serve, "topic", "warehouse")
    add(follow, "topic", "warehouse").add_argument("table", choices=_STREAMING_TABLES)
    add(archive, "warehouse", "archive").add_argument(
        "--before", type=datetime.fromisoformat, required=True
    )
    add(compact, "warehouse").add_argument(
        "--file-mib", type=int, default=TARGET_FILE_BYTES >> 20
    )
    add(erase, "requests", "warehouse")
    querying = add(query)
    querying.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (UnloadableRowsError, LeaseHeldError) as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0


def _print_replaced_folders(
    warehouse: Warehouse, tables: Sequence[Layout | VaultTable]
) -> None:
    for table in tables:
        for folder in warehouse.table(table).replaced_folders():
            print(folder)


def _build_service(spark: SparkSession, args: argparse.Namespace) -> VaultService:
    return VaultService(
        Warehouse(spark, args.warehouse),
        _select_tables(args),
        _database(spark, args),
        args.record_source,
    )


def _get_interval(args: argparse.Namespace) -> timedelta | None:
    return None if args.once else timedelta(seconds=args.every)


def _select_tables(args: argparse.Namespace) -> Sequence[VaultTable]:
    return ALL_TABLES if args.all_tables else REGULAR_TABLES


def _database(spark: SparkSession, args: argparse.Namespace) -> Database | None:
    if not args.database_url:
        return None
    login = {"user": args.database_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        spark,
        args.database_url,
        {name: value for name, value in login.items() if value},
    )
