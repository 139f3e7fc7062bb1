"""Command-line interface. Master, memory and `spark.checkpoint.dir` come from `spark-submit` or cluster defaults."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quadflow.jobs import exports, journal_sync, maintenance, stages
from quadflow.operators.events import EVENT_FORMATS
from quadflow.plans.catalog import PLANS
from quadflow.settings import SettingsError
from quadflow.sources.inputs import read_table_from_path
from quadflow.sources.properties import load_settings
from quadflow.store import Store
from quadflow.streaming import service
from quadflow.vocabulary import Vocabulary, names, using


class UsageError(ValueError):
    """Raised when an option is invalid for the selected plan."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with an error message and status 2 if the settings are missing or invalid."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("quadflow").setLevel(logging.INFO)
    try:
        options.command(options)
    except FileNotFoundError as error:
        parser.error(f"no such file: {error}")
    except (SettingsError, UsageError) as error:
        parser.error(str(error))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadflow")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    serve = add_command("serve", _serve)
    backlog = add_command("backlog", _backlog)
    sync = add_command("sync", _sync)
    recover = add_command("recover", _recover)
    for command_parser in (serve, backlog, sync, recover):
        command_parser.add_argument("properties", help="the properties file")
        command_parser.add_argument("store", help="the folder of the store")
    for pipeline_parser in (serve, backlog):
        pipeline_parser.add_argument(
            "--history", help="a Parquet table of entries from which a new log starts"
        )
        pipeline_parser.add_argument(
            "--events",
            choices=EVENT_FORMATS,
            default="compact",
            help="the event format",
        )
    serve.add_argument(
        "--broker",
        action="store_true",
        help="use Kafka topics instead of the store's topic folders",
    )
    backlog.add_argument("records", help="a Parquet table of change records")
    sync.add_argument("folder", help="a folder with the file store's directories")
    sync.add_argument(
        "--mounted-at",
        help="the folder's path as the data roots spell it; by default the same",
    )

    backup = add_command("backup", _backup)
    restore = add_command("restore", _restore)
    restore.add_argument(
        "backup", help="the folder that `backup` printed, or a copy of it"
    )
    for command_parser in (backup, restore):
        command_parser.add_argument("store", help="the folder of the store")

    run = add_command("run", _run)
    run.add_argument(
        "plan", choices=PLANS, metavar="plan", help="a name that `plans` lists"
    )
    run.add_argument("tables", help="the folder of the input tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the plan",
    )
    run.add_argument(
        "--save",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    for command_parser in (backup, restore, run):
        command_parser.add_argument(
            "--properties", help="a properties file that gives the vocabulary"
        )

    add_command("plans", _list_plans)
    add_command("superseded", _list_superseded).add_argument(
        "store", help="the folder of the store"
    )
    return parser


def _serve(options: argparse.Namespace) -> None:
    """Run the application as a service until it is stopped."""
    spark = _get_spark_session()
    event_format = EVENT_FORMATS[options.events]
    service.serve(
        spark,
        options.properties,
        options.store,
        _read_history(spark, options),
        options.broker,
        event_format,
    )


def _backlog(options: argparse.Namespace) -> None:
    """Run the application once over a backlog of change records."""
    spark = _get_spark_session()
    event_format = EVENT_FORMATS[options.events]
    records = read_table_from_path(spark, options.records, "change_records")
    store = Store(spark, options.store)
    stages.process_backlog(
        records, options.properties, store, _read_history(spark, options), event_format
    )


def _sync(options: argparse.Namespace) -> None:
    """Take over a file store's journals, or append the commits that they have gained, and refresh the cache."""
    spark = _get_spark_session()
    mounted_at = options.folder if options.mounted_at is None else options.mounted_at
    settings = load_settings(spark, options.properties)
    store = Store(spark, options.store)
    journal_sync.adopt_file_store(options.folder, settings, store, mounted_at).groupBy(
        "status"
    ).count().show()


def _recover(options: argparse.Namespace) -> None:
    """Apply the quarantined change records that the settings now accept."""
    spark = _get_spark_session()
    outcomes = maintenance.replay_quarantine(
        load_settings(spark, options.properties), Store(spark, options.store)
    )
    outcomes.groupBy("old_reason", "outcome").count().show()


def _backup(options: argparse.Namespace) -> None:
    """Write a store's log as journal text, and print the folder."""
    store = Store(_get_spark_session(), options.store)
    with using(_load_vocabulary(options)):
        exports.export_journals(store.log.read(), store)
    print(*store.export("journals").live_folders())


def _restore(options: argparse.Namespace) -> None:
    """Fill a store's log and cache from a backup."""
    with using(_load_vocabulary(options)):
        journal_sync.restore_backup(
            options.backup, Store(_get_spark_session(), options.store)
        )


def _run(options: argparse.Namespace) -> None:
    """Run one plan over a folder of input tables."""
    plan = PLANS[options.plan]
    parameters = dict(_parse_parameter(plan, assignment) for assignment in options.set)
    with using(_load_vocabulary(options)):
        result = plan(_get_spark_session(), options.tables, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _list_plans(_: argparse.Namespace) -> None:
    """List the plans with their parameters."""
    for name, plan in PLANS.items():
        print(
            name,
            *[
                f"[{parameter}={default}]"
                for parameter, default in _get_default_parameters(plan).items()
            ],
        )
        print("   ", inspect.getdoc(plan).splitlines()[0])


def _list_superseded(options: argparse.Namespace) -> None:
    """List the folders of a store that no new reader needs."""
    for folder in Store(_get_spark_session(), options.store).superseded_folders():
        print(folder)


def _get_spark_session() -> SparkSession:
    # Capturing the Python call site of every column would add a sizable fraction of a second to each micro-batch.
    builder = SparkSession.builder.appName("quadflow").config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _load_vocabulary(options: argparse.Namespace) -> Vocabulary:
    return (
        load_settings(_get_spark_session(), options.properties).vocabulary
        if options.properties
        else names()
    )


def _read_history(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    return (
        read_table_from_path(spark, options.history, "change_log")
        if options.history
        else None
    )


def _get_default_parameters(plan: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(plan).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_parameter(
    plan: Callable[..., DataFrame], assignment: str
) -> tuple[str, object]:
    """Parse `NAME=VALUE` into a name and a value converted to the type of the parameter's default."""
    name, _, raw_value = assignment.partition("=")
    defaults = _get_default_parameters(plan)
    if name not in defaults:
        raise UsageError(f"{plan.__name__} has no parameter {name}")
    converters = {
        int: int,
        float: float,
        datetime: datetime.fromisoformat,
        tuple: lambda text: tuple(map(int, text.split(","))),
    }
    try:
        return name, converters.get(type(defaults[name]), str)(raw_value)
    except ValueError as error:
        raise UsageError(f"{name}: {error}") from error
