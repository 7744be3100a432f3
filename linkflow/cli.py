"""Import ambulance handover extracts, link them to emergency attendances and report on them.

The exit status is 0 when a job did its work or had none to do, and 1 when a gate stopped it or
held back every hospital.
"""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from linkflow import catalogue, settings
from linkflow.plans.alerts import evaluate_daily_imports
from linkflow.plans.backfill import backfill
from linkflow.plans.batch import SUCCESSFUL, ImportRules
from linkflow.plans.catch_up import catch_up
from linkflow.plans.daily import run_import, stage_only
from linkflow.plans.relink import relink
from linkflow.plans.store import ImportStore
from linkflow.session import build_session
from linkflow.sources.drop_folder import DropFolder
from linkflow.sources.extracts import Layout
from linkflow.sources.warehouse import open_feed


class Commands:
    """One public method per command. Those that a gate can stop return the exit status."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args

    @property
    def _spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def _store(self) -> ImportStore:
        args = self.args
        return ImportStore.under(self._spark, args.store, args.backup, args.quarantine)

    @property
    def _folder(self) -> DropFolder:
        layout = Layout(self.args.header_start.split(","), dict(self.args.heading))
        return DropFolder(self._spark, self.args.folder, layout)

    @property
    def _job(self) -> dict:
        """The arguments that every linking job takes."""
        args = self.args
        options = dict(args.feed_option)
        feed = open_feed(
            self._spark, args.feed, args.feed_format, options, args.hospital
        )
        return {
            "attendances": feed,
            "store": self._store,
            "run_time": args.run_time or datetime.now().replace(microsecond=0),
            "rules": ImportRules(
                args.service, args.min_attendances, one_to_one=args.one_to_one
            ),
        }

    def _deliver(self, rows: DataFrame) -> None:
        args = self.args
        if args.output or args.option:
            rows.write.format(args.format).options(**dict(args.option)).save(
                args.output
            )
        else:
            rows.show(args.show, truncate=False)

    def daily(self) -> int:
        """Import the extract days that the target lacks, or one chosen day again."""
        report = run_import(
            self._folder, hospital=self.args.hospital, day=self.args.day, **self._job
        )
        print(json.dumps(asdict(report)))
        return int(report.outcome not in SUCCESSFUL)

    def stage(self) -> None:
        """Write the pending batch to the staging table, ungated, and leave the target alone."""
        stage_only(self._folder, hospital=self.args.hospital, **self._job)

    def merge(self) -> None:
        """Upsert the staging table into the target, and back the target up."""
        merged = self._store.merge_stage()
        print(json.dumps({**merged._asdict(), "target_rows": self._store.back_up()}))

    def catch_up(self) -> int:
        """Import each pending day as a batch of its own, for all hospitals."""
        outcomes = catch_up(self._folder, **self._job)
        print(json.dumps({str(day): outcome for day, outcome in outcomes.items()}))
        return int(any(outcome not in SUCCESSFUL for outcome in outcomes.values()))

    def alerts(self) -> int:
        """Judge every extract day without importing it, and fail if any day would."""
        job = self._job
        days = evaluate_daily_imports(self._folder, log=job.pop("store").log, **job)
        self._deliver(days.orderBy("file_date"))
        return int(not days.where("failed").isEmpty())

    def backfill(self) -> None:
        """Load a Parquet table of text records, setting bad ones aside."""
        merged = backfill(self._spark.read.parquet(self.args.records), **self._job)
        print(json.dumps(merged._asdict()))

    def relink(self) -> None:
        """Link the target's unmatched rows again."""
        print(json.dumps({"linked": relink(**self._job)}))

    def adopt(self) -> None:
        """Start the target from existing Parquet files that hold all of its columns."""
        files = self._spark.read.parquet(self.args.table, recursiveFileLookup=True)
        self._store.target.adopt(files)

    def restore(self) -> None:
        """Put the backup in the place of the target."""
        self._store.restore(self._store.target)

    def export(self) -> None:
        """Show or write out the target, the staging table, the backup, the log or the rejects."""
        store, table = self._store, self.args.table
        self._deliver(
            store.rejects() if table == "quarantine" else getattr(store, table).read()
        )

    def publish(self) -> None:
        """Give the target and the staging table names in the catalog, for plain SQL to read."""
        self._store.publish(
            self.args.name, self.args.stage_name or f"{self.args.name}_stage"
        )

    def compact(self) -> None:
        """Rewrite the target into few files, each holding a range of arrival days."""
        self._store.target.compact("date_at_hospital", "primary_key")

    def superseded(self) -> None:
        """List the data files that no table uses any more, for a retention job to remove."""
        for table in (self._store.target, self._store.stage, self._store.backup):
            for file in table.superseded_files():
                print(file)

    def query(self) -> None:
        """Run a ready-made query over a data set."""
        query = catalogue.get_all_queries()[self.args.name]
        store = self.args.store
        if store and not catalogue.accepts_store(query):
            raise SystemExit(
                f"{self.args.name} stores no tables, so it takes no --store"
            )
        self._deliver(
            query(self._spark, self.args.data, **({"store": store} if store else {}))
        )

    def queries(self) -> None:
        """List the ready-made queries."""
        for name, query in catalogue.get_all_queries().items():
            print(f"{name:32}{query.__doc__}")


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, but got {text!r}")
    return key, value


_KEY_VALUE_ARG_OPTIONS = {
    "type": _key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}


def _store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="folder of the target and the other tables"
    )
    parser.add_argument(
        "--backup", help="folder of the backup (default: inside the store)"
    )
    parser.add_argument(
        "--quarantine", help="folder of the rejects (default: inside the store)"
    )


def _job_options(parser: argparse.ArgumentParser) -> None:
    _store_options(parser)
    parser.set_defaults(hospital=None)
    add = parser.add_argument
    add("--feed", required=True, help="path or table name of the attendances")
    add(
        "--feed-format",
        default="parquet",
        help="a Spark file format, 'table' or 'jdbc'",
    )
    add(
        "--feed-option", help="an option for reading the feed", **_KEY_VALUE_ARG_OPTIONS
    )
    add(
        "--run-time", type=datetime.fromisoformat, help="wall-clock time (default: now)"
    )
    add(
        "--service",
        default=settings.AMBULANCE_SERVICE,
        help="the sender, as the feed names it",
    )
    add(
        "--min-attendances",
        type=int,
        default=settings.MIN_DAILY_ATTENDANCES,
        metavar="N",
    )
    add(
        "--one-to-one",
        action="store_true",
        help="settle conflicting links instead of stopping",
    )


def _import_options(parser: argparse.ArgumentParser) -> None:
    _job_options(parser)
    add = parser.add_argument
    add("--folder", required=True, help="the drop folder of extract files")
    add(
        "--header-start",
        default=",".join(settings.HEADER_START),
        help="the header's first cells",
    )
    add(
        "--heading",
        help="a column and the sender's own heading for it",
        **_KEY_VALUE_ARG_OPTIONS,
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--output", help="a new folder to write the rows to, instead of showing them")
    add("--format", default="parquet", help="any format that Spark can write")
    add("--option", help="an option for the writer", **_KEY_VALUE_ARG_OPTIONS)
    add("--show", type=int, default=20, metavar="N", help="how many rows to show")


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser("linkflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, *option_sets: Callable) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        summary = method.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(method=method)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    daily = command(Commands.daily, _import_options)
    daily.add_argument(
        "--day", type=date.fromisoformat, help="a loaded day to import again"
    )
    for batch_command in (daily, command(Commands.stage, _import_options)):
        batch_command.add_argument(
            "--hospital", help="the one hospital to import (default: all)"
        )
    command(Commands.merge, _store_options)
    command(Commands.catch_up, _import_options)
    command(Commands.alerts, _import_options, _output_options)
    command(Commands.backfill, _job_options).add_argument("records")
    command(Commands.relink, _job_options)
    command(Commands.adopt, _store_options).add_argument("table")
    command(Commands.restore, _store_options)
    export = command(Commands.export, _store_options, _output_options)
    export.add_argument(
        "table", choices=("target", "stage", "backup", "log", "quarantine")
    )
    publish = command(Commands.publish, _store_options)
    publish.add_argument("name", help="the target's name, with or without a database")
    publish.add_argument(
        "--stage-name", help="the staging table's name (default: NAME_stage)"
    )
    command(Commands.compact, _store_options)
    command(Commands.superseded, _store_options)
    query = command(Commands.query, _output_options)
    query.add_argument("name", choices=catalogue.get_all_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="the folder of the data set")
    query.add_argument(
        "--store", help="a folder in which to keep the tables that the query stores"
    )
    command(Commands.queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    return args.method(Commands(args)) or 0
