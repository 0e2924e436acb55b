"""The `larder` command. Each subcommand is one job; a failed job ends with a non-zero status."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from larder import commands
from larder.model.shop import CSV_TABLES
from larder.operators.rules import NullPolicy
from larder.plans.client_dimension import SAMPLE_FRACTION
from larder.report_list import REPORTS
from larder.session import build_session
from larder.settings import Settings, SettingsError
from larder.storage.load_log import LAYERS
from larder.storage.snapshots import SnapshotFormat

Command = Callable[[Settings, Namespace], DataFrame | None]


def _comma_separated(text: str) -> list[str]:
    return text.split(",")


def build_parser() -> ArgumentParser:
    """The parser of all subcommands, each named after its function in `larder.commands`."""
    parser = ArgumentParser(
        prog="larder",
        description="Daily bronze, silver and warehouse loads for a grocery shop.",
    )
    parser.add_argument(
        "--settings",
        default="larder.toml",
        help="the settings file (default: larder.toml)",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *day_options: str) -> ArgumentParser:
        summary = command.__doc__.splitlines()[0]
        sub = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=summary,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for option in day_options:
            sub.add_argument(
                option,
                type=date.fromisoformat,
                default=date.today(),
                help="yyyy-mm-dd (default: today)",
            )
        return sub

    add(commands.list_tables)
    add(commands.route_tables)
    load = add(commands.load_shop, "--day")
    verify = add(commands.verify_shop, "--day")
    restore = add(commands.restore_shop)
    restore.add_argument("tables", type=_comma_separated, help="a,b,c")
    restore.add_argument("day", type=date.fromisoformat, help="yyyy-mm-dd")
    for sub in (load, verify):
        sub.add_argument("--tables", type=_comma_separated, help="a,b,c (default: all)")
    for sub in (load, verify, restore):
        sub.add_argument(
            "--null-policy",
            type=NullPolicy,
            choices=NullPolicy,
            default=NullPolicy.REQUIRED,
        )
    load.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    load.add_argument(
        "--bronze-format",
        type=SnapshotFormat,
        choices=SnapshotFormat,
        default=SnapshotFormat.PARQUET,
    )
    load.add_argument(
        "--least-share",
        type=float,
        default=0.0,
        help="fail if a table shrinks below this share",
    )
    load.add_argument(
        "--afresh",
        action="store_true",
        help="redo the steps that a stopped load completed",
    )
    verify.add_argument(
        "--against-source",
        action="store_true",
        help="read the source again in place of bronze",
    )
    add(commands.load_feed, "--day")
    add(commands.load_calendar, "--day")
    add(commands.declare_warehouse)

    add(commands.backfill_feed, "--first", "--last")
    sub = add(commands.refetch_feed)
    for option in ("--first", "--last"):
        sub.add_argument(
            option,
            type=date.fromisoformat,
            help="yyyy-mm-dd (default: as far as loads have run)",
        )
    sub = add(commands.catch_up)
    sub.add_argument("table")
    sub.add_argument(
        "snapshots",
        help="Parquet copies of the table, each with its day in the column ds",
    )
    sub = add(commands.refresh_from_csv)
    sub.add_argument("table", choices=CSV_TABLES)
    sub.add_argument("folder", help="the folder that holds TABLE/Y/Y_M/Y_M_D/NAME.csv")
    sub.add_argument("--keep", choices=commands.CSV_REFRESHES, default="latest")
    sub = add(commands.import_feed_files)
    sub.add_argument("folder", help="the folder that holds Y/Y_M/Y_M_D/NAME.json")
    sub.add_argument("--feed-id", type=int, default=1)
    add(commands.compact_feed).add_argument(
        "--history", help="Parquet rows of (feed_date, product_id, ds)"
    )
    add(commands.take_over_feed).add_argument(
        "folder", help="Parquet rows of (date, product_id)"
    )
    sub = add(commands.export_feed)
    sub.add_argument("folder", help="where to put Y/Y_M/Y_M_D/DAY.json")
    sub.add_argument(
        "--pages",
        action="store_true",
        help="write pages, one on each line, into a new folder",
    )
    add(commands.replay_feed).add_argument(
        "folder", help="the folder that holds Y/Y_M/Y_M_D/DAY.json"
    )

    add(commands.merge_products)
    add(commands.merge_stock_outs, "--first", "--last")
    add(commands.infer_clients)
    add(commands.sample_clients).add_argument(
        "--share", type=float, default=SAMPLE_FRACTION
    )
    add(commands.erase_clients).add_argument(
        "archive", help="Parquet rows of (file_id, file_path, file_text)"
    )

    add(commands.sql).add_argument("query")
    sub = add(commands.report)
    sub.add_argument("name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS))
    sub.add_argument(
        "--exports", help="a folder of exports to read in place of the lake"
    )
    sub = add(commands.stream)
    sub.add_argument("name", choices=commands.STREAMS)
    sub.add_argument(
        "folders",
        nargs="+",
        help="the folder in which each of the job's inputs arrives",
    )
    sub.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute' (default: stop when caught up)",
    )
    add(commands.show_log, "--day")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand and print the start of its result."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    try:
        result = options.command(
            Settings.read(build_session(), options.settings), options
        )
    except SettingsError as error:
        parser.error(str(error))
    if result is not None:
        result.show(options.show, truncate=False)
