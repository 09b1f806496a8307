"""Load, store and analyse cloud API audit logs with Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, timezone
from types import UnionType

from pyspark.sql import DataFrame

from auditloom.analyses import views
from auditloom.ingest.daily import load_days
from auditloom.ingest.loader import FLAT, STAR, store_totals
from auditloom.plans.catalog import all_jobs, describe_job, get_job_options
from auditloom.plans.inputs import period_ending, read_events
from auditloom.session import build_session
from auditloom.sources import pages, tables
from auditloom.sources.store import Store
from auditloom.streaming import ingest, monitors
from auditloom.streaming.feeds import file_stream_reader

LAYOUTS = {"flat": FLAT, "star": STAR}
ENVELOPE_FORMATS = ("envelopes", "lines")
PAGE_FORMATS = ("pages", "page-files")

# How the value of an option is read, by the type that the job declares for it.
OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# Each streaming job, and the table whose columns its input files have.
STREAMS = {
    "ingest": (ingest.start_ingest, tables.ENVELOPES),
    "hourly_activity": (ingest.start_hourly_activity, tables.ENVELOPES),
    "denied_bursts": (monitors.start_denied_bursts, tables.EVENTS),
    "request_states": (monitors.start_request_states, tables.EVENTS),
    "missing_after_create": (monitors.start_missing_after_create, tables.EVENTS),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command; by default the one on the command line."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("auditloom").setLevel(logging.INFO)
    args.command(args)


def _list(_args: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    """Say what a job does and which options it takes."""
    print(describe_job(args.job))


def _run(args: argparse.Namespace) -> None:
    """Run a job on a store, or on a folder of tables. Periods end now unless options say otherwise."""
    declared = get_job_options(args.job)
    options = {
        name: value
        for name, value in period_ending(datetime.now(timezone.utc)).items()
        if name in declared
    }
    options |= {
        name: _convert_option_value(text, declared.get(name))
        for name, text in args.options
    }
    _output_result(
        all_jobs()[args.job](build_session(), args.data_dir, **options), args
    )


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement over a store's tables and the analytical views."""
    store = Store(build_session(), args.data_dir)
    for table in filter(store.has, tables.TABLES_BY_NAME.values()):
        store.read(table).createOrReplaceTempView(table.name)
    if store.has(tables.EVENTS) or store.has(tables.FACTS):
        views.register_views(read_events(store.spark, args.data_dir))
    _output_result(store.spark.sql(args.statement), args)


def _load(args: argparse.Namespace) -> None:
    """Load the days that a store lacks."""
    store = Store(build_session(), args.store, args.history)
    if args.format in PAGE_FORMATS and not args.dry_run:
        pages.quarantine_unreadable_pages(_read_pages(store.spark.read, args), store)
    report = load_days(
        store,
        _read_envelopes(store.spark.read, args),
        args.run_date,
        args.days,
        max_per_day=args.max,
        force=args.force,
        dry_run=args.dry_run,
        layout=LAYOUTS[args.layout],
    )
    if args.dry_run:
        report.preview.orderBy("fetch_date").show(args.days + 1)
    else:
        print(
            f"{len(report.pending_days)} days loaded, {len(report.skipped_days)} skipped: {report.counters}"
        )
        if Store(store.spark, args.store).has(LAYOUTS[args.layout].events):
            events, services = store_totals(
                read_events(store.spark, args.store)
            ).first()
            print(f"The store holds {events:,} events of {services} services")


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    start, source = STREAMS[args.job]
    store = Store(build_session(), args.store, args.history)
    reader = file_stream_reader(store.spark, args.max_files)
    if source is tables.ENVELOPES:
        arrivals = _read_envelopes(reader, args)
    else:
        arrivals = reader.schema(source.schema).parquet(args.input)
    start(arrivals, store, interval=args.interval).awaitTermination()


def _compact(args: argparse.Namespace) -> None:
    """Copy a store's current rows to a new store, in few and large files."""
    Store(build_session(), args.store).copy_to(
        args.new_store, list(tables.TABLES_BY_NAME.values())
    )


def _read_envelopes(reader: pages.Reader, args: argparse.Namespace) -> DataFrame:
    if args.format == "envelopes":
        return reader.schema(tables.ENVELOPES.schema).parquet(args.input)
    if args.format == "lines":
        return pages.read_envelope_lines(reader, args.input, args.payload_key)
    return pages.extract_envelopes(_read_pages(reader, args), args.payload_key)


def _read_pages(reader: pages.Reader, args: argparse.Namespace) -> DataFrame:
    if args.format == "page-files":
        return pages.read_page_files(reader, args.input)
    return reader.schema(tables.LOOKUP_PAGES.schema).parquet(args.input)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.order_by:
        result = result.orderBy(*args.order_by, ascending=not args.descending)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text}")
    return name, value


def _convert_option_value(text: str, option: inspect.Parameter | None) -> object:
    """A value as the type that its option declares. Lists, flags and undeclared options are JSON, or else text."""
    declared = option.annotation if option else None
    if isinstance(declared, UnionType):
        if text == "null":
            return None
        declared = declared.__args__[0]
    if declared in OPTION_PARSERS:
        return OPTION_PARSERS[declared](text)
    with suppress(ValueError):
        return json.loads(text)
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="auditloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        text = action.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(command=action)
        return subparser

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        help="sort the result by these columns",
    )
    output.add_argument(
        "--descending", action="store_true", help="sort from the greatest down"
    )
    output.add_argument("--rows", type=int, default=30, help="how many rows to show")

    command(_list)
    command(_describe).add_argument("job", choices=all_jobs(), metavar="job")

    run = command(_run, output)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="name=value",
        help="options of the job",
    )

    sql = command(_sql, output)
    sql.add_argument("data_dir")
    sql.add_argument("statement")

    def add_input_and_store(
        subparser: argparse.ArgumentParser, formats: Sequence[str]
    ) -> None:
        subparser.add_argument("input")
        subparser.add_argument("store")
        subparser.add_argument(
            "--format",
            choices=formats,
            default="envelopes",
            help="how raw input is written",
        )
        subparser.add_argument(
            "--payload-key",
            default=pages.PAYLOAD_KEY,
            help="the payload's key in pages and lines",
        )
        subparser.add_argument(
            "--history", help="a folder of existing tables that the store starts from"
        )

    load = command(_load)
    add_input_and_store(load, ENVELOPE_FORMATS + PAGE_FORMATS)
    load.add_argument("--layout", choices=LAYOUTS, default="flat")
    load.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    load.add_argument(
        "--days",
        type=int,
        default=1,
        help="how many days before the run date to load as well",
    )
    load.add_argument("--max", type=int, help="take at most this many envelopes a day")
    load.add_argument(
        "--force", action="store_true", help="empty the days and load them again"
    )
    load.add_argument(
        "--dry-run",
        action="store_true",
        help="report what would be loaded and write nothing",
    )

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    add_input_and_store(stream, ENVELOPE_FORMATS)
    stream.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )

    compact = command(_compact)
    compact.add_argument("store")
    compact.add_argument("new_store", help="a folder that does not exist yet")
    return parser
