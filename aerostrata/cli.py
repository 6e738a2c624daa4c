"""Build and query a medallion lakehouse of airline operations data."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from aerostrata.jobs import BATCH_JOBS, COMPACTED_TABLES, STATUS_REPORTS, STREAM_JOBS
from aerostrata.plans import bronze, workflow
from aerostrata.plans.feeds import ALL_FEEDS
from aerostrata.session import build_session
from aerostrata.sources.compaction import compact
from aerostrata.sources.tables import Lakehouse
from aerostrata.streaming.runner import run_available_now, start_with_interval

_LAKEHOUSE_HELP = "the root folder of the lakehouse"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aerostrata").setLevel(logging.INFO)
    return options.command(options) or 0


def _list_jobs(_: argparse.Namespace) -> None:
    for command, jobs in (
        ("run", BATCH_JOBS),
        ("stream", STREAM_JOBS),
        ("status", STATUS_REPORTS),
    ):
        for name, job in jobs.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _ingest(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    bronze.ingest(lake, options.landing)
    if options.archive_lines:
        bronze.archive_lines(lake, options.landing)


def _refresh(options: argparse.Namespace) -> int:
    reconciliation = workflow.refresh(
        _open_lakehouse(options), options.landing, merge=options.merge
    )
    print(json.dumps(reconciliation.asDict()))
    return int(options.strict and not workflow.is_reconciled(reconciliation))


def _run_batch_job(options: argparse.Namespace) -> None:
    _write_or_show(
        BATCH_JOBS[options.job](build_session(options.master), options.location),
        options,
    )


def _run_stream_job(options: argparse.Namespace) -> None:
    writer = STREAM_JOBS[options.job](_open_lakehouse(options))
    if options.every:
        start_with_interval(writer, options.every).awaitTermination()
    else:
        run_available_now(writer)


def _compact(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    for feed in ALL_FEEDS:
        table = lake.table(feed.table)
        if table.exists() and not table.is_streamed():
            print(f"{table.name}: combined {len(bronze.compact(lake, feed))} loads")
    for table in map(lake.table, COMPACTED_TABLES):
        if table.exists():
            print(f"{table.name}: rewrote {len(compact(table))} partitions")


def _show_status(options: argparse.Namespace) -> None:
    _write_or_show(STATUS_REPORTS[options.report](_open_lakehouse(options)), options)


def _open_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(build_session(options.master), options.lakehouse)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.format(options.format).option("header", True).save(
            options.output
        )
    else:
        result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aerostrata", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_args = argparse.ArgumentParser(add_help=False)
    load_args.add_argument(
        "landing", help="the folder under which the feeds deliver JSON files"
    )
    load_args.add_argument("lakehouse", help=_LAKEHOUSE_HELP)

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    output_args.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    add_command("list", _list_jobs, "name and describe every job")

    ingest = add_command(
        "ingest", _ingest, "load new files into the bronze layer", load_args
    )
    ingest.add_argument(
        "--archive-lines",
        action="store_true",
        help="also keep their lines unparsed, for audits",
    )

    refresh = add_command(
        "refresh",
        _refresh,
        "load new files, then bring silver and gold up to date",
        load_args,
    )
    refresh.add_argument(
        "--merge",
        action="store_true",
        help="merge the new loads instead of rebuilding silver",
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="exit with status 1 if the layers don't reconcile",
    )

    run = add_command("run", _run_batch_job, "run a batch job or report", output_args)
    run.add_argument("job", choices=BATCH_JOBS, metavar="job")
    run.add_argument(
        "location",
        help="a lakehouse, or a folder of raw extracts named <table>.parquet",
    )

    stream = add_command(
        "stream", _run_stream_job, "keep a table current from the bronze layer"
    )
    stream.add_argument("job", choices=STREAM_JOBS, metavar="job")
    stream.add_argument("lakehouse", help=_LAKEHOUSE_HELP)
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute", instead of catching up',
    )

    compaction = add_command(
        "compact", _compact, "merge small files, while no other job writes"
    )
    compaction.add_argument("lakehouse", help=_LAKEHOUSE_HELP)

    status = add_command(
        "status", _show_status, "describe what a lakehouse holds", output_args
    )
    status.add_argument("report", choices=STATUS_REPORTS)
    status.add_argument("lakehouse", help=_LAKEHOUSE_HELP)
    return parser
