"""The command line: export, load, build, stream and analyse the breed catalogue."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studbook.catalogue import DEFAULT_DATASET
from studbook.ingest.extract import FORMATS, extract
from studbook.ingest.load import LoadReport, load_files, load_responses
from studbook.jobs import discover_jobs
from studbook.plans.build import BuildError, BuildReport, build_warehouse
from studbook.plans.models import MODELS
from studbook.plans.refresh import refresh
from studbook.reports import published
from studbook.session import build_session
from studbook.sources.exports import export_csv, export_json
from studbook.sources.load_folders import stored_loads
from studbook.sources.raw_table import RawTable, read_history
from studbook.sources.tables import HISTORY_SCHEMA, RESPONSE_SCHEMA
from studbook.sources.warehouse import DEVELOPMENT, PRODUCTION, Warehouse
from studbook.streaming import monitors
from studbook.streaming.stream import FILES_PER_BATCH, read_parquet_stream
from studbook.streaming.warehouse import continuous_load, current_state, gold_refresh

STREAMS = {
    "load": (continuous_load, RESPONSE_SCHEMA),
    "fetch-health": (monitors.fetch_health, RESPONSE_SCHEMA),
    "current-state": (current_state, HISTORY_SCHEMA),
    "gold": (gold_refresh, HISTORY_SCHEMA),
    "load-quality": (monitors.load_quality, HISTORY_SCHEMA),
    "name-alerts": (monitors.duplicate_name_alerts, HISTORY_SCHEMA),
}


def _get_raw_table(spark: SparkSession, args: argparse.Namespace) -> RawTable:
    return RawTable(spark, args.destination, args.dataset)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.destination, args.target, args.dataset)


def _print_rejections(rejection_counts: dict[str, int]) -> None:
    for reason, num_fetches in rejection_counts.items():
        print(f"{num_fetches} fetches rejected: {reason}")


def _print_load(report: LoadReport) -> None:
    for load_id, num_rows in report.appended_rows.items():
        print(f"load {load_id}: {num_rows} rows appended")
    _print_rejections(report.rejected_fetches)


def _print_build(report: BuildReport) -> None:
    for model in MODELS:
        num_rows = report.num_rows(model)
        print(
            f"{model}: {report.status(model)}"
            + ("" if num_rows is None else f", {num_rows} rows")
        )
    statuses = [test.status for test in report.tests]
    print(
        "data tests:",
        ", ".join(f"{statuses.count(s)} {s}" for s in ("pass", "warn", "error")),
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the records of landed responses as JSON or CSV."""
    export = extract(spark.read.parquet(args.responses), args.output, args.format)
    print(
        f"{export.num_records} records written to {export.folder} as {export.file_format}"
    )
    _print_rejections(export.rejected_fetches)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a raw table from an existing history, such as a compacted one."""
    if stored_loads(spark, args.history):
        history_df = read_history(spark, args.history)
    else:
        history_df = spark.read.parquet(args.history, mergeSchema=True)
    imported_df = _get_raw_table(spark, args).import_history(history_df)
    print(f"{imported_df.count()} rows imported")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append landed responses to the raw table."""
    _print_load(
        load_responses(spark.read.parquet(args.responses), _get_raw_table(spark, args))
    )


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append saved JSON responses to the raw table, with all their fields, under one load id."""
    report = load_files(args.path, _get_raw_table(spark, args), args.load_id)
    print(
        f"load {args.load_id}: {report.appended_rows} new rows in {report.loaded_files} files"
    )
    if report.malformed_files:
        raise SystemExit(
            "\n".join(f"Malformed: {file}" for file in report.malformed_files)
        )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and test all models from the raw table."""
    raw_table = _get_raw_table(spark, args)
    if not raw_table.exists():
        raise SystemExit(f"There is no raw table at {raw_table.path}")
    warehouse = _get_warehouse(spark, args)
    source = raw_table.register()
    _print_build(
        build_warehouse(
            warehouse, source, args.blocking, load_folders=raw_table.num_loads()
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """The daily job: load, then build."""
    responses_df = spark.read.parquet(args.responses)
    raw_table = _get_raw_table(spark, args)
    warehouse = _get_warehouse(spark, args)
    load_report, build_report = refresh(
        responses_df, raw_table, warehouse, args.blocking, args.incremental
    )
    _print_load(load_report)
    _print_build(build_report)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables current from the files that arrive in a folder."""
    job, schema = STREAMS[args.name]
    stream_df = read_parquet_stream(spark, args.source, schema, args.files_per_batch)
    job(stream_df, args.destination).start(args.every).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    job = discover_jobs()[args.job]
    if args.destination and "destination" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} stores nothing, so it takes no destination")
    _output_result(job(spark, args.data_dir, *filter(None, [args.destination])), args)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the published gold tables, without reading the history."""
    warehouse = _get_warehouse(spark, args)
    try:
        report_df = (
            published.report(warehouse, args.name)
            if args.name
            else published.standard_report_metrics(warehouse)
        )
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from None
    _output_result(report_df, args)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if not args.output:
        result_df.show(args.rows, truncate=60)
    elif args.output.lower().endswith(".json"):
        print(f"written to {export_json(result_df, args.output)}")
    elif args.output.lower().endswith(".csv"):
        print(f"written to {export_csv(result_df, args.output)}")
    else:
        result_df.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, **options) -> argparse.ArgumentParser:
        summary = handler.__doc__
        sub = subparsers.add_parser(name, help=summary, description=summary, **options)
        sub.set_defaults(handler=handler)
        return sub

    def add_responses_arg(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("responses", help="Parquet table of landed responses")
        return sub

    def add_raw_table_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("--destination", required=True, help="folder of the warehouse")
        sub.add_argument(
            "--dataset", default=DEFAULT_DATASET, help="default: %(default)s"
        )
        return sub

    def add_build_args(sub: argparse.ArgumentParser, default_target: str) -> None:
        sub.add_argument(
            "--target", default=default_target, help="default: %(default)s"
        )
        blocking_help = "stop at a layer whose tests give an error (the default)"
        sub.add_argument(
            "--blocking",
            action=argparse.BooleanOptionalAction,
            default=True,
            help=blocking_help,
        )

    def add_output_args(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--output", help="folder to write: Parquet, or by a .json or .csv suffix"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )

    sub = add_responses_arg(add_command("extract", _extract))
    sub.add_argument(
        "-o", "--output", default="breeds.json", help="default: %(default)s"
    )
    sub.add_argument(
        "-f", "--format", choices=FORMATS, help="default: by the output's suffix"
    )

    add_raw_table_args(add_command("import", _import)).add_argument(
        "history", help="Parquet table"
    )
    add_raw_table_args(add_responses_arg(add_command("load", _load)))
    add_build_args(add_raw_table_args(add_command("build", _build)), DEVELOPMENT)

    sub = add_raw_table_args(add_responses_arg(add_command("refresh", _refresh)))
    add_build_args(sub, PRODUCTION)
    sub.add_argument(
        "--incremental", action="store_true", help="collapse only the new loads"
    )

    sub = add_raw_table_args(add_command("append", _append))
    sub.add_argument(
        "path", help="JSON file that holds one response, or a folder of them"
    )
    sub.add_argument("--load-id", required=True, help="greater text means newer")

    sub = add_command("stream", _stream)
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument("source", help="folder in which Parquet files arrive")
    sub.add_argument(
        "--destination", required=True, help="folder for the tables and checkpoint"
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    sub.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    jobs = discover_jobs()
    jobs_help = "jobs:\n" + "\n".join(
        f"  {name:30}{job.__doc__}" for name, job in jobs.items()
    )
    sub = add_command(
        "run", _run, epilog=jobs_help, formatter_class=argparse.RawTextHelpFormatter
    )
    sub.add_argument("job", choices=jobs, metavar="job")
    sub.add_argument(
        "data_dir", help="folder with breed_history.parquet and the other inputs"
    )
    sub.add_argument(
        "--destination", help="folder for the tables that the job itself stores"
    )
    add_output_args(sub)

    sub = add_raw_table_args(add_command("report", _report))
    sub.add_argument(
        "name", nargs="?", choices=published.REPORTS, help="default: the usual five"
    )
    sub.add_argument("--target", default=PRODUCTION, help="default: %(default)s")
    add_output_args(sub)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if data tests stopped a build."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.handler(build_session(), args)
    except BuildError as exc:
        _print_build(exc.report)
        print(exc, file=sys.stderr)
        return 1
    return 0
