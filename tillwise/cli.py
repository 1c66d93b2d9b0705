"""Run the shop's analytics jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from tillwise.directory import BATCH_JOBS, STREAM_JOBS
from tillwise.session import build_session
from tillwise.sources.csv_files import CsvExport, ExportError, read_strict_csv
from tillwise.sources.namespace import Namespace
from tillwise.sources.schemas import ALL_TABLES, SchemaError, get_schema
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables, register_tables
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.base import read_inbox
from tillwise.streaming.ingest import ingest_delivery, start_ingest_streams
from tillwise.streaming.receipts import (
    IncompleteDeliveryError,
    build_file_receipts,
    read_manifest,
    reconcile,
    require_complete,
)
from tillwise.warehouse.merges import with_partition_column

_DEFAULT_SHOW_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if getattr(arguments, "save", None) and not arguments.out:
        parser.error("--save and --export need --out")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        SchemaError,
        ExportError,
        IncompleteDeliveryError,
        FileNotFoundError,
    ) as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    job_subparsers = add_command("run", _run_job).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in BATCH_JOBS.items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument(
            "--data",
            required=True,
            help="folder of the input tables, or catalog:<namespace>",
        )
        job_parser.add_argument(
            "--out",
            help="warehouse folder or catalog:<namespace>; without it, nothing stored is kept",
        )
        _add_result_options(job_parser)
        for option in _get_job_parameters(job):
            option_type = next(iter(get_args(option.annotation)), option.annotation)
            flag = f"--{option.name.replace('_', '-')}"
            job_parser.add_argument(
                flag,
                type=option_type,
                default=option.default,
                help="default: %(default)s",
            )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS, metavar="JOB")
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of Parquet files per streamed table",
    )
    stream_parser.add_argument(
        "--out",
        required=True,
        help="warehouse folder for the job's tables and progress",
    )
    stream_parser.add_argument(
        "--data", help="folder of the static tables, if not the warehouse folder"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every so often, such as '5 minutes'"
    )
    _add_result_options(stream_parser)

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of CSV files per raw table",
    )
    ingest_parser.add_argument("--out", required=True, help="warehouse folder")
    mode_group = ingest_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        help="keep running, and look for new files every so often, such as '5 minutes'",
    )
    mode_group.add_argument(
        "--manifest",
        help="the sender's CSV list of files; fail unless all have landed in full",
    )

    load_parser = add_command("load-csv", _load_csv)
    load_parser.add_argument("table", choices=ALL_TABLES, metavar="TABLE")
    load_parser.add_argument(
        "--file", required=True, help="a CSV file or a folder of them"
    )
    load_parser.add_argument("--out", required=True, help="warehouse folder")

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--data",
        required=True,
        action="append",
        help="folder of input or stored tables; repeatable",
    )
    sql_parser.add_argument(
        "--rows", type=int, default=_DEFAULT_SHOW_ROWS, help="how many rows to show"
    )

    register_parser = add_command("register", _register_tables)
    register_parser.add_argument("--data", required=True, help="folder of the tables")
    register_parser.add_argument(
        "--namespace",
        required=True,
        help="namespace of the session's catalog; made if missing",
    )

    verify_parser = add_command("verify-export", _verify_export)
    verify_parser.add_argument("folder", help="an export's folder, or a copy of it")
    return parser


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=_DEFAULT_SHOW_ROWS, help="how many rows to show"
    )
    format_group = parser.add_mutually_exclusive_group()
    for flag, get_target, subdir in (
        ("--save", Warehouse.report, "reports"),
        ("--export", Warehouse.export, "exports"),
    ):
        help_text = f"publish the whole result in <out>/{subdir}"
        format_group.add_argument(
            flag, dest="save", action="store_const", const=get_target, help=help_text
        )


def _show_or_save_result(
    result_df: DataFrame, name: str, arguments: argparse.Namespace
) -> None:
    if arguments.save:
        print(
            arguments.save(Warehouse(result_df.sparkSession, arguments.out), name)
            .replace(result_df)
            .path
        )
    else:
        result_df.show(arguments.rows, truncate=False)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the input and output directories."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir", "out_dir")
    ]


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List all jobs with a one-line description of each."""
    for command, jobs in (("run", BATCH_JOBS), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a batch job and show the first rows or publish the full result."""
    spark = build_session()
    job = BATCH_JOBS[arguments.job]
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_parameters(job)
    }
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = arguments.out
    _show_or_save_result(
        job(spark, arguments.data, **options), arguments.job, arguments
    )


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job to update its output table."""
    spark = build_session()
    job_class = STREAM_JOBS[arguments.job]
    tables = Tables(spark, arguments.data or arguments.out)
    job = job_class(
        Warehouse(spark, arguments.out), *(tables[name] for name in job_class.static)
    )
    input_streams = [
        read_inbox(spark, f"{arguments.inbox}/{name}", name, arguments.files_per_batch)
        for name in job.streamed
    ]
    job.start(*input_streams, every=arguments.every).awaitTermination()
    _show_or_save_result(job.result(), f"stream_{arguments.job}", arguments)


def _ingest(arguments: argparse.Namespace) -> None:
    """Ingest delivered CSV files into typed tables and report quarantined record counts."""
    spark = build_session()
    if arguments.every:
        start_ingest_streams(spark, arguments.inbox, arguments.out, arguments.every)
        spark.streams.awaitAnyTermination()
        return
    records_df = ingest_delivery(spark, arguments.inbox, arguments.out)
    records_df.groupBy("source", "quarantined").count().orderBy(
        "source", "quarantined"
    ).show()
    if arguments.manifest:
        receipts_df = build_file_receipts(
            spark, f"{Warehouse(spark, arguments.out).folder}/landed"
        )
        reconciliation_df = materialize(
            reconcile(receipts_df, read_manifest(spark, arguments.manifest))
        )
        reconciliation_df.orderBy("source", "file").show(
            _DEFAULT_SHOW_ROWS, truncate=False
        )
        require_complete(reconciliation_df)


def _load_csv(arguments: argparse.Namespace) -> None:
    """Overwrite a table from CSV files, failing on an invalid header or a malformed number."""
    spark = build_session()
    df = read_strict_csv(spark, arguments.file, get_schema(arguments.table))
    table = Warehouse(spark, arguments.out).table(arguments.table)
    table.replace(with_partition_column(df, arguments.table))


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query against the tables and show the first rows."""
    spark = build_session()
    for data_dir in arguments.data:
        tables, warehouse_dfs = (
            Tables(spark, data_dir),
            Warehouse(spark, data_dir).contents(),
        )
        input_dfs = {name: tables[name] for name in ALL_TABLES if name in tables}
        for name, df in (warehouse_dfs | input_dfs).items():
            df.createOrReplaceTempView(name)
    spark.sql(arguments.query).show(arguments.rows, truncate=False)


def _register_tables(arguments: argparse.Namespace) -> None:
    """Register a directory's tables in the catalog for use from SQL or with --data catalog:<namespace>."""
    namespace = Namespace(build_session(), arguments.namespace).create()
    tables = Tables(namespace.spark, arguments.data)
    register_tables(
        arguments.data, (name for name in ALL_TABLES if name in tables), namespace
    )


def _verify_export(arguments: argparse.Namespace) -> None:
    """Verify that an export's files still match their published control totals."""
    parent, _, name = arguments.folder.rstrip("/").rpartition("/")
    print(CsvExport(build_session(), parent or ".", name).verify())
