"""Run publishing jobs, ingestion steps, streaming jobs, named queries and SQL on outbreak data."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from epitally.catalog import named_queries
from epitally.ingest import commands as loading
from epitally.ingest.deliveries import ingest_deliveries
from epitally.ingest.validation import validate_snapshots
from epitally.jobs import (
    global_trend,
    infection,
    line_totals,
    mortality,
    panel_layout,
    profile_join,
    publish_all,
    recovery,
    sql_reports,
    staging,
    state_drilldown,
)
from epitally.jobs.output import JobOutput
from epitally.models import commands as models
from epitally.session import build_session
from epitally.sketches import commands as sketches
from epitally.sources import schemas
from epitally.sources.csv_files import BrokenRecordError, read_as_text, read_inferred
from epitally.sources.inputs import MissingInputError, is_parquet, open_table
from epitally.sources.parquet import read_dataset
from epitally.sources.views import run_sql
from epitally.streaming.alerts import SilenceAlerts, SpikeAlerts
from epitally.streaming.boards import ContinentWindows, GlobalFatalityBoard, StateBoard
from epitally.streaming.feeds import watch_table, watch_text
from epitally.streaming.intake import ReportIngest, SnapshotUpsert
from epitally.streaming.matching import RevisionMatch

JOBS = {
    "publish-all": publish_all.run,
    "staging": staging.run,
    "mortality": mortality.run,
    "infection": infection.run,
    "recovery": recovery.run,
    "global-trend": global_trend.run,
    "state-drilldown": state_drilldown.run,
    "line-totals": line_totals.run,
    "sql-reports": sql_reports.run,
    "panel-layout": panel_layout.run,
    "profile-join": profile_join.run,
    "validate-snapshots": validate_snapshots,
    "ingest-deliveries": ingest_deliveries,
    "upsert-country-reports": loading.upsert_country_reports,
    "load-county-reports": loading.load_county_reports,
    "merge-county-revisions": loading.merge_county_revisions,
    "refresh-county-dates": loading.refresh_county_dates,
    "publish-figures": loading.publish_figures,
    "refresh-figures": loading.refresh_figures,
    "train-case-forecast": models.train_case_forecast,
    "train-surge-warning": models.train_surge_warning,
    "forecast-coming-week": models.forecast_coming_week,
    "cluster-curves": models.cluster_curves,
    "summarize-counties": sketches.summarize_counties,
    "count-affected-counties": sketches.count_affected_counties,
}

STREAMS = {
    "snapshot-upsert": SnapshotUpsert,
    "report-ingest": ReportIngest,
    "global-fatality": GlobalFatalityBoard,
    "continent-windows": ContinentWindows,
    "state-board": StateBoard,
    "spike-alerts": SpikeAlerts,
    "silence-alerts": SilenceAlerts,
    "revision-match": RevisionMatch,
}


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} isn't of the form NAME=VALUE")
    return name, value


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after the session: required paths and optional mappings."""
    return list(inspect.signature(job).parameters.values())[1:]


def _run_job(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    job = JOBS[given.name]
    kwargs = {
        parameter.name: getattr(given, parameter.name)
        for parameter in _job_parameters(job)
    }
    output = job(
        spark, **{k: v if isinstance(v, str) else dict(v) for k, v in kwargs.items()}
    )
    if not isinstance(output, JobOutput):
        return output
    for name, report_df in output.reports.items():
        print(name)
        report_df.show(given.rows, truncate=False)
    return output.result


def _run_stream(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a streaming job, reading snapshots from CSV files and all other inputs from Parquet."""
    job_class = STREAMS[given.name]
    static_dfs = []
    if job_class is ContinentWindows:
        static_dfs.append(
            open_table(spark, given.country_profile, schemas.COUNTRY_PROFILE)
        )
    job = job_class(spark, given.location, *static_dfs)
    streams = [
        (
            watch_text(spark, getattr(given, table.name))
            if table is schemas.SNAPSHOT_LINES
            else watch_table(spark, getattr(given, table.name), table)
        )
        for table in job.inputs
    ]
    if given.every:
        job.start(*streams, processingTime=given.every).awaitTermination()
    else:
        job.catch_up(*streams)
    return job.result()


def _run_query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return named_queries()[given.name](spark, given.data)


def _run_sql(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    tables_by_name = {table.name: table for table in schemas.TABLES}

    def load_view(name: str, path: str) -> DataFrame:
        if name in tables_by_name:
            return open_table(spark, path, tables_by_name[name])
        reader = read_dataset if is_parquet(spark, path) else read_inferred
        return reader(spark, path)

    return run_sql(
        spark,
        {name: load_view(name, path) for name, path in given.view},
        given.statement,
    )


def _run_preview(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return read_as_text(spark, given.location, multiLine=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--rows", type=int, default=30, help="rows to print (default: 30)"
    )
    common.add_argument(
        "--output", help="also write the result to this new Parquet dataset"
    )
    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_group(name: str, help_text: str, handler: Callable) -> Callable:
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(run=handler)
        group_subparsers = command.add_subparsers(
            dest="name", required=True, metavar="NAME"
        )
        return lambda subcommand, doc_source: group_subparsers.add_parser(
            subcommand,
            help=_get_doc_summary(doc_source).replace("%", "%%"),
            description=inspect.getdoc(doc_source),
            parents=[common],
        )

    add_job = add_group(
        "job", "publish datasets, load a batch, or fit or apply a model", _run_job
    )
    for name, job in JOBS.items():
        command = add_job(name, job)
        for parameter in _job_parameters(job):
            if parameter.default is parameter.empty:
                command.add_argument(_to_cli_flag(parameter.name), required=True)
            else:
                command.add_argument(
                    _to_cli_flag(parameter.name),
                    type=_parse_key_value,
                    nargs="+",
                    default=[],
                    metavar="NAME=VALUE",
                )

    add_stream = add_group(
        "stream", "run a stream job on the files in its inboxes", _run_stream
    )
    for name, job_class in STREAMS.items():
        command = add_stream(name, job_class)
        for table in job_class.inputs:
            command.add_argument(
                _to_cli_flag(table.name), required=True, metavar="INBOX"
            )
        if job_class is ContinentWindows:
            command.add_argument("--country-profile", required=True)
        command.add_argument(
            "--location", required=True, help="folder for state and results"
        )
        command.add_argument(
            "--every", help="keep running with this interval, such as '1 minute'"
        )

    add_query = add_group(
        "query", "run a named query on a folder of Parquet tables", _run_query
    )
    for name, query in named_queries().items():
        add_query(name, query).add_argument("--data", required=True)

    sql = subparsers.add_parser(
        "sql", help="answer SQL over CSV or Parquet files", parents=[common]
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--view",
        type=_parse_key_value,
        action="append",
        required=True,
        metavar="NAME=LOCATION",
    )
    sql.set_defaults(run=_run_sql)

    preview = subparsers.add_parser(
        "preview", help="print CSV files as delivered", parents=[common]
    )
    preview.add_argument("location")
    preview.set_defaults(run=_run_preview)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("epitally.models").setLevel(logging.INFO)
    try:
        result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        MissingInputError,
        BrokenRecordError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.output:
        result_df.write.parquet(args.output)
        result_df = read_dataset(result_df.sparkSession, args.output)
    result_df.show(args.rows, truncate=False)
