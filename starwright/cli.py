"""Command-line interface with one subcommand per job. Exits with 1 if a quality gate fails or an input is missing."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans import configured
from starwright.plans.history import job as history
from starwright.plans.star import (
    analysis,
    lake,
    repairs,
    rowstore,
    scheduled,
    stored,
    warehouse,
)
from starwright.plans.star.inputs import JsonPaths, read_catalog
from starwright.plans.star.tables import STAR
from starwright.plans.travel import deliveries, refresh
from starwright.plans.travel import warehouse as travel
from starwright.quality import checks, storage
from starwright.quality.gate import QualityError, enforce
from starwright.queries import QUERIES
from starwright.scratch import release_scratch
from starwright.session import build_session
from starwright.sinks import VersionedTable
from starwright.sinks.quarantine import set_aside
from starwright.sources.json_lines import read_json_paths
from starwright.sources.sas import read_sas
from starwright.streaming import dedup, facts, feeds, hourly, intake, spells, users

_log = logging.getLogger("starwright")

_EVENT_STREAMS = {
    "users": users.upsert_users,
    "events": dedup.store_unique_events,
    "hourly": hourly.count_hourly_activity,
    "spells": spells.track_spells,
}
_STAR_FOLDERS = ("song-data", "log-data", "output")

_AddJob = Callable[[str, Callable, Sequence[str]], argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        args.run(spark, args)
    except (QualityError, FileNotFoundError) as error:
        _log.error("%s", error)
        return 1
    finally:
        release_scratch()
    _log.info("%s finished", args.job)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starwright", description="Dimensional ETL jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    load_groups = (
        _add_star_jobs,
        _add_configured_job,
        _add_stream_jobs,
        _add_history_job,
        _add_travel_jobs,
    )
    for add_group in (*load_groups, _add_checks_and_queries):
        add_group(partial(_add_job, jobs))
    return parser


def _add_job(
    jobs, name: str, run: Callable, folders: Sequence[str]
) -> argparse.ArgumentParser:
    """Add a subcommand with a required path option per folder, using the docstring of ``run`` as its help text."""
    job = jobs.add_parser(name, help=run.__doc__, description=run.__doc__)
    job.set_defaults(run=run)
    for folder in folders:
        job.add_argument(f"--{folder}", required=True, metavar="PATH")
    return job


def _add_star_jobs(add_job: _AddJob) -> None:
    job = add_job("star-lake", _run_star_lake, _STAR_FOLDERS)
    job.add_argument(
        "--songs-by-artist",
        action="store_true",
        help="partition songs by artist as well as by year",
    )

    job = add_job("star-rowstore", _run_star_rowstore, _STAR_FOLDERS)
    job.add_argument("--database", default="star_rowstore")
    job.add_argument(
        "--reset", action="store_true", help="drop and create the tables first"
    )

    job = add_job("star-warehouse", _run_star_warehouse, _STAR_FOLDERS)
    job.add_argument("--database", default="star_warehouse")
    _add_paths_options(job)
    job.add_argument(
        "--reset", action="store_true", help="drop and create the tables first"
    )

    job = add_job("star-scheduled", _run_star_scheduled, _STAR_FOLDERS)
    job.add_argument("--database", default="star_scheduled")
    job.add_argument(
        "--execution-date",
        type=dt.date.fromisoformat,
        help="read only this day's month of the log",
    )
    job.add_argument(
        "--truncate",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="dimensions to empty and refill",
    )
    job.add_argument(
        "--checks",
        metavar="FILE",
        help="JSON list of further checks, each with name, sql and expected",
    )
    _add_paths_options(job)

    _add_star_option(add_job("star-analysis", _run_star_analysis, ("output",)))

    job = add_job("backfill", _run_backfill, ("log-data", "output"))
    job.add_argument("--execution-date", required=True, type=dt.date.fromisoformat)
    job.add_argument(
        "--load-run",
        required=True,
        type=int,
        help="the number with which the reloaded rows are marked",
    )


def _add_paths_options(job: argparse.ArgumentParser) -> None:
    for source in ("song", "log"):
        job.add_argument(
            f"--{source}-paths",
            metavar="FILE",
            help=f"JSON paths that feed the staged {source} columns",
        )


def _add_star_option(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--star",
        required=True,
        help="the database of a stored star, or the folder that its job wrote to",
    )


def _add_report_options(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--result",
        metavar="PATH",
        help="store the returned rows as Parquet instead of showing a few",
    )
    job.add_argument(
        "--gate",
        action="store_true",
        help="treat the result as a check's report, and fail if it does",
    )
    _add_failures_option(job)


def _add_failures_option(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--failures", metavar="PATH", help="where a failed gate keeps every failure"
    )


def _add_configured_job(add_job: _AddJob) -> None:
    job = add_job("load", _run_configured_load, ("definition", "output"))
    job.add_argument(
        "--source",
        required=True,
        action="append",
        type=_parse_setting,
        metavar="STAGING_TABLE=PATH",
    )
    job.add_argument("--database", required=True)
    job.add_argument(
        "--load-run",
        required=True,
        type=int,
        help="the run's number; a retry takes the same one",
    )


def _add_stream_jobs(add_job: _AddJob) -> None:
    add_job("stream-facts", _run_stream_facts, _STAR_FOLDERS)
    add_job("stream-intake", _run_stream_intake, ("log-data", "output"))
    add_job("stream", _run_stream, ("log-data", "output")).add_argument(
        "table", choices=_EVENT_STREAMS
    )


def _add_history_job(add_job: _AddJob) -> None:
    job = add_job("history", _run_history, ("event-data", "output"))
    job.add_argument(
        "--session-item", required=True, nargs=2, type=int, metavar=("SESSION", "ITEM")
    )
    job.add_argument(
        "--user-session", required=True, nargs=2, type=int, metavar=("USER", "SESSION")
    )
    job.add_argument("--song", required=True)
    job.add_argument("--database", default="history")
    job.add_argument("--drop", action="store_true", help="drop the tables afterwards")


def _add_travel_jobs(add_job: _AddJob) -> None:
    job = add_job(
        "travel",
        _run_travel,
        ("arrivals", "airports", "temperatures", "demographics", "labels", "output"),
    )
    _add_travel_options(job)
    job.add_argument("--gate", action="store_true", help="fail if any check does")

    _add_travel_options(
        add_job("travel-refresh", _run_travel_refresh, ("delivery", "output"))
    )
    add_job("merge-arrivals", _run_merge_arrivals, ("delivery", "output", "rejects"))


def _add_travel_options(job: argparse.ArgumentParser) -> None:
    job.add_argument("--arrivals-format", choices=("sas", "parquet"), default="sas")
    job.add_argument(
        "--optional",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="fact columns that may be null",
    )
    job.add_argument(
        "--multiline-csv",
        action="store_true",
        help="allow line ends inside quoted fields",
    )


def _add_checks_and_queries(add_job: _AddJob) -> None:
    job = add_job("check-storage", _run_check_storage, ("root",))
    job.add_argument(
        "--output", metavar="PATH", help="where to list the files that hold no row"
    )
    job.add_argument(
        "--depth",
        type=int,
        default=2,
        help="how many levels below the root the tables lie",
    )
    _add_failures_option(job)

    job = add_job("check-star", _run_check_star, ())
    _add_star_option(job)
    _add_report_options(job)

    _add_report_options(add_job("rejects", _run_rejects_report, ("output",)))

    job = add_job("query", _run_query, ("data-dir",))
    job.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of the queries below"
    )
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in sorted(QUERIES.items())
    )
    job.add_argument(
        "--output",
        metavar="PATH",
        help="where a query that builds tables or a model keeps them",
    )
    _add_report_options(job)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run_star_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the song-play star schema as partitioned Parquet tables."""
    lake.run(spark, args.song_data, args.log_data, args.output, args.songs_by_artist)


def _run_star_rowstore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch into a star schema with unique keys and one fact row per play."""
    rowstore.run(
        spark, args.song_data, args.log_data, args.output, args.database, args.reset
    )


def _run_star_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bulk-load a batch into staging and add its fully identified plays to the star schema."""
    if args.reset:
        warehouse.reset(spark, args.output, args.database)
    warehouse.load(
        spark,
        args.song_data,
        args.log_data,
        args.output,
        args.database,
        _load_json_paths(spark, args),
    )


def _run_star_scheduled(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new log files into the star schema and enforce the quality gate. Safe to retry."""
    folders = (args.song_data, args.log_data, args.output)
    json_paths = _load_json_paths(spark, args)
    custom_checks = checks.read_expectations(spark, args.checks) if args.checks else ()
    scheduled.run(
        spark,
        *folders,
        args.database,
        args.execution_date,
        args.truncate,
        custom_checks,
        json_paths,
    )


def _load_json_paths(spark: SparkSession, args: argparse.Namespace) -> JsonPaths:
    files = {"songs": args.song_paths, "events": args.log_paths}
    return JsonPaths(
        **{
            source: read_json_paths(spark, file)
            for source, file in files.items()
            if file
        }
    )


def _run_star_analysis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join a stored star schema's fact table and four dimensions into one denormalized table for analysis."""
    analysis.run(spark, args.star, args.output)


def _run_configured_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a load defined in a JSON file: stage sources, populate tables from SQL and enforce checks. Safe to retry."""
    definition = configured.read_definition(spark, args.definition)
    configured.run(
        spark, definition, dict(args.source), args.output, args.database, args.load_run
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill plays from one month's log folder, leaving other months untouched."""
    table = VersionedTable.under(spark, repairs.PLAYS_BY_PERIOD, args.output)
    repairs.backfill_month(
        table,
        args.log_data,
        args.execution_date,
        args.load_run,
        f"{args.output}/rejected",
    )


def _run_stream_facts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append plays from new log files to the fact table."""
    catalog, rejected = read_catalog(spark, args.song_data)
    set_aside(rejected, f"{args.output}/rejected/song_lines")
    facts.load_facts(_read_log_stream(spark, args), catalog, f"{args.output}/songplays")


def _read_log_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if skipped_count := feeds.report_skipped_files(
        spark, args.log_data, f"{args.output}/rejected"
    ).count():
        _log.warning(
            "%d files are not named as JSON; see %s/rejected/skipped_files",
            skipped_count,
            args.output,
        )
    return feeds.read_log_stream(spark, args.log_data)


def _run_stream_intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate new log files, quarantine invalid lines and report on each file."""
    intake.take_in_lines(_read_log_stream(spark, args), args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the current users, deduplicated events, hourly counts or listening spells."""
    _EVENT_STREAMS[args.table](
        _read_log_stream(spark, args), f"{args.output}/{args.table}"
    )


def _run_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consolidate daily CSV exports, load the keyed tables and write the results of three lookups."""
    lookup_params = history.LookupParams(
        tuple(args.session_item), tuple(args.user_session), args.song
    )
    results = history.run(
        spark, args.event_data, args.output, lookup_params, args.database, args.drop
    )
    results.write.parquet(f"{args.output}/answers", "overwrite")
    results.show(truncate=False)


def _run_travel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the 17 travel warehouse tables and run their quality checks."""
    folders = (
        args.arrivals,
        args.airports,
        args.temperatures,
        args.demographics,
        args.labels,
    )
    sources = travel.Sources(*folders, args.arrivals_format, args.multiline_csv)
    reports = travel.run(spark, sources, args.output, args.optional)
    reports["tables"].show(truncate=False)
    if args.gate:
        enforce(reports, f"{args.output}/_quality/failures")


def _run_travel_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new arrivals and temperatures from a delivery into the travel warehouse. Safe to retry."""
    report = deliveries.run(
        spark,
        args.delivery,
        args.output,
        args.arrivals_format,
        args.multiline_csv,
        args.optional,
    )
    report.show(truncate=False)


def _run_merge_arrivals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of SAS files into current arrivals, keeping each record's version from the last file by name."""
    records = read_sas(spark, args.delivery).withColumn(
        "file_path", F.substring_index("source_file", "/", -1)
    )
    refresh.merge_delivery(
        VersionedTable.under(spark, refresh.CURRENT_ARRIVALS, args.output),
        records,
        args.rejects,
    )


def _run_check_storage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if any table under the root has no data files, or has a data file with no rows."""
    tables = storage.find_tables(spark, args.root, args.depth)
    enforce(
        {"files": storage.file_report(spark, args.root, tables, args.output)},
        args.failures,
    )


def _run_check_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the keys, foreign keys, required columns and column widths of a stored star schema."""
    _emit_report(
        "constraints",
        checks.constraint_report(stored.read_star(spark, args.star), STAR),
        args,
    )


def _run_rejects_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the quarantined lines in an output folder by file and rejection reason."""
    _emit_report(
        "rejects",
        stored.count_rejects_by_file(stored.read_rejected_lines(spark, args.output)),
        args,
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, check, model or single load over the raw zone."""
    query = QUERIES[args.name]
    if args.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} builds no table; use --result to store its rows")
    result = (
        query(spark, args.data_dir, output=args.output)
        if args.output
        else query(spark, args.data_dir)
    )
    _emit_report(args.name, result, args)


def _emit_report(name: str, df: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        df.write.parquet(args.result, "overwrite")
        df = df.sparkSession.read.schema(df.schema).parquet(args.result)
    else:
        df.show(truncate=False)
    if args.gate:
        enforce({name: df}, args.failures)
