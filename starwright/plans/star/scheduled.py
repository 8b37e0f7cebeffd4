"""Scheduled incremental load: stage the inputs, append facts, load dimensions and run data quality checks.

Any scheduler can run the job and retry it after a failure. A ledger table tracks the loaded log files. Each run
parses only new files, writes their plays to its own partition and updates the ledger last. Retries are idempotent
because they overwrite that partition. Log files must be immutable once delivered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import filesystem
from starwright.concurrency import run_concurrently
from starwright.functions.times import WeekdayStyle
from starwright.operators.joins import skew_join
from starwright.operators.loads import LoadMode, insert_new, load_dimension
from starwright.operators.reshape import filter_not_null
from starwright.plans.star import dimensions, facts
from starwright.plans.star.inputs import (
    STAGING_EVENTS,
    STAGING_SONGS,
    Delivery,
    JsonPaths,
    period_of,
    stage_inputs,
)
from starwright.plans.star.tables import (
    ARTISTS,
    HASHED_SONGPLAYS,
    SONGS,
    TEXT_WEEKDAY_TIME,
    USERS,
)
from starwright.quality.checks import Expectation, expectation_report
from starwright.quality.gate import enforce
from starwright.scratch import materialize
from starwright.sinks import Namespace, VersionedTable
from starwright.sinks.layout import partition_values
from starwright.sources.files import with_scan_row_index
from starwright.sources.literals import literal_table
from starwright.specs import TableSpec

SONGPLAYS = replace(
    HASHED_SONGPLAYS,
    columns={
        **HASHED_SONGPLAYS.columns,
        "load_id": "int",
        "year": "int",
        "month": "int",
    },
    partition_by=("load_id", "year", "month"),
    gather_by_day="start_time",
)
TIME = replace(TEXT_WEEKDAY_TIME, partition_by=("year", "month"), gather=False)
LEDGER = TableSpec(
    "loaded_files", {"file_path": "string", "load_id": "int"}, key=("file_path",)
)
STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
TABLES = (STAGING_EVENTS, STAGING_SONGS, *STAR)

NO_NULL_IDS = (
    Expectation("users_null_id", "SELECT count_if(user_id IS NULL) FROM users", 0),
    Expectation("songs_null_id", "SELECT count_if(song_id IS NULL) FROM songs", 0),
)


def run(
    spark: SparkSession,
    song_data: str,
    log_data: str,
    output: str,
    database: str = "star_scheduled",
    execution_date: dt.date | None = None,
    truncate: Collection[str] = (),
    checks: Sequence[Expectation] = (),
    paths: JsonPaths = JsonPaths(),
) -> dict[str, DataFrame]:
    """Load new log files, optionally only for the month of ``execution_date``, and return the star schema tables.

    Dimensions named in ``truncate`` are truncated and reloaded; the others only have new rows appended. Truncating
    ``users`` restages previously loaded log files. If the month has no folder yet, no plays are added and ``users``
    is unchanged. Unreadable lines and files are quarantined under ``output/rejected``.

    Raises ``QualityError`` if users or songs contain a null id after the load, or if any of ``checks`` fails.
    Their SQL can reference the five tables by name. All failures are written under ``output/failures``.
    """
    if unknown := set(truncate) - {USERS.name, SONGS.name, ARTISTS.name}:
        raise ValueError(
            f"only users, songs and artists can be truncated, not {', '.join(sorted(unknown))}"
        )
    if not filesystem.path_exists(spark, log_data):
        raise FileNotFoundError(f"there is no log at {log_data}")
    subfolder = f"{period_of(execution_date)}/" if execution_date else ""
    if filesystem.path_exists(spark, f"{log_data}/{subfolder}"):
        log = _prefix_file_paths(
            Delivery.at(spark, f"{log_data}/{subfolder}"), subfolder
        )
    else:
        log, truncate = None, set(truncate) - {USERS.name}

    namespace = Namespace(spark, database, output)
    ledger = VersionedTable.under(spark, LEDGER, output)
    load_id = max(ledger.last_batch(), 0) + 1
    new_logs, _ = run_concurrently(
        spark,
        [partial(_filter_new_files, log, ledger), partial(namespace.create, TABLES)],
    )
    logs_to_stage = (
        new_logs._replace(lines=log.lines) if USERS.name in truncate else new_logs
    )
    inputs = stage_inputs(
        namespace, Delivery.at(spark, song_data), logs_to_stage, paths
    )
    catalog = inputs.songs.accepted
    events = inputs.events.accepted
    new_events = (
        _filter_by_files(events, new_logs.files) if USERS.name in truncate else events
    )

    def load(spec: TableSpec, df: DataFrame) -> None:
        load_dimension(
            namespace.table(spec),
            df,
            LoadMode.TRUNCATE if spec.name in truncate else LoadMode.APPEND_NEW,
        )

    run_concurrently(
        spark,
        [
            lambda: _write_plays_and_times(
                namespace,
                facts.build_hashed_plays(new_events, catalog, inputs.hits()),
                load_id,
            ),
            lambda: load(USERS, dimensions.distinct_users(events)),
            lambda: load(
                SONGS, dimensions.distinct_songs(filter_not_null(catalog, "song_id"))
            ),
            lambda: load(
                ARTISTS,
                dimensions.distinct_artists(filter_not_null(catalog, "artist_id")),
            ),
            partial(inputs.keep_rejects, output, load_id),
        ],
    )
    ledger.append(
        new_logs.files.withColumn("load_id", F.lit(load_id)), batch_id=load_id
    )
    star_tables = namespace.read(STAR)
    enforce(
        {
            "expectations": expectation_report(
                spark, [*NO_NULL_IDS, *checks], star_tables
            )
        },
        f"{output}/failures",
    )
    return star_tables


def _prefix_file_paths(log: Delivery, subfolder: str) -> Delivery:
    return Delivery(
        *(
            df.withColumn("file_path", F.concat(F.lit(subfolder), "file_path"))
            for df in log
        )
    )


def _filter_new_files(log: Delivery | None, ledger: VersionedTable) -> Delivery:
    """Return the files not yet in the ledger, identified from the file listing alone, and their lines.

    Files older than the oldest new file are pruned. More recent files that were already loaded are read, but their
    lines are dropped before parsing.
    """
    if log is None:
        empty_df = literal_table(
            ledger.spark, {"file_path": "string", "block": "bigint", "line": "string"}
        )
        return Delivery(empty_df, empty_df)
    new_files = materialize(
        log.files.join(ledger.read(), "file_path", "left_anti"), "files"
    )
    min_mtime = new_files.agg(F.min(F.unix_micros("modified"))).first()[0]
    recent_lines = log.lines.filter(
        F.unix_micros("_metadata.file_modification_time") >= F.lit(min_mtime)
    )
    return Delivery(
        _filter_by_files(with_scan_row_index(recent_lines), new_files), new_files
    )


def _filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    return skew_join(df, files.select("file_path"), ["file_path"], "left_semi")


def _write_plays_and_times(
    namespace: Namespace, plays: DataFrame, load_id: int
) -> None:
    """Overwrite this load's songplays partition and insert new timestamps into ``time``.

    Only the affected months of ``time`` are checked for existing rows.
    """
    songplays = namespace.table(SONGPLAYS)
    songplays.replace_partition(facts.with_partition_columns(plays), load_id)
    loaded_plays = songplays.read().filter(F.col("load_id") == load_id)
    period = F.concat_ws("-", "year", "month")
    partition_filter = period.isin(
        partition_values(loaded_plays.withColumn("period", period), "period")
    )
    insert_new(
        namespace.table(TIME),
        dimensions.build_time_dimension(loaded_plays, WeekdayStyle.SUNDAY_ZERO),
        among=partition_filter,
    )
