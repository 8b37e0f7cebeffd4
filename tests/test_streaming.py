"""Tests that incremental loads produce the same table regardless of batch boundaries or interruptions."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starwright.datasets import stream_raw
from starwright.functions.times import MINUTE
from starwright.plans.star.facts import build_hashed_plays
from starwright.sinks import versioned
from starwright.sinks.commits import get_latest_commit
from starwright.streaming import dedup, expected_sql, hourly, intake, spells, users
from tests import samples
from tests.comparison import collect_tuples

LOADS = {
    "users": (users.upsert_users, "activity_log", expected_sql.CURRENT_USERS),
    "events": (dedup.store_unique_events, "activity_log", expected_sql.UNIQUE_EVENTS),
    "hourly": (
        hourly.count_hourly_activity,
        "activity_log",
        expected_sql.HOURLY_ACTIVITY,
    ),
    "spells": (spells.track_spells, "activity_log", expected_sql.LISTENING_SESSIONS),
    "intake": (intake.take_in_lines, "log_lines", expected_sql.LINES_BY_STATUS),
}


@pytest.fixture
def stop_twice(monkeypatch):
    """Return a runner that interrupts a load twice: before a batch is committed, then before it is checkpointed."""
    original_publish = versioned.publish_commit

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_before_checkpoint(*args):
        original_publish(*args)
        raise InterruptedError

    def run(load):
        for failing_publish in (fail_before_commit, fail_before_checkpoint):
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patched.setattr(versioned, "publish_commit", failing_publish)
                load()

    return run


def test_late_event_merges_two_sessions_across_week_boundary(spark, tmp_path):
    monday = samples.MONDAY_NOON - 12 * 60 * MINUTE

    def load_and_get_play_counts(*minutes):
        samples.append_parquet_file(
            tmp_path,
            "activity_log",
            [samples.event(ts=monday + minute * MINUTE) for minute in minutes],
        )
        sessions_df = spells.track_spells(
            stream_raw(spark, str(tmp_path), "activity_log"), str(tmp_path / "out")
        )
        return collect_tuples(sessions_df.select("plays"))

    assert load_and_get_play_counts(-20, 40) == [(1,), (1,)]
    assert load_and_get_play_counts(10) == [(3,)]


@pytest.mark.parametrize(
    ("name", "table"), [("users", ""), ("spells", ""), ("intake", "/report")]
)
def test_single_key_batch_rewrites_only_one_hash_partition(
    spark, tmp_path, name, table
):
    load, source, _ = LOADS[name]

    def load_and_get_active_folders(keys):
        rows = [
            samples.event(user_id=str(key), file_path=str(key), line_no=1, line="{}")
            for key in keys
        ]
        samples.append_parquet_file(tmp_path, source, rows)
        load(stream_raw(spark, str(tmp_path), source), str(tmp_path / "out"))
        return set(get_latest_commit(spark, f"{tmp_path}/out{table}").folders)

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.rglob("*.parquet"))
    folders_before = load_and_get_active_folders(range(50))
    assert (
        len(folders_before - load_and_get_active_folders([7]))
        == 1
        < len(folders_before)
    )
    assert set(checkpoint_dir.rglob("*.parquet")) == scratch_before
