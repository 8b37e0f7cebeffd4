"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starwright.functions.times import DAY, utc_time
from starwright.operators.dedup import first_per_key, top_per_group
from starwright.operators.joins import (
    skew_join,
    fan_out_join,
    first_match_join,
    hot_key_salts,
    sample_key_digest,
    estimate_key_salts,
)
from starwright.operators.loads import upsert_rows
from starwright.operators.numbering import number_rows
from starwright.plans.star import lake, scheduled
from starwright.queries import QUERIES
from starwright.scratch import materialize
from starwright.sinks import CatalogTable, FolderTable, Namespace
from starwright.specs import TableSpec
from tests.comparison import executed_plan

ROW_COUNT = 90_000

# Lower the thresholds so that a small table behaves like one too large to broadcast or process in a single task.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    configure(LARGE_CLUSTER_SETTINGS)
    return spark.range(ROW_COUNT, numPartitions=16).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def max_file_row_count(df) -> int:
    return (
        df.withColumn("file", F.input_file_name())
        .groupBy("file")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_aqe_splits_hot_join_key_between_aggregations_on_same_key(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("id % 500 AS key", "id AS rank")
    totals_df = (
        first_match_join(skewed, lookup_df, ["key"], ["rank"])
        .groupBy("key")
        .agg(F.sum("id"), F.sum("rank"))
    )
    assert "skew=true" in executed_plan(totals_df)


def test_salting_splits_hot_key_without_aqe(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = skew_join(
        skewed,
        spark.range(ROW_COUNT).toDF("key"),
        ["key"],
        salts=hot_key_salts(skewed.select("key")),
    )
    assert max_file_row_count(materialize(joined_df)) < ROW_COUNT / 10


def test_hot_key_detection_scales_with_shuffle_partitions_and_works_on_sample(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "400"})
    df = spark.range(3_000_000, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, id % 200, id) AS key"
    )
    salts = estimate_key_salts(df.select(sample_key_digest(["key"], F.col("id"))))
    assert len(salts) == 100 and salts.keys() == hot_key_salts(df.select("key")).keys()


def test_fan_out_join_distributes_many_to_many_key_across_tasks(spark, configure):
    configure(LARGE_CLUSTER_SETTINGS)
    left, right = (
        materialize(spark.range(300).selectExpr("0 AS key", f"id AS {name}"))
        for name in ("a", "b")
    )
    assert (
        max_file_row_count(materialize(fan_out_join(left, right, ["key"], tile=16)))
        < 300 * 300 / 10
    )


def test_dedup_and_top_n_reduce_rows_before_shuffle(skewed):
    assert "partial_min" in executed_plan(first_per_key(skewed, ["key"], ["id"]))
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(top_per_group(skewed, ["key"], ["id"], 2)),
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed):
    table = FolderTable.under(
        spark, TableSpec("t", {"id": "bigint", "key": "bigint"}, partition_by=("key",))
    )
    table.replace(skewed.withColumn("key", F.col("key") % 20))
    assert max_file_row_count(table.read()) < ROW_COUNT / 10


@pytest.fixture
def one_month(spark, configure):
    """Return plays spanning January 1970: enough for several tasks, but below Spark's skew size threshold."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return (
        spark.range(0, 30 * DAY, 30 * DAY // ROW_COUNT, 4)
        .toDF("ts")
        .withColumn("page", F.lit("NextSong"))
    )


def test_time_dimension_month_is_written_by_multiple_tasks(spark, one_month, tmp_path):
    one_month.write.parquet(str(tmp_path / "activity_log.parquet"))
    time_df = QUERIES["star_time"](spark, str(tmp_path), str(tmp_path / "star"))
    assert time_df.count() == ROW_COUNT and max_file_row_count(time_df) < ROW_COUNT / 5
    assert all(
        re.search("/time/year=1970/month=1/[^/]+$", file)
        for file in time_df.inputFiles()
    )
    assert len(time_df.inputFiles()) <= 30


@pytest.mark.parametrize(
    "spec", [lake.TIME, scheduled.SONGPLAYS], ids=["time", "loads"]
)
def test_monthly_partition_is_written_by_multiple_tasks(spark, one_month, spec):
    values = {
        name: F.lit(1).cast(data_type)
        for name, data_type in spec.columns.items()
        if name != "start_time"
    }
    table = FolderTable.under(spark, spec)
    table.replace(
        one_month.withColumns({**values, "start_time": utc_time(F.col("ts"))})
    )
    assert (
        table.read().count() == ROW_COUNT
        and max_file_row_count(table.read()) < ROW_COUNT / 5
    )


def test_write_preserves_input_partitioning_when_gather_is_disabled(spark):
    spec = TableSpec("t", {"id": "bigint", "key": "int"}, partition_by=("key",))
    df = spark.range(100, numPartitions=4).withColumn("key", F.lit(1))
    for rebalance, file_count in ((True, 1), (False, 4)):
        table = FolderTable.under(spark, replace(spec, gather=rebalance))
        table.replace(df)
        assert len(table.read().inputFiles()) == file_count


def test_tied_rows_are_numbered_by_multiple_tasks(spark, skewed):
    files = number_rows(skewed, "number", order=["key"]).inputFiles()
    assert max_file_row_count(spark.read.parquet(*files)) < ROW_COUNT / 10


def test_small_upsert_copies_unchanged_rows_without_shuffle(spark, monkeypatch):
    spec = TableSpec("t", {"id": "bigint", "value": "int"}, key=("id",), bucket_by="id")
    plans = []
    table = Namespace.under(spark, "test", [spec]).table(spec)
    table.append(spark.range(1000).withColumn("value", F.lit(0)))
    original_write = CatalogTable._write
    monkeypatch.setattr(
        CatalogTable,
        "_write",
        lambda *args: plans.append(executed_plan(args[-1])) or original_write(*args),
    )
    upsert_rows(table, spark.range(3).withColumn("value", F.lit(1)), order=[])
    plan_above_union, _, union_branches = plans[0].partition("Union")
    anti_join_branch = union_branches[
        re.search(r"BroadcastHashJoin .* LeftAnti", union_branches).start() :
    ]
    assert "Exchange hashpartitioning" not in plan_above_union + anti_join_branch
