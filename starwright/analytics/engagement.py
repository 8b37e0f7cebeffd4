"""Listener activity, retention and conversion reports. All aggregate each listener's events before sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.datasets import read_raw
from starwright.functions.times import utc_date, utc_time, week_start
from starwright.operators.joins import skew_join
from starwright.operators.reshape import project
from starwright.plans.star.events import (
    is_play,
    filter_listener_plays,
    filter_plays,
    filter_valid_users,
)
from starwright.scratch import materialize

UPGRADE_STEPS = {"viewed_at": "Upgrade", "upgraded_at": "Submit Upgrade"}


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times of each listener's first free play, next upgrade page visit, and subsequent upgrade."""
    page = F.col("page")
    is_funnel_event = (is_play() & (F.col("level") == "free")) | page.isin(
        *UPGRADE_STEPS.values()
    )
    # In a single pass, keep each listener's first free play and all of their visits to the two upgrade pages.
    funnel_events = materialize(
        filter_valid_users(
            read_raw(spark, data_dir, "activity_log").filter(is_funnel_event)
        )
        .groupBy("user_id", "page", F.when(~is_play(), F.col("ts")).alias("visit"))
        .agg(F.min("ts").alias("ts"))
        .drop("visit")
    )
    funnel = project(
        filter_plays(funnel_events), user_id="user_id", first_free_play="ts"
    )
    for step, page_name in UPGRADE_STEPS.items():
        visits = funnel_events.filter(page == page_name)
        eligible_ts = F.when(F.col("ts") >= F.col(funnel.columns[-1]), F.col("ts"))
        # Visits may be skewed, and Spark splits skewed partitions only on the preserved side of an outer join.
        step_times = (
            skew_join(visits, funnel, ["user_id"])
            .groupBy("user_id")
            .agg(F.min(eligible_ts).alias(step))
        )
        funnel = funnel.join(step_times, "user_id", "left")
    steps = funnel.columns[1:]
    time_cols = {step: utc_time(F.col(step)) for step in steps}
    return project(
        funnel,
        user_id="user_id",
        **time_cols,
        stage=sum(F.col(step).isNotNull().cast("int") for step in steps),
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new listeners that is active in each later week."""
    active_weeks = (
        _read_active_days(spark, data_dir)
        .select("user_id", week_start(F.col("day")).alias("week"))
        .distinct()
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def rolling_active_listeners(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct listeners over rolling windows (1, 7 and 28 days by default) for each day with a play.

    On any day, a listener is counted once, through their most recent active day. It is therefore enough to count
    active days by how long they remain the most recent, then explode that small aggregate over the following days.
    """
    max_span = max(spans)
    days_until_next = F.datediff(
        F.lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    intervals = (
        _read_active_days(spark, data_dir)
        .distinct()
        .withColumn("days", F.least(days_until_next, F.lit(max_span)))
    )
    exploded_counts = (
        intervals.groupBy("day", "days")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    )
    active_aggs = [
        F.sum(F.when(F.col("age") < span, F.col("count"))).alias(f"active_{span}d")
        for span in spans
    ]
    daily_counts = exploded_counts.groupBy(
        F.date_add("day", F.col("age")).alias("day")
    ).agg(F.min("age").alias("age"), *active_aggs)
    return daily_counts.filter(F.col("age") == 0).drop("age")


def _read_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(
        filter_listener_plays(read_raw(spark, data_dir, "activity_log")),
        user_id="user_id",
        day=utc_date(F.col("ts")),
    )
