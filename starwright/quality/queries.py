"""Checks and profiles for the raw zone in ``data_dir``. Any check's report can be passed to the quality gate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.datasets import read_raw, read_raw_tables
from starwright.functions.numbers import parse_id, toward_zero
from starwright.functions.times import parse_date, utc_date
from starwright.operators.reshape import project, union_all, filter_not_null
from starwright.plans.star import dimensions, lake, stored
from starwright.plans.star.events import filter_plays
from starwright.plans.star.scheduled import NO_NULL_IDS
from starwright.plans.star.tables import ARTISTS, SONGS, STAR, USERS
from starwright.plans.travel import labels
from starwright.plans.travel.temperatures import filter_domestic
from starwright.quality import profile
from starwright.scratch import new_scratch_folder

EXPECTATIONS = (*NO_NULL_IDS,)

REQUIRED_COLUMNS = {
    "activity_log": ("ts", "user_id", "first_name", "last_name", "level"),
    "song_catalog": ("song_id", "title", "artist_id", "artist_name"),
    "arrivals": ("cicid", "i94port", "i94addr", "arrdate", "depdate", "occup"),
}

CODED_COLUMNS = {
    "arrivals": ("entdepa", "entdepd", "matflag", "visatype", "i94addr"),
    "airports": ("type",),
    "city_demographics": ("race",),
}

ARRIVAL_CODE_FORMATS = {
    "i94port": labels.PORT_FORMAT,
    "i94addr": labels.STATE_FORMAT,
    "i94cit": labels.COUNTRY_FORMAT,
    "i94res": labels.COUNTRY_FORMAT,
}

# The song catalog schema as declared by a downstream database.
DECLARED_CATALOG = {
    **dict.fromkeys(("num_songs", "year"), "int"),
    **dict.fromkeys(
        ("artist_id", "artist_name", "artist_location", "song_id", "title", "genre"),
        "string",
    ),
    **dict.fromkeys(
        ("artist_latitude", "artist_longitude", "duration"), "decimal(18,0)"
    ),
}


def profile_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of every value in the coded columns, to help keep the code lists complete."""
    sources = read_raw_tables(spark, data_dir, *CODED_COLUMNS)
    return union_all(
        profile.value_frequencies(name, df, CODED_COLUMNS[name])
        for name, df in sources.items()
    )


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and late log rows per delivery day. A row is late if delivered after its event date."""
    file_date = parse_date(
        F.substring("file_path", len("log_data/YYYY/MM/") + 1, len("YYYY-MM-DD"))
    )
    events_df = read_raw(spark, data_dir, "activity_log")
    delivered_df = filter_not_null(
        events_df.withColumn("delivery_day", file_date), "delivery_day"
    )
    delay_days = F.datediff("delivery_day", utc_date(F.col("ts")))
    daily_stats_df = delivered_df.groupBy("delivery_day").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days > 0).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    first_deliveries_df = delivered_df.groupBy(
        "session_id", "item_in_session", "ts"
    ).agg(F.min("delivery_day").alias("delivery_day"))
    new_event_counts_df = first_deliveries_df.groupBy("delivery_day").agg(
        F.count("*").alias("new_events")
    )
    return project(
        daily_stats_df.join(new_event_counts_df, "delivery_day", "left").fillna(
            {"new_events": 0}
        ),
        delivery_day="delivery_day",
        row_count="row_count",
        new_events="new_events",
        repeated_rows=F.col("row_count") - F.col("new_events"),
        late_rows="late_rows",
        max_delay_days="max_delay_days",
    )
