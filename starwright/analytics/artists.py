"""Artist co-occurrence and PageRank reports based on listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.datasets import read_raw
from starwright.operators.cooccurrence import top_cooccurring_items
from starwright.operators.graph import page_rank
from starwright.operators.ordered import find_value_changes
from starwright.plans.star.events import filter_artist_plays
from starwright.scratch import materialize


def artist_cooccurrence(
    spark: SparkSession, data_dir: str, size: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each artist's top co-occurring artists, ranked by number of shared sessions."""
    plays = filter_artist_plays(read_raw(spark, data_dir, "activity_log")).select(
        "session_id", "artist"
    )
    top_pairs = top_cooccurring_items(plays, size, min_shared)
    return top_pairs.toDF(
        "artist", "position", "other_artist", "shared_sessions", "jaccard"
    )


def artist_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score artists with PageRank over the artist-to-artist transitions within sessions."""
    plays = filter_artist_plays(read_raw(spark, data_dir, "activity_log"))
    transitions = find_value_changes(
        plays, "session_id", "item_in_session", "artist"
    ).toDF("source", "target")
    edges = materialize(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight")),
        "edges",
    )
    incoming_weights = edges.select("target", "weight").union(
        plays.select("artist", F.lit(0))
    )
    artists = incoming_weights.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("incoming")
    )
    return page_rank(artists, edges, iterations).select(
        F.col("node").alias("artist"), "score", "incoming"
    )
