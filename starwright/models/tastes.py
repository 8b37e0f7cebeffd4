"""Recommend artists using a mixture model of listener tastes.

Each taste cluster is a probability distribution over artists, and each user is assumed to belong to one cluster.
Expectation-maximisation (EM) fits the clusters with two joins and two aggregations per iteration. Each user is
then recommended the top unheard artists in their cluster. The result is exact for the model, and the cost scales
with the observed user-artist interactions rather than with the cross product of users and artists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.datasets import read_raw
from starwright.functions.numbers import sum_or_zero
from starwright.functions.times import epoch_millis
from starwright.models.artifacts import save_report
from starwright.operators.dedup import top_per_group
from starwright.operators.joins import skew_join
from starwright.operators.numbering import number_rows
from starwright.operators.reshape import project, split_by
from starwright.plans.star.events import filter_artist_plays, filter_valid_users
from starwright.scratch import resolve_output_folder, materialize

_USER_ARTIST_KEY = ["user_id", "artist"]
_RANKS_PER_BLOCK = 1024


def fit(interactions: DataFrame, tastes: int = 16, iterations: int = 4) -> DataFrame:
    """Fit the mixture model on distinct ``(user_id, artist)`` rows.

    Returns ``(artist, listeners, chances)``, where ``chances`` holds one probability per cluster.
    """
    # Initialise memberships almost uniformly; the jitter breaks symmetry so that the clusters can diverge.
    initial_membership = _build_cluster_array(
        f"(500 + pmod(xxhash64(user_id, {{}}), 1000)) / {1000 * tastes}", tastes
    )
    model = _estimate_artist_probabilities(
        interactions.withColumn("membership", initial_membership), tastes
    )
    for _ in range(iterations - 1):
        listeners = _with_membership_probabilities(
            _compute_log_likelihoods(interactions, model, tastes)
        )
        model = _estimate_artist_probabilities(
            skew_join(interactions, listeners, ["user_id"]), tastes
        )
    return model


def recommend(interactions: DataFrame, model: DataFrame, size: int = 10) -> DataFrame:
    """Return each user's top ``size`` unheard artists from both the model and a popularity baseline.

    The columns are ``(user_id, position, artist, score, is_baseline)``. The baseline uses a single global
    ranking by listener count.
    """
    artist_count, tastes = model.agg(
        F.count("*"), F.coalesce(F.max(F.size("chances")), F.lit(1))
    ).first()
    best_cluster = F.array_position("fit", F.array_max("fit")) - 1
    users = _compute_log_likelihoods(interactions, model, tastes).withColumn(
        "chart", F.explode(F.array(best_cluster, F.lit(tastes)))
    )
    # For a user who has heard n artists, the top n + size ranks contain enough unheard candidates.
    offset = F.col("chart") * artist_count
    ranks = _explode_rank_range(
        users,
        offset,
        offset + F.least(F.col("artists") + size, F.lit(artist_count)) - 1,
    )
    candidates = skew_join(ranks, _rank_artists(model), ["place"]).join(
        interactions, _USER_ARTIST_KEY, "left_anti"
    )
    top_artists = top_per_group(candidates, ["user_id", "chart"], ["place"], size)
    return top_artists.select(
        "user_id",
        "position",
        "artist",
        "score",
        (F.col("chart") == tastes).alias("is_baseline"),
    )


def artist_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: dt.date = dt.date(2019, 1, 1),
) -> DataFrame:
    """Recommend ten unheard artists per user, training on plays before ``train_before``.

    The report compares model and baseline hits: recommendations that were played on or after that date.
    """
    output = resolve_output_folder(spark, output, "tastes")
    plays = filter_valid_users(
        filter_artist_plays(read_raw(spark, data_dir, "activity_log"))
    )
    train_df, test_df = split_by(plays, F.col("ts") < epoch_millis(train_before))
    interactions = materialize(train_df.select(_USER_ARTIST_KEY).distinct(), "heard")
    model = fit(interactions)
    model.write.parquet(f"{output}/model", "overwrite")

    recommendations = materialize(recommend(interactions, model), "recommendations")
    hits = recommendations.join(
        test_df.select(_USER_ARTIST_KEY).distinct(), _USER_ARTIST_KEY, "left_semi"
    )
    save_report(
        project(
            hits,
            hits=F.count_if(~F.col("is_baseline")),
            baseline_hits=F.count_if("is_baseline"),
        ),
        output,
    )
    return recommendations.filter(~F.col("is_baseline")).drop("is_baseline")


def _rank_artists(model: DataFrame) -> DataFrame:
    """Rank artists per cluster and then by listener count, numbering ``place`` consecutively across all rankings."""
    scores = F.posexplode(
        F.array_append("chances", F.col("listeners").cast("double"))
    ).alias("chart", "score")
    artist_scores = model.select("artist", scores).withColumn(
        "descending", -F.col("score")
    )
    ranked = number_rows(
        artist_scores, "place", first=0, order=["chart", "descending", "artist"]
    )
    return ranked.select("place", "artist", "score")


def _compute_log_likelihoods(
    interactions: DataFrame, model: DataFrame, tastes: int
) -> DataFrame:
    """Compute each user's artist count (``artists``) and per-cluster log-likelihoods (``fit``)."""
    by_user = skew_join(interactions, model, ["artist"]).groupBy("user_id")
    return by_user.agg(
        F.count("*").alias("artists"),
        _build_cluster_array("sum(ln(chances[{}]))", tastes).alias("fit"),
    )


def _build_cluster_array(sql_template: str, tastes: int) -> Column:
    """Build an array column with one element per cluster, substituting its index for ``{}`` in ``sql_template``."""
    return F.expr(f"array({', '.join(map(sql_template.format, range(tastes)))})")


def _with_membership_probabilities(listeners: DataFrame) -> DataFrame:
    """Add ``membership`` probabilities by applying softmax to the log-likelihoods in ``fit`` (E-step)."""
    with_odds = listeners.withColumn(
        "odds", F.transform("fit", lambda x: F.exp(x - F.array_max("fit")))
    )
    with_total = with_odds.withColumn(
        "all_odds", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    )
    return with_total.withColumn(
        "membership", F.transform("odds", lambda x: x / F.col("all_odds"))
    )


def _estimate_artist_probabilities(interactions: DataFrame, tastes: int) -> DataFrame:
    """Estimate per-cluster artist probabilities (M-step), smoothing sparse counts with a popularity prior."""
    weight_sums = _build_cluster_array("sum(membership[{}])", tastes).alias("weights")
    weights = materialize(
        interactions.groupBy("artist").agg(
            F.count("*").alias("listeners"), weight_sums
        ),
        "tastes",
    )
    artist_count, pair_count, cluster_totals = weights.agg(
        F.count("*"),
        sum_or_zero("listeners"),
        _build_cluster_array("coalesce(sum(weights[{}]), 0)", tastes),
    ).first()
    prior = F.col("listeners") * (artist_count / max(pair_count, 1))
    probabilities = F.zip_with(
        "weights",
        F.lit(cluster_totals),
        lambda x, total: (x + prior) / (total + artist_count),
    )
    return weights.select("artist", "listeners", probabilities.alias("chances"))


def _explode_rank_range(users: DataFrame, first: Column, last: Column) -> DataFrame:
    """Generate one row per ``place`` from ``first`` to ``last``, exploding in blocks to avoid large arrays."""
    blocks = users.select(
        "user_id",
        "chart",
        last.alias("last"),
        F.explode(F.sequence(first, last, F.lit(_RANKS_PER_BLOCK))).alias("block"),
    )
    block_ranks = F.sequence(
        "block", F.least("last", F.col("block") + _RANKS_PER_BLOCK - 1)
    )
    return blocks.select("user_id", "chart", F.explode(block_ranks).alias("place"))
