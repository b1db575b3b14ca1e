"""Popularity recommenders: count, weighted and time-decayed scores per movie.

Each gives one ranked list shared by every user; seen movies are not
removed.  Scores are aggregates per movie (partial aggregation before the
shuffle), and global values such as the latest timestamp or the mean rating
are computed once and passed in as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.operators.ordering import global_rank


# Scores are compared at 9 decimals, so mathematically equal scores whose
# last bits differ with summation order still tie and fall back to the id.
SCORE_DECIMALS = 9


def rank_key(score: str):
    return F.round(F.col(score), SCORE_DECIMALS)


def ranked(scores: DataFrame, score: str, name: str = "rank") -> DataFrame:
    """Rank every movie by ``score`` descending, ties by smaller movie_id, from 1."""
    return global_rank(scores, [rank_key(score).desc(), F.col("movie_id").asc()], name).withColumn(
        name, F.col(name).cast("int")
    )


def count_scores(train: DataFrame) -> DataFrame:
    return train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))


def weighted_scores(train: DataFrame) -> DataFrame:
    """``0.7 n + 0.3 n mean`` with n the movie's rows."""
    agg = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    return agg.withColumn("score", 0.7 * F.col("n") + 0.3 * F.col("n") * F.col("mean_rating"))


def decayed_scores(train: DataFrame, days: float = 365.0, prior: float = 5.0, t_max: int | None = None) -> DataFrame:
    """Time-decayed, prior-smoothed popularity.

    ``w = exp(-(t_max - t) / 86400 / days)`` (``days`` is an e-folding time);
    ``m = sum(w r) / sum(w)``; ``s = (m n + mu prior) / (n + prior)``;
    ``score = s ln(1 + n) sqrt(sum(w))``; ``mean_weight = sum(w) / n``.
    """
    g = train.agg(F.max("timestamp").alias("t_max"), F.avg("rating").alias("mu")).first()
    t_max = g["t_max"] if t_max is None else t_max
    mu = g["mu"]
    w = F.exp(-(F.lit(t_max) - F.col("timestamp")) / 86400.0 / F.lit(float(days)))
    agg = train.withColumn("w", w).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("w").alias("W"),
        F.sum(F.col("w") * F.col("rating")).alias("WR"),
        F.avg("rating").alias("plain"),
    )
    # Weights too small for a double leave the plain mean.
    m = F.coalesce(F.try_divide("WR", "W"), F.col("plain"))
    s = (m * F.col("n") + F.lit(mu) * F.lit(float(prior))) / (F.col("n") + F.lit(float(prior)))
    return agg.select(
        "movie_id",
        "n",
        s.alias("smoothed_rating"),
        (F.col("W") / F.col("n")).alias("mean_weight"),
        (s * F.log1p(F.col("n")) * F.sqrt(F.col("W"))).alias("score"),
    )


def top_list(scores: DataFrame, score: str, k: int) -> DataFrame:
    """The first ``k`` movies by ``score`` desc, id asc, as ``rank, movie_id, score`` (bounded by k)."""
    order = [rank_key(score).desc(), F.col("movie_id")]
    head = scores.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "movie_id",
        F.col(score).cast("double").alias("score"),
    )
