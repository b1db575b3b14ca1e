"""The rating fact table: validity, statistics, current values, profiles and biases.

A rating row is ``user_id, movie_id, rating, timestamp`` with the timestamp
in epoch seconds.  The history is dirty (nulls, out-of-range values,
repeated rows, re-ratings), so most jobs start from ``valid_ratings``.
Repeated rows are kept unless a job says otherwise: statistics count them.
All aggregates here are hash aggregates with a map-side partial step, so a
movie holding a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.ordering import global_rank, running_sum

RATING_MIN = 0.5
RATING_MAX = 5.0


def is_valid(positive_ids: bool = False) -> Column:
    """The rating rule: non-null rating in [0.5, 5] and timestamp > 0 (ids > 0 optionally)."""
    cond = (
        F.col("rating").isNotNull()
        & (F.col("rating") >= RATING_MIN)
        & (F.col("rating") <= RATING_MAX)
        & F.col("timestamp").isNotNull()
        & (F.col("timestamp") > 0)
    )
    if positive_ids:
        cond = cond & (F.col("user_id") > 0) & (F.col("movie_id") > 0)
    return cond


def valid_ratings(ratings: DataFrame, positive_ids: bool = False) -> DataFrame:
    """Rows that satisfy the rating rule; repeated rows and re-ratings are kept."""
    return ratings.select("user_id", "movie_id", "rating", "timestamp").filter(is_valid(positive_ids))


def rule_violations(ratings: DataFrame) -> DataFrame:
    """Each row with ``reasons``: the failing columns among user_id, movie_id, rating, timestamp.

    A null fails its rule.  No cap is placed on user ids.
    """
    reasons = F.array_compact(
        F.array(
            F.when(~F.coalesce(F.col("user_id") > 0, F.lit(False)), F.lit("user_id")),
            F.when(~F.coalesce(F.col("movie_id") > 0, F.lit(False)), F.lit("movie_id")),
            F.when(
                ~F.coalesce((F.col("rating") >= RATING_MIN) & (F.col("rating") <= RATING_MAX), F.lit(False)),
                F.lit("rating"),
            ),
            F.when(~F.coalesce(F.col("timestamp") > 0, F.lit(False)), F.lit("timestamp")),
        )
    )
    return ratings.select("user_id", "movie_id", "rating", "timestamp").withColumn("reasons", reasons)


def item_statistics(valid: DataFrame) -> DataFrame:
    """Per movie: count, sum, mean rounded half-up to 2 places and a star histogram.

    ``star_s`` counts rows whose rating truncates to ``s``; a 0.5 counts in
    the total but in no star.
    """
    stars = [F.count_if(F.floor("rating") == s).alias(f"star_{s}") for s in range(1, 6)]
    return valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.round(F.sum("rating") / F.count(F.lit(1)), 2).alias("mean_rating"),
        *stars,
    )


def rank_by_count(stats: DataFrame, count_col: str = "rating_count", name: str = "rank") -> DataFrame:
    """Position by count descending, ties by smaller movie_id, from 1 (all movies)."""
    return global_rank(stats, [F.col(count_col).desc(), F.col("movie_id").asc()], name).withColumn(
        name, F.col(name).cast("int")
    )


def current_ratings(valid: DataFrame) -> DataFrame:
    """One row per (user, movie): the last by (timestamp, rating) wins; ``versions`` counts rows."""
    last = F.max_by(F.struct("rating", "timestamp"), F.struct("timestamp", "rating"))
    return valid.groupBy("user_id", "movie_id").agg(last.alias("c"), F.count(F.lit(1)).alias("versions")).select(
        "user_id", "movie_id", F.col("c.rating").alias("rating"), F.col("c.timestamp").alias("timestamp"), "versions"
    )


def summed_matrix(valid: DataFrame) -> DataFrame:
    """The user x movie matrix as a long table; repeated (user, movie) rows are summed into ``r``."""
    return valid.groupBy("user_id", "movie_id").agg(F.sum("rating").alias("r"))


def global_mean(valid: DataFrame) -> float | None:
    """The mean rating over all rows, as a driver-side scalar."""
    return valid.agg(F.avg("rating")).first()[0]


def dataset_profile(valid: DataFrame) -> DataFrame:
    """Rows, distinct users and movies, mean rating, sparsity and density (one row).

    All counts come from one aggregation over the scan.
    """
    base = valid.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.count_distinct("user_id", "movie_id").alias("pairs"),
        F.avg("rating").alias("mean_rating"),
    )
    cells = F.col("users").cast("double") * F.col("movies").cast("double")
    return base.select(
        "rows",
        "users",
        "movies",
        "mean_rating",
        (F.lit(1.0) - F.try_divide(F.col("rows").cast("double"), cells)).alias("sparsity"),
        F.try_divide(F.col("pairs").cast("double"), cells).alias("density"),
    )


def rating_biases(valid: DataFrame, mu: float | None = None) -> DataFrame:
    """Unregularised biases: per movie and per user, mean rating minus the global mean."""
    mu = global_mean(valid) if mu is None else mu
    movies = valid.groupBy(F.col("movie_id").alias("id")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("rating").alias("mean_rating")
    ).withColumn("kind", F.lit("movie"))
    users = valid.groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("rating").alias("mean_rating")
    ).withColumn("kind", F.lit("user"))
    return movies.unionByName(users).select(
        "kind", "id", "rows", "mean_rating", (F.col("mean_rating") - F.lit(mu)).alias("bias")
    )


def gini(keys_with_counts: DataFrame, count_col: str) -> DataFrame:
    """Gini of counts: ``(n + 1 - 2 * sum((n - i) * x_i) / sum(x)) / n`` over ascending ``x``, i from 0.

    Computed on the count-of-counts table, so keys need no global sort: a run
    of ``m`` equal values ``x`` starting at position ``s`` contributes
    ``x * (m * n - m * s - m * (m - 1) / 2)``.  Returns one row ``n, gini``
    (no row when there are no keys).
    """
    cc = keys_with_counts.groupBy(F.col(count_col).alias("x")).agg(F.count(F.lit(1)).alias("m"))
    cum = running_sum(cc, [F.col("x")], "m", "_upto").withColumn("s", F.col("_upto") - F.col("m"))
    m = F.col("m").cast("double")
    agg = cum.agg(
        F.sum("m").alias("n"),
        F.sum(F.col("x") * F.col("m")).alias("sx"),
        F.sum(F.col("x").cast("double") * m * F.col("s")).alias("xms"),
        F.sum(F.col("x").cast("double") * m * (m - 1) / 2.0).alias("xmm"),
    )
    # sum over runs of x*m*n, with n the total key count, is n * sum(x*m).
    weighted = F.col("n").cast("double") * F.col("sx") - F.col("xms") - F.col("xmm")
    return agg.filter(F.col("n") > 0).select(
        F.col("n").cast("long").alias("n"),
        ((F.col("n") + 1 - 2.0 * F.try_divide(weighted, F.col("sx").cast("double"))) / F.col("n")).alias("gini"),
    )
