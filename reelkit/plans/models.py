"""Model jobs: popularity lists, biases, random and cold-start lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import popularity as P
from reelkit.operators import ratings as R
from reelkit.operators.ordering import global_rank
from reelkit.plans import sqlparts as Q
from reelkit.plans.splits import DEFAULT_CUT, epoch_seconds
from reelkit.plans.tables import items, top_n, valid
from reelkit.sources import bus
from reelkit.sources.tables import table


def literal_rows(rows: list, schema: list[str]):
    """A bounded list (at most k rows, collected once) as an array-of-struct literal to explode per key."""
    return F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(r, schema)]) for r in rows])


def popularity_count(spark: SparkSession, tables_dir: str, top: int = 100, cut: str = DEFAULT_CUT) -> DataFrame:
    """Most-rated movies of the training period: one list shared by all users."""
    train = valid(spark, tables_dir).filter(F.col("timestamp") < epoch_seconds(cut))
    return top_n(P.count_scores(train), [F.col("rating_count").desc(), F.col("movie_id")], top).select(
        "rank", "movie_id", "rating_count"
    )


POPULARITY_COUNT_SQL = f"""WITH {Q.VALID_RATINGS},
c AS (SELECT movie_id, count(*) AS rating_count FROM valid WHERE "timestamp" < 973036800 GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS rank, movie_id, rating_count
FROM c ORDER BY rating_count DESC, movie_id LIMIT 100"""


def popularity_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted popularity ``0.7 n + 0.3 n mean`` of every rated movie, ranked."""
    return P.ranked(P.weighted_scores(valid(spark, tables_dir)), "score").select(
        "movie_id", "n", "mean_rating", "score", "rank"
    )


POPULARITY_WEIGHTED_SQL = f"""WITH {Q.VALID_RATINGS},
s AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM valid GROUP BY movie_id)
SELECT movie_id, n, mean_rating, 0.7 * n + 0.3 * n * mean_rating AS score,
  CAST(row_number() OVER (ORDER BY round(0.7 * n + 0.3 * n * mean_rating, 9) DESC, movie_id) AS INTEGER) AS rank FROM s"""


def popularity_decayed(spark: SparkSession, tables_dir: str, days: float = 365.0, prior: float = 5.0) -> DataFrame:
    """Time-decayed, prior-smoothed popularity of every rated movie, ranked."""
    return P.ranked(P.decayed_scores(valid(spark, tables_dir), days, prior), "score").select(
        "movie_id", "n", "smoothed_rating", "mean_weight", "score", "rank"
    )


POPULARITY_DECAYED_SQL = f"""WITH {Q.VALID_RATINGS},
g AS (SELECT max("timestamp") AS t_max, avg(rating) AS mu FROM valid),
w AS (SELECT v.*, exp(-(g.t_max - v."timestamp") / 86400.0 / 365.0) AS w, g.mu FROM valid v, g),
a AS (SELECT movie_id, count(*) AS n, sum(w) AS ww, sum(w * rating) / sum(w) AS m, any_value(mu) AS mu FROM w GROUP BY movie_id),
s AS (SELECT movie_id, n, (m * n + mu * 5.0) / (n + 5.0) AS smoothed_rating, ww / n AS mean_weight,
             (m * n + mu * 5.0) / (n + 5.0) * ln(1 + n) * sqrt(ww) AS score FROM a)
SELECT *, CAST(row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS rank FROM s"""


def rating_biases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularised user and movie rating biases around the global mean."""
    return R.rating_biases(valid(spark, tables_dir))


RATING_BIASES_SQL = f"""WITH {Q.VALID_RATINGS},
g AS (SELECT avg(rating) AS mu FROM valid)
SELECT 'movie' AS kind, movie_id AS id, count(*) AS rows, avg(rating) AS mean_rating, avg(rating) - any_value(g.mu) AS bias
FROM valid, g GROUP BY movie_id
UNION ALL
SELECT 'user', user_id, count(*), avg(rating), avg(rating) - any_value(g.mu) FROM valid, g GROUP BY user_id"""


def random_baseline(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """k distinct catalogue movies per rated user, chosen by seeded hashes.

    Catalogue movies are numbered in a seeded hash order; each user takes k
    consecutive numbers from a per-user hash offset, wrapping around, so a
    user's movies are distinct and the plan is one equi-join.
    """
    cat = items(spark, tables_dir).select("movie_id").withColumn("_h", F.xxhash64(F.lit(seed), F.col("movie_id")))
    numbered = global_rank(cat, [F.col("_h"), F.col("movie_id")], "_pos").select(
        (F.col("_pos") - 1).alias("_pos"), "movie_id"
    )
    m = numbered.count()
    users = valid(spark, tables_dir).select("user_id").distinct()
    if m == 0:
        return users.select("user_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("long").alias("movie_id")).limit(0)
    take = min(k, m)
    start = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("user_id")), F.lit(m))
    slots = users.select(
        "user_id", F.posexplode(F.sequence(F.lit(0), F.lit(take - 1))).alias("_j", "_x")
    ).withColumn("_pos", F.pmod(start + F.col("_x"), F.lit(m)))
    slots = slots.withColumn("rank", (F.col("_j") + 1).cast("int"))
    return slots.join(numbered, "_pos").select("user_id", "rank", "movie_id")


def cold_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requesting users (integer user_id of request messages) with no valid rating."""
    req = bus.requests(table(spark, tables_dir, "topic_messages")).select("user_id").filter(
        F.col("user_id").isNotNull()
    ).distinct()
    rated = valid(spark, tables_dir).select("user_id")
    return req.join(rated, "user_id", "left_anti")


def cold_start_fill(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Fallback lists for cold requesting users: the k movies with the highest bias."""
    v = valid(spark, tables_dir)
    b = R.rating_biases(v).filter(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), F.col("bias"))
    head = P.top_list(b, "bias", k).collect()
    fill = literal_rows([(r["rank"], r["movie_id"], r["score"]) for r in head], ["rank", "movie_id", "score"])
    cold = cold_users(spark, tables_dir)
    if not head:
        return cold.select("user_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("long").alias("movie_id"),
                           F.lit(None).cast("double").alias("score")).limit(0)
    return cold.select("user_id", F.explode(fill).alias("f")).select(
        "user_id", F.col("f.rank").cast("int").alias("rank"), F.col("f.movie_id").cast("long").alias("movie_id"),
        F.col("f.score").cast("double").alias("score")
    )


COLD_START_FILL_SQL = f"""WITH {Q.VALID_RATINGS}, {Q.MESSAGES},
g AS (SELECT avg(rating) AS mu FROM valid),
b AS (SELECT movie_id, avg(rating) - any_value(g.mu) AS bias FROM valid, g GROUP BY movie_id),
top AS (SELECT movie_id, bias, CAST(row_number() OVER (ORDER BY round(bias, 9) DESC, movie_id) AS INTEGER) AS rank FROM b ORDER BY round(bias, 9) DESC, movie_id LIMIT 10),
req AS (SELECT DISTINCT {Q.jint('doc', 'user_id')} AS user_id FROM docs WHERE event_type = 'reco_requests' AND is_json),
cold AS (SELECT user_id FROM req WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM valid))
SELECT cold.user_id, top.rank, top.movie_id, top.bias AS score FROM cold, top"""
