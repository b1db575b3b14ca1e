"""Offline ranking metrics of recommendation lists against held-out truth.

Recommendations are ``user_id, rank, movie_id`` (rank from 1), or a list
``rank, movie_id`` shared by every user.  Truth is the distinct
``user_id, movie_id`` a user found relevant.  Metrics are computed from hits
only: the lists are joined to the truth (a shared list of bounded length is
broadcast), so a list is never copied to every user.  All per-user sums run
in one aggregation; the windows used are bounded by the list length.

Three NDCG definitions coexist and are not interchangeable:
``standard`` (ideal of min(k, |T|) hits, gain 1/log2(p+1)), ``list_ideal``
(ideal of the h hits found) and ``log_rank`` (gain 1 at rank 1, then
1/log2(p)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def truth_sets(test: DataFrame, min_rating: float | None = 4.0) -> DataFrame:
    """Distinct relevant (user, movie) pairs: test rows rated at least ``min_rating`` (all when None)."""
    t = test if min_rating is None else test.filter(F.col("rating") >= min_rating)
    return t.select("user_id", "movie_id").distinct()


def hits(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """``user_id, rank`` of every recommended movie that is in the user's truth set."""
    if "user_id" in recs.columns:
        return truth.join(recs.select("user_id", "movie_id", "rank"), ["user_id", "movie_id"]).select("user_id", "rank")
    # A shared list has at most k rows, so it is broadcast to the truth side.
    return truth.join(F.broadcast(recs.select("movie_id", "rank")), "movie_id").select("user_id", "rank")


def _log2(c: Column) -> Column:
    return F.log(2.0, c)


def _ideal(m: Column, gain: str) -> Column:
    seq = F.sequence(F.lit(1), F.greatest(m.cast("int"), F.lit(1)))
    if gain == "log_rank":
        body = F.aggregate(seq, F.lit(0.0), lambda acc, p: acc + F.when(p == 1, 1.0).otherwise(1.0 / _log2(p)))
    else:
        body = F.aggregate(seq, F.lit(0.0), lambda acc, p: acc + 1.0 / _log2(p + 1))
    return F.when(m > 0, body).otherwise(F.lit(0.0))


def per_user(recs: DataFrame, truth: DataFrame, ks: tuple[int, ...]) -> DataFrame:
    """Per evaluated user (non-empty truth): ``t`` = |T| and per k: ``h_k``, ``dcg_k``, ``dcgl_k``, ``ap_k``.

    ``dcg_k`` uses gain 1/log2(p+1), ``dcgl_k`` gain 1 at p = 1 then 1/log2(p);
    ``ap_k`` sums (hits so far / p) over hit ranks p <= k.
    """
    h = hits(recs, truth)
    # Hits of one user are at most the list length, so this window is bounded.
    h = h.withColumn("seen", F.row_number().over(Window.partitionBy("user_id").orderBy("rank")))
    aggs = []
    for k in ks:
        inside = F.col("rank") <= k
        aggs += [
            F.count_if(inside).alias(f"h_{k}"),
            F.sum(F.when(inside, 1.0 / _log2(F.col("rank") + 1)).otherwise(0.0)).alias(f"dcg_{k}"),
            F.sum(F.when(inside, F.when(F.col("rank") == 1, 1.0).otherwise(1.0 / _log2(F.col("rank")))).otherwise(0.0)).alias(f"dcgl_{k}"),
            F.sum(F.when(inside, F.col("seen") / F.col("rank")).otherwise(0.0)).alias(f"ap_{k}"),
        ]
    per_hit = h.groupBy("user_id").agg(*aggs)
    sizes = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("t"))
    out = sizes.join(per_hit, "user_id", "left")
    fill = {}
    for k in ks:
        fill.update({f"h_{k}": 0, f"dcg_{k}": 0.0, f"dcgl_{k}": 0.0, f"ap_{k}": 0.0})
    return out.fillna(fill)


def ranking_metrics(pu: DataFrame, ks: tuple[int, ...]) -> DataFrame:
    """One row per k: users, precision, recall, hit_rate, ndcg (standard), ndcg_log_rank,
    ndcg_list_ideal with zero-hit users skipped and scored zero, and map.

    One aggregation over the per-user table computes every k; no users gives 0.
    """
    names = ["precision", "recall", "hit_rate", "ndcg", "ndcg_log_rank", "ndcg_list_ideal_skip",
             "ndcg_list_ideal_zero", "map"]
    aggs = [F.count(F.lit(1)).alias("users")]
    t = F.col("t")
    for k in ks:
        h = F.col(f"h_{k}")
        std = F.col(f"dcg_{k}") / _ideal(F.least(F.lit(k), t), "standard")
        logr = F.col(f"dcgl_{k}") / _ideal(F.least(F.lit(k), t), "log_rank")
        listi = F.when(h > 0, F.col(f"dcg_{k}") / _ideal(h, "standard")).otherwise(F.lit(0.0))
        values = [
            h / F.lit(float(k)),
            h / t,
            F.when(h > 0, 1.0).otherwise(0.0),
            std,
            logr,
            F.when(h > 0, listi),
            listi,
            F.col(f"ap_{k}") / t,
        ]
        aggs += [F.avg(v).alias(f"{n}_{k}") for n, v in zip(names, values)]
    wide = pu.agg(*aggs)
    per_k = F.array(*[
        F.struct(F.lit(k).cast("int").alias("k"), *[F.coalesce(F.col(f"{n}_{k}"), F.lit(0.0)).alias(n) for n in names])
        for k in ks
    ])
    return wide.select("users", F.explode(per_k).alias("m")).select("m.k", "users", *[f"m.{n}" for n in names])


def rerank(recs: DataFrame, k: int) -> DataFrame:
    """Renumber each user's remaining recommendations 1.. in their rank order and keep the first k."""
    w = Window.partitionBy("user_id").orderBy("rank", "movie_id")
    return recs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
