"""Offline evaluation jobs of popularity lists on chronological splits.

The common setting: valid ratings split at a date (train before it), a
list fitted on train and given to every user, and each user's truth set T
(distinct test movies rated at least 4).  Users with an empty T are not
evaluated; metrics are unweighted means over users and 0 without users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import metrics as M
from reelkit.operators import popularity as P
from reelkit.operators import splits as S
from reelkit.plans import sqlparts as Q
from reelkit.plans.splits import DEFAULT_CUT, epoch_seconds
from reelkit.plans.tables import items, valid
from reelkit.session import output_dir

KS = (5, 10, 20)


def date_setting(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT, positive_ids: bool = False):
    v = valid(spark, tables_dir, positive_ids)
    c = epoch_seconds(cut)
    return v.filter(F.col("timestamp") < c), v.filter(F.col("timestamp") >= c)


def count_list(train: DataFrame, k: int = 20) -> DataFrame:
    return P.top_list(P.count_scores(train), "rating_count", k)


def _popularity_metrics(spark, tables_dir, ks=KS):
    train, test = date_setting(spark, tables_dir)
    pu = M.per_user(count_list(train, max(ks)), M.truth_sets(test), ks)
    return M.ranking_metrics(pu, ks)


def precision_recall_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall at 5, 10 and 20 of the most-rated list on the date split."""
    return _popularity_metrics(spark, tables_dir).select("k", "precision", "recall", "users")


SETTING_SQL = f"""{Q.VALID_RATINGS},
train AS (SELECT * FROM valid WHERE "timestamp" < 973036800),
test AS (SELECT * FROM valid WHERE "timestamp" >= 973036800),
cnt AS (SELECT movie_id, count(*) AS c FROM train GROUP BY movie_id),
lst AS (SELECT movie_id, CAST(row_number() OVER (ORDER BY round(c, 9) DESC, movie_id) AS INTEGER) AS rank FROM cnt ORDER BY round(c, 9) DESC, movie_id LIMIT 20),
truth AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4),
sizes AS (SELECT user_id, count(*) AS t FROM truth GROUP BY user_id),
hit AS (SELECT tr.user_id, l.rank FROM truth tr JOIN lst l USING (movie_id)),
ks AS (SELECT * FROM (VALUES (5), (10), (20)) v(k)),
pu AS (
  SELECT s.user_id, ks.k, s.t,
    (SELECT count(*) FROM hit WHERE hit.user_id = s.user_id AND hit.rank <= ks.k) AS h,
    (SELECT coalesce(sum(1 / log2(rank + 1)), 0) FROM hit WHERE hit.user_id = s.user_id AND hit.rank <= ks.k) AS dcg,
    (SELECT coalesce(sum(CASE WHEN rank = 1 THEN 1 ELSE 1 / log2(rank) END), 0) FROM hit WHERE hit.user_id = s.user_id AND hit.rank <= ks.k) AS dcgl,
    (SELECT coalesce(sum(1 / log2(p + 1)), 0) FROM range(1, least(ks.k, s.t) + 1) r(p)) AS idcg,
    (SELECT coalesce(sum(CASE WHEN p = 1 THEN 1 ELSE 1 / log2(p) END), 0) FROM range(1, least(ks.k, s.t) + 1) r(p)) AS idcgl,
    (SELECT coalesce(sum(1 / log2(p + 1)), 0) FROM range(1, (SELECT count(*) FROM hit WHERE hit.user_id = s.user_id AND hit.rank <= ks.k) + 1) r(p)) AS idcgh,
    (SELECT coalesce(sum(seen / rank), 0) FROM (SELECT rank, row_number() OVER (ORDER BY rank) AS seen FROM hit WHERE hit.user_id = s.user_id) x WHERE rank <= ks.k) AS ap
  FROM sizes s, ks
)"""

PRECISION_RECALL_SQL = f"""WITH {SETTING_SQL}
SELECT ks.k, coalesce(avg(h / ks.k), 0) AS precision, coalesce(avg(h / t), 0) AS recall, count(pu.user_id) AS users
FROM ks LEFT JOIN pu USING (k) GROUP BY ks.k"""


def hit_rate_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of evaluated users with a hit in the first k of the most-rated list."""
    return _popularity_metrics(spark, tables_dir).select("k", "hit_rate")


HIT_RATE_SQL = f"""WITH {SETTING_SQL}
SELECT ks.k, coalesce(avg(CASE WHEN h > 0 THEN 1.0 ELSE 0.0 END), 0) AS hit_rate FROM ks LEFT JOIN pu USING (k) GROUP BY ks.k"""


def ndcg_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCG at k with the ideal of min(k, |T|) hits."""
    return _popularity_metrics(spark, tables_dir).select("k", "ndcg")


NDCG_STANDARD_SQL = f"""WITH {SETTING_SQL}
SELECT ks.k, coalesce(avg(dcg / idcg), 0) AS ndcg FROM ks LEFT JOIN pu USING (k) GROUP BY ks.k"""


def ndcg_list_ideal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCG at k whose ideal holds only the hits found; zero-hit users skipped or scored 0."""
    m = _popularity_metrics(spark, tables_dir)
    skip = m.select("k", F.lit(True).alias("skip_zero"), F.col("ndcg_list_ideal_skip").alias("ndcg"))
    zero = m.select("k", F.lit(False).alias("skip_zero"), F.col("ndcg_list_ideal_zero").alias("ndcg"))
    return skip.unionByName(zero)


NDCG_LIST_IDEAL_SQL = f"""WITH {SETTING_SQL},
b AS (SELECT * FROM (VALUES (true), (false)) v(skip_zero))
SELECT ks.k, b.skip_zero,
  coalesce(CASE WHEN b.skip_zero THEN avg(CASE WHEN h > 0 THEN dcg / idcgh END) ELSE avg(CASE WHEN h > 0 THEN dcg / idcgh ELSE 0 END) END, 0) AS ndcg
FROM ks CROSS JOIN b LEFT JOIN pu ON pu.k = ks.k GROUP BY ks.k, b.skip_zero"""


def ndcg_log_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCG variant whose gain is 1 at rank 1 and 1/log2(rank) after."""
    return _popularity_metrics(spark, tables_dir).select("k", F.col("ndcg_log_rank").alias("ndcg"))


NDCG_LOG_RANK_SQL = f"""WITH {SETTING_SQL}
SELECT ks.k, coalesce(avg(dcgl / idcgl), 0) AS ndcg FROM ks LEFT JOIN pu USING (k) GROUP BY ks.k"""


def mean_average_precision(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """MAP at k, each user's sum divided by |T|."""
    return _popularity_metrics(spark, tables_dir, (k,)).select("k", "map")


MAP_SQL = f"""WITH {SETTING_SQL}
SELECT 20 AS k, coalesce(avg(ap / t), 0) AS map FROM pu WHERE k = 20"""


def catalog_coverage(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Distinct movies shown to evaluated users over the catalogue and over the test movies."""
    train, test = date_setting(spark, tables_dir)
    lst = count_list(train, k)
    evaluated = M.truth_sets(test).select("user_id").distinct()
    n_users = evaluated.count()
    recommended = lst.select("movie_id").distinct().count() if n_users > 0 else 0
    n_cat = items(spark, tables_dir).select("movie_id").distinct().count()
    n_test = test.select("movie_id").distinct().count()
    spark_row = [(recommended, recommended / n_cat if n_cat else None, recommended / n_test if n_test else None)]
    return spark.createDataFrame(spark_row, "recommended bigint, catalog_coverage double, test_coverage double")


CATALOG_COVERAGE_SQL = f"""WITH {Q.CATALOGUE}, {SETTING_SQL},
r AS (SELECT count(DISTINCT movie_id) AS recommended FROM lst WHERE (SELECT count(*) FROM sizes) > 0)
SELECT recommended, recommended / (SELECT count(DISTINCT movie_id) FROM catalogue) AS catalog_coverage,
  recommended / (SELECT count(DISTINCT movie_id) FROM test) AS test_coverage FROM r"""


def proxy_rmse(spark: SparkSession, tables_dir: str, assumed: float = 4.0, k: int = 20) -> DataFrame:
    """RMSE of an assumed rating on listed movies the user rated in test (not a prediction error)."""
    train, test = date_setting(spark, tables_dir)
    lst = count_list(train, k)
    evaluated = M.truth_sets(test).select("user_id").distinct()
    rows = test.join(F.broadcast(lst.select("movie_id")), "movie_id").join(evaluated, "user_id", "left_semi")
    per_user = rows.groupBy("user_id").agg(F.sqrt(F.avg(F.pow(F.col("rating") - assumed, 2))).alias("rmse"))
    return per_user.agg(F.avg("rmse").alias("proxy_rmse"), F.count(F.lit(1)).alias("users"))


PROXY_RMSE_SQL = f"""WITH {SETTING_SQL},
pr AS (SELECT user_id, sqrt(avg(pow(rating - 4.0, 2))) AS rmse FROM test
       WHERE movie_id IN (SELECT movie_id FROM lst) AND user_id IN (SELECT user_id FROM sizes) GROUP BY user_id)
SELECT avg(rmse) AS proxy_rmse, count(*) AS users FROM pr"""


def evaluate_popularity_offline(spark: SparkSession, tables_dir: str, k: int = 20, write: bool = True) -> DataFrame:
    """Weighted popularity on the date split: precision, recall and hit-ideal NDCG at 5, 10, 20.

    Users with no hit are left out of NDCG only.  The report is written as JSON.
    """
    train, test = date_setting(spark, tables_dir, positive_ids=True)
    lst = P.top_list(P.weighted_scores(train), "score", k)
    pu = M.per_user(lst, M.truth_sets(test), KS)
    m = M.ranking_metrics(pu, KS).select("k", "precision", "recall", F.col("ndcg_list_ideal_skip").alias("ndcg"), "users")
    if not write:
        return m
    out = output_dir(spark, "offline_evaluation")
    m.coalesce(1).write.mode("error").json(out)
    return spark.read.schema(m.schema).json(out)


EVALUATE_POPULARITY_OFFLINE_SQL = f"""WITH {SETTING_SQL.replace('rating BETWEEN 0.5 AND 5 AND "timestamp" > 0', 'rating BETWEEN 0.5 AND 5 AND "timestamp" > 0 AND user_id > 0 AND movie_id > 0').replace(
    "cnt AS (SELECT movie_id, count(*) AS c FROM train GROUP BY movie_id)",
    "cnt AS (SELECT movie_id, 0.7 * count(*) + 0.3 * count(*) * avg(rating) AS c FROM train GROUP BY movie_id)")}
SELECT ks.k, coalesce(avg(h / ks.k), 0) AS precision, coalesce(avg(h / t), 0) AS recall,
  coalesce(avg(CASE WHEN h > 0 THEN dcg / idcgh END), 0) AS ndcg, count(pu.user_id) AS users
FROM ks LEFT JOIN pu USING (k) GROUP BY ks.k"""


def compare_popularity_models(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Count, weighted and decayed popularity on the date split; the best model per metric.

    Ties for best go to the earlier model in the order count, weighted, decayed.
    """
    train, test = date_setting(spark, tables_dir)
    t_max = train.agg(F.max("timestamp")).first()[0]
    lists = [
        ("count", count_list(train, k)),
        ("weighted", P.top_list(P.weighted_scores(train), "score", k)),
        ("decayed", P.top_list(P.decayed_scores(train, t_max=t_max), "score", k)),
    ]
    truth = M.truth_sets(test)
    rows = None
    for pos, (name, lst) in enumerate(lists):
        m = M.ranking_metrics(M.per_user(lst, truth, (10, 20)), (10, 20))
        pairs = F.array(
            F.struct(F.lit("precision_at_10").alias("metric"), F.when(F.col("k") == 10, F.col("precision")).alias("value")),
            F.struct(F.lit("recall_at_10").alias("metric"), F.when(F.col("k") == 10, F.col("recall")).alias("value")),
            F.struct(F.lit("ndcg_at_10").alias("metric"), F.when(F.col("k") == 10, F.col("ndcg")).alias("value")),
            F.struct(F.lit("map_at_20").alias("metric"), F.when(F.col("k") == 20, F.col("map")).alias("value")),
        )
        long = m.select(F.explode(pairs).alias("p")).select("p.*").filter(F.col("value").isNotNull())
        long = long.select(F.lit(name).alias("model"), F.lit(pos).alias("_pos"), "metric", "value")
        rows = long if rows is None else rows.unionByName(long)
    best = rows.groupBy("metric").agg(F.max_by(F.col("model"), F.struct(F.round("value", 9), -F.col("_pos"))).alias("_best"))
    return rows.join(best, "metric").select("model", "metric", "value", (F.col("model") == F.col("_best")).alias("is_best"))


def overfit_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Validation versus test NDCG@10 of weighted popularity on the time-fraction split."""
    split = S.split_by_time_fraction(valid(spark, tables_dir))
    train = split.filter(F.col("split") == "train")
    lst = P.top_list(P.weighted_scores(train), "score", k)
    out = {}
    for name in ("validation", "test"):
        part = split.filter(F.col("split") == name)
        m = M.ranking_metrics(M.per_user(lst, M.truth_sets(part), (k,)), (k,))
        out[name] = m.first()["ndcg"]
    val, test = out["validation"], out["test"]
    gap = 100.0 * (val - test) / val if val else 0.0
    status = "good" if gap < 10 else ("overfitting" if gap < 20 else "severe")
    return spark.createDataFrame([(val, test, gap, status)], "val_ndcg double, test_ndcg double, gap_pct double, status string")


def train_validate_test(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Weighted popularity fitted on the time-fraction train split, scored on validation and test.

    Each user is offered 2k movies, movies unknown in train are dropped and
    the list is cut to k; precision divides by the list length.  Also
    recall, standard NDCG and the proxy RMSE, per split (scalars per split).
    """
    split = S.split_by_time_fraction(valid(spark, tables_dir))
    train = split.filter(F.col("split") == "train")
    known = train.select("movie_id").distinct()
    offered = P.top_list(P.weighted_scores(train), "score", 2 * k).join(known, "movie_id", "left_semi")
    kept = offered.orderBy("rank").limit(k).collect()
    lst = spark.createDataFrame([(i + 1, r["movie_id"]) for i, r in enumerate(kept)], "rank int, movie_id bigint")
    n_list = max(len(kept), 1)
    out = []
    for name in ("validation", "test"):
        part = split.filter(F.col("split") == name)
        truth = M.truth_sets(part)
        pu = M.per_user(lst, truth, (k,))
        m = pu.agg(
            F.count(F.lit(1)).alias("users"),
            F.avg(F.col(f"h_{k}") / F.lit(float(n_list))).alias("precision"),
            F.avg(F.col(f"h_{k}") / F.col("t")).alias("recall"),
        ).first()
        nd = M.ranking_metrics(pu, (k,)).first()["ndcg"]
        rm = part.join(F.broadcast(lst.select("movie_id")), "movie_id").join(truth.select("user_id").distinct(), "user_id", "left_semi")
        pr = rm.groupBy("user_id").agg(F.sqrt(F.avg(F.pow(F.col("rating") - 4.0, 2))).alias("r")).agg(F.avg("r")).first()[0]
        out.append((name, m["users"], m["precision"] or 0.0, m["recall"] or 0.0, nd, pr))
    return spark.createDataFrame(out, "split string, users bigint, precision double, recall double, ndcg double, proxy_rmse double")
