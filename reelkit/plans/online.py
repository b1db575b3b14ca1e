"""Online evaluation jobs over served responses and later watches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import online as O
from reelkit.operators.quantiles import exact_percentiles
from reelkit.plans import sqlparts as Q
from reelkit.plans.events import messages
from reelkit.session import output_dir
from reelkit.sources import bus

_SESSIONS_SQL = f"""{Q.MESSAGES},
resp AS (SELECT "offset", arrival, {Q.jstr('doc', 'request_id')} AS request_id, {Q.jint('doc', 'user_id')} AS user_id,
                {Q.jstr('doc', 'model_version')} AS model_version, {Q.jintarray('doc', 'movie_ids')} AS movie_ids,
                {Q.jnum('doc', 'latency_ms')} AS latency_ms, "partition", topic
         FROM docs WHERE event_type = 'reco_responses' AND is_json),
latest AS (SELECT request_id, arg_max_null(user_id, (arrival, "offset", "partition", topic)) AS user_id,
                  arg_max_null(model_version, (arrival, "offset", "partition", topic)) AS model_version,
                  arg_max_null(movie_ids, (arrival, "offset", "partition", topic)) AS movie_ids,
                  arg_max_null(latency_ms, (arrival, "offset", "partition", topic)) AS latency_ms
           FROM resp WHERE request_id IS NOT NULL AND request_id <> '' GROUP BY request_id),
w AS (SELECT {Q.jstr('doc', 'recommendation_request_id')} AS request_id, {Q.jint('doc', 'movie_id')} AS movie_id,
             {Q.jint('doc', 'recommendation_rank')} AS rank, {Q.jnum('doc', 'watch_duration_minutes')} AS duration,
             {Q.jnum('doc', 'watch_completion')} AS completion, json_exists(doc, '$.watch_completion') AS has_completion
      FROM docs WHERE event_type = 'user_interactions' AND is_json AND {Q.jstr('doc', 'event_type')} = 'movie_watched'),
wv AS (SELECT * FROM w WHERE request_id IS NOT NULL AND request_id <> ''),
ws AS (SELECT request_id, list_sort(list_distinct(list(movie_id))) AS watched,
              list_sort(list_distinct(list(rank))) AS watched_ranks FROM wv GROUP BY request_id),
sess AS (SELECT l.*, coalesce(ws.watched, []::BIGINT[]) AS watched, coalesce(ws.watched_ranks, []::BIGINT[]) AS watched_ranks
         FROM latest l LEFT JOIN ws USING (request_id))"""


def attribute_watches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served response with the movies watched under its request id and the listed ones hit."""
    s = O.sessions(messages(spark, tables_dir))
    return s.select(
        "request_id", "user_id", "model_version", "movie_ids", "watched",
        O.hits(F.col("movie_ids"), F.col("watched")).alias("hits"),
    )


ATTRIBUTE_WATCHES_SQL = f"""WITH {_SESSIONS_SQL}
SELECT request_id, user_id, model_version, movie_ids, watched,
  list_filter(h, lambda x, i: list_position(h, x) = i) AS hits
FROM (SELECT *, list_filter(movie_ids, lambda x: list_contains(watched, x)) AS h FROM sess)"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per served response: items shown, distinct watched ranks, their count and the watch rate."""
    s = O.sessions(messages(spark, tables_dir))
    shown = F.coalesce(F.size("movie_ids"), F.lit(0)).cast("int")
    ranks = F.array_compact(F.col("watched_ranks")).cast("array<int>")
    return s.select("request_id", shown.alias("shown"), ranks.alias("watched_ranks")).select(
        "request_id", "shown", F.size("watched_ranks").cast("int").alias("watched"),
        F.when(F.col("shown") > 0, F.size("watched_ranks") / F.col("shown")).alias("watch_rate"), "watched_ranks",
    )


SESSION_SUMMARY_SQL = f"""WITH {_SESSIONS_SQL}
SELECT request_id, CAST(coalesce(len(movie_ids), 0) AS INTEGER) AS shown,
  CAST(len(list_filter(watched_ranks, lambda x: x IS NOT NULL)) AS INTEGER) AS watched,
  CASE WHEN coalesce(len(movie_ids), 0) > 0 THEN len(list_filter(watched_ranks, lambda x: x IS NOT NULL)) / len(movie_ids) END AS watch_rate,
  CAST(list_filter(watched_ranks, lambda x: x IS NOT NULL) AS INTEGER[]) AS watched_ranks FROM sess"""


def engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean watch duration and completion and median rank of watches; nulls and zeros ignored.

    An absent completion key counts as a full watch (1.0); request ids need
    not match a response.
    """
    w = bus.interactions(messages(spark, tables_dir)).filter(F.col("interaction_type") == "movie_watched")
    completion = F.when(F.col("has_completion"), F.col("completion")).otherwise(F.lit(1.0))

    def nz(c):
        return F.when(c != 0, c)

    return w.agg(
        F.count_if(F.col("duration").isNotNull() & (F.col("duration") != 0)).alias("watched"),
        F.avg(nz(F.col("duration"))).alias("mean_duration"),
        F.avg(nz(completion)).alias("mean_completion"),
        F.median(nz(F.col("rank").cast("double"))).alias("median_rank"),
    )


ENGAGEMENT_SQL = f"""WITH {Q.MESSAGES},
w AS (SELECT {Q.jnum('doc', 'watch_duration_minutes')} AS duration,
             CASE WHEN json_exists(doc, '$.watch_completion') THEN {Q.jnum('doc', 'watch_completion')} ELSE 1.0 END AS completion,
             {Q.jint('doc', 'recommendation_rank')} AS rank
      FROM docs WHERE event_type = 'user_interactions' AND is_json AND {Q.jstr('doc', 'event_type')} = 'movie_watched')
SELECT count(*) FILTER (WHERE duration IS NOT NULL AND duration <> 0) AS watched,
  avg(nullif(duration, 0)) AS mean_duration, avg(nullif(completion, 0)) AS mean_completion,
  median(nullif(rank, 0)::DOUBLE) AS median_rank FROM w"""


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response latency n, mean, p50, p95, p99 and max per model version and overall (version null)."""
    r = bus.responses(messages(spark, tables_dir)).filter(
        F.col("latency_ms").isNotNull() & F.col("model_version").isNotNull()
    )
    pct = exact_percentiles(r, ["model_version"], "latency_ms", [0.5, 0.95, 0.99])
    basic = r.groupBy("model_version").agg(F.avg("latency_ms").alias("mean"), F.max("latency_ms").alias("max"))
    per = pct.join(basic, "model_version")
    pct_all = exact_percentiles(r, [], "latency_ms", [0.5, 0.95, 0.99])
    basic_all = r.agg(F.avg("latency_ms").alias("mean"), F.max("latency_ms").alias("max")).collect()[0]
    overall = pct_all.select(
        F.lit(None).cast("string").alias("model_version"), "n",
        F.lit(basic_all["mean"]).cast("double").alias("mean"), "p50", "p95", "p99",
        F.lit(basic_all["max"]).cast("double").alias("max"),
    )
    cols = ["model_version", "n", "mean", "p50", "p95", "p99", "max"]
    return per.select(*cols).unionByName(overall.select(*cols))


LATENCY_SUMMARY_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT {Q.jstr('doc', 'model_version')} AS model_version, {Q.jnum('doc', 'latency_ms')} AS latency_ms
      FROM docs WHERE event_type = 'reco_responses' AND is_json),
v AS (SELECT * FROM r WHERE model_version IS NOT NULL AND latency_ms IS NOT NULL)
SELECT model_version, count(*) AS n, avg(latency_ms) AS mean, quantile_cont(latency_ms, 0.5) AS p50,
  quantile_cont(latency_ms, 0.95) AS p95, quantile_cont(latency_ms, 0.99) AS p99, max(latency_ms) AS max FROM v GROUP BY model_version
UNION ALL
SELECT NULL, count(*), avg(latency_ms), quantile_cont(latency_ms, 0.5), quantile_cont(latency_ms, 0.95),
  quantile_cont(latency_ms, 0.99), max(latency_ms) FROM v HAVING count(*) > 0"""


def online_evaluation_report(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Success rate, CTR, precision at 1/5/10 and latency of served sessions; written as JSON."""
    msgs = messages(spark, tables_dir)
    s = O.sessions(msgs, listed=True)
    lst = F.col("movie_ids")
    dist = F.array_distinct(lst)
    inter = F.size(F.array_intersect(dist, F.col("watched")))
    prec = {}
    for k in (1, 5, 10):
        top = F.array_distinct(F.slice(lst, 1, k))
        prec[k] = F.avg(F.when(F.size(dist) >= k, F.size(F.array_intersect(top, F.col("watched"))) / F.lit(float(k))))
    n_watches = O.watches(msgs).count()
    agg = s.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.when(inter > 0, 1.0).otherwise(0.0)).alias("success_rate"),
        F.avg(F.when(F.size(dist) > 0, inter / F.size(dist))).alias("ctr"),
        *[prec[k].alias(f"precision_at_{k}") for k in (1, 5, 10)],
        F.avg("latency_ms").alias("latency_mean"),
    )
    lat = exact_percentiles(s, [], "latency_ms", [0.5, 0.95], ["latency_p50", "latency_p95"]).select(
        "latency_p50", "latency_p95"
    ).collect()
    p50, p95 = (lat[0]["latency_p50"], lat[0]["latency_p95"]) if lat else (None, None)
    report = agg.select(
        "sessions", F.lit(n_watches).cast("long").alias("watches"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
          ["success_rate", "ctr", "precision_at_1", "precision_at_5", "precision_at_10"]],
        "latency_mean", F.lit(p50).cast("double").alias("latency_p50"), F.lit(p95).cast("double").alias("latency_p95"),
    )
    if not write:
        return report
    out = output_dir(spark, "online_evaluation")
    report.coalesce(1).write.mode("error").json(out)
    return spark.read.schema(report.schema).json(out)


ONLINE_EVALUATION_REPORT_SQL = f"""WITH {_SESSIONS_SQL.replace("FROM resp WHERE", "FROM resp WHERE movie_ids IS NOT NULL AND")},
s AS (SELECT *, list_distinct(movie_ids) AS dist FROM sess)
SELECT count(*) AS sessions, (SELECT count(*) FROM wv) AS watches,
  coalesce(avg(CASE WHEN len(list_intersect(dist, watched)) > 0 THEN 1.0 ELSE 0.0 END), 0) AS success_rate,
  coalesce(avg(CASE WHEN len(dist) > 0 THEN len(list_intersect(dist, watched)) / len(dist) END), 0) AS ctr,
  coalesce(avg(CASE WHEN len(dist) >= 1 THEN len(list_intersect(list_distinct(movie_ids[1:1]), watched)) / 1.0 END), 0) AS precision_at_1,
  coalesce(avg(CASE WHEN len(dist) >= 5 THEN len(list_intersect(list_distinct(movie_ids[1:5]), watched)) / 5.0 END), 0) AS precision_at_5,
  coalesce(avg(CASE WHEN len(dist) >= 10 THEN len(list_intersect(list_distinct(movie_ids[1:10]), watched)) / 10.0 END), 0) AS precision_at_10,
  avg(latency_ms) AS latency_mean, quantile_cont(latency_ms, 0.5) AS latency_p50, quantile_cont(latency_ms, 0.95) AS latency_p95
FROM s"""


def windowed_success(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Share of successful responses followed, within the window, by the same user watching a listed movie.

    Time is cut into buckets as long as the window, so a window ends in the
    bucket after its own.  Of a user's watches of a movie only the last time
    in the response's bucket and the first in the next can decide, so every
    listed movie meets two rows, however often it was watched.
    """
    length = minutes * 60000
    msgs = messages(spark, tables_dir)
    r = bus.responses(msgs).filter(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull() & (F.col("status") == 200)
    ).select(*bus.POSITION, "ts", "user_id", "model_version", "movie_ids")
    bucket = F.floor(F.col("ts") / length).cast("long")
    watched = bus.watches(msgs).withColumn("bucket", bucket).groupBy("user_id", "movie_id", "bucket").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    listed = r.select(*bus.POSITION, "ts", "user_id", bucket.alias("own"), F.explode(F.array_distinct("movie_ids")).alias("movie_id"))
    listed = listed.select("*", F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("bucket"))
    inside = F.when(F.col("bucket") == F.col("own"), F.col("last_ts") > F.col("ts")).otherwise(F.col("first_ts") < F.col("ts") + length)
    matched = listed.join(watched, ["user_id", "movie_id", "bucket"]).filter(inside).select(*bus.POSITION).distinct()
    flagged = r.join(matched.withColumn("ok", F.lit(1)), bus.POSITION, "left")
    per = flagged.filter(F.col("model_version").isNotNull()).groupBy("model_version").agg(
        F.count(F.lit(1)).alias("responses"), F.count("ok").alias("successes")
    )
    overall = flagged.agg(F.count(F.lit(1)).alias("responses"), F.count("ok").alias("successes")).select(
        F.lit(None).cast("string").alias("model_version"), "responses", "successes"
    )
    both = per.unionByName(overall)
    return both.withColumn("rate", F.try_divide(F.col("successes").cast("double"), F.col("responses")))


WINDOWED_SUCCESS_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT topic, "partition", "offset", {Q.jint('doc', 'ts')} AS ts, {Q.jint('doc', 'user_id')} AS user_id,
             {Q.jint('doc', 'status')} AS status, {Q.jstr('doc', 'model_version')} AS model_version,
             {Q.jintarray('doc', 'movie_ids')} AS movie_ids FROM docs WHERE event_type = 'reco_responses' AND is_json),
rv AS (SELECT * FROM r WHERE ts IS NOT NULL AND user_id IS NOT NULL AND status = 200),
w AS (SELECT {Q.jint('doc', 'ts')} AS ts, {Q.jint('doc', 'user_id')} AS user_id, {Q.jint('doc', 'movie_id')} AS movie_id
      FROM docs WHERE event_type = 'watch' AND is_json),
f AS (SELECT rv.*, EXISTS (SELECT 1 FROM w WHERE w.user_id = rv.user_id AND list_contains(rv.movie_ids, w.movie_id)
                             AND w.ts > rv.ts AND w.ts < rv.ts + 30 * 60000) AS ok FROM rv)
SELECT model_version, count(*) AS responses, count(*) FILTER (WHERE ok) AS successes,
  count(*) FILTER (WHERE ok) / count(*) AS rate FROM f WHERE model_version IS NOT NULL GROUP BY model_version
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE ok), CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ok) / count(*) END FROM f"""
