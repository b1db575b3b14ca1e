"""Streamed online evaluation and live service windows.

``correlate_sessions`` matches watches to the response whose request they name,
if they fall within ``window_minutes`` after it.  Each micro-batch stores its
responses and watches by day of event, then joins its responses to all stored
watches and its watches to all stored responses, reading only the days that the
window can touch.  A match is thus found whichever side arrives first and
however late the other comes, and nothing is kept in memory between batches.  A
batch that is replayed after a failure stores rows again, which ``sessions_from``
absorbs: it keeps the latest response per request id and its distinct watched
movies, the table the online metric jobs read.

``service_windows`` keeps request counts and server errors per endpoint in
sliding five-minute windows every 30 seconds.  Every row counts however late
it arrives, so no watermark drops data; each micro-batch's changed windows
are appended with the batch id and the newest value per window is current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.times import from_millis
from reelkit.operators.service import is_server_error
from reelkit.sources import bus
from reelkit.streaming.sources import run_until_caught_up

_RESPONSES = "request_id string, topic string, partition int, offset long, arrival timestamp, model_version string, movie_ids array<long>, day string"


def response_rows(envelopes: DataFrame) -> DataFrame:
    """Responses that can be matched, with the day they were served on."""
    r = bus.responses(envelopes, dedupe=False).filter(
        F.col("request_id").isNotNull() & (F.col("request_id") != "") & F.col("ts").isNotNull()
        & F.col("movie_ids").isNotNull())
    r = r.select("request_id", "topic", "partition", "offset", "arrival", "ts", "model_version", "movie_ids",
                 from_millis(F.col("ts")).alias("r_time"))
    return r.withColumn("day", F.coalesce(_day(F.col("r_time")), F.lit("none")))


def watch_rows(envelopes: DataFrame) -> DataFrame:
    """Watches that name a request, with the day they happened on."""
    w = bus.interactions(envelopes, dedupe=False).filter(
        (F.col("interaction_type") == "movie_watched") & F.col("request_id").isNotNull() & (F.col("request_id") != ""))
    w = w.withColumn("w_time", F.try_to_timestamp(F.col("timestamp_text"))).filter(F.col("w_time").isNotNull())
    return w.select(F.col("request_id").alias("w_request_id"), F.col("movie_id").alias("watched_id"), "w_time",
                    _day(F.col("w_time")).alias("day"))


def _day(time: Column) -> Column:
    return F.to_date(time).cast("string")


def _on_days_of(table: DataFrame, rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """The partitions of ``table`` for every day between ``first`` and ``last`` of any of ``rows``."""
    days = rows.select(F.explode(F.sequence(F.to_date(first), F.to_date(last)).cast("array<string>")).alias("day")).distinct()
    return table.filter(F.col("day").isin([row["day"] for row in days.collect()]))


def correlate_sessions(spark: SparkSession, envelopes: DataFrame, root: str, window_minutes: int = 120):
    """Run the correlation: ``root/responses``, ``root/watches`` and ``root/matches`` (response position, movie)."""
    root = root.rstrip("/")
    window = F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    r_time, w_time = F.col("r_time"), F.col("w_time")

    def pairs(r: DataFrame, w: DataFrame) -> DataFrame:
        same = (F.col("request_id") == F.col("w_request_id")) & w_time.between(r_time, r_time + window)
        return r.drop("day").join(w.drop("day"), same).select("request_id", "topic", "partition", "offset", "watched_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        r, w = response_rows(batch).persist(), watch_rows(batch).persist()
        r.write.mode("append").partitionBy("day").parquet(f"{root}/responses")
        w.write.mode("append").partitionBy("day").parquet(f"{root}/watches")
        session = batch.sparkSession
        all_r = session.read.schema(r.schema).parquet(f"{root}/responses")
        all_w = session.read.schema(w.schema).parquet(f"{root}/watches")
        found = pairs(r, _on_days_of(all_w, r, r_time, r_time + window)).unionByName(
            pairs(_on_days_of(all_r, w, w_time - window, w_time), w))
        found.distinct().write.mode("append").parquet(f"{root}/matches")
        r.unpersist()
        w.unpersist()

    writer = envelopes.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoints/sessions")
    return run_until_caught_up(writer)


def sessions_from(spark: SparkSession, root: str) -> DataFrame:
    """One row per request id: its latest response, the distinct watched movies ascending and a hit flag."""
    root = root.rstrip("/")
    resp = spark.read.schema(_RESPONSES).parquet(f"{root}/responses")
    latest = resp.groupBy("request_id").agg(F.max_by(
        F.struct("topic", "partition", "offset", "model_version", "movie_ids"),
        F.struct("arrival", "offset", "partition", "topic")).alias("r")).select("request_id", "r.*")
    pos = ["request_id", "topic", "partition", "offset"]
    matches = spark.read.parquet(f"{root}/matches").groupBy(*pos).agg(
        F.sort_array(F.collect_set("watched_id")).alias("watched"))
    joined = latest.join(matches, pos, "left")
    watched = F.coalesce(F.col("watched"), F.array().cast("array<bigint>"))
    return joined.select("request_id", "model_version", watched.alias("watched"),
                         (F.size(F.array_intersect(watched, F.col("movie_ids"))) > 0).alias("hit"))


def service_windows(spark: SparkSession, log: DataFrame, root: str, length: str = "5 minutes", slide: str = "30 seconds"):
    """Run the sliding-window counts query; changed windows go to ``root/windows`` with the batch id."""
    root = root.rstrip("/")
    agg = log.groupBy("endpoint", F.window("ts", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_server_error()).alias("server_errors"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select("endpoint", F.col("w.start").alias("window_start"), "requests", "server_errors",
                     F.lit(batch_id).alias("batch_id")).write.mode("append").parquet(f"{root}/windows")

    writer = agg.writeStream.outputMode("update").foreachBatch(append).option(
        "checkpointLocation", f"{root}/_checkpoints/windows")
    return run_until_caught_up(writer)


def current_windows(spark: SparkSession, root: str, seconds: int = 300) -> DataFrame:
    """The newest value of every window, with rate per second and server error percent."""
    log = spark.read.parquet(f"{root.rstrip('/')}/windows")
    newest = log.groupBy("endpoint", "window_start").agg(
        F.max_by(F.struct("requests", "server_errors"), "batch_id").alias("v")).select("endpoint", "window_start", "v.*")
    return newest.select("endpoint", "window_start", "requests", "server_errors",
                         (F.col("requests") / F.lit(float(seconds))).alias("rate"),
                         (100.0 * F.col("server_errors") / F.col("requests")).alias("error_pct"))
