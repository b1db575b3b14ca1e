"""Streaming jobs over a folder of captured tables.

Each job runs its Structured Streaming query over the captured input until
it has caught up, then reads the tables the query maintains and returns the
current result.  ``root`` names the folder for the query's tables and
checkpoints; passing the same root again resumes from the checkpoint, and
the default is a fresh folder for a one-off run.  The reference statements
give the batch answer the streams must equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions import json as J
from reelkit.plans import sqlparts as Q
from reelkit.plans.tables import valid
from reelkit.session import output_dir, use_utc
from reelkit.sources import bus
from reelkit.streaming import compaction as CP
from reelkit.streaming import ingest as IG
from reelkit.streaming import online as ON
from reelkit.streaming import sources as SS
from reelkit.streaming import state as ST


def _root(spark: SparkSession, root: str | None, job: str) -> str:
    use_utc(spark)
    return root or output_dir(spark, job)


def _ingested(spark: SparkSession, tables_dir: str, root: str | None) -> str:
    root = _root(spark, root, "event_ingest")
    IG.ingest(spark, SS.envelopes(spark, tables_dir, types=bus.SCHEMA_TYPES), root)
    return root


def read_event_stream(spark: SparkSession, tables_dir: str, prefix: str = "recsys", root: str | None = None) -> DataFrame:
    """All messages of the event topics under ``prefix``, read as a stream from the first one and stored as they are.

    ``sources.subscribe`` gives the same columns from a live broker.
    """
    root = _root(spark, root, "event_messages")
    writer = SS.captured(spark, tables_dir, prefix).writeStream.format("parquet")
    SS.run_until_caught_up(writer.option("path", f"{root}/messages").option("checkpointLocation", f"{root}/checkpoint"))
    return spark.read.schema(SS.ENVELOPE_SCHEMA).parquet(f"{root}/messages")


def ingest_event_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the bus into per-type snapshots and a quarantine; valid and invalid counts per schema type."""
    return IG.ingest_counts_from(spark, _ingested(spark, tables_dir, root))


INGEST_EVENT_STREAM_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT event_type, {Q.violations_sql()} AS reasons FROM docs WHERE event_type IN ('watch', 'rate', 'reco_requests', 'reco_responses')),
t AS (SELECT * FROM (VALUES ('watch'), ('rate'), ('reco_requests'), ('reco_responses')) v(event_type))
SELECT t.event_type, count(r.reasons) FILTER (WHERE len(r.reasons) = 0) AS valid,
  count(r.reasons) FILTER (WHERE len(r.reasons) > 0) AS invalid
FROM t LEFT JOIN r USING (event_type) GROUP BY t.event_type"""


def compact_snapshots(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the small files of ingested events; the events and files left per type and UTC day of arrival."""
    root = _ingested(spark, tables_dir, root)
    CP.compact(spark, root)
    return CP.stored_events(spark, root).groupBy("event_type", F.to_date("arrival").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("file").cast("int").alias("files"))


# As long as no day takes more than one file.
COMPACT_SNAPSHOTS_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT event_type, arrival, {Q.violations_sql()} AS reasons FROM docs WHERE event_type IN ('watch', 'rate', 'reco_requests', 'reco_responses'))
SELECT event_type, CAST(arrival AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events, 1 AS files FROM r WHERE len(reasons) = 0 GROUP BY ALL"""


def read_recent_snapshots(spark: SparkSession, tables_dir: str, root: str | None = None, n: int = 10) -> DataFrame:
    """Rate events of the newest ``n`` ingested snapshot batches, as training rating rows."""
    root = _ingested(spark, tables_dir, root)
    snaps = IG.recent_snapshots(spark, root, "rate", n)
    doc = J.parse(F.col("value"))
    return snaps.select(
        J.as_long(J.field(doc, "user_id")).alias("user_id"), J.as_long(J.field(doc, "movie_id")).alias("movie_id"),
        J.as_double(J.field(doc, "rating")).alias("rating"),
        F.floor(J.as_long(J.field(doc, "ts")) / 1000).cast("long").alias("timestamp"),
        "ingested_at", "partition", "offset")


def snapshot_csv_mirror(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The CSV copy (with header) kept of every ingested snapshot, read back."""
    root = _ingested(spark, tables_dir, root)
    return spark.read.option("header", "true").csv(f"{root.rstrip('/')}/csv")


def latest_interaction_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each user's latest watch and rate per movie, kept as keyed streaming state with expiry."""
    root = _root(spark, root, "interaction_state")
    ST.latest_interactions(spark, SS.envelopes(spark, tables_dir, dedupe=False), root)
    return ST.current_interactions(spark, root)


_EVENTS_SQL = f"""{Q.MESSAGES},
ev AS (
  SELECT event_type, "partition", "offset", {Q.jint('doc', 'ts')} AS ts, {Q.jint('doc', 'user_id')} AS user_id,
    {Q.jint('doc', 'movie_id')} AS movie_id,
    CASE WHEN event_type = 'watch' THEN {Q.jnum('doc', 'progress')} ELSE {Q.jnum('doc', 'rating')} END AS value,
    {Q.violations_sql()} AS reasons
  FROM docs WHERE event_type IN ('watch', 'rate')
), good AS (SELECT * FROM ev WHERE len(reasons) = 0)"""

LATEST_INTERACTION_STATE_SQL = f"""WITH {_EVENTS_SQL},
latest AS (SELECT event_type, user_id, movie_id, arg_max(ts, (ts, "partition", "offset")) AS ts,
  arg_max(value, (ts, "partition", "offset")) AS value FROM good GROUP BY ALL)
SELECT * FROM latest WHERE ts >= (SELECT max(ts) FROM good) - CASE WHEN event_type = 'watch' THEN 3600000 ELSE 86400000 END"""


def upsert_current_ratings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge streamed rate events into the current-rating table (latest per user and movie wins)."""
    root = _root(spark, root, "current_ratings")
    ST.upsert_ratings(spark, valid(spark, tables_dir), SS.envelopes(spark, tables_dir, dedupe=False), root)
    return ST.current_ratings_table(spark, root)


UPSERT_CURRENT_RATINGS_SQL = f"""WITH {_EVENTS_SQL}, {Q.VALID_RATINGS},
alls AS (
  SELECT user_id, movie_id, rating, "timestamp", 'base' AS source, 0 AS sr FROM valid
  UNION ALL SELECT user_id, movie_id, value, CAST(floor(ts / 1000) AS BIGINT), 'stream', 1 FROM good WHERE event_type = 'rate'
)
SELECT user_id, movie_id, arg_max(rating, ("timestamp", sr, rating)) AS rating, max("timestamp") AS "timestamp",
  arg_max(source, ("timestamp", sr, rating)) AS source FROM alls GROUP BY user_id, movie_id"""


def online_evaluation_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                             window_minutes: int = 120) -> DataFrame:
    """Responses correlated with watches of their request within the window, as a streamed session table."""
    root = _root(spark, root, "online_sessions")
    ON.correlate_sessions(spark, SS.envelopes(spark, tables_dir, dedupe=False), root, window_minutes)
    return ON.sessions_from(spark, root)


ONLINE_EVALUATION_STREAM_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT {Q.jstr('doc', 'request_id')} AS request_id, {Q.jint('doc', 'ts')} AS ts, {Q.jintarray('doc', 'movie_ids')} AS ids,
        {Q.jstr('doc', 'model_version')} AS model_version, arrival, "offset", "partition", topic
      FROM docs WHERE event_type = 'reco_responses' AND is_json),
rv AS (SELECT * FROM r WHERE request_id IS NOT NULL AND request_id <> '' AND ts IS NOT NULL AND ids IS NOT NULL),
latest AS (SELECT request_id, arg_max(ts, (arrival, "offset", "partition", topic)) AS ts,
  arg_max(ids, (arrival, "offset", "partition", topic)) AS ids,
  arg_max(model_version, (arrival, "offset", "partition", topic)) AS model_version FROM rv GROUP BY request_id),
w AS (SELECT {Q.jstr('doc', 'recommendation_request_id')} AS request_id, {Q.jint('doc', 'movie_id')} AS movie_id,
        TRY_CAST({Q.jstr('doc', 'timestamp')} AS TIMESTAMP) AS wt, {Q.jstr('doc', 'event_type')} AS et
      FROM docs WHERE event_type = 'user_interactions' AND is_json),
m AS (SELECT l.request_id, list_sort(list_distinct(list(w.movie_id) FILTER (WHERE w.movie_id IS NOT NULL))) AS watched
      FROM latest l JOIN w ON w.request_id = l.request_id AND w.et = 'movie_watched' AND w.wt IS NOT NULL
        AND w.wt >= make_timestamp(l.ts * 1000) AND w.wt <= make_timestamp(l.ts * 1000) + INTERVAL 120 MINUTE
      GROUP BY l.request_id)
SELECT l.request_id, l.model_version, coalesce(m.watched, []::BIGINT[]) AS watched,
  len(list_intersect(coalesce(m.watched, []::BIGINT[]), l.ids)) > 0 AS hit
FROM latest l LEFT JOIN m USING (request_id)"""


def service_metrics_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Request rate and server error share per endpoint in sliding 5-minute windows every 30 seconds."""
    root = _root(spark, root, "service_windows")
    log = SS.stream_table(spark, tables_dir, "request_log", SS.REQUEST_LOG_SCHEMA)
    ON.service_windows(spark, log, root)
    return ON.current_windows(spark, root)


SERVICE_METRICS_STREAM_SQL = """WITH s AS (
  SELECT endpoint, status, epoch_us(ts) AS us FROM request_log
), w AS (
  SELECT endpoint, status, unnest(generate_series(us - us % 30000000 - 270000000, us - us % 30000000, 30000000)) AS start_us FROM s
)
SELECT endpoint, make_timestamp(start_us) AS window_start, count(*) AS requests,
  count_if(status BETWEEN 500 AND 599) AS server_errors, count(*) / 300.0 AS rate,
  100.0 * count_if(status BETWEEN 500 AND 599) / count(*) AS error_pct
FROM w GROUP BY endpoint, start_us"""
