"""Provenance jobs over the append-only trace log, and the model catalogue.

Traces are posted per served request and sometimes re-posted; the current
trace per request is the last write.  "Newest" lists are per-group top-k:
``row_number() <= limit`` lets Spark cut each group to ``limit`` rows before
the shuffle (a window group limit), so a version or snapshot serving a large
share of requests never gathers all its rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.functions import json as J
from reelkit.functions.times import from_seconds
from reelkit.plans import sqlparts as Q
from reelkit.plans.tables import top_n
from reelkit.session import output_dir, use_utc
from reelkit.sources import bus
from reelkit.sources.catalogue import decode_line
from reelkit.sources.tables import table

TRACE_COLUMNS = [
    "request_id", "server_timestamp", "user_id", "model_version", "data_snapshot_id",
    "pipeline_git_sha", "container_image_digest", "latency_ms",
]
_TIE_ORDER = ["server_timestamp", "latency_ms", "model_version", "data_snapshot_id", "pipeline_git_sha",
              "container_image_digest", "user_id"]


def latest_traces(traces: DataFrame) -> DataFrame:
    """One trace per request id: the latest server time, ties by the remaining columns (nulls lowest)."""
    cols = [c for c in TRACE_COLUMNS if c != "request_id"]
    return traces.groupBy("request_id").agg(
        F.max_by(F.struct(*cols), F.struct(*_TIE_ORDER)).alias("t")
    ).select("request_id", *[F.col(f"t.{c}").alias(c) for c in cols])


def newest_per_group(df: DataFrame, group: str, limit: int) -> DataFrame:
    """Per group: the count of rows and the request ids of the newest ``limit`` rows."""
    w = Window.partitionBy(group).orderBy(F.col("server_timestamp").desc(), F.col("request_id").asc())
    head = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit)
    newest = head.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("_rn", "request_id"))).alias("_l")).select(
        group, F.transform("_l", lambda x: x["request_id"]).alias("newest")
    )
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(newest, group, "left")


def provenance_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current provenance trace per request (last write wins)."""
    return latest_traces(table(spark, tables_dir, "traces"))


_LATEST_SQL = """latest AS (
  SELECT request_id, arg_max_null(server_timestamp, (server_timestamp, latency_ms, model_version, data_snapshot_id, pipeline_git_sha,
         container_image_digest, user_id)) AS server_timestamp,
    arg_max_null(user_id, (server_timestamp, latency_ms, model_version, data_snapshot_id, pipeline_git_sha, container_image_digest, user_id)) AS user_id,
    arg_max_null(model_version, (server_timestamp, latency_ms, model_version, data_snapshot_id, pipeline_git_sha, container_image_digest, user_id)) AS model_version,
    arg_max_null(data_snapshot_id, (server_timestamp, latency_ms, model_version, data_snapshot_id, pipeline_git_sha, container_image_digest, user_id)) AS data_snapshot_id,
    arg_max_null(pipeline_git_sha, (server_timestamp, latency_ms, model_version, data_snapshot_id, pipeline_git_sha, container_image_digest, user_id)) AS pipeline_git_sha,
    arg_max_null(container_image_digest, (server_timestamp, latency_ms, model_version, data_snapshot_id, pipeline_git_sha, container_image_digest, user_id)) AS container_image_digest,
    arg_max_null(latency_ms, (server_timestamp, latency_ms, model_version, data_snapshot_id, pipeline_git_sha, container_image_digest, user_id)) AS latency_ms
  FROM traces GROUP BY request_id
)"""

PROVENANCE_LATEST_SQL = f"""WITH {_LATEST_SQL}
SELECT request_id, server_timestamp, user_id, model_version, data_snapshot_id, pipeline_git_sha, container_image_digest, latency_ms
FROM latest"""


def model_lineage(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Per model version: uses from the append log (re-posts count twice) and its newest request ids."""
    t = table(spark, tables_dir, "traces")
    return newest_per_group(t, "model_version", limit).select(
        "model_version", F.col("_n").alias("uses"), "newest"
    )


MODEL_LINEAGE_SQL = """SELECT model_version, count(*) AS uses,
  (list(request_id ORDER BY server_timestamp DESC, request_id))[1:100] AS newest FROM traces GROUP BY model_version"""


def snapshot_usage(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Per data snapshot (empty text included): current traces using it and the newest of them."""
    t = latest_traces(table(spark, tables_dir, "traces"))
    return newest_per_group(t, "data_snapshot_id", limit).select(
        "data_snapshot_id", F.col("_n").alias("predictions"), "newest"
    )


SNAPSHOT_USAGE_SQL = f"""WITH {_LATEST_SQL}
SELECT data_snapshot_id, count(*) AS predictions,
  (list(request_id ORDER BY server_timestamp DESC, request_id))[1:100] AS newest FROM latest GROUP BY data_snapshot_id"""


def audit_trail(spark: SparkSession, tables_dir: str, start: str | None = "2024-01-10", end: str | None = "2024-01-11",
                model_version: str | None = "als_v20240104_020000", user_id: int | None = None,
                limit: int = 100) -> DataFrame:
    """Newest-first listing of current traces in an inclusive time range, with the total before the limit.

    Without bounds the range is the last 24 hours before the newest trace.
    """
    use_utc(spark)
    limit = min(int(limit), 1000)
    t = latest_traces(table(spark, tables_dir, "traces"))
    if end is None:
        end_ts = t.agg(F.max("server_timestamp")).first()[0]
    else:
        end_ts = dt.datetime.fromisoformat(end).replace(tzinfo=dt.timezone.utc)
    start_ts = end_ts - dt.timedelta(hours=24) if start is None else dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    cond = F.col("server_timestamp").between(F.lit(start_ts), F.lit(end_ts))
    if model_version is not None:
        cond = cond & (F.col("model_version") == model_version)
    if user_id is not None:
        cond = cond & (F.col("user_id") == user_id)
    hits = t.filter(cond)
    total = hits.count()
    page = top_n(hits, [F.col("server_timestamp").desc(), F.col("request_id")], limit, "position")
    return page.select("position", "request_id", "server_timestamp", "user_id", F.lit(total).cast("long").alias("total"))


AUDIT_TRAIL_SQL = f"""WITH {_LATEST_SQL},
h AS (SELECT * FROM latest WHERE server_timestamp BETWEEN TIMESTAMPTZ '2024-01-10 00:00:00+00' AND TIMESTAMPTZ '2024-01-11 00:00:00+00'
      AND model_version = 'als_v20240104_020000')
SELECT CAST(row_number() OVER (ORDER BY server_timestamp DESC, request_id) AS INTEGER) AS position, request_id, server_timestamp,
  user_id, (SELECT count(*) FROM h) AS total FROM h ORDER BY server_timestamp DESC, request_id LIMIT 100"""


def provenance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of current traces overall and by model version, snapshot and image, in one aggregation."""
    t = latest_traces(table(spark, tables_dir, "traces"))
    pairs = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("model_version").alias("dimension"), F.col("model_version").alias("value")),
        F.struct(F.lit("data_snapshot_id").alias("dimension"), F.col("data_snapshot_id").alias("value")),
        F.struct(F.lit("container_image_digest").alias("dimension"), F.col("container_image_digest").alias("value")),
    )
    e = t.select("server_timestamp", F.explode(pairs).alias("p")).select("server_timestamp", "p.*")
    e = e.filter((F.col("dimension") == "total") | (F.col("value").isNotNull() & (F.col("value") != "")))
    g = e.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("traces"), F.min("server_timestamp").alias("oldest"), F.max("server_timestamp").alias("newest")
    )
    is_total = F.col("dimension") == "total"
    return g.select("dimension", "value", "traces", F.when(is_total, F.col("oldest")).alias("oldest"),
                    F.when(is_total, F.col("newest")).alias("newest"))


PROVENANCE_SUMMARY_SQL = f"""WITH {_LATEST_SQL}
SELECT 'total' AS dimension, NULL::VARCHAR AS value, count(*) AS traces, min(server_timestamp) AS oldest, max(server_timestamp) AS newest
FROM latest HAVING count(*) > 0
UNION ALL SELECT 'model_version', model_version, count(*), NULL, NULL FROM latest WHERE model_version <> '' GROUP BY model_version
UNION ALL SELECT 'data_snapshot_id', data_snapshot_id, count(*), NULL, NULL FROM latest WHERE data_snapshot_id <> '' GROUP BY data_snapshot_id
UNION ALL SELECT 'container_image_digest', container_image_digest, count(*), NULL, NULL FROM latest WHERE container_image_digest <> ''
  GROUP BY container_image_digest"""


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per registered model name (names with ':' ignored) with the version in force.

    The version in force is the one marked latest (the lexicographically
    largest if several), else the lexicographically largest version string.
    """
    reg = table(spark, tables_dir, "model_registry").filter(~F.col("name").contains(":"))
    pick = F.max_by(F.struct("version", "model_type", "trained_at", "metrics"), F.struct("is_latest", "version"))
    return reg.groupBy("name").agg(pick.alias("m")).select(
        "name", "m.version", "m.model_type", "m.trained_at", "m.metrics"
    )


MODEL_CATALOG_SQL = """SELECT name, arg_max_null(version, (is_latest, version)) AS version, arg_max_null(model_type, (is_latest, version)) AS model_type,
  arg_max_null(trained_at, (is_latest, version)) AS trained_at, arg_max_null(metrics, (is_latest, version)) AS metrics
FROM model_registry WHERE NOT contains(name, ':') GROUP BY name"""


def personal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record about a user: ``user_id, source, position`` in the source, and its time if it has one."""
    profile = table(spark, tables_dir, "user_lines").select(
        F.get(F.split(decode_line(F.col("line")), "::", 2), F.lit(0)).try_cast("bigint").alias("user_id"), F.lit("profile").alias("source"),
        F.concat_ws("/", "file", "line_no").alias("position"), F.lit(None).cast("timestamp").alias("at"))
    rated = F.when(F.col("timestamp") > 0, from_seconds(F.col("timestamp")))
    ratings = table(spark, tables_dir, "ratings").select(
        "user_id", F.lit("ratings").alias("source"), F.concat_ws("/", "movie_id", "timestamp").alias("position"), rated.alias("at"))
    traces = table(spark, tables_dir, "traces").select(
        "user_id", F.lit("traces").alias("source"), F.col("request_id").alias("position"), F.col("server_timestamp").alias("at"))
    decoded = bus.decode(table(spark, tables_dir, "topic_messages")).filter("is_json")
    events = decoded.select(
        J.as_long(J.field(F.col("doc"), "user_id")).alias("user_id"), F.col("topic").alias("source"),
        F.concat_ws("/", "partition", "offset").alias("position"), F.col("timestamp").alias("at"), F.lit(True).alias("on_bus"))
    held = profile.unionByName(ratings).unionByName(traces).withColumn("on_bus", F.lit(False))
    return held.unionByName(events).filter(F.col("user_id").isNotNull())


def compliance_audit(spark: SparkSession, tables_dir: str, as_of: str = "2024-02-15", keep_days: int = 30) -> DataFrame:
    """What is held about each user in every source, since when, and how many bus messages outlived ``keep_days``.

    The single records are written first, as a trail that answers a request
    for access or deletion.
    """
    trail = output_dir(use_utc(spark), "compliance_audit")
    personal_records(spark, tables_dir).write.parquet(trail)
    horizon = F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(keep_days))
    return spark.read.parquet(trail).groupBy("user_id", "source").agg(
        F.count(F.lit(1)).alias("records"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen"),
        F.when(F.max("on_bus"), F.count_if(F.col("at") < horizon)).alias("overdue"))


COMPLIANCE_AUDIT_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT TRY_CAST(string_split({Q.strip(Q.latin1('line'))}, '::')[1] AS BIGINT) AS user_id, 'profile' AS source, NULL::TIMESTAMPTZ AS seen FROM user_lines
  UNION ALL SELECT user_id, 'ratings', CASE WHEN "timestamp" > 0 AND "timestamp" < 253402300800 THEN make_timestamptz("timestamp" * 1000000) END FROM ratings
  UNION ALL SELECT user_id, 'traces', server_timestamp FROM traces
  UNION ALL SELECT {Q.jint('doc', 'user_id')}, topic, arrival FROM docs WHERE is_json)
SELECT user_id, source, count(*) AS records, min(seen) AS first_seen, max(seen) AS last_seen,
  CASE WHEN source NOT IN ('profile', 'ratings', 'traces') THEN count(*) FILTER (WHERE seen < TIMESTAMPTZ '2024-01-16 00:00:00+00') END AS overdue
FROM r WHERE user_id IS NOT NULL GROUP BY user_id, source"""
