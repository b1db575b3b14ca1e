"""Event-bus jobs: decoding, schema and rule checks, training input, archive and replay.

Every job reads the captured envelopes in ``topic_messages`` and keeps one
row per bus position, so redelivered copies never count twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions import json as J
from reelkit.functions.times import from_seconds
from reelkit.operators import ratings as R
from reelkit.plans import sqlparts as Q
from reelkit.plans.splits import epoch_seconds
from reelkit.plans.tables import top_n
from reelkit.session import output_dir, use_utc
from reelkit.sources import bus
from reelkit.sources.tables import table
from reelkit.streaming.sources import stored

INTERACTION_USER_MAX = 6040
REQUEST_MODELS = ["als", "collaborative", "popularity", "content", "hybrid", "neural"]


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "topic_messages")


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of bus envelopes: type, payload text, JSON flag, integer user_id and ts."""
    return bus.decoded_events(messages(spark, tables_dir))


DECODE_EVENTS_SQL = f"""WITH {Q.MESSAGES}
SELECT topic, "partition", "offset", event_type, payload, is_json,
  {Q.jint('doc', 'user_id')} AS user_id, {Q.jint('doc', 'ts')} AS event_ts FROM docs"""


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the four schema types that fail their event schema, with reasons."""
    v = bus.with_validation(messages(spark, tables_dir))
    return v.filter(~F.col("valid")).select(*bus.POSITION, "event_type", "reasons")


VALIDATE_EVENTS_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT topic, "partition", "offset", event_type, {Q.violations_sql()} AS reasons FROM docs
      WHERE event_type IN ('watch', 'rate', 'reco_requests', 'reco_responses'))
SELECT * FROM r WHERE len(reasons) > 0"""


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid message totals of the four schema types (other types count nowhere)."""
    v = bus.with_validation(messages(spark, tables_dir))
    return v.agg(F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid"))


INGEST_COUNTS_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT {Q.violations_sql()} AS reasons FROM docs WHERE event_type IN ('watch', 'rate', 'reco_requests', 'reco_responses'))
SELECT count(*) FILTER (WHERE len(reasons) = 0) AS valid, count(*) FILTER (WHERE len(reasons) > 0) AS invalid FROM r"""


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table rules for recommendation requests: user_id > 0, k in [1, 100], a known model name."""
    d = bus.decode(messages(spark, tables_dir)).filter((F.col("event_type") == "reco_requests") & F.col("is_json"))
    uid = J.as_long(J.field(F.col("doc"), "user_id"))
    k = J.as_long(J.field(F.col("doc"), "k"))
    model = J.as_string(J.field(F.col("doc"), "model"))
    failed = F.array_compact(F.array(
        F.when(~F.coalesce(uid > 0, F.lit(False)), F.lit("user_id")),
        F.when(~F.coalesce(k.between(1, 100), F.lit(False)), F.lit("k")),
        F.when(~F.coalesce(model.isin(*REQUEST_MODELS), F.lit(False)), F.lit("model")),
    ))
    return d.select(*bus.POSITION, failed.alias("failed")).select(
        *bus.POSITION, (F.size("failed") == 0).alias("passed"), "failed"
    )


VALIDATE_REQUESTS_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT topic, "partition", "offset", list_filter([
  CASE WHEN coalesce({Q.jint('doc', 'user_id')} > 0, false) THEN NULL ELSE 'user_id' END,
  CASE WHEN coalesce({Q.jint('doc', 'k')} BETWEEN 1 AND 100, false) THEN NULL ELSE 'k' END,
  CASE WHEN coalesce({Q.jstr('doc', 'model')} IN ('als', 'collaborative', 'popularity', 'content', 'hybrid', 'neural'), false) THEN NULL ELSE 'model' END],
  lambda x: x IS NOT NULL) AS failed FROM docs WHERE event_type = 'reco_requests' AND is_json)
SELECT topic, "partition", "offset", len(failed) = 0 AS passed, failed FROM r"""


def validate_interactions(spark: SparkSession, tables_dir: str, max_user_id: int = INTERACTION_USER_MAX) -> DataFrame:
    """The interaction endpoint's rules on watch and rate events."""
    d = bus.decode(messages(spark, tables_dir)).filter(F.col("event_type").isin("watch", "rate") & F.col("is_json"))
    doc = F.col("doc")
    uid = J.as_long(J.field(doc, "user_id"))
    mid = J.as_long(J.field(doc, "movie_id"))
    progress = J.as_double(J.field(doc, "progress"))
    rating = J.as_double(J.field(doc, "rating"))
    ok = (
        F.coalesce(uid.between(1, max_user_id), F.lit(False))
        & F.coalesce(mid > 0, F.lit(False))
        & F.when(F.col("event_type") == "watch", F.coalesce(progress.between(0.0, 1.0), F.lit(False)))
        .otherwise(F.coalesce(rating.between(0.5, 5.0), F.lit(False)))
    )
    return d.select(*bus.POSITION, "event_type", ok.alias("valid"))


VALIDATE_INTERACTIONS_SQL = f"""WITH {Q.MESSAGES}
SELECT topic, "partition", "offset", event_type,
  coalesce({Q.jint('doc', 'user_id')} BETWEEN 1 AND 6040, false) AND coalesce({Q.jint('doc', 'movie_id')} > 0, false)
  AND CASE WHEN event_type = 'watch' THEN coalesce({Q.jnum('doc', 'progress')} BETWEEN 0 AND 1, false)
           ELSE coalesce({Q.jnum('doc', 'rating')} BETWEEN 0.5 AND 5, false) END AS valid
FROM docs WHERE event_type IN ('watch', 'rate') AND is_json"""


def validate_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules on served recommendation rows: rank > 0, score >= 0 where scored, version as text.

    Rows are the listed movies of each distinct response, ranked by list
    position.  Served lists carry no score, so the score rule applies only to
    scored rows (a null score passes); ``failed`` names the failing fields.
    """
    r = bus.responses(messages(spark, tables_dir)).filter(F.col("movie_ids").isNotNull())
    rows = r.select(
        *bus.POSITION, "user_id", "model_version", F.posexplode("movie_ids").alias("pos", "movie_id")
    ).select(*bus.POSITION, "user_id", "movie_id", (F.col("pos") + 1).cast("int").alias("rank"),
             F.lit(None).cast("double").alias("score"), "model_version")
    failed = F.array_compact(F.array(
        F.when(~(F.col("rank") > 0), F.lit("rank")),
        F.when(F.col("score") < 0, F.lit("score")),
        F.when(F.col("model_version").isNull(), F.lit("model_version")),
    ))
    return rows.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0)


def normalize_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One UTC event time for rating seconds, bus milliseconds and naive ISO interaction times."""
    use_utc(spark)
    r = table(spark, tables_dir, "ratings").select(
        F.lit("ratings").alias("source"),
        F.col("timestamp").cast("string").alias("raw"),
        from_seconds(F.col("timestamp")).alias("event_time"),
    )
    d = bus.decode(messages(spark, tables_dir)).filter(
        F.col("event_type").isin("watch", "rate", "reco_requests", "reco_responses", "user_interactions")
    )
    ts = J.field(F.col("doc"), "ts")
    text = J.field(F.col("doc"), "timestamp")
    raw = F.when(F.col("event_type") == "user_interactions", F.coalesce(J.as_string(text), F.to_json(text))).otherwise(F.to_json(ts))
    millis = J.as_double(ts)
    iso = J.as_string(text)
    when_ms = F.timestamp_micros(F.try_multiply(millis, F.lit(1000.0)).try_cast("long"))
    event_time = F.when(F.col("event_type") == "user_interactions", iso.try_cast("timestamp")).otherwise(when_ms)
    m = d.select(F.col("event_type").alias("source"), raw.alias("raw"), event_time.alias("event_time"))
    return r.unionByName(m)


def assemble_training_ratings(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The training table: valid base ratings plus valid rate events, appended without dedup.

    Bus times are milliseconds and are converted to seconds, so both sources
    share one clock.
    """
    base = R.valid_ratings(table(spark, tables_dir, "ratings"), positive_ids=True).withColumn("source", F.lit("base"))
    stream = bus.rate_events(messages(spark, tables_dir)).select(
        "user_id", "movie_id", "rating", F.floor(F.col("ts") / 1000).cast("long").alias("timestamp"),
        F.lit("stream").alias("source"),
    )
    out_df = base.unionByName(stream)
    if not write:
        return out_df
    out = output_dir(spark, "training_ratings")
    out_df.write.mode("error").partitionBy("source").parquet(out)
    return spark.read.schema(out_df.schema).parquet(out).select(*out_df.columns)


ASSEMBLE_TRAINING_RATINGS_SQL = f"""WITH {Q.MESSAGES},
rate AS (SELECT {Q.jint('doc', 'ts')} AS ts, {Q.jint('doc', 'user_id')} AS user_id, {Q.jint('doc', 'movie_id')} AS movie_id,
                {Q.jnum('doc', 'rating')} AS rating FROM docs WHERE event_type = 'rate' AND is_json)
SELECT user_id, movie_id, rating, "timestamp", 'base' AS source FROM ratings
WHERE rating BETWEEN 0.5 AND 5 AND "timestamp" > 0 AND user_id > 0 AND movie_id > 0
UNION ALL
SELECT user_id, movie_id, rating, CAST(floor(ts / 1000) AS BIGINT), 'stream' FROM rate
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"""


def user_history(spark: SparkSession, tables_dir: str, user_id: int = 1, skip: int = 0, limit: int = 100) -> DataFrame:
    """A user's valid watch and rate events, newest first, paged.

    A distributed top-(skip + limit) keeps the page bounded however many
    events the user has.
    """
    ev = bus.watch_and_rate(messages(spark, tables_dir)).filter(F.col("user_id") == user_id)
    order = [F.col("ts").desc(), F.col("event_type"), F.col("partition"), F.col("offset")]
    page = top_n(ev, order, skip + limit, "position").filter(F.col("position") > skip)
    return page.select((F.col("position") - skip).cast("int").alias("position"), "event_type", "movie_id", "ts", "value")


USER_HISTORY_SQL = f"""WITH {Q.MESSAGES},
e AS (SELECT event_type, "partition", "offset", {Q.jint('doc', 'ts')} AS ts, {Q.jint('doc', 'user_id')} AS user_id,
             {Q.jint('doc', 'movie_id')} AS movie_id,
             CASE WHEN event_type = 'watch' THEN {Q.jnum('doc', 'progress')} ELSE {Q.jnum('doc', 'rating')} END AS value,
             {Q.violations_sql()} AS reasons
      FROM docs WHERE event_type IN ('watch', 'rate'))
SELECT CAST(row_number() OVER (ORDER BY ts DESC, event_type, "partition", "offset") AS INTEGER) AS position,
  event_type, movie_id, ts, value FROM e WHERE len(reasons) = 0 AND user_id = 1
ORDER BY ts DESC, event_type, "partition", "offset" LIMIT 100"""


def read_archive(spark: SparkSession, archive: str, as_of: str, retention_years: int = 3) -> DataFrame | None:
    """The archived messages that are still kept at ``as_of``; None if there is no archive yet.

    Days past their time are pruned by partition and can be deleted by the
    storage's own lifecycle rule.
    """
    kept = F.col("archive_day") >= F.add_months(F.to_date(F.lit(as_of)), -12 * retention_years)
    archived = stored(spark, archive)
    return None if archived is None else archived.withColumn("archive_day", F.to_date("archive_day")).filter(kept)


def archive_events(spark: SparkSession, tables_dir: str, as_of: str = "2024-02-15", keep_days: int = 30,
                   retention_years: int = 3, archive: str | None = None) -> DataFrame:
    """Add messages that arrived over ``keep_days`` before ``as_of`` to one archive of daily Snappy Parquet.

    ``archive`` is the archive's folder, by default a new one.  A message
    that is already there isn't written again, so the job can be repeated.
    Malformed values are archived as they are.  Returns the whole archive
    without days older than ``retention_years``.
    """
    use_utc(spark)
    archive = archive or output_dir(spark, "event_archive")
    horizon = F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(F.lit(keep_days))
    oldest = F.add_months(F.to_date(F.lit(as_of)), -12 * retention_years)
    due = bus.distinct_messages(messages(spark, tables_dir)).filter(F.col("timestamp") < horizon).withColumns(
        {"event_type": bus.event_type(F.col("topic")), "archive_day": F.to_date("timestamp")}).filter(F.col("archive_day") >= oldest)
    before = read_archive(spark, archive, as_of, retention_years)
    if before is not None:
        due = due.join(before.select("archive_day", *bus.POSITION), ["archive_day", *bus.POSITION], "left_anti")
    due.write.mode("append").option("compression", "snappy").partitionBy("archive_day").parquet(archive)
    return read_archive(spark, archive, as_of, retention_years).select(*bus.POSITION, "event_type", "archive_day")


ARCHIVE_EVENTS_SQL = """SELECT DISTINCT topic, "partition", "offset", regexp_extract(topic, '[^.]*$') AS event_type,
  CAST("timestamp" AS DATE) AS archive_day
FROM topic_messages WHERE "timestamp" < TIMESTAMPTZ '2024-01-16 00:00:00+00'"""


def replay_events(spark: SparkSession, tables_dir: str, start: str = "2024-01-10", end: str = "2024-01-12",
                  types: tuple[str, ...] = ("watch", "rate")) -> DataFrame:
    """Reprocess a range of arrivals for some event types: processed and error counts per type.

    Valid events are handed to the consumer (a Parquet sink) ordered by
    user, then event time: range-partitioned on the user and sorted inside
    each partition, so no single task orders the whole range.
    """
    use_utc(spark)
    lo = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    hi = dt.datetime.fromisoformat(end).replace(tzinfo=dt.timezone.utc)
    src = messages(spark, tables_dir).filter((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    v = bus.with_validation(src).filter(F.col("event_type").isin(*types))
    good = v.filter("valid").select(
        *bus.POSITION, "event_type", J.as_long(J.field(F.col("doc"), "user_id")).alias("user_id"),
        J.as_long(J.field(F.col("doc"), "ts")).alias("ts"), "payload",
    )
    out = output_dir(spark, "replay")
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    good.repartitionByRange(n, "user_id", "ts").sortWithinPartitions("user_id", "ts", "partition", "offset").write.mode(
        "error"
    ).parquet(out)
    counts = v.groupBy("event_type").agg(F.count_if("valid").alias("processed"), F.count_if(~F.col("valid")).alias("errors"))
    wanted = spark.createDataFrame([(t,) for t in types], "event_type string")
    return wanted.join(counts, "event_type", "left").fillna({"processed": 0, "errors": 0})


REPLAY_EVENTS_SQL = f"""WITH {Q.MESSAGES},
r AS (SELECT event_type, {Q.violations_sql()} AS reasons FROM docs
      WHERE event_type IN ('watch', 'rate') AND arrival >= TIMESTAMPTZ '2024-01-10 00:00:00+00' AND arrival < TIMESTAMPTZ '2024-01-12 00:00:00+00'),
t AS (SELECT * FROM (VALUES ('watch'), ('rate')) v(event_type))
SELECT t.event_type, count(r.reasons) FILTER (WHERE len(r.reasons) = 0) AS processed,
  count(r.reasons) FILTER (WHERE len(r.reasons) > 0) AS errors FROM t LEFT JOIN r USING (event_type) GROUP BY t.event_type"""


def encode_events(spark: SparkSession, tables_dir: str, prefix: str = "recsys") -> DataFrame:
    """Encode events back into keyed bus messages and write them with Kafka's columns.

    Key: user for requests and responses, user_movie for watch and rate,
    user_eventtype for interactions; a missing part is ``unknown``.  A
    response's ``k`` becomes the length of its list.
    """
    types = ["watch", "rate", "reco_requests", "reco_responses", "user_interactions"]
    d = bus.decode(messages(spark, tables_dir)).filter(F.col("event_type").isin(*types) & F.col("is_json"))
    doc = F.col("doc")

    def part(name: str):
        return F.coalesce(F.try_variant_get(doc, f"$.{name}", "string"), F.lit("unknown"))

    key = (
        F.when(F.col("event_type").isin("reco_requests", "reco_responses"), part("user_id"))
        .when(F.col("event_type").isin("watch", "rate"), F.concat_ws("_", part("user_id"), part("movie_id")))
        .otherwise(F.concat_ws("_", part("user_id"), part("event_type")))
    )
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    size = F.size(F.try_variant_get(doc, "$.movie_ids", "array<variant>"))
    with_k = F.map_concat(
        F.map_filter(fields, lambda k, v: k != "k"),
        F.create_map(F.lit("k"), F.parse_json(size.cast("string"))),
    )
    value = F.when(
        (F.col("event_type") == "reco_responses") & size.isNotNull(), F.to_json(with_k)
    ).otherwise(F.col("payload"))
    out_df = d.select(F.concat(F.lit(prefix + "."), F.col("event_type")).alias("topic"), key.alias("key"), value.alias("value"))
    out = output_dir(spark, "encoded_events")
    out_df.select("topic", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value")).write.mode(
        "error"
    ).parquet(out)
    back = spark.read.parquet(out)
    return back.select("topic", F.decode("key", "UTF-8").alias("key"), F.decode("value", "UTF-8").alias("value"))
