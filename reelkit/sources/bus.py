"""The event bus as captured envelopes: decoding, schema checks and typed events.

A captured message carries Kafka's columns ``topic, partition, offset, key,
value, timestamp``.  ``(topic, partition, offset)`` identifies a message, and
a redelivered message repeats the whole row, so every reader first keeps one
row per position.  The event type is the topic text after its last dot and
the value is UTF-8 JSON.

Four event types have a schema (required fields and JSON types, extra fields
allowed); interactions are read leniently, field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions import json as J

POSITION = ["topic", "partition", "offset"]

# Required fields of each event type with their JSON type and allowed range.
# (field, type, low, high); type is integer, number, string, boolean or integer_array.
EVENT_SCHEMAS: dict[str, list[tuple[str, str, float | None, float | None]]] = {
    "watch": [
        ("ts", "integer", None, None),
        ("user_id", "integer", None, None),
        ("movie_id", "integer", None, None),
        ("progress", "number", 0.0, 1.0),
    ],
    "rate": [
        ("ts", "integer", None, None),
        ("user_id", "integer", None, None),
        ("movie_id", "integer", None, None),
        ("rating", "number", 0.5, 5.0),
    ],
    "reco_requests": [
        ("ts", "integer", None, None),
        ("user_id", "integer", None, None),
        ("request_id", "string", None, None),
        ("model", "string", None, None),
        ("k", "integer", 1, None),
    ],
    "reco_responses": [
        ("ts", "integer", None, None),
        ("user_id", "integer", None, None),
        ("request_id", "string", None, None),
        ("status", "integer", None, None),
        ("latency_ms", "number", None, None),
        ("k", "integer", None, None),
        ("movie_ids", "integer_array", None, None),
        ("model_version", "string", None, None),
        ("cached", "boolean", None, None),
    ],
}

SCHEMA_TYPES = list(EVENT_SCHEMAS)

TYPE_WORDS = {
    "integer": "an integer",
    "number": "a number",
    "string": "a string",
    "boolean": "a boolean",
    "integer_array": "an array of integers",
}

NOT_OBJECT = "value is not a JSON object"


def range_words(low: float | None, high: float | None) -> str:
    if high is None:
        return f"below {low:g}"
    return f"outside [{low:g}, {high:g}]"

_TYPE_TEST = {
    "integer": J.is_integer,
    "number": J.is_number,
    "string": J.is_string,
    "boolean": J.is_boolean,
    "integer_array": J.is_integer_array,
}


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per bus position; redelivered copies collapse."""
    return messages.dropDuplicates(POSITION)


def event_type(topic: Column) -> Column:
    """The topic text after its last dot (``recsys.watch`` gives ``watch``)."""
    return F.substring_index(topic, ".", -1)


def decode(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Add ``event_type``, ``payload`` (UTF-8 text), ``doc`` (VARIANT) and ``is_json``.

    ``is_json`` is true only for a JSON object; empty, truncated and
    non-object values keep a null or non-object ``doc``.  A value that isn't
    UTF-8 isn't JSON either; its ``payload`` has replacement characters.

    ``doc`` comes out of an ``explode_outer`` of one element.  The optimizer copies a
    column's expression into everything that uses it, but not through a
    generator, so each message is parsed once however many fields are read.
    """
    src = distinct_messages(messages) if dedupe else messages
    text = F.col("value").cast("string")
    return (
        src.withColumn("event_type", event_type(F.col("topic")))
        .withColumn("payload", F.make_valid_utf8(text))
        .select("*", F.explode_outer(F.array(F.when(F.is_valid_utf8(text), J.parse(text)))).alias("doc"))
        .withColumn("is_json", J.is_object(F.col("doc")))
    )


def decoded_events(messages: DataFrame) -> DataFrame:
    """Typed envelope rows: position, type, payload, JSON flag, integer user_id and ts."""
    d = decode(messages)
    return d.select(
        *POSITION,
        "event_type",
        "payload",
        "is_json",
        J.as_long(J.field(F.col("doc"), "user_id")).alias("user_id"),
        J.as_long(J.field(F.col("doc"), "ts")).alias("event_ts"),
    )


def violations(doc: Column, etype: Column) -> Column:
    """Array of reasons why ``doc`` breaks the schema of ``etype``; empty when it conforms.

    Null for types without a schema.
    """
    not_object = F.array(F.lit(NOT_OBJECT))
    branches = None
    for name, fields in EVENT_SCHEMAS.items():
        checks = []
        for fname, ftype, low, high in fields:
            v = J.field(doc, fname)
            checks.append(F.when(v.isNull(), F.lit(f"{fname}: missing")))
            checks.append(
                F.when(v.isNotNull() & ~_TYPE_TEST[ftype](v), F.lit(f"{fname}: not {TYPE_WORDS[ftype]}"))
            )
            if low is not None or high is not None:
                num = J.as_double(v)
                bad = F.lit(False)
                if low is not None:
                    bad = bad | (num < F.lit(float(low)))
                if high is not None:
                    bad = bad | (num > F.lit(float(high)))
                checks.append(F.when(num.isNotNull() & bad, F.lit(f"{fname}: {range_words(low, high)}")))
        reasons = F.when(J.is_object(doc), F.array_compact(F.array(*checks))).otherwise(not_object)
        cond = etype == F.lit(name)
        branches = F.when(cond, reasons) if branches is None else branches.when(cond, reasons)
    return branches


def with_validation(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded messages of the four schema types with ``reasons`` and ``valid``."""
    d = decode(messages, dedupe).filter(F.col("event_type").isin(*SCHEMA_TYPES))
    return d.withColumn("reasons", violations(F.col("doc"), F.col("event_type"))).withColumn(
        "valid", F.size("reasons") == 0
    )


def _f(name: str) -> Column:
    return J.field(F.col("doc"), name)


def watch_and_rate(messages: DataFrame, valid_only: bool = True) -> DataFrame:
    """Watch and rate events: position, arrival, event_type, ts, user_id, movie_id, value.

    ``value`` is progress for watch events and rating for rate events.
    """
    d = with_validation(messages).filter(F.col("event_type").isin("watch", "rate"))
    if valid_only:
        d = d.filter("valid")
    return d.select(
        *POSITION,
        F.col("timestamp").alias("arrival"),
        "event_type",
        J.as_long(_f("ts")).alias("ts"),
        J.as_long(_f("user_id")).alias("user_id"),
        J.as_long(_f("movie_id")).alias("movie_id"),
        F.when(F.col("event_type") == "watch", J.as_double(_f("progress")))
        .otherwise(J.as_double(_f("rating")))
        .alias("value"),
    )


def rate_events(messages: DataFrame) -> DataFrame:
    """Schema-valid rate events as ``user_id, movie_id, rating, ts`` plus position."""
    return (
        watch_and_rate(messages)
        .filter(F.col("event_type") == "rate")
        .select(*POSITION, "arrival", "user_id", "movie_id", F.col("value").alias("rating"), "ts")
    )


def watches(messages: DataFrame) -> DataFrame:
    """Watch messages with integer ts, user_id and movie_id, whatever their progress."""
    d = decode(messages).filter((F.col("event_type") == "watch") & F.col("is_json"))
    names = ["ts", "user_id", "movie_id"]
    return d.select(*POSITION, *[J.as_long(_f(n)).alias(n) for n in names]).dropna(subset=names)


def requests(messages: DataFrame) -> DataFrame:
    """reco_requests messages with leniently typed fields (null where a field has the wrong type)."""
    d = decode(messages).filter((F.col("event_type") == "reco_requests") & F.col("is_json"))
    return d.select(
        *POSITION,
        F.col("timestamp").alias("arrival"),
        J.as_long(_f("ts")).alias("ts"),
        J.as_long(_f("user_id")).alias("user_id"),
        J.as_string(_f("request_id")).alias("request_id"),
        J.as_string(_f("model")).alias("model"),
        J.as_long(_f("k")).alias("k"),
    )


def responses(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """reco_responses messages with leniently typed fields."""
    d = decode(messages, dedupe).filter((F.col("event_type") == "reco_responses") & F.col("is_json"))
    return d.select(
        *POSITION,
        F.col("timestamp").alias("arrival"),
        J.as_long(_f("ts")).alias("ts"),
        J.as_long(_f("user_id")).alias("user_id"),
        J.as_string(_f("request_id")).alias("request_id"),
        J.as_long(_f("status")).alias("status"),
        J.as_double(_f("latency_ms")).alias("latency_ms"),
        J.as_long(_f("k")).alias("k"),
        J.as_long_array(_f("movie_ids")).alias("movie_ids"),
        J.as_string(_f("model_version")).alias("model_version"),
        J.as_boolean(_f("cached")).alias("cached"),
    )


def listed_responses(messages: DataFrame) -> DataFrame:
    """reco_responses messages with ``listed``: the integers among their movie ids, whatever else the list holds."""
    d = decode(messages).filter((F.col("event_type") == "reco_responses") & F.col("is_json"))
    return d.select(
        *POSITION,
        F.col("timestamp").alias("arrival"),
        J.as_long(_f("ts")).alias("ts"),
        J.as_long(_f("status")).alias("status"),
        J.as_string(_f("request_id")).alias("request_id"),
        J.as_string(_f("model_version")).alias("model_version"),
        J.longs_in(_f("movie_ids")).alias("listed"),
    )


def interactions(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """user_interactions messages with leniently typed fields.

    ``has_completion`` tells an absent ``watch_completion`` key from a null one.
    """
    d = decode(messages, dedupe).filter((F.col("event_type") == "user_interactions") & F.col("is_json"))
    return d.select(
        *POSITION,
        F.col("timestamp").alias("arrival"),
        J.as_string(_f("event_type")).alias("interaction_type"),
        J.as_long(_f("user_id")).alias("user_id"),
        J.as_long(_f("movie_id")).alias("movie_id"),
        J.as_string(_f("recommendation_request_id")).alias("request_id"),
        J.as_long(_f("recommendation_rank")).alias("rank"),
        J.as_string(_f("watch_timestamp")).alias("watch_timestamp"),
        J.as_double(_f("watch_duration_minutes")).alias("duration"),
        J.as_double(_f("watch_completion")).alias("completion"),
        J.has(F.col("doc"), "watch_completion").alias("has_completion"),
        J.as_string(_f("timestamp")).alias("timestamp_text"),
    )


def latest_responses(messages: DataFrame, listed: bool = False) -> DataFrame:
    """Per non-empty request_id, the response latest by arrival time, then offset.

    With ``listed`` only responses with a list of movie ids are considered.

    ``max_by`` keeps this a hash aggregate with map-side combine, so a request
    id repeated many times never gathers its rows in one place.
    """
    r = responses(messages).filter(F.col("request_id").isNotNull() & (F.col("request_id") != ""))
    if listed:
        r = r.filter(F.col("movie_ids").isNotNull())
    order = F.struct("arrival", "offset", "partition", "topic")
    cols = [c for c in r.columns if c != "request_id"]
    return r.groupBy("request_id").agg(
        F.max_by(F.struct(*cols), order).alias("r")
    ).select("request_id", "r.*")
