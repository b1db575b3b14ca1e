"""Record-contract checks of the event bus.

The bus carries snake_case JSON with numeric ids and HTTP status codes, while
the five registered record contracts use camelCase names, text ids and enums.
``RECORDS`` builds each contract's record from the bus fields: ids become text,
times milliseconds, codes and event names the contract's symbols.  What is then
still missing or out of range is reported as a broken contract.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions import json as J
from reelkit.functions.times import from_millis
from reelkit.operators import experiments as X
from reelkit.operators.contracts import conform
from reelkit.plans.events import messages
from reelkit.plans.experiments import config
from reelkit.session import use_utc
from reelkit.sources import bus

#: Bus event names that a contract calls otherwise.
INTERACTION_TYPES = {"movie_watched": "view", "movie_rated": "rating"}


def _long(name: str) -> Column:
    return J.as_long(J.field(F.col("doc"), name))


def _number(name: str) -> Column:
    return J.as_double(J.field(F.col("doc"), name))


def _text(name: str) -> Column:
    """Text, or an integer id as text."""
    value = J.field(F.col("doc"), name)
    return F.coalesce(J.as_string(value), J.as_long(value).cast("string"))


def _position() -> Column:
    return F.concat_ws("-", *bus.POSITION)


def _interaction() -> dict[str, Column]:
    kind = _text("event_type")
    names = F.create_map(*[F.lit(x) for pair in INTERACTION_TYPES.items() for x in pair])
    return {
        "eventId": _position(), "timestamp": F.unix_millis(_text("timestamp").try_cast("timestamp")), "userId": _text("user_id"),
        "sessionId": _text("recommendation_request_id"), "interactionType": F.coalesce(F.try_element_at(names, kind), kind),
        "itemId": _text("movie_id"), "duration": F.round(_number("watch_duration_minutes") * 60).cast("long"),
    }


def _request() -> dict[str, Column]:
    return {"requestId": _text("request_id"), "timestamp": _long("ts"), "userId": _text("user_id"), "modelName": _text("model"), "numRecommendations": _long("k")}


def _model_name() -> Column:
    """The model version's name without its last part."""
    return F.regexp_extract(_text("model_version"), r"^(.+?)(?:_[^_]*)?$", 1)


def _response() -> dict[str, Column]:
    status = _long("status")
    return {
        "requestId": _text("request_id"), "timestamp": _long("ts"), "userId": _text("user_id"), "modelName": _model_name(), "modelVersion": _text("model_version"),
        "recommendations": J.as_long_array(J.field(F.col("doc"), "movie_ids")), "processingTime": F.round(_number("latency_ms")).cast("long"),
        "status": F.when(status == 200, "success").when(status.isNotNull(), "error"), "errorMessage": _text("error"),
    }


def _metric() -> dict[str, Column]:
    """A response's latency as a measurement of its model."""
    return {
        "metricId": _position(), "timestamp": _long("ts"), "modelName": _model_name(), "modelVersion": _text("model_version"), "metricType": F.lit("latency"),
        "value": _number("latency_ms"), "windowStart": _long("ts"), "windowEnd": _long("ts"),
    }


def _assignment() -> dict[str, Column]:
    """The experiment that governs a request, and the model that it named."""
    return {
        "eventId": _position(), "timestamp": _long("ts"), "experimentId": F.col("experiment_id"), "userId": _text("user_id"),
        "variant": _text("model"), "eventType": F.lit("assignment"),
    }


#: Contract, bus type, and the contract's fields from the bus fields.
RECORDS: list[tuple[str, str, Callable[[], dict[str, Column]]]] = [
    ("UserInteraction", "user_interactions", _interaction),
    ("RecommendationRequest", "reco_requests", _request),
    ("RecommendationResponse", "reco_responses", _response),
    ("ModelMetrics", "reco_responses", _metric),
    ("ABTestEvent", "reco_requests", _assignment),
]


def conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bus message checked against the contracts of the records it stands for, with defaults filled."""
    decoded = bus.decode(messages(use_utc(spark), tables_dir))
    out = None
    for contract, etype, fields in RECORDS:
        part = decoded.filter(F.col("event_type") == etype)
        if contract == "ABTestEvent":
            part = part.withColumn("experiment_id", X.governing_experiment(config(spark, tables_dir), from_millis(_long("ts")))).filter("experiment_id is not null")
        record = F.to_variant_object(F.struct(*[column.alias(name) for name, column in fields().items()]))
        # A generator, like that of the decoding, so that the record is built once and not for every check.
        part = part.select(*bus.POSITION, F.explode_outer(F.array(F.when(F.col("is_json"), record))).alias("made"))
        part = conform(part, "made", contract).select(F.lit(contract).alias("contract"), *bus.POSITION, "valid", "reasons", "record")
        out = part if out is None else out.unionByName(part)
    return out
