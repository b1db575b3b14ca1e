"""Record contracts: required fields, JSON types, enums and defaults for fields added later.

Five registered record contracts describe the events a recommender exchanges.
``conform`` checks JSON documents against one of them: every field without
a default must be present and non-null with its type, enum fields must hold
one of their symbols, and absent optional fields take their defaults.  The
result keeps the reasons a record fails and the record rewritten with the
contract's field names, types and defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions import json as J

REQUIRED = object()

# The registered contracts: (field, type, default or REQUIRED, enum symbols).
CONTRACTS: dict[str, list[tuple[str, str, object, tuple[str, ...] | None]]] = {
    "UserInteraction": [
        ("eventId", "string", REQUIRED, None),
        ("timestamp", "long", REQUIRED, None),
        ("userId", "string", REQUIRED, None),
        ("sessionId", "string", REQUIRED, None),
        ("interactionType", "enum", REQUIRED, ("view", "click", "rating", "purchase", "search", "bookmark")),
        ("itemId", "string", REQUIRED, None),
        ("itemCategory", "string", None, None),
        ("duration", "int", None, None),
        ("rating", "float", None, None),
        ("searchQuery", "string", None, None),
        ("metadata", "map", None, None),
    ],
    "RecommendationRequest": [
        ("requestId", "string", REQUIRED, None),
        ("timestamp", "long", REQUIRED, None),
        ("userId", "string", REQUIRED, None),
        ("modelName", "string", REQUIRED, None),
        ("numRecommendations", "int", 10, None),
        ("context", "map", None, None),
        ("filters", "array", None, None),
    ],
    "RecommendationResponse": [
        ("requestId", "string", REQUIRED, None),
        ("timestamp", "long", REQUIRED, None),
        ("userId", "string", REQUIRED, None),
        ("modelName", "string", REQUIRED, None),
        ("modelVersion", "string", REQUIRED, None),
        ("recommendations", "array", REQUIRED, None),
        ("processingTime", "long", REQUIRED, None),
        ("status", "enum", REQUIRED, ("success", "partial", "error")),
        ("errorMessage", "string", None, None),
    ],
    "ModelMetrics": [
        ("metricId", "string", REQUIRED, None),
        ("timestamp", "long", REQUIRED, None),
        ("modelName", "string", REQUIRED, None),
        ("modelVersion", "string", REQUIRED, None),
        ("metricType", "enum", REQUIRED,
         ("accuracy", "precision", "recall", "f1_score", "auc", "latency", "throughput", "error_rate")),
        ("value", "float", REQUIRED, None),
        ("windowStart", "long", REQUIRED, None),
        ("windowEnd", "long", REQUIRED, None),
        ("tags", "map", None, None),
    ],
    "ABTestEvent": [
        ("eventId", "string", REQUIRED, None),
        ("timestamp", "long", REQUIRED, None),
        ("experimentId", "string", REQUIRED, None),
        ("userId", "string", REQUIRED, None),
        ("variant", "string", REQUIRED, None),
        ("eventType", "enum", REQUIRED, ("assignment", "conversion", "engagement", "metric")),
        ("metricName", "string", None, None),
        ("metricValue", "float", None, None),
        ("metadata", "map", None, None),
    ],
}

INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _type_ok(v: Column, ftype: str) -> Column:
    if ftype in ("string", "enum"):
        return J.is_string(v)
    if ftype == "long":
        return J.is_integer(v)
    if ftype == "int":
        return J.is_integer(v) & J.as_long(v).between(*INT32)
    if ftype == "float":
        return J.is_number(v)
    if ftype == "map":
        return J.is_object(v)
    return J.kind(v).startswith("ARRAY")


def _typed(v: Column, ftype: str, default: object) -> Column:
    if ftype in ("string", "enum"):
        out = J.as_string(v)
    elif ftype in ("long", "int"):
        out = J.as_long(v)
    elif ftype == "float":
        out = J.as_double(v)
    else:
        out = F.to_json(v)
    if default is None or default is REQUIRED:
        return out
    return F.coalesce(out, F.lit(default))


def conform(df: DataFrame, doc: str, contract: str, names: dict[str, str] | None = None) -> DataFrame:
    """Add ``valid``, ``reasons`` and ``record`` (conformed JSON) for documents in column ``doc``.

    ``names`` maps contract fields to the document's own field names when
    they differ (absent entries use the contract name).
    """
    names = names or {}
    d = F.col(doc)
    checks, fields = [], []
    for fname, ftype, default, symbols in CONTRACTS[contract]:
        v = J.field(d, names.get(fname, fname))
        present = v.isNotNull() & (J.kind(v) != "VOID")
        if default is REQUIRED:
            checks.append(F.when(~present, F.lit(f"{fname}: missing")))
        checks.append(F.when(present & ~_type_ok(v, ftype), F.lit(f"{fname}: not {ftype}")))
        if symbols:
            checks.append(F.when(present & J.is_string(v) & ~J.as_string(v).isin(*symbols),
                                 F.lit(f"{fname}: not one of {', '.join(symbols)}")))
        ok = present & _type_ok(v, ftype)
        if symbols:
            ok = ok & J.as_string(v).isin(*symbols)
        fields.append(_typed(F.when(ok, v), ftype, default).alias(fname))
    reasons = F.when(J.is_object(d), F.array_compact(F.array(*checks))).otherwise(F.array(F.lit("not a JSON object")))
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0).withColumn(
        "record", F.to_json(F.struct(*fields)))
