"""Per-request field filters over candidate recommendations.

A request may carry filters ``(field, operator, value)`` with operators
``eq``, ``ne``, ``gt``, ``lt``, ``in`` (comma-separated values) and
``contains`` (substring of a text field, element of a list field).  A
candidate is kept when it satisfies every filter of its request; requests
without filters keep all candidates.  Candidates meet their request's
filters in one equi-join on the request id and are reduced with ``bool_and``
per candidate, so the work grows with candidates times filters per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPERATORS = ["eq", "ne", "gt", "lt", "in", "contains"]


def _matches(fields: dict[str, str]) -> Column:
    """Whether the candidate satisfies the filter in its row (unknown field or operator: false)."""
    text_expr, num_expr, list_expr = None, None, None
    for name, kind in fields.items():
        cond = F.col("field") == F.lit(name)
        col = F.col(name)
        if kind == "list":
            lst = col.cast("array<string>")
            list_expr = F.when(cond, lst) if list_expr is None else list_expr.when(cond, lst)
            txt = F.array_join(lst, "|")
        else:
            txt = col.cast("string")
        num = col.cast("double") if kind == "number" else F.lit(None).cast("double")
        text_expr = F.when(cond, txt) if text_expr is None else text_expr.when(cond, txt)
        num_expr = F.when(cond, num) if num_expr is None else num_expr.when(cond, num)
    value = F.col("value")
    vnum = value.try_cast("double")
    values = F.transform(F.split(value, ","), lambda x: F.trim(x))
    is_list = list_expr.isNotNull() if list_expr is not None else F.lit(False)
    lst = list_expr if list_expr is not None else F.array().cast("array<string>")
    eq = F.when(num_expr.isNotNull() & vnum.isNotNull(), num_expr == vnum).otherwise(text_expr == value)
    result = (
        F.when(F.col("operator") == "eq", eq)
        .when(F.col("operator") == "ne", ~eq)
        .when(F.col("operator") == "gt", F.when(num_expr.isNotNull() & vnum.isNotNull(), num_expr > vnum).otherwise(text_expr > value))
        .when(F.col("operator") == "lt", F.when(num_expr.isNotNull() & vnum.isNotNull(), num_expr < vnum).otherwise(text_expr < value))
        .when(F.col("operator") == "in", F.when(is_list, F.arrays_overlap(lst, values)).otherwise(
            F.array_contains(values, text_expr)))
        .when(F.col("operator") == "contains", F.when(is_list, F.array_contains(lst, value)).otherwise(
            F.lower(text_expr).contains(F.lower(value))))
    )
    return F.coalesce(result, F.lit(False))


def apply_filters(candidates: DataFrame, filters: DataFrame, fields: dict[str, str],
                  key: tuple[str, ...] = ("request_id", "movie_id")) -> DataFrame:
    """Keep the candidates that satisfy all filters of their request.

    ``candidates`` has ``request_id``, the non-null candidate ``key`` and
    the filterable ``fields`` (name to kind: ``text``, ``number`` or
    ``list``); ``filters`` has ``request_id, field, operator, value``.
    """
    key = list(key)
    checked = candidates.join(filters, "request_id").withColumn("_ok", _matches(fields))
    failing = checked.groupBy(*key).agg(F.bool_and("_ok").alias("_all")).filter(~F.col("_all")).drop("_all")
    return candidates.join(failing, key, "left_anti")
