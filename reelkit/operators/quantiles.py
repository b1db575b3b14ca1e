"""Exact percentiles by distributed order statistics.

``percentile`` keeps every distinct value of a group in one task's memory,
which does not hold for a group as large as the whole request log.  Here
values are first counted per (group, value), the counts get a running sum in
a range-partitioned order (so a large group is spread over many tasks), and
only the rows holding the needed order statistics are kept.  The result uses
linear interpolation between order statistics, as NumPy does by default.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.ordering import running_sum


def _join_on(groups: list[str]):
    return [F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}")) for g in groups]


def exact_percentiles(df: DataFrame, groups: list[str], value: str, qs: list[float], names: list[str] | None = None) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column per q, interpolated linearly."""
    names = names or [f"p{int(round(q * 100))}" for q in qs]
    if not groups:
        res = exact_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value, qs, names)
        return res.drop("_all")
    vals = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sum(vals, [F.col(g) for g in groups] + [F.col(value)], "_c", "_cum")
    per_group = cum.groupBy(*groups).agg(F.sum("_c").alias("n"), F.min(F.col("_cum") - F.col("_c")).alias("_start"))
    a, b = cum.alias("a"), per_group.alias("b")
    cond = _join_on(groups)
    joined = a.join(b, cond, "inner")
    joined = joined.select(
        *[F.col(f"b.{g}").alias(g) for g in groups],
        F.col(f"a.{value}").alias("_v"),
        (F.col("a._cum") - F.col("a._c") - F.col("b._start")).alias("_begin"),
        (F.col("a._cum") - F.col("b._start")).alias("_end"),
        F.col("b.n").alias("n"),
    )
    aggs = []
    for q, name in zip(qs, names):
        r = (F.col("n") - 1) * F.lit(float(q))
        lo, hi = F.floor(r), F.ceil(r)
        aggs += [
            F.max(F.when((F.col("_begin") <= lo) & (lo < F.col("_end")), F.col("_v"))).alias(f"_{name}_lo"),
            F.max(F.when((F.col("_begin") <= hi) & (hi < F.col("_end")), F.col("_v"))).alias(f"_{name}_hi"),
            F.max(r - lo).alias(f"_{name}_f"),
        ]
    picked = joined.groupBy(*groups, "n").agg(*aggs)
    out = [F.col(g) for g in groups] + [F.col("n")]
    for name in names:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)


def numpy_percentile(values: list[float], q: float) -> float:
    """Linear-interpolation percentile of a small Python list (for checks and tests)."""
    v = sorted(values)
    r = (len(v) - 1) * q
    lo, hi = math.floor(r), math.ceil(r)
    return v[lo] + (v[hi] - v[lo]) * (r - lo)
