"""Exact global positions without a one-partition window.

A chronological split or fold needs each row's exact position in a total
order.  Sorting everything into one partition would not survive large
inputs, so positions are computed in parallel:

* ``global_rank`` range-partitions on the order, numbers rows inside each
  partition (``monotonically_increasing_id`` after a sort within the
  partition), and adds the row count of all earlier partitions.  Only one
  count per partition is combined in order.  The numbered rows are
  checkpointed before they are counted: range bounds come from sampling, and
  a second evaluation could draw other bounds, so the counts and the rows
  must come from one materialisation.
* ``label_by_cuts`` avoids even that shuffle of the full data: it counts rows
  per value of the leading order key, finds the few key values at which the
  cuts fall, labels every other row by a comparison, and ranks only the rows
  that share a boundary value.  A boundary value held by many rows is still
  range-partitioned on the remaining keys, so a hot value is spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.session import cut_lineage

_LOW33 = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _offsets(counts: DataFrame, part: str, n: str, out: str) -> DataFrame:
    # One row per partition of the range shuffle, so the ordered running sum
    # below runs over a handful of rows, never over the data itself.
    w = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(out, F.coalesce(F.sum(n).over(w), F.lit(0)).cast("long")).select(part, out)


def global_rank(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in ``order`` (ties in arbitrary order)."""
    p = partitions or _partitions(df)
    tagged = cut_lineage(
        df.repartitionByRange(p, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, "_part", "_n", "_off")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW33)) + 1)
        .drop("_mid", "_part", "_off")
    )


def running_sum(df: DataFrame, order: list[Column], weight: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add the inclusive running sum of ``weight`` in ``order`` (for aggregated tables)."""
    p = partitions or _partitions(df)
    ranged = df.repartitionByRange(p, *order).withColumn("_part", F.spark_partition_id())
    local_w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One materialisation feeds both the partition totals and the rows (see global_rank).
    local = cut_lineage(ranged.withColumn("_local", F.sum(weight).over(local_w)))
    totals = local.groupBy("_part").agg(F.sum(weight).alias("_n"))
    offsets = _offsets(totals, "_part", "_n", "_off")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_local"))
        .drop("_part", "_local", "_off")
    )


def _case(col: Column, mapping: list[tuple[object, int]]) -> Column:
    expr = None
    for key, value in mapping:
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(int(value))) if expr is None else expr.when(cond, F.lit(int(value)))
    return expr


def label_by_cuts(df: DataFrame, order: list[str], cuts: list[int], name: str = "segment") -> DataFrame:
    """Add ``name`` = number of cuts ``c`` with ``position >= c`` (positions from 0 in ``order``).

    ``order`` are ascending, non-null column names; the leading one is the
    bucketing key.  Rows with equal values in every order column are
    interchangeable.  Only the per-key counts and the rows sharing a key value
    that holds a cut are ordered; all other rows are labelled by comparison.
    """
    lead = order[0]
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("_cnt"))
    cum = running_sum(counts, [F.col(lead)], "_cnt", "_upto").withColumn("_before", F.col("_upto") - F.col("_cnt"))
    holds = None
    for c in cuts:
        hit = (F.col("_before") <= F.lit(c)) & (F.lit(c) < F.col("_upto"))
        holds = hit if holds is None else holds | hit
    # At most one key value per cut: a handful of scalars reach the driver.
    edges = sorted((r[lead], int(r["_before"]), int(r["_cnt"])) for r in cum.filter(holds).select(lead, "_before", "_cnt").collect())
    cut_key = []
    for c in cuts:
        at = [k for k, before, cnt in edges if before <= c < before + cnt]
        cut_key.append(at[0] if at else None)
    keys = [k for k, _, _ in edges]

    plain = df.filter(~F.col(lead).isin(keys)) if keys else df
    seg = F.lit(0)
    for k in cut_key:
        if k is not None:
            seg = seg + F.when(F.col(lead) > F.lit(k), 1).otherwise(0)
    labelled = plain.withColumn(name, seg.cast("int"))
    if not keys:
        return labelled

    # Rows sharing a boundary value: rank them (range-partitioned, so a hot
    # value is spread), then place them after the rows of smaller keys.
    edge = df.filter(F.col(lead).isin(keys))
    ranked = global_rank(edge, [F.col(c) for c in order], "_rank")
    shift, acc = [], 0
    for k, _, cnt in edges:
        shift.append((k, acc))
        acc += cnt
    before = _case(F.col(lead), [(k, b) for k, b, _ in edges])
    pos = before + (F.col("_rank") - 1 - _case(F.col(lead), shift))
    eseg = F.lit(0)
    for c in cuts:
        eseg = eseg + F.when(pos >= F.lit(c), 1).otherwise(0)
    return labelled.unionByName(ranked.withColumn(name, eseg.cast("int")).drop("_rank"))
