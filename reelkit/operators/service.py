"""Service analytics over request logs: latency histograms, in-flight levels and sliding windows.

Every operator pre-aggregates before any ordering: histograms are one pass of
conditional counts per group, windows over time run on per-hour or
per-30-second bucket tables (bounded by the time span, not by the traffic),
and orders over individual requests use range-partitioned global positions,
so a busy instance or client is spread over many tasks instead of sorted in
one.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.operators.ordering import global_rank, running_sum

# Latency histogram bounds in seconds (the last bucket, +Inf, is implicit).
LATENCY_BOUNDS = [0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]
SERVER_ERROR = (500, 599)
MINUTE_US = 60_000_000


def is_server_error(status: str = "status") -> Column:
    return F.col(status).between(*SERVER_ERROR)


def cumulative_counts(df: DataFrame, groups: list[str], latency_ms: str = "latency_ms") -> DataFrame:
    """Per group: ``n`` rows with a latency and ``c`` = array of cumulative counts at each finite bound."""
    lat = F.col(latency_ms)
    secs = lat / 1000.0
    aggs = [F.count_if(secs <= F.lit(b)).alias(f"_c{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    agg = df.filter(lat.isNotNull()).groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), *aggs)
    return agg.select(*groups, "n", F.array(*[F.col(f"_c{i}") for i in range(len(LATENCY_BOUNDS))]).alias("c"))


def histogram_rows(cum: DataFrame, groups: list[str]) -> DataFrame:
    """Long form: one row per group and bound ``le`` (null for +Inf) with ``cumulative`` and ``percent``."""
    entries = [F.struct(F.lit(b).alias("le"), F.col("c")[i].alias("cumulative")) for i, b in enumerate(LATENCY_BOUNDS)]
    entries.append(F.struct(F.lit(None).cast("double").alias("le"), F.col("n").alias("cumulative")))
    return cum.select(*groups, "n", F.explode(F.array(*entries)).alias("b")).select(
        *groups,
        F.col("b.le").alias("le"),
        F.col("b.cumulative").cast("long").alias("cumulative"),
        (F.lit(100.0) * F.col("b.cumulative") / F.col("n")).alias("percent"),
    )


def bucket_percentile(q: float) -> Column:
    """First finite bound whose cumulative count reaches ``q * n``, else the last finite bound."""
    rank = F.lit(float(q)) * F.col("n")
    expr = F.lit(LATENCY_BOUNDS[-1])
    for i in reversed(range(len(LATENCY_BOUNDS))):
        expr = F.when(F.col("c")[i] >= rank, F.lit(LATENCY_BOUNDS[i])).otherwise(expr)
    return expr


def interpolated_quantile(q: float) -> Column:
    """Quantile interpolated linearly inside the bucket that holds rank ``q * n`` (+Inf bucket gives 10).

    The lower edge of the first bucket is 0.
    """
    rank = F.lit(float(q)) * F.col("n")
    bounds = LATENCY_BOUNDS
    expr = F.lit(bounds[-1])  # rank falls in the +Inf bucket
    for i in reversed(range(len(bounds))):
        lower = F.lit(0.0) if i == 0 else F.lit(bounds[i - 1])
        below = F.lit(0).cast("long") if i == 0 else F.col("c")[i - 1]
        count = F.col("c")[i] - below
        value = lower + (F.lit(bounds[i]) - lower) * (rank - below) / count
        expr = F.when(F.col("c")[i] >= rank, value).otherwise(expr)
    return expr


def request_intervals(log: DataFrame) -> DataFrame:
    """``instance, start_us, end_us`` of requests with a latency; a request is in flight on [start, end)."""
    start = F.unix_micros("ts")
    return log.filter(F.col("latency_ms").isNotNull()).select(
        "instance", start.alias("start_us"),
        (start + F.round(F.col("latency_ms") * 1000.0).cast("long")).alias("end_us"),
    )


def inflight_levels(intervals: DataFrame, extra_instants: DataFrame | None = None) -> DataFrame:
    """``instance, t_us, level``: requests in flight just after all starts and ends at each instant.

    Starts add one and ends remove one; deltas are summed per instant and
    given a running sum in (instance, instant) order.  Each instance's
    deltas sum to zero, so one global running sum, range-partitioned, equals
    the per-instance sums without putting an instance in one task.
    ``extra_instants`` (``instance, t_us``) adds instants with no change.
    """
    live = intervals.filter(F.col("end_us") > F.col("start_us"))
    deltas = live.select("instance", F.col("start_us").alias("t_us"), F.lit(1).alias("d")).unionByName(
        live.select("instance", F.col("end_us").alias("t_us"), F.lit(-1).alias("d")))
    if extra_instants is not None:
        deltas = deltas.unionByName(extra_instants.select("instance", "t_us", F.lit(0).alias("d")))
    net = deltas.groupBy("instance", "t_us").agg(F.sum("d").alias("d"))
    return running_sum(net, [F.col("instance"), F.col("t_us")], "d", "level").select("instance", "t_us", "level")


def covered_minutes(intervals: DataFrame) -> DataFrame:
    """``instance, t_us``: the start of every minute some request is in flight in."""
    live = intervals.filter(F.col("end_us") > F.col("start_us"))
    first = F.col("start_us") - F.pmod(F.col("start_us"), F.lit(MINUTE_US))
    last_us = F.col("end_us") - 1
    last = last_us - F.pmod(last_us, F.lit(MINUTE_US))
    return live.select("instance", F.explode(F.sequence(first, last, F.lit(MINUTE_US))).alias("t_us")).distinct()


def peak_per_minute(intervals: DataFrame) -> DataFrame:
    """``instance, minute_us, peak``: the most requests in flight at any instant of each covered minute.

    The level only rises at a start, so the peak of a minute is the largest
    level among the minute's own start and the instants inside it.
    """
    levels = inflight_levels(intervals, covered_minutes(intervals))
    minute = F.col("t_us") - F.pmod(F.col("t_us"), F.lit(MINUTE_US))
    return levels.groupBy("instance", minute.alias("minute_us")).agg(F.max("level").alias("peak")).filter(F.col("peak") > 0)


def trailing_mean(df: DataFrame, partition: str, order: list[str], value: str, rows: int,
                  chunk: int = 1_000_000) -> DataFrame:
    """Add ``mean_<value>``: the mean of the row and up to ``rows - 1`` earlier rows of its ``partition``.

    Rows get global positions in (partition, *order); windows then run per
    chunk of ``chunk`` positions, each chunk also given the ``rows - 1``
    rows before it, so no partition value is sorted in a single task.
    """
    halo = rows - 1
    ranked = global_rank(df, [F.col(partition)] + [F.col(c) for c in order], "_pos").withColumn(
        "_chunk", F.floor((F.col("_pos") - 1) / F.lit(chunk)).cast("long"))
    own = ranked.withColumn("_halo", F.lit(False))
    spill = ranked.filter(F.pmod(F.col("_pos") - 1, F.lit(chunk)) >= F.lit(chunk - halo)).withColumn(
        "_chunk", F.col("_chunk") + 1).withColumn("_halo", F.lit(True))
    w = Window.partitionBy(partition, "_chunk").orderBy("_pos").rowsBetween(-halo, 0)
    both = own.unionByName(spill).withColumn(f"mean_{value}", F.avg(value).over(w))
    return both.filter(~F.col("_halo")).drop("_chunk", "_halo")


def admission_replay(log: DataFrame, key: str, limit: int, window_us: int = MINUTE_US,
                     bursts_per_task: int = 2000) -> DataFrame:
    """Replay a sliding-window rate limit: ``key, requests, rejected``.

    A request is rejected when its key already has ``limit`` admitted
    requests in the last ``window_us`` (inclusive of its own instant).  The
    rule is sequential, but a pause of a whole window clears the state, so
    each key's requests are cut into bursts at such pauses (found from
    global positions, not a per-key sort).  Bursts are numbered in one
    global order and dealt to tasks ``bursts_per_task`` at a time.  Each
    task goes through its requests in order and remembers only the last
    ``limit`` admissions, so a burst may have any length.
    """
    reqs = log.select(F.col(key).alias("key"), F.unix_micros("ts").alias("t"))
    ranked = global_rank(reqs, [F.col("key"), F.col("t")], "pos")
    prev = ranked.select((F.col("pos") + 1).alias("pos"), F.col("key").alias("pkey"), F.col("t").alias("pt"))
    flagged = ranked.join(prev, "pos", "left").withColumn(
        "new", F.when(F.col("pkey").isNull() | (F.col("pkey") != F.col("key")) | (F.col("t") - F.col("pt") >= window_us), 1).otherwise(0))
    bursts = running_sum(flagged, [F.col("pos")], "new", "burst").select(
        "key", "t", "burst", F.floor(F.col("burst") / bursts_per_task).alias("task"))

    def replay(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, admitted = None, deque(maxlen=limit)
        for pdf in frames:
            counts: dict[str, list[int]] = {}
            for k, t, b in zip(pdf["key"].to_numpy(), pdf["t"].to_numpy(), pdf["burst"].to_numpy()):
                if b != current:
                    current = b
                    admitted.clear()
                count = counts.setdefault(k, [0, 0])
                count[0] += 1
                # Room is left once the oldest of the last ``limit`` admissions is out of the window.
                if limit > 0 and (len(admitted) < limit or admitted[0] <= t - window_us):
                    admitted.append(int(t))
                else:
                    count[1] += 1
            yield pd.DataFrame({"key": list(counts), "requests": [n for n, _ in counts.values()],
                                "rejected": [n for _, n in counts.values()]})

    in_order = bursts.repartition("task").sortWithinPartitions("burst", "t")
    parts = in_order.mapInPandas(replay, "key string, requests long, rejected long")
    return parts.groupBy("key").agg(F.sum("requests").alias("requests"), F.sum("rejected").alias("rejected"))
