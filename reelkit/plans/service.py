"""Service analytics jobs over the API request log and scraped metrics.

The request log holds one row per API request (time, instance, client,
method, route, status, latency, model, cache flag); scraped metrics are the
text exposition lines a metrics server collected.  These jobs recompute what
a monitoring stack shows live (request counts, latency histograms and
quantiles, rates, availability, alerts, in-flight load, rate limiting, SLOs
and cost) as batch reports over the whole history.  Every row counts,
repeated rows included, unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.operators import service as V
from reelkit.operators.quantiles import exact_percentiles
from reelkit.session import use_utc
from reelkit.sources.tables import table

HEALTH_PATHS = ["/health", "/metrics", "/"]


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(use_utc(spark), tables_dir, "request_log")


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests by method, endpoint and status with rollup totals; the metrics endpoint is left out."""
    log = request_log(spark, tables_dir).filter(F.col("endpoint") != "/metrics")
    return log.rollup("method", "endpoint", "status").agg(F.count(F.lit(1)).alias("requests"))


REQUEST_COUNTS_SQL = """SELECT method, endpoint, status, count(*) AS requests FROM request_log
WHERE endpoint <> '/metrics' GROUP BY ROLLUP (method, endpoint, status)"""


def recommendation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendation requests by status, model and whether the answer came from the cache."""
    asked = request_log(spark, tables_dir).filter(F.col("endpoint") == "/recommend/{user_id}")
    model, cached = F.coalesce("model", F.lit("unknown")), F.coalesce("cached", F.lit(False))
    return asked.groupBy("status", model.alias("model"), cached.alias("cached")).agg(F.count(F.lit(1)).alias("requests"))


RECOMMENDATION_COUNTS_SQL = """SELECT status, coalesce(model, 'unknown') AS model, coalesce(cached, false) AS cached, count(*) AS requests
FROM request_log WHERE endpoint = '/recommend/{user_id}' GROUP BY ALL"""


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency histogram per endpoint at the fixed bounds, with percent of the endpoint's rows."""
    cum = V.cumulative_counts(request_log(spark, tables_dir), ["endpoint"])
    return V.histogram_rows(cum, ["endpoint"])


_BOUNDS_SQL = "(VALUES (0.1::DOUBLE), (0.25), (0.5), (1.0), (2.5), (5.0), (10.0), (NULL)) b(le)"

LATENCY_HISTOGRAM_SQL = f"""SELECT r.endpoint, b.le,
  count_if(b.le IS NULL OR r.latency_ms / 1000.0 <= b.le) AS cumulative,
  100.0 * count_if(b.le IS NULL OR r.latency_ms / 1000.0 <= b.le) / count(*) AS percent
FROM request_log r, {_BOUNDS_SQL} WHERE r.latency_ms IS NOT NULL GROUP BY r.endpoint, b.le"""


def bucket_percentiles(spark: SparkSession, tables_dir: str, qs: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Percentiles read off the cumulative histogram: the first bound reaching q of the rows."""
    cum = V.cumulative_counts(request_log(spark, tables_dir), ["endpoint"])
    per_q = F.array(*[F.struct(F.lit(q).alias("q"), V.bucket_percentile(q).alias("value")) for q in qs])
    return cum.select("endpoint", F.explode(per_q).alias("p")).select("endpoint", "p.q", "p.value")


BUCKET_PERCENTILES_SQL = f"""WITH h AS ({LATENCY_HISTOGRAM_SQL}),
n AS (SELECT endpoint, cumulative AS n FROM h WHERE le IS NULL),
q AS (SELECT * FROM (VALUES (0.5::DOUBLE), (0.95), (0.99)) v(q))
SELECT n.endpoint, q.q, coalesce(min(h.le) FILTER (WHERE h.le IS NOT NULL AND h.cumulative >= q.q * n.n), 10.0::DOUBLE) AS value
FROM n CROSS JOIN q JOIN h ON h.endpoint = n.endpoint GROUP BY n.endpoint, q.q"""


def histogram_quantiles(spark: SparkSession, tables_dir: str, qs: tuple[float, ...] = (0.95, 0.99),
                        window: str = "5 minutes") -> DataFrame:
    """Latency quantiles per endpoint and tumbling window, interpolated inside histogram buckets."""
    log = request_log(spark, tables_dir)
    cum = V.cumulative_counts(log.withColumn("window_start", F.window("ts", window).start), ["endpoint", "window_start"])
    per_q = F.array(*[F.struct(F.lit(q).alias("q"), V.interpolated_quantile(q).alias("value")) for q in qs])
    return cum.select("endpoint", "window_start", F.explode(per_q).alias("p")).select(
        "endpoint", "window_start", "p.q", "p.value")


HISTOGRAM_QUANTILES_SQL = """WITH r AS (
  SELECT endpoint, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, latency_ms / 1000.0 AS s
  FROM request_log WHERE latency_ms IS NOT NULL
), b AS (SELECT * FROM (VALUES (1, 0.0::DOUBLE, 0.1::DOUBLE), (2, 0.1, 0.25), (3, 0.25, 0.5), (4, 0.5, 1.0), (5, 1.0, 2.5),
  (6, 2.5, 5.0), (7, 5.0, 10.0), (8, 10.0, NULL)) v(i, lower, upper)),
g AS (SELECT endpoint, window_start, count(*) AS n FROM r GROUP BY ALL),
c AS (
  SELECT g.endpoint, g.window_start, g.n, b.i, b.lower, b.upper,
    (SELECT count(*) FROM r WHERE r.endpoint = g.endpoint AND r.window_start = g.window_start AND (b.upper IS NULL OR r.s <= b.upper)) AS cum
  FROM g, b
), c2 AS (SELECT *, coalesce(lag(cum) OVER (PARTITION BY endpoint, window_start ORDER BY i), 0) AS below FROM c),
q AS (SELECT * FROM (VALUES (0.95::DOUBLE), (0.99)) v(q)),
pick AS (
  SELECT c2.*, q.q, row_number() OVER (PARTITION BY endpoint, window_start, q.q ORDER BY i) AS rn
  FROM c2, q WHERE c2.cum >= q.q * c2.n
)
SELECT endpoint, window_start, q,
  CASE WHEN upper IS NULL THEN 10.0 ELSE lower + (upper - lower) * (q * n - below) / (cum - below) END AS value
FROM pick WHERE rn = 1"""


def request_rate(spark: SparkSession, tables_dir: str, window: str = "5 minutes", seconds: int = 300) -> DataFrame:
    """Requests and requests per second by endpoint in tumbling windows aligned to the epoch."""
    log = request_log(spark, tables_dir)
    agg = log.groupBy("endpoint", F.window("ts", window).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"))
    return agg.withColumn("rate", F.col("requests") / F.lit(float(seconds)))


REQUEST_RATE_SQL = """SELECT endpoint, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, count(*) AS requests,
  count(*) / 300.0 AS rate FROM request_log GROUP BY ALL"""


def availability_slo(spark: SparkSession, tables_dir: str, target: float = 70.0) -> DataFrame:
    """Availability (share of rows without a 5xx status) per instance and overall, against a target."""
    per = request_log(spark, tables_dir).groupBy("instance").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(V.is_server_error()).alias("server_errors"))
    overall = per.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "server_errors")])
    agg = per.unionByName(overall.withColumn("instance", F.lit(None).cast("string")))
    avail = F.when(F.col("total") == 0, F.lit(100.0)).otherwise(
        F.round(F.try_divide(100.0 * (F.col("total") - F.col("server_errors")), "total"), 2))
    return agg.select("instance", "total", "server_errors", avail.alias("availability"),
                      (avail >= F.lit(float(target))).alias("pass"))


AVAILABILITY_SLO_SQL = """WITH a AS (SELECT instance, count(*) AS total, count_if(status BETWEEN 500 AND 599) AS server_errors
  FROM request_log GROUP BY ROLLUP (instance))
SELECT instance, total, server_errors,
  CASE WHEN total = 0 THEN 100.0 ELSE round(100.0 * (total - server_errors) / total, 2) END AS availability,
  CASE WHEN total = 0 THEN 100.0 ELSE round(100.0 * (total - server_errors) / total, 2) END >= 70 AS pass FROM a"""


WINDOWS = [("1h", 1), ("24h", 24), ("7d", 168)]


def windowed_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability over the trailing 1 hour, 24 hours and 7 days at every hour boundary.

    Rows are counted into the hour (t - 1h, t] that ends at or after them; a
    trailing window of w hours at t is then the sum of w such hours, a range
    frame over the hourly grid (one row per hour of the history).
    """
    log = request_log(spark, tables_dir)
    hour_us = 3_600_000_000
    us = F.unix_micros("ts")
    bucket = F.when(F.pmod(us, F.lit(hour_us)) == 0, us).otherwise(us - F.pmod(us, F.lit(hour_us)) + hour_us)
    counts = log.groupBy(bucket.alias("h_us")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(V.is_server_error()).alias("e"))
    span = counts.agg(F.min("h_us").alias("lo"), F.max("h_us").alias("hi"))
    # Evaluation starts at the first hour boundary after the earliest request.
    first_t = log.agg(F.min("ts").alias("m")).select(
        (F.unix_micros(F.date_trunc("hour", "m")) + F.lit(hour_us)).alias("first"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.lit(hour_us))).alias("h_us"))
    filled = grid.join(counts, "h_us", "left").fillna(0, ["n", "e"]).withColumn("h", (F.col("h_us") / hour_us).cast("long"))
    # The grid has one row per hour of the history, so this ordered window is small.
    w = Window.orderBy("h")
    cols = []
    for name, hours in WINDOWS:
        frame = w.rangeBetween(-(hours - 1), 0)
        filled = filled.withColumn(f"n_{name}", F.sum("n").over(frame)).withColumn(f"e_{name}", F.sum("e").over(frame))
        cols.append(F.struct(F.lit(name).alias("window"), F.col(f"n_{name}").alias("total"),
                             F.col(f"e_{name}").alias("errors")))
    sums = filled.select("h_us", F.explode(F.array(*cols)).alias("x")).select("h_us", "x.*")
    sums = sums.join(F.broadcast(first_t), F.col("h_us") >= F.col("first")).drop("first")
    avail = F.when(F.col("total") > 0, 100.0 - 100.0 * F.col("errors") / F.col("total"))
    return sums.select(F.timestamp_micros("h_us").alias("t"), "window", F.col("total").cast("long").alias("total"),
                       avail.alias("availability"))


WINDOWED_AVAILABILITY_SQL = """WITH lim AS (
  SELECT date_trunc('hour', min(ts)) + INTERVAL 1 HOUR AS first,
    CASE WHEN max(ts) = date_trunc('hour', max(ts)) THEN max(ts) ELSE date_trunc('hour', max(ts)) + INTERVAL 1 HOUR END AS last
  FROM request_log
), grid AS (SELECT unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS t FROM lim),
w AS (SELECT * FROM (VALUES ('1h', INTERVAL 1 HOUR), ('24h', INTERVAL 24 HOUR), ('7d', INTERVAL 168 HOUR)) v(win, span))
SELECT g.t, w.win AS "window", count(r.ts) AS total,
  CASE WHEN count(r.ts) > 0 THEN 100.0 - 100.0 * count_if(r.status BETWEEN 500 AND 599) / count(r.ts) END AS availability
FROM grid g CROSS JOIN w LEFT JOIN request_log r ON r.ts > g.t - w.span AND r.ts <= g.t
GROUP BY g.t, w.win"""


def service_health_report(spark: SparkSession, tables_dir: str, target: float = 70.0) -> DataFrame:
    """Daily KPIs: traffic, success and error shares, mean latency and availability against the target."""
    log = request_log(spark, tables_dir)
    agg = log.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status") == 500).alias("err"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.count_if(V.is_server_error()).alias("e5"),
    )
    avail = F.round(100.0 * (F.col("requests") - F.col("e5")) / F.col("requests"), 2)
    return agg.select(
        "day", "requests", (100.0 * F.col("ok") / F.col("requests")).alias("success_pct"),
        (100.0 * F.col("err") / F.col("requests")).alias("error_pct"), "mean_latency_ms",
        avail.alias("availability_pct"), (avail >= F.lit(float(target))).alias("slo_pass"))


SERVICE_HEALTH_REPORT_SQL = """SELECT CAST(ts AS DATE) AS day, count(*) AS requests,
  100.0 * count_if(status = 200) / count(*) AS success_pct, 100.0 * count_if(status = 500) / count(*) AS error_pct,
  avg(latency_ms) AS mean_latency_ms,
  round(100.0 * (count(*) - count_if(status BETWEEN 500 AND 599)) / count(*), 2) AS availability_pct,
  round(100.0 * (count(*) - count_if(status BETWEEN 500 AND 599)) / count(*), 2) >= 70 AS slo_pass
FROM request_log GROUP BY ALL"""


OBJECTIVES = [("p50", 200.0), ("p95", 800.0), ("p99", 2000.0), ("error_share", 0.1)]


def slo_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact latency percentiles (linear interpolation) and the 5xx share, each against its objective."""
    log = request_log(spark, tables_dir)
    p = exact_percentiles(log, [], "latency_ms", [0.5, 0.95, 0.99])
    share = log.agg((100.0 * F.count_if(V.is_server_error()) / F.count(F.lit(1))).alias("error_share"))
    both = p.crossJoin(share)
    rows = F.array(*[F.struct(F.lit(name).alias("objective"), F.col(name).cast("double").alias("value"),
                              F.lit(limit).alias("threshold")) for name, limit in OBJECTIVES])
    return both.select(F.explode(rows).alias("o")).select(
        "o.objective", "o.value", "o.threshold", (F.col("o.value") < F.col("o.threshold")).alias("met"))


SLO_COMPLIANCE_SQL = """WITH p AS (
  SELECT quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95, quantile_cont(latency_ms, 0.99) AS p99
  FROM request_log WHERE latency_ms IS NOT NULL
), e AS (SELECT 100.0 * count_if(status BETWEEN 500 AND 599) / count(*) AS error_share FROM request_log),
v AS (
  SELECT 'p50' AS objective, p50 AS value, 200.0::DOUBLE AS threshold FROM p UNION ALL
  SELECT 'p95', p95, 800.0 FROM p UNION ALL SELECT 'p99', p99, 2000.0 FROM p UNION ALL
  SELECT 'error_share', error_share, 0.1 FROM e
)
SELECT objective, value, threshold, value < threshold AS met FROM v"""


def approx_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per endpoint and hour (rank error at most n / accuracy)."""
    log = request_log(spark, tables_dir).filter(F.col("latency_ms").isNotNull())
    agg = log.groupBy("endpoint", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"))
    return agg.select("endpoint", "hour", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"),
                      F.col("p")[2].alias("p99"))


def concurrent_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak requests in flight per instance and minute, a request being in flight on [ts, ts + latency)."""
    peaks = V.peak_per_minute(V.request_intervals(request_log(spark, tables_dir)))
    return peaks.select("instance", F.timestamp_micros("minute_us").alias("minute"), F.col("peak").cast("int").alias("peak"))


_INTERVALS_SQL = """iv AS (
  SELECT instance, epoch_us(ts) AS s, epoch_us(ts) + CAST(round(latency_ms * 1000.0) AS BIGINT) AS e
  FROM request_log WHERE latency_ms IS NOT NULL
)"""

CONCURRENT_REQUESTS_SQL = f"""WITH {_INTERVALS_SQL},
live AS (SELECT * FROM iv WHERE e > s),
d AS (SELECT instance, s AS t, 1 AS d FROM live UNION ALL SELECT instance, e, -1 FROM live
  UNION ALL SELECT DISTINCT instance, unnest(generate_series(s - s % 60000000, (e - 1) - (e - 1) % 60000000, 60000000)), 0 FROM live),
n AS (SELECT instance, t, sum(d) AS d FROM d GROUP BY ALL),
l AS (SELECT instance, t, sum(d) OVER (PARTITION BY instance ORDER BY t) AS level FROM n)
SELECT instance, make_timestamp(t - t % 60000000) AS minute, CAST(max(level) AS INTEGER) AS peak
FROM l GROUP BY instance, t - t % 60000000 HAVING max(level) > 0"""


def overload_flags(spark: SparkSession, tables_dir: str, max_queue: int = 3, max_ms: float = 300.0,
                   recent: int = 100) -> DataFrame:
    """Requests that found their instance overloaded, by queue depth and by recent mean latency.

    queue: requests of the instance in flight at the request's time, itself
    included, strictly above ``max_queue``.  latency: the mean latency of the
    request and up to ``recent - 1`` before it on the instance strictly above
    ``max_ms``.  One row per instance and reason, zeros included.
    """
    log = request_log(spark, tables_dir).filter(F.col("latency_ms").isNotNull())
    iv = log.select("*", F.unix_micros("ts").alias("start_us"),
                    (F.unix_micros("ts") + F.round(F.col("latency_ms") * 1000.0).cast("long")).alias("end_us"))
    levels = V.inflight_levels(iv.select("instance", "start_us", "end_us"))
    with_level = iv.join(levels.withColumnRenamed("t_us", "start_us"), ["instance", "start_us"], "left").withColumn(
        "queue", F.coalesce(F.col("level"), F.lit(0)) + F.when(F.col("end_us") > F.col("start_us"), 0).otherwise(1))
    means = V.trailing_mean(with_level, "instance", ["ts", "latency_ms", "endpoint", "client_id"], "latency_ms", recent)
    per = means.groupBy("instance").agg(
        F.count_if(F.col("queue") > max_queue).alias("queue"),
        F.count_if(F.col("mean_latency_ms") > max_ms).alias("latency"))
    return per.select("instance", F.explode(F.array(
        F.struct(F.lit("queue").alias("reason"), F.col("queue").alias("flagged")),
        F.struct(F.lit("latency").alias("reason"), F.col("latency").alias("flagged")))).alias("x")).select(
        "instance", "x.reason", F.col("x.flagged").cast("long").alias("flagged"))


OVERLOAD_FLAGS_SQL = f"""WITH {_INTERVALS_SQL},
r AS (SELECT *, epoch_us(ts) AS s, epoch_us(ts) + CAST(round(latency_ms * 1000.0) AS BIGINT) AS e FROM request_log WHERE latency_ms IS NOT NULL),
q AS (
  SELECT r.instance,
    (SELECT count(*) FROM iv WHERE iv.instance = r.instance AND iv.s <= r.s AND r.s < iv.e) + CASE WHEN r.e > r.s THEN 0 ELSE 1 END AS queue,
    avg(r.latency_ms) OVER (PARTITION BY r.instance ORDER BY r.ts, r.latency_ms, r.endpoint, r.client_id
      ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS recent
  FROM r
), per AS (SELECT instance, count_if(queue > 3) AS queue, count_if(recent > 300) AS latency FROM q GROUP BY instance)
SELECT instance, 'queue' AS reason, queue AS flagged FROM per UNION ALL SELECT instance, 'latency', latency FROM per"""


def rate_limit_audit(spark: SparkSession, tables_dir: str, per_minute: int = 5) -> DataFrame:
    """Replay the per-client sliding one-minute rate limit and count each client's rejections."""
    log = request_log(spark, tables_dir).filter(
        F.col("client_id").isNotNull() & ~F.col("endpoint").isin(HEALTH_PATHS))
    out = V.admission_replay(log, "client_id", per_minute)
    return out.select(F.col("key").alias("client_id"), "requests", "rejected")


RATE_LIMIT_AUDIT_SQL = """WITH RECURSIVE r AS (
  SELECT client_id, epoch_us(ts) AS t, row_number() OVER (PARTITION BY client_id ORDER BY ts) AS rn
  FROM request_log WHERE client_id IS NOT NULL AND endpoint NOT IN ('/health', '/metrics', '/')
), walk AS (
  SELECT client_id, rn, [t] AS adm, 0 AS rej FROM r WHERE rn = 1
  UNION ALL
  SELECT r.client_id, r.rn,
    CASE WHEN len(list_filter(w.adm, lambda x: x > r.t - 60000000)) < 5
         THEN list_append(list_filter(w.adm, lambda x: x > r.t - 60000000), r.t)
         ELSE list_filter(w.adm, lambda x: x > r.t - 60000000) END,
    w.rej + CASE WHEN len(list_filter(w.adm, lambda x: x > r.t - 60000000)) < 5 THEN 0 ELSE 1 END
  FROM walk w JOIN r ON r.client_id = w.client_id AND r.rn = w.rn + 1
)
SELECT client_id, max(rn) AS requests, arg_max(rej, rn) AS rejected FROM walk GROUP BY client_id"""


# ---------------------------------------------------------------------------
# Scraped metrics


LABEL_PAIR = r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"'
_PAIR = r'[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"'
SAMPLE_LINE = rf"^([a-zA-Z_:][a-zA-Z0-9_:]*)(\{{((?:{_PAIR}(?:,{_PAIR})*,?)?)\}})? +([^ ]+)$"


def parse_samples(lines: DataFrame) -> DataFrame:
    """Text exposition lines to ``scraped_at, instance, name, labels, value``.

    Comments and blank lines are skipped; ``NaN`` stays NaN and ``+Inf`` /
    ``-Inf`` are infinities; a line that does not parse gives no row.
    """
    text = F.trim(F.col("line"))
    ok = ~text.startswith("#") & (text != "") & text.rlike(SAMPLE_LINE)
    raw_value = F.regexp_extract(text, SAMPLE_LINE, 4)
    value = (
        F.when(raw_value == "NaN", F.lit(float("nan")))
        .when(raw_value.isin("+Inf", "Inf"), F.lit(float("inf")))
        .when(raw_value == "-Inf", F.lit(float("-inf")))
        .otherwise(raw_value.try_cast("double"))
    )
    block = F.regexp_extract(text, SAMPLE_LINE, 3)
    keys = F.regexp_extract_all(block, F.lit(LABEL_PAIR), 1)
    vals = F.regexp_extract_all(block, F.lit(LABEL_PAIR), 2)
    parsed = lines.filter(ok).select(
        "scraped_at", "instance", F.regexp_extract(text, SAMPLE_LINE, 1).alias("name"),
        keys.alias("_k"), vals.alias("_v"), value.alias("value"))
    clean = parsed.filter(F.col("value").isNotNull() & (F.size(F.array_distinct("_k")) == F.size("_k")))
    return clean.select("scraped_at", "instance", "name", F.map_from_arrays("_k", "_v").alias("labels"), "value")


def parse_metric_scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped metric text lines as samples with name, label map and value."""
    return parse_samples(table(spark, tables_dir, "metric_scrapes"))


_SAMPLES_SQL = r"""lines AS (SELECT scraped_at, instance, trim(line) AS t FROM metric_scrapes),
m AS (
  SELECT scraped_at, instance, regexp_extract(t, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(\{(.*)\})? +([^ ]+)$', 1) AS name,
    regexp_extract(t, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(\{(.*)\})? +([^ ]+)$', 3) AS block,
    regexp_extract(t, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(\{(.*)\})? +([^ ]+)$', 4) AS raw
  FROM lines WHERE NOT starts_with(t, '#') AND t <> '' AND regexp_matches(t, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(\{(.*)\})? +([^ ]+)$')
), v AS (
  SELECT *, CASE WHEN raw = 'NaN' THEN 'NaN'::DOUBLE WHEN raw IN ('+Inf', 'Inf') THEN 'inf'::DOUBLE
    WHEN raw = '-Inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(raw AS DOUBLE) END AS value,
    regexp_extract_all(block, '([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"', 1) AS k,
    regexp_extract_all(block, '([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"', 2) AS vv
  FROM m
), samples AS (
  SELECT scraped_at, instance, name, map(k, vv) AS labels, value, block FROM v
  WHERE value IS NOT NULL AND len(list_distinct(k)) = len(k)
)"""

PARSE_METRIC_SCRAPES_SQL = f"""WITH {_SAMPLES_SQL}
SELECT scraped_at, instance, name, labels, value FROM samples"""


def counter_increases(spark: SparkSession, tables_dir: str, metric: str = "http_requests_total") -> DataFrame:
    """Hourly increases of a cumulative request counter per instance, endpoint and status.

    Per series (instance and label set) in scrape order, each sample adds
    its difference to the previous one, or its whole value after a reset.
    A series holds one sample per scrape, so its window is bounded by the
    number of scrapes, not by the request volume.
    """
    s = parse_samples(table(use_utc(spark), tables_dir, "metric_scrapes")).filter(
        (F.col("name") == metric) & ~F.isnan("value"))
    s = s.withColumn("series", F.to_json(F.array_sort(F.map_entries("labels"))))
    w = Window.partitionBy("instance", "series").orderBy("scraped_at", "value")
    prev = F.lag("value").over(w)
    inc = s.withColumn("inc", F.when(prev.isNull(), None).when(F.col("value") < prev, F.col("value")).otherwise(
        F.col("value") - prev))
    return inc.filter(F.col("inc").isNotNull()).groupBy(
        "instance", F.col("labels")["endpoint"].alias("endpoint"), F.col("labels")["status"].alias("status"),
        F.date_trunc("hour", "scraped_at").alias("hour")).agg(F.sum("inc").alias("increase"))


COUNTER_INCREASES_SQL = f"""WITH {_SAMPLES_SQL},
c AS (SELECT * FROM samples WHERE name = 'http_requests_total' AND NOT isnan(value)),
d AS (SELECT *, lag(value) OVER (PARTITION BY instance, block ORDER BY scraped_at, value) AS prev FROM c)
SELECT instance, labels['endpoint'] AS endpoint, labels['status'] AS status, date_trunc('hour', scraped_at) AS hour,
  sum(CASE WHEN value < prev THEN value ELSE value - prev END) AS increase
FROM d WHERE prev IS NOT NULL GROUP BY ALL"""


# ---------------------------------------------------------------------------
# Cost and alerting

COMPUTE_PER_HOUR = 0.10  # dollars per instance-hour
STORAGE_PER_GB_MONTH = 0.023  # dollars


def serving_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per served model: compute cost per million requests, storage cost and NDCG per latency.

    Cost per million requests is the mean request time in hours times a
    million times the hourly rate.  The model's size is estimated from the
    registered version in force (latest mark, else the largest version):
    16 bytes per movie for popularity, 12 bytes per movie pair for item
    similarity, 4 bytes per factor per user and movie for ALS.  Efficiency
    is NDCG@10 x 1000 / mean latency in ms, 0 at zero latency.
    """
    log = request_log(spark, tables_dir).filter(F.col("model").isNotNull())
    usage = log.groupBy("model").agg(F.count(F.lit(1)).alias("requests"), F.avg("latency_ms").alias("mean_latency_ms"))
    reg = table(spark, tables_dir, "model_registry").filter(~F.col("name").contains(":"))
    pick = F.max_by(F.struct("version", "model_type", "n_users", "n_items", "metrics", "params"),
                    F.struct("is_latest", "version"))
    current = reg.groupBy("name").agg(pick.alias("m")).select(F.col("name").alias("model"), "m.*")
    factors = F.coalesce(F.col("params")["factors"].try_cast("double"), F.lit(50.0))
    size_bytes = (
        F.when(F.col("model_type") == "popularity", F.col("n_items") * 16.0)
        .when(F.col("model_type") == "item_cf", F.col("n_items").cast("double") * F.col("n_items") * 12.0)
        .when(F.col("model_type") == "als", (F.col("n_users") + F.col("n_items")) * factors * 4.0)
    )
    ndcg = F.col("metrics")["ndcg_at_10"]
    out = usage.join(current, "model", "left")
    return out.select(
        "model", "version", "requests", "mean_latency_ms",
        (F.col("mean_latency_ms") / 1000.0 * 1e6 / 3600.0 * COMPUTE_PER_HOUR).alias("cost_per_million"),
        (size_bytes / 1e9).alias("size_gb"),
        (size_bytes / 1e9 * STORAGE_PER_GB_MONTH).alias("storage_cost_month"),
        ndcg.alias("ndcg_at_10"),
        F.when(F.col("mean_latency_ms") > 0, ndcg * 1000.0 / F.col("mean_latency_ms")).otherwise(F.lit(0.0)).alias("efficiency"),
    )


SERVING_COST_SQL = """WITH u AS (SELECT model, count(*) AS requests, avg(latency_ms) AS mean_latency_ms FROM request_log
  WHERE model IS NOT NULL GROUP BY model),
c AS (SELECT name AS model, arg_max_null(version, (is_latest, version)) AS version,
  arg_max_null(model_type, (is_latest, version)) AS model_type, arg_max_null(n_users, (is_latest, version)) AS n_users,
  arg_max_null(n_items, (is_latest, version)) AS n_items, arg_max_null(metrics, (is_latest, version)) AS metrics,
  arg_max_null(params, (is_latest, version)) AS params
  FROM model_registry WHERE NOT contains(name, ':') GROUP BY name),
j AS (SELECT u.*, c.version, c.metrics['ndcg_at_10'] AS ndcg,
  CASE WHEN model_type = 'popularity' THEN n_items * 16.0 WHEN model_type = 'item_cf' THEN n_items::DOUBLE * n_items * 12.0
       WHEN model_type = 'als' THEN (n_users + n_items) * coalesce(TRY_CAST(params['factors'] AS DOUBLE), 50.0) * 4.0 END AS b
  FROM u LEFT JOIN c USING (model))
SELECT model, version, requests, mean_latency_ms, mean_latency_ms / 1000.0 * 1e6 / 3600.0 * 0.10 AS cost_per_million,
  b / 1e9 AS size_gb, b / 1e9 * 0.023 AS storage_cost_month, ndcg AS ndcg_at_10,
  CASE WHEN mean_latency_ms > 0 THEN ndcg * 1000.0 / mean_latency_ms ELSE 0.0 END AS efficiency FROM j"""


STEP_US = 30_000_000
# Alert rules: name, severity, trailing window in 30-second steps.
ALERT_RULES = [("high_error_rate", "warning", 10), ("high_p95_latency", "warning", 10), ("low_availability", "critical", 120)]
# Steps evaluated together in one group: a week.
ALERT_CHUNK = 20_160


def alert_intervals(spark: SparkSession, tables_dir: str, pending_steps: int = 10) -> DataFrame:
    """Intervals during which each alert rule fires, evaluated every 30 seconds.

    Rules: 5xx share above 5% over 5 minutes; the 10-minute maximum of the
    5-minute p95 latency (histogram quantile) above 1 second; availability
    over the last hour below 70% (critical).  A rule fires once its
    condition has held at every evaluation of the pending period (5
    minutes), and a window without requests is its own "no data" state that
    never fires.

    Requests are first counted into 30-second steps.  Only steps within reach
    of a request are evaluated, so a gap of years costs nothing.  Each week is
    evaluated by itself, with a copy of the counts just before it; intervals
    that touch at the turn of a week are joined at the end.
    """
    log = request_log(spark, tables_dir)
    us = F.unix_micros("ts")
    step = F.when(F.pmod(us, F.lit(STEP_US)) == 0, us).otherwise(us - F.pmod(us, F.lit(STEP_US)) + STEP_US)
    lat_s = F.col("latency_ms") / 1000.0
    counts = log.groupBy(step.alias("t_us")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(V.is_server_error()).alias("e"),
        F.count(F.col("latency_ms")).alias("ln"),
        *[F.count_if(lat_s <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(V.LATENCY_BOUNDS)])
    reach = max(window for _, _, window in ALERT_RULES) + pending_steps
    k = F.floor(F.col("t_us") / STEP_US).cast("long")
    own = F.floor(F.col("k") / ALERT_CHUNK).cast("long")
    chunks = F.array_distinct(F.array(own, F.floor((F.col("k") + reach) / ALERT_CHUNK).cast("long")))
    near = counts.withColumn("k", k).drop("t_us").withColumn("chunk", F.explode(chunks))
    ordered = Window.partitionBy("chunk").orderBy("k")
    # Every step from one request up to the next, or to the end of its reach; counts stay with the first.
    last = F.least(F.col("k") + reach, F.coalesce(F.lead("k").over(ordered) - 1, F.col("k") + reach))
    g = near.withColumn("_steps", F.sequence("k", last)).select("*", F.posexplode("_steps").alias("_at", "_k")).drop("_steps", "k")
    measures = ["n", "e", "ln"] + [f"b{i}" for i in range(len(V.LATENCY_BOUNDS))]
    g = g.select("chunk", F.col("_k").alias("k"), *[F.when(F.col("_at") == 0, F.col(c)).otherwise(0).alias(c) for c in measures])
    w5, w60 = ordered.rangeBetween(-9, 0), ordered.rangeBetween(-119, 0)
    g = g.select("*", *[F.sum(c).over(w5).alias(f"{c}_5") for c in measures],
                 F.sum("n").over(w60).alias("n_60"), F.sum("e").over(w60).alias("e_60"))
    hist = g.withColumnRenamed("n", "n_step").withColumn("n", F.col("ln_5")).withColumn(
        "c", F.array(*[F.col(f"b{i}_5") for i in range(len(V.LATENCY_BOUNDS))]))
    hist = hist.withColumn("p95", F.when(F.col("n") > 0, V.interpolated_quantile(0.95)))
    hist = hist.withColumn("p95_max10", F.max("p95").over(ordered.rangeBetween(-19, 0)))
    state = hist.select(
        "chunk", "k",
        F.when(F.col("n_5") == 0, F.lit(None)).otherwise(F.col("e_5") / F.col("n_5") > 0.05).alias("high_error_rate"),
        F.when(F.col("p95_max10").isNull(), F.lit(None)).otherwise(F.col("p95_max10") > 1.0).alias("high_p95_latency"),
        F.when(F.col("n_60") == 0, F.lit(None)).otherwise(
            100.0 - 100.0 * F.col("e_60") / F.col("n_60") < 70.0).alias("low_availability"),
    )
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity"), F.col(name).alias("cond"))
                      for name, sev, _ in ALERT_RULES])
    long = state.select("chunk", "k", F.explode(rules).alias("r")).select("chunk", "k", "r.*")
    by_rule = Window.partitionBy("rule", "chunk").orderBy("k")
    on = F.coalesce(F.col("cond"), F.lit(False)).cast("int")
    firing = F.sum(on).over(by_rule.rangeBetween(-pending_steps, 0)) == pending_steps + 1
    # Consecutive firing steps differ from their row number by the same amount.
    fired = long.withColumn("firing", firing).filter(F.col("firing") & (own == F.col("chunk")))
    runs = fired.withColumn("_run", F.col("k") - F.row_number().over(by_rule)).groupBy("rule", "severity", "chunk", "_run").agg(
        F.min("k").alias("from"), F.max("k").alias("to"))
    in_order = Window.partitionBy("rule").orderBy("from")
    new = F.coalesce(F.lag("to").over(in_order) + 1 < F.col("from"), F.lit(True)).cast("int")
    joined = runs.withColumn("_new", new).withColumn("_run", F.sum("_new").over(in_order)).groupBy("rule", "severity", "_run").agg(
        F.min("from").alias("from"), F.max("to").alias("to"))
    return joined.select(
        "rule", "severity", F.timestamp_micros(F.col("from") * STEP_US).alias("start"),
        F.timestamp_micros(F.col("to") * STEP_US).alias("end"), (F.col("to") - F.col("from") + 1).alias("evaluations"))


def service_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe-style KPIs per endpoint and overall: every non-200 status is an error, latency over successes.

    Success share is banded good at 99% or more, warning at 95% or more,
    else critical; mean success latency good under 0.8 s, warning under
    1.5 s, else critical.
    """
    log = request_log(spark, tables_dir)
    ok = F.col("status") == 200
    agg = log.rollup("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("successes"),
        F.avg(F.when(ok, F.col("latency_ms"))).alias("mean_success_latency_ms"))
    success = 100.0 * F.col("successes") / F.col("requests")
    lat = F.col("mean_success_latency_ms")
    return agg.select(
        "endpoint", "requests", success.alias("success_pct"), (100.0 - success).alias("error_pct"),
        "mean_success_latency_ms",
        F.when(success >= 99, "good").when(success >= 95, "warning").otherwise("critical").alias("success_band"),
        F.when(lat.isNull(), None).when(lat < 800, "good").when(lat < 1500, "warning").otherwise("critical").alias(
            "latency_band"))


SERVICE_KPIS_SQL = """WITH a AS (
  SELECT endpoint, count(*) AS requests, count_if(status = 200) AS successes,
    avg(CASE WHEN status = 200 THEN latency_ms END) AS lat FROM request_log GROUP BY ROLLUP (endpoint)
)
SELECT endpoint, requests, 100.0 * successes / requests AS success_pct, 100.0 - 100.0 * successes / requests AS error_pct,
  lat AS mean_success_latency_ms,
  CASE WHEN 100.0 * successes / requests >= 99 THEN 'good' WHEN 100.0 * successes / requests >= 95 THEN 'warning' ELSE 'critical' END,
  CASE WHEN lat IS NULL THEN NULL WHEN lat < 800 THEN 'good' WHEN lat < 1500 THEN 'warning' ELSE 'critical' END
FROM a"""
