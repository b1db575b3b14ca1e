import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelkit.operators import service as V
from reelkit.plans import service as S
from tests.oracle import assert_same, duck

CASES = [
    (S.request_counts, S.REQUEST_COUNTS_SQL),
    (S.recommendation_counts, S.RECOMMENDATION_COUNTS_SQL),
    (S.latency_histogram, S.LATENCY_HISTOGRAM_SQL),
    (S.bucket_percentiles, S.BUCKET_PERCENTILES_SQL),
    (S.histogram_quantiles, S.HISTOGRAM_QUANTILES_SQL),
    (S.request_rate, S.REQUEST_RATE_SQL),
    (S.availability_slo, S.AVAILABILITY_SLO_SQL),
    (S.windowed_availability, S.WINDOWED_AVAILABILITY_SQL),
    (S.service_health_report, S.SERVICE_HEALTH_REPORT_SQL),
    (S.slo_compliance, S.SLO_COMPLIANCE_SQL),
    (S.concurrent_requests, S.CONCURRENT_REQUESTS_SQL),
    (S.overload_flags, S.OVERLOAD_FLAGS_SQL),
    (S.rate_limit_audit, S.RATE_LIMIT_AUDIT_SQL),
    (S.parse_metric_scrapes, S.PARSE_METRIC_SCRAPES_SQL),
    (S.counter_increases, S.COUNTER_INCREASES_SQL),
    (S.serving_cost, S.SERVING_COST_SQL),
]

T0 = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)


def test_admission_counts_only_admitted_requests(spark):
    rows = [("c", T0 + dt.timedelta(seconds=s)) for s in (0, 10, 20, 60, 65)] + [("d", T0)]
    log = spark.createDataFrame(rows, "client string, ts timestamp")
    got = {r.key: (r.requests, r.rejected) for r in V.admission_replay(log, "client", 2).collect()}
    # A plain sliding count would also reject the request at 60 s.
    assert got == {"c": (5, 2), "d": (1, 0)}


def test_a_burst_without_end_is_replayed_in_pieces(spark):
    # One request a second: of each minute the first two are admitted.
    log = spark.range(90_000).select(F.lit("c").alias("client"), F.timestamp_seconds("id").alias("ts"))
    most = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        replayed = V.admission_replay(log, "client", 2)
        assert [tuple(r) for r in replayed.collect()] == [("c", 90_000, 87_000)]
        assert "FlatMapGroupsInPandas" not in replayed._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", most)


def _log(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=s), inst, float(ms)) for s, inst, ms in rows],
        "ts timestamp, instance string, latency_ms double")


def test_inflight_level_is_strictly_above_the_limit(spark):
    log = _log(spark, [(0, "a", 10_000), (1, "a", 10_000), (2, "a", 10_000), (3, "b", 1)])
    levels = {(r.instance, r.t_us): r.level for r in V.inflight_levels(V.request_intervals(log)).collect()}
    at_two = levels[("a", int((T0 + dt.timedelta(seconds=2)).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6))]
    assert at_two == 3  # three in flight: not above a limit of 3; a fourth would be
    assert min(levels.values()) >= 0


def test_peak_per_minute_matches_brute_force(spark):
    rows = [(5, "a", 70_000), (30, "a", 1_000), (31, "a", 500), (59, "a", 2_000), (61, "a", 0), (200, "b", 59_000)]
    peaks = {(r.instance, r.minute_us): r.peak for r in V.peak_per_minute(V.request_intervals(_log(spark, rows))).collect()}
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
    iv = [(inst, base + s * 1_000_000, base + s * 1_000_000 + int(ms * 1000)) for s, inst, ms in rows if ms > 0]
    want = {}
    for inst in {"a", "b"}:
        instants = sorted({s for i, s, _ in iv if i == inst} | {m for i, s, e in iv if i == inst
                                                                 for m in range(s - s % 60_000_000, e, 60_000_000)})
        for t in instants:
            level = sum(1 for i, s, e in iv if i == inst and s <= t < e)
            m = t - t % 60_000_000
            if level:
                want[(inst, m)] = max(want.get((inst, m), 0), level)
    assert peaks == want


def test_trailing_mean_chunks_with_halo(spark):
    rows = [(s, "a" if s % 3 else "b", float((s * 37) % 11)) for s in range(40)]
    log = _log(spark, rows)
    got = V.trailing_mean(log, "instance", ["ts"], "latency_ms", 4, chunk=5).collect()
    by = {}
    for s, inst, v in rows:
        by.setdefault(inst, []).append((s, v))
    for r in got:
        seq = by[r.instance]
        idx = [s for s, _ in seq].index(int((r.ts - T0).total_seconds()))
        window = [v for _, v in seq[max(0, idx - 3): idx + 1]]
        assert r.mean_latency_ms == pytest.approx(sum(window) / len(window))
    assert len(got) == 40


def test_approx_percentiles_are_values_within_one_percent_rank(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = S.approx_latency_percentiles(spark, path).collect()
    raw = spark.read.parquet(f"{path}/request_log.parquet").filter(F.col("latency_ms").isNotNull()).select(
        "endpoint", F.date_trunc("hour", "ts").alias("hour"), "latency_ms").collect()
    groups = {}
    for r in raw:
        groups.setdefault((r.endpoint, r.hour), []).append(r.latency_ms)
    for r in got:
        vals = sorted(groups[(r.endpoint, r.hour)])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in vals
            lo, hi = vals.index(v) + 1, len(vals) - vals[::-1].index(v)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


LOG_SCHEMA = ("ts timestamp, instance string, client_id string, method string, endpoint string, status int, "
              "latency_ms double, model string, cached boolean")


def test_alert_intervals_cross_weeks_and_skip_gaps(spark, tmp_path):
    # Made-up traffic: failures every 30 s for an hour across the turn of an evaluated week, and one request of 1970.
    turn = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=2815 * S.ALERT_CHUNK * 30)
    times = [turn + dt.timedelta(seconds=30 * i) for i in range(-60, 60)] + [dt.datetime(1970, 1, 2)]
    rows = [(t, "a", "c", "GET", "/x", 500 if t.year > 1970 else 200, 50.0, None, None) for t in times]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{tmp_path}/request_log.parquet")
    got = {r.rule: r for r in S.alert_intervals(spark, str(tmp_path)).collect()}
    assert set(got) == {"high_error_rate", "low_availability"}
    # Ten steps are pending; the last failure stays in a window of 10 or 120 steps.
    for rule, window in (("high_error_rate", 10), ("low_availability", 120)):
        assert got[rule].start == turn - dt.timedelta(seconds=30 * 50)
        assert got[rule].end == turn + dt.timedelta(seconds=30 * (59 + window - 1))
        assert got[rule].evaluations == 110 + window - 1


def test_alert_intervals_fire_after_the_pending_period(spark):
    # Made-up traffic: one request every 10 s for 20 minutes, all failing from minute 5 on.
    rows = [(T0 + dt.timedelta(seconds=10 * i), "a", "c", "GET", "/x", 500 if i >= 30 else 200, 50.0, None, None)
            for i in range(120)]
    schema = ("ts timestamp, instance string, client_id string, method string, endpoint string, status int, "
              "latency_ms double, model string, cached boolean")
    import tempfile
    folder = tempfile.mkdtemp(prefix="alerts-")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/request_log.parquet")
    got = {r.rule: r for r in S.alert_intervals(spark, folder).collect()}
    err = got["high_error_rate"]
    # The 5-minute error share passes 5% within a minute of the first failure; firing waits 5 more minutes.
    assert err.start >= T0 + dt.timedelta(minutes=10) - dt.timedelta(seconds=90)
    assert err.start <= T0 + dt.timedelta(minutes=11)
    assert "high_p95_latency" not in got
