"""Reading, archiving and conforming bus messages; all messages are made up for the tests."""

import datetime as dt
import os

import pytest

from reelkit.plans import events, records, streams
from tests.oracle import assert_same, duck

SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


def _capture(spark, folder, days, first=0):
    rows = [("recsys.watch", 0, i, None, b"{}", dt.datetime.fromisoformat(day + "T12:00:00+00:00")) for i, day in enumerate(days, first)]
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/topic_messages.parquet")


def test_an_archive_grows_in_place(spark, tmp_path):
    source, archive = str(tmp_path / "in"), str(tmp_path / "archive")

    def days(as_of):
        rows = events.archive_events(spark, source, as_of, archive=archive).collect()
        assert len({r.offset for r in rows}) == len(rows)
        return sorted(r.archive_day.isoformat() for r in rows)

    _capture(spark, source, ["2021-02-27", "2021-03-01", "2024-01-05", "2024-02-20"])
    assert days("2024-02-29") == ["2021-03-01", "2024-01-05"]
    assert days("2024-02-29") == ["2021-03-01", "2024-01-05"]  # nothing is written twice
    assert days("2024-04-01") == ["2024-01-05", "2024-02-20"]  # 2021-03-01 is past its three years
    _capture(spark, source, ["2024-03-01"] * 5, first=100)
    assert days("2024-04-15") == ["2024-01-05", "2024-02-20"] + ["2024-03-01"] * 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_topics_are_read_as_they_are(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(
        streams.read_event_stream(spark, path),
        duck(path),
        "SELECT * FROM topic_messages WHERE regexp_full_match(topic, 'recsys[.](watch|rate|reco_requests|reco_responses)')",
    )


def test_a_prefix_is_taken_literally(spark, tmp_path):
    rows = [(t, 0, i, None, b"", None) for i, t in enumerate(["a.b.watch", "axb.watch", "a.b.watch2", "a.b.WATCH", "x.a.b.rate", "a.b.rate"])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/topic_messages.parquet")
    assert {r.topic for r in streams.read_event_stream(spark, str(tmp_path), "a.b").collect()} == {"a.b.watch", "a.b.rate"}


def test_most_messages_keep_their_contracts(spark, data_root):
    rows = records.conform_records(spark, os.path.join(data_root, "sf0.001")).groupBy("contract").agg({"valid": "count", "reasons": "count"})
    assert {r.contract for r in rows.collect()} == {name for name, *_ in records.RECORDS}
    found = records.conform_records(spark, os.path.join(data_root, "sf0.001"))
    counts = {r.contract: r["count"] for r in found.filter("valid").groupBy("contract").count().collect()}
    broken = {r.contract: r["count"] for r in found.filter("not valid").groupBy("contract").count().collect()}
    assert all(counts[name] > 4 * broken.get(name, 0) for name, *_ in records.RECORDS)


def test_bus_fields_become_contract_fields(spark, tmp_path):
    value = b'{"ts": 1704067200000, "user_id": 7, "request_id": "r1", "status": 500, "latency_ms": 12.6, "k": 0, "movie_ids": [], "model_version": "als_v1.2", "error": "down"}'
    row = ("recsys.reco_responses", 0, 5, None, value, None)
    spark.createDataFrame([row], SCHEMA).write.parquet(f"{tmp_path}/topic_messages.parquet")
    experiments = "experiment_id string, name string, start_date timestamp, end_date timestamp"
    spark.createDataFrame([], experiments).write.parquet(f"{tmp_path}/experiments.parquet")
    allocations = "experiment_id string, position int, model string, allocation double"
    spark.createDataFrame([], allocations).write.parquet(f"{tmp_path}/allocations.parquet")
    got = {r.contract: r for r in records.conform_records(spark, str(tmp_path)).collect()}
    assert all(r.valid for r in got.values())
    assert got["RecommendationResponse"].record == (
        '{"requestId":"r1","timestamp":1704067200000,"userId":"7","modelName":"als","modelVersion":"als_v1.2","recommendations":"[]",'
        '"processingTime":13,"status":"error","errorMessage":"down"}'
    )
    assert '"metricType":"latency","value":12.6' in got["ModelMetrics"].record
