"""Bus jobs over messages that are made up to be malformed."""

from datetime import datetime

import pytest

from reelkit.plans import events, online

GOOD = b'{"ts": 1704067200000, "user_id": 1, "movie_id": 2, "rating": 4.0}'
BAD = [
    b'{"ts": 1, "user_id": "\xff\xfe"}',
    GOOD + b" xyz",
    GOOD + b', "b": 1',
    GOOD + b"] [",
    GOOD + b"} {",
    b"",
    b"[1]",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("bad-bus"))
    at = datetime(2024, 1, 1)
    huge = b'{"ts": 9000000000000000000, "user_id": 1, "request_id": "r", "model": "m", "k": 1}'
    rows = [("recsys.rate", 0, i, None, value, at) for i, value in enumerate([GOOD, b" " + GOOD + b"\n", *BAD])]
    lists = [b"[2, 3]", b'"none"']
    rows += [("recsys.reco_requests", 0, 0, None, huge, at)]
    rows += [("recsys.reco_responses", 0, i, None, b'{"ts": 1, "request_id": "r", "movie_ids": ' + ids + b"}", at) for i, ids in enumerate(lists)]
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{out}/topic_messages.parquet")
    spark.createDataFrame(
        [("e", "e", at, None)], "experiment_id string, name string, start_date timestamp, end_date timestamp"
    ).write.parquet(f"{out}/experiments.parquet")
    spark.createDataFrame([("e", 0, "m", 1.0)], "experiment_id string, position int, model string, allocation double").write.parquet(
        f"{out}/allocations.parquet")
    return out


def test_only_single_objects_are_json(spark, folder):
    rates = events.decode_events(spark, folder).filter("event_type = 'rate'").collect()
    assert {r["offset"] for r in rates if r["is_json"]} == {0, 1}
    assert len(rates) == 2 + len(BAD)


def test_bad_messages_are_counted(spark, folder):
    # Beside the rates: one valid request, and two responses that lack fields.
    assert tuple(events.ingest_counts(spark, folder).first()) == (3, len(BAD) + 2)


def test_later_response_without_a_list_keeps_the_session(spark, folder):
    assert online.online_evaluation_report(spark, folder, write=False).first()["sessions"] == 1
