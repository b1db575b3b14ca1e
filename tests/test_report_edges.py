"""Reports over small tables that are made up for the edges: empty periods, no spread, bad lines."""

from datetime import datetime

from reelkit.plans import  models, service

AT = datetime(2024, 1, 1)
RATINGS = "user_id long, movie_id long, rating double, timestamp long"
LOG = "ts timestamp, instance string, client_id string, method string, endpoint string, status int, latency_ms double, model string, cached boolean"


def _save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_decay_with_a_time_in_milliseconds(spark, tmp_path):
    path = _save(spark, tmp_path, ratings=([(1, 1, 4.0, 960_000_000), (2, 2, 3.0, 960_000_000_000)], RATINGS))
    assert models.popularity_decayed(spark, path).count() >= 1


def test_availability_of_an_empty_log(spark, tmp_path):
    path = _save(spark, tmp_path, request_log=([], LOG))
    assert [tuple(r) for r in service.availability_slo(spark, path).collect()] == [(None, 0, 0, 100.0, True)]


def test_malformed_labels_give_no_row(spark, tmp_path):
    lines = ["up 1", "up{} 2", 'up{a="x",b="}"} 3', "up{a=b} 4", 'up{a="x",junk} 5']
    path = _save(spark, tmp_path, metric_scrapes=([(AT, "i", line) for line in lines], "scraped_at timestamp, instance string, line string"))
    assert sorted(r["value"] for r in service.parse_metric_scrapes(spark, path).collect()) == [1.0, 2.0, 3.0]
