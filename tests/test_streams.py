import os
import tempfile

import pytest

from reelkit.plans import streams as P
from reelkit.sources.bus import SCHEMA_TYPES
from tests.oracle import assert_same, duck

CASES = [
    (P.ingest_event_stream, P.INGEST_EVENT_STREAM_SQL),
    (P.compact_snapshots, P.COMPACT_SNAPSHOTS_SQL),
    (P.latest_interaction_state, P.LATEST_INTERACTION_STATE_SQL),
    (P.upsert_current_ratings, P.UPSERT_CURRENT_RATINGS_SQL),
    (P.online_evaluation_stream, P.ONLINE_EVALUATION_STREAM_SQL),
    (P.service_metrics_stream, P.SERVICE_METRICS_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_answer(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)


@pytest.fixture(scope="module")
def split_bus(spark, data_root):
    """The smallest bus capture cut into four files, so a stream sees four micro-batches."""
    path = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="bus-")
    spark.read.parquet(f"{path}/topic_messages.parquet").repartition(4).write.parquet(f"{folder}/capture")
    return path, f"{folder}/capture"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_folder_of_part_files(spark, data_root, job, sql):
    path = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("topic_messages", "request_log", "ratings"):
        spark.read.parquet(f"{path}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    assert_same(job(spark, folder), duck(path), sql)
