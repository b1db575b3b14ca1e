import os

import pytest

from reelkit.plans import events as Ev
from tests.oracle import assert_same, duck

CASES = [
    (Ev.decode_events, Ev.DECODE_EVENTS_SQL),
    (Ev.validate_events, Ev.VALIDATE_EVENTS_SQL),
    (Ev.ingest_counts, Ev.INGEST_COUNTS_SQL),
    (Ev.validate_requests, Ev.VALIDATE_REQUESTS_SQL),
    (Ev.validate_interactions, Ev.VALIDATE_INTERACTIONS_SQL),
    (Ev.assemble_training_ratings, Ev.ASSEMBLE_TRAINING_RATINGS_SQL),
    (Ev.user_history, Ev.USER_HISTORY_SQL),
    (Ev.archive_events, Ev.ARCHIVE_EVENTS_SQL),
    (Ev.replay_events, Ev.REPLAY_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)
