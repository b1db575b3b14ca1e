import os

import pytest

from reelkit.plans import online as On
from tests.oracle import assert_same, duck

CASES = [
    (On.attribute_watches, On.ATTRIBUTE_WATCHES_SQL),
    (On.session_summary, On.SESSION_SUMMARY_SQL),
    (On.engagement, On.ENGAGEMENT_SQL),
    (On.latency_summary, On.LATENCY_SUMMARY_SQL),
    (On.online_evaluation_report, On.ONLINE_EVALUATION_REPORT_SQL),
    (On.windowed_success, On.WINDOWED_SUCCESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)
