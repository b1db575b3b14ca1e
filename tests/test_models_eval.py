import os

import pytest

from reelkit.plans import evaluation as E
from reelkit.plans import models as Mo
from reelkit.plans import splits as S
from tests.oracle import assert_same, duck

CASES = [
    (S.split_by_date, S.SPLIT_BY_DATE_SQL),
    (S.split_by_time_fraction, S.SPLIT_BY_TIME_FRACTION_SQL),
    (S.contiguous_folds, S.CONTIGUOUS_FOLDS_SQL),
    (S.split_by_user_timeline, S.SPLIT_BY_USER_TIMELINE_SQL),
    (S.split_overlap, S.SPLIT_OVERLAP_SQL),
    (S.sample_eval_users, S.SAMPLE_EVAL_USERS_SQL),
    (Mo.popularity_count, Mo.POPULARITY_COUNT_SQL),
    (Mo.popularity_weighted, Mo.POPULARITY_WEIGHTED_SQL),
    (Mo.popularity_decayed, Mo.POPULARITY_DECAYED_SQL),
    (Mo.rating_biases, Mo.RATING_BIASES_SQL),
    (Mo.cold_start_fill, Mo.COLD_START_FILL_SQL),
    (E.precision_recall_at_k, E.PRECISION_RECALL_SQL),
    (E.hit_rate_at_k, E.HIT_RATE_SQL),
    (E.ndcg_standard, E.NDCG_STANDARD_SQL),
    (E.ndcg_list_ideal, E.NDCG_LIST_IDEAL_SQL),
    (E.ndcg_log_rank, E.NDCG_LOG_RANK_SQL),
    (E.mean_average_precision, E.MAP_SQL),
    (E.catalog_coverage, E.CATALOG_COVERAGE_SQL),
    (E.proxy_rmse, E.PROXY_RMSE_SQL),
    (E.evaluate_popularity_offline, E.EVALUATE_POPULARITY_OFFLINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)
