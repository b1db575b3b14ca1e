import os

import pytest

from reelkit.plans import tables as T
from tests.oracle import assert_same, duck

CASES = [
    (T.read_movie_catalogue, T.ITEM_DIMENSION_SQL),
    (T.read_user_file, T.USER_DIMENSION_SQL),
    (T.validate_rating_history, T.RATING_QUARANTINE_SQL),
    (T.build_item_statistics, T.ITEM_STATISTICS_SQL),
    (T.dataset_profile, T.DATASET_PROFILE_SQL),
    (T.current_ratings, T.CURRENT_RATINGS_SQL),
    (T.most_rated, T.MOST_RATED_SQL),
    (T.demographics_summary, T.DEMOGRAPHICS_SUMMARY_SQL),
    (T.top_occupations, T.TOP_OCCUPATIONS_SQL),
    (T.user_segments, T.USER_SEGMENTS_SQL),
    (T.item_cards, T.ITEM_CARDS_SQL),
    (T.search_titles, T.SEARCH_TITLES_SQL),
    (T.popular_in_genre, T.POPULAR_IN_GENRE_SQL),
    (T.activity_cohorts, T.ACTIVITY_COHORTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)
