"""Incoming files and posts, checked against rows worked out by hand.  All lines and posts are made up for the tests."""

import datetime as dt

from reelkit.functions import stats
from reelkit.plans import splits


def test_random_eval_users(spark, tmp_path):
    rows = [(u, m, 4.0, 1000 * m + u) for u in range(1, 41) for m in range(1, 11)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")
    ratings.write.parquet(f"{tmp_path}/one/ratings.parquet")
    ratings.orderBy("rating", "movie_id", "user_id").repartition(5).write.parquet(f"{tmp_path}/two/ratings.parquet")

    def draw(folder, **settings):
        return {tuple(r) for r in splits.random_eval_users(spark, f"{tmp_path}/{folder}", **settings).collect()}

    # The last 60 of 400 ratings: all users' tenth movie, and the ninth of users 21 to 40.
    assert draw("one") == {(u, 1 + (u > 20)) for u in range(1, 41)}
    assert len(draw("one", n=10)) == 10 and draw("one", n=10) == draw("two", n=10) != draw("one", n=10, seed=1)


def test_distribution_tails():
    # Closed forms: with b = 1 the beta integral is x^a; with 4 degrees of freedom the tail is (1 + x/2) e^(-x/2).
    assert abs(stats.betainc(3.5, 1.0, 0.3) - 0.3**3.5) < 1e-14
    assert abs(stats.t_sf_two_sided(1.0, 1.0) - 0.5) < 1e-13
    assert abs(stats.t_sf_two_sided(1.959963984540054, 1e7) - 0.05) < 1e-6
    for x in (0.1, 3.0, 8.0, 90.0):
        exact = (1 + x / 2) * 2.718281828459045 ** (-x / 2)
        assert abs(stats.chi2_sf(x, 4.0) / exact - 1) < 1e-12
