import math
import os

import pytest
from pyspark.sql import functions as F

from reelkit.functions import stats as ST
from reelkit.operators import ratings as R


@pytest.mark.parametrize("counts,want", [([1, 1, 1, 1], 0.0), ([1, 1, 1, 100], 0.720874)])
def test_gini_values(spark, counts, want):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "k long, c long")
    assert R.gini(df, "c").first()["gini"] == pytest.approx(want, abs=1e-6)


def test_drift_on_shifted_ratings(spark):
    base = [3.0, 3.5, 4.0, 4.0, 4.5]
    rows = [(u, u, r, 100) for u, r in enumerate(base * 20)]
    same = [(u, u, r, 200) for u, r in enumerate(base * 10)]
    low = [(u, u, r - 2.0, 200) for u, r in enumerate(base * 10)]

    def mean_change(cur):
        v = spark.createDataFrame(rows + cur, "user_id long, movie_id long, rating double, timestamp long")
        b = v.filter("timestamp < 150").agg(F.avg("rating")).first()[0]
        c = v.filter("timestamp >= 150").agg(F.avg("rating")).first()[0]
        return abs(c - b) / abs(b)

    assert mean_change(same) == pytest.approx(0.0)
    assert mean_change(low) == pytest.approx(0.526316, abs=1e-6)


def test_tails_against_closed_forms():
    for x in (0.5, 2.0, 7.3):
        assert ST.chi2_sf(x, 2.0) == pytest.approx(math.exp(-x / 2.0), rel=1e-9)
        assert ST.chi2_sf(x, 1.0) == pytest.approx(math.erfc(math.sqrt(x / 2.0)), rel=1e-7)
    assert ST.kolmogorov_sf(1.3581) == pytest.approx(0.05, abs=1e-3)
