"""Splitting jobs: date, global time fraction, per-user timeline, user holdout and folds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import splits as S
from reelkit.plans import sqlparts as Q
from reelkit.plans.tables import top_n, valid

DEFAULT_CUT = "2000-11-01"


def epoch_seconds(day: str) -> int:
    """Epoch seconds of a UTC date or date-time text."""
    t = dt.datetime.fromisoformat(day)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp())


def split_by_date(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Label each valid rating train (before the cut) or test."""
    return S.split_by_date(valid(spark, tables_dir), epoch_seconds(cut))


SPLIT_BY_DATE_SQL = f"""WITH {Q.VALID_RATINGS}
SELECT user_id, movie_id, rating, "timestamp", CASE WHEN "timestamp" < 973036800 THEN 'train' ELSE 'test' END AS split
FROM valid"""


def split_by_time_fraction(spark: SparkSession, tables_dir: str, val: float = 0.15, test: float = 0.15) -> DataFrame:
    """Global chronological split into train, validation and test by row fractions."""
    return S.split_by_time_fraction(valid(spark, tables_dir), val, test)


_POSITIONED = f"""{Q.VALID_RATINGS},
pos AS (SELECT *, row_number() OVER (ORDER BY "timestamp", user_id, movie_id, rating) - 1 AS p, count(*) OVER () AS n FROM valid)"""

SPLIT_BY_TIME_FRACTION_SQL = f"""WITH {_POSITIONED}
SELECT user_id, movie_id, rating, "timestamp",
  CASE WHEN p >= n - floor(n * 0.15) THEN 'test' WHEN p >= n - 2 * floor(n * 0.15) THEN 'validation' ELSE 'train' END AS split
FROM pos"""


def contiguous_folds(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """Unshuffled cross-validation folds over the chronologically ordered ratings."""
    return S.contiguous_folds(valid(spark, tables_dir), folds).select(
        "user_id", "movie_id", "rating", "timestamp", F.col("fold").cast("int")
    )


CONTIGUOUS_FOLDS_SQL = f"""WITH {_POSITIONED}
SELECT user_id, movie_id, rating, "timestamp", CAST(least(floor(p / floor(n / 3)), 2) AS INTEGER) AS fold FROM pos"""


def split_by_user_timeline(spark: SparkSession, tables_dir: str, val: float = 0.15, test: float = 0.15) -> DataFrame:
    """Per-user chronological split: each active user's latest ratings go to test and validation."""
    return S.split_by_user_timeline(valid(spark, tables_dir), val, test)


SPLIT_BY_USER_TIMELINE_SQL = f"""WITH {Q.VALID_RATINGS},
pos AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", movie_id, rating) - 1 AS p,
               count(*) OVER (PARTITION BY user_id) AS n FROM valid)
SELECT user_id, movie_id, rating, "timestamp",
  CASE WHEN n < 10 THEN 'train'
       WHEN p >= n - greatest(1, floor(n * 0.15)) THEN 'test'
       WHEN p >= n - 2 * greatest(1, floor(n * 0.15)) THEN 'validation' ELSE 'train' END AS split
FROM pos"""


def split_by_user_holdout(spark: SparkSession, tables_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Hold out a seeded fifth of users entirely for testing (every test user is cold)."""
    return S.split_by_user_holdout(valid(spark, tables_dir), test, seed)


def split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and users per time-fraction split and the users each shares with train."""
    return S.split_overlap(S.split_by_time_fraction(valid(spark, tables_dir)))


SPLIT_OVERLAP_SQL = f"""WITH {_POSITIONED},
s AS (SELECT user_id, CASE WHEN p >= n - floor(n * 0.15) THEN 'test' WHEN p >= n - 2 * floor(n * 0.15) THEN 'validation'
                           ELSE 'train' END AS split FROM pos),
tr AS (SELECT DISTINCT user_id FROM s WHERE split = 'train'),
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) v(split))
SELECT names.split, count(s.user_id) AS rows, count(DISTINCT s.user_id) AS users,
  count(DISTINCT CASE WHEN s.user_id IN (SELECT user_id FROM tr) THEN s.user_id END) AS shared_with_train
FROM names LEFT JOIN s USING (split) GROUP BY names.split"""


def sample_eval_users(spark: SparkSession, tables_dir: str, n: int = 100, cut: str = DEFAULT_CUT,
                      min_rating: float = 4.0) -> DataFrame:
    """The first n test users by id that have a relevant test rating, with their count of such ratings."""
    test = valid(spark, tables_dir).filter(F.col("timestamp") >= epoch_seconds(cut))
    rel = test.filter(F.col("rating") >= min_rating).groupBy("user_id").agg(F.count(F.lit(1)).alias("relevant"))
    return top_n(rel, [F.col("user_id")], n).select("user_id", "relevant")


SAMPLE_EVAL_USERS_SQL = f"""WITH {Q.VALID_RATINGS}
SELECT user_id, count(*) AS relevant FROM valid WHERE "timestamp" >= 973036800 AND rating >= 4
GROUP BY user_id ORDER BY user_id LIMIT 100"""


def random_eval_users(spark: SparkSession, tables_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Draw n of the users with a rating in the last 15%, by a seeded hash of their id, with their count of such ratings."""
    test = S.split_by_time_fraction(valid(spark, tables_dir)).filter("split = 'test'")
    counted = test.groupBy("user_id").agg(F.count(F.lit(1)).alias("test_ratings"))
    return top_n(counted, [F.xxhash64(F.lit(seed), "user_id"), F.col("user_id")], n).select("user_id", "test_ratings")
