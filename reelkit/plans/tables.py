"""Table-building jobs: the item and user dimensions, clean ratings and statistics.

These are the tables that serving and every model read: the catalogue as an
item dimension with year and genre list, the user dimension with age band
and occupation name, the clean rating history with a quarantine of failing
rows, per-movie statistics with a star histogram and popularity rank, and
small reports over them (profile, demographics, segments, cards, search).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.operators import ratings as R
from reelkit.operators.ordering import global_rank
from reelkit.plans import sqlparts as Q
from reelkit.session import output_dir
from reelkit.sources import catalogue as C
from reelkit.sources.tables import table


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item dimension parsed from the catalogue file."""
    return C.read_catalogue(table(spark, tables_dir, "movie_lines"))[0]


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension parsed from the user files."""
    return C.read_users(table(spark, tables_dir, "user_lines"))[0]


def valid(spark: SparkSession, tables_dir: str, positive_ids: bool = False) -> DataFrame:
    return R.valid_ratings(table(spark, tables_dir, "ratings"), positive_ids)


def top_n(df: DataFrame, order: list, n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``name`` (a bounded top-k report)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------------------


def read_movie_catalogue(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Parse the catalogue into the item dimension; write it and quarantine rejected lines."""
    dim, rejected = C.read_catalogue(table(spark, tables_dir, "movie_lines"))
    if not write:
        return dim
    out = output_dir(spark, "item_dimension")
    dim.write.mode("error").parquet(f"{out}/items")
    rejected.write.mode("error").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/items")


ITEM_DIMENSION_SQL = f"""WITH {Q.CATALOGUE}
SELECT movie_id, title, year, genres, full_title FROM catalogue"""


def read_user_file(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Parse the user files into the user dimension; write it and quarantine rejected lines."""
    dim, rejected = C.read_users(table(spark, tables_dir, "user_lines"))
    if not write:
        return dim
    out = output_dir(spark, "user_dimension")
    dim.write.mode("error").parquet(f"{out}/users")
    rejected.write.mode("error").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/users")


USER_DIMENSION_SQL = f"""WITH {Q.USERS}
SELECT user_id, gender, age, age_group, occupation, occupation_name, zipcode FROM users"""


def validate_rating_history(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Split the history into clean rows and a quarantine of failing rows with their reasons.

    Returns the quarantine.  Both outputs come from one pass over the checked
    rows, as the two partitions of one table.
    """
    checked = R.rule_violations(table(spark, tables_dir, "ratings"))
    failing = checked.filter(F.size("reasons") > 0)
    if not write:
        return failing
    # One write: the clean table is the quarantined=false partition, the
    # quarantine the quarantined=true one.
    out = output_dir(spark, "rating_history")
    checked.withColumn("quarantined", F.size("reasons") > 0).write.mode("error").partitionBy("quarantined").parquet(out)
    schema = failing.schema.add("quarantined", "boolean")
    return spark.read.schema(schema).parquet(out).filter(F.col("quarantined")).drop("quarantined")


RATING_QUARANTINE_SQL = """SELECT user_id, movie_id, rating, "timestamp",
  list_filter([CASE WHEN coalesce(user_id > 0, false) THEN NULL ELSE 'user_id' END,
               CASE WHEN coalesce(movie_id > 0, false) THEN NULL ELSE 'movie_id' END,
               CASE WHEN coalesce(rating BETWEEN 0.5 AND 5, false) THEN NULL ELSE 'rating' END,
               CASE WHEN coalesce("timestamp" > 0, false) THEN NULL ELSE 'timestamp' END], lambda x: x IS NOT NULL) AS reasons
FROM ratings
WHERE NOT (coalesce(user_id > 0, false) AND coalesce(movie_id > 0, false)
           AND coalesce(rating BETWEEN 0.5 AND 5, false) AND coalesce("timestamp" > 0, false))"""


def build_item_statistics(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Per-movie statistics with star histogram and popularity rank; written for serving."""
    stats = R.rank_by_count(R.item_statistics(valid(spark, tables_dir)), "rating_count", "popularity_rank")
    stats = stats.select(
        "movie_id", "rating_count", "rating_sum", "mean_rating",
        *[f"star_{s}" for s in range(1, 6)], "popularity_rank",
    )
    if not write:
        return stats
    out = output_dir(spark, "item_statistics")
    stats.write.mode("error").parquet(out)
    return spark.read.parquet(out)


ITEM_STATISTICS_SQL = f"""WITH {Q.VALID_RATINGS},
s AS (
  SELECT movie_id, count(*) AS rating_count, sum(rating) AS rating_sum, round(sum(rating) / count(*), 2) AS mean_rating,
    count(*) FILTER (WHERE floor(rating) = 1) AS star_1, count(*) FILTER (WHERE floor(rating) = 2) AS star_2,
    count(*) FILTER (WHERE floor(rating) = 3) AS star_3, count(*) FILTER (WHERE floor(rating) = 4) AS star_4,
    count(*) FILTER (WHERE floor(rating) = 5) AS star_5
  FROM valid GROUP BY movie_id
)
SELECT *, CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS popularity_rank FROM s"""


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean and sparsity of the valid rating history."""
    return R.dataset_profile(valid(spark, tables_dir))


DATASET_PROFILE_SQL = f"""WITH {Q.VALID_RATINGS}
SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating,
  1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id))::DOUBLE AS sparsity,
  count(DISTINCT (user_id, movie_id)) / (count(DISTINCT user_id) * count(DISTINCT movie_id))::DOUBLE AS density
FROM valid"""


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rating per (user, movie): the latest by (timestamp, rating) wins."""
    return R.current_ratings(valid(spark, tables_dir))


CURRENT_RATINGS_SQL = f"""WITH {Q.VALID_RATINGS}
SELECT user_id, movie_id, arg_max(rating, ("timestamp", rating)) AS rating, max("timestamp") AS "timestamp", count(*) AS versions
FROM valid GROUP BY user_id, movie_id"""


def most_rated(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n movies with the most valid ratings, ties by smaller id."""
    counts = valid(spark, tables_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    return top_n(counts, [F.col("rating_count").desc(), F.col("movie_id")], n).select("rank", "movie_id", "rating_count")


MOST_RATED_SQL = f"""WITH {Q.VALID_RATINGS},
c AS (SELECT movie_id, count(*) AS rating_count FROM valid GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS rank, movie_id, rating_count
FROM c ORDER BY rating_count DESC, movie_id LIMIT 10"""


def demographics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User counts in total, by gender (with percent), by age band and by occupation.

    One aggregation: each user contributes one (dimension, value) pair per
    dimension, exploded from an array and counted together.
    """
    u = users(spark, tables_dir)
    pairs = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
        F.struct(F.lit("age_group").alias("dimension"), F.col("age_group").alias("value")),
        F.struct(F.lit("occupation").alias("dimension"), F.col("occupation_name").alias("value")),
    )
    counts = u.select(F.explode(pairs).alias("p")).groupBy("p.dimension", "p.value").agg(
        F.count(F.lit(1)).alias("users")
    )
    total = u.count()
    pct = F.when(F.col("dimension") == "gender", F.round(F.lit(100.0) * F.col("users") / F.lit(max(total, 1)), 1))
    return counts.select("dimension", "value", "users", pct.cast("double").alias("pct"))


DEMOGRAPHICS_SUMMARY_SQL = f"""WITH {Q.USERS},
t AS (SELECT count(*) AS total FROM users)
SELECT 'total' AS dimension, 'all' AS value, count(*) AS users, NULL::DOUBLE AS pct FROM users
UNION ALL
SELECT 'gender', gender, count(*), round(100.0 * count(*) / (SELECT total FROM t), 1) FROM users GROUP BY gender
UNION ALL
SELECT 'age_group', age_group, count(*), NULL FROM users GROUP BY age_group
UNION ALL
SELECT 'occupation', occupation_name, count(*), NULL FROM users GROUP BY occupation_name"""


def top_occupations(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n most frequent occupation names, ties by name."""
    counts = users(spark, tables_dir).groupBy("occupation_name").agg(F.count(F.lit(1)).alias("users"))
    return top_n(counts, [F.col("users").desc(), F.col("occupation_name")], n).select("rank", "occupation_name", "users")


TOP_OCCUPATIONS_SQL = f"""WITH {Q.USERS},
c AS (SELECT occupation_name, count(*) AS users FROM users GROUP BY occupation_name)
SELECT CAST(row_number() OVER (ORDER BY users DESC, occupation_name) AS INTEGER) AS rank, occupation_name, users
FROM c ORDER BY users DESC, occupation_name LIMIT 5"""


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``gender_ageband`` for each user in the rating history; ``unknown`` without a user record."""
    seen = table(spark, tables_dir, "ratings").select("user_id").distinct()
    dim = users(spark, tables_dir).select("user_id", F.concat_ws("_", "gender", "age_group").alias("segment"))
    return seen.join(dim, "user_id", "left").select("user_id", F.coalesce("segment", F.lit("unknown")).alias("segment"))


USER_SEGMENTS_SQL = f"""WITH {Q.USERS},
seen AS (SELECT DISTINCT user_id FROM ratings)
SELECT s.user_id, coalesce(u.gender || '_' || u.age_group, 'unknown') AS segment
FROM seen s LEFT JOIN users u USING (user_id)"""


def item_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display card per catalogue movie: release date, vote average and a generated overview."""
    dim = items(spark, tables_dir)
    stats = valid(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.round(F.avg("rating"), 2).alias("mean")
    )
    d = dim.join(stats, "movie_id", "left").fillna({"n": 0, "mean": 0.0})
    genres = F.lower(F.array_join(F.slice("genres", 1, 2), " and "))
    overview = F.when(F.size("genres") == 0, F.lit("No description available.")).otherwise(
        F.concat(
            F.lit("A "), genres, F.lit(" film"),
            F.when(F.col("year").isNotNull(), F.concat(F.lit(" from "), F.col("year").cast("string"))).otherwise(F.lit("")),
            F.when(
                F.col("n") > 100,
                F.concat(F.lit(", rated "), F.format_string("%.2f", F.col("mean")), F.lit("/5 by "),
                         F.col("n").cast("string"), F.lit(" users")),
            ).otherwise(F.lit("")),
            F.lit("."),
        )
    )
    return d.select(
        "movie_id",
        F.when(F.col("year").isNotNull(), F.concat(F.col("year").cast("string"), F.lit("-01-01"))).alias("release_date"),
        (F.col("mean") * 2).alias("vote_average"),
        overview.alias("overview"),
    )


ITEM_CARDS_SQL = f"""WITH {Q.CATALOGUE}, {Q.VALID_RATINGS},
s AS (SELECT movie_id, count(*) AS n, round(avg(rating), 2) AS mean FROM valid GROUP BY movie_id),
d AS (SELECT c.*, coalesce(s.n, 0) AS n, coalesce(s.mean, 0.0) AS mean FROM catalogue c LEFT JOIN s USING (movie_id))
SELECT movie_id, CASE WHEN year IS NOT NULL THEN CAST(year AS VARCHAR) || '-01-01' END AS release_date,
  mean * 2 AS vote_average,
  CASE WHEN len(genres) = 0 THEN 'No description available.'
       ELSE 'A ' || lower(array_to_string(genres[1:2], ' and ')) || ' film'
            || CASE WHEN year IS NOT NULL THEN ' from ' || CAST(year AS VARCHAR) ELSE '' END
            || CASE WHEN n > 100 THEN ', rated ' || printf('%.2f', mean) || '/5 by ' || CAST(n AS VARCHAR) || ' users' ELSE '' END
            || '.' END AS overview
FROM d"""


def search_titles(spark: SparkSession, tables_dir: str, q: str = "river", limit: int = 20) -> DataFrame:
    """Case-insensitive literal title search (title without year); first matches by movie id."""
    needle = q.strip().lower()
    if not needle:
        raise ValueError("search text must not be blank")
    limit = min(int(limit), 100)
    hits = items(spark, tables_dir).filter(F.lower("title").contains(F.lit(needle)))
    return top_n(hits, [F.col("movie_id")], limit).select("rank", "movie_id", "title", "year")


SEARCH_TITLES_SQL = f"""WITH {Q.CATALOGUE}
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS rank, movie_id, title, year
FROM catalogue WHERE contains(lower(title), 'river') ORDER BY movie_id LIMIT 20"""


def popular_in_genre(
    spark: SparkSession, tables_dir: str, k: int = 20, genre: str | None = "Drama", year: int | None = None
) -> DataFrame:
    """Most popular movies of a genre and year, filtered after an over-fetch of the top 3k.

    The over-fetch mirrors what the service shows: filtering only the head of
    the popularity list, so fewer than k rows is a correct answer.
    """
    counts = valid(spark, tables_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    fetch = 3 * k if (genre or year) else k
    head = top_n(counts, [F.col("rating_count").desc(), F.col("movie_id")], fetch)
    dim = items(spark, tables_dir)
    cond = F.lit(True)
    if genre:
        cond = cond & F.array_contains("genres", genre)
    if year is not None:
        cond = cond & (F.col("year") == year)
    kept = head.join(dim.filter(cond).select("movie_id"), "movie_id", "left_semi")
    return kept.orderBy("rank").limit(k).select("rank", "movie_id", "rating_count")


POPULAR_IN_GENRE_SQL = f"""WITH {Q.CATALOGUE}, {Q.VALID_RATINGS},
c AS (SELECT movie_id, count(*) AS rating_count FROM valid GROUP BY movie_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS rank, movie_id, rating_count FROM c),
h AS (SELECT * FROM r WHERE rank <= 60)
SELECT rank, movie_id, rating_count FROM h
WHERE movie_id IN (SELECT movie_id FROM catalogue WHERE list_contains(genres, 'Drama'))
ORDER BY rank LIMIT 20"""


def activity_cohorts(
    spark: SparkSession, tables_dir: str, cut: str = "2000-11-01 00:00:00", cuts: tuple[int, int] = (20, 100)
) -> DataFrame:
    """Users of the training period in low, medium and high activity cohorts, with mean ratings.

    Cohort sizes count users before the catalogue join; mean ratings are over
    train rows of catalogue movies, averaged per user and then per cohort.
    """
    import datetime as dt

    t = dt.datetime.fromisoformat(cut).replace(tzinfo=dt.timezone.utc)
    cut_s = int(t.timestamp())
    train = valid(spark, tables_dir).filter(F.col("timestamp") < cut_s)
    per_user = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    lo, hi = cuts
    cohort = F.when(F.col("n") < lo, "low").when(F.col("n") < hi, "medium").otherwise("high")
    per_user = per_user.withColumn("cohort", cohort)
    sizes = per_user.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    known = train.join(items(spark, tables_dir).select("movie_id"), "movie_id", "left_semi")
    means = known.groupBy("user_id").agg(F.avg("rating").alias("m")).join(per_user, "user_id")
    cohort_means = means.groupBy("cohort").agg(F.avg("m").alias("mean_user_rating"))
    return sizes.join(cohort_means, "cohort", "left").select("cohort", "users", "mean_user_rating")


ACTIVITY_COHORTS_SQL = f"""WITH {Q.CATALOGUE}, {Q.VALID_RATINGS},
train AS (SELECT * FROM valid WHERE "timestamp" < epoch(TIMESTAMPTZ '2000-11-01 00:00:00+00')),
pu AS (SELECT user_id, count(*) AS n, CASE WHEN count(*) < 20 THEN 'low' WHEN count(*) < 100 THEN 'medium' ELSE 'high' END AS cohort
       FROM train GROUP BY user_id),
m AS (SELECT user_id, avg(rating) AS m FROM train WHERE movie_id IN (SELECT movie_id FROM catalogue) GROUP BY user_id),
cm AS (SELECT cohort, avg(m) AS mean_user_rating FROM m JOIN pu USING (user_id) GROUP BY cohort)
SELECT cohort, count(*) AS users, any_value(cm.mean_user_rating) AS mean_user_rating
FROM pu LEFT JOIN cm USING (cohort) GROUP BY cohort"""
