"""Parsing the catalogue, user and rating files.

The files are Latin-1 text with ``::``-separated fields, one record per
line.  Here each line is a row (``line_no`` is its 1-based position in the
file; user data may span several files).  Lines are decoded so accents
survive, trimmed at both ends (CR included) and split; malformed lines are
kept apart with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space removed at both ends of a line: ASCII white space, the
# information separators, NEL and the no-break space.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}]"

# Age bands: (upper bound exclusive, label); ages at or above the last bound are '56+'.
AGE_BANDS = [(18, "Under 18"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (50, "45-49"), (56, "50-55")]
OLDEST_BAND = "56+"

# Occupation names for codes 0 to 20; any other code is 'unknown'.
OCCUPATIONS = [
    "other",
    "academic/educator",
    "artist",
    "clerical/admin",
    "college/grad student",
    "customer service",
    "doctor/health care",
    "executive/managerial",
    "farmer",
    "homemaker",
    "K-12 student",
    "lawyer",
    "programmer",
    "retired",
    "sales/marketing",
    "scientist",
    "self-employed",
    "technician/engineer",
    "tradesman/craftsman",
    "unemployed",
    "writer",
]


def strip_text(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def decode_line(line: Column) -> Column:
    """Latin-1 bytes to text, trimmed at both ends."""
    return strip_text(F.decode(line, "ISO-8859-1"))


def split_fields(df: DataFrame) -> DataFrame:
    return df.withColumn("text", decode_line(F.col("line"))).withColumn(
        "fields", F.split(F.col("text"), "::", -1)
    )


def parse_catalogue(movie_lines: DataFrame) -> DataFrame:
    """Every non-blank line with its parse: ``line_no, movie_id, full_title, genres_text, reason``.

    ``reason`` is null for a good line.
    """
    d = split_fields(movie_lines).filter(F.col("text") != "")
    mid = F.element_at("fields", 1).try_cast("bigint")
    reason = (
        F.when(F.size("fields") != 3, F.concat(F.lit("expected 3 fields, found "), F.size("fields").cast("string")))
        .when(mid.isNull(), F.lit("movie id is not an integer"))
    )
    return d.select(
        "line_no",
        "text",
        F.when(F.size("fields") == 3, mid).alias("movie_id"),
        F.element_at("fields", 2).alias("full_title"),
        F.element_at("fields", 3).alias("genres_text"),
        reason.alias("reason"),
    )


def items_from_parsed(parsed: DataFrame) -> DataFrame:
    """The item dimension from parsed lines: the line with the larger line_no wins per id."""
    good = parsed.filter(F.col("reason").isNull())
    latest = good.groupBy("movie_id").agg(
        F.max_by(F.struct("full_title", "genres_text"), F.col("line_no")).alias("l")
    )
    full = F.col("l.full_title")
    year_text = F.regexp_extract(full, r"\(([0-9]{4})\)$", 1)
    has_year = year_text != ""
    title = F.when(has_year, strip_text(F.regexp_replace(full, r"\([0-9]{4}\)$", ""))).otherwise(strip_text(full))
    genres = F.when(F.col("l.genres_text") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("l.genres_text"), r"\|", -1)
    )
    return latest.select(
        "movie_id",
        title.alias("title"),
        F.when(has_year, year_text.cast("int")).alias("year"),
        genres.alias("genres"),
        full.alias("full_title"),
    )


def read_catalogue(movie_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(items, rejected)``: the item dimension and the rejected lines with a reason."""
    parsed = parse_catalogue(movie_lines)
    rejected = parsed.filter(F.col("reason").isNotNull()).select("line_no", F.col("text").alias("line"), "reason")
    return items_from_parsed(parsed), rejected


def age_group(age: Column) -> Column:
    expr = None
    for bound, label in AGE_BANDS:
        expr = F.when(age < bound, F.lit(label)) if expr is None else expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def occupation_name(code: Column) -> Column:
    names = F.array(*[F.lit(n) for n in OCCUPATIONS])
    ok = code.isNotNull() & (code >= 0) & (code < len(OCCUPATIONS))
    return F.when(ok, F.element_at(names, (code + 1).cast("int"))).otherwise(F.lit("unknown"))


def parse_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """Every non-blank line with its four typed fields; ``reason`` is null for a good line."""
    d = split_fields(rating_lines).filter(F.col("text") != "")
    user, movie, stamp = (F.get("fields", F.lit(i)).try_cast("bigint") for i in (0, 1, 3))
    rating = F.get("fields", F.lit(2))
    decimal = F.when(rating.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), rating.try_cast("double"))
    reason = (
        F.when(F.size("fields") != 4, F.concat(F.lit("expected 4 fields, found "), F.size("fields").cast("string")))
        .when(user.isNull(), F.lit("user id is not an integer"))
        .when(movie.isNull(), F.lit("movie id is not an integer"))
        .when(decimal.isNull(), F.lit("rating is not a number"))
        .when(stamp.isNull(), F.lit("timestamp is not an integer"))
    )
    return d.select(
        "file", "line_no", "text", user.alias("user_id"), movie.alias("movie_id"), decimal.alias("rating"),
        stamp.alias("timestamp"), reason.alias("reason"),
    )


def parse_user_lines(user_lines: DataFrame) -> DataFrame:
    d = split_fields(user_lines).filter(F.col("text") != "")
    uid = F.element_at("fields", 1).try_cast("bigint")
    age = F.element_at("fields", 3).try_cast("int")
    occ = F.element_at("fields", 4).try_cast("int")
    five = F.size("fields") == 5
    reason = (
        F.when(~five, F.concat(F.lit("expected 5 fields, found "), F.size("fields").cast("string")))
        .when(uid.isNull(), F.lit("user id is not an integer"))
        .when(age.isNull(), F.lit("age is not an integer"))
        .when(occ.isNull(), F.lit("occupation is not an integer"))
    )
    return d.select(
        "file",
        "line_no",
        "text",
        F.when(five, uid).alias("user_id"),
        F.element_at("fields", 2).alias("gender"),
        F.when(five, age).alias("age"),
        F.when(five, occ).alias("occupation"),
        F.element_at("fields", 5).alias("zipcode"),
        reason.alias("reason"),
    )


def read_users(user_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(users, rejected)``: one row per user id, the last line in (file, line_no) order winning."""
    parsed = parse_user_lines(user_lines)
    rejected = parsed.filter(F.col("reason").isNotNull()).select(
        "file", "line_no", F.col("text").alias("line"), "reason"
    )
    latest = (
        parsed.filter(F.col("reason").isNull())
        .groupBy("user_id")
        .agg(F.max_by(F.struct("gender", "age", "occupation", "zipcode"), F.struct("file", "line_no")).alias("u"))
    )
    users = latest.select(
        "user_id",
        F.col("u.gender").alias("gender"),
        F.col("u.age").alias("age"),
        age_group(F.col("u.age")).alias("age_group"),
        F.col("u.occupation").alias("occupation"),
        occupation_name(F.col("u.occupation")).alias("occupation_name"),
        F.col("u.zipcode").alias("zipcode"),
    )
    return users, rejected
