"""Online evaluation: served lists correlated with later watches.

A session is the latest response per request id.  Watches are
``movie_watched`` interactions that name a request id; they are matched to
sessions by that id alone (no time or user condition).  Watched sets are
per request id, and the list side is a bounded array per response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.sources import bus


def watches(msgs: DataFrame) -> DataFrame:
    """Distinct ``movie_watched`` interactions with a non-empty request id."""
    return bus.interactions(msgs).filter(
        (F.col("interaction_type") == "movie_watched") & F.col("request_id").isNotNull() & (F.col("request_id") != "")
    )


def watched_sets(w: DataFrame) -> DataFrame:
    """Per request id: distinct watched movies (ascending) and distinct watched ranks (ascending)."""
    return w.groupBy("request_id").agg(
        F.array_sort(F.collect_set("movie_id")).alias("watched"),
        F.array_sort(F.collect_set("rank")).alias("watched_ranks"),
        F.count(F.lit(1)).alias("n_watches"),
    )


def sessions(msgs: DataFrame, listed: bool = False) -> DataFrame:
    """Latest response (with ``listed``, of those with a movie list) per request id and its watched set."""
    s = bus.latest_responses(msgs, listed)
    ws = watched_sets(watches(msgs))
    empty_l = F.array().cast("array<bigint>")
    return s.join(ws, "request_id", "left").select(
        *s.columns,
        F.coalesce("watched", empty_l).alias("watched"),
        F.coalesce("watched_ranks", empty_l).alias("watched_ranks"),
    )


def hits(movie_ids, watched):
    """Listed movies that were watched, in list order, without repeats."""
    return F.array_distinct(F.filter(movie_ids, lambda x: F.array_contains(watched, x)))
