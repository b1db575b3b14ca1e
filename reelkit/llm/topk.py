"""Exact top-k search by inner product, with MaxScore pruning in shards.

Each dimension is a term whose posting list holds the vectors' components.  To
make every contribution non-negative, a component counts from the end of the
shard's range that is worst for the query; the rest is a constant per query.
The largest possible contribution of a term is then its score bound.

In a shard, terms are taken by falling bound.  While the bounds of the
remaining terms could still lift any vector into the top k, terms are essential
and their whole posting lists are added up.  After that only vectors that can
still compete are probed for the remaining terms, and the competitors shrink
with every term.  The shards' lists are merged by score and id.

Queries and vectors are cut into blocks of a fixed size, and each pair of
blocks is one task's work, so neither side has to fit in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HITS = "query_id long, vec_id long, score long"


def max_score(query: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of all vectors that can be among the ``k`` best, ties included.

    ``vectors`` has one row per term; ``low`` and ``high`` are its ranges.
    """
    zero = np.where(query > 0, low, high)
    bounds = query * (np.where(query > 0, high, low) - zero)
    order = np.argsort(-bounds, kind="stable")
    left = bounds.sum()
    rows = np.arange(vectors.shape[1])
    scores = np.full(len(rows), query @ zero)
    essential = True
    for done, term in enumerate(order):
        if query[term] == 0:
            break
        scores += query[term] * ((vectors[term] if len(rows) == vectors.shape[1] else vectors[term, rows]) - zero[term])
        left -= bounds[term]
        if len(rows) > k and (not essential or done % 4 == 3):
            # The k-th best so far only rises, so what can't reach it now never will.
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            compete = scores + left >= least
            if compete.mean() < 0.7:
                essential = False
                rows, scores = rows[compete], scores[compete]
    if len(rows) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        rows, scores = rows[scores >= least], scores[scores >= least]
    return rows, scores


def _search(k: int):
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(shard):
            ids = shard["vec_id"].to_numpy()
            for size, asked in queries.groupby(queries["vector"].map(len)):
                same = np.flatnonzero(shard["vector"].map(len).to_numpy() == size)
                if not len(same):
                    continue
                vectors = np.ascontiguousarray(np.stack(shard["vector"].to_numpy()[same]).T.astype(np.int64))
                low, high, own = vectors.min(axis=1), vectors.max(axis=1), ids[same]
                for query_id, vector in zip(asked["query_id"], asked["vector"]):
                    # The query's own rows may be among the best, so as many more are fetched.
                    repeats = np.count_nonzero(own == query_id)
                    rows, scores = max_score(np.asarray(vector, np.int64), vectors, low, high, k + repeats)
                    keep = own[rows] != query_id
                    best = np.lexsort((own[rows][keep], -scores[keep]))[:k]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": own[rows][keep][best], "score": scores[keep][best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def _each(n: int) -> Column:
    """One row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, query_block: int = 2048, shard_rows: int = 8192) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best vectors by integer inner product.

    ``queries (query_id, vector)`` and ``vectors (vec_id, vector)`` hold arrays
    of integers; null ids and vectors take no part, and a query meets only
    vectors of its own length and of another id.  Ties go to the smaller
    ``vec_id``.  A query with fewer candidates gets them all.
    """
    queries, vectors = queries.dropna(), vectors.dropna()
    blocks, shards = max(1, -(-queries.count() // query_block)), max(1, -(-vectors.count() // shard_rows))
    block, shard = (F.pmod(F.xxhash64(column), F.lit(n)) for column, n in (("query_id", blocks), ("vec_id", shards)))
    asked = queries.select("query_id", "vector", block.alias("block"), _each(shards).alias("shard"))
    held = vectors.select("vec_id", "vector", shard.alias("shard"), _each(blocks).alias("block"))
    hits = asked.groupBy("block", "shard").cogroup(held.groupBy("block", "shard")).applyInPandas(_search(k), _HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
