"""Near-duplicate groups by SimHash, found through Golay-code keys.

``fingerprint`` folds the word shingles of a text into 64 bits.  Two
fingerprints that differ in at most two bits are linked, and ``near_duplicates``
returns the connected groups.

Finding the links.  A fingerprint is cut into three segments, so that two
errors leave one segment untouched (pigeonhole).  The other errors are absorbed
by the perfect binary Golay code (23, 12): each 23-bit word lies within three
bits of exactly one codeword.  Two words at most two bits apart have a common
neighbour at most one bit from both, so the codewords nearest to a word and to
its 23 one-bit neighbours (one codeword in most cases, else six) always include
a shared one.  A key is the exact value of one segment with such a codeword
index of the next; fingerprints that share a key are joined and their distance
is verified.

Equal fingerprints are merged before the search, so copies cost nothing.  A key
shared by more than ``crowd`` different fingerprints isn't expanded into pairs:
its members are grouped by the words within one bit of them, of which members
of a group are by construction at most two bits apart, and each is linked to
the smallest member of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from reelkit.llm.components import components
from reelkit.llm.storage import settled

_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_WIDTHS = (22, 21, 21)


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the twelve high bits, and the error pattern of each remainder."""
    power = [1 << i for i in range(11)]
    for _ in range(12):
        shifted = power[-1] << 1
        power.append(shifted ^ _GENERATOR if shifted >> 11 else shifted)
    high = np.zeros(1 << 12, np.int64)
    for i in range(12):
        high[1 << i : 2 << i] = high[: 1 << i] ^ power[11 + i]
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for places in combinations(range(23), weight):
            errors[np.bitwise_xor.reduce([power[i] for i in places])] = sum(1 << i for i in places)
    return high, errors


def codeword_index(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The 12 data bits of the codeword nearest to each 23-bit word."""
    high, errors = tables
    return (words ^ errors[(words & 0x7FF) ^ high[words >> 11]]) >> 11


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(g, 42) for g in grams]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(digests), 1 << 16):
        ones += np.unpackbits(digests[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(digests)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of the ``shingle``-word shingles: a bit is set if over half their XXH64 (seed 42) have it.

    A to Z are lower-cased and words end at ASCII blanks.  A shorter text is
    one shingle; null or no words gives 0.
    """

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


@F.pandas_udf(ArrayType(LongType()))
def _keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    tables = _golay_tables()
    flips = np.array([0] + [1 << i for i in range(23)], np.int64)
    for prints in batches:
        rest = prints.to_numpy(np.int64).view(np.uint64)
        parts = []
        for width in _WIDTHS:
            parts.append((rest & np.uint64((1 << width) - 1)).astype(np.int64))
            rest = rest >> np.uint64(width)
        near = [codeword_index(part[:, None] ^ flips, tables) for part in parts]
        keys = np.concatenate([(z << 40) | (parts[z][:, None] << 12) | near[(z + 1) % 3] for z in range(3)], axis=1)
        yield pd.Series([np.unique(row) for row in keys])


def _neighbours(fp: Column) -> Column:
    """The fingerprint and the 64 words one bit from it."""
    return F.concat(F.array(fp), *[F.array(fp.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)))) for i in range(64)])


def links(prints: DataFrame, max_distance: int = 2, crowd: int = 32) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values ``fp`` within ``max_distance`` (at most 2) bits.

    Members of a crowded key are linked to one another through a common
    neighbour instead of pair by pair, with the same connected groups.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    keyed = settled(prints.select("fp", F.explode(_keys("fp")).alias("key")), "golay-keys")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = settled(keyed.join(sizes, "key"), "golay-shared")
    few = shared.filter(F.col("n") <= crowd)
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key").filter("a > b")
    crowded = shared.filter(F.col("n") > crowd).select("fp").distinct()
    around = crowded.select("fp", F.explode(_neighbours(F.col("fp"))).alias("word"))
    if max_distance == 2:
        close = around.join(around.groupBy("word").agg(F.min("fp").alias("low")), "word").select(F.col("fp").alias("a"), F.col("low").alias("b"))
    else:
        close = around.join(crowded.select(F.col("fp").alias("word")), "word").select(F.col("fp").alias("a"), F.col("word").alias("b"))
    return pairs.select("a", "b").unionByName(close).filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, crowd: int = 32) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the connected group.  Rows
    without a ``doc_id`` keep their group's id but never name it; a group of
    only such rows has a null id.  Repeated rows are returned as often as they
    occur.
    """
    prints = settled(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    distinct = settled(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(links(distinct.select("fp"), max_distance, crowd))
    rooted = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")
