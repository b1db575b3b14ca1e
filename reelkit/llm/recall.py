"""Which word follows: predictions from the last one, two and three words.

Each context is hashed to a slot of a table of fixed size that holds one word,
the one that followed most often, and its votes.  Another word takes a vote
away, and the slot once none are left, so tables of parts of the corpus can be
merged in any number of steps.

For every token the longest context with a vote names a candidate.  Whether the
token is the candidate is one bit, predicted by how often that was right for
candidates with as many votes and as much support from the shorter contexts.
Only a token that isn't its candidate has to be spelled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import body, settled

_SLOT_BITS = np.array([17, 20, 20], np.uint64)
_OFFSETS = np.concatenate([[0], np.cumsum(1 << _SLOT_BITS.astype(np.int64))])
_SLOTS = int(_OFFSETS[-1])
_CHUNK = 1 << 14
_MOST = 60_000
_BATCH = 1 << 20
_VOTES = (2, 3, 5, 9, 20, 100, 1000)
_GATES = 3 * (len(_VOTES) + 1) * 9
_ODD = np.uint64(0x9E3779B97F4A7C15)
_TABLE = "chunk int, part int, followers binary, votes binary"


def _slots(tokens: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The slots of each token's three contexts; ``place`` is its position in the text."""
    value, context, slots = tokens.astype(np.uint64) + np.uint64(1), np.zeros(len(tokens), np.uint64), []
    for back in range(1, 4):
        earlier = np.zeros(len(tokens), np.uint64)
        earlier[back:] = value[:-back]
        context = (context ^ (context >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + np.where(place >= back, earlier, np.uint64(0))
        slots.append((context * _ODD >> (np.uint64(64) - _SLOT_BITS[back - 1])).astype(np.int64) + _OFFSETS[back - 1])
    return np.stack(slots)


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC-32 and place of the tokens of whole texts, about ``_BATCH`` at a time; the end mark is 0."""
    texts, size = [], 0
    for frame in frames:
        for text in frame["text"]:
            texts.append(np.array([zlib.crc32(w) for w in text.encode("utf-8", "replace").lower().split()] + [0], np.uint32))
            size += len(texts[-1])
            if size >= _BATCH:
                yield np.concatenate(texts), np.concatenate([np.arange(len(t)) for t in texts])
                texts, size = [], 0
    if texts:
        yield np.concatenate(texts), np.concatenate([np.arange(len(t)) for t in texts])


def _vote(followers: np.ndarray, votes: np.ndarray, slots: np.ndarray, words: np.ndarray, n: np.ndarray) -> None:
    """Give ``n`` votes to ``words`` in ``slots``, of which each occurs once."""
    same = followers[slots] == words
    left = np.where(same, votes[slots] + n, votes[slots] - n)
    followers[slots] = np.where(left < 0, words, followers[slots])
    votes[slots] = np.minimum(np.abs(left), _MOST)


def _gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    followers, votes = np.zeros(_SLOTS, np.uint32), np.zeros(_SLOTS, np.int64)
    for tokens, place in _batches(frames):
        for slots in _slots(tokens, place):
            pairs, n = np.unique((slots << 32) | tokens, return_counts=True)
            order = np.lexsort((n, pairs >> 32))
            pairs, n = pairs[order], n[order]
            best = np.append(pairs[1:] >> 32 != pairs[:-1] >> 32, True)
            _vote(followers, votes, pairs[best] >> 32, (pairs[best] & 0xFFFFFFFF).astype(np.uint32), n[best])
    part = TaskContext.get().partitionId()
    for chunk in range(_SLOTS // _CHUNK):
        span = slice(chunk * _CHUNK, (chunk + 1) * _CHUNK)
        yield _row(chunk, part, followers[span], votes[span])


def _row(chunk: int, part: int, followers: np.ndarray, votes: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"chunk": [chunk], "part": [part], "followers": [followers.tobytes()], "votes": [votes.astype(np.uint16).tobytes()]})


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    followers, votes, every = np.zeros(_CHUNK, np.uint32), np.zeros(_CHUNK, np.int64), np.arange(_CHUNK)
    for row in group.sort_values("part").itertuples():
        _vote(followers, votes, every, np.frombuffer(row.followers, np.uint32), np.frombuffer(row.votes, np.uint16).astype(np.int64))
    return _row(int(group["chunk"].iloc[0]), int(group["part"].min()) // 64, followers, votes)


class Recall:
    """Broadcast ``followers`` and ``votes`` of all slots, and ``chances[gate]`` that a candidate is right."""

    def __init__(self, table: Broadcast, chances: np.ndarray):
        self.table, self.chances = table, chances

    def candidates(self, tokens: np.ndarray, place: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Whether each token is its candidate, and the gate; ``own`` votes of the token itself are left out."""
        followers, votes = self.table.value
        slots = _slots(tokens, place)
        named = followers[slots]
        n = votes[slots].astype(np.int64) - own * (named == tokens)
        pick = np.where(n[2] > 0, 2, np.where(n[1] > 0, 1, 0))
        at = np.arange(len(tokens))
        word, support = named[pick, at], n[pick, at]
        agree = [np.where(n[i] <= 0, 0, np.where(named[i] == word, 2, 1)) * (pick > i) for i in (0, 1)]
        gate = ((pick * (len(_VOTES) + 1) + np.digitize(support, _VOTES)) * 3 + agree[0]) * 3 + agree[1]
        return (word == tokens) & (support > 0), gate

    def log_scores(self, tokens: np.ndarray, place: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 probability of each token, where ``spelled`` is that of its word alone."""
        right, gate = self.candidates(tokens, place)
        return np.where(right, np.log10(self.chances[gate]), np.log10(1 - self.chances[gate]) + spelled)


def fit(docs: DataFrame, tokens: int, per_task: int = 8_000_000) -> Recall:
    """Gather followers from all of ``docs (text)``, which have about ``tokens`` tokens, then learn how far to trust them.

    The table has the same size for any corpus.  Tasks of about ``per_task``
    tokens each fill one, and at most 64 are merged at a time.
    """
    texts, parts = docs.select(body().alias("text")), tokens // per_task + 1
    tables = texts.coalesce(parts).mapInPandas(_gather, _TABLE)
    while True:
        tables = tables.groupBy("chunk", F.floor(F.col("part") / 64)).applyInPandas(_merge, _TABLE)
        parts = (parts + 63) // 64
        if parts == 1:
            break
    followers, votes = np.zeros(_SLOTS, np.uint32), np.zeros(_SLOTS, np.uint16)
    for row in settled(tables, "followers").toLocalIterator():
        span = slice(row["chunk"] * _CHUNK, (row["chunk"] + 1) * _CHUNK)
        followers[span], votes[span] = np.frombuffer(row["followers"], np.uint32), np.frombuffer(row["votes"], np.uint16)
    recall = Recall(docs.sparkSession.sparkContext.broadcast((followers, votes)), np.zeros(_GATES))

    def trust(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        right, all_of = np.zeros(_GATES, np.int64), np.zeros(_GATES, np.int64)
        for words, place in _batches(frames):
            hit, gate = recall.candidates(words, place, own=1)
            right += np.bincount(gate[hit], minlength=_GATES)
            all_of += np.bincount(gate, minlength=_GATES)
        yield pd.DataFrame({"gate": range(_GATES), "hits": right, "n": all_of})

    hits, n = np.zeros(_GATES), np.zeros(_GATES)
    for row in texts.mapInPandas(trust, "gate int, hits long, n long").groupBy("gate").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).collect():
        hits[row["gate"]], n[row["gate"]] = row["hits"], row["n"]
    recall.chances = (hits + 0.1) / (n + 1)
    return recall
