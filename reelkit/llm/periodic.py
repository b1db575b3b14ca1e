"""Runs: stretches of a text that repeat the same words with one period.

``find`` gives the maximal runs of a sequence and uses an enhanced suffix array
(suffix array, inverse, common prefixes).  Where two suffixes that start
``depth`` words apart agree in exactly ``depth`` words, these form a square that
can't be moved to the right: a branching tandem.  Both suffixes then lie in the
same interval of common prefix ``depth``, on two sides of one split.  So for
every split the suffixes of the smaller side are taken, and the inverse array
tells whether the suffix ``depth`` words before or after lies on the other side.
Each suffix is in the smaller side O(log n) times, and no tree is built.

A run ends with such a square.  Rotating it to the left as far as the words
allow gives the start.  A square whose half is itself periodic leads to the run
of the shorter period, and is merged into it.

The array is built by doubling: the ranks of all stretches of 1, 2, 4, ... words
are kept, and any two stretches can then be compared at once.  Runs shorter than
``least`` words aren't looked for, so sequences in which no long enough stretch
occurs twice are done after a few doublings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkit.llm.batches import portions

RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,n_words:bigint,collapsed:string>"


class _Stretches:
    """Ranks of all stretches of 1, 2, 4, ... symbols, longest last."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]

    def double(self) -> bool:
        """Add the next length; False if all stretches already differ."""
        last, step = self.ranks[-1], 1 << (len(self.ranks) - 1)
        if step >= self.size or int(last.max()) == self.size - 1:
            return False
        pairs = (last.astype(np.int64) + 1) << 32
        pairs[:-step] |= last[step:] + 1
        self.ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        return True

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` symbols from ``a`` and ``b`` agree; a < b, and 0 always agrees."""
        out = length <= 0
        level = np.frexp(np.maximum(length, 1))[1] - 1
        inside = ~out & (level < len(self.ranks)) & (b + length <= self.size)
        for k in np.unique(level[inside]):
            at = np.flatnonzero(inside & (level == k))
            rank, rest = self.ranks[k], length[at] - (1 << int(k))
            out[at] = (rank[a[at]] == rank[b[at]]) & (rank[a[at] + rest] == rank[b[at] + rest])
        return out

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes from ``a`` and ``b``."""
        a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < self.size)
            same = inside[self.ranks[k][a[inside]] == self.ranks[k][b[inside]]]
            for values in (a, b, length):
                values[same] += 1 << k
        return length


def _splits(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place with a common prefix: the place itself, and the bounds of its interval in the suffix array."""
    depths = common.tolist()
    low, high, open_ = [0] * len(depths), [len(depths)] * len(depths), []
    for at, depth in enumerate(depths):
        while open_ and depths[open_[-1]] >= depth:
            high[open_.pop()] = at
        low[at] = open_[-1] if open_ else 0
        open_.append(at)
    places = np.flatnonzero(common > 0)
    return places, np.array(low)[places], np.array(high)[places]


def _branching(order: np.ndarray, rank: np.ndarray, common: np.ndarray, at_once: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every branching tandem."""
    places, low, high = _splits(common)
    left = places - low <= high - places
    first, count = np.where(left, low, places), np.where(left, places - low, high - places)
    ends, starts, depths = np.cumsum(count), [], []
    begin = 0
    while begin < len(places):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + at_once, "right")))
        part = slice(begin, end)
        split = np.repeat(np.arange(begin, end), count[part])
        inside = np.arange(len(split)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        suffix, depth = order[first[split] + inside], common[places[split]]
        # The other side of the split.
        other_low, other_high = np.where(left, places, low)[split], np.where(left, high, places)[split]
        for shift in (depth, -depth):
            partner = suffix + shift
            known = (partner >= 0) & (partner < len(order))
            place = rank[np.where(known, partner, 0)]
            found = known & (other_low <= place) & (place < other_high)
            starts.append(np.minimum(suffix, partner)[found])
            depths.append(depth[found])
        begin = end
    return np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*depths, np.zeros(0, np.int64)])


def find(symbols: np.ndarray, owner: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs with at least ``least`` symbols and ``times`` periods.

    ``symbols`` holds one or more sequences after one another, ``owner`` tells
    which one each symbol belongs to; runs don't cross from one to the next.
    Sorted by start, then period.
    """
    none = np.zeros((0, 3), np.int64)
    if not len(symbols):
        return none
    # Two occurrences of a run's first part: all of the run but one period.
    needed = least - least // times
    sieve = _Stretches(owner * (int(symbols.max()) + 1) + symbols)
    while 2 << (len(sieve.ranks) - 1) <= needed and sieve.double():
        pass
    repeats = np.bincount(sieve.ranks[-1])[sieve.ranks[-1]] > 1
    keep = np.flatnonzero(np.isin(owner, np.unique(owner[repeats])))
    if not len(keep):
        return none
    stretches = _Stretches(sieve.ranks[0][keep])
    while stretches.double():
        pass
    rank = stretches.ranks[-1].astype(np.int64)
    order = np.argsort(rank)
    rank[order] = np.arange(len(order))
    common = np.zeros(len(order), np.int64)
    common[1:] = stretches.common(order[:-1], order[1:])
    start, period = _branching(order, rank, common)
    end = start + 2 * period
    # Rotate to the left: the earliest start from which the words still repeat up to the end.
    low, high = np.maximum(0, start - (len(keep) if len(start) else 0)), start.copy()
    while (low < high).any():
        middle = (low + high) // 2
        fits = stretches.equal(middle, middle + period, end - period - middle)
        high, low = np.where(fits, middle, high), np.where(fits, low, np.minimum(middle + 1, high))
    length = end - high
    long = (length >= least) & (length >= times * period)
    runs = np.stack([high, length, period], axis=1)[long]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # One run for each stretch, with its shortest period.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else none
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] = keep[runs[:, 0]]
    return runs


def _described(texts: list[str], least: int, times: int) -> pd.DataFrame:
    words = [t.encode("utf-8", "replace").split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    firsts = np.cumsum(sizes) - sizes
    numbers: dict[bytes, int] = {}
    symbols = np.array([numbers.setdefault(w, len(numbers)) for each in words for w in each], np.int64)
    runs = find(symbols, np.repeat(np.arange(len(texts)), sizes), least, times)
    found = [[] for _ in texts]
    for (start, length, period), text in zip(runs.tolist(), (np.searchsorted(firsts + sizes, runs[:, 0], "right")).tolist()):
        found[text].append({"start": start - int(firsts[text]), "length": length, "period": period})
    collapsed = []
    for each, own in zip(words, found):
        if own:
            kept = np.ones(len(each), bool)
            for run in own:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            each = [each[i] for i in np.flatnonzero(kept)]
        collapsed.append(b" ".join(each).decode())
    return pd.DataFrame({"runs": found, "n_words": sizes, "collapsed": collapsed})


def runs(text: Column, least: int = 24, times: int = 3) -> Column:
    """``runs``, ``n_words`` and ``collapsed`` of each text.

    Words end at ASCII blanks and are numbered from 0.  A run has at least
    ``least`` words and ``times`` periods.  ``collapsed`` holds the words, with
    single blanks between them, that no run repeats: of each run its first
    period stays.  Null or empty text has no words.  Texts are read whole; a
    very long one takes about 100 bytes of memory a word.
    """

    @F.pandas_udf(RUNS)
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([_described(part, least, times) for part in portions(texts)] or [_described([], least, times)], ignore_index=True)

    return described(text)
