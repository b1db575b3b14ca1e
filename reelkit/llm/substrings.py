"""Removal of long passages that occur more than once, by external induced sorting.

A byte goes if a string of ``length`` bytes that covers it starts anywhere else
in the corpus as well.  Texts are compared as UTF-8, and no string reaches over
the end of a text.

A suffix array of the whole corpus would bring equal strings together, but it is
sorted over one text in one place.  Here it is cut into shards that can be sorted
apart, and only the suffixes that can matter are sorted:

* ``anchors``: every window of ``length`` bytes has an anchor, the stretch of 64
  bytes in it with the smallest hash.  Equal windows have equal anchors, so the
  windows of an anchor that occurs once are unique and go no further.
* ``cells``: the windows of the others are cut into cells of up to 32 neighbours.
  The bytes that all windows of a cell share are its core.  As in the recursion of
  induced sorting the core is replaced by a name, and a suffix tuple remains: the
  core's name, the bytes before and the bytes after.
* ``repeated``: the tuples are dealt out by core and sorted by core and following
  bytes.  That queue is Spark's sort, which goes to disk when a shard doesn't fit
  in memory, and is read as a stream.  From the order of the suffixes that start at
  the core follows that of those one byte before, and so on to the first byte of
  the cell.  Each tuple carries the length of the prefix it shares with the one
  before it, so equal windows show up as neighbours that share all of theirs.

A core with very many different surroundings, such as a notice in all documents
of a source, would fill one shard.  Its cells are halved: a part of the
surroundings joins the core, and the tuples spread over as many shards as there
are different ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import body, settled

_ANCHOR = 64
_CELL = 32
_SPOTS = "array<struct<at:int,low:int,high:int,key:bigint>>"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``_ANCHOR`` bytes from each place."""
    code, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < _ANCHOR:
        code = code[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + code[size:]
        code ^= code >> np.uint64(29)
        size *= 2
    return code * np.uint64(0xD6E8FEB86659FD93)


def _anchors(text: str | None, length: int) -> np.ndarray:
    """``(at, low, high, key)`` of each anchor: its place, its first and last window, and its hash."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(data) < length:
        return np.zeros((0, 4), np.int64)
    grams = _gram_hashes(data)
    # The lowest hash of a window; of equal ones the first.
    low = (grams & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
    wide, size = length - _ANCHOR + 1, 1
    while 2 * size <= wide:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[: len(data) - length + 1], low[wide - size :][: len(data) - length + 1])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return np.stack([at[first], first, np.append(first[1:], len(at)) - 1, grams[at[first]].view(np.int64)], axis=1)


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """``(id, at, low, high, key)`` for every anchor of ``docs (id, text)``."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [_anchors(text, length) for text in batch["text"]]
            rows = np.concatenate([np.zeros((0, 4), np.int64), *each])
            frame = pd.DataFrame(rows, columns=["at", "low", "high", "key"]).astype({"at": "int32", "low": "int32", "high": "int32"})
            frame.insert(0, "id", np.repeat(batch["id"].to_numpy(object), [len(e) for e in each]))
            yield frame

    return docs.mapInPandas(found, "id binary, at int, low int, high int, key long")


def cells(docs: DataFrame, length: int) -> DataFrame:
    """``(id, at, core, left, right)`` for the cells of ``docs (id, text, spots)``.

    ``at`` is where the core starts.  The window ``n`` bytes before it has ``n``
    bytes of ``left``, the core, and then bytes of ``right``.
    """
    core = length - _CELL + 1

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, text, spots in zip(batch["id"], batch["text"], batch["spots"]):
                data = text.encode("utf-8", "replace")
                places = {s["at"] - _CELL * k for s in spots for k in range((s["at"] - s["high"]) // _CELL, (s["at"] - s["low"]) // _CELL + 1)}
                for at in places:
                    end = at + core
                    rows.append((name, at, xxhash.xxh3_128_digest(data[at:end]), data[max(0, at - _CELL + 1) : at], data[end : end + _CELL - 1]))
            yield pd.DataFrame(rows, columns=["id", "at", "core", "left", "right"])

    return docs.mapInPandas(found, "id binary, at int, core binary, left binary, right binary")


def _induced(tuples: pd.DataFrame, width: int) -> np.ndarray:
    """For each tuple a bit for every window that occurs more than once: bit ``n`` is the window with ``n`` bytes of ``left``.

    ``tuples`` are sorted by core and ``right`` and have ``n``, their number of occurrences.
    """
    size, reach = len(tuples), width - 1
    lefts, rights = tuples["left"].tolist(), tuples["right"].tolist()
    before = np.frombuffer(b"".join([x[::-1].ljust(reach, b"\0") for x in lefts]), np.uint8).reshape(size, reach)
    after = np.frombuffer(b"".join([x.ljust(reach, b"\0") for x in rights]), np.uint8).reshape(size, reach)
    n_left, n_right = np.array([len(x) for x in lefts]), np.array([len(x) for x in rights])
    copies, bits = tuples["n"].to_numpy(), np.zeros(size, np.int64)
    cores = tuples["core"].to_numpy(object)
    # Bytes after the core that a tuple shares with the one before it; -1 if the suffixes differ before these.
    common = np.full(size, -1, np.int64)
    differ = np.concatenate([after[1:] != after[:-1], np.ones((max(size - 1, 0), 1), bool)], axis=1)
    common[1:] = np.where(cores[1:] == cores[:-1], differ.argmax(axis=1), -1)
    order = np.arange(size)
    for taken in range(width):
        if not len(order):
            break
        # Neighbours that share all of a window.
        window = np.cumsum(common < reach - taken) - 1
        there = (n_left[order] >= taken) & (n_right[order] >= reach - taken)
        often = np.bincount(window, copies[order] * there)[window] > 1
        bits[order[there & often]] |= 1 << taken
        if taken == reach:
            break
        # Suffixes that nothing else shares so far stay unique.
        group = np.cumsum(common < 0) - 1
        alive = np.flatnonzero(np.bincount(group, copies[order])[group] > 1)
        order, common, group = order[alive], common[alive], group[alive]
        # The order one byte earlier: by that byte, then as before.
        key = group * 256 + before[order, taken]
        moved = np.argsort(key, kind="stable")
        same = np.flatnonzero(np.diff(key[moved]) == 0) + 1
        shared = np.full(len(order), -1, np.int64)
        if len(same):
            # The shortest prefix between the two in the former order.
            spans = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
            shared[same] = np.minimum.reduceat(np.append(common, 0), spans)[::2]
        order, common = order[moved], shared
    return bits


def _sorted_out(tuples: DataFrame, width: int) -> DataFrame:
    """``(core, context, bits)`` of all tuples that have repeated windows."""

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # The last core may go on in the next batch.
            cores = batch["core"].to_numpy(object)
            whole = np.flatnonzero(cores != cores[-1])
            cut = int(whole[-1]) + 1 if len(whole) else 0
            rest, ready = batch[cut:], batch[:cut]
            if cut:
                yield decided(ready)
        if rest is not None:
            yield decided(rest)

    def decided(ready: pd.DataFrame) -> pd.DataFrame:
        ready = ready.reset_index(drop=True)
        ready["bits"] = _induced(ready, width)
        return ready.loc[ready["bits"] != 0, ["core", "context", "bits"]]

    return tuples.repartition("core").sortWithinPartitions("core", "right").mapInPandas(stream, "core binary, context long, bits long")


def _halved(parts: DataFrame, width: int) -> DataFrame:
    """The same windows in cells of half the ``width``, which have longer cores."""
    half = width // 2

    def piece(column: str, start: int | Column, size: int) -> Column:
        return F.substring(F.col(column), start, F.lit(size)) if isinstance(start, Column) else F.substring(column, start, size)

    def named(side: str, extra: Column) -> Column:
        return F.unhex(F.md5(F.concat(F.lit(side).cast("binary"), F.col("core"), extra)))

    n_left = F.octet_length("left")
    near = parts.filter(F.octet_length("right") >= half).select(
        "whole", "place", "n", named("r", piece("right", 1, half)).alias("core"),
        piece("left", F.greatest(F.lit(1), n_left - half + 2), half - 1).alias("left"), piece("right", half + 1, half - 1).alias("right"),
    )
    far = parts.filter(n_left >= half).select(
        "whole", (F.col("place") - half).alias("place"), "n", named("l", piece("left", n_left - half + 1, half)).alias("core"),
        F.substring(F.col("left"), F.lit(1), n_left - half).alias("left"), piece("right", 1, half - 1).alias("right"),
    )
    return near.unionByName(far)


def repeated(rows: DataFrame, crowd: int = 200) -> DataFrame:
    """``(id, at, bits)``: the repeated windows of the cells, as in ``_induced``.

    Cores with more than ``crowd`` different surroundings are cut into smaller
    cells; those of one window have no surroundings.
    """
    rows = rows.withColumn("context", F.xxhash64("left", "right"))
    tuples = settled(rows.groupBy("core", "context", "left", "right").agg(F.count(F.lit(1)).alias("n")), "suffix-tuples")
    # Copies are searched once: a part is a tuple, or what is left of it after halving, with the place of its core in the tuple.
    parts = tuples.select(F.struct("core", "context").alias("whole"), F.lit(0).alias("place"), "*")
    width, found = _CELL, []
    while True:
        sizes = tuples.groupBy("core").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("copies")).filter("copies > 1")
        sizes = settled(sizes, "repeated-cores")
        few = tuples.join(sizes.filter(F.col("members") <= crowd).select("core"), "core")
        bits = settled(_sorted_out(few, width), "repeated-windows")
        found.append(parts.select("whole", "place", "core", "context").join(bits, ["core", "context"]).select("whole", "place", "bits"))
        crowded = sizes.filter(F.col("members") > crowd).select("core")
        if width == 1 or crowded.isEmpty():
            break
        parts = settled(_halved(parts.join(crowded, "core"), width).withColumn("context", F.xxhash64("left", "right")), "halved-tuples")
        tuples = settled(parts.groupBy("core", "context", "left", "right").agg(F.sum("n").alias("n")), "suffix-tuples")
        width //= 2
    windows = found[0]
    for more in found[1:]:
        windows = windows.unionByName(more)
    windows = windows.select("whole.core", "whole.context", "place", "bits")
    return rows.select("id", "at", "core", "context").join(windows, ["core", "context"]).select("id", (F.col("at") + F.col("place")).alias("at"), "bits")


def _cut(text: str | None, places: list | None, length: int) -> tuple[bytes, int]:
    """The text's bytes without those that the repeated windows cover, and the number of gaps."""
    data = (text or "").encode("utf-8", "replace")
    if places is None or not len(places):
        return data, 0
    at, bits = (np.array([p[name] for p in places], np.int64) for name in ("at", "bits"))
    spot, back = np.nonzero((bits[:, None] >> np.arange(_CELL)) & 1)
    starts = np.unique(at[spot] - back)
    new = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)
    kept, end = [], 0
    for first, last in zip(starts[new].tolist(), starts[np.append(new[1:], len(starts)) - 1].tolist()):
        kept.append(data[end:first])
        end = last + length
    return b"".join([*kept, data[end:]]), len(new)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Add ``kept``, the bytes of ``text`` that no repeated string of ``length`` bytes covers, ``n_bytes`` and ``n_spans``.

    ``docs`` has any columns beside ``text``, which isn't returned.  All
    occurrences go, also the first.  ``kept`` is binary, since a character may
    be cut.  Null counts as empty; repeated rows are copies of one another.
    ``length`` is 100 at least.
    """
    if length < _ANCHOR + _CELL:
        raise ValueError(f"length must be at least {_ANCHOR + _CELL}")
    texts = docs.select(F.unhex(F.md5(body().cast("binary"))).alias("id"), body().alias("text"))
    spots = settled(anchors(texts.filter(F.octet_length("text") >= length), length), "text-anchors")
    often = spots.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    chosen = spots.join(often, "key").groupBy("id").agg(F.collect_set(F.struct("at", "low", "high")).alias("spots"))
    rows = settled(cells(texts.join(chosen, "id"), length), "suffix-cells")
    places = settled(repeated(rows).groupBy("id").agg(F.collect_set(F.struct("at", "bits")).alias("places")), "repeated-places")

    @F.pandas_udf("struct<kept:binary,n_spans:bigint>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, places in batches:
            yield pd.DataFrame([_cut(t, p, length) for t, p in zip(texts, places)], columns=["kept", "n_spans"])

    others = [F.col(f"_row.`{c}`") for c in docs.columns if c != "text"]
    packed = docs.select(F.unhex(F.md5(body().cast("binary"))).alias("id"), body().alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row"))
    joined = packed.join(places, "id", "left").select("_row", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "places").alias("cut"))
    return joined.select(*others, "n_bytes", "cut.kept", "cut.n_spans")
