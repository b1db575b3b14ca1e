"""Alignment of two tokenizers over a corpus.

How do the tokens of one vocabulary map to those of another?  Both tokenizers
cut the same bytes, so wherever a token of each ends at the same byte they are
linked, and those bytes cut a text into groups of tokens that cover the same
characters.  Counted over the whole corpus, the links tell which token of one
vocabulary best stands for one of the other.

Copies are tokenised once.  ``distinct_texts`` groups the documents by their
full text, ``align`` works on each distinct text, ``pair_counts`` weighs every
link by the number of copies, ``measure`` looks the counts up again, and the
caller joins the results to the documents by the text's digest.

Tokens never reach over the end of a word, so a batch's distinct words are
tokenised once, as one text, and the texts are put together from them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.batches import portions
from reelkit.llm.storage import body, settled

#: Splits a text into words before byte-level BPE merges.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,groups:string,links:binary>"


class Vocabulary:
    """A tokenizer for texts that start with a blank, and the bytes of its tokens."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.encode = encode
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def __len__(self) -> int:
        return len(self.tokens)


def byte_level(ranks: str) -> Vocabulary:
    """Byte-level BPE from the text of a rank file: a token in base 64 and its rank on each line."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=merges, special_tokens={})
    return Vocabulary(encoding.encode_ordinary, sorted(merges, key=merges.get))


def pieces(model: bytes) -> Vocabulary:
    """The tokenizer of a sentencepiece model with byte fallback, which adds the first blank itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(re.search(r"[^▁ \t\n][▁ \t\n]", name) for name in names):
        raise ValueError("the model has pieces that reach over the end of a word")
    tokens = [bytes([int(n[3:5], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Vocabulary(lambda text: processor.encode(text[1:], num_threads=1), tokens)


_WORD = re.compile(r"[ \t\n]*[^ \t\n]+")
#: Blanks that aren't in _WORD may be one token with those that are.
_OTHER_BLANK = re.compile(r"[^\S \t\n]")


def _words(text: str) -> list[str]:
    """The text in parts which no token crosses; all but the last end in a letter or sign."""
    text = " " + text
    if _OTHER_BLANK.search(text):
        return [text]
    found = _WORD.findall(text)
    rest = len(text) - sum(map(len, found))
    if rest:
        found[-1:] = [(found[-1] if found else "") + text[-rest:]]
    return found


def _encode_words(words: list[str], vocabulary: Vocabulary) -> list[np.ndarray | None]:
    """The ids of each word; None where the tokens don't give back its bytes."""
    # "a" ends a token, as every word starts with a blank.
    joined = " a" + "".join(words)
    ids = np.array(vocabulary.encode(joined), np.int64)
    if b"".join([vocabulary.tokens[i] for i in ids.tolist()]) != joined.encode():
        if len(words) == 1:
            return [None]
        half = len(words) // 2
        return _encode_words(words[:half], vocabulary) + _encode_words(words[half:], vocabulary)
    ends = np.cumsum([2] + [len(w.encode()) for w in words])
    cuts = np.searchsorted(np.cumsum(vocabulary.sizes[ids]), ends, "right")
    return np.split(ids, cuts)[1:-1]


class _Encoded:
    """The ids of the distinct words of some texts, for one vocabulary."""

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        closed = [i for i, w in enumerate(words) if not w[-1:].isspace() and not _OTHER_BLANK.search(w)]
        ids: list[np.ndarray | None] = [None] * len(words)
        for i, found in zip(closed, _encode_words([words[i] for i in closed], vocabulary) if closed else []):
            ids[i] = found
        for i in set(range(len(words))).difference(closed):
            ids[i] = _encode_words([words[i]], vocabulary)[0]
        self.known = np.array([each is not None for each in ids], bool)
        none = np.zeros(0, np.int64)
        self.flat = np.concatenate([none, *[none if each is None else each for each in ids]])
        self.counts = np.array([0 if each is None else len(each) for each in ids], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of words one after the other."""
        counts = self.counts[numbers]
        return self.flat[np.arange(counts.sum()) + np.repeat(self.starts[numbers] - (np.cumsum(counts) - counts), counts)]


def _digits(size: int) -> np.ndarray:
    """The decimal digits of 0 to ``size`` - 1, right-aligned after zero bytes, and room for a sign."""
    width = len(str(size))
    return np.frombuffer("".join([f"{i}\0".rjust(width + 1, "\0") for i in range(size)]).encode(), np.uint8).reshape(size, width + 1)


class Aligner:
    """Aligns the tokens of two vocabularies."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.digits = _digits(max(len(a), len(b)))
        self.codes = np.min_scalar_type(len(a) * len(b))

    def _listed(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3`` from the ids and the number of each one's group."""
        before_b = np.searchsorted(group_b, group_a)
        before_a = np.searchsorted(group_a, group_b, "right")
        rows = np.empty((len(a) + len(b), self.digits.shape[1]), np.uint8)
        for ids, group, others, last in ((a, group_a, before_b, b"|"), (b, group_b, before_a, b";")):
            part = self.digits[ids]
            part[:, -1] = np.where(np.diff(group, append=-1) == 0, ord(","), ord(last))
            rows[np.arange(len(ids)) + others] = part
        return rows.tobytes().translate(None, b"\0")[:-1].decode()

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, bytes]:
        """Number of groups, the groups, and the linked pairs as ``a * len(vocabulary b) + b``."""
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        shared, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        groups = self._listed(a, b, np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b))
        return len(shared), groups, (a[last_a] * len(self.b) + b[last_b]).astype(self.codes).tobytes()

    def texts(self, texts: list[str]) -> pd.DataFrame:
        """One row of ``ALIGNED`` for each text."""
        words = [_words(t) if t else [] for t in texts]
        numbers, distinct = pd.factorize(np.array([w for each in words for w in each], object))
        both = [_Encoded(list(distinct), v) for v in (self.a, self.b)]
        known, rows, at = both[0].known & both[1].known, [], 0
        for each in words:
            own = numbers[at : at + len(each)]
            at += len(each)
            if len(own) and known[own].all():
                a, b = (encoded.of(own) for encoded in both)
                rows.append((len(a), len(b), *self.align(a, b)))
            else:
                rows.append((0, 0, 0, "", b""))
        return pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups", "links"])


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``(digest, text, copies)`` for each distinct text; null counts as empty."""
    return docs.select(body().alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(F.sha2("text", 256).alias("digest"), "text", "copies")


def default_paths() -> tuple[str, str]:
    """A rank file and a sentencepiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


class Alignment:
    """The steps over a corpus, for a rank file and a sentencepiece model on the machine that plans the job."""

    def __init__(self, docs: DataFrame, ranks: str, model: str):
        with open(ranks, encoding="ascii") as first, open(model, "rb") as second:
            contents = first.read(), second.read()
        a, b = byte_level(contents[0]), pieces(contents[1])
        self.size_b = len(b)
        self.codes = np.min_scalar_type(len(a) * len(b))
        self._files = docs.sparkSession.sparkContext.broadcast(contents)

    def align(self, text: Column) -> Column:
        """``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of each text, with a blank before it.

        A text whose tokens don't give back its bytes, like an empty one, has
        no tokens.
        """
        files = self._files

        @F.pandas_udf(ALIGNED)
        def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            ranks, model = files.value
            aligner = Aligner(byte_level(ranks), pieces(model))
            for texts in batches:
                yield pd.concat([aligner.texts(part) for part in portions(texts)] or [aligner.texts([])], ignore_index=True)

        return aligned(text)

    def pair_counts(self, aligned: DataFrame, at_once: int = 4_000_000) -> DataFrame:
        """``(pair, n, best)``: how many links of all documents hold the pair, and whether no other pair of its b has more.

        ``aligned`` has ``links`` and ``copies``.
        """
        codes = self.codes

        def counted(parts: list[tuple[int, bytes]]) -> pd.DataFrame:
            frames = []
            for copies in {c for c, _ in parts}:
                pairs, n = np.unique(np.frombuffer(b"".join([p for c, p in parts if c == copies]), codes), return_counts=True)
                frames.append(pd.DataFrame({"pair": pairs.astype(np.int64), "n": n * copies}))
            return pd.concat(frames).groupby("pair", as_index=False).sum()

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, waiting, size = pd.DataFrame({"pair": [], "n": []}, dtype="int64"), [], 0
            for batch in batches:
                for copies, links in zip(batch["copies"], batch["links"]):
                    waiting.append((copies, links))
                    size += len(links)
                    if size > at_once * codes.itemsize:
                        total = pd.concat([total, counted(waiting)]).groupby("pair", as_index=False).sum()
                        waiting, size = [], 0
                        if len(total) > at_once:
                            yield total
                            total = total[:0]
            yield pd.concat([total, *([counted(waiting)] if waiting else [])]).groupby("pair", as_index=False).sum()

        counts = aligned.select("copies", "links").mapInPandas(partial, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        counts = settled(counts, "token-pairs")
        most = counts.groupBy((F.col("pair") % self.size_b).alias("b")).agg(F.max("n").alias("most"))
        return settled(
            counts.withColumn("b", F.col("pair") % self.size_b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "best-token-pairs"
        )

    def measure(self, aligned: DataFrame, counts: DataFrame, at_once: int = 4_000_000) -> DataFrame:
        """Add ``n_best``, the links whose pair is the best of its b, and ``count_sum``, the sum of all links' counts.

        The counts are sent to the tasks in slices of about ``at_once`` pairs,
        so a larger table takes more passes over the links, not more memory.
        """
        slices = max(1, -(-counts.count() // at_once))
        n_best, count_sum = F.lit(0), F.lit(0)
        for number in range(slices):
            found = self._looked_up(counts.filter(F.col("pair") % slices == number), number, slices)(F.col("links"))
            n_best, count_sum = n_best + found["n_best"], count_sum + found["count_sum"]
        return aligned.select("*", n_best.cast("long").alias("n_best"), count_sum.cast("long").alias("count_sum"))

    def _looked_up(self, part: DataFrame, number: int, slices: int) -> Callable[[Column], Column]:
        """The same for one slice of the counts: a function of the links."""
        codes, table = self.codes, part.toArrow()
        order = np.argsort(table["pair"].to_numpy())
        sent = part.sparkSession.sparkContext.broadcast([table[name].to_numpy()[order] for name in ("pair", "n", "best")])

        @F.pandas_udf("struct<n_best:bigint,count_sum:bigint>")
        def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pairs, n, best = sent.value
            for links in batches:
                rows = []
                for each in links:
                    own = np.frombuffer(each, codes).astype(np.int64)
                    at = np.searchsorted(pairs, own[own % slices == number] if slices > 1 else own)
                    rows.append((int(best[at].sum()), int(n[at].sum())))
                yield pd.DataFrame(rows, columns=["n_best", "count_sum"])

        return look_up
