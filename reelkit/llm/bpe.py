"""BPE encoding by a token automaton, and decoding.

The merges are compiled into a deterministic automaton over tokens.  It starts
as one state in which every symbol may follow every other.  Merge number ``k``
of ``u v`` into ``w`` inserts a gadget: the state reached by ``u`` loses its arc
``v`` from then on, an arc ``w`` appears wherever ``u`` and then ``v`` was
possible, and it leads where that ``v`` led.  The automaton accepts exactly the
sequences that the merges produce, so one word has one path.

Writing out all arcs of 50,000 states would take billions of entries.  Each
gadget is stored as it is instead: the arc it removed, and the two tokens whose
arcs and state the new token takes over.  Whether a state has an arc follows
from those by undoing gadgets, newest first, and is tabled once known.

A word is encoded by a pass over its symbols: a trie gives the tokens that start
at each place, and an arc is followed if the state has it.  The labels on the
path that reaches the end are the ids.

The tokenizer file is the JSON of the ``tokenizers`` library with a BPE model,
byte-level symbols and a word-end suffix, lower-casing and the split pattern as
in the file.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TokenAutomaton:
    """Deterministic automaton of a list of merges.

    ``gadgets`` maps the removed arc ``(state, label)`` to the number of its
    merge; ``parts`` maps a merged token to its two parts and number.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = "</w>"):
        self.suffix = suffix
        self.gadgets: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        made = set()
        for number, (left, right) in enumerate(merges):
            u, v, w = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.gadgets.setdefault((u, v), number)
            self.parts.setdefault(w, (u, v, number))
            made.add(left + right)
        plain = (t for t in vocabulary if t in made or len(t.removesuffix(suffix)) == 1)
        #: Symbol to label (if a token ends there) and the node below.
        self.trie: dict[str, list] = {}
        for token in plain:
            below = self.trie
            for symbol in self.symbols(token):
                node = below.setdefault(symbol, [None, {}])
                below = node[1]
            node[0] = vocabulary[token]
        self.arcs: dict[tuple[int, int], bool] = {}

    def symbols(self, word: str) -> list[str]:
        """The characters of a word or token; the last one holds the suffix, if any."""
        if word.endswith(self.suffix) and len(word) > len(self.suffix):
            word = word.removesuffix(self.suffix)
            return [*word[:-1], word[-1] + self.suffix]
        return [*word]

    def has_arc(self, state: int, label: int) -> bool:
        """Whether ``label`` may follow in the state that the token ``state`` leads to; tabled in ``arcs``."""
        found = self.arcs[state, label] = self._derive(state, label)
        return found

    def _derive(self, left: int, right: int) -> bool:
        # Gadgets up to ``newest`` were in force when these two tokens met.
        newest = len(self.gadgets) + len(self.parts)
        while True:
            if self.gadgets.get((left, right), newest) < newest:
                return False
            u = self.parts.get(left, (left, left, -1))
            v = self.parts.get(right, (right, right, -1))
            if u[2] < 0 and v[2] < 0:
                return True
            if u[2] > v[2]:
                # The left token took over the state of its last part as it was before its own merge.
                left, newest = u[1], u[2]
            else:
                # Merges with one number go from left to right: this pair came first.
                right, newest = v[0], v[2] + 1

    def encode(self, word: str) -> list[int]:
        """The ids of one word, given in the vocabulary's symbols with the suffix."""
        symbols, arcs = self.symbols(word), self.arcs
        labels: list[int | None] = [None] * (len(symbols) + 1)
        starts = [0] * (len(symbols) + 1)
        for start in range(len(symbols)):
            state, below, end = labels[start], self.trie, start
            for symbol in symbols[start:] if start else symbols:
                node = below.get(symbol)
                if node is None:
                    break
                end += 1
                label, below = node
                if label is not None and labels[end] is None:
                    if start:
                        arc = arcs.get((state, label))
                        if not (self.has_arc(state, label) if arc is None else arc):
                            continue
                    labels[end], starts[end] = label, start
        ids, at = [], len(symbols)
        while at:
            ids.append(labels[at])
            at = starts[at]
        return ids[::-1]


class Tokenizer:
    """Encodes whole texts with the automaton of a tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.model = model = spec["model"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*model["vocab"].values(), *self.added.values()])
        self.labels = [""] * size
        for token, number in [*model["vocab"].items(), *self.added.items()]:
            self.labels[number] = token
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.bytes = dict(enumerate(byte_symbols()))
        self.known: dict[str, bytes] = {}

    @cached_property
    def automaton(self) -> TokenAutomaton:
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in self.model["merges"]]
        return TokenAutomaton(self.model["vocab"], merges, self.model["end_of_word_suffix"])

    def word_bytes(self, word: str) -> str:
        """A word in the symbols that stand for its bytes."""
        return word.encode("utf-8", "replace").decode("latin-1").translate(self.bytes)

    def _encode_word(self, word: str) -> bytes:
        if len(self.known) > 300_000:  # frequent words come back at once
            self.known.clear()
        if len(self.automaton.arcs) > 2_000_000:
            self.automaton.arcs.clear()
        symbols = self.word_bytes(word)
        ids = self.known[word] = np.array(self.automaton.encode(symbols + self.automaton.suffix), "<u4").tobytes()
        return ids

    def parts(self, text: str) -> Iterator[list[str] | int]:
        """The words between special tokens, list by list, and the id of each special token."""
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.added:
                yield self.added[part]
            else:
                # Capital sigma is lower-cased by itself, not by its place in the word.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3")
                yield self.words(plain.lower())

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        out, known, encode_word = [], self.known.get, self._encode_word
        for part in self.parts(text):
            if isinstance(part, int):
                out.append(np.array([part], "<u4").tobytes())
            else:
                out += [known(w) or encode_word(w) for w in part]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the ids, with blanks between them."""
        return " ".join([self.labels[i] for i in np.frombuffer(ids, "<u4").tolist()])


def default_path(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _applied(spark: SparkSession, path: str, kind: str, work: Callable[[Tokenizer], Callable]) -> Callable[[Column], Column]:
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf(kind)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = work(Tokenizer(definition.value))
        for values in batches:
            yield pd.Series([one(v) for v in values], dtype=object)

    return apply


def encoder(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function from a text column to its ids, as little-endian unsigned 32-bit integers.

    ``path`` is a tokenizer file on the machine that plans the job.  Null text
    gives no ids, like empty text.
    """
    return _applied(spark, path, "binary", lambda t: lambda text: t.encode(text or ""))


def decoder(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function from such ids back to the text of their tokens; null gives empty text."""
    return _applied(spark, path, "string", lambda t: lambda ids: t.decode(ids or b""))


def round_trip(spark: SparkSession, path: str, at_once: int = 500) -> Callable[[Column], Column]:
    """A function from a text column to ``ids``, as from ``encoder``, and ``decoded``, as from ``decoder``.

    One Python worker does both with one tokenizer, and hands on ``at_once`` texts at a time.
    """
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("struct<ids:binary,decoded:string>")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(definition.value)
        for texts in batches:
            for start in range(0, len(texts), at_once):
                ids = [tokenizer.encode(text or "") for text in texts[start : start + at_once]]
                yield pd.DataFrame({"ids": ids, "decoded": [tokenizer.decode(i) for i in ids]})

    return apply
