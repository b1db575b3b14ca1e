"""Repeated passages, periodic runs and aligned tokenizers against brute force; all texts are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.llm import alignment, jobs, periodic, substrings


def _words(seed, n, kinds=500):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(kinds)}é" if draw.random() < 0.05 else f"w{draw.randrange(kinds)}" for _ in range(n))


def _repeats_removed(texts, length):
    """Every string of the length counted, every byte checked."""
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {p for i in range(len(t) - length + 1) if times[t[i : i + length]] > 1 for p in range(i, i + length)}
        out.append((bytes(b for p, b in enumerate(t) if p not in gone), sum(p - 1 not in gone for p in gone)))
    return out


@pytest.fixture(scope="module")
def passages(spark):
    shared, notice = _words(1, 80), _words(2, 40)
    texts = [None, "", "short", "a" * 700, "ab" * 300 + "x" + "ab" * 300, shared, shared, _words(3, 50) + shared + _words(4, 50), shared[:150], "é" * 400]
    texts += [_words(i, 20) + " " + notice + " " + _words(i + 100, 20) for i in range(10, 40)]  # one notice in many surroundings
    texts += [_words(5, 300) + notice[13:190], _words(5, 300)[7:] + "."]
    return texts, spark.createDataFrame(list(enumerate(texts)), "number int, text string")


@pytest.mark.parametrize("length", [100, 160])
def test_repeated_passages_are_removed(passages, length):
    texts, docs = passages
    got = {r[0]: (bytes(r.kept), r.n_spans) for r in substrings.without_repeats(docs, length).collect()}
    assert [got[i] for i in range(len(texts))] == _repeats_removed(texts, length)


def test_crowded_cores_give_the_same_windows(passages):
    texts, docs = passages
    texts = docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("id"), "text").filter("text is not null")
    spots = texts.join(
        substrings.anchors(texts, 100).groupBy("id").agg(F.collect_set(F.struct("at", "low", "high")).alias("spots")), "id"
    )
    rows = substrings.cells(spots, 100)

    def windows(crowd):
        found = substrings.repeated(rows, crowd).collect()
        return {(bytes(r.id), r["at"] - n) for r in found for n in range(32) if r.bits >> n & 1}

    assert windows(1) == windows(3) == windows(10_000) != set()


def test_nothing_repeats_in_an_empty_table(spark):
    assert substrings.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _brute_runs(symbols, least, times):
    found = {}
    for period in range(1, len(symbols) // times + 1):
        start = None
        for i in range(len(symbols) - period + 1):
            same = i < len(symbols) - period and symbols[i] == symbols[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                if length >= max(least, times * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_sequences():
    draw = random.Random(7)
    for _ in range(400):
        both = []
        for _ in range(2):
            n, first = draw.randint(1, 70), draw.randint(0, 20)
            period = draw.randint(1, 12)
            base = [draw.randrange(3) for _ in range(n)]
            both.append([base[i] if i < first or draw.random() < 0.01 else base[min(first, n - 1) + (i - first) % period] if first + period <= n else base[i] for i in range(n)])
        least, times = draw.choice([(24, 3), (6, 3), (4, 2)])
        wanted = [(s + k * len(both[0]), n, p) for k, own in enumerate(both) for s, n, p in _brute_runs(own, least, times)]
        owner = np.repeat([0, 1], [len(s) for s in both])
        assert [tuple(r) for r in periodic.find(np.array(both[0] + both[1]), owner, least, times).tolist()] == wanted


def test_runs_keep_their_first_period(spark):
    texts = {0: None, 1: "", 2: "a b  c\n" * 9 + "d", 3: "x " * 24, 4: "x " * 23, 5: _words(9, 60), 6: "p q " * 12 + "r s t " * 20}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.found for r in docs.select("doc_id", periodic.runs(F.col("text")).alias("found")).collect()}
    assert [(i, r.start, r.length, r.period) for i in texts for r in got[i].runs] == [(2, 0, 27, 3), (3, 0, 24, 1), (6, 0, 24, 2), (6, 24, 60, 3)]
    assert [got[i].collapsed for i in texts] == ["", "", "a b c d", "x", "x " * 22 + "x", texts[5], "p q r s t"]
    # Of two runs the one with more repetitions is reported: 20 of three words, not 12 of two.
    row = {r.doc_id: r for r in jobs.repeated_runs(docs).collect()}[6]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 24, 60, 3, 20_000)
    assert jobs.repeated_runs(docs.limit(0)).count() == 0


def test_alignment_matches_the_tokenizers(spark):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    texts = [
        None, "", " ", "\n\n", "The cat sat.", "The cat sat.", "  two  blanks \n\n and\tmore \n", "line;\r\nend\r\n", "non breaking   blank", "中文 🙂 naïve",
        "<s> <|endoftext|> </s>", "odd ▁ sign", "x\0y", "1234567 it's we'll", _words(11, 400), "a" * 3000, "thin  space\x0b\x0c tab",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    ranks, model = alignment.default_paths()
    with open(ranks) as a, open(model, "rb") as b:
        vocabularies = alignment.byte_level(a.read()), alignment.pieces(b.read())
    both = alignment.Alignment(docs, ranks, model)
    aligned = alignment.distinct_texts(docs).select("text", "copies", both.align(F.col("text")).alias("own")).select("text", "copies", "own.*")
    got = {r.text: r for r in both.measure(aligned, both.pair_counts(aligned), at_once=7).collect()}
    pairs, each = Counter(), {}
    for text in texts:
        if not text or "▁" in text:
            assert (got[text or ""].n_a, got[text or ""].groups) == (0, "")
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        assert (got[text].n_a, got[text].n_b) == (len(a), len(b))
        groups = [[part.split(",") for part in group.split("|")] for group in got[text].groups.split(";")]
        assert [int(i) for g in groups for i in g[0]] == a and [int(i) for g in groups for i in g[1]] == b
        each[text] = [(g[0][-1], g[1][-1]) for g in groups]
        for group in groups:  # both sides end at the same byte, and nowhere before
            ends = [set(np.cumsum([len(v.tokens[int(i)]) for i in side]).tolist()) for v, side in zip(vocabularies, group)]
            assert ends[0] & ends[1] == {max(ends[0])} == {max(ends[1])}
        pairs.update(each[text])
    most = Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    for text, links in each.items():
        assert (got[text].n_groups, got[text].n_best, got[text].count_sum) == (len(links), sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links))
