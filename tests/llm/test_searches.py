"""Near duplicates, top-k search and archives, against brute force on made-up rows."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelkit.llm import components, secret_scan, simhash, topk, warc
from reelkit.llm.storage import scratch_path


def _groups(values, distance):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("crowd", [1, 32])
def test_links_connect_all_close_fingerprints(spark, distance, crowd):
    rng = np.random.default_rng(distance)
    values = {0, -1}
    for base in rng.integers(-(2**63), 2**63 - 1, 12):
        for _ in range(8):
            flips = rng.choice(64, rng.integers(0, 4), replace=False)
            value = int(base) & (2**64 - 1)
            for f in flips:
                value ^= 1 << int(f)
            values.add(value - 2**64 if value >> 63 else value)
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    found = {r.node: r.root for r in components.components(simhash.links(prints, distance, crowd)).collect()}
    assert {v: found.get(v, v) for v in values} == _groups(sorted(values), distance)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " extra"), (1, None), (2, ""), (4, "one"), (4, "one"), (None, text)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    groups = {r.doc_id: r.component_id for r in got if r.doc_id}
    assert groups[5] == groups[3] == groups[9] == 3 and groups[2] == groups[1] == 1 and groups[4] == 4
    assert next(r.component_id for r in got if r.doc_id is None) == 3


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 200, (700, 16))).astype(int)
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_k(table.filter("vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id"), table, 5, query_block=20, shard_rows=100)
    want = []
    for q in range(0, 700, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == want
    assert topk.top_k(table.limit(0).withColumnRenamed("vec_id", "query_id"), table, 5).count() == 0


def test_archives_give_the_pages_back(spark):
    pages = [(1, "http://a b", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "v", "<p>é</p>"), (5, "w", "\r\n\r\nWARC/1.0\r\n" * 9000)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    path = scratch_path(table, "warc-test")
    warc.write_archives(table, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        i: ("revisit", {1: 4, 2: 3}[i], len((h or "").encode())) if i in (1, 2) else ("response", None, len(h.encode())) for i, _, h in pages
    }
    assert all(r.intact for r in got.values()) and got[5].payload.decode() == pages[4][2]
    assert got[1].payload_digest == got[4].payload_digest
    warc.write_archives(table.limit(0), path + "-empty")
    assert warc.read_archives(spark, path + "-empty").count() == 0


def test_damaged_archives_are_noticed():
    import gzip

    whole = gzip.compress(warc.record(7, "u", b"payload", None, "2024-01-01T00:00:00Z"))
    assert [warc.parse(*r)["page_id"] for r in warc.records(io.BytesIO(whole + gzip.compress(b"") + whole), step=7)] == [7, 7]
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(whole[:-30])))
    changed = gzip.compress(gzip.decompress(whole).replace(b"payload\r", b"pay1oad\r"))  # a deliberately altered payload
    assert not warc.parse(*next(warc.records(io.BytesIO(changed))))["intact"]


def test_redaction_scans_each_version_once(spark, monkeypatch):
    secret = 'token = "abcdefgh1"'  # made up for the test
    docs = spark.createDataFrame([(1, secret), (2, secret), (None, secret), (3, None), (4, ""), (5, "plain")], "doc_id long, text string")
    scanned, find = [], secret_scan.find

    def counted(blobs, *rules):
        scanned.append(blobs.count())
        return find(blobs, *rules)

    monkeypatch.setattr(secret_scan, "find", counted)
    clean = corpus_pipeline.redact_secrets(spark, docs, "")
    assert sorted(map(str, clean.collect())) == sorted(
        map(str, spark.createDataFrame([(1, '[secret]"'), (2, '[secret]"'), (None, '[secret]"'), (3, None), (4, ""), (5, "plain")], docs.schema).collect()))
    assert scanned == [3]


def test_pipeline_stages_on_odd_documents(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(i, text.replace("w", f"w{i}x"), "en", "a", 1, "z") for i in range(30)]
    rows += [(40, text, "en", "a", 1, "z"), (41, text, None, None, None, None), (42, "short", "en", "b", 1, "z"), (43, None, "en", "b", 1, "z")]
    rows += [(44, text.replace("w", "q") + " password=hunter2hunter2", "de", "b", 1, "z")]  # an invented credential
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept string")
    stages = [f for _, f in corpus_pipeline.STAGES]
    good = stages[0](spark, docs, "")
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == {*range(30), 40, 41, 44}
    single = stages[1](spark, good, "")
    assert {r.doc_id for r in single.collect()} == {*range(30), 40, 44}
    clean = stages[2](spark, single, "")
    assert clean.filter("doc_id = 44").first().text.endswith(" [secret]") and clean.count() == 32
    mixed = stages[3](spark, clean, "")
    assert mixed.columns == docs.columns and 0 < mixed.count() < 32
    assert stages[4](spark, mixed, "").filter("n_tokens > 300").count() == mixed.count()
    for stage in stages:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_no_links_no_components(spark):
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.root for r in components.components(chain).collect()} == {0}
