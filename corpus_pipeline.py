"""From crawled documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
``run`` writes as Parquet and reads again as the next stage's ``docs``.  All but
the last return the columns of ``documents``.  Columns of any other name are
carried along.  Null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import bpe, mixing, quality, secret_scan, simhash
from reelkit.llm.storage import settled, whole_rows


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and whose host does."""
    measured = settled(quality.measure(whole_rows(docs, "text", "source")), "measured")
    return quality.judge(measured).filter("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: the one with the smallest id.

    Of rows that repeat an id one stays.  Rows without an id stay: nothing
    tells which of them a group would keep.  The ids are joined by a shuffle at
    any size, and each text moves once.
    """
    found = settled(simhash.near_duplicates(docs, shingle=3, max_distance=2), "duplicate-groups")
    kept = found.filter(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    once, often = settled(kept.filter("n = 1").select("doc_id"), "kept-ids"), settled(kept.filter("n > 1").select("doc_id"), "repeated-ids")
    stay = docs.filter(F.col("doc_id").isNull()).unionByName(docs.join(once.hint("merge"), "doc_id", "left_semi"))
    return stay if often.isEmpty() else stay.unionByName(docs.join(often, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay.

    Texts are addressed by content, so each version is scanned once and its
    findings go to every document that holds it.
    """
    found, _ = secret_scan.scan(whole_rows(docs, "text"))
    clean = F.when(F.size("spans") > 0, secret_scan.redacted(F.col("_row.text"), F.col("spans"))).otherwise(F.col("_row.text"))
    return found.select(*[clean.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics come nearer to equal shares of tokens."""
    measured = whole_rows(docs, "doc_id", "source", "lang", mixing.profile(spark, F.col("text")).alias("_profile"))
    rows = mixing.with_topics(settled(measured.select("*", "_profile.*").drop("_profile"), "document-profiles"))
    return mixing.sample(rows, mixing.calibrate(rows)).filter("sampled").select("_row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and their number."""
    ids = docs.select("doc_id", "lang", "source", bpe.encoder(spark, bpe.default_path())(F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", F.floor(F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
