"""Jobs over a folder of tables: one per operator, each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import alignment, bpe, context_mixing, mixing, periodic, quality, secret_scan, simhash, substrings, surrogates, topk, toxicity, warc
from reelkit.llm.storage import body, scratch_path, settled
from reelkit.session import use_utc
from reelkit.sources.tables import table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, rule failures and the final verdict of every document, judged with its host."""
    measured = quality.measure(table(use_utc(spark), tables_dir, "documents")).select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    return quality.judge(settled(measured, "measured"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by base rule, a digest of those spans, and all spans."""
    found, _ = secret_scan.scan(table(spark, tables_dir, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(secret_scan.listed(of(*kinds)), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def mixed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its mixing cell, sampling probability and whether it is drawn."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "lang", mixing.profile(spark, F.col("text")).alias("p"))
    docs = mixing.with_topics(settled(docs.select("doc_id", "source", "lang", "p.*"), "document-profiles"))
    return mixing.sample(docs, mixing.calibrate(docs))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and decoded text.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or bpe.default_path()
    docs = table(spark, tables_dir, "documents").select("doc_id", bpe.round_trip(spark, path)(F.col("text")).alias("both"))
    return docs.select(
        "doc_id",
        F.floor(F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row whose id is divisible by ``every``.

    Components are floor(1024 x).  Vectors that are null or have a null or
    non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, tables_dir, "embeddings").filter(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    return topk.top_k(queries, vectors, k)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read these back and return one row per record."""
    pages = table(spark, tables_dir, "pages")
    path = scratch_path(pages, "warc")
    warc.write_archives(pages, path)
    return warc.read_archives(spark, path, payloads=False).drop("payload")


def _fold(folds: int) -> Column:
    """Remainder of the CRC-32 of the document's id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a unigram and a context-mixing model.

    Both learn from four fifths of the documents; ``held_out`` marks the rest.
    """
    docs = table(spark, tables_dir, "documents")
    return context_mixing.score(docs.select("doc_id", F.coalesce(_fold(5) == 1, F.lit(False)).alias("held_out"), "text"))


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document by a classifier that learns from two thirds of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    classifier = toxicity.fit(docs, labels.filter(_fold(3) != 1))
    scored = docs.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), toxicity.score(F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: bytes = b"reelkit") -> DataFrame:
    """Every document with its personal data replaced by surrogates, and the number of mentions.

    Use a secret ``key`` of your own where the originals must stay unknown.
    """
    return surrogates.pseudonymise(table(spark, tables_dir, "documents"), key)


def tokenizer_alignment(spark: SparkSession, tables_dir: str, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups.

    ``n_best`` and ``count_sum`` compare the document's links with those of all
    documents.  The files default to those of ``alignment.default_paths``.
    """
    docs = table(spark, tables_dir, "documents")
    defaults = (None, None) if ranks and model else alignment.default_paths()
    both = alignment.Alignment(docs, ranks or defaults[0], model or defaults[1])
    aligned = alignment.distinct_texts(docs).select("digest", "copies", both.align(F.col("text")).alias("own")).select("digest", "copies", "own.*")
    digests = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = settled(aligned.withColumn("groups_sha256", digests).drop("groups"), "aligned-texts")
    measured = both.measure(aligned, both.pair_counts(aligned)).select(
        "digest", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
    return docs.select("doc_id", F.sha2(body(), 256).alias("digest")).join(settled(measured, "measured-texts"), "digest").drop("digest")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: their number, the one with the most repetitions, and digests.

    ``runs_sha256`` is over all runs, ``collapsed_sha256`` over the text that
    is left when each run keeps only its first period.
    """
    found = docs.select("doc_id", periodic.runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Fractions are compared by cross-multiplication; of equal ones the first stays.
    strongest = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def deduplicated_passages(spark: SparkSession, tables_dir: str, length: int = 400) -> DataFrame:
    """Every document without the passages that occur again anywhere: bytes before, bytes removed, gaps and a digest of the rest."""
    kept = substrings.without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), length)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
