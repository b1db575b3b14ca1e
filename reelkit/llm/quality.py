"""Quality rules per document, and verdicts on whole hosts.

``measure`` counts words, symbols and repetition in each text and applies the
document rules.  ``host_rates`` sums rule failures by host and shrinks each
host's failure rate towards the corpus: hosts are taken as draws from a beta
distribution fitted by moments, so a host with three failed pages out of three
isn't condemned like one with three thousand.  ``judge`` joins the verdict on
hosts back to the documents.

Everything is built-in column functions; a text is never exploded into rows,
so the only shuffle is one partial sum per task and host.

Null text counts as empty (no words, so it fails).  Documents with a null host
form one host.  Result columns replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import body, settled

_BLANKS = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_BLANKS))


def _after(array: Column, places: int) -> Column:
    """``array`` without its first ``places`` elements."""
    return F.slice(array, places + 1, F.size(array))


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words in three-word windows that occur more than once.

    ``_windows`` has one hash per window in text order.  Sorted by hash, equal
    windows are neighbours; the sorted positions of those then cover three
    words each, less where they overlap.  Each step is a column of its own, so
    that it is computed once, and is empty for texts without a repeat.
    """
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same_as_next = F.zip_with("_placed", _after(F.col("_placed"), 1), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
    repeated = F.zip_with("_same", F.concat(F.array(F.lit(False)), F.col("_same")), lambda a, b: a | b)
    at = F.sort_array(F.filter(F.zip_with("_placed", repeated, lambda p, r: F.when(r, p["i"])), lambda i: i.isNotNull()))
    steps = F.zip_with("_at", _after(F.col("_at"), 1), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return (
        docs.withColumn("_placed", F.when(repeats, placed))
        .withColumn("_same", same_as_next)
        .withColumn("_at", at)
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0)).cast("long"))
        .drop("_placed", "_same", "_at")
    )


def measure(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Add the counts of each text and ``base_failed``.

    A document fails with fewer than ``min_words`` words, or with more than
    ``max_repeated_percent`` percent of them in repeated three-word windows.

    Store the result before filtering on it: Spark moves filters below column
    expressions and would compute these several times over.
    """
    text = body()
    pairs = F.zip_with("_hashed", _after(F.col("_hashed"), 1), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, _after(F.col("_hashed"), 2), lambda ab, c: F.xxhash64(ab, c))
    lines = F.filter(F.split(text, "\n"), lambda line: _trimmed(line) != "")
    words = (
        docs.withColumn("_words", F.when(_trimmed(text) == "", F.array().cast("array<string>")).otherwise(F.split(_trimmed(text), _GAP)))
        .withColumn("_hashed", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", F.slice(triples, 1, F.greatest(F.size("_words") - 2, F.lit(0))))
        .withColumn("_lines", lines)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        })
    )
    return (
        _with_repeats(words)
        .drop("_words", "_hashed", "_windows", "_lines")
        .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    )


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: documents, failures and the shrunk failure rate.

    With one host, or hosts that all fail alike, the spread gives no prior
    strength and the prior weighs as much as ``1e6`` documents or as one.
    """
    hosts = settled(
        measured.groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")),
        "host-failures",
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread = hosts.agg(F.avg(rate), F.var_samp(rate)).first()
    mean = mean or 0.0
    strength = 1.0 if spread is None else 1e6 if spread == 0 else min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6)
    return hosts.withColumn("failure_rate", (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength)))


def judge(measured: DataFrame, host: str = "source", max_failure_rate: float = 0.8) -> DataFrame:
    """Add ``kept``: false if the document failed or its host fails too often."""
    rejected = host_rates(measured, host).filter(F.col("failure_rate") > max_failure_rate).select(F.col("host").alias("_host"), F.lit(True).alias("_rejected"))
    return (
        measured.join(rejected, F.col(host).eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull())
        .drop("_host", "_rejected")
    )
