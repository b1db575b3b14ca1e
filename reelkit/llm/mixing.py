"""Mixing sources to target weights by iterative proportional fitting.

Token counts are summed by cell: one combination of source, language and topic.
``rake`` scales the probabilities of the cells until the expected tokens match the wanted share
of every source, every language and every topic at once.  A probability never
exceeds 1: a cell that would need more tokens than it has is taken whole and
the others are fitted around it, so the targets are met as well as the corpus
allows without repeating a document.  Documents
are then drawn by a hash of their id: the same document is always in or out,
whatever the partitioning.

Null is a value like any other in the mixed columns.  An empty table gives an
empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import tokenizers
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm import bpe
from reelkit.llm.storage import settled

#: Words are counted in so many groups, dealt by a hash.
WORD_GROUPS = 64


class WordTokens(dict):
    """The number of tokens of each word, times ``WORD_GROUPS``, plus its group; worked out when it first comes up.

    The rules of ``bpe.Tokenizer`` say what a word is, and the ``tokenizers``
    library splits it, as only the number counts here.
    """

    def __init__(self, definition: str, most: int = 400_000):
        super().__init__()
        self.rules, self.most = bpe.Tokenizer(definition), most
        self.split = tokenizers.Tokenizer.from_str(definition).model.tokenize

    def __missing__(self, word: str) -> int:
        if len(self) > self.most:
            self.clear()
        code = len(self.split(self.rules.word_bytes(word))) * WORD_GROUPS + zlib.crc32(word.encode("utf-8", "replace")) % WORD_GROUPS
        self[word] = code
        return code

    def of(self, text: str) -> tuple[int, np.ndarray]:
        """The number of tokens of a whole text, and its words by group."""
        specials, groups = 0, np.zeros(WORD_GROUPS, np.int64)
        tokens = 0
        for part in self.rules.parts(text):
            if isinstance(part, int):
                specials += 1
            else:
                codes = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
                tokens += int((codes // WORD_GROUPS).sum())
                groups += np.bincount(codes % WORD_GROUPS, minlength=WORD_GROUPS)
        return tokens + specials, groups


def profile(spark: SparkSession, text: Column, tokenizer: str | None = None) -> Column:
    """A struct of the text's ``tokens`` and ``words``, the square roots of the shares of its words by group.

    Tokens are those of the ``tokenizer`` file, by default that of ``bpe``:
    scripts and languages differ too much in characters per token to tell
    them from the length.
    """
    with open(tokenizer or bpe.default_path(), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("tokens long, words array<float>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordTokens(definition.value)
        for values in batches:
            found = [known.of(v or "") for v in values]
            shares = [np.sqrt(groups / max(1, groups.sum())).astype(np.float32) for _, groups in found]
            yield pd.DataFrame({"tokens": [tokens for tokens, _ in found], "words": pd.Series(shares, dtype=object)})

    return measured(text)


def tokens(spark: SparkSession, text: Column, tokenizer: str | None = None) -> Column:
    """The number of the text's tokens; null text has none."""
    return profile(spark, text, tokenizer)["tokens"]


def with_topics(docs: DataFrame, topics: int = 16, seed: int = 5) -> DataFrame:
    """Replace ``words`` by ``topic``: the number of the cluster of documents with similar words.

    All documents take part in finding the clusters.  Every group of words
    weighs the same, however common its words are.  Documents without words
    are alike.
    """
    if docs.isEmpty():
        return docs.withColumn("topic", F.lit(0)).drop("words")
    vectors = docs.withColumn("_words", array_to_vector("words")).drop("words")
    scaler = StandardScaler(inputCol="_words", outputCol="_scaled", withMean=True).fit(vectors)
    scaled = scaler.transform(vectors).drop("_words")
    # Solved by row, as solving by block fails where fewer texts differ than there are clusters.
    search = KMeans(k=topics, seed=seed, maxIter=10, solver="row", featuresCol="_scaled", predictionCol="topic")
    return search.fit(scaled.select("_scaled")).transform(scaled).drop("_scaled")


def flattened(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Wanted shares ``(value, share)`` in proportion to the present ones to the given ``power``."""
    present = cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("part"))
    total = present.agg(F.sum("part")).first()[0] or 1.0
    return present.select("value", (F.col("part") / total).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float = 0.5, rounds: int = 20, tolerance: float = 0.001) -> DataFrame:
    """Add ``probability`` to ``cells``, which has ``tokens`` and the columns named by ``targets``.

    ``targets`` gives for each column the wanted shares ``(value, share)`` of
    tokens.  A value without a target isn't drawn; a target without a cell is
    left out.  ``keep`` is the part of all tokens to draw.  It stops when no
    probability changes by more than ``tolerance``, or after ``rounds``.
    """
    wanted = float(cells.agg(F.sum("tokens")).first()[0] or 0) * keep
    fitted = cells.withColumn("probability", F.lit(float(keep)))
    for column, shares in targets.items():
        goals = shares.select(F.col("value").alias("_value"), (F.col("share") * wanted).alias(f"_{column}"))
        fitted = fitted.join(goals, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
    fitted = settled(fitted, "mixing-cells")
    for _ in range(rounds):
        fitted = fitted.withColumn("_before", F.col("probability"))
        for column in targets:
            # A sum beside each cell reads the cells once; joined sums would double the plan with every column.
            drawn = F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(column))
            factor = F.coalesce(F.try_divide(F.col(f"_{column}"), F.col("_drawn")), F.lit(0.0))
            fitted = fitted.withColumn("_drawn", drawn).withColumn("probability", F.least(F.lit(1.0), F.col("probability") * factor)).drop("_drawn")
        fitted = settled(fitted, "mixing-cells")
        change = fitted.agg(F.max(F.abs(F.col("probability") - F.col("_before")))).first()[0]
        fitted = fitted.drop("_before")
        if (change or 0.0) <= tolerance:
            break
    return fitted.drop(*[f"_{column}" for column in targets])


def calibrate(docs: DataFrame, columns: tuple[str, ...] = ("source", "lang", "topic"), power: float = 0.5, keep: float = 0.5) -> DataFrame:
    """The cells of ``docs``, which has ``tokens``, with probabilities that flatten every column.

    The wanted share of a value is in proportion to its present share to the
    ``power``: 1 leaves the mix as it is, 0 makes all values equal.
    """
    cells = settled(docs.groupBy(*columns).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    return rake(cells, {c: flattened(cells, c, power) for c in columns}, keep)


def sample(docs: DataFrame, cells: DataFrame, columns: tuple[str, ...] = ("source", "lang", "topic"), seed: int = 17) -> DataFrame:
    """Add the cell's ``probability`` and ``sampled``, drawn by a hash of ``doc_id``.

    Rows that repeat a ``doc_id``, and all rows without one, are drawn or left
    together.
    """
    chances = cells.select(*[F.col(c).alias(f"_{c}") for c in columns], "probability")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    point = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1))), F.lit(1 << 40)) / float(1 << 40)
    joined = docs.drop("probability").join(chances, same, "left").drop(*[f"_{c}" for c in columns])
    return joined.withColumn("sampled", point < F.coalesce("probability", F.lit(0.0)))
