"""Secret scans that read each version of a text once.

``scan`` keeps a ledger.  Every text is addressed by its SHA-256, so copies and
unchanged versions are one blob; only pairs of blob and rule version that the
ledger lacks are scanned, and the findings are joined back to every row (path
or document) that holds the blob.  A new rule version rescans old blobs without
touching the findings of the earlier one.

Only built-in functions are used.  A regular expression gives matches without
their places, so the text is also split at the matches: the lengths of the
pieces between them give each start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import body, settled


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: In the order in which spans with the same start are listed.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
_PEM_CHARACTER = r"(?:[A-Za-z0-9+/]|\\/)"
#: A private key from its first line to its last.  Without a last line it ends with the base64 text: long pieces,
#: then a short one that has a line of its own or ends in "=".  Line breaks may be escaped, and lines quoted.
_PEM = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-{1,4}+(?!-))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:(?:\\[rn]|[\s\"'>#])++(?:Proc-Type|DEK-Info):\x20?[^\s\\]++)*+"
    rf"(?:(?:\\[rn]|[\s\"'>#+,])++{_PEM_CHARACTER}{{16,}}+={{0,2}}+)*+"
    rf"(?:[\s\"'>#+,\\]++{_PEM_CHARACTER}++={{1,2}}+|[\x20\"'+,]*+(?:\r?\n|\\n)[\x20\t\"'>#]*+{_PEM_CHARACTER}++(?=[\x20\t\"',+]*+(?:[\r\n]|\\n|\z)))?+)"
)
#: Keys that are recognisable by their own form.
TOKEN_RULES = (
    Rule("pem", _PEM),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + TOKEN_RULES
RULES_VERSION = "1.1"

LEDGER = "blob string, rules string, spans array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's findings in one text, in order; offsets are code points."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sizes = F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda piece, match: F.struct(
            F.char_length(piece).alias("gap"),
            F.coalesce(F.char_length(match), F.lit(0)).alias("length"),
            F.coalesce(F.char_length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least, F.lit(False)).alias("found"),
        ),
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(state: Column, size: Column) -> Column:
        start = state["at"] + size["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (start + size["length"]).alias("end"))
        return F.struct((start + size["length"]).alias("at"), F.when(size["found"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(none)


def find(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans``, sorted by start and then by the order of the rules."""
    each = [_spans(F.col("text"), rule, rank) for rank, rule in enumerate(rules)]
    return blobs.withColumn("spans", F.sort_array(F.concat(*each)))


def scan(
    rows: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION
) -> tuple[DataFrame, DataFrame]:
    """``(found, added)``: the rows with ``blob`` and ``spans``, and the new ledger entries.

    ``rows`` has any columns beside ``text`` (null: empty), one row for each
    version at each path.  ``ledger`` has the columns of ``LEDGER``; append
    ``added`` to it after the run.  ``text`` itself isn't returned.
    """
    addressed = rows.withColumn("text", body()).withColumn("blob", F.sha2("text", 256))
    unseen = addressed.select("blob", "text")
    if ledger is not None:
        unseen = unseen.join(ledger.filter(F.col("rules") == version).select("blob"), "blob", "left_anti")
    added = settled(
        find(unseen.groupBy("blob").agg(F.first("text").alias("text")), rules).select("blob", F.lit(version).alias("rules"), "spans"), "secret-ledger"
    )
    known = added if ledger is None else added.unionByName(ledger.filter(F.col("rules") == version))
    hits = known.filter(F.size("spans") > 0).select("blob", "spans")
    # Merged at any size: rows may carry their texts, and what a join moves should grow with them.
    found = addressed.drop("text").join(hits.hint("merge"), "blob", "left")
    return found.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>"))), added


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; touching and overlapping spans become one."""
    merged = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when((s["start"] <= state["at"]) & (state["at"] > 0), state["parts"])
            .otherwise(F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))))
            .alias("parts"),
        ),
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.char_length(text))),
    )
    return F.when(F.size(spans) > 0, merged).otherwise(text)
