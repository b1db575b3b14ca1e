"""Personal data replaced by surrogates of the same form.

``detect`` finds e-mail addresses, phone, card and account numbers, IP
addresses and names after a form of address; ``mentions`` adds what else the
text calls these people: full, first or last name.  ``pseudonymise`` gives every
entity of the corpus a surrogate drawn by a keyed hash: digits stay digits,
letters keep their case and script, separators and lengths stay, numbers that
pass the Luhn check still do, and first names are replaced by names of the same
gender.  First and last name have surrogates of their own, the first name one
for each last name it goes with.  An entity has the same surrogate wherever it occurs, whatever its case
or spacing, so references to one person still agree.

Different entities must not share a surrogate, and none may be the real value
of another.  All drawn surrogates are therefore compared across the corpus, and
all but one of those that collide are drawn anew until none do.  Few are: only
these travel to the documents that hold them, the others are drawn where they
are used.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import settled, whole_rows

#: Forms of address and the gender they tell.
TITLES = {"Mr": "m", "Herr": "m", "Sr": "m", "Monsieur": "m", "Mrs": "f", "Ms": "f", "Frau": "f", "Sra": "f", "Madame": "f", "Mme": "f", "Dr": "", "Prof": ""}
NAMES = {
    "m": "Adam Bruno Carl Daniel Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Noah Oscar Paul Rafael Simon Tomas Victor".split(),
    "f": "Alma Bella Clara Diana Elena Flora Greta Helena Irene Julia Karla Laura Maria Nora Olivia Paula Rosa Sofia Teresa Vera".split(),
}
_GAP = r"(?:\x20?/\x20?|[\x20\xa0\u202f.-])?"
#: Numbers with a country code, then national ones.  Groups may have any length; the number of digits decides, so that
#: of two numbers in a row each is taken whole where a country has one length.  Dates aren't numbers.
_PHONE = "(?=[+(0-9])(?:" + "|".join((
    rf"(?<!\w)(?:\+|00){_GAP}(?:3[34](?:{_GAP}\(0\))?(?:{_GAP}\d){{9}}|44(?:{_GAP}\(0\))?(?:{_GAP}\d){{10}}|1{_GAP}(?:\(\d{{3}}\)|\d{{3}})(?:{_GAP}\d){{7}})(?!\d)",
    rf"(?<!\w)(?:\+|00){_GAP}[1-9]\d{{0,2}}(?:{_GAP}\(\d{{1,5}}\))?(?:{_GAP}\d){{6,13}}(?!\d)",
    r"(?<![\w.])(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}(?![\w-])",
    r"(?<!\w)(?<!\d[.,/-])(?!(?:\d\d[\x20./-])?\d\d[\x20./-](?:19|20)\d\d(?!\d))(?:" + "|".join((
        rf"0[1-9](?:{_GAP}\d\d){{4}}(?!{_GAP}\d)|0[1-9](?:\x20\d\d){{4}}(?!\d)",
        rf"\(0[1-9]\d{{0,4}}\){_GAP}\d(?:{_GAP}\d){{4,8}}(?!\d)",
        rf"0[1-9](?:{_GAP}\d){{7,10}}(?!\d)",
        r"[6-9]\d\d[\x20-](?!000\x20000)(?:\d{3}[\x20-]\d{3}|\d\d[\x20-]\d\d[\x20-]\d\d)(?!\d)|[67]\d{8}(?!\d)",
        r"[89]\d[\x20-]\d{3}[\x20-]\d\d[\x20-]\d\d(?!\d)",
    )) + ")",
)) + ")"
_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "name": rf"(?<!\w)(?:{'|'.join(TITLES)})\.?\x20(?:[^\W\d_a-z][^\W\d_]+)(?:\x20[^\W\d_a-z][^\W\d_]+)?",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.-])\d{4}(?:[\x20-]?\d{4}){2}[\x20-]?\d{1,7}(?![\w-])",
    "phone": _PHONE,
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
_WORD = re.compile(r"[^\W\d_]{2,}")
_ALPHABETS = [(ord(first), ord(last) - ord(first) + 1) for first, last in ("09", "az", "AZ", "αω", "ΑΡ", "ая", "АЯ", "ぁん", "ァン", "一龥", "가힣")]


def detect(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each entity, from left to right and without overlaps."""
    return ((m.lastgroup, m.start(), m.end()) for m in _ENTITY.finditer(text))


def mentions(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Kind, value, start and end of every part of the text to replace, from left to right.

    A full name has two parts: a "name", which is the first name and has the
    form of address and the full name as its value, and a "surname".  A name
    that the text uses more often as an ordinary word, in lower case, is only
    replaced within a full name.
    """
    found = [*detect(text)]
    people: dict[tuple[str, str], str] = {}
    alone = set()
    for title, *names in (text[start:end].split(" ") for kind, start, end in found if kind == "name"):
        folded = tuple(name.casefold() for name in names)
        if len(names) == 1:
            alone.update(folded)
        elif folded not in people or not TITLES[people[folded].partition(" ")[0].rstrip(".")]:  # a later title may tell the gender
            people[folded] = " ".join([title, *names])
    firsts = {first: value for (first, _), value in reversed(people.items())}
    surnames = {last for _, last in people} | (alone - firsts.keys())
    usual = Counter(_WORD.findall(text)) if surnames else Counter()

    def named(start: int, end: int, addressed: bool) -> Iterator[tuple[str, str, int, int]]:
        words = [m for m in _WORD.finditer(text, start, end) if addressed or not m[0][0].islower()]
        last_of = None
        for word, after in zip(words, [*words[1:], None]):
            name = word[0].casefold()
            person = people.get((name, after[0].casefold())) if after and text[word.end() : after.start()].isspace() else None
            common = not addressed and usual[word[0].lower()] > usual[word[0]]
            if last_of is word:
                yield "surname", word[0], *word.span()
            elif person:
                last_of = after
                yield "name", person, *word.span()
            elif name in surnames and not common:
                yield "surname", word[0], *word.span()
            elif name in firsts and not common:
                yield "name", firsts[name], *word.span()

    at = 0
    for kind, start, end in [*found, ("", len(text), len(text))]:
        if surnames:
            yield from named(at, start, False)
        if kind == "name":
            yield from named(text.index(" ", start) + 1, end, True)
        elif kind:
            yield kind, text[start:end], start, end
        at = end


def canonical(kind: str, value: str) -> str:
    """The form in which two mentions of one entity are equal."""
    if kind in ("email", "surname"):
        return value.casefold() if kind == "surname" else value.lower()
    if kind == "name":
        return " ".join(value.partition(" ")[2].casefold().split())
    return value if kind == "ip" else re.sub(r"[^\w+]", "", value)


class _Stream:
    """Numbers drawn from a key, an entity and the number of the attempt."""

    def __init__(self, key: bytes, *parts: object):
        self.key, self.seed = key, "\0".join(map(str, parts)).encode("utf-8", "replace")
        self.state, self.block = 0, 0

    def below(self, n: int) -> int:
        if self.state < 1 << 64:
            self.block += 1
            self.state = int.from_bytes(hmac.new(self.key, self.seed + b"\0%d" % self.block, hashlib.sha256).digest())
        self.state, drawn = divmod(self.state, n)
        return drawn


def _same_shape(value: str, stream: _Stream) -> str:
    out = []
    for char in value:
        first, size = next(((f, n) for f, n in _ALPHABETS if f <= ord(char) < f + n), (0, 0))
        if not size and char.isalpha():  # accented letters
            first, size = (ord("A"), 26) if char.isupper() else (ord("a"), 26)
        out.append(chr(first + stream.below(size)) if size else char)
    return "".join(out)


def _luhn(digits: str) -> int:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


#: Attempts with surrogates of one length.
_CROWDED = 4


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of one mention; mentions with one canonical form get the same but for case and separators.

    Of a "name" only the first name is replaced.  After every few attempts the
    surrogate grows by a character, so a free one exists however many values
    have the same short form.
    """
    entity, more = canonical(kind, value), attempt // _CROWDED
    stream = _Stream(key, kind, entity, attempt)
    if kind == "ip":
        return ".".join(str(1 + stream.below(254)) for _ in range(4))
    if kind == "email":
        local, _, domain = entity.partition("@")
        host, _, end = domain.rpartition(".")
        return f"{_same_shape(local + "a" * more, stream)}@{_same_shape(host, stream)}.{end}"
    if kind == "surname":
        return _same_shape(entity + "a" * more, stream).capitalize()
    if kind == "name":
        title, first, last = value.split(" ")
        if not first.isascii():
            return f"{title} {_same_shape(first.casefold() + "a" * more, stream).capitalize()} {last}"
        gender = next((g for g, names in NAMES.items() if first.capitalize() in names), TITLES[title.rstrip(".")])
        names = NAMES[gender or "mf"[stream.below(2)]]
        # Double names where a last name has more first names than there are to choose from.
        return f"{title} {'-'.join(names[stream.below(len(names))] for _ in range(1 + attempt // 2))} {last}"
    fixed = 2 if kind == "account" else len(re.match(r"\+\d{0,2}|00\d\d|0?", entity)[0]) if kind == "phone" else 0
    drawn = entity[:fixed] + _same_shape(entity[fixed:] + "0" * more, stream)
    if kind == "card" and _luhn(entity) == 0:
        drawn = next(d for d in (drawn[:-1] + str(i) for i in range(10)) if _luhn(d) == 0)
    characters = iter(drawn)
    return "".join([next(characters) if c.isalnum() or c == "+" else c for c in value]) + "".join(characters)


def replaced(text: str, key: bytes, attempts: dict[str, int]) -> tuple[str, int]:
    """The text with surrogates, and how many mentions it had; ``attempts`` is by kind and canonical form."""
    out, at, n, full = [], 0, 0, False
    for kind, value, start, end in mentions(text):
        new = surrogate(kind, value, key, attempts.get(f"{kind}:{canonical(kind, value)}", 0))
        if kind == "name":
            new = new.split(" ")[1]
        if kind in ("name", "surname") and text[start:end].isupper():
            new = new.upper()
        n += not (full and kind == "surname" and text[at:start].isspace())  # a full name is one mention
        out += [text[at:start], new]
        at, full = end, kind == "name"
    return "".join([*out, text[at:]]), n


def _mentions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [(doc_id, kind, canonical(kind, value), value) for doc_id, text in zip(frame["doc_id"], frame["text"]) if text for kind, value, _, _ in mentions(text)]
        yield pd.DataFrame(found, columns=["doc_id", "kind", "entity", "value"]).drop_duplicates(["doc_id", "kind", "entity"])


def redrawn(entities: DataFrame, key: bytes, rounds: int = 50) -> DataFrame:
    """``(kind, entity, attempt)`` of the entities whose first surrogate collides with another's or with a real value.

    ``entities`` has one row ``(kind, entity, value)`` per entity.  Raises
    ``RuntimeError`` if collisions remain after ``rounds``.
    """

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            drawn = [canonical(k, surrogate(k, v, key, a)) for k, v, a in zip(frame["kind"], frame["value"], frame["attempt"])]
            yield frame.assign(drawn=pd.Series(drawn, index=frame.index, dtype=object))

    schema = "kind string, entity string, value string, attempt int, drawn string"
    current = settled(entities.select("kind", "entity", "value", F.lit(0).alias("attempt")).mapInPandas(draw, schema), "surrogates")
    for _ in range(rounds):
        first = current.groupBy("kind", "drawn").agg(F.min(F.struct("attempt", "entity")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        twice = current.join(first, ["kind", "drawn"]).filter(F.struct("attempt", "entity") != F.col("first")).select("kind", "entity")
        real = current.select("kind", F.col("drawn").alias("entity"), F.col("entity").alias("of")).join(entities.select("kind", "entity"), ["kind", "entity"])
        # Where last names differ from all real ones, a first name may be that of another person.
        real = real.filter((F.col("kind") != "name") | (F.col("entity") == F.col("of")))
        clashes = settled(twice.unionByName(real.select("kind", F.col("of").alias("entity"))).distinct(), "surrogate-clashes")
        if clashes.isEmpty():
            return current.filter("attempt > 0").select("kind", "entity", "attempt")
        again = current.join(clashes, ["kind", "entity"]).withColumn("attempt", F.col("attempt") + 1).select("kind", "entity", "value", "attempt")
        current = settled(current.join(clashes, ["kind", "entity"], "left_anti").select("kind", "entity", "value", "attempt", "drawn").unionByName(again.mapInPandas(draw, schema)), "surrogates")
    raise RuntimeError(f"surrogates still collide after {rounds} rounds")


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_entities``, the number of mentions replaced.

    Null text stays null.  Other columns stay as they are; one called
    ``n_entities`` is replaced.
    """
    found = settled(docs.select("doc_id", "text").mapInPandas(_mentions, "doc_id long, kind string, entity string, value string"), "mentions")
    entities = settled(found.groupBy("kind", "entity").agg(F.min("value").alias("value")), "entities")
    attempts = (
        found.join(redrawn(entities, key), ["kind", "entity"])
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set(F.struct(F.concat_ws(":", "kind", "entity").alias("entity"), "attempt")).alias("_attempts"))
    )

    @F.pandas_udf("text string, n_entities int")
    def replace(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, again in batches:
            rows = [(None, 0) if t is None else replaced(t, key, {x["entity"]: x["attempt"] for x in (a if a is not None else ())}) for t, a in zip(texts, again)]
            yield pd.DataFrame(rows, columns=["text", "n_entities"])

    rows = whole_rows(docs, "doc_id", "text").join(settled(attempts, "redrawn"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    new = rows.withColumn("_new", replace("text", "_attempts"))
    kept = [F.col("_new.text").alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns if c != "n_entities"]
    return new.select(*kept, F.col("_new.n_entities").alias("n_entities"))
