"""Find personal data: patterns propose spans, checks confirm them, nearby words adjust the score.

Emails, IP addresses, card numbers and international phone numbers follow fixed rules. Account
numbers (IBAN), national phone numbers and identity numbers are weaker proposals: each has a score
of its own, a passed checksum or a telling word close by raises it, and spans that reach the limit
are reported.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.common import table, whole_text

Span = tuple[str, int, int]

# The kinds with fixed rules, in the order of the digest.
BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole: a run of digits that fails once also fails from its second digit on.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check of international account numbers: letters count from A = 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


# How many letters and digits an account number has in each country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


def accounts(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the account numbers that pass their check.

    The pattern may run on into the words that follow, so a match is cut to its country's length.
    """
    m = pattern.search(text)
    while m:
        start, end = m.span()
        places = [i for i in range(start, end) if text[i] != " "]
        length = IBAN_LENGTHS.get(text[start:start + 2], len(places))
        at = start + 4
        if length <= len(places):
            end = places[length - 1] + 1
            if not text[end:end + 1].isalnum() and passes_mod97(text[start:end].replace(" ", "")):
                yield start, end
                at = end
        m = pattern.search(text, at)


def emails(text: str) -> Iterator[Span]:
    """Look left and right of every @, which costs nothing in texts without one."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """All confirmed spans of the fixed kinds, by kind and then by start."""
    spans = list(emails(text))
    small = lambda part: len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m.groups()))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


@dataclass(frozen=True)
class Proposal:
    """A weaker pattern. `score` counts before checks; a word of `context` close by adds CONTEXT."""

    kind: str
    pattern: re.Pattern
    score: float
    context: re.Pattern
    check: str = ""


CONTEXT, CHECKED, LIMIT, NEARBY = 0.4, 0.5, 0.7, 40
_words = lambda words: re.compile(rf"\b(?:{words})\b", re.IGNORECASE)
PROPOSALS = (
    Proposal("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), 0.3,
             _words("iban|account|konto|compte|cuenta"), "mod97"),
    Proposal("local_phone", re.compile(r"(?<![0-9+.-])\(?0[0-9]{1,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9.-])"), 0.4,
             _words("tel|phone|call|mobile|fax|telefon|handy|téléphone|teléfono")),
    Proposal("identity", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), 0.4,
             _words("ssn|social|security|identity|passport|ausweis")),
)


def scored_spans(text: str, taken: list[Span]) -> list[Span]:
    """Weaker proposals whose score reaches the limit and that overlap no span already taken."""
    out = []
    taken = sorted((a, b) for _, a, b in taken)
    starts, furthest = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    free = lambda start, end: not (before := bisect_left(starts, end)) or furthest[before - 1] <= start
    for p in PROPOSALS:
        checked = p.check == "mod97"
        for start, end in accounts(p.pattern, text) if checked else (m.span() for m in p.pattern.finditer(text)):
            score = p.score + CHECKED * checked
            if p.context.search(text, max(0, start - NEARBY), end + NEARBY):
                score += CONTEXT
            if score >= LIMIT and free(start, end):
                out.append((p.kind, start, end))
    return out


def personal_spans(text: str | Column) -> Column:
    """An array of (kind, start, end) in code points, end exclusive; fixed kinds come first.

    Null and empty texts have no spans.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            spans, ends = [], [0]
            for text in batch:
                own = base_spans(whole := text.as_py())
                spans += own + scored_spans(whole, own)
                ends.append(len(spans))
            parts = [pa.array([s[0] for s in spans], pa.string()), *(pa.array([s[i] for s in spans], pa.int32()) for i in (1, 2))]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["kind", "start", "end"]))

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, "array<struct<kind: string, start: int, end: int>>")(whole_text(text))


def redacted(docs: DataFrame) -> DataFrame:
    """`docs` with every span in `text` replaced by its kind in brackets. Null texts become empty."""
    spans = F.sort_array(F.transform(personal_spans("text"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    text = whole_text("text")
    step = lambda done, s: F.when(s["start"] < done["at"], done).otherwise(F.struct(
        F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]")).alias("text"),
        s["end"].alias("at")))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return docs.withColumn("text", F.aggregate(spans, start, step, rest))


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each fixed kind it has, a digest of them, and all its spans."""
    found = table(spark, data_dir, "documents").select("doc_id", personal_spans("text").alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined("found").alias("spans"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
