"""Finding personal data by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, address schemes and words
that announce an identifier. From each anchor a small parser finds the bounds of the value
and checks it. Every parser reads a stretch of text once, so the work stays linear however
odd a text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkfold.llm.columns import boxed, unboxed
from sparkfold.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "url")  # in the order of spans that start together

# Words before an account or identity number.
CUES = ("account", "acct", "iban", "konto", "kontonummer", "compte", "cuenta", "passport", "ssn", "tax id")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?:[ -]?(?i:no|nr|number)\b\.?)?[ :=#]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){8,30}|[0-9](?:[ -]?[0-9]){5,19})"
                     r"(?![A-Za-z0-9])")
ADDRESS = re.compile(r"//[^\s/@<>\"']+@[^\s<>\"']*[^\s<>\"'.,;:!?)]")
SCHEMES = ("http:", "https:", "ftp:", "ssh:")

Span = tuple[int, int, int]  # start, position of the kind in KINDS, end


# Characters of an international account number by country; other countries' may have 15 to 34.
IBAN_LENGTHS = {country: n for n, countries in (
    (15, "NO"), (16, "BE"), (18, "DK FI FO GL NL"), (19, "MK SI"), (20, "AT BA EE KZ LT LU XK"),
    (21, "CH HR LI LV"), (22, "BG BH CR DE GB GE IE ME RS"), (23, "AE GI IL"), (24, "AD CZ ES MD PK RO SA SE SK"),
    (25, "PT"), (26, "IS TR"), (27, "FR GR IT MC SM"), (28, "AL AZ CY HU LB PL")) for country in countries.split()}


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """The length and remainder rules of international account numbers."""
    value = value.replace(" ", "")
    if not 15 <= len(value) <= 34 or len(value) != IBAN_LENGTHS.get(value[:2], len(value)):
        return False
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def iban_end(value: str) -> int:
    """Length of the longest valid account number that ``value`` begins with and that ends at a blank, or 0."""
    ends = [len(value), *(i for i in range(len(value) - 1, 0, -1) if value[i] == " ")]
    return next((end for end in ends if is_iban(value[:end])), 0)


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def _ips(text: str, at: int) -> tuple[list[tuple[int, int]], int]:
    """Addresses in a run of dotted numbers, four parts at a time, and the run's end."""
    run = DOTTED.match(text, at)
    parts, found = run.group().split("."), []
    for k in range(0, len(parts) - 3, 4):
        four = parts[k:k + 4]
        end = at + sum(map(len, four)) + 3
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
            found.append((at, end))
        at = end + 1
    return found, run.end()


def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, (sign, 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        for word in map(" ".join, product(*({w, w.upper(), w.capitalize()} for w in cue.split()))):
            automaton.add_word(word, ("cue", len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All spans of one text by start and kind; spans of one kind never overlap."""
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on

    def add(kind: str, start: int, end: int) -> None:
        spans.append((start, KINDS.index(kind), end))

    for last, (anchor, size) in automaton.iter(text):
        if anchor == "@":
            if found := _email(text, last, free["email"]):
                add("email", *found)
                free["email"] = found[1]
        elif anchor == "+":
            if last >= free["phone"] and (m := PHONE.match(text, last)):
                free["phone"] = m.end()
                if 10 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
                    add("phone", *m.span())
        elif anchor == "scheme":
            if last >= free["url"] and (m := ADDRESS.match(text, last + 1)):
                free["url"] = m.end()
                add("url", last + 1 - size, m.end())
        elif anchor == "cue":
            if last >= free["account"] and (m := ACCOUNT.match(text, last + 1)):
                end = m.start(1) + (len(m[1]) if m[1][0].isdigit() else iban_end(m[1]))
                free["account"] = end
                if end > m.start(1):
                    add("account", m.start(1), end)
        else:
            if last >= free["ip"]:
                found, free["ip"] = _ips(text, last)
                for bounds in found:
                    add("ip", *bounds)
            if last >= free["card"]:
                m = DIGITS.match(text, last)
                free["card"] = m.end()
                if m.end() - last >= 14:
                    digits = m.group().replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        add("card", *m.span())
    return sorted(spans)


def _span_arrays(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    automaton = anchors()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for column in columns:
        yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in
                         (find_spans(text, automaton) if text else ())] for text in column.to_pylist()],
                       pa.list_(kind))


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Documents with ``personal``: kind, start and end (exclusive, in code points) of each finding.

    Kinds are ``email``, ``ip``, ``card`` (14 to 19 digits with a right check digit), ``phone``
    (10 to 15 digits after a plus sign), ``account`` (an identity or account number after a word
    that announces one; international ones must pass their check) and ``url`` (an address that
    names a user). Null and empty texts have none. An input column ``personal`` is replaced.
    """
    spans = F.arrow_udf(_span_arrays, "array<struct<kind:string,start:int,end:int>>").asNondeterministic()
    rows = boxed(documents, personal=spans(F.col(text)))
    return unboxed(rows, documents.columns, {"personal": F.col("personal")})


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of every document: counts, all spans as text, and a hash of those of the base kinds."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def of_kind(*kinds):
        return F.filter("personal", lambda s: s.kind.isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(listed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
