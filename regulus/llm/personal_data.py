"""Find personal data by its anchors.

An Aho-Corasick automaton finds the few characters that every finding must
hold: an at-sign, a plus before a digit, a digit after a point, a digit beside
another one, a URL scheme, an IBAN cue.  From each anchor a small parser reads
to the left and right, and a validator decides.  Text without anchors is never
looked at again.

Kinds, in the order in which spans of equal start are listed: ``email``,
``ip``, ``card`` (14 to 19 digits with a valid check digit), ``phone``,
``iban`` (valid check digits) and ``login`` (a name and password in a URL).

Defined cases: a null text counts as empty; texts without findings get zero
counts, an empty span list and the digest of the empty string.  Rows are
independent of each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "login")

#: Anchor -> the parser it calls.
DIGITS = "0123456789"
ANCHORS = ({"@": "email", "://": "login", "IBAN": "iban", "iban": "iban"}
           | {f"+{d}": "phone" for d in DIGITS} | {f".{d}": "ip" for d in DIGITS}
           | {f"{a}{b}": "card" for a in DIGITS for b in DIGITS}
           | {f"{d}{s}": "spaced" for d in DIGITS for s in " -"})

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?:IBAN|iban)[: ]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
LOGIN = re.compile(r"://([^\s/?#:@]+:[^\s/?#@]+)@")

#: Characters of an account number, blanks aside, by the country code that it begins with.
IBAN_LENGTHS = {code: int(entry[:2]) for entry in (
    "15 NO", "16 BE", "18 DK FI FK FO GL NL SD", "19 MK SI", "20 AT BA EE KZ LT LU MN XK", "21 CH HR LI LV",
    "22 BG BH CR DE GB GE IE ME RS VA", "23 AE GI IL IQ OM SO TL", "24 AD CZ ES MD PK RO SA SE SK TN VG",
    "25 AO CV GW LY MZ PT ST", "26 DZ IR IS TR", "27 BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    "28 AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", "29 BR EG PS QA UA", "30 JO KW MU YE",
    "31 MT SC", "32 LC", "33 RU") for code in entry[3:].split()}


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, parser in ANCHORS.items():
        automaton.add_word(anchor, (parser, len(anchor)))
    automaton.make_automaton()
    return automaton


def check_digit_holds(digits: str) -> bool:
    """Luhn check of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban_holds(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_in(text: str) -> str:
    """The account number that ``text`` begins with: as long as its country fixes, or all of ``text`` if no length is known."""
    size = IBAN_LENGTHS.get(text[:2])
    ends = [i for i, c in enumerate(text, 1) if c != " "]
    return text[:ends[size - 1]] if size and size <= len(ends) else text


def findings(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every finding, in order.

    Findings of one kind never overlap: what a parser has read, valid or not,
    is not read by it again.
    """
    found = []
    read = dict.fromkeys(KINDS, 0)  # up to where each parser has read
    for last, (parser, size) in automaton.iter(text):
        at = last - size + 1
        if parser == "card" or parser == "spaced":
            if at >= read["card"] and (m := NUMBER.match(text, at)):
                read["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "") if m.end() - at < 40 else ""
                if 14 <= len(digits) <= 19 and check_digit_holds(digits):
                    found.append((at, 2, m.end()))
        elif parser == "email":
            if m := DOMAIN.match(text, at):
                start = at
                while start > read["email"] and text[start - 1] in LOCAL:
                    start -= 1
                if start < at:
                    read["email"] = m.end()
                    found.append((start, 0, m.end()))
        elif parser == "ip":
            start = at
            while start > read["ip"] and text[start - 1] in DIGITS:
                start -= 1
            if start < at and (m := ADDRESS.match(text, start)):
                read["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                    found.append((start, 1, m.end()))
        elif parser == "phone":
            if at >= read["phone"] and (m := PHONE.match(text, at)):
                read["phone"] = m.end()
                if 10 <= sum(c in DIGITS for c in m[0]) <= 15:
                    found.append((at, 3, m.end()))
        elif parser == "iban":
            if (m := IBAN.match(text, at)) and iban_holds(account := account_in(m[1])):
                found.append((m.start(1), 4, m.start(1) + len(account)))
        elif m := LOGIN.match(text, at):
            found.append((m.start(1), 5, m.end(1)))
    return sorted(found)


def find_personal_data(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return the id column and ``findings`` (array of kind, start, end) of every text.

    Offsets count characters; the end is exclusive.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            found = [[(KINDS[k], a, b) for a, k, b in findings(text.as_py() or "", automaton)] for text in batch["text"]]
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, pa.list_(span))], ["id", "findings"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(scan, f"id {kind}, findings array<struct<kind:string,start:bigint,end:bigint>>")
            .withColumnRenamed("id", id_column))
