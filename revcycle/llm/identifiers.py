"""Personal identifiers in text, disguised ones included, with their places.

Plain e-mail addresses, IPv4 addresses, payment card numbers and phone numbers
are found in the text as it is. Disguised ones are found in a normalised copy:
transducers rewrite look-alike characters, spelled digits and "(at)"/"dot"
disguises, and keep for every rewritten character the source characters it
came from. An identifier found in the copy is mapped back to its source span.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.text import blocks, texts_by_id

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGIT = re.compile("[0-9]")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαορνκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhlABEKMHOPCTXIJSaopvkABEZHIKMNOPTYX"))
INVISIBLE = "­​‌‍⁠﻿"
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = r"(?:zero|oh|one|two|three|four|five|six|seven|eight|nine)"

ODD_CHARACTER = re.compile(f"[{INVISIBLE}Ͱ-￿\U00010000-\U0010ffff]")
#: Two spelled digits in a row, or one beside a written one.
DIGIT_WORDS = re.compile(rf"\b{_DIGIT}[ ,.-]{{1,2}}(?:{_DIGIT}\b|[0-9])|[0-9][ ,.-]{{1,2}}{_DIGIT}\b", re.I)
SPELLED_DIGIT = re.compile(rf"\bplus(?=[ -]{{1,2}}(?:{_DIGIT}\b|[0-9]))|\b{_DIGIT}\b", re.I)
#: A part of an IP address, written or spelled digit by digit, and what stands between two parts.
IP_PART = re.compile(rf"\b(?:[0-9]++|{_DIGIT}(?:[ -]{{1,2}}{_DIGIT}\b)*+)\b", re.I)
IP_DOT = re.compile(r"\.| dot | ?[(\[{<] ?dot ?[)\]}>] ?", re.I)
MARKED = re.compile(r" ?(?:\( ?(at|dot) ?\)|\[ ?(at|dot) ?\]|\{ ?(at|dot) ?\}|< ?(at|dot) ?>) ?", re.I)
#: "name at host dot org": the word "at" counts only where the word "dot" follows.
WORDED = re.compile(r"(?<=[A-Za-z0-9]) at (?=[A-Za-z0-9-]+(?: dot |\.[A-Za-z0-9-]+ dot )[A-Za-z0-9-])|(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9])", re.I)

#: A disguised address has one of these, a run of spelled digits one of those.
MARK_HINTS = ("dot", "at)", "at]", "at}", "at>", "at )", "at ]", "at }", "at >")
DIGIT_HINTS = tuple(a + word + b for word in SPELLED for a, b in ((" ", " "), (" ", ","), (" ", "."), (" ", "-"), ("-", "-")))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", at + 1)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind and then start. For each kind the
    leftmost matches that do not overlap; a match that fails its check (octets
    up to 255, Luhn, number of digits) is dropped and not tried again shorter."""
    found = [("email", s, e) for s, e in _emails(text)]
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m.groups())]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


class Rewritten:
    """A text after some rewriting. Only the rewritten places are remembered, one list
    for each pass, so that spans can be mapped back to the source pass by pass."""

    def __init__(self, text: str):
        self.text = text
        self.passes: list[tuple[list[int], list[int], list[tuple[int, int]]]] = []

    def replace(self, pattern: re.Pattern, by) -> None:
        """Replace each match by the text ``by(match)`` (None: leave it)."""
        self.put((*m.span(), to) for m in pattern.finditer(self.text) if (to := by(m)) is not None)

    def put(self, places: Iterable[tuple[int, int, str]]) -> None:
        """Replace spans, given in order and with their new text."""
        parts, starts, ends, spans, done, length = [], [], [], [], 0, 0
        for start, end, to in places:
            parts += [self.text[done: start], to]
            length += start - done + len(to)
            starts.append(length - len(to))
            ends.append(length)
            spans.append((start, end))
            done = end
        if spans:
            self.text = "".join(parts) + self.text[done:]
            self.passes.append((starts, ends, spans))

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Where a span of the text comes from, and whether anything in it was rewritten."""
        touched = False
        for starts, ends, spans in reversed(self.passes):
            first, last = bisect_right(ends, start), bisect_left(starts, end) - 1
            # the first place that ends after the start, and the last that starts before the end
            touched |= first <= last
            inside = first < len(starts) and starts[first] < start
            low = spans[first][0] if inside or first < len(starts) and starts[first] == start and first <= last else start + (spans[first - 1][1] - ends[first - 1] if first else 0)
            high = spans[last][1] if last >= 0 and ends[last] >= end else end + (spans[last][1] - ends[last] if last >= 0 else 0)
            start, end = low, high
        return start, end, touched


def _plain_character(m: re.Match) -> str | None:
    c = m.group()
    if c in INVISIBLE:
        return ""
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    digit = unicodedata.digit(c, None)
    plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", c)
    return plain if plain.isascii() else None


def _mark(m: re.Match) -> str:
    return "@" if "at" in m.group().lower() else "."


def spelled_ips(text: str) -> Iterator[tuple[int, int, str]]:
    """IP addresses with spelled digits, and how they read in digits alone, without the
    spaces that other numbers may keep. Every run of digits is read once; four that
    only a dot separates are an address."""
    chain: list[re.Match] = []
    for part in IP_PART.finditer(text):
        if chain and not IP_DOT.fullmatch(text, chain[-1].end(), part.start()):
            chain = []
        chain.append(part)
        if len(chain) == 4:
            digits = [re.sub("[ -]", "", SPELLED_DIGIT.sub(lambda d: SPELLED[d.group().lower()], p.group())) for p in chain]
            if any(not p.group().isdigit() for p in chain) and all(len(d.lstrip("0")) <= 3 and int(d[-4:]) <= 255 for d in digits):
                yield chain[0].start(), part.end(), ".".join(digits)
            chain = []


def may_be_disguised(text: str) -> bool:
    """Whether the text has anything to rewrite; plain substring searches answer this for most texts."""
    try:
        text.encode("latin-1")
        odd = "\xad" in text
    except UnicodeEncodeError:
        odd = ODD_CHARACTER.search(text)
    lower = text.lower()
    return bool(odd or any(x in lower for x in MARK_HINTS) or any(x in lower for x in DIGIT_HINTS) and DIGIT_WORDS.search(text))


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only after rewriting, as spans of the source text."""
    if not may_be_disguised(text):
        return []
    copy = Rewritten(text)
    copy.replace(ODD_CHARACTER, _plain_character)
    copy.put(list(spelled_ips(copy.text)))
    if DIGIT_WORDS.search(copy.text):
        copy.replace(SPELLED_DIGIT, lambda m: SPELLED.get(m.group().lower(), "+"))
        copy.replace(re.compile(r"(?<=\+)[ -]{1,2}(?=[0-9])"), lambda m: "")
    copy.replace(MARKED, _mark)
    copy.replace(WORDED, _mark)
    found = ((kind, *copy.source(s, e)) for kind, s, e in plain_spans(copy.text))
    return [(kind, s, e) for kind, s, e, rewritten in found if rewritten]


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans: the plain ones and each disguised one that
    does not lie within a plain span of its kind."""
    text = text or ""
    plain = plain_spans(text)
    disguised = disguised_spans(text)
    if not disguised:
        return plain, plain
    by_kind = {kind: [(s, e) for k, s, e in plain if k == kind] or [(0, 0)] for kind in KINDS}
    around = [(by_kind[k][max(bisect_right(by_kind[k], (s, len(text))) - 1, 0)]) for k, s, _ in disguised]
    more = [x for x, (s, e) in zip(disguised, around) if not s <= x[1] <= x[2] <= e]
    return plain, sorted({*plain, *more}, key=lambda x: (KINDS.index(x[0]), x[1], x[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_identifiers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``plain`` (identifiers written
    plainly) and ``spans`` (disguised ones as well), each as
    ``kind:start:end`` by kind (email, ip, card, phone) and start, joined by
    commas; offsets count code points and ends are exclusive.

    A null or empty text has no spans. Ids may be null or repeated; rows are
    handled one by one, whatever their length. Other columns are ignored."""
    texts = texts_by_id(docs, id_column, text_column)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def scan(batches):
        for batch in blocks(batches):
            found = [find_spans(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([written(p) for p, _ in found], pa.string()), pa.array([written(a) for _, a in found], pa.string())], ["doc_id", "plain", "spans"])

    return texts.mapInArrow(scan, f"doc_id {id_type}, plain string, spans string")


def identifiers_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document the number of plain identifiers of each kind, a digest of their places, and all places, disguised ones included."""
    found = find_identifiers(spark.read.parquet(f"{source_dir}/documents.parquet"))
    counts = [F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")
