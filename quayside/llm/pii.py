"""Personal data by anchor expansion.

One pass of an Aho-Corasick automaton finds the places where personal data can be: at-signs, schemes, plus
signs, digits and words that announce an identifier. From each anchor a local parser reads outwards, decides
where the item begins and ends, and checks it. Text without anchors is passed over once and never parsed.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from quayside.llm.text import with_text_columns

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "url", "credential", "iban")
#: Words before a separator and a value that names a person's account or opens it.
CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "access_key", "account", "user_id")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DECIMAL = frozenset("0123456789")
DIGITS = re.compile(r"[0-9]+")
QUAD = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
GROUPED = re.compile(r"[0-9]([\x20-]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LINK = re.compile(r"://[A-Za-z0-9][^\s\"'<>]*[A-Za-z0-9/]")
ASSIGNED = re.compile(r"\s{0,3}[=:]\s{0,3}[\"']?")
VALUE = re.compile(r"[^\s\"',;]{6,}")
UNTIL_DIGIT = re.compile(r"[^\s\"'0-9]*")
ACCOUNT = re.compile(r"[:\s]{1,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{2,4}){3,8})(?![A-Za-z0-9])")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, every second one from the right counting double."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_iban(code: str) -> bool:
    moved = code.replace(" ", "")
    return 15 <= len(moved) <= 34 and int("".join(str(int(x, 36)) for x in moved[4:] + moved[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for sign, kind in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("IBAN", "iban")):
        automaton.add_word(sign, (kind, len(sign)))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All personal data of a text as (kind, start, end) in code points, by kind and place.

    Items of one kind never overlap: the leftmost is taken, and what was read for an item that then fails its
    check is not read again.
    """
    done = dict.fromkeys(KINDS, 0)
    spans: list[tuple[str, int, int]] = []
    sought, digit = len(text), 0

    def digit_follows(at: int) -> bool:
        """Whether a digit comes before white space or a quote; what an earlier search has read is not read again."""
        nonlocal sought, digit
        if not sought <= at <= digit:
            sought, digit = at, UNTIL_DIGIT.match(text, at).end()
        return text[digit:digit + 1] in DECIMAL

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (anchor, length) in anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done["ip"]:
                if found := QUAD.match(text, at):
                    take("ip", at, found.end(), all(len(part) < 4 and int(part or 0) < 256 for part in (x.lstrip("0") for x in found[0].split("."))))
                else:
                    done["ip"] = DIGITS.match(text, at).end()
            if at >= done["card"] and (found := GROUPED.match(text, at)):
                digits = re.sub("[^0-9]", "", found[0])
                take("card", at, found.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at)):
                take("email", start, found.end())
        elif anchor == "plus":
            if at >= done["phone"] and (found := DIALLED.match(text, at)):
                take("phone", at, found.end(), 8 <= sum(map(found[0].count, "0123456789")) <= 15)
        elif anchor == "scheme":
            start = at
            while start > done["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (found := LINK.match(text, at)):
                take("url", start, found.end())
        elif anchor == "cue":
            if at >= done["credential"] and (sign := ASSIGNED.match(text, last + 1)) and digit_follows(sign.end()):
                if found := VALUE.match(text, sign.end()):
                    take("credential", *found.span())
        elif at >= done["iban"] and (found := ACCOUNT.match(text, last + 1)):
            take("iban", *found.span(1), passes_iban(found[1]))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every item replaced by its kind in brackets; of overlapping items the first names both."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= end:
            out += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``spans`` (kind, start, end in code points, end exclusive) and ``redacted``, the text without them.

    A null or empty text has no spans and an empty redacted text; repeated rows are treated alike; columns of
    these names are replaced. No row moves between tasks.
    """
    def start():
        def compute(texts: list[str]) -> list[list]:
            spans = list(map(find_spans, texts))
            return [spans, list(map(redact, texts, spans))]

        return compute

    return with_text_columns(docs, {"spans": "array<struct<kind:string,start:long,end:long>>", "redacted": "string"},
                             start, text)
