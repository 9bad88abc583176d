"""Quality rules as a short-circuit cascade.

Every rule may reject a document, and one rejection is enough. The order of the rules therefore changes the
work, never the verdict: on a sample the cascade measures what each rule costs and how often it rejects, and
runs those with the most rejections per second first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.text import with_text_columns

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Words in a window whose return counts as repetition.
WINDOW = 5


class Measured:
    """A text and the counts that rules ask for, each made once, when first needed."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words that lie in a window of five found at least twice in the text, its first place included."""
        words = self.words
        windows = list(zip(*(words[at:] for at in range(WINDOW))))
        if len(set(windows)) == len(windows):
            return 0
        times, total, end = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                total += at + WINDOW - max(at, end)
                end = at + WINDOW
        return total


def too_short_or_repetitive(doc: Measured) -> bool:
    return len(doc.words) < 10 or 100 * doc.repeated_words > 20 * len(doc.words)


def mostly_symbols(doc: Measured) -> bool:
    return doc.symbols > 0.1 * len(doc.words)


def shouting(doc: Measured) -> bool:
    """More than half of the characters in words are capitals (A-Z)."""
    data = doc.text.encode()
    return 2 * (len(data) - len(data.translate(None, CAPITALS))) > doc.word_chars


def repeated_line_share(doc: Measured) -> bool:
    return doc.repeated_lines > 0.6 * len(doc.lines)


def stuttering(doc: Measured) -> bool:
    """More than a fifth of the words repeat the word before them."""
    return sum(map(bytes.__eq__, doc.words, doc.words[1:])) > 0.2 * len(doc.words)


def odd_word_length(doc: Measured) -> bool:
    return not 2 * len(doc.words) <= doc.word_chars <= 20 * len(doc.words)


Rule = Callable[[Measured], bool]
RULES: tuple[Rule, ...] = (too_short_or_repetitive, mostly_symbols, shouting, repeated_line_share, stuttering,
                           odd_word_length)


def rank_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000, text: str = "text") -> list[int]:
    """The places of the rules, those with the most rejections per second of work first.

    Every rule runs on every sampled text (at most ``sample_rows``); without any text the order stays as given.
    """
    def start():
        def compute(texts: list[str]) -> list[list]:
            tried = []
            for value in texts:
                measures = []
                for rule in rules:
                    doc, began = Measured(value), time.perf_counter()
                    measures.append((rule(doc), time.perf_counter() - began))
                tried.append(measures)
            return [[sum(row[at][1] for row in tried) if not row_at else 0.0 for row_at in range(len(texts))]
                    if kind else [int(row[at][0]) for row in tried] for at in range(len(rules)) for kind in (0, 1)]

        return compute

    names = {f"{what}{at}": kind for at in range(len(rules)) for what, kind in (("hits", "long"), ("cost", "double"))}
    rare = max(1, docs.count() // sample_rows)
    sample = docs.select(text).where(F.pmod(F.xxhash64(text), F.lit(rare)) == 0).limit(sample_rows)
    totals = with_text_columns(sample, names, start, text).agg(*(F.sum(name).alias(name) for name in names)).first()
    gain = [(totals[f"hits{at}"] or 0) / max(totals[f"cost{at}"] or 0, 1e-9) for at in range(len(rules))]
    return sorted(range(len(rules)), key=lambda at: -gain[at])


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, order: list[int] | None = None,
                  text: str = "text") -> DataFrame:
    """Append ``kept``: whether no rule rejects the document.

    Rules run in ``order`` (by default the one that a sample suggests) until one rejects. A null or empty text
    has no words and is rejected by the shipped rules; repeated rows get the same verdict each.
    """
    ranked = [rules[at] for at in (order or rank_rules(docs, rules, text=text))]

    def start():
        return lambda texts: [[not any(rule(doc) for rule in ranked) for doc in map(Measured, texts)]]

    return with_text_columns(docs, {"kept": "boolean"}, start, text)


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, order: list[int] | None = None,
                    text: str = "text") -> DataFrame:
    """Append the counts behind the rules, the base rule's verdict and the cascade's.

    New columns: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words``, ``base_failed`` and ``kept``. The counts of a null or empty text are
    0. Columns of these names are replaced.
    """
    ranked = [rules[at] for at in (order or rank_rules(docs, rules, text=text))]

    def start():
        def compute(texts: list[str]) -> list[list]:
            rows = []
            for doc in map(Measured, texts):
                failed = too_short_or_repetitive(doc)
                rows.append((len(doc.words), doc.word_chars, doc.symbols, doc.repeated_lines, doc.repeated_words, failed,
                             not failed and not any(rule(doc) for rule in ranked)))
            return list(map(list, zip(*rows)))

        return compute

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return with_text_columns(docs, {**dict.fromkeys(counts, "long"), "base_failed": "boolean", "kept": "boolean"}, start, text)
