"""Rule-based quality filtering as a short-circuit cascade.

Each rule rejects one kind of junk. What a rule costs and how much it rejects
differs widely, so both are measured on a sample of the documents first. The
rules then run in order of rejections per second, and a document leaves the
cascade at its first rejection. The order changes the time, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.tables import WORD_PATTERN, read_table

WORDS = re.compile(WORD_PATTERN)
SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Documents measured to order the rules. The sample has no part in any verdict.
SAMPLE_DOCS = 2000


def words_in_repeated_windows(words: list[str], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words (a power of two) found at least twice."""
    ids: dict[str, int] = {}
    codes = np.array([ids.setdefault(w, len(ids)) for w in words], dtype=np.int64)
    span = 1
    while span < width and len(codes) > span:
        # Windows of twice the span: pairs of neighbouring windows, numbered anew without gaps.
        codes = np.unique(codes[:-span] * (len(words) + 1) + codes[span:], return_inverse=True)[1]
        span *= 2
    if span < width or not len(codes):
        return 0
    repeated = np.bincount(codes)[codes] > 1
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    covered[:len(codes)] += repeated
    covered[width:width + len(codes)] -= repeated
    return int((np.cumsum(covered[:-1]) > 0).sum())


class Measures:
    """Counts of one text; each is worked out when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[str]:
        return WORDS.findall(self.text)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def symbols(self) -> int:
        return len(SYMBOLS.findall(self.text))

    @cached_property
    def lines(self) -> list[str]:
        return [x for x in self.text.split("\n") if WORDS.search(x)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def duplicate_line_chars(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def repeated_words(self) -> int:
        return words_in_repeated_windows(self.words)


def base_failed(m: Measures) -> bool:
    """Too short, or too much of it said twice."""
    return len(m.words) < FEWEST_WORDS or 100 * m.repeated_words > MOST_REPEATED_PERCENT * len(m.words)


# A rule is true for a text that it rejects. Thresholds are shares of the words, lines or characters.
RULES: dict[str, Callable[[Measures], bool]] = {
    "too_short": lambda m: len(m.words) < FEWEST_WORDS,
    "repeated_windows": lambda m: 100 * m.repeated_words > MOST_REPEATED_PERCENT * len(m.words),
    "symbols": lambda m: m.symbols > 0.1 * len(m.words),
    "word_length": lambda m: not 2.5 * len(m.words) <= m.word_chars <= 15 * len(m.words),
    "duplicate_lines": lambda m: m.duplicate_line_chars > 0.3 * len(m.text),
    "capitals": lambda m: sum(w.isupper() and len(w) > 1 for w in m.words) > 0.4 * len(m.words),
    "no_letters": lambda m: sum(any(map(str.isalpha, w)) for w in m.words) < 0.7 * len(m.words),
    "exclamations": lambda m: m.text.count("!") > 0.3 * len(m.words),
    "few_distinct_words": lambda m: 5 * len(set(m.words)) < min(len(m.words), 500),
    "cut_lines": lambda m: sum(x.rstrip().endswith(("...", "…")) for x in m.lines) > 0.3 * len(m.lines),
    "bullets": lambda m: sum(x.lstrip()[:1] in "-*•" for x in m.lines) > 0.9 * len(m.lines),
}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Measures], bool]] = RULES, sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """Rule names by rejections per second on about ``sample_docs`` documents, the best first.

    A rule's time includes the measures that it needs, as if it ran alone.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rule in rules.items():
                began = time.perf_counter()
                rejected = sum(rule(Measures(text)) for text in batch["text"])
                yield pd.DataFrame({"rule": [name], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    share = min(1.0, sample_docs / max(1, docs.count()))
    measured = docs.select("text").sample(share, seed=1).mapInPandas(measure, "rule string, rejected long, seconds double")
    gain = {r.rule: r.gain for r in measured.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect()}
    return sorted(rules, key=lambda name: (-gain.get(name, 0.0), name))


def apply_rules(docs: DataFrame, rules: dict[str, Callable[[Measures], bool]] = RULES, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Counts and verdict for each row: (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept).

    A null text counts as empty: all counts are 0 and it is rejected as too short. Repeated rows are judged
    alike and all stay. Only ``doc_id`` and ``text`` are read, so further columns do not matter.
    """
    docs = docs.select("doc_id", "text")
    cascade = [rules[name] for name in order_rules(docs, rules, sample_docs)]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                m = Measures(text)
                failed = base_failed(m)
                rows.append((len(m.words), m.word_chars, m.symbols, m.duplicate_lines, m.repeated_words, failed,
                             not failed and not any(rule(m) for rule in cascade)))
            out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                              "base_failed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.mapInPandas(judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                   "n_repeat_words long, base_failed boolean, kept boolean")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by the quality rules, with the counts behind the verdict."""
    return apply_rules(read_table(spark, folder, "documents"))
