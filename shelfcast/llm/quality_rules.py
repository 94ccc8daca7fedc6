"""Quality rules in a cascade: a text meets the rules that reject most for their cost first, and no more after one rejects it."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import packed, unpacked

SAMPLE = 2_000
"""Texts, about, on which cost and rejections of the rules are estimated."""
WHITE = " \t\n\v\f\r"


class Text:
    """Figures of a text; each is worked out when it is first asked for, then kept."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()  # on ASCII white space only

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, "#*$%&|<>"))

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of three words that the text holds twice or more."""
        windows = Counter(zip(self.words, self.words[1:], self.words[2:]))
        if len(windows) == max(0, self.n_words - 2):
            return 0
        covered, end = 0, 0
        for at, window in enumerate(zip(self.words, self.words[1:], self.words[2:])):
            if windows[window] > 1:
                covered += at + 3 - max(at, end)
                end = at + 3
        return covered

    @cached_property
    def n_lettered_words(self) -> int:
        return sum(any(map(str.isalpha, word)) for word in self.text.split())

    @cached_property
    def n_capital_words(self) -> int:
        return sum(len(word) > 1 and word.isupper() for word in self.text.split())


Rule = Callable[[Text], bool]

RULES: dict[str, Rule] = {
    "few words": lambda t: t.n_words < 50,
    "repeated passages": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "odd word length": lambda t: not 3 * t.n_words <= t.word_chars <= 12 * t.n_words,
    "many symbols": lambda t: 5 * t.n_symbols > t.n_words,
    "repeated lines": lambda t: 10 * t.n_dup_lines > 3 * len(t.lines),
    "few letters": lambda t: 10 * t.n_lettered_words < 7 * t.n_words,
    "mostly capitals": lambda t: 2 * t.n_capital_words > t.n_words,
    "cut-off lines": lambda t: 10 * sum(x.rstrip().endswith((b"...", "…".encode())) for x in t.lines) > 3 * len(t.lines),
    "mostly bullets": lambda t: 10 * sum(x.lstrip().startswith((b"- ", b"* ", "•".encode())) for x in t.lines) > 9 * len(t.lines),
}
"""Each rule is true for a text it rejects; limits follow the filters published for large web corpora."""


def measured(texts: Iterable[str | None], rules: dict[str, Rule], figures: tuple[str, ...] = ()) -> pd.DataFrame:
    """Seconds spent and texts rejected by each rule on its own, once ``figures`` are known."""
    seconds, rejected, tried = Counter(), Counter(), 0
    for tried, text in enumerate(texts, 1):
        for name, rule in rules.items():
            fresh = Text(text)
            for figure in figures:
                getattr(fresh, figure)
            start = time.perf_counter()
            rejected[name] += bool(rule(fresh))
            seconds[name] += time.perf_counter() - start
    return pd.DataFrame({"rule": list(rules), "seconds": [float(seconds[r]) for r in rules],
                         "rejected": [rejected[r] for r in rules], "tried": tried})


def cascade_order(estimates: pd.DataFrame) -> list[str]:
    """Rules by rejections per second, most first; of those that reject nothing, the cheapest first."""
    worth = estimates.assign(rate=estimates.rejected / estimates.seconds.clip(lower=1e-9))
    return worth.sort_values(["rate", "seconds", "rule"], ascending=[False, True, True]).rule.tolist()


def rejected(text: Text, rules: Iterable[Rule]) -> bool:
    """Whether any rule rejects the text; rules after the first that does are not run."""
    return any(rule(text) for rule in rules)


def plan_cascade(docs: DataFrame, rules: dict[str, Rule] = RULES, figures: tuple[str, ...] = (),
                 sample: int = SAMPLE) -> list[str]:
    """The order of the rules that a random sample of about ``sample`` texts suggests.

    Each task measures its part of the sample, and only sums leave it. The
    order decides how much work is saved, never which texts are kept.
    """
    share = min(1.0, sample / max(1, docs.count()))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield measured(batch["text"], rules, figures)

    parts = docs.select("text").sample(share, 7).mapInPandas(measure, "rule string, seconds double, rejected long, tried long")
    found = {row.rule: row for row in parts.groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return cascade_order(pd.DataFrame({
        "rule": list(rules), "seconds": [found[r].seconds if r in found else 0.0 for r in rules],
        "rejected": [found[r].rejected if r in found else 0 for r in rules]}))


def judge(docs: DataFrame, rules: dict[str, Rule] = RULES, figures: tuple[str, ...] = (), sample: int = SAMPLE) -> DataFrame:
    """Add ``kept`` (no rule rejects the text) and the ``figures`` asked for, which are properties of ``Text``.

    A null text counts as empty; texts of any length are judged whole; repeated
    rows are judged alike; an empty table gives an empty result. Other columns
    stay, but for the added ones.
    """
    ordered = [rules[name] for name in plan_cascade(docs, rules, figures, sample)]
    added = (*figures, "kept")

    @F.pandas_udf(", ".join([*(f"{figure} long" for figure in figures), "kept boolean"]))
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in map(Text, batch):
                rows.append((*(getattr(text, figure) for figure in figures), not rejected(text, ordered)))
            yield pd.DataFrame(rows, columns=list(added))

    # one call a row, however many of its values are used
    found = docs.select(packed(docs, *added), judged.asNondeterministic()(F.col("text")).alias("judged"))
    return found.select(*unpacked(docs, *added), *(F.col("judged").getField(c).alias(c) for c in added))
