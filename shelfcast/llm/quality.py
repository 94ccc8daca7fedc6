"""Text quality as a sparse set of readable rules over text statistics.

Shallow trees propose rules: each path from a root is a conjunction of
conditions on the statistics. A lasso-penalised logistic regression gives most
of them weight zero, and the rest become one Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored

SAMPLE = 20_000
"""Labelled texts that the rules are learned from, at most (about)."""

Condition = tuple[str, bool, float]
"""Statistic, whether it is at most the threshold (else above it), threshold."""


def statistics(text: Column) -> dict[str, Column]:
    """Shares and means that do not depend on the language or length of a text."""
    text = F.coalesce(text, F.lit(""))
    size, words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.regexp_count(text, F.lit(r"\S++")), F.lit(1))
    per = lambda pattern, total: F.regexp_count(text, F.lit(pattern)) / total
    return {
        "upper": per(r"\p{Lu}", size),
        "symbols": per(r"[^\p{L}\p{N}\s.,;:!?'\"()-]", size),
        "marks": per(r"[!?]", words),
        "stops": per(r"[.,]", words),
        "digits": per(r"[0-9]", size),
        "word_length": size / words,
        "lines": per(r"\n", words),
        "distinct": F.size(F.array_distinct(F.split(text, r"\s+"))) / words,
        "words": F.log1p(words),
    }


def _rules(model) -> list[tuple[Condition, ...]]:
    """Every path of the model's trees, root excepted, once."""
    names, found = list(statistics(F.lit(""))), {}

    def walk(node, path: tuple[Condition, ...]) -> None:
        if path:
            found[tuple(sorted(path))] = None
        if node.getClass().getSimpleName() == "InternalNode":
            name, threshold = names[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), (*path, (name, True, threshold)))
            walk(node.rightChild(), (*path, (name, False, threshold)))

    for tree in model.trees:
        walk(tree._java_obj.rootNode(), ())
    return list(found)


def _holds(rule: tuple[Condition, ...], values: dict[str, Column]) -> Column:
    tests = [values[name] <= limit if below else values[name] > limit for name, below, limit in rule]
    whole = tests[0]
    for test in tests[1:]:
        whole = whole & test
    return whole.cast("double")


@dataclass(frozen=True)
class RuleSet:
    """Weighted rules; the sum of those that hold, through the logistic function, is the score."""

    base: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, values: dict[str, Column]) -> Column:
        total = F.lit(self.base)
        for rule, weight in self.rules:
            total = total + F.lit(weight) * _holds(rule, values)
        return 1 / (1 + F.exp(-total))


def learn(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleSet:
    """Rules from (text, label) rows with label 0 or 1; where none tells them apart, the score is the share of label 1."""
    rows = stored(labelled.select(F.array(*statistics(F.col("text")).values()).alias("values"),
                                  F.col("label").cast("double").alias("label")), "quality-sample")
    count, ones = rows.agg(F.count("*"), F.sum("label")).first()
    if not count or ones in (0, count):
        return RuleSet(0.0 if not count else 30.0 if ones else -30.0, ())
    grown = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="features").fit(
        rows.select(array_to_vector("values").alias("features"), "label"))
    rules = _rules(grown)
    if not rules:
        return RuleSet(math.log(ones / (count - ones)), ())
    values = {name: F.col("values")[i] for i, name in enumerate(statistics(F.lit("")))}
    held = stored(rows.select(array_to_vector(F.array(*(_holds(r, values) for r in rules))).alias("features"), "label"),
                  "quality-rules")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    weighted = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
    return RuleSet(float(lasso.intercept), weighted)


def with_quality(docs: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``score``, the chance that a text is good; only the text takes part.

    A null text counts as empty; every text has a score. Repeated rows are
    treated alike; other columns stay, but for the added one; an empty table
    gives an empty result.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    measured = docs.select(*kept, F.struct(*(v.alias(k) for k, v in statistics(F.col("text")).items())).alias("_measured"))
    return measured.select(*kept, rules.score({k: F.col(f"_measured.{k}") for k in statistics(F.lit(""))}).alias("score"))
