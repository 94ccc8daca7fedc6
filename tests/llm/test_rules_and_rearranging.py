"""Quality rules and fill-in-the-middle texts against plain versions, on small made-up texts."""

import hashlib
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import fill_in_middle, quality_rules, queries

TEXTS = [None, "", " \n\t ", "a b c a b c a b c", "plain words " * 40, "<P> held", "É́cole é ß. ŒUVRE\n数字 😀 don't", "x" * 70_000,
         "x" * 70_000, "one two\none two\n\n \nthree four", "##@ |a| <b> $5%", "ab\x1ccd\vef\fgh"]
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _prose(n=40):
    rng = random.Random(5)
    letters = "abcdefgh éß数😀.,\n"
    return [" ".join("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(rng.randint(1, 200))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    # added columns of the same names belong to the caller's table and are replaced
    rows = list(enumerate([*TEXTS, *_prose()]))
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"kept": F.lit("mine"), "output": F.lit(1), "row": F.lit("also mine")})


def _figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_figures_and_verdict_equal_a_plain_count(spark, docs):
    rows = quality_rules.judge(docs, figures=FIGURES).collect()
    assert len(rows) == len(TEXTS) + 40
    for row in rows:
        assert tuple(row[f] for f in FIGURES) == _figures(row.text)
        assert row.kept == (not any(rule(quality_rules.Text(row.text)) for rule in quality_rules.RULES.values()))
        assert row["row"] == "also mine"
    assert quality_rules.judge(docs.limit(0)).collect() == []


def test_rules_run_by_rejections_for_their_cost_and_stop_early():
    estimates = pd.DataFrame({"rule": ["dear", "idle", "cheap", "late"], "seconds": [9.0, 0.1, 1.0, 2.0], "rejected": [90, 0, 50, 1]})
    assert quality_rules.cascade_order(estimates) == ["cheap", "dear", "late", "idle"]
    run = []
    rules = [lambda t, n=n: run.append(n) or n == 1 for n in range(4)]
    assert quality_rules.rejected(quality_rules.Text("any"), rules) and run == [0, 1]


def test_slow_rule_that_rejects_little_comes_last(spark):
    def slow(text):
        return sum(range(20_000)) < 0
    docs = spark.createDataFrame([(("word " * (i % 100)),) for i in range(200)], "text string")
    order = quality_rules.plan_cascade(docs, {"slow": slow, "few words": quality_rules.RULES["few words"]})
    assert order == ["few words", "slow"]


def test_rules_keep_good_labelled_documents_and_drop_bad_ones(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = queries.quality_rule_report(spark, sf001).join(labels, "doc_id").where("not base_failed")
    kept = {r.quality: r.share for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.5
    assert queries.quality_rule_report(spark, sf001).count() == docs.count()


def _arranged(doc_id, text):
    """Units by pattern over characters, then plain slices."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version_and_come_back(spark, docs):
    found = fill_in_middle.fill_in_middle(docs)
    rows = found.withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) + 40 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        expected = _arranged(row.doc_id, row.text or "")
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert row.again == (row.text or "") and row["row"] == "also mine"


def test_cuts_at_any_character(spark, docs):
    found = fill_in_middle.fill_in_middle(docs.withColumn("doc_id", F.lit(None).cast("long")), seed=3, whole=0, by_character=True)
    for row in found.withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect():
        assert row.n_units == len(row.text or "") and row.again == (row.text or "")
        if row.form == "psm":
            a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
            assert row.output == f"<P>{row.text[:a]}<S>{row.text[b:]}<M>{row.text[a:b]}"
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_report_columns(spark, sf0001):
    report = queries.fill_in_middle_report(spark, sf0001)
    assert report.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in report.collect():
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        assert row.output_sha256 == hashlib.sha256(_arranged(row.doc_id, texts[row.doc_id])[4].encode()).hexdigest()
