"""Language, quality, tokens, packing, near copies and benchmark leaks on small made-up texts."""

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, languages, near_duplicates, packing, quality, token_counts
from shelfcast.llm.components import components

ODD = [None, "", " \n\t ", "?! 3² ½ ①", "One", "it's <|endoftext|> <s> don't", "É́cole é ß. ŒUVRE 数字 😀", "word " * 9_000, "same text", "same text"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i != 3 else None, t) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("mine"))


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_gradients_equal_differences():
    net, rng = languages.untrained(("a", "b", "c"), kind="f8"), np.random.default_rng(1)
    steps, answers = rng.integers(60, 64, (5, 4)), np.array([0, 1, 2, 1])
    _, slopes = languages.gradients(net, steps, answers)
    for weight, slope in zip(languages.weights(net), slopes):
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            at = (*at[:-1], int(steps[0, 0])) if weight.shape[-1] == 256 else at
            was, sides = weight[at], []
            for change in (1e-5, -1e-5):
                weight[at] = was + change
                sides.append(languages.gradients(net, steps, answers)[0])
            weight[at] = was
            assert slope[at] == pytest.approx((sides[0] - sides[1]) / 2e-5, abs=1e-6)


def test_reading_equals_training_probabilities():
    net, steps = languages.untrained(("a", "b", "c")), np.random.default_rng(2).integers(0, 256, (9, 5))
    assert np.allclose(languages.position_shares(net, steps), languages.label_positions(net, steps)[0], atol=1e-6)


def test_languages_of_held_out_texts(spark, odd_docs):
    rng = random.Random(3)
    words = {"xx": ["thon", "ering", "ther", "and"], "yy": ["schen", "ung", "über", "der"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(300) for lang in words]
    docs = spark.createDataFrame(rows, "key long, text string, lang string")
    known = languages.with_language(docs.where("key >= 200"), docs.where("key < 200"))
    assert known.where("lang = lang_pred").count() >= 0.98 * known.count()
    found = languages.with_language(odd_docs, docs.where("key < 200")).collect()
    assert len(found) == len(ODD)
    for row in found:
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or "")) and 0 <= row.score <= 1


def test_quality_rules_on_held_out_texts(spark, odd_docs):
    rows = [(i, f"A quiet line of plain words, number {i}." if i % 3 else f"BUY!! NOW!! {i}!! ###", int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    rules = quality.learn(docs.where("doc_id < 400"))
    held_out = quality.with_quality(docs.where("doc_id >= 400"), rules)
    assert held_out.where((F.col("score") > 0.5).cast("int") == F.col("label")).count() == 200
    assert all(0 <= r.score <= 1 for r in quality.with_quality(odd_docs, rules).collect())


def test_token_counts_come_from_the_cache_the_second_time(spark, odd_docs, workdir):
    import sentencepiece
    model = _tokenizer("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    for _ in range(2):
        rows = token_counts.count_tokens(odd_docs, model, f"{workdir}/counts").collect()
        assert len(rows) == len(ODD)
        for row in rows:
            assert (row.n_tokens, row.n_bytes) == (len(processor.encode(row.text or "")), len((row.text or "").encode()))
        assert spark.read.parquet(f"{workdir}/counts").count() == len({t or "" for t in ODD})


def test_pieces_hold_what_the_tokenizer_gives(spark, odd_docs):
    from tokenizers import Tokenizer
    path = _tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed_pieces(odd_docs.drop("score"), path, size=4096).collect()
    for i, text in enumerate(ODD):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == (i if i != 3 else None))
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == tokenizer.encode(
            text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 4096


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(5).integers(1, 101, 2_000)
    bins, offsets = packing.best_fit(lengths, np.array([100, 5, 6_000.0]) + [0, 0, 4_000], np.array([1, .1, .1]))
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 5 and (own ** 2).sum() <= 10_000
    assert len(np.unique(bins)) <= 1.05 * max(lengths.sum() / 100, len(lengths) / 5) + 1


def _simhash(text, words=3):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i:i + words]) for i in range(len(found) - words + 1)] or ([b" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    texts = [None, "", "One", "one"]
    for _ in range(40):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(400)]
        texts += [" ".join(words), " ".join([*words[:-1], "changed"]), " ".join(["first", *words])]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints == {i: _simhash(t) for i, t in enumerate(texts)}
    root = dict(zip(prints, prints))
    for _ in texts:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2):
            break
    assert {r.doc_id: r.component_id for r in rows} == root


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(50)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
            (9, texts[4]), (8, texts[4]), (None, texts[4]), (None, texts[5])]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.text: r.doc_id for r in kept}[texts[4]] == 8


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901)], "a long, b long")
    found = {r.node: r.root for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 901: 900}


def test_questions_with_other_numbers_and_names_are_leaks(spark):
    item = "Tom has 3 apples and gives 2 apples to Ann, so Tom keeps 3 minus 2 apples."
    texts = [item, "Well. Bob has 7 apples and gives 4 apples to Eve, so Bob keeps 7 minus 4 apples. Fine.", None, "",
             "Tom likes apples and pears.", item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "Too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect()) == [(0, 1), (1, 1), (5, 1)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [2, 3, 4]
    assert decontamination.leaks(docs.limit(0), items).count() == decontamination.leaks(docs, items.limit(0)).count() == 0


def _leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_one_consistent_occurrence_is_a_leak(spark):
    item = "When Tom has 3 apples and gives 2 apples to Ann, then Tom keeps 3 minus 2 apples and Ann is glad."
    variant = "When Bob has 7 apples and gives 4 apples to Eve, then Bob keeps 7 minus 4 apples and Eve is glad."
    mixed = "When Bob has 7 apples and gives 4 apples to Eve, then Tim keeps 9 minus 5 apples and Zoe is glad."
    series = "Which number comes next in the series 2, 5, 11, 23, 47, 95, 191, 383 and why is it so"
    longer = series.replace("comes", "then comes")
    texts = [f"{item} {variant}", " ".join([mixed, variant, mixed, item, mixed]), mixed, series, f"1 2 3 4 5 6 7 8 9. {longer}"]
    assert _leaks(spark, texts, [item, series]) == [(0, 0), (1, 0), (3, 1), (4, 1)]


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = ["中国的首都是哪里?", "Who wrote Faust?", "เมืองหลวงของไทยคืออะไร", "!?"]
    texts = ["问题:中国的首都是哪里?北京。", "中国的河流很长。", "Tell me: who wrote Faust? Goethe.", "Who wrote Hamlet?",
             "ถาม เมืองหลวงของไทยคืออะไร ตอบ"]
    assert _leaks(spark, texts, items) == [(0, 0), (2, 1), (4, 2)]


def test_common_short_items_cost_no_document(spark):
    # made up: "Yes" is an answer in the benchmark and a word like any other elsewhere
    filler = [f"We sell garden chairs, number {i}, and who asks wrote us" for i in range(3000)]
    texts = ["Yes we sell garden chairs.", "Tell me: who wrote Faust, Goethe?", *filler]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text_key", F.lit("mine"))
    items = spark.createDataFrame([(0, "Yes"), (1, "Faust, Goethe"), (2, "garden chairs")], "item_id long, text string")
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {1}
    assert {r.text_key for r in kept.collect()} == {"mine"}
    assert decontamination.leaks(docs, items).where("doc_id = 0").count() == 2


def test_labels_without_a_telling_statistic_give_their_share(spark):
    docs = spark.createDataFrame([(i, "the same words", int(i % 4 > 0)) for i in range(80)], "doc_id long, text string, label int")
    assert quality.with_quality(docs, quality.learn(docs)).first().score == pytest.approx(0.75)
