"""Corpus jobs over a table folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (credentials, decontamination, fill_in_middle, languages, near_duplicates, neighbours, packing,
                           personal_data, quality, quality_rules, token_counts, whitening)
from shelfcast.llm import spans as sp
from shelfcast.llm.common import stored, table
from shelfcast.session import checkpoint_dir


CONTEXT_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _span_report(rows: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    counts: list[Column] = [sp.count_of(F.col("base"), k).alias(f"n_{k}") for k in kinds]
    return rows.select("doc_id", *counts, F.sha2(sp.listed(F.col("base")), 256).alias("base_sha256"),
                       sp.listed(F.col("found")).alias("spans"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans with disclosing words."""
    return _span_report(personal_data.sanitise(table(spark, data_dir, "documents")), personal_data.KINDS)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans with linked credential parts."""
    return _span_report(credentials.find_secrets(table(spark, data_dir, "documents")), credentials.KINDS)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it outgrows the context.

    Counts stay in the session's shared folder, so a later run encodes only texts that are new to it.
    """
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                        f"{checkpoint_dir(spark).rstrip('/')}/token-counts")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the first document among its near copies."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Place of every piece of every document in the fewest training sequences, with a check sum of its ids."""
    pieces = packing.tokenised_pieces(docs, tokenizer_file("word_bpe_49k.json"), size=CONTEXT_TOKENS)
    # only the check sum is needed from here on, so the ids are neither written nor shuffled
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces, CONTEXT_TOKENS).select("doc_id", "piece", "start", "length", "ids_crc32",
                                                       "sequence_id", "offset")


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``packed`` for the documents table."""
    return packed(table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from learning: a quarter, by its id's check sum."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identified(docs: DataFrame) -> DataFrame:
    """Documents with ``lang_pred`` and ``score``, learned from those that are not held out."""
    learned = docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang")
    return languages.with_language(docs, learned)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and how sure it is."""
    return identified(table(spark, data_dir, "documents")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by rules learned from the labels that are not held out."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    labels = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    share = quality.SAMPLE / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    learned = docs.join(F.broadcast(chosen.select("doc_id", F.col("quality").alias("label"))), "doc_id")
    return quality.with_quality(docs, quality.learn(learned)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every document, whether it fails the two basic rules, and whether it passes all of them."""
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.judge(table(spark, data_dir, "documents"), figures=figures).select(
        "doc_id", *figures, failed.alias("base_failed"), "kept")


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's place along the 16 directions of largest variance, one row for each."""
    found = whitening.whiten(table(spark, data_dir, "embeddings"), components=16)
    return found.select("vec_id", "n", "deviation", "explained", "identity_error",
                        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error")


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the result and of the text won back from it."""
    found = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
