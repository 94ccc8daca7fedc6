"""Near-duplicate documents by SimHash fingerprints at a small bit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import content_key, sized_join, stored
from shelfcast.llm.components import components

STRIDE = 1 << 16
"""Shingles of a very long text whose bits are counted at a time."""


def simhash(text: str | None, words: int) -> int:
    """Majority bits of the 64-bit hashes of all shingles of ``words`` words, as a signed integer."""
    import xxhash
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + STRIDE].view("u1").reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype="i8") for i in range(0, len(hashes), STRIDE))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")
    return hashed(text)


def _cells(bits: Column) -> Column:
    """Grid cells within Manhattan distance one of the counts of set bits in 32 segments of two bits.

    A cell is a 64-bit value that holds each count (0, 1 or 2) in its segment's place.
    """
    low = F.lit(0x5555555555555555)
    first, second = bits.bitwiseAND(low), F.shiftrightunsigned(bits, 1).bitwiseAND(low)
    at = first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))
    steps = []
    for segment in range(32):
        one = F.lit(1 << 2 * segment)
        both = F.shiftleft(F.lit(3).cast("long"), 2 * segment)
        count = F.shiftrightunsigned(at, 2 * segment).bitwiseAND(F.lit(3))
        steps += [F.when(count < 2, at.bitwiseXOR(one)), F.when(count > 0, at.bitwiseXOR(both))]
    return F.filter(F.array(at, *steps), lambda c: c.isNotNull())


def _flips(bits: Column) -> Column:
    """The fingerprint itself and every one at one bit from it."""
    flips = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    return F.transform(F.array(*map(F.lit, [0, *flips])), lambda f: bits.bitwiseXOR(f))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` at two or fewer differing bits.

    Differing bits are at least the Manhattan distance of the counts of set
    bits by segment, so fingerprints within two bits meet in a grid cell at
    distance one from both. Those with no company in any cell are done. The
    others are verified exactly: two fingerprints differ in at most two bits
    just if some value is one bit or less from both. All fingerprints around
    such a value (65 at most) are within two bits of each other, so each links
    to the least of them, and no pairs are listed.
    """
    cells = prints.select("bits", F.explode(_cells(F.col("bits"))).alias("cell"))
    shared = stored(cells.groupBy("cell").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
                    .where(F.col("low") != F.col("high")).select("cell"), "shared-cells")
    near = stored(sized_join(cells, shared, "cell", "left_semi").select("bits").distinct(), "near-fingerprints")
    around = near.select(F.col("bits").alias("a"), F.explode(_flips(F.col("bits"))).alias("middle"))
    least = (around.groupBy("middle").agg(F.min("a").alias("b"), F.count("*").alias("n"))
             .where(F.col("n") > 1).select("middle", "b"))
    return around.join(least, "middle").where(F.col("a") != F.col("b")).select("a", "b").distinct()


def _rooted(hashed: DataFrame, first: Column) -> DataFrame:
    """(bits, first, root) of each distinct fingerprint: its least ``first`` and the group of near copies it is in."""
    prints = stored(hashed.groupBy("bits").agg(F.min(first).alias("first")), "distinct-fingerprints")
    roots = components(linked_fingerprints(prints)).select(F.col("node").alias("bits"), "root")
    named = prints.join(roots, "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    return stored(named, "fingerprint-roots")


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document: its SimHash and the least doc_id of its near copies.

    Documents are linked if the fingerprints over shingles of ``words`` words
    differ in two bits at most, and links carry on. A null or empty text has
    fingerprint zero and is linked like any other. A repeated row gives a
    repeated row; a null doc_id names a component only if all its ids are null;
    an empty table gives an empty result; columns but doc_id and text are ignored.
    """
    hashed = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("bits")), "fingerprints")
    named = _rooted(hashed, F.col("doc_id"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(named.join(least, "root").select("bits", "component_id"), "fingerprint-classes")
    return sized_join(hashed, classes, "bits", "inner").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """One document of each group of near copies, the one with the least doc_id; all columns stay.

    Documents without a doc_id come last, and the text's digest decides between
    equal ones, so different texts never count as one for what their ids are.
    """
    hashed = docs.select("doc_id", fingerprint(F.col("text"), words).alias("bits"), content_key(F.col("text")).alias("digest"))
    first = _rooted(hashed, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"))
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias("_name")
    kept = stored(first.groupBy("root").agg(F.min("first").alias("first"))
                  .select(name("first.doc_id"), F.col("first.digest").alias("_digest")), "kept-documents")
    # repeated rows are reduced before the shuffle, which then serves the join too
    return (docs.withColumn("_name", name("doc_id")).withColumn("_digest", content_key(F.col("text")))
            .dropDuplicates(["_name", "_digest"]).join(kept.hint("merge"), ["_name", "_digest"], "left_semi")
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
