"""Benchmark items in training documents, even with other numbers, names or units.

Numbers, names and units become typed placeholders. Windows of the resulting
templates are looked up in every text, and an item counts as leaked if most of
its windows occur and one of its occurrences fills the placeholders alike
throughout.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import content_key, packed, sized_join, stored, unpacked

WORDS = 5
SIMILARITY = 0.8
BLOCK = 500_000
"""Benchmark words looked for in one pass over the documents; more take further passes."""
UNITS = frozenset("mm cm m km g kg mg t l ml s ms min h hour hours minute minutes second seconds day days week weeks "
                  "year years meter meters metre metres mile miles inch inches foot feet gram grams kilogram kilograms "
                  "pound pounds ounce ounces liter liters litre litres dollar dollars euro euros cent cents percent".split())

RARE_BITS = 20.0
"""A short item proves a leak only if less than one text in 2**20 would hold all its words by chance."""
_WORD = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}]|"
         r"[\p{L}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}]]+|\p{N}+")

_TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?:|\n]")
_UNSPACED = re.compile("[\u0e01-\u0e4e\u0e81-\u0ece\u1000-\u103f\u1050-\u108f\u1780-\u17d3\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
                       "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
"""Characters of scripts that put no spaces between words; each counts as a word."""
_MARK, _NUMBER, _CAPITAL, _UNIT = 1, 2, 4, 8
_SLOTS = np.array([0x9E3779B97F4A7C10, 0xC2B2AE3D27D4EB40, 0x165667B19E3779F0], "u8")  # codes of the placeholders
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WORDS)], "u8")
_SPAN = np.arange(WORDS)


class _Codes(dict):
    """A 64-bit code of each token: its lower-case form's hash, with what kind of token it is in the last bits."""

    def __missing__(self, token: str) -> int:
        import xxhash
        if len(self) >= 600_000:
            self.clear()
        low = token.lower()
        kind = (_NUMBER if token[0].isdigit() else _MARK if not token[0].isalpha() else
                (_CAPITAL if token[0].isupper() and token[1:].islower() else 0) | (_UNIT if low in UNITS else 0))
        self[token] = code = xxhash.xxh64_intdigest(low.encode("utf-8", "replace")) & ~15 | kind
        return code


def _template(text: str, codes: _Codes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word: its code in the template, its own code, and whether it is a placeholder.

    A capitalised word is a name unless it starts a sentence or line; a unit
    is one only behind a number.
    """
    tokens = _TOKEN.findall(text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text))
    coded = np.fromiter(map(codes.__getitem__, tokens), "u8", len(tokens))
    kind = (coded & np.uint64(15)).astype("u1")
    before = np.concatenate([np.array([_MARK], "u1"), kind[:-1]]) if len(kind) else kind
    slot = np.full(len(kind), -1, "i1")
    slot[(kind & _NUMBER) > 0] = 0
    slot[((kind & _CAPITAL) > 0) & ((before & _MARK) == 0)] = 1
    slot[((kind & _UNIT) > 0) & ((before & _NUMBER) > 0)] = 2
    own = coded & np.uint64(~15 & (1 << 64) - 1)
    words = (kind & _MARK) == 0
    return np.where(slot >= 0, _SLOTS[slot], own)[words], own[words], slot[words] >= 0


def window_hashes(coded: np.ndarray, words: int = WORDS) -> np.ndarray:
    n = len(coded) - words + 1
    if n < 1:
        return np.empty(0, "u8")
    return sum(coded[i:i + n] * _FACTORS[i] for i in range(words))


@dataclass
class _Wanted:
    """Benchmark items laid end to end, and their distinct windows in order of hash."""
    ids: pa.Array
    first: np.ndarray  # where each item starts in the three arrays of words; one more for the end
    coded: np.ndarray
    own: np.ndarray
    slot: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: hashes of whole items, in order, and their owners


def _wanted(items: pa.Table) -> _Wanted:
    coded, own = (np.frombuffer(b"".join(items.column(c).to_pylist()), "u8") for c in ("coded", "own"))
    slot = np.frombuffer(b"".join(items.column("slot").to_pylist()), "?")
    lengths = items.column("words").to_numpy()
    first = np.concatenate([[0], np.cumsum(lengths)]).astype("i8")
    owner = np.repeat(np.arange(len(lengths)), lengths)
    hashes = window_hashes(coded)
    whole = owner[:len(hashes)] == owner[WORDS - 1:]
    pairs = np.unique(np.rec.fromarrays([hashes[whole], owner[:len(hashes)][whole]], names="hash,owner"))
    short = {}
    for n in range(1, WORDS):
        found = np.flatnonzero(lengths == n)
        if len(found):
            codes = np.concatenate([window_hashes(own[first[k]:first[k + 1]], n) for k in found])
            order = np.argsort(codes)
            short[n] = codes[order], found[order]
    return _Wanted(items.column("item_id").combine_chunks(), first, coded, own, slot, pairs["hash"].copy(),
                   pairs["owner"].copy(), np.bincount(pairs["owner"], minlength=len(lengths)), short)


def _owners(found: np.ndarray, hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The owners of each distinct hash in ``found``, one after the other."""
    found = np.unique(found)
    low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, "right")
    n = high - low
    return owners[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]


def _consistent(asked: np.ndarray, given: np.ndarray) -> bool:
    """Whether the same value in the item nearly always meets the same value in the text."""
    values, a = np.unique(asked, return_inverse=True)
    others, b = np.unique(given, return_inverse=True)
    pairs, n = np.unique(a * len(others) + b, return_counts=True)
    most = np.zeros(len(values), "i8")
    np.maximum.at(most, pairs // max(1, len(others)), n)
    return most.sum() >= SIMILARITY * len(asked)


def _filled_alike(item: tuple[np.ndarray, np.ndarray, np.ndarray], own: np.ndarray, places: np.ndarray,
                  hashes: np.ndarray) -> bool:
    """Whether some occurrence of the item fills its placeholders consistently.

    ``places`` are the text's windows of interest in order of hash, then place,
    and ``hashes`` their hashes. Windows of one occurrence lie as far apart in
    the text as in the item, but for words put in or left out. So every offset
    between text and item at which windows meet is tried, those with most
    windows first, and each window of the item is read where the text has it
    closest to that offset.
    """
    coded, values, slot = item
    if not slot.any():
        return True
    asked = window_hashes(coded)
    low, high = np.searchsorted(hashes, asked), np.searchsorted(hashes, asked, "right")
    at = np.flatnonzero(high > low)
    low, high = low[at], high[at]
    met = np.zeros(len(own) + len(coded), "i8")
    for i, a, b in zip(at, low, high):
        met[places[a:b] - i + len(coded)] += 1
    offsets = np.flatnonzero(met)
    rank = np.cumsum(np.concatenate([[0], hashes[1:] != hashes[:-1]]))
    keys = rank * (len(own) + 1) + places
    words, holes = values[at[:, None] + _SPAN], slot[at[:, None] + _SPAN]
    for offset in offsets[np.argsort(-met[offsets], kind="stable")] - len(coded):
        target = np.clip(at + offset, 0, len(own))
        above = np.searchsorted(keys, rank[low] * (len(own) + 1) + target)
        below, above = np.maximum(above - 1, low), np.minimum(above, high - 1)
        chosen = np.where(np.abs(places[below] - target) < np.abs(places[above] - target), places[below], places[above])
        if _consistent(words[holes], own[chosen[:, None] + _SPAN][holes]):
            return True
    return False


def _held(text: str, codes: _Codes, wanted: _Wanted) -> Iterator[tuple[int, float]]:
    """Places of the items that a text holds, with the share of their windows that occur."""
    coded, own, _ = _template(text, codes)
    for n, (hashes, owners) in wanted.short.items():
        found = window_hashes(own, n)
        yield from ((k, 1.0) for k in _owners(found[np.isin(found, hashes)], hashes, owners))
    found = window_hashes(coded)
    if not len(found) or not len(wanted.hashes):
        return
    place = np.minimum(np.searchsorted(wanted.hashes, found), len(wanted.hashes) - 1)
    places = np.flatnonzero(wanted.hashes[place] == found)
    if not len(places):
        return
    places = places[np.argsort(found[places], kind="stable")]
    items, met = np.unique(_owners(found[places], wanted.hashes, wanted.owners), return_counts=True)
    share = met / wanted.sizes[items]
    for k, part in zip(items[share >= SIMILARITY], share[share >= SIMILARITY]):
        own_words = slice(wanted.first[k], wanted.first[k + 1])
        if _filled_alike((wanted.coded[own_words], wanted.own[own_words], wanted.slot[own_words]), own, places, found[places]):
            yield k, part


def _finding(wanted: _Wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for batch in batches:
            held = [(row, k, share) for row in range(batch.num_rows)
                    for k, share in _held(batch.column("text")[row].as_py(), codes, wanted)]
            rows, items, shares = zip(*held) if held else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(pa.array(rows, pa.int32())), wanted.ids.take(pa.array(items, pa.int64())),
                 pa.array(shares, pa.float64())], names=["text_key", "item_id", "share"])
    return find


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = _Codes()
    for batch in batches:
        found = [_template(text, codes) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array([len(f[0]) for f in found], pa.int64()),
             *(pa.array([f[i].tobytes() for f in found], pa.binary()) for i in range(3))],
            names=["item_id", "words", "coded", "own", "slot"])


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(text_key, item_id, share): the items of ``benchmark`` (item_id, text) that each distinct text holds.

    An item is held if at least ``SIMILARITY`` of its distinct template windows
    of ``WORDS`` words occur and, in one of its occurrences, as large a part of
    its placeholders is filled consistently: the same value in the item always
    meets the same value in the text. An item of fewer than ``WORDS`` words
    says too little without its own numbers and names, so it is held where all
    its words follow each other unchanged.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").mapInArrow(
        _templates, f"item_id {kind}, words long, coded binary, own binary, slot binary")
    items = stored(items.where("words > 0").withColumn("number", F.monotonically_increasing_id()), "item-templates")
    blocks = max(1, -(-(items.agg(F.sum("words")).first()[0] or 0) // BLOCK))
    texts = docs.where(F.col("text").isNotNull()).select(content_key(F.col("text")).alias("text_key"), "text")
    held = None
    for block in range(blocks):
        wanted = _wanted(items.where(F.col("number") % blocks == block).drop("number").toArrow())
        found = texts.mapInArrow(_finding(wanted), f"text_key binary, item_id {kind}, share double")
        held = found if held is None else held.union(found)
    return held.groupBy("text_key", "item_id").agg(F.max("share").alias("share"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share) for every document that holds a benchmark item; none for clean documents.

    Null and empty texts hold nothing; repeated rows are repeated; an empty
    table on either side gives an empty result; other columns are ignored.
    """
    found = stored(leaked_items(docs, benchmark), "leaked-items")
    return sized_join(docs.select("doc_id", content_key(F.col("text")).alias("text_key")), found, "text_key",
                      "inner").select("doc_id", "item_id", "share")


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def telling_items(docs: DataFrame, items: DataFrame, bits: float = RARE_BITS) -> DataFrame:
    """Ids of those short ``items`` (item_id, text) whose words are rare enough in ``docs`` to tell a leak from chance.

    A word tells as many bits as the share of texts without it suggests; an
    item must reach ``bits`` with all its words, so "Yes" never does.
    """
    words = stored(items.select("item_id", F.explode(_words(F.col("text"))).alias("word")), "short-item-words")
    texts = docs.where(F.col("text").isNotNull())
    held = texts.select(F.explode(_words(F.col("text"))).alias("word"))
    frequency = sized_join(held, words.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("texts"))
    told = F.log2((F.lit(texts.count()) + 1) / (F.coalesce("texts", F.lit(0)) + 1))
    return words.join(frequency, "word", "left").groupBy("item_id").agg(F.sum(told).alias("bits")).where(F.col("bits") >= bits).select("item_id")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    An item of fewer than ``WORDS`` words costs a document its place only if those
    words are rare in ``docs``; ``leaks`` reports the other hits too. Documents with null
    or empty texts stay, and so do repeated rows; texts of any length are searched
    whole; an empty table on either side removes nothing.
    """
    found = stored(leaked_items(docs, benchmark).select("text_key", "item_id"), "leaked-texts")
    short = benchmark.where(F.size(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))) < WORDS).select("item_id", "text")
    hit = stored(short.join(found.select("item_id").distinct(), "item_id", "left_semi"), "short-items")
    if hit.limit(1).count():
        chance = hit.select("item_id").join(telling_items(docs, hit), "item_id", "left_anti")
        found = found.join(chance, "item_id", "left_anti")
    found = stored(found.select("text_key").distinct(), "leaked-keys")
    keyed = docs.select(packed(docs), content_key(F.col("text")).alias("text_key"))
    return sized_join(keyed, found, "text_key", "left_anti").select(*unpacked(docs))
