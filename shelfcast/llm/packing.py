"""Packing of tokenised documents into training sequences by vector best-fit."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLICE = 256
GROUP = 16_384
"""Pieces packed together; the loss is at most a sequence or so for each group."""

_PLAIN = re.compile(r"[\x20-\x26\x28-\x3b\x3d-\x7e\nÀ-ÖØ-öø-ÿ]*")
"""Texts whose words the tokenizer treats one by one: no apostrophes, special tokens or composed marks."""
_WORD = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


class _WordIds(dict):
    """Ids of lower-case words as little-endian bytes, encoded by the tokenizer's model when first met."""

    LIMIT = 600_000

    def __init__(self, tokenizer):
        from tokenizers import pre_tokenizers
        super().__init__()
        self.model = tokenizer.model
        self.signs = {b: pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]
                      for b in range(128)}
        high = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        for c in range(0x80, 0x100):
            for byte, sign in zip(chr(c).encode(), high.pre_tokenize_str(chr(c))[0][0]):
                self.signs[byte] = sign

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        signs = word.encode().decode("latin-1").translate(self.signs)
        self[word] = ids = np.array([t.id for t in self.model.tokenize(signs)], "<u4").tobytes()
        return ids


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Callable[[str], bytes]:
    """Text to ids as little-endian 32-bit bytes, equal to what the tokenizer gives for the whole text."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    known = _WordIds(tokenizer)

    def encode(text: str) -> bytes:
        if _PLAIN.fullmatch(text):
            return b"".join(map(known.__getitem__, _WORD.findall(text.lower())))
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    return encode


def _cutting(definition: str, end_id: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows, pieces, ids = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    whole = encode(text or "") + end
                    cuts = range(0, len(whole), 4 * size)
                    rows.extend([row] * len(cuts))
                    pieces.extend(range(len(cuts)))
                    ids.extend(whole[i:i + 4 * size] for i in cuts)
                number = np.array(pieces, "i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int32())), pa.array(number),
                     pa.array(number.astype("i8") * size), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])
    return cut


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, size: int = 4096) -> DataFrame:
    """Pieces of at most ``size`` tokens: (doc_id, piece, start, length, ids).

    A document is its ids, then ``end_id``; only longer ones are cut. ``ids``
    holds little-endian unsigned 32-bit numbers. A null text counts as empty
    and gives the end id alone; repeated rows give repeated pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cutting(definition, end_id, size), PIECES)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; a piece takes (tokens, one document, tokens squared) of a bin's capacity.

    Longest first, each piece goes to the bin that holds it under every
    capacity and leaves the least weighted residual norm; a new bin opens if
    none does.
    """
    bins, offsets = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    left, names, n_open, n_bins = np.empty((len(lengths), 3)), np.empty(len(lengths), "i8"), 0, 0
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths.min() if len(lengths) else 0
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        rest = left[:n_open] - need
        fits = np.flatnonzero((rest >= 0).all(axis=1))
        if len(fits):
            at = fits[np.argmin(((rest[fits] / capacity) ** 2) @ weights)]
        else:
            at, left[n_open], names[n_open] = n_open, capacity, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i], offsets[i] = names[at], capacity[0] - left[at, 0]
        left[at] -= need
        if left[at, 0] < shortest or left[at, 1] < 1:  # full: the last open bin takes its place
            n_open -= 1
            left[at], names[at] = left[n_open], names[n_open]
    return bins, offsets


def pack(pieces: DataFrame, size: int = 4096, max_documents: int = 4096, max_attention: float | None = None,
         weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces with a ``length``.

    A sequence holds at most ``size`` tokens, ``max_documents`` pieces and an
    attention cost (sum of squared lengths) of ``max_attention``, by default
    that of one full piece. Pieces are dealt into groups of about ``GROUP``, and each group
    is packed on its own. ``length`` must be between 1 and ``size``; other
    columns stay, but for the two added ones; an empty table gives an empty result.
    """
    capacity = np.array([size, max_documents, max_attention or float(size) ** 2])
    if capacity[2] < float(size) ** 2:
        raise ValueError("a full piece must fit the attention capacity")
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")
    groups = max(1, -(-pieces.count() // GROUP))

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column("length").to_numpy(), capacity, np.array(weights))
        return (table.drop_columns(["packing_group"]).append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
                .append_column("offset", pa.array(offsets)))

    dealt = pieces.drop("sequence_id", "offset").withColumn("packing_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("packing_group").applyInArrow(packed, schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, size: int = 4096, **limits) -> DataFrame:
    """Documents as packed pieces with their token ids: ``tokenised_pieces`` and ``pack`` in one."""
    return pack(stored(tokenised_pieces(docs, tokenizer_path, end_id, size), "pieces"), size, **limits)
