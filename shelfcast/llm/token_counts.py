"""Token counts through a cache of content digests: a text is encoded once per tokenizer, ever."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import packed, unpacked

ADDED = ("n_bytes", "n_tokens")
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
SLICE = 64
"""Texts encoded at a time, so that only their ids are in memory."""


@lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _encoding(model: bytes, version: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        for batch in batches:
            counts: list[int] = []
            for at in range(0, batch.num_rows, SLICE):
                texts = batch.column("text").slice(at, SLICE).to_pylist()
                counts.extend(map(len, processor.encode(texts, num_threads=1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column("digest"), pa.array(counts, pa.int64())],
                names=["tokenizer", "digest", "n_tokens"])
    return encode


def count_tokens(docs: DataFrame, model_path: str, cache_dir: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` as the SentencePiece model at ``model_path`` gives them.

    ``cache_dir`` is a table of (tokenizer digest, content digest, count) that
    grows from run to run: only texts it lacks are encoded, one of each, and
    then appended. A run that is repeated after a failure finds what it had
    stored. A null text counts as empty; an empty table gives an empty result;
    repeated rows share one count; other columns stay, but for the two added ones.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_dir)

    def known() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
                .select("digest", "n_tokens").dropDuplicates(["digest"]))

    full = F.coalesce(F.col("text"), F.lit(""))
    misses = (docs.select(_digest(full).alias("digest"), full.alias("text"))
              .join(known(), "digest", "left_anti").dropDuplicates(["digest"]))
    misses.mapInArrow(_encoding(model, version), CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    rows = docs.select(packed(docs, *ADDED), _digest(full).alias("digest"),
                       F.octet_length(full).cast("long").alias("n_bytes"))
    return rows.join(known(), "digest").select(*unpacked(docs, *ADDED), *ADDED)
