"""Fill-in-the-middle examples: a text is cut in three, and its middle moved behind its end.

Texts are cut on their UTF-8 bytes. Cuts and lengths in characters come from an
index of the multibyte characters alone, so plain ASCII stretches cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import packed, unpacked

MARKS = (b"<P>", b"<S>", b"<M>")
"""What stands before the prefix, the suffix and the middle."""
ADDED = ("n_units", "form", "prefix_chars", "middle_chars", "output")


class MultibyteIndex:
    """Converts places in a text between bytes and characters.

    Only multibyte characters are recorded: where each starts, and how many
    bytes beyond one apiece all up to it take. Between them both counts run alike.
    """

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.byte - self.excess[:-1]

    def to_characters(self, at):
        return at - self.excess[np.searchsorted(self.byte, at)]

    def to_bytes(self, at):
        return at + self.excess[np.searchsorted(self.character, at)]


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Byte at which each unit starts: a run of the letters A-Z and a-z, or any other single character."""
    letter = (data | 32) - np.uint8(97) < 26
    first = data & 0xC0 != 0x80
    first[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(first)


def arranged(text: bytes, draws: tuple[int, int, int, int], whole: int, suffix_first: int,
             by_character: bool) -> tuple[int, str, int | None, int | None, bytes]:
    """One text's ``ADDED`` values; the first two draws choose the cuts, the others the form."""
    data = np.frombuffer(text, "u1")
    index = MultibyteIndex(data)
    starts = None if by_character else unit_starts(data)
    n = int(index.to_characters(len(data))) if by_character else len(starts)
    if not text or any(mark in text for mark in MARKS) or draws[2] % 100 >= 100 - whole:
        return n, "plain", None, None, text
    cuts = np.array(sorted(draw % (n + 1) for draw in draws[:2]))
    at = index.to_bytes(cuts) if by_character else np.append(starts, len(data))[cuts]
    prefix, middle, suffix = text[:at[0]], text[at[0]:at[1]], text[at[1]:]
    lengths = index.to_characters(at)
    p, s, m = MARKS
    form, output = (("spm", s + suffix + p + prefix + m + middle) if draws[3] % 100 < suffix_first else
                    ("psm", p + prefix + s + suffix + m + middle))
    return n, form, int(lengths[0]), int(lengths[1] - lengths[0]), output


def _draws(key: Column, seed: int) -> Column:
    """Four numbers of 32 bits that depend on the seed and a row's key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 1, whole: int = 10, suffix_first: int = 20,
                   by_character: bool = False) -> DataFrame:
    """Add the rearranged text (``output``), its ``form``, and where it was cut.

    ``form`` is ``plain`` (unchanged) for ``whole`` percent of the texts, for
    empty ones and for those that hold one of ``MARKS``; else ``spm`` (suffix
    first) for ``suffix_first`` percent, else ``psm``. Cuts fall between words
    and other characters, or anywhere with ``by_character``; ``n_units`` counts
    the places. They depend on ``key`` and ``seed``, so a repeated run, and a
    row with the same key and text, gives the same result. A null text counts as empty and a null
    key as an empty one; a text of any length is handled whole; an empty table
    gives an empty result. Other columns stay, but for the added ones.
    """
    @F.arrow_udf("n_units long, form string, prefix_chars long, middle_chars long, output binary")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        for texts, draws in batches:
            rows = [arranged(text.as_py(), draw.as_py(), whole, suffix_first, by_character)
                    for text, draw in zip(texts, draws)]
            yield pa.StructArray.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                             names=list(ADDED))

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # one call a row, however many of its values are used
    found = docs.select(packed(docs, *ADDED), cut.asNondeterministic()(text, _draws(F.col(f"`{key}`"), seed)).alias("cut"))
    return found.select(*unpacked(docs, *ADDED), *(F.col("cut").getField(c).alias(c) for c in ADDED[:-1]),
                        F.col("cut.output").cast("string").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, "<[PSM]>", -1)  # nothing, then the parts in their order
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
