"""Text spans as Spark expressions: find every match with its place, list spans, mask them.

A span is ``struct<start, rank, end, kind>``: code-point offsets (end
exclusive), the kind's place in its list and the kind's name, so that sorting
spans orders them by start, then kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,value:string>>"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
CHUNK = 1024
"""Code points in a chunk of text; a piece is cut out of its own chunks, not from the start of the text."""


def _running(cells: Column, joined: Callable[[Column, Column], Column]) -> Column:
    """Replace each cell by ``joined`` over it and all cells before it.

    In every round a cell takes in what lies one step back, and the step
    doubles, so that long lists take few rounds and none of them grows a list.
    """
    steps = F.array(*(F.lit(1 << k) for k in range(31)))
    return F.aggregate(steps, cells, lambda acc, step: F.when(
        F.size(acc) > step, F.transform(acc, lambda cell, i: F.when(
            i >= step, joined(F.get(acc, i - step), cell)).otherwise(cell))).otherwise(acc))


def matches(text: Column, pattern: Column | str, trigger: Column) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` with their places.

    ``trigger`` is a cheap condition that holds for every text with a match;
    other texts skip the search. The text between matches gives the offsets.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())
    ends = _running(
        F.transform(pairs, lambda p: F.struct((F.length(p["gap"]) + F.length(p["value"])).alias("end"),
                                              p["value"].alias("value"))).cast("array<struct<end:int,value:string>>"),
        lambda before, m: F.struct((before["end"] + m["end"]).alias("end"), m["value"].alias("value")))
    found = F.transform(ends, lambda m: F.struct(
        (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value")))
    return F.when(trigger, found.cast(MATCHES)).otherwise(F.array().cast(MATCHES))


def labelled(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
        ).cast(SPANS)


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_overlap(spans: Column, fixed: Column) -> Column:
    """The spans that touch none of ``fixed``."""
    return F.filter(spans, lambda s: ~F.exists(fixed, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def with_pieces(text: Column, make: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """The result of ``make``, which gets a function that cuts the piece from one code point to another out of the text."""
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))

    def over(held: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            own = F.slice(held, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
            return F.substring(F.array_join(own, ""), start - first * CHUNK + 1, end - start)
        return make(piece)

    return F.get(F.transform(F.array(chunks), over), F.lit(0))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    marks = F.concat(spans, F.array(F.struct(
        F.length(text).alias("start"), F.lit(0).alias("rank"), F.length(text).alias("end"), F.lit("").alias("kind"))))
    # each mark with the end of all text covered before it
    reached = _running(F.transform(marks, lambda s: s["end"]), lambda before, end: F.greatest(before, end))
    marks = F.zip_with(marks, F.concat(F.array(F.lit(0)), reached), lambda s, at: F.struct(s.alias("span"), at.alias("at")))
    marks = F.filter(marks, lambda m: m["span"]["start"] >= m["at"])
    label = lambda kind: F.when(kind == "", "").otherwise(F.concat(F.lit("["), F.upper(kind), F.lit("]")))
    return F.when(F.size(spans) > 0, with_pieces(text, lambda piece: F.array_join(F.transform(marks, lambda m: F.concat(
        piece(m["at"], m["span"]["start"]), label(m["span"]["kind"]))), ""))).otherwise(text)
