"""Secrets in texts, and credentials whose parts only betray themselves together.

Assigned secrets, access keys and long hexadecimal strings are reported on
sight. A user name, a random-looking string or an address alone is harmless;
such weak parts are reported only where a secret stands near an identifier or
an endpoint. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import spans as sp
from shelfcast.llm.common import content_key, packed, sized_join, stored, unpacked

KINDS = ("assign", "access", "hex")
ADDED = ("base", "found", "clean_text")

_NAME = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = _NAME + r"""["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
ASSIGN_VALUE = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"

LOGIN = r"(?<![A-Za-z])(?i:user(?:_?name)?|login|client_?id)\x20*+[:=]\x20*+[A-Za-z0-9@._-]{3,}+"
RANDOM = (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])"
          r"[A-Za-z0-9+/]{20,}+(?:={1,2}+(?![A-Za-z0-9+/=]))?+")
CARRIED = (RANDOM + "(?=@)|"
           r"(?<=[?&;][A-Za-z_-]{0,20}(?i:sig|signature|key|auth|code|credential|pass|pwd)=)" + RANDOM)
"""A random-looking string that an address carries to log in: before the @, or as a parameter named for it."""
ENDPOINT = r"(?<![A-Za-z])(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\s\"'<>]++"


def secret_matches(text: Column) -> dict[str, Column]:
    """Valid matches of each kind that is reported on sight."""
    assign = F.filter(sp.matches(text, ASSIGN, text.rlike(_NAME + r"""["']?\x20*+[:=]""")),
                      lambda m: F.length(F.regexp_replace(m["value"], ASSIGN_VALUE, "")) >= 6)
    access = F.filter(sp.matches(text, ACCESS, text.contains("AKIA")), lambda m: F.length(m["value"]) >= 20)
    return {"assign": assign, "access": access, "hex": sp.matches(text, HEX, text.rlike("[0-9a-f]{24}"))}


def secrets(text: Column) -> Column:
    found = secret_matches(text)
    return F.array_sort(F.concat(*(sp.labelled(found[k], k, i) for i, k in enumerate(KINDS))))


def _weak_parts(text: Column) -> Column:
    return F.concat(
        sp.labelled(sp.matches(text, LOGIN, text.rlike(r"(?i:user|login|client)[a-zA-Z_]*+\x20*+[:=]")), "login", 3),
        sp.labelled(sp.matches(text, RANDOM, text.rlike(r"[A-Za-z0-9+/]{20}")), "random", 4),
        sp.labelled(sp.matches(text, ENDPOINT, text.contains("://")), "endpoint", 5))


def _path_parts(text: Column, weak: Column) -> Column:
    """Random-looking parts that only belong to the path of an address."""
    carried = sp.labelled(sp.matches(text, CARRIED, text.rlike(r"://[^\s@]*+@|[?&;][A-Za-z_-]++=")), "random", 4)
    inside = F.filter(weak, lambda w: w["kind"] == "random")
    outside = sp.without_overlap(inside, F.filter(weak, lambda w: w["kind"] == "endpoint"))
    return F.array_except(F.array_except(inside, outside), carried)


def linked_parts(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Weak parts that complete a credential: per text, their spans.

    An identifier (login, access key) or endpoint and a secret belong together
    if they start within ``scope`` characters and do not overlap. A piece of an
    address's path is no secret at all, so plain links stay; a secret
    that an address carries to log in completes it. The interval join pairs
    parts by stretches of that length, each of which has room for few only.
    """
    text = F.col("text")
    parts = (docs.where(text.isNotNull())
             .select(content_key(text).alias("text_key"), secrets(text).alias("base"), "text", _weak_parts(text).alias("weak"))
             .where((F.size("weak") > 0) & (F.size("weak") + F.size("base") > 1))
             .select("text_key", "base", "weak", _path_parts(text, F.col("weak")).alias("path")).distinct())
    loose = sp.without_overlap(F.col("weak"), F.col("base"))
    parts = parts.select("text_key", "path", F.explode(F.concat("base", loose)).alias("part"))
    parts = stored(parts.select("text_key", "part", F.array_contains("path", F.col("part")).alias("in_path")),
                   "credential-parts")
    secret = F.col("part.kind").isin("assign", "hex", "random")
    stretch = F.floor(F.col("part.start") / scope)
    one = parts.where(secret).select("text_key", F.col("part").alias("secret"), "in_path", stretch.alias("stretch"))
    other = parts.where(~secret).select("text_key", F.col("part").alias("other"),
                                        F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch"))
    apart = (F.col("secret.end") <= F.col("other.start")) | (F.col("other.end") <= F.col("secret.start"))
    pairs = one.join(other, ["text_key", "stretch"]).where(
        (F.abs(F.col("secret.start") - F.col("other.start")) <= scope)
        & ~F.col("in_path") & ((F.col("other.kind") == "endpoint") | apart))
    return (pairs.select("text_key", F.explode(F.array("secret", "other")).alias("part"))
            .where(F.col("part.rank") >= len(KINDS)).distinct()
            .groupBy("text_key").agg(F.collect_list("part").alias("linked")))


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Add ``base`` (secrets reported on sight), ``found`` (with linked weak parts) and ``clean_text``.

    ``docs`` needs ``text`` and may have any other columns but the three added
    ones, which are replaced. A null text counts as empty; an empty table gives
    an empty result; repeated rows are treated alike.
    """
    linked = stored(linked_parts(docs, scope), "linked-parts")
    full = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(packed(docs, "text", *ADDED), "text",
                       content_key(F.col("text")).alias("text_key"), secrets(full).alias("base"))
    rows = sized_join(rows, linked, "text_key", "left").withColumn(
        "found", F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "linked"))))
    return rows.select(*unpacked(docs, "text", *ADDED), "text", "base", "found",
                       sp.masked(full, F.col("found")).alias("clean_text"))
