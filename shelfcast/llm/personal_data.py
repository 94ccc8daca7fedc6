"""Personal data: direct identifiers, and words that give a protected person away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found
by pattern. Words near them are then judged by information theory: a word that
rarely occurs without one and the same identifier reveals it, even where the
identifier itself is gone. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import spans as sp
from shelfcast.llm.common import content_key, packed, sized_join, stored, unpacked

KINDS = ("email", "ip", "card", "phone")
ADDED = ("base", "found", "clean_text")

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"\p{L}{4,}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of payment cards: every second digit from the right counts double."""
    cells = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1)))
    return F.aggregate(cells, F.lit(0), lambda a, b: a + b) % 10 == 0


def _octet(part: Column) -> Column:
    short = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return (F.length(short) <= 3) & (F.substring(short, 1, 3).cast("int") <= 255)


def identifier_matches(text: Column) -> dict[str, Column]:
    """Valid matches of each kind; a match that fails its check is dropped."""
    card = F.filter(sp.matches(text, CARD, text.rlike(r"[0-9](?:[ -]?[0-9]){13}")),
                    lambda m: F.length(_digits(m["value"])).between(14, 19) & _luhn(_digits(m["value"])))
    ip = F.filter(sp.matches(text, IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]")),
                  lambda m: F.forall(F.split(m["value"], r"\."), _octet))
    phone = F.filter(sp.matches(text, PHONE, text.contains("+")),
                     lambda m: F.length(_digits(m["value"])).between(10, 15))
    return {"email": sp.matches(text, EMAIL, text.contains("@")), "ip": ip, "card": card, "phone": phone}


def identifiers(text: Column) -> Column:
    """Spans of all direct identifiers, in order."""
    found = identifier_matches(text)
    return F.array_sort(F.concat(*(sp.labelled(found[k], k, i) for i, k in enumerate(KINDS))))


def _contexts(text: Column, found: Column, reach: int) -> Column:
    """Each match as a digest, with the whole words of four letters or more within ``reach`` characters of it."""
    def words(piece, match: Column) -> Column:
        before = F.regexp_replace(piece(F.greatest(match["start"] - reach, F.lit(0)), match["start"]), r"^\p{L}+", "")
        after = F.regexp_replace(piece(match["end"], match["end"] + reach), r"\p{L}+$", "")
        return F.regexp_extract_all(F.lower(F.concat_ws(" ", before, after)), F.lit(WORD), F.lit(0))

    return F.when(F.size(found) > 0, sp.with_pieces(text, lambda piece: F.transform(found, lambda m: F.struct(
        F.md5(F.lower(m["value"])).alias("entity"), words(piece, m).alias("words")))))


def _words(text: Column) -> Column:
    """The distinct lower-case words of four letters or more."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), lambda w: F.length(w) >= 4)


def disclosing_terms(docs: DataFrame, reach: int = 80, min_texts: int = 3, generalise_at: float = 0.3,
                     remove_at: float = 0.6) -> DataFrame:
    """Words that reveal an identifier: (term, disclosure, bits, action).

    A word's disclosure is the largest share, over identifiers, of the
    documents holding the word in which that identifier stands near it: the
    posterior probability of the identifier given the word. ``bits`` is the
    pointwise mutual information. Pairs seen in fewer than ``min_texts``
    different texts are no evidence, however many copies of them there are.
    """
    text = F.col("text")
    found = F.concat(*identifier_matches(text).values())
    near = (docs.where(text.isNotNull())
            .select(content_key(text).alias("text_key"), _contexts(text, found, reach).alias("contexts"))
            .select("text_key", F.explode("contexts").alias("context"))
            .groupBy("text_key", "context.entity", "context.words").agg(F.count("*").alias("copies")))
    near = stored(near, "identifier-contexts")
    by_text = (near.select("entity", "text_key", "copies", F.explode("words").alias("term"))
               .groupBy("entity", "text_key", "term").agg(F.max("copies").alias("copies")))
    pairs = stored(by_text.groupBy("entity", "term").agg(F.count("*").alias("texts"), F.sum("copies").alias("together"))
                   .where(F.col("texts") >= min_texts).drop("texts"), "identifier-terms")
    entities = (near.groupBy("entity", "text_key").agg(F.max("copies").alias("copies"))
                .groupBy("entity").agg(F.sum("copies").alias("with_entity")))
    # every document counts for a word's frequency; words are counted before they meet the candidates
    frequency = (docs.select(F.explode(_words(text)).alias("term")).groupBy("term").agg(F.count("*").alias("with_term")))
    return (pairs.join(frequency, "term").join(entities, "entity")
            .crossJoin(F.broadcast(docs.agg(F.count("*").alias("documents"))))
            .withColumn("disclosure", F.least(F.lit(1.0), F.col("together") / F.col("with_term")))
            .withColumn("bits", F.log2(F.col("disclosure") * F.col("documents") / F.col("with_entity")))
            .where((F.col("disclosure") >= generalise_at) & (F.col("bits") > 0))
            .groupBy("term").agg(F.max("disclosure").alias("disclosure"), F.max("bits").alias("bits"))
            .withColumn("action", F.when(F.col("disclosure") >= remove_at, "remove").otherwise("generalise")))


def sanitise(docs: DataFrame, **limits) -> DataFrame:
    """Add ``base`` (direct identifiers), ``found`` (with disclosing words) and ``clean_text``.

    Disclosing words get the kind ``remove`` or ``generalise``; a word inside a
    direct identifier is not listed twice. ``docs`` needs ``text`` and may have
    any other columns but the three added ones, which are replaced. A null text
    counts as empty; an empty table gives an empty result; repeated rows are
    treated alike.
    """
    judged = stored(disclosing_terms(docs, **limits).select("term", "action"), "disclosing-terms")
    # the key is worked out before the words are listed, once for each text
    words = (docs.select(content_key(F.col("text")).alias("text_key"), _words(F.col("text")).alias("terms"))
             .select("text_key", F.explode("terms").alias("term")))
    by_text = stored(sized_join(words, judged, "term", "inner").distinct()
                     .groupBy("text_key").agg(F.collect_list(F.struct("action", "term")).alias("terms")),
                     "disclosing-texts")
    full = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(packed(docs, "text", *ADDED), "text", content_key(F.col("text")).alias("text_key"))
    rows = sized_join(rows, by_text, "text_key", "left").withColumn("base", identifiers(full))

    def terms(action: str, rank: int) -> Column:
        own = F.transform(F.filter("terms", lambda t: t["action"] == action), lambda t: t["term"])
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(own, "|"), F.lit(r")(?!\p{L})"))
        return sp.labelled(sp.matches(full, pattern, F.coalesce(F.size(own) > 0, F.lit(False))), action, rank)

    extra = sp.without_overlap(F.concat(terms("remove", 4), terms("generalise", 5)), F.col("base"))
    rows = rows.withColumn("found", F.when(F.col("terms").isNull(), F.col("base"))
                           .otherwise(F.array_sort(F.concat("base", extra))))
    return rows.select(*unpacked(docs, "text", *ADDED), "text", "base", "found",
                       sp.masked(full, F.col("found")).alias("clean_text"))
