"""Find personal data in texts, in DataFrame expressions only.

Four kinds have a form of their own: e-mail and network addresses, card and
phone numbers.  They are the seeds of a bootstrap.  The two words in front of an
identifier are a pattern; patterns and the identifiers behind them form a graph.
Patterns are scored by the identifiers already believed in, and identifiers
without a known form by the patterns that lead to them, in turns.  What patterns
of high confidence lead to is reported as ``number``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import let, whole_text
from rentlens.session import materialize

# Possessive loops neither back up nor recurse, so texts of any length are safe.  A word that
# cannot begin an address is not tried again from each of its letters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Six digits or more, as in national phone numbers and numbers of documents and accounts.
NUMBER = r"(?<![A-Za-z0-9+])[A-Z]{0,3}+[0-9](?:[\x20()-]?[0-9]){5,}+(?![A-Za-z0-9])"
KINDS = ["email", "ip", "card", "phone", "number"]
LEARNED = KINDS.index("number")

FOUND = "array<struct<kind:int,start:int,end:int,value:string,context:string>>"
STEP = 256  # matches put together at a time


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    part = lambda p: F.regexp_replace(p, "^0+", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 3) | (F.lpad(part(p), 4, "0") <= "0255")
                    & (F.length(part(p)) == 3))


def _is_card(value: Column) -> Column:
    """16 to 19 digits of which every second one from the right, doubled, leaves a sum that ends in 0."""
    def total(digits: Column) -> Column:
        number = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
        return F.aggregate(F.transform(F.split(F.reverse(digits), ""), number), F.lit(0), lambda a, x: a + x)
    return let(_digits(value), lambda d: F.when(F.length(d).between(16, 19), total(d) % 10 == 0).otherwise(False))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _words(text: Column) -> Column:
    """Lower-case words with the marks on them; a text is split at single characters, which needs no regular expression."""
    for blank in "\t\n\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(F.lower(text), " "), "")


def _context(gap: Column) -> Column:
    """The last two words of what stands before a match."""
    return let(_words(F.right(gap, F.lit(200))),
               lambda w: F.when(F.size(w) > 1, F.array_join(F.slice(w, -2, 2), " ")).otherwise(""))


def _matches(text: Column, kind: int, hint: str, pattern: str, valid: Callable[[Column], Column],
             group: int = 0) -> Column:
    """Leftmost matches that do not overlap, in code points, without those that are not ``valid``.

    Gaps and matches alternate, so their lengths add up to positions.  Texts
    without any character of ``hint`` cannot match and are not searched.
    """
    none = F.array().cast(FOUND)
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["gap"])
        end = start + F.coalesce(F.length(p["all"]), F.lit(0))
        one = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), p["value"].alias("value"),
                       _context(p["gap"]).alias("context"))
        good = F.when(F.length(p["value"]) > 0, valid(p["value"])).otherwise(False)
        return F.struct(end.alias("at"), F.when(good, F.concat(acc["found"], F.array(one)).cast(FOUND))
                        .otherwise(acc["found"]).alias("found"))

    def block(acc: Column, some: Column) -> Column:
        begin = F.struct(acc["at"].alias("at"), none.alias("found"))
        return let(F.aggregate(some, begin, step), lambda b: F.struct(
            b["at"].alias("at"), F.concat(acc["found"], b["found"]).alias("found")))

    # In blocks, since an array that grows by one element is copied each time.
    last = lambda found: F.floor((F.size(found) - 1) / STEP).cast("int")
    blocks = let(parts, lambda p: F.transform(F.sequence(F.lit(0), last(p)), lambda b: F.slice(p, b * STEP + 1, STEP)))
    begin = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(hint) & text.rlike(pattern), F.aggregate(blocks, begin, block, lambda a: a["found"])).otherwise(none)


def _followers(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """For each context, how many different ordinary words follow it anywhere."""
    words = texts.select(_words(F.col("__text")).alias("w")).where(F.size("w") > 2)
    # The words next to themselves, moved on by one and by two.
    spots = words.select(F.inline(F.arrays_zip(F.col("w").alias("first"), F.expr("slice(w, 2, size(w))").alias("second"),
                                               F.expr("slice(w, 3, size(w))").alias("word"))))
    spots = spots.where(F.col("word").isNotNull()).select(F.concat_ws(" ", "first", "second").alias("context"), "word")
    return (spots.join(contexts, "context").where(~F.col("word").rlike("[0-9@]")).distinct()
            .groupBy("context").agg(F.count(F.lit(1)).alias("others")))


def _trusted(edges: DataFrame, texts: DataFrame, support: int, confidence: float, rounds: int) -> DataFrame | None:
    """The contexts that lead to identifiers, by repeated scoring of contexts and values; none if there are none.

    ``edges`` has ``context``, ``value`` and ``seed`` for each distinct pair.
    """
    # Only a context with enough values, one of them without a known form, can tell anything new.
    contexts = materialize(edges.groupBy("context").agg(F.count(F.lit(1)).alias("n"), F.min("seed").alias("known"))
                           .where((F.col("n") >= support) & ~F.col("known")).select("context"))
    if contexts.isEmpty():
        return None
    others = materialize(contexts.join(_followers(texts, contexts), "context", "left").fillna(0, ["others"]))
    edges = materialize(edges.join(contexts, "context").withColumn("belief", F.col("seed").cast("double")))
    for left in reversed(range(rounds)):
        score = F.col("belief") / (F.col("n") + F.col("others"))
        scored = materialize(edges.groupBy("context").agg(F.sum("belief").alias("belief"), F.count(F.lit(1)).alias("n"))
                             .where(F.col("belief") >= support).join(others, "context")
                             .select("context", score.alias("score")))
        if not left:
            return scored.where(F.col("score") >= confidence).select("context")
        # A value is doubted only if every context that leads to it is.
        doubt = F.exp(F.sum(F.log(1 - F.least("score", F.lit(0.999)))))
        values = materialize(edges.join(scored, "context").groupBy("value").agg((1 - doubt).alias("new")))
        edges = materialize(edges.join(values, "value", "left").select("context", "value", "seed", F.when(
            F.col("seed"), 1.0).otherwise(F.coalesce("new", F.lit(0.0))).alias("belief")))


def find_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", support: int = 5,
                       confidence: float = 0.6, rounds: int = 3) -> DataFrame:
    """Spans of personal data in each document.

    A context is trusted if ``support`` different identifiers or more follow it
    and they make up ``confidence`` of all that follows.

    Returns per input row the id, ``base`` (spans of the four kinds with a form
    of their own) and ``spans`` (those and learned ones), arrays of (kind, start,
    end) in this order; positions are code points, the end is exclusive and
    ``kind`` indexes ``KINDS``.  Null and empty texts have no spans; repeated
    rows and rows with a null id are each treated on their own, and count once
    as evidence.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("__id"), whole_text(text_col).alias("__text"))
    text = F.col("__text")
    # What has a known form is matched first, so that no part of it is taken for a number.
    loose = f"(?:{EMAIL}|{PHONE}|{IP})|({NUMBER})"
    base = F.concat(*[_matches(text, KINDS.index(kind), hint, pattern, valid) for kind, hint, pattern, valid in (
        ("email", "@", EMAIL, lambda v: F.lit(True)), ("ip", "[0-9]", IP, _is_ip),
        ("card", "[0-9]", CARD, _is_card), ("phone", r"\+", PHONE, _is_phone))])
    found = materialize(texts.select("__id", F.monotonically_increasing_id().alias("__row"), base.alias("__base"),
                                     _matches(text, LEARNED, "[0-9]", loose, lambda v: ~_is_card(v), 1).alias("__loose")))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    rows = found.select("__id", "__row", F.array_sort(F.transform("__base", place)).alias("base"))

    edges = materialize(found.select(F.explode(F.concat("__base", "__loose")).alias("s")).where("s.context != ''")
                        .groupBy("s.context", F.lower("s.value").alias("value"))
                        .agg(F.max(F.col("s.kind") < LEARNED).alias("seed")))
    trusted = _trusted(edges, texts, support, confidence, rounds)
    if trusted is None:
        return rows.select(F.col("__id").alias(id_col), "base", F.col("base").alias("spans"))
    learned = (found.select("__row", F.explode("__loose").alias("s")).withColumn("context", F.col("s.context"))
               .join(trusted, "context").groupBy("__row").agg(F.collect_list(place(F.col("s"))).alias("learned")))
    spans = F.concat("base", F.coalesce("learned", F.array().cast("array<struct<kind:int,start:int,end:int>>")))
    return rows.join(materialize(learned), "__row", "left").select(
        F.col("__id").alias(id_col), "base", F.array_sort(spans).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
