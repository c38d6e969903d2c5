"""Line-first cleaning of documents, in DataFrame expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import SPACE, let, whole_text

SYMBOLS = r"[#*$%&|<>]"
# Notices that sites add to their pages.
BOILERPLATE = (r"(?i)\b(?=[aclgprtjs])(all rights reserved|licen[sc]ed under|released under the|general public license"
               r"|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies"
               r"|javascript (is|must be)|copyright \(c\)|subscribe to our)")
MIN_WORDS = 50


def _size_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def line_fault(line: Column) -> Column:
    """The first rule that a line breaks, or null.

    ``punctuation``: symbols or exclamation marks make up over a tenth of it,
    or it is shouted.  ``navigation``: three or more menu separators.
    ``boilerplate``: a legal or site notice.
    """
    marks = F.length(line) - _size_without(line, r"[#*$%&<>!=_~^]+")
    shouted = (F.length(line) >= 30) & (F.upper(line) == line) & (F.lower(line) != line)
    return (F.when(line.rlike(r"[|»•>]\x20(?:[^|»•>]*[|»•>]\x20){2}"), "navigation")
            .when((marks * 10 > F.length(line)) | shouted, "punctuation")
            .when(line.rlike(BOILERPLATE), "boilerplate"))


def _has_equal(items: Column, item: Column, i: Column, key: Callable[[Column], Column]) -> Column:
    """Whether ``item``, at ``i`` in a sorted array, equals a neighbour in ``key``."""
    return key(F.get(items, i + 1)).eqNullSafe(key(item)) | key(F.get(items, i - 1)).eqNullSafe(key(item))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are sorted by hash, so equal ones become neighbours.  A first sort
    packs half of the hash and the place into one number, which is fast; only
    windows that share that half are sorted by their whole hash.
    """
    def covered(windows: Column) -> Column:
        starts = F.array_sort(F.transform(F.filter(windows, lambda w, i: _has_equal(windows, w, i, lambda x: x["h"])),
                                          lambda w: w["i"]))
        zero = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, zero, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])

    def window(ws: Column, i: Column) -> Column:
        return F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))

    places = F.lit((1 << 30) - 1)

    def likely(ws: Column) -> Column:
        packed = F.sort_array(F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
            lambda _, i: window(ws, i).bitwiseAND(F.lit(-(1 << 30))).bitwiseOR(i.cast("long"))))
        return let(packed, lambda ps: F.filter(ps, lambda p, i: _has_equal(ps, p, i, lambda x: F.shiftright(x, 30))))

    def exact(ws: Column) -> Column:
        return F.sort_array(F.transform(likely(ws), lambda p: F.struct(
            window(ws, p.bitwiseAND(places).cast("int")).alias("h"), p.bitwiseAND(places).alias("i"))))

    return let(words, lambda ws: let(exact(ws), covered))


def clean_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", max_lost: float = 0.3) -> DataFrame:
    """Remove bad lines from each document, then reject documents that lose too much.

    Returns per input row the id, counts over the whole text (``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``),
    ``base_failed`` (under 50 words, or over half of them in repeated
    three-word windows), ``kept``, ``lost_chars``, ``faults`` (lines removed
    by rule) and ``clean_text``.  ``kept`` is false if ``base_failed`` or if
    over ``max_lost`` of the characters were in removed lines.  A null or empty
    text has no words and is not kept.
    """
    text = F.col("__text")
    # One step per select: Spark keeps a costly column that is used twice as it is.
    rows = docs.select(F.col(id_col), whole_text(text_col).alias("__text"))
    rows = rows.select(
        id_col, "__text", F.array_remove(F.split(text, SPACE + "+"), "").alias("__words"),
        F.transform(F.split(text, "\n"), lambda s: F.struct(s.alias("line"), line_fault(s).alias("fault")))
        .alias("__lines"))
    lines, words = F.col("__lines"), F.col("__words")
    with_word = F.transform(F.filter(lines, lambda s: s["line"].rlike(r"[^\x20\x09-\x0D]")), lambda s: s["line"])
    bad = F.filter(lines, lambda s: s["fault"].isNotNull())
    rows = rows.select(
        id_col, F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - _size_without(text, SYMBOLS + "+")).cast("long").alias("n_symbols"),
        let(with_word, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"), F.length(text).alias("__chars"),
        F.transform(bad, lambda s: s["fault"]).alias("faults"),
        F.aggregate(bad, F.lit(0).cast("long"), lambda n, s: n + F.length(s["line"])).alias("lost_chars"),
        F.array_join(F.transform(F.filter(lines, lambda s: s["fault"].isNull()), lambda s: s["line"]), "\n")
        .alias("clean_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("lost_chars") <= max_lost * F.col("__chars"))).alias("kept"),
        "lost_chars", "faults", "clean_text")
