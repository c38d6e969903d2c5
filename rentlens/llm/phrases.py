"""Collocations: word sequences that occur far more often together than apart.

Texts are parsed into chunks that begin at words chosen by their content, so
repeated passages give the same chunks wherever they stand.  Each distinct chunk
is counted once and kept with its frequency; phrases are then counted inside
distinct chunks only, weighted by that frequency.  A chunk also holds the words
that follow it, as many as a phrase can reach over its end, and a phrase belongs
to the chunk it begins in: none is lost or counted twice.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.words import U64, Words, chain, hash_spans, hash_table, mix, pieces, ragged
from rentlens.session import materialize

BREAKS = [*b".,;:!?", *range(0x0A, 0x0E)]  # no phrase crosses these
BLANKS = [0x20, 0x09]
LONGEST = 4
TRIGGER = 16  # one word in so many begins a chunk
BLOCK = 2 << 20  # longer texts are taken in parts
FILTER_BITS = 1 << 27  # a filter never takes more than 16 MB

_BREAK = re.compile(r"[.,;:!?\x0A-\x0D]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes at each start as strings."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    picked = np.ascontiguousarray(data[ragged(starts, sizes)])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(picked)).cast(pa.string())


def _salts(langs: pa.Array) -> np.ndarray:
    """A number for the language of each row, the same in every task."""
    coded = langs.dictionary_encode()
    names = [n.encode() or b"\0" for n in coded.dictionary.to_pylist()]
    data = np.frombuffer(b"".join(names), np.uint8)
    starts = np.cumsum([0, *map(len, names)])[:-1]
    return hash_spans(data, starts, hash_table())[coded.indices.to_numpy()]


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one row for each distinct key, and the exact sum of its weights."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    return order[first], np.add.reduceat(weights[order], first)


def _blocks(batches):
    """The rows in parts of bounded size; a long text is cut where no phrase can cross."""
    for part in pieces(batches, "text", BLOCK):
        if part.num_rows > 1 or len(text := part.column("text")[0].as_py() or "") <= BLOCK:
            yield part
            continue
        lang, at = part.column("lang"), 0
        while at < len(text):
            cut = _BREAK.search(text, at + BLOCK)
            stop = cut.end() if cut else len(text)
            yield pa.RecordBatch.from_arrays([lang, pa.array([text[at:stop]])], ["lang", "text"])
            at = stop


def _parse(batches):
    is_break = np.zeros(256, bool)
    is_break[BREAKS] = True
    for part in _blocks(batches):
        words = Words(part.column("text"), BLANKS + BREAKS)
        total = len(words.hashes)
        if not total:
            continue
        breaks = np.concatenate([[0], np.cumsum(is_break[words.data])])
        fresh = np.ones(total + 1, bool)  # words that begin a piece
        fresh[1:-1] = breaks[words.starts[1:]] > breaks[words.ends[:-1]]
        fresh[words.first] = True
        heads = np.flatnonzero(fresh)
        begin = np.flatnonzero(fresh[:-1] | (words.hashes % U64(TRIGGER) == 0))
        end = np.append(begin[1:], total)
        stop = np.minimum(end + LONGEST - 1, heads[np.searchsorted(heads, begin, "right")])
        size = stop - begin
        inside = ragged(begin, size)
        place = np.arange(len(inside)) - np.repeat(np.cumsum(size) - size, size)
        doc = np.searchsorted(words.first, begin, "right") - 1
        key = np.add.reduceat(mix(words.hashes[inside] + place.astype(U64) * U64(0x9E3779B97F4A7C15)),
                              np.cumsum(size) - size)
        key = mix(key ^ mix(_salts(part.column("lang"))[doc] + (end - begin).astype(U64)))
        one, count = _summed(key, np.ones(len(key), np.int64))
        picked = ragged(begin[one], size[one])
        length = words.ends[picked] - words.starts[picked] + 1
        # Each word and the byte behind it, which becomes a space.
        text = np.append(_LOWER[words.data], np.uint8(32))[ragged(words.starts[picked], length)]
        ends = np.cumsum(length)
        text[ends - 1] = 32
        edges = np.concatenate([[0], ends[np.cumsum(size[one]) - 1]])
        yield pa.RecordBatch.from_arrays(
            [part.column("lang").take(pa.array(doc[one])), _strings(text, edges[:-1], np.diff(edges)),
             pa.array((end - begin)[one].astype(np.int32)), pa.array(count)], ["lang", "chunk", "body", "count"])


def _grams(words: Words, n: int, salts: np.ndarray) -> np.ndarray:
    """A key for the ``n`` words from each word on, also across the end of a text."""
    run = words.hashes
    for i in range(1, n):
        run = chain(run[:-1], words.hashes[i:])
    return chain(np.repeat(salts, np.diff(words.first))[:len(run)], run)


def _count(n: int, known):
    """Weighted phrases of ``n`` words; with ``known``, only those whose shorter parts may be frequent."""
    def run(batches):
        for part in pieces(batches, "chunk", BLOCK):
            words = Words(part.column("chunk"), BLANKS)
            size, salts = np.diff(words.first), _salts(part.column("lang"))
            chunk = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(chunk)) - words.first[chunk]
            begins = np.flatnonzero((place < part.column("body").to_numpy()[chunk]) & (place + n <= size[chunk]))
            if known is not None and len(begins):
                bits = known.value
                slot = _grams(words, n - 1, salts) % U64(len(bits) * 8)
                likely = (bits[slot >> U64(3)] >> (slot & U64(7)).astype(np.uint8)) & 1 == 1
                begins = begins[likely[begins] & likely[begins + 1]]
            if not len(begins):
                continue
            one, total = _summed(_grams(words, n, salts)[begins], part.column("count").to_numpy()[chunk[begins]])
            first = begins[one]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(chunk[first])),
                 _strings(words.data, words.starts[first], words.ends[first + n - 1] - words.starts[first]),
                 pa.array(total)], ["lang", "phrase", "count"])
    return run


def _slots(n: int, bits: int):
    def run(batches):
        for part in pieces(batches, "phrase", BLOCK):
            words = Words(part.column("phrase"), BLANKS)
            keys = _grams(words, n, _salts(part.column("lang")))[words.first[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array((keys % U64(bits)).astype(np.int64))], ["slot"])
    return run


def _filter(frequent: DataFrame, n: int):
    """A shared bitmap of the frequent phrases of ``n`` words.

    It grows with their number up to ``FILTER_BITS``; beyond that it lets more
    rare phrases through to the count, which changes no result.
    """
    bits = 1 << 16
    while bits < min(16 * frequent.count(), FILTER_BITS):
        bits *= 2
    slots = frequent.select("lang", "phrase").mapInArrow(_slots(n, bits), "slot long")
    found = slots.groupBy(F.expr("slot div 32").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits")).toPandas()
    table = np.zeros(bits // 32, "<u4")
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return frequent.sparkSession.sparkContext.broadcast(table.view(np.uint8))


def count_phrases(docs: DataFrame, least: int = 30, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """How often each phrase of one to four words occurs, for those that occur ``least`` times or more.

    Returns ``lang``, ``phrase``, ``words``, ``count``, and a second table with
    each language's number of words, ``lang`` and ``n``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    chunks = texts.mapInArrow(_parse, "lang string, chunk string, body int, count long")
    chunks = materialize(chunks.groupBy("lang", "chunk", "body").agg(F.sum("count").alias("count")))
    found, known = None, None
    for n in range(1, LONGEST + 1):
        counted = chunks.mapInArrow(_count(n, known), "lang string, phrase string, count long")
        frequent = materialize(counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
                               .where(F.col("count") >= least))
        known = _filter(frequent, n) if n < LONGEST else None
        frequent = frequent.select("lang", "phrase", F.lit(n).alias("words"), "count")
        found = frequent if found is None else found.unionByName(frequent)
    return found, chunks.groupBy("lang").agg(F.sum(F.col("body") * F.col("count")).alias("n"))


def _part(first, size):
    return F.array_join(F.slice("parts", first, size), " ")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, covered: int = 80, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose parts rarely occur apart.

    Texts are lower-cased (A-Z) and phrases never cross punctuation or line
    ends.  Cut in two, a phrase with count ``a`` and parts with counts ``l`` and
    ``r`` scores floor(2000000 a / (l + r)); the lowest-scoring cut counts.  A
    phrase is left out if a longer one around it has at least ``covered`` percent
    of its count.  A null language is ``und``; null and empty texts have no
    words, repeated rows count as often as they occur, and an empty table gives
    an empty result.

    Returns ``lang``, ``rank`` (by score, count, then phrase), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (the language's words) and ``score``.
    """
    found, sizes = count_phrases(docs, least, text_col, lang_col)
    longer = found.where("words > 1").withColumn("parts", F.split("phrase", " "))
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "cut", _part(F.lit(1), F.col("cut")).alias("left"),
        _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    part = lambda name, value: found.select("lang", F.col("phrase").alias(name), F.col("count").alias(value))
    exact = "cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + cast(r as decimal(20,0))) as long)"
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(exact))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    spots = F.explode(F.expr("flatten(transform(sequence(2, words - 1), w -> transform("
                             "sequence(1, words - w + 1), i -> array_join(slice(parts, i, w), ' '))))"))
    around = (longer.where("words > 2").select("lang", spots.alias("phrase"), F.col("count").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    swallowed = F.expr(f"coalesce(100 * cast(around as decimal(20,0)) >= {covered} * cast(a as decimal(20,0)), false)")
    left = scored.join(around, ["lang", "phrase"], "left").where(~swallowed)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                           "n", "score")
