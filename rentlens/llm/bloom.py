"""Bloom filters of a fixed size, built and tested with ordinary DataFrame operations.

A filter is a table of 64-bit words.  It never has more than ``slots / 64``
rows, whatever the input, so it can always be broadcast; with more keys it
only lets more rows through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import materialize_in_turns

SLOTS = 1 << 25
HASHES = 2


def _slots(column: str, slots: int):
    return [F.pmod(F.xxhash64(F.col(column), F.lit(seed)), F.lit(slots)) for seed in range(HASHES)]


def build(keys: DataFrame, column: str, repeated: bool = False, slots: int = SLOTS) -> DataFrame:
    """The filter of all values in ``column``, or of those that may occur more than once."""
    rows = keys.select(F.explode(F.array(*_slots(column, slots))).alias("slot")).groupBy("slot").count()
    if repeated:
        rows = rows.filter("count > 1")
    words = rows.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
    return materialize_in_turns(words)


def mark(rows: DataFrame, column: str, bloom: DataFrame, flag: str = "maybe", slots: int = SLOTS) -> DataFrame:
    """``rows`` with a boolean ``flag``: false only where the value is certainly not in the filter."""
    names = rows.columns
    hit = F.lit(True)
    for i, slot in enumerate(_slots(column, slots)):
        side = F.broadcast(bloom.select(F.col("word").alias(f"__word{i}"), F.col("bits").alias(f"__bits{i}")))
        rows = rows.withColumn(f"__slot{i}", slot)
        rows = rows.join(side, F.expr(f"__slot{i} div 64 = __word{i}"), "left")
        hit = hit & F.expr(f"coalesce(shiftright(__bits{i}, cast(__slot{i} % 64 as int)) & 1L, 0L) = 1L")
    return rows.select(*names, hit.alias(flag))


def matching(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``ids``; rows that cannot match are dropped before the shuffle."""
    wanted = ids.select(F.col(column).alias("__wanted"))
    near = mark(rows, column, build(ids, column), "__maybe").filter("__maybe").drop("__maybe")
    return near.join(wanted, near[column] == F.col("__wanted"), "left_semi")


def without(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is not in ``ids``, null ones included; most pass without a shuffle."""
    gone = ids.select(F.col(column).alias("__gone"))
    marked = mark(rows, column, build(ids, column), "__maybe")
    near = marked.filter("__maybe")
    return marked.filter("not __maybe").unionByName(
        near.join(gone, near[column] == F.col("__gone"), "left_anti")).drop("__maybe")
