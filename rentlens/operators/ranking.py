"""Running totals and positions in sorted order that many tasks share, even where one key holds most rows.

A window function sends all rows of a key to one task.  Here the rows are first
dealt out in ranges of the sort order, so that a large key spans several
partitions.  Each part of a key is summed up on its own, and a narrow table with
one row for each key and partition tells what comes before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import materialize

# How a total of earlier parts joins a total within one part.
JOINED = {"sum": lambda a, b: a + F.coalesce(b, F.lit(0)),
          "bit_xor": lambda a, b: a.bitwiseXOR(F.coalesce(b, F.lit(0)))}


def with_running(rows: DataFrame, keys: Sequence[str], order: Sequence[str], totals: dict[str, Column],
                 how: str = "sum") -> DataFrame:
    """``rows`` with one whole-number column for each of ``totals``: its sum up to and including the row.

    Rows are taken in ascending ``order`` (nulls first) among those with equal
    ``keys``; ``order`` must tell any two rows of a key apart, or rows that tie
    must be equal.  Null keys form a key of their own.  ``how`` is ``sum`` or
    ``bit_xor``.
    """
    combine = getattr(F, how)
    ranged = materialize(rows.withColumns({f"__v_{name}": value for name, value in totals.items()})
                         .repartitionByRange(*keys, *order).withColumn("__part", F.spark_partition_id()))
    here = Window.partitionBy(*keys, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({name: combine(f"__v_{name}").over(here) for name in totals})
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*keys, "__part").agg(*[combine(f"__v_{name}").alias(f"__t_{name}") for name in totals])
    before = parts.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col("__part").alias("__p"),
                          *[combine(f"__t_{name}").over(earlier).alias(f"__b_{name}") for name in totals])
    # A key within one partition has nothing before it: only keys that span several need the join's right side.
    before = before.where(" or ".join(f"__b_{name} is not null" for name in totals))
    same = F.col("__part") == F.col("__p")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__k{i}"))
    joined = local.join(before, same, "left")
    return joined.select(*rows.columns, *[JOINED[how](F.col(name), F.col(f"__b_{name}")).alias(name)
                                          for name in totals])


def with_position(rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str = "position") -> DataFrame:
    """``rows`` with the place of each, from 0, among those with equal ``keys`` in ascending ``order``."""
    return with_running(rows, keys, order, {column: F.lit(1)}).withColumn(column, F.col(column) - 1)
