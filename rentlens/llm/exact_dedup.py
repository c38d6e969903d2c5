"""Exact duplicates: only rows that may be repeated are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm import bloom
from rentlens.llm.common import SPACE, whole_text
from rentlens.session import materialize


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Find documents whose text is equal once each run of white space counts as one space.

    The first pass over the text digests builds a Bloom filter of the digests
    that may occur twice.  The second lets every other row straight through;
    only the possible repeats are grouped, and joined with their group.

    Returns one row per input row: the id, ``keep_id`` (smallest id of equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as
    empty.  A null id is never chosen while a group has another; rows repeated
    with one id share their decision.  An empty table gives an empty result.
    """
    normal = F.regexp_replace(whole_text(text_col), SPACE + "+", " ")
    digests = materialize(docs.select(F.col(id_col), F.sha2(normal.cast("binary"), 256).alias("text_sha256")))
    repeats = bloom.build(digests, "text_sha256", repeated=True)
    marked = bloom.mark(digests, "text_sha256", repeats)
    maybe = marked.filter("maybe")
    # Written first, so that the join below is between two plain shuffles and
    # Spark can split a group of copies that fills a partition.
    groups = materialize(maybe.groupBy("text_sha256")
                         .agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                         .filter("group_size > 1"))
    single = [F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size")]
    alone = marked.filter("not maybe").select(id_col, "text_sha256", *single)
    found = maybe.join(groups, "text_sha256", "left").select(
        id_col, "text_sha256",
        F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
    return alone.unionByName(found).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
