"""The prefix tree of many conversations, built from whole distinct sequences.

Equal conversations are collapsed into one sequence with a weight and the list
of those that end there.  One conversation stands for each sequence; only its
prefixes are counted, times the weight.  Sequences that are a beginning of
another are told from the leaves by an anti-join.  A node is known by its depth
and a digest of all turns so far, so no text is joined or compared.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import whole_text
from rentlens.operators.ranking import with_position, with_running
from rentlens.session import materialize

NODE = ["depth", "a", "b"]
ABOVE = ["above_depth", "above_a", "above_b"]


def _digest(*parts) -> list:
    """120 bits of the SHA-256 of the parts, as two numbers."""
    hexed = F.sha2(F.concat_ws(":", *parts).cast("binary"), 256)
    return [F.conv(F.substring(hexed, at, 15), 16, 10).cast("long") for at in (1, 16)]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's nodes: after each turn, all digests so far combined."""
    rows = with_position(turns, ["conv"], ["turn", "role", "turn_a", "turn_b"], "depth")
    rows = rows.withColumn("depth", F.col("depth") + 1)
    own = _digest(F.col("depth"), F.col("turn_a"), F.col("turn_b"))
    rows = materialize(rows.select("conv", "depth", "chars", own[0].alias("own_a"), own[1].alias("own_b")))
    rows = with_running(rows, ["conv"], ["depth"], {"a": F.col("own_a"), "b": F.col("own_b")}, "bit_xor")
    return materialize(rows.select("conv", *NODE, "chars", (F.col("depth") - 1).alias(ABOVE[0]),
                                   F.col("a").bitwiseXOR(F.col("own_a")).alias(ABOVE[1]),
                                   F.col("b").bitwiseXOR(F.col("own_b")).alias(ABOVE[2])))


def _hash_parts(batches):
    """SHA-256 of each node's texts, which come in order and may be spread over batches."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*NODE, "ends"])
    for batch in batches:
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
            if key != node:
                if node:
                    yield row()
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if node:
        yield row()


def _end_lists(ends: DataFrame) -> DataFrame:
    """The digest of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined in the parts that a range partition holds, so a sequence
    that very many conversations share is listed by many tasks; one task then
    reads the parts one by one.
    """
    parts = materialize(ends.repartitionByRange(*NODE, "conv").withColumn("part", F.spark_partition_id()))
    parts = parts.groupBy(*NODE, "part").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(
        _hash_parts, "depth long, a long, b long, ends string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    Turns follow ``turn``, null first; ties go by role and then by a digest of
    the text.  Null roles and texts count as empty, and repeated rows are
    repeated turns.  ``conversations`` may name ids of conversations without any
    turn.  Without conversations there are no rows.

    Returns ``conv_id`` (the smallest that begins this way), ``depth`` (turns),
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes at or below), ``saved_tokens`` (summed over
    the node and all below it: characters of the last text, for every
    conversation but the first) and ``ends_sha256`` (SHA-256 of the ids of the
    conversations that end here, ascending and joined by commas).
    """
    role = F.coalesce(F.col(role_col).cast("string"), F.lit(""))
    digest = _digest(F.length(role), role, whole_text(text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
                        digest[0].alias("turn_a"), digest[1].alias("turn_b"),
                        F.length(whole_text(text_col)).cast("long").alias("chars"))
    paths = _prefixes(rows)
    ids = paths.select("conv", *NODE)
    none = [F.lit(0).cast("long").alias(c) for c in NODE]
    ids = ids.unionByName(turns.select(F.col(conv_col).alias("conv"), *none))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(conv_col).alias("conv"), *none))
    ends = materialize(ids.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("last")).select("conv", "last.*"))

    # Whole sequences with their weight; the smallest conversation stands for each.
    sequences = materialize(ends.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("weight")))
    steps = paths.join(sequences.select("conv", "weight"), "conv")
    inner = steps.select(*[F.col(x).alias(n) for x, n in zip(ABOVE, NODE)]).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv", F.lit(1).alias("leaf"))
    root = sequences.select("conv", *none, F.lit(0).cast("long").alias("chars"),
                            *[F.lit(None).cast("long").alias(x) for x in ABOVE], "weight")
    steps = materialize(steps.select(*root.columns).unionByName(root).join(leaves, "conv", "left"))

    nodes = materialize(steps.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.max("chars").alias("chars"), *[F.max(x).alias(x) for x in ABOVE])
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))
    # Each node is saved once, by its own conversation.  What lies below a node is all that the
    # conversations through it save, less what its own conversation saves further up.
    total = nodes.groupBy("conv").agg(F.sum("saved").alias("total"))
    below = steps.join(total, "conv", "left").groupBy(*NODE).agg(F.sum(F.coalesce("total", F.lit(0))).alias("below"))
    up = with_running(nodes, ["conv"], ["depth"], {"so_far": F.col("saved")})
    children = nodes.groupBy(*[F.col(x).alias(n) for x, n in zip(ABOVE, NODE)]).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(*[F.col(n).alias(x) for x, n in zip(ABOVE, NODE)], F.col("conv").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (up.join(below, NODE).join(children, NODE, "left").join(_end_lists(ends), NODE, "left")
            .join(parents, ABOVE, "left").select(
                F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                (F.col("below") - F.col("so_far") + F.col("saved")).alias("saved_tokens"),
                F.coalesce("ends", F.lit(nothing)).alias("ends_sha256")))
