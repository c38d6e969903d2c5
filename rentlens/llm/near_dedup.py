"""Near duplicates: SuperMinHash signatures, banding, exact verification, grouping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm import bloom
from rentlens.llm.components import connected_components
from rentlens.llm.words import U64, Words, chain, mix, pieces, shingles
from rentlens.session import materialize

ROWS, BANDS = 5, 25  # two sets at a similarity of 0.8 share no band once in 20,000 times
SLOTS = ROWS * BANDS
RANK_BITS = 25
BLOCK = 64  # documents that are compared with as many others at once


def superminhash(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Signatures of sets; set ``d`` is ``values[first[d]:first[d + 1]]``.

    Each element puts the numbers 0 + r, 1 + r', 2 + r'' ... into the slots in an
    order of its own (a shuffle), and a slot keeps its smallest number.  All
    elements take their first step together, then their second; a set is
    finished once all its slots hold numbers that no later step can beat.
    """
    n = len(first) - 1
    out = np.full(n * SLOTS, np.iinfo(np.uint32).max, np.uint32)
    owner = np.repeat(np.arange(n), np.diff(first))
    order = None
    for step in range(SLOTS):
        random = mix(values + U64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        number = (random & U64((1 << RANK_BITS) - 1)).astype(np.uint32) | np.uint32(step << RANK_BITS)
        pick = step + ((random >> U64(32)) % U64(SLOTS - step)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(values))
            slot = order[rows, pick]
            order[rows, pick] = order[rows, step]
        np.minimum.at(out, owner * SLOTS + slot, number)
        if step in (0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89):
            done = out.reshape(n, SLOTS).max(axis=1, initial=0) < np.uint32((step + 1) << RANK_BITS)
            going = ~done[owner]
            if not going.any():
                break
            if order is None:
                order = np.broadcast_to(np.arange(SLOTS, dtype=np.uint8), (int(going.sum()), SLOTS)).copy()
                order[np.arange(len(order)), pick[going]] = 0
            else:
                order = order[going]
            values, owner = values[going], owner[going]
    return out.reshape(n, SLOTS)


def _sets(batches, text_col: str, id_col: str, n: int):
    for batch in pieces(batches, text_col, 512 << 10):
        values, first = shingles(Words(batch.column(text_col)), n)
        yield batch.column(id_col), values, first


def _signatures(text_col: str, id_col: str, n: int):
    def run(batches):
        for ids, values, first in _sets(batches, text_col, id_col, n):
            size = np.diff(first)
            some = size > 0
            digests = []
            for seed in (1, 2):  # equal sets have equal sums, whatever the order
                digest = np.zeros(len(size), U64)
                if some.any():
                    digest[some] = np.add.reduceat(mix(values ^ U64(seed)), first[:-1][some])
                digests.append(pa.array(digest.view(np.int64)))
            signature = superminhash(values, first).astype(U64).reshape(len(size), BANDS, ROWS)
            key = np.broadcast_to(np.arange(BANDS, dtype=U64), (len(size), BANDS))
            for i in range(ROWS):
                key = chain(key, signature[:, :, i])
            keys = pa.ListArray.from_arrays(np.arange(0, key.size + 1, BANDS, dtype=np.int32),
                                            np.ascontiguousarray(key).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([ids, pa.array(size.astype(np.int64)), *digests, keys],
                                             ["id", "n_shingles", "digest_a", "digest_b", "bands"])
    return run


def _shingle_rows(text_col: str, id_col: str, n: int):
    def run(batches):
        for ids, values, first in _sets(batches, text_col, id_col, n):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(first.astype(np.int32), values.view(np.int64))], ["id", "shingles"])
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sum")).filter(
        f"100 * both >= {percent} * (sum - both)").select("a", "b")


def _compare_blocks(percent: int):
    """The links between two small blocks of documents, from the number of shingles that each pair shares."""
    def run(batches):
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                sides = []
                for side in ("a", "b"):
                    docs = batch.column(f"docs_{side}")[row].values
                    shingles = docs.field("shingles")
                    sides.append((docs.field("id"), docs.field("root").to_numpy(zero_copy_only=False),
                                  np.diff(shingles.offsets.to_numpy()), shingles.flatten().to_numpy()))
                (ids_a, root_a, size_a, set_a), (ids_b, root_b, size_b, set_b) = sides
                distinct, column = np.unique(np.concatenate([set_a, set_b]), return_inverse=True)
                owner = np.repeat(np.arange(len(size_a) + len(size_b)), np.concatenate([size_a, size_b]))
                order = np.argsort(column, kind="stable")
                column, owner = column[order], owner[order]
                both = np.zeros((len(size_a), len(size_b)))
                for low in range(0, len(distinct), 4096):
                    part = slice(*np.searchsorted(column, [low, low + 4096]))
                    has = np.zeros((len(size_a) + len(size_b), 4096), np.float32)
                    has[owner[part], column[part] - low] = 1
                    both += has[:len(size_a)] @ has[len(size_a):].T
                linked = 100 * both >= percent * (size_a[:, None] + size_b - both)
                i, j = np.nonzero(linked & (root_a[:, None] != root_b))
                found.append(pa.RecordBatch.from_arrays([ids_a.take(pa.array(i)), ids_b.take(pa.array(j))], ["a", "b"]))
            yield from found
    return run


def _rest(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that are not yet in one group.

    Members outside the hub's group are compared with all others.  Both are
    dealt into blocks of about ``BLOCK`` documents, and only links leave the
    comparison of two blocks, so no pairs are written out.
    """
    id_type = sets.schema["id"].dataType.simpleString()
    hub_root = grouped.filter("id = hub").select("bucket", F.col("root").alias("hub_root"))
    marked = grouped.join(hub_root, "bucket").withColumn("apart", F.col("root") != F.col("hub_root"))
    sizes = materialize(marked.groupBy("bucket").agg(F.count_if("apart").alias("n_apart"), F.count(F.lit(1)).alias("n"))
                        .filter("n_apart > 0"))
    rows = materialize(marked.join(sizes, "bucket").filter("id != hub").join(sets, "id"))

    def blocks(side: str, some: DataFrame, n: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.expr(f"{n} div {BLOCK} + 1"))
        return materialize(some.groupBy("bucket", block.alias("block")).agg(
            F.collect_list(F.struct("id", "root", "shingles")).alias(f"docs_{side}")).drop("block"))

    pairs = blocks("a", rows.filter("apart"), "n_apart").join(blocks("b", rows, "n"), "bucket")
    return pairs.select("docs_a", "docs_b").mapInArrow(_compare_blocks(percent), f"a {id_type}, b {id_type}").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", n: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a similarity of ``percent`` or more.

    Words are compared with A-Z in lower case.  Documents with equal sets are
    handled as one.  The others are compared where they share a band of the
    signature: first all members of a bucket with its smallest, which joins most
    of a group of copies at once, then the members that are still in different
    groups with each other, in blocks.  Every link is confirmed on the full sets.

    Returns per input row the id, ``n_shingles``, ``component_id`` (smallest id
    reachable by links, its own included) and ``kept`` (it is that id).  A null
    or empty text has no shingles and is linked with nothing.  Ids should not be
    null; rows repeated with one id share their result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col))
    signed = materialize(texts.mapInArrow(
        _signatures(text_col, id_col, n),
        f"id {id_type}, n_shingles long, digest_a long, digest_b long, bands array<long>"))
    filled = signed.filter("n_shingles > 0")
    same = materialize(filled.groupBy("digest_a", "digest_b", "n_shingles").agg(F.min("id").alias("first_id")))
    # One document of each distinct set, in the buckets of its bands.
    alone = filled.join(same.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    banded = alone.select("id", F.explode("bands").alias("bucket"))
    hubs = materialize(banded.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
                       .filter("hub < last").select("bucket", "hub"))
    members = materialize(banded.join(hubs, "bucket"))
    wanted = materialize(members.select("id").distinct())
    near = bloom.matching(texts, wanted.withColumnRenamed("id", id_col), id_col)
    sets = materialize(near.mapInArrow(_shingle_rows(text_col, id_col, n), f"id {id_type}, shingles array<long>")
                       .dropDuplicates(["id"]))

    star = materialize(members.filter("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
    links = materialize(_verified(star, sets, percent))
    roots = connected_components(links)
    grouped = members.join(roots, members["id"] == roots["node"], "left").select(
        "bucket", "hub", "id", F.coalesce("root", "id").alias("root"))
    more = materialize(_rest(materialize(grouped), sets, percent))
    roots = connected_components(links.union(more))

    placed = signed.join(same, ["digest_a", "digest_b", "n_shingles"], "left").select(
        "id", "n_shingles", F.coalesce("first_id", "id").alias("first_id"))
    root = F.coalesce("root", "first_id")
    return placed.join(roots, placed["first_id"] == roots["node"], "left").select(
        F.col("id").alias(id_col), "n_shingles", root.alias("component_id"), F.col("id").eqNullSafe(root).alias("kept"))
