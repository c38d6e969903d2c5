"""Remove passages that also stand in an earlier document, with suffixes sorted by induction.

Sorting every suffix of a corpus would take many times its size on disk.  Only
suffixes near an *anchor* can matter: of all groups of ``GROUP`` bytes in a
window of ``LENGTH``, the one with the smallest hash.  Equal windows have equal
anchors, so a window is repeated only if its anchor is.

Around repeated anchors, Spark's disk-backed sort orders the suffixes that begin
at the anchor.  The order of the suffixes that begin one byte earlier is then
induced by moving each into the bucket of that byte, the lengths of common
prefixes being carried along, and so on to the start of the earliest window.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm import bloom
from rentlens.llm.common import whole_text
from rentlens.llm.words import U64, buffer, mix, pack, pieces, unpack
from rentlens.session import materialize, materialize_in_turns

LENGTH = 50
GROUP = 20
BEFORE = LENGTH - GROUP  # the earliest window with an anchor begins this far before it
BUCKETS = 512
OUTSIDE = 0xFF  # no byte of UTF-8 text


def _slide(x: np.ndarray, width: int, better) -> np.ndarray:
    """``better`` (minimum or maximum) of each element and the ``width - 1`` after it; the end is left shorter."""
    x, done = x.copy(), 1
    while done < width:
        step = min(done, width - done)
        x[:-step] = better(x[:-step], x[step:]) if step < len(x) else x[:-step]
        done += step
    return x


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows that lie within one text."""
    n = len(data)
    if n < LENGTH:
        return np.empty(0, np.int64), np.empty(0, U64)
    hashes, done, factor = data.astype(U64) + U64(1), 1, 0x9E3779B97F4A7C15
    first = hashes
    for size in (2, 4, 5, 10, 20):  # a group's hash from those of its halves, or of all but its last byte
        tail, step = (hashes, done) if size == 2 * done else (first, done)
        grown = hashes * U64(pow(factor, size - done, 2 ** 64))
        grown[:n - step] += tail[step:]
        hashes, done = grown, size
    hashes = mix(hashes)
    rank = (hashes >> U64(32)).astype(np.uint32)
    lowest = _slide(rank, BEFORE + 1, np.minimum)
    size = np.diff(at)
    valid = np.zeros(n + 1, np.int32)
    long = size >= LENGTH
    valid[at[:-1][long]] += 1
    valid[at[1:][long] - LENGTH + 1] -= 1
    inside = np.cumsum(valid[:n]) > 0
    lowest[~inside] = 0
    # A group is an anchor if it is the lowest of some window that holds it.
    best = _slide(lowest[::-1], BEFORE + 1, np.maximum)[::-1]
    some = _slide(inside[::-1], BEFORE + 1, np.maximum)[::-1]
    place = np.flatnonzero((best == rank) & some)
    return place, hashes[place]


def _spread(text_col: str, id_col: str):
    """The anchors of a block of texts, sorted by hash and cut into buckets."""
    def run(batches):
        for batch in pieces(batches, text_col, 4 << 20):
            data, at = buffer(batch.column(text_col))
            place, hashes = anchors(data, at)
            owner = np.searchsorted(at, place, "right") - 1
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            hashes, ids = hashes[new], batch.column(id_col).to_numpy()[owner[new]]
            cuts = np.searchsorted(hashes >> U64(55), np.arange(BUCKETS + 1, dtype=U64))
            rows = [(b, pack(np.diff(hashes[low:high], prepend=U64(0)), "<u8"), pack(ids[low:high], "<i8"))
                    for b, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])) if low < high]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                    ["bucket", "hashes", "ids"])
    return run


def _repeated(batches):
    """(document, anchor) where the anchor's hash occurs in two documents or more."""
    def finish(hashes, ids):
        hashes, ids = np.concatenate(hashes), np.concatenate(ids)
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order], ids[order]
        same = np.zeros(len(hashes) + 1, bool)
        same[1:-1] = hashes[1:] == hashes[:-1]  # a document gives each hash once
        some = same[1:] | same[:-1]
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(hashes[some].view(np.int64))], ["id", "hash"])

    current, hashes, ids = None, [], []
    for batch in batches:
        for bucket, h, i in zip(*(batch.column(c).to_pylist() for c in ("bucket", "hashes", "ids"))):
            if bucket != current and hashes:
                yield finish(hashes, ids)
                hashes, ids = [], []
            current = bucket
            hashes.append(np.cumsum(unpack(h, "<u8"), dtype=U64))
            ids.append(unpack(i, "<i8"))
    if hashes:
        yield finish(hashes, ids)


def _surroundings(batches):
    """Each repeated anchor, with the bytes before it and from it on that its windows can cover.

    Bytes that several anchors of a batch share are given once, with the
    smallest and largest id of the documents that hold them.
    """
    for batch in pieces(batches, "text", 1 << 20):
        data, at = buffer(batch.column("text"))
        place, hashes = anchors(data, at)
        owner = np.searchsorted(at, place, "right") - 1
        wanted = batch.column("hashes")
        size = np.diff(wanted.offsets.to_numpy())
        listed = np.stack([np.repeat(np.arange(len(size)), size).astype(np.int64),
                           wanted.flatten().to_numpy()], axis=1)
        key = lambda who, h: mix(h.astype(U64) + who.astype(U64) * U64(0x9E3779B97F4A7C15))
        keep = np.isin(key(owner, hashes), key(listed[:, 0], listed[:, 1].view(U64)))
        place, owner, hashes = place[keep], owner[keep], hashes[keep]
        for low in range(0, len(place), 20_000):
            part = slice(low, low + 20_000)
            spots = place[part, None] + np.arange(-BEFORE, LENGTH)
            inside = (spots >= at[owner[part], None]) & (spots < at[owner[part] + 1, None])
            near = np.where(inside, data[np.clip(spots, 0, len(data) - 1)], OUTSIDE).astype(np.uint8)
            rows = np.ascontiguousarray(near)
            digest = np.zeros(len(rows), U64)
            for i in range(0, rows.shape[1], 8):
                digest = mix(digest * U64(0x9E3779B97F4A7C15) + rows[:, i:i + 8].copy().view("<u8")[:, 0])
            ids = batch.column("id").to_numpy()[owner[part]]
            order = np.lexsort((ids, digest))
            new = np.append(True, digest[order][1:] != digest[order][:-1])
            shown = np.zeros(len(rows), bool)
            shown[order[new]] = True
            last = np.zeros(len(rows), np.int64)
            last[order[new]] = ids[order[np.append(np.flatnonzero(new)[1:], len(order)) - 1]]
            bytes_of = lambda x: pa.array([r.tobytes() if s else None for r, s in zip(x, shown)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(place[part] - at[owner[part]]), pa.array(np.diff(at)[owner[part]]),
                 pa.array(hashes[part].view(np.int64)), pa.array(digest.view(np.int64)), pa.array(last),
                 bytes_of(rows[:, :BEFORE]), bytes_of(rows[:, BEFORE:])],
                ["id", "at", "n_bytes", "hash", "near", "last", "left", "right"])


def first_holders(left: np.ndarray, right: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest id that holds each window, for rows sorted by ``right``.

    ``left`` and ``right`` are the bytes before and from the anchor, ``first`` the
    smallest id with these bytes.  Column ``s`` of the result is for the window
    that begins at byte ``s`` of ``left``, the last one for the window at the anchor.
    """
    n = len(right)
    out = np.empty((n, BEFORE + 1), np.int64)
    order = np.arange(n)
    common = np.zeros(n + 1, np.int64)  # with the suffix before, in this order
    differ = right[1:] != right[:-1]
    common[1:n] = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    for begin in range(BEFORE, -1, -1):
        heads = np.flatnonzero(common[:n] < LENGTH)
        size = np.diff(heads, append=n)
        out[order, begin] = np.repeat(np.minimum.reduceat(first[order], heads), size)
        if begin:
            byte = left[order, begin - 1]
            moved = np.argsort(byte, kind="stable")
            # Two suffixes that become neighbours share the least of what those between them shared, and the new byte.
            between = np.minimum.reduceat(common, moved + 1)
            byte = byte[moved]
            common[1:n] = np.where(byte[1:] == byte[:-1], between[:-1] + 1, 0)
            order = order[moved]
    return out


def _induced(batches):
    """Runs of windows around each anchor that an earlier document holds too."""
    def finish(rows: pa.Table):
        matrix = lambda c, width: np.frombuffer(b"".join(rows[c].to_pylist()), np.uint8).reshape(-1, width)
        first, last = rows["id"].to_numpy(), rows["last"].to_numpy()
        holder = first_holders(matrix("left", BEFORE), matrix("right", LENGTH), first)
        edge = np.ones(holder.shape, bool)
        edge[:, 1:] = holder[:, 1:] != holder[:, :-1]
        row, begin = np.nonzero(edge)
        end = np.append(begin[1:], 0)
        end[np.append(row[1:] != row[:-1], True)] = BEFORE + 1
        some = holder[row, begin] < last[row]
        row, begin, end = row[some], begin[some], end[some]
        return pa.RecordBatch.from_arrays(
            [rows["near"].combine_chunks().take(pa.array(row)), pa.array(begin.astype(np.int32)),
             pa.array(end.astype(np.int32)), pa.array(holder[row, begin])], ["near", "begin", "end", "holder"])

    held, size = [], 0
    for batch in batches:
        # Sorted by the suffix, the rows of one anchor follow one another; cut only between anchors.
        hashes = batch.column("hash").to_numpy()
        if size > 100_000 and len(hashes):
            before = held[-1].column("hash")[-1].as_py()
            same = int((hashes == before).cumprod().sum())
            held.append(batch.slice(0, same))
            if same < len(hashes):
                yield finish(pa.Table.from_batches(held))
                held, size, batch = [], 0, batch.slice(same)
            else:
                continue
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
    if size:
        yield finish(pa.Table.from_batches(held))


def _kept(batches):
    for batch in pieces(batches, "text", 4 << 20):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data = text.encode()
            kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
            for span in sorted(spans, key=lambda s: s["begin"]):
                begin, end = span["begin"], span["end"]
                if begin > at or not runs:
                    kept.update(data[at:begin])
                    runs, at = runs + 1, begin
                removed += max(end - at, 0)
                at = max(at, end)
            kept.update(data[at:])
            out.append((removed, runs, kept.hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, zip(*out))],
                                         ["id", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes (``begin``, ``end``) of documents (``id``, ``text``) covered by windows that a smaller id holds too."""
    shared = materialize_in_turns(docs.mapInArrow(_spread("text", "id"), "bucket int, hashes binary, ids binary")
                         .repartition("bucket").sortWithinPartitions("bucket")
                         .mapInArrow(_repeated, "id long, hash long"))
    wanted = materialize_in_turns(shared.groupBy("id").agg(F.collect_list("hash").alias("hashes")))
    found = bloom.matching(docs, wanted, "id").join(wanted, "id").select("id", "text", "hashes").mapInArrow(
        _surroundings, "id long, at long, n_bytes long, hash long, near long, last long, left binary, right binary")
    found = materialize_in_turns(found)
    # A passage that many documents share is a few rows from here on.
    runs = materialize_in_turns(found.filter("left is not null").select("id", "last", "near", "hash", "left", "right")
                       .repartition("hash").sortWithinPartitions("right")
                       .mapInArrow(_induced, "near long, begin int, end int, holder long").distinct())
    first = F.greatest(F.col("at") - BEFORE + F.col("begin"), F.lit(0))
    last = F.least(F.col("at") - BEFORE + F.col("end") - 1, F.col("n_bytes") - LENGTH)
    return found.select("id", "at", "n_bytes", "near").join(runs, "near").filter("holder < id").select(
        "id", first.alias("begin"), (last + LENGTH).alias("end"), (first <= last).alias("__some")).filter(
        "__some").select("id", "begin", "end").distinct()


def remove_repeated(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """What is left of each document without passages that stand in one with a smaller id.

    Every byte covered by a ``LENGTH``-byte string that also begins in a document
    with a smaller id is removed; all strings are judged on the texts as given.
    Ids are whole numbers.  A null or empty text has nothing to remove.  Rows
    that share an id count as one document's, and a null id as the largest.

    Returns per input row the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept_sha256`` of the remaining bytes.
    """
    largest = (1 << 63) - 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(largest)).alias("id"), whole_text(text_col).alias("text"))
    sizes = materialize(rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                                    F.sha2(F.col("text").cast("binary"), 256).alias("sha")))
    # All of an exact copy is repeated, and whatever it holds its original holds too.
    copies = materialize(sizes.filter(f"n_bytes >= {LENGTH}").groupBy("sha")
                         .agg(F.min("id").alias("original"), F.max("id").alias("last")).filter("original < last")
                         .select(F.col("sha").alias("copy_sha"), "original"))
    placed = materialize(sizes.join(copies, F.col("sha") == F.col("copy_sha"), "left").select(
        "id", "n_bytes", "sha", F.coalesce(F.col("original") < F.col("id"), F.lit(False)).alias("copy")))
    originals = bloom.without(rows, placed.filter("copy").select("id"), "id")
    # Shuffle files take more room than the tables; each step's are removed before the next begins.
    spans = materialize_in_turns(repeated_spans(originals).groupBy("id").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans")))
    cut = materialize_in_turns(bloom.matching(originals, spans, "id").join(spans, "id").select("id", "text", "spans").mapInArrow(
        _kept, "id long, n_removed long, n_spans long, kept_sha256 string").dropDuplicates(["id"]))
    nothing = F.lit(hashlib.sha256().hexdigest())
    copy, zero = F.col("copy"), F.lit(0).cast("long")
    return placed.join(cut, "id", "left").select(
        F.when(F.col("id") != largest, F.col("id")).alias(id_col), "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", zero)).alias("n_removed"),
        F.when(copy, F.lit(1).cast("long")).otherwise(F.coalesce("n_spans", zero)).alias("n_spans"),
        F.when(copy, nothing).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"))
