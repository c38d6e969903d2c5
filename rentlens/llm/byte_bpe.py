"""Byte-level BPE for whole corpora: each distinct word is encoded once."""

from __future__ import annotations

import base64
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.words import buffer, hash_spans, hash_table, pack, pieces, ragged, unpack

# How a text is split into words before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 8 << 20
BUCKETS = 256
BLANK, LETTER, NUMBER, OTHER = range(4)
BLANKS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: a base64 token and its id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _kind(point: int) -> int:
    if point in BLANKS:
        return BLANK
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(point))[0], OTHER)


def _kinds(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, the kind of its character."""
    kinds = np.array([_kind(i) for i in range(256)], np.uint8)[data]
    heads = np.flatnonzero(data >= 0xC0)
    if not len(heads):
        return kinds
    size = 2 + (data[heads] >= 0xE0) + (data[heads] >= 0xF0)
    point = data[heads].astype(np.int32) & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
    for i in (1, 2, 3):
        more = size > i
        point[more] = point[more] << 6 | data[heads[more] + i] & 0x3F
    distinct, which = np.unique(point, return_inverse=True)
    kind = np.array([_kind(p) for p in distinct.tolist()], np.uint8)[which]
    for i in range(4):
        kinds[heads[size > i] + i] = kind[size > i]
    return kinds


def split_words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the matches of ``PATTERN`` begin in the texts that ``at`` delimits; each match ends at the next."""
    if not len(data):
        return np.empty(0, np.int64)
    kind = _kinds(data)
    edge = np.zeros(len(data) + 3, bool)
    edge[at] = True
    start = np.zeros(len(data) + 3, bool)
    start[1:len(data)] = kind[1:] != kind[:-1]
    start |= edge
    # The last blank before a word is part of the word if it is a space, else a match of its own.
    word = np.flatnonzero(start[1:len(data)] & ~edge[1:len(data)] & (kind[:-1] == BLANK)) + 1
    spaced = data[word - 1] == 0x20
    start[word[spaced]] = False
    last = word - 1
    for _ in range(3):
        last = np.where(data[last] & 0xC0 == 0x80, last - 1, last)
    start[last] = True
    # 's and the like, where the apostrophe stands alone right after a word.
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    kind = np.concatenate([kind, np.full(3, BLANK, np.uint8)])
    quote = np.flatnonzero(data == ord("'"))
    quote = quote[start[quote] & start[quote + 1] & ~edge[quote + 1]]
    one = np.isin(padded[quote + 1], list(b"stmd"))
    first, second = padded[quote + 1], padded[quote + 2]
    two = ((np.isin(first, list(b"rv")) & (second == ord("e"))) | ((first == ord("l")) & (second == ord("l")))) \
        & ~edge[quote + 2]
    for found, size in ((quote[one], 2), (quote[two], 3)):
        start[found + 1] = False
        start[found + size] |= kind[found + size] == LETTER
    start[len(data):] = False
    return np.flatnonzero(start)


SCHEMA = "block long, bucket int, ids array<{id}>, sizes binary, data binary"


def _rows(id_type: pa.DataType, rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.list_(id_type), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["block", "bucket", "ids", "sizes", "data"])


def _split(text_col: str, id_col: str, lists: bool):
    """Per block of documents: its list of distinct words in buckets, or its documents' words as places in that list."""
    def run(batches):
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        table = hash_table()
        for batch in pieces(batches, text_col, BLOCK_BYTES):
            data, at = buffer(batch.column(text_col))
            starts = split_words(data, at)
            hashes, place, word, count = np.unique(hash_spans(data, starts, table), return_index=True,
                                                   return_inverse=True, return_counts=True)
            bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
            order = np.lexsort((-count, bucket))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            ids = batch.column(id_col)
            if not lists:
                counts = np.append(np.diff(np.searchsorted(starts, at)), len(order))
                yield _rows(ids.type, [(block, -1, ids.to_pylist(), pack(counts), pack(rank[word]))])
                block += 1
                continue
            rows = []
            begin = starts[place[order]]
            size = np.diff(starts, append=len(data))[place[order]]
            text = data[ragged(begin, size)].tobytes()
            ends = np.cumsum(size)
            cuts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
            for b in range(BUCKETS):
                low, high = cuts[b], cuts[b + 1]
                if low < high:
                    own = text[ends[low] - size[low]:ends[high - 1]]
                    rows.append((block, b, None, pack(size[low:high]), len(own).to_bytes(8, "little")
                                 + pa.compress(own, codec="zstd", asbytes=True)))
            if rows:
                yield _rows(ids.type, rows)
            block += 1
    return run


def _encode(ranks: dict[bytes, int]):
    """The token ids of each word in the lists; a word that comes again is not encoded again."""
    def run(batches):
        import tiktoken

        encode = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = []
            for block, bucket, sizes, data in zip(*(batch.column(c).to_pylist()
                                                    for c in ("block", "bucket", "sizes", "data"))):
                text = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
                found, at = [], 0
                for size in unpack(sizes).tolist():
                    word = text[at:at + size]
                    at += size
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = encode(word.decode())
                    found.append(ids)
                flat = np.fromiter((i for ids in found for i in ids), np.int32)
                rows.append((block, bucket, None, pack(np.array([len(x) for x in found])), pack(flat)))
            yield _rows(batch.schema.field("ids").type.value_type, rows)
    return run


def _assemble(id_col: str):
    """Each document's token ids, from its words' places and the block's encoded words, which follow in order."""
    def build(docs, sizes, tokens):
        ids, counts, words = docs
        size = np.concatenate(sizes) if sizes else np.empty(0, np.int32)
        flat = np.concatenate(tokens) if tokens else np.empty(0, np.int32)
        counts, distinct = counts[:-1], counts[-1]
        if distinct != len(size):
            raise ValueError("the documents changed between two reads; store them as a table first")
        begin = np.cumsum(size) - size
        doc = np.concatenate([[0], np.cumsum(counts)])
        step = max(1, len(counts) // 16)
        for low in range(0, len(counts), step):  # in parts, as a block's ids take much more room than its words
            high = min(low + step, len(counts))
            own = words[doc[low]:doc[high]]
            ends = np.concatenate([[0], np.cumsum(size[own])])
            lists = pa.ListArray.from_arrays(ends[doc[low:high + 1] - doc[low]].astype(np.int32),
                                             flat[ragged(begin[own], size[own])])
            yield pa.RecordBatch.from_arrays([ids[low:high], lists], [id_col, "ids"])

    def run(batches):
        docs, sizes, tokens = None, [], []
        for batch in batches:
            for i in range(batch.num_rows):
                size, data = unpack(batch["sizes"][i].as_py()), unpack(batch["data"][i].as_py())
                if batch["bucket"][i].as_py() < 0:
                    if docs:
                        yield from build(docs, sizes, tokens)
                    docs, sizes, tokens = (batch["ids"][i].values, size, data), [], []
                else:
                    sizes.append(size)
                    tokens.append(data)
        if docs:
            yield from build(docs, sizes, tokens)
    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id and token ids (``ids``) of each document.

    Documents are handled in blocks of about 8 MB.  A block's words are kept as
    places in its list of distinct words.  The lists of all blocks are shuffled
    by word, each word is encoded once, and the ids go back to the blocks, where
    the documents are put together again.  So a word crosses the network once per
    block, however often it occurs.

    ``docs`` is read twice, which costs less than keeping the places on disk in
    between.  It must have the same rows in the same partitions both times, as
    a stored table does; if not, the job fails.  A null or empty text has no
    tokens.  Repeated rows give repeated results.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = SCHEMA.format(id=id_type)
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col))
    lists = texts.mapInArrow(_split(text_col, id_col, lists=True), schema)
    places = texts.mapInArrow(_split(text_col, id_col, lists=False), schema)
    words = lists.repartition("bucket").mapInArrow(_encode(ranks), schema)
    parts = places.unionByName(words).repartition("block").sortWithinPartitions("block", "bucket")
    return parts.mapInArrow(_assemble(id_col), f"{id_col} {id_type}, ids array<int>")


def decode(rows: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", into: str = "bytes") -> DataFrame:
    """``rows`` with the bytes that their token ids stand for.

    The table of tokens has a fixed size, so each task holds it and joins the
    ids of a whole batch at once.  Null ids give null.
    """
    from pyspark.sql import types as T

    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    def run(batches):
        table = pa.array(tokens, pa.binary())
        for batch in batches:
            column = batch.column(ids_col)
            joined = []
            for i in range(0, len(column), 64):
                part = column.slice(i, 64)
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part), 0))]).astype(np.int32),
                    table.take(part.flatten()))
                text = pc.binary_join(lists, b"")
                joined.append(pc.if_else(part.is_null(), pa.scalar(None, pa.binary()), text))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays(joined).cast(pa.binary())],
                                             [*batch.schema.names, into])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(into, T.BinaryType())]))
