"""Words of many texts at once, as arrays of 64-bit hashes.

The texts of an Arrow batch lie in one buffer of UTF-8 bytes, so numpy can find
and hash all their words without a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = [0x20, *range(0x09, 0x0E)]
U64 = np.uint64
SPAN_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(U64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> U64(shift)
        x *= U64(factor)
    x ^= x >> U64(31)
    return x


def pieces(batches, column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part has about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size)
        start = 0
        while start < len(size):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # a Python worker that waits for its next task would keep it


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins, with the end of the last; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def hash_table(separators: list[int] = (), fold_case: bool = False) -> np.ndarray:
    """Random numbers by position in a word and byte; separators add nothing to a hash."""
    table = mix(np.arange(1, 65537, dtype=U64) * U64(0x9E3779B97F4A7C15)).reshape(256, 256)
    if fold_case:
        table[:, 65:91] = table[:, 97:123]
    table[:, list(separators)] = 0
    return table.ravel()


def hash_spans(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to the next.

    A byte takes some 30 bytes on the way, so about ``SPAN_BYTES`` are hashed at a time.
    """
    hashes = np.empty(len(starts), U64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(starts, base + SPAN_BYTES)))
        part = data[base:starts[high] if high < len(starts) else len(data)]
        first = (starts[low:high] - base).astype(np.int32)
        place = np.arange(len(part), dtype=np.int32)
        place -= np.repeat(first, np.diff(first, append=len(part)))
        terms = table[((place & 255) << 8) | part]
        if place.max() > 255:
            terms *= (2 * (place >> 8) + 1).astype(U64)
        hashes[low:high] = mix(np.add.reduceat(terms, first))
        low = high
    return hashes


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + size`` of each item, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def pack(numbers: np.ndarray, kind: str = "<i4") -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second bytes, and so on."""
    width = np.dtype(kind).itemsize
    planes = np.ascontiguousarray(np.ascontiguousarray(numbers, kind).view(np.uint8).reshape(-1, width).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: str = "<i4") -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Words:
    """Hashes of all words of some texts: ``hashes``, and ``first``: each text's first word, with the total at the end."""

    def __init__(self, texts: pa.Array, separators: list[int] | None = None):
        self.separators = separators or SPACES
        self.data, self.at = buffer(texts)
        data, at = self.data, self.at
        if not len(data):
            self.starts = self.ends = np.empty(0, np.int64)
            self.hashes, self.first = np.empty(0, U64), np.zeros(len(at), np.int64)
            return
        is_word = np.ones(256, bool)
        is_word[self.separators] = False
        inside = is_word[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = at[:-1][at[:-1] < at[1:]]
        begins[heads] = inside[heads]  # a word never goes on from one text into the next
        self.starts = np.flatnonzero(begins)
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[heads[heads > 0] - 1] = inside[heads[heads > 0] - 1]
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, at)
        self.hashes = hash_spans(data, self.starts, hash_table(self.separators, fold_case=True))

    def text(self, word: int) -> str:
        return self.data[self.starts[word]:self.ends[word]].tobytes().decode()


def chain(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a sequence, from that of all but its last word; the order of the words counts."""
    return mix(before * U64(0x9E3779B97F4A7C15) + word)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``n`` words of each text, sorted by text and hash, and where each text's begin.

    A text with fewer words has one run, of all its words; one without words has none.
    """
    count = np.diff(words.first)
    h, total = words.hashes, len(words.hashes)
    runs = np.zeros(total, U64)
    for i in range(n):
        part = h[i:] if i else h
        runs[:total - i] = chain(runs[:total - i], part) if i else part
    runs_of = np.where(count >= n, count - n + 1, (count > 0).astype(np.int64))
    doc = np.repeat(np.arange(len(count)), runs_of)
    values = runs[ragged(words.first[:-1], runs_of)]
    for d in np.flatnonzero((count > 0) & (count < n)):
        own = h[words.first[d]:words.first[d + 1]]
        value = own[:1].copy()
        for x in own[1:]:
            value = chain(value, x)
        values[np.searchsorted(doc, d)] = chain(value, U64(len(own)))[0]
    order = np.lexsort((values, doc))
    doc, values = doc[order], values[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
    doc, values = doc[new], values[new]
    return values, np.searchsorted(doc, np.arange(len(count) + 1))
