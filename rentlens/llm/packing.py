"""Pack tokenised documents into sequences of one length, similar documents next to each other.

A document's words are hashed into a vector and projected to three numbers; its
place on a Hilbert curve through that space orders the documents.  The ordered
documents form one long run of tokens that is cut at every multiple of the
sequence length, so only the very last sequence has room left.
"""

from __future__ import annotations

import string
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.words import Words, mix, pack, pieces, ragged, unpack
from rentlens.session import materialize

LENGTH = 4096
END = 2
DIMENSIONS, BITS = 3, 16
FEATURES = 256
KNOWN_WORDS = 800_000  # words whose ids a task remembers
KNOWN_PARTS = 50_000  # of these without the marks behind them, kept as Python objects
AXES = [f"axis{i}" for i in range(DIMENSIONS)]


def word_encoder(tokenizer_json: str):
    """A function from a word (no white space) to its token ids.

    Plain words of Latin letters, with or without marks behind them, go to the
    tokenizer's BPE model directly, which is several times faster; all others
    take the tokenizer's full way.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model
    # Byte-level models write each byte as a printable character.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    marks = string.punctuation.replace("'", "")

    known: dict[str, tuple] = {}  # tuples of numbers cost the garbage collector nothing; the same words come with other marks behind them

    def part(text: str) -> tuple:
        ids = known.get(text)
        if ids is None:
            shown = text if text.isascii() else text.encode().decode("latin-1").translate(letter)
            if len(known) > KNOWN_PARTS:
                known.clear()
            ids = known[text] = tuple([t.id for t in model.tokenize(shown)])
        return ids

    def encode(word: str) -> tuple:
        body = word.rstrip(marks)
        if body.isalpha() and (body.isascii() or max(body) < "İ"):
            return part(body.lower()) + part(word[len(body):]) if len(body) < len(word) else part(body.lower())
        return tuple(tokenizer.encode(word, add_special_tokens=False).ids)

    return encode


class WordIds:
    """The token ids of words by their hashes, in a few arrays: as Python objects they would take many times the memory."""

    def __init__(self):
        self.hashes = np.empty(0, np.uint64)
        self.starts = self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the sorted ``hashes`` are not known yet."""
        at = np.searchsorted(self.hashes, hashes)
        return np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))

    def add(self, hashes: np.ndarray, found: list[tuple]) -> None:
        """Learn the ids of new words, whose ``hashes`` are sorted."""
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())))


def _tokenise(tokenizer_json: str, text_col: str, id_col: str):
    def run(batches):
        from pyspark import TaskContext

        encode = word_encoder(tokenizer_json)
        known = WordIds()
        axes = np.random.default_rng(0).normal(size=(FEATURES, DIMENSIONS))
        row = TaskContext.get().partitionId() << 32
        for batch in pieces(batches, text_col, 1 << 20):
            words = Words(batch.column(text_col))
            count = np.diff(words.first)
            docs = len(count)
            hashes, place, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            new = known.missing(hashes)
            # All new words are decoded at once: each with the byte behind it, which is replaced.
            at = place[new]
            size = words.ends[at] - words.starts[at] + 1
            letters = np.append(words.data, np.uint8(10))[ragged(words.starts[at], size)]
            letters[np.cumsum(size) - 1] = 10
            known.add(hashes[new], [encode(text) for text in letters.tobytes().decode().split("\n")[:len(new)]])
            at = np.searchsorted(known.hashes, hashes)
            size = known.sizes[at]
            tokens = known.ids[ragged(known.starts[at][word], size[word])]
            if len(known.hashes) > KNOWN_WORDS:
                known = WordIds()
            ends = np.concatenate([[0], np.cumsum(size[word])])[words.first]
            owner = np.repeat(np.arange(docs), count)
            feature = (mix(words.hashes) % np.uint64(FEATURES)).astype(np.int64)
            vector = np.sqrt(np.bincount(owner * FEATURES + feature, minlength=docs * FEATURES)).reshape(docs, FEATURES)
            vector /= np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9)
            at = vector @ axes
            packed = [pack(np.append(tokens[a:b], END)) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + docs)), batch.column(id_col), pa.array(np.diff(ends) + 1),
                 *[pa.array(at[:, i]) for i in range(DIMENSIONS)], pa.array(packed, pa.binary())],
                ["row", id_col, "doc_tokens", *AXES, "tokens"])
            row += docs
    return run


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Distance along the Hilbert curve of integer points, one per row, with ``bits`` bits per axis."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    # From the coarsest cube to the finest, undo how the curve is turned and mirrored in each.
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for i in range(axes):
            upper = (x[i] & half) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | (x[i] >> level) & 1
    return key


def _keys(centre: list[float], spread: list[float]):
    def run(batches):
        for batch in batches:
            at = np.stack([batch.column(a).to_numpy() for a in AXES], axis=1)
            share = 1 / (1 + np.exp(-1.7 * (at - centre) / spread))  # about the share of documents below
            cell = np.minimum(share * (1 << BITS), (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_tokens"),
                                              pa.array(hilbert_keys(cell))], ["row", "doc_tokens", "key"])
    return run


def _running_starts(batches):
    from pyspark import TaskContext

    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        size = batch.column("doc_tokens").to_numpy()
        ends = total + np.cumsum(size)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(np.full(len(size), part, np.int32)), pa.array(ends - size), pa.array(size)],
            ["row", "part", "start", "size"])
        total = int(ends[-1]) if len(ends) else total


def _cut(id_col: str, length: int):
    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                begin, size = part.column("position").to_numpy(), part.column("doc_tokens").to_numpy()
                first = begin // length
                count = (begin + size - 1) // length - first + 1
                doc = np.repeat(np.arange(len(begin)), count)
                sequence = ragged(first, count)
                start = np.maximum(sequence * length - begin[doc], 0)
                stop = np.minimum((sequence + 1) * length - begin[doc], size[doc])
                tokens = [unpack(t) for t in part.column("tokens").to_pylist()]
                ids = [tokens[d][a:b].tobytes() for d, a, b in zip(doc.tolist(), start.tolist(), stop.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col).take(pa.array(doc)), pa.array(start), pa.array(stop - start),
                     pa.array(size[doc]), pa.array(sequence), pa.array(begin[doc] + start - sequence * length),
                     pa.array(ids, pa.binary())],
                    [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, text_col: str = "text", id_col: str = "doc_id",
                   length: int = LENGTH) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    Each document is its token ids and the end id 2; a null or empty text is the
    end id alone.  Returns per piece the document's id, ``start`` (its tokens
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in that sequence, and ``ids`` (32-bit little-endian).  Only the last
    sequence is not full.  Equal documents are ordered by row; repeated rows are
    packed as often as they occur.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col))
    axes = ", ".join(f"{a} double" for a in AXES)
    tokens = materialize(texts.mapInArrow(_tokenise(tokenizer_json, text_col, id_col),
                                          f"row long, {id_col} {id_type}, doc_tokens long, {axes}, tokens binary"))
    stats = tokens.agg(*[F.avg(a) for a in AXES], *[F.stddev(a) for a in AXES]).first()
    centre = [x or 0.0 for x in stats[:DIMENSIONS]]
    spread = [x if x and x == x else 1.0 for x in stats[DIMENSIONS:]]
    keyed = tokens.select("row", "doc_tokens", *AXES).mapInArrow(
        _keys(centre, spread), "row long, doc_tokens long, key long")
    # Rows break ties, so a crowd of equal documents can still be divided.
    ordered = materialize(keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row").mapInArrow(
        _running_starts, "row long, part int, start long, size long"))
    # One number for each partition.
    sums = {r["part"]: r["n"] for r in ordered.groupBy("part").agg(F.sum("size").alias("n")).collect()}
    before = np.cumsum([0, *[sums.get(i, 0) for i in range(max(sums, default=0))]]).tolist()
    offsets = F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(before)), "part int, before long"))
    placed = ordered.join(offsets, "part").select("row", (F.col("start") + F.col("before")).alias("position"))
    return tokens.select("row", id_col, "doc_tokens", "tokens").join(placed, "row").mapInArrow(
        _cut(id_col, length), f"{id_col} {id_type}, start long, length long, doc_tokens long, sequence_id long, "
                              "offset long, ids binary")
