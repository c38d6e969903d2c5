"""A hierarchical Pitman-Yor language model, counted and sampled over the whole corpus.

Every previous word has a restaurant whose customers are the words that follow
it; a customer at a new table also visits the parent restaurant, which all
previous words share.  Below that lies a fixed distribution over the known
words and one event for all unknown ones.

Pairs of a word and the one before it are dealt into buckets by the word, so
that all of the word's customers in the parent restaurant meet.  A restaurant's
own totals are spread over many buckets: they are summed in groups of previous
words and sent back to the buckets that asked.

The pairs take more room than the texts they come from.  Buckets are therefore
shuffled a quarter at a time, and each table is removed once it has been used.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.words import U64, Words, pack, pieces, unpack
from rentlens.session import materialize_in_turns, stored

BLOCK_BYTES = 16 << 20
BUCKETS = 512  # of words, by the first 9 bits of their hashes
CONTEXT_BITS = 48  # of a previous word's hash: among 100 million words, about 18 pairs are not told apart
TURNS = 4  # in which the buckets are shuffled, so that the disk holds a part of their rows twice, not all
GROUPS = 128  # of previous words, by the first 7 of these bits
SWEEPS, BURN_IN = 5, 2
UNKNOWN = 0.5  # share of the lowest distribution that unknown words get
STRENGTH = 1.0
END = U64(0x5DEECE66D1234567)  # stands for the end of a text, and for what comes before its first word

ROWS = "bucket int, block long, parts array<binary>"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["bucket", "block", "parts"])


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return pack(np.diff(hashes, prepend=U64(0)), "<u8")


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype=U64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, with an end after those of each text, and how many each text has."""
    tokens, sizes = [], []
    for part in pieces([pa.RecordBatch.from_arrays([texts], ["text"])]):
        words = Words(part.column("text"))
        size = np.diff(words.first) + 1
        own = np.full(int(size.sum()), END, U64)
        inner = np.ones(len(own), bool)
        inner[np.cumsum(size) - 1] = False
        own[inner] = words.hashes
        tokens.append(own)
        sizes.append(size)
    return np.concatenate(tokens), np.concatenate(sizes)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them; ``values`` itself is sorted."""
    order = np.argsort(values).astype(np.int32)
    values.sort()
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], place


def _pairs(texts: pa.Array, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words; the distinct pairs of them and their counts in the training texts; each text's pairs and size."""
    tokens, size = _tokens(texts)
    known, token = _distinct(tokens)
    del tokens
    pairs = token.astype(np.int64)
    pairs *= len(known)
    pairs += np.roll(token, 1)
    del token
    pairs, place = _distinct(pairs)
    count = np.bincount(place[np.repeat(learn, size)], minlength=len(pairs))
    # Only sums over a text are wanted, and sorted places take less room.
    first = 0
    for end in np.cumsum(size):
        place[first:end].sort()
        first = end
    return known, pairs, count, place, size


def _block(texts: pa.Array, learn: np.ndarray, block: int) -> pa.RecordBatch:
    known, pairs, count, place, size = _pairs(texts, learn)
    rows = [(-1, block, [pack(size), pack(np.diff(place, prepend=place.dtype.type(0)))])]
    del place
    cuts = np.searchsorted(known >> U64(55), np.arange(BUCKETS + 1, dtype=U64))
    for b, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        if low < high:
            part = slice(*np.searchsorted(pairs, [low * len(known), high * len(known)]))
            word, before = np.divmod(pairs[part], len(known))
            contexts, at = np.unique(before, return_inverse=True)
            rows.append((b, block, [
                _pack_sorted(known[low:high]), pack(np.bincount(word - low)),
                _pack_sorted(known[contexts] >> U64(64 - CONTEXT_BITS)), pack(at), pack(count[part])]))
    return _batch(rows)


def _split(text_col: str, id_col: str, learn_col: str):
    """Per block: each text's tokens as places in the block's list of distinct pairs, and that list in buckets.

    A bucket's part holds its words, how many pairs each has, the previous words
    of them all, and for each pair the place of its previous word and its count
    in the training texts.
    """
    def run(batches):
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in pieces(batches, text_col, BLOCK_BYTES):
            ids = batch.column(id_col)
            out = _block(batch.column(text_col), batch.column(learn_col).to_numpy(zero_copy_only=False).astype(bool), block)
            listed = pa.array([ids.to_pylist()] + [None] * (out.num_rows - 1), pa.list_(ids.type))
            yield pa.RecordBatch.from_arrays([*out.columns, listed], [*out.schema.names, "ids"])
            block += 1
    return run


@dataclass
class Totals:
    """Sums over all buckets: customers and tables of a bucket's contexts, and of the parent restaurant."""

    customers: np.ndarray
    tables: np.ndarray  # sweeps x contexts
    parent: Parent


@dataclass
class Parent:
    customers: np.ndarray  # by sweep
    tables: np.ndarray
    words: int
    discounts: tuple[float, float]


class Bucket:
    """The counts of all words of one bucket, from every block."""

    def __init__(self, requests: list[tuple[np.ndarray, ...]]):
        words, sizes, contexts, places, counts = zip(*requests)
        self.sizes = sizes
        _, self.asked = np.unique(np.concatenate(words), return_inverse=True)
        self.contexts, context = np.unique(np.concatenate(contexts), return_inverse=True)
        first = np.cumsum([0, *map(len, contexts)])
        context = context[np.concatenate([p + f for p, f in zip(places, first)])]
        pairs, self.place = np.unique(np.repeat(self.asked, np.concatenate(sizes)) * len(self.contexts) + context,
                                      return_inverse=True)
        self.count = np.bincount(self.place, np.concatenate(counts), len(pairs)).astype(np.int64)
        self.word, self.context = np.divmod(pairs, len(self.contexts))
        self.word_count = np.bincount(self.word, self.count).astype(np.int64)

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, values, len(self.contexts)).astype(np.int64)

    def summary(self) -> np.ndarray:
        """Distinct pairs; known words and tokens; how many counts of pairs and of words are 1 and 2."""
        return np.array([(self.count > 0).sum(), (self.word_count > 0).sum(), self.word_count.sum(),
                         (self.count == 1).sum(), (self.count == 2).sum(),
                         (self.word_count == 1).sum(), (self.word_count == 2).sum()], np.float64)

    def samples(self, totals: Totals, seed: int):
        """Seat all customers anew in each sweep, given the other level; yields the tables of both levels."""
        random = np.random.default_rng(seed)
        low, high = totals.parent.discounts
        base = (1 - UNKNOWN) / max(totals.parent.words, 1)
        tables = (self.count > 0).astype(np.int64)
        known = (self.word_count > 0).astype(np.int64)
        for sweep in range(SWEEPS):
            customers = np.bincount(self.word, tables, len(known)).astype(np.int64)
            weight = (STRENGTH + high * totals.parent.tables[sweep]) * base
            known = seat(customers, np.full(len(known), weight), high, random)
            parent = self.parent(customers, known, totals, sweep, base)
            weight = (STRENGTH + low * totals.tables[sweep][self.context]) * parent[self.word]
            tables = seat(self.count, weight, low, random)
            yield sweep, tables, known

    def parent(self, customers, tables, totals: Totals, sweep: int, base: float) -> np.ndarray:
        """Each word's probability in the parent restaurant."""
        d = totals.parent.discounts[1]
        unseen = STRENGTH + d * totals.parent.tables[sweep]
        own = np.where(self.word_count > 0, base, UNKNOWN)
        return (customers - d * tables + unseen * own) / (STRENGTH + totals.parent.customers[sweep])

    def tables(self, totals: Totals, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Tables by sweep and context, and those of all contexts and of the parent by sweep."""
        own, sums = [], []
        for _, tables, known in self.samples(totals, seed):
            own.append(self.by_context(tables))
            sums.append([tables.sum(), known.sum()])
        return np.array(own), np.array(sums, np.float64)

    def probabilities(self, seated: Totals, totals: Totals, seed: int) -> np.ndarray:
        """Predictive probability of each key, averaged over the sweeps after the burn-in.

        ``seated`` are the totals that the seating was drawn with, ``totals``
        those it led to, with which the probabilities add up to one.
        """
        base = (1 - UNKNOWN) / max(totals.parent.words, 1)
        low = totals.parent.discounts[0]
        mean = np.zeros(len(self.count))
        for sweep, tables, known in self.samples(seated, seed):
            if sweep < BURN_IN:
                continue
            customers = np.bincount(self.word, tables, len(known))
            parent = self.parent(customers, known, totals, sweep, base)[self.word]
            unseen = STRENGTH + low * totals.tables[sweep][self.context]
            mean += (self.count - low * tables + unseen * parent) / (STRENGTH + totals.customers[self.context])
        return mean / (SWEEPS - BURN_IN)


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers came in one by one.

    ``weight`` is the pull of a new table.  The first 32 customers of every dish
    are seated singly; later ones in groups that grow with the crowd, whose new
    tables are drawn at once.
    """
    tables = (customers > 0).astype(np.int64)
    here = np.flatnonzero(customers > 1)
    seated = 1
    while len(here):
        group = 1 if seated < 32 else seated // 8
        coming = np.minimum(customers[here] - seated, group)
        old = seated + (coming - 1) / 2 - discount * tables[here]
        chance = weight[here] / (weight[here] + old)
        tables[here] += random.random(len(here)) < chance if group == 1 else random.binomial(coming, chance)
        seated += group
        here = here[customers[here] > seated]
    return tables


def _by_bucket(work):
    """Rows ``work(bucket, rows)`` from the rows (block, parts) of each bucket, which follow one another."""
    def run(batches):
        rows, current = [], None
        for batch in batches:
            for bucket, block, parts in zip(*(batch.column(c).to_pylist() for c in ("bucket", "block", "parts"))):
                if bucket != current and rows:
                    yield _batch(work(current, rows))
                    rows = []
                current = bucket
                rows.append((block, parts))
        if rows:
            yield _batch(work(current, rows))
    return run


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.select("bucket", "block", "parts").repartition("bucket").sortWithinPartitions("bucket", "block")


def _in_turns(rows: DataFrame, work: Callable[[int, list[tuple]], list[tuple]]) -> list[DataFrame]:
    """What ``work`` makes of the buckets, as one frame for each turn."""
    return [_dealt(rows.filter(F.col("bucket") % TURNS == turn)).mapInArrow(_by_bucket(work), ROWS)
            for turn in range(TURNS)]


def _read(rows: list[tuple]) -> tuple[Bucket, np.ndarray]:
    """The bucket, and the totals of its contexts: a row for each kind."""
    bucket = Bucket([(_unpack_sorted(p[0]), unpack(p[1]), _unpack_sorted(p[2]), unpack(p[3]), unpack(p[4]))
                     for block, p in rows if block >= 0])
    kinds = {}
    for block, parts in rows:
        if block < 0:  # in the order of the groups, which is that of the contexts
            for i, part in enumerate(parts):
                kinds.setdefault((block < -GROUPS, i), []).append(unpack(part, "<i8"))
    return bucket, np.array([np.concatenate(kinds[k]) for k in sorted(kinds, key=lambda k: (not k[0], k[1]))])


def _shares(number: int, bucket: Bucket, values: np.ndarray, sums: np.ndarray) -> list[tuple]:
    """What a bucket adds to the totals: of its contexts by group, and in row -1 of everything."""
    cuts = np.searchsorted(bucket.contexts >> U64(CONTEXT_BITS - 7), np.arange(GROUPS + 1, dtype=U64))
    return [(-1, number, [sums.astype("<f8").tobytes()])] + [
        (g, number, [_pack_sorted(bucket.contexts[low:high]), *(pack(v[low:high], "<i8") for v in values)])
        for g, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])) if low < high]


def _count(number: int, rows: list[tuple]) -> list[tuple]:
    bucket, _ = _read(rows)
    return _shares(number, bucket, np.array([bucket.by_context(bucket.count), bucket.by_context(bucket.count > 0)]),
                   bucket.summary())


def _first(totals: np.ndarray, parent: Parent) -> Totals:
    return Totals(totals[0], np.tile(totals[1], (SWEEPS, 1)), parent)


def _seat(parent: Parent):
    def work(number, rows):
        bucket, totals = _read(rows)
        return _shares(number, bucket, *bucket.tables(_first(totals, parent), number))
    return work


def _answers(parent: Parent, final: Parent):
    """For each block: its words' counts in the training texts, their numbers of pairs, and the pairs' log10 probability."""
    def work(number, rows):
        bucket, totals = _read(rows)
        chance = bucket.probabilities(_first(totals, parent), Totals(totals[0], totals[2:], final), number)
        log, count = np.log10(chance)[bucket.place], bucket.word_count[bucket.asked]
        out, word, pair = [], 0, 0
        for (block, _), size in zip((r for r in rows if r[0] >= 0), bucket.sizes):
            pairs = int(size.sum())
            out.append((number, block, [pack(count[word:word + len(size)]), pack(size), pack(log[pair:pair + pairs], "<f4")]))
            word, pair = word + len(size), pair + pairs
        return out
    return work


def _context_totals(shares: DataFrame, before: int) -> AbstractContextManager[DataFrame]:
    """The sums over all buckets for the contexts of each, as rows that come before those of its blocks."""
    def work(group, rows):
        hashes = [_unpack_sorted(parts[0]) for _, parts in rows]
        distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
        ends = np.cumsum([len(h) for h in hashes])[:-1]
        sums = []
        for i in range(1, len(rows[0][1])):
            values = np.concatenate([unpack(parts[i], "<i8") for _, parts in rows])
            sums.append(np.split(np.bincount(place, values, len(distinct)).astype(np.int64)[place], ends))
        return [(bucket, group - before, [pack(s, "<i8") for s in own]) for (bucket, _), own in zip(rows, zip(*sums))]

    return stored(_dealt(shares.filter("bucket >= 0")).mapInArrow(_by_bucket(work), ROWS))


def _sums(shares: DataFrame, size: int) -> np.ndarray:
    """The sum of the few numbers that each bucket gives."""
    rows = shares.filter("bucket < 0").select(F.col("parts")[0]).collect()
    return np.sum([np.zeros(size), *(np.frombuffer(r[0], "<f8") for r in rows)], axis=0)


def _assemble(id_col: str, tokens: int, words: int):
    def build(docs, counts, logs):
        ids, size, place = docs
        count, log = np.concatenate(counts), np.concatenate(logs).astype(np.float64)
        place = np.cumsum(place, dtype=np.int64)
        first = np.cumsum(size) - size
        base = np.log10((count + 1) / (tokens + words + 1))
        total = lambda v: np.add.reduceat(v[place], first)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(size.astype(np.int64)), pa.array(total((count > 0).astype(np.int64))),
             pa.array(np.full(len(size), tokens)), pa.array(total(base)), pa.array(total(log))],
            [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def run(batches):
        docs, counts, logs = None, [], []
        for batch in batches:
            for i in range(batch.num_rows):
                parts = batch["parts"][i].as_py()
                if batch["bucket"][i].as_py() < 0:
                    if docs:
                        yield build(docs, counts, logs)
                    docs, counts, logs = (batch["ids"][i].values, unpack(parts[0]), unpack(parts[1])), [], []
                else:
                    counts.append(np.repeat(unpack(parts[0]), unpack(parts[1])))
                    logs.append(unpack(parts[2], "<f4"))
        if docs:
            yield build(docs, counts, logs)
    return run


def score_texts(docs: DataFrame, learn_col: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Log probability of every text under a model of those with ``learn_col``.

    Tokens are words in lower case (A-Z), then one end.  Documents are handled
    in blocks of about 16 MB.  Each block's distinct pairs of words are shuffled
    by the second word; counting, seating and scoring run over those, with the
    totals of each previous word from a shuffle of their own.  Only the sums over
    all words, a few numbers for each bucket, pass through the driver.

    Returns per input row the id, ``n_tokens``, ``n_known`` (tokens that occur in
    the training texts), ``train_tokens``, ``base_score`` (add-one unigram
    model) and ``score``.  A null or empty text is its end alone; a null in
    ``learn_col`` counts as false.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col),
                       F.coalesce(F.col(learn_col), F.lit(False)).alias(learn_col))
    with ExitStack() as used:
        blocks = used.enter_context(stored(rows.mapInArrow(_split(text_col, id_col, learn_col), f"{ROWS}, ids array<{kind}>")))
        requests = blocks.filter("bucket >= 0").select("bucket", "block", "parts")

        with stored(*_in_turns(requests, _count)) as counted:
            pairs, words, tokens, one, two, word_one, word_two = _sums(counted, 7)
            requests = requests.unionByName(used.enter_context(_context_totals(counted, 2 * GROUPS)))
        share = lambda a, b: float(np.clip(a / max(a + 2 * b, 1), 0.1, 0.95))
        parent = Parent(np.full(SWEEPS, pairs), np.full(SWEEPS, words), int(words),
                        (share(one, two), share(word_one, word_two)))

        with stored(*_in_turns(requests, _seat(parent))) as seated:
            sums = _sums(seated, 2 * SWEEPS).reshape(SWEEPS, 2)
            requests = requests.unionByName(used.enter_context(_context_totals(seated, GROUPS)))
        final = Parent(sums[:, 0], sums[:, 1], parent.words, parent.discounts)

        answers = materialize_in_turns(*_in_turns(requests, _answers(parent, final)))
        texts = materialize_in_turns(blocks.filter("bucket < 0"))
    parts = (texts.unionByName(answers, allowMissingColumns=True)
             .repartition("block").sortWithinPartitions("block", "bucket"))
    return parts.mapInArrow(
        _assemble(id_col, int(tokens), int(words)),
        f"{id_col} {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
