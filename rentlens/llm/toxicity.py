"""Score texts for toxicity with a small bidirectional recurrent network.

Each word enters as a few numbers: how much the word itself, its first letters
and its letter groups speak for a toxic text.  The network reads overlapping
windows of words in both directions and weighs the words by attention.  A text's
score combines its highest and its mean window, so every word counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.words import U64, Words, pack, pieces, ragged, unpack
from rentlens.session import materialize

WINDOW, STRIDE = 64, 48
UNITS = 8
BATCH = 512  # windows that run through the network together
BITS = 16  # size of each table of word and letter features
PER_CLASS = 1000  # training texts of each label
KEPT = 32  # windows of a training text that the network learns from: those with most evidence
FOLDS = 4
PIECE = 1 << 20  # bytes of text handled at once
TASKS = 16  # that read the training texts
NOT_LETTERS = [b for b in range(128) if not chr(b).isalnum()]
INPUTS = 4  # the word, its first 4 and first 5 bytes, its strongest group of 4 bytes


def _features(words: Words) -> list[np.ndarray]:
    """Table places: of each word, of its first 4 and 5 bytes, and of the 4 bytes from each byte on (0: none)."""
    data = np.concatenate([words.data, np.zeros(5, np.uint8)])
    upper = (data >= 65) & (data <= 90)
    data = (data + 32 * upper).astype(U64)
    n = len(words.data)
    four = data[:n] | data[1:n + 1] << U64(8) | data[2:n + 2] << U64(16) | data[3:n + 3] << U64(24)
    place = lambda x: ((x * U64(0x9E3779B97F4A7C15)) >> U64(64 - BITS)).astype(np.int32)
    size = words.ends - words.starts
    head = four[words.starts]
    first4 = np.where(size >= 4, place(head | U64(1 << 40)), 0)
    first5 = np.where(size >= 5, place(head | data[words.starts + 4] << U64(32) | U64(1 << 41)), 0)
    inside = np.zeros(n + 1, np.int32)
    long = size >= 4
    inside[words.starts[long]] += 1
    inside[words.ends[long] - 3] -= 1
    groups = np.where(np.cumsum(inside[:n]) > 0, place(four), 0)
    return [(words.hashes >> U64(64 - BITS)).astype(np.int32), first4, first5, groups]


def inputs(words: Words, features: list[np.ndarray], tables: np.ndarray) -> np.ndarray:
    """One row of network inputs per word."""
    if not len(words.starts):
        return np.zeros((0, INPUTS), np.float32)
    out = np.stack([tables[0][features[0]], tables[1][features[1]], tables[2][features[2]],
                    np.maximum.reduceat(tables[3][features[3]], words.starts)], axis=1)
    return out.astype(np.float32)


def _evidence(words: Words, features: list[np.ndarray], label: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """In how many windows each feature occurs: counts by fold, label, table and place; place 0 counts all windows."""
    docs = len(label)
    count = np.diff(words.first)
    doc = np.repeat(np.arange(docs), count)
    inner = np.arange(len(doc)) - words.first[doc]
    windows = -(-count // WINDOW)
    window = (np.cumsum(windows) - windows)[doc] + inner // WINDOW
    owner = np.repeat(np.arange(docs), windows)
    of_byte = np.repeat(window, np.diff(words.starts, append=len(words.data)))
    out = np.zeros((FOLDS, 2, INPUTS, 1 << BITS))
    for table, feature in enumerate(features):
        at = window if table < 3 else of_byte
        feature = feature[words.starts[0]:] if table == 3 else feature
        pairs = np.unique(at.astype(np.int64) << BITS | feature)
        who, what = owner[pairs >> BITS], pairs & ((1 << BITS) - 1)
        group = fold * 2 + label
        out[:, :, table] = np.bincount(group[who] << BITS | what, minlength=FOLDS * 2 << BITS).reshape(FOLDS, 2, -1)
        out[:, :, table, 0] = np.bincount(group[owner], minlength=FOLDS * 2).reshape(FOLDS, 2)
    return out


def _tables(counts: np.ndarray) -> np.ndarray:
    """Log odds of each feature for the toxic label, drawn towards 0 where it is rare."""
    total = np.maximum(counts[:, :, :1], 1)
    prior = 10 * total / total.sum(axis=0)
    rate = (counts + prior) / total
    out = np.clip(np.log(rate[1] / rate[0]), -2, 6) / 2
    out[:, 0] = 0
    return out.astype(np.float32)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over each text's words: first word, number of words, text; an empty text has one."""
    count = np.diff(first)
    number = np.maximum(1, -(-(count - (WINDOW - STRIDE)) // STRIDE))
    doc = np.repeat(np.arange(len(count)), number)
    begin = ragged(np.zeros(len(count), np.int64), number) * STRIDE
    return first[doc] + begin, np.minimum(count[doc] - begin, WINDOW), doc


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(random: np.random.Generator) -> dict[str, np.ndarray]:
    draw = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    net = {"attend": draw(2 * UNITS), "out": draw(2 * UNITS), "bias": np.zeros(1, np.float32)}
    for way in ("forth", "back"):
        net |= {f"{way}_in": draw(INPUTS, 3 * UNITS), f"{way}_state": draw(UNITS, 3 * UNITS),
                f"{way}_bias": np.zeros(3 * UNITS, np.float32)}
    return net


def _gate(net, way: str, x: np.ndarray, mask: np.ndarray, steps, keep: list | None) -> np.ndarray:
    """Run a gated recurrent unit over time (first axis); gates: update, reset, candidate."""
    h = np.zeros((x.shape[1], UNITS), np.float32)
    out = np.empty((len(x), *h.shape), np.float32)
    mask = mask[:, :, None].astype(np.float32)
    drive = x @ net[f"{way}_in"] + net[f"{way}_bias"]
    for t in steps:
        past = h @ net[f"{way}_state"]
        both = _sigmoid(drive[t, :, :2 * UNITS] + past[:, :2 * UNITS])
        update, reset = both[:, :UNITS], both[:, UNITS:]
        new = np.tanh(drive[t, :, 2 * UNITS:] + reset * past[:, 2 * UNITS:])
        gain = (1 - update) * mask[t]
        if keep is not None:
            keep.append((t, h, past[:, 2 * UNITS:], update, reset, new, gain))
        h = h + gain * (new - h)
        out[t] = h
    return out


def forward(net, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Logits of windows; ``x`` is time x window x input, ``mask`` is true at real words."""
    saved = {"forth": [], "back": []} if keep is not None else {"forth": None, "back": None}
    steps = range(len(x))
    h = np.concatenate([_gate(net, "forth", x, mask, steps, saved["forth"]),
                        _gate(net, "back", x, mask, reversed(steps), saved["back"])], axis=2)
    weight = np.where(mask, h @ net["attend"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tw,twh->wh", weight, h)
    if keep is not None:
        keep |= {"h": h, "weight": weight, "pooled": pooled, **saved}
    return pooled @ net["out"] + net["bias"][0]


def gradients(net, x: np.ndarray, mask: np.ndarray, slope) -> dict[str, np.ndarray]:
    """Gradients of a loss whose derivative by the logits is ``slope(logits)``."""
    keep: dict = {}
    d_logit = slope(forward(net, x, mask, keep)).astype(np.float32)
    h, weight = keep["h"], keep["weight"]
    grad = {"out": keep["pooled"].T @ d_logit, "bias": np.array([d_logit.sum()])}
    d_pooled = d_logit[:, None] * net["out"]
    d_weight = np.einsum("wh,twh->tw", d_pooled, h)
    d_attend = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grad["attend"] = np.einsum("tw,twh->h", d_attend, h)
    d_h = weight[:, :, None] * d_pooled + d_attend[:, :, None] * net["attend"]
    for way, part in (("forth", slice(0, UNITS)), ("back", slice(UNITS, None))):
        d_drive = np.zeros((*mask.shape, 3 * UNITS), np.float32)
        d_state = np.zeros_like(net[f"{way}_state"])
        carry = np.zeros((x.shape[1], UNITS), np.float32)
        for t, past_h, past_new, update, reset, new, gain in reversed(keep[way]):
            d = carry + d_h[t, :, part]
            d_new = d * gain * (1 - new ** 2)
            d_update = -d * (new - past_h) * mask[t][:, None] * update * (1 - update)
            d_reset = d_new * past_new * reset * (1 - reset)
            d_drive[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_state += past_h.T @ d_past
            carry = d * (1 - gain) + d_past @ net[f"{way}_state"].T
        grad |= {f"{way}_state": d_state, f"{way}_bias": d_drive.sum(axis=(0, 1)),
                 f"{way}_in": np.einsum("twi,twg->ig", x, d_drive)}
    return grad


def _cut(rows: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = begin + np.arange(WINDOW)[:, None]
    mask = np.arange(WINDOW)[:, None] < np.maximum(size, 1)
    padded = rows if len(rows) else np.zeros((1, INPUTS), np.float32)
    x = padded[np.minimum(at, len(padded) - 1)]
    x[np.arange(WINDOW)[:, None] >= size] = 0
    return x, mask


def _logits(net, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    begin, size, doc = windows(first)
    out = [forward(net, *_cut(rows, begin[i:i + BATCH], size[i:i + BATCH])) for i in range(0, len(begin), BATCH)]
    return np.concatenate(out) if out else np.empty(0), begin, size, doc


def _summary(logits: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Per text: 1, its highest and mean window, and the log of their number."""
    heads = np.searchsorted(doc, np.arange(docs))
    count = np.diff(heads, append=len(doc))
    return np.stack([np.ones(docs), np.maximum.reduceat(logits, heads), np.add.reduceat(logits, heads) / count,
                     np.log(count)], axis=1)


@dataclass
class Model:
    tables: np.ndarray
    network: dict[str, np.ndarray]
    combine: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        words = Words(texts, NOT_LETTERS)
        rows = inputs(words, _features(words), self.tables) if len(words.starts) else np.zeros((0, INPUTS), np.float32)
        logits, _, _, doc = _logits(self.network, rows, words.first)
        return _sigmoid(_summary(logits, doc, len(texts)) @ self.combine)


def _read(batch: pa.RecordBatch, tables: np.ndarray) -> tuple[Words, np.ndarray]:
    """A batch's words and their network inputs, from the tables that its texts had no part in."""
    words = Words(batch.column("text"), NOT_LETTERS)
    rows = np.zeros((len(words.starts), INPUTS), np.float32)
    if len(rows):
        features = _features(words)
        of_word = np.repeat(batch.column("fold").to_numpy(), np.diff(words.first))
        for k in np.unique(of_word):
            rows[of_word == k] = inputs(words, features, tables[k])[of_word == k]
    return words, rows


def _count(batches):
    """One row for each task: the evidence in all of its texts."""
    counts = np.zeros((FOLDS, 2, INPUTS, 1 << BITS))
    for batch in pieces(batches, "text", PIECE):
        words = Words(batch.column("text"), NOT_LETTERS)
        if len(words.starts):
            counts += _evidence(words, _features(words), batch.column("label").to_numpy(), batch.column("fold").to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array([pack(counts.ravel())], pa.binary())], ["counts"])


def _choose(tables: np.ndarray):
    """For each text the inputs of its ``KEPT`` windows with most evidence, the strongest first, out of all its windows."""
    def run(batches):
        for batch in pieces(batches, "text", PIECE):
            words, rows = _read(batch, tables)
            begin, size, doc = windows(words.first)
            total = np.concatenate([[0], np.cumsum(np.maximum(rows, 0).sum(axis=1), dtype=float)])
            order = np.lexsort((total[begin] - total[begin + size], doc))
            first = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            chosen = [order[a:min(b, a + KEPT)] for a, b in zip(first, first[1:])]
            cuts = [_cut(rows, begin[c], size[c])[0] for c in chosen]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([pack(size[c]) for c in chosen], pa.binary()),
                 pa.array([pack(x.ravel(), "<f4") for x in cuts], pa.binary())], ["id", "label", "sizes", "inputs"])
    return run


def _summarise(network: dict[str, np.ndarray], tables: np.ndarray):
    """What the network finds in all windows of each text."""
    def run(batches):
        for batch in pieces(batches, "text", PIECE):
            words, rows = _read(batch, tables)
            logits, _, _, doc = _logits(network, rows, words.first)
            found = _summary(logits, doc, batch.num_rows).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(found)],
                                             ["id", "label", "found"])
    return run


def _learn(x: np.ndarray, size: np.ndarray, doc: np.ndarray, label: np.ndarray, steps: int,
           random: np.random.Generator) -> dict[str, np.ndarray]:
    """Train a network on windows (time x window x input), those of a text one after another."""
    net = new_network(random)
    mask = np.arange(WINDOW)[:, None] < np.maximum(size, 1)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    heads = np.searchsorted(doc, np.arange(len(label)))
    worst = heads  # an untrained network cannot tell which window looks worst, the evidence can
    for step in range(steps):
        if step and step % 50 == 0:
            logits = np.concatenate([forward(net, x[:, i:i + BATCH], mask[:, i:i + BATCH])
                                     for i in range(0, len(size), BATCH)])
            worst = np.lexsort((-logits, doc))[heads]
        part = random.integers(0, len(label), 256)
        at = worst[part]
        grad = gradients(net, x[:, at], mask[:, at], lambda z: (_sigmoid(z) - label[part]) / len(part))
        for k, g in grad.items():
            m, v = moment[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            rate = 0.01 / (1 - 0.9 ** (step + 1))
            net[k] -= (rate * m / (np.sqrt(v / (1 - 0.999 ** (step + 1))) + 1e-8)).astype(np.float32)
    return net


def _combine(summary: np.ndarray, label: np.ndarray, toxic_share: float) -> np.ndarray:
    """Weights of a text's summary: a logistic regression by Newton steps, with a slight pull to 0."""
    weight = np.where(label == 1, toxic_share / label.mean(), (1 - toxic_share) / (1 - label.mean()))
    combine = np.array([0, 0.5, 0, 0], float)
    for _ in range(30):
        p = _sigmoid(summary @ combine)
        slope = summary.T @ (weight * (p - label)) + 0.1 * combine
        bend = (summary * (weight * p * (1 - p))[:, None]).T @ summary + 0.1 * np.eye(4)
        combine -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return combine


def _labelled(docs: DataFrame, labels: DataFrame, text_col: str, id_col: str, label_col: str) -> tuple[DataFrame, float]:
    """At most ``PER_CLASS`` whole texts of each label, stored, and the share of toxic ones among all labels."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter(
        "label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    some = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(PER_CLASS)
        some = part if some is None else some.union(part)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # At most 2 * PER_CLASS short rows on the broadcast side; repeated ids are merged before the shuffle.
    chosen = texts.join(F.broadcast(some), "id").groupBy("id", "label").agg(F.max("text").alias("text"))
    return materialize(chosen.select(F.xxhash64("id").alias("id"), "label", "text",
                                     F.pmod(F.xxhash64("id", F.lit(1)), F.lit(FOLDS)).cast("int").alias("fold"))
                       .repartition(TASKS, "id")), min(max(share, 0.01), 0.99)


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
          label_col: str = "toxic", steps: int = 400, seed: int = 0) -> Model:
    """Train on at most ``PER_CLASS`` labelled texts of each class, whatever their length.

    The sample is chosen by a hash of the id.  Tasks read its texts whole; the
    driver, where the network learns, gets at most ``KEPT`` windows of each, and
    how all windows of a text add up to its score is learnt from all of them.
    Rows of ``labels`` with a null or unknown label, and texts without a label, are
    not used.  An id with both labels counts as toxic; of several texts under
    one id the last in order is used.
    """
    texts, toxic_share = _labelled(docs, labels, text_col, id_col, label_col)
    random = np.random.default_rng(seed)
    seen = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(seen) < 2:  # nothing to tell apart: score everything by what was seen
        share = float(np.clip(next(iter(seen), toxic_share), 0.01, 0.99))
        return Model(np.zeros((INPUTS, 1 << BITS), np.float32), new_network(random),
                     np.array([np.log(share / (1 - share)), 0, 0, 0]))
    parts = texts.mapInArrow(_count, "counts binary").collect()
    counts = sum(unpack(r["counts"]).astype(float) for r in parts).reshape(FOLDS, 2, INPUTS, 1 << BITS)
    # A text's own words must not have shaped the numbers that it is trained on.
    tables = np.stack([_tables(counts.sum(axis=0) - counts[k]) for k in range(FOLDS)])
    chosen = texts.mapInArrow(_choose(tables), "id long, label int, sizes binary, inputs binary").collect()
    chosen.sort(key=lambda r: r["id"])
    sizes = [unpack(r["sizes"]) for r in chosen]
    x = np.concatenate([unpack(r["inputs"], "<f4").reshape(WINDOW, -1, INPUTS) for r in chosen], axis=1)
    network = _learn(x, np.concatenate(sizes), np.repeat(np.arange(len(sizes)), [len(s) for s in sizes]),
                     np.array([r["label"] for r in chosen]), steps, random)
    found = texts.mapInArrow(_summarise(network, tables), "id long, label int, found array<double>").collect()
    found.sort(key=lambda r: r["id"])
    combine = _combine(np.array([r["found"] for r in found]), np.array([r["label"] for r in found]), toxic_share)
    return Model(_tables(counts.sum(axis=0)), network, combine)


def score(docs: DataFrame, model: Model, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id and toxicity score (0 to 1) of each text; all of its words are read.

    A null or empty text gets the score of a text without evidence.  Repeated
    rows give repeated results.
    """
    def run(batches):
        for batch in pieces(batches, text_col, 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(model.scores(batch.column(text_col)))],
                                             [id_col, "score"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col))
    return rows.mapInArrow(run, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, score double")
