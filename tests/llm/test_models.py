"""Tokens, packing, the language model and the toxicity network."""

from __future__ import annotations

import collections
import math
import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentlens.llm import byte_bpe, packing, pitman_yor, toxicity
from rentlens.llm.words import buffer
from rentlens.session import checkpoint_dir

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
WORDS_JSON = open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8").read()


def test_words_are_split_like_the_pattern():
    rng = random.Random(1)
    parts = ["'", "s", "re", "ll", "'ve", " ", "  ", "\n", " ", "　", "é", "日本", "1", "²", "!", "🙂", "\x1f", "A", "'d", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    data, at = buffer(pa.array(texts))
    starts = byte_bpe.split_words(data, at)
    ends = np.append(starts[1:], len(data))
    got = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert got == [w for t in texts for w in regex.findall(byte_bpe.PATTERN, t)]


def test_encode_and_decode(docs, texts):
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: encoding.encode_ordinary(t) for i, t in texts.items()}
    assert {r["doc_id"]: bytes(r["bytes"]) for r in rows} == {i: t.encode() for i, t in texts.items()}


def test_packing(docs, texts):
    tokenizer = Tokenizer.from_str(WORDS_JSON)
    rows = sorted(packing.pack_documents(docs, WORDS_JSON, length=512).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    end = 0
    for r in rows:  # one run without gaps, cut at every multiple of the length
        assert (r["sequence_id"] * 512 + r["offset"], r["length"] > 0) == (end, True) and r["offset"] + r["length"] <= 512
        end += r["length"]
    got = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == len(got[r["doc_id"]])
        got[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [2] for i, t in texts.items()}


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_language_model_counts(docs, texts):
    learn = docs.withColumn("learn", F.when(F.col("doc_id") % 3 > 0, True))
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", fold(t)), None] for i, t in texts.items()}
    count = collections.Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    n, v = sum(count.values()), len(count)
    for r in pitman_yor.score_texts(learn, "learn").collect():
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(count[w] > 0 for w in words), n)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert -math.inf < r["score"] < 0


def test_language_model_removes_used_tables(docs):
    folder = Path(checkpoint_dir(docs.sparkSession))
    before = set(folder.glob("table-*"))
    scored = pitman_yor.score_texts(docs.withColumn("learn", F.lit(True)), "learn")
    # Only the texts and the answers are still read.
    assert len(set(folder.glob("table-*")) - before) == 2
    assert scored.count() == docs.count()


def test_every_previous_word_has_its_own_context(spark):
    # Made-up texts: 300 first words, each always followed by the same second word.
    pairs = [(n, f"first{n % 300} second{n % 300}", n < 6000) for n in range(6300)]
    rows = spark.createDataFrame(pairs, "doc_id long, text string, learn boolean")
    held_out = [r["score"] for r in pitman_yor.score_texts(rows, "learn").collect() if r["doc_id"] >= 6000]
    assert len(held_out) == 300
    assert min(held_out) > -math.log10(300) - 0.2  # the second word and the end are nearly certain


def test_predictive_probabilities_add_up():
    rng = np.random.default_rng(0)
    words, n = 51, 64  # every word in every context; the last word was never seen
    count = rng.poisson(1, (words, n))
    count[-1] = 0
    hashes = np.arange(1, words + 1, dtype=np.uint64) << np.uint64(40)
    bucket = pitman_yor.Bucket([(hashes, np.full(words, n), np.arange(n, dtype=np.uint64), np.tile(np.arange(n), words),
                                 count.ravel())])
    pairs, known = bucket.summary()[:2]
    sweeps = pitman_yor.SWEEPS
    parent = pitman_yor.Parent(np.full(sweeps, pairs), np.full(sweeps, known), int(known), (0.6, 0.4))
    customers = bucket.by_context(bucket.count)
    start = pitman_yor.Totals(customers, np.tile(bucket.by_context(bucket.count > 0), (sweeps, 1)), parent)
    tables, sums = bucket.tables(start, 1)
    end = pitman_yor.Totals(customers, tables, pitman_yor.Parent(sums[:, 0], sums[:, 1], int(known), parent.discounts))
    total = np.bincount(bucket.context, bucket.probabilities(start, end, 1))
    assert np.allclose(total, 1, atol=1e-9)


def test_network_gradients():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network(rng).items()}
    x, mask = rng.normal(size=(6, 3, toxicity.INPUTS)), np.arange(6)[:, None] < np.array([6, 4, 1])
    grad = toxicity.gradients(net, x, mask, lambda z: z)
    loss = lambda: float((toxicity.forward(net, x, mask) ** 2).sum() / 2)
    for name, value in net.items():
        at = tuple(rng.integers(0, s) for s in value.shape)
        value[at] += 1e-2
        high = loss()
        value[at] -= 2e-2
        low = loss()
        value[at] += 1e-2
        assert math.isclose((high - low) / 2e-2, grad[name][at], rel_tol=0.05, abs_tol=2e-3), name


def test_toxicity_on_held_out_texts(spark, no_docs):
    # Invented insults among neutral words; one of them stands far inside a long text.
    rng = random.Random(5)
    neutral = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(300)]
    text = lambda bad, n=60: " ".join(rng.choices(neutral, k=n) + ["zorkface", "blurgh"] * bad + rng.choices(neutral, k=n))
    rows = [(i, text(i % 2)) for i in range(300)] + [(301, text(1, 900)), (302, text(0, 900)), (303, None), (304, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(200).selectExpr("id as doc_id", "int(id % 2) as toxic")
    model = toxicity.train(docs, labels)
    got = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score(docs, model).collect()}
    held_out = [i for i in range(200, 300)]
    assert sum(got[i] == bool(i % 2) for i in held_out) >= 97
    assert (got[301], got[302], len(got)) == (True, False, 304)
    assert toxicity.score(no_docs, toxicity.train(no_docs, labels)).count() == 0


def test_toxicity_learns_from_long_texts_alone(spark):
    # Invented insults, each time in one place of a text of about 30,000 characters.
    rng = random.Random(6)
    neutral = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(300)]

    def text(bad):
        words = rng.choices(neutral, k=5000)
        at = rng.randrange(5000)
        return " ".join(words[:at] + ["zorkface", "blurgh", "snargle"] * bad + words[at:])

    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(120)] + [(3, None)], "doc_id long, text string")
    labels = spark.range(80).selectExpr("id as doc_id", "int(id % 2) as toxic")
    got = toxicity.score(docs, toxicity.train(docs, labels.union(labels))).filter("doc_id >= 80").collect()
    assert sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in got) >= 38


@pytest.mark.parametrize("operator", [lambda d: byte_bpe.encode(d, RANKS), lambda d: packing.pack_documents(d, WORDS_JSON),
                                      lambda d: pitman_yor.score_texts(d.withColumn("learn", F.lit(True)), "learn")])
def test_empty_table(no_docs, operator):
    assert operator(no_docs).count() == 0
