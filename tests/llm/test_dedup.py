"""Exact, near and passage duplicates against brute force on a made-up corpus."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from rentlens.llm import bloom
from rentlens.llm.components import connected_components
from rentlens.llm.exact_dedup import exact_duplicates
from rentlens.llm.near_dedup import SLOTS, near_duplicates, superminhash
from rentlens.llm.repeated_text import LENGTH, remove_repeated
from rentlens.llm.words import U64, mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_duplicates(docs, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups: dict[str, list[int]] = {}
    for i, t in normal.items():
        groups.setdefault(t, []).append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact_duplicates(docs).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, hashlib.sha256(t.encode()).hexdigest())
                   for i, t in normal.items()}


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicates(docs, texts, n):
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    sets, root = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = WORD.findall(fold(t))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(len(w) - n + 1, min(len(w), 1)))}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, n=n).collect()}
    assert got == {i: (len(sets[i]), find(i), find(i) == i) for i in texts}
    assert len({find(i) for i in texts}) < len(texts)


def test_many_edited_copies_of_one_text(spark):
    """Copies that are too far from the first one still find each other."""
    rng = np.random.default_rng(3)
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(160):
        words = list(base)
        for k in rng.integers(0, 150, rng.integers(0, 9)):
            words[k] = f"x{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for _, t in rows]
    linked = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j in near) for near in linked]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(rows))] == root


def test_signatures_estimate_similarity():
    a, b = mix(np.arange(900, dtype=U64)), mix(np.arange(100, 1000, dtype=U64))
    small = a[:3]
    out = superminhash(np.concatenate([a, b, small, a[::-1]]), np.array([0, 900, 1800, 1803, 2703]))
    assert abs((out[0] == out[1]).mean() - 0.8) < 0.15
    assert (out[0] == out[3]).all() and len(set(out[2] >> 25)) > 20
    assert out.shape == (4, SLOTS)


def test_remove_repeated(docs, texts):
    first: dict[bytes, int] = {}
    expected = {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - LENGTH + 1):
            if first.setdefault(data[k:k + LENGTH], i) < i:
                gone[k:k + LENGTH] = True
        runs = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        expected[i] = (len(data), int(gone.sum()), runs,
                       hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated(docs).collect()}
    assert got == expected
    assert sum(v[1] > 0 for v in expected.values()) > 4


def test_bloom_filter_finds_every_member(spark):
    rows = spark.range(3000)
    some = rows.filter("id % 7 = 0")
    assert bloom.matching(rows, some, "id").count() == some.count()
    assert bloom.without(rows, some, "id").count() == 3000 - some.count()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated])
def test_empty_table(no_docs, operator):
    assert operator(no_docs).count() == 0


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_repeated_rows_share_their_result(spark, operator):
    rows = spark.createDataFrame([(1, "one two three four five six"), (1, "one two three four five six"), (2, "other")],
                                 "doc_id long, text string")
    assert sorted((r["doc_id"], r["kept"]) for r in operator(rows).collect()) == [(1, True), (1, True), (2, True)]
