"""Mined phrases against counting every phrase in plain Python."""

from __future__ import annotations

import collections
import random
import re

import pytest

from rentlens.llm import phrases


def plain_collocations(rows, top, least):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, words_of = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= 80 * found[p[i:i + n]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, p.decode(), -a, l, r, words_of[lang], -score))
    return result


def made_up_rows():
    """Texts of few words in two languages, one of which is also a word; with copies and a very long text."""
    rng = random.Random(5)
    words = ["en", "de", "Ä", "ä", "New", "new", "york", "a", "b", "c", "d", "e"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", "\t", "  ", ". ", "\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, ""]), text(rng.randrange(60))) for _ in range(150)]
    return rows + rows[:20] + [("en", None), ("en", ""), ("de", " .,; "), ("en", text(9000)), ("fr", "a b " * 6000)]


@pytest.mark.parametrize("block", [phrases.BLOCK, 2000])
def test_collocations(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int")
    got = phrases.collocations(docs, top=40, least=5)
    assert set(map(tuple, got.collect())) == plain_collocations(rows, 40, 5)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
