"""Near-duplicate offers and rule hit counts against plain Python over the same rows."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from rentlens.plans import listings, offers, rules
from rentlens.plans.posts import lexicon_rules
from rentlens.sources.tables import read_table
from tests.conftest import data_root


def shingles(text):
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_against_all_pairs(spark):
    base = str(data_root() / "sf0.001")
    obs = read_table(spark, base, "observations", ["author", "content"]).where(
        F.col("author").isNotNull() & (F.length("content") > 150)).distinct().collect()
    items = [(r[0], shingles(r[1])) for r in obs]
    items = [i for i in items if i[1]]
    best = {}
    for (a1, s1), (a2, s2) in itertools.combinations(items, 2):
        if a1 == a2:
            continue
        sim = len(s1 & s2) / len(s1 | s2)
        key = tuple(sorted((a1, a2)))
        best[key] = max(best.get(key, 0.0), sim)
    got = {(r[0], r[1]): r[2] for r in offers.near_duplicate_offers(spark, base).collect()}
    strong = [k for k, v in best.items() if v >= 0.9]
    assert sum(1 for k in strong if k in got) >= 0.9 * len(strong)
    for k, v in got.items():
        assert best[k] >= 0.6 and abs(v - best[k]) <= 0.05 * best[k]


def test_term_hits_against_python(spark):
    base = str(data_root() / "sf0.001")
    lex = lexicon_rules(spark, base)
    obs = (read_table(spark, base, "observations", ["run_id", "group_id", "seq", "author", "shared_author", "content"])
           .dropDuplicates(["run_id", "group_id", "seq"]).collect())
    lst = listings.extract_listings(spark, base).where(F.col("error").isNull()).collect()
    prof = listings.extract_profiles(spark, base).collect()

    def fires(kind, term, names, text):
        if kind == "agent_name":
            return any(n is not None and n.lower() == term for n in names)
        if kind == "name_fragment":
            key = term.replace(" ", "").lower()
            return any(n is not None and key in n.replace(" ", "").lower() for n in names)
        return text is not None and term in text.replace("-", " ").lower()

    expected = {}
    for kind in lex.terms:
        for term in lex.of(kind):
            if kind == "profile_phrase":
                post = 0
                lhits = sum(fires(kind, term, [], p["profile_text"]) for p in prof)
            else:
                post = sum(fires(kind, term, [o["author"], o["shared_author"]],
                                 o["content"] if o["content"] is not None and len(o["content"]) > 150 else None)
                           for o in obs)
                lhits = sum(fires(kind, term, [x["owner"]], x["content"]) for x in lst)
            expected[(kind, term)] = (post, lhits)
    got = {(r[0], r[1]): (r[2], r[3]) for r in rules.lexicon_term_hits(spark, base).collect()}
    assert got == expected
