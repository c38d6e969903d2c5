"""Area demand, arrival delays and the other date reading against plain Python; the offer model on hidden reviews."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from rentlens.operators import posts as P
from rentlens.operators.labelling import offer_features, score_offers, train_offer_model
from rentlens.plans import arrivals, demand, listings, posts, unsure
from rentlens.sources.tables import read_table
from tests.conftest import data_root


def test_area_of(spark):
    # Addresses made up for the test.
    urls = {"http://x/a/%E0%B8%9A%E0%B8%B2%E0%B8%87.html": "บาง", "x/a+b%zz%41.html.html": "a+b%zzA.html", "x/": "", "y": "y"}
    got = spark.createDataFrame([(u,) for u in urls], "u string").select("u", demand.area_of(F.col("u")).alias("a"))
    assert {r.u: r.a for r in got.collect()} == urls


def test_texts_with_terms(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abกา😀 ") for _ in range(n))
    texts, terms = [word(rng.randrange(40)) for _ in range(300)] + ["", "a"], {word(rng.randrange(1, 6)) for _ in range(60)}
    got = demand.texts_with_terms(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string"),
                                  spark.createDataFrame([(t,) for t in terms], "term string"), "text", "term")
    expected = {(i, x) for i, t in enumerate(texts) for x in terms if x in t}
    rows = [(r.i, r.term) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert "CartesianProduct" not in (plan := got._jdf.queryExecution().toString()) and "NestedLoop" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_demand(spark, scale):
    base = str(data_root() / scale)
    name = lambda url: unquote(url.rsplit("/", 1)[-1]).removesuffix(".html")
    starts = {r[0] for r in read_table(spark, base, "search_pages", ["start_url"]).collect()}
    kept = {r.url: r.price_value for r in listings.project_listings(spark, base).collect()}
    offered = defaultdict(set)
    for r in listings.limit_search_pages(spark, base).collect():
        if r.url in kept:
            offered[name(r.start_url)].add(r.url)
    seekers = posts.triage_posts(spark, base).where("segment = 'seeker'").collect()
    expected = set()
    for area in {name(s) for s in starts} - {""}:
        prices = [kept[u] for u in offered[area] if kept[u] is not None]
        links = {r.post_link for r in seekers if area.lower() in (r.content or "").lower()}
        expected.add((area, len(links), len(offered[area]), len(prices), min(prices, default=None),
                      float(statistics.median(prices)) if prices else None))
    assert {tuple(r) for r in demand.demand_by_area(spark, base).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lateness(spark, scale):
    base = str(data_root() / scale)
    seen = {(r.run_id, r.group_id, r.seq): r.observed_at
            for r in read_table(spark, base, "observations", [*P.KEY, "observed_at"]).collect()}
    first = {}
    for r in read_table(spark, base, "deliveries").collect():
        key = (r.run_id, r.group_id, r.seq)
        first[key] = min(r.arrived_at, first.get(key, r.arrived_at))
    feeds = defaultdict(list)
    for key, at in first.items():
        if key in seen:
            feeds[key[:2]].append((at, (at - seen[key]).total_seconds()))
    expected = {}
    for feed, rows in feeds.items():
        times = sorted(at for at, _ in rows)
        pauses = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        expected[feed] = (len(rows), max(d for _, d in rows), max(pauses, default=0.0), times[-1])
    expected[None, None] = (sum(r[0] for r in expected.values()), *[max(r[i] for r in expected.values()) for i in (1, 2, 3)])
    got = arrivals.collect_lateness(spark, base).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spaced_days_impact(spark, scale):
    base = str(data_root() / scale)
    obs, rules = posts.observations(spark, base), posts.lexicon_rules(spark, base)
    dates = [{tuple(r)[:3]: r.post_date for r in posts.resolve_post_dates(spark, base, s).collect()} for s in (False, True)]
    expected = {k[:2]: [0, 0, 0] for k in dates[0]}
    for key, day in dates[0].items():
        expected[key[:2]][0] += day != dates[1][key]
    for i, spaced in enumerate((False, True), 1):
        for r in P.collect_posts(obs, rules, spaced_days=spaced).collect():
            expected[r.run_id, r.group_id][i] += 1
    got = arrivals.spaced_days_impact(spark, base)
    assert "content" not in got._jdf.queryExecution().toString()
    assert {tuple(r)[:2]: list(r)[2:] for r in got.collect()} == expected


def test_hidden_reviews_are_ranked(spark):
    """A fifth of the reviewed texts loses its label; among these, brokers' offers must score higher."""
    base = str(data_root() / "sf0.1")
    rules = posts.lexicon_rules(spark, base)
    obs = posts.observations(spark, base)
    hidden = F.pmod(F.xxhash64("content", F.lit(11)), F.lit(5)) == 0
    rows = offer_features(obs, rules)
    model = train_offer_model(posts.distinct_keys(rows.where(F.col("review_label").isNotNull() & ~hidden)))
    scored = score_offers(rows.where(F.col("review_label").isNotNull() & hidden), model)
    unsure_keys = unsure.label_unsure_offers(spark, base).select(*P.KEY)
    judged = scored.join(unsure_keys, P.KEY).dropDuplicates(["content"]).select("review_label", "score").collect()
    high, low = ([r.score for r in judged if r.review_label == label] for label in ("agent", "owner"))
    right = sum((a > b) + (a == b) / 2 for a in high for b in low) / (len(high) * len(low))
    assert len(high) > 15 and right >= 0.85


def test_offers_stay_open_without_reviews(spark):
    row = ("r", "g", 1, "x" * 200, "Somchai", None, "owner")
    df = spark.createDataFrame([row], "run_id string, group_id string, seq long, content string, author string, "
                                      "shared_author string, review_label string")
    rows = offer_features(df, posts.LexiconRules())
    assert train_offer_model(rows) is None
    assert score_offers(rows, None).first()["score"] is None
