"""Approximate distinct counts and quantiles stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rentlens.plans import listings, posts
from rentlens.sources.tables import read_table
from tests.conftest import data_root


def test_distinct_estimates(spark):
    base = str(data_root() / "sf0.01")
    got = {(r[0], r[1]): (r[2], r[3]) for r in posts.approx_distinct_authors(spark, base).collect()}
    obs = read_table(spark, base, "observations")
    exact = (obs.groupBy("group_id", F.date_format("observed_at", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("author").alias("a"),
                  F.count_distinct(F.when(F.col("post_link") != "", F.col("post_link"))).alias("l")).collect())
    assert len(exact) == len(got)
    for g, m, a, link in exact:
        for est, true in zip(got[(g, m)], (a, link)):
            assert abs(est - true) <= (0.05 * true if true >= 100 else 5)


def test_quantile_ranks(spark):
    base = str(data_root() / "sf0.1")
    got = {r[0]: r for r in listings.approx_price_quantiles(spark, base).collect()}
    values = {}
    for r in listings._priced(spark, base).collect():
        values.setdefault(r["condo_name"], []).append(r["price_value"])
    assert set(got) == set(values)
    for condo, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[condo]
        assert row["n_listings"] == n and row["p25"] <= row["p50"] <= row["p75"]
        for q, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, math.ceil(0.01 * n)) + 1


def test_price_and_owner_reports_against_python(spark):
    base = str(data_root() / "sf0.1")
    rows = listings.find_owner_listings(spark, base).collect()
    by_url = {}
    for r in rows:
        if r["price_value"] is not None and r["condo_name"] is not None:
            by_url[r["url"]] = (r["condo_name"], r["price_value"])
    per_condo = {}
    for condo, price in by_url.values():
        per_condo.setdefault(condo, []).append(price)
    expected = {c: (len(v), min(v), max(v), round(sum(v) / len(v), 6)) for c, v in per_condo.items()}
    got = {r[0]: (r[1], r[2], r[3], round(r[4], 6)) for r in listings.price_by_condo(spark, base).collect()}
    assert got == expected
    owners = {}
    for r in rows:
        if r["owner"] is not None:
            owners[r["owner"]] = owners.get(r["owner"], 0) + 1
    expected_agents = {o: n for o, n in owners.items() if n >= 4}
    got_agents = {r[0]: r[1] for r in listings.likely_agent_counts(spark, base).collect()}
    assert got_agents == expected_agents
