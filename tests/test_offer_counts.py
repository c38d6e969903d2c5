"""The texts under each name are counted once, for learning and scoring."""

from __future__ import annotations

from rentlens.operators.labelling import offer_features
from rentlens.sources.lexicon import LexiconRules


def test_offers_are_counted_once(spark, capsys):
    posts = spark.createDataFrame([("Ann", None, "room one"), ("Ann", None, "room two"), ("Bob", None, "room one")],
                                  "author string, shared_author string, content string")
    found = offer_features(posts, LexiconRules({}))
    found.explain()
    assert "approx_count_distinct" not in capsys.readouterr().out
    assert sorted((r["author"], round(2 ** r["f_volume"]) - 1) for r in found.collect()) == [("Ann", 2), ("Ann", 2), ("Bob", 1)]
