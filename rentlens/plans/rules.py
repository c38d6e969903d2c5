"""How often each lexicon rule fires, to find dead or overbroad rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.text import constant, match_text, name_key
from rentlens.plans.listings import extract_listings, extract_profiles
from rentlens.plans.posts import lexicon_rules
from rentlens.sources.lexicon import LexiconRules
from rentlens.sources.tables import read_table

POST_KEYS = ["run_id", "group_id", "seq"]
TEXT_KINDS = ("owner_phrase", "agent_phrase", "welcome", "welcome_short")


def _firing(source: Column, rules: list[tuple[int, str]], exact: bool = False) -> Column:
    """The numbers of the rules whose term equals, or occurs in, ``source``; none for null."""
    known = constant([{"no": no, "term": term} for no, term in rules], "array<struct<no:int,term:string>>")
    fires = (lambda s, term: s == term) if exact else F.contains
    return F.flatten(F.transform(F.array(source), lambda s: F.transform(
        F.filter(known, lambda r: F.coalesce(fires(s, r["term"]), F.lit(False))), lambda r: r["no"])))


def _hit_counts(df: DataFrame, rules: list[tuple[str, str]], names: list[Column], texts: dict[str, Column],
                keys: list[str] | None = None) -> DataFrame:
    """(rule_no, hits): on how many rows each rule fires by itself, whatever the other rules say.

    ``texts`` gives the text that each kind of phrase is looked for in.  Each
    row is reduced to the numbers of its rules before rows with equal ``keys``
    are counted as one, so no text is shuffled.
    """
    def of(*kinds: str) -> list[tuple[int, str]]:
        return [(i, term) for i, (kind, term) in enumerate(rules) if kind in kinds]

    keyed = [(i, term.replace(" ", "").lower()) for i, term in of("name_fragment")]
    fired = [_firing(F.lower(n), of("agent_name"), exact=True) for n in names]
    fired += [_firing(name_key(n), keyed) for n in names]
    by_text: dict[str, tuple[Column, list[str]]] = {}
    for kind, text in texts.items():
        by_text.setdefault(str(text), (text, []))[1].append(kind)
    fired += [_firing(match_text(text), of(*kinds)) for text, kinds in by_text.values()]
    rows = df.select(*(keys or []), F.array_distinct(F.concat(*fired)).alias("rule_nos"))
    if keys:
        rows = rows.dropDuplicates(keys)
    return rows.select(F.explode("rule_nos").alias("rule_no")).groupBy("rule_no").agg(
        F.count(F.lit(1)).alias("hits"))


def term_hits(posts: DataFrame, listings: DataFrame, profiles: DataFrame, lexicon: LexiconRules) -> DataFrame:
    """Hits of every rule; posts stored more than once, by ``POST_KEYS``, count once."""
    spark = posts.sparkSession
    rules = [(k, t) for k in sorted(lexicon.terms) for t in lexicon.of(k)]
    offer = F.when(F.length("content") > 150, F.col("content"))
    post_hits = _hit_counts(posts, rules, [F.col("author"), F.col("shared_author")],
                            dict.fromkeys(TEXT_KINDS, offer), POST_KEYS)
    listing_hits = _hit_counts(listings, rules, [F.col("owner")], dict.fromkeys(TEXT_KINDS, F.col("content")))
    profile_hits = _hit_counts(profiles, rules, [], {"profile_phrase": F.col("profile_text")})
    table = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rules)],
                                  "rule_no int, kind string, term string")
    return (table
            .join(post_hits.withColumnRenamed("hits", "post_hits"), "rule_no", "left")
            .join(listing_hits.unionByName(profile_hits).withColumnRenamed("hits", "listing_hits"),
                  "rule_no", "left")
            .select("kind", "term", F.coalesce("post_hits", F.lit(0)).cast("long").alias("post_hits"),
                    F.coalesce("listing_hits", F.lit(0)).cast("long").alias("listing_hits")))


def lexicon_term_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct rule: distinct observations and parsed listings or profiles it fires on."""
    posts = read_table(spark, base_dir, "observations",
                       [*POST_KEYS, "author", "shared_author", "content"])
    listings = extract_listings(spark, base_dir).where(F.col("error").isNull())
    return term_hits(posts, listings, extract_profiles(spark, base_dir), lexicon_rules(spark, base_dir))
