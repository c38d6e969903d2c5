"""Room demand and supply by searched area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.text import is_blank
from rentlens.plans import listings as listing_jobs
from rentlens.plans import posts as post_jobs
from rentlens.session import materialize
from rentlens.sources.tables import read_table

GRAM = 3  # letters of a group; shorter terms are groups of their own


def area_of(start_url: Column) -> Column:
    """The searched area: the address's last part, decoded, without ``.html``."""
    last = F.element_at(F.split(start_url, "/"), -1)
    # Only valid escapes are decoded, and a plus sign stays one.
    safe = F.replace(F.regexp_replace(last, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B"))
    return F.regexp_replace(F.url_decode(safe), r"\.html\z", "")


def _grams(text: Column, size: Column) -> Column:
    """The distinct groups of ``size`` letters in ``text``."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, size)))


def texts_with_terms(texts: DataFrame, terms: DataFrame, text: str, term: str) -> DataFrame:
    """Each of ``texts`` joined with every term that it contains.

    Both sides meet on a group of letters, so neither terms nor texts are
    paired without one in common.  Of a term's groups the one that the fewest
    texts contain is used, which keeps frequent endings out of the join; the
    term itself is then looked for in the text.
    """
    rows = materialize(texts.withColumn("__row", F.monotonically_increasing_id()))
    size = F.least(F.length(term), F.lit(GRAM))
    of_terms = materialize(terms.select(term, size.alias("__n"), F.explode(_grams(F.col(term), size)).alias("__gram")))
    # A text is cut into groups of those sizes alone that terms have, which is mostly one.
    sizes = [r[0] for r in of_terms.select("__n").distinct().collect()]
    cut = lambda: rows.select("__row", F.explode(F.concat(
        F.array().cast("array<string>"),
        *[F.coalesce(_grams(F.col(text), F.lit(n)), F.array().cast("array<string>")) for n in sizes])).alias("__gram"))
    wanted = of_terms.select("__gram").distinct()
    found = materialize(cut().join(wanted, "__gram"))
    common = found.groupBy("__gram").agg(F.count(F.lit(1)).alias("__texts"))
    rarest = (of_terms.join(common, "__gram").groupBy(term)
              .agg(F.min(F.struct("__texts", "__gram")).alias("__best"), F.count(F.lit(1)).alias("__met"))
              .select(term, F.col("__best.__gram").alias("__gram")))
    pairs = found.join(rarest, "__gram").select("__row", term)
    return rows.join(pairs, "__row").where(F.contains(text, term)).drop("__row")


def demand_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per searched area: seekers who name it, listings kept there, and what these ask.

    A seeker or listing counts in every area it belongs to.  Areas that nobody
    seeks or offers are listed with zeros.
    """
    starts = (read_table(spark, base_dir, "search_pages", ["start_url"]).distinct()
              .withColumn("area", area_of(F.col("start_url"))).where(~is_blank(F.col("area"))))
    starts = materialize(starts)
    areas = starts.select("area").distinct()
    seekers = post_jobs.triage_posts(spark, base_dir).where(
        (F.col("segment") == "seeker") & F.col("content").isNotNull()).select(
        "post_link", F.lower("content").alias("text")).distinct()
    terms = areas.select(F.lower("area").alias("term")).distinct()
    named = texts_with_terms(seekers, terms, "text", "term").groupBy("term").agg(
        F.count_distinct("post_link").alias("seekers"))
    kept = listing_jobs.project_listings(spark, base_dir).select("url", "price_value")
    cards = listing_jobs.limit_search_pages(spark, base_dir).select("start_url", "url")
    offered = cards.join(starts, "start_url").select("area", "url").distinct().join(kept, "url").groupBy("area").agg(
        F.count(F.lit(1)).alias("listings"), F.count("price_value").alias("priced"),
        F.min("price_value").alias("min_price"), F.median("price_value").alias("median_price"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (areas.withColumn("term", F.lower("area")).join(named, "term", "left").join(offered, "area", "left")
            .select("area", count("seekers"), count("listings"), count("priced"), "min_price", "median_price"))
