"""Portal listing screening: rules, the rental record and the owner-volume split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.dates import report_date
from rentlens.functions.text import ascii_digits
from rentlens.operators.matching import RuleTest, agent_flag_of, agent_flag_tests, name_flag, name_tests, \
    with_rule_flags
from rentlens.sources.lexicon import LexiconRules

# Text of the last pagination link while more result pages follow.
NEXT_PAGE_TEXT = " Next ›"
MAX_SEARCH_PAGES = 50
LIKELY_AGENT_MIN_LISTINGS = 4


def page_limits(pages: DataFrame, max_pages: int = MAX_SEARCH_PAGES) -> DataFrame:
    """Per start_url, the last page the crawler walks: the first page whose last
    pagination link is not the next-page link, and never past ``max_pages``."""
    is_last = F.col("next_text").isNull() | (F.col("next_text") != NEXT_PAGE_TEXT)
    return (pages.groupBy("start_url")
            .agg(F.min(F.when(is_last, F.col("page_no"))).alias("_last"))
            .select("start_url", F.least(F.coalesce("_last", F.lit(max_pages)), F.lit(max_pages))
                    .alias("_limit")))


def within_limits(cards: DataFrame, limits: DataFrame) -> DataFrame:
    return (cards.join(limits, "start_url", "inner")
            .where(F.col("page_no") <= F.col("_limit")).drop("_limit"))


def profile_id_from_onclick(onclick) -> F.Column:
    return F.nullif(F.regexp_extract(onclick, r"gotoReviewpage\('([0-9]+)'\)", 1), F.lit(""))


def profile_flags(profiles: DataFrame, rules: LexiconRules) -> DataFrame:
    """One row per profile id: whether a non-empty self-description reads like an agent's."""
    text = F.col("profile_text")
    flagged = with_rule_flags(profiles.where(F.col("profile_id").isNotNull()), rules,
                              agent_flag_tests("_pf", text, "profile_phrase"))
    flag = text.isNotNull() & (text != "") & agent_flag_of("_pf", text)
    return flagged.groupBy("profile_id").agg(F.bool_or(flag).alias("_agent_profile"))


def screen(listings: DataFrame, profiles: DataFrame, rules: LexiconRules) -> DataFrame:
    """Add ``profile_id``, ``keep`` and ``reason``; the first rule that fires decides.

    owner_title keeps, name drops, content drops, profile drops, otherwise clean keeps.
    Profiles are reduced to one flag per id before the join, so a repeated
    member page cannot multiply listings.
    """
    df = listings.withColumn("profile_id", profile_id_from_onclick(F.col("onclick")))
    df = df.join(profile_flags(profiles, rules), "profile_id", "left")
    tests = ([RuleTest("_owner_title", "owner_phrase", F.col("title"))] + name_tests("_name", F.col("owner"))
             + agent_flag_tests("_cf", F.col("content"), "agent_phrase"))
    df = with_rule_flags(df, rules, tests)
    reason = (F.when(F.col("_owner_title"), "owner_title")
              .when(name_flag("_name"), "name")
              .when(agent_flag_of("_cf", F.col("content")), "content")
              .when(F.coalesce(F.col("_agent_profile"), F.lit(False)), "profile")
              .otherwise("clean"))
    return (df.withColumn("reason", reason)
            .withColumn("keep", F.col("reason").isin("owner_title", "clean"))
            .drop("_agent_profile", *[t.column for t in tests]))


def clean_price(price_text) -> F.Column:
    """Keep decimal digits of any script, '-' and '.', then delete every '.'."""
    kept = F.regexp_replace(price_text, r"(?U)[^\d.\-]", "")
    return F.regexp_replace(kept, r"\.", "")


def price_value(price) -> F.Column:
    return F.when(price.rlike(r"^(?U)\d+$"), ascii_digits(price).try_cast("bigint"))


RECORD_COLUMNS = ["url", "date", "condo_name", "building", "floor", "area", "bedroom", "bathroom",
                  "price", "price_value", "phone", "owner", "room_number", "line_id"]


def rental_record(listings: DataFrame) -> DataFrame:
    """The 13-column rental record plus ``price_value``; unknown fields are null."""
    price = clean_price(F.col("price_text"))
    none = F.lit(None).cast("string")
    return listings.select(
        "*",
        report_date(F.to_date("fetched_at")).alias("date"),
        none.alias("building"),
        F.get("properties", 1).alias("floor"),
        F.get("properties", 0).alias("area"),
        F.get("properties", 2).alias("bedroom"),
        F.get("properties", 3).alias("bathroom"),
        price.alias("price"),
        price_value(price).alias("price_value"),
        none.alias("phone"),
        none.alias("room_number"),
        none.alias("line_id"),
    )


def split_by_owner_volume(listings: DataFrame, threshold: int = LIKELY_AGENT_MIN_LISTINGS) -> DataFrame:
    """Add ``owner_listings`` and ``likely_agent`` (``threshold`` or more rows per owner).

    Counts come from a partially aggregated group-by joined back on owner,
    rather than a window, so one prolific owner is counted by many tasks.
    Rows with a null owner are neither owners nor likely agents.
    """
    counts = (listings.where(F.col("owner").isNotNull())
              .groupBy("owner").agg(F.count(F.lit(1)).alias("owner_listings")))
    return (listings.join(counts, "owner", "left")
            .withColumn("likely_agent", F.when(F.col("owner").isNotNull(),
                                               F.col("owner_listings") >= threshold)))
