"""Offer-text analyses: contact ids and near-duplicate offers under different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.text import ascii_digits
from rentlens.operators.matching import segment
from rentlens.plans.listings import extract_listings
from rentlens.session import materialize
from rentlens.sources.tables import read_table

# Thai phone numbers: a leading 0 or +66, then 8 or 9 more digits in groups
# separated by at most one space, dot or hyphen; not inside a longer number.
PHONE_PATTERN = r"(?<![0-9+])(?:\+66[ .-]?|0)[0-9](?:[ .-]?[0-9]){7,8}(?![0-9])"
# LINE chat ids: after "line id" or "ไอดีไลน์", or after "line" or "ไลน์" with a colon or an @,
# so that a railway line or the word "online" gives none.
LINE_ID_PATTERN = (r"(?i)(?<![a-z0-9])(?:(?:line\s*id(?![a-z0-9])|ไอดีไลน์)\s*[:：]?\s*|(?:line|ไลน์)\s*(?:[:：]\s*|(?=@)))"
                   r"(@?[a-z0-9][a-z0-9._-]{2,19})")


def _phones(text: Column) -> Column:
    found = F.regexp_extract_all(ascii_digits(text), F.lit(PHONE_PATTERN), 0)
    digits = F.transform(found, lambda p: F.regexp_replace(p, r"[^0-9+]", ""))
    local = F.transform(digits, lambda p: F.regexp_replace(p, r"^\+66", "0"))
    return F.array_distinct(local)


def _line_ids(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(LINE_ID_PATTERN), 1)
    return F.array_distinct(F.transform(found, lambda s: F.lower(s)))


def contact_ids(records: DataFrame) -> DataFrame:
    """(source, record_key, phone, line_id, phones, line_ids) for records that mention any.

    ``phone`` and ``line_id`` are the first found, to fill the rental record's
    fields; the arrays keep every distinct id in order of appearance.
    """
    ids = F.struct(_phones(F.col("text")).alias("phones"), _line_ids(F.col("text")).alias("line_ids"))
    # The filter below stays above a generator, where each text is searched once; it would repeat a projection.
    with_ids = records.select("source", "record_key", F.inline_outer(F.array(ids)))
    return (with_ids.where((F.size("phones") > 0) | (F.size("line_ids") > 0))
            .select("source", "record_key", F.get("phones", 0).alias("phone"),
                    F.get("line_ids", 0).alias("line_id"), "phones", "line_ids"))


def extract_contact_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone numbers and LINE ids in post offers and listing texts.

    Ids are extracted before copies are dropped, so no text is shuffled.
    """
    posts = (read_table(spark, base_dir, "observations", ["run_id", "group_id", "seq", "content"])
             .where(segment(F.col("content")) == "renter")
             .select(F.lit("post").alias("source"),
                     F.concat_ws("/", "run_id", "group_id", F.col("seq").cast("string")).alias("record_key"),
                     F.col("content").alias("text")))
    listings = (extract_listings(spark, base_dir).where(F.col("error").isNull())
                .select(F.lit("listing").alias("source"), F.col("url").alias("record_key"),
                        F.col("content").alias("text")))
    return contact_ids(posts).dropDuplicates(["record_key"]).unionByName(contact_ids(listings))


# --- near-duplicate offers ------------------------------------------------------------

SHINGLE_WORDS = 5


def with_shingle_hashes(df: DataFrame, content: str = "content", width: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``shingles``: distinct 64-bit hashes of the ``width``-word shingles of the
    lowercased text, words being maximal runs of non-white-space.

    Shingles come from Spark ML's ``NGram`` transformer, one pass per text.
    """
    from pyspark.ml.feature import NGram

    words = df.withColumn("_words", F.filter(F.split(F.lower(F.col(content)), r"(?U)\s+"), lambda w: w != ""))
    grams = NGram(n=width, inputCol="_words", outputCol="_grams").transform(words)
    return (grams.withColumn("shingles", F.array_distinct(F.transform("_grams", lambda g: F.xxhash64(g))))
            .drop("_words", "_grams"))


def minhash_signatures(items: DataFrame, n: int) -> DataFrame:
    """(item_id, sig): ``n`` MinHash values per item, one seeded hash per value.

    Shingles are exploded and the minima taken by a grouped aggregation, so
    hashing runs in generated code and is combined map-side per item.
    """
    exploded = items.select("item_id", F.explode("shingles").alias("h"))
    mins = [F.min(F.xxhash64("h", F.lit(k))).alias(f"m{k}") for k in range(n)]
    return (exploded.groupBy("item_id").agg(*mins)
            .select("item_id", F.array(*[F.col(f"m{k}") for k in range(n)]).alias("sig")))


def near_duplicates(items: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of items with different authors and shingle Jaccard at least ``threshold``.

    MinHash signatures of ``bands * rows`` values are cut into bands; items
    sharing a band hash become candidates (an equi-join on the band), and
    every candidate is verified with its exact Jaccard index, so no reported
    similarity is estimated.  With 20 bands of 5, a pair at 0.8 is a
    candidate with probability above 0.999 and a pair at 0.3 below 0.05.
    """
    signed = minhash_signatures(items, bands * rows).join(items.select("item_id", "author"), "item_id")
    band_rows = signed.select(
        "item_id", "author",
        F.posexplode(F.array(*[F.xxhash64(F.slice("sig", b * rows + 1, rows)) for b in range(bands)]))
        .alias("band", "bucket"))
    a, b = band_rows.alias("a"), band_rows.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                         & (F.col("a.item_id") < F.col("b.item_id")) & (F.col("a.author") != F.col("b.author")))
                  .select(F.col("a.item_id").alias("id_a"), F.col("b.item_id").alias("id_b"))
                  .distinct())
    sa = items.select(F.col("item_id").alias("id_a"), F.col("author").alias("author_1"),
                      F.col("shingles").alias("sh_a"))
    sb = items.select(F.col("item_id").alias("id_b"), F.col("author").alias("author_2"),
                      F.col("shingles").alias("sh_b"))
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size(F.array_union("sh_a", "sh_b"))
    return (candidates.join(sa, "id_a").join(sb, "id_b")
            .withColumn("similarity", inter / union)
            .where(F.col("similarity") >= threshold))


def near_duplicate_offers(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Author pairs whose offer texts are nearly the same: best similarity and matching item pairs."""
    obs = read_table(spark, base_dir, "observations", ["author", "content"])
    items = (obs.where(F.col("author").isNotNull() & (F.length("content") > 150))
             .select("author", "content").distinct()
             .transform(with_shingle_hashes)
             .where(F.size("shingles") > 0)
             .select(F.monotonically_increasing_id().alias("item_id"), "author", "shingles"))
    # Item ids must be stable across the branches that read them.
    items = materialize(items)
    pairs = near_duplicates(items, threshold)
    return (pairs.select(F.least("author_1", "author_2").alias("author_a"),
                         F.greatest("author_1", "author_2").alias("author_b"), "similarity")
            .groupBy("author_a", "author_b")
            .agg(F.max("similarity").alias("similarity"), F.count(F.lit(1)).alias("n_pairs")))
