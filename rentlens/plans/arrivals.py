"""What to know before changing how posts are collected: how late they arrive, and what another date reading changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.operators import posts as P
from rentlens.operators.matching import with_agent_name_flag
from rentlens.plans.posts import lexicon_rules
from rentlens.session import materialize
from rentlens.sources.tables import read_table


def longest_pauses(times: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Per key, the greatest difference between one value of ``time`` and the next, 0 for a single one.

    A part of a key is summed up as its first value, last value and longest
    pause, and parts are joined in order.  Rows are dealt out in ranges of time,
    so a key with most of the rows spans many tasks.
    """
    ranged = materialize(times.select(*keys, time).repartitionByRange(*keys, time)
                         .withColumn("__part", F.spark_partition_id()))
    within = Window.partitionBy(*keys, "__part").orderBy(time)
    parts = (ranged.withColumn("__pause", F.col(time) - F.lag(time).over(within)).groupBy(*keys, "__part")
             .agg(F.min(time).alias("__first"), F.max(time).alias("__last"), F.max("__pause").alias("__pause")))
    between = F.col("__first") - F.lag("__last").over(Window.partitionBy(*keys).orderBy("__part"))
    return (parts.withColumn("__between", between).groupBy(*keys)
            .agg(F.greatest(F.max("__pause"), F.max("__between")).alias("pause"))
            .withColumn("pause", F.coalesce("pause", F.lit(0))))


def collect_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, how long after being observed its rows arrive and how long it falls silent; and for all feeds together.

    The first arrival of a row counts.  The greatest values tell how long a
    stream must wait before it may take a feed as complete.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    seen = read_table(spark, base_dir, "observations", [*P.KEY, "observed_at"]).groupBy(*P.KEY).agg(
        F.min(micros("observed_at")).alias("seen"))
    arrived = read_table(spark, base_dir, "deliveries", [*P.KEY, "arrived_at"])
    kind = arrived.schema["arrived_at"].dataType
    arrived = arrived.groupBy(*P.KEY).agg(F.min(micros("arrived_at")).alias("at"))
    rows = materialize(seen.join(arrived, P.KEY).select(*P.FEED, "at", (F.col("at") - F.col("seen")).alias("delay")))
    feeds = rows.groupBy(*P.FEED).agg(F.count(F.lit(1)).alias("observations"), F.max("delay").alias("delay"),
                                      F.max("at").alias("at"))
    feeds = materialize(feeds.join(longest_pauses(rows, P.FEED, "at"), P.FEED))
    none = F.lit(None).cast("string")
    everything = feeds.agg(F.coalesce(F.sum("observations"), F.lit(0)).alias("observations"),
                           *[F.max(c).alias(c) for c in ("delay", "at", "pause")]).select(
        none.alias("run_id"), none.alias("group_id"), "observations", "delay", "at", "pause")
    return feeds.unionByName(everything).select(
        *P.FEED, "observations", (F.col("delay") / 1e6).alias("max_delay_s"), (F.col("pause") / 1e6).alias("max_pause_s"),
        F.timestamp_micros("at").cast(kind).alias("complete_at"))


def spaced_days_impact(spark: SparkSession, base_dir: str, days_limit: int = 5) -> DataFrame:
    """Per feed, what changes when the label '3 วัน' means three days ago and not today.

    Both readings of every row go through the collector in one pass, as feeds
    of their own.  Post texts are not read.
    """
    obs = read_table(spark, base_dir, "observations",
                     [*P.KEY, "observed_at", "date_label", "author", "shared_author", "post_link"])
    dated = with_agent_name_flag(obs, lexicon_rules(spark, base_dir), "_agent", ["author", "shared_author"])
    reading = lambda spaced: P.resolve_date_label(F.col("date_label"), F.col("observed_at"), spaced)["post_date"]
    dated = materialize(dated.select(*P.KEY, "observed_at", "post_link", "_agent", reading(False).alias("_0"),
                                     reading(True).alias("_1")))
    redated = dated.where(~F.col("_0").eqNullSafe(F.col("_1"))).groupBy(*P.FEED).agg(
        F.count_distinct("seq").alias("redated"))
    both = dated.where(~F.col("_agent")).select(
        F.explode(F.array(*[F.struct(F.lit(str(i)).alias("reading"), F.col(f"_{i}").alias("post_date"))
                            for i in (0, 1)])).alias("r"), *P.KEY, "observed_at", "post_link")
    both = both.select(F.concat("r.reading", "run_id").alias("run_id"), "group_id", "seq", "observed_at", "post_link",
                       "r.post_date")
    kept = P.accept_posts(P.flag_stale(both, days_limit))
    spaced = F.col("run_id").startswith("1")
    accepted = (kept.groupBy(F.expr("substring(run_id, 2)").alias("run"), "group_id")
                .agg(F.count_if(~spaced).alias("accepted"), F.count_if(spaced).alias("accepted_spaced"))
                .withColumnRenamed("run", "run_id"))
    feeds = dated.select(*P.FEED).distinct()
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return feeds.join(redated, P.FEED, "left").join(accepted, P.FEED, "left").select(
        *P.FEED, *map(count, ("redated", "accepted", "accepted_spaced")))
