"""The latest posting outcome per campaign and group, kept by a streaming aggregation.

Spark keeps one aggregate row per (campaign_id, group_url) as state: the
attempt with the highest ``seq`` so far and the attempt count, so records that
arrive out of order still resolve to the highest ``seq``.  Each micro-batch's
changed rows are written under their batch id.  A replayed batch adds the same
rows again.  Reading the table takes, per key, one row of the latest batch, so
the table is exact after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OUTCOME_COLUMNS = ["campaign_id", "group_url", "success", "attempts", "last_attempt_at"]


def latest_outcome_updates(attempts: DataFrame) -> DataFrame:
    last = F.max(F.struct("seq", "success", "attempted_at"))
    return (attempts.groupBy("campaign_id", "group_url")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("attempts"))
            .select("campaign_id", "group_url", F.col("_last.success").alias("success"), "attempts",
                    F.col("_last.attempted_at").alias("last_attempt_at")))


def write_outcome_batch(updates: DataFrame, batch_id: int, table_path: str) -> None:
    (updates.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("append").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}"))


def read_outcome_table(spark: SparkSession, table_path: str) -> DataFrame:
    rows = spark.read.parquet(table_path)
    newest = Window.partitionBy("campaign_id", "group_url").orderBy(F.desc("batch_id"))
    return rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select(*OUTCOME_COLUMNS)
