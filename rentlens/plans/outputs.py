"""Durable outputs: the raw post log, the six reports and saved-post files."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators import posts as P
from rentlens.plans import listings as listing_jobs
from rentlens.plans import posts as post_jobs
from rentlens.session import materialize, scratch_dir
from rentlens.sources.tables import read_table

RAW_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("shared_author", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("post_link", T.StringType()),
    T.StructField("post_id", T.StringType()),
])


# --- raw post log ---------------------------------------------------------------------

RUN_LIST_SCHEMA = "version long, run_id string, batch string"


def _run_list(spark: SparkSession, log_path: str) -> DataFrame:
    """Every run ever logged, with the batch of files that holds its posts; a new log has none."""
    try:
        return spark.read.schema(RUN_LIST_SCHEMA).parquet(f"{log_path.rstrip('/')}/runs")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUN_LIST_SCHEMA)


def append_runs(posts: DataFrame, log_path: str, runs: DataFrame | None = None) -> None:
    """Log the accepted posts of ``runs`` (a table with ``run_id``; by default, the runs that occur in ``posts``).

    Posts are written as a new batch of files first.  One small file then names
    the runs that this batch holds, and readers see it at once or not at all: a
    rerun takes the place of the run's earlier posts, also when it accepts none,
    and a job that stops before leaves the log as it was.  No file is changed.
    """
    spark, log, batch = posts.sparkSession, log_path.rstrip("/"), uuid.uuid4().hex
    written = f"{log}/posts/batch={batch}"
    (posts.select(*P.RAW_LOG_COLUMNS)
     .hint("rebalance", "run_id")  # large runs are written by several tasks
     .write.partitionBy("run_id").parquet(written))
    if runs is None:
        runs = read_batches(spark, log).where(F.col("batch") == batch)
    last = _run_list(spark, log).agg(F.max("version")).first()[0] or 0
    (runs.select("run_id").distinct()
     .select(F.lit(last + 1).cast("long").alias("version"), "run_id", F.lit(batch).alias("batch"))
     .coalesce(1).write.mode("append").parquet(f"{log}/runs"))


def read_batches(spark: SparkSession, log_path: str) -> DataFrame:
    schema = T.StructType([*RAW_LOG_SCHEMA.fields, T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).parquet(f"{log_path.rstrip('/')}/posts")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The posts of every run, as it was last logged."""
    current = _run_list(spark, log_path).groupBy("run_id").agg(F.max_by("batch", F.struct("version", "batch")).alias("batch"))
    return read_batches(spark, log_path).join(current, ["run_id", "batch"], "left_semi").select(*P.RAW_LOG_COLUMNS)


def append_raw_posts(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Collect every run, append it to the log at ``log_path`` (default: a new one), and read the log back."""
    log = log_path or scratch_dir(spark, "raw-post-log")
    append_runs(post_jobs.collect_group_posts(spark, base_dir), log, read_table(spark, base_dir, "observations", ["run_id"]))
    return read_log(spark, log)


# --- reports --------------------------------------------------------------------------

def report_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    # Each flow feeds three reports: compute it once.
    triaged = materialize(post_jobs.triaged(spark, base_dir).select(*post_jobs.TRIAGE_COLUMNS))
    owners = materialize(listing_jobs.find_owner_listings(spark, base_dir))
    return {
        "seekers": triaged.where(F.col("segment") == "seeker"),
        "renters": triaged.where(F.col("segment") == "renter"),
        "agent_authors": P.agent_author_counts(triaged),
        "owner_listings": owners.where(F.col("likely_agent") == F.lit(False)),
        "likely_agent_listings": owners.where(F.col("likely_agent")),
        "likely_agent_counts": (owners.where(F.col("likely_agent")).groupBy("owner")
                                .agg(F.count(F.lit(1)).alias("count"))),
    }


def write_report_files(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each report as Parquet to ``out_dir/<name>``; an empty report keeps its full schema.

    A report that is already there is an error: nothing is ever replaced.
    """
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")


def report_sizes(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    counts = None
    for name in names:
        c = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").select(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("n_rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def write_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the six reports to a new folder and count each report's rows as read back."""
    out = scratch_dir(spark, "reports")
    tables = report_tables(spark, base_dir)
    write_report_files(tables, out)
    return report_sizes(spark, out, list(tables))


# --- saved posts as delimited text ------------------------------------------------------

# Options that keep text exact through CSV: quoted fields, doubled quotes,
# multi-line values, untrimmed spaces, null as an unquoted empty field and ''
# as a quoted empty field.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "quoteAll": "false",
}

SAVED_POSTS_SCHEMA = T.StructType([T.StructField("_c0", T.LongType())] + RAW_LOG_SCHEMA.fields)


def write_saved_posts(posts: DataFrame, path: str) -> None:
    """Saved-posts file at a new path: a leading unnamed index column, then the raw log columns."""
    indexed = posts.select(F.monotonically_increasing_id().alias(""), *P.RAW_LOG_COLUMNS)
    indexed.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# On reading, the parser returns ``nullValue`` for an unquoted empty field and
# ``emptyValue`` for a quoted one, and Spark turns values equal to
# ``nullValue`` into null: a marker no text contains keeps the two apart.
READ_NULL_MARKER = "\u0000"


def read_saved_posts_file(spark: SparkSession, path: str) -> DataFrame:
    """Read saved posts with the declared schema and drop the index column."""
    read_opts = {**CSV_OPTIONS, "nullValue": READ_NULL_MARKER, "emptyValue": "", "enforceSchema": "true",
                 "mode": "FAILFAST"}
    return spark.read.schema(SAVED_POSTS_SCHEMA).options(**read_opts).csv(path).drop("_c0")
