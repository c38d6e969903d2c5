"""Durable outputs: exact text through CSV, and a log where rerunning a run replaces it."""

from __future__ import annotations

import tempfile

from rentlens.plans.outputs import RAW_LOG_SCHEMA, append_runs, read_log, read_saved_posts_file, \
    write_report_files, write_saved_posts

# Made-up post texts with the characters that break naive CSV handling.
TRICKY = [
    ("r1", "g", 1, "01/02/2024", "  Lead space", None, 'Line one\nline "two", three\r\nสวัสดี 🏠 ', "l1", ""),
    ("r1", "g", 2, "01/02/2024", "", "", "", "l2", None),
    ("r1", "g", 3, None, "Tail space  ", "x", ",,,", "l3", "p"),
]


def test_saved_posts_round_trip(spark):
    path = tempfile.mkdtemp(prefix="saved-") + "/posts"
    df = spark.createDataFrame(TRICKY, RAW_LOG_SCHEMA)
    write_saved_posts(df, path)
    back = read_saved_posts_file(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(TRICKY)


def test_raw_log_rerun_replaces_run(spark):
    log = tempfile.mkdtemp(prefix="log-") + "/log"
    df = spark.createDataFrame(TRICKY, RAW_LOG_SCHEMA)
    other = spark.createDataFrame([("r2", "g", 1, None, "a", None, "c", "l", None)], RAW_LOG_SCHEMA)
    append_runs(df, log)
    append_runs(other, log)
    append_runs(df, log)
    got = sorted(tuple(r) for r in read_log(spark, log).collect())
    assert got == sorted(TRICKY + [("r2", "g", 1, None, "a", None, "c", "l", None)])


def test_rerun_without_posts_clears_its_run(spark):
    """A rerun that accepts nothing leaves nothing, and posts that were written but never listed do not count."""
    log = tempfile.mkdtemp(prefix="log-") + "/log"
    df = spark.createDataFrame(TRICKY, RAW_LOG_SCHEMA)
    other = spark.createDataFrame([("r2", "g", 1, None, "a", None, "c", "l", None)], RAW_LOG_SCHEMA)
    append_runs(df.unionByName(other), log)
    df.write.partitionBy("run_id").parquet(f"{log}/posts/batch=stopped")
    assert read_log(spark, log).count() == 4
    append_runs(df.limit(0), log, df.select("run_id"))
    assert [r.run_id for r in read_log(spark, log).collect()] == ["r2"]
    append_runs(df, log)
    assert read_log(spark, log).count() == 4


def test_empty_report_keeps_schema(spark):
    out = tempfile.mkdtemp(prefix="reports-")
    empty = spark.createDataFrame([], RAW_LOG_SCHEMA)
    write_report_files({"seekers": empty}, out)
    back = spark.read.parquet(out + "/seekers")
    assert back.count() == 0 and back.schema.names == RAW_LOG_SCHEMA.names


def test_saved_posts_and_log_keep_collected_rows(spark):
    from rentlens.operators.posts import RAW_LOG_COLUMNS
    from rentlens.plans.outputs import append_raw_posts
    from rentlens.plans.posts import collect_group_posts
    from tests.conftest import data_root

    base = str(data_root() / "odd")
    expected = collect_group_posts(spark, base).select(*RAW_LOG_COLUMNS)
    path = tempfile.mkdtemp(prefix="saved-") + "/posts"
    write_saved_posts(expected, path)
    for got in (read_saved_posts_file(spark, path), append_raw_posts(spark, base)):
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
