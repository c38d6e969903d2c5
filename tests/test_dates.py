"""Age labels to dates: each rule, Thai digits, literal years and impossible days.

Labels below are made up for the test, shaped like real age labels.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlens.functions.dates import clock_text, resolve_date_label, whole_seconds

AS_OF = "2024-02-02 12:00:00"

CASES = [
    ("5 มกราคม 2023 เวลา 10:30 น.", dt.date(2023, 1, 5), "full"),
    ("๕ มกราคม ๒๐๒๓", dt.date(2023, 1, 5), "full"),
    ("5 มกราคม 2567", dt.date(2567, 1, 5), "full"),
    ("30 ธันวาคม", dt.date(2024, 12, 30), "yearless"),
    ("3วัน", dt.date(2024, 1, 30), "days"),
    ("๓วัน", dt.date(2024, 1, 30), "days"),
    ("3 วัน", dt.date(2024, 2, 2), "yearless"),
    ("2 ชั่วโมง", dt.date(2024, 2, 2), "yearless"),
    ("5 May 2023", dt.date(2024, 2, 2), "full"),
    ("Just now", dt.date(2024, 2, 2), "fallback"),
    ("เมื่อสักครู่", dt.date(2024, 2, 2), "fallback"),
    ("", dt.date(2024, 2, 2), "empty"),
    (None, dt.date(2024, 2, 2), "empty"),
    ("31 กุมภาพันธ์ 2024", None, "invalid"),
    ("29 กุมภาพันธ์ 2024", dt.date(2024, 2, 29), "full"),
    ("0 มกราคม 2024", None, "invalid"),
    ("1 มกราคม 0000", None, "invalid"),
    ("0วัน", dt.date(2024, 2, 2), "days"),
]


@pytest.mark.parametrize("label,expected,rule", CASES)
def test_label_rules(spark, label, expected, rule):
    df = spark.createDataFrame([(label, AS_OF)], "label string, as_of string").select(
        resolve_date_label(F.col("label"), F.col("as_of").cast("timestamp_ntz")).alias("r"))
    got = df.first()["r"]
    assert (got["post_date"], got["date_rule"]) == (expected, rule)


def test_spaced_days(spark):
    labels = ["3 วัน", "๓ วัน", "3วัน", "30 ธันวาคม", "2 ชั่วโมง", "5 มกราคม 2023", None,
              "2 ชั่วโมง 3 วัน"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "i int, label string").select(
        "i", resolve_date_label(F.col("label"), F.lit(AS_OF).cast("timestamp_ntz"), spaced_days=True).alias("r"))
    assert [tuple(r["r"]) for r in df.orderBy("i").collect()] == [
        (dt.date(2024, 1, 30), "days")] * 3 + [
        (dt.date(2024, 12, 30), "yearless"), (dt.date(2024, 2, 2), "yearless"), (dt.date(2023, 1, 5), "full"),
        (dt.date(2024, 2, 2), "empty"), (dt.date(2024, 2, 2), "yearless")]


def test_durations(spark):
    rows = [("2024-01-01 00:00:00", "2024-01-01 00:00:03.9"), ("2024-01-01 00:00:00", "2024-01-02 01:01:01"),
            ("2024-01-01 00:00:01", "2024-01-01 00:00:00"), ("2024-01-01 00:00:00", None),
            ("2024-01-01 00:00:00.5", "2024-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "s string, e string").select(
        whole_seconds(F.col("s").cast("timestamp_ntz"), F.col("e").cast("timestamp_ntz")).alias("sec"))
    df = df.select("sec", clock_text(F.col("sec")).alias("txt"))
    assert [tuple(r) for r in df.collect()] == [(3, "0:00:03"), (90061, "25:01:01"), (-1, "-1:59:59"),
                                                (None, None), (0, "0:00:00")]
