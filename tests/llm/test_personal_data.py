"""Personal data against plain regular expressions, and identifiers learnt from their surroundings.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rentlens.llm import personal_data


def _digits(value):
    return re.sub("[^0-9]", "", value)


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(_digits(v)) <= 19 and _luhn(_digits(v))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(_digits(v)) <= 15),
]


def plain_spans(text):
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern, good in PLAIN
                    for m in re.finditer(pattern, text or "") if good(m.group()))


TEXTS = [
    None, "", "nothing here", "a@b.c_d@e.f x@y@z.w a@b .c@d.e-", "1.2.3.4.5.6.7.8 300.1.1.1 000012.1.2.3 1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111110000000", "+66 81-234 5678. +1 (212) 555-0123 +12",
    "😀 q@w.er 😀 +44 20 7946 0958", "x" * 4000 + "1" * 4000 + " ok@x.yz", "a.b@c.de " * 700,
]


def _found(docs, **params):
    rows = personal_data.find_personal_data(docs, **params)
    return [(r[0], r.base, r.spans) for r in rows.select(
        F.col(rows.columns[0]), personal_data.spans_text(F.col("base")).alias("base"),
        personal_data.spans_text(F.col("spans")).alias("spans")).collect()]


def test_known_forms(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, TEXTS[4])], "doc_id long, text string")
    got = _found(docs.withColumn("context", F.lit(1)).withColumn("spans", F.lit("x")))
    expected = [(i, plain_spans(t)) for i, t in [*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[4])]]
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([(i, b) for i, b, _ in got], key=order) == sorted(expected, key=order)


def test_numbers_learnt_from_context(spark):
    rows = [(i, f"please call me at +66 81 234 56{i:02d} today") for i in range(12)]
    rows += [(20, "you can call me at 081-234-9999 now"), (21, "the bag 12345678 costs little")]
    # The same words in front of many ordinary words tell nothing.
    rows += [(30 + i, f"one of the +66 81 234 57{i:02d} or of the {'abcdefghijklmnopqrst'[i]}") for i in range(12)]
    rows += [(50, "all of the 12345678 parts")]
    got = {i: s for i, b, s in _found(spark.createDataFrame(rows, "doc_id long, text string")) if s != b}
    assert got == {20: "number:19:31"}


def test_empty_table(spark):
    assert _found(spark.createDataFrame([], "doc_id long, text string")) == []
