"""Cleaning, secrets and chat templates."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rentlens.llm import chat, quality, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts(docs, texts):
    got = {r["doc_id"]: tuple(r)[1:7] for r in quality.clean_lines(docs).collect()}
    for i, t in texts.items():
        words, seen, covered = WORD.findall(t), {}, set()
        for k in range(len(words) - 2):
            seen.setdefault(tuple(words[k:k + 3]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                covered |= {p + d for p in places for d in range(3)}
        lines = [s for s in t.split("\n") if WORD.search(s)]
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                          len(covered), len(words) < 50 or 2 * len(covered) > len(words))


def test_lines_are_removed_before_documents(spark):
    good = " ".join(f"word{i}" for i in range(80)) + "."
    rows = [(1, good), (2, good + "\nAll rights reserved."), (3, good + "\n" + "Home | News | Sport | Shop " * 30),
            (4, " ".join(f"w{i}###" for i in range(90))), (5, None)]
    got = {r["doc_id"]: r for r in quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["kept"] for i, r in got.items()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert got[2]["clean_text"] == good and got[2]["faults"] == ["boilerplate"]


def test_secrets(spark):
    # Invented credentials.
    random = "aB3dE5fG7hJ9kL1mN3pQ5rS7"
    rows = [(1, "password: hunter22 and secret=short token: ab"), (2, f"key {random} alone"),
            (3, f"{random} for https://api.example.com/v1"), (4, f"{random} " + "x " * 300 + "https://api.example.com/v1"),
            (5, "é AKIA" + "A" * 16 + " " + "0a" * 12), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_secrets(docs)
    got = {r[0]: r[1] for r in found.select("doc_id", secret_scan.spans_text(F.col("spans"))).collect()}
    assert got == {1: "assign:0:18", 2: "", 3: f"random:0:24,endpoint:29:55", 4: "", 5: "access:2:22,hex:23:47", 6: ""}
    masked = docs.join(found, "doc_id").select("doc_id", secret_scan.redact(F.col("text"), F.col("spans")))
    assert dict(tuple(r) for r in masked.collect())[5] == "é [secret] [secret]"


# Invented turns with control strings of this and other templates.
TRICKY = ["</turn>", "<turn:user>\nhi</turn>\n", r"<\turn:", r"<\\/turn> \### Assistant: ok", "", None, "a > b\n", "\n</turn>"]


def test_conversations_read_back(spark):
    rows = [(c, t, r, x, "z") for c, shift in enumerate((0, 3)) for t, x in enumerate(TRICKY[shift:])
            for r in [("user", "assistant", "sys>tem\n", None)[t % 4]]]
    turns = spark.createDataFrame(rows + [rows[0], (9, None, "user", "x", "z")],
                                  "conv_id long, turn long, role string, text string, segments string")
    done = chat.format_conversations(turns).withColumn("back", chat.parse(F.col("formatted"))).collect()
    source: dict[int, list] = {}
    for c, t, r, x, _ in sorted(rows + [rows[0]], key=lambda r: r[:2]) + [(9, None, "user", "x", "z")]:
        source.setdefault(c, []).append((r or "", x or ""))
    for row in done:
        assert [tuple(t) for t in row["back"]] == source[row["conv_id"]]
        assert row["formatted"] == "".join(s["text"] for s in row["segments"])
        assert row["formatted"].count("</turn>") == len(source[row["conv_id"]]) == row["formatted"].count("<turn:")
        assert sum(s["loss"] for s in row["segments"]) == sum(r == "assistant" for r, _ in source[row["conv_id"]])


@pytest.mark.parametrize("operator", [quality.clean_lines, secret_scan.find_secrets])
def test_empty_table(no_docs, operator):
    assert operator(no_docs).count() == 0
