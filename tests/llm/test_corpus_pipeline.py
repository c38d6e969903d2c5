"""The stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def made_up_text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(n))


def run(spark, stage, rows):
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)


def test_one_copy_stays(spark):
    a, b, c = map(made_up_text, range(3))
    rows = [(None, a), (7, a), (3, a), (3, a), (None, b), (None, b), (3, c)]
    expected = sorted([(3, a), (None, b), (3, c)], key=str)
    assert run(spark, corpus_pipeline.drop_copies, rows) == expected
    near = [(i, t + " changed" * (n % 2)) for n, (i, t) in enumerate(rows)]
    kept = run(spark, corpus_pipeline.drop_near_copies, near)
    assert sorted(((i, t.removesuffix(" changed")) for i, t in kept), key=str) == expected


def test_secrets_are_masked_in_their_own_row(spark):
    # The credentials are made up for the test.
    rows = [(1, "password: hunter22 and more"), (1, "the text before token=abcdef99"), (1, "nothing to hide in this text"),
            (None, "secret: hunter33"), (None, "harmless")]
    assert run(spark, corpus_pipeline.mask_secrets, rows) == sorted(
        [(1, "[secret] and more"), (1, "the text before [secret]"), (1, "nothing to hide in this text"),
         (None, "[secret]"), (None, "harmless")], key=str)


def test_harmless_links_stay_and_columns_may_have_any_name(spark):
    """Page names and revisions in links are no secrets by themselves; the links and keys are made up for the test."""
    video = "see https://videos.example.com/watch/AbCdEf0123456789XyZaa for more"
    commit = "fixed in https://code.example.com/c/" + "0123456789abcdef" * 2 + " today"
    key = "key AbCdEf0123456789XyZaa at https://api.example.com/v1"
    docs = spark.createDataFrame([(1, video, 1, "s", 2), (2, commit, 1, "s", 2), (3, key, 1, "s", 2)],
                                 "doc_id long, text string, maybe int, spans string, n int")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert sorted(stage(spark, docs, "").collect()) == sorted(docs.collect())
    got = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert got == {1: video, 2: "fixed in https://code.example.com/c/[secret] today", 3: "key [secret] at [secret]"}


def test_no_documents(spark):
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mask_secrets):
        assert run(spark, stage, []) == []


def test_toxic_rows_go_whatever_their_id(spark, tmp_path):
    # Made-up insults among neutral words.
    rows = [(i, made_up_text(i) + " zorkface blurgh" * (i % 2)) for i in range(200)]
    rows += [(None, made_up_text(300) + " zorkface blurgh"), (None, made_up_text(301))]
    spark.range(200).selectExpr("id as doc_id", "int(id % 2) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()]
    assert rows[201] in kept and rows[0] in kept and rows[200] not in kept
