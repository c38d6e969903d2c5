"""From raw documents to training sequences: each stage works on what the one before it kept.

A stage takes the session, its documents and the folder of the stored tables.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import bloom, exact_dedup, near_dedup, packing, secret_scan, toxicity
from rentlens.session import materialize
from rentlens.sources.tables import read_table


ROW = "__row"


def number_rows(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, since a ``doc_id`` can be null or repeated.

    The number is made of the row's file and its place there, so it is the same
    whenever the row is read, and texts need not be written again.  Documents
    that do not come from Parquet files are written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = materialize(docs)
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    files = materialize(docs.groupBy(file.alias("file")).agg(F.max(place).alias("last")))
    bits = int(files.agg(F.max("last")).first()[0] or 0).bit_length()
    seed, number = 0, lambda file, seed: F.shiftleft(F.xxhash64(file, F.lit(seed)), bits)
    while len(set(files.agg(F.count("file"), F.count_distinct(number(F.col("file"), seed))).first())) > 1:
        seed += 1  # two files shared a number
    return docs.withColumn(ROW, number(file, seed).bitwiseOR(place))


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of each group, that with the smallest ``doc_id``; ``groups`` has each row's number and ``group``."""
    members = materialize(groups.join(docs.select(ROW, "doc_id"), ROW))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    best = materialize(members.groupBy("group").agg(first[ROW].alias("best"), F.count(F.lit(1)).alias("n"))
                       .filter("n > 1").select("group", "best"))
    rejected = materialize(members.join(best, "group").filter(F.col(ROW) != F.col("best")).select(ROW))
    return bloom.without(docs, rejected, ROW).drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, does not reject."""
    docs = number_rows(docs)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    rejected = materialize(toxicity.score(docs, model, id_col=ROW).filter("score >= 0.5").select(ROW))
    return bloom.without(docs, rejected, ROW).drop(ROW)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    docs = number_rows(docs)
    found = exact_dedup.exact_duplicates(docs, id_col=ROW).filter("group_size > 1")
    return keep_one(docs, found.select(ROW, F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8 or more)."""
    docs = number_rows(docs)
    found = near_dedup.near_duplicates(docs, id_col=ROW)
    return keep_one(docs, found.select(ROW, F.col("component_id").alias("group")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of credentials."""
    columns, docs = docs.columns, number_rows(docs)
    found = materialize(secret_scan.find_secrets(docs, id_col=ROW).filter(F.size("spans") > 0)
                        .select(ROW, F.col("spans").alias("__spans")))
    clean = bloom.without(docs, found, ROW)
    masked = bloom.matching(docs, found, ROW).join(found, ROW).withColumn(
        "text", secret_scan.redact(F.col("text"), F.col("__spans")))
    if "n_chars" in columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*columns).unionByName(masked.select(*columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids as pieces of sequences of 4,096 tokens."""
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        return packing.pack_documents(docs, f.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
