"""Corpus jobs over stored tables: each applies one operator to its whole table.

The jobs take ``(spark, base_dir)`` (conversations: their turns) and return one
row per document, piece or conversation, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import byte_bpe, chat, exact_dedup, near_dedup, packing, personal_data, phrases, \
    pitman_yor, prefix_trie, quality, repeated_text, secret_scan, toxicity
from rentlens.sources.tables import read_table


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents", ["doc_id", "text"])


def _sha256(text) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another's text, up to white space, and which copy stays."""
    return exact_dedup.exact_duplicates(_documents(spark, base_dir))


def clean_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and line statistics of each document, and whether it is worth keeping."""
    rows = quality.clean_lines(_documents(spark, base_dir))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "lost_chars", F.size("faults").alias("n_removed_lines"),
                       _sha256(F.col("clean_text")).alias("clean_sha256"))


def read_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "conversations", ["conv_id", "turn", "role", "text"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations in the chat template, read back: digests of all turns and of the parts to learn from."""
    done = chat.format_conversations(turns)
    back = done.select(
        "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"])), "")
        .alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), _sha256(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly equal documents, by the four-word shingles they share."""
    return near_dedup.near_duplicates(_documents(spark, base_dir), n=4)


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document, counted by kind, with their places."""
    rows = secret_scan.find_secrets(_documents(spark, base_dir))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return rows.select("doc_id", *[count(k).alias(f"n_{k}") for k in secret_scan.STRONG],
                       _sha256(secret_scan.spans_text(F.col("strong"))).alias("base_sha256"),
                       secret_scan.spans_text(F.col("spans")).alias("spans"))


def encode_bytes(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of each document, and the bytes decoded from them, as digests."""
    ranks = byte_bpe.read_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    rows = byte_bpe.decode(byte_bpe.encode(_documents(spark, base_dir), ranks), ranks)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                       F.sha2("bytes", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of full training sequences, with a checksum of each piece's token ids."""
    with open(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        pieces = packing.pack_documents(_documents(spark, base_dir), f.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def _remainder(n: int) -> F.Column:
    """A stable number from 0 to n - 1 for each document, for held-out parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def score_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each text is under a language model of the corpus; a seventh of the documents is held out."""
    docs = _documents(spark, base_dir).withColumn("learn", _remainder(7) != 2)
    rows = pitman_yor.score_texts(docs, "learn")
    return rows.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                       "base_score", "score")


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels; a fifth of the documents is held out from learning."""
    docs = _documents(spark, base_dir)
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"]).filter(_remainder(5) != 0)
    rows = toxicity.score(docs, toxicity.train(docs, labels))
    return rows.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                       (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_repeated(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is left without passages of 50 bytes that stand in an earlier one."""
    return repeated_text.remove_repeated(_documents(spark, base_dir))


def mine_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, base_dir, "documents", ["text", "lang"]))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What conversations have in common from their first turn on, and what storing that once would save."""
    return prefix_trie.conversation_trie(turns, conversations)


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in each document, and what stands where these usually do."""
    rows = personal_data.find_personal_data(_documents(spark, base_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    return rows.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                       _sha256(personal_data.spans_text(F.col("base"))).alias("base_sha256"),
                       personal_data.spans_text(F.col("spans")).alias("spans"))
