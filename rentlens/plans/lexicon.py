"""Lexicon jobs: the long rule table and its size per kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.lexicon import read_lexicon


def load_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """(kind, term) rules from the editable rule sheet plus the fixed welcome phrases."""
    return read_lexicon(spark, base_dir)


def lexicon_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules per kind, repeats counted, and distinct rules per kind."""
    return (read_lexicon(spark, base_dir).groupBy("kind")
            .agg(F.count(F.lit(1)).alias("n_terms"), F.count_distinct("term").alias("n_distinct")))
