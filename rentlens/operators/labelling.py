"""Learning to tell brokers' offers from owners' where no phrase rule gives an answer.

What gives a broker away without any listed wording is mostly who posts: a name
that resembles listed ones, and many different offers under one name.  A
logistic regression weighs this together with the words of the text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import is_blank, match_text
from rentlens.operators.matching import with_agent_name_flag
from rentlens.session import materialize
from rentlens.sources.lexicon import LexiconRules

NAME_FEATURES, TEXT_FEATURES = 1 << 12, 1 << 16


def offer_features(posts: DataFrame, rules: LexiconRules) -> DataFrame:
    """Add what the model reads: ``f_listed``, ``f_volume``, ``f_length``, ``f_name`` and ``f_words``.

    ``f_volume`` grows with the number of different texts under the author's
    name, counted by a mergeable sketch, so a very active author is counted by
    many tasks and no text is shuffled.  The counts are stored, since learning
    and scoring both need them.
    """
    named = F.when(F.lower("author") != "unknown", F.col("author"))
    volumes = materialize(
        posts.select(named.alias("_name"), F.xxhash64("content").alias("_text")).where("_name is not null")
        .groupBy("_name").agg(F.approx_count_distinct("_text", 0.02).alias("_texts")))
    flagged = with_agent_name_flag(posts, rules, "_listed", ["author", "shared_author"])
    joined = flagged.withColumn("_name", named).join(volumes, "_name", "left")
    words = lambda text: F.filter(F.split(text, r"(?U)\s+"), lambda w: ~is_blank(w))
    text = F.coalesce(F.col("content"), F.lit(""))
    return joined.select(
        *posts.columns, F.col("_listed").cast("double").alias("f_listed"),
        F.log2(F.coalesce("_texts", F.lit(0)) + 1).alias("f_volume"), F.log(F.length(text) + 1.0).alias("f_length"),
        words(F.lower(F.coalesce("_name", F.lit("")))).alias("f_name"), words(match_text(text)).alias("f_words"))


def train_offer_model(reviewed: DataFrame, label: str = "review_label", broker: str = "agent",
                      owner: str = "owner") -> PipelineModel | None:
    """A model of rows with features and a review label; ``None`` unless both labels occur."""
    examples = materialize(reviewed.where(F.col(label).isin(broker, owner)).select(
        (F.col(label) == broker).cast("double").alias("label"), "f_listed", "f_volume", "f_length", "f_name", "f_words"))
    found = examples.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if (found["low"], found["high"]) != (0.0, 1.0):
        return None
    # Features keep their own scale: a word seen once must not weigh as much as a telling name.
    return Pipeline(stages=[
        HashingTF(inputCol="f_name", outputCol="v_name", numFeatures=NAME_FEATURES, binary=True),
        HashingTF(inputCol="f_words", outputCol="v_words", numFeatures=TEXT_FEATURES, binary=True),
        VectorAssembler(inputCols=["f_listed", "f_volume", "f_length", "v_name", "v_words"], outputCol="features"),
        LogisticRegression(regParam=0.02, standardization=False, maxIter=60),
    ]).fit(examples)


def score_offers(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, the chance that a reviewer would call the post a broker's; null without a model."""
    if model is None:
        return posts.withColumn("score", F.lit(None).cast("double"))
    # Sums over partitions differ in their last digits from run to run.
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(posts).select(*posts.columns, chance.alias("score"))
