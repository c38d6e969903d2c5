"""Labels for offers that the phrase rules leave open, learnt from manual reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.labelling import offer_features, score_offers, train_offer_model
from rentlens.operators.matching import segment, with_post_status
from rentlens.operators.posts import KEY
from rentlens.plans.posts import distinct_keys, lexicon_rules, observations


def label_unsure_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every offer without a telling phrase as the owner's or a broker's, with the chance of the latter.

    The model learns from all reviewed posts, whatever the phrase rules say of
    them.  While reviews of either kind are missing, offers stay ``not sure``.
    """
    rules = lexicon_rules(spark, base_dir)
    posts = offer_features(observations(spark, base_dir), rules)
    model = train_offer_model(distinct_keys(posts.where(F.col("review_label").isNotNull())))
    unsure = with_post_status(posts, rules).where(
        (segment(F.col("content")) == "renter") & (F.col("_phrase_status") == "not sure"))
    status = F.when(F.col("score") >= 0.5, "agent").when(F.col("score") < 0.5, "owner").otherwise("not sure")
    # Scored row by row first, so that copies are dropped without shuffling texts.
    return distinct_keys(score_offers(unsure, model).select(*KEY, status.alias("status"), "score"))
