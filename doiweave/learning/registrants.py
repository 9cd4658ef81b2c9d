"""Predict a work's DOI registrant from its title, to indicate where to look up a missing DOI.

The model is a table of word weights applied with a join, so it scales with the vocabulary and the number of
registrants and is never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, max_by, struct, when

from doiweave.functions.doi import doi_prefix
from doiweave.learning.inputs import is_held_out, resource_titles, with_each_word
from doiweave.operators.joins import lookup_join
from doiweave.operators.resolve import Corpus
from doiweave.scratch import materialize, materialize_with_count

TEST_SIXTEENTHS = 3

# Smoothing pseudo-count: shrink each word's weights as if it also appeared in this many uninformative titles.
_PRIOR_TITLES = 10

# Lasso-style penalty subtracted from every weight. A word's probabilities sum to 1, so it keeps at most 20 weights.
_REGULARIZATION = 0.05


@dataclass(frozen=True)
class RegistrantModel:
    """Linear classifier that scores each registrant as its prior plus its weights for the words in a title."""

    weights: DataFrame
    commonest: str | None
    commonest_prior: float

    @classmethod
    def fit(cls, training: DataFrame, n_titles: int) -> "RegistrantModel":
        """Estimate from ``title`` and ``registrant`` how much each word increases each registrant's probability."""
        counts = materialize(
            with_each_word(training).groupBy("word", "registrant").count(),
            "word-counts",
        )
        priors = training.groupBy("registrant").agg(
            (count("*") / n_titles).alias("prior")
        )
        # Each window partition has at most one row per registrant.
        word_total = F.sum("count").over(Window.partitionBy("word"))
        weight = (col("count") - word_total * col("prior")) / (
            word_total + _PRIOR_TITLES
        ) - _REGULARIZATION
        weights = (
            lookup_join(counts, priors, "registrant")
            .withColumn("weight", weight)
            .filter("weight > 0")
        )
        most_common = priors.orderBy(desc("prior"), "registrant").first() or (None, 0.0)
        return cls(materialize(weights.drop("count"), "word-weights"), *most_common)

    def predict(self, titles: DataFrame) -> DataFrame:
        """Add a ``predicted_registrant`` column to a DataFrame with ``br_id`` and ``title``."""
        word_weights = lookup_join(
            with_each_word(titles.select("br_id", "title")), self.weights, "word"
        ).repartition("br_id")
        score = (F.max("prior") + F.sum("weight")).cast("float")
        scores = word_weights.groupBy("br_id", "registrant").agg(score.alias("score"))
        above_baseline = scores.filter(col("score") > self.commonest_prior).groupBy(
            "br_id"
        )
        predictions = above_baseline.agg(
            max_by("registrant", struct("score", "registrant")).alias(
                "predicted_registrant"
            )
        )
        predicted = coalesce("predicted_registrant", lit(self.commonest))
        return titles.join(predictions, "br_id", "left").withColumn(
            "predicted_registrant", predicted
        )


def predict_registrants(corpus: Corpus) -> DataFrame:
    """Return the known ``registrant``, ``split`` and ``predicted_registrant`` for each resource with a title.

    The model is fitted on ``train`` rows only. ``test`` rows are for evaluation and ``unlabelled`` rows for inference.
    """
    labels = corpus.resource_dois.select("br_id", doi_prefix("doi").alias("registrant"))
    split = (
        when(col("registrant").isNull(), "unlabelled")
        .when(is_held_out("br_id", TEST_SIXTEENTHS), "test")
        .otherwise("train")
    )
    examples, n_training = materialize_with_count(
        resource_titles(corpus.citations)
        .join(labels, "br_id", "left")
        .withColumn("split", split),
        "titled-resources",
        where=col("split") == "train",
    )
    model = RegistrantModel.fit(
        examples.filter("split = 'train'").select("registrant", "title"), n_training
    )
    return model.predict(examples).select(
        "br_id", "registrant", "split", "predicted_registrant"
    )
