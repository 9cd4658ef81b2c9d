"""Topic modelling on titles, so that citation metrics can be compared within a research field.

Titles are too short to mix topics, so each is assigned exactly one. The model is a mixture of word distributions,
fitted by iteratively reassigning each title to the topic with the highest leave-one-out likelihood
(after Yin and Wang, 2014). Words and titles form a bipartite graph, so the model is partitioned by word across the
cluster and scales with the vocabulary.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    transform,
    xxhash64,
)

from doiweave.functions.text import title_words
from doiweave.graph.blocks import IterationState, State, blocks_along
from doiweave.operators.joins import lookup_join
from doiweave.scratch import materialize, materialize_with_metrics

# Smoothing weight of the corpus-wide word distribution in each topic's distribution.
_BACKGROUND_WEIGHT = 0.5


def _reassign_topics(iteration: IterationState, n_topics: int) -> None:
    """Count word occurrences per ``topic``, then reassign each word set to its most likely topic."""
    topic_ids = np.arange(n_topics)[:, None]

    def select_word_counts(state: State, counts: np.ndarray) -> State:
        return {"counts": counts[:, state["vertex"] < 0]}

    topic_sizes = (
        1
        + iteration.step(
            lambda state: (state["topic"] == topic_ids).astype(np.int32),
            select_word_counts,
            total="counts",
        )[:, None]
    )

    def compute_log_likelihoods(state: State) -> np.ndarray:
        """Return each word's log-likelihood per topic, followed by the leave-one-out values."""
        background = (
            1 + _BACKGROUND_WEIGHT * state["counts"].sum(axis=0)
        ) / topic_sizes.sum()
        word_probs = np.concatenate(
            [
                state["counts"] / topic_sizes,
                np.maximum(state["counts"] - 1, 0) / topic_sizes,
            ]
        )
        # Use fixed-point integers so that sums are order-independent and ties break deterministically.
        # The background term is the same for all topics: subtracting it keeps the argmax and makes most values zero.
        return (1e6 * np.log(word_probs + background)).astype(np.int64) - (
            1e6 * np.log(background)
        ).astype(np.int64)

    def select_best_topic(state: State, scores: np.ndarray) -> State:
        np.copyto(
            scores[:n_topics], scores[n_topics:], where=state["topic"] == topic_ids
        )
        return {"topic": scores[:n_topics].argmax(axis=0)}

    iteration.step(compute_log_likelihoods, select_best_topic, backwards=True)


def assign_title_topics(
    titles: DataFrame, n_topics: int = 30, iterations: int = 8
) -> DataFrame:
    """Add a zero-based ``topic`` column derived from ``title``. Titles with the same words get the same topic."""
    word_hashes = transform(title_words("title"), lambda word: xxhash64(word))
    tokenized = materialize(
        titles.withColumn("words", sort_array(array_distinct(word_hashes))),
        "title-words",
    )

    # Deduplicate word sets so that a title shared by millions of records does not dominate a topic.
    indexed = (
        tokenized.select("words")
        .distinct()
        .withColumn("vertex", monotonically_increasing_id())
    )
    word_sets, metrics = materialize_with_metrics(
        indexed, "wordings", n_words=F.sum(size("words"))
    )
    # Words get negative vertex ids, so they sort first in every block.
    edges = word_sets.withColumn("word", explode("words")).selectExpr(
        "vertex AS src", "least(word, ~word) AS dst"
    )
    initial_topics = word_sets.select(
        "vertex", pmod(F.hash("words"), lit(n_topics)).alias("topic")
    )
    # Scale up the size estimate because each edge carries two values per topic instead of a single value.
    with blocks_along(
        edges, (metrics["n_words"] or 0) * max(n_topics // 10, 1)
    ) as blocks:
        iteration = blocks.flow(
            given=initial_topics.union(edges.select("dst", lit(0)).distinct())
        )
        for _ in range(iterations):
            _reassign_topics(iteration, n_topics)
        topics = blocks.store(
            "topic INT",
            lambda state: {"topic": state["topic"].astype(np.int32)},
            iteration,
        )
    assignments = word_sets.join(topics, "vertex").drop("vertex")
    return (
        lookup_join(tokenized, assignments, "words", "left")
        .na.fill({"topic": 0})
        .drop("words")
    )
