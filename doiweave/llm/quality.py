"""Data selection with importance resampling (DSIR; Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-hashed-n-grams models are fitted: a target model on documents labelled as good, and a raw model on the whole
corpus. A document's importance weight is the ratio of its likelihoods under the two. Adding Gumbel noise to the
log weights and taking the top ``k`` samples ``k`` documents without replacement in proportion to their weights.

The features are unigrams and bigrams of both the literal words and their *word shapes*: the character classes of a
word's first and last character, and whether it repeats the previous word. Shapes generalize to words and languages
missing from the labelled documents. No text is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from doiweave.llm.arrays import GOLDEN_RATIO_64, mix64, iter_text_slices
from doiweave.llm.frames import bounded_sample, store, checkpoint_with_count
from doiweave.llm.words import Words
from doiweave.operators.ordered_groups import add_global_row_number

N_BUCKETS = 1 << 16
MAX_LABELS = 100_000

# Pseudocount added to each bucket's observed and expected counts, which shrinks the target model towards the raw one.
_PRIOR_COUNT = 10

# Each punctuation character is its own class. Digits, uppercase letters and all other letters form one class each.
_CHARACTER_CLASSES = np.arange(256, dtype=np.uint64)
_CHARACTER_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_CHARACTER_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CHARACTER_CLASSES[ord("a") : ord("z") + 1] = _CHARACTER_CLASSES[128:] = ord("a")


def hashed_ngrams(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket and row index of every n-gram, in arrays of bounded size."""
    for chunk in iter_text_slices(texts):
        words = Words.of(texts[chunk])
        word_hashes, (bigram_starts, _) = words.hashes(), words.windows(2)
        shapes = (
            _CHARACTER_CLASSES[words.data[words.starts]] << 16
            | _CHARACTER_CLASSES[words.data[words.ends - 1]] << 8
        )
        shapes[bigram_starts + 1] |= (
            word_hashes[bigram_starts] == word_hashes[bigram_starts + 1]
        )
        rows = np.repeat(np.arange(chunk.start, chunk.stop), words.counts)
        for unigrams in (word_hashes, mix64(shapes)):
            for hashes, ngram_rows in (
                (unigrams, rows),
                (
                    mix64(
                        unigrams[bigram_starts] * GOLDEN_RATIO_64
                        + unigrams[bigram_starts + 1]
                    ),
                    rows[bigram_starts],
                ),
            ):
                yield ((hashes >> 32) * n_buckets >> 32).view(np.int64), ngram_rows


def fit_log_ratios(
    docs: DataFrame, is_target: Column, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Compute each bucket's log probability ratio of the target model to the raw model, in a single pass."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in batches:
            bucket_offsets = np.asarray(batch["is_target"]) * n_buckets
            for buckets, rows in hashed_ngrams(batch["text"], n_buckets):
                counts += np.bincount(
                    buckets + bucket_offsets[rows], minlength=2 * n_buckets
                )
        non_target, target = counts.reshape(2, -1)
        nonempty = np.flatnonzero(non_target + target)
        yield pa.record_batch(
            {
                "bucket": nonempty,
                "raw": (non_target + target)[nonempty],
                "target": target[nonempty],
            }
        )

    flagged = docs.select("text", coalesce(is_target, lit(False)).alias("is_target"))
    partial_counts = flagged.mapInArrow(
        count_ngrams, "bucket BIGINT, raw BIGINT, target BIGINT"
    )
    buckets, raw, target = map(
        np.asarray,
        partial_counts.groupBy("bucket").sum("raw", "target").toArrow().columns,
    )
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(n_buckets)
    log_ratios[buckets] = np.log((target + _PRIOR_COUNT) / (expected + _PRIOR_COUNT))
    return log_ratios


def log_weight(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Return the log importance weight of the whole text, or null if it has no words."""

    @arrow_udf("DOUBLE")
    def sum_log_ratios(texts: pa.Array) -> pa.Array:
        sums = np.zeros(len(texts))
        has_words = np.zeros(len(texts), bool)
        for buckets, rows in hashed_ngrams(texts, len(log_ratios)):
            sums += np.bincount(rows, log_ratios[buckets], len(texts))
            has_words[rows] = True
        return pa.array(sums, mask=~has_words)

    return sum_log_ratios(text)


def _find_best_threshold(examples: pa.Table) -> float:
    """Return the log weight threshold that misclassifies the fewest examples.

    The threshold is the midpoint between adjacent weights. Ties go to the lowest threshold.
    """
    weights, weight_indices = np.unique(
        np.asarray(examples["log_weight"]), return_inverse=True
    )
    error_deltas = np.bincount(
        weight_indices, np.where(examples["good"], 1, -1), len(weights)
    )
    n_below = int(np.argmin(np.concatenate([[0], np.cumsum(error_deltas)])))
    return (
        np.mean(np.append(weights, np.inf)[n_below - 1 : n_below + 1])
        if n_below
        else -np.inf
    )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, Gumbel-perturbed ``key``, 1-based ``rank`` and ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good, 0 is bad, null is unlabelled; the lowest of several labels
    is used). A random sample of at most ``max_labels`` is split in half: the good documents of one half train the
    target model, and the other half is held out. ``k`` defaults to the number of documents above the threshold that
    best separates the held-out labels, or to all of them if there are no negative examples.

    A null text or one without words has a null weight, ranks last and is never kept. The noise depends only on
    ``seed``, id and text, so results are deterministic and duplicate rows get adjacent ranks. Rows with a null
    ``doc_id`` are scored like any other. Other columns are ignored, and empty input produces empty output.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_hash = xxhash64(lit(seed), "doc_id")
    sample = bounded_sample(
        *checkpoint_with_count(
            labels_by_doc.agg((F.min("quality") > 0).alias("good")), "labels"
        ),
        doc_hash,
        max_labels,
    )
    examples = broadcast(
        store(sample.withColumn("held_out", doc_hash % 2 == 0), "label-sample")
    )

    texts = docs.select("doc_id", "text")
    log_ratios = fit_log_ratios(
        texts.join(examples, "doc_id", "left"), expr("good AND NOT held_out")
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    scored = texts.select(
        "doc_id",
        log_weight("text", log_ratios).alias("log_weight"),
        uniform.alias("uniform"),
    )
    keyed = store(
        scored.selectExpr(
            "doc_id", "log_weight", "log_weight - ln(-ln(uniform)) AS key"
        ),
        "importance",
    )

    if k is None:
        held_out = (
            keyed.join(examples, "doc_id")
            .filter("held_out AND log_weight IS NOT NULL")
            .groupBy("doc_id", "good")
        )
        threshold = _find_best_threshold(
            held_out.agg(F.min("log_weight").alias("log_weight")).toArrow()
        )
        k = keyed.filter(col("log_weight") > float(threshold)).count()
    ranked = add_global_row_number(keyed, [desc_nulls_last("key"), "doc_id"], "rank")
    return ranked.withColumn("kept", (col("rank") <= k) & isnotnull("key"))


def keep_resampled(
    docs: DataFrame, labels: DataFrame, k: int | None = None
) -> DataFrame:
    """Filter ``docs`` to the documents selected by :func:`resample`, keeping all columns. Null ids are dropped."""
    return docs.join(
        resample(docs, labels, k).filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
