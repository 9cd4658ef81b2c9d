import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from doiweave.llm.quality import (
    fit_log_ratios,
    hashed_ngrams,
    keep_resampled,
    log_weight,
    resample,
)
from doiweave.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    words_of,
)
from tests.support.data import to_multiset, rows


def create_labels_df(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id LONG, quality INT")


def test_log_weight_is_sum_of_ngram_log_ratios(spark):
    texts = [generate_text(random.Random(n), 10 * n + 1) for n in range(10)]
    ngram_buckets = [
        [
            bucket
            for buckets, _ in hashed_ngrams(pa.array([text]), 64)
            for bucket in buckets
        ]
        for text in texts
    ]
    assert list(map(len, ngram_buckets)) == [
        4 * len(words_of(text)) - 2 for text in texts
    ]
    raw_counts = Counter(sum(ngram_buckets, []))
    target_counts = Counter(sum(ngram_buckets[:5], []))
    scale = sum(target_counts.values()) / sum(raw_counts.values())
    expected = [
        sum(
            math.log((target_counts[b] + 10) / (raw_counts[b] * scale + 10))
            for b in buckets
        )
        for buckets in ngram_buckets
    ]

    docs_df = documents(spark, enumerate(texts))
    weights_df = docs_df.select(
        log_weight("text", fit_log_ratios(docs_df, col("doc_id") < 5, 64))
    )
    assert [weight for (weight,) in rows(weights_df)] == pytest.approx(expected)


def test_held_out_predictions_match_labels(spark, sample_data):
    labels_df = read_table(spark, sample_data, "labels")
    scored_df = resample(
        read_table(spark, sample_data, "documents"), labels_df.filter("doc_id % 2 = 0")
    )
    confusion_matrix = to_multiset(
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert (
        confusion_matrix[0, False]
        >= 0.9 * (confusion_matrix[0, False] + confusion_matrix[0, True])
        > 0
    )


def test_keeps_gumbel_top_k_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(n, "the same text") for n in range(4000)])
    empty_labels_df = create_labels_df(spark, [])
    scored_rows = sorted(
        rows(resample(docs_df, empty_labels_df, k=100)), key=lambda row: -row[2]
    )
    assert [row[3:] for row in scored_rows] == [
        (rank, rank <= 100) for rank in range(1, 4001)
    ]
    for threshold in (-1, 0, 2):
        empirical_cdf = sum(
            key - weight <= threshold for _, weight, key, _, _ in scored_rows
        ) / len(scored_rows)
        assert empirical_cdf == pytest.approx(math.exp(-math.exp(-threshold)), abs=0.03)
    assert to_multiset(
        resample(docs_df.repartition(7), empty_labels_df, k=100)
    ) == to_multiset(scored_rows)


def test_drops_low_quality_documents_and_preserves_extra_columns(spark):
    rng = random.Random(0)
    clean_rows = [(n, generate_text(rng, 80)) for n in range(60)]
    # Synthetic, deliberately corrupted text.
    corrupted_rows = [(n, "$$ ".join(generate_words(rng, 80))) for n in range(60, 90)]
    labels_df = create_labels_df(
        spark,
        [(n, int(n < 60)) for n in range(0, 90, 2)]
        + [(0, 1), (1, None), (None, 0), (60, 1)],
    )
    filtered_df = keep_resampled(
        documents(spark, clean_rows + corrupted_rows, good="mine", rank=0), labels_df
    )
    assert to_multiset(filtered_df) == to_multiset(
        (*row, "mine", 0) for row in clean_rows
    )


def test_keeps_all_documents_with_words_when_no_negative_labels(spark):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    scored_df = resample(
        documents(spark, input_rows, key=0), create_labels_df(spark, [(4, 1), (5, 1)])
    )
    assert to_multiset(scored_df.select("doc_id", "kept")) == to_multiset(
        (n, bool(words_of(text))) for n, text in input_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(resample(documents(spark, []), create_labels_df(spark, []))) == []
