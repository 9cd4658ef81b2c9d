import math
import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from doiweave.llm.mixing import Curriculum, with_stored_row_index
from doiweave.llm.queries import assign_rotating_schedules
from doiweave.llm.quotas import Sizes, allocate_copies_by_size
from tests.llm import mixing_model
from tests.llm.support import EDGE_CASE_TEXTS, words_of
from tests.support.data import to_multiset, rows


def create_documents_df(spark, input_rows):
    return spark.createDataFrame(input_rows, "doc_id LONG, text STRING, source STRING")


def create_schedules_df(spark, input_rows):
    return spark.createDataFrame(
        list(input_rows), "source STRING, weights ARRAY<DOUBLE>"
    )


def test_redistributes_shortfall_from_small_sources(spark, as_if_large):
    rng = random.Random(0)
    sources = ["B"] + ["a"] * 13 + ["é"] * 86 + [None] * 50
    rng.shuffle(sources)
    docs_df = create_documents_df(
        spark, [(n, "w " * 10, source) for n, source in enumerate(sources)]
    )
    report = rows(Curriculum.plan(docs_df, assign_rotating_schedules(docs_df)).report())
    # Of 1,500 words at weights 1, 2, 3 and 1, the first source is capped at 30, the second at 390, and the rest is split 3:1.
    for source, target in {"B": 30, "a": 390, "é": 810, None: 270}.items():
        source_rows = [row for row in report if sources[row[0]] == source]
        assert [row[1:4] for row in source_rows] == [
            (10, 10 * sources.count(source), pytest.approx(target))
        ] * len(source_rows)
        assert sum(row[4] for row in source_rows) == target
        assert (
            max(row[4] for row in source_rows) - min(row[4] for row in source_rows)
            <= 10
        )
    assert sorted(step for row in report for step in row[5]) == list(range(150))
    assert to_multiset(
        Curriculum.plan(
            docs_df.repartition(5), assign_rotating_schedules(docs_df)
        ).report()
    ) == to_multiset(report)


def test_positions_follow_inverse_cdf_of_source_schedule(spark):
    weights = {"rising": [0.0, 2.0], "flat": [1.0], "late": [0.0, 0.0, 4.0]}
    inverse_cdfs = {
        "rising": math.sqrt,
        "flat": float,
        "late": lambda quantile: (1 + math.sqrt(quantile)) / 2,
    }
    docs_df = create_documents_df(
        spark, [(n, "two words", source) for n, source in enumerate([*weights] * 20)]
    )
    plan = Curriculum.plan(docs_df, create_schedules_df(spark, weights.items()))
    placements_df = plan.placements.join(plan.documents, "lot").join(docs_df, "doc_id")
    ordered_rows = sorted(
        rows(placements_df.select("step", "position", "source", "doc_id"))
    )
    assert [row[1] for row in ordered_rows] == sorted(row[1] for row in ordered_rows)
    for source, inverse_cdf in inverse_cdfs.items():
        positions = [
            position
            for _, position, row_source, _ in ordered_rows
            if row_source == source
        ]
        assert positions == pytest.approx(
            [inverse_cdf((n + 0.5) / 20) for n in range(20)]
        )
    assert [row[0] for row in rows(plan.arrange(docs_df))] == [
        row[3] for row in ordered_rows
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 30) | st.integers(1, 2_000), st.integers(1, 5), min_size=1
    ),
    st.floats(0, 3),
)
def test_quotas_meet_target_within_achievable_tolerance(histogram, epochs):
    word_counts, n_docs = np.array(sorted(histogram.items())).T
    target = epochs * (word_counts @ n_docs)
    copies = allocate_copies_by_size(
        Sizes(word_counts, n_docs, np.random.default_rng(0).random(len(word_counts))),
        target,
        3,
        0.005,
    )
    assert all(copies >= 0) and all(copies <= 3 * n_docs)
    assert abs(copies @ word_counts - target) <= mixing_model.compute_tolerance(
        np.repeat(word_counts, n_docs).tolist(), target
    )


def test_large_source_is_sampled_evenly_across_document_sizes():
    word_counts = np.array([1, 700, 20_000, 9_000_000])
    n_docs = np.array([10**12, 10**10, 10**6, 1])
    target = 1.37 * (word_counts @ n_docs)
    copies = allocate_copies_by_size(
        Sizes(word_counts, n_docs, np.full(4, 0.5)), target, 3, 0.005
    )
    assert all(
        np.abs(copies - 1.37 * n_docs) <= 1
    ) and copies @ word_counts == pytest.approx(target, rel=1e-6)


def test_sources_with_skewed_document_sizes_meet_targets_and_schedules(
    spark, as_if_large
):
    sizes = {
        "mostly short": [20] * 300 + [9_000, 15_000],
        "few": [5, 90, 410, 2_600, 2_900],
        "even": [70] * 150,
    }
    weights = {
        "mostly short": [1.5, 1.0, 0.5],
        "few": [0.0, 1.0],
        "even": [1.0, 4.0, 1.0],
    }
    mean_weights = {"mostly short": 1.0, "few": 0.5, "even": 2.5}
    targets = mixing_model.compute_word_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, mean_weights
    )
    input_rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs_df = create_documents_df(
        spark, [(n, *row) for n, row in enumerate(input_rows)]
    )
    plan = Curriculum.plan(docs_df, create_schedules_df(spark, weights.items()))
    placements_df = plan.placements.join(plan.documents, "lot").join(docs_df, "doc_id")
    ordered_rows = sorted(
        rows(
            placements_df.select(
                "step", "doc_id", "source", "position", "size", "target"
            )
        )
    )
    for source, target in targets.items():
        positions, sampled_sizes, reported_targets = zip(
            *(row[3:] for row in ordered_rows if row[2] == source)
        )
        assert reported_targets[0] == pytest.approx(target)
        assert (
            abs(sum(sampled_sizes) - target)
            <= mixing_model.compute_tolerance(sizes[source], target)
            <= 0.02 * target
        )
        quantiles = [
            (running_total - size / 2) / sum(sampled_sizes)
            for running_total, size in zip(accumulate(sampled_sizes), sampled_sizes)
        ]
        assert positions == pytest.approx(
            [
                mixing_model.compute_schedule_position(weights[source], quantile)
                for quantile in quantiles
            ],
            abs=1e-4,
        )
    for col_name in ("step", "source"):
        assert rows(plan.arrange(docs_df, col_name).select(col_name, "doc_id")) == [
            row[:2] for row in ordered_rows
        ]


def test_row_index_is_ordered_and_contiguous_for_filtered_and_in_memory_rows(
    spark, tmp_path
):
    descending_df = (
        spark.range(0, 90, 1, 5).withColumn("position", lit("mine")).orderBy(desc("id"))
    )
    assert to_multiset(with_stored_row_index(descending_df, "position")) == to_multiset(
        (89 - n, n) for n in range(90)
    )
    spark.range(0, 90, 1, 7).write.parquet(f"{tmp_path}/arranged")
    filtered_df = spark.read.parquet(f"{tmp_path}/arranged").filter("id % 3 = 0")
    assert to_multiset(with_stored_row_index(filtered_df, "position")) == to_multiset(
        (3 * n, n) for n in range(30)
    )


def test_row_index_restores_order_across_many_files_without_broadcast(
    spark, tmp_path, as_if_large
):
    spark.range(0, 500, 1, 23).selectExpr("id", "'mine' AS file").write.parquet(
        f"{tmp_path}/arranged"
    )
    indexed_df = with_stored_row_index(
        spark.read.parquet(f"{tmp_path}/arranged"), "position"
    )
    assert to_multiset(indexed_df) == to_multiset((n, "mine", n) for n in range(500))


def test_handles_edge_case_rows(spark):
    scheduled_rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", ""),
        *[(20, "twice", "")] * 2,
    ]
    excluded_rows = [(30, "no schedule", "x"), (31, "no weight", "y"), (32, None, "z")]
    docs_df = create_documents_df(spark, scheduled_rows + excluded_rows).withColumns(
        {"lot": lit("mine"), "step": lit(0), "size": lit(1)}
    )
    weights = [
        (None, [1.0]),
        ("", [0.0]),
        ("", [1.0, None]),
        ("y", [-1.0, math.nan]),
        ("z", [1.0]),
        ("unused", None),
    ]
    plan = Curriculum.plan(
        docs_df, create_schedules_df(spark, weights), share=10.0, max_epochs=2
    )
    expected = [
        (row[0], len(words_of(row[1])), 2 * len(words_of(row[1])))
        for row in scheduled_rows
    ]
    assert to_multiset(plan.report().select("doc_id", "size", "taken")) == to_multiset(
        [*expected, (30, 2, 0), (31, 2, 0), (32, 0, 0)]
    )
    assert to_multiset(plan.arrange(docs_df)) == to_multiset(
        [(*row, "mine", 0, 1) for row in scheduled_rows if words_of(row[1])] * 2
    )


def test_empty_input_returns_empty_plan(spark):
    docs_df = create_documents_df(spark, [])
    plan = Curriculum.plan(docs_df, assign_rotating_schedules(docs_df))
    assert rows(plan.report()) == rows(plan.arrange(docs_df)) == []
