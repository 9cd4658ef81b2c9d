import math
import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from doiweave.llm import minhash, prefix_filter
from doiweave.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_duplicate_remnants,
)
from tests.llm.support import (
    documents,
    generate_text,
    generate_words,
    find_connected_components,
    words_of,
)
from tests.support.data import to_multiset, rows


def brute_force_near_dedup(input_rows: list[tuple], width: int, percent: int):
    shingles = {}
    for doc_id, text in input_rows:
        words = [word.encode().lower() for word in words_of(text)]
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(shingles.items(), 2)
        if first and 100 * len(first & second) >= percent * len(first | second)
    ]
    return [
        (n, len(shingles[n]), component_id, n == component_id)
        for n, component_id in find_connected_components(shingles, edges).items()
    ]


def generate_near_duplicates(rng: random.Random) -> list[tuple]:
    """Generate variants of a few base texts and of earlier variants, with similarities above and below the thresholds."""
    texts = []
    for size in (90, 12, 5, 2, 1, 1):
        variants = [generate_words(rng, 120)]
        while len(variants) < size:
            words = list(rng.choice(variants[:1] * len(variants) + variants))
            for word in generate_words(rng, rng.randrange(6)):
                words[rng.randrange(len(words))] = word
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_weight"), [(3, 85, 6_000), (5, 80, 500_000)]
)
def test_components_match_brute_force(spark, as_if_large, width, percent, block_weight):
    input_rows = generate_near_duplicates(random.Random(width))
    result_df = find_near_duplicates(
        documents(spark, input_rows),
        SimilarityConfig(width, percent / 100),
        block_weight,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_near_dedup(input_rows, width, percent)
    )


def generate_template_pages(n_pages: int) -> tuple[list[tuple], list[tuple]]:
    """Return templated pages and their near-duplicate pairs.

    Each page has 15 fields with 30 possible values. Every tenth page copies 5 to 9 fields from the previous one.
    """
    rng = np.random.default_rng(0)
    values = rng.integers(30, size=(n_pages, 15))
    for page in range(9, n_pages, 10):
        copied_fields = rng.choice(15, rng.integers(5, 10), replace=False)
        values[page, copied_fields] = values[page - 1, copied_fields]
    template = " ".join("{}" if n % 21 == 10 else f"w{n}" for n in range(315))
    # A page has 313 shingles, and each differing field removes three from a pair's intersection.
    n_unshared = 3 * (values[:, None] != values).sum(axis=2)
    edges = np.argwhere(
        np.triu(100 * (313 - n_unshared) >= 85 * (313 + n_unshared), 1)
    ).tolist()
    return [
        (page, template.format(*page_values)) for page, page_values in enumerate(values)
    ], edges


def test_templated_pages_avoid_all_pairs_comparison(spark):
    def counting_pruner(rows, similarity, pruner=minhash._bayesian_pruner):
        is_candidate = pruner(rows, similarity)
        return lambda left, right: n_compared.add(len(left)) or is_candidate(
            left, right
        )

    comparison_counts = []
    for n_pages in (500, 2_000):
        (pages, edges), n_compared = generate_template_pages(
            n_pages
        ), spark.sparkContext.accumulator(0)
        with mock.patch.object(minhash, "_bayesian_pruner", counting_pruner):
            result_df = find_near_duplicates(
                documents(spark, pages), SimilarityConfig(3, 0.85), block_weight=100_000
            )
        assert dict(
            rows(result_df.select("doc_id", "component_id"))
        ) == find_connected_components(range(n_pages), edges)
        comparison_counts.append(n_compared.value)
    assert 100 < len(edges) < 180 and comparison_counts[1] < 8 * comparison_counts[0]


def test_prefix_filter_misses_no_duplicates_among_variable_length_pages(
    spark, as_if_large
):
    rng, pages = random.Random(1), []
    passages = [
        [generate_words(rng, rng.randrange(5)) for _ in range(12)] for _ in range(8)
    ]
    template = [generate_words(rng, 12) for _ in passages]
    for _ in range(900):
        parts = [
            words + rng.choice(choices) for words, choices in zip(template, passages)
        ]
        pages.append(" ".join(sum(parts[: rng.choice([7, 8, 8, 8])], [])))
    with mock.patch.object(
        minhash, "family_links", wraps=minhash.family_links
    ) as family_links_spy:
        with mock.patch.object(minhash, "_PATIENCE", 0), mock.patch.object(
            prefix_filter, "_WORTHWHILE_SHARE", 50
        ):
            actual = to_multiset(
                find_near_duplicates(
                    documents(spark, enumerate(pages)),
                    SimilarityConfig(3, 0.8),
                    block_weight=100_000,
                )
            )
    expected = brute_force_near_dedup(list(enumerate(pages)), 3, 80)
    assert (
        family_links_spy.called
        and actual == to_multiset(expected)
        and 50 < sum(not row[3] for row in expected) < 800
    )


def test_finds_duplicate_remnants_after_line_dedup_using_original_texts(spark):
    rng = random.Random(0)
    shared_text = "\n".join(generate_text(rng, 30) for _ in range(9))
    unique_text = generate_text(rng, 30)
    original_rows = [
        *((n, f"{shared_text}\nline {n}") for n in (0, 1, 2, 3, 3, 4, 5, None)),
        (6, unique_text),
    ]
    current_rows = [
        original_rows[1],
        (2, "line 2"),
        *[(3, "line 3")] * 2,
        (4, "rewritten"),
        (5, None),
        (None, ""),
        (6, unique_text),
    ]
    assert sorted(
        rows(
            find_duplicate_remnants(
                documents(spark, current_rows, now=0), documents(spark, original_rows)
            )
        )
    ) == [(2,), (3,)]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99, 1.0])
def test_false_negative_rate_at_threshold_is_within_miss_probability(threshold):
    config = SimilarityConfig(threshold=threshold)
    n_bands, rows_per_band = config.banding()
    prune_probability = sum(
        math.comb(batch.stop, m) * threshold**m * (1 - threshold) ** (batch.stop - m)
        for batch, min_matches in config.pruning_limits()
        for m in range(min_matches)
    )
    assert (
        1 - threshold**rows_per_band
    ) ** n_bands + prune_probability <= config.miss_probability


def test_pruning_threshold_increases_with_each_batch():
    match_ratios = [
        min_matches / batch.stop
        for batch, min_matches in SimilarityConfig(threshold=0.85).pruning_limits()
    ]
    assert (
        0.5
        < match_ratios[0]
        < match_ratios[1]
        < match_ratios[2]
        < match_ratios[3]
        < 0.85
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 30_000)
    numbered_words = [f"w{n}" for n in range(22)]
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two words", 1, 4),
        (4, "Two words", 1, 4),
        (5, "two\tWORDS ", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, " ".join(numbered_words), 20, 8),
        (9, " ".join(numbered_words[:19]), 17, 8),
        (10, " ".join(numbered_words[4:]), 16, 10),
        (None, "Two words", 1, None),
    ]
    long_rows = [
        (11, long_text),
        (12, f"{long_text} more"),
        (13, long_text[: len(long_text) // 2]),
    ]
    docs_df = documents(
        spark,
        [case[:2] for case in cases] + long_rows,
        sketch=1,
        component_id=2,
        signature=3,
    )
    expected = [
        (n, n_shingles, component_id, n == component_id)
        for n, _, n_shingles, component_id in cases
    ] + brute_force_near_dedup(long_rows, 3, 85)
    assert to_multiset(
        find_near_duplicates(docs_df, SimilarityConfig(3, 0.85))
    ) == to_multiset(expected)


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(3, "a b"), (1, "A b"), (2, "c"), (None, "c")], kept="mine"
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        [(1, "A b", "mine"), (2, "c", "mine"), (None, "c", "mine")]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []
