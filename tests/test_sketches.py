"""Tests that approximate metrics stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from doiweave.queries import metrics
from tests.support.data import add_rows, day, rows


def build_links() -> list[tuple]:
    rng = random.Random(2)
    heavy_tailed = [
        (
            f"w{rng.randrange(30_000)}",
            None,
            f"w{int(60_000 ** rng.random())}",
            day(rng.uniform(0, 300)),
        )
        for _ in range(200_000)
    ]
    edge_cases = [
        ("", None, "only cited by a blank", day(0)),
        ("a", None, None, day(900)),
        ("a", None, "", day(900)),
    ]
    return heavy_tailed + edge_cases + [("a", None, "a", None)] * 500


LINKS = build_links()
COMPLETE_LINKS = [
    (citing, cited, timestamp)
    for citing, _, cited, timestamp in LINKS
    if citing and cited
]
LINKS_PER_WORK = Counter(cited for _, _, cited, _ in LINKS if cited)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    links_dir = tmp_path_factory.mktemp("links")
    for part in range(3):
        add_rows(links_dir, br_citation_rows=LINKS[part::3])
    return str(links_dir)


def test_approx_distinct_citers_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        cited for _, cited in {(citing, cited) for citing, _, cited, _ in LINKS}
    )
    estimates = rows(metrics.approx_distinct_citers(spark, data_dir))
    assert {cited: n_links for cited, n_links, _ in estimates} == LINKS_PER_WORK
    for cited, n_links, estimate in estimates:
        assert 1 <= estimate <= n_links
        assert abs(estimate - exact_counts[cited]) <= max(1, 0.05 * exact_counts[cited])


def test_approx_most_cited_within_error_bounds(spark, data_dir):
    total = LINKS_PER_WORK.total()
    actual = rows(metrics.approx_most_cited(spark, data_dir))
    assert {cited for cited, _, _ in actual} >= {
        cited for cited, n in LINKS_PER_WORK.items() if n >= 0.001 * total
    }
    for cited, estimate, total_links in actual:
        assert total_links == total
        assert LINKS_PER_WORK[cited] >= 0.0008 * total
        assert 0 <= estimate - LINKS_PER_WORK[cited] <= 0.0002 * total


def test_approx_degree_quantiles_within_error_bounds(spark, data_dir):
    degrees = {
        measure: sorted(Counter(link[endpoint] for link in COMPLETE_LINKS).values())
        for endpoint, measure in enumerate(["references", "citations"])
    }
    actual = rows(metrics.approx_degree_quantiles(spark, data_dir))
    assert len(actual) == 12
    for measure, permille, value, n_resources in actual:
        assert n_resources == len(degrees[measure]) and value in degrees[measure]
        assert (
            bisect_left(degrees[measure], value) / n_resources
            <= permille / 1000 + 0.0005
        )
        assert (
            bisect_right(degrees[measure], value) / n_resources
            >= permille / 1000 - 0.0005
        )


def test_approx_corpus_growth_within_error_bounds(spark, data_dir):
    monthly_links = [
        (timestamp.date().replace(day=1), citing, cited)
        for citing, cited, timestamp in COMPLETE_LINKS
        if timestamp
    ]
    actual = rows(metrics.approx_corpus_growth(spark, data_dir))
    assert {month: n_links for month, n_links, *_ in actual} == Counter(
        month for month, _, _ in monthly_links
    )
    for month, _, *estimates in actual:
        pairs = {
            (citing, cited)
            for link_month, citing, cited in monthly_links
            if link_month <= month
        }
        assert estimates == pytest.approx(
            [*(len(set(endpoints)) for endpoints in zip(*pairs)), len(pairs)], rel=0.05
        )
