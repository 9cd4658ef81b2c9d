"""Evaluate the models on held-out data and on inputs too small or degenerate to train on."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from doiweave.operators.metrics import compute_field_normalised_impact
from doiweave.queries import inputs
from tests.support.data import add_rows, day, rows, read_table_rows
from tests.support.graph_models import Graph


def hash_digit(text: str) -> int:
    return int(hashlib.sha256(text.encode()).hexdigest()[0], 16)


def read_citation_pairs(data_dir: str) -> set[tuple[str, str]]:
    links = read_table_rows(data_dir, "br_citation_rows", "citing_br_id", "cited_br_id")
    return {
        (citing, cited)
        for citing, cited in links
        if citing and cited and citing != cited
    }


def read_titles(data_dir: str) -> dict[str, str]:
    title_rows = read_table_rows(
        data_dir, "br_citation_rows", "citing_br_id", "citing_title"
    )
    return dict(sorted((row for row in title_rows if row[1]), reverse=True))


def assert_well_formed_suggestions(
    suggestions: list[tuple], known_graph: Graph
) -> None:
    cited = {work for _, work in known_graph.edges}
    suggestions_by_id = defaultdict(list)
    for br_id, *suggestion in sorted(suggestions):
        suggestions_by_id[br_id].append(suggestion)
    assert suggestions_by_id.keys() <= {citing for citing, _ in known_graph.edges}
    for br_id in {citing for citing, _ in known_graph.edges}:
        excluded = known_graph.cites[br_id] | {br_id}
        works = {work for _, work, _ in suggestions_by_id[br_id]}
        scores = [score for _, _, score in suggestions_by_id[br_id]]
        assert (
            len(works) == min(10, len(cited) - len(excluded & cited))
            and works <= cited
            and not works & excluded
        )
        assert [rank for rank, _, _ in suggestions_by_id[br_id]] == list(
            range(1, len(works) + 1)
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_impact_is_normalised_by_topic_and_month(spark, tmp_path):
    links = [
        ("a", "", "b", day(0)),
        ("a", "", "b", day(50)),
        ("b", "", "b", day(1)),
        ("c", "", "b", day(2)),
    ]
    links += [
        ("d", "", "c", day(40)),
        ("undated", "", "a", None),
        ("untitled", "", "only cited", day(0)),
    ]
    citations_df = inputs.read_citation_rows(
        spark, add_rows(tmp_path, br_citation_rows=links)
    )
    topics_df = spark.createDataFrame(
        [("a", 0), ("b", 0), ("c", 1), ("d", 0), ("undated", 0)],
        "br_id STRING, topic INT",
    )
    impact_df = compute_field_normalised_impact(citations_df, topics_df).select(
        "br_id", "n_citers", "impact"
    )
    expected_with_cohort = [
        ("a", 1, 0.5 / 0.75),
        ("b", 2, 1 / 0.75),
        ("c", 1, 1.0),
        ("d", 0, None),
    ]
    assert sorted(rows(impact_df)) == [
        *expected_with_cohort,
        ("only cited", 1, None),
        ("undated", 0, None),
        ("untitled", 0, None),
    ]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    """Build a synthetic corpus too small to train on, with duplicate records of one work and titles with no words."""
    duplicate_rows = [
        (br_id, title, cited, day(0))
        for br_id, title in [("a", "On cats"), ("b", "ON CATS.")]
        for cited in "xyz"
    ]
    edge_case_rows = [
        ("a", None, None, None),
        ("c", "?!", "", day(500)),
        ("d", "", "d", day(90)),
        ("e", "木", "x", day(90)),
    ]
    return add_rows(
        tmp_path_factory.mktemp("odd"),
        id_doi_rows=[(1, "i", "10.1/a"), (2, "j", "no prefix"), (3, "k", None)],
        br_id_rows=[(1, "a", "i"), (2, "c", "j"), (3, "e", "k")],
        br_citation_rows=duplicate_rows + duplicate_rows[:1] + edge_case_rows,
    )
