"""Check that each query with a reference SQL implementation returns the same rows as that SQL."""

import random

import pyarrow as pa
import pytest

from doiweave.queries.registry import QUERIES, get_reference_sql
from doiweave.session import overriding
from tests.support.data import add_rows, to_multiset, day, run_reference_sql


def assert_agrees_with_sql(result: pa.Table, name: str, data_dir: str) -> None:
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows, "the input does not exercise this query"
    assert result.column_names == expected.column_names
    assert to_multiset(result) == to_multiset(expected)


@pytest.fixture(scope="module")
def results(start_queries, sample_data):
    return start_queries(test_on_sample_data, sample_data)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_on_sample_data(results, sample_data, name):
    assert_agrees_with_sql(results[name].result(), name, sample_data)


@pytest.fixture(scope="module")
def lopsided_data(tmp_path_factory) -> str:
    """Write a skewed corpus with nulls, duplicate rows and a hot key in about a third of each key column."""
    rng = random.Random(7)

    def generate_key(
        prefix: str, cardinality: int, *edge_cases: str | None
    ) -> str | None:
        draw = rng.random()
        if edge_cases and draw > 0.95:
            return rng.choice(edge_cases)
        return f"{prefix}{0 if draw < 0.33 else rng.randrange(cardinality)}"

    def generate_doi() -> str | None:
        return generate_key(
            f"10.{rng.choice([1000, 1000, 2000])}/w",
            600,
            None,
            "",
            " ",
            "DOI:10.1000/W1",
            "007",
            "10.1000/é",
        )

    def generate_citation() -> tuple:
        citing_id = generate_key("br:", 450)
        title = (
            rng.choice([None, "Editorial", "EDITORIAL!"])
            if citing_id < "br:2"
            else f"On {int(citing_id[3:]) // 2}"
        )
        return (
            citing_id,
            title,
            generate_key("br:", 500, None, ""),
            day(rng.uniform(0, 90)),
        )

    return add_rows(
        tmp_path_factory.mktemp("lopsided"),
        id_doi_rows=[
            (3 * n, generate_key("id:", 900, ""), generate_doi(), day(n))
            for n in range(4000)
        ]
        + [(10**12, "id:0", "10.1/0")],
        br_id_rows=[
            (n, generate_key("br:", 400, ""), generate_key("id:", 1500, None, ""))
            for n in range(4000)
        ]
        + [
            (-n, f"br:{n}", f"id:{n % 2 * n}" if n % 2 else "id:none")
            for n in range(400, 440)
        ],
        br_citation_rows=[generate_citation() for _ in range(4000)]
        + [("br:1", "Copy", "br:2", None)] * 2000,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "resolve_citation_rows",
        "paged_values_per_key",
        "id_doi_history",
        "canonical_doi_citation_links",
        "resolution_coverage",
        "conflicting_br_dois",
        "shared_dois",
        "recover_dois_by_title",
        "top_cited_per_registrant",
        "citation_percentiles",
        "registrant_impact",
        "citation_disruption",
        "export_citation_graph",
        "consolidate_works",
        "stream_citation_counts",
    ],
)
def test_on_skewed_data_without_broadcast_joins(spark, lopsided_data, name):
    assert_agrees_with_sql(
        QUERIES[name](spark, lopsided_data).toArrow(), name, lopsided_data
    )


@pytest.mark.parametrize("name", ["doi_citation_links", "merge_release_citations"])
def test_json_jobs_with_salted_hot_keys(spark, sample_data, name):
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        assert_agrees_with_sql(
            QUERIES[name](spark, sample_data).toArrow(), name, sample_data
        )
