"""Test the graph algorithms against reference implementations on a synthetic graph that covers edge cases."""

import random
from itertools import combinations, pairwise

import pytest

from doiweave.graph import communities, components, cores, cycles, paths, ranking
from doiweave.graph.model import DoiGraph, label_groups_by_min_member
from doiweave.graph.routes import aggregate_messages, routes_along
from doiweave.queries import graph as graph_queries
from doiweave.sources.corpus import read_corpus
from tests.support.data import add_graph, add_rows, to_multiset, rows
from tests.support.failures import simulate_executor_loss_at_checkpoints
from tests.support.graph_models import Graph

HUB = "10.0/hub"
ISOLATED_DOIS = ["10.9/uncited", "10.9/vain"]


def build_edges() -> list[tuple[str, str]]:
    rng = random.Random(3)
    clusters = [[f"10.{cluster}/{n}" for n in range(40)] for cluster in range(1, 5)]
    ring = [f"10.5/ring-{n}" for n in rng.sample(range(60), 60)]
    return [
        *(
            (work, rng.choice(cluster[:n]))
            for cluster in clusters
            for n, work in enumerate(cluster)
            if n
            for _ in range(4)
        ),
        *((work, HUB) for cluster in clusters for work in cluster[::2]),
        ("10.1/3", "10.1/30"),
        *pairwise([*ring, ring[0]]),
        *pairwise([f"10.6/chain-{n}" for n in range(9)] + ["10.2/39"]),
        *combinations([f"10.7/clique-{n}" for n in range(9)], 2),
        *pairwise(["é", "😀", "￿", "é", " ", "Z", " "]),
        ("10.9/vain", "10.9/vain"),
    ]


EDGES = build_edges()
MODEL = Graph(EDGES)


@pytest.fixture(scope="module")
def graph(spark, tmp_path_factory) -> DoiGraph:
    return DoiGraph.of(
        read_corpus(
            spark, add_graph(tmp_path_factory.mktemp("graph"), EDGES, ISOLATED_DOIS)
        )
    )


def index_by_first_column(df) -> dict:
    records = rows(df)
    assert len({row[0] for row in records}) == len(records)
    return {row[0]: row[1:] for row in records}


def test_pagerank_converges_within_tolerance(graph):
    scores = dict(rows(ranking.pagerank(graph)))
    assert scores == pytest.approx(MODEL.random_walk(MODEL.vertices, 200), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_personalized_pagerank(graph):
    seeds = {doi for doi in MODEL.vertices if doi.startswith("10.6/")}
    ranked = rows(ranking.personalized_pagerank(graph, "10.6/"))
    assert {doi: score for doi, _, score in ranked} == pytest.approx(
        MODEL.random_walk(seeds, 20), rel=1e-9
    )
    assert {doi for doi, is_seed, _ in ranked if is_seed} == seeds


def test_personalized_pagerank_without_seeds_is_empty(graph):
    assert ranking.personalized_pagerank(graph, "10.9/", iterations=2).isEmpty()


def test_hubs_and_authorities(graph):
    hubs, authorities = MODEL.hubs_and_authorities(7)
    scores = rows(ranking.hubs_and_authorities(graph, iterations=7))
    assert {doi: hub for doi, hub, _ in scores} == pytest.approx(hubs, rel=1e-9, abs=0)
    assert {doi: authority for doi, _, authority in scores} == pytest.approx(
        authorities, rel=1e-9, abs=0
    )


def test_connected_components(graph):
    assert index_by_first_column(
        components.citation_components(graph)
    ) == MODEL.components(ISOLATED_DOIS)


def test_connected_components_across_many_partitions(graph, as_if_large):
    labels = graph.with_doi(
        components.component_labels(
            graph.edges.repartition(16), graph.n_edges, edges_per_task=1
        )
    )
    assert (
        index_by_first_column(
            label_groups_by_min_member(labels, "doi", "component", "size")
        )
        == MODEL.components()
    )


def test_connected_components_on_long_chains(spark, as_if_large):
    edges = (
        spark.range(3000)
        .filter("id % 1000 != 999")
        .selectExpr("id AS src", "id + 1 AS dst")
        .repartition(16)
    )
    labels = components.component_labels(edges, 2997, edges_per_task=200)
    groups = labels.groupBy("label").agg({"vertex": "collect_list"})
    assert sorted(sorted(members) for _, members in rows(groups)) == [
        [*range(n, n + 1000)] for n in (0, 1000, 2000)
    ]


def test_cycles(graph):
    assert index_by_first_column(cycles.citation_cycles(graph)) == MODEL.cycle_groups()


def test_strongly_connected_components_requiring_multiple_passes(spark):
    rng = random.Random(5)
    triangles = [
        (3 * n + offset, 3 * n + (offset + 1) % 3)
        for n in range(30)
        for offset in range(3)
    ]
    edges = sorted({*triangles, *((3 * n, 3 * rng.randrange(n)) for n in range(1, 30))})
    labels = cycles.strongly_connected_components(
        spark.createDataFrame(edges, "src LONG, dst LONG"), len(edges)
    )
    groups = labels.groupBy("label").agg({"vertex": "collect_list"})
    assert sorted(sorted(members) for _, members in rows(groups)) == [
        [n, n + 1, n + 2] for n in range(0, 90, 3)
    ]


@pytest.mark.parametrize(("origin", "expected_origin"), [(None, HUB), ("Z", "Z")])
def test_citation_generations(graph, origin, expected_origin):
    assert to_multiset(paths.citation_generations(graph, origin)) == to_multiset(
        MODEL.generations(expected_origin)
    )


def test_iteration_recovers_from_executor_loss(spark, graph):
    with simulate_executor_loss_at_checkpoints(spark) as executor_loss_mock:
        generations_df = paths.citation_generations(graph)
    assert executor_loss_mock.call_count > 1
    assert to_multiset(generations_df) == to_multiset(MODEL.generations(HUB))


def test_iteration_does_not_modify_session_config(spark, graph):
    original_conf = spark.conf.getAll
    with routes_along(graph.edges, graph.n_edges) as routes:
        in_degrees_df = aggregate_messages(
            routes.deliver(graph.vertices), "count(*) AS n_citers"
        )
        assert spark.conf.getAll == original_conf
        assert in_degrees_df.rdd.getNumPartitions() == 2
        assert sum(n_citers for _, n_citers in rows(in_degrees_df)) == graph.n_edges


def test_reach_estimate_approximates_exact_neighbourhood_size(graph):
    estimates = index_by_first_column(paths.citation_reach(graph))
    assert estimates.keys() == {cited for _, cited in MODEL.edges}
    for doi, (n_citations, estimate) in estimates.items():
        assert n_citations == len(MODEL.cited_by[doi]) <= estimate
        assert estimate == pytest.approx(
            len(MODEL.distances(doi, MODEL.cited_by, 3)) - 1, rel=0.15, abs=2
        )


def test_main_path_weights(graph):
    assert to_multiset(paths.main_path_weights(graph)) == to_multiset(
        (*edge, count) for edge, count in MODEL.path_counts().items()
    )


@pytest.mark.parametrize("band_width", [2, 11])
def test_core_numbers(graph, band_width):
    expected = {
        doi: (len(MODEL.neighbours[doi]), core)
        for doi, core in MODEL.core_numbers().items()
    }
    assert index_by_first_column(cores.core_numbers(graph, band_width)) == expected


def test_community_modularity_is_close_to_ground_truth(graph):
    community_by_doi = index_by_first_column(communities.detect_communities(graph))
    assert community_by_doi.keys() == MODEL.vertices
    component_by_doi = MODEL.components()
    for label, size in set(community_by_doi.values()):
        members = [doi for doi in community_by_doi if community_by_doi[doi][0] == label]
        assert (label, size) == (min(members), len(members))
        assert len({component_by_doi[doi] for doi in members}) == 1
    assert MODEL.modularity(community_by_doi) > 0.9 * MODEL.modularity(
        {doi: doi.split("/")[0] for doi in MODEL.vertices}
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_vertex_is_partitioned_without_losing_edges(spark, tmp_path):
    edges = [
        (f"w{n}", cited)
        for n in range(3000)
        for cited in (HUB, f"w{n // 2}", f"leaf{n}")
    ]
    result = graph_queries.citation_generations(spark, add_graph(tmp_path, edges))
    assert to_multiset(result) == to_multiset(Graph(edges).generations(HUB))


def test_resources_sharing_dois_are_clustered_transitively(spark, tmp_path):
    doi_variants = [
        row
        for n in range(40)
        for row in ((f"l{n}", f"doi {n}"), (f"r{n}", f" DOI {n}\t"))
    ]
    id_doi_pairs = [
        *doi_variants,
        ("blank", " "),
        ("accent", "É"),
        ("small accent", "é"),
        ("moved", "doi 0"),
        ("moved", ""),
    ]
    chained_links = [
        (f"chain {n}", identifier)
        for n in range(40)
        for identifier in (f"l{n}", f"r{n + 1}")
    ]
    singleton_links = list(
        zip("abcdef", ["blank", "blank", "accent", "small accent", "moved", None])
    )
    data_dir = add_rows(
        tmp_path,
        id_doi_rows=[(n, *row) for n, row in enumerate(id_doi_pairs)],
        br_id_rows=[
            (n, *row)
            for n, row in enumerate(chained_links + singleton_links + singleton_links)
        ],
    )
    expected = {br_id: ("chain 0", 40) for br_id, _ in chained_links} | {
        br_id: (br_id, 1) for br_id, _ in singleton_links
    }
    assert (
        index_by_first_column(graph_queries.same_work_clusters(spark, data_dir))
        == expected
    )
