"""Citation path analysis: breadth-first generations, approximate reach and main path weights."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc

from doiweave.graph.blocks import IterationState, State, blocks_along
from doiweave.graph.cycles import strongly_connected_components
from doiweave.graph.model import DoiGraph, join_vertex_attributes, reverse_edges
from doiweave.graph.routes import aggregate_messages, routes_along
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.scratch import checkpoint, materialize
from doiweave.session import run_concurrently

# A HyperLogLog sketch with 2**9 registers has a standard error of about 4.6% and takes a few hundred bytes.
_REACH_SKETCH_BITS = 9

_STEPS_PER_CHECKPOINT = 4
_MAX_VISITED_TABLES = 8


def citation_generations(graph: DoiGraph, origin_doi: str | None = None) -> DataFrame:
    """Find all works that directly or transitively cite ``origin_doi`` (by default, the most cited work).

    Returns each ``doi`` with its ``generation``, the length of its shortest path to the origin, and ``via_doi``,
    the smallest DOI it cites in the previous generation.
    """
    if origin_doi is None:
        origin = (
            aggregate_messages(graph.edges, "count(*) AS n_citers")
            .orderBy(desc("n_citers"), "vertex")
            .limit(1)
        )
    else:
        origin = graph.vertices.filter(col("doi") == origin_doi)

    def expand_frontier(messages: DataFrame) -> DataFrame:
        return aggregate_messages(
            messages,
            "min(IF(src = dst, generation, generation + 1)) AS generation",
            "IF(bool_or(src = dst), min(IF(src = dst, via, NULL)), min(src)) AS via",
            "NOT bool_or(src = dst) AS active",
        )

    # Only the frontier is expanded. It may revisit vertices, but these cannot yield a shorter path to a new vertex and
    # are dropped at the next checkpoint. Visited vertices keep their stored partitioning, so they are not reshuffled.
    frontier = origin.selectExpr(
        "vertex", "0 AS generation", "bigint(NULL) AS via", "true AS active"
    )
    with routes_along(
        reverse_edges(graph.edges), graph.n_edges, loops_at=graph.vertices
    ) as partitioned_edges:
        visited, n_active = [], 1
        while n_active:
            expanded = partitioned_edges.advance(
                frontier, expand_frontier, _STEPS_PER_CHECKPOINT
            )
            discovered = (
                expanded.join(
                    union_all(visited).hint("shuffle_hash"), "vertex", "left_anti"
                )
                if visited
                else expanded
            )
            discovered, metrics = checkpoint(discovered, n_active=count_if("active"))
            visited, frontier, n_active = (
                [*visited, discovered],
                discovered.filter("active"),
                metrics["n_active"],
            )
            if len(visited) > _MAX_VISITED_TABLES:
                visited = [checkpoint(union_all(visited).repartition("vertex"))[0]]
    reached = union_all(visited).drop("active")
    via_dois = graph.vertices.selectExpr("vertex AS via", "doi AS via_doi")
    return graph.with_doi(lookup_join(reached, via_dois, "via", "left").drop("via"))


def citation_reach(graph: DoiGraph, steps: int = 3) -> DataFrame:
    """Return ``n_citations`` and ``approx_reach`` (other works citing it within ``steps`` hops) per cited ``doi``.

    The exact sets can contain most of the corpus, so fixed-size HyperLogLog sketches are propagated along the edges
    instead (Boldi, Rosa and Vigna, 2011).
    """
    n_citations_expr = "count_if(src != dst) AS n_citations"

    def merge_sketches(messages: DataFrame) -> DataFrame:
        return aggregate_messages(
            messages, "hll_union_agg(sketch) AS sketch", n_citations_expr
        )

    vertices = graph.vertices.select("vertex")
    with routes_along(
        graph.edges, graph.n_edges, loops_at=vertices
    ) as partitioned_edges:
        one_hop = aggregate_messages(
            partitioned_edges.deliver(vertices),
            f"hll_sketch_agg(src, {_REACH_SKETCH_BITS}) AS sketch",
            n_citations_expr,
        )
        estimated = partitioned_edges.advance(
            one_hop, merge_sketches, steps - 1
        ).selectExpr(
            "vertex",
            "n_citations",
            "greatest(hll_sketch_estimate(sketch) - 1, n_citations) AS approx_reach",
        )
        reach, _ = checkpoint(estimated.filter("n_citations > 0"))
    return graph.with_doi(reach)


def _count_paths(flow: IterationState, backwards: bool) -> None:
    """Count the paths to each vertex as ``chains``. A vertex sends its count once, after receiving all its messages."""

    def init_state(state: State, n_edges: np.ndarray) -> State:
        return {
            "chains": (n_edges == 0).astype(float),
            "n_awaited": n_edges,
            "active": n_edges == 0,
        }

    def build_messages(state: State) -> np.ndarray:
        return np.stack([state["chains"], np.ones_like(state["chains"])])

    def accumulate_counts(state: State, messages: np.ndarray) -> State:
        n_paths, n_received = messages
        is_complete = (n_received > 0) & (n_received == state["n_awaited"])
        return {
            "chains": state["chains"] + n_paths,
            "n_awaited": state["n_awaited"] - n_received,
            "active": is_complete,
        }

    n_active = flow.count_edges(init_state, backwards=backwards)
    while n_active:
        n_active = flow.step(build_messages, accumulate_counts, backwards=backwards)


def _merge_path_counts(forward: State, backward: State) -> State:
    return {"chains_in": forward["chains"], "chains_out": backward["chains"]}


def main_path_weights(graph: DoiGraph) -> DataFrame:
    """Compute the search path count (SPC) of every edge that is not on a cycle (Batagelj, 2003).

    ``path_count`` is the number of paths through the edge from an uncited work to a work without references:
    the number of paths into its citing endpoint times the number out of its cited endpoint.
    """
    labelled = join_vertex_attributes(
        graph.edges, strongly_connected_components(graph.edges, graph.n_edges), "left"
    )
    acyclic = materialize(
        labelled.filter("(src_label = dst_label) IS NOT TRUE").select("src", "dst"),
        "acyclic-edges",
    )

    with blocks_along(acyclic, graph.n_edges) as blocks:
        forward, backward = blocks.flow(), blocks.flow()
        run_concurrently(
            acyclic.sparkSession,
            partial(_count_paths, forward, backwards=False),
            partial(_count_paths, backward, backwards=True),
        )
        path_counts = blocks.store(
            "chains_in DOUBLE, chains_out DOUBLE", _merge_path_counts, forward, backward
        )
    doi_counts = path_counts.join(graph.vertices, "vertex")
    # Join the cited endpoint first: its DOIs repeat more often, so they compress better in the second shuffle.
    cited = lookup_join(
        acyclic,
        doi_counts.selectExpr("vertex AS dst", "doi AS cited_doi", "chains_out"),
        "dst",
    )
    citing = doi_counts.selectExpr("vertex AS src", "doi AS citing_doi", "chains_in")
    weighted = lookup_join(cited, citing, "src", keys_like=acyclic)
    return weighted.selectExpr(
        "citing_doi", "cited_doi", "chains_in * chains_out AS path_count"
    )
