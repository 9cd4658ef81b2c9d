"""K-core decomposition: how deeply a work is embedded in the densely connected part of the citation graph.

Every vertex keeps an upper bound on its core number and lowers it to the largest k for which k neighbours have a
bound of at least k. This converges to the core number (Montresor, De Pellegrini and Miorandi, 2013). Core numbers
are computed one band of k values at a time, so a step needs only a fixed number of counters per vertex, regardless
of its degree, and each band processes only the core left by the previous one.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doiweave.graph.blocks import State, blocks_along
from doiweave.graph.model import (
    DoiGraph,
    join_vertex_attributes,
    symmetrize_edges,
    to_undirected_edges,
    vertex_degrees,
)
from doiweave.operators.keyed import union_all
from doiweave.scratch import materialize_with_count


def _compute_core_numbers_in_range(
    edges: DataFrame, n_edges: int, min_k: int, max_k: int
) -> DataFrame:
    """Return ``vertex``, ``degree`` and ``core``, capped at ``max_k``. The graph must be a ``min_k``-core."""
    k_values = np.arange(min_k + 1, max_k + 1, dtype=np.int32)[:, None]

    def init_state(state: State, degree: np.ndarray) -> State:
        core = np.minimum(degree, max_k).astype(np.int32)
        return {
            "degree": degree,
            "core": core,
            "previous": np.zeros_like(core),
            "counts": np.zeros_like(k_values),
        }

    # For each k, ``counts`` is the number of neighbours with a bound >= k. Only changed vertices send deltas.
    def compute_deltas(state: State) -> np.ndarray:
        return (state["core"] >= k_values).astype(np.int32) - (
            state["previous"] >= k_values
        )

    def update_bounds(state: State, deltas: np.ndarray) -> State:
        counts = state["counts"] + deltas
        core = min_k + (counts >= k_values).sum(axis=0, dtype=np.int32)
        return {
            "counts": counts,
            "core": core,
            "previous": state["core"],
            "active": core < state["core"],
        }

    with blocks_along(symmetrize_edges(edges), 2 * n_edges) as blocks:
        flow = blocks.flow()
        n_active = flow.count_edges(init_state)
        while n_active:
            n_active = flow.step(compute_deltas, update_bounds)
        return blocks.store(
            "degree BIGINT, core INT",
            lambda state: {x: state[x] for x in ("degree", "core")},
            flow,
        )


def core_numbers(graph: DoiGraph, band_width: int = 11) -> DataFrame:
    """Return ``doi``, ``degree`` and the exact ``core_number`` of each non-isolated DOI, ignoring edge direction."""
    edges, n_edges = graph.edges, graph.n_edges
    band_results, min_k = [], 1
    while min_k is not None:
        max_k = min_k + band_width
        band_results.append(
            _compute_core_numbers_in_range(edges, n_edges, min_k, max_k)
        )
        remaining, n_remaining = materialize_with_count(
            band_results[-1].filter(f"core = {max_k}").select("vertex"), "deeper"
        )
        if not n_remaining:
            break
        edges, n_edges = materialize_with_count(
            to_undirected_edges(join_vertex_attributes(edges, remaining, "left_semi")),
            "deeper-edges",
        )
        min_k = vertex_degrees(edges).selectExpr("min(n_in + n_out)").first()[0]
    per_vertex = union_all(band_results).groupBy("vertex")
    return graph.with_doi(
        per_vertex.agg(
            F.max("degree").alias("degree"), F.max("core").alias("core_number")
        )
    )
