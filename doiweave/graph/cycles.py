"""Strongly connected components (SCCs): groups of works connected by citation cycles.

Vertices are ranked in a random order, and each is labelled with its minimum-rank ancestor and descendant. Members of
an SCC share both labels, so every edge whose endpoints have different labels can be dropped, which splits the graph
into subgraphs. A subgraph whose two labels are the same vertex is an SCC. The others are split again.
"""

import itertools
import random
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from doiweave.graph.blocks import IterationState, State, blocks_along
from doiweave.graph.model import (
    DoiGraph,
    join_vertex_attributes,
    label_groups_by_min_member,
    vertex_degrees,
)
from doiweave.operators.keyed import union_all
from doiweave.scratch import (
    materialize_with_cleanup,
    materialize,
    materialize_with_count,
)
from doiweave.session import run_concurrently

# Trimming continues while a pass removes more than this fraction of the edges.
_TRIM_THRESHOLD = 0.5

_STEPS_PER_SHORTCUT = 5


def _trim_sources_and_sinks(edges: DataFrame, n_edges: int) -> tuple[DataFrame, int]:
    """Drop source and sink vertices until a pass removes too few edges. This typically removes most of the graph."""
    while True:
        inner_vertices = materialize(
            vertex_degrees(edges).filter("n_in > 0 AND n_out > 0").select("vertex"),
            "inner-vertices",
        )
        edges, n_remaining = materialize_with_count(
            join_vertex_attributes(edges, inner_vertices, "left_semi"), "trimmed-edges"
        )
        if n_edges - n_remaining <= _TRIM_THRESHOLD * n_edges or not n_remaining:
            return edges, n_remaining
        n_edges = n_remaining


@dataclass(frozen=True)
class _Order:
    """An invertible pseudorandom permutation of the vertex ids up to ``mask``. Ranks have the same bit width as ids."""

    mask: int
    factor: int
    offset: int

    @classmethod
    def of(cls, edges: DataFrame, seed: int) -> "_Order":
        bits = (
            edges.selectExpr("max(greatest(src, dst))").first()[0] or 1
        ).bit_length()
        rng = random.Random(seed)
        return cls((1 << bits) - 1, rng.getrandbits(bits) | 1, rng.getrandbits(bits))

    def _mix(self, values: np.ndarray, factor: int) -> np.ndarray:
        scaled = values * factor & self.mask
        return (
            scaled ^ (scaled >> (self.mask.bit_length() + 1) // 2)
        ) * factor & self.mask

    def rank(self, vertices: np.ndarray) -> np.ndarray:
        return self._mix(vertices ^ self.offset, self.factor)

    def vertex(self, ranks: np.ndarray) -> np.ndarray:
        return self._mix(ranks, pow(self.factor, -1, self.mask + 1)) ^ self.offset


def _propagate_min_label(flow: IterationState, order: _Order, backwards: bool) -> None:
    """Lower each vertex's ``label`` to the minimum rank among the vertices that can reach it."""

    def update_label(state: State, min_label: np.ndarray) -> State:
        return {"label": min_label, "active": min_label != state["label"]}

    def apply_shortcut(state: State, shortcut_label: np.ndarray) -> State:
        return {
            "label": shortcut_label,
            "active": state["active"] | (shortcut_label != state["label"]),
        }

    for n_steps in itertools.count(1):
        if not flow.step(
            lambda state: state["label"],
            update_label,
            backwards=backwards,
            combine=np.minimum,
        ):
            return
        # Pointer jumping: anything that reaches a vertex's label also reaches the vertex, so long cycles converge fast.
        if n_steps % _STEPS_PER_SHORTCUT == 0:
            flow.look_up(
                "label", lambda state: order.vertex(state["label"]), apply_shortcut
            )


def _compute_reachability_labels(
    edges: DataFrame, n_edges: int, seed: int
) -> DataFrame:
    """Return each ``vertex`` with its minimum-rank ``ancestor`` and ``descendant``."""
    order = _Order.of(edges, seed)

    def decode_labels(forward: State, backward: State) -> State:
        return {
            "ancestor": order.vertex(forward["label"]),
            "descendant": order.vertex(backward["label"]),
        }

    with blocks_along(edges, n_edges) as blocks:
        forward, backward = (
            blocks.flow(lambda state: {"label": order.rank(state["vertex"])})
            for _ in range(2)
        )
        run_concurrently(
            edges.sparkSession,
            partial(_propagate_min_label, forward, order, backwards=False),
            partial(_propagate_min_label, backward, order, backwards=True),
        )
        return blocks.store(
            "ancestor BIGINT, descendant BIGINT", decode_labels, forward, backward
        )


def _filter_intra_partition_edges(
    edges: DataFrame, n_edges: int, seed: int
) -> DataFrame:
    """Keep edges whose endpoints share both reachability labels. ``label`` is set once their SCC is identified."""
    labelled = join_vertex_attributes(
        edges, _compute_reachability_labels(edges, n_edges, seed)
    )
    return labelled.filter(
        "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
    ).selectExpr(
        "src", "dst", "IF(src_ancestor = src_descendant, src_ancestor, NULL) AS label"
    )


def _decompose_into_sccs(edges: DataFrame, n_edges: int) -> DataFrame:
    scc_labels = []
    for seed in itertools.count():
        filtered_edges = _filter_intra_partition_edges(
            *_trim_sources_and_sinks(edges, n_edges), seed
        )
        subgraph_edges, n_edges = materialize_with_count(
            filtered_edges, "edges-in-parts", where=isnull("label")
        )
        scc_labels.append(
            subgraph_edges.filter("label IS NOT NULL").selectExpr(
                "src AS vertex", "label"
            )
        )
        if not n_edges:
            return union_all(scc_labels).distinct()
        edges = subgraph_edges.filter("label IS NULL").drop("label")


def strongly_connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return ``vertex`` and its SCC ``label`` for every vertex on a directed cycle."""
    return materialize_with_cleanup(
        edges.sparkSession,
        lambda: _decompose_into_sccs(edges, n_edges),
        "strong-components",
    )


def citation_cycles(graph: DoiGraph) -> DataFrame:
    """Return each ``doi`` on a cycle with its ``cycle_group`` (the smallest DOI in its SCC) and ``group_size``."""
    labels = graph.with_doi(strongly_connected_components(graph.edges, graph.n_edges))
    return label_groups_by_min_member(labels, "doi", "cycle_group", "group_size")
