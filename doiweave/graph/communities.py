"""Community detection with the Louvain method (Blondel, Guillaume, Lambiotte and Lefebvre, 2008).

At each level, vertices move to the neighbouring community with the highest modularity gain, and the communities then
become the vertices of the next level. Unlike plain label propagation, the gain penalises large communities, so a
highly cited work does not pull the whole corpus into a single community.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from doiweave.graph.model import (
    DoiGraph,
    join_vertex_attributes,
    compose_labels,
    label_groups_by_min_member,
    to_undirected_edges,
)
from doiweave.graph.routes import aggregate_messages, get_num_partitions, routes_along
from doiweave.operators.joins import HotKeys, lookup_join
from doiweave.scratch import (
    materialize_with_cleanup,
    materialize,
    materialize_with_count,
)

# Percentage of vertices allowed to move per sweep. If all moved at once, neighbours would keep swapping communities.
_MOVE_PERCENT = 65


def _with_volumes(members: DataFrame) -> DataFrame:
    """Return ``vertex``, ``label`` and the community's ``volume`` (total degree), using a salted join.

    A large community is spread evenly over the files of ``members``, so the file name serves as the salt.
    Communities change with every sweep, and this avoids an extra pass to detect the skewed ones.
    """
    salted = members.withColumn("piece", xxhash64("_metadata.file_name"))
    partial_sums = salted.groupBy("label", "piece").agg(F.sum("degree").alias("degree"))
    volumes = partial_sums.select(
        "label",
        "piece",
        F.sum("degree").over(Window.partitionBy("label")).alias("volume"),
    )
    return salted.join(volumes, ["label", "piece"]).select("vertex", "label", "volume")


def _symmetrize_weighted_edges(edges: DataFrame) -> DataFrame:
    """Return each weighted edge and its reverse. A self-loop becomes a single edge with twice the weight."""
    return edges.selectExpr(
        "stack(2, src, dst, IF(src = dst, 2 * weight, weight), dst, src, IF(src = dst, 0, weight))"
        " AS (src, dst, weight)"
    ).filter("weight > 0")


def _aggregate_community_weights(messages: DataFrame) -> DataFrame:
    """Sum the edge ``weight`` from each vertex into each community; ``is_own`` flags its current community."""
    return messages.groupBy("dst", "label", "volume").agg(
        expr("sum(weight) AS weight"),
        expr("bool_or(weight = 0) AS is_own"),
        expr("max(degree) AS degree"),
    )


def _best(candidates: DataFrame, total_weight: int, seed: int) -> DataFrame:
    gain = f"weight - degree / {total_weight} * IF(is_own, volume - degree, volume)"
    tie_break = f"IF(is_own, 1e-7, xxhash64({seed}, label) * 1e-26)"
    argmax_exprs = (
        f"max_by({column}, {gain} + {tie_break}) AS {column}"
        for column in ("label", "is_own")
    )
    return aggregate_messages(candidates, *argmax_exprs, "max(degree) AS degree")


def _run_local_moves(
    edges: DataFrame, n_edges: int, total_weight: int, seeds: range
) -> DataFrame:
    """Return each ``vertex`` and its community ``label`` after up to one sweep per seed, starting from singletons.

    A single shuffle co-locates all messages to a vertex, including its degree, which is sent on a zero-weight
    self-loop. Hubs receive too many messages for that, so each of theirs carries the degree and they are aggregated
    in two shuffles.
    """
    degrees = materialize(aggregate_messages(edges, "sum(weight) AS degree"), "degrees")
    state = degrees.selectExpr("vertex", "vertex AS label", "degree AS volume")
    self_loops = degrees.selectExpr(
        "vertex AS src", "vertex AS dst", "0L AS weight", "degree"
    )
    hubs = HotKeys.of(
        edges, ["dst"], partitions=get_num_partitions(edges.sparkSession, n_edges)
    )
    is_hub = hubs.is_hot if hubs.pieces else lit(False)
    links = edges.filter("src != dst").join(
        broadcast(self_loops.filter(is_hub).select("dst", "degree")), "dst", "left"
    )

    with routes_along(
        links.unionByName(self_loops), n_edges, keys_like=edges
    ) as partitioned_edges:
        for seed in seeds:
            may_move = f"pmod(xxhash64({seed}, dst), 100) < {_MOVE_PERCENT}"
            delivered = partitioned_edges.deliver(state).filter(
                f"src = dst OR {may_move}"
            )
            messages = delivered.select("dst", "label", "volume", "weight", "degree")
            non_hub_weights = _aggregate_community_weights(
                messages.filter(~is_hub).repartition("dst")
            )
            non_hub_candidates = non_hub_weights.withColumn(
                "degree", F.max("degree").over(Window.partitionBy("dst"))
            )
            best_moves = _best(non_hub_candidates, total_weight, seed).union(
                _best(
                    _aggregate_community_weights(messages.filter(is_hub)),
                    total_weight,
                    seed,
                )
            )
            assignments, n_moved = materialize_with_count(
                best_moves, "communities", where=~col("is_own")
            )
            if not n_moved and seed > seeds.start:
                break
            state = _with_volumes(assignments)
    return assignments.select("vertex", "label")


def _modularity(community_edges: DataFrame, total_weight: int) -> float:
    term = f"sum(IF(src = dst, weight, 0)) / {total_weight} - pow(sum(weight) / {total_weight}, 2) AS term"
    return (
        aggregate_messages(community_edges, term).agg(F.sum("term")).first()[0] or 0.0
    )


def _labels(graph: DoiGraph, sweeps_per_level: int, min_gain: float) -> DataFrame:
    undirected_edges, n_edges = materialize_with_count(
        to_undirected_edges(graph.edges), "neighbours"
    )
    edges = undirected_edges.selectExpr("*", "1L AS weight")
    total_weight = 2 * n_edges
    levels, modularity = [], -1.0
    for first_seed in itertools.count(step=sweeps_per_level):
        seeds = range(first_seed, first_seed + sweeps_per_level)
        labels = _run_local_moves(
            _symmetrize_weighted_edges(edges), 2 * n_edges, total_weight, seeds
        )
        grouped = join_vertex_attributes(edges, labels).groupBy(
            expr("least(src_label, dst_label) AS src"),
            expr("greatest(src_label, dst_label) AS dst"),
        )
        edges, n_edges = materialize_with_count(
            grouped.agg(F.sum("weight").alias("weight")), "community-edges"
        )
        gain = _modularity(_symmetrize_weighted_edges(edges), total_weight) - modularity
        modularity += gain
        if gain > 0:
            levels.append(labels)
        if gain <= min_gain * abs(modularity):
            return compose_labels(levels)


def detect_communities(
    graph: DoiGraph, sweeps_per_level: int = 5, min_gain: float = 0.05
) -> DataFrame:
    """Return each non-isolated ``doi`` with its ``community`` (the smallest member DOI) and ``community_size``.

    Edge direction is ignored. Stops after the first level whose relative modularity gain is at most ``min_gain``.
    """
    labels = materialize_with_cleanup(
        graph.edges.sparkSession,
        lambda: _labels(graph, sweeps_per_level, min_gain),
        "communities",
    )
    return label_groups_by_min_member(
        graph.with_doi(labels), "doi", "community", "community_size"
    )
