"""Link-based ranking of works: PageRank, personalized PageRank and HITS."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from doiweave.graph.blocks import IterationState, State, blocks_along
from doiweave.graph.model import DoiGraph, vertex_degrees
from doiweave.graph.routes import PartitionedEdges, aggregate_messages, routes_along
from doiweave.operators.joins import lookup_join
from doiweave.scratch import checkpoint, materialize, materialize_with_count

_AMOUNT_COLUMNS = ("total", "pending")
# Vertices stay active well below the convergence threshold. Otherwise residuals just under it would keep pushing one
# another back over it.
_HEADROOM = 16


def accumulate_walks(
    partitioned_edges: PartitionedEdges,
    initial_amounts: DataFrame,
    threshold: float,
    steps_per_checkpoint: int,
    decay: float = 0.0,
) -> DataFrame:
    """Propagate amounts along the edges and return the ``total`` that starts at or passes through each vertex.

    ``initial_amounts`` has ``vertex`` and ``amount``. ``partitioned_edges`` needs self-loops, and a ``share``
    multiplier on all other edges. Iteration stops when no absolute residual (``pending``) exceeds ``threshold``.
    Between checkpoints only the vertices reached by the propagation hold state, so late steps shuffle little data.

    Residuals in a cycle shrink slowly, by the factor ``decay`` per step at worst. Any point on the line through two
    states is also a valid state, so each checkpoint extrapolates along that line to minimise the squared residual.
    """

    def with_active_flag(state: DataFrame) -> DataFrame:
        return state.withColumn(
            "active", expr(f"abs(pending) > {threshold / _HEADROOM}D")
        )

    def step(messages: DataFrame) -> DataFrame:
        total_expr = "sum(IF(src = dst, total, pending * share)) AS total"
        pending_expr = (
            "sum(IF(src = dst, IF(active, 0, pending), pending * share)) AS pending"
        )
        return with_active_flag(aggregate_messages(messages, total_expr, pending_expr))

    state = with_active_flag(
        initial_amounts.selectExpr("vertex", "amount AS total", "amount AS pending")
    )
    while True:
        next_state = partitioned_edges.advance(
            state.filter("active"), step, steps_per_checkpoint
        ).withColumn("is_new", lit(True))
        merged = (
            next_state.union(state.withColumn("is_new", lit(False)))
            .groupBy("vertex")
            .agg(
                *(
                    expr(f"sum(IF(is_new OR NOT active, {name}, 0)) AS {name}")
                    for name in _AMOUNT_COLUMNS
                ),
                *(
                    expr(
                        f"sum(IF(is_new, {name}, IF(active, -{name}, 0))) AS {name}_change"
                    )
                    for name in _AMOUNT_COLUMNS
                ),
            )
        )
        state, metrics = checkpoint(
            merged,
            n_unsettled=count_if(F.abs("pending") > threshold),
            along=expr("sum(pending * pending_change)"),
            squared=expr("sum(pending_change * pending_change)"),
        )
        if not metrics["n_unsettled"]:
            return state.select("vertex", "total")
        if decay and metrics["along"] < 0:
            step_size = min(
                -metrics["along"] / metrics["squared"],
                1 / (decay**-steps_per_checkpoint - 1),
            )
            state = state.withColumns(
                {
                    name: expr(f"{name} + {step_size}D * {name}_change")
                    for name in _AMOUNT_COLUMNS
                }
            )
        state = with_active_flag(state.select("vertex", *_AMOUNT_COLUMNS))


def _with_transition_weights(
    edges: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Add ``share``, the damped fraction of the source vertex's score that is sent along each edge."""
    with_out_degree = lookup_join(
        edges, degrees.selectExpr("vertex AS src", "n_out"), "src"
    )
    return with_out_degree.selectExpr("src", "dst", f"{damping}D / n_out AS share")


def pagerank(
    graph: DoiGraph, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return the PageRank ``score`` of each non-isolated ``doi``, with a relative error of at most ``tolerance``.

    PageRank is proportional to the damped flow through a vertex when every vertex starts with 1. If no absolute
    residual exceeds ``e``, the remaining flow through a vertex is at most ``e`` times its exact flow, which bounds
    the error of every individual score.
    """
    degrees = materialize(vertex_degrees(graph.edges), "degrees")
    edges = _with_transition_weights(graph.edges, degrees, damping)
    initial_amounts = degrees.selectExpr("vertex", "1D AS amount")
    with routes_along(
        edges, graph.n_edges, loops_at=degrees, keys_like=graph.edges
    ) as partitioned_edges:
        totals = accumulate_walks(
            partitioned_edges,
            initial_amounts,
            tolerance / (2 + tolerance),
            steps_per_checkpoint=8,
            decay=damping,
        )
        grand_total = totals.agg(F.sum("total")).first()[0]
    return graph.with_doi(
        totals.select("vertex", (col("total") / grand_total).alias("score"))
    )


def personalized_pagerank(
    graph: DoiGraph, seed_prefix: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return ``doi``, ``is_seed`` and ``score`` after ``iterations`` steps of a random walk with restart at the seeds.

    Seeds are the non-isolated DOIs that start with ``seed_prefix``. Only vertices the walk reaches hold state.
    """
    seed_flags = graph.vertices.select(
        "vertex", col("doi").startswith(seed_prefix).alias("is_seed")
    )
    vertices, n_seeds = materialize_with_count(
        vertex_degrees(graph.edges).join(seed_flags, "vertex"),
        "seeds",
        where=col("is_seed"),
    )
    seeds = vertices.filter("is_seed").selectExpr(
        "vertex", f"try_divide(1D, {n_seeds}) AS score"
    )
    edges = _with_transition_weights(graph.edges, vertices, damping)

    # The restart mass is whatever was not propagated. It is summed into the scores in the next step's shuffle.
    with routes_along(edges, graph.n_edges, keys_like=graph.edges) as partitioned_edges:
        scores = seeds
        for _ in range(iterations):
            propagated = aggregate_messages(
                partitioned_edges.deliver(scores), "sum(score * share) AS score"
            )
            propagated, metrics = checkpoint(propagated, passed_on=F.sum("score"))
            scores = propagated.union(
                seeds.select("vertex", col("score") * (1 - (metrics["passed_on"] or 0)))
            )
    totals = (
        scores.groupBy("vertex").agg(F.sum("score").alias("score")).filter("score > 0")
    )
    return graph.with_doi(totals).select(
        "doi", col("doi").startswith(seed_prefix).alias("is_seed"), "score"
    )


def _propagate_normalized_scores(
    flow: IterationState, source: str, source_sum: float, target: str
) -> float:
    """Normalize the ``source`` scores, sum them along the edges into ``target``, and return the ``target`` total."""
    return flow.step(
        lambda state: state[source] / source_sum,
        lambda state, messages: {target: messages},
        backwards=target == "hub",
        total=target,
    )


def hubs_and_authorities(graph: DoiGraph, iterations: int = 20) -> DataFrame:
    """Return HITS ``hub`` and ``authority`` scores per non-isolated ``doi`` (Kleinberg, 1999). Each sums to 1."""

    def normalize_scores(state: State) -> State:
        return {
            "hub": state["hub"] / hub_sum,
            "authority": state["authority"] / authority_sum,
        }

    with blocks_along(graph.edges, graph.n_edges) as blocks:
        flow, hub_sum = (
            blocks.flow(lambda state: {"hub": np.ones(len(state["vertex"]))}),
            1.0,
        )
        for _ in range(max(iterations, 1)):
            authority_sum = _propagate_normalized_scores(
                flow, "hub", hub_sum, "authority"
            )
            hub_sum = _propagate_normalized_scores(
                flow, "authority", authority_sum, "hub"
            )
        return graph.with_doi(
            blocks.store("hub DOUBLE, authority DOUBLE", normalize_scores, flow)
        )
