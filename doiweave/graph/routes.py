"""Iterative message passing over cached, pre-partitioned edges, with one shuffle of the vertex state per step."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, xxhash64

from doiweave.operators.joins import HotKeys
from doiweave.scratch import checkpoint
from doiweave.session import with_isolated_session, overriding

# The minimum justifies a task's scheduling overhead; the maximum keeps partitions at a manageable size.
_MIN_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 4_000_000

_ITERATION_SETTINGS = {
    # The partitioning below fixes the plan, so replanning after each of hundreds of stages would only add overhead.
    "spark.sql.adaptive.enabled": "false",
    # Lets all steps share one generated class, which is compiled once.
    "spark.sql.codegen.useIdInClassName": "false",
    # There are no filters to infer, and constraint propagation gets slower with every step added to a plan.
    "spark.sql.constraintPropagation.enabled": "false",
}


@dataclass(frozen=True)
class PartitionedEdges:
    """Cached edges partitioned by source. High-degree sources are salted across several partitions."""

    _edges: DataFrame
    _hot: HotKeys

    def deliver(self, state: DataFrame) -> DataFrame:
        """Join each edge to its source's row in ``state``, which is keyed by ``vertex``.

        If the state has an ``active`` column, inactive vertices send messages only along their self-loops.
        """
        src_state = self._hot.replicate(state.withColumnRenamed("vertex", "src"))
        messages = self._edges.join(
            src_state.hint("shuffle_hash"), ["src", *self._hot.salts]
        )
        return (
            messages.filter("active OR src = dst")
            if "active" in state.columns
            else messages
        )

    def advance(
        self, state: DataFrame, step: Callable[[DataFrame], DataFrame], n_steps: int
    ) -> DataFrame:
        """Run ``n_steps`` rounds of message passing, using ``step`` to aggregate messages into the next state."""
        for _ in range(n_steps):
            state = step(self.deliver(state))
        return state

    def settle(
        self,
        state: DataFrame,
        step: Callable[[DataFrame], DataFrame],
        steps_per_checkpoint: int,
    ) -> DataFrame:
        """Iterate until no vertex in the state is ``active``."""
        while True:
            next_state = self.advance(state, step, steps_per_checkpoint)
            state, metrics = checkpoint(next_state, n_active=count_if("active"))
            if not metrics["n_active"]:
                return state


def get_num_partitions(spark: SparkSession, n_edges: int) -> int:
    """Return the number of partitions for each step of an iteration over ``n_edges`` edges."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_edges / _MIN_EDGES_PER_TASK)
    )
    return max(2, useful_parallelism, math.ceil(n_edges / _MAX_EDGES_PER_TASK))


@contextmanager
def routes_along(
    edges: DataFrame,
    n_edges: int,
    *,
    loops_at: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> Iterator[PartitionedEdges]:
    """Partition and cache ``edges`` for an iteration, size its shuffles to match, and unpersist them on exit.

    Each ``vertex`` in ``loops_at`` also gets a self-loop, which carries its own state from step to step.
    The edges should derive from materialized tables, so that partitions lost with an executor can be recomputed.
    Any result used outside the ``with`` block must be checkpointed. The steps run in an isolated copy of the session,
    so other queries keep their settings.
    """
    n_partitions = get_num_partitions(edges.sparkSession, n_edges)
    hot_keys = HotKeys.of(
        edges if keys_like is None else keys_like, ["src"], partitions=n_partitions
    )
    if loops_at is not None:
        edges = edges.unionByName(
            loops_at.selectExpr("vertex AS src", "vertex AS dst"),
            allowMissingColumns=True,
        )
    edges = with_isolated_session(edges)
    with overriding(
        edges.sparkSession,
        {**_ITERATION_SETTINGS, "spark.sql.shuffle.partitions": str(n_partitions)},
    ):
        cached_edges = (
            hot_keys.scatter(edges, xxhash64("dst"))
            .repartition(n_partitions, "src", *hot_keys.salts)
            .persist()
        )
        try:
            yield PartitionedEdges(cached_edges, hot_keys)
        finally:
            cached_edges.unpersist()


def aggregate_messages(messages: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate messages into one row per destination ``vertex`` using SQL aggregate expressions."""
    return messages.groupBy(expr("dst AS vertex")).agg(*map(expr, agg_exprs))
