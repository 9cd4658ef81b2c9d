"""Graph embeddings for DOIs: works that are close in the citation graph get similar vectors.

Each embedding is a random projection of a work's multi-hop neighbourhood (Chen, Sultan, Tian, Chen and
Skiena, 2019). The algorithm needs one shuffle per step, keeps no model in memory, and is deterministic.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    expr,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from doiweave.graph.blocks import (
    BlockPartitionedGraph,
    IterationState,
    State,
    blocks_along,
)
from doiweave.graph.model import DoiGraph, symmetrize_edges

# Dimensions are independent, so process them in batches to bound task memory and disk usage.
_DIMENSIONS_PER_PASS = 16


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors, which equals cosine similarity for unit-length embeddings."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _init_random_vectors(n_axes: int, state: State, degree: np.ndarray) -> State:
    signs = 1 - 2 * (state["signs"] >> np.arange(n_axes)[:, None] & 1)
    return {"degree": degree, "vectors": (signs / np.sqrt(degree)).astype(np.float32)}


def _average_neighbour_vectors(state: State, sums: np.ndarray) -> State:
    return {"vectors": (sums / state["degree"]).astype(np.float32)}


def _smooth_vectors(
    blocks: BlockPartitionedGraph, vertices: DataFrame, dim_cols: list[str], steps: int
) -> IterationState:
    signs_expr = " + ".join(
        f"IF(xxhash64('{name}', doi) < 0, {1 << bit}, 0)"
        for bit, name in enumerate(dim_cols)
    )
    iteration = blocks.flow(
        given=vertices.selectExpr("vertex", f"{signs_expr} AS signs")
    )
    iteration.count_edges(partial(_init_random_vectors, len(dim_cols)))
    for _ in range(steps):
        iteration.step(
            lambda state: state["vectors"].astype(np.float64),
            _average_neighbour_vectors,
        )
    return iteration


def compute_embeddings(
    graph: DoiGraph, dimensions: int = 32, steps: int = 6
) -> DataFrame:
    """Return ``doi``, ``n_neighbours`` and a unit-length ``embedding`` for each work.

    Each step normalizes by the square roots of both endpoint degrees to down-weight highly cited works. An isolated
    work gets a vector unrelated to any other.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]

    def to_columns(*states: State) -> State:
        return {
            "degree": states[0]["degree"],
            **dict(zip(dim_cols, (x for state in states for x in state["vectors"]))),
        }

    edges = symmetrize_edges(graph.edges).union(
        graph.vertices.select("vertex", "vertex")
    )
    with blocks_along(edges, 2 * graph.n_edges + graph.vertices.count()) as blocks:
        dim_batches = (
            dim_cols[start : start + _DIMENSIONS_PER_PASS]
            for start in range(0, dimensions, _DIMENSIONS_PER_PASS)
        )
        batch_states = [
            _smooth_vectors(blocks, graph.vertices, batch, steps)
            for batch in dim_batches
        ]
        smoothed = blocks.store(
            ", ".join(["degree BIGINT", *(f"{name} FLOAT" for name in dim_cols)]),
            to_columns,
            *batch_states,
        )
    vectors = smoothed.select("vertex", "degree", array(*dim_cols).alias("raw"))
    with_norm = vectors.withColumn("length", sqrt(dot(col("raw"), col("raw"))))
    normalized = transform("raw", lambda x: (x / col("length")).cast("float"))
    embedding = (
        when(col("length") > 0, normalized).otherwise(col("raw")).alias("embedding")
    )
    return graph.with_doi(
        with_norm.select("vertex", expr("degree - 1 AS n_neighbours"), embedding)
    )


def find_nearest_works(embeddings: DataFrame, doi: str, top: int = 10) -> DataFrame:
    """Return the ``top`` nearest neighbours of a DOI with their ``similarity``, or no rows if the DOI is unknown."""
    query_row = embeddings.filter(col("doi") == doi).select("embedding").first()
    query_vector = lit(query_row and query_row.embedding).cast("array<float>")
    candidates = embeddings.filter(col("doi") != doi).select(
        "doi", dot(col("embedding"), query_vector).alias("similarity")
    )
    return candidates.na.drop().orderBy(desc("similarity"), "doi").limit(top)
