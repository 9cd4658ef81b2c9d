"""Connected components by randomised contraction.

In each pass, every task computes the components of its own partition, like a partial aggregation. One shuffle then
groups the labels that different tasks assigned to a vertex, and conflicting labels become the edges of the next
pass. A hub emits one row per task, regardless of its degree. Labels are chosen in a random order, so each pass
shrinks the graph by at least a constant factor, regardless of its diameter.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag

from doiweave.functions.doi import fold_doi
from doiweave.graph.model import DoiGraph, compose_labels, label_groups_by_min_member
from doiweave.operators.joins import lookup_join
from doiweave.operators.resolve import Corpus
from doiweave.scratch import materialize, materialize_with_count

# Target partition size for each pass. The more edges a task sees, the more vertices it can merge locally.
EDGES_PER_TASK = 100_000

_MAX_EDGES_IN_MEMORY = 1_000_000


def find_component_roots(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex in the connected component of each vertex ``0 .. n_vertices - 1``."""
    parent = np.arange(n_vertices)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _label_edge_chunk(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    order = np.argsort(ranks)
    src, dst = np.argsort(order)[endpoints.indices].reshape(2, -1)
    vertices = endpoints.dictionary.take(order)
    return pa.record_batch(
        {
            "vertex": vertices,
            "label": vertices.take(find_component_roots(len(order), src, dst)),
        }
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _label_edge_chunk(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _label_edge_chunk(pa.Table.from_batches(buffer))


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each distinct task-local ``label`` of a ``vertex`` and its ``previous`` label (null for the first)."""
    id_type = edges.schema["src"].dataType.simpleString()
    ranked = edges.selectExpr(
        "src",
        "dst",
        f"xxhash64({seed}, src) AS src_rank",
        f"xxhash64({seed}, dst) AS dst_rank",
    )
    labels = ranked.mapInArrow(_label_partition, f"vertex {id_type}, label {id_type}")
    lagged = labels.withColumn(
        "previous", lag("label").over(Window.partitionBy("vertex").orderBy("label"))
    )
    return lagged.filter("previous IS DISTINCT FROM label")


def component_labels(
    edges: DataFrame, n_edges: int, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``vertex`` of the materialized ``edges`` with a ``label`` that uniquely identifies its component."""
    levels = []
    for seed in itertools.count():
        contracted = _contract_edges(
            edges.coalesce(math.ceil(n_edges / edges_per_task) or 1), seed
        )
        level, n_edges = materialize_with_count(
            contracted, "contraction", where=isnotnull("previous")
        )
        levels.append(level.filter("previous IS NULL").drop("previous"))
        if not n_edges:
            return compose_labels(levels)
        edges = level.filter("previous IS NOT NULL").selectExpr(
            "previous AS src", "label AS dst"
        )


def connected_components(
    vertices: DataFrame, edges: DataFrame, n_edges: int
) -> DataFrame:
    """Add a component ``label`` to all ``vertices``, including isolated ones. Edge direction is ignored."""
    labelled = vertices.join(component_labels(edges, n_edges), "vertex", "left")
    return labelled.withColumn("label", coalesce("label", "vertex"))


def citation_components(graph: DoiGraph) -> DataFrame:
    """Return every ``doi`` with its ``component`` (the smallest member DOI) and ``component_size``."""
    labels = connected_components(graph.vertices, graph.edges, graph.n_edges)
    return label_groups_by_min_member(labels, "doi", "component", "component_size")


def same_work_clusters(corpus: Corpus) -> DataFrame:
    """Cluster resources transitively by shared DOI; return every ``br_id`` with ``cluster_id`` and ``cluster_size``.

    All DOIs of a resource are compared, ignoring case and surrounding whitespace. Resources that share a DOI are
    each linked to the one with the smallest ``br_id``, so connecting them takes only one edge per resource.
    """
    normalized_dois = corpus.resolving_links().select(
        "br_id", fold_doi("doi").alias("doi")
    )
    resource_dois = materialize(normalized_dois.filter(col("doi") != ""), "held-dois")
    representatives = resource_dois.groupBy("doi").agg(F.min("br_id").alias("dst"))
    edges = (
        lookup_join(resource_dois, representatives, "doi")
        .selectExpr("br_id AS src", "dst")
        .filter("src != dst")
    )
    resources = (
        corpus.id_links.select("br_id").distinct().withColumn("vertex", col("br_id"))
    )
    labels = connected_components(resources, *materialize_with_count(edges, "ties"))
    return label_groups_by_min_member(labels, "br_id", "cluster_id", "cluster_size")
