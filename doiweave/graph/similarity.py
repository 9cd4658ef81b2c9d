"""Similarity metrics based on the references and citing works that two works share."""

from pyspark.sql import DataFrame

from doiweave.graph.model import (
    DoiGraph,
    join_vertex_attributes,
    reverse_edges,
    vertex_degrees,
)
from doiweave.graph.routes import aggregate_messages
from doiweave.operators.joins import many_to_many_join, lookup_join
from doiweave.operators.overlap import overlapping_sets
from doiweave.scratch import materialize


def _downcast_vertex_ids(graph: DoiGraph, edges: DataFrame) -> DataFrame:
    """Cast vertex ids to 32 bits when they fit, which greatly reduces the shuffle size of adjacency lists."""
    return (
        edges.selectExpr("int(src) AS src", "int(dst) AS dst")
        if graph.vertices.count() <= 1 << 31
        else edges
    )


def _to_doi_pairs(
    graph: DoiGraph, pairs: DataFrame, score_expr: str, score_col: str
) -> DataFrame:
    scored = pairs.selectExpr(
        "bigint(owner_a) AS src",
        "bigint(owner_b) AS dst",
        "n_shared",
        f"{score_expr} AS {score_col}",
    )
    with_dois = join_vertex_attributes(materialize(scored, "pairs"), graph.vertices)
    return with_dois.selectExpr(
        "src_doi AS doi_a", "dst_doi AS doi_b", "n_shared", score_col
    )


def co_citation_pairs(graph: DoiGraph, min_shared: int) -> DataFrame:
    """Return pairs co-cited by at least ``min_shared`` works, with the cosine ``similarity`` of their citer sets."""
    pairs = overlapping_sets(
        _downcast_vertex_ids(graph, reverse_edges(graph.edges)), min_shared
    )
    return _to_doi_pairs(
        graph, pairs, "n_shared / sqrt(double(size_a) * size_b)", "similarity"
    )


def bibliographic_coupling(
    graph: DoiGraph, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return pairs of works with at least ``min_shared`` shared references and ``min_jaccard`` Jaccard similarity."""
    pairs = overlapping_sets(
        _downcast_vertex_ids(graph, graph.edges), min_shared, min_jaccard
    )
    return _to_doi_pairs(graph, pairs, "jaccard", "jaccard")


def _edges_with_shared_reference(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return the edges whose endpoints share at least one reference.

    For each edge, expand the shorter of the two reference lists and probe the longer one. The cost is the sum of the
    shorter lengths, O(E**1.5) in the worst case regardless of degree skew (Chiba and Nishizeki, 1985).
    """
    with_degrees = join_vertex_attributes(
        edges, degrees.filter("n_out > 0").select("vertex", "n_out")
    )
    oriented = with_degrees.selectExpr(
        "src_n_out <= dst_n_out AS forward",
        "IF(forward, src, dst) AS shorter",
        "IF(forward, dst, src) AS longer",
    )
    candidates = many_to_many_join(
        materialize(oriented, "oriented-edges"),
        edges.toDF("shorter", "source"),
        "shorter",
    )
    matches = lookup_join(
        candidates, edges.toDF("longer", "source"), ["longer", "source"], "left_semi"
    )
    return matches.selectExpr(
        "IF(forward, shorter, longer) AS src", "IF(forward, longer, shorter) AS dst"
    ).distinct()


def disruption_index(graph: DoiGraph) -> DataFrame:
    """Compute the disruption index of each work that has both references and citations.

    The index ranges from -1 (every citing work also cites one of its references) to 1 (none does).
    """
    degrees = materialize(vertex_degrees(graph.edges), "degrees")
    consolidating = aggregate_messages(
        _edges_with_shared_reference(graph.edges, degrees),
        "count(*) AS n_consolidating",
    )
    counts = (
        degrees.filter("n_in > 0 AND n_out > 0")
        .join(consolidating, "vertex", "left")
        .na.fill(0)
    )
    return graph.with_doi(counts).selectExpr(
        "doi",
        "n_in AS n_citers",
        "n_consolidating",
        "(n_in - 2 * n_consolidating) / n_in AS disruption",
    )
