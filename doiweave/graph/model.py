"""The citation graph with integer vertex ids, and helpers for edge tables with the columns ``src`` and ``dst``."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit

from doiweave.operators.joins import HotKeys, fits_broadcast, lookup_join, sample_keys
from doiweave.operators.ordered_groups import add_global_row_number
from doiweave.operators.resolve import Corpus, join_on_both_endpoints, join_on_endpoint
from doiweave.scratch import materialize, materialize_with_count


def _assign_vertex_ids(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Return the ``doi`` and ``br_id`` mappings to ``vertex``. In the latter, ``is_shared`` flags duplicate DOIs."""
    dois = corpus.resource_dois.groupBy("doi").agg(expr("count(*) > 1 AS is_shared"))
    vertices = add_global_row_number(dois, ["doi"], "vertex", first=0)
    resource_vertices = materialize(
        lookup_join(corpus.resource_dois, vertices, "doi").drop("doi"),
        "resource-vertices",
    )
    return vertices.drop("is_shared"), resource_vertices


def _join_citation_vertices(
    citations: DataFrame, resource_vertices: DataFrame, *extra_cols: str
) -> DataFrame:
    endpoints = citations.select("citing_br_id", "cited_br_id", *extra_cols)
    links = join_on_both_endpoints(endpoints, resource_vertices.drop("is_shared"))
    return links.selectExpr("citing_vertex AS src", "cited_vertex AS dst", *extra_cols)


def build_indexed_links(
    corpus: Corpus, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``vertex`` of each ``doi``, and ``src``, ``dst`` and ``extra_cols`` of each DOI-to-DOI citation.

    Vertex ids are assigned before the citations are joined, to avoid shuffling DOI strings for every citation.
    """
    vertices, resource_vertices = _assign_vertex_ids(corpus)
    return vertices, _join_citation_vertices(
        corpus.citations, resource_vertices, *extra_cols
    )


def _materialize_distinct_edges(
    citations: DataFrame, resource_vertices: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize the deduplicated edges and return them with their count.

    The shuffle that joins the cited endpoint also co-locates duplicate links and clusters rows by cited work, which
    compresses well. Only links to a shared DOI or a salted resource need an extra shuffle to deduplicate.
    """
    if fits_broadcast(resource_vertices):
        return materialize_with_count(
            _join_citation_vertices(citations, resource_vertices)
            .filter("src != dst")
            .distinct(),
            "edges",
        )
    sample_keys(citations, ["citing_br_id"], ["cited_br_id"])
    hot_keys = HotKeys.of(citations, ["cited_br_id"])
    join_keys = ["cited_br_id", *hot_keys.salts]
    citing = join_on_endpoint(citations, resource_vertices.drop("is_shared"), "citing")
    salted = hot_keys.scatter(citing.selectExpr("citing_vertex AS src", "cited_br_id"))
    is_duplicate = col("src").eqNullSafe(
        lag("src").over(Window.partitionBy(*join_keys).orderBy("src"))
    )
    cited = hot_keys.replicate(
        resource_vertices.selectExpr(
            "br_id AS cited_br_id", "vertex AS dst", "is_shared"
        )
    )
    links = (
        salted.withColumn("is_repeat", is_duplicate)
        .filter("NOT is_repeat")
        .join(cited, join_keys)
        .filter("src != dst")
    )
    needs_dedup = col("is_shared") | (
        hot_keys.is_hot if hot_keys.pieces else lit(False)
    )
    flagged = links.select("src", "dst", needs_dedup.alias("may_repeat"))
    materialized, n_unique = materialize_with_count(
        flagged, "links", ~col("may_repeat")
    )
    deduped, n_deduped = materialize_with_count(
        materialized.filter("may_repeat").select("src", "dst").distinct(), "edges"
    )
    return (
        materialized.filter("NOT may_repeat").select("src", "dst").union(deduped),
        n_unique + n_deduped,
    )


@dataclass(frozen=True)
class DoiGraph:
    """``vertices`` (``doi``, ``vertex``) and distinct ``edges`` (citing ``src``, cited ``dst``) without self-loops.

    Vertex ids are assigned from 0 in DOI order, so the smallest id corresponds to the smallest DOI.
    """

    vertices: DataFrame
    edges: DataFrame
    n_edges: int

    @classmethod
    def of(cls, corpus: Corpus) -> "DoiGraph":
        vertices, resource_vertices = _assign_vertex_ids(corpus)
        return cls(
            vertices,
            *_materialize_distinct_edges(
                corpus.citations.select("citing_br_id", "cited_br_id"),
                resource_vertices,
            ),
        )

    def with_doi(self, vertex_attrs: DataFrame) -> DataFrame:
        """Replace ``vertex`` with a leading ``doi`` column in a table with one row per vertex."""
        return self.vertices.join(vertex_attrs, "vertex").drop("vertex")


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degree ``n_in`` and out-degree ``n_out`` of each non-isolated ``vertex``."""
    endpoints = edges.selectExpr(
        "stack(2, dst, true, src, false) AS (vertex, incoming)"
    )
    return endpoints.groupBy("vertex").agg(
        expr("count_if(incoming) AS n_in"), expr("count_if(NOT incoming) AS n_out")
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse. A reciprocal pair yields each direction twice."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent vertices, with the smaller id as ``src``."""
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def join_vertex_attributes(
    edges: DataFrame, vertex_attrs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join both endpoints of each edge to a table keyed by ``vertex``, prefixing its columns ``src_`` and ``dst_``."""
    if not fits_broadcast(vertex_attrs):
        sample_keys(edges, ["src"], ["dst"])
    joined = edges
    for endpoint in ("src", "dst"):
        lookup = vertex_attrs.toDF(
            *(
                endpoint if column == "vertex" else f"{endpoint}_{column}"
                for column in vertex_attrs.columns
            )
        )
        joined = lookup_join(joined, lookup, endpoint, how, keys_like=edges)
    return joined


def relabel(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Map each ``label`` through ``next_labels`` (``vertex`` to ``label``), leaving unmatched labels unchanged."""
    label_mapping = next_labels.select("vertex", "label").toDF("label", "next_label")
    joined = lookup_join(labels, label_mapping, "label", "left")
    return joined.withColumn("label", coalesce("next_label", "label")).select(
        *labels.columns
    )


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Map the first level's labels through all later levels, each of which relabels the previous one."""
    return reduce(
        lambda coarse, fine: materialize(relabel(fine, coarse), "labels"),
        reversed(levels),
    )


def label_groups_by_min_member(
    labels: DataFrame, member_col: str, group_col: str, size_col: str
) -> DataFrame:
    """Replace ``label`` with the group's smallest ``member_col`` (as ``group_col``) and its size (as ``size_col``)."""
    members = materialize(labels.select(member_col, "label"), "groups")
    groups = members.groupBy("label").agg(
        F.min(member_col).alias(group_col), count("*").alias(size_col)
    )
    return lookup_join(members, groups, "label").drop("label")
