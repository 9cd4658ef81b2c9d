"""Extract the three link tables from JSON nodes and filter them. None of these transformations shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer, struct

from doiweave.functions.text import default_empty
from doiweave.sources.json_nodes import DOI_TYPE


def _input_order(element_pos: Column) -> Column:
    """Build the ``ord`` sort key from the file path, node position and array element position."""
    return struct("file_path", "node_pos", element_pos.alias("element_pos")).alias(
        "ord"
    )


def is_doi_node() -> Column:
    """Return whether an identifier node's type is exactly ``doi`` and its ``iri`` and ``id`` are non-null."""
    return (col("type") == DOI_TYPE) & col("iri").isNotNull() & col("id").isNotNull()


def filter_doi_nodes(id_nodes: DataFrame) -> DataFrame:
    return id_nodes.filter(is_doi_node())


def extract_id_dois(id_nodes: DataFrame) -> DataFrame:
    """Return ``id``, ``doi`` and ``ord`` per DOI node. The node's ``iri`` maps to ``id`` and its ``id`` to ``doi``."""
    return filter_doi_nodes(id_nodes).select(
        col("iri").alias("id"), col("id").alias("doi"), _input_order(lit(0))
    )


def _explode_field(br_nodes: DataFrame, field: str) -> DataFrame:
    # An inner explode would make Spark add a filter on the array size, evaluating each array twice.
    exploded = br_nodes.select(
        "*", posexplode_outer(field).alias("element_pos", "element")
    )
    return exploded.filter(col("element_pos").isNotNull())


def extract_identifier_links(br_nodes: DataFrame) -> DataFrame:
    """Return ``br_id``, ``id_id`` and ``ord`` for each identifier a resource lists, regardless of type."""
    return _explode_field(br_nodes, "identifiers").select(
        "br_id", col("element").alias("id_id"), _input_order(col("element_pos"))
    )


def extract_citation_links(br_nodes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``citing_br_id``, ``citing_title`` and ``cited_br_id`` per citation, plus any ``passthrough_cols``."""
    return _explode_field(br_nodes, "citations").select(
        col("br_id").alias("citing_br_id"),
        default_empty("title").alias("citing_title"),
        col("element").alias("cited_br_id"),
        *passthrough_cols,
    )


def filter_complete_citations(citations: DataFrame) -> DataFrame:
    """Keep citations whose citing and cited resource IDs are both non-empty."""
    return citations.filter((col("citing_br_id") != "") & (col("cited_br_id") != ""))


def drop_self_citations(citations: DataFrame) -> DataFrame:
    return filter_complete_citations(citations).filter("citing_br_id != cited_br_id")


def union_link_tables(
    citations: DataFrame, id_links: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Union both link tables into ``link_type``, ``br_id``, ``target_id`` and, for citations, ``citing_title``."""
    citation_rows = citations.selectExpr(
        *passthrough_cols,
        "'citation' AS link_type",
        "citing_br_id AS br_id",
        "cited_br_id AS target_id",
        "citing_title",
    )
    identifier_rows = id_links.selectExpr(
        *passthrough_cols, "'identifier' AS link_type", "br_id", "id_id AS target_id"
    )
    return citation_rows.unionByName(identifier_rows, allowMissingColumns=True)
