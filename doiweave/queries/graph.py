"""Queries that export the DOI citation graph and run graph algorithms on it."""

from pyspark.sql import DataFrame, SparkSession

from doiweave.graph import communities, components, cores, cycles, paths, ranking
from doiweave.plans import publishing
from doiweave.queries import inputs
from doiweave.queries.inputs import WITH_STORED_CORPUS
from doiweave.scratch import new_scratch_path
from doiweave.sources.corpus import read_corpus

EXPORT_CITATION_GRAPH_SQL = f"""{WITH_STORED_CORPUS}
, vertices AS (
    SELECT row_number() OVER (ORDER BY doi) - 1 AS vertex_id, doi FROM works WHERE n_citations + n_references > 0)
SELECT vertex_id, doi,
       coalesce((SELECT list(cited.vertex_id ORDER BY cited.vertex_id)
                 FROM edges JOIN vertices AS cited ON cited.doi = cited_doi WHERE citing_doi = citing.doi), []) AS cites
FROM vertices AS citing
"""


def export_citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vertex and edge tables with dense integer IDs for graph tools, and return them as adjacency lists."""
    tables = publishing.write_graph(
        read_corpus(spark, data_dir).edges(), new_scratch_path(spark, "output")
    )
    return publishing.build_adjacency_lists(*tables)


CITED_BY_INDEX_SQL = f"""{WITH_STORED_CORPUS}
SELECT cited_doi, page_no, list(citing_doi ORDER BY citing_doi) AS citing_dois, n_citers
FROM (SELECT *, ((row_number() OVER (PARTITION BY cited_doi ORDER BY citing_doi) - 1) // 1000 + 1)::INT AS page_no,
             count(*) OVER (PARTITION BY cited_doi) AS n_citers
      FROM edges)
GROUP BY ALL
"""


def cited_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index of citing DOIs per cited DOI, in pages of 1,000 so that highly cited works can be served."""
    return publishing.write_cited_by_index(
        read_corpus(spark, data_dir).edges(), new_scratch_path(spark, "output")
    )


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank works by PageRank, with each score within 0.1% of its exact value."""
    return ranking.pagerank(inputs.load_doi_graph(spark, data_dir))


def personalized_citation_rank(
    spark: SparkSession, data_dir: str, seed_prefix: str = "10.990010/"
) -> DataFrame:
    """Rank the works that one registrant cites, directly or transitively, by personalized PageRank."""
    return ranking.personalized_pagerank(
        inputs.load_doi_graph(spark, data_dir), seed_prefix
    )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each work."""
    return ranking.hubs_and_authorities(inputs.load_doi_graph(spark, data_dir))


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the citation graph, which reveal isolated groups of works."""
    return components.citation_components(inputs.load_doi_graph(spark, data_dir))


def same_work_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate resource records that are linked, directly or transitively, by shared DOIs."""
    return components.same_work_clusters(read_corpus(spark, data_dir))


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of works that form citation cycles (strongly connected components)."""
    return cycles.citation_cycles(inputs.load_doi_graph(spark, data_dir))


def citation_generations(
    spark: SparkSession, data_dir: str, origin_doi: str | None = None
) -> DataFrame:
    """Find all works that directly or transitively cite ``origin_doi``, which defaults to the most cited work."""
    return paths.citation_generations(
        inputs.load_doi_graph(spark, data_dir), origin_doi
    )


def approx_citation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many works can reach each work within three citation hops."""
    return paths.citation_reach(inputs.load_doi_graph(spark, data_dir), steps=3)


def main_path_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each citation edge by the number of citation paths through it, for main path analysis."""
    return paths.main_path_weights(inputs.load_doi_graph(spark, data_dir))


def citation_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each work in the citation graph."""
    return cores.core_numbers(inputs.load_doi_graph(spark, data_dir))


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of works that mostly cite each other."""
    return communities.detect_communities(inputs.load_doi_graph(spark, data_dir))
