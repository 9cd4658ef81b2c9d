"""Citation metrics, work similarity and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from doiweave.graph import similarity
from doiweave.operators import metrics, sketches
from doiweave.queries import inputs
from doiweave.queries.inputs import WITH_STORED_CORPUS
from doiweave.sources.corpus import read_corpus

CITATION_COUNTS_SQL = f"""{WITH_STORED_CORPUS}
SELECT doi, n_citations, n_references, count(cited_doi) AS n_raw_citations,
       count(*) FILTER (citing_doi = doi) AS n_self_citations
FROM works LEFT JOIN links ON cited_doi = doi GROUP BY ALL
"""


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming citations and outgoing references for each DOI."""
    return metrics.citation_counts(read_corpus(spark, data_dir))


TOP_CITED_PER_REGISTRANT_SQL = f"""{WITH_STORED_CORPUS}
SELECT registrant, (row_number() OVER (PARTITION BY registrant ORDER BY n_citations DESC, doi))::INT AS rank,
       doi, n_citations,
       coalesce((SELECT min(citing_title) FROM citations JOIN br_doi ON br_id = citing_br_id
                 WHERE br_doi.doi = works.doi AND citing_title <> ''), '') AS title
FROM works WHERE n_citations > 0 QUALIFY rank <= 10
"""


def top_cited_per_registrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most cited works for each DOI registrant."""
    return metrics.top_cited_per_registrant(read_corpus(spark, data_dir), top=10)


CITATION_PERCENTILES_SQL = f"""{WITH_STORED_CORPUS}
SELECT doi, registrant, n_citations, rank() OVER (ORDER BY n_citations DESC) AS overall_rank,
       (rank() OVER (ORDER BY n_citations) - 1) / count(*) OVER () AS overall_percentile,
       (rank() OVER (PARTITION BY registrant ORDER BY n_citations) - 1)
           / count(*) OVER (PARTITION BY registrant) AS registrant_percentile
FROM works
"""


def citation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work's overall citation rank and its percentiles within the corpus and its registrant."""
    return metrics.citation_percentiles(metrics.works(read_corpus(spark, data_dir)))


REGISTRANT_CITATION_FLOWS_SQL = f"""{WITH_STORED_CORPUS}
SELECT a.registrant AS citing_registrant, b.registrant AS cited_registrant, count(*) AS n_citations,
       count(DISTINCT citing_doi) AS n_citing_works, count(DISTINCT cited_doi) AS n_cited_works,
       count(*) / sum(count(*)) OVER (PARTITION BY a.registrant) AS share
FROM edges JOIN works AS a ON a.doi = citing_doi JOIN works AS b ON b.doi = cited_doi
GROUP BY a.registrant, b.registrant
"""


def registrant_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citations by citing and cited DOI registrant."""
    return metrics.compute_registrant_flows(read_corpus(spark, data_dir).edges())


REGISTRANT_IMPACT_SQL = f"""{WITH_STORED_CORPUS}
SELECT registrant, count(*) AS n_works, count(*) FILTER (n = 0) AS n_uncited, sum(n)::BIGINT AS n_citations,
       median(n)::DOUBLE AS median_citations, count(*) FILTER (n >= place) AS h_index
FROM (SELECT registrant, n_citations AS n, row_number() OVER (PARTITION BY registrant ORDER BY n DESC) AS place
      FROM works)
GROUP BY registrant
"""


def registrant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each DOI registrant's impact: totals, median citations and h-index."""
    return metrics.registrant_impact(metrics.works(read_corpus(spark, data_dir)))


CO_CITATION_PAIRS_SQL = f"""{WITH_STORED_CORPUS}
, sized AS (SELECT *, count(*) OVER (PARTITION BY cited_doi) AS size FROM edges)
SELECT a.cited_doi AS doi_a, b.cited_doi AS doi_b, count(*) AS n_shared, n_shared / sqrt(a.size * b.size) AS similarity
FROM sized AS a JOIN sized AS b USING (citing_doi) WHERE doi_a < doi_b
GROUP BY doi_a, doi_b, a.size, b.size HAVING n_shared >= 3
"""


def co_citation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of works that are co-cited by at least three works."""
    return similarity.co_citation_pairs(
        inputs.load_doi_graph(spark, data_dir), min_shared=3
    )


BIBLIOGRAPHIC_COUPLING_SQL = f"""{WITH_STORED_CORPUS}
, sized AS (SELECT *, count(*) OVER (PARTITION BY citing_doi) AS size FROM edges)
SELECT a.citing_doi AS doi_a, b.citing_doi AS doi_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard
FROM sized AS a JOIN sized AS b USING (cited_doi) WHERE doi_a < doi_b
GROUP BY doi_a, doi_b, a.size, b.size HAVING n_shared >= 3 AND jaccard >= 0.25
"""


def bibliographic_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of works with at least three shared references and a Jaccard similarity of at least 0.25."""
    return similarity.bibliographic_coupling(
        inputs.load_doi_graph(spark, data_dir), min_shared=3, min_jaccard=0.25
    )


MUTUAL_CITATIONS_SQL = f"""{WITH_STORED_CORPUS}
, pairs AS (SELECT citing_doi, cited_doi, count(*) AS n FROM links GROUP BY ALL)
SELECT x.citing_doi AS doi_a, x.cited_doi AS doi_b, x.n AS n_a_to_b, y.n AS n_b_to_a
FROM pairs AS x JOIN pairs AS y ON x.citing_doi = y.cited_doi AND x.cited_doi = y.citing_doi WHERE doi_a < doi_b
"""


def mutual_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of works that cite each other, which indicates companion papers or incorrect links."""
    return metrics.mutual_citations(read_corpus(spark, data_dir).doi_links())


CITATION_DISRUPTION_SQL = f"""{WITH_STORED_CORPUS}
, consolidating AS (
    SELECT DISTINCT citer.*
    FROM edges AS citer JOIN edges AS own ON own.citing_doi = citer.cited_doi
    SEMI JOIN edges AS other ON other.citing_doi = citer.citing_doi AND other.cited_doi = own.cited_doi)
SELECT doi, n_citations AS n_citers, count(citing_doi) AS n_consolidating,
       (n_citers - 2 * n_consolidating) / n_citers AS disruption
FROM works LEFT JOIN consolidating ON cited_doi = doi
WHERE n_citations > 0 AND n_references > 0 GROUP BY doi, n_citations
"""


def citation_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disruption index, which measures whether a work is cited instead of or alongside its references."""
    return similarity.disruption_index(inputs.load_doi_graph(spark, data_dir))


def approx_distinct_citers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct resources that cite each resource."""
    return sketches.estimate_distinct_citers(inputs.read_citation_rows(spark, data_dir))


def approx_most_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resources that receive at least 0.1% of all citation links (heavy hitters), with estimated counts."""
    return sketches.estimate_most_cited(
        inputs.read_citation_rows(spark, data_dir), min_share=0.001, max_error=0.0002
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of citation and reference counts, up to the 99.9th percentile."""
    permilles = (250, 500, 750, 900, 990, 999)
    return sketches.estimate_degree_quantiles(
        inputs.read_citation_rows(spark, data_dir), permilles, rank_error=0.0001
    )


def approx_corpus_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct citing works, cited works and citations in the corpus as of each month."""
    return sketches.estimate_corpus_growth(inputs.read_citation_rows(spark, data_dir))
