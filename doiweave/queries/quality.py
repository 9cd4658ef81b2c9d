"""Data quality reports and cleanup queries for the corpus."""

from pyspark.sql import DataFrame, SparkSession

from doiweave.operators import quality, title_matching
from doiweave.plans.publishing import write_canonical_links
from doiweave.queries import inputs
from doiweave.queries.extraction import scan_id_nodes
from doiweave.queries.inputs import WITH_RELEASE, WITH_STORED_CORPUS
from doiweave.scratch import new_scratch_path
from doiweave.sources.corpus import load_datasets, read_corpus


def _load_release_nodes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    datasets = load_datasets(
        inputs.read_id_files(spark, data_dir), inputs.read_br_files(spark, data_dir)
    )
    return [dataset.nodes for dataset in datasets]


ID_DOI_HISTORY_SQL = f"""{WITH_STORED_CORPUS}
SELECT id, (row_number() OVER in_order)::INT AS period_no, doi, ord AS from_line, lead(ord) OVER in_order AS to_line,
       recorded_at AS since
FROM (SELECT * FROM id_dois QUALIFY doi IS DISTINCT FROM lag(doi) OVER (PARTITION BY id ORDER BY ord))
WINDOW in_order AS (PARTITION BY id ORDER BY ord)
"""


def id_doi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the identifier log into validity periods showing when each DOI was assigned, corrected or withdrawn."""
    return quality.build_doi_periods(read_corpus(spark, data_dir).id_dois)


_WITH_SPELLINGS = f"""{WITH_STORED_CORPUS}
, spellings AS (
    SELECT doi, regexp_replace(translate(regexp_replace(doi, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
                                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               '^(doi:|https?://[^/]*/)', '') AS canonical
    FROM works)
"""

CANONICAL_DOI_CITATION_LINKS_SQL = rf"""{_WITH_SPELLINGS}
, valid AS (SELECT * FROM spellings WHERE regexp_full_match(canonical, '10\.[0-9]{{4,9}}/[^[:space:]]+'))
SELECT a.canonical AS citing_doi, b.canonical AS cited_doi, count(*) AS n_links
FROM links JOIN valid AS a ON a.doi = links.citing_doi JOIN valid AS b ON b.doi = links.cited_doi
WHERE a.canonical <> b.canonical GROUP BY ALL
"""


def canonical_doi_citation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deduplicated citation table with normalised DOIs, excluding invalid DOIs and self-citations."""
    return write_canonical_links(
        read_corpus(spark, data_dir), new_scratch_path(spark, "output")
    )


DOI_SPELLING_VARIANTS_SQL = f"""{_WITH_SPELLINGS}
SELECT canonical AS canonical_doi, doi, count(DISTINCT br_id) AS n_resources, count(cited_br_id) AS n_links,
       count(*) OVER (PARTITION BY canonical) AS n_spellings
FROM spellings JOIN br_doi USING (doi) LEFT JOIN citations ON cited_br_id = br_id
GROUP BY canonical, doi QUALIFY n_spellings > 1
"""


def doi_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DOIs with multiple spelling variants, with resource and citation counts for each variant."""
    return quality.find_spelling_variants(read_corpus(spark, data_dir))


_WITH_STATUSES = f"""{WITH_STORED_CORPUS}
, statuses AS (
    SELECT resource, CASE WHEN resource IN (SELECT br_id FROM br_doi) THEN 'resolved'
                          WHEN resource = '' THEN 'blank'
                          WHEN resource NOT IN (SELECT br_id FROM id_links) THEN 'no_identifier'
                          WHEN resource IN (SELECT br_id FROM id_links JOIN id_doi ON id = id_id) THEN 'withdrawn'
                          ELSE 'no_doi' END AS status
    FROM (SELECT citing_br_id AS resource FROM citations UNION SELECT cited_br_id FROM citations))
, judged AS (
    SELECT citing_br_id, cited_br_id, a.status AS citing_status, b.status AS cited_status
    FROM citations JOIN statuses AS a ON a.resource = citing_br_id JOIN statuses AS b ON b.resource = cited_br_id)
"""

RESOLUTION_COVERAGE_SQL = f"""{_WITH_STATUSES}
SELECT citing_status, cited_status, count(*) AS n_links, n_links / (SELECT count(*) FROM citations) AS share
FROM judged GROUP BY citing_status, cited_status
"""


def resolution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citation links by the DOI resolution status of their citing and cited resources."""
    return quality.resolution_coverage(read_corpus(spark, data_dir))


UNRESOLVED_CITED_RESOURCES_SQL = f"""{_WITH_STATUSES}
SELECT cited_br_id, cited_status AS reason, count(*) AS n_links, count(DISTINCT citing_br_id) AS n_citers,
       count(*) FILTER (citing_status = 'resolved') AS n_recoverable
FROM judged WHERE cited_status <> 'resolved' AND cited_br_id <> '' GROUP BY ALL
"""


def unresolved_cited_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cited resources without a DOI, with the reason and the number of links that a fix would recover."""
    return quality.unresolved_cited_resources(read_corpus(spark, data_dir))


CONFLICTING_BR_DOIS_SQL = f"""{WITH_STORED_CORPUS}
SELECT br_id, br_doi.doi AS chosen_doi, list_sort(list(DISTINCT resolving.doi)) AS other_dois,
       count(DISTINCT resolving.doi) + 1 AS n_dois
FROM br_doi JOIN resolving USING (br_id) WHERE resolving.doi <> br_doi.doi GROUP BY ALL
"""


def conflicting_br_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources whose identifiers resolve to multiple DOIs, and report which DOI was selected."""
    return quality.find_conflicting_dois(read_corpus(spark, data_dir))


SHARED_DOIS_SQL = f"""{WITH_STORED_CORPUS}
SELECT doi, count(*) AS n_resources, list(br_id ORDER BY br_id) AS br_ids, count(DISTINCT id_id) AS n_identifiers
FROM br_doi GROUP BY doi HAVING n_resources > 1
"""


def shared_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DOIs shared by multiple resources, whose citations are therefore merged."""
    return quality.shared_dois(read_corpus(spark, data_dir))


RECOVER_DOIS_BY_TITLE_SQL = rf"""{WITH_STORED_CORPUS}
, titles AS (
    SELECT DISTINCT citing_br_id AS br_id, doi,
           trim(regexp_replace(lower(citing_title), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g')) AS title
    FROM citations LEFT JOIN br_doi ON br_id = citing_br_id)
SELECT lacking.br_id, min(holder.doi) AS proposed_doi, count(DISTINCT holder.br_id) AS n_matches
FROM titles AS lacking JOIN titles AS holder USING (title)
WHERE title <> '' AND lacking.doi IS NULL AND holder.doi IS NOT NULL
GROUP BY lacking.br_id HAVING count(DISTINCT holder.doi) = 1
"""


def recover_dois_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose DOIs for unresolved citing resources by matching them to resolved resources on normalised title."""
    return title_matching.recover_dois_by_title(read_corpus(spark, data_dir))


IDENTIFIER_TYPE_PROFILE_SQL = f"""{WITH_RELEASE}
SELECT coalesce(type, '') AS id_type, count(*) AS n_nodes, count(DISTINCT iri) AS n_iris,
       count(DISTINCT nullif(id, '')) AS n_values, count(*) FILTER (coalesce(id, '') = '') AS n_blank,
       count(DISTINCT file_path) AS n_files
FROM id_nodes GROUP BY id_type
"""


def identifier_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a release's identifier records by type, to show what the DOI filter keeps and drops."""
    return quality.identifier_type_profile(scan_id_nodes(spark, data_dir))


IDENTIFIER_CROSSWALK_SQL = f"""{WITH_RELEASE}
SELECT DISTINCT type AS id_type, id AS id_value, doi
FROM id_nodes JOIN release_id_links AS listed ON listed.id_id = iri JOIN release_br_doi USING (br_id)
WHERE id <> '' AND type NOT IN ('', 'doi')
"""


def identifier_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map non-DOI identifiers, such as index IDs and URLs, to DOIs through the resources that list both."""
    return quality.identifier_crosswalk(*_load_release_nodes(spark, data_dir))


DANGLING_REFERENCES_SQL = f"""{WITH_RELEASE}
SELECT problem, iri, count(*) AS n_mentions, min(file_path) AS first_file
FROM (SELECT 'undeclared_resource' AS problem, target AS iri, file_path FROM br_links
      WHERE field = 'citation' AND target NOT IN (SELECT br_id FROM br_fields WHERE br_id IS NOT NULL)
      UNION ALL
      SELECT 'undeclared_identifier', target, file_path FROM br_links
      WHERE field = 'identifier' AND target NOT IN (SELECT iri FROM id_nodes WHERE iri IS NOT NULL)
      UNION ALL
      SELECT 'unused_identifier', iri, file_path FROM id_nodes WHERE iri NOT IN (SELECT id_id FROM release_id_links))
WHERE iri <> '' GROUP BY problem, iri
"""


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a release's referential integrity by finding links to undeclared records and unused identifiers."""
    return quality.dangling_references(*_load_release_nodes(spark, data_dir))
