"""Queries that resolve citations to DOIs, step by step or end to end, and incrementally update stored tables."""

from pyspark.sql import DataFrame, SparkSession

from doiweave.operators import keyed, quality, resolve
from doiweave.operators.ordered_groups import paginate_values
from doiweave.plans import doi_links
from doiweave.plans.staged import StagedRun
from doiweave.plans.updates import CurrentDois, LiveCorpus
from doiweave.queries import inputs
from doiweave.queries.inputs import (
    RELEASE_CTES,
    WITH_RELEASE,
    WITH_STORED_CORPUS,
    build_resolution_ctes,
)
from doiweave.scratch import new_scratch_path
from doiweave.sources.corpus import load_release, read_corpus
from doiweave.sources.csv_tables import (
    DOI_CITATION_LINKS,
    EXTRACTED_TABLES,
    read_csv_table,
)

IDS_PER_PAGE = 100

_RELEASE_NAME = "json release"

DOI_CITATION_LINKS_SQL = (
    f"{WITH_RELEASE} SELECT citing_doi, citing_title, cited_doi FROM release_links"
)


def doi_citation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, which builds the DOI citation CSV table from identifier and resource JSON files."""
    output_dir = new_scratch_path(spark, "output")
    doi_links.from_json(
        spark,
        inputs.read_id_files(spark, data_dir),
        inputs.read_br_files(spark, data_dir),
        output_dir,
    )
    return read_csv_table(spark, output_dir, DOI_CITATION_LINKS)


STAGED_DOI_CITATION_LINKS_SQL = DOI_CITATION_LINKS_SQL


def staged_doi_citation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job as three restartable stages with intermediate CSV tables."""
    work_dir = new_scratch_path(spark, "work")
    id_files = inputs.read_id_files(spark, data_dir)
    br_files = inputs.read_br_files(spark, data_dir)
    StagedRun(spark, work_dir, id_files=id_files, br_files=br_files).run()
    return read_csv_table(spark, work_dir, DOI_CITATION_LINKS)


def zip_to_doi_citation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job directly on the JSON files inside the downloaded archives."""
    output_dir = new_scratch_path(spark, "output")
    doi_links.from_archives(spark, inputs.zip_archives(spark, data_dir), output_dir)
    return read_csv_table(spark, output_dir, DOI_CITATION_LINKS)


def unpack_then_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archives into a working directory, run the stages and return the union of all four tables."""
    work_dir = new_scratch_path(spark, "work")
    StagedRun(spark, work_dir).run(inputs.zip_archives(spark, data_dir))
    return keyed.union_all(
        read_csv_table(spark, work_dir, table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{source_col} AS source",
            f"{target_col} AS target",
            *title_cols,
        )
        for table in (*EXTRACTED_TABLES, DOI_CITATION_LINKS)
        for source_col, *title_cols, target_col in [table.columns]
    )


def map_citations_to_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DOI citation table from the three extracted CSV tables."""
    output_dir = new_scratch_path(spark, "output")
    doi_links.from_csv(
        spark,
        *(
            inputs.read_table_csv_files(spark, data_dir, table)
            for table in EXTRACTED_TABLES
        ),
        output_dir,
    )
    return read_csv_table(spark, output_dir, DOI_CITATION_LINKS)


RESOLVE_CITATION_ROWS_SQL = (
    f"{WITH_STORED_CORPUS} SELECT citing_doi, citing_title, cited_doi FROM links"
)


def resolve_citation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DOI citation table from the stored corpus."""
    output_dir = new_scratch_path(spark, "output")
    doi_links.write_doi_links_from_corpus(read_corpus(spark, data_dir), output_dir)
    return read_csv_table(spark, output_dir, DOI_CITATION_LINKS)


LAST_VALUE_PER_KEY_SQL = f"""{WITH_STORED_CORPUS}
SELECT id, arg_max(doi, ord) AS doi, max(ord) AS line_no, count(*) AS n_lines FROM id_dois GROUP BY id
"""


def last_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest DOI for each identifier in the identifier log. The DOI may be empty."""
    return keyed.last_value_per_key(
        read_corpus(spark, data_dir).id_dois, "id", "doi", "line_no"
    )


FILTER_NONEMPTY_DOI_SQL = (
    f"{WITH_STORED_CORPUS} SELECT id, doi FROM id_doi WHERE doi <> ''"
)


def filter_nonempty_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers whose current DOI is non-empty, excluding withdrawn DOIs."""
    return resolve.with_doi(
        resolve.get_current_dois(read_corpus(spark, data_dir).id_dois)
    )


JOIN_BR_ID_DOI_SQL = (
    f"{WITH_STORED_CORPUS} SELECT ord AS line_no, br_id, id_id, doi FROM resolving"
)


def join_br_id_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each resource-to-identifier link to the identifier's DOI, dropping links without one."""
    return (
        read_corpus(spark, data_dir)
        .resolving_links()
        .selectExpr("ord AS line_no", "br_id", "id_id", "doi")
    )


BR_LAST_DOI_SQL = f"{WITH_STORED_CORPUS} SELECT br_id, id_id, doi FROM br_doi"


def br_last_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DOI and identifier from each resource's last resolved link."""
    return resolve.get_last_resolved_links(
        read_corpus(spark, data_dir).resolving_links()
    )


JOIN_CITING_DOI_SQL = f"""{WITH_STORED_CORPUS}
SELECT citing_br_id, citing_title, cited_br_id, doi AS citing_doi FROM citations JOIN br_doi ON br_id = citing_br_id
"""


def join_citing_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join citations to the citing resource's DOI, whether or not the cited resource has one."""
    corpus = read_corpus(spark, data_dir)
    return resolve.join_on_endpoint(
        corpus.citations.drop("recorded_at"), corpus.resource_dois, "citing"
    )


JOIN_CITED_DOI_SQL = f"{WITH_STORED_CORPUS} SELECT citing_br_id, citing_doi, cited_br_id, cited_doi FROM links"


def join_cited_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both endpoints of each citation to DOIs, keeping the resource IDs for lineage."""
    corpus = read_corpus(spark, data_dir)
    joined = resolve.join_on_both_endpoints(
        corpus.citations.select("citing_br_id", "cited_br_id"), corpus.resource_dois
    )
    return joined.select("citing_br_id", "citing_doi", "cited_br_id", "cited_doi")


GROUP_VALUES_PER_KEY_SQL = f"""{WITH_STORED_CORPUS}
SELECT br_id, list(id_id ORDER BY ord) AS id_ids, count(*) AS n_ids FROM id_links GROUP BY br_id
"""


def group_values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each resource's identifiers into an array, in input order."""
    grouped = keyed.group_values_per_key(
        read_corpus(spark, data_dir).id_links, "br_id", "id_id", "line_no"
    )
    return grouped.toDF("br_id", "id_ids", "n_ids")


PAGED_VALUES_PER_KEY_SQL = f"""{WITH_STORED_CORPUS}
SELECT br_id, page_no, list(id_id ORDER BY ord) AS id_ids, n_ids
FROM (SELECT *, ((row_number() OVER (PARTITION BY br_id ORDER BY ord) - 1) // {IDS_PER_PAGE} + 1)::INT AS page_no,
             count(*) OVER (PARTITION BY br_id) AS n_ids
      FROM id_links)
GROUP BY ALL
"""


def paged_values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each resource's identifiers, to handle resources with too many for a single array."""
    pages = paginate_values(
        read_corpus(spark, data_dir).id_links, "br_id", "id_id", "line_no", IDS_PER_PAGE
    )
    return pages.toDF("br_id", "page_no", "id_ids", "n_ids")


MAP_KEY_COUNTS_SQL = f"""{WITH_STORED_CORPUS}
SELECT (SELECT count(*) FROM id_doi) AS n_ids, (SELECT count(*) FROM br_doi) AS n_resolved_resources
"""


def map_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct identifiers and the resources with a DOI, as a post-load sanity check."""
    corpus = read_corpus(spark, data_dir)
    return resolve.map_key_counts(
        corpus.id_dois, resolve.get_last_resolved_links(corpus.resolving_links())
    )


UPSERT_ID_DOI_SQL = f"""{WITH_STORED_CORPUS}, {RELEASE_CTES}
SELECT id, coalesce(fresh.doi, held.doi) AS doi, held.doi AS previous_doi,
       CASE WHEN fresh.doi IS NULL THEN 'kept' WHEN held.doi IS NULL THEN 'inserted'
            WHEN fresh.doi = held.doi THEN 'confirmed' WHEN fresh.doi = '' THEN 'withdrawn'
            ELSE 'updated' END AS action
FROM id_doi AS held FULL JOIN release_id_doi AS fresh USING (id)
"""


def upsert_id_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current DOI table, upsert the JSON release into it and report the action for each identifier."""
    table = CurrentDois(spark, new_scratch_path(spark, "current-dois"))
    table.load(read_corpus(spark, data_dir).id_dois)
    table.apply_release(inputs.read_id_files(spark, data_dir), _RELEASE_NAME)
    return table.read()


_STORED_FIRST = "struct_pack(file_path := '', pos := ord, element_pos := 0)"
_WITH_MERGED_CORPUS = f"""{WITH_STORED_CORPUS}, {RELEASE_CTES}
, merged_id_dois AS (SELECT * FROM release_id_dois UNION ALL SELECT id, doi, {_STORED_FIRST} FROM id_dois)
, merged_id_links AS (SELECT * FROM release_id_links UNION ALL SELECT br_id, id_id, {_STORED_FIRST} FROM id_links)
, merged_citations AS (
    SELECT *, 'release' AS origin FROM release_citations
    UNION ALL SELECT * EXCLUDE (recorded_at), 'stored' FROM citations)
{build_resolution_ctes("merged_")}
"""

MERGE_RELEASE_CITATIONS_SQL = f"""{_WITH_MERGED_CORPUS}
SELECT citing_doi, citing_title, cited_doi, origin FROM merged_links
"""


def merge_release_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus with its DOI citation table, then merge the JSON release into both."""
    corpus = LiveCorpus.open(spark, new_scratch_path(spark, "corpus"))
    corpus.load(read_corpus(spark, data_dir))
    corpus.apply_release(
        inputs.read_id_files(spark, data_dir),
        inputs.read_br_files(spark, data_dir),
        _RELEASE_NAME,
    )
    return corpus.read()


RELEASE_CITATION_DIFF_SQL = f"""{_WITH_MERGED_CORPUS}
SELECT citing_doi, cited_doi, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_after,
       CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM (SELECT citing_doi, cited_doi, true AS is_old FROM links
      UNION ALL SELECT citing_doi, cited_doi, false FROM merged_links)
GROUP BY citing_doi, cited_doi HAVING n_before <> n_after
"""


def release_citation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the DOI citations that the JSON release adds, removes or changes the count of."""
    release, _ = load_release(
        inputs.read_id_files(spark, data_dir), inputs.read_br_files(spark, data_dir)
    )
    return quality.diff_citations(read_corpus(spark, data_dir), release)
