"""Streaming queries that run until all available input in the data directory has been processed.

Pass the ``work_dir`` of an earlier run to resume from its checkpoint and process only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from doiweave.functions.paths import matches_glob
from doiweave.queries import inputs
from doiweave.queries.extraction import CHECK_REQUIRED_FIELDS_SQL
from doiweave.queries.inputs import API_BASE, WITH_RELEASE, WITH_STORED_CORPUS
from doiweave.scratch import new_scratch_path
from doiweave.sources.corpus import STORED_TABLES, read_corpus
from doiweave.sources.json_nodes import BR_FILES_PATTERN, ID_FILES_PATTERN
from doiweave.sources.tables import stream_table
from doiweave.streaming.citations import (
    CitationCountsJob,
    DailyCoverageJob,
    FirstCitationsJob,
    TrendingWorksJob,
)
from doiweave.streaming.corpus import DoiCitationLinksJob, ReleaseWatchJob
from doiweave.streaming.json_files import BrLinksJob, IdDoiMapJob, ReleaseLoadJob


def _resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    return work_dir or new_scratch_path(spark, "stream")


STREAM_ID_DOI_MAP_SQL = f"""{WITH_RELEASE}
SELECT id, arg_max(doi, ord) AS doi, max(ord.file_path) AS file_path FROM release_id_dois GROUP BY id
"""


def stream_id_doi_map(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the current DOI table as identifier files arrive."""
    files = stream_table(spark, data_dir, "id_json_files").filter(
        matches_glob("file_path", ID_FILES_PATTERN)
    )
    return IdDoiMapJob(spark, _resolve_work_dir(spark, work_dir)).catch_up(files)


STREAM_BR_LINKS_SQL = f"""{WITH_RELEASE}
SELECT file_path, field AS link_type, br_id, target AS target_id,
       CASE WHEN field = 'citation' THEN coalesce(title, '') END AS citing_title
FROM br_links
"""


def stream_br_links(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append citation links and identifier links to their tables as resource files arrive."""
    files = stream_table(spark, data_dir, "br_json_files").filter(
        matches_glob("file_path", BR_FILES_PATTERN)
    )
    return BrLinksJob(spark, _resolve_work_dir(spark, work_dir)).catch_up(files)


STREAM_LOAD_LEDGER_SQL = f"""{WITH_RELEASE}
, arrived AS (SELECT 'id' AS dataset, file_path FROM id_json_files UNION ALL SELECT 'br', file_path FROM br_json_files)
, states AS (
    SELECT dataset, file_path, IF(fault IS NULL, 'loaded', 'rejected') AS status, IF(fault IS NULL, len(graph), 0) AS n
    FROM graphs)
, faulty AS (
    SELECT dataset, file_path, count(DISTINCT node_pos) AS n FROM ({CHECK_REQUIRED_FIELDS_SQL})
    WHERE node_pos >= 0 GROUP BY ALL)
, extracted AS (
    SELECT 'id' AS dataset, ord.file_path AS file_path, count(*) AS n FROM release_id_dois GROUP BY ALL
    UNION ALL SELECT 'br', file_path, count(*) FROM br_links GROUP BY ALL)
SELECT dataset, file_path, coalesce(status, 'ignored') AS status, coalesce(states.n, 0) AS n_nodes,
       coalesce(faulty.n, 0) AS n_faulty_nodes, coalesce(extracted.n, 0) AS n_rows
FROM arrived LEFT JOIN states USING (dataset, file_path) LEFT JOIN faulty USING (dataset, file_path)
LEFT JOIN extracted USING (dataset, file_path)
"""


def stream_load_ledger(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest release files as they arrive and record each file's status as loaded, rejected or ignored."""
    file_streams = (
        stream_table(spark, data_dir, name)
        for name in ("id_json_files", "br_json_files")
    )
    return ReleaseLoadJob(spark, _resolve_work_dir(spark, work_dir)).catch_up(
        ReleaseLoadJob.combine(*file_streams)
    )


STREAM_DOI_CITATION_LINKS_SQL = (
    f"{WITH_STORED_CORPUS} SELECT citing_doi, citing_title, cited_doi FROM links"
)


def stream_doi_citation_links(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the DOI citation table as citations, identifier links and DOI assignments arrive."""
    input_stream = DoiCitationLinksJob.combine(
        *(stream_table(spark, data_dir, name) for name in STORED_TABLES)
    )
    return DoiCitationLinksJob(spark, _resolve_work_dir(spark, work_dir)).catch_up(
        input_stream
    )


STREAM_CITATION_COUNTS_SQL = f"""{WITH_STORED_CORPUS}
SELECT cited_doi, count(*) AS n_links, count(DISTINCT citing_doi) AS n_citers, max(recorded_at) AS last_cited_at
FROM links WHERE citing_doi <> cited_doi GROUP BY cited_doi
"""


def stream_citation_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain running citation counts per DOI as citation links arrive."""
    job = CitationCountsJob(
        spark, _resolve_work_dir(spark, work_dir), read_corpus(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "br_citation_rows"))


STREAM_DAILY_COVERAGE_SQL = f"""{WITH_STORED_CORPUS}
SELECT make_timestamp(epoch_us(recorded_at))::DATE AS day, count(*) AS n_links, count(a.doi || b.doi) AS n_resolved,
       count(*) - count(a.doi) AS n_citing_unresolved, count(*) - count(b.doi) AS n_cited_unresolved
FROM citations LEFT JOIN br_doi AS a ON a.br_id = citing_br_id LEFT JOIN br_doi AS b ON b.br_id = cited_br_id
WHERE recorded_at IS NOT NULL GROUP BY day
"""


def stream_daily_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the daily DOI resolution coverage of incoming citation links."""
    job = DailyCoverageJob(
        spark, _resolve_work_dir(spark, work_dir), read_corpus(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "br_citation_rows"))


_BETWEEN_DIFFERENT_WORKS = (
    "citing_br_id <> '' AND cited_br_id <> '' AND citing_br_id <> cited_br_id"
)

STREAM_FIRST_CITATIONS_SQL = f"""
SELECT DISTINCT citing_br_id, cited_br_id FROM br_citation_rows WHERE {_BETWEEN_DIFFERENT_WORKS}
"""


def stream_first_citations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit one alert per new citation, deduplicating redelivered links regardless of how late they arrive."""
    job = FirstCitationsJob(spark, _resolve_work_dir(spark, work_dir))
    return job.catch_up(stream_table(spark, data_dir, "br_citation_rows"))


STREAM_TRENDING_WORKS_SQL = f"""
WITH weeks AS (
    SELECT cited_br_id, date_trunc('week', make_timestamp(epoch_us(recorded_at)))::DATE AS week_start,
           count(DISTINCT citing_br_id) AS n_citers
    FROM br_citation_rows WHERE recorded_at IS NOT NULL AND {_BETWEEN_DIFFERENT_WORKS} GROUP BY ALL)
SELECT weeks.*, coalesce(sum(earlier.n_citers), 0)::BIGINT AS n_previous
FROM weeks LEFT JOIN weeks AS earlier
    ON earlier.cited_br_id = weeks.cited_br_id AND weeks.week_start - earlier.week_start BETWEEN 1 AND 28
WHERE weeks.n_citers >= 3 GROUP BY ALL HAVING weeks.n_citers > n_previous
"""


def stream_trending_works(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag works whose weekly count of distinct citers exceeds the total for the previous four weeks."""
    job = TrendingWorksJob(spark, _resolve_work_dir(spark, work_dir))
    return job.catch_up(stream_table(spark, data_dir, "br_citation_rows"))


def stream_release_watch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the latest downloadable files for each site as download pages arrive."""
    job = ReleaseWatchJob(
        spark,
        _resolve_work_dir(spark, work_dir),
        inputs.api_responses(spark, data_dir),
        API_BASE,
    )
    return job.catch_up(stream_table(spark, data_dir, "listing_pages"))
