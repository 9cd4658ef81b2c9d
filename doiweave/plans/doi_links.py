"""Jobs that write ``doi-citation-links``, the CSV table of which DOI cites which, from each kind of input.

Bad input is listed under ``rejects/`` in the output folder. With ``strict`` it stops the job before the table is
replaced. Every job replaces its outputs whole, so it can simply be run again after a stop.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from doiweave.operators.catalog import BR_ARCHIVE, ID_ARCHIVE
from doiweave.operators.keyed import union_all
from doiweave.operators.resolve import Corpus, map_key_counts
from doiweave.session import run_concurrently
from doiweave.sinks.rejects import write_rejects
from doiweave.sinks.tables import write_csv_table
from doiweave.sources import archives
from doiweave.sources.corpus import load_release
from doiweave.sources.csv_files import resolve_csv_files, load_csv_files
from doiweave.sources.csv_tables import DOI_CITATION_LINKS, EXTRACTED_TABLES
from doiweave.sources.files import Files, resolve_text_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary metrics for verifying a load."""

    n_ids: int
    n_resolved_resources: int
    n_rejects: int


def write_doi_links_from_corpus(
    corpus: Corpus, output_dir: str, n_rejects: int = 0
) -> LoadReport:
    """Resolve a corpus and write its DOI citation table."""
    links = corpus.doi_citation_links()
    _, counts = run_concurrently(
        links.sparkSession,
        lambda: write_csv_table(links, output_dir, DOI_CITATION_LINKS),
        lambda: map_key_counts(corpus.id_dois, corpus.resource_dois).first(),
    )
    report = LoadReport(counts.n_ids, counts.n_resolved_resources, n_rejects)
    log.info("Wrote %s: %s", DOI_CITATION_LINKS.path_in(output_dir), report)
    return report


def from_json(
    spark: SparkSession,
    id_files: Files,
    br_files: Files,
    output_dir: str,
    *,
    strict: bool = False,
) -> LoadReport:
    """Run the main job, which builds the DOI citation table from identifier and resource JSON files."""
    corpus, rejects = load_release(
        resolve_text_files(spark, id_files), resolve_text_files(spark, br_files)
    )
    return write_doi_links_from_corpus(
        corpus,
        output_dir,
        write_rejects(rejects, output_dir, "json-files", strict=strict),
    )


def from_archives(
    spark: SparkSession, downloads: Files, output_dir: str, *, strict: bool = False
) -> LoadReport:
    """The main job on the JSON files inside every ``corpus_id.zip`` and ``corpus_br.zip`` of a download folder."""
    downloaded_files = archives.resolve_downloads(spark, downloads)
    id_files, br_files = (
        archives.extract_json_members(downloaded_files, name)
        for name in (ID_ARCHIVE, BR_ARCHIVE)
    )
    return from_json(spark, id_files, br_files, output_dir, strict=strict)


def from_csv(
    spark: SparkSession,
    id_doi_map: Files,
    br_id_links: Files,
    br_citation_links: Files,
    output_dir: str,
    *,
    strict: bool = False,
) -> LoadReport:
    """Build the DOI citation table from the three extracted CSV tables. Each may span many files, ordered by path."""
    inputs = zip((id_doi_map, br_id_links, br_citation_links), EXTRACTED_TABLES)
    loaders = (
        partial(load_csv_files, resolve_csv_files(spark, files), table)
        for files, table in inputs
    )
    records, rejects = zip(*run_concurrently(spark, *loaders))
    n_rejects = write_rejects(
        union_all(rejects), output_dir, "csv-files", strict=strict
    )
    corpus = Corpus(
        *(df.selectExpr("*", "struct(file_path, record_no) AS ord") for df in records)
    )
    return write_doi_links_from_corpus(corpus, output_dir, n_rejects)
