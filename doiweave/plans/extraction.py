"""Jobs that extract CSV link tables from a release's JSON files.

Invalid input is listed under ``rejects/`` in the output directory. With ``strict``, it fails the job before any table
is overwritten.
"""

from pyspark.sql import SparkSession

from doiweave.operators import extract
from doiweave.session import run_concurrently
from doiweave.sinks.rejects import write_rejects
from doiweave.sinks.tables import write_csv_table
from doiweave.sources.corpus import load_identifiers, load_resources
from doiweave.sources.csv_tables import BR_CITATION_LINKS, BR_ID_LINKS, ID_DOI_MAP
from doiweave.sources.files import Files, resolve_text_files


def extract_id_doi_map(
    spark: SparkSession, id_files: Files, output_dir: str, *, strict: bool = False
) -> int:
    """Write ``id-doi-map`` from identifier files, in input order, and return the number of rejects."""
    identifiers = load_identifiers(resolve_text_files(spark, id_files))
    n_rejects = write_rejects(
        identifiers.rejects, output_dir, "id-files", strict=strict
    )
    write_csv_table(extract.extract_id_dois(identifiers.nodes), output_dir, ID_DOI_MAP)
    return n_rejects


def extract_br_links(
    spark: SparkSession,
    br_files: Files,
    citation_output_dir: str,
    id_output_dir: str,
    *,
    strict: bool = False
) -> int:
    """Write ``br-citation-links`` and, in input order, ``br-id-links`` from one pass over the resource files.

    The output directories may be the same. Rejects are written to ``citation_output_dir`` and their count is returned.
    """
    resources = load_resources(resolve_text_files(spark, br_files))
    n_rejects = write_rejects(
        resources.rejects, citation_output_dir, "br-files", strict=strict
    )
    run_concurrently(
        spark,
        lambda: write_csv_table(
            extract.extract_citation_links(resources.nodes),
            citation_output_dir,
            BR_CITATION_LINKS,
        ),
        lambda: write_csv_table(
            extract.extract_identifier_links(resources.nodes),
            id_output_dir,
            BR_ID_LINKS,
        ),
    )
    return n_rejects
