"""Jobs that build a download manifest from fetched listing pages and process the files it lists."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doiweave.operators import catalog
from doiweave.operators.joins import lookup_join
from doiweave.plans import doi_links
from doiweave.plans.doi_links import LoadReport
from doiweave.scratch import materialize
from doiweave.session import run_concurrently
from doiweave.sinks.rejects import write_rejects
from doiweave.sinks.tables import write_table
from doiweave.sources.archives import is_finished_download
from doiweave.sources.files import repartition_for_parsing
from doiweave.sources.tables import read_table

MANIFEST_TABLE = "manifest"

log = logging.getLogger(__name__)


def resolve_pages(pages: DataFrame, responses: DataFrame, api_base: str) -> DataFrame:
    """Resolve both dataset links of each page, materializing parsed pages and responses to avoid parsing them twice."""
    links, files = run_concurrently(
        pages.sparkSession,
        lambda: materialize(catalog.extract_dataset_links(pages), "dataset-links"),
        lambda: materialize(
            catalog.resolve_article_files(responses, api_base), "article-files"
        ),
    )
    return catalog.resolve_links(links, files)


def write_manifest(
    pages: DataFrame,
    responses: DataFrame,
    api_base: str,
    output_dir: str,
    *,
    strict: bool = False
) -> DataFrame:
    """Write and return ``manifest``: the download URL, size and target file name for each page and dataset.

    Unresolved pages are written to ``rejects/pages``; with ``strict`` they fail the job.
    """
    resolved = resolve_pages(pages, responses, api_base)
    write_rejects(catalog.failed_pages(resolved), output_dir, "pages", strict=strict)
    manifest = catalog.offers(resolved).select(
        "page_id", "name", "download_url", "target", "size"
    )
    return write_table(manifest, output_dir, MANIFEST_TABLE)


def run_release(
    spark: SparkSession,
    work_dir: str,
    api_base: str,
    *,
    output_dir: str | None = None,
    strict: bool = False
) -> LoadReport:
    """Build the DOI citation table from the archives linked on the listing pages.

    ``work_dir`` contains the tables ``listing_pages``, ``api_responses`` and ``zip_archives``, and is the default
    for ``output_dir``. Manifest URLs without a completed download are written to
    ``rejects/not-downloaded``. Each step fully overwrites its outputs and raises on failure.
    """
    output_dir = output_dir or work_dir
    pages, responses, archives = (
        read_table(spark, work_dir, name)
        for name in ("listing_pages", "api_responses", "zip_archives")
    )
    manifest = write_manifest(
        repartition_for_parsing(pages, "page_id"),
        responses,
        api_base,
        output_dir,
        strict=strict,
    )
    manifest_urls = manifest.select("download_url").distinct()

    downloaded = archives.filter(is_finished_download(col("file_path")))
    missing_urls = manifest_urls.join(
        downloaded.select("download_url").distinct(), "download_url", "left_anti"
    )
    n_missing = write_rejects(missing_urls, output_dir, "not-downloaded", strict=strict)
    log.info("%d offered files were not downloaded", n_missing)

    release_archives = lookup_join(
        downloaded, manifest_urls, "download_url", "left_semi"
    )
    return doi_links.from_archives(spark, release_archives, output_dir, strict=strict)
