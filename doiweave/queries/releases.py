"""Queries that find the latest release in fetched download pages and API responses, and verify the downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode_outer

from doiweave.functions import nested, text, urls
from doiweave.operators import catalog
from doiweave.plans import releases
from doiweave.queries import inputs
from doiweave.queries.inputs import API_BASE
from doiweave.scratch import new_scratch_path
from doiweave.sources.csv_tables import DOI_CITATION_LINKS, read_csv_table
from doiweave.sources.listing_html import extract_first_table_rows


def _load_resolved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = inputs.listing_pages(spark, data_dir)
    responses = inputs.api_responses(spark, data_dir)
    return releases.resolve_pages(pages, responses, API_BASE)


def html_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dataset names and labelled links from the first table of every download page."""
    return catalog.extract_table_links(inputs.listing_pages(spark, data_dir))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw dataset name alongside the whitespace-trimmed name used for matching."""
    rows = inputs.listing_pages(spark, data_dir).select(
        "page_id", inline(extract_first_table_rows("html"))
    )
    return rows.select(
        "page_id",
        "row_pos",
        col("name").alias("raw_name"),
        text.strip_text("name").alias("name"),
    )


def links_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each download page's labelled links by dataset name."""
    return catalog.links_by_name(inputs.listing_pages(spark, data_dir))


def map_get_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the two data links in each page's catalogue as separate columns, defaulting to ``''`` if missing."""
    id_href, br_href = (
        nested.map_get_default(col("catalogue"), dataset, catalog.DATA_LABEL)
        for dataset in catalog.REQUIRED_DATASETS
    )
    catalogues = catalog.build_catalogue_maps(inputs.listing_pages(spark, data_dir))
    return catalogues.select(
        "page_id", id_href.alias("id_href"), br_href.alias("br_href")
    )


def article_id_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the article ID from each distinct link on the download pages; null if the URL is not recognised."""
    hrefs = html_table_links(spark, data_dir).select("href").na.drop().distinct()
    return hrefs.withColumn("article_id", urls.article_id_from_url("href"))


def versions_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the versions endpoint URL that a fetcher must request for each linked article."""
    articles = (
        article_id_from_url(spark, data_dir).select("article_id").na.drop().distinct()
    )
    return articles.withColumn(
        "versions_url", urls.versions_url(col("article_id"), API_BASE)
    )


def select_dataset_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each page's data links for the two required datasets, with their article ID and versions URL."""
    valid_links = catalog.extract_dataset_links(
        inputs.listing_pages(spark, data_dir)
    ).filter(col("problem").isNull())
    versions_url_col = urls.versions_url(col("article_id"), API_BASE).alias(
        "versions_url"
    )
    return valid_links.select("page_id", "name", "href", "article_id", versions_url_col)


def missing_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages without a valid link for a required dataset, which suggests that the page layout changed."""
    invalid_links = catalog.extract_dataset_links(
        inputs.listing_pages(spark, data_dir)
    ).filter(col("problem").isNotNull())
    return invalid_links.selectExpr("page_id", "name", "problem AS reason")


_WITH_RESPONSES = f"""
WITH bodies AS (
    SELECT url, try_cast(body AS JSON) AS body FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, api_responses.body DESC NULLS LAST) = 1)
, version_entries AS (
    SELECT regexp_extract(url, '^{API_BASE}/articles/([0-9]+)/versions$', 1) AS article_id,
           generate_subscripts(body -> '$[*]', 1) AS pos, unnest(body -> '$[*]') AS entry
    FROM bodies WHERE article_id <> '')
, file_entries AS (
    SELECT url, generate_subscripts(body -> '$.files[*]', 1) AS pos, unnest(body -> '$.files[*]') AS entry FROM bodies)
, latest AS (
    SELECT article_id, try_cast(entry ->> 'version' AS BIGINT) AS version, entry ->> 'url' AS url,
           (count(*) OVER of_article)::INT AS n_entries
    FROM version_entries WINDOW of_article AS (PARTITION BY article_id)
    QUALIFY row_number() OVER (of_article ORDER BY version DESC, pos DESC) = 1
        AND count(version) OVER of_article = n_entries AND url <> '')
"""

PARSE_JSON_BODY_SQL = f"""{_WITH_RESPONSES}
SELECT url, (pos - 1)::INT AS file_pos, entry ->> 'name' AS name, try_cast(entry ->> 'size' AS BIGINT) AS size,
       entry ->> 'download_url' AS download_url
FROM file_entries
"""


def parse_json_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the file lists in the latest API responses into one row per file."""
    file_lists = catalog.parse_file_lists(inputs.api_responses(spark, data_dir))
    entries = file_lists.select(
        "url", posexplode_outer("entries").alias("file_pos", "entry")
    )
    return entries.filter(col("file_pos").isNotNull()).select(
        "url", "file_pos", "entry.*"
    )


LATEST_VERSION_SQL = f"{_WITH_RESPONSES} SELECT * FROM latest"


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each article."""
    return catalog.get_latest_versions(inputs.api_responses(spark, data_dir), API_BASE)


LARGEST_FILE_SQL = f"""{_WITH_RESPONSES}
SELECT article_id, version, try_cast(entry ->> 'size' AS BIGINT) AS size, entry ->> 'download_url' AS download_url
FROM latest JOIN file_entries USING (url) WINDOW of_article AS (PARTITION BY article_id)
QUALIFY row_number() OVER (of_article ORDER BY size DESC, pos DESC) = 1
    AND count(size) OVER of_article = count(*) OVER of_article AND download_url <> ''
"""


def largest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest file in the latest version of each article."""
    return catalog.resolve_article_files(
        inputs.api_responses(spark, data_dir), API_BASE
    ).filter("download_url IS NOT NULL")


def join_release_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page's dataset links to their article, version and file metadata, reporting any resolution failure."""
    metadata_cols = ("article_id", "version", "size", "download_url", "problem")
    return _load_resolved_pages(spark, data_dir).select(
        "page_id", "name", *metadata_cols
    )


def release_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest with the download URL and target file name for each download page and dataset."""
    pages = inputs.listing_pages(spark, data_dir)
    responses = inputs.api_responses(spark, data_dir)
    return releases.write_manifest(
        pages, responses, API_BASE, new_scratch_path(spark, "output")
    ).drop("size")


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the fetches in which a site's published file changed, requiring a corpus rebuild."""
    return catalog.detect_file_changes(
        catalog.offers(_load_resolved_pages(spark, data_dir))
    )


def verify_release_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the downloaded archives with the expected files to identify which must be downloaded again."""
    expected_files = catalog.get_expected_files(
        catalog.offers(_load_resolved_pages(spark, data_dir))
    )
    return catalog.verify_downloads(
        expected_files, inputs.zip_archives(spark, data_dir)
    )


def release_to_doi_citation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, from download pages through release archives to the DOI citation table."""
    output_dir = new_scratch_path(spark, "output")
    releases.run_release(spark, data_dir, API_BASE, output_dir=output_dir)
    return read_csv_table(spark, output_dir, DOI_CITATION_LINKS)
