"""Resolve the files of the latest release from fetched download pages and API responses.

A page links each dataset to an article. The API lists each article's versions and each version's files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from doiweave.functions.json_values import parse_json
from doiweave.functions.nested import with_optimizer_barrier, max_entry_by, last_match
from doiweave.functions.text import default_empty, strip_text
from doiweave.functions.urls import article_id_from_url, article_id_from_versions_url
from doiweave.operators.joins import lookup_join
from doiweave.operators.ordered_groups import detect_value_changes
from doiweave.sources.archives import is_finished_download, is_valid_archive
from doiweave.sources.listing_html import extract_first_table_rows

# The two datasets the corpus requires, as named on a download page, and their archive file names.
ID_DATASET = "identifiers (id)"
ID_ARCHIVE = "corpus_id.zip"
BR_DATASET = "bibliographic resources (br)"
BR_ARCHIVE = "corpus_br.zip"
REQUIRED_DATASETS = {ID_DATASET: ID_ARCHIVE, BR_DATASET: BR_ARCHIVE}

# The label of the link to a dataset itself, as opposed to its provenance.
DATA_LABEL = "data"

VERSION_LIST_SCHEMA = "ARRAY<STRUCT<version: BIGINT, url: STRING>>"
VERSION_DETAIL_SCHEMA = (
    "STRUCT<files: ARRAY<STRUCT<name: STRING, size: BIGINT, download_url: STRING>>>"
)


def _parse_table_rows(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the ``rows`` of its first table, stripping whitespace from names and labels."""

    def strip_row(row: Column) -> Column:
        anchors = transform(
            row["anchors"],
            lambda anchor: anchor.withField("label", strip_text(anchor["label"])),
        )
        return row.withField("name", strip_text(row["name"])).withField(
            "anchors", anchors
        )

    parsed = pages.withColumn("rows", extract_first_table_rows("html")).drop("html")
    return parsed.withColumn(
        "rows", with_optimizer_barrier(transform("rows", strip_row))
    )


def extract_table_links(pages: DataFrame) -> DataFrame:
    """Return one row per link in each page's first table. A named row with no links gets one with ``link_pos`` -1."""
    rows = _parse_table_rows(pages).select("page_id", inline("rows"))
    return rows.select("page_id", "row_pos", "name", inline_outer("anchors")).na.fill(
        {"link_pos": -1}
    )


def links_by_name(pages: DataFrame) -> DataFrame:
    """Return the ``links`` for each page and ``name`` as ``(label, href)`` structs sorted by label.

    Only the last row for each name is used. Its anchors are deduplicated by label, keeping the last occurrence.
    """
    rows = _parse_table_rows(pages).select("page_id", inline("rows"))
    anchors = max_by("anchors", "row_pos")
    sorted_by_label = sort_array(
        transform(
            anchors, lambda anchor: struct(anchor["label"], anchor.alias("anchor"))
        )
    )
    last_rows = rows.groupBy("page_id", "name").agg(
        sorted_by_label["anchor"].alias("anchors")
    )
    deduplicated = F.filter(
        "anchors",
        lambda anchor, pos: ~anchor["label"].eqNullSafe(
            get("anchors", pos + 1)["label"]
        ),
    )
    links = transform(deduplicated, lambda anchor: anchor.dropFields("link_pos"))
    return last_rows.select("page_id", "name", links.alias("links"))


def build_catalogue_maps(pages: DataFrame) -> DataFrame:
    """Collect :func:`links_by_name` into a ``catalogue`` map per page (name -> label -> href), possibly empty."""
    entry = when(isnotnull("name"), struct("name", map_from_entries("links")))
    all_pages = links_by_name(pages).unionByName(
        pages.select("page_id"), allowMissingColumns=True
    )
    return all_pages.groupBy("page_id").agg(
        map_from_entries(collect_list(entry)).alias("catalogue")
    )


def extract_dataset_links(pages: DataFrame) -> DataFrame:
    """Return one row per page and required dataset, without a shuffle.

    Adds the dataset's ``name`` and ``target`` archive, the ``href`` of its data link and that link's ``article_id``
    to the page's columns. If there is no usable link, ``problem`` gives the reason.
    """
    required = map_from_arrays(
        lit(list(REQUIRED_DATASETS)), lit(list(REQUIRED_DATASETS.values()))
    )
    dataset_rows = (
        _parse_table_rows(pages)
        .select("*", explode(required).alias("name", "target"))
        .withColumn("row", last_match("rows", lambda row: row["name"] == col("name")))
        .withColumn(
            "link",
            last_match("row.anchors", lambda anchor: anchor["label"] == DATA_LABEL),
        )
    )
    problem = (
        when(col("row").isNull(), "no_name")
        .when(col("link").isNull(), "no_data_link")
        .when(default_empty("link.href") == "", "empty_href")
    )
    link_cols = {
        "href": col("link.href"),
        "article_id": article_id_from_url("link.href"),
        "problem": problem,
    }
    return dataset_rows.withColumns(link_cols).drop("rows", "row", "link")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest ``body`` for each ``url``, even if it is invalid. Ties are broken by the greatest body."""
    return responses.groupBy("url").agg(
        F.max(struct("fetched_at", "body"))["body"].alias("body")
    )


def _select_max_entry(df: DataFrame, order_field: str, value_field: str) -> DataFrame:
    """Add the fields of the element of ``entries`` with the greatest ``order_field``; drop rows with no usable one."""
    with_max_entry = df.withColumn(
        "winner",
        with_optimizer_barrier(max_entry_by(col("entries"), order_field, value_field)),
    )
    return with_max_entry.select("*", "winner.*").filter(col(value_field) != "")


def get_latest_versions(responses: DataFrame, api_base: str) -> DataFrame:
    """Return ``article_id``, the highest ``version``, its ``url`` and ``n_entries`` for each usable version list."""
    article_id = article_id_from_versions_url("url", api_base)
    version_lists = get_latest_responses(
        responses.filter(article_id.isNotNull())
    ).select(
        article_id.alias("article_id"),
        parse_json("body", VERSION_LIST_SCHEMA).alias("entries"),
    )
    latest_versions = _select_max_entry(version_lists, "version", "url")
    return latest_versions.select(
        "article_id", "version", "url", size("entries").alias("n_entries")
    )


def parse_file_lists(responses: DataFrame) -> DataFrame:
    """Parse the file list in each ``url``'s latest response into ``entries``, which is null if there is no list."""
    entries = parse_json("body", VERSION_DETAIL_SCHEMA)["files"]
    return get_latest_responses(responses).select("url", entries.alias("entries"))


def resolve_article_files(responses: DataFrame, api_base: str) -> DataFrame:
    """Return each article's latest ``version`` with the ``size`` and ``download_url`` of its largest file.

    Articles without a usable version list are omitted. The file columns are null if the latest version has no usable
    file list; there is no fallback to older versions.
    """
    largest_files = _select_max_entry(
        parse_file_lists(responses), "size", "download_url"
    ).select("url", "size", "download_url")
    versions = get_latest_versions(responses, api_base).drop("n_entries")
    return lookup_join(versions, largest_files, "url", "left").drop("url")


def resolve_links(links: DataFrame, files: DataFrame) -> DataFrame:
    """Join the output of :func:`extract_dataset_links` to that of :func:`resolve_article_files`.

    ``problem`` names the first step that failed, and ``page_ok`` is true if all of the page's datasets resolved.
    """
    resolution_problem = (
        when(col("article_id").isNull(), "unrecognised_link")
        .when(col("version").isNull(), "bad_version_list")
        .when(col("download_url").isNull(), "bad_file_list")
    )
    return (
        lookup_join(links, files, "article_id", "left")
        .withColumn("problem", coalesce("problem", resolution_problem))
        .withColumn(
            "page_ok", count("problem").over(Window.partitionBy("page_id")) == 0
        )
    )


def offers(resolved_links: DataFrame) -> DataFrame:
    """Keep only the rows of fully resolved pages, since a partial release is unusable."""
    return resolved_links.filter("page_ok").drop("page_ok", "problem")


def failed_pages(resolved_links: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, dataset ``name`` and ``reason`` for every link that failed to resolve."""
    return resolved_links.filter(col("problem").isNotNull()).selectExpr(
        "page_id", "url", "name", "problem AS reason"
    )


def detect_file_changes(offered_files: DataFrame) -> DataFrame:
    """Return, per site and dataset, the first fetch and every fetch where ``download_url`` changed."""
    fetches = offered_files.select(
        "page_id", "name", "url", "fetched_at", "download_url"
    )
    changes = detect_value_changes(
        fetches, ["url", "name"], ["fetched_at", "page_id"], "download_url"
    )
    return changes.select(*fetches.columns, "previous_download_url")


def get_expected_files(offered_files: DataFrame) -> DataFrame:
    """Return each distinct ``download_url`` with its ``expected_bytes``."""
    return offered_files.groupBy("download_url").agg(
        F.max("size").alias("expected_bytes")
    )


def verify_downloads(expected_files: DataFrame, archives: DataFrame) -> DataFrame:
    """Add ``n_copies`` and the ``status`` of the best copy to the output of :func:`get_expected_files`.

    From best to worst, the statuses are ``ok``, ``corrupt``, ``wrong_size``, ``unfinished`` and ``missing``.
    """
    # Validate archives in the tasks that read them, so only the results are shuffled.
    is_finished = is_finished_download(col("file_path"))
    copies = archives.filter(col("download_url").isNotNull()).select(
        "download_url",
        when(is_finished, coalesce(length("content"), lit(0))).alias("finished_bytes"),
        is_valid_archive(when(is_finished, col("content"))).alias("sound"),
    )
    copy_counts = copies.groupBy(*copies.columns).count()
    size_matches = col("finished_bytes") == col("expected_bytes")
    status = (
        when(bool_or(size_matches & col("sound")), "ok")
        .when(bool_or(size_matches), "corrupt")
        .when(count("finished_bytes") > 0, "wrong_size")
        .when(count("count") > 0, "unfinished")
        .otherwise("missing")
    )
    return (
        expected_files.join(copy_counts, "download_url", "left")
        .groupBy("download_url", "expected_bytes")
        .agg(coalesce(F.sum("count"), lit(0)).alias("n_copies"), status.alias("status"))
    )
