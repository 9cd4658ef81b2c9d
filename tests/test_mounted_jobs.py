"""Test batch job reads and writes on a file system defined only in the session's Hadoop configuration."""

import pytest

from doiweave.plans import doi_links
from doiweave.queries import resolution
from doiweave.session import overriding
from doiweave.sources.csv_tables import (
    DOI_CITATION_LINKS,
    EXTRACTED_TABLES,
    read_csv_table,
)
from doiweave.sources.json_nodes import BR_FILES_PATTERN, ID_FILES_PATTERN
from doiweave.sources.large_files import PIECE_BYTES_SETTING
from tests.support.data import to_multiset, read_table_rows, write_files

CSV_PATTERNS = [f"exports/*/{table.name}.csv" for table in EXTRACTED_TABLES]
JSON_PATTERNS = [ID_FILES_PATTERN, BR_FILES_PATTERN]


@pytest.mark.parametrize(
    ("job", "paths", "tables", "packed_query"),
    [
        (
            doi_links.from_json,
            JSON_PATTERNS,
            ["id_json_files", "br_json_files"],
            resolution.doi_citation_links,
        ),
        (
            doi_links.from_csv,
            CSV_PATTERNS,
            ["csv_files"],
            resolution.map_citations_to_doi,
        ),
        (
            doi_links.from_archives,
            ["downloads"],
            ["zip_archives"],
            resolution.zip_to_doi_citation_links,
        ),
    ],
)
def test_job_on_mounted_files_matches_query_on_local_tables(
    spark, small_data, tmp_path, mount, job, paths, tables, packed_query
):
    for table in tables:
        files = read_table_rows(small_data, table, "file_path", "content")
        write_files(tmp_path, {path: content or b"" for path, content in files})
    with overriding(spark, {PIECE_BYTES_SETTING: "4096"}):
        job(spark, *(f"{mount}/{path}" for path in paths), f"{mount}/out")
    links = to_multiset(read_csv_table(spark, f"{mount}/out", DOI_CITATION_LINKS))
    assert links and links == to_multiset(packed_query(spark, small_data))
