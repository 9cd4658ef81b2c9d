"""End-to-end tests for the batch jobs, reading and writing real files."""

import csv
from pathlib import Path

import pytest

from doiweave.errors import BadInputError, IncompleteTableError
from doiweave.plans import doi_links, extraction, releases
from doiweave.plans.doi_links import LoadReport
from doiweave.plans.staged import StagedRun
from doiweave.queries.inputs import API_BASE
from doiweave.sources.csv_tables import EXTRACTED_TABLES
from tests.support import sites
from tests.support.data import add_rows, to_multiset, day, document, rows, write_files
from tests.support.small_release import (
    BR_FILES,
    DOI_LINKS,
    ID_FILES,
    N_IDS,
    N_RESOLVED_RESOURCES,
    build_dataset_archive,
)

CLEAN_LOAD_REPORT = LoadReport(N_IDS, N_RESOLVED_RESOURCES, n_rejects=0)

# Intentionally truncated JSON.
BROKEN_FILE = {"corpus_br/b/broken.json": '{"@graph": [{"iri"'}


def read_output_records(folder: Path, table: str = "doi-citation-links") -> list[tuple]:
    records = []
    for part in sorted(folder.glob(f"{table}/*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += [tuple(record.values()) for record in csv.DictReader(csv_file)]
    return records


@pytest.fixture
def work_dir(tmp_path) -> Path:
    return write_files(tmp_path, ID_FILES | BR_FILES)


def test_json_to_doi_links(spark, work_dir):
    write_files(work_dir, BROKEN_FILE)
    job_args = (
        spark,
        f"{work_dir}/corpus_id/*/*.json",
        f"{work_dir}/corpus_br/*/*.json",
        str(work_dir),
    )
    with pytest.raises(BadInputError, match="broken.json"):
        doi_links.from_json(*job_args, strict=True)
    assert not (work_dir / "doi-citation-links").exists()

    assert doi_links.from_json(*job_args) == LoadReport(
        N_IDS, N_RESOLVED_RESOURCES, n_rejects=1
    )
    assert to_multiset(read_output_records(work_dir)) == to_multiset(DOI_LINKS)
    assert rows(spark.read.parquet(f"{work_dir}/rejects/json-files")) == [
        ("br", f"file:{work_dir}/corpus_br/b/broken.json", -1, "json")
    ]


@pytest.mark.usefixtures("as_if_large")
def test_extracted_tables_preserve_input_order_across_part_files(spark, work_dir):
    doi_updates = [
        {"iri": "gid:1", "type": "doi", "id": f"10.5555/draft-{n}"} for n in range(300)
    ]
    write_files(work_dir, {"corpus_id/0/10.json": document(*doi_updates[:200])})
    write_files(work_dir, {"corpus_id/0/2.json": document(*doi_updates[200:])})
    extraction.extract_id_doi_map(
        spark, f"{work_dir}/corpus_id/*/*.json", str(work_dir)
    )
    extraction.extract_br_links(
        spark, f"{work_dir}/corpus_br/*/*.json", str(work_dir), str(work_dir)
    )
    assert len(list(work_dir.glob("id-doi-map/*.csv"))) > 1
    assert read_output_records(work_dir, "id-doi-map")[:300] == [
        (node["iri"], node["id"]) for node in doi_updates
    ]

    table_paths = (table.path_in(str(work_dir)) for table in EXTRACTED_TABLES)
    assert (
        doi_links.from_csv(spark, *table_paths, str(work_dir), strict=True)
        == CLEAN_LOAD_REPORT
    )
    assert to_multiset(read_output_records(work_dir)) == to_multiset(DOI_LINKS)


def test_staged_run_stops_on_failure_and_skips_completed_stages_on_resume(
    spark, work_dir
):
    write_files(work_dir, BROKEN_FILE)
    staged_run = StagedRun(spark, str(work_dir), strict=True)
    with pytest.raises(BadInputError):
        staged_run.run()
    assert not (work_dir / "doi-citation-links").exists()
    first_stage_files = set(work_dir.glob("id-doi-map/*.csv"))

    # Simulate the partial output of a run interrupted during stage two.
    write_files(work_dir, {"br-id-links/part-00000.csv": "br_id,id_id\ngbr:1,gid:4\n"})
    with pytest.raises(IncompleteTableError, match="br-id-links"):
        staged_run.map_to_dois()

    write_files(work_dir, dict.fromkeys(BROKEN_FILE, document()))
    assert staged_run.run() == CLEAN_LOAD_REPORT
    assert to_multiset(read_output_records(work_dir)) == to_multiset(DOI_LINKS)
    assert set(work_dir.glob("id-doi-map/*.csv")) == first_stage_files

    write_files(
        work_dir,
        {
            "corpus_id/c/3.json": document(
                {"iri": "gid:9", "type": "doi", "id": "10.5555/new"}
            )
        },
    )
    staged_run.extract_identifiers()
    assert read_output_records(work_dir, "id-doi-map")[-1] == ("gid:9", "10.5555/new")


def test_archives_to_doi_links(spark, tmp_path):
    downloads = {
        "r1/corpus_id.zip": build_dataset_archive(
            ID_FILES | {"corpus_id/deep/er/x.json": "ignored", "corpus_id/a.1.dar": "?"}
        ),
        "r1/corpus_br.zip": build_dataset_archive(BR_FILES),
        "r2/corpus_br.zip": build_dataset_archive(BR_FILES)[:-5],
        "r2/other.zip": build_dataset_archive(BR_FILES),
    }
    report = doi_links.from_archives(
        spark, str(write_files(tmp_path / "downloads", downloads)), str(tmp_path)
    )
    assert report == LoadReport(N_IDS, N_RESOLVED_RESOURCES, n_rejects=1)
    assert to_multiset(read_output_records(tmp_path)) == to_multiset(DOI_LINKS)
    assert rows(
        spark.read.parquet(f"{tmp_path}/rejects/json-files").select("reason")
    ) == [("not_a_zip",)]


def test_release_run_loads_each_listed_archive_once_and_reports_missing_downloads(
    spark, tmp_path
):
    add_rows(
        tmp_path,
        listing_pages=[
            (1, "site", day(0), sites.make_download_page(1, 2)),
            (2, "site", day(1), sites.make_download_page(3, 2)),
        ],
        api_responses=[
            *sites.make_article_responses(1, (1, "id")),
            *sites.make_article_responses(2, (1, "br")),
            *sites.make_article_responses(3, (1, "next")),
        ],
        zip_archives=[
            ("new/corpus_id.zip", "id", day(0), build_dataset_archive(ID_FILES)),
            ("new/corpus_br.zip", "br", day(0), build_dataset_archive(BR_FILES)),
            (
                "old/corpus_br.zip",
                "superseded",
                day(0),
                build_dataset_archive(BR_FILES),
            ),
            ("next/corpus_id.zip.part", "next", day(0), b""),
        ],
    )
    assert releases.run_release(spark, str(tmp_path), API_BASE) == CLEAN_LOAD_REPORT
    assert to_multiset(read_output_records(tmp_path)) == to_multiset(DOI_LINKS)
    assert rows(spark.read.parquet(f"{tmp_path}/rejects/not-downloaded")) == [("next",)]
