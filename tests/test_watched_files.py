"""Test that streaming ingestion of a watched folder matches the batch job and records every file in the ledger."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from doiweave.cli import check_watched
from doiweave.errors import BadInputError
from doiweave.operators.extract import union_link_tables
from doiweave.plans import extraction
from doiweave.sources.csv_tables import (
    BR_CITATION_LINKS,
    BR_ID_LINKS,
    ID_DOI_MAP,
    read_csv_table,
)
from doiweave.streaming.json_files import BrLinksJob, IdDoiMapJob, ReleaseLoadJob
from tests.support.data import to_multiset, document, rows, write_files
from tests.support.failures import stopping_after_commit, stopping_before_commit
from tests.support.small_release import BR_FILES, DOI_LINKS, ID_FILES


def make_edge_case_files(make_node) -> dict:
    """Build test files, including names that Spark's file source skips. The last two are intentionally invalid."""
    names = ["a/1.json", "a/_2.json", "a/.3.json", "_b/4 %.json"]
    valid_files = {
        f"in/{name}": document(make_node(name, name), make_node("shared", name), 7)
        for name in names
    }
    return valid_files | {
        "in/a/empty.json": "",
        "in/a/latin.json": b'{"@graph": ["\xe9"]}',
    }


def test_watch_matches_latest_batch_row_per_id(spark, tmp_path, mount):
    write_files(
        tmp_path,
        make_edge_case_files(lambda iri, doi: {"iri": iri, "type": "doi", "id": doi}),
    )
    job = IdDoiMapJob(spark, f"{mount}/job")
    current_df = job.watch(f"{mount}/in/*/*.json", files_per_batch=3)
    assert extraction.extract_id_doi_map(spark, f"{mount}/in/*/*.json", mount) == 6
    latest_doi_by_id = dict(
        rows(
            read_csv_table(spark, mount, ID_DOI_MAP, with_order=True)
            .orderBy("ord")
            .drop("ord")
        )
    )
    assert len(latest_doi_by_id) == 5 and to_multiset(
        current_df.select("id", "doi")
    ) == to_multiset(latest_doi_by_id.items())
    assert to_multiset(job.rejects()) == to_multiset(
        spark.read.parquet(f"{mount}/rejects/id-files")
    )


def test_watch_matches_batch_links_and_rejects(spark, tmp_path, mount):
    write_files(
        tmp_path,
        make_edge_case_files(
            lambda iri, target: {
                "iri": iri,
                "identifier": target,
                "citation": [target] * 2,
            }
        ),
    )
    job = BrLinksJob(spark, f"{mount}/job")
    streamed_links = to_multiset(job.watch(f"{mount}/in/*/*.json").drop("file_path"))
    assert extraction.extract_br_links(spark, f"{mount}/in/*/*.json", mount, mount) == 6
    batch_links_df = union_link_tables(
        *(
            read_csv_table(spark, mount, table)
            for table in (BR_CITATION_LINKS, BR_ID_LINKS)
        )
    )
    assert streamed_links.total() == 24 and streamed_links == to_multiset(
        batch_links_df
    )
    assert to_multiset(job.rejects()) == to_multiset(
        spark.read.parquet(f"{mount}/rejects/br-files")
    )


def test_ledger_records_each_file_exactly_once_despite_failures_and_late_arrivals(
    spark, tmp_path, mount
):
    # The first three files are intentionally invalid or contain malformed records.
    edge_case_files = {
        "corpus_id/a/empty.json": "",
        "corpus_br/a/list.json": "[]",
        "corpus_br/a/_2.json": document(
            None, {"citation": [{}], "identifier": [[]]}, {"iri": "x", "citation": "y"}
        ),
        "corpus_br/a/none.json": document(),
        "corpus_br/a/deeper/3.json": document({"iri": "x", "citation": "y"}),
        "corpus_id/a/4.json.part": "",
        "_SUCCESS": "",
    }
    newest_file, oldest_file = (
        {path: ID_FILES[path]} for path in sorted(ID_FILES, reverse=True)
    )
    for files, inject_failure in [
        (BR_FILES | newest_file, stopping_after_commit),
        (edge_case_files, stopping_before_commit),
    ]:
        write_files(tmp_path, files)
        with inject_failure(), pytest.raises(StreamingQueryException):
            ReleaseLoadJob(spark, f"{mount}/job").watch(mount)
    write_files(tmp_path, oldest_file)
    job = ReleaseLoadJob(spark, f"{mount}/job")
    assert sorted(rows(job.watch(mount))) == [
        ("br", "corpus_br/a/1.json", "loaded", 7, 0, 20),
        ("br", "corpus_br/a/_2.json", "loaded", 3, 2, 1),
        ("br", "corpus_br/a/deeper/3.json", "ignored", 0, 0, 0),
        ("br", "corpus_br/a/list.json", "rejected", 0, 0, 0),
        ("br", "corpus_br/a/none.json", "loaded", 0, 0, 0),
        ("id", "corpus_id/a/1.json", "loaded", 8, 0, 5),
        ("id", "corpus_id/a/4.json.part", "ignored", 0, 0, 0),
        ("id", "corpus_id/a/empty.json", "rejected", 0, 0, 0),
        ("id", "corpus_id/b/2.json", "loaded", 3, 0, 3),
        ("other", "_SUCCESS", "ignored", 0, 0, 0),
    ]
    corpus = job.corpus()
    assert (
        corpus.id_dois.count(),
        corpus.id_links.count() + corpus.citations.count(),
    ) == (8, 21)
    assert to_multiset(corpus.doi_citation_links()) == to_multiset(DOI_LINKS)


def test_strict_watch_fails_on_bad_file_and_lenient_retry_reports_its_deletion(
    spark, tmp_path
):
    release_dir = write_files(
        tmp_path / "release", ID_FILES | {"corpus_id/a/empty.json": ""}
    )
    strict_job = ReleaseLoadJob(spark, f"{tmp_path}/job", strict=True)
    with pytest.raises(BadInputError, match="corpus_id/a/empty.json"):
        strict_job.watch(str(release_dir))
    assert strict_job.result().isEmpty()

    (release_dir / "corpus_id/a/empty.json").unlink()
    lenient_job = ReleaseLoadJob(spark, f"{tmp_path}/job")
    assert dict(
        rows(lenient_job.watch(str(release_dir)).groupBy("status").count())
    ) == {"loaded": 2, "rejected": 1}
    assert rows(lenient_job.rejects()) == [("id", "corpus_id/a/empty.json", -1, "gone")]


def test_watch_discovers_files_in_folder_created_after_start(spark, tmp_path):
    def wait_for(condition) -> None:
        deadline = time.monotonic() + 120
        while not (condition() or watch_future.done() or time.monotonic() > deadline):
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(
            IdDoiMapJob(spark, f"{tmp_path}/job").watch,
            f"{tmp_path}/in/*.json",
            "1 second",
        )
        wait_for(lambda: spark.streams.active)
        write_files(
            tmp_path, {"in/_1.part": document({"iri": "a", "type": "doi", "id": "b"})}
        )
        (tmp_path / "in/_1.part").rename(tmp_path / "in/_1.json")
        wait_for((tmp_path / "job/progress/commits/0").exists)
        for query in spark.streams.active:
            query.stop()
    assert rows(watch_future.result()) == [("a", "b", f"file:{tmp_path}/in/_1.json")]


@pytest.mark.parametrize(
    ("watched", "job", "pattern"),
    [
        ("identifiers", IdDoiMapJob, "/corpus_id/*/*.json"),
        ("release", ReleaseLoadJob, ""),
    ],
)
def test_reports_files_changed_after_ingestion(
    spark, tmp_path, mount, caplog, watched, job, pattern
):
    names = [
        "same.json",
        "grown.json",
        "touched.json",
        "removed.json",
        "growing.json.part",
    ]
    folder = write_files(
        tmp_path / "release/corpus_id/a", dict.fromkeys(names, document())
    )
    path = f"{mount}/release{pattern}"
    work_dir = f"{mount}/job"
    os.utime(folder / "grown.json", (0, 1000))
    job(spark, work_dir).watch(path)
    assert rows(check_watched(spark, watched, path, work_dir)) == []

    write_files(
        folder,
        dict.fromkeys(["grown.json", "_late.json", "growing.json.part"], document({})),
    )
    for name in ("grown.json", "touched.json"):
        os.utime(folder / name, (0, 1000))
    (folder / "removed.json").unlink()
    differences = check_watched(spark, watched, path, work_dir).collect()
    status_by_file = {
        row.file_path.rsplit("/", 1)[1]: row.status for row in differences
    }
    assert status_by_file == {
        "grown.json": "changed",
        "touched.json": "changed",
        "removed.json": "gone",
        "_late.json": "new",
    }
    job(spark, work_dir).watch(path)
    assert f"arrived: 2, such as {mount}/release/corpus_id/a/grown.json" in caplog.text
