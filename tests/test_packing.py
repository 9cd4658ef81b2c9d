"""Test that a packed release produces the same results as its raw files and that repacking is incremental."""

import os

import pytest

from doiweave.cli import main
from doiweave.errors import MissingInputError, WriteConflictError
from doiweave.plans.checks import check_json
from doiweave.plans.packing import pack_release
from doiweave.plans.staged import StagedRun
from doiweave.queries import inputs, resolution, streams
from doiweave.sources.files import fingerprint_expr
from doiweave.sources.json_nodes import BR_FILES_PATTERN, ID_FILES_PATTERN
from doiweave.streaming.json_files import ReleaseLoadJob
from tests.support.data import add_rows, to_multiset, day, document, rows, write_files
from tests.support.small_release import BR_FILES, DOI_LINKS, ID_FILES, N_IDS

# Intentionally unparseable or invalid files.
BAD_FILES = {
    "corpus_id/a/empty.json": "",
    "corpus_br/_b/latin.json": b'{"@graph": ["\xe9"]}',
    "corpus_br/a/_2.json": document({"title": "no iri"}),
}


def test_packed_release_yields_same_links_and_rejects_as_raw_files(
    spark, tmp_path, mount
):
    write_files(tmp_path / "release", ID_FILES | BR_FILES | BAD_FILES)
    release_dir = f"{mount}/release"
    data_dir = f"{mount}/data"
    assert main(["pack", release_dir, data_dir]) == 0
    assert to_multiset(resolution.doi_citation_links(spark, data_dir)) == to_multiset(
        DOI_LINKS
    )
    packed_rejects = rows(
        check_json(
            spark,
            inputs.read_id_files(spark, data_dir),
            inputs.read_br_files(spark, data_dir),
        )
    )
    raw_rejects_df = check_json(
        spark, f"{release_dir}/{ID_FILES_PATTERN}", f"{release_dir}/{BR_FILES_PATTERN}"
    )
    assert len(packed_rejects) == 3
    assert to_multiset(raw_rejects_df) == to_multiset(
        (dataset, f"{release_dir}/{path}", *details)
        for dataset, path, *details in packed_rejects
    )
    streams.stream_load_ledger(spark, data_dir, f"{mount}/job")
    assert to_multiset(ReleaseLoadJob(spark, f"{mount}/job").rejects()) == to_multiset(
        packed_rejects
    )

    files_df = inputs.read_id_files(spark, data_dir)
    assert (
        "content"
        not in files_df.agg(fingerprint_expr(files_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_appends_only_new_files_and_rejects_modified_files(spark, tmp_path):
    (first_path, second_path), release_dir, data_dir = (
        sorted(ID_FILES),
        tmp_path / "release",
        f"{tmp_path}/data",
    )
    # Simulate the partial output of a run interrupted before its first commit.
    write_files(
        tmp_path / "data/id_json_files.parquet",
        {"_PACKED": "", "_temporary/part-0.parquet": ""},
    )
    write_files(release_dir, {second_path: ID_FILES[second_path]})
    assert rows(pack_release(spark, str(release_dir), data_dir)) == [
        ("id_json_files", "new", 1)
    ]
    (
        write_files(release_dir, {first_path: ID_FILES[first_path]}) / second_path
    ).unlink()
    assert rows(pack_release(spark, str(release_dir), data_dir)) == [
        ("id_json_files", "gone", 1),
        ("id_json_files", "new", 1),
    ]

    os.utime(write_files(release_dir, BR_FILES) / first_path, (0, 1000))
    with pytest.raises(WriteConflictError, match=first_path):
        pack_release(spark, str(release_dir), data_dir)
    assert to_multiset(
        inputs.read_id_files(spark, data_dir).select("file_path", "content")
    ) == to_multiset(ID_FILES.items())
    assert (
        inputs.read_br_files(spark, data_dir).isEmpty()
        and streams.stream_id_doi_map(spark, data_dir).count() == N_IDS
    )


def test_rejects_missing_release_and_table_written_by_another_job(spark, tmp_path):
    data_dir = add_rows(
        tmp_path / "data", id_json_files=[("corpus_id/a/1.json", day(0), document())]
    )
    for invalid_release_dir in (f"{tmp_path}/absent", data_dir):
        with pytest.raises(MissingInputError):
            pack_release(spark, invalid_release_dir, f"{tmp_path}/unwritten")
    assert not (tmp_path / "unwritten").exists()
    with pytest.raises(WriteConflictError, match="another job"):
        pack_release(spark, str(write_files(tmp_path / "release", ID_FILES)), data_dir)


def test_stage_reruns_only_when_table_without_length_column_changes(spark, tmp_path):
    def run_stage_and_list_part_files() -> set:
        StagedRun(
            spark,
            f"{tmp_path}/work",
            id_files=inputs.read_id_files(spark, f"{tmp_path}/data"),
        ).extract_identifiers()
        return set(tmp_path.glob("work/id-doi-map/*.csv"))

    first_row, second_row = (
        (path, day(0), content) for path, content in ID_FILES.items()
    )
    add_rows(tmp_path / "data", id_json_files=[first_row])
    part_files = run_stage_and_list_part_files()
    assert part_files and run_stage_and_list_part_files() == part_files
    add_rows(tmp_path / "data", id_json_files=[second_row])
    assert run_stage_and_list_part_files().isdisjoint(part_files)
