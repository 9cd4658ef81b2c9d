from pathlib import Path
from urllib.parse import urlparse

import pytest

from doiweave.cli import COMMANDS, build_parser, main
from doiweave.scratch import new_scratch_path
from doiweave.sources.csv_tables import DOI_CITATION_LINKS, read_csv_table
from doiweave.streaming.json_files import IdDoiMapJob
from tests.support.data import add_rows, to_multiset, run_reference_sql, write_files
from tests.support.small_release import (
    BR_FILES,
    DOI_LINKS,
    ID_FILES,
    N_IDS,
    build_dataset_archive,
)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"doiweave {command}" in capsys.readouterr().out


def test_job_writes_output_and_cleans_up_scratch_tables(spark, tmp_path):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "table")).path).parent
    paths_before = set(scratch_dir.glob("*"))
    write_files(tmp_path, ID_FILES | BR_FILES)
    assert (
        main(
            [
                "from-json",
                f"{tmp_path}/corpus_id/*/*.json",
                f"{tmp_path}/corpus_br/*/*.json",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert to_multiset(
        read_csv_table(spark, str(tmp_path), DOI_CITATION_LINKS)
    ) == to_multiset(DOI_LINKS)
    assert set(scratch_dir.iterdir()) == paths_before


def test_incremental_unpack_then_staged_run_matches_direct_job(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {
            "r1/corpus_id.zip": build_dataset_archive(ID_FILES),
            "r2/corpus_br.zip": build_dataset_archive(BR_FILES),
        },
    )
    work_dir = f"{tmp_path}/work"
    direct_dir = f"{tmp_path}/direct"
    assert [
        main(["unpack", f"{tmp_path}/in/{folder}", work_dir])
        for folder in ("r2", "r1", "r2")
    ] == [0, 0, 0]
    assert (
        main(["staged", "all", work_dir])
        == main(["from-archives", f"{tmp_path}/in", direct_dir])
        == 0
    )
    for folder in (work_dir, direct_dir):
        assert to_multiset(
            read_csv_table(spark, folder, DOI_CITATION_LINKS)
        ) == to_multiset(DOI_LINKS)


def test_invalid_input_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert main(["staged", "dois", str(tmp_path), "--strict"]) == 1
    assert "id-doi-map is missing or half written" in caplog.text


def test_query_writes_to_directory_named_after_query(spark, small_data, tmp_path):
    assert main(["query", "mutual_citations", small_data, str(tmp_path)]) == 0
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/mutual_citations")
    ) == to_multiset(run_reference_sql("mutual_citations", small_data))


def test_export_after_merge_into_empty_store_matches_batch_job(spark, tmp_path):
    data_dir = add_rows(write_files(tmp_path, ID_FILES | BR_FILES))
    store_dir = f"{tmp_path}/store"
    assert main(["export", store_dir, str(tmp_path)]) == 1
    assert (
        main(
            [
                "merge",
                data_dir,
                store_dir,
                f"{tmp_path}/corpus_id/*",
                f"{tmp_path}/corpus_br/*",
                "first",
            ]
        )
        == 0
    )
    assert main(["export", store_dir, str(tmp_path)]) == 0
    assert to_multiset(
        read_csv_table(spark, str(tmp_path), DOI_CITATION_LINKS)
    ) == to_multiset(DOI_LINKS)


def test_watch_ingests_available_files(spark, tmp_path):
    write_files(tmp_path, ID_FILES)
    assert (
        main(
            [
                "watch",
                "identifiers",
                f"{tmp_path}/corpus_id/*/*.json",
                f"{tmp_path}/job",
            ]
        )
        == 0
    )
    assert IdDoiMapJob(spark, f"{tmp_path}/job").result().count() == N_IDS


def test_export_of_watched_release_matches_batch_job(spark, tmp_path):
    release_dir = write_files(tmp_path / "release", ID_FILES | BR_FILES)
    work_dir = f"{tmp_path}/work"
    assert (
        main(["export-watched", work_dir, str(tmp_path)])
        == main(["watch-release", str(release_dir), str(tmp_path)])
        == 1
    )
    assert (
        main(["watch-release", str(release_dir), work_dir])
        == main(["export-watched", work_dir, str(tmp_path)])
        == 0
    )
    assert to_multiset(
        read_csv_table(spark, str(tmp_path), DOI_CITATION_LINKS)
    ) == to_multiset(DOI_LINKS)
