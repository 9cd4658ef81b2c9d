"""Tests for incremental refresh of an unpacked corpus: files read, written and deleted, and crash recovery."""

import hashlib
import os
import random
import re
from contextlib import contextmanager
from unittest import mock

import pytest

from doiweave.errors import BadInputError
from doiweave.plans.staged import StagedRun
from doiweave.plans.unpacking import (
    refresh_archives,
    read_stored_members,
    unpack_archives,
)
from doiweave.queries.extraction import refresh_unpacked_corpus
from doiweave.session import overriding
from doiweave.sinks import member_table
from doiweave.sources import archives
from doiweave.sources.csv_tables import DOI_CITATION_LINKS, read_csv_table
from tests.support import file_models
from tests.support.data import (
    add_rows,
    to_multiset,
    rows,
    read_table_rows,
    write_files,
    build_zip,
)
from tests.support.failures import SimulatedCrash
from tests.support.small_release import (
    BR_FILES,
    DOI_LINKS,
    ID_FILES,
    build_dataset_archive,
)


@contextmanager
def opened_archives(root: str):
    """Yield a list that collects the paths, relative to ``root``, of archives extracted inside the block."""
    opened = []

    def record_and_expand(archives_df, expand=archives.expand_archives):
        opened.extend(
            sorted(
                path.removeprefix(f"{root}/")
                for (path,) in rows(archives_df.select("file_path"))
            )
        )
        return expand(archives_df)

    with mock.patch.object(archives, "expand_archives", record_and_expand):
        yield opened


def build_random_archive(seed: int, n_bytes: int = 100_000) -> bytes:
    return build_zip([("noise", random.Random(seed).randbytes(n_bytes))])


def get_stored_file_sizes(work_dir) -> dict:
    return {
        path: path.stat().st_size
        for path in work_dir.glob("archive-members/**/*.parquet")
    }


def test_rerun_extracts_and_replaces_only_changed_archives(spark, tmp_path, mount):
    def unpack() -> list[str]:
        with overriding(
            spark, {member_table.PACK_BYTES_SETTING: "200000"}
        ), opened_archives(f"{mount}/in") as opened:
            unpack_archives(spark, f"{mount}/in", f"{mount}/work")
        return opened

    write_files(tmp_path, {f"in/{n}.zip": build_random_archive(n) for n in range(12)})
    assert len(unpack()) == 12
    sizes_before = get_stored_file_sizes(tmp_path / "work")
    os.utime(tmp_path / "in/1.zip", (0, 1000))
    assert unpack() == [] and get_stored_file_sizes(tmp_path / "work") == sizes_before

    # Change the content while keeping the same file size and modification time.
    os.utime(
        write_files(tmp_path, {"in/1.zip": build_random_archive(99)}) / "in/1.zip",
        (0, 1000),
    )
    assert unpack() == ["1.zip"]
    sizes_after = get_stored_file_sizes(tmp_path / "work")
    assert (
        len({path.parent for path in sizes_before.keys() ^ sizes_after.keys()})
        == 1
        < len({path.parent for path in sizes_after})
    )
    assert sum(sizes_after.values()) == pytest.approx(
        sum(sizes_before.values()), abs=20_000
    )
    contents = dict(
        rows(
            read_stored_members(spark, f"{mount}/work").select("target_path", "content")
        )
    )
    assert contents == {
        f"{mount}/in/{n}/noise": random.Random(99 if n == 1 else n).randbytes(10**5)
        for n in range(12)
    }


def test_crash_during_partition_overwrite_loses_no_data(spark, tmp_path):
    def delete_packs_and_crash(*args):
        for part in tmp_path.glob("work/archive-members/packs/*/*.parquet"):
            part.unlink()
        raise SimulatedCrash

    work_dir = f"{tmp_path}/work"
    expected = to_multiset([("new",), ("neighbour",)])
    write_files(
        tmp_path,
        {
            "in/r1/a.zip": build_zip([("old", "")]),
            "in/r2/b.zip": build_zip([("neighbour", "")]),
        },
    )
    unpack_archives(spark, f"{tmp_path}/in", work_dir)
    write_files(tmp_path, {"in/r1/a.zip": build_zip([("new", "")])})
    with mock.patch.object(
        member_table, "overwrite_partitions", delete_packs_and_crash
    ), pytest.raises(SimulatedCrash):
        unpack_archives(spark, f"{tmp_path}/in/r1", work_dir)
    assert (
        to_multiset(read_stored_members(spark, work_dir).select("member")) == expected
    )
    assert (
        to_multiset(
            unpack_archives(spark, f"{tmp_path}/in/r1", work_dir).select("member")
        )
        == expected
    )
    assert (
        to_multiset(
            spark.read.parquet(f"{work_dir}/archive-members/packs")
            .select("member")
            .dropna()
        )
        == expected
    )


def test_refresh_uses_latest_valid_version_and_feeds_staged_run(spark, tmp_path, mount):
    def refresh(**options) -> tuple[list[str], dict]:
        with opened_archives(f"{mount}/in") as opened:
            changes = refresh_archives(spark, f"{mount}/in", f"{mount}/work", **options)
        return opened, dict(rows(changes.groupBy("action").count()))

    initial_versions = {
        "v8.0/corpus_id.zip": build_zip([]),
        "v9.0/corpus_id.zip": build_random_archive(0),
    }
    write_files(
        tmp_path / "in",
        initial_versions | {"corpus_br.zip": build_dataset_archive(BR_FILES)},
    )
    assert (
        refresh()[1] == {"added": 2}
        and sum(get_stored_file_sizes(tmp_path / "work").values()) > 100_000
    )

    # The latest download is intentionally corrupt.
    write_files(
        tmp_path / "in",
        {
            "v10.0/corpus_id.zip": build_dataset_archive(ID_FILES),
            "v11.0/corpus_id.zip": b"<html>",
        },
    )
    with pytest.raises(BadInputError, match="v11.0/corpus_id.zip"):
        refresh(strict=True)
    assert refresh() == (
        ["v10.0/corpus_id.zip", "v11.0/corpus_id.zip"],
        {"added": 2, "removed": 1, "kept": 1},
    )
    assert sum(get_stored_file_sizes(tmp_path / "work").values()) < 50_000
    StagedRun(spark, f"{mount}/work").run()
    assert to_multiset(
        read_csv_table(spark, f"{mount}/work", DOI_CITATION_LINKS)
    ) == to_multiset(DOI_LINKS)


def compute_expected_changes(downloads) -> list[tuple]:
    versions_by_folder, changes = {}, []
    for path, content in downloads:
        if (
            path.endswith(".zip")
            and (members := file_models.unzip(content)) is not None
        ):
            match = re.fullmatch(r"(.*)/v([0-9]+)\.0/([^/]*)\.zip", path)
            folder, version = (
                (f"{match[1]}/{match[3]}", int(match[2])) if match else (path[:-4], 0)
            )
            versions_by_folder.setdefault(folder, []).append((version, path, members))
    for folder, versions in versions_by_folder.items():
        (_, _, before), (_, path, after) = min(versions), max(versions)
        changes += [
            (folder, name, "removed", path, None, None)
            for name in before.keys() - after.keys()
        ]
        for name, data in after.items():
            action = (
                "added"
                if name not in before
                else "kept" if before[name] == data else "changed"
            )
            changes.append(
                (
                    folder,
                    name,
                    action,
                    path,
                    len(data),
                    hashlib.sha256(data).hexdigest(),
                )
            )
    return changes


def test_change_report_matches_diff_of_first_and_last_versions(
    spark, sample_data, tmp_path
):
    edge_case_versions = {
        "x/a.zip": build_zip([("same", "1"), ("other", "1"), ("dropped", "")]),
        "x/v007.0/a.zip": build_zip([("never", "")]),
        "x/v7.0/a.zip": build_zip([("same", "1"), ("other", "2"), ("Same", "")]),
        "x/v9.0/b.zip": build_zip([("emptied", "1")]),
        f"x/v{10**30}.0/b.zip": build_zip([]),
        "x/v2.1/a.zip": build_zip([("apart", "")]),
        "x/v.0/a.zip": build_zip([("apart", "")]),
        "x/v0.0/c.zip": build_zip([("only", "")]),
        "x/v1.0/c.zip": None,
    }
    downloads = [
        *read_table_rows(sample_data, "zip_archives", "file_path", "content"),
        *edge_case_versions.items(),
    ]
    data_dir = add_rows(
        tmp_path,
        zip_archives=[(path, None, None, content) for path, content in downloads],
    )
    expected = compute_expected_changes(downloads)
    assert {change[2] for change in expected} == {"added", "removed", "changed", "kept"}
    assert to_multiset(refresh_unpacked_corpus(spark, data_dir)) == to_multiset(
        expected
    )
