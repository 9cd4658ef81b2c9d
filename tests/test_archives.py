import hashlib
import zipfile
from unittest import mock

import pytest

from doiweave.errors import BadInputError
from doiweave.plans.unpacking import read_stored_members, unpack_archives
from doiweave.queries import extraction, resolution
from doiweave.session import overriding
from doiweave.sources import archives, zip_format
from doiweave.sources.large_files import PIECE_BYTES_SETTING
from tests.support import file_models
from tests.support.data import (
    add_rows,
    to_multiset,
    rows,
    read_table_rows,
    write_files,
    build_zip,
)


def expand_contents(spark, contents):
    return archives.expand_archives(
        spark.createDataFrame(
            list(contents.items()), "file_path STRING, content BINARY"
        )
    )


def test_extracts_only_files_with_safe_relative_paths(spark):
    names = ["d/", "/absolute", "../up", "d/../../up", "twice", "läs mig..txt", "twice"]
    content = build_zip(
        [(name, str(n)) for n, name in enumerate(names)] + [("empty", "")]
    )
    zip_without_utf8_flag = build_zip([("XX", "")]).replace(b"XX", "é".encode())
    members = archives.members(
        expand_contents(
            spark,
            {
                "v1.0/a.zip": content,
                "b.zip": zip_without_utf8_flag,
                "c.zip.part": content,
            },
        )
    )
    assert dict(rows(members.select("target_path", "content"))) == {
        "v1.0/a/twice": b"6",
        "v1.0/a/läs mig..txt": b"5",
        "v1.0/a/empty": b"",
        "b/é": b"",
    }


def test_corrupt_archive_yields_no_members(spark):
    valid_zip = build_zip(
        [("a", "good"), ("b", "shadowed"), ("b", "last")], zipfile.ZIP_STORED
    )
    # All but the last archive are intentionally corrupt.
    contents = {
        "null.zip": None,
        "page.zip": b"<html>",
        "cut.zip": valid_zip[:-30],
        "flipped.zip": valid_zip.replace(b"shadowed", b"SHADOWED"),
        "renamed.zip": valid_zip.replace(b"agood", b"zgood"),
        "hollow.zip": build_zip([]),
    }
    expanded_df = expand_contents(spark, contents)
    assert archives.members(expanded_df).isEmpty()
    assert dict(
        rows(archives.get_corrupt_archives(expanded_df).select("file_path", "reason"))
    ) == {
        "null.zip": "empty",
        "page.zip": "not_a_zip",
        "cut.zip": "not_a_zip",
        "flipped.zip": "bad_member",
        "renamed.zip": "bad_member",
    }


def test_archive_larger_than_batch_is_fully_extracted(spark):
    members = archives.members(
        expand_contents(
            spark, {"big.zip": build_zip((str(n), bytes(7 << 20)) for n in range(5))}
        )
    )
    assert to_multiset(members.selectExpr("member", "length(content)")) == to_multiset(
        (str(n), 7 << 20) for n in range(5)
    )


def build_corrupt_archive(compression: int) -> bytes:
    """Build a ZIP archive whose last member is corrupt."""
    content = bytearray(
        build_zip([(name, bytes(range(256)) * 4) for name in "abc"], compression)
    )
    content[content.index(b"PK\x01\x02") - 40] ^= 0xFF
    return bytes(content)


@pytest.mark.parametrize("piece_bytes", [500, 1 << 20])
def test_archives_on_disk_match_packed_archives_at_any_split_size(
    spark, tmp_path, piece_bytes
):
    valid_zip = build_zip(
        [(f"d/{n % 20}", f"<{n}>" * 50) for n in range(24)], zipfile.ZIP_STORED
    )
    codecs = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    downloads = {
        "a b%.zip": valid_zip,
        "_r2/_b.zip": b"prefix" + build_zip([("x", "y")], zipfile.ZIP_BZIP2),
    }
    # These archives are intentionally corrupt.
    downloads |= {
        "cut.zip": valid_zip[:-9],
        "tail.zip": valid_zip[99:],
        "tiny.zip": b"PK",
        "empty.zip": b"",
    }
    downloads |= {f"{codec}.zip": build_corrupt_archive(codec) for codec in codecs}
    with overriding(spark, {PIECE_BYTES_SETTING: str(piece_bytes)}):
        from_disk_df = archives.expand_archives(
            archives.resolve_downloads(spark, str(write_files(tmp_path, downloads)))
        )
    assert to_multiset(from_disk_df) == to_multiset(
        expand_contents(
            spark, {f"file:{tmp_path}/{name}": data for name, data in downloads.items()}
        )
    )
    assert dict(rows(from_disk_df.groupBy("fault").count())) == {
        None: 21,
        "not_a_zip": 3,
        "empty": 1,
        "bad_member": 4,
    }


def test_reads_central_directory_once_and_inflates_each_member_once():
    content = build_zip((str(n), "x" * 100) for n in range(50))
    with (
        mock.patch.object(
            archives, "read_directory", wraps=zip_format.read_directory
        ) as read_directory_spy,
        mock.patch.object(archives, "inflate", wraps=zip_format.inflate) as inflate_spy,
    ):
        batches = [
            split["members"]
            for split in archives._plan_ranges("a.zip", len(content), content, 500)
        ]
        entries = [
            archives._extract_range(
                "", None, batch, content[batch[0]["start"] : batch[-1]["stop"]]
            )
            for batch in batches
        ]
    assert (
        list(map(len, entries)),
        read_directory_spy.call_count,
        inflate_spy.call_count,
    ) == ([5] * 10, 1, 50)


@pytest.mark.parametrize(
    ("n_members", "n_prefix", "n_comment"),
    [(3, 0, 65_535), (3_000, 9, 0), (66_000, 99_999, 7)],
)
def test_locates_central_directory_of_any_size_from_archive_tail(
    n_members, n_prefix, n_comment
):
    base_zip = build_zip(
        [("large", bytes(200_000)), *((str(n), "") for n in range(n_members))],
        zipfile.ZIP_STORED,
    )
    content = (
        bytes(n_prefix)
        + base_zip[:-2]
        + n_comment.to_bytes(2, "little")
        + b"c" * n_comment
    )
    start = zip_format.find_directory_start(
        content[-zip_format.TAIL_BYTES :], len(content)
    )
    members = zip_format.read_directory(content[start:], len(content))
    assert start > 199_000 and len(members) == n_members + 1
    assert members == zip_format.read_directory(content, len(content))


def test_storage_error_is_raised_instead_of_reported_as_corruption(spark, mount):
    missing_file_df = spark.createDataFrame(
        [(f"{mount}/gone.zip", 1000)], "file_path STRING, length BIGINT"
    )
    with pytest.raises(Exception, match="FileNotFoundException"):
        archives.expand_archives(missing_file_df)


def test_inventory_flags_archives_without_loadable_data(spark, tmp_path):
    downloads = {
        "ready.zip": build_zip([("1/1.json", "{}"), ("index.json", "{}")]),
        "sliced.zip": build_zip([("corpus.1.dar", "abc")]),
        "hollow.zip": build_zip([]),
        "page.zip": b"<html>",
        "unfinished.zip.part": b"",
    }
    data_dir = add_rows(
        tmp_path,
        zip_archives=[
            (path, None, None, content) for path, content in downloads.items()
        ],
    )
    assert sorted(rows(extraction.archive_inventory(spark, data_dir))) == [
        ("hollow.zip", 0, 0, 0, "no_data"),
        ("page.zip", 0, 0, 0, "not_a_zip"),
        ("ready.zip", 1, 0, 4, "ready"),
        ("sliced.zip", 0, 1, 3, "needs_unpacking"),
    ]


def test_rerun_overwrites_members_unless_strict_mode_fails(spark, tmp_path):
    downloads = tmp_path / "downloads"
    output = str(tmp_path / "out")
    write_files(
        downloads,
        {"r1/a.zip": build_zip([("old", "1")]), "r1/notes.txt": "not an archive"},
    )
    unpack_archives(spark, str(downloads), output, strict=True)
    write_files(downloads, {"r1/a.zip": build_zip([("new", "2")]), "r2/b.zip": b""})

    with pytest.raises(BadInputError, match="r2/b.zip"):
        unpack_archives(spark, str(downloads), output, strict=True)
    assert rows(read_stored_members(spark, output).select("member")) == [("old",)]
    stored_df = unpack_archives(spark, str(downloads), output)
    assert rows(stored_df.select("target_path", "content")) == [
        (f"file:{downloads}/r1/a/new", b"2")
    ]

    other_downloads = write_files(
        tmp_path / "elsewhere", {"c.zip": build_zip([("other", "3")])}
    )
    assert sorted(
        rows(unpack_archives(spark, str(other_downloads), output).select("member"))
    ) == [("new",), ("other",)]
    write_files(other_downloads, {"c.zip": build_zip([])})
    assert rows(
        unpack_archives(spark, str(other_downloads), output).select("member")
    ) == [("new",)]
    write_files(downloads, {"r1/a.zip": b""})
    assert unpack_archives(spark, str(downloads), output).isEmpty()


def test_queries_on_sample_data(spark, sample_data):
    downloads = read_table_rows(sample_data, "zip_archives", "file_path", "content")
    expected_members = [
        (path, name, f"{path[:-4]}/{name}", len(data), hashlib.sha256(data).hexdigest())
        for path, content in downloads
        if path.endswith(".zip")
        for name, data in (file_models.unzip(content) or {}).items()
    ]
    assert to_multiset(extraction.scan_zip_members(spark, sample_data)) == to_multiset(
        expected_members
    )
    expected_links = file_models.extract_links_from_archives(downloads)
    assert to_multiset(
        resolution.zip_to_doi_citation_links(spark, sample_data)
    ) == to_multiset(expected_links)
    staged_df = resolution.unpack_then_extract(spark, sample_data).filter(
        "table_name = 'doi-citation-links'"
    )
    assert to_multiset(
        staged_df.select("source", "citing_title", "target")
    ) == to_multiset(expected_links)

    archived_nodes = [
        (
            path,
            pos,
            *(file_models.as_text(node.get(field)) for field in ("iri", "type", "id")),
        )
        for path, data in file_models.extract_archived_files(downloads, "corpus_id.zip")
        for pos, node in file_models.parse_graph_objects(data)
    ]
    unarchived_nodes = to_multiset(extraction.scan_id_nodes(spark, sample_data))
    assert to_multiset(
        extraction.union_shards(spark, sample_data)
    ) == unarchived_nodes + to_multiset(archived_nodes)
