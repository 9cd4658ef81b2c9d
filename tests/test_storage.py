"""Tests for listing, reading and writing files in tasks, on a file system accessible only through the Spark session."""

import pytest
from pyspark.sql.functions import col, expr, lit

from doiweave.session import overriding
from doiweave.storage.in_tasks import file_bytes, list_folders, write_files
from tests.support import data
from tests.support.data import rows


def chunks(spark, mount, *file_chunks):
    chunk_rows = [
        (f"{mount}/out/{name}", content, n)
        for n, (name, content) in enumerate(file_chunks)
    ]
    return spark.createDataFrame(
        chunk_rows, "file_path STRING, content BINARY, n INT"
    ).coalesce(1)


def test_lists_special_file_names_and_reads_byte_ranges(spark, tmp_path, mount):
    data.write_files(
        tmp_path,
        {"_a": "0123456789", ".b [1]%20*": "xyz", "empty": "", "folder/c": "c"},
    )
    entries = list_folders(spark.range(1).select(lit(mount).alias("file_path")))
    assert rows(entries.filter("is_folder").select("file_path")) == [
        (f"{mount}/folder",)
    ]
    second_half = file_bytes(
        spark, col("file_path"), expr("length DIV 2"), col("length")
    )
    actual = dict(
        rows(entries.filter("NOT is_folder").select("file_path", second_half))
    )
    assert actual == {
        f"{mount}/_a": b"56789",
        f"{mount}/.b [1]%20*": b"yz",
        f"{mount}/empty": b"",
    }


@pytest.mark.parametrize(
    ("name", "failure"), [("short", "EOFException"), ("gone", "FileNotFoundException")]
)
def test_unreadable_file_fails_task(spark, tmp_path, mount, name, failure):
    data.write_files(tmp_path, {"short": "abc"})
    with pytest.raises(Exception, match=failure):
        spark.range(1).select(
            file_bytes(spark, lit(f"{mount}/{name}"), lit(0), lit(4))
        ).collect()


def test_file_writes_are_atomic_and_idempotent(spark, tmp_path, mount):
    written = write_files(
        chunks(
            spark, mount, ("a", b"\xff\n"), ("a", b"\0"), ("a", None), ("empty", None)
        )
    )
    assert (
        rows(written)
        == rows(written)
        == [(f"{mount}/out/a", 2), (f"{mount}/out/empty", 3)]
    )
    with pytest.raises(Exception, match="No row closes"):
        write_files(chunks(spark, mount, ("unfinished", b"half"))).collect()
    assert {file.name: file.read_bytes() for file in tmp_path.glob("out/[!.]*")} == {
        "a": b"\xff\n\0",
        "empty": b"",
    }


def test_write_fails_on_existing_file_with_same_length_but_different_content(
    spark, tmp_path
):
    # A local file system that, like HDFS, does not rename onto an existing file.
    file_system = "org.apache.hadoop.hive.ql.io.ProxyLocalFileSystem"
    prefix = bytes(3 << 19)

    def write(suffix: bytes) -> None:
        write_files(
            chunks(spark, tmp_path.as_uri(), ("a", prefix), ("a", suffix), ("a", None))
        ).collect()

    with overriding(
        spark, {"fs.file.impl": file_system, "fs.file.impl.disable.cache": "true"}
    ):
        write(b"old")
        write(b"old")
        with pytest.raises(Exception, match="A different file is in the way"):
            write(b"new")
    assert {file.name: file.read_bytes() for file in tmp_path.glob("out/[!.]*")} == {
        "a": prefix + b"old"
    }
