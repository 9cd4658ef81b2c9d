"""Pack a release's JSON files into the Parquet tables of a data directory, which the built-in queries read.

Millions of small files are listed and opened only once. The tables are append-only, so a streaming reader sees each
file once and an interrupted job is safe to rerun. Concurrent writers are not supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr

from doiweave import filesystem
from doiweave.errors import MissingInputError, WriteConflictError
from doiweave.operators.keyed import union_all
from doiweave.scratch import materialize
from doiweave.sources.files import decode_files
from doiweave.sources.json_nodes import BR_FILES_PATTERN, ID_FILES_PATTERN
from doiweave.sources.listing import (
    CHANGED,
    GONE,
    NEW,
    compare_listings,
    list_files,
    repartition_listing,
)
from doiweave.sources.tables import PACKED_MARKER, read_packed_files, table_path
from doiweave.storage.in_tasks import read_file_content

_FILE_PATTERNS_BY_TABLE = {
    "id_json_files": ID_FILES_PATTERN,
    "br_json_files": BR_FILES_PATTERN,
}


def _compare_files_to_table(
    spark: SparkSession, root: str, data_dir: str, table: str
) -> DataFrame:
    """Compare a dataset's source files with those already in its table, matching on the path relative to ``root``."""
    listing = list_files(spark, root + _FILE_PATTERNS_BY_TABLE[table], allow_empty=True)
    path = table_path(data_dir, table)
    packed_files = (
        read_packed_files(spark, data_dir, table)
        if filesystem.exists(spark, path)
        else None
    )
    if packed_files is not None and "length" not in packed_files.columns:
        raise WriteConflictError(
            f"{path} was written by another job and cannot be added to."
        )
    relative_listing = listing.withColumn(
        "file_path", substr("file_path", lit(len(root) + 1))
    )
    return materialize(
        compare_listings(packed_files, relative_listing).withColumn(
            "table", lit(table)
        ),
        "compared-files",
    )


def pack_release(spark: SparkSession, release_dir: str, data_dir: str) -> DataFrame:
    """Append a release's new JSON files to a data directory, and return file counts by ``table`` and ``status``.

    A file is ``new``, ``unchanged``, or ``gone`` if it exists only in the table. Invalid files are packed too, so all
    jobs report them just as they would for unpacked input. If a file has changed since packing, nothing is written.
    """
    root = filesystem.qualify_path(spark, release_dir).rstrip("/") + "/"
    diffs_by_table = {
        table: _compare_files_to_table(spark, root, data_dir, table)
        for table in _FILE_PATTERNS_BY_TABLE
    }
    files = union_all(diffs_by_table.values())
    if files.filter(col("status") != GONE).isEmpty():
        raise MissingInputError(
            f"Nothing in {release_dir} matches {' or '.join(_FILE_PATTERNS_BY_TABLE.values())}."
        )
    for changed_file in files.filter(col("status") == CHANGED).take(1):
        raise WriteConflictError(
            f"{changed_file.file_path} has changed since it was packed. Pack into a new data folder."
        )

    for table, diff in diffs_by_table.items():
        filesystem.touch(spark, f"{table_path(data_dir, table)}/{PACKED_MARKER}")
        new_files = repartition_listing(
            diff.filter(col("status") == NEW).select(
                "file_path", "modified_at", "length"
            )
        )
        with_content = new_files.withColumn(
            "content", read_file_content(spark, concat(lit(root), "file_path"))
        )
        decode_files(with_content).write.mode("append").parquet(
            table_path(data_dir, table)
        )
    return files.groupBy("table", "status").count().orderBy("table", "status")
