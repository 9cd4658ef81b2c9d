"""ZIP extraction on executors. Each archive is accepted or rejected as a whole.

An archive is either stored inline in a row or as a standalone file. A standalone archive may be of any size: its
central directory is read once and its members are distributed across tasks. Each member is decompressed once and
verified in the same pass.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from doiweave.functions.paths import archive_stem, file_name, matches_glob
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.scratch import materialize, materialize_with_metrics
from doiweave.sources.files import WHOLE_FILE, Files, decode_files
from doiweave.sources.large_files import (
    flat_map_files,
    piece_bytes,
    repartition_by_bytes,
)
from doiweave.sources.listing import list_files
from doiweave.sources.zip_format import (
    CORRUPT_ARCHIVE_ERRORS,
    MEMBER_TYPE,
    TAIL_BYTES,
    find_directory_start,
    inflate,
    read_directory,
)
from doiweave.storage.in_tasks import file_bytes

ARCHIVE_SUFFIX = ".zip"
JSON_MEMBERS_PATTERN = "*/*.json"

_ENTRY = pa.schema(
    {
        "archive_path": pa.string(),
        "member": pa.string(),
        "content": pa.binary(),
        "fault": pa.string(),
    }
)
_DIRECTORY = pa.schema(
    {"file_path": pa.string(), "length": pa.int64(), "start": pa.int64()}
)
_MEMBER_RANGE = pa.schema(
    {
        "archive_path": pa.string(),
        "fault": pa.string(),
        "members": pa.list_(MEMBER_TYPE),
        "n_bytes": pa.int64(),
    }
)


def _try_read_directory(tail: bytes, length: int) -> tuple[list[dict], str | None]:
    try:
        return read_directory(tail, length), None
    except CORRUPT_ARCHIVE_ERRORS:
        return [], "not_a_zip" if length else "empty"


def _inflate_members(
    archive_path: str, members: list[dict], data: bytes, offset: int = 0
) -> list[dict]:
    """Decompress ``members`` from ``data``, which starts at byte ``offset`` of the archive.

    Returns one entry per named member, or a single ``fault`` entry if any member is corrupt.
    """
    try:
        contents = [
            inflate(member, data[member["start"] - offset : member["stop"] - offset])
            for member in members
        ]
    except CORRUPT_ARCHIVE_ERRORS:
        return [{"archive_path": archive_path, "fault": "bad_member"}]
    named_contents = (
        (member["name"], content)
        for member, content in zip(members, contents)
        if member["name"]
    )
    return [
        {"archive_path": archive_path, "member": name, "content": content}
        for name, content in named_contents
    ]


def _extract_archive(file_path: str, content: bytes | None) -> list[dict]:
    members, fault = _try_read_directory(content or b"", len(content or b""))
    return (
        [{"archive_path": file_path, "fault": fault}]
        if fault
        else _inflate_members(file_path, members, content)
    )


def _locate_directory(file_path: str, length: int, tail: bytes) -> list[dict]:
    return [
        {
            "file_path": file_path,
            "length": length,
            "start": find_directory_start(tail, length),
        }
    ]


def _read_central_directories(listing_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``length`` and ``directory`` bytes for standalone archives, without reading members."""
    spark = listing_df.sparkSession
    path = col("file_path")
    length = col("length")
    tail = file_bytes(spark, path, greatest(length - TAIL_BYTES, lit(0)), length)
    offsets_df = flat_map_files(
        listing_df.select(path, length, tail.alias("tail")),
        _locate_directory,
        _DIRECTORY,
    )
    return offsets_df.select(
        path, length, file_bytes(spark, path, col("start"), length).alias("directory")
    )


def _plan_ranges(
    file_path: str, length: int, directory: bytes, max_bytes: int
) -> Iterator[dict]:
    """Split an archive's central directory into contiguous member ranges of about ``max_bytes`` uncompressed."""
    members, fault = _try_read_directory(directory, length)
    if fault:
        yield {"archive_path": file_path, "fault": fault}
    start = n_bytes = 0
    for stop, member in enumerate(members, 1):
        n_bytes += min(
            max(member["file_size"], member["stop"] - member["start"]), max_bytes
        )
        if n_bytes >= max_bytes or stop == len(members):
            yield {
                "archive_path": file_path,
                "members": members[start:stop],
                "n_bytes": n_bytes,
            }
            start, n_bytes = stop, 0


def _extract_range(
    archive_path: str, fault: str | None, members: list[dict], data: bytes
) -> list[dict]:
    if fault:
        return [{"archive_path": archive_path, "fault": fault}]
    return _inflate_members(archive_path, members, data, members[0]["start"])


def _extract_by_ranges(listing_df: DataFrame) -> DataFrame:
    """Extract standalone archives in parallel by member range.

    Entries are materialized so that all of an archive's entries can be dropped if any task finds it corrupt.
    """
    spark = listing_df.sparkSession
    planned_df = flat_map_files(
        _read_central_directories(listing_df).select("*", lit(piece_bytes(spark))),
        _plan_ranges,
        _MEMBER_RANGE,
    )
    ranges_df, metrics = materialize_with_metrics(
        planned_df, "member-ranges", n_bytes=F.sum("n_bytes")
    )
    keyed_df = ranges_df.withColumn("start", expr("get(members, 0).start"))
    data = file_bytes(
        spark,
        col("archive_path"),
        col("start"),
        expr("try_element_at(members, -1).stop"),
    )
    repartitioned_df = repartition_by_bytes(
        keyed_df, metrics["n_bytes"] or 0, "archive_path", "start"
    )
    range_data_df = repartitioned_df.select(
        "archive_path", "fault", "members", data.alias("data")
    )
    entries_df = materialize(
        flat_map_files(range_data_df, _extract_range, _ENTRY), "archive-entries"
    )
    corrupt_df = materialize(
        entries_df.select("archive_path", "fault").na.drop().distinct(),
        "archive-faults",
    )
    return union_all(
        [lookup_join(entries_df, corrupt_df, "archive_path", "left_anti"), corrupt_df]
    )


def resolve_downloads(spark: SparkSession, downloads: Files) -> DataFrame:
    """List a download folder recursively without reading file contents. A DataFrame is returned unchanged."""
    return (
        downloads
        if isinstance(downloads, DataFrame)
        else list_files(spark, downloads, recursive=True)
    )


def is_finished_download(path: Column) -> Column:
    """Check for the archive suffix, which a download only gets once it is complete."""
    return path.endswith(ARCHIVE_SUFFIX)


def is_valid_archive(content: Column) -> Column:
    """Check whether ``content`` is a complete ZIP archive whose members all pass checksum validation."""

    @arrow_udf("boolean")
    def is_valid_zip(contents: pa.Array) -> pa.Array:
        extracted = (_extract_archive("", archive.as_py()) for archive in contents)
        return pa.array(
            (all("fault" not in entry for entry in entries) for entries in extracted),
            pa.bool_(),
        )

    return is_valid_zip(content)


def expand_archives(archives: DataFrame) -> DataFrame:
    """Extract completed downloads into one row per member file, or a single ``fault`` row for a corrupt archive.

    Directory entries and unsafe names (path traversal) are skipped. For duplicate names, the last entry is kept.
    """
    completed_df = archives.filter(is_finished_download(col("file_path")))
    if "content" not in completed_df.columns:
        return _extract_by_ranges(completed_df)
    return flat_map_files(
        completed_df.select("file_path", "content"), _extract_archive, _ENTRY
    )


def compute_fingerprints(archives: DataFrame) -> DataFrame:
    """Return ``archive_path``, ``length`` and a content ``fingerprint`` for each archive, without decompressing it.

    For a standalone archive, only the central directory is read, as it lists each member's name, size and checksum.
    """
    if "content" in archives.columns:
        fingerprints_df = archives.selectExpr(
            "file_path", "bigint(length(content))", "sha2(content, 256)"
        )
    else:
        fingerprints_df = _read_central_directories(archives).selectExpr(
            "file_path", "length", "length || '-' || sha2(directory, 256)"
        )
    return fingerprints_df.toDF("archive_path", "length", "fingerprint")


def _target_path() -> Column:
    return concat(archive_stem("archive_path"), lit("/"), "member")


def members(entries_df: DataFrame) -> DataFrame:
    """Return ``archive_path``, ``member``, ``target_path`` and ``content`` for the members of valid archives.

    ``target_path`` places each member under a folder named after its archive.
    """
    valid_df = entries_df.filter(col("fault").isNull())
    return valid_df.select(
        "archive_path", "member", _target_path().alias("target_path"), "content"
    )


def select_stored_json_members(members_df: DataFrame, archive_name: str) -> DataFrame:
    """Return the JSON files among the stored :func:`members` of all archives named ``archive_name``, as a file set."""
    json_df = members_df.filter(
        (file_name("archive_path") == archive_name)
        & matches_glob("member", JSON_MEMBERS_PATTERN)
    )
    return decode_files(
        json_df.selectExpr("target_path AS file_path", "sha256", "content")
    )


def extract_json_members(archives: DataFrame, archive_name: str) -> DataFrame:
    """Extract the JSON files from all archives named ``archive_name``, as a file set.

    Files are rebalanced to avoid skew: one archive may hold much of the corpus, and parsing costs far more than
    extraction. A corrupt archive appears as a single file with a ``read_fault``.
    """
    entries_df = expand_archives(
        archives.filter(file_name("file_path") == archive_name)
    )
    selected_df = entries_df.filter(
        col("fault").isNotNull() | matches_glob("member", JSON_MEMBERS_PATTERN)
    )
    file_path = coalesce(_target_path(), "archive_path").alias("file_path")
    files_df = selected_df.select(
        file_path, "content", col("fault").alias("read_fault")
    )
    return decode_files(files_df.hint("rebalance", "file_path"))


def build_inventory(archives: DataFrame) -> DataFrame:
    """Return the JSON file count, DAR slice count, uncompressed size and ``status`` of each completed download.

    The status is the archive's ``fault`` if it is corrupt, ``ready`` if it has JSON files, ``needs_unpacking`` if it
    only has DAR slices (which the jobs cannot read and silently skip), and ``no_data`` otherwise.
    """
    paths_df = archives.filter(is_finished_download(col("file_path"))).selectExpr(
        "file_path AS archive_path"
    )
    n_json_files = count_if(matches_glob("member", JSON_MEMBERS_PATTERN))
    n_dar_slices = count_if(col("member").endswith(".dar"))
    status = (
        when(n_json_files > 0, "ready")
        .when(n_dar_slices > 0, "needs_unpacking")
        .otherwise("no_data")
    )
    return (
        union_all([expand_archives(archives), paths_df])
        .groupBy("archive_path")
        .agg(
            n_json_files.alias("n_json_files"),
            n_dar_slices.alias("n_dar_slices"),
            coalesce(F.sum(F.length("content")), lit(0)).alias("n_bytes"),
            coalesce(F.max("fault"), status).alias("status"),
        )
    )


def get_corrupt_archives(entries_df: DataFrame) -> DataFrame:
    """Return the corrupt archives using the reject report schema."""
    return entries_df.filter(col("fault").isNotNull()).select(
        lit("archive").alias("dataset"),
        col("archive_path").alias("file_path"),
        lit(WHOLE_FILE).alias("node_pos"),
        col("fault").alias("reason"),
    )
