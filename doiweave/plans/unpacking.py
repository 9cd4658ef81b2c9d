"""Jobs that load the members of downloaded ZIP archives into the ``archive-members`` table of a working directory.

Unpacking and refreshing are both incremental. An archive is identified by its path and content fingerprint, and is not
reopened if it is already stored unchanged. A new or changed archive replaces all members of its folder, even if it is
empty, and the old members' storage is freed. Corrupt archives are listed in ``rejects/archives``; with ``strict`` they
fail the job before anything is stored. A failed or interrupted job is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from doiweave import filesystem
from doiweave.functions.paths import (
    archive_stem,
    unversioned_directory,
    version_sort_key,
)
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.scratch import materialize
from doiweave.sinks.member_table import MemberTable, add_size_and_checksum
from doiweave.sinks.rejects import write_rejects
from doiweave.sinks.tables import write_table
from doiweave.sources import archives
from doiweave.sources.files import Files

MEMBERS_FOLDER = "archive-members"
CHANGES_TABLE = "member-changes"

_VALID_ARCHIVES_TABLE = "sound-archives"
_ARCHIVE_KEY_COLUMNS = ["archive_path", "fingerprint"]


def _open_member_table(spark: SparkSession, work_dir: str) -> MemberTable:
    return MemberTable(spark, f"{work_dir}/{MEMBERS_FOLDER}")


def _list_finished_downloads(spark: SparkSession, downloads: Files) -> DataFrame:
    return archives.resolve_downloads(spark, downloads).filter(
        archives.is_finished_download(col("file_path"))
    )


def _open(
    files: DataFrame, to_extract: DataFrame, work_dir: str, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Decompress the archives in ``to_extract`` and reject corrupt ones. Return the valid archives and their members."""
    selected_files = lookup_join(
        files,
        to_extract.selectExpr("archive_path AS file_path"),
        "file_path",
        "left_semi",
    )
    entries = archives.expand_archives(selected_files)
    if "content" in files.columns:
        entries = materialize(entries, "archive-entries")
    write_rejects(
        archives.get_corrupt_archives(entries), work_dir, "archives", strict=strict
    )
    corrupt_paths = entries.filter(col("fault").isNotNull()).select("archive_path")
    return to_extract.join(
        corrupt_paths, "archive_path", "left_anti"
    ), archives.members(entries)


def read_stored_members(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Return the stored archive members, or None if the table does not exist yet.

    Columns: ``archive_path``, ``member``, ``target_path``, ``content``, ``n_bytes`` and ``sha256``.
    """
    table = _open_member_table(spark, work_dir)
    return table.members().drop("folder") if table.exists else None


def unpack_archives(
    spark: SparkSession, downloads: Files, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Unpack every new or changed ZIP archive in ``downloads`` and return all stored members.

    Each archive has its own folder, named after it, which is emptied if the archive becomes corrupt. Archives
    previously unpacked from other locations are retained.
    """
    table = _open_member_table(spark, output_dir)
    files = _list_finished_downloads(spark, downloads)
    stored = table.archives().selectExpr("archive_path", "fingerprint AS held")
    changed = (
        archives.compute_fingerprints(files)
        .join(stored, "archive_path", "left")
        .filter("(held = fingerprint) IS NOT TRUE")
    )
    to_extract = materialize(
        changed.withColumn("folder", archive_stem("archive_path")), "wanted-archives"
    )
    valid_archives, members = _open(files, to_extract, output_dir, strict)
    corrupt = (
        to_extract.filter("held IS NOT NULL")
        .join(valid_archives, "archive_path", "left_anti")
        .drop("fingerprint")
    )
    table.replace(union_all([valid_archives, corrupt]), members)
    return read_stored_members(spark, output_dir)


def _get_candidate_versions(
    files: DataFrame, table: MemberTable, work_dir: str
) -> DataFrame:
    """Return each download with its ``folder`` and the flags ``is_stored`` and ``is_sound`` (previously validated)."""
    spark = files.sparkSession
    path = f"{work_dir}/{_VALID_ARCHIVES_TABLE}"
    validated_dfs = [
        table.archives().selectExpr(*_ARCHIVE_KEY_COLUMNS, "true AS is_stored")
    ]
    if filesystem.exists(spark, f"{path}/_SUCCESS"):
        validated_dfs.append(
            spark.read.schema("archive_path STRING, fingerprint STRING").parquet(path)
        )
    states = (
        union_all(validated_dfs)
        .groupBy(*_ARCHIVE_KEY_COLUMNS)
        .agg(F.max("is_stored").alias("is_stored"))
    )
    versions = archives.compute_fingerprints(files).join(
        states.withColumn("is_sound", lit(True)), _ARCHIVE_KEY_COLUMNS, "left"
    )
    return materialize(
        versions.na.fill(False).withColumn(
            "folder", unversioned_directory("archive_path")
        ),
        "versions",
    )


def _select_versions_to_store(valid_versions: DataFrame, oldest: bool) -> DataFrame:
    """Select the latest valid version per folder (the earliest with ``oldest``), omitting it if already stored."""
    target_version = (min_by if oldest else max_by)(
        struct(*valid_versions.columns), version_sort_key("archive_path")
    )
    return (
        valid_versions.groupBy("folder")
        .agg(target_version.alias("best"))
        .select("best.*")
        .filter("NOT is_stored")
    )


def _diff_members(
    before: DataFrame, after: DataFrame, stored_archives: DataFrame
) -> DataFrame:
    """Compare two snapshots of the member table. ``stored_archives`` maps each folder to its current archive."""
    old, new = col("old_sha256"), col("sha256")
    action = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "kept")
        .otherwise("changed")
    )
    joined = before.join(
        after.select("folder", "member", "n_bytes", "sha256"),
        ["folder", "member"],
        "full",
    )
    with_archive_path = lookup_join(
        joined,
        stored_archives.select("folder", "archive_path"),
        "folder",
        keys_like=after,
    )
    return with_archive_path.select(
        "folder", "member", action.alias("action"), "archive_path", "n_bytes", "sha256"
    )


def _store_versions(
    spark: SparkSession, downloads: Files, work_dir: str, oldest: bool, strict: bool
) -> None:
    table = _open_member_table(spark, work_dir)
    files = _list_finished_downloads(spark, downloads)
    versions = _get_candidate_versions(files, table, work_dir)
    # A superseded version is extracted once to validate it, and again only if it is later selected for storage.
    to_extract = union_all(
        [
            versions.filter("NOT is_sound"),
            _select_versions_to_store(versions.filter("is_sound"), oldest),
        ]
    )
    to_extract = materialize(to_extract, "wanted-archives")
    extracted, members = _open(files, to_extract, work_dir, strict)
    table.replace(
        _select_versions_to_store(
            union_all([extracted, versions.filter("is_stored")]), oldest
        ),
        members,
    )
    valid_versions = union_all(
        [extracted, versions.join(to_extract, "archive_path", "left_anti")]
    )
    write_table(
        valid_versions.select(*_ARCHIVE_KEY_COLUMNS), work_dir, _VALID_ARCHIVES_TABLE
    )


def unpack_first_versions(
    spark: SparkSession, downloads: Files, work_dir: str, *, strict: bool = False
) -> None:
    """Store the oldest valid version of each folder as a baseline, so that a refresh reports all later changes."""
    _store_versions(spark, downloads, work_dir, oldest=True, strict=strict)


def refresh_archives(
    spark: SparkSession,
    downloads: Files,
    work_dir: str,
    *,
    verify: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Update the unpacked corpus to the latest downloads, then write and return the ``member-changes`` report.

    Archives named ``PREFIX/vN.0/NAME.zip`` are versions of the folder ``PREFIX/NAME``, which stores the latest valid
    version. A corrupt archive never replaces stored data.

    The report has one row per previously or currently stored ``folder`` and ``member``, with its ``action`` (added,
    removed, changed or kept), the folder's ``archive_path``, and the ``n_bytes`` and ``sha256`` of the stored content.
    With ``verify``, size and checksum are recomputed from the stored bytes, which requires a full scan of the corpus.
    """
    old_checksums = (
        _open_member_table(spark, work_dir)
        .members()
        .selectExpr("folder", "member", "sha256 AS old_sha256")
    )
    before = materialize(old_checksums, "earlier-members")
    _store_versions(spark, downloads, work_dir, oldest=False, strict=strict)
    table = _open_member_table(spark, work_dir)
    after = add_size_and_checksum(table.members()) if verify else table.members()
    return write_table(
        _diff_members(before, after, materialize(table.archives(), "archives")),
        work_dir,
        CHANGES_TABLE,
    )
