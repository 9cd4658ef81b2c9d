"""Distributed listing of the files matching a path pattern, one folder level at a time.

Spark's built-in listing collects every path on the driver, and skips empty files and all names that start with ``_``
or ``.``. This one excludes only the metadata files that Spark and this library write alongside a table.
"""

import re
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from doiweave import filesystem
from doiweave.errors import MissingInputError
from doiweave.functions.paths import WILDCARD, file_name, matches_glob
from doiweave.operators.keyed import union_all
from doiweave.scratch import materialize_with_metrics
from doiweave.sources.large_files import repartition_by_bytes
from doiweave.storage.in_tasks import list_folders

LISTING_SCHEMA = "file_path STRING, modified_at TIMESTAMP, length BIGINT"

# A file's change status relative to a previous listing.
NEW = "new"
UNCHANGED = "unchanged"
CHANGED = "changed"
GONE = "gone"

_METADATA_FILE_REGEX = r"\A(?:_SUCCESS|_DONE-\d+-[0-9A-F]+-[a-z]+|\..*\.crc)\z"

# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10


def _list_path(spark: SparkSession, path: str) -> DataFrame:
    """List a folder's entries. Return one row if ``path`` is a file, and no rows if it does not exist."""
    root = spark.range(0, 1, 1, 1).select(lit(path).alias("file_path"))
    if filesystem.is_folder(spark, path):
        return list_folders(root)
    is_file = filesystem.exists(spark, path)
    mtime_ms, length = filesystem.get_mtime_and_size(spark, path) if is_file else (0, 0)
    entry = root.selectExpr(
        "*", f"timestamp_millis({mtime_ms}) AS modified_at", f"{length}L AS length"
    )
    return entry.withColumn("is_folder", lit(False)).limit(int(is_file))


def _list_children(entries: DataFrame) -> DataFrame:
    return list_folders(
        repartition_by_bytes(
            entries.filter("is_folder").select("file_path"), 0, "file_path"
        )
    )


def list_files(
    spark: SparkSession,
    pattern: str,
    *,
    recursive: bool = False,
    allow_empty: bool = False,
    bookkeeping: bool = False,
) -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``length`` of each matching file, repartitioned based on total size.

    A matching folder expands to the files in it, at any depth if ``recursive`` is set. A pattern that matches nothing
    raises :class:`MissingInputError` unless ``allow_empty`` is set. Set ``bookkeeping`` to include metadata files.
    """
    segments = pattern.rstrip("/").split("/")
    literal_prefix = list(
        takewhile(lambda segment: not re.search(WILDCARD, segment), segments)
    )
    root = filesystem.qualify_path(spark, "/".join([*literal_prefix, "."]))
    entries = _list_path(spark, root)
    for depth, segment in enumerate(segments[len(literal_prefix) :]):
        entries = (
            _list_children(entries)
            if depth
            else entries.filter(col("file_path") != root)
        )
        entries = entries.filter(matches_glob(file_name("file_path"), segment))

    metric_exprs = {
        "n_folders": count_if("is_folder"),
        "n_bytes": F.sum(coalesce("length", lit(0)) + _OPEN_COST_BYTES),
    }
    is_included = ~col("is_folder") & (
        lit(bookkeeping) | ~file_name("file_path").rlike(_METADATA_FILE_REGEX)
    )
    listings, n_bytes = [], 0
    while True:
        entries, metrics = materialize_with_metrics(entries, "listing", **metric_exprs)
        listings.append(entries.filter(is_included))
        n_bytes += metrics["n_bytes"] or 0
        should_descend = recursive or (
            len(listings) == 1 and literal_prefix != segments
        )
        if not (metrics["n_folders"] and should_descend):
            break
        entries = _list_children(entries)
    if not (
        n_bytes
        or allow_empty
        or (literal_prefix == segments and filesystem.exists(spark, root))
    ):
        raise MissingInputError(f"Nothing matches {pattern}.")
    return repartition_by_bytes(
        union_all(listings).drop("is_folder"), n_bytes, "file_path"
    )


def repartition_listing(listing: DataFrame) -> DataFrame:
    """Repartition rows of a materialized listing based on the estimated cost of opening and reading their files."""
    n_bytes = listing.agg(F.sum(col("length") + _OPEN_COST_BYTES)).first()[0]
    return repartition_by_bytes(listing, n_bytes or 0, "file_path")


def compare_listings(previous: DataFrame | None, current: DataFrame) -> DataFrame:
    """Return each ``file_path`` in either listing, with its current ``modified_at`` and ``length`` and a ``status``.

    A file has changed if its modification time or length differs. If ``previous`` is None, all files are new.
    """
    if previous is None:
        return current.select(
            "file_path", "modified_at", "length", lit(NEW).alias("status")
        )
    metadata = struct("modified_at", "length")
    before = col("before")
    now = col("now")
    joined = current.select("file_path", metadata.alias("now")).join(
        previous.select("file_path", metadata.alias("before")), "file_path", "full"
    )
    status = (
        when(before.isNull(), NEW)
        .when(now.isNull(), GONE)
        .when(before == now, UNCHANGED)
        .otherwise(CHANGED)
    )
    return joined.select("file_path", "now.*", status.alias("status"))
