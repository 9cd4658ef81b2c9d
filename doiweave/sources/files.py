"""File sets: DataFrames with one row per file, holding ``file_path``, ``modified_at`` and ``content``.

Every parser takes a file set. It can come from individual files, through the readers here, or from a Parquet table
into which many small files were packed, which is far cheaper to list and scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    is_valid_utf8,
    lit,
    octet_length,
    try_validate_utf8,
    when,
    xxhash64,
)

from doiweave.operators.joins import estimated_bytes
from doiweave.sources.listing import list_files
from doiweave.storage.in_tasks import read_file_content

# A job's input: either a path pattern or a file set DataFrame.
Files = str | DataFrame

NOT_UTF8 = "not_utf8"

# Sentinel position for file-level errors in a reject report.
WHOLE_FILE = -1

# Spark's default minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 << 20


def with_content(listing: DataFrame) -> DataFrame:
    """Add each listed file's bytes as ``content``. Files are only read if the query uses that column."""
    return listing.withColumn(
        "content", read_file_content(listing.sparkSession, col("file_path"))
    )


def read_text_files(
    spark: SparkSession, pattern: str, *, allow_empty: bool = False
) -> DataFrame:
    """Read the UTF-8 files matching a path pattern. Raise an error if none match, unless ``allow_empty`` is set."""
    return decode_files(
        with_content(list_files(spark, pattern, allow_empty=allow_empty))
    )


def resolve_text_files(spark: SparkSession, files: Files) -> DataFrame:
    return read_text_files(spark, files) if isinstance(files, str) else files


def decode_files(files: DataFrame) -> DataFrame:
    """Decode ``content`` as UTF-8. A file in another encoding gets a ``read_fault`` instead of garbled text."""
    text = col("content").cast("string")
    fault = coalesce(read_fault(files), when(~is_valid_utf8(text), NOT_UTF8))
    return files.withColumns({"content": try_validate_utf8(text), "read_fault": fault})


def read_fault(files: DataFrame) -> Column:
    """Return the ``read_fault`` column (why a file has no content), or a null literal if there is no such column."""
    return col("read_fault") if "read_fault" in files.columns else lit(None)


def repartition_for_parsing(documents: DataFrame, key: str) -> DataFrame:
    """Repartition a table across all cores if it is too small for Spark to split. Larger tables are not shuffled.

    Packed documents compress well, so a few megabytes on disk can take many seconds to parse.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(documents) >= cores * _MIN_SPLIT_BYTES:
        return documents
    return documents.repartition(cores, key)


def fingerprint_expr(files: DataFrame) -> Column:
    """Build an aggregate expression that fingerprints a file set as a short string.

    It changes when a file is added, removed or renamed, or when its modification time, length or checksum changes.
    """
    metadata_columns = [
        column
        for column in ("file_path", "modified_at", "length", "sha256")
        if column in files.columns
    ]
    fallback_columns = (
        []
        if {"length", "sha256"} & set(metadata_columns)
        else [octet_length("content")]
    )
    digest = coalesce(bit_xor(xxhash64(*metadata_columns, *fallback_columns)), lit(0))
    return concat_ws("-", count("*"), F.hex(digest)).alias("fingerprint")


def compute_fingerprint(files: DataFrame) -> str:
    """Evaluate :func:`fingerprint_expr`. No content is read if the file set has lengths or checksums."""
    return files.agg(fingerprint_expr(files)).first()[0]
