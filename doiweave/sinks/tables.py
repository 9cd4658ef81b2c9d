"""Table writers. Each overwrites one named table in the output folder and leaves other contents unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from doiweave.sources.csv_tables import CsvTable

# By default, Spark escapes quotes with a backslash, trims values and quotes empty strings. It also quotes a record
# that starts with the comment character, so that option is set to a character that needs quoting anyway.
_STANDARD_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "comment": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so part files are not splittable and their size must be capped.
_RECORDS_PER_PART = 1_000_000


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that always writes a ``_SUCCESS`` marker.

    Readers rely on the marker to detect a complete table, but some clusters disable it.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def write_csv_table(df: DataFrame, folder: str, table: CsvTable) -> None:
    """Write standard CSV with minimal quoting and a header in every part file, including empty ones.

    If ``df`` has an ``ord`` column, the output is globally sorted by it, because readers keep the last row per key.
    The sort's range partitioning also spreads a skewed key over several part files.
    """
    sorted_df = df.orderBy("ord") if "ord" in df.columns else df
    writer = _overwrite_writer(sorted_df.select(*table.columns)).options(
        **_STANDARD_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_PART
    )
    writer.csv(table.path_in(folder))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back."""
    path = f"{folder}/{name}"
    _overwrite_writer(df).parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, folder: str, name: str, partition_by: str
) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``df`` (dynamic partition overwrite)."""
    _overwrite_writer(df).option("partitionOverwriteMode", "dynamic").parquet(
        f"{folder}/{name}", partitionBy=partition_by
    )
