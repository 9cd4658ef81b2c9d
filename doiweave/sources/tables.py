"""The Parquet tables of a data folder, each stored as ``<name>.parquet`` (a file or a folder of files)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from doiweave import filesystem

# Process a backlog in micro-batches of this many files, so that an interruption loses little work.
FILES_PER_BATCH = 10_000

# Empty marker file written to each table that this library has packed.
PACKED_MARKER = "_PACKED"

_TEXT_FILES_SCHEMA = "file_path STRING, modified_at TIMESTAMP, content STRING"
_PACKED_COLUMNS_SCHEMA = "length BIGINT, read_fault STRING"

SCHEMAS = {
    "id_doi_rows": "line_no BIGINT, id STRING, doi STRING, recorded_at TIMESTAMP",
    "br_id_rows": "line_no BIGINT, br_id STRING, id_id STRING, recorded_at TIMESTAMP",
    "br_citation_rows": "citing_br_id STRING, citing_title STRING, cited_br_id STRING, recorded_at TIMESTAMP",
    "br_date_rows": "line_no BIGINT, br_id STRING, published STRING, recorded_at TIMESTAMP",
    "id_json_files": _TEXT_FILES_SCHEMA,
    "br_json_files": _TEXT_FILES_SCHEMA,
    "csv_files": _TEXT_FILES_SCHEMA,
    "zip_archives": "file_path STRING, download_url STRING, modified_at TIMESTAMP, content BINARY",
    "listing_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING",
    "api_responses": "url STRING, fetched_at TIMESTAMP, body STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _get_stored_schema(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    is_packed = filesystem.is_folder(spark, path) and filesystem.exists(
        spark, f"{path}/{PACKED_MARKER}"
    )
    return f"{SCHEMAS[name]}, {_PACKED_COLUMNS_SCHEMA}" if is_packed else SCHEMAS[name]


def read_packed_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of text files. Tables packed by this library also have ``length`` and ``read_fault`` columns."""
    return spark.read.schema(_get_stored_schema(spark, data_dir, name)).parquet(
        table_path(data_dir, name)
    )


def create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader. By default Spark would skip files over a week older than the newest one."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream of its Parquet files, picking up new ones as they arrive."""
    reader = create_stream_reader(
        spark, _get_stored_schema(spark, data_dir, name), files_per_batch
    )
    # The file source treats a plain path as a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
