"""Read external CSV files, validating each file as a whole and resolving columns from its own header.

Spark's CSV source applies one column order to all files and cannot reject a file, so records are parsed here with
regular expressions, in the JVM.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    get,
    length,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from doiweave.functions.nested import with_optimizer_barrier
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.scratch import materialize
from doiweave.sources.csv_pieces import BAD_QUOTING, PIECE_NO, split_csv_files
from doiweave.sources.csv_tables import CsvTable
from doiweave.sources.files import (
    NOT_UTF8,
    WHOLE_FILE,
    Files,
    decode_files,
    read_fault,
    with_content,
)
from doiweave.sources.large_files import piece_bytes
from doiweave.sources.listing import list_files

OK = "ok"

# In order of precedence: a file gets the first status that applies.
STATUSES = [
    NOT_UTF8,
    "empty",
    BAD_QUOTING,
    "repeated_column",
    "missing_column",
    "ragged",
    OK,
]

# A quote only opens a field at its start, and a carriage return only ends a record before a line feed.
# The quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Match the next record: a fast path if it has no quotes, else field by field, else the rest of a badly quoted file.
_NEXT_RECORD_PATTERN = rf'\G((?>[^"\r\n]*)|{_RECORD_PATTERN}|(?s:.++))(?:\r?\n|\z)'


def resolve_csv_files(spark: SparkSession, files: Files) -> DataFrame:
    """Return a file set unchanged, or read a path pattern, dividing large files into evenly distributed splits."""
    if isinstance(files, DataFrame):
        return files
    listing = list_files(spark, files)
    split_size = piece_bytes(spark)
    large_files = listing.filter(col("length") > split_size)
    small_files = with_content(listing.filter(col("length") <= split_size)).select(
        "file_path", lit(0).alias(PIECE_NO), "content"
    )
    n_bytes = large_files.agg(F.sum("length")).first()[0]
    return decode_files(
        union_all([small_files, split_csv_files(large_files, n_bytes, split_size)])
        if n_bytes
        else small_files
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _with_status(files: DataFrame, table: CsvTable) -> DataFrame:
    """Add ``records`` (header first), ``n_records`` (excluding the header) and a validation ``status`` to each row."""
    raw_records = array_remove(
        regexp_extract_all("content", lit(_NEXT_RECORD_PATTERN)), ""
    )
    parsed = files.withColumn("texts", with_optimizer_barrier(raw_records)).select(
        *files.columns,
        try_element_at("texts", lit(-1))
        .rlike(rf"\A{_RECORD_PATTERN}\z")
        .alias("well_quoted"),
        with_optimizer_barrier(transform("texts", _split_fields)).alias("records"),
    )
    records = col("records")
    header = get(records, 0)
    status = (
        when(header.isNull(), "empty")
        .when(~col("well_quoted"), BAD_QUOTING)
        .when(size(array_distinct(header)) < size(header), "repeated_column")
        .when(
            size(array_except(lit(list(table.columns)), header)) > 0, "missing_column"
        )
        .when(exists(records, lambda record: size(record) != size(header)), "ragged")
        .otherwise(OK)
    )
    n_records = (size(records) - 1).cast("long")
    return parsed.withColumns(
        {"status": coalesce(read_fault(files), status), "n_records": n_records}
    )


def _file_status() -> Column:
    """Aggregate the statuses of a file's splits into the one with the highest precedence."""
    return min_by("status", array_position(lit(STATUSES), col("status"))).alias(
        "status"
    )


def check_csv_files(files: DataFrame, table: CsvTable) -> DataFrame:
    """Return each file's ``file_path``, ``status`` and, if it is valid, ``n_records`` (excluding the header)."""
    validated = _with_status(files, table)
    if PIECE_NO in files.columns:
        validated = validated.groupBy("file_path").agg(
            _file_status(), F.sum("n_records").alias("n_records")
        )
    return validated.select(
        "file_path",
        "status",
        when(col("status") == OK, col("n_records")).alias("n_records"),
    )


def _parse_records(files: DataFrame, table: CsvTable, *key_columns: str) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no``.

    An invalid or header-only file or split yields a single row with a null ``record_no``.
    """
    records = col("records")
    fields = col("fields")
    column_indices = array(
        *(
            array_position(get(records, 0), column).cast("int") - 1
            for column in table.columns
        )
    )
    body = when(col("status") == OK, F.slice(records, 2, size(records)))
    exploded = (
        _with_status(files, table)
        .select(
            *key_columns, "status", column_indices.alias("slots"), body.alias("body")
        )
        .select(
            *key_columns,
            "status",
            "slots",
            posexplode_outer("body").alias("pos", "fields"),
        )
    )
    return exploded.select(
        *key_columns,
        "status",
        (col("pos") + 1).cast("long").alias("record_no"),
        *(
            get(fields, col("slots")[index]).alias(column)
            for index, column in enumerate(table.columns)
        ),
    )


def _renumber_across_splits(records: DataFrame) -> DataFrame:
    split_counts = records.groupBy("file_path", PIECE_NO).count()
    n_before = F.sum("count").over(
        Window.partitionBy("file_path").orderBy(PIECE_NO)
    ) - col("count")
    offsets = materialize(
        split_counts.withColumn("n_before", n_before), "piece-offsets"
    )
    with_offsets = lookup_join(records, offsets, ["file_path", PIECE_NO])
    return with_offsets.withColumn("record_no", col("record_no") + col("n_before"))


def load_csv_files(files: DataFrame, table: CsvTable) -> tuple[DataFrame, DataFrame]:
    """Return the records of valid files, with ``file_path`` and ``record_no``, and a reject report of invalid files.

    The content is parsed once and the result is materialized.
    """
    has_splits = PIECE_NO in files.columns
    key_columns = ["file_path", PIECE_NO] if has_splits else ["file_path"]
    parsed = materialize(_parse_records(files, table, *key_columns), table.name)
    records = parsed.filter(col("record_no").isNotNull())
    invalid = parsed.filter(col("status") != OK)
    if has_splits:
        invalid = materialize(
            invalid.groupBy("file_path").agg(_file_status()), "bad-files"
        )
        records = lookup_join(
            _renumber_across_splits(records), invalid, "file_path", "left_anti"
        )
    rejects = invalid.selectExpr(
        f"'{table.name}' AS dataset",
        "file_path",
        f"{WHOLE_FILE} AS node_pos",
        "status AS reason",
    )
    return records.select("file_path", "record_no", *table.columns), rejects
