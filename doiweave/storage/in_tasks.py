"""Task-side directory listing, byte-range reads and file writes through the session's Hadoop file systems.

Spark's file sources are not suitable here: they collect all paths on the driver, skip empty files and names that
start with ``_`` or ``.``, and support neither byte-range reads nor raw byte writes. Python workers cannot access
Hadoop, so these operations are small Java functions in ``HadoopFiles.java``. They use the same configuration as Spark's
own readers, including mounts, endpoints and credentials, and are compiled on first use, so no build step is needed.
"""

import io
import threading
import zipfile
from functools import cache
from importlib.resources import files

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.types import StructType

_ENTRY_SCHEMA = "file_path STRING, modified_at BIGINT, length BIGINT, is_folder BOOLEAN"

_install_lock = threading.Lock()


@cache
def _build_jar(context: SparkContext) -> bytes:
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        files(__package__).joinpath("HadoopFiles.java").read_text(encoding="utf-8")
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for class_name, bytecode in sorted(compiler.getBytecodes().items()):
            jar.writestr(
                zipfile.ZipInfo(f"{class_name.replace('.', '/')}.class"), bytecode
            )
    return buffer.getvalue()


def _create_java_function(spark: SparkSession, class_name: str) -> JavaObject:
    """Instantiate a Java function with a snapshot of the session's current Hadoop configuration."""
    session, jvm = spark._jsparkSession, spark._jvm
    with _install_lock:
        session.addArtifact(_build_jar(spark.sparkContext), "doiweave-files.jar")
        function = (
            session.artifactManager()
            .classloader()
            .loadClass(f"doiweave.HadoopFiles${class_name}")
            .newInstance()
        )
    hadoop_conf = jvm.org.apache.spark.util.SerializableConfiguration(
        session.sessionState().newHadoopConf()
    )
    return function.using(spark.sparkContext._jsc.broadcast(hadoop_conf))


def _create_row_encoder(spark: SparkSession, schema: StructType) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.Encoders.row(
        spark._jsparkSession.parseDataType(schema.json())
    )


def list_folders(folders: DataFrame) -> DataFrame:
    """List each ``file_path`` non-recursively, returning ``file_path``, ``modified_at``, ``length``, ``is_folder``."""
    spark = folders.sparkSession
    encoder = _create_row_encoder(spark, StructType.fromDDL(_ENTRY_SCHEMA))
    entries = DataFrame(
        folders.select("file_path")._jdf.flatMap(
            _create_java_function(spark, "ListFolder"), encoder
        ),
        spark,
    )
    return entries.withColumn("modified_at", timestamp_millis("modified_at"))


def _read(spark: SparkSession, class_name: str, *args: Column) -> Column:
    sql = spark._jvm.org.apache.spark.sql
    read_udf = sql.functions.udf(
        _create_java_function(spark, class_name), sql.types.DataTypes.BinaryType
    ).withName(class_name)
    # Mark the UDF nondeterministic so Spark does not duplicate it in a filter, which would read each file again.
    return Column(
        read_udf.asNondeterministic().apply(
            spark._jvm.PythonUtils.toSeq([column._jc for column in args])
        )
    )


def read_file_content(
    spark: SparkSession, path: Column, *, may_be_gone: bool = False
) -> Column:
    """Read a whole file as bytes. A missing file fails the task, or returns null if ``may_be_gone`` is set."""
    return _read(spark, "ReadFile", path, lit(may_be_gone))


def file_bytes(
    spark: SparkSession, path: Column, start: Column, stop: Column
) -> Column:
    """Read a file's bytes from ``start`` up to ``stop``. Return null if the path or either offset is null.

    A missing or truncated file fails the task, which Spark then retries. It is never treated as corrupt data.
    """
    return _read(spark, "ReadRange", path, start.cast("long"), stop.cast("long"))


def write_files(chunks: DataFrame) -> DataFrame:
    """Stream rows of ``file_path`` and ``content`` into files of any size when the result is evaluated.

    A file's rows must be contiguous within one partition, and a row without content closes the file. These end-of-file
    rows are returned with any additional columns. Each file is written under a temporary name and renamed once
    complete, so every task attempt must produce the same bytes for a path or use a new path. On stores where a rename
    cannot overwrite, an existing file is kept if its content is identical; otherwise the task fails.
    """
    spark = chunks.sparkSession
    reordered = chunks.select(
        "file_path", "content", *chunks.drop("file_path", "content").columns
    )
    eof_rows = reordered._jdf.mapPartitions(
        _create_java_function(spark, "WriteFiles"),
        _create_row_encoder(spark, reordered.schema),
    )
    return DataFrame(eof_rows, spark).drop("content")
