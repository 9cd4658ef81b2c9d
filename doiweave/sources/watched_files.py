"""Stream individual files, including those that Spark's file source would skip.

Spark's file stream source skips empty files and names that start with ``_`` or ``.``, and lists files on the driver.
Instead, files are listed as in a batch job, the new paths are appended to a Parquet log, and Spark streams that log.
Each micro-batch then reads the files it references.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from doiweave import filesystem
from doiweave.scratch import materialize_with_metrics, temporary_tables
from doiweave.sources.files import decode_files, repartition_for_parsing
from doiweave.sources.listing import (
    CHANGED,
    GONE,
    LISTING_SCHEMA,
    NEW,
    compare_listings,
    list_files,
    repartition_listing,
)
from doiweave.sources.tables import FILES_PER_BATCH, create_stream_reader
from doiweave.storage.in_tasks import read_file_content

log = logging.getLogger(__name__)


class FileWatcher:
    """Watches a path pattern, or with ``whole_tree`` a folder recursively, for the job that owns ``work_dir``.

    Each path is ingested once, so files must appear atomically: write them under a non-matching name, then rename them.
    A file modified after ingestion is reported if the job reads it, as given by the ``is_read`` predicate on
    ``file_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        pattern: str,
        work_dir: str,
        *,
        whole_tree: bool = False,
        is_read: Column | bool = True,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        self._spark = spark
        self._pattern = pattern
        self._work_dir = filesystem.qualify_path(spark, work_dir)
        self._log = f"{self._work_dir}/arrivals"
        self._whole_tree = whole_tree
        self._is_read = lit(is_read)
        self._files_per_batch = files_per_batch

    def differences(self) -> DataFrame:
        """Return the files whose ``status`` relative to the log is ``new``, ``changed`` or ``gone``."""
        spark, whole_tree = self._spark, self._whole_tree
        listing = list_files(
            spark,
            self._pattern,
            recursive=whole_tree,
            bookkeeping=whole_tree,
            allow_empty=True,
        )
        if whole_tree:
            listing = listing.filter(~col("file_path").startswith(f"{self._work_dir}/"))
        logged = (
            spark.read.schema(LISTING_SCHEMA).parquet(self._log)
            if filesystem.exists(spark, self._log)
            else None
        )
        status = col("status")
        return compare_listings(logged, listing).filter(
            (status == NEW) | (status.isin(CHANGED, GONE) & self._is_read)
        )

    def note_arrivals(self) -> int:
        """Append new files to the log and return their count. If interrupted, the next call logs the remainder."""
        is_new = col("status") == NEW
        changed_path = when(col("status") == CHANGED, col("file_path"))
        metric_exprs = {
            "n_new": count_if(is_new),
            "n_changed": count(changed_path),
            "example": F.min(changed_path),
        }
        with temporary_tables(self._spark):
            changes, metrics = materialize_with_metrics(
                self.differences(), "new-files", **metric_exprs
            )
            if metrics["n_new"]:
                n_batches = math.ceil(metrics["n_new"] / self._files_per_batch)
                new_files = (
                    changes.filter(is_new)
                    .drop("status")
                    .repartition(n_batches, "file_path")
                )
                new_files.write.mode("append").parquet(self._log)
        if metrics["n_changed"]:
            log.warning(
                "Files that changed after they arrived: %(n_changed)d, such as %(example)s.",
                metrics,
            )
        return metrics["n_new"]

    def stream(self) -> DataFrame:
        """Stream each logged file's ``file_path``, ``modified_at``, ``length`` and the ``location`` to read it from."""
        logged = create_stream_reader(
            self._spark, LISTING_SCHEMA, files_per_batch=1
        ).parquet(f"{self._log}/*.parquet")
        return logged.withColumn("location", col("file_path"))


def load_text_content(batch: DataFrame) -> DataFrame:
    """Load a micro-batch of watched or packed files as a file set, repartitioned for parsing.

    A file deleted since it was logged gets the ``read_fault`` ``gone``.
    """
    if "content" in batch.columns:
        return repartition_for_parsing(batch, "file_path")
    repartitioned = repartition_listing(batch)
    files = repartitioned.withColumn(
        "content",
        read_file_content(batch.sparkSession, col("location"), may_be_gone=True),
    )
    return decode_files(
        files.withColumn("read_fault", when(col("content").isNull(), GONE))
    )
