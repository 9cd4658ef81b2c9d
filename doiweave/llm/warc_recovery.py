"""Restore pages from a WARC archive and verify an archive's files against its manifest."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, format_string, raise_error

from doiweave import filesystem
from doiweave.functions.paths import file_name
from doiweave.llm.frames import store
from doiweave.llm.warc import get_block_ranges, read_manifest, read_warc
from doiweave.operators.joins import lookup_join
from doiweave.sources.listing import list_files, repartition_listing
from doiweave.storage.in_tasks import file_bytes


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id``, ``url``, ``date`` and ``html`` for every page in an archive.

    Revisit records take the payload of the response they refer to. Duplicate rows and null IDs are preserved. URLs
    are returned as stored in the archive, and null HTML is restored as ``''``. Only revisited payloads are shuffled,
    and a payload with very many revisits is spread across tasks to avoid skew.
    """
    records = store(read_warc(spark, archive_dir), "warc-records")
    # Use a struct as the join key, since null fields within a struct compare as equal.
    payload_key = expr(
        "struct(IF(record_type = 'revisit', refers_to, page_id) AS page_id, payload_digest) AS holder"
    )
    responses = records.filter("record_type = 'response'").select(
        "page_id", "url", "date", "payload", payload_key
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "url", "date", payload_key
    )
    revisit_keys = store(revisits.select("holder").distinct(), "revisited")
    originals = store(
        lookup_join(
            responses.select("holder", "payload"), revisit_keys, "holder", "left_semi"
        ),
        "originals",
    )
    pages = responses.unionByName(lookup_join(revisits, originals, "holder", "left"))
    orphan_error = raise_error(
        format_string("The response that %s revisits is not in the archive.", "url")
    )
    return pages.select(
        "page_id",
        "url",
        "date",
        coalesce(col("payload").cast("string"), orphan_error).alias("html"),
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the SHA-256 checksum of each ``file``. A file's blocks must be contiguous and in order."""
    blocks = (
        block
        for batch in batches
        for block in zip(batch["file"].to_pylist(), batch["block"])
    )
    for file, file_blocks in groupby(blocks, lambda block: block[0]):
        checksum = hashlib.sha256()
        for _, content in file_blocks:
            checksum.update(content.as_buffer())
        yield pa.record_batch({"file": [file], "found_sha256": [checksum.hexdigest()]})


def check_warc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return a ``status`` for each ``file`` in an archive's manifest or directory, without decompressing anything.

    Files in the manifest are ``sound``, ``missing``, ``wrong_length`` or ``wrong_checksum``. Any other file, such as
    a temporary file left by a failed task, is ``unlisted`` and is not part of the archive.
    """
    manifest = read_manifest(spark, archive_dir).select(
        "file", "n_bytes", "sha256", "block_bounds"
    )
    listing = list_files(spark, archive_dir).select(
        file_name("file_path").alias("file"), "length"
    )
    files = store(manifest.join(listing, "file", "full"), "warc-files")
    # Repartition before splitting into blocks, so a task reads each file in order and buffers only a few blocks.
    blocks = get_block_ranges(
        repartition_listing(
            files.filter("length = n_bytes").withColumn("file_path", col("file"))
        )
    )
    content = file_bytes(
        spark, filesystem.path_in(spark, archive_dir, "file"), col("start"), col("stop")
    )
    checksums = blocks.select("file", content.alias("block")).mapInArrow(
        _compute_checksums, "file STRING, found_sha256 STRING"
    )
    status = """CASE WHEN sha256 IS NULL THEN 'unlisted' WHEN length IS NULL THEN 'missing'
                     WHEN length != n_bytes THEN 'wrong_length' WHEN found_sha256 = sha256 THEN 'sound'
                     ELSE 'wrong_checksum' END AS status"""
    return files.join(store(checksums, "warc-checksums"), "file", "left").selectExpr(
        "file", status
    )
