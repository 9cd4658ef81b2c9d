"""Write web pages as byte-for-byte reproducible WARC archives, and read them back.

1. A first pass reduces each payload to its length and digest. These determine the id ranges of evenly sized *shards*
   and a duplicate marker for each page whose payload occurs more than once.
2. Pages and markers are shuffled once, by shard, and sorted by id. Payloads are never grouped by digest, so even one
   that makes up a third of the table causes no skew. A heavily skewed id, including null, is split across several
   shards.
3. Each task streams its shard to files, rolling over to a new file when the next compressed record would not fit.
4. Each file is written under a temporary name and renamed when complete. It belongs to the archive once it is listed in
   the ``manifest``, which Spark commits last. Writes are idempotent: a retried task or job produces the same files.
"""

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    length,
    lit,
    octet_length,
    replace,
    row_number,
    sha2,
    struct,
    timestamp_add,
    timestamp_seconds,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from doiweave import filesystem
from doiweave.errors import IncompleteTableError
from doiweave.llm.frames import step_settings, store, checkpoint_with_metrics
from doiweave.llm.id_ranges import IdRanges
from doiweave.llm.warc_records import (
    inflate_members,
    build_warcinfo_member,
    build_page_member,
    parse_record,
)
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.sinks.tables import write_table
from doiweave.sources.large_files import flat_map_files, repartition_by_bytes
from doiweave.storage.in_tasks import file_bytes, write_files

_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "content": pa.binary(),
        "sha256": pa.string(),
        "block_bounds": pa.list_(pa.int64()),
    }
    | dict.fromkeys(
        ["shard", "serial", "n_records", "n_bytes", "first_page_id", "last_page_id"],
        pa.int64(),
    )
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

# Use smaller shards when a table would fill fewer than this many, to keep the write parallel.
_TARGET_MIN_SHARDS = 32
_MIN_SHARD_BYTES = 1 << 18


@dataclass(frozen=True)
class WarcLayout:
    """Settings for splitting an archive into shards, files and blocks.

    A shard holds about ``shard_bytes`` of payload. A file holds at most ``file_bytes`` of compressed records, or one
    oversized record. The manifest stores a record boundary about every ``block_bytes`` as a split point for readers.
    """

    prefix: str = "pages"
    shard_bytes: int = 1 << 30
    file_bytes: int = 100_000_000
    block_bytes: int = 4 << 20

    def n_shards(self, n_bytes: int) -> int:
        return max(
            math.ceil(n_bytes / self.shard_bytes),
            min(n_bytes // _MIN_SHARD_BYTES, _TARGET_MIN_SHARDS),
            1,
        )


class _WarcFileWriter:
    """Buffers the records of one WARC file, yielding its content block by block and its manifest entry on close."""

    def __init__(self, layout: WarcLayout, shard: int, serial: int, first_page: dict):
        self.serial = serial
        self._shard = shard
        self._layout = layout
        self._name = f"{layout.prefix}-{shard:07d}-{serial:05d}.warc.gz"
        self._block = bytearray(build_warcinfo_member(self._name, first_page["date"]))
        self._bounds = [0]
        self._checksum = hashlib.sha256()
        self._n_records = 0
        self._first_page_id = self._last_page_id = first_page["page_id"]

    def has_room_for(self, member: bytes) -> bool:
        return (
            self._bounds[-1] + len(self._block) + len(member) <= self._layout.file_bytes
        )

    def add(self, page_id: int | None, member: bytes) -> Iterator[dict]:
        if len(self._block) >= self._layout.block_bytes:
            yield self._take_block()
        self._block += member
        self._n_records, self._last_page_id = self._n_records + 1, page_id

    def close(self) -> Iterator[dict]:
        yield self._take_block()
        yield {
            "file": self._name,
            "sha256": self._checksum.hexdigest(),
            "block_bounds": self._bounds,
            "shard": self._shard,
            "serial": self.serial,
            "n_records": self._n_records,
            "n_bytes": self._bounds[-1],
            "first_page_id": self._first_page_id,
            "last_page_id": self._last_page_id,
        }

    def _take_block(self) -> dict:
        content, self._block = bytes(self._block), bytearray()
        self._checksum.update(content)
        self._bounds.append(self._bounds[-1] + len(content))
        return {"file": self._name, "content": content}


def _generate_shard_chunks(
    shard: int, pages: Iterator[dict], layout: WarcLayout
) -> Iterator[dict]:
    writer = None
    for page in pages:
        member = build_page_member(**page)
        if writer is None:
            writer = _WarcFileWriter(layout, shard, 0, page)
        elif not writer.has_room_for(member):
            yield from writer.close()
            writer = _WarcFileWriter(layout, shard, writer.serial + 1, page)
        yield from writer.add(page["page_id"], member)
    yield from writer.close()


def _generate_chunk_batches(
    batches: Iterator[pa.RecordBatch], layout: WarcLayout
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for shard, shard_pages in groupby(pages, lambda page: page.pop("shard")):
        yield from (
            pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)
            for chunk in _generate_shard_chunks(shard, shard_pages, layout)
        )


def _prepare_captures(pages: DataFrame, fetched_at: Column | str | None) -> DataFrame:
    """Return ``page_id``, ``url``, WARC ``date``, ``payload``, its digest (``key``) and a hash salt (``lot``)."""
    timestamp = coalesce(
        lit(None) if fetched_at is None else fetched_at, timestamp_seconds(lit(0))
    )
    utc_timestamp = timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("TIMESTAMP_NTZ")
    )
    captures = pages.select(
        col("page_id").cast("long"),
        expr("coalesce(make_valid_utf8(nullif(url, '')), 'about:blank') AS url"),
        concat(
            replace(utc_timestamp.cast("string"), lit(" "), lit("T")), lit("Z")
        ).alias("date"),
        expr("coalesce(binary(html), X'') AS payload"),
    ).withColumn("key", unhex(sha2("payload", 256)))
    return captures.withColumn("lot", F.hash("key", "url", "date"))


def _find_duplicate_payloads(payload_stats: DataFrame) -> DataFrame:
    """Return ``page_id``, ``key``, ``lot`` and ``original`` for each page whose payload occurs more than once."""
    original = F.max(struct("page_id", "url", "date")).alias("original")
    originals = (
        payload_stats.groupBy("key")
        .agg(original, count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return lookup_join(
        payload_stats.select("page_id", "key", "lot"),
        store(originals, "originals"),
        "key",
    )


def _assign_shards(
    captures: DataFrame, duplicate_markers: DataFrame, shards: IdRanges
) -> DataFrame:
    """Return the pages in archive order, each with its ``shard`` and, for revisits, its ``original``."""
    sharded = union_all([captures, duplicate_markers]).withColumn(
        "shard", shards.drawn("page_id", "lot")
    )
    # A marker has a null URL, so it sorts after the pages it applies to.
    copy_window = Window.partitionBy("shard", "page_id", "key").orderBy(
        desc("url"), desc("date")
    )
    original = F.max("original").over(
        copy_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = sharded.repartitionById(shards.count, "shard").withColumns(
        {"copy_no": row_number().over(copy_window) - 1, "original": original}
    )
    pages = numbered.sortWithinPartitions(
        "shard", "page_id", "key", desc("url"), desc("date")
    ).dropna(subset="url")
    original_if_revisit = "IF(copy_no = 0 AND struct(page_id, url, date) <=> original, NULL, original) AS original"
    return pages.selectExpr(
        "shard", "page_id", "copy_no", "url", "date", "payload", original_if_revisit
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    min_revisit_bytes: int = 0,
    fetched_at: Column | str | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``folder``, and return the manifest.

    The payload is the full ``html`` in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the greatest id, then URL and date, is written as a ``response`` and the others as a
    ``revisit`` of it. This also applies to duplicate rows, which each get a record. Null ids sort first, a null or empty
    URL becomes ``about:blank``, and a missing ``fetched_at`` timestamp defaults to the Unix epoch. Other columns are
    ignored, and empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already contains a
    complete archive.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds an archive.")
    captures = _prepare_captures(pages, fetched_at)
    weight = col("n_bytes") + octet_length("url")
    payload_sizes = captures.withColumn("n_bytes", length("payload").cast("long")).drop(
        "payload"
    )
    payload_stats, metrics = checkpoint_with_metrics(
        payload_sizes, "payloads", n_bytes=F.sum(weight)
    )
    shards = IdRanges.of(
        payload_stats,
        "page_id",
        weight,
        layout.n_shards(metrics["n_bytes"] or 0),
        split=True,
    )

    records = _assign_shards(
        captures,
        _find_duplicate_payloads(
            payload_stats.where(col("n_bytes") >= min_revisit_bytes)
        ),
        shards,
    )
    chunks = records.mapInArrow(
        partial(_generate_chunk_batches, layout=layout),
        from_arrow_schema(_CHUNK_SCHEMA),
    )
    files = write_files(
        chunks.withColumn("file_path", filesystem.path_in(spark, folder, "file"))
    )
    with step_settings(spark):
        return write_table(files.drop("file_path"), folder, "manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a complete archive, with one row per file."""
    if not filesystem.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise IncompleteTableError(f"{folder} holds no finished archive.")
    return spark.read.parquet(f"{folder}/manifest")


def get_block_ranges(manifest: DataFrame) -> DataFrame:
    """Return the ``file``, ``start`` and ``stop`` of each record-aligned block, in order within each file."""
    bounds = "arrays_zip(block_bounds, slice(block_bounds, 2, size(block_bounds)))"
    return manifest.selectExpr("file", f"inline({bounds}) AS (start, stop)").where(
        "stop IS NOT NULL"
    )


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Return one row per response or revisit record in the files listed in the folder's manifest.

    Each row has ``page_id``, the ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) of the full payload,
    ``record_type``, the page that a revisit ``refers_to``, ``url``, ``date``, the ``file``, ``offset`` and ``length``
    of the compressed record, and a response's ``payload``. All digests are verified, and a corrupt file raises an error.
    """

    def parse_block(file: str, start: int, block: bytes) -> Iterator[dict]:
        try:
            for offset, stop, record in inflate_members(block):
                if page := parse_record(record):
                    yield page | {
                        "file": file,
                        "offset": start + offset,
                        "length": stop - offset,
                    }
        except (zlib.error, KeyError, ValueError) as error:
            raise ValueError(
                f"{file} is damaged in the block at byte {start}: {error}"
            ) from error

    manifest = read_manifest(spark, folder)
    blocks = repartition_by_bytes(
        get_block_ranges(manifest),
        manifest.agg(F.sum("n_bytes")).first()[0] or 0,
        "file",
        "start",
    )
    content = file_bytes(
        spark, filesystem.path_in(spark, folder, "file"), col("start"), col("stop")
    )
    schema = (
        _RECORD_SCHEMA
        if with_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    return flat_map_files(
        blocks.select("file", "start", content.alias("block")), parse_block, schema
    )
