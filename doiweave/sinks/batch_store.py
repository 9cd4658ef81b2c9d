"""Incremental Parquet tables written in numbered batches, for streaming and release updates.

A batch writes its own folder in each table, followed by a single commit marker. Readers only see committed batches,
so an interrupted write leaves all tables unchanged, and a retried batch overwrites its own uncommitted folders.
Committed data is immutable: the cost of a batch scales with its changes, not with the table size. Concurrent writers
are not supported.

Each folder is named after the first and last batch it covers. A table's newest folders are periodically compacted
into a single folder that supersedes them for readers. A compacted folder is partitioned into hash buckets on the
table's lookup columns, so that a small batch reads only the buckets containing its keys.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from doiweave import filesystem
from doiweave.errors import WriteConflictError
from doiweave.operators.joins import fits_broadcast, lookup_join, split_by_bloom_filter
from doiweave.operators.keyed import last_row_per_key, union_all
from doiweave.session import run_concurrently
from doiweave.sinks.tables import write_table

BATCH_NO = "batch_no"

# Session config key for the target bucket size, in bytes.
BUCKET_BYTES_SETTING = "spark.doiweave.bucketBytes"

_DEFAULT_BUCKET_BYTES = 64 << 20
_MAX_BUCKET_BITS = 14


@dataclass(frozen=True)
class StoredTable:
    """Definition of a batch store table: append-only without ``keys``, upserted with them.

    Upserts keep the row with the highest ``order``, breaking ties by the latest batch. Without ``order``, keys must be
    unique within a batch. ``searched_by`` lists the lookup columns and defaults to the first key. ``added_in``
    optionally names a key column holding a batch number before which the key did not exist.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = ()
    added_in: str | None = None

    @property
    def buckets(self) -> dict[str, str]:
        """Mapping from each lookup column to its bucket partition column."""
        return {
            column: f"{column}_bucket" for column in self.searched_by or self.keys[:1]
        }


REJECTS_TABLE = StoredTable(
    "rejects", "dataset STRING, file_path STRING, node_pos INT, reason STRING"
)


def _parse_batch_range(folder: str) -> tuple[int, int]:
    first, last = folder.split("-")
    return int(first), int(last)


def _is_compacted(folder: str) -> bool:
    first, last = _parse_batch_range(folder)
    return first < last


def _bucket_id(column: str, bits: int) -> Column:
    """Return the low ``bits`` of the column's hash, prefixed with a 1 bit.

    The prefix lets folders with different bucket counts be read together.
    """
    return ((1 << bits) + pmod(xxhash64(column), lit(1 << bits))).cast("int")


def _bucket_pruning_filter(table: StoredTable, matching: DataFrame) -> Column:
    """Build a partition filter that selects every bucket that may contain a value from ``matching``."""
    conditions = ["true"]
    for column in table.buckets.keys() & set(matching.columns):
        hashes = [
            value
            for (value,) in matching.select(_bucket_id(column, _MAX_BUCKET_BITS))
            .distinct()
            .collect()
        ]
        bucket_ids = {
            (1 << bits) + value % (1 << bits)
            for value in hashes
            for bits in range(_MAX_BUCKET_BITS + 1)
        }
        conditions.append(
            f"{table.buckets[column]} IN ({', '.join(map(str, [0, *bucket_ids]))})"
        )
    return expr(" AND ".join(conditions))


class BatchStore:
    """A snapshot of the tables under a root folder, plus any batches later committed through this instance.

    Commit markers and folder listings are cached, so a long-lived writer does not list earlier batches again.
    """

    def __init__(self, spark: SparkSession, root: str, max_folders: int = 16) -> None:
        self.spark = spark
        self.root = root
        self._max_folders = max_folders
        self._written: dict[int, set[StoredTable]] = {}
        self._live_folders: dict[str, list[str]] = {}
        self._last_own_batch: int | None = None
        markers = (
            name.split("-", 1)
            for name in filesystem.list_names(spark, f"{root}/commits", "[0-9]*-*")
        )
        self._labels = {int(batch_no): unquote(label) for batch_no, label in markers}

    @property
    def next_batch_no(self) -> int:
        return max(self._labels, default=-1) + 1

    def is_committed(self, batch_no: int) -> bool:
        return batch_no in self._labels

    def has_label(self, label: str) -> bool:
        return label in self._labels.values()

    def write(self, table: StoredTable, batch_no: int, df: DataFrame) -> DataFrame:
        """Stage a batch's rows and return them as stored. They are not visible to readers until :meth:`commit`."""
        folder = f"{batch_no}-{batch_no}"
        if self._last_own_batch != batch_no - 1 or filesystem.exists(
            self.spark, f"{self._path(table)}/{folder}"
        ):
            if filesystem.list_names(
                self.spark, f"{self.root}/commits", f"{batch_no}-*"
            ):
                raise WriteConflictError(
                    f"Batch {batch_no} of {self.root} is already committed; open the store again."
                )
        if table.order:
            df = last_row_per_key(df, table.keys, table.order)
        self._written.setdefault(batch_no, set()).add(table)
        write_table(
            df.withColumn(BATCH_NO, lit(batch_no).cast("long")),
            self._path(table),
            folder,
        )
        return self._scan(table, [folder])

    def write_all(
        self, batch_no: int, dfs_by_table: Mapping[StoredTable, DataFrame]
    ) -> list[DataFrame]:
        """Call :meth:`write` for several tables concurrently."""
        writes = (
            partial(self.write, table, batch_no, df)
            for table, df in dfs_by_table.items()
        )
        return run_concurrently(self.spark, *writes)

    def commit(self, batch_no: int, label: str = "") -> None:
        """Atomically commit the batch's writes across all tables."""
        staged_tables = self._written.get(batch_no, ())
        updated_folders = {
            table.name: [*self._folders(table), f"{batch_no}-{batch_no}"]
            for table in staged_tables
        }
        filesystem.touch(
            self.spark, f"{self.root}/commits/{batch_no}-{quote(label, safe='')}"
        )
        self._labels[batch_no], self._last_own_batch = label, batch_no
        self._live_folders |= updated_folders
        for table in self._written.pop(batch_no, ()):
            self._compact(table)

    def read(self, table: StoredTable, matching: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, each with the ``batch_no`` that wrote it.

        If ``matching`` is given, rows are filtered to its values before any shuffle. For a keyed table, its columns
        must be key columns.
        """
        folders = self._folders(table)
        needs_merge = bool(table.keys) and len(folders) > 1
        if folders and matching is not None:
            df = self._scan(table, folders, matching)
            candidates_df = (
                df if fits_broadcast(df) else split_by_bloom_filter(df, matching)[0]
            )
            df = lookup_join(candidates_df, matching, matching.columns, "left_semi")
            return self._merge(table, df) if needs_merge else df
        if not needs_merge:
            return self._scan(table, folders)
        # The oldest folder holds most of the table, and only its rows with later updates need merging.
        base_df = self._scan(table, folders[:1])
        delta_df = self._scan(table, folders[1:])
        may_be_in_base = (
            col(table.added_in) <= _parse_batch_range(folders[0])[1]
            if table.added_in
            else lit(True)
        )
        changed_keys_df = delta_df.filter(may_be_in_base).select(*table.keys)
        candidates_df, unchanged_df = split_by_bloom_filter(base_df, changed_keys_df)
        if table.order:
            delta_df = delta_df.unionByName(
                lookup_join(candidates_df, changed_keys_df, table.keys, "left_semi")
            )
        false_positives_df = lookup_join(
            candidates_df, changed_keys_df, table.keys, "left_anti"
        )
        keys_unique = len(folders) == 2 and not table.order
        return union_all(
            [
                delta_df if keys_unique else self._merge(table, delta_df),
                false_positives_df,
                unchanged_df,
            ]
        )

    @staticmethod
    def _merge(table: StoredTable, df: DataFrame) -> DataFrame:
        return last_row_per_key(df, table.keys, [*table.order, BATCH_NO])

    def _path(self, table: StoredTable) -> str:
        return f"{self.root}/{table.name}"

    def _compact(self, table: StoredTable) -> None:
        """Compact the newest folders when there are too many, or when one is large enough to need bucketing.

        An older folder that is larger than all newer ones combined is skipped to limit write amplification.
        """
        folders = self._folders(table)
        if len(folders) < 2:
            return
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        sizes = {
            folder: filesystem.size(self.spark, f"{self._path(table)}/{folder}")
            for folder in folders
        }
        oversized = {
            name
            for name in folders
            if table.buckets and not _is_compacted(name) and sizes[name] > bucket_bytes
        }
        if len(folders) <= self._max_folders and not oversized:
            return
        while (
            len(folders) > 2
            and folders[0] not in oversized
            and 2 * sizes[folders[0]] > sum(map(sizes.get, folders))
        ):
            folders = folders[1:]

        df = (
            self._merge(table, self._scan(table, folders))
            if table.keys
            else self._scan(table, folders)
        )
        bits = min(
            (math.ceil(sum(map(sizes.get, folders)) / bucket_bytes) - 1).bit_length(),
            _MAX_BUCKET_BITS,
        )
        buckets = {
            name: _bucket_id(key, math.ceil(bits / len(table.buckets)))
            for key, name in table.buckets.items()
        }
        new_folder = (
            f"{_parse_batch_range(folders[0])[0]}-{_parse_batch_range(folders[-1])[1]}"
        )
        write_table(
            df.withColumns(buckets).hint("rebalance", *buckets),
            self._path(table),
            new_folder,
            list(buckets),
        )
        self._live_folders[table.name] = [
            *self._folders(table)[: -len(folders)],
            new_folder,
        ]

    def _folders(self, table: StoredTable) -> list[str]:
        """Return complete folders covering each committed batch once, oldest first, preferring wider batch ranges."""
        if table.name not in self._live_folders:
            self._live_folders[table.name] = self._list_folders(table)
        return self._live_folders[table.name]

    def _list_folders(self, table: StoredTable) -> list[str]:
        path = self._path(table)
        folders, last_covered_batch = [], -1
        names = filesystem.list_names(self.spark, path, "[0-9]*-*[0-9]")
        for name in sorted(
            names,
            key=lambda name: (
                _parse_batch_range(name)[0],
                -_parse_batch_range(name)[1],
            ),
        ):
            first, last = _parse_batch_range(name)
            if first > last_covered_batch and self.is_committed(last):
                if first == last or filesystem.exists(
                    self.spark, f"{path}/{name}/_SUCCESS"
                ):
                    folders.append(name)
                    last_covered_batch = last
        return folders

    def _scan(
        self, table: StoredTable, folders: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        schema = f"{table.schema}, {BATCH_NO} BIGINT"
        path = self._path(table)
        batch_paths = [
            f"{path}/{folder}" for folder in folders if not _is_compacted(folder)
        ]
        scans = (
            [self.spark.read.schema(schema).parquet(*batch_paths)]
            if batch_paths
            else []
        )
        if compacted_paths := [
            f"{path}/{folder}" for folder in folders if _is_compacted(folder)
        ]:
            bucketed_schema = ", ".join(
                [schema, *(f"{name} INT" for name in table.buckets.values())]
            )
            df = union_all(
                self.spark.read.schema(bucketed_schema).parquet(folder)
                for folder in compacted_paths
            )
            if matching is not None and not fits_broadcast(df):
                df = df.filter(_bucket_pruning_filter(table, matching))
            scans.append(df.drop(*table.buckets.values()))
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return (
            union_all(scans)
            if scans
            else self.spark.createDataFrame([], schema).limit(0)
        )
