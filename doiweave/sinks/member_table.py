"""Extracted archive members, stored in a single Parquet table instead of millions of small files.

Each *folder* holds the members of one archive. The table is split into partitions of similar size, called *packs*,
and a folder stays in the pack it was first assigned to. Replacing folders overwrites only their packs, so the cost
scales with the affected partitions, the replaced storage is reclaimed, and reads never return stale members.

Spark does not overwrite multiple partitions atomically, so new packs are written to a staging directory first. If a
run is interrupted during the overwrite, the next run completes it. Until then, readers use the staged packs.
Concurrent writers are not supported.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    pmod,
    sha2,
    when,
)

from doiweave import filesystem
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.scratch import materialize_with_metrics
from doiweave.sinks.tables import overwrite_partitions, write_table

# Session config key for the target pack size, in bytes of downloaded archives.
PACK_BYTES_SETTING = "spark.doiweave.packBytes"

_DEFAULT_PACK_BYTES = 128 << 20

# A row with a null member represents the archive itself, which may be empty.
_SCHEMA = """folder STRING, archive_path STRING, fingerprint STRING,
             member STRING, content BINARY, n_bytes BIGINT, sha256 STRING, pack INT"""


def add_size_and_checksum(members: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and ``sha256`` columns computed from ``content``."""
    return members.withColumns(
        {"n_bytes": length("content").cast("long"), "sha256": sha2("content", 256)}
    )


class MemberTable:
    """The archive member table under ``root``. Returned DataFrames are valid until the next :meth:`replace`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._n_changes = len(filesystem.list_names(spark, f"{root}/changes", "[0-9]*"))

    @property
    def exists(self) -> bool:
        return self._n_changes > 0

    def archives(self) -> DataFrame:
        """Return each ``folder`` with the ``archive_path`` and ``fingerprint`` of its archive."""
        return (
            self._rows()
            .filter("member IS NULL")
            .select("folder", "archive_path", "fingerprint")
        )

    def members(self) -> DataFrame:
        """Return one row per archive member.

        Columns: ``folder``, ``archive_path``, ``member``, ``target_path``, ``content``, ``n_bytes`` and ``sha256``.
        """
        target_path = concat_ws("/", "folder", "member").alias("target_path")
        members_df = self._rows().filter("member IS NOT NULL")
        return members_df.select(
            "folder",
            "archive_path",
            "member",
            target_path,
            "content",
            "n_bytes",
            "sha256",
        )

    def replace(self, archives: DataFrame, members: DataFrame) -> None:
        """Atomically upsert archives by ``folder``, leaving other folders unchanged.

        ``archives`` has one ``archive_path``, ``fingerprint`` and ``length`` per ``folder``. Their files come from
        ``members`` (``archive_path``, ``member``, ``content``), where rows from other archives are ignored.
        """
        if self._has_incoming():
            self._swap_in()
        assigned_df, n_archives = self._with_packs(
            archives.select("folder", "archive_path", "fingerprint", "length")
        )
        files_df = lookup_join(
            members.select("archive_path", "member", "content"),
            assigned_df,
            "archive_path",
        )
        df = union_all(
            [assigned_df, add_size_and_checksum(files_df.drop("fingerprint"))]
        )
        if not self.exists:
            write_table(df.hint("rebalance", "pack"), self._root, "packs", ["pack"])
            self._count_change()
        elif n_archives:
            packs = [
                pack for (pack,) in assigned_df.select("pack").distinct().collect()
            ]
            affected_df = self._rows().filter(f"pack IN ({', '.join(map(str, packs))})")
            df = union_all(
                [
                    df,
                    lookup_join(
                        affected_df, assigned_df.select("folder"), "folder", "left_anti"
                    ),
                ]
            )
            staging_dir = self._incoming
            write_table(df.hint("rebalance", "pack"), self._root, staging_dir, ["pack"])
            self._swap_in()
            filesystem.delete_directory(self._spark, f"{self._root}/{staging_dir}")

    def _with_packs(self, archives: DataFrame) -> tuple[DataFrame, int]:
        """Assign a ``pack`` to each archive and return the result with its row count.

        Existing folders keep their pack. New folders are hash-partitioned into as many new packs as their size needs.
        """
        joined_df = archives.join(
            self._rows().filter("member IS NULL").select("folder", "pack"),
            "folder",
            "left",
        )
        new_bytes = F.sum(when(col("pack").isNull(), col("length")))
        stored_df, metrics = materialize_with_metrics(
            joined_df, "placed-archives", n=count("*"), new_bytes=new_bytes
        )
        pack_bytes = int(
            self._spark.conf.get(PACK_BYTES_SETTING, str(_DEFAULT_PACK_BYTES))
        )
        existing_packs = (
            filesystem.list_names(self._spark, f"{self._root}/packs", "pack=*")
            if self.exists
            else []
        )
        next_pack = (
            max(
                (int(name.removeprefix("pack=")) for name in existing_packs), default=-1
            )
            + 1
        )
        new_pack = next_pack + pmod(
            F.hash("folder"), lit(math.ceil((metrics["new_bytes"] or 1) / pack_bytes))
        )
        return (
            stored_df.withColumn("pack", coalesce("pack", new_pack)).drop("length"),
            metrics["n"],
        )

    @property
    def _incoming(self) -> str:
        return f"incoming-{self._n_changes}"

    def _has_incoming(self) -> bool:
        return filesystem.exists(self._spark, f"{self._root}/{self._incoming}/_SUCCESS")

    def _swap_in(self) -> None:
        overwrite_partitions(self._read(self._incoming), self._root, "packs", "pack")
        self._count_change()

    def _count_change(self) -> None:
        filesystem.touch(self._spark, f"{self._root}/changes/{self._n_changes}")
        self._n_changes += 1

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(f"{self._root}/{name}")

    def _rows(self) -> DataFrame:
        if not self.exists:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self._spark.createDataFrame([], _SCHEMA).limit(0)
        if not self._has_incoming():
            return self._read("packs")
        staged = self._read(self._incoming)
        return union_all(
            [
                staged,
                self._read("packs").join(
                    staged.select("pack").distinct(), "pack", "left_anti"
                ),
            ]
        )
