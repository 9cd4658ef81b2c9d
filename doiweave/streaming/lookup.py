"""Streaming key lookups against a table that is too large to broadcast.

A join would scan the whole table for every batch. Instead, the table is loaded into Spark's state store once through a
changelog, and each batch reads only the entries for its own keys. Each task requests a key once, even a hot key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, max_by

from doiweave import filesystem
from doiweave.operators.keyed import last_row_per_key, union_all
from doiweave.scratch import materialize_with_count, temporary_tables
from doiweave.sources.tables import create_stream_reader

_MAX_FILES_PER_BATCH = 2**31 - 1


@dataclass(frozen=True)
class StateLookup:
    """A lookup table from string column ``key`` to string column ``value``, with its changelog stored in ``root``."""

    spark: SparkSession
    root: str
    key: str
    value: str

    @property
    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.root)

    def publish(self, table: DataFrame) -> int:
        """Diff ``table`` (one row per key) against the changelog, append the changes and return their count.

        Deleted keys get a null tombstone. Changes missed by an interrupted run are picked up by the next call.
        """
        filesystem.touch(self.spark, f"{self.root}/_LOG")
        snapshot = last_row_per_key(
            self.spark.read.schema(self._schema).parquet(self.root),
            [self.key],
            ["version"],
        )
        joined = table.join(
            snapshot.withColumnRenamed(self.value, "logged"), self.key, "full"
        )
        next_version = coalesce(col("version") + 1, lit(0)).alias("version")
        diff = joined.filter(~col(self.value).eqNullSafe(col("logged"))).select(
            self.key, self.value, next_version
        )
        with temporary_tables(self.spark):
            changes, n_changes = materialize_with_count(diff, "lookup-changes")
            if n_changes:
                changes.write.mode("append").parquet(self.root)
        return n_changes

    def answers(self, keys: DataFrame) -> DataFrame:
        """Return the table rows that match each micro-batch of the ``keys`` stream. Requires update output mode."""
        # All published changes must reach the state store before the next key is looked up.
        changelog = create_stream_reader(
            self.spark, self._schema, _MAX_FILES_PER_BATCH
        ).parquet(f"{self.root}/*.parquet")
        requests = keys.select(self.key, current_timestamp().alias("asked_at"))
        entries = (
            union_all([changelog, requests])
            .groupBy(self.key)
            .agg(
                max_by(self.value, "version").alias(self.value),
                F.max("asked_at").alias("asked_at"),
            )
        )
        # The batch timestamp is constant within a micro-batch and is preserved on replay.
        return (
            entries.filter(col("asked_at") >= current_timestamp())
            .drop("asked_at")
            .na.drop()
        )

    @property
    def _schema(self) -> str:
        return f"{self.key} STRING, {self.value} STRING, version BIGINT"
