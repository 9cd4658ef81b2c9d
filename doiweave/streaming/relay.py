"""Chaining two streaming queries through a staging table.

A stateful query is planned once, so its joins cannot adapt to skew that appears later. Instead, a stateless upstream
query plans each batch independently and appends the output to a staging table, which a downstream query aggregates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doiweave import filesystem
from doiweave.sinks.tables import write_table
from doiweave.sources.tables import create_stream_reader


@dataclass(frozen=True)
class StagingTable:
    """An append-only Parquet table under ``root`` with exactly-once batch writes."""

    spark: SparkSession
    root: str
    schema: str

    def append(self, batch_no: int, build_batch: Callable[[], DataFrame]) -> None:
        """Stage a batch, then move its files into the table. A retry moves only the remaining files."""
        staging_dir = f"{self.root}/staged/{batch_no}"
        if not filesystem.exists(self.spark, f"{staging_dir}/_SUCCESS"):
            write_table(build_batch(), f"{self.root}/staged", str(batch_no))
        for name in filesystem.list_names(self.spark, staging_dir, "part-*"):
            filesystem.move_into(
                self.spark, f"{staging_dir}/{name}", f"{self.root}/rows"
            )

    def stream(self) -> DataFrame:
        return create_stream_reader(self.spark, self.schema).parquet(
            f"{self.root}/{{rows}}"
        )


@dataclass(frozen=True)
class ChainedQuery:
    """A single handle for two running queries, where ``second`` consumes the output of ``first``."""

    first: StreamingQuery
    second: StreamingQuery

    def processAllAvailable(self) -> None:
        # An in-flight trigger may have listed files before the first query finished, so wait on the second twice.
        for query in (self.first, self.second, self.second):
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait until either query terminates or fails, then stop the other."""
        try:
            while not (
                self.first.awaitTermination(1) or self.second.awaitTermination(1)
            ):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()
