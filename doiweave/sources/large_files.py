"""Helpers for processing large files in splits on the executors, to bound the memory used by each task."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

Item = TypeVar("Item")

# Session config key for the split size, in bytes, used when reading archives and CSV files directly from storage.
PIECE_BYTES_SETTING = "spark.doiweave.pieceBytes"

_DEFAULT_PIECE_BYTES = 8 << 20
_BATCH_BYTES = 16 << 20
_TASK_BYTES = 128 << 20
_ROW_BYTES = 1 << 10


def piece_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(PIECE_BYTES_SETTING, str(_DEFAULT_PIECE_BYTES)))


def repartition_by_bytes(df: DataFrame, n_bytes: int, *keys: str) -> DataFrame:
    """Repartition metadata rows by ``keys``, sizing the partition count to the ``n_bytes`` of input they refer to."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(n_bytes / _TASK_BYTES)), *keys)


def batch_by_bytes(
    items: Iterable[Item], get_size: Callable[[Item], int]
) -> Iterator[list[Item]]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += _ROW_BYTES + get_size(item)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _get_binary_size(part: dict) -> int:
    return sum(len(value) for value in part.values() if isinstance(value, bytes))


def flat_map_files(
    files: DataFrame, func: Callable[..., Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Call ``func`` with each row's column values, and emit the rows it yields in size-bounded Arrow batches."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        output_rows = (output_row for row in rows for output_row in func(*row))
        for output_batch in batch_by_bytes(output_rows, _get_binary_size):
            yield pa.RecordBatch.from_pylist(output_batch, schema)

    return files.mapInArrow(process_batches, from_arrow_schema(schema))
