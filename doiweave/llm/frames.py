"""DataFrame helpers shared by the operators."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from doiweave.graph.components import component_labels
from doiweave.operators.joins import lookup_join
from doiweave.scratch import (
    materialize_with_cleanup,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from doiweave.session import overriding

Built = TypeVar("Built")

_STEP_SETTINGS = {
    # A checkpointed step's shuffle files are never reread, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size, because both the JVM and Python keep several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_IDS_PER_FILTER_WORD = 8
_MAX_FILTER_WORDS = 1 << 21


def step_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that applies the Spark config overrides for checkpointed steps."""
    return overriding(spark, _STEP_SETTINGS)


def store(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame by writing it to shared scratch storage and reading it back."""
    with step_settings(df.sparkSession):
        return materialize(df, label)


def checkpoint_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    with step_settings(df.sparkSession):
        return materialize_with_count(df, label)


def checkpoint_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    with step_settings(df.sparkSession):
        return materialize_with_metrics(df, label, **metrics)


def checkpoint_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Checkpoint the result of ``build`` as :func:`store` does, then delete its intermediate checkpoints."""
    with step_settings(spark):
        return materialize_with_cleanup(spark, build, label)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Evaluate a struct once and add the given fields as columns, overwriting any with the same names."""
    temp_column = unique_column_name(df, "computed")
    return (
        df.withColumn(temp_column, struct_col)
        .withColumns({field: col(temp_column)[field] for field in fields})
        .drop(temp_column)
    )


def digest_columns(*columns: Column | str) -> Column:
    """Hash columns into a 128-bit digest that can be shuffled in place of large values."""
    return struct(
        xxhash64(lit(1), *columns).alias("high"),
        xxhash64(lit(2), *columns).alias("low"),
    )


def broadcast_per_worker(
    spark: SparkSession, data: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast plain, fixed-size ``data`` and return a getter that caches ``build(data)`` per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        state = broadcast_var.value
        if "built" not in state:
            state["built"] = build(state["data"])
        return state["built"]

    return get_or_build


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the ``src``/``dst`` edges with ``component_id``, its component's smallest vertex."""
    labels = component_labels(*checkpoint_with_count(edges, "links"))
    component_ids = labels.groupBy("label").agg(F.min("vertex").alias("component_id"))
    return lookup_join(labels, store(component_ids, "components"), "label").drop(
        "label"
    )


def bloom_prefilter(
    docs: DataFrame, target_ids: DataFrame, n_target_ids: int
) -> DataFrame:
    """Keep the rows whose ``doc_id`` may be in ``target_ids``, so that a later exact join need not shuffle all texts.

    Broadcasts a Bloom filter of at most 2**21 words, so the result can include false positives. The false positive
    rate keeps rising beyond a few tens of millions of IDs.
    """
    n_words = min(n_target_ids // _IDS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    hash_sql = "xxhash64(bigint(doc_id))"
    word_index = expr(f"shiftrightunsigned({hash_sql}, 24) % {n_words}").alias(word_col)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
    )
    bloom_filter = broadcast(
        target_ids.groupBy(word_index).agg(bit_or(mask).alias(bits_col))
    )
    return (
        docs.withColumn(word_col, word_index)
        .join(bloom_filter, word_col)
        .filter(mask.bitwiseAND(col(bits_col)) == mask)
        .drop(word_col, bits_col)
    )


def bounded_sample(
    df: DataFrame, n_rows: int, hash_col: Column, limit: int
) -> DataFrame:
    """Sample at most ``limit`` of the ``n_rows`` rows in ``df``, selected and ordered by a 64-bit hash."""
    normalized_hash = shiftrightunsigned(hash_col, 11) / 2.0**53
    # Filter first so that the final task does not have to merge a full sample from every partition.
    return (
        df.filter(normalized_hash < 2 * limit / max(n_rows, 1))
        .orderBy(normalized_hash)
        .limit(limit)
    )
