"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from doiweave import filesystem
from doiweave.errors import ConfigurationError
from doiweave.session import is_local

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, ready for checkpoints. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="doiweave-"))
    if not context.master.startswith("local") and context.getCheckpointDir().startswith(
        "file:"
    ):
        warnings.warn(
            "spark.checkpoint.dir is a local path. That only works if every machine mounts the same folder."
        )
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_checkpoint_dir(spark)}/doiweave-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that :func:`materialize` writes inside the block and delete them on exit.

    Tables written outside such a block are retained, because a DataFrame returned to the caller may still read them.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            filesystem.delete_directory(spark, path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    Downstream steps avoid recomputation, benefit from column pruning, and are planned with accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    _scoped_scratch_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it wrote."""
    with temporary_tables(spark):
        materialized_df = materialize(build_df(), label)
        path = _scoped_scratch_paths.get().pop()
    _scoped_scratch_paths.get([]).append(path)
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect the aggregate ``metrics`` during the write."""
    observation = Observation()
    result_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        label,
    )
    return result_df, observation.get


def materialize_with_count(
    df: DataFrame, label: str, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows during the write. If given, ``where`` selects the rows to count."""
    result_df, metrics = materialize_with_metrics(
        df, label, n=count_if(lit(True) if where is None else where)
    )
    return result_df, metrics["n"]


def checkpoint(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Truncate the lineage of an iteration's state, preserving its partitioning, and collect ``metrics``."""
    get_checkpoint_dir(df.sparkSession)
    if not metrics:
        return df.checkpoint(), {}
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return observed_df.checkpoint(), observation.get
