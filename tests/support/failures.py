"""Fault injection helpers that simulate failures at critical points in a job."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

from doiweave.scratch import checkpoint
from doiweave.session import overriding
from doiweave.sinks.batch_store import BatchStore


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stopping_before_commit():
    """Simulate a crash after a batch's files are written but before its commit marker is written."""
    return mock.patch.object(BatchStore, "commit", side_effect=SimulatedCrash)


def stopping_after_commit():
    """Simulate a crash after a batch is committed but before the commit is acknowledged to the caller."""
    original_commit = BatchStore.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise SimulatedCrash

    return mock.patch.object(BatchStore, "commit", commit_and_crash)


def simulate_executor_loss_at_checkpoints(spark):
    """Remove all cached blocks and shuffle output after each checkpoint of a graph iteration."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def checkpoint_and_evict(*args, **metrics):
        result = checkpoint(*args, **metrics)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return result

    return mock.patch(
        "doiweave.graph.paths.checkpoint", side_effect=checkpoint_and_evict
    )


@contextmanager
def losing_a_machine_during_every_job(spark) -> Iterator[set[int]]:
    """Simulate worker loss by removing all shuffle output just after each job starts. Yield the retried stage IDs.

    There are more partitions than cores, so some tasks read the original output and others read the recomputed output.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    retried_stage_ids = set()
    host = jvm_context.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()

    def inject_worker_loss() -> None:
        seen_job_ids = set()
        while not stop_event.wait(0.01):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                jvm_context.dagScheduler().workerRemoved(
                    "made-up-worker", host, "Lost on purpose."
                )
            stages = filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            )
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )

    with ThreadPoolExecutor(1) as pool, overriding(
        spark, {"spark.sql.shuffle.partitions": "12"}
    ):
        future = pool.submit(inject_worker_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
            future.result()
