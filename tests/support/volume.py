"""Helpers for measuring shuffle volume on a synthetic corpus just large enough to give meaningful results."""

import random
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tests.support.data import add_rows, day

N_WORKS = 4000
N_REFERENCES = 10


def add_synthetic_corpus(data_dir: Path) -> str:
    """Write works in ten research fields, each citing one hub work and older works in its field, plus a few mutual citations."""
    rng = random.Random(8)
    works = [f"work:{n}" for n in range(N_WORKS)]
    dois = [f"10.{1000 + n % 10}/{rng.getrandbits(80):x}" for n in range(N_WORKS)]
    titles = [
        " ".join(f"f{n % 10}w{int(200 ** rng.random())}" for _ in range(8))
        for n in range(N_WORKS)
    ]
    edges = [(n, 0) for n in range(1, N_WORKS)]
    edges += [
        (n, n % 10 + 10 * rng.randrange(n // 20))
        for n in range(20, N_WORKS)
        for _ in range(N_REFERENCES - 1)
    ]
    edges += [
        edge for n in range(1, N_WORKS - 10, 13) for edge in ((n, n + 10), (n + 10, n))
    ]
    return add_rows(
        data_dir,
        id_doi_rows=[(n, work, dois[n], day(0)) for n, work in enumerate(works)],
        br_id_rows=[(n, work, work, day(0)) for n, work in enumerate(works)],
        br_citation_rows=[
            (works[citing], titles[citing], works[cited], day(citing / 10))
            for citing, cited in sorted(edges)
        ],
    )


def measure_shuffle_bytes(spark, job: Callable[[], DataFrame]) -> int:
    """Return the shuffle bytes a local session writes while building and executing the job's DataFrame."""
    metrics_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    shuffle_write_counter = metrics_source.metricRegistry().counter(
        "shuffleBytesWritten"
    )
    bytes_before = shuffle_write_counter.getCount()
    job().write.format("noop").mode("overwrite").save()
    return shuffle_write_counter.getCount() - bytes_before


def list_shuffle_files(spark) -> set[Path]:
    """Return the paths of a local session's shuffle data files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }
