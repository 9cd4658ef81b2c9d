import os
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from doiweave.queries.registry import QUERIES
from doiweave.session import build_session, overriding


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # Use a large UTC offset so that code depending on the session time zone fails.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths: no broadcast joins, no partition coalescing, and salted hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, settings):
        yield


@pytest.fixture
def mount(spark, tmp_path):
    """Yield a ViewFS URI for ``tmp_path`` that resolves only through this session's Hadoop configuration."""
    mount_table = uuid.uuid4().hex
    with overriding(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./mounted": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/mounted"


@pytest.fixture(scope="module")
def start_queries(spark, request):
    """Yield a function that submits a test's selected queries to a thread pool, with one session per thread."""
    thread_local = threading.local()

    def run_query(name: str, data_dir: str):
        if not hasattr(thread_local, "session"):
            thread_local.session = spark.newSession()
        return QUERIES[name](thread_local.session, data_dir).toArrow()

    def submit_queries(test_fn: Callable, data_dir: str) -> dict[str, Future]:
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_fn
        ]
        return {
            name: pool.submit(run_query, name, data_dir)
            for name in dict.fromkeys(names)
        }

    pool = ThreadPoolExecutor(4)
    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
