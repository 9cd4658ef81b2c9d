"""Tests that streaming state store lookups, used for a large corpus, give the same counts as broadcast joins."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from doiweave.queries.streams import stream_citation_counts
from doiweave.session import overriding
from doiweave.sources.tables import create_stream_reader
from doiweave.streaming.base import start_foreach_batch_query
from doiweave.streaming.lookup import StateLookup
from tests.support.data import add_graph, add_rows, rows
from tests.support.failures import SimulatedCrash


def test_batch_updates_only_its_own_keys_and_reads_latest_published_values(
    spark, mount
):
    lookup = StateLookup(spark, f"{mount}/log", "word", "meaning")

    def publish(entries: dict) -> int:
        return lookup.publish(
            spark.createDataFrame(entries.items(), "word STRING, meaning STRING")
        )

    def run_lookup(*words: str | None) -> tuple[list, int]:
        """Return the lookup results and the number of state rows that the batch updated."""
        spark.createDataFrame(zip(words), "word STRING").write.mode("append").parquet(
            f"{mount}/asked"
        )
        results = []
        result_stream = lookup.answers(
            create_stream_reader(spark, "word STRING").parquet(f"{mount}/asked")
        )
        query = start_foreach_batch_query(
            result_stream,
            lambda batch, _: results.extend(rows(batch)),
            f"{mount}/progress",
            None,
        )
        query.awaitTermination()
        return sorted(results), query.lastProgress.stateOperators[0].numRowsUpdated

    table = {f"w{n}": f"m{n}" for n in range(500)}
    assert publish(table) == 500
    assert run_lookup("w1", "w2", "unknown", None) == (
        [("w1", "m1"), ("w2", "m2")],
        502,
    )
    assert publish(table) == 0
    assert run_lookup(*["w3"] * 100, "w1") == ([("w1", "m1"), ("w3", "m3")], 2)

    del table["w1"]
    assert (
        publish(table | {"w2": "other", "w4": "not asked for", "unknown": "known"}) == 4
    )
    assert run_lookup("w1", "w2", "unknown") == (
        [("unknown", "known"), ("w2", "other")],
        4,
    )


@pytest.mark.parametrize(("first_limit", "later_limit"), [("-1", "10m"), ("10m", "-1")])
def test_job_resumes_with_updated_dois_for_either_initial_lookup_strategy(
    spark, tmp_path, first_limit, later_limit
):
    def compute_counts(broadcast_threshold: str) -> list[tuple]:
        with overriding(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            return sorted(
                rows(
                    stream_citation_counts(spark, data_dir, f"{tmp_path}/job").drop(
                        "last_cited_at"
                    )
                )
            )

    data_dir = add_graph(tmp_path / "data", [("a", "b"), ("a", "b"), ("a", "c")])
    with mock.patch(
        "doiweave.filesystem.move_into", side_effect=SimulatedCrash
    ), pytest.raises(StreamingQueryException):
        compute_counts(first_limit)
    assert compute_counts(first_limit) == [("b", 2, 1), ("c", 1, 1)]

    doi_updates = [(10, "id:b", "b2"), (11, "id:c", "")]
    add_rows(
        data_dir,
        id_doi_rows=doi_updates,
        br_citation_rows=[("br:a", None, "br:b"), ("br:a", None, "br:c")],
    )
    assert compute_counts(later_limit) == [("b", 2, 1), ("b2", 1, 1), ("c", 1, 1)]
    assert (tmp_path / "job/dois").exists() == (first_limit == "-1")
