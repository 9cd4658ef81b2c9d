"""Test shuffle bytes per citation for expensive jobs, and that shuffle optimizations preserve results."""

import math
import random
import time

import numpy as np
import pytest

from doiweave.graph.blocks import blocks_along
from doiweave.queries.inputs import load_doi_graph
from doiweave.queries.registry import QUERIES
from doiweave.scratch import materialize
from doiweave.session import with_shuffle_cleanup
from doiweave.sinks.batch_store import BatchStore, StoredTable
from tests.support.data import add_rows, to_multiset, day, rows
from tests.support.volume import (
    N_REFERENCES,
    N_WORKS,
    add_synthetic_corpus,
    list_shuffle_files,
    measure_shuffle_bytes,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def bytes_per_citation(spark, tmp_path_factory):
    data_dir = add_synthetic_corpus(tmp_path_factory.mktemp("literature"))
    return lambda name: measure_shuffle_bytes(
        spark, lambda: QUERIES[name](spark, data_dir)
    ) / (N_WORKS * N_REFERENCES)


def test_flow_recovers_from_loss_of_shuffle_output_and_cached_blocks(spark):
    ring_edges = spark.range(50).selectExpr("id AS src", "(id + 1) % 50 AS dst")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with blocks_along(ring_edges.union(ring_edges), 100) as blocks:
        flow = blocks.flow(lambda state: {"origin": state["vertex"]})
        for iteration in range(19):
            flow.step(
                lambda state: state["origin"],
                lambda state, messages: {"origin": messages},
            )
            if iteration in (2, 17):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, True)
        origins = blocks.store(
            "origin BIGINT", lambda state: {"origin": state["origin"]}, flow
        )
    assert sorted(rows(origins)) == list(enumerate(np.roll(range(50), 19)))


def test_materialize_leaves_no_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.getAll
    assert (
        len(
            rows(
                materialize(
                    with_shuffle_cleanup(spark.range(1000)).repartition("id"), "dealt"
                )
            )
        )
        == 1000
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        list_shuffle_files(spark) <= files_before and spark.conf.getAll == conf_before
    )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    table = StoredTable("texts", "id BIGINT, text STRING", keys=("id",))
    base_df = spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS text")
    updates_df = spark.range(0, 21_000, 100).selectExpr("id", "'changed' AS text")
    for batch_no, batch_df in enumerate([base_df, updates_df]):
        store.write(table, batch_no, batch_df)
        store.commit(batch_no)
    assert to_multiset(store.read(table).select("id", "text")) == to_multiset(
        base_df.filter("id % 100 != 0").union(updates_df)
    )
    assert to_multiset(
        store.read(table, updates_df.select("id")).select("id", "text")
    ) == to_multiset(updates_df)
    assert measure_shuffle_bytes(spark, lambda: store.read(table)) < 200_000
    assert (
        measure_shuffle_bytes(spark, lambda: store.read(table, updates_df.select("id")))
        < 200_000
    )


def test_cycle_detection_shuffles_only_changed_labels(bytes_per_citation):
    assert 0 < bytes_per_citation("citation_cycles") < 107


def test_path_counts_traverse_each_edge_once(bytes_per_citation):
    assert 0 < bytes_per_citation("main_path_weights") < 180


def test_community_detection_shuffles_most_messages_once(bytes_per_citation):
    assert 0 < bytes_per_citation("citation_communities") < 235


def test_k_core_counters_stay_partition_local(bytes_per_citation):
    assert 0 < bytes_per_citation("citation_core_numbers") < 105


def test_link_history_skips_sorting_intervals_that_cannot_overlap(bytes_per_citation):
    assert 0 < bytes_per_citation("citation_link_history") < 150


def test_coupling_prunes_candidate_pairs_before_shuffle(bytes_per_citation):
    assert 0 < bytes_per_citation("bibliographic_coupling") < 390


def test_coupling_looks_up_one_suffix_per_pair_among_common_references_only(
    bytes_per_citation,
):
    assert 0 < bytes_per_citation("bibliographic_coupling") < 260


def test_edge_deduplication_reuses_cited_work_join_shuffle(spark, tmp_path):
    data_dir = add_synthetic_corpus(tmp_path)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: load_doi_graph(spark, data_dir).edges)
        / (N_WORKS * N_REFERENCES)
        < 45
    )


def test_edges_are_distinct_with_duplicate_links_shared_dois_and_skew(spark, tmp_path):
    rng = random.Random(15)
    dois = {f"w{n}": f"10.1000/{n % 250}" for n in range(300)}
    links = [
        (f"w{rng.randrange(320)}", f"w{rng.choice([77, rng.randrange(320)])}")
        for _ in range(12_000)
    ]
    data_dir = add_rows(
        tmp_path,
        id_doi_rows=[
            (n, work, doi, day(0)) for n, (work, doi) in enumerate(dois.items())
        ],
        br_id_rows=[(n, work, work, day(0)) for n, work in enumerate(dois)],
        br_citation_rows=[(a, "", b, day(0)) for a, b in [*links, ("w1", None)]],
    )
    expected = {
        (dois[a], dois[b])
        for a, b in links
        if a in dois and b in dois and dois[a] != dois[b]
    }
    graph = load_doi_graph(spark, data_dir)
    doi_by_vertex = dict(rows(graph.vertices.select("vertex", "doi")))
    assert sorted(
        (doi_by_vertex[src], doi_by_vertex[dst]) for src, dst in rows(graph.edges)
    ) == sorted(expected)
    assert graph.n_edges == len(expected)


def test_hub_scores_are_shuffled_without_keys(bytes_per_citation):
    assert 0 < bytes_per_citation("hubs_and_authorities") < 105
