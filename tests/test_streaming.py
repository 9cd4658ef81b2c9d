"""Tests for the streaming jobs across multiple micro-batches, with out-of-order input, crashes and restarts."""

import os
import random
from contextlib import nullcontext
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from doiweave import filesystem
from doiweave.operators.joins import HotKeys
from doiweave.queries import inputs
from doiweave.sinks.batch_store import BatchStore
from doiweave.sources.corpus import STORED_TABLES, read_corpus
from doiweave.sources.tables import stream_table
from doiweave.streaming.citations import (
    CitationCountsJob,
    DailyCoverageJob,
    FirstCitationsJob,
    TrendingWorksJob,
)
from doiweave.streaming.corpus import DoiCitationLinksJob, ReleaseWatchJob
from doiweave.streaming.json_files import BrLinksJob, IdDoiMapJob
from tests.support import sites
from tests.support.data import (
    add_graph,
    add_rows,
    to_multiset,
    day,
    document,
    rows,
    run_reference_sql,
    read_table_rows,
    write_files,
)
from tests.support.failures import (
    SimulatedCrash,
    stopping_after_commit,
    stopping_before_commit,
)


def split_into_random_thirds(data_dir: str, table: str) -> list[list[tuple]]:
    all_rows = read_table_rows(data_dir, table)
    random.Random(1).shuffle(all_rows)
    return [all_rows[part::3] for part in range(3)]


def run_until_stopped(run, source, crash_context) -> None:
    with crash_context(), (
        nullcontext()
        if crash_context is nullcontext
        else pytest.raises(StreamingQueryException)
    ):
        run(source)


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (CitationCountsJob, "stream_citation_counts"),
        (DailyCoverageJob, "stream_daily_coverage"),
    ],
)
def test_counts_are_exact_with_crash_before_or_after_commit(
    spark, small_data, tmp_path, job_type, query
):
    job = job_type(spark, f"{tmp_path}/job", read_corpus(spark, small_data))
    crash_contexts = [stopping_after_commit, stopping_before_commit, nullcontext]
    for batch_rows, crash_context in zip(
        split_into_random_thirds(small_data, "br_citation_rows"), crash_contexts
    ):
        data_dir = add_rows(tmp_path / "data", br_citation_rows=batch_rows)
        run_until_stopped(
            job.catch_up,
            stream_table(spark, data_dir, "br_citation_rows"),
            crash_context,
        )
    assert to_multiset(job.result()) == to_multiset(
        run_reference_sql(query, small_data)
    )


@pytest.mark.usefixtures("as_if_large")
def test_counts_use_only_state_store_and_recover_from_partially_published_batch(
    spark, small_data, tmp_path
):
    def move_and_crash(*args, move=filesystem.move_into):
        move(*args)
        raise SimulatedCrash

    job = CitationCountsJob(spark, f"{tmp_path}/job", read_corpus(spark, small_data))
    for batch_rows in split_into_random_thirds(small_data, "br_citation_rows"):
        data_dir = add_rows(tmp_path / "data", br_citation_rows=batch_rows)
    links = stream_table(spark, data_dir, "br_citation_rows", files_per_batch=2)
    run_until_stopped(
        job.catch_up,
        links,
        lambda: mock.patch.object(filesystem, "move_into", move_and_crash),
    )
    assert len(list(tmp_path.glob("job/gains/rows/part-*"))) == 1 and list(
        tmp_path.glob("job/gains/staged/0/part-*")
    )
    with mock.patch.object(BatchStore, "read", side_effect=SimulatedCrash):
        job.start(links).awaitTermination()
    assert to_multiset(job.result()) == to_multiset(
        run_reference_sql("stream_citation_counts", small_data)
    )


@pytest.mark.usefixtures("as_if_large")
def test_key_that_becomes_hot_mid_stream_is_salted(spark, tmp_path):
    data_dir = add_graph(tmp_path, [], map(str, range(6000)))
    job = CitationCountsJob(spark, f"{tmp_path}/job", read_corpus(spark, data_dir))
    query = job.start(
        stream_table(spark, data_dir, "br_citation_rows"), every="100 milliseconds"
    )
    query.processAllAvailable()
    staging_dir = add_rows(
        tmp_path / "later",
        br_citation_rows=[(f"br:{n}", None, "br:0") for n in range(6000)],
    )
    with mock.patch.object(
        HotKeys, "scatter", autospec=True, side_effect=HotKeys.scatter
    ) as scatter_spy:
        for part in Path(staging_dir).glob("br_citation_rows.parquet/*"):
            os.link(part, tmp_path / "br_citation_rows.parquet" / part.name)
        query.processAllAvailable()
    query.stop()
    assert {
        call.args[0].keys for call in scatter_spy.call_args_list if call.args[0].pieces
    } == {("cited_br_id",)}
    assert rows(job.result()) == [("0", 5999, 5999, None)]


def test_doi_table_matches_full_rebuild_after_each_batch(spark, small_data, tmp_path):
    job = DoiCitationLinksJob(spark, f"{tmp_path}/job")
    for table_batches in zip(
        *(split_into_random_thirds(small_data, table) for table in STORED_TABLES)
    ):
        data_dir = add_rows(
            tmp_path / "data", **dict(zip(STORED_TABLES, table_batches))
        )
        result = job.catch_up(
            job.combine(
                *(stream_table(spark, data_dir, table) for table in STORED_TABLES)
            )
        )
        assert to_multiset(result) == to_multiset(
            run_reference_sql("resolve_citation_rows", data_dir)
        )


def test_alerts_are_deduplicated_and_append_only(spark, tmp_path):
    job = FirstCitationsJob(spark, f"{tmp_path}/job")
    first_batch = [
        ("a", "x", "b", None),
        ("a", "y", "b", day(0)),
        ("a", "", "a"),
        ("a", "", None),
        ("", "", "b"),
    ]
    job.catch_up(
        stream_table(
            spark, add_rows(tmp_path, br_citation_rows=first_batch), "br_citation_rows"
        )
    )
    alert_files = {
        path: path.read_bytes() for path in tmp_path.glob("job/alerts/*/*.parquet")
    }

    second_batch = [("a", "z", "b", day(400)), ("b", "", "a", day(-400))]
    alerts = job.catch_up(
        stream_table(
            spark, add_rows(tmp_path, br_citation_rows=second_batch), "br_citation_rows"
        )
    )
    assert sorted(rows(alerts)) == [("a", "b"), ("b", "a")]
    assert alert_files and all(
        path.read_bytes() == content for path, content in alert_files.items()
    )


def test_late_links_add_and_retract_trend_flags(spark, tmp_path):
    job = TrendingWorksJob(spark, f"{tmp_path}/job")

    def process_batch(*citers_by_day):
        links = [
            (citer, "", "work", day(day_offset))
            for citers, day_offset in citers_by_day
            for citer in citers
        ]
        flags = job.catch_up(
            stream_table(
                spark, add_rows(tmp_path, br_citation_rows=links), "br_citation_rows"
            )
        )
        return sorted(
            (week, n_citers, n_previous)
            for _, week, n_citers, n_previous in rows(flags)
        )

    assert process_batch(("aab", 6.99), ("cde", 28), ("fgh", 70)) == [
        (day(28).date(), 3, 2),
        (day(70).date(), 3, 0),
    ]
    assert process_batch(("bz", 0)) == [(day(0).date(), 3, 0), (day(70).date(), 3, 0)]


def test_last_file_by_path_takes_precedence_regardless_of_arrival_order_or_mtime(
    spark, tmp_path
):
    def make_id_document(**dois):
        return document(
            *({"iri": key, "type": "doi", "id": doi} for key, doi in dois.items())
        )

    job = IdDoiMapJob(spark, f"{tmp_path}/job")
    write_files(tmp_path, {"in/2.json": make_id_document(a="", b="old")})
    job.watch(f"{tmp_path}/in/*.json")
    # The last file is intentionally malformed.
    write_files(
        tmp_path,
        {
            "in/10.json": make_id_document(a="late"),
            "in/3.json": make_id_document(b="new"),
            "in/4.json": "{",
        },
    )
    os.utime(tmp_path / "in/3.json", (0, day(0).timestamp()))
    result = job.watch(f"{tmp_path}/in/*.json", files_per_batch=2)
    assert to_multiset(result) == to_multiset(
        [
            ("a", "", f"file:{tmp_path}/in/2.json"),
            ("b", "new", f"file:{tmp_path}/in/3.json"),
        ]
    )
    assert rows(job.rejects()) == [("id", f"file:{tmp_path}/in/4.json", -1, "json")]


def test_each_resource_file_is_appended_exactly_once(spark, tmp_path):
    job = BrLinksJob(spark, f"{tmp_path}/job")
    content = document(
        {"iri": "a", "identifier": "i", "citation": ["b", "b"]}, "not a node"
    )
    for n, crash_context in enumerate(
        [stopping_before_commit, stopping_after_commit, nullcontext]
    ):
        write_files(tmp_path, {f"in/{n}.json": content})
        run_until_stopped(job.watch, f"{tmp_path}/in/*.json", crash_context)
    links = [
        ("citation", "a", "b", ""),
        ("citation", "a", "b", ""),
        ("identifier", "a", "i", None),
    ]
    assert to_multiset(job.result()) == to_multiset(
        (f"file:{tmp_path}/in/{n}.json", *link) for n in range(3) for link in links
    )
    assert job.rejects().count() == 3


def test_late_or_failed_page_does_not_overwrite_latest_release(spark, tmp_path):
    responses = [
        *sites.make_article_responses(1, (1, "old")),
        *sites.make_article_responses(2, (1, "new")),
    ]
    data_dir = add_rows(
        tmp_path,
        api_responses=responses,
        listing_pages=[(5, "site", day(5), sites.make_download_page(2, 2))],
    )
    job = ReleaseWatchJob(
        spark, f"{tmp_path}/job", inputs.api_responses(spark, data_dir), inputs.API_BASE
    )
    query = job.start(
        stream_table(spark, data_dir, "listing_pages"), every="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()

    add_rows(
        tmp_path,
        listing_pages=[
            (4, "site", day(5), sites.make_download_page(1, 1)),
            (6, "site", day(6), sites.make_download_page(1, 3)),
        ],
    )
    latest_releases = job.catch_up(stream_table(spark, data_dir, "listing_pages"))
    assert rows(latest_releases.select("page_id", "download_url")) == [(5, "new")] * 2
    assert rows(job.failed_pages().select("page_id", "reason")) == [
        (6, "bad_version_list")
    ]
