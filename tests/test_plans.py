"""Tests for the physical plan properties that determine how the jobs scale."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from doiweave.errors import ConfigurationError
from doiweave.operators import catalog, extract
from doiweave.queries import extraction, inputs
from doiweave.scratch import materialize_with_cleanup, materialize, new_scratch_path
from doiweave.session import overriding
from doiweave.sources import json_nodes
from doiweave.sources.corpus import read_corpus
from doiweave.sources.tables import read_table


def get_formatted_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_operators(df, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{name}", get_formatted_plan(df), re.MULTILINE))


def test_link_extraction_parses_json_once_without_shuffle_or_python_udf(
    spark, small_data
):
    links = extract.extract_citation_links(
        json_nodes.read_br_nodes(spark, read_table(spark, small_data, "br_json_files"))
    )
    assert get_formatted_plan(links).count("from_json") == 1
    # Files that from_json rejects fall back to a second parser, in case the only problem is a duplicate key.
    assert get_formatted_plan(links).count("parseJson") == 1
    assert count_operators(links, "Exchange") == count_operators(links, "Python") == 0


def test_csv_status_filter_does_not_reparse_file(spark, small_data):
    checked_df = extraction.check_csv_files(spark, small_data)
    n_splits = get_formatted_plan(checked_df).count("regexp_extract_all(content")
    assert (
        get_formatted_plan(checked_df.filter(col("status") != "ok")).count(
            "regexp_extract_all(content"
        )
        == n_splits
        == 3
    )


def test_dataset_link_extraction_parses_page_once_without_shuffle(spark, small_data):
    links = catalog.extract_dataset_links(
        read_table(spark, small_data, "listing_pages")
    ).filter("problem IS NULL")
    assert (count_operators(links, "Python"), count_operators(links, "Exchange")) == (
        1,
        0,
    )


def test_edges_prune_title_column(spark, small_data):
    assert "citing_title" not in get_formatted_plan(
        read_corpus(spark, small_data).edges()
    )


def test_doi_table_is_broadcast_only_within_threshold(spark, sample_data):
    corpus = read_corpus(spark, sample_data)
    assert count_operators(corpus.doi_citation_links(), "BroadcastHashJoin") == 2
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "10k",
            "spark.sql.shuffle.partitions": "64",
        },
    ):
        links = corpus.doi_citation_links()
        assert count_operators(links, "Broadcast") == 0
        assert re.search(
            r"Left keys \[2\]: \[cited_br_id#\d+, salt", get_formatted_plan(links)
        )


def test_only_small_tables_are_repartitioned_for_parsing(
    spark, small_data, monkeypatch
):
    assert count_operators(inputs.read_br_files(spark, small_data), "Exchange") == 1
    monkeypatch.setattr("doiweave.sources.files.estimated_bytes", lambda files: 1 << 40)
    assert count_operators(inputs.read_br_files(spark, small_data), "Exchange") == 0


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_cluster_warns_on_local_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "file:/scratch/1", applicationId="1"
    )
    with pytest.warns(UserWarning, match="every machine mounts"):
        new_scratch_path(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/scratch"}
            ),
            "table",
        )


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "table")).path).parent
    result = materialize_with_cleanup(
        spark, lambda: materialize(spark.range(3), "on-the-way"), "distillate"
    )
    assert (result.count(), list(scratch_dir.glob("on-the-way-*"))) == (3, [])


@pytest.mark.usefixtures("as_if_large")
def test_citing_and_cited_hot_keys_are_sampled_once_for_all_joins(spark, small_data):
    corpus = read_corpus(spark, small_data)
    df_class = type(corpus.resource_dois)
    with mock.patch.object(
        df_class, "sample", autospec=True, side_effect=df_class.sample
    ) as sample_spy:
        corpus.edges()
        corpus.doi_citation_links()
    assert sample_spy.call_count == 1


def test_overridden_config_is_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), overriding(
        spark, {"spark.sql.shuffle.partitions": "1", "made.up": "x"}
    ):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
