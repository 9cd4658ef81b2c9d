"""Check that operators that shuffle return the same rows when shuffle output is lost mid-job."""

import pytest

import corpus_pipeline
from doiweave.llm import queries
from doiweave.llm.chat import format_chats, text_parts
from doiweave.llm.merkle import MerkleManifest
from tests.support.data import to_multiset
from tests.support.failures import losing_a_machine_during_every_job


def chats_in_short_segments(spark, data_dir):
    turns_df = queries.read_table(spark, data_dir, "conversations")
    return format_chats(
        turns_df.withColumn("parts", text_parts("text")), turns_per_segment=3
    )


def merkle_proofs(spark, data_dir):
    return MerkleManifest.build(
        queries.read_table(spark, data_dir, "documents")
    ).proofs()


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        chats_in_short_segments,
        queries.embedding_near_dedup,
        queries.substring_dedup,
        queries.packed_token_files,
        queries.warc_round_trip,
        merkle_proofs,
        queries.source_divergence,
    ],
)
def test_job_output_is_unchanged_after_executor_loss(
    spark, small_data, as_if_large, job
):
    baseline = to_multiset(job(spark, small_data))
    with losing_a_machine_during_every_job(spark) as retried_stages:
        assert to_multiset(job(spark, small_data)) == baseline
    assert baseline and retried_stages
