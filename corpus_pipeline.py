"""Preprocessing pipeline from raw documents to token ids in training order.

Each stage takes a session, the output of the previous stage and the data directory. All stages but the last preserve
the input columns. Edge cases are handled as documented by the operators in ``doiweave.llm``, and empty input produces
empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length

from doiweave.llm.bpe import BytePairCodec
from doiweave.llm.frames import checkpoint_result, unique_column_name
from doiweave.llm.line_dedup import dedup_lines
from doiweave.llm.minhash import (
    SimilarityConfig,
    find_near_duplicates,
    find_duplicate_remnants,
)
from doiweave.llm.mixing import Curriculum, with_stored_row_index
from doiweave.llm.quality import keep_resampled
from doiweave.llm.queries import (
    MULTILINGUAL_RANKS,
    read_table,
    assign_rotating_schedules,
    get_tokenizer_path,
)
from doiweave.llm.words import has_words


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards documents labelled high quality, and drop rows without an id or words."""
    return keep_resampled(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and update ``n_chars``. A document is dropped only if it loses lines and has no words left."""
    temp_names = {
        name: unique_column_name(docs, name) for name in ("n_lines", "n_removed")
    }
    deduped = dedup_lines(docs.withColumnsRenamed(temp_names))
    filtered = deduped.filter((col("n_removed") == 0) | has_words("text")).drop(
        "n_lines", "n_removed"
    )
    restored = filtered.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
    return restored.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the first document of each group.

    Near-duplicates share 80% of their five-word shingles, either before or after line deduplication. Rows without an
    id or words are kept.
    """
    config = SimilarityConfig(shingle_words=5, threshold=0.8)
    raw_docs = read_table(spark, sf_dir, "documents")
    remnants = checkpoint_result(
        spark, lambda: find_duplicate_remnants(docs, raw_docs, config), "remains"
    )
    duplicates = checkpoint_result(
        spark, lambda: find_near_duplicates(docs, config).filter("NOT kept"), "copies"
    )
    return docs.join(remnants.union(duplicates.select("doc_id")), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, in training order, so every source (including null) meets its weight."""
    return Curriculum.plan(
        docs, assign_rotating_schedules(docs), share=1.0, max_epochs=3
    ).arrange(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens`` (no tokens for null), and add the training ``position``.

    Positions are consecutive from 0 and follow the input row order, whether the input is materialized, filtered or
    comes directly from the previous stage. The three new columns overwrite existing columns with the same names.
    """
    encoded = BytePairCodec(spark, get_tokenizer_path(MULTILINGUAL_RANKS)).encode(
        with_stored_row_index(docs, "position")
    )
    return encoded.withColumn("n_tokens", array_size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory, checkpointing each result as Parquet.

    A stage's temporary tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
