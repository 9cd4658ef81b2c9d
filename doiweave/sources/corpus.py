"""Loaders that build a :class:`Corpus` from stored tables or JSON files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doiweave.functions.text import default_empty
from doiweave.operators.resolve import Corpus, NodeCorpus
from doiweave.scratch import materialize
from doiweave.session import run_concurrently
from doiweave.sources import json_nodes
from doiweave.sources.tables import read_table

STORED_TABLES = ("id_doi_rows", "br_id_rows", "br_citation_rows")


def _fill_null_strings(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: default_empty(column) for column in columns})


def corpus_from_rows(
    id_doi_rows: DataFrame, br_id_rows: DataFrame, br_citation_rows: DataFrame
) -> Corpus:
    """Build a corpus from stored rows, using ``line_no`` as the sort key and replacing null strings with ``''``."""
    return Corpus(
        _fill_null_strings(id_doi_rows, "doi").withColumn("ord", col("line_no")),
        _fill_null_strings(br_id_rows, "id_id").withColumn("ord", col("line_no")),
        _fill_null_strings(br_citation_rows, "citing_title", "cited_br_id"),
    )


def read_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Read the corpus from the three stored tables in ``data_dir``."""
    return corpus_from_rows(
        *(read_table(spark, data_dir, name) for name in STORED_TABLES)
    )


@dataclass(frozen=True)
class Dataset:
    """The valid nodes and rejects of a set of JSON files, both derived from the materialized ``parsed`` rows."""

    nodes: DataFrame
    rejects: DataFrame
    parsed: DataFrame


def _load_dataset(parsed_df: DataFrame, dataset_name: str) -> Dataset:
    stored_df = materialize(parsed_df, f"{dataset_name}-nodes")
    return Dataset(
        json_nodes.nodes(stored_df),
        json_nodes.get_violations(stored_df, dataset_name),
        stored_df,
    )


def load_identifiers(files: DataFrame) -> Dataset:
    return _load_dataset(json_nodes.parse_id_files(files), "id")


def load_resources(files: DataFrame) -> Dataset:
    return _load_dataset(json_nodes.parse_br_files(files), "br")


def load_datasets(id_files: DataFrame, br_files: DataFrame) -> list[Dataset]:
    """Parse a release's identifier and resource files concurrently."""
    return run_concurrently(
        id_files.sparkSession,
        lambda: load_identifiers(id_files),
        lambda: load_resources(br_files),
    )


def load_release(id_files: DataFrame, br_files: DataFrame) -> tuple[Corpus, DataFrame]:
    """Parse a release's identifier and resource JSON files and return the corpus and its reject report."""
    identifiers, resources = load_datasets(id_files, br_files)
    return NodeCorpus.of(identifiers.nodes, resources.nodes), identifiers.rejects.union(
        resources.rejects
    )
