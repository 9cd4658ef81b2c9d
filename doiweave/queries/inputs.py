"""Spark readers and SQL CTEs that load the inputs of the predefined queries from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from doiweave.functions.paths import file_name, matches_glob
from doiweave.graph.model import DoiGraph
from doiweave.sources import json_nodes
from doiweave.sources.corpus import read_corpus
from doiweave.sources.csv_tables import CsvTable
from doiweave.sources.files import repartition_for_parsing
from doiweave.sources.tables import read_packed_files, read_table

# Base URL of the API whose responses are stored in the data directory.
API_BASE = "https://api.example.org/v2"


def read_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_packed_files(spark, data_dir, "id_json_files")
    return repartition_for_parsing(
        files.filter(matches_glob("file_path", json_nodes.ID_FILES_PATTERN)),
        "file_path",
    )


def read_br_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_packed_files(spark, data_dir, "br_json_files")
    return repartition_for_parsing(
        files.filter(matches_glob("file_path", json_nodes.BR_FILES_PATTERN)),
        "file_path",
    )


def read_table_csv_files(
    spark: SparkSession, data_dir: str, table: CsvTable
) -> DataFrame:
    files = read_table(spark, data_dir, "csv_files")
    return repartition_for_parsing(
        files.filter(file_name("file_path") == f"{table.name}.csv"), "file_path"
    )


def zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, data_dir, "zip_archives"), "file_path"
    )


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, data_dir, "listing_pages"), "page_id"
    )


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def read_citation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "br_citation_rows")


def load_doi_graph(spark: SparkSession, data_dir: str) -> DoiGraph:
    return DoiGraph.of(read_corpus(spark, data_dir))


def build_resolution_ctes(prefix: str) -> str:
    """Build the CTEs that resolve ``<prefix>citations`` to DOIs via ``<prefix>id_links`` and ``<prefix>id_dois``."""
    return f"""
, {prefix}id_doi AS (SELECT id, arg_max(doi, ord) AS doi FROM {prefix}id_dois GROUP BY id)
, {prefix}resolving AS (
    SELECT l.*, doi FROM {prefix}id_links AS l JOIN {prefix}id_doi ON id = id_id WHERE doi <> '')
, {prefix}br_doi AS (
    SELECT br_id, id_id, doi FROM {prefix}resolving
    QUALIFY row_number() OVER (PARTITION BY br_id ORDER BY ord DESC) = 1)
, {prefix}links AS (
    SELECT a.doi AS citing_doi, b.doi AS cited_doi, c.*
    FROM {prefix}citations AS c
    JOIN {prefix}br_doi AS a ON a.br_id = citing_br_id
    JOIN {prefix}br_doi AS b ON b.br_id = cited_br_id
    -- Keeps a later comparison of the two DOIs from being planned as a join of all resources with all.
    OFFSET 0)
"""


STORED_CORPUS_CTES = rf"""
id_dois AS (SELECT id, coalesce(doi, '') AS doi, line_no AS ord, recorded_at FROM id_doi_rows)
, id_links AS (SELECT br_id, coalesce(id_id, '') AS id_id, line_no AS ord FROM br_id_rows)
, citations AS (
    SELECT citing_br_id, coalesce(citing_title, '') AS citing_title, coalesce(cited_br_id, '') AS cited_br_id,
           recorded_at
    FROM br_citation_rows)
{build_resolution_ctes("")}
, edges AS (SELECT DISTINCT citing_doi, cited_doi FROM links WHERE citing_doi <> cited_doi)
, works AS (
    SELECT doi, coalesce(nullif(regexp_extract(doi, '^(10\.[0-9]+)/', 1), ''), 'unknown') AS registrant,
           (SELECT count(*) FROM edges WHERE cited_doi = doi) AS n_citations,
           (SELECT count(*) FROM edges WHERE citing_doi = doi) AS n_references
    FROM (SELECT DISTINCT doi FROM br_doi))
"""

RELEASE_CTES = rf"""
json_files AS (
    SELECT dataset, file_path, try_cast(content AS JSON) AS document
    FROM (SELECT 'id' AS dataset, * FROM id_json_files UNION ALL SELECT 'br', * FROM br_json_files)
    WHERE regexp_full_match(file_path, 'corpus_' || dataset || '/[^/]+/[^/]*\.json'))
, graphs AS (
    SELECT dataset, file_path, document -> '$."@graph"[*]' AS graph,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'json'
                WHEN json_type(document, '$."@graph"') IS DISTINCT FROM 'ARRAY' THEN '@graph' END AS fault
    FROM json_files)
, elements AS (
    SELECT dataset, file_path, (generate_subscripts(graph, 1) - 1)::INT AS node_pos, unnest(graph) AS node
    FROM graphs WHERE fault IS NULL)
, id_nodes AS (
    SELECT file_path, node_pos, node ->> 'iri' AS iri, node ->> 'type' AS type, node ->> 'id' AS id
    FROM elements WHERE dataset = 'id' AND json_type(node) = 'OBJECT')
, br_fields AS (
    SELECT file_path, node_pos, node ->> 'iri' AS br_id, node ->> 'title' AS title, field,
           [coalesce(e ->> '$', '')
            FOR e IN (CASE WHEN json_type(node, '$.' || field) = 'ARRAY' THEN (node -> field)::JSON[]
                           WHEN json_exists(node, '$.' || field) THEN [node -> field] ELSE [] END)
            IF coalesce(json_type(e), '') NOT IN ('ARRAY', 'OBJECT')] AS targets
    FROM elements, (VALUES ('identifier'), ('citation')) AS fields(field)
    WHERE dataset = 'br' AND json_type(node) = 'OBJECT')
, br_links AS (
    SELECT * EXCLUDE (targets), (generate_subscripts(targets, 1) - 1)::INT AS element_pos, unnest(targets) AS target
    FROM br_fields WHERE br_id IS NOT NULL)
, release_id_dois AS (
    SELECT iri AS id, id_nodes.id AS doi, struct_pack(file_path, pos := node_pos::BIGINT, element_pos := 0) AS ord
    FROM id_nodes WHERE type = 'doi' AND iri IS NOT NULL AND id_nodes.id IS NOT NULL)
, release_id_links AS (
    SELECT br_id, target AS id_id, struct_pack(file_path, pos := node_pos::BIGINT, element_pos) AS ord
    FROM br_links WHERE field = 'identifier')
, release_citations AS (
    SELECT br_id AS citing_br_id, coalesce(title, '') AS citing_title, target AS cited_br_id
    FROM br_links WHERE field = 'citation')
{build_resolution_ctes("release_")}
"""

WITH_STORED_CORPUS = f"WITH {STORED_CORPUS_CTES}"
WITH_RELEASE = f"WITH {RELEASE_CTES}"
