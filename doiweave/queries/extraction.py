"""Queries that read and validate JSON files, CSV files and archives, and write link tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from doiweave.functions import json_values, paths, text
from doiweave.operators import extract
from doiweave.operators.catalog import ID_ARCHIVE
from doiweave.operators.keyed import union_all
from doiweave.plans import checks, extraction, unpacking
from doiweave.queries import inputs
from doiweave.queries.inputs import WITH_RELEASE
from doiweave.scratch import new_scratch_path
from doiweave.sinks.rejects import write_rejects
from doiweave.sinks.tables import write_csv_table
from doiweave.sources import archives, csv_files, json_nodes
from doiweave.sources.csv_tables import (
    BR_CITATION_LINKS,
    BR_ID_LINKS,
    EXTRACTED_TABLES,
    ID_DOI_MAP,
    read_csv_table,
)
from doiweave.sources.tables import read_table

SCAN_JSON_GLOB_SQL = f"""{WITH_RELEASE}
SELECT dataset, file_path, CASE WHEN fault IS NULL THEN len(graph)::INT END AS n_elements, fault FROM graphs
"""


def scan_json_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON files matching a release's glob patterns, each with its element count or parse error."""
    datasets = {
        "id": inputs.read_id_files(spark, data_dir),
        "br": inputs.read_br_files(spark, data_dir),
    }
    return union_all(
        json_nodes.parse_documents(files).selectExpr(
            f"'{dataset}' AS dataset",
            "file_path",
            "array_size(graph) AS n_elements",
            "file_fault AS fault",
        )
        for dataset, files in datasets.items()
    )


SCAN_ID_NODES_SQL = f"{WITH_RELEASE} SELECT * FROM id_nodes"


def scan_id_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load identifier records of all types with their source file and position."""
    return json_nodes.read_id_nodes(spark, inputs.read_id_files(spark, data_dir))


SCAN_BR_NODES_SQL = f"""{WITH_RELEASE}
SELECT file_path, node_pos, br_id, title,
       first(targets) FILTER (field = 'identifier') AS identifiers,
       first(targets) FILTER (field = 'citation') AS citations
FROM br_fields WHERE br_id IS NOT NULL GROUP BY ALL
"""


def scan_br_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all resource records with their source file and position, and their identifiers and citations as arrays."""
    return json_nodes.read_br_nodes(spark, inputs.read_br_files(spark, data_dir))


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the identifier records from standalone files and archive members, without deduplicating."""
    archived_files = archives.extract_json_members(
        inputs.zip_archives(spark, data_dir), ID_ARCHIVE
    )
    return json_nodes.read_id_nodes(
        spark, union_all([inputs.read_id_files(spark, data_dir), archived_files])
    )


FILTER_DOI_IDS_SQL = f"{WITH_RELEASE} SELECT * FROM id_nodes WHERE type = 'doi' AND iri IS NOT NULL AND id IS NOT NULL"


def filter_doi_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifier records whose type is exactly ``doi`` and whose ``iri`` and ``id`` are not null."""
    return extract.filter_doi_nodes(scan_id_nodes(spark, data_dir))


PROJECT_ID_DOI_SQL = f"{WITH_RELEASE} SELECT id, doi, ord.file_path, ord.pos::INT AS node_pos FROM release_id_dois"


def project_id_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every identifier-to-DOI mapping with the source position used for last-write-wins ordering."""
    id_dois = extract.extract_id_dois(scan_id_nodes(spark, data_dir))
    return id_dois.select("id", "doi", "ord.file_path", "ord.node_pos")


PROJECT_BR_FIELDS_SQL = (
    f"SELECT br_id, title, identifiers, citations FROM ({SCAN_BR_NODES_SQL})"
)


def project_br_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four resource fields used to build the link tables."""
    return scan_br_nodes(spark, data_dir).select(
        "br_id", "title", "identifiers", "citations"
    )


AS_ARRAY_SQL = (
    f"{WITH_RELEASE} SELECT file_path, node_pos, field, targets FROM br_fields"
)


def as_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ``identifier`` and ``citation`` to arrays for every resource object, even those without an ``iri``."""
    elements = json_nodes.explode_graph_elements(
        inputs.read_br_files(spark, data_dir), json_nodes.BR_NODE_SCHEMA
    )
    fields = elements.filter(col("node").isNotNull()).selectExpr(
        "file_path",
        "node_pos",
        "stack(2, 'identifier', node.identifier, 'citation', node.citation) AS (field, value)",
    )
    return fields.withColumn("targets", json_values.as_array(col("value"))).drop(
        "value"
    )


EXPLODE_CITATIONS_SQL = f"{WITH_RELEASE} SELECT * FROM release_citations"


def explode_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a release's citation links, each with the title of the citing resource."""
    return extract.extract_citation_links(scan_br_nodes(spark, data_dir))


EXPLODE_IDENTIFIERS_SQL = f"""{WITH_RELEASE}
SELECT br_id, id_id, ord.file_path, ord.pos::INT AS node_pos, ord.element_pos FROM release_id_links
"""


def explode_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a release's resource-to-identifier links with the source position used as their sort key."""
    return extract.extract_identifier_links(scan_br_nodes(spark, data_dir)).select(
        "br_id", "id_id", "ord.*"
    )


CHECK_REQUIRED_FIELDS_SQL = f"""{WITH_RELEASE}
SELECT dataset, file_path, -1 AS node_pos, fault AS field FROM graphs WHERE fault IS NOT NULL
UNION ALL
SELECT dataset, file_path, node_pos, field
FROM elements, (VALUES ('node'), ('iri'), ('id'), ('identifier'), ('citation')) AS fields(field)
WHERE CASE
    WHEN json_type(node) IS DISTINCT FROM 'OBJECT' THEN field = 'node'
    WHEN dataset = 'id' THEN field IN ('iri', 'id') AND (node ->> 'type') = 'doi' AND (node ->> field) IS NULL
    WHEN field = 'iri' THEN (node ->> 'iri') IS NULL
    WHEN field IN ('identifier', 'citation') THEN json_type(node, '$.' || field) = 'OBJECT'
        OR list_has_any(json_type(node -> field, '$[*]'), ['ARRAY', 'OBJECT'])
END
"""


def check_required_fields(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List the JSON files and nodes that extraction would reject; with ``strict``, fail if there are any."""
    return checks.check_json(
        spark,
        inputs.read_id_files(spark, data_dir),
        inputs.read_br_files(spark, data_dir),
        strict=strict,
    )


EXTRACT_ID_DOI_MAP_SQL = f"{WITH_RELEASE} SELECT id, doi FROM release_id_dois"


def extract_id_doi_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the identifier-to-DOI table of a release as CSV."""
    output_dir = new_scratch_path(spark, "output")
    extraction.extract_id_doi_map(
        spark, inputs.read_id_files(spark, data_dir), output_dir
    )
    return read_csv_table(spark, output_dir, ID_DOI_MAP)


EXTRACT_BR_LINKS_SQL = f"""{WITH_RELEASE}
SELECT field AS link_type, br_id, target AS target_id,
       CASE WHEN field = 'citation' THEN coalesce(title, '') END AS citing_title
FROM br_links
"""


def extract_br_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a release's citation links and identifier links as CSV, and return their union."""
    citation_dir = new_scratch_path(spark, "output")
    id_dir = new_scratch_path(spark, "output")
    extraction.extract_br_links(
        spark, inputs.read_br_files(spark, data_dir), citation_dir, id_dir
    )
    citations = read_csv_table(spark, citation_dir, BR_CITATION_LINKS)
    return extract.union_link_tables(
        citations, read_csv_table(spark, id_dir, BR_ID_LINKS)
    )


SINK_FANOUT_SQL = f"""{WITH_RELEASE}
SELECT br_id, count(*) FILTER (field = 'citation') AS n_citations,
       count(*) FILTER (field = 'identifier') AS n_identifiers
FROM br_links GROUP BY br_id
"""


def sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both link tables in one pass over the resources, and count each resource's rows in each table."""
    links_by_resource = extract_br_links(spark, data_dir).groupBy("br_id")
    return links_by_resource.agg(
        count_if(col("link_type") == "citation").alias("n_citations"),
        count_if(col("link_type") == "identifier").alias("n_identifiers"),
    )


def scan_csv_columns(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read citation links, with each record's position, from CSV files with varying column order."""
    files = inputs.read_table_csv_files(spark, data_dir, BR_CITATION_LINKS)
    records, rejects = csv_files.load_csv_files(files, BR_CITATION_LINKS)
    write_rejects(
        rejects, new_scratch_path(spark, "output"), "csv-files", strict=strict
    )
    return records


def check_csv_files(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate the header, quoting and field count of every extracted CSV file; with ``strict``, fail on any error."""
    files = (
        inputs.read_table_csv_files(spark, data_dir, table)
        for table in EXTRACTED_TABLES
    )
    return checks.check_csv(spark, *files, strict=strict)


SINK_CSV_SQL = """
SELECT citing_br_id, coalesce(citing_title, '') AS citing_title, coalesce(cited_br_id, '') AS cited_br_id
FROM br_citation_rows
"""


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored citation links as standard CSV."""
    output_dir = new_scratch_path(spark, "output")
    write_csv_table(
        inputs.read_citation_rows(spark, data_dir), output_dir, BR_CITATION_LINKS
    )
    return read_csv_table(spark, output_dir, BR_CITATION_LINKS)


DEFAULT_EMPTY_SQL = f"SELECT file_path, node_pos, br_id, coalesce(title, '') AS title FROM ({SCAN_BR_NODES_SQL})"


def default_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's title as written to its links, defaulting to ``''`` if it is missing or null."""
    title = text.default_empty("title").alias("title")
    return scan_br_nodes(spark, data_dir).select(
        "file_path", "node_pos", "br_id", title
    )


UTF8_TEXT_SQL = (
    "SELECT line_no, doi, hex(encode(coalesce(doi, ''))) AS utf8_hex FROM id_doi_rows"
)


def utf8_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded UTF-8 bytes of each stored DOI, to distinguish visually identical strings."""
    utf8_hex = F.hex(text.utf8_byte_length("doi")).alias("utf8_hex")
    return read_table(spark, data_dir, "id_doi_rows").select("line_no", "doi", utf8_hex)


def scan_zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every downloaded archive into the member table, and list the members with their size and checksum."""
    members = unpacking.unpack_archives(
        spark, inputs.zip_archives(spark, data_dir), new_scratch_path(spark, "output")
    )
    return members.drop("content")


def refresh_unpacked_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each archive's first version, refresh to the latest, and report the files added, changed or removed."""
    downloads = inputs.zip_archives(spark, data_dir)
    work_dir = new_scratch_path(spark, "output")
    unpacking.unpack_first_versions(spark, downloads, work_dir)
    return unpacking.refresh_archives(spark, downloads, work_dir, verify=True)


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents of each downloaded archive and report whether the jobs can use it as is."""
    return archives.build_inventory(inputs.zip_archives(spark, data_dir))


ARCHIVE_STEM_SQL = "SELECT file_path, file_path[:-5] AS target_dir FROM zip_archives WHERE file_path LIKE '%.zip'"


def archive_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction directory for each completed download."""
    downloads = read_table(spark, data_dir, "zip_archives").filter(
        archives.is_finished_download(col("file_path"))
    )
    return downloads.select(
        "file_path", paths.archive_stem("file_path").alias("target_dir")
    )
