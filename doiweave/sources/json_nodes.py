"""Parse the corpus's JSON files. Each is one object whose ``@graph`` lists identifier nodes or resource nodes.

Parsing yields one row per ``@graph`` element and one row per invalid file. The ``faults`` column lists each row's
validation errors, so a single pass over the content produces both the valid nodes and the reject report.
"""

from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    explode_outer,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from doiweave.functions.json_values import (
    elements_as_strings,
    is_json_object,
    preserve_raw_json_values,
    parse_list,
)
from doiweave.functions.nested import with_optimizer_barrier
from doiweave.sources.files import WHOLE_FILE, Files, resolve_text_files, read_fault

# Locations of the two datasets in an extracted release.
ID_FILES_PATTERN = "corpus_id/*/*.json"
BR_FILES_PATTERN = "corpus_br/*/*.json"

ID_NODE_SCHEMA = "STRUCT<iri: STRING, type: STRING, id: STRING>"
BR_NODE_SCHEMA = (
    "STRUCT<iri: STRING, title: STRING, identifier: VARIANT, citation: VARIANT>"
)

DOI_TYPE = "doi"

_TEXT_KEYS = ("iri", "type", "id", "title")
_LINK_KEYS = ("identifier", "citation")


@cache
def _build_graph_and_fault_columns(context: SparkContext) -> tuple[Column, Column]:
    """Build the expressions for a file's ``@graph`` elements and for the error to report if parsing fails.

    Cached because building them takes longer than processing a small batch.
    """
    content = col("content")
    graph = parse_list(
        preserve_raw_json_values(content, _TEXT_KEYS), "@graph", _TEXT_KEYS + _LINK_KEYS
    )
    return graph, when(is_json_object(content), "@graph").otherwise("json")


def parse_documents(files: DataFrame) -> DataFrame:
    """Return each file's ``file_path`` and either its ``graph`` or a ``file_fault`` such as ``json`` or ``@graph``."""
    graph, parse_fault = _build_graph_and_fault_columns(files.sparkSession.sparkContext)
    fault = when(col("graph").isNull(), coalesce(read_fault(files), parse_fault))
    return files.withColumn("graph", graph).select(
        "file_path", "graph", fault.alias("file_fault")
    )


def explode_graph_elements(files: DataFrame, node_schema: str) -> DataFrame:
    """Return ``file_path``, ``node_pos``, ``node`` (null unless an object) and ``fault`` for each ``@graph`` element.

    A file with no elements yields one row with ``node_pos`` set to :data:`WHOLE_FILE`.
    """
    elements = parse_documents(files).select(
        "file_path",
        "file_fault",
        posexplode_outer("graph").alias("node_pos", "element"),
    )
    is_non_object = col("node_pos").isNotNull() & col("node").isNull()
    return elements.withColumn(
        "node", with_optimizer_barrier(col("element").try_cast(node_schema))
    ).select(
        "file_path",
        coalesce("node_pos", lit(WHOLE_FILE)).alias("node_pos"),
        "node",
        coalesce("file_fault", when(is_non_object, "node")).alias("fault"),
    )


def _collect_faults(**field_checks: Column) -> Column:
    """Build an array of the file- or element-level error, or else the names of the node's invalid fields."""
    field_faults = (
        when(col("node").isNotNull() & is_invalid, field)
        for field, is_invalid in field_checks.items()
    )
    return array_compact(array("fault", *field_faults)).alias("faults")


def parse_id_files(files: DataFrame) -> DataFrame:
    """Parse identifier files. ``iri`` and ``id`` are required only for DOI nodes."""
    node = col("node")
    is_doi = node["type"] == DOI_TYPE
    return explode_graph_elements(files, ID_NODE_SCHEMA).select(
        "file_path",
        "node_pos",
        "node.*",
        node.isNotNull().alias("is_node"),
        _collect_faults(
            iri=is_doi & node["iri"].isNull(), id=is_doi & node["id"].isNull()
        ),
    )


def parse_br_files(files: DataFrame) -> DataFrame:
    """Parse resource files. ``iri`` is required, and the two link fields must not contain nested values."""
    node = col("node")
    with_links = explode_graph_elements(files, BR_NODE_SCHEMA).withColumns(
        {
            "identifiers": elements_as_strings(node["identifier"]),
            "citations": elements_as_strings(node["citation"]),
        }
    )
    return with_links.select(
        "file_path",
        "node_pos",
        node["iri"].alias("br_id"),
        node["title"].alias("title"),
        array_compact("identifiers").alias("identifiers"),
        array_compact("citations").alias("citations"),
        node["iri"].isNotNull().alias("is_node"),
        _collect_faults(
            iri=node["iri"].isNull(),
            identifier=exists("identifiers", isnull),
            citation=exists("citations", isnull),
        ),
    )


def nodes(parsed: DataFrame) -> DataFrame:
    """Return the records of a parsed dataset: every identifier object, or every resource that has an ``iri``."""
    return parsed.filter("is_node").drop("is_node", "faults")


def read_id_nodes(spark: SparkSession, id_files: Files) -> DataFrame:
    """Read identifier records as ``file_path``, ``node_pos``, ``iri``, ``type`` and ``id``."""
    return nodes(parse_id_files(resolve_text_files(spark, id_files)))


def read_br_nodes(spark: SparkSession, br_files: Files) -> DataFrame:
    """Read resource records as ``file_path``, ``node_pos``, ``br_id``, ``title``, ``identifiers`` and ``citations``."""
    return nodes(parse_br_files(resolve_text_files(spark, br_files)))


def get_violations(parsed: DataFrame, dataset: str) -> DataFrame:
    """Return one row per validation error, with ``dataset``, ``file_path``, ``node_pos`` and ``reason``."""
    faults = parsed.select(
        "file_path", "node_pos", explode_outer("faults").alias("reason")
    )
    return faults.filter(col("reason").isNotNull()).select(
        lit(dataset).alias("dataset"), "*"
    )
