"""Read-only jobs that validate input before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doiweave.operators.keyed import union_all
from doiweave.sinks.rejects import raise_on_rejects
from doiweave.sources import csv_files, json_nodes
from doiweave.sources.csv_files import resolve_csv_files
from doiweave.sources.csv_tables import EXTRACTED_TABLES
from doiweave.sources.files import Files, resolve_text_files


def check_json(
    spark: SparkSession, id_files: Files, br_files: Files, *, strict: bool = False
) -> DataFrame:
    """List every JSON file and node that an extraction would reject, along with the invalid field.

    With ``strict``, any violation raises an error that names the file.
    """
    id_violations = json_nodes.get_violations(
        json_nodes.parse_id_files(resolve_text_files(spark, id_files)), "id"
    )
    br_violations = json_nodes.get_violations(
        json_nodes.parse_br_files(resolve_text_files(spark, br_files)), "br"
    )
    violations = id_violations.union(br_violations).withColumnRenamed("reason", "field")
    if strict:
        raise_on_rejects(violations)
    return violations


def check_csv(
    spark: SparkSession,
    id_doi_map: Files,
    br_id_links: Files,
    br_citation_links: Files,
    *,
    strict: bool = False
) -> DataFrame:
    """Validate the header, quoting and field count of every file in the three extracted CSV tables.

    With ``strict``, any invalid file raises an error that names it.
    """
    inputs = zip((id_doi_map, br_id_links, br_citation_links), EXTRACTED_TABLES)
    results = union_all(
        csv_files.check_csv_files(resolve_csv_files(spark, files), table)
        for files, table in inputs
    )
    if strict:
        raise_on_rejects(results.filter(col("status") != csv_files.OK))
    return results
