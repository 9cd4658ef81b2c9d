"""Jobs that export the citation graph in formats for downstream tools and services."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
)

from doiweave.operators.history import build_link_periods
from doiweave.operators.metrics import build_annual_report
from doiweave.operators.ordered_groups import paginate_values, add_global_row_number
from doiweave.operators.quality import count_canonical_pairs
from doiweave.operators.resolve import Corpus, join_on_both_endpoints
from doiweave.operators.works import Consolidation
from doiweave.scratch import materialize
from doiweave.sinks.rejects import write_rejects
from doiweave.sinks.tables import write_table
from doiweave.sources.corpus import read_corpus
from doiweave.sources.tables import read_table

LINK_HISTORY_TABLE = "link-history"


def write_canonical_links(corpus: Corpus, output_dir: str) -> DataFrame:
    """Write and return ``canonical-links``: ``n_links`` per pair of valid, normalized DOIs, excluding self-citations.

    Pairs with an invalid DOI are written to ``rejects/invalid-dois``.
    """
    pairs = materialize(count_canonical_pairs(corpus), "canonical-pairs")
    write_rejects(
        pairs.filter("NOT is_valid").drop("is_valid"), output_dir, "invalid-dois"
    )
    valid_pairs = pairs.filter("is_valid AND citing_doi != cited_doi").drop("is_valid")
    return write_table(valid_pairs, output_dir, "canonical-links")


def write_graph(edges: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write and return ``vertices`` (zero-based ``vertex_id`` in DOI order, ``doi``) and ``edges`` keyed by those IDs."""
    edges = materialize(edges, "edges")
    dois = edges.selectExpr("explode(array(citing_doi, cited_doi)) AS doi").distinct()
    indexed_dois = add_global_row_number(dois, ["doi"], "vertex_id", first=0)
    vertices = write_table(
        indexed_dois.select("vertex_id", "doi"), output_dir, "vertices"
    )
    indexed_edges = join_on_both_endpoints(edges, vertices).select(
        "citing_vertex_id", "cited_vertex_id"
    )
    return vertices, write_table(indexed_edges, output_dir, "edges")


def build_adjacency_lists(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``cites``, a sorted array of cited vertex IDs, to each vertex. Its size is bounded by one reference list."""
    adjacency_lists = edges.groupBy(col("citing_vertex_id").alias("vertex_id")).agg(
        sort_array(collect_list("cited_vertex_id")).alias("cites")
    )
    cites = coalesce("cites", array().cast("array<bigint>"))
    return vertices.join(adjacency_lists, "vertex_id", "left").withColumn(
        "cites", cites
    )


def write_cited_by_index(
    edges: DataFrame, output_dir: str, page_size: int = 1000
) -> DataFrame:
    """Write and return ``cited-by``: the sorted citing DOIs for each cited DOI, in pages of at most ``page_size``.

    The table is sorted by ``cited_doi`` so that lookups can use Parquet statistics for data skipping.
    """
    pages = paginate_values(edges, "cited_doi", "citing_doi", "citing_doi", page_size)
    index = pages.toDF("cited_doi", "page_no", "citing_dois", "n_citers").orderBy(
        "cited_doi", "page_no"
    )
    return write_table(index, output_dir, "cited-by")


def write_works(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge duplicate records in ``data_dir`` and write ``works``, ``work-records`` and ``work-citations``.

    Includes citations between works without a DOI, which the DOI citation table omits. Returns ``works``.
    """
    consolidation = Consolidation.of(read_corpus(spark, data_dir))
    write_table(consolidation.records, output_dir, "work-records")
    edges = write_table(consolidation.edges(), output_dir, "work-citations")
    return write_table(consolidation.works(edges), output_dir, "works")


def write_link_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write and return ``link-history``: the validity intervals of each DOI pair in the citation table."""
    return write_table(
        build_link_periods(read_corpus(spark, data_dir)), output_dir, LINK_HISTORY_TABLE
    )


def links_at(
    spark: SparkSession, output_dir: str, instant: datetime | str
) -> DataFrame:
    """Return the DOI pairs in ``link-history`` as of ``instant``, a datetime or ISO string (UTC if it has no offset)."""
    timestamp = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    as_of = lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )
    periods = spark.read.parquet(f"{output_dir}/{LINK_HISTORY_TABLE}")
    is_unexpired = isnull("valid_to") | (col("valid_to") > as_of)
    return periods.filter((col("valid_from") <= as_of) & is_unexpired).select(
        "citing_doi", "cited_doi"
    )


def write_annual_report(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write and return ``annual-report``: publications, impact factors and cited half-life per registrant and year."""
    report = build_annual_report(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "br_date_rows")
    )
    return write_table(report, output_dir, "annual-report")
