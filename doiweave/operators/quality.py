"""Data quality reports on what DOI resolution drops, merges or changes, and on the integrity of a release."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    lit,
    max_by,
    size,
    sort_array,
    when,
)

from doiweave.functions.doi import canonical_doi, is_valid_doi
from doiweave.functions.text import default_empty, null_if_empty
from doiweave.operators import extract, resolve
from doiweave.operators.joins import many_to_many_join, lookup_join
from doiweave.operators.keyed import union_all
from doiweave.operators.ordered_groups import (
    next_value,
    apply_group_windows,
    group_row_number,
    detect_value_changes,
)
from doiweave.operators.resolve import Corpus
from doiweave.scratch import materialize
from doiweave.sources.json_nodes import DOI_TYPE

RESOLVED = "resolved"


def get_resource_statuses(corpus: Corpus) -> DataFrame:
    """Return the ``br_id`` and resolution ``status`` of each resource that lists an identifier.

    The status is ``resolved`` if it has a DOI, ``withdrawn`` if all of its DOIs are empty, and ``no_doi`` otherwise.
    """
    links = corpus.id_links.select("br_id", "id_id")
    links_with_dois = resolve.join_identifier_dois(
        links, resolve.get_current_dois(corpus.id_dois), "left"
    )
    has_doi = bool_or(col("doi") != "")
    status = when(has_doi, RESOLVED).when(~has_doi, "withdrawn").otherwise("no_doi")
    return links_with_dois.groupBy("br_id").agg(status.alias("status"))


def _add_endpoint_statuses(corpus: Corpus) -> DataFrame:
    """Return every citation with the status of both endpoints, which may also be ``blank`` or ``no_identifier``."""
    statuses = materialize(get_resource_statuses(corpus), "resource-statuses")
    joined = resolve.join_on_both_endpoints(
        corpus.citations.select("citing_br_id", "cited_br_id"), statuses, "left"
    )

    def get_status(endpoint: str) -> Column:
        default_status = when(col(f"{endpoint}_br_id") == "", "blank").otherwise(
            "no_identifier"
        )
        return coalesce(f"{endpoint}_status", default_status)

    return joined.withColumns(
        {f"{endpoint}_status": get_status(endpoint) for endpoint in resolve.ENDPOINTS}
    )


def resolution_coverage(corpus: Corpus) -> DataFrame:
    """Compute ``n_links`` and its ``share`` of all citations per ``citing_status`` and ``cited_status``."""
    counts = (
        _add_endpoint_statuses(corpus)
        .groupBy("citing_status", "cited_status")
        .agg(count("*").alias("n_links"))
    )
    # The unpartitioned window is safe: it holds at most 5 x 5 status combinations.
    return counts.withColumn(
        "share", col("n_links") / F.sum("n_links").over(Window.partitionBy())
    )


def unresolved_cited_resources(corpus: Corpus) -> DataFrame:
    """Find cited resources without a DOI, with the ``reason`` and counts of links, citers and recoverable links."""
    unresolved = _add_endpoint_statuses(corpus).filter(
        (col("cited_status") != RESOLVED) & (col("cited_br_id") != "")
    )
    return unresolved.groupBy("cited_br_id", col("cited_status").alias("reason")).agg(
        count("*").alias("n_links"),
        count_distinct("citing_br_id").alias("n_citers"),
        count_if(col("citing_status") == RESOLVED).alias("n_recoverable"),
    )


def find_conflicting_dois(corpus: Corpus) -> DataFrame:
    """Find resources whose identifiers map to multiple DOIs, with ``chosen_doi``, ``other_dois`` and ``n_dois``."""
    candidates = corpus.resolving_links().groupBy("br_id")
    dois_per_resource = candidates.agg(
        max_by("doi", "ord").alias("chosen_doi"), collect_set("doi").alias("dois")
    )
    return dois_per_resource.filter(size("dois") > 1).select(
        "br_id",
        "chosen_doi",
        sort_array(array_remove("dois", col("chosen_doi"))).alias("other_dois"),
        size("dois").cast("long").alias("n_dois"),
    )


def shared_dois(corpus: Corpus) -> DataFrame:
    """Find DOIs that multiple resources resolve to, with ``n_resources``, ``br_ids`` and ``n_identifiers``."""
    grouped_links = resolve.get_last_resolved_links(corpus.resolving_links()).groupBy(
        "doi", "id_id"
    )
    per_identifier = grouped_links.agg(
        count("*").alias("n_resources"), collect_list("br_id").alias("br_ids")
    )
    return (
        per_identifier.groupBy("doi")
        .agg(
            F.sum("n_resources").alias("n_resources"),
            sort_array(flatten(collect_list("br_ids"))).alias("br_ids"),
            count("*").alias("n_identifiers"),
        )
        .filter("n_resources > 1")
    )


def build_doi_periods(id_dois: DataFrame) -> DataFrame:
    """Collapse each identifier's history (``line_no``, ``doi``, ``recorded_at``) into DOI validity periods."""
    history = id_dois.select(
        "id",
        "doi",
        col("line_no").alias("from_line"),
        col("recorded_at").alias("since"),
    )
    period_starts = materialize(
        detect_value_changes(history, ["id"], ["from_line"], "doi").drop(
            "previous_doi"
        ),
        "period-starts",
    )
    periods = apply_group_windows(
        period_starts,
        ["id"],
        ["from_line"],
        period_no=group_row_number(),
        to_line=next_value("from_line"),
    )
    return periods.select(
        "id", col("period_no").cast("int"), "doi", "from_line", "to_line", "since"
    )


def count_canonical_pairs(corpus: Corpus) -> DataFrame:
    """Count ``n_links`` per pair of canonical DOIs. ``is_valid`` indicates whether both are well-formed."""
    canonical_dois = corpus.resource_dois.select(
        "br_id", canonical_doi("doi").alias("doi")
    )
    links = resolve.join_on_both_endpoints(
        corpus.citations.select("citing_br_id", "cited_br_id"),
        canonical_dois.withColumn("valid", is_valid_doi("doi")),
    )
    is_valid = (col("citing_valid") & col("cited_valid")).alias("is_valid")
    return links.groupBy("citing_doi", "cited_doi", is_valid).agg(
        count("*").alias("n_links")
    )


def find_spelling_variants(corpus: Corpus) -> DataFrame:
    """List each ``doi`` variant of a ``canonical_doi`` that has several, with resource and incoming link counts."""
    citation_counts = corpus.citations.groupBy(
        col("cited_br_id").alias("br_id")
    ).count()
    per_variant = (
        corpus.resource_dois.join(citation_counts, "br_id", "left")
        .groupBy(canonical_doi("doi").alias("canonical_doi"), "doi")
        .agg(
            count("*").alias("n_resources"),
            coalesce(F.sum("count"), lit(0)).alias("n_links"),
        )
    )
    variants = materialize(per_variant, "spellings")
    multi_variant_dois = (
        variants.groupBy("canonical_doi")
        .agg(count("*").alias("n_spellings"))
        .filter("n_spellings > 1")
    )
    return lookup_join(variants, multi_variant_dois, "canonical_doi")


def diff_citations(stored: Corpus, release: Corpus) -> DataFrame:
    """Return the DOI pairs whose link count changes when a release is appended: ``n_before``, ``n_after``, ``change``.

    The old and new DOIs are joined together, so each citation is looked up only once.
    """
    merged = stored.as_stored().union(release.as_release(1))
    dois_before, dois_after = (
        resolve.get_last_resolved_links(corpus.resolving_links()).select(
            "br_id", col("doi").alias(name)
        )
        for name, corpus in (("before", stored), ("after", merged))
    )
    dois = materialize(
        dois_before.join(dois_after, "br_id", "full"), "dois-before-and-after"
    )
    links = resolve.join_on_both_endpoints(
        merged.citations.drop("citing_title"), dois, "inner"
    )
    pairs = links.selectExpr(
        "stack(2, citing_before, cited_before, IF(origin = 'stored', 1, 0), 0, citing_after, cited_after, 0, 1)"
        " AS (citing_doi, cited_doi, n_before, n_after)"
    ).na.drop()
    counts = pairs.groupBy("citing_doi", "cited_doi").agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    )
    change_type = (
        when(col("n_before") == 0, "added")
        .when(col("n_after") == 0, "removed")
        .otherwise("recounted")
    )
    return counts.filter("n_before != n_after").withColumn("change", change_type)


def identifier_type_profile(id_nodes: DataFrame) -> DataFrame:
    """Count the nodes, distinct identifiers, distinct values, nodes without a value and files per ``id_type``."""
    value = null_if_empty("id")
    return id_nodes.groupBy(default_empty("type").alias("id_type")).agg(
        count("*").alias("n_nodes"),
        count_distinct("iri").alias("n_iris"),
        count_distinct(value).alias("n_values"),
        count_if(value.isNull()).alias("n_blank"),
        count_distinct("file_path").alias("n_files"),
    )


def identifier_crosswalk(id_nodes: DataFrame, br_nodes: DataFrame) -> DataFrame:
    """Map non-DOI identifiers to their resources' DOIs, as distinct ``id_type``, ``id_value`` and ``doi`` rows."""
    id_links = extract.extract_identifier_links(br_nodes)
    corpus = Corpus(
        extract.extract_id_dois(id_nodes),
        id_links,
        extract.extract_citation_links(br_nodes),
    )
    linked_dois = (
        lookup_join(id_links.drop("ord"), corpus.resource_dois, "br_id")
        .select("id_id", "doi")
        .distinct()
    )
    non_doi_nodes = id_nodes.filter(
        col("iri").isNotNull() & (col("id") != "") & ~col("type").isin("", DOI_TYPE)
    )
    id_values = non_doi_nodes.selectExpr(
        "iri AS id_id", "type AS id_type", "id AS id_value"
    ).distinct()
    joined = many_to_many_join(linked_dois, id_values, "id_id", keys_like=id_links)
    return joined.select("id_type", "id_value", "doi").distinct()


def dangling_references(id_nodes: DataFrame, br_nodes: DataFrame) -> DataFrame:
    """Find links to records that a release never declares, and identifiers that are never referenced.

    Declarations and links are counted in a single aggregation, which avoids a skewed join on highly cited records.
    """

    def select_mentions(
        nodes: DataFrame, iri: Column, kind: str, is_declaration: bool
    ) -> DataFrame:
        return nodes.select(
            lit(kind).alias("kind"),
            iri.alias("iri"),
            lit(is_declaration).alias("declares"),
            "file_path",
        )

    all_mentions = union_all(
        [
            select_mentions(br_nodes, col("br_id"), "resource", is_declaration=True),
            select_mentions(
                br_nodes, explode("citations"), "resource", is_declaration=False
            ),
            select_mentions(id_nodes, col("iri"), "identifier", is_declaration=True),
            select_mentions(
                br_nodes, explode("identifiers"), "identifier", is_declaration=False
            ),
        ]
    )
    problem = when(~bool_or("declares"), concat(lit("undeclared_"), "kind")).when(
        bool_and("declares") & (col("kind") == "identifier"), "unused_identifier"
    )
    mention_counts = (
        all_mentions.filter(col("iri") != "")
        .groupBy("kind", "iri")
        .agg(
            problem.alias("problem"),
            count("*").alias("n_mentions"),
            F.min("file_path").alias("first_file"),
        )
    )
    return mention_counts.filter(col("problem").isNotNull()).select(
        "problem", "iri", "n_mentions", "first_file"
    )
