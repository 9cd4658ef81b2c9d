"""Citation metrics per work and per registrant.

Ranks, percentiles, medians and h-indexes are computed exactly from histograms of citation counts. With E edges
there are fewer than sqrt(2E) + 1 distinct counts, so a window over a histogram stays small at any scale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    regexp_extract,
    row_number,
    try_divide,
    when,
)

from doiweave.functions.dates import utc_month
from doiweave.functions.doi import registrant
from doiweave.operators.extract import drop_self_citations
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.operators.resolve import Corpus, join_on_both_endpoints, join_on_endpoint
from doiweave.scratch import materialize


def citation_counts(corpus: Corpus) -> DataFrame:
    """Count incoming and outgoing edges, raw citations and self-citations per ``doi``, including uncited DOIs."""
    pairs = corpus.doi_links().groupBy("citing_doi", "cited_doi").count()
    contributions = pairs.withColumn(
        "edge", (col("citing_doi") != col("cited_doi")).cast("long")
    ).selectExpr(
        "stack(2, cited_doi, edge, 0L, count, count * (1 - edge), citing_doi, 0L, edge, 0L, 0L)"
        " AS (doi, n_citations, n_references, n_raw_citations, n_self_citations)"
    )
    with_all_dois = contributions.unionByName(
        corpus.resource_dois.select("doi"), allowMissingColumns=True
    ).na.fill(0)
    return with_all_dois.groupBy("doi").agg(
        *(F.sum(column).alias(column) for column in contributions.columns[1:])
    )


def works(corpus: Corpus) -> DataFrame:
    """Return ``doi``, ``registrant`` and ``n_citations`` for every DOI assigned to a resource."""
    cited_dois = corpus.edges().selectExpr("cited_doi AS doi", "1 AS n")
    all_dois = corpus.resource_dois.selectExpr("doi", "0")
    citation_counts = (
        cited_dois.union(all_dois).groupBy("doi").agg(F.sum("n").alias("n_citations"))
    )
    return citation_counts.select(
        "doi", registrant("doi").alias("registrant"), "n_citations"
    )


def top_cited_per_registrant(corpus: Corpus, top: int) -> DataFrame:
    """Return each registrant's ``top`` most cited works with their ``rank`` and minimum non-empty ``title``."""
    citation_counts = (
        corpus.edges()
        .groupBy(col("cited_doi").alias("doi"))
        .agg(count("*").alias("n_citations"))
    )
    rank_window = Window.partitionBy("registrant").orderBy(desc("n_citations"), "doi")
    # Spark applies the rank limit in each task before the shuffle, so no task receives all of a large registrant's rows.
    ranked = citation_counts.withColumn("registrant", registrant("doi")).withColumn(
        "rank", row_number().over(rank_window)
    )
    top_works = materialize(ranked.filter(col("rank") <= top), "top-cited")

    top_resources = lookup_join(
        corpus.resource_dois, top_works.select("doi"), "doi", "left_semi"
    )
    citing_titles = corpus.citations.filter(col("citing_title") != "").select(
        "citing_br_id", "citing_title"
    )
    titles = (
        join_on_endpoint(citing_titles, top_resources, "citing")
        .groupBy(col("citing_doi").alias("doi"))
        .agg(F.min("citing_title").alias("title"))
    )
    return (
        top_works.join(titles, "doi", "left")
        .na.fill("")
        .select("registrant", "rank", "doi", "n_citations", "title")
    )


def _build_cumulative_histogram(works_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count works per group and ``n_citations``: ``n_equal`` at that count, ``n_fewer`` below it, ``n_works`` total."""
    histogram = works_df.groupBy(*group_cols, "n_citations").agg(
        count("*").alias("n_equal")
    )
    group_window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "n_fewer": F.sum("n_equal").over(group_window.orderBy("n_citations"))
            - col("n_equal"),
            "n_works": F.sum("n_equal").over(group_window),
        }
    )


def citation_percentiles(works_df: DataFrame) -> DataFrame:
    """Add the overall rank and the overall and per-registrant percentiles to the output of :func:`works`.

    A percentile is the fraction of works with fewer citations.
    """
    materialized = materialize(works_df, "works")
    overall = _build_cumulative_histogram(materialized).selectExpr(
        "n_citations",
        "n_works - n_fewer - n_equal + 1 AS overall_rank",
        "n_fewer / n_works AS overall_percentile",
    )
    per_registrant = _build_cumulative_histogram(materialized, "registrant").selectExpr(
        "registrant", "n_citations", "n_fewer / n_works AS registrant_percentile"
    )
    ranked = lookup_join(
        materialized, per_registrant, ["registrant", "n_citations"]
    ).join(broadcast(overall), "n_citations")
    return ranked.select(
        *materialized.columns,
        "overall_rank",
        "overall_percentile",
        "registrant_percentile"
    )


def registrant_impact(works_df: DataFrame) -> DataFrame:
    """Aggregate :func:`works` per registrant: work, uncited work and citation counts, median citations and h-index."""
    n_citations, n_equal, n_fewer, n_works = map(
        col, ("n_citations", "n_equal", "n_fewer", "n_works")
    )

    def value_at(position: Column) -> Column:
        return F.max(when(n_fewer <= position, n_citations))

    median = (value_at(floor((n_works - 1) / 2)) + value_at(floor(n_works / 2))) / 2
    return (
        _build_cumulative_histogram(works_df, "registrant")
        .groupBy("registrant")
        .agg(
            F.sum(n_equal).alias("n_works"),
            F.sum(when(n_citations == 0, n_equal).otherwise(0)).alias("n_uncited"),
            F.sum(n_citations * n_equal).alias("n_citations"),
            median.alias("median_citations"),
            F.max(least(n_citations, n_works - n_fewer)).alias("h_index"),
        )
    )


def compute_registrant_flows(edges: DataFrame) -> DataFrame:
    """Count edges, citing works and cited works for each pair of registrants.

    ``share`` is the pair's fraction of the citing registrant's outgoing edges.
    """
    endpoints = edges.select(
        registrant("citing_doi").alias("citing_registrant"),
        registrant("cited_doi").alias("cited_registrant"),
        expr("stack(2, citing_doi, true, cited_doi, false) AS (doi, cites)"),
    )
    per_work = endpoints.groupBy(*endpoints.columns).count()
    flows = per_work.groupBy("citing_registrant", "cited_registrant").agg(
        F.sum(when(col("cites"), col("count"))).alias("n_citations"),
        count_if("cites").alias("n_citing_works"),
        count_if(~col("cites")).alias("n_cited_works"),
    )
    total_outgoing = F.sum("n_citations").over(Window.partitionBy("citing_registrant"))
    return flows.withColumn("share", col("n_citations") / total_outgoing)


def compute_field_normalised_impact(
    citations: DataFrame, topics: DataFrame
) -> DataFrame:
    """Normalise the citer count of each citing or cited work by the mean for its ``topic`` and cohort.

    ``cohort`` is the month in which the work's own references were first recorded, ``expected_citers`` is the mean
    ``n_citers`` of its topic and cohort, and ``impact`` is ``n_citers / expected_citers``. The impact is null if the
    work has no topic or cohort, or if no work in its peer group is cited.
    """
    pairs = (
        drop_self_citations(citations).select("citing_br_id", "cited_br_id").distinct()
    )
    citer_counts = pairs.groupBy(col("cited_br_id").alias("br_id")).agg(
        count("*").alias("n_citers")
    )
    endpoints = citations.selectExpr(
        "stack(2, citing_br_id, recorded_at, cited_br_id, NULL) AS (br_id, recorded_at)"
    )
    cohorts = (
        endpoints.filter("br_id != ''")
        .groupBy("br_id")
        .agg(utc_month(F.min("recorded_at")).alias("cohort"))
    )
    joined = (
        topics.select("br_id", "topic")
        .join(cohorts, "br_id", "right")
        .join(citer_counts, "br_id", "left")
    )
    works_df = materialize(joined.na.fill({"n_citers": 0}), "works")
    baselines = works_df.groupBy("topic", "cohort").agg(
        avg("n_citers").alias("expected_citers")
    )
    with_baseline = lookup_join(
        works_df, baselines, ["topic", "cohort"], "left"
    ).select(*works_df.columns, "expected_citers")
    return with_baseline.withColumn("impact", try_divide("n_citers", "expected_citers"))


def extract_resource_years(date_rows: DataFrame) -> DataFrame:
    """Return ``br_id`` and ``year`` for each resource whose last ``published`` value starts with four digits."""
    last_dates = date_rows.groupBy("br_id").agg(
        max_by("published", "line_no").alias("published")
    )
    return last_dates.select(
        "br_id",
        regexp_extract("published", r"\A[0-9]{4}", 0).try_cast("int").alias("year"),
    ).na.drop()


def get_publication_years(corpus: Corpus, date_rows: DataFrame) -> DataFrame:
    """Return each ``doi`` with the earliest publication ``year`` among its resources."""
    return (
        corpus.resource_dois.join(extract_resource_years(date_rows), "br_id")
        .groupBy("doi")
        .agg(F.min("year").alias("year"))
    )


def build_annual_report(corpus: Corpus, date_rows: DataFrame) -> DataFrame:
    """Report works published, citations received, two-year impact factors and cited half-life per registrant and year.

    An edge counts towards the citing work's year, provided both works have a year and the cited work's is not later.
    Years have four digits, so no window partition exceeds 10,000 rows.
    """
    years = materialize(get_publication_years(corpus, date_rows), "publication-years")
    resources = materialize(
        lookup_join(corpus.resource_dois, years, "doi"), "dated-resources"
    )
    links = join_on_both_endpoints(
        corpus.citations.select("citing_br_id", "cited_br_id"), resources
    )
    edges = links.filter("citing_doi != cited_doi AND citing_year >= cited_year").drop(
        "citing_br_id", "cited_br_id"
    )
    incoming_citations = edges.distinct().select(
        registrant("cited_doi").alias("registrant"),
        expr("citing_year AS year"),
        expr("citing_year - cited_year AS age"),
        (registrant("citing_doi") != registrant("cited_doi")).alias("is_external"),
    )
    by_age = incoming_citations.groupBy("registrant", "year", "age").agg(
        expr("count(*) AS n"), expr("count_if(is_external) AS n_external")
    )
    year_window = Window.partitionBy("registrant", "year")
    ages = by_age.withColumn(
        "reaches_half",
        2 * F.sum("n").over(year_window.orderBy("age")) >= F.sum("n").over(year_window),
    )
    publications = years.select(
        registrant("doi").alias("registrant"), "year", lit(True).alias("is_work")
    )
    totals = (
        union_all([publications, ages])
        .groupBy("registrant", "year")
        .agg(
            expr("count(is_work) AS n_works"),
            expr("coalesce(sum(n), 0) AS n_citations"),
            expr("sum(IF(age IN (1, 2), n, 0)) AS n_recent_citations"),
            expr("sum(IF(age IN (1, 2), n_external, 0)) AS n_recent_external"),
            expr("min(IF(reaches_half, age, NULL)) AS half_life"),
        )
    )
    prior_two_years = (
        Window.partitionBy("registrant").orderBy("year").rangeBetween(-2, -1)
    )
    n_recent_works = coalesce(F.sum("n_works").over(prior_two_years), lit(0))
    return totals.withColumn("n_recent_works", n_recent_works).selectExpr(
        "registrant",
        "year",
        "n_works",
        "n_citations",
        "n_recent_works",
        "n_recent_citations",
        "try_divide(n_recent_citations, n_recent_works) AS impact_factor",
        "try_divide(n_recent_external, n_recent_works) AS external_impact_factor",
        "half_life",
    )


def mutual_citations(doi_links: DataFrame) -> DataFrame:
    """Return pairs ``doi_a`` < ``doi_b`` that cite each other, with the link count in each direction.

    Uses a single aggregation to avoid a self-join.
    """
    citing = col("citing_doi")
    cited = col("cited_doi")
    pairs = doi_links.groupBy(
        least(citing, cited).alias("doi_a"), greatest(citing, cited).alias("doi_b")
    )
    link_counts = pairs.agg(
        count_if(citing < cited).alias("n_a_to_b"),
        count_if(citing > cited).alias("n_b_to_a"),
    )
    return link_counts.filter("n_a_to_b > 0 AND n_b_to_a > 0")
