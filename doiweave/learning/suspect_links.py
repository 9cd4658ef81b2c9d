"""Anomaly scoring for citation links that may be matching errors or manipulation.

No labels are available, so scoring is unsupervised: a link's score is the sum of the surprisals,
-ln(fraction of links flagged), of the rules it triggers. A rule that flags half of all links contributes little,
while several rare rules together rank a link first for manual review.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from doiweave.functions.doi import canonical_doi, is_valid_doi, registrant
from doiweave.graph.model import build_indexed_links
from doiweave.operators.joins import lookup_join
from doiweave.operators.resolve import Corpus
from doiweave.scratch import materialize, materialize_with_count

ANOMALY_RULES = {
    # Either a record cites itself, or two records were incorrectly assigned the same DOI.
    "self_citation": "citing_doi = cited_doi",
    # Mutual citations are rare because one work usually predates the other.
    "reciprocal": "is_reciprocal AND citing_doi != cited_doi",
    # The cited work's own references were first recorded long after this link.
    "cites_later_work": "cited_first_seen > first_seen + INTERVAL 60 DAYS",
    # Duplicate deliveries of the same link inflate raw counts.
    "repeated": "n_links > 2",
    "invalid_doi": "NOT (citing_is_valid AND cited_is_valid)",
    # The registrant pair has fewer than half the links expected from the registrants' sizes.
    "unusual_field": "flow_lift < 0.5",
    # The work has no other citations to corroborate the match.
    "sole_citer": "cited_n_citers = 1",
    # Padding a reference list is the easiest way to inflate citation counts.
    "very_long_list": "citing_n_references > 200",
}


def _aggregate_link_pairs(links: DataFrame) -> DataFrame:
    """Compute ``n_links``, ``first_seen`` and ``is_reciprocal`` per ``src`` and ``dst``.

    Both directions of a pair share a grouping key, so one aggregation covers them.
    """
    undirected_pairs = links.groupBy(
        least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
    ).agg(
        expr("count_if(src <= dst) AS n_up"),
        expr("count_if(src > dst) AS n_down"),
        expr("min(IF(src <= dst, recorded_at, NULL)) AS first_up"),
        expr("min(IF(src > dst, recorded_at, NULL)) AS first_down"),
    )
    return undirected_pairs.selectExpr(
        "stack(2, low, high, n_up, first_up, n_down > 0, high, low, n_down, first_down, n_up > 0)"
        " AS (src, dst, n_links, first_seen, is_reciprocal)"
    ).filter("n_links > 0")


def _build_work_features(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    endpoints = pairs.selectExpr(
        "stack(2, src, true, first_seen, dst, false, NULL) AS (vertex, cites, first_seen)"
    )
    vertex_stats = endpoints.groupBy("vertex").agg(
        expr("count_if(cites) AS n_references"),
        expr("count_if(NOT cites) AS n_citers"),
        F.min("first_seen").alias("first_seen"),
    )
    works = vertex_stats.join(vertices, "vertex")
    canonical = canonical_doi("doi")
    return works.withColumns(
        {"is_valid": is_valid_doi(canonical), "registrant": registrant(canonical)}
    )


def _compute_registrant_lift(link_features: DataFrame, n_pairs: int) -> DataFrame:
    """Compute the lift of each registrant pair: its link count divided by the count expected under independence."""
    pair_counts = link_features.groupBy("citing_registrant", "cited_registrant").count()
    n_outgoing, n_incoming = (
        F.sum("count").over(Window.partitionBy(column))
        for column in pair_counts.columns[:2]
    )
    return pair_counts.withColumn(
        "flow_lift", (col("count") / n_outgoing) / (n_incoming / n_pairs)
    ).drop("count")


def _join_work_features(
    links: DataFrame, works: DataFrame, join_key: str, prefix: str, pairs: DataFrame
) -> DataFrame:
    prefixed = works.toDF(
        *(
            join_key if column == "vertex" else f"{prefix}_{column}"
            for column in works.columns
        )
    )
    return lookup_join(links, prefixed, join_key, keys_like=pairs)


def _with_rule_flags(links: DataFrame, *rules: str) -> DataFrame:
    """Add a flag column for each rule not yet evaluated, so that its input columns can be pruned early."""
    return links.withColumns(
        {rule: expr(ANOMALY_RULES[rule]) for rule in rules if rule not in links.columns}
    )


def _with_reasons(corpus: Corpus) -> DataFrame:
    vertices, links = build_indexed_links(corpus, "recorded_at")
    pairs, n_pairs = materialize_with_count(_aggregate_link_pairs(links), "doi-pairs")
    works = materialize(_build_work_features(pairs, vertices), "works")
    with_cited = _with_rule_flags(
        _join_work_features(pairs, works, "dst", "cited", pairs),
        "cites_later_work",
        "sole_citer",
    )
    link_rules = [rule for rule in ANOMALY_RULES if rule != "unusual_field"]
    with_both = _with_rule_flags(
        _join_work_features(with_cited, works, "src", "citing", pairs), *link_rules
    )

    link_cols = ["citing_doi", "cited_doi", "n_links"]
    registrant_cols = ["citing_registrant", "cited_registrant"]
    link_features = materialize(
        with_both.select(*link_cols, *registrant_cols, *link_rules), "described-links"
    )
    low_lift_pairs = (
        _with_rule_flags(
            _compute_registrant_lift(link_features, n_pairs), "unusual_field"
        )
        .filter("unusual_field")
        .drop("flow_lift")
    )
    flagged = lookup_join(
        link_features,
        materialize(low_lift_pairs, "unusual-flows"),
        registrant_cols,
        "left",
    )
    reasons = array_compact(array(*(when(col(rule), rule) for rule in ANOMALY_RULES)))
    return flagged.select(*link_cols, reasons.alias("reasons"))


def score_suspect_links(corpus: Corpus) -> DataFrame:
    """Return ``n_links``, the triggered rules as ``reasons``, and a ``score`` (0 if none) for each linked DOI pair."""
    flagged, n_pairs = materialize_with_count(_with_reasons(corpus), "flagged-links")
    rule_counts = (
        flagged.select(explode("reasons"))
        .groupBy("col")
        .count()
        .take(len(ANOMALY_RULES))
    )
    surprisals = (
        when(array_contains("reasons", rule), -math.log(count / n_pairs)).otherwise(0.0)
        for rule, count in sorted(rule_counts)
    )
    return flagged.withColumn("score", sum(surprisals, lit(0.0)))
