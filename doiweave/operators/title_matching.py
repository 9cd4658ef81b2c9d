"""Propose DOIs for unresolved resources by matching their titles against resolved resources.

Titles are heavily skewed: one such as "Editorial" can appear on a large share of all resources. To avoid pairing
resources directly on title, the data is aggregated by title first and only the aggregates are joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    xxhash64,
)

from doiweave.functions.nested import with_optimizer_barrier
from doiweave.functions.text import normalise_title
from doiweave.operators.joins import many_to_many_join, lookup_join
from doiweave.operators.resolve import Corpus
from doiweave.scratch import materialize


def _get_titled_resources(corpus: Corpus) -> DataFrame:
    """Return distinct ``br_id`` and normalised ``title`` pairs, with the resource's ``doi`` or null."""
    raw_titles = corpus.citations.selectExpr(
        "citing_br_id AS br_id", "citing_title"
    ).distinct()
    titles = raw_titles.select(
        "br_id", with_optimizer_barrier(normalise_title("citing_title")).alias("title")
    ).distinct()
    titles_with_dois = materialize(
        lookup_join(
            titles, corpus.resource_dois, "br_id", "left", keys_like=raw_titles
        ),
        "titles",
    )
    return titles_with_dois.filter(col("title") != "")


def _count_additional_matches(
    proposals: DataFrame, unresolved: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Count, per ``title_set``, the matches (``n_further``) that lack its most common title but share another."""
    representatives = (
        proposals.filter("n_titles > 1")
        .groupBy("title_set", "commonest_title")
        .agg(F.min("br_id").alias("br_id"))
    )
    other_titles = (
        lookup_join(unresolved, representatives, "br_id")
        .filter("title != commonest_title")
        .drop("br_id")
    )
    matches = many_to_many_join(other_titles, resolved, "title", keys_like=unresolved)
    candidates = matches.selectExpr(
        "title_set", "br_id", "commonest_title AS title"
    ).distinct()
    additional_matches = candidates.join(resolved, ["br_id", "title"], "left_anti")
    return additional_matches.groupBy("title_set").agg(count("*").alias("n_further"))


def recover_dois_by_title(corpus: Corpus) -> DataFrame:
    """Return ``br_id``, ``proposed_doi`` and ``n_matches`` for each citing resource whose matches agree on one DOI."""
    titled_resources = _get_titled_resources(corpus)
    resolved = titled_resources.filter("doi IS NOT NULL")
    unresolved = titled_resources.filter("doi IS NULL").drop("doi")
    per_title = resolved.groupBy("title").agg(
        F.min("doi").alias("least_doi"),
        F.max("doi").alias("greatest_doi"),
        count("*").alias("n_holders"),
    )
    per_resource = (
        lookup_join(unresolved, per_title, "title")
        .groupBy("br_id")
        .agg(
            F.min("least_doi").alias("proposed_doi"),
            F.max("greatest_doi").alias("greatest_doi"),
            count("*").alias("n_titles"),
            F.max("n_holders").alias("n_holders"),
            max_by("title", struct("n_holders", "title")).alias("commonest_title"),
            # Resources with the same set of matching titles have the same matches; a 128-bit hash identifies the set.
            struct(
                *(bit_xor(xxhash64(lit(salt), "title")).alias(salt) for salt in "ab")
            ).alias("title_set"),
        )
    )
    proposals = materialize(
        per_resource.filter("proposed_doi = greatest_doi"), "doi-proposals"
    )
    additional_counts = materialize(
        _count_additional_matches(proposals, unresolved, resolved.drop("doi")),
        "further-matches",
    )
    n_matches = col("n_holders") + coalesce("n_further", lit(0))
    proposals_with_counts = lookup_join(
        proposals, additional_counts, "title_set", "left"
    )
    return proposals_with_counts.select(
        "br_id", "proposed_doi", n_matches.alias("n_matches")
    )
