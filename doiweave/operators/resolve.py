"""Resolve resource ids to DOIs.

An identifier's DOI is last-write-wins, and an empty value withdraws it. A resource takes the DOI of its last
identifier that has one. Strings are compared exactly: nothing is trimmed, case-folded or merged here.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, struct

from doiweave.operators import extract
from doiweave.operators.joins import fits_broadcast, lookup_join, sample_keys
from doiweave.scratch import materialize

ENDPOINTS = ("citing", "cited")

# Common sort key type for stored rows and rows from any number of releases.
COMBINED_ORDER_TYPE = (
    "STRUCT<release_no: BIGINT, file_path: STRING, pos: BIGINT, element_pos: INT>"
)


def get_current_dois(id_dois: DataFrame) -> DataFrame:
    """Return the latest ``doi`` for each ``id``, including withdrawn DOIs."""
    return id_dois.groupBy("id").agg(max_by("doi", "ord").alias("doi"))


def with_doi(df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty DOI, since an empty DOI does not count as a match."""
    return df.filter(col("doi") != "")


def join_identifier_dois(
    id_links: DataFrame, current_dois: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(
        id_links, current_dois.selectExpr("id AS id_id", "doi"), "id_id", how
    )


def resolving_links(id_links: DataFrame, current_dois: DataFrame) -> DataFrame:
    """Return the identifier links whose identifier has a DOI, with that ``doi`` added."""
    return join_identifier_dois(id_links, with_doi(current_dois))


def get_last_resolved_links(resolved_links: DataFrame) -> DataFrame:
    """Return the ``br_id``, ``id_id`` and ``doi`` of the last resolved link for each resource that has a DOI."""
    return resolved_links.groupBy("br_id").agg(
        max_by("id_id", "ord").alias("id_id"), max_by("doi", "ord").alias("doi")
    )


def _get_join_key(lookup_df: DataFrame) -> str:
    return "br_id" if "br_id" in lookup_df.columns else "doi"


def join_on_endpoint(
    links: DataFrame,
    lookup_df: DataFrame,
    endpoint: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table on one endpoint of each link, adding its columns as ``<endpoint>_<column>``.

    The join key is ``br_id``, or ``doi`` if the lookup table has no ``br_id`` column.
    """
    prefixed = lookup_df.toDF(*(f"{endpoint}_{column}" for column in lookup_df.columns))
    return lookup_join(
        links,
        prefixed,
        f"{endpoint}_{_get_join_key(lookup_df)}",
        how,
        keys_like=keys_like,
    )


def join_on_both_endpoints(
    links: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`join_on_endpoint` to both the citing and the cited endpoint."""
    keys_like = links if keys_like is None else keys_like
    if not fits_broadcast(lookup_df):
        sample_keys(
            keys_like,
            *([f"{endpoint}_{_get_join_key(lookup_df)}"] for endpoint in ENDPOINTS),
        )
    for endpoint in ENDPOINTS:
        links = join_on_endpoint(links, lookup_df, endpoint, how, keys_like=keys_like)
    return links


@dataclass(frozen=True)
class Corpus:
    """The three link tables, with ``''`` for missing strings. ``ord`` is any sortable column; higher means later.

    * ``id_dois``: ``id``, ``doi``, ``ord``
    * ``id_links``: ``br_id``, ``id_id``, ``ord``
    * ``citations``: ``citing_br_id``, ``citing_title``, ``cited_br_id``
    """

    id_dois: DataFrame
    id_links: DataFrame
    citations: DataFrame

    def resolving_links(self) -> DataFrame:
        return resolving_links(
            self.id_links.select("br_id", "id_id", "ord"),
            get_current_dois(self.id_dois),
        )

    @cached_property
    def resource_dois(self) -> DataFrame:
        """The ``br_id`` to ``doi`` mapping.

        Materialized on first use because both citation endpoints need it and its size determines the join strategy.
        """
        return materialize(
            get_last_resolved_links(self.resolving_links()).select("br_id", "doi"),
            "resource-dois",
        )

    def doi_links(self, *extra_cols: str) -> DataFrame:
        """Return ``citing_doi``, ``extra_cols`` and ``cited_doi`` for each citation with a DOI at both endpoints."""
        citations = self.citations.select("citing_br_id", "cited_br_id", *extra_cols)
        links = join_on_both_endpoints(
            citations, self.resource_dois, keys_like=self.citations
        )
        return links.select("citing_doi", *extra_cols, "cited_doi")

    def doi_citation_links(self) -> DataFrame:
        """Return the DOI-to-DOI citation table, preserving duplicate links and self-citations."""
        return self.doi_links("citing_title")

    def edges(self) -> DataFrame:
        """Return the citation graph as distinct (``citing_doi``, ``cited_doi``) pairs, excluding self-citations."""
        return self.doi_links().filter("citing_doi != cited_doi").distinct()

    def as_stored(self) -> "Corpus":
        """Prepare a corpus ordered by line number for a union with releases, so that it sorts before all of them."""
        return self._placed("stored", 0, lit(""), col("ord"), lit(0))

    def as_release(self, release_no: int) -> "Corpus":
        """Prepare a corpus read from JSON files for a union with others, ordered by its 1-based ``release_no``."""
        sort_key = col("ord")
        return self._placed(
            "release",
            release_no,
            sort_key["file_path"],
            sort_key["node_pos"],
            sort_key["element_pos"],
        )

    def _placed(
        self,
        origin: str,
        release_no: int,
        file_path: Column,
        pos: Column,
        element_pos: Column,
    ) -> "Corpus":
        sort_key = (
            struct(lit(release_no), file_path, pos, element_pos)
            .cast(COMBINED_ORDER_TYPE)
            .alias("ord")
        )
        return Corpus(
            self.id_dois.select("id", "doi", sort_key),
            self.id_links.select("br_id", "id_id", sort_key),
            self.citations.select(
                "citing_br_id",
                "citing_title",
                "cited_br_id",
                lit(origin).alias("origin"),
            ),
        )

    def union(self, other: "Corpus") -> "Corpus":
        return Corpus(
            self.id_dois.unionByName(other.id_dois),
            self.id_links.unionByName(other.id_links),
            self.citations.unionByName(other.citations),
        )


@dataclass(frozen=True)
class NodeCorpus(Corpus):
    """A corpus that retains the resource nodes from which its links were exploded."""

    br_nodes: DataFrame

    @classmethod
    def of(cls, id_nodes: DataFrame, br_nodes: DataFrame) -> "NodeCorpus":
        links = extract.extract_identifier_links(
            br_nodes
        ), extract.extract_citation_links(br_nodes)
        return cls(extract.extract_id_dois(id_nodes), *links, br_nodes)

    def doi_citation_links(self) -> DataFrame:
        """Join the citing DOI before the explode, so that join shuffles each title once instead of per citation."""
        citing_nodes = lookup_join(
            self.br_nodes.select("br_id", "title", "citations"),
            self.resource_dois,
            "br_id",
        )
        links = extract.extract_citation_links(citing_nodes, "doi").selectExpr(
            "doi AS citing_doi", "citing_title", "cited_br_id"
        )
        return join_on_endpoint(
            links, self.resource_dois, "cited", keys_like=self.citations
        ).drop("cited_br_id")


def map_key_counts(id_dois: DataFrame, resource_dois: DataFrame) -> DataFrame:
    """Return one row counting distinct identifiers (``n_ids``) and resources with a DOI (``n_resolved_resources``)."""
    ids = id_dois.select("id").distinct().select(lit(True).alias("is_id"))
    resources = resource_dois.select(lit(False).alias("is_id"))
    return ids.union(resources).agg(
        count_if("is_id").alias("n_ids"),
        count_if(~col("is_id")).alias("n_resolved_resources"),
    )
