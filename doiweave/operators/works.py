"""Deduplicate records into works and remap their citations to those works."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from doiweave.graph.components import same_work_clusters
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.operators.resolve import Corpus, join_on_both_endpoints
from doiweave.scratch import materialize


@dataclass(frozen=True)
class Consolidation:
    """A corpus whose ``records`` map each ``br_id`` to a ``work_id``: the smallest id connected by shared DOIs."""

    corpus: Corpus
    records: DataFrame

    @classmethod
    def of(cls, corpus: Corpus) -> "Consolidation":
        """Assign each record to a work. A record that appears only in citations becomes its own work."""
        endpoints = corpus.citations.selectExpr(
            "explode(array(citing_br_id, cited_br_id)) AS br_id"
        )
        by_record = (
            union_all([endpoints, same_work_clusters(corpus)])
            .filter(col("br_id") != "")
            .groupBy("br_id")
        )
        records = materialize(
            by_record.agg(expr("coalesce(min(cluster_id), br_id) AS work_id")),
            "records",
        )
        # The empty id is not a valid record. If it is a cluster's id, replace it with the next smallest id.
        replacement_id = (
            records.filter(col("work_id") == "").agg(F.min("br_id")).first()[0]
        )
        return cls(
            corpus,
            (
                records.replace("", replacement_id, "work_id")
                if replacement_id
                else records
            ),
        )

    def edges(self) -> DataFrame:
        """Return distinct (``citing_work_id``, ``cited_work_id``) pairs, with or without DOIs, excluding self-loops."""
        links = join_on_both_endpoints(
            self.corpus.citations.select("citing_br_id", "cited_br_id"), self.records
        )
        return (
            links.select("citing_work_id", "cited_work_id")
            .filter("citing_work_id != cited_work_id")
            .distinct()
        )

    def works(self, edges: DataFrame) -> DataFrame:
        """Return the record count, latest DOI, most common title, in-degree and out-degree per ``work_id``."""
        record_titles = self.corpus.citations.selectExpr(
            "citing_br_id AS br_id", "citing_title AS title"
        ).filter("title != ''")
        grouped_titles = lookup_join(
            record_titles.distinct(), self.records, "br_id", keys_like=record_titles
        ).groupBy("work_id", "title")
        attribute_dfs = [
            self.records.selectExpr("work_id", "true AS is_record"),
            lookup_join(
                self.corpus.resolving_links(),
                self.records,
                "br_id",
                keys_like=self.corpus.id_links,
            ),
            grouped_titles.agg(struct(-count("*"), "title").alias("title_order")),
            edges.selectExpr(
                "stack(2, cited_work_id, true, citing_work_id, false) AS (work_id, incoming)"
            ),
        ]
        return (
            union_all(attribute_dfs)
            .groupBy("work_id")
            .agg(
                expr("count(is_record) AS n_records"),
                expr("coalesce(max_by(doi, ord), '') AS doi"),
                expr("coalesce(min_by(title, title_order), '') AS title"),
                expr("count_if(incoming) AS n_citations"),
                expr("count_if(NOT incoming) AS n_references"),
            )
        )
