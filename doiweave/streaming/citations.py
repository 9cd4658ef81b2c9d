"""Streaming jobs that compute counts, coverage, alerts and trends from citation links.

The input stream must have the columns ``citing_br_id``, ``cited_br_id`` and ``recorded_at``.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from doiweave import filesystem
from doiweave.functions.dates import utc_day, utc_week
from doiweave.functions.text import default_empty
from doiweave.operators.extract import drop_self_citations
from doiweave.operators.joins import fits_broadcast, lookup_join
from doiweave.operators.keyed import union_all
from doiweave.operators.resolve import Corpus, join_on_both_endpoints
from doiweave.scratch import materialize, temporary_tables
from doiweave.sinks.batch_store import BatchStore, StoredTable
from doiweave.streaming.base import StreamJob, start_foreach_batch_query
from doiweave.streaming.lookup import StateLookup
from doiweave.streaming.relay import ChainedQuery, StagingTable

CITATION_COUNTS = StoredTable(
    "citation-counts",
    "cited_doi STRING, n_links BIGINT, n_citers BIGINT, last_cited_at TIMESTAMP",
    ("cited_doi",),
)
DAILY_COVERAGE = StoredTable(
    "daily-coverage",
    "day DATE, n_links BIGINT, n_resolved BIGINT, n_citing_unresolved BIGINT, n_cited_unresolved BIGINT",
    keys=("day",),
)
ALERTS = StoredTable("alerts", "citing_br_id STRING, cited_br_id STRING")
WEEKLY_CITERS = StoredTable(
    "new-weekly-citers",
    "cited_br_id STRING, week_start DATE, n_citers BIGINT",
    searched_by=("cited_br_id",),
)
TREND_FLAGS = StoredTable(
    "trend-flags",
    f"{WEEKLY_CITERS.schema}, n_previous BIGINT",
    ("cited_br_id", "week_start"),
)


def _aggregate_with_new_flag(
    events: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys`` and add ``is_new``, which is true in the first batch that contains the key.

    Unlike a streaming ``dropDuplicates``, this combines duplicates before the shuffle, so a link delivered millions
    of times does not cause skew. The batch timestamp is constant within a micro-batch and is preserved on replay.
    """
    timestamped = events.withColumn("batch_time", current_timestamp())
    return timestamped.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"), *aggregates
    )


def _explode_endpoints(links: DataFrame) -> DataFrame:
    return links.selectExpr("explode(array(citing_br_id, cited_br_id)) AS br_id")


class _LinkResolutionJob(StreamJob):
    """Resolves both endpoints of incoming links against a static corpus snapshot that is read once.

    The first query resolves each batch independently and reduces it to deltas, so hot keys are detected per batch and
    only the DOIs it references are shuffled. The second sums the deltas in the state store and upserts changed totals.

    A DOI table too large to broadcast is also kept in the state store, which avoids a scan per batch. State cannot be
    added to an existing query, so if the corpus outgrows the broadcast limit after the first start, the job scans it.
    """

    _TOTALS: StoredTable
    _GAINS_SCHEMA: str

    def __init__(self, spark: SparkSession, work_dir: str, corpus: Corpus) -> None:
        super().__init__(spark, work_dir)
        self._dois = corpus.resource_dois
        self._lookup = StateLookup(spark, f"{work_dir}/dois", "br_id", "doi")
        self._relay = StagingTable(spark, f"{work_dir}/gains", self._GAINS_SCHEMA)

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> StreamingQuery | ChainedQuery:
        """Start or resume both queries. Without a trigger interval, the second starts after the first finishes."""
        links = stream.select(
            "citing_br_id",
            default_empty("cited_br_id").alias("cited_br_id"),
            "recorded_at",
        )
        checkpoint_dir = f"{self.work_dir}/resolving"
        if self._lookup.exists or not (
            fits_broadcast(self._dois) or filesystem.exists(self.spark, checkpoint_dir)
        ):
            self._lookup.publish(self._dois)
            links = union_all([links, self._lookup.answers(_explode_endpoints(links))])
        resolution_query = start_foreach_batch_query(
            links, self._pass_on, checkpoint_dir, every
        )
        if not every:
            resolution_query.awaitTermination()
        aggregation_query = super().start(self._relay.stream(), every)
        return (
            ChainedQuery(resolution_query, aggregation_query)
            if every
            else aggregation_query
        )

    @abstractmethod
    def _gains(self, links: DataFrame, dois: DataFrame) -> DataFrame:
        """Compute the deltas that a batch of links adds to the totals."""

    def _pass_on(self, batch: DataFrame, batch_no: int) -> None:
        with temporary_tables(self.spark):
            # A replayed batch must still be evaluated, or the state store would fall behind.
            links, dois = self._links_and_dois(batch)
            self._relay.append(batch_no, lambda: self._gains(links, dois))

    def _write_batch(self, store: BatchStore, batch_no: int, batch: DataFrame) -> None:
        store.write(self._TOTALS, batch_no, batch)

    def _links_and_dois(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a batch's links and either the full, broadcastable DOI table or only the DOIs the links reference."""
        if "doi" in batch.columns:
            materialized_batch = materialize(batch, "arrivals")
            matched_dois = materialize(
                materialized_batch.select("br_id", "doi").na.drop(), "resource-dois"
            )
            return (
                materialized_batch.filter("doi IS NULL").drop("br_id", "doi"),
                matched_dois,
            )
        if fits_broadcast(self._dois):
            return batch, self._dois
        links = materialize(batch, "arrivals")
        ids = materialize(_explode_endpoints(links).distinct(), "ids")
        return links, materialize(
            lookup_join(self._dois, ids, "br_id", "left_semi"), "resource-dois"
        )


class CitationCountsJob(_LinkResolutionJob):
    """Maintains exact running citation counts per DOI."""

    _TOTALS = CITATION_COUNTS
    _GAINS_SCHEMA = (
        "citing_doi STRING, cited_doi STRING, n_links BIGINT, last_cited_at TIMESTAMP"
    )

    def result(self) -> DataFrame:
        """Return ``n_links`` from other DOIs, distinct ``n_citers`` and ``last_cited_at`` for each ``cited_doi``."""
        return self._read(CITATION_COUNTS)

    def _gains(self, links: DataFrame, dois: DataFrame) -> DataFrame:
        pairs = (
            join_on_both_endpoints(links, dois)
            .filter("citing_doi != cited_doi")
            .groupBy("citing_doi", "cited_doi")
        )
        return pairs.agg(
            count("*").alias("n_links"), F.max("recorded_at").alias("last_cited_at")
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Sum link counts across all deltas, and count a citer only the first time a DOI pair appears."""
        new_citers = stream.select("citing_doi", "cited_doi").dropDuplicates()
        return (
            union_all([stream.drop("citing_doi"), new_citers])
            .groupBy("cited_doi")
            .agg(
                F.sum("n_links").alias("n_links"),
                count("citing_doi").alias("n_citers"),
                F.max("last_cited_at").alias("last_cited_at"),
            )
        )


class DailyCoverageJob(_LinkResolutionJob):
    """Monitors how many of each UTC day's links resolve to DOIs."""

    _TOTALS = DAILY_COVERAGE
    _GAINS_SCHEMA = DAILY_COVERAGE.schema

    def result(self) -> DataFrame:
        """Return ``n_links``, ``n_resolved`` and the unresolved citing and cited counts for each ``day``."""
        return self._read(DAILY_COVERAGE)

    def _gains(self, links: DataFrame, dois: DataFrame) -> DataFrame:
        resolved = join_on_both_endpoints(
            links.filter(col("recorded_at").isNotNull()), dois, "left"
        )
        citing_missing = col("citing_doi").isNull()
        cited_missing = col("cited_doi").isNull()
        return resolved.groupBy(utc_day("recorded_at").alias("day")).agg(
            count("*").alias("n_links"),
            count_if(~citing_missing & ~cited_missing).alias("n_resolved"),
            count_if(citing_missing).alias("n_citing_unresolved"),
            count_if(cited_missing).alias("n_cited_unresolved"),
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("day").agg(
            *(F.sum(column).alias(column) for column in stream.drop("day").columns)
        )


class FirstCitationsJob(StreamJob):
    """Appends exactly one alert per pair of works, when the first link between them arrives."""

    def result(self) -> DataFrame:
        """Return the alert log, with ``citing_br_id`` and ``cited_br_id``."""
        return self._read(ALERTS)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return _aggregate_with_new_flag(
            drop_self_citations(stream), ["citing_br_id", "cited_br_id"]
        )

    def _write_batch(self, store: BatchStore, batch_no: int, batch: DataFrame) -> None:
        store.write(ALERTS, batch_no, batch.filter("is_new").drop("is_new"))


class TrendingWorksJob(StreamJob):
    """Flags weeks when a work has at least ``min_citers`` citers and more than the prior ``weeks_before`` combined."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        min_citers: int = 3,
        weeks_before: int = 4,
    ) -> None:
        super().__init__(spark, work_dir)
        self._min_citers = min_citers
        self._weeks_before = weeks_before

    def result(self) -> DataFrame:
        """Return flagged weeks: ``cited_br_id``, ``week_start`` (Monday, UTC), ``n_citers`` and ``n_previous``."""
        return self._read(TREND_FLAGS).filter("n_citers > n_previous")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        dated_links = drop_self_citations(stream.filter(col("recorded_at").isNotNull()))
        weekly_links = dated_links.withColumn("week_start", utc_week("recorded_at"))
        return _aggregate_with_new_flag(
            weekly_links, ["cited_br_id", "week_start", "citing_br_id"]
        )

    def _write_batch(self, store: BatchStore, batch_no: int, batch: DataFrame) -> None:
        """Recompute the weeks affected by this batch. A late link can set a flag or clear one in a later week."""
        deltas = (
            batch.filter("is_new")
            .groupBy(*TREND_FLAGS.keys)
            .agg(count("*").alias("n_citers"))
        )
        stored_deltas = store.write(WEEKLY_CITERS, batch_no, deltas)
        previous_deltas = store.read(
            WEEKLY_CITERS, matching=stored_deltas.select("cited_br_id").distinct()
        )
        weekly_counts = (
            previous_deltas.union(stored_deltas)
            .repartition("cited_br_id")
            .groupBy(*TREND_FLAGS.keys)
            .agg(
                F.sum("n_citers").alias("n_citers"),
                expr(f"bool_or(batch_no = {batch_no}) AS changed"),
            )
        )

        # A work has at most one row per week. Counts never decrease, so a week below the minimum was never flagged.
        work_window = Window.partitionBy("cited_br_id").orderBy(unix_date("week_start"))
        lookback_days = 7 * self._weeks_before
        n_previous = coalesce(
            F.sum("n_citers").over(work_window.rangeBetween(-lookback_days, -1)), lit(0)
        )
        changed = bool_or("changed").over(work_window.rangeBetween(-lookback_days, 0))
        trends = weekly_counts.withColumns(
            {"n_previous": n_previous, "changed": changed}
        )
        store.write(
            TREND_FLAGS,
            batch_no,
            trends.filter(f"changed AND n_citers >= {self._min_citers}").drop(
                "changed"
            ),
        )
