"""Streaming jobs that incrementally build the corpus tables from stored rows and download pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doiweave.operators import catalog
from doiweave.operators.keyed import union_all
from doiweave.plans.updates import LiveCorpus
from doiweave.scratch import materialize
from doiweave.sinks.batch_store import BatchStore, StoredTable
from doiweave.sources.corpus import STORED_TABLES, corpus_from_rows
from doiweave.sources.files import repartition_for_parsing
from doiweave.streaming.base import StreamJob

MANIFEST = StoredTable(
    "manifest",
    "url STRING, name STRING, page_id BIGINT, fetched_at TIMESTAMP, download_url STRING",
    keys=("url", "name"),
    order=("fetched_at", "page_id"),
)
FAILED_PAGES = StoredTable(
    "failed-pages", "page_id BIGINT, url STRING, name STRING, reason STRING"
)


class DoiCitationLinksJob(StreamJob):
    """Maintains the DOI citation table while citations, identifier links and DOI statements arrive in any order.

    A citation is buffered in the store until both endpoints have a DOI, and is updated or deleted when a DOI changes.
    """

    @staticmethod
    def combine(
        id_doi_rows: DataFrame, br_id_rows: DataFrame, br_citation_rows: DataFrame
    ) -> DataFrame:
        """Union the three streams into the job's input, so that they share micro-batches and a checkpoint."""
        streams = zip(STORED_TABLES, (id_doi_rows, br_id_rows, br_citation_rows))
        return union_all(
            stream.drop("recorded_at").withColumn("table", lit(name))
            for name, stream in streams
        )

    def result(self) -> DataFrame:
        """Return the citation table, with ``citing_doi``, ``citing_title`` and ``cited_doi``."""
        return LiveCorpus.open(self.spark, self.work_dir).read().drop("origin")

    def _write_batch(self, store: BatchStore, batch_no: int, batch: DataFrame) -> None:
        rows = materialize(batch, "arrivals")
        batch_corpus = corpus_from_rows(
            *(rows.filter(col("table") == name) for name in STORED_TABLES)
        )
        LiveCorpus(store).write_batch(batch_no, batch_corpus.as_stored())


class ReleaseWatchJob(StreamJob):
    """Maintains a manifest of each site's latest downloadable files from a stream of fetched download pages.

    A page that fails to resolve is reported and leaves the manifest unchanged. A late page never replaces a newer one.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, responses: DataFrame, api_base: str
    ) -> None:
        super().__init__(spark, work_dir)
        self._files = materialize(
            catalog.resolve_article_files(responses, api_base), "article-files"
        )

    def result(self) -> DataFrame:
        """Return the ``download_url`` and its source page for each site ``url`` and dataset ``name``."""
        return self._read(MANIFEST)

    def failed_pages(self) -> DataFrame:
        return self._read(FAILED_PAGES)

    def _write_batch(self, store: BatchStore, batch_no: int, batch: DataFrame) -> None:
        links = materialize(
            catalog.extract_dataset_links(repartition_for_parsing(batch, "page_id")),
            "dataset-links",
        )
        resolved = catalog.resolve_links(links, self._files)
        downloads = catalog.offers(resolved).select(
            "url", "name", "page_id", "fetched_at", "download_url"
        )
        store.write_all(
            batch_no,
            {MANIFEST: downloads, FAILED_PAGES: catalog.failed_pages(resolved)},
        )
