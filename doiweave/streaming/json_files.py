"""Streaming jobs that ingest each incoming JSON file exactly once, using the same rules as the batch jobs.

They consume a stream of packed files, or :meth:`~JsonFileJob.watch` a path for individual files.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    size,
    substr,
    substring_index,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from doiweave import filesystem
from doiweave.errors import BadInputError, ConfigurationError
from doiweave.functions.paths import matches_glob
from doiweave.operators import extract
from doiweave.operators.keyed import union_all
from doiweave.operators.resolve import Corpus
from doiweave.sinks.batch_store import REJECTS_TABLE, BatchStore, StoredTable
from doiweave.sinks.rejects import raise_on_rejects
from doiweave.sources.corpus import (
    Dataset,
    load_datasets,
    load_identifiers,
    load_resources,
)
from doiweave.sources.files import WHOLE_FILE
from doiweave.sources.json_nodes import BR_FILES_PATTERN, ID_FILES_PATTERN
from doiweave.sources.tables import FILES_PER_BATCH
from doiweave.sources.watched_files import FileWatcher, load_text_content
from doiweave.streaming.base import StreamJob

_ORDER_COLUMN_DDL = "ord STRUCT<file_path: STRING, node_pos: INT, element_pos: INT>"
_PATTERNS = {"id": ID_FILES_PATTERN, "br": BR_FILES_PATTERN}

ID_DOI_MAP = StoredTable(
    "id-doi-map",
    "id STRING, doi STRING, file_path STRING, node_pos INT",
    ("id",),
    order=("file_path", "node_pos"),
)
BR_CITATION_LINKS = StoredTable(
    "br-citation-links",
    "file_path STRING, citing_br_id STRING, citing_title STRING, cited_br_id STRING",
)
BR_ID_LINKS = StoredTable("br-id-links", "file_path STRING, br_id STRING, id_id STRING")
ID_DOI_STATEMENTS = StoredTable(
    "id-doi-statements", f"id STRING, doi STRING, {_ORDER_COLUMN_DDL}"
)
ORDERED_ID_LINKS = StoredTable(
    "ordered-id-links", f"br_id STRING, id_id STRING, {_ORDER_COLUMN_DDL}"
)
LEDGER = StoredTable(
    "ledger",
    "dataset STRING, file_path STRING, status STRING, n_nodes BIGINT, n_faulty_nodes BIGINT, n_rows BIGINT",
)


class JsonFileJob(StreamJob):
    """Quarantines invalid files and nodes. With ``strict``, they fail the job before their batch is written."""

    def __init__(
        self, spark: SparkSession, work_dir: str, *, strict: bool = False
    ) -> None:
        super().__init__(spark, work_dir)
        self._strict = strict
        self._refusal: BadInputError | None = None

    def catch_up(self, stream: DataFrame) -> DataFrame:
        self._has_ended(self.start(stream))
        return self.result()

    def watch(
        self,
        path: str,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Load the files that have arrived at a path since the last run, and return the :meth:`result`.

        If ``every`` is set, for example to ``1 minute``, poll at that interval until the job's query is stopped.
        """
        watcher, stream = self._watched(path, files_per_batch)
        watcher.note_arrivals()
        query = self.start(stream, every)
        trigger = (
            every
            and self.spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
                every
            )
        )
        try:
            while not self._has_ended(
                query, trigger and max(trigger.intervalMs(), 1) / 1000
            ):
                watcher.note_arrivals()
        finally:
            query.stop()
        return self.result()

    def rejects(self) -> DataFrame:
        """Return the files and nodes rejected so far."""
        return self._read(REJECTS_TABLE)

    def differences(self, path: str) -> DataFrame:
        """List file changes that would make a batch job on the watched path differ from this job once it is caught up.

        Returns each ``file_path`` whose ``status`` is ``new``, or ``changed`` or ``gone`` since it arrived, with its
        current ``modified_at`` and ``length``. No files are read or loaded.
        """
        watcher, _ = self._watched(path, FILES_PER_BATCH)
        return watcher.differences()

    def _watched(
        self, path: str, files_per_batch: int
    ) -> tuple[FileWatcher, DataFrame]:
        watcher = FileWatcher(
            self.spark, path, self.work_dir, files_per_batch=files_per_batch
        )
        return watcher, watcher.stream()

    def _has_ended(
        self, query: StreamingQuery, timeout_seconds: float | None = None
    ) -> bool:
        """Wait for the query and return whether it ended.

        Spark wraps exceptions raised in a batch, so the original ``BadInputError`` is re-raised here.
        """
        try:
            return query.awaitTermination(timeout_seconds) is not False
        except StreamingQueryException:
            input_error, self._refusal = self._refusal, None
            if input_error:
                raise input_error from None
            raise

    def _store_checked(
        self, store: BatchStore, batch_no: int, rejects: DataFrame, tables: dict
    ) -> None:
        try:
            if self._strict:
                raise_on_rejects(rejects)
        except BadInputError as input_error:
            self._refusal = input_error
            raise
        store.write_all(batch_no, {**tables, REJECTS_TABLE: rejects})


class IdDoiMapJob(JsonFileJob):
    """Maintains each identifier's current DOI from the identifier files that match a watched path pattern.

    The last node by path and position takes precedence, regardless of file arrival order.
    """

    def result(self) -> DataFrame:
        """Return each ``id`` with its ``doi`` and source ``file_path``."""
        return self._read(ID_DOI_MAP).drop("node_pos")

    def _write_batch(self, store: BatchStore, batch_no: int, batch: DataFrame) -> None:
        identifiers = load_identifiers(load_text_content(batch))
        id_dois = extract.extract_id_dois(identifiers.nodes).select(
            "id", "doi", "ord.file_path", "ord.node_pos"
        )
        self._store_checked(store, batch_no, identifiers.rejects, {ID_DOI_MAP: id_dois})


class BrLinksJob(JsonFileJob):
    """Appends citation links and identifier links from the resource files that match a watched path pattern."""

    def result(self) -> DataFrame:
        """Return the union of both link tables, with the source ``file_path`` of each link."""
        store = BatchStore(self.spark, self.work_dir)
        return extract.union_link_tables(
            store.read(BR_CITATION_LINKS), store.read(BR_ID_LINKS), "file_path"
        )

    def _write_batch(self, store: BatchStore, batch_no: int, batch: DataFrame) -> None:
        resources = load_resources(load_text_content(batch))
        links = {
            BR_CITATION_LINKS: extract.extract_citation_links(
                resources.nodes, "file_path"
            ),
            BR_ID_LINKS: extract.extract_identifier_links(resources.nodes).select(
                "ord.file_path", "br_id", "id_id"
            ),
        }
        self._store_checked(store, batch_no, resources.rejects, links)


def _build_ledger_entries(
    dataset: Dataset, dataset_name: str, rows_per_node: Column
) -> DataFrame:
    """Build one ledger entry per parsed file."""
    is_element = col("node_pos") != WHOLE_FILE
    is_faulty = size("faults") > 0
    return dataset.parsed.groupBy(lit(dataset_name).alias("dataset"), "file_path").agg(
        when(bool_or(is_faulty & ~is_element), "rejected")
        .otherwise("loaded")
        .alias("status"),
        count_if(is_element).alias("n_nodes"),
        count_if(is_element & is_faulty).alias("n_faulty_nodes"),
        F.sum(when(col("is_node"), rows_per_node)).alias("n_rows"),
    )


class ReleaseLoadJob(JsonFileJob):
    """Loads both datasets from a watched release directory and records every file in a ledger.

    A file's rows, rejects and ledger entry are committed atomically, so they are always consistent. Paths are relative
    to the release directory, and a file outside both dataset directories is assigned the dataset ``other``.
    """

    @staticmethod
    def combine(id_files: DataFrame, br_files: DataFrame) -> DataFrame:
        """Union two streams of packed files into the job's input."""
        streams = zip(_PATTERNS, (id_files, br_files))
        return union_all(
            files.withColumn("dataset", lit(dataset)) for dataset, files in streams
        )

    def result(self) -> DataFrame:
        """Return the ledger: ``dataset``, ``file_path``, ``status``, ``n_nodes``, ``n_faulty_nodes`` and ``n_rows``.

        A file is ``ignored`` if its path does not match its dataset's pattern, ``rejected`` if it is not a single JSON
        object with a list of nodes, and ``loaded`` otherwise. Only loaded files have nonzero counts.
        """
        return self._read(LEDGER)

    def corpus(self) -> Corpus:
        """Return all rows loaded so far, ordered by path and position as in a batch job, not by file arrival."""
        store = BatchStore(self.spark, self.work_dir)
        return Corpus(
            *map(store.read, (ID_DOI_STATEMENTS, ORDERED_ID_LINKS, BR_CITATION_LINKS))
        )

    def _watched(
        self, path: str, files_per_batch: int
    ) -> tuple[FileWatcher, DataFrame]:
        root = filesystem.qualify_path(self.spark, path).rstrip("/") + "/"
        if root.startswith(filesystem.qualify_path(self.spark, self.work_dir) + "/"):
            raise ConfigurationError(
                "A watched release cannot lie in the job's own working folder."
            )
        relative_path = substr("file_path", lit(len(root) + 1))
        should_read = matches_glob(relative_path, ID_FILES_PATTERN) | matches_glob(
            relative_path, BR_FILES_PATTERN
        )
        watcher = FileWatcher(
            self.spark,
            path,
            self.work_dir,
            whole_tree=True,
            is_read=should_read,
            files_per_batch=files_per_batch,
        )
        stream = watcher.stream().withColumn("file_path", relative_path)
        top_folder = substring_index("file_path", "/", 1)
        dataset_cases = (
            when(top_folder == pattern.split("/")[0], dataset)
            for dataset, pattern in _PATTERNS.items()
        )
        return watcher, stream.withColumn(
            "dataset", coalesce(*dataset_cases, lit("other"))
        )

    def _write_batch(self, store: BatchStore, batch_no: int, batch: DataFrame) -> None:
        is_id, is_br = (
            (col("dataset") == name) & matches_glob("file_path", _PATTERNS[name])
            for name in _PATTERNS
        )
        identifiers, resources = load_datasets(
            load_text_content(batch.filter(is_id)),
            load_text_content(batch.filter(is_br)),
        )
        ledger_entries = [
            _build_ledger_entries(identifiers, "id", extract.is_doi_node().cast("int")),
            _build_ledger_entries(
                resources, "br", size("identifiers") + size("citations")
            ),
            batch.filter(~is_id & ~is_br).select(
                "dataset", "file_path", lit("ignored").alias("status")
            ),
        ]
        tables = {
            ID_DOI_STATEMENTS: extract.extract_id_dois(identifiers.nodes),
            ORDERED_ID_LINKS: extract.extract_identifier_links(resources.nodes),
            BR_CITATION_LINKS: extract.extract_citation_links(
                resources.nodes, "file_path"
            ),
            LEDGER: union_all(ledger_entries).na.fill(0),
        }
        self._store_checked(
            store, batch_no, identifiers.rejects.union(resources.rejects), tables
        )
