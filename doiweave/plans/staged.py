"""The main job, split into restartable stages that share intermediate tables in a working directory."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from doiweave import filesystem
from doiweave.operators.catalog import BR_ARCHIVE, ID_ARCHIVE
from doiweave.operators.keyed import union_all
from doiweave.operators.resolve import Corpus
from doiweave.plans import doi_links, extraction, unpacking
from doiweave.plans.doi_links import LoadReport
from doiweave.sources.archives import select_stored_json_members
from doiweave.sources.csv_tables import (
    BR_CITATION_LINKS,
    BR_ID_LINKS,
    EXTRACTED_TABLES,
    ID_DOI_MAP,
    CsvTable,
    read_csv_table,
)
from doiweave.sources.files import (
    Files,
    resolve_text_files,
    compute_fingerprint,
    fingerprint_expr,
    read_text_files,
)
from doiweave.sources.json_nodes import BR_FILES_PATTERN, ID_FILES_PATTERN

log = logging.getLogger(__name__)


class StagedRun:
    """Runs the pipeline stages in one working directory.

    Unless ``id_files`` or ``br_files`` override the input, stages read the archive members unpacked into the directory
    and the JSON files in its ``corpus_id/`` and ``corpus_br/`` subdirectories.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        *,
        id_files: Files | None = None,
        br_files: Files | None = None,
        strict: bool = False,
    ) -> None:
        self._spark = spark
        self._work_dir = work_dir
        self._id_files = id_files
        self._br_files = br_files
        self._strict = strict

    def run(self, downloads: Files | None = None) -> LoadReport:
        """Unpack ``downloads`` if given, then run all stages. A failing stage raises, so later stages do not run."""
        if downloads is not None:
            unpacking.unpack_archives(
                self._spark, downloads, self._work_dir, strict=self._strict
            )
        self.extract_identifiers()
        self.extract_resources()
        return self.map_to_dois()

    def extract_identifiers(self) -> None:
        """Stage 1: write ``id-doi-map``."""
        self._unless_done(
            self._files(self._id_files, ID_FILES_PATTERN, ID_ARCHIVE),
            [ID_DOI_MAP],
            lambda files: extraction.extract_id_doi_map(
                self._spark, files, self._work_dir, strict=self._strict
            ),
        )

    def extract_resources(self) -> None:
        """Stage 2: write ``br-id-links`` and ``br-citation-links``."""
        work_dir = self._work_dir
        self._unless_done(
            self._files(self._br_files, BR_FILES_PATTERN, BR_ARCHIVE),
            [BR_ID_LINKS, BR_CITATION_LINKS],
            lambda files: extraction.extract_br_links(
                self._spark, files, work_dir, work_dir, strict=self._strict
            ),
        )

    def map_to_dois(self) -> LoadReport:
        """Stage three: write ``doi-citation-links`` from the three tables alone. Half-written ones are refused."""
        tables = (
            read_csv_table(
                self._spark,
                self._work_dir,
                table,
                with_order=table != BR_CITATION_LINKS,
            )
            for table in EXTRACTED_TABLES
        )
        return doi_links.write_doi_links_from_corpus(Corpus(*tables), self._work_dir)

    def _files(
        self, explicit_files: Files | None, pattern: str, archive_name: str
    ) -> DataFrame:
        if explicit_files is not None:
            return resolve_text_files(self._spark, explicit_files)
        members = unpacking.read_stored_members(self._spark, self._work_dir)
        sources = (
            []
            if members is None
            else [select_stored_json_members(members, archive_name)]
        )
        if not sources or filesystem.exists(
            self._spark, f"{self._work_dir}/{pattern.split('/')[0]}"
        ):
            sources.append(
                read_text_files(
                    self._spark,
                    f"{self._work_dir}/{pattern}",
                    allow_empty=bool(sources),
                )
            )
        return union_all(sources)

    def _unless_done(
        self,
        files: DataFrame,
        outputs: Sequence[CsvTable],
        stage: Callable[[DataFrame], int],
    ) -> None:
        """Run a stage unless it has already completed for the same input fingerprint and ``strict`` setting.

        A marker file is stored in each output table's directory, so it is removed as soon as an overwrite starts. The
        fingerprint is collected with an ``Observation`` during the stage, so a first run scans the input only once.
        """
        spark = self._spark
        table_dirs = [table.path_in(self._work_dir) for table in outputs]
        marker_template = "_DONE-{}-strict" if self._strict else "_DONE-{}-lenient"

        def all_markers_exist(fingerprint: str) -> bool:
            return all(
                filesystem.list_names(spark, path, marker_template.format(fingerprint))
                for path in table_dirs
            )

        if all_markers_exist("*") and all_markers_exist(compute_fingerprint(files)):
            log.info("Up to date: %s", ", ".join(table.name for table in outputs))
            return
        observation = Observation()
        stage(files.observe(observation, fingerprint_expr(files)))
        for path in table_dirs:
            filesystem.touch(
                spark,
                f"{path}/{marker_template.format(observation.get['fingerprint'])}",
            )
