"""Command-line interface: ``python -m doiweave <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doiweave.errors import DoiweaveError, IncompleteTableError
from doiweave.plans import (
    checks,
    doi_links,
    extraction,
    packing,
    publishing,
    releases,
    unpacking,
)
from doiweave.plans.doi_links import LoadReport
from doiweave.plans.staged import StagedRun
from doiweave.plans.updates import CurrentDois, LiveCorpus
from doiweave.queries.registry import QUERIES
from doiweave.scratch import temporary_tables
from doiweave.session import build_session
from doiweave.sinks.tables import write_csv_table, write_table
from doiweave.sources.corpus import read_corpus
from doiweave.sources.csv_tables import DOI_CITATION_LINKS
from doiweave.sources.tables import read_table
from doiweave.streaming.json_files import BrLinksJob, IdDoiMapJob, ReleaseLoadJob

STAGES = {
    "all": StagedRun.run,
    "identifiers": StagedRun.extract_identifiers,
    "resources": StagedRun.extract_resources,
    "dois": StagedRun.map_to_dois,
}
STREAMING_JOBS = {"identifiers": IdDoiMapJob, "resources": BrLinksJob}


def from_rows(spark: SparkSession, data_dir: str, output_dir: str) -> LoadReport:
    """Write the DOI citation table from the corpus tables in a data directory."""
    return doi_links.write_doi_links_from_corpus(
        read_corpus(spark, data_dir), output_dir
    )


def staged(
    spark: SparkSession, stage: str, work_dir: str, *, strict: bool = False
) -> LoadReport | None:
    """Run one or all restartable stages of the main job on the files placed or unpacked in a working directory."""
    return STAGES[stage](StagedRun(spark, work_dir, strict=strict))


def manifest(
    spark: SparkSession,
    data_dir: str,
    api_base: str,
    output_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the download manifest from the listing pages and API responses in a data directory."""
    pages, responses = (
        read_table(spark, data_dir, name) for name in ("listing_pages", "api_responses")
    )
    return releases.write_manifest(
        pages, responses, api_base, output_dir, strict=strict
    )


def upsert_dois(
    spark: SparkSession, data_dir: str, store_dir: str, id_files: str, release_name: str
) -> None:
    """Upsert a release into the stored table of current DOIs, initializing it from a data directory if needed."""
    table = CurrentDois(spark, store_dir)
    table.load(read_corpus(spark, data_dir).id_dois)
    table.apply_release(id_files, release_name)


def merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    id_files: str,
    br_files: str,
    release_name: str,
) -> None:
    """Merge a release into the stored corpus, initializing it from a data directory if needed."""
    corpus = LiveCorpus.open(spark, store_dir)
    corpus.load(read_corpus(spark, data_dir))
    corpus.apply_release(id_files, br_files, release_name)


def export(spark: SparkSession, store_dir: str, output_dir: str) -> None:
    """Write the current DOI citation table of a stored corpus as CSV."""
    corpus = LiveCorpus.open(spark, store_dir)
    if not corpus.store.is_committed(0):
        raise IncompleteTableError(f"{store_dir} holds no finished load.")
    write_csv_table(corpus.read(), output_dir, DOI_CITATION_LINKS)


def watch(
    spark: SparkSession,
    dataset: str,
    pattern: str,
    work_dir: str,
    *,
    every: str | None = None,
    strict: bool = False,
) -> None:
    """Ingest JSON files added since the last run; keep running if given a trigger interval such as '1 minute'."""
    STREAMING_JOBS[dataset](spark, work_dir, strict=strict).watch(pattern, every)


def watch_release(
    spark: SparkSession,
    release_dir: str,
    work_dir: str,
    *,
    every: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest new files from a release directory, recording each in a ledger as loaded, rejected or ignored."""
    ledger = ReleaseLoadJob(spark, work_dir, strict=strict).watch(release_dir, every)
    return ledger.groupBy("dataset", "status").count().orderBy("dataset", "status")


def check_watched(
    spark: SparkSession, watched: str, path: str, work_dir: str
) -> DataFrame:
    """Show the files of a watched pattern or release that are new, or were modified or deleted since ingestion."""
    return STREAMING_JOBS.get(watched, ReleaseLoadJob)(spark, work_dir).differences(
        path
    )


def export_watched(spark: SparkSession, work_dir: str, output_dir: str) -> LoadReport:
    """Write the DOI citation table of all that watch-release has loaded so far."""
    job = ReleaseLoadJob(spark, work_dir)
    if job.result().isEmpty():
        raise IncompleteTableError(f"{work_dir} holds no watched release.")
    return doi_links.write_doi_links_from_corpus(
        job.corpus(), output_dir, job.rejects().count()
    )


def query(
    spark: SparkSession, query_name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a registered query on a data directory and write its result as a Parquet table of the same name."""
    return write_table(QUERIES[query_name](spark, data_dir), output_dir, query_name)


def stream(
    spark: SparkSession, stream_name: str, data_dir: str, work_dir: str
) -> DataFrame:
    """Run a streaming job on all available input, resuming from the checkpoint in its working directory."""
    return QUERIES[stream_name](spark, data_dir, work_dir)


COMMANDS = {
    "from-json": doi_links.from_json,
    "from-archives": doi_links.from_archives,
    "from-csv": doi_links.from_csv,
    "from-rows": from_rows,
    "staged": staged,
    "unpack": unpacking.unpack_archives,
    "refresh": unpacking.refresh_archives,
    "pack": packing.pack_release,
    "extract-ids": extraction.extract_id_doi_map,
    "extract-links": extraction.extract_br_links,
    "check-json": checks.check_json,
    "check-csv": checks.check_csv,
    "manifest": manifest,
    "release": releases.run_release,
    "upsert-dois": upsert_dois,
    "merge": merge,
    "export": export,
    "consolidate": publishing.write_works,
    "link-history": publishing.write_link_history,
    "links-at": publishing.links_at,
    "annual-report": publishing.write_annual_report,
    "watch": watch,
    "watch-release": watch_release,
    "check-watched": check_watched,
    "export-watched": export_watched,
    "query": query,
    "stream": stream,
}

_CHOICES = {
    "stage": list(STAGES),
    "dataset": list(STREAMING_JOBS),
    "watched": [*STREAMING_JOBS, "release"],
    "query_name": list(QUERIES),
    "stream_name": [name for name in QUERIES if name.startswith("stream_")],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures. Keyword-only parameters become options, others positionals."""
    parser = argparse.ArgumentParser(
        prog="doiweave", description="Build, update and analyse a DOI citation graph."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                choices = _CHOICES.get(parameter.name)
                help_text = choices and "one of %(choices)s"
                subparser.add_argument(
                    parameter.name,
                    metavar=parameter.name,
                    choices=choices,
                    help=help_text,
                )
            else:
                action = "store_true" if parameter.default is False else "store"
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"), action=action
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("doiweave")
    log.setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_tables(spark):
            result = COMMANDS[arguments.pop("command")](spark, **arguments)
            if isinstance(result, DataFrame):
                result.show(truncate=100)
    except DoiweaveError as error:
        log.error("%s", error)
        return 1
    return 0
