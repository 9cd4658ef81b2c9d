"""Reporting of rejected input. In strict mode, any reject also fails the job."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from doiweave.errors import BadInputError
from doiweave.sinks.tables import write_table

REJECTS_FOLDER = "rejects"

_MAX_EXAMPLES_IN_ERROR = 5

log = logging.getLogger(__name__)


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise :class:`BadInputError` listing the first few rejects, if there are any."""
    examples = rejects.orderBy(*rejects.columns).take(_MAX_EXAMPLES_IN_ERROR)
    if examples:
        raise BadInputError(
            "Bad input, starting with:\n"
            + "\n".join(f"  {row.asDict()}" for row in examples)
        )


def write_rejects(
    rejects: DataFrame, folder: str, name: str, *, strict: bool = False
) -> int:
    """Write the reject report to ``<folder>/rejects/<name>`` and return its row count."""
    observation = Observation()
    report_df = write_table(
        rejects.observe(observation, count("*").alias("n")),
        f"{folder}/{REJECTS_FOLDER}",
        name,
    )
    n_rejects = observation.get["n"]
    if n_rejects:
        log.info(
            "Found %d faults; see %s/%s/%s", n_rejects, folder, REJECTS_FOLDER, name
        )
        if strict:
            raise_on_rejects(report_df)
    return n_rejects
