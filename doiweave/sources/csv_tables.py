"""Definitions of the corpus's four CSV tables, and a reader for the tables that the jobs write."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id, struct

from doiweave import filesystem
from doiweave.errors import IncompleteTableError


@dataclass(frozen=True)
class CsvTable:
    """A CSV table's name (also its file or folder name) and header columns."""

    name: str
    columns: tuple[str, ...]

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.name}"


ID_DOI_MAP = CsvTable("id-doi-map", ("id", "doi"))
BR_ID_LINKS = CsvTable("br-id-links", ("br_id", "id_id"))
BR_CITATION_LINKS = CsvTable(
    "br-citation-links", ("citing_br_id", "citing_title", "cited_br_id")
)
DOI_CITATION_LINKS = CsvTable(
    "doi-citation-links", ("citing_doi", "citing_title", "cited_doi")
)

EXTRACTED_TABLES = (ID_DOI_MAP, BR_ID_LINKS, BR_CITATION_LINKS)


def read_csv_table(
    spark: SparkSession, folder: str, table: CsvTable, *, with_order: bool = False
) -> DataFrame:
    """Read a table that the CSV sink wrote to ``folder``, raising an error if the write did not complete.

    With ``with_order``, add an ``ord`` column that sorts the rows in write order.
    """
    path = table.path_in(folder)
    if not filesystem.exists(spark, f"{path}/_SUCCESS"):
        raise IncompleteTableError(
            f"{path} is missing or half written; run the stage that writes it."
        )
    df = spark.read.csv(
        path,
        schema=", ".join(f"{column} STRING" for column in table.columns),
        header=True,
        enforceSchema=False,
        escape='"',
        # The default, NUL, would cause NUL characters to be dropped from quoted values.
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
    )
    if with_order:
        # Part numbers can exceed their zero padding, so sort by name length first. Each part file is read from the
        # start by a single task, so the generated IDs follow record order on every task attempt.
        part_name = col("_metadata.file_name")
        sort_key = struct(
            length(part_name).alias("width"),
            part_name.alias("part"),
            monotonically_increasing_id().alias("n"),
        )
        df = df.withColumn("ord", sort_key)
    return df.na.fill("")
