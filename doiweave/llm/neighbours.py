"""Pair each document with the adjacent document in id order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lit, when

from doiweave.llm.id_ranges import IdRanges
from doiweave.operators.joins import estimated_bytes
from doiweave.session import get_shuffle_partitions

_RANGE_BYTES = 32 << 20


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in descending id order, wrapping around after the last row.

    Texts are range-partitioned by id in a single shuffle, and the maximum id of each range is replicated to the next.

    Null texts become empty strings. Rows with the same id are all kept and ordered by text, and null ids sort lowest.
    If all ids are null, the last row's ``next_text`` is empty. Other columns are dropped, and empty input produces
    empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    target_partitions = max(
        get_shuffle_partitions(docs.sparkSession), estimated_bytes(docs) // _RANGE_BYTES
    )
    ranges = IdRanges.of(texts, "doc_id", lit(1), target_partitions)
    with_ranges = texts.withColumns(
        {
            "own": ranges.number("doc_id"),
            "above": ranges.number("doc_id", of_next_id=True),
        }
    )
    is_boundary = (col("own") != col("above")) | col("doc_id").isin(
        ranges.last_ids[-1:].tolist()
    )
    replicated = with_ranges.withColumn(
        "is_own", explode(when(is_boundary, lit([True, False])).otherwise(lit([True])))
    )
    assigned = replicated.selectExpr(
        "doc_id", "text", "is_own", "IF(is_own, own, above) AS range_no"
    )
    next_text = lag("text", default="").over(
        Window.partitionBy("range_no").orderBy("is_own", "doc_id", "text")
    )
    paired = assigned.repartitionById(ranges.count, "range_no").withColumn(
        "next_text", next_text
    )
    return paired.filter("is_own").select("doc_id", "text", "next_text")
