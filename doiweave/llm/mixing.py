"""Data mixing with source weights that vary over the course of training.

A source's *schedule* is a piecewise linear function, defined by weights at evenly spaced points from the start (0) to
the end (1) of training. Its integral determines the source's share of the words. Whole documents are sampled to meet
that target (``quotas.py``) and arranged in shuffled order, epoch by epoch. A document's *position* is the point at
which the source's cumulative demand reaches the document's middle word. Sorting by position gives the training order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from doiweave.llm.frames import (
    digest_columns,
    store,
    checkpoint_with_metrics,
    unique_column_name,
)
from doiweave.llm.quotas import Sizes, allocate_copies_by_size
from doiweave.llm.words import word_count
from doiweave.operators.joins import lookup_join
from doiweave.operators.ordered_groups import (
    group_sum,
    apply_group_windows,
    group_row_number,
    add_global_row_number,
    running_sum,
)

# Cumulative trapezoidal integral of the weights at each schedule point, with unit spacing between points.
_CUMULATIVE_AREAS_SQL = """aggregate(sequence(1, size(weights) - 1), array(0D),
                      (areas, k) -> array_append(areas, areas[k - 1] + (weights[k - 1] + weights[k]) / 2))"""


def _source_key() -> Column:
    """Build a non-null join key from the ``source`` column."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _shuffle_key(seed: int) -> Column:
    """Build a seeded digest that identifies a row and serves as its sort key in the shuffled order."""
    return digest_columns(lit(seed), col("doc_id").cast("long"), _source_key(), "text")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``weights`` (at least two points), their cumulative ``areas`` and its ``mean_weight``."""
    clean_weights_sql = "transform(CAST(weights AS ARRAY<DOUBLE>), w -> IF(w > 0 AND w < double('inf'), w, 0D))"
    deduplicated = (
        schedules.filter("size(weights) > 0")
        .groupBy(_source_key())
        .agg(expr(f"max({clean_weights_sql}) AS given"))
    )
    padded = deduplicated.selectExpr(
        "source_key", "IF(size(given) = 1, concat(given, given), given) AS weights"
    )
    integrated = padded.withColumn("areas", expr(_CUMULATIVE_AREAS_SQL))
    return integrated.withColumn(
        "mean_weight", expr("element_at(areas, -1) / (size(weights) - 1)")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate each source a ``target`` word count by weight, redistributing any excess until all fit their capacity."""
    weight = col("mean_weight")
    capacity = col("source_size") * float(max_epochs)
    scale, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = (weight > 0) & (scale * weight >= capacity)
        sums = map(
            F.sum,
            ("source_size", when(is_exhausted, capacity), when(~is_exhausted, weight)),
        )
        total_words, capped_words, remaining_weight, n_exhausted = sources.agg(
            *sums, count_if(is_exhausted)
        ).first()
        if n_exhausted == prev_n_exhausted or not remaining_weight:
            return sources.withColumn("target", least(scale * weight, capacity))
        scale = max(
            scale, (share * total_words - (capped_words or 0)) / remaining_weight
        )
        prev_n_exhausted = n_exhausted


def _compute_quotas(
    distinct_docs: DataFrame,
    targets: DataFrame,
    max_epochs: int,
    tolerance: float,
    seed: int,
) -> DataFrame:
    """Return the document count (``n_docs``) and number of copies to sample (``n_copies``) per source and word count."""

    def allocate_copies(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("words")
        sizes = Sizes(
            *(np.asarray(histogram[name]) for name in ("words", "n_docs", "chance"))
        )
        n_copies = allocate_copies_by_size(
            sizes, histogram["target"][0].as_py(), max_epochs, tolerance
        )
        return histogram.select(["source_key", "words", "n_docs"]).append_column(
            "n_copies", pa.array(n_copies)
        )

    histograms = (
        distinct_docs.filter("words > 0")
        .groupBy("source_key", "words")
        .agg(count("*").alias("n_docs"))
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "source_key", "words"), 11) / 2.0**53
    )
    with_targets = histograms.withColumn("chance", uniform_draw).join(
        targets.select("source_key", "target"), "source_key"
    )
    schema = "source_key STRING, words BIGINT, n_docs BIGINT, n_copies BIGINT"
    return store(
        with_targets.groupBy("source_key").applyInArrow(allocate_copies, schema),
        "quotas",
    )


def _with_epochs(distinct_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add ``n_epochs`` by distributing each quota round-robin across the documents of that source and word count."""
    keys = ["source_key", "words"]
    with_quotas = lookup_join(
        apply_group_windows(distinct_docs, keys, ["lot"], turn=group_row_number()),
        quotas,
        keys,
        "left",
        keys_like=distinct_docs,
    )
    return with_quotas.select(
        *distinct_docs.columns,
        expr("int(coalesce((n_copies + n_docs - turn) DIV n_docs, 0)) AS n_epochs"),
    )


def _with_position(copies: DataFrame) -> DataFrame:
    """Add ``position`` by inverting the cumulative demand.

    Find the schedule segment, then solve its quadratic equation in a numerically stable form.
    """
    root_sql = "try_divide(2 * rest, weight + sqrt(greatest(weight * weight + 2 * slope * rest, 0)))"
    return (
        copies.withColumn(
            "area",
            expr("(words_so_far - words / 2) / words_taken * element_at(areas, -1)"),
        )
        .withColumn(
            "k",
            expr(
                "least(size(filter(areas, reached -> reached <= area)), size(areas) - 1) - 1"
            ),
        )
        .selectExpr(
            "*",
            "area - areas[k] AS rest",
            "weights[k] AS weight",
            "weights[k + 1] - weights[k] AS slope",
        )
        .withColumn(
            "position", expr(f"(k + coalesce({root_sql}, 0)) / (size(weights) - 1)")
        )
    )


@dataclass(frozen=True)
class Curriculum:
    """A sampling and ordering plan for a corpus. It stores no text; ``lot`` is the join key back to the documents.

    ``documents`` has ``lot``, ``doc_id``, ``size`` in words, ``n_rows``, ``source_size`` and the source's ``target``.
    ``placements`` has one row per sampled copy of a document: ``lot``, zero-based ``epoch``, ``position`` from 0
    to 1, and ``step``, its index in the training order.
    """

    documents: DataFrame
    placements: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        schedules: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
        tolerance: float = 0.005,
    ) -> "Curriculum":
        """Plan a mix of ``share`` times the word count of ``docs``, sampling each document at most ``max_epochs`` times.

        ``schedules`` has a ``source`` column and a ``weights`` array. Each source's word count is within the relative
        ``tolerance`` of its target, or as close as whole documents allow. The plan is deterministic for a given
        ``seed``, regardless of partitioning.

        A null ``source`` or ``doc_id`` is treated as a regular value. Missing schedules and null, negative or infinite
        weights count as 0. If a source has multiple schedules, the greatest is used. Null texts and texts without
        words are never sampled. Rows with the same id, source and text are all counted and are sampled together.
        Other columns are ignored, and empty input produces an empty plan.
        """
        doc_sizes = docs.select(
            _source_key(),
            _shuffle_key(seed).alias("lot"),
            "doc_id",
            word_count("text").alias("size"),
        )
        row_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(
            count("*").alias("n_rows")
        )
        distinct_docs = store(
            row_counts.withColumn("words", expr("size * n_rows")), "sizes"
        )

        source_sizes = distinct_docs.groupBy("source_key").agg(
            F.sum("words").alias("source_size")
        )
        sources = store(
            source_sizes.join(
                _integrate_schedules(schedules), "source_key", "left"
            ).fillna({"mean_weight": 0}),
            "sources",
        )
        targets = _with_targets(sources, share, max_epochs)
        doc_epochs = store(
            _with_epochs(
                distinct_docs,
                _compute_quotas(distinct_docs, targets, max_epochs, tolerance, seed),
            ),
            "drawn",
        )
        documents = lookup_join(
            doc_epochs,
            targets.select("source_key", "source_size", "target"),
            "source_key",
        )

        epochs = explode(sequence(lit(0), col("n_epochs") - 1)).alias("epoch")
        copies = doc_epochs.filter("n_epochs > 0").select(
            "source_key", "lot", "words", epochs
        )
        window_sums = {
            "words_so_far": running_sum("words"),
            "words_taken": group_sum("words"),
        }
        with_totals = apply_group_windows(
            copies, ["source_key"], ["epoch", "lot"], **window_sums
        )
        with_schedules = lookup_join(
            with_totals, targets, "source_key", keys_like=doc_epochs
        )
        positions = _with_position(with_schedules).select("position", "lot", "epoch")
        placements = add_global_row_number(
            positions, positions.columns, "step", first=0
        )
        return cls(
            documents.select(
                "lot", "doc_id", "size", "n_rows", "source_size", "target"
            ),
            placements,
            seed,
        )

    def report(self) -> DataFrame:
        """Return each input row's sampled word count (``taken``) and the training ``steps`` at which it appears."""
        steps = self.placements.groupBy("lot").agg(
            sort_array(collect_list("step")).alias("steps")
        )
        rows = self.documents.join(steps, "lot", "left").withColumn(
            "row", explode(sequence(lit(1), "n_rows"))
        )
        return rows.withColumn("steps", coalesce("steps", array())).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * size(steps) AS taken",
            "steps",
        )

    def arrange(self, docs: DataFrame, step_column: str | None = None) -> DataFrame:
        """Return the sampled rows of ``docs``, with all columns and repeats, range-sorted in training order.

        If ``step_column`` is set, each row's step is written to that column, replacing any existing one. Downstream
        stages can then shuffle the rows without losing the order.
        """
        key_col = unique_column_name(docs, "lot")
        step_col = unique_column_name(docs, "step")
        steps = self.placements.select("lot", "step").toDF(key_col, step_col)
        ordered = (
            docs.withColumn(key_col, _shuffle_key(self.seed))
            .join(steps, key_col)
            .orderBy(step_col)
            .drop(key_col)
        )
        result = (
            ordered.withColumn(step_column, col(step_col)) if step_column else ordered
        )
        return (
            result
            if step_column and step_column.lower() == step_col
            else result.drop(step_col)
        )


def with_stored_row_index(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index in Parquet write order as ``output_col``, replacing any existing column.

    Spark reads files in arbitrary order, so downstream stages use this index to preserve the order of an arranged
    corpus. The index is contiguous even if rows have been filtered out. A DataFrame that is not file-backed is
    materialized first, so it is indexed in its current order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_row_index(store(docs, "in-order"), output_col)
    file_col, offset_col, row_col = (
        unique_column_name(docs, column) for column in ("file", "start", "row")
    )
    with_metadata = docs.withColumns(
        {file_col: metadata["file_path"], row_col: metadata["row_index"]}
    )
    file_stats = with_metadata.groupBy(col(file_col).alias("file")).agg(
        count("*").alias("n_rows"),
        F.max(row_col).alias("last_row"),
        F.sum(row_col).alias("row_sum"),
    )
    is_contiguous = expr("last_row = n_rows - 1 AND 2 * row_sum = n_rows * last_row")
    file_stats, metrics = checkpoint_with_metrics(
        file_stats, "file-sizes", n_incomplete=count_if(~is_contiguous)
    )

    # Part numbers can exceed their zero padding, so sort by file name length first.
    if metrics["n_incomplete"]:
        return add_global_row_number(
            with_metadata, [length(file_col), file_col, row_col], output_col, first=0
        ).drop(file_col, row_col)
    part_files = file_stats.selectExpr(
        "*", "0 AS table_no", "length(file) AS name_length"
    )
    cumulative_counts = apply_group_windows(
        part_files,
        ["table_no"],
        ["name_length", "file"],
        n_so_far=running_sum("n_rows"),
    )
    file_offsets = store(
        cumulative_counts.selectExpr("file", "n_so_far - n_rows").toDF(
            file_col, offset_col
        ),
        "file-starts",
    )
    return (
        lookup_join(with_metadata, file_offsets, file_col)
        .withColumn(output_col, col(row_col) + col(offset_col))
        .drop(file_col, offset_col, row_col)
    )
