"""Exact substring deduplication: remove the long duplicated passages that ``super_kmers`` detects in a corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, struct

from doiweave.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    list_offsets,
    lengths_to_offsets,
    find_run_boundaries,
    segment_sums,
    iter_text_slices,
)
from doiweave.llm.frames import store, unique_column_name, with_struct_fields
from doiweave.llm.super_kmers import BUCKET_BYTES, repeated_spans
from doiweave.llm.words import Words

_CLEANED_SCHEMA = "text STRING, n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: INT, end: INT>>"


def _merge_spans(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, and return the row index, start word and exclusive end of each result."""
    rows = np.repeat(np.arange(len(spans)), np.diff(list_offsets(spans)))
    flat_spans = spans.flatten()
    coverage_deltas = np.zeros(words.first[-1] + 1, np.int64)
    for bound, delta in (("start", 1), ("end", -1)):
        np.add.at(
            coverage_deltas,
            words.first[rows] + np.minimum(flat_spans.field(bound), words.counts[rows]),
            delta,
        )
    covered = np.flatnonzero(np.cumsum(coverage_deltas))
    rows = np.searchsorted(words.first, covered, "right") - 1
    run_bounds = find_run_boundaries(rows, covered - np.arange(len(covered)))
    return (
        rows[run_bounds[:-1]],
        covered[run_bounds[:-1]],
        covered[run_bounds[1:] - 1] + 1,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by the spans, along with their trailing whitespace."""
    words = Words.of(texts)
    rows, starts, ends = _merge_spans(words, spans)
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    separator_positions = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], separator_positions[rows]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[separator_positions] = False
    n_bytes = (
        np.diff(words.text_offsets)
        - 1
        - segment_sums(byte_ends - byte_starts, span_offsets)
    )
    cleaned = unflatten_bytes(words.data[keep_mask], lengths_to_offsets(n_bytes)).view(
        pa.large_string()
    )
    removed_bounds = [
        pa.array(bound - words.first[rows], pa.int32()) for bound in (starts, ends)
    ]
    columns = {
        "text": pc.if_else(texts.is_null(), None, cleaned),
        "n_words": words.counts,
        "n_removed": segment_sums(ends - starts, span_offsets),
        "removed_spans": unflatten_lists(
            pa.StructArray.from_arrays(removed_bounds, ["start", "end"]), span_offsets
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def dedup_substrings(
    docs: DataFrame, window: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that occurs more than once in the input.

    All occurrences are removed, including repeats within one document. Words are matched exactly, ignoring the
    whitespace between them, and the remaining text keeps its original whitespace. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (0-based word offsets with an exclusive end).

    A null text stays null and has no words; a text shorter than the window is unchanged. A row with a null ``doc_id``
    is unchanged and excluded from matching. Duplicate rows count as repeated occurrences, and rows with the same
    ``doc_id`` have the same word positions removed. Other columns pass through unless an output column has the same
    name. Empty input produces empty output.
    """

    @arrow_udf(_CLEANED_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[chunk], spans[chunk])
                for chunk in iter_text_slices(texts)
            ]
        )

    spans_col = unique_column_name(docs, "spans")
    spans_by_doc = store(
        repeated_spans(docs, window, bucket_bytes), "repeated-spans"
    ).groupBy("doc_id")
    docs_with_spans = docs.join(
        spans_by_doc.agg(collect_set(struct("start", "end")).alias(spans_col)),
        "doc_id",
        "left",
    )
    return with_struct_fields(
        docs_with_spans,
        remove_spans_udf("text", spans_col),
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    ).drop(spans_col)
