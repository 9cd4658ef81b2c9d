"""Find terms with a high document frequency per language by iterative byte-prefix pruning (an *iceberg* query).

Most distinct terms in a corpus are rare. A term's document frequency cannot exceed that of any of its prefixes, so the
search counts documents for short prefixes, prunes those below the threshold along with all their terms, and doubles the
prefix length for the rest. A prefix shorter than its level's prefix length is a complete term.

Texts are read once and never shuffled. Within a document, each prefix is represented by its first term in byte order.
Each task therefore only counts, per term and level, the documents in which the term is that representative. Summing
these counts over all terms with a given prefix yields the prefix's exact distinct document count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, substring

from doiweave.llm.arrays import (
    to_binary_array,
    unflatten_lists,
    flatten_bytes,
    find_run_boundaries,
    segment_sums,
    take_spans,
    iter_text_slices,
)
from doiweave.llm.frames import store, checkpoint_with_metrics
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.sources.large_files import batch_by_bytes

# A term is a run of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

_MAX_TEXT_BYTES_IN_MEMORY = 16 << 20
_TERM_COUNTS_SCHEMA = """lang STRING, term BINARY, n_occurrences BIGINT, n_first ARRAY<INT>,
              by_source ARRAY<STRUCT<source: STRING, count: BIGINT>>"""


def _count_terms_by_document(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms in byte order, plus document indices, term ids and counts sorted by (document, term)."""
    empty, space = pa.array([b"", b" "], pa.large_binary())
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            to_binary_array(pc.ascii_lower(texts)), empty, space
        )
    )
    in_term = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    tokens = take_spans(data, starts, ends).dictionary_encode()
    order = pc.sort_indices(tokens.dictionary).to_numpy()
    doc_bits = np.repeat(
        np.arange(len(texts)) << 32, np.diff(np.searchsorted(starts, offsets))
    )
    pairs, counts = np.unique(
        doc_bits | np.argsort(order)[tokens.indices.to_numpy()], return_counts=True
    )
    return tokens.dictionary.take(order), pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_first_prefix_occurrences(
    terms: pa.Array, doc_indices: np.ndarray, term_ids: np.ndarray, prefix_bytes: int
) -> pa.Array:
    """Count the documents in which each term is the first with its prefix, per level until the term is complete."""
    lengths = pc.binary_length(terms).to_numpy()
    levels = []
    active_masks = [np.ones(len(terms), bool)]
    while len(term_ids):
        prefixes = (
            pc.binary_slice(terms, 0, prefix_bytes)
            .dictionary_encode()
            .indices.to_numpy()
        )
        levels.append(
            np.bincount(
                term_ids[find_run_boundaries(doc_indices, prefixes[term_ids])[:-1]],
                minlength=len(terms),
            )
        )
        active_masks.append(lengths >= prefix_bytes)
        is_active = active_masks[-1][term_ids]
        doc_indices = doc_indices[is_active]
        term_ids = term_ids[is_active]
        prefix_bytes = 2 * prefix_bytes
    term_indices, level_indices = np.nonzero(np.column_stack(active_masks))
    counts = np.array(levels, np.int32)[level_indices, term_indices]
    return unflatten_lists(counts, find_run_boundaries(term_indices))


def _count_terms(docs: pa.RecordBatch, prefix_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one row of counts per distinct term. All ``docs`` must have the same language."""
    terms, doc_indices, term_ids, counts = _count_terms_by_document(docs["text"])
    if not len(terms):
        return
    sources = docs["source"].dictionary_encode()
    occurrences = np.repeat(
        term_ids << 32 | sources.indices.to_numpy()[doc_indices], counts
    )
    term_source_keys, totals = np.unique(occurrences, return_counts=True)
    by_source = pa.StructArray.from_arrays(
        [sources.dictionary.take(term_source_keys & 0xFFFFFFFF), totals],
        ["source", "count"],
    )
    bounds = find_run_boundaries(term_source_keys >> 32)
    yield pa.record_batch(
        {
            "lang": pa.repeat(docs["lang"][0], len(terms)),
            "term": terms.cast(pa.binary()),
            "n_occurrences": segment_sums(totals, bounds),
            "n_first": _count_first_prefix_occurrences(
                terms, doc_indices, term_ids, prefix_bytes
            ),
            "by_source": unflatten_lists(by_source, bounds),
        }
    )


def _count_terms_in_partition(
    batches: Iterator[pa.RecordBatch], prefix_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_bytes(batches, lambda batch: batch.nbytes):
        docs = pa.concat_batches(batch_group).sort_by("lang")
        bounds = find_run_boundaries(
            docs["lang"].dictionary_encode().indices.to_numpy()
        )
        for lang_docs in (docs[start:stop] for start, stop in zip(bounds, bounds[1:])):
            for row_slice in iter_text_slices(
                lang_docs["text"], _MAX_TEXT_BYTES_IN_MEMORY
            ):
                yield from _count_terms(lang_docs[row_slice], prefix_bytes)


def _find_frequent_prefixes(
    candidates: DataFrame, min_documents: int, prefix_bytes: int
) -> list[DataFrame]:
    """Return each level's frequent prefixes, with ``lang``, ``prefix``, ``n_documents`` and ``is_complete``."""
    levels = []
    while True:
        prefixed = candidates.withColumn("prefix", substring("term", 1, prefix_bytes))
        prefix_counts = prefixed.groupBy("lang", "prefix").agg(
            F.sum(col("n_first")[len(levels)]).alias("n_documents"),
            F.sum("n_occurrences").alias("n_occurrences"),
        )
        frequent = prefix_counts.filter(col("n_documents") >= min_documents)
        flagged = frequent.withColumn("is_complete", length("prefix") < prefix_bytes)
        level, metrics = checkpoint_with_metrics(
            flagged, "prefixes", n_open=count_if(~col("is_complete"))
        )
        levels.append(level)
        if not metrics["n_open"]:
            return levels
        long_terms = prefixed.filter(length("term") >= prefix_bytes)
        incomplete_prefixes = level.filter("NOT is_complete")
        remaining = lookup_join(
            long_terms,
            incomplete_prefixes.select("lang", "prefix"),
            ["lang", "prefix"],
            "left_semi",
        )
        candidates = store(remaining.drop("prefix"), "open-terms")
        prefix_bytes = 2 * prefix_bytes


@dataclass(frozen=True)
class FrequentTerms:
    """Result of :func:`find_frequent_terms`. Terms and prefixes are UTF-8 bytes.

    ``terms`` has one row per frequent ``lang`` and ``term``, with ``n_documents`` and ``n_occurrences``. ``by_source``
    breaks the occurrences down into a ``count`` per ``source``. ``levels`` holds the frequent prefixes of each level.
    """

    terms: DataFrame
    by_source: DataFrame
    levels: list[DataFrame]


def select_labelled_texts(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text`` as strings, replacing nulls with ``''``."""
    return docs.selectExpr(
        *(
            f"coalesce(string({name}), '') AS {name}"
            for name in ("lang", "source", "text")
        )
    )


def find_frequent_terms(
    docs: DataFrame, min_documents: int = 10, prefix_bytes: int = 4
) -> FrequentTerms:
    """Find the ASCII-lowercased terms, of any length, that occur in at least ``min_documents`` rows of a ``lang``.

    ``prefix_bytes`` is the first level's prefix length; it affects performance but not the result. A null ``text``,
    ``lang`` or ``source`` is treated as ``''``, and duplicate rows count as separate documents. Other columns are
    ignored, and an empty input yields no terms.
    """
    if prefix_bytes < 1:
        raise ValueError("A prefix needs at least one byte.")
    term_counts = store(
        select_labelled_texts(docs).mapInArrow(
            partial(_count_terms_in_partition, prefix_bytes=prefix_bytes),
            _TERM_COUNTS_SCHEMA,
        ),
        "tallies",
    )
    levels = _find_frequent_prefixes(
        term_counts.drop("by_source"), min_documents, prefix_bytes
    )
    terms = (
        union_all(levels)
        .filter("is_complete")
        .selectExpr("lang", "prefix AS term", "n_documents", "n_occurrences")
    )
    terms = store(terms, "frequent-terms")
    frequent_counts = lookup_join(
        term_counts.select("lang", "term", "by_source"),
        terms.drop("n_documents"),
        ["lang", "term"],
    )
    exploded = frequent_counts.selectExpr(
        "lang", "term", "n_occurrences", "inline(by_source)"
    )
    by_source = exploded.groupBy("lang", "term", "n_occurrences", "source").agg(
        F.sum("count").alias("count")
    )
    return FrequentTerms(terms, by_source, levels)
