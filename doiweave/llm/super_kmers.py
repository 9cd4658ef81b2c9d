"""Find duplicate word windows using super-k-mer partitioning (as in KMC 2; Deorowicz, 2015).

A window's *minimizer* is the smallest hash of the short word n-grams (*m-mers*, or cores) inside it. Equal windows have
equal minimizers, and so do most adjacent windows. Each run of windows sharing a minimizer, a super-k-mer, is shuffled
as a single string to that minimizer's bucket. Within a batch, the strings for each bucket are compressed together. Each
bucket is then sorted and its windows are compared as text, so hash collisions cannot affect the result.

Two measures limit bucket skew. Super-k-mers are deduplicated within each batch before the shuffle. M-mers that are
frequent in a sample are never used as minimizers; a window with only frequent m-mers is bucketed by its full hash.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from doiweave.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    iter_batch_slices,
    find_run_boundaries,
    segment_sums,
    iter_text_slices,
)
from doiweave.llm.frames import broadcast_per_worker
from doiweave.llm.words import Words, window_hashes
from doiweave.session import get_shuffle_partitions

# Target bytes of input text per bucket.
BUCKET_BYTES = 2 << 20

_BUCKETS_PER_TASK = 16
_CORE_WORDS = 4
_BATCH_BYTES = 4 << 20
_SAMPLE_FRACTION = 0.01
_MAX_FREQUENT_CORES = 1 << 18
_NEVER = np.iinfo(np.uint64).max
_STRETCH = np.dtype(
    [("doc_id", "<i8"), ("first_word", "<i4"), ("n_windows", "<i4"), ("n_bytes", "<i4")]
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap indexed by the low hash bits. A false positive only excludes one more m-mer as a minimizer."""
    bitmap = np.zeros(64 << len(hashes).bit_length(), bool)
    bitmap[hashes & (len(bitmap) - 1)] = True
    return bitmap


def _find_representative_runs(
    words: Words, hashes: np.ndarray, first_words: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Map each run of single-spaced words to the index of one representative run with the same text.

    Runs are sorted by hash and compared with the first run of their hash group. Collisions are retried in the next pass.
    """
    keys = window_hashes(hashes, first_words, n_words)
    sizes = words.ends[first_words + n_words - 1] - words.starts[first_words]
    representatives, pending = np.arange(len(keys)), np.argsort(keys)
    while len(pending):
        bounds = find_run_boundaries(keys[pending])
        candidates = np.repeat(pending[bounds[:-1]], np.diff(bounds) - 1)
        pending, is_equal = np.delete(pending, bounds[:-1]), np.empty(
            len(candidates), bool
        )
        for batch_slice in iter_batch_slices(sizes[pending], _BATCH_BYTES):
            texts = (
                words.phrases(
                    first_words[runs[batch_slice]], n_words[runs[batch_slice]]
                )
                for runs in (pending, candidates)
            )
            is_equal[batch_slice] = np.asarray(pc.equal(*texts))
        representatives[pending[is_equal]], pending = (
            candidates[is_equal],
            pending[~is_equal],
        )
    return representatives


@dataclass(frozen=True)
class Partitioning:
    """Assigns windows to buckets. The assignment depends only on a window's words and is the same in every task."""

    window: int
    n_buckets: int
    frequent: Callable[[], np.ndarray]

    @classmethod
    def of(cls, docs: DataFrame, window: int, bucket_bytes: int) -> "Partitioning":
        spark = docs.sparkSession
        mmer_width = min(window, _CORE_WORDS)
        n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_buckets = max(
            4 * get_shuffle_partitions(spark), math.ceil(n_bytes / bucket_bytes)
        )

        def count_mmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in iter_text_slices(batch["text"], _BATCH_BYTES):
                    words = Words.of(batch["text"][batch_slice])
                    mmers, counts = np.unique_counts(
                        window_hashes(
                            words.hashes(), words.windows(mmer_width)[0], mmer_width
                        )
                    )
                    yield pa.record_batch({"core": mmers.view(np.int64), "n": counts})

        # An m-mer is frequent if the windows containing it, at about six bytes per word, could fill a whole bucket.
        min_count = max(3.0, _SAMPLE_FRACTION * n_bytes / n_buckets / (6 * window))
        counts = (
            docs.select("text")
            .sample(_SAMPLE_FRACTION, seed=0)
            .mapInArrow(count_mmers, "core BIGINT, n BIGINT")
        )
        frequent = (
            counts.groupBy("core")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") >= min_count)
        )
        mmers = (
            frequent.orderBy(desc("n"))
            .limit(_MAX_FREQUENT_CORES)
            .toArrow()["core"]
            .to_numpy()
        )
        return cls(
            window, n_buckets, broadcast_per_worker(spark, mmers, _build_hash_filter)
        )

    def _minimisers(self, hashes: np.ndarray, windows: np.ndarray) -> np.ndarray:
        mmer_width = min(self.window, _CORE_WORDS)
        is_frequent = self.frequent()
        mmers = window_hashes(
            hashes, np.arange(len(hashes) - mmer_width + 1), mmer_width
        )
        mmers[is_frequent[mmers.view(np.int64) & (len(is_frequent) - 1)]] = _NEVER
        minimizers = _sliding_minimum(mmers, self.window - mmer_width + 1)[windows]
        missing = np.flatnonzero(minimizers == _NEVER)
        minimizers[missing] = window_hashes(hashes, windows[missing], self.window)
        return minimizers

    def _stretches(
        self, docs: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the bucket, location and string of each super-k-mer.

        A super-k-mer that repeats within this batch is a known duplicate, so it is emitted without a string to an
        arbitrary bucket. One copy of the string still goes to its minimizer's bucket so other windows can match it.
        """
        words = Words.of(docs["text"]).single_spaced()
        hashes, (windows, doc_indices) = words.hashes(), words.windows(self.window)
        minimizers = self._minimisers(hashes, windows)
        bounds = find_run_boundaries(minimizers, doc_indices)
        first_words = windows[bounds[:-1]]
        doc_indices = doc_indices[bounds[:-1]]
        minimizers = minimizers[bounds[:-1]]
        locations = np.zeros(len(first_words), _STRETCH)
        locations["doc_id"], locations["n_windows"] = docs["doc_id"].to_numpy()[
            doc_indices
        ], np.diff(bounds)
        locations["first_word"] = first_words - words.first[doc_indices]

        n_words = locations["n_windows"] + self.window - 1
        representatives = _find_representative_runs(words, hashes, first_words, n_words)
        counts = np.bincount(representatives)
        distinct = np.flatnonzero(counts)
        duplicates = np.flatnonzero(counts[representatives] > 1)
        strings = words.phrases(first_words[distinct], n_words[distinct])
        bucket_keys = np.concatenate(
            [minimizers[distinct], locations["doc_id"][duplicates].astype(np.uint64)]
        )
        padded_strings = pa.concat_arrays(
            [strings, pa.nulls(len(duplicates), pa.large_binary())]
        )
        return (
            (mix64(bucket_keys) % self.n_buckets).view(np.int64),
            locations[np.concatenate([distinct, duplicates])],
            padded_strings,
        )

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield compressed super-k-mer locations (``places``) and ``strings`` per ``bucket`` and document batch."""
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for batch_slice in iter_text_slices(batch["text"], _BATCH_BYTES):
                buckets, locations, strings = self._stretches(batch[batch_slice])
                order = np.argsort(buckets, kind="stable")
                buckets, locations, (data, offsets) = (
                    buckets[order],
                    locations[order],
                    flatten_bytes(strings.take(order)),
                )
                locations["n_bytes"], bounds = np.diff(offsets), find_run_boundaries(
                    buckets
                )
                columns = {
                    name: pa.array(
                        [
                            compress(values[start:end])
                            for start, end in zip(splits, splits[1:])
                        ],
                        pa.binary(),
                    )
                    for name, values, splits in (
                        ("places", locations, bounds),
                        ("strings", data, offsets[bounds]),
                    )
                }
                yield pa.record_batch({"bucket": buckets[bounds[:-1]], **columns})


def _flag_duplicate_windows(
    words: Words, windows: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that occur more than once."""
    representatives = _find_representative_runs(
        words, words.hashes(), windows, np.full(len(windows), width)
    )
    return np.bincount(representatives)[representatives] > 1


def _find_duplicate_spans(
    locations: np.ndarray, strings: bytes, width: int
) -> pa.RecordBatch:
    """Return the word spans covered by the duplicate windows in one bucket."""
    known_duplicates = locations[locations["n_bytes"] == 0]
    candidates = locations[locations["n_bytes"] > 0]
    words = Words.of(
        unflatten_bytes(strings, lengths_to_offsets(candidates["n_bytes"]))
    )
    windows, parent_indices = words.windows(width)
    is_duplicate = _flag_duplicate_windows(words, windows, width)
    windows = windows[is_duplicate]
    parent_indices = parent_indices[is_duplicate]
    doc_ids = np.concatenate(
        [candidates["doc_id"][parent_indices], known_duplicates["doc_id"]]
    )
    starts = np.concatenate(
        [
            candidates["first_word"][parent_indices]
            + windows
            - words.first[parent_indices],
            known_duplicates["first_word"],
        ]
    )
    counts = np.concatenate(
        [np.ones(len(windows), np.int64), known_duplicates["n_windows"]]
    )
    # Gaps and islands: the start minus the running window count is constant across consecutive windows.
    runs = find_run_boundaries(doc_ids, starts - lengths_to_offsets(counts)[:-1])
    starts = starts[runs[:-1]].astype(np.int32)
    n_words = (segment_sums(counts, runs) + width - 1).astype(np.int32)
    return pa.record_batch(
        {"doc_id": doc_ids[runs[:-1]], "start": starts, "end": starts + n_words}
    )


def repeated_spans(
    docs: DataFrame, window: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``start`` and exclusive ``end`` of the word spans in duplicate windows. Spans may overlap."""

    def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        chunks = (
            row for batch in batches for row in zip(*map(np.asarray, batch.columns))
        )
        for _, bucket in groupby(chunks, itemgetter(0)):
            _, *columns = zip(*bucket)
            locations, strings = (
                b"".join(map(decompress, column)) for column in columns
            )
            yield _find_duplicate_spans(
                np.frombuffer(locations, _STRETCH), strings, window
            )

    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = docs.filter("doc_id IS NOT NULL").select(col("doc_id").cast("long"), "text")
    partitioning = Partitioning.of(texts, window, bucket_bytes)
    chunks = texts.mapInArrow(
        partitioning.parcels, "bucket BIGINT, places BINARY, strings BINARY"
    )
    n_tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(partitioning.n_buckets / _BUCKETS_PER_TASK),
    )
    by_bucket = chunks.repartitionById(
        n_tasks, col("bucket").cast("int")
    ).sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(process_buckets, "doc_id BIGINT, start INT, end INT")
