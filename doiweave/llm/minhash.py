"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Documents with identical shingle sets are deduplicated.
2. Signatures are split into bands, and documents that match on a band are candidates. Buckets are grouped by their
   minimum document id, the *leader*, so a text is shuffled once per leader rather than once per band or pair.
3. Each candidate pair's signatures are compared in batches. The pair is pruned as soon as the posterior probability
   that it meets the threshold is low enough (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).
4. The remaining pairs are verified on their full shingle sets, compared as text. Pairs that are already connected
   are skipped, and each task emits only a spanning forest.

Leader groups can be heavily skewed. An oversized group is first compared in parts that each include the leader, and any
group whose comparisons keep failing is deferred. These groups are merged into *families* for a second pass. Documents
in a family's largest component are not compared with each other, and documents with too many unique shingles are
skipped entirely. If few documents remain, they are compared with the whole family in tiles. If many remain, as with
a template whose fields come from a shared pool, the family is first split by its rarest shingles
(``prefix_filter.py``).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    split,
    transform,
    xxhash64,
)

from doiweave.llm.arrays import (
    GOLDEN_RATIO_64,
    unflatten_bytes,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    segment_sums,
    iter_text_slices,
)
from doiweave.llm.frames import (
    bloom_prefilter,
    assign_component_ids,
    store,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from doiweave.llm.prefix_filter import family_links
from doiweave.llm.tiles import Tiles, assign_blocks, map_tiles, assign_single_block
from doiweave.llm.words import Words, window_hashes
from doiweave.operators.joins import lookup_join, add_key_aggregates

# Approximate block size in shingles. Each document adds a fixed overhead to account for the pairs it generates.
BLOCK_WEIGHT = 500_000
_ROW_WEIGHT = 500
_WEIGHT = f"n_shingles + {_ROW_WEIGHT}"

# A group is deferred after this many consecutive failed comparisons per member.
_PATIENCE = 16

_SKETCH = "n_shingles BIGINT, set_high BIGINT, set_low BIGINT, signature BINARY"
_LINKS = "src BIGINT, dst BIGINT"
_PART = ["leader", "part"]
_SET = ["set_high", "set_low"]
_LINKABLE = "doc_id IS NOT NULL AND n_shingles > 0"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A pair exactly at ``threshold`` is missed with probability at most ``miss_probability``. This error budget is split
    evenly between banding and pruning. Pairs with higher similarity are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    n_hashes: int = 256
    batch_hashes: int = 64

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Need at least one word, a threshold in (0, 1] and a miss probability in (0, 1)."
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def banding(self) -> tuple[int, int]:
        """Return the most selective (number of bands, hashes per band) that the signature length allows."""
        for width in range(self.n_hashes, 0, -1):
            for n_bands in range(1, self.n_hashes // width + 1):
                if (1 - self.threshold**width) ** n_bands <= self.miss_probability / 2:
                    return n_bands, width
        raise ValueError(
            "n_hashes is too small for this threshold and miss probability."
        )

    def pruning_limits(self) -> list[tuple[slice, int]]:
        """Return each batch of hashes with the minimum cumulative match count a candidate needs to avoid pruning.

        Under a uniform prior, ``m`` matches out of ``n`` give a Beta(m + 1, n - m + 1) posterior for the similarity.
        Its mass above the threshold equals the probability that Binomial(n + 1, threshold) is at most ``m``. A pair at
        the threshold has ``m`` or fewer matches at most ``1 / (1 - threshold)`` times as often, so the error budget is
        scaled accordingly.
        """
        starts = range(0, self.n_hashes, self.batch_hashes)
        p = self.threshold
        error_budget = self.miss_probability / 2 / len(starts) * (1 - p)
        limits = []
        for start in starts:
            n = min(start + self.batch_hashes, self.n_hashes)
            binomial_cdf = np.cumsum(
                np.polynomial.polynomial.polypow([1 - p, p], n + 1)
            )
            limits.append(
                (slice(start, n), int(np.searchsorted(binomial_cdf, error_budget)))
            )
        return limits


def _extract_shingles(
    texts: pa.Array, width: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased words, plus each shingle's start word index, word count and text index."""
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    return (
        words,
        concat_ranges(words.first[:-1], counts),
        np.repeat(widths, counts),
        np.repeat(np.arange(len(texts)), counts),
    )


def _deduplicate_per_text(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each text as a flat array, with per-text offsets."""
    bounds = find_run_boundaries(text_indices).tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    run_starts = find_run_boundaries(text_indices, values)[:-1]
    return values[run_starts], np.searchsorted(
        text_indices[run_starts], np.arange(n_texts + 1)
    )


def _build_shingle_hash_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    words, shingle_starts, widths, text_indices = _extract_shingles(
        texts, similarity.shingle_words
    )
    return _deduplicate_per_text(
        window_hashes(words.hashes(), shingle_starts, widths), text_indices, len(texts)
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute each text's shingle count, 128-bit shingle set digest and signature (low 16 bits of each MinHash)."""
    hashes, offsets = _build_shingle_hash_sets(texts, similarity)
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes32 = hashes.astype(np.uint32)
    multipliers = (
        mix64(
            np.arange(1, similarity.n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        | 1
    )
    signatures = np.zeros((len(texts), similarity.n_hashes), np.uint16)
    for column, multiplier in enumerate(multipliers if len(non_empty) else []):
        signatures[non_empty, column] = np.minimum.reduceat(
            hashes32 * multiplier, offsets[non_empty]
        )
    digests = (
        segment_sums(values, offsets).view(np.int64)
        for values in (hashes, mix64(hashes))
    )
    packed = unflatten_bytes(
        signatures.tobytes(), np.arange(len(texts) + 1) * 2 * similarity.n_hashes
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *digests, packed], ["n_shingles", *_SET, "signature"]
    )


class _ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are dictionary-encoded, so their ids never collide."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        words, shingle_starts, widths, text_indices = _extract_shingles(
            texts, similarity.shingle_words
        )
        encoded = (
            words.single_spaced().phrases(shingle_starts, widths).dictionary_encode()
        )
        self._members, self._offsets = _deduplicate_per_text(
            np.array(encoded.indices), text_indices, len(texts)
        )
        self._sizes = np.diff(self._offsets)
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._threshold = similarity.exact_threshold

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate rows whose Jaccard similarity with ``row`` meets the threshold."""
        shingles = self._members[self._offsets[row] : self._offsets[row + 1]]
        sizes = self._sizes[candidates]
        self._marks[shingles] = True
        overlap = segment_sums(
            self._marks[self._members[concat_ranges(self._offsets[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._marks[shingles] = False
        return candidates[
            overlap * self._threshold.denominator
            >= (len(shingles) + sizes - overlap) * self._threshold.numerator
        ]


def _bayesian_pruner(rows: pa.RecordBatch, similarity: SimilarityConfig) -> Callable:
    """Build a function that filters pairs of row indices to those that pass every batch of signature comparisons."""
    signatures = (
        np.ascontiguousarray(flatten_bytes(rows["signature"])[0])
        .view(np.uint16)
        .reshape(len(rows), -1)
    )
    limits = similarity.pruning_limits()

    def prune_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        match_counts = np.zeros(len(left), np.int64)
        for batch, min_matches in limits:
            match_counts += np.count_nonzero(
                signatures[left, batch] == signatures[right, batch], axis=1
            )
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right

    return prune_pairs


def _find_spanning_links(
    tiles: Tiles, similarity: SimilarityConfig, pruner: Callable, patience: float
) -> pa.RecordBatch:
    """Return verified links between the rows' components, reduced to a spanning forest per tile.

    A tile that exceeds ``patience`` consecutive failed comparisons per row is deferred, which is signalled by a
    self-loop on its leader.
    """
    component_ids = tiles.rows["component_id"].to_numpy()
    bands = tiles.rows["bands"].to_numpy()
    prune_pairs = pruner(tiles.rows)
    links = [np.empty((2, 0), np.int64)]
    for left, right in tiles:
        start = left[0]
        tile = slice(left[0], right[-1] + 1)
        shingle_sets = _ShingleSets(tiles.rows["text"][tile], similarity)
        components = component_ids[tile].copy()
        masks = bands[tile]
        right = right - start
        n_failed = 0
        for row in left - start:
            candidates = right[
                (right > row)
                & (masks[right] & masks[row] != 0)
                & (components[right] != components[row])
            ]
            if not len(candidates):
                continue
            if n_failed > patience * len(components):
                links.append(np.full((2, 1), tiles.rows["leader"][start].as_py()))
                break
            _, unpruned = prune_pairs(
                np.full(len(candidates), start + row), start + candidates
            )
            n_failed += len(candidates)
            if len(matches := shingle_sets.similar(row, unpruned - start)):
                matched_components = np.unique(components[matches])
                n_failed = 0
                links.append(
                    [
                        np.full(len(matched_components), components[row]),
                        matched_components,
                    ]
                )
                components[np.isin(components, matched_components)] = components[row]
    return pa.record_batch(dict(zip(("src", "dst"), np.concatenate(links, axis=1))))


def _sketch_column(text: str, similarity: SimilarityConfig) -> Column:
    @arrow_udf(_SKETCH)
    def minhash_sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_sketches(texts[chunk], similarity)
                for chunk in iter_text_slices(texts, 1 << 19)
            ]
        )

    return minhash_sketch(text).alias("sketch")


def _get_bucket_members(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a row per ``leader`` and ``doc_id`` that share a bucket, with the shared ``bands`` as a bitmask."""
    n_bands, width = similarity.banding()
    bucket = expr(
        f"xxhash64(band, substring(signature, band * {2 * width} + 1, {2 * width})) AS bucket"
    )
    banded = distinct_sets.selectExpr(
        "*", f"explode(sequence(0, {n_bands - 1})) AS band"
    )
    banded = banded.select(bucket, "band", "doc_id", "n_shingles")
    buckets = add_key_aggregates(
        banded, "bucket", leader=F.min("doc_id"), last=F.max("doc_id")
    )
    members = buckets.filter("leader < last").groupBy("leader", "doc_id", "n_shingles")
    return members.agg(expr("bit_or(shiftleft(1L, band % 64)) AS bands"))


def _count_unique_shingles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles unique to each candidate as ``n_own``. Documents with no unique shingles are omitted."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"], 4 << 20)
        ):
            hashes, offsets = _build_shingle_hash_sets(rows["text"], similarity)
            shingles, first_indices, counts = np.unique(
                hashes.view(np.int64), return_index=True, return_counts=True
            )
            doc_ids = np.repeat(rows["doc_id"].to_numpy(), np.diff(offsets))[
                first_indices
            ]
            yield pa.record_batch({"shingle": shingles, "doc_id": doc_ids, "n": counts})

    partial_counts = candidates.select("doc_id", "text").mapInArrow(
        count_shingles, "shingle BIGINT, doc_id BIGINT, n BIGINT"
    )
    doc_frequencies = partial_counts.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("n").alias("n")
    )
    return (
        doc_frequencies.filter("n = 1").groupBy("doc_id").agg(count("*").alias("n_own"))
    )


def _shingle_hashes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``doc_id`` and distinct ``shingle`` hash."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            hashes, offsets = _build_shingle_hash_sets(rows["text"], similarity)
            doc_ids = np.repeat(rows["doc_id"].to_numpy(), np.diff(offsets))
            yield pa.record_batch({"doc_id": doc_ids, "shingle": hashes.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(
        explode_shingles, "doc_id BIGINT, shingle BIGINT"
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame | None:
    """Merge overlapping groups that still span multiple components into families.

    Return one row per member with its ``family``, or None if there are no such groups.
    """
    group_components = members.select("leader", "component_id").distinct()
    unresolved, n_unresolved = checkpoint_with_count(
        group_components.groupBy("leader").count().filter("count > 1"), "split-groups"
    )
    if not n_unresolved:
        return None
    families = assign_component_ids(
        lookup_join(group_components, unresolved, "leader", "left_semi").toDF(
            "src", "dst"
        )
    )
    by_doc = lookup_join(members, unresolved, "leader", "left_semi").groupBy(
        "doc_id", "n_shingles", "component_id"
    )
    family_lookup = store(families.toDF("component_id", "family"), "families")
    distinct_members = by_doc.agg(bit_or("bands").alias("bands"))
    return store(
        lookup_join(distinct_members, family_lookup, "component_id", keys_like=members),
        "family-members",
    )


def _find_links_in_merged_groups(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Find links within each family, probing only from the *active* documents outside its heaviest component.

    If the active documents fit in one block, they are compared with the whole family. Otherwise, prefix filtering
    is used.
    """
    components = members.groupBy("family", "component_id").agg(
        expr(f"sum({_WEIGHT}) AS weight")
    )
    families = components.groupBy("family").agg(
        expr("max(struct(weight, component_id)).component_id AS heaviest"),
        expr("sum(weight) AS group_weight"),
        expr("sum(weight) - max(weight) AS active_weight"),
    )
    needs_split = col("active_weight") > block_weight
    pruner = partial(_bayesian_pruner, similarity=similarity)
    families, metrics = checkpoint_with_metrics(
        families, "family-sizes", n_to_split=count_if(needs_split)
    )
    flagged = lookup_join(members, families, "family").withColumn(
        "active", expr("component_id != heaviest")
    )
    blocks = assign_blocks(
        flagged.filter(~needs_split), col("doc_id"), block_weight
    ).join(texts, "doc_id")
    verify = partial(
        _find_spanning_links, similarity=similarity, pruner=pruner, patience=np.inf
    )
    links = map_tiles(blocks, ["family"], verify, _LINKS)
    if not metrics["n_to_split"]:
        return links
    to_split = store(
        flagged.filter(needs_split).select(*members.columns).join(texts, "doc_id"),
        "family-texts",
    )
    shingles = _shingle_hashes(to_split, similarity)
    threshold = similarity.exact_threshold
    return links.union(
        family_links(
            to_split.drop("text"),
            shingles,
            threshold,
            pruner,
            block_weight,
            _ROW_WEIGHT,
        )
    )


def _split_large_groups(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Hash-partition each large group into ``n_parts``, replicating its leader to each. Other groups get one part."""
    parts_sql = "IF(doc_id = leader, sequence(0, n_parts - 1), array(pmod(hash(leader, doc_id), n_parts)))"
    with_part_counts = lookup_join(members, large_groups, "leader", "left").fillna(
        {"n_parts": 1}
    )
    return assign_single_block(
        with_part_counts.selectExpr(
            "*",
            f"explode({parts_sql}) AS part",
            "doc_id AS component_id",
            "true AS active",
        )
    )


def _filter_to_members(
    docs: DataFrame, members: DataFrame, n_members: int
) -> DataFrame:
    # Use an inner join: Spark would push a semi join below the Bloom filter and shuffle every text.
    return bloom_prefilter(docs, members, n_members).join(
        members.select("doc_id").distinct(), "doc_id"
    )


def _find_components(
    docs: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return the ``doc_id`` and ``component_id`` of each distinct shingle set that is linked to another."""
    members, n_members = checkpoint_with_count(
        _get_bucket_members(distinct_sets, similarity), "group-members"
    )
    # Recomputing signatures for the few candidates is cheaper than joining against all signatures.
    candidate_texts = (
        _filter_to_members(docs, members, n_members)
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    candidates = store(
        candidate_texts.withColumn(
            "signature", _sketch_column("text", similarity)["signature"]
        ),
        "candidates",
    )

    def compute_components(links: DataFrame) -> DataFrame:
        return store(
            assign_component_ids(links).withColumnRenamed("vertex", "doc_id"),
            "components",
        )

    part_counts = members.groupBy("leader").agg(
        expr(f"int(ceil(sum({_WEIGHT}) / {block_weight})) AS n_parts")
    )
    large_groups, n_large = checkpoint_with_count(
        part_counts.filter("n_parts > 1"), "large-groups"
    )
    pruner = partial(_bayesian_pruner, similarity=similarity)
    is_deferred = col("src") == col("dst")
    verify = partial(
        _find_spanning_links, similarity=similarity, pruner=pruner, patience=_PATIENCE
    )
    links = map_tiles(
        _split_large_groups(members, large_groups).join(candidates, "doc_id"),
        _PART,
        verify,
        _LINKS,
    )
    links, metrics = checkpoint_with_metrics(
        links, "first-links", n_put_off=count_if(is_deferred)
    )
    components = compute_components(links.filter(~is_deferred))
    if not (n_large or metrics["n_put_off"]):
        return components

    leaders = large_groups.select("leader").union(
        links.filter(is_deferred).select("src")
    )
    pending = lookup_join(
        members, store(leaders.distinct(), "unfinished-groups"), "leader", "left_semi"
    )
    unique_counts = _count_unique_shingles(
        _filter_to_members(candidates, pending, n_members), similarity
    )
    can_match = f"coalesce(n_own, 0) <= n_shingles * {1 - similarity.threshold}D + 1"
    remaining = (
        pending.join(unique_counts, "doc_id", "left")
        .filter(can_match)
        .join(components, "doc_id", "left")
    )
    remaining = store(
        remaining.withColumn("component_id", coalesce("component_id", "doc_id")),
        "open-members",
    )
    if (family_members := _merge_overlapping_groups(remaining)) is None:
        return components
    family_texts = bloom_prefilter(candidates, family_members, n_members)
    merged = compute_components(
        _find_links_in_merged_groups(
            family_members, family_texts, similarity, block_weight
        )
    )
    remapped = lookup_join(
        components, merged.toDF("component_id", "merged_id"), "component_id"
    ).drop("component_id")
    return (
        components.union(merged)
        .union(remapped)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("component_id"))
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its cluster) and ``kept``.

    Shingle sets are built from the full text after ASCII lowercasing. A text shorter than the shingle width forms a
    single shingle. Null texts and texts without words have an empty set and never match. Rows with a null ``doc_id``
    never match either, and are kept. Rows with the same ``doc_id`` are treated as one document. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = store(
        texts.select("doc_id", _sketch_column("text", similarity)).select(
            "doc_id", "sketch.*"
        ),
        "sketches",
    )
    by_shingle_set = sketches.filter(_LINKABLE).groupBy(
        *_SET, "n_shingles", "signature"
    )
    distinct_sets = store(
        by_shingle_set.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_copies")
        ),
        "distinct-sets",
    )

    with_components = distinct_sets.join(
        _find_components(texts, distinct_sets, similarity, block_weight),
        "doc_id",
        "left",
    )
    clusters = with_components.filter(
        "n_copies > 1 OR component_id IS NOT NULL"
    ).select(*_SET, coalesce("component_id", "doc_id").alias("class_id"))
    labelled = lookup_join(
        sketches.drop("signature"), store(clusters, "classes"), _SET, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"coalesce(IF({_LINKABLE}, class_id, NULL), doc_id) AS component_id",
    )
    return labelled.withColumn("kept", expr("component_id <=> doc_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the lowest id in each near-duplicate cluster, preserving all columns."""
    return docs.join(
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id"),
        "doc_id",
        "left_anti",
    )


def _line_hashes(text: str) -> Column:
    return transform(split(text, "\n"), lambda line: xxhash64(line))


def find_duplicate_remnants(
    docs: DataFrame,
    original_docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the ``doc_id`` of each document that was a near duplicate of an earlier one before lines were removed.

    Line deduplication removes exactly the content that duplicates share, so they can no longer be detected in ``docs``.
    Clusters are therefore computed on ``original_docs``. Of each cluster's documents still in ``docs``, all but the
    first are returned. A document containing a line absent from its original text is considered a different document
    and is skipped, as is one with a null id or text. Duplicate rows count as one document, and empty input produces
    empty output.
    """
    duplicates = (
        find_near_duplicates(original_docs, similarity)
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    stored_duplicates = store(duplicates, "later-copies")
    members = stored_duplicates.union(
        stored_duplicates.select("component_id", "component_id")
    ).distinct()
    members, n_members = checkpoint_with_count(members, "collected-groups")

    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        return (
            bloom_prefilter(df, members, n_members)
            .select("doc_id", _line_hashes("text").alias(output_col))
            .distinct()
        )

    joined = members.join(hash_lines(docs, "now"), "doc_id").join(
        hash_lines(original_docs, "before"), "doc_id"
    )
    remaining = store(
        joined.filter("size(array_except(now, before)) = 0").select(*members.columns),
        "present-copies",
    )
    representatives = remaining.groupBy("component_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        remaining.join(representatives, "doc_id", "left_anti")
        .select("doc_id")
        .distinct()
    )
