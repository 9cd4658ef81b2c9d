"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

Exact duplicates are collapsed by digest first, so a line that makes up a third of the corpus enters the join once. The
distinct lines then go through a segment-partition edit-distance join (Li, Deng, Wang and Feng, 2011). Each line is
indexed under ``max_edits + 1`` disjoint segments, at least one of which the edits must leave intact. It probes the
indexes of similar-length lines with the few substrings that such a segment could have shifted to. Only lines that share
a join key with another line are fetched and verified.

Lines generated from the same template all share a key, which makes it a hot key. Instead of comparing them pairwise,
the join is applied again to what remains after stripping the shared segment and their common prefix and suffix.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    isnull,
    lit,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from doiweave.functions.nested import with_optimizer_barrier
from doiweave.llm.arrays import to_binary_array
from doiweave.llm.edit_distance import parity_sketches, is_within_edit_distance
from doiweave.llm.frames import (
    digest_columns,
    bloom_prefilter,
    store,
    checkpoint_with_count,
    unique_column_name,
)
from doiweave.llm.tiles import Tiles, cut_into_blocks, map_tiles
from doiweave.llm.words import has_words
from doiweave.operators.joins import lookup_join, add_key_aggregates
from doiweave.operators.keyed import union_all

# Approximate block size in characters. Each line adds _LINE_WEIGHT to account for the pairs it generates.
BLOCK_WEIGHT = 2_000_000
_LINE_WEIGHT = 1_000
# Re-joining a hot key replicates each line a few times. Above this many blocks, tiling would replicate it more.
_CROWDED_BLOCKS = 8

_LINES = r"split(text, '\n')"


def _segment_size_sql(length: str, max_edits: int) -> str:
    """Build SQL for the segment size, rounded down to four significant bits so that similar lengths share an index."""
    base_size = f"CAST(({length}) DIV {max_edits + 1} AS INT)"
    dropped_bits = f"greatest(length(bin({base_size})) - 4, 0)"
    return f"shiftleft(shiftright({base_size}, {dropped_bits}), {dropped_bits})"


def _segments_sql(size: str, max_edits: int, entry_template: str) -> str:
    """Build SQL for an array with one entry per segment of ``size`` in ``part``: unshifted first, then shifted.

    Some intact segment ``i`` has at most ``i`` edits before it and ``max_edits - i`` after it. Each segment is therefore
    anchored to the nearer end of the text, and can shift by at most the number of segments on that side.
    """
    max_shifts = [min(segment, max_edits - segment) for segment in range(max_edits + 1)]
    probes = [
        (segment, shift)
        for segment, limit in enumerate(max_shifts)
        for shift in range(-limit, limit + 1)
    ]
    entries = []
    for segment, shift in sorted(probes, key=lambda probe: probe[1] != 0):
        start = (
            f"{segment} * {size}"
            if 2 * segment <= max_edits
            else f"length - {max_edits + 1 - segment} * {size}"
        )
        span = f"{start} + {shift + 1}, {size}"
        key = f"xxhash64(key, {size}, {segment}, substring(part, {span}))"
        entries.append(
            entry_template.format(key=key, rest=f"overlay(part, '', {span})")
        )
    return f"array({', '.join(entries)})"


def _with_segments(
    parts: DataFrame, max_edits: int, min_length: int, entry_template: str
) -> DataFrame:
    """Add the ``length`` and distinct ``segments`` of each ``part``. Segment keys are scoped to the current ``key``."""
    sized = parts.withColumn("length", F.length("part")).selectExpr(
        "*",
        f"{_segment_size_sql('length', max_edits)} AS own_size",
        f"{_segment_size_sql(f'greatest(length - {max_edits}, {min_length})', max_edits)} AS shorter_size",
    )
    own_sql, shorter_sql = (
        _segments_sql(size, max_edits, entry_template)
        for size in ("own_size", "shorter_size")
    )
    segments = expr(
        f"array_union({own_sql}, IF(shorter_size < own_size, {shorter_sql}, array()))"
    )
    return sized.withColumn("segments", when(col("length") >= min_length, segments))


def _distinct_lines(docs: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of each line's first occurrence, with its ``length`` and join ``keys``."""
    lines = docs.selectExpr(
        "doc_id", "0L AS key", f"posexplode({_LINES}) AS (line_no, part)"
    ).filter(has_words("part"))
    keyed = _with_segments(lines, max_edits, min_length, "{key}").select(
        digest_columns("part").alias("digest"),
        expr("struct(doc_id, line_no, length, segments AS keys) AS occurrence"),
    )
    return (
        keyed.groupBy("digest.high", "digest.low")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _find_shared_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per line and ``key`` shared with another line. ``active`` marks the line's indexed segments."""
    entries = lines.selectExpr(
        "doc_id", "line_no", "length", "posexplode(keys) AS (key_no, key)"
    )
    entries = entries.withColumn("active", col("key_no") <= max_edits).drop("key_no")
    with_key_stats = add_key_aggregates(
        entries, "key", n_lines=count("*"), is_indexed=bool_or("active")
    )
    return with_key_stats.filter("n_lines > 1 AND is_indexed").select(*entries.columns)


def _find_tile_near_duplicates(tiles: Tiles, max_edits: int) -> pa.RecordBatch:
    """Return the lines within ``max_edits`` of an earlier line, skipping further checks once a line has a match."""
    lines = [
        line.decode(errors="replace")
        for line in np.asarray(to_binary_array(tiles.rows["line"]))
    ]
    lengths = np.fromiter(map(len, lines), np.int64)
    unigram_sketches, bigram_sketches = parity_sketches(lines)
    position = (
        np.unique_inverse(tiles.rows["doc_id"].to_numpy())[1] << 32
        | tiles.rows["line_no"].to_numpy()
    )
    is_duplicate = np.zeros(len(lines), bool)
    for left, right in tiles.pairs():
        later = np.where(position[left] > position[right], left, right)
        is_candidate = (np.abs(lengths[left] - lengths[right]) <= max_edits) & (
            position[left] != position[right]
        )
        is_candidate &= (
            np.bitwise_count(unigram_sketches[left] ^ unigram_sketches[right])
            <= 2 * max_edits
        )
        is_candidate &= (
            np.bitwise_count(bigram_sketches[left] ^ bigram_sketches[right])
            <= 4 * max_edits
        )
        is_candidate &= ~is_duplicate[later]
        for line, earlier in zip(
            later[is_candidate].tolist(), (left + right - later)[is_candidate].tolist()
        ):
            is_duplicate[line] = is_duplicate[line] or is_within_edit_distance(
                lines[line], lines[earlier], max_edits
            )
    return tiles.rows.select(["doc_id", "line_no"]).filter(is_duplicate)


def _fetch_line_text(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Replace each entry's ``length`` with its ``line`` text, splitting each document only once."""
    entries_by_doc = (
        entries.drop("length")
        .groupBy("doc_id")
        .agg(collect_list(struct("*")).alias("entries"))
    )
    with_lines = docs.join(entries_by_doc, "doc_id").select(
        "entries", with_optimizer_barrier(expr(_LINES)).alias("lines")
    )
    fetched = with_lines.selectExpr(
        "inline(transform(entries, entry -> struct(entry, get(lines, entry.line_no) AS line)))"
    )
    return fetched.filter("line != ''").select("entry.*", "line")


def _find_hot_keys(entries: DataFrame, block_weight: int) -> tuple[DataFrame, int]:
    is_hot = f"bool_or(active) AND sum(length + {_LINE_WEIGHT}) > {_CROWDED_BLOCKS * block_weight}"
    keys = entries.groupBy("key").agg(expr(is_hot).alias("is_crowded"))
    return checkpoint_with_count(
        keys.filter("is_crowded").select("key"), "crowded-keys"
    )


def _find_common_affixes(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return, per ``key``, the lengths of the common prefix (``head``) and suffix (``tail``) of all ``rest`` values.

    The lengths are capped so that trimming leaves at least one character per segment.
    """

    def common_prefix_sql(column: str, limit: str) -> str:
        next_length = "known + shiftleft(1, bit)"
        matches = f"{next_length} <= {limit} AND left(least_{column}, {next_length}) = left(greatest_{column}, {next_length})"
        return f"aggregate(sequence(29, 0), 0, (known, bit) -> IF({matches}, {next_length}, known))"

    bounds = (
        entries.withColumn("mirrored", reverse("rest"))
        .groupBy("key")
        .agg(
            (F.min(F.length("rest")) - max_edits - 1).alias("spare"),
            *(
                F.min(column).alias(f"least_{column}")
                for column in ("rest", "mirrored")
            ),
            *(
                F.max(column).alias(f"greatest_{column}")
                for column in ("rest", "mirrored")
            ),
        )
    )
    with_prefix = bounds.filter("spare >= 0").withColumn(
        "head", expr(common_prefix_sql("rest", "spare"))
    )
    return with_prefix.selectExpr(
        "key", "head", f"{common_prefix_sql('mirrored', 'spare - head')} AS tail"
    )


def _split_hot_keys(
    lines: DataFrame,
    hot_keys: DataFrame,
    max_edits: int,
    min_length: int,
    block_weight: int,
) -> DataFrame:
    """Re-key the lines under ``hot_keys`` with more selective keys, preserving every near-duplicate pair.

    Removing the same substring from two lines where their alignment matches it cannot increase their edit distance.
    """

    def build_entries(parts: DataFrame, min_part_length: int) -> DataFrame:
        segmented = _with_segments(
            parts, max_edits, min_part_length, "struct({key} AS key, {rest} AS rest)"
        )
        exploded = segmented.selectExpr(
            "doc_id", "line_no", "line", "posexplode(segments) AS (key_no, segment)"
        )
        active_sql = f"key_no <= {max_edits} AS active"
        return exploded.selectExpr(
            *lines.columns, "length(line) AS length", "segment.*", active_sql
        )

    entries = build_entries(
        lines.selectExpr("*", "0L AS key", "line AS part"), min_length
    )
    finalized = []
    entries = store(lookup_join(entries, hot_keys, "key", "left_semi"), "crowded-lines")
    n_hot_keys = 1
    while n_hot_keys:
        affixes = store(
            _find_common_affixes(
                lookup_join(entries, hot_keys, "key", "left_semi"), max_edits
            ),
            "common-ends",
        )
        finalized.append(lookup_join(entries, affixes, "key", "left_anti"))
        part = expr("substring(rest, head + 1, length(rest) - head - tail)")
        entries = build_entries(
            lookup_join(entries, affixes, "key").withColumn("part", part), max_edits + 1
        )
        hot_keys, n_hot_keys = _find_hot_keys(
            entries := store(entries, "crowded-lines"), block_weight
        )
    return union_all([*finalized, entries]).drop("length", "rest")


def _find_near_duplicate_lines(
    docs: DataFrame,
    lines: DataFrame,
    max_edits: int,
    min_length: int,
    block_weight: int,
) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of distinct lines that are within ``max_edits`` of an earlier line."""
    entries, n_entries = checkpoint_with_count(
        _find_shared_keys(lines, max_edits), "shared-entries"
    )
    candidates = store(
        _fetch_line_text(bloom_prefilter(docs, entries, n_entries), entries),
        "candidate-lines",
    )
    hot_keys, n_hot_keys = _find_hot_keys(entries, block_weight)
    if n_hot_keys:
        skewed, unskewed = (
            lookup_join(candidates, hot_keys, "key", how)
            for how in ("left_semi", "left_anti")
        )
        skewed_lines = skewed.select("doc_id", "line_no", "line").distinct()
        candidates = unskewed.unionByName(
            _split_hot_keys(skewed_lines, hot_keys, max_edits, min_length, block_weight)
        )
    weight = F.length("line") + _LINE_WEIGHT
    blocks = cut_into_blocks(
        candidates, ["key"], struct("doc_id", "line_no"), weight, block_weight
    )
    return map_tiles(
        blocks,
        ["key"],
        partial(_find_tile_near_duplicates, max_edits=max_edits),
        "doc_id BIGINT, line_no INT",
    )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Remove duplicate lines from each ``text``, and add ``n_lines`` and ``n_removed`` columns.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line of any length is removed if it
    equals an earlier input line, or if both have at least ``min_length`` code points and differ by at most
    ``max_edits`` insertions, deletions or substitutions. Lines without words and empty texts are always kept.

    A null text stays null and has zero lines. A row with a null ``doc_id`` cannot be ordered, so it is left unchanged
    and causes no removals. Rows with the same ``doc_id`` are treated as one document and lose the same line numbers.
    Other columns pass through unless their names collide with an output column. An empty input yields an empty output.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and less than min_length.")
    docs_with_id = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), "text"
    )
    first_occurrences = store(
        _distinct_lines(docs_with_id, max_edits, min_length), "distinct-lines"
    )
    near_duplicates = store(
        _find_near_duplicate_lines(
            docs_with_id, first_occurrences, max_edits, min_length, block_weight
        ),
        "near-repeats",
    )

    kept_col = unique_column_name(docs, "kept")
    lines_col = unique_column_name(docs, "lines")
    line_status = first_occurrences.selectExpr(
        "doc_id", "line_no AS first", "NULL AS repeat"
    )
    line_status = line_status.union(
        near_duplicates.selectExpr("doc_id", "NULL", "line_no")
    ).groupBy("doc_id")
    unique_lines = line_status.agg(
        array_except(collect_list("first"), collect_set("repeat")).alias(kept_col)
    )

    exempt_line_nos = transform(
        lines_col,
        lambda line, line_no: when(isnull("doc_id") | ~has_words(line), line_no),
    )
    kept_line_nos = sort_array(
        array_union(coalesce(kept_col, array()), exempt_line_nos)
    )
    joined = docs.join(unique_lines, "doc_id", "left").withColumn(
        lines_col, with_optimizer_barrier(expr(_LINES))
    )
    joined = joined.withColumn(
        kept_col,
        with_optimizer_barrier(
            F.filter(kept_line_nos, lambda line_no: line_no < array_size(lines_col))
        ),
    )
    output_columns = {
        "text": array_join(
            transform(kept_col, lambda line_no: get(lines_col, line_no)), "\n"
        ),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
        "n_removed": coalesce(
            array_size(lines_col) - array_size(kept_col), lit(0)
        ).cast("long"),
    }
    return joined.withColumns(output_columns).drop(kept_col, lines_col)
