"""Find near-duplicate embeddings with an inverted multi-index and verify them in double precision.

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest cell (its *home* cell) and
also probes nearby cells with a higher ID, so each pair is examined in at most one cell. Vectors are shuffled as compact
quantized codes, once per grid line, and only probes with a candidate match are joined back to the full vector.

In an oversized cell, the vectors within half the threshold angle of the cell's mean form its *core*. They all match
each other, so their links are counted without pairwise comparison. The remaining vectors are compared with the whole
cell in tiles, which return link counts and a spanning forest rather than individual pairs.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode_outer,
    when,
)

from doiweave.graph.components import find_component_roots
from doiweave.llm import vector_codes
from doiweave.llm.arrays import unflatten_lists, list_offsets
from doiweave.llm.frames import (
    bounded_sample,
    digest_columns,
    assign_component_ids,
    store,
    checkpoint_with_count,
)
from doiweave.llm.multi_index import MultiIndex, normalize_rows
from doiweave.llm.tiles import (
    Tiles,
    cut_into_blocks,
    map_partitioned_tiles,
    map_tiles,
    assign_single_block,
)
from doiweave.operators.joins import lookup_join

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 1_024

_CELL_ROWS = 64
_MAX_CODEBOOK_SIZE = 2_048
_ROWS_IN_MEMORY = 1_024
_VISITS_PER_HOME = 8
_CELL = ["label", "dimension", "cell"]
_LINE = ["label", "dimension", "line"]
_VISIT = ["vec_id", "tag", "cell", "at_home"]
_LINKS = "vec_id BIGINT, n_links BIGINT, reached BIGINT"
_COMPARABLE = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
                 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def _to_normalized_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings to a float64 matrix of L2-normalized rows, zero-padding shorter ones."""
    lengths = np.diff(list_offsets(embeddings))
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return normalize_rows(matrix)


def _fit_index(
    vectors: DataFrame, threshold: float, target_recall: float, sample_rows: int
) -> MultiIndex:
    """Fit an index sized so that a typical vector's cell holds about ``_CELL_ROWS`` vectors with the same label."""
    group_sizes = vectors.groupBy("label", "dimension").count()
    n_rows, weighted_group_size = group_sizes.selectExpr(
        "sum(count)", "sum(double(count) * count) / sum(count)"
    ).first()
    codebook_size = min(
        math.ceil(math.sqrt((weighted_group_size or 1) / _CELL_ROWS)),
        _MAX_CODEBOOK_SIZE,
    )
    sample = (
        bounded_sample(vectors, n_rows or 0, col("digest.high"), sample_rows)
        .select("embedding")
        .toArrow()
    )
    points = (
        _to_normalized_matrix(sample["embedding"].combine_chunks())
        if len(sample)
        else np.eye(2)
    )
    return MultiIndex.fit(points, codebook_size, threshold, target_recall)


def _encode_vectors(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Replace each vector with its ``code``, quantization error (``blur``) and probed ``cells``, home cell first."""

    def encode_batch(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _to_normalized_matrix(embeddings)
        rows, cells = index.visits(unit_vectors)
        selected = np.flatnonzero(cells >= cells[rows])
        selected = selected[np.argsort(rows[selected], kind="stable")]
        probed_cells = unflatten_lists(
            cells[selected].astype(np.int32),
            np.searchsorted(rows[selected], np.arange(len(unit_vectors) + 1)),
        )
        codes, quantization_errors = vector_codes.encode(
            unit_vectors, np.diff(list_offsets(embeddings))
        )
        return pa.StructArray.from_arrays(
            [probed_cells, codes.cast(pa.binary()), quantization_errors],
            ["cells", "code", "blur"],
        )

    @arrow_udf("cells ARRAY<INT>, code BINARY, blur FLOAT")
    def encode_udf(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), _ROWS_IN_MEMORY)
        return pa.concat_arrays(
            [encode_batch(embeddings.slice(start, _ROWS_IN_MEMORY)) for start in starts]
        )

    key_columns = ["vec_id", "tag", "label", "dimension"]
    return store(
        vectors.select(*key_columns, encode_udf("embedding").alias("found")).select(
            *key_columns, "found.*"
        ),
        "codes",
    )


def _filter_candidate_rows(tiles: Tiles, threshold: float) -> pa.RecordBatch:
    quantization_errors = tiles.rows["blur"].to_numpy()
    is_candidate = np.zeros(len(tiles.rows), bool)
    for home_rows, all_rows in tiles:
        decoded = vector_codes.decode(
            tiles.rows["code"][all_rows[0] : all_rows[-1] + 1]
        )
        n_home = len(home_rows)
        may_match = vector_codes.may_meet_cosine_threshold(
            decoded[:n_home],
            decoded,
            quantization_errors[home_rows, None] + quantization_errors[all_rows],
            threshold,
        )
        np.fill_diagonal(may_match, False)
        is_candidate[all_rows] |= may_match.any(axis=0)
        is_candidate[home_rows] |= may_match.any(axis=1)
    return tiles.rows.select(_VISIT).filter(is_candidate)


def _visits(
    vectors: DataFrame, index: MultiIndex, threshold: float, block_rows: int
) -> DataFrame:
    """Return one row per vector and probed ``cell`` where it may have a match. ``at_home`` marks its home cell.

    Cells that are too large to prefilter in a single task keep all their probes.
    """
    tagged = vectors.withColumn("tag", col("digest.high")).drop("digest")
    encoded = _encode_vectors(tagged, index)
    grid_width = len(index.second)
    by_cell = encoded.selectExpr(
        "label", "dimension", "posexplode(cells) AS (visit_no, cell)"
    ).groupBy(*_CELL)
    cell_sizes = by_cell.agg(
        count("*").alias("n_visits"), count_if(col("visit_no") == 0).alias("n_home")
    )
    oversized = cell_sizes.filter(
        f"n_home > {block_rows} OR n_visits > {_VISITS_PER_HOME * block_rows}"
    )
    oversized = oversized.withColumn("line", expr(f"cell DIV {grid_width}")).groupBy(
        *_LINE
    )
    oversized = store(
        oversized.agg(collect_list("cell").alias("full_cells")), "full-cells"
    )

    lines = encoded.selectExpr(
        "*",
        f"explode(array_distinct(transform(cells, c -> c DIV {grid_width}))) AS line",
    )
    cells_on_line = expr(f"filter(cells, c -> c DIV {grid_width} = line)")
    lines = lines.withColumns({"home": expr("cells[0]"), "cells": cells_on_line})
    lines = lookup_join(lines, oversized, _LINE, "left")
    at_home = expr("cell = home")
    unfiltered = lines.withColumn(
        "cell", explode(array_intersect("cells", "full_cells"))
    )
    to_prefilter = lines.withColumn(
        "cells", coalesce(array_except("cells", "full_cells"), "cells")
    ).drop("full_cells")
    partitioned = (
        to_prefilter.filter("size(cells) > 0")
        .repartition(*_LINE)
        .withColumn("cell", explode("cells"))
        .drop("cells")
    )
    tile_columns = {
        "at_home": at_home,
        "is_left": at_home,
        "left_block": lit(0),
        "right_block": lit(0),
    }
    prefilter = partial(_filter_candidate_rows, threshold=threshold)
    schema = "vec_id BIGINT, tag BIGINT, cell INT"
    prefiltered = map_partitioned_tiles(
        partitioned.withColumns(tile_columns),
        _CELL,
        prefilter,
        f"{schema}, at_home BOOLEAN",
    )
    candidates = store(
        prefiltered.union(unfiltered.withColumn("at_home", at_home).select(_VISIT)),
        "wanted-visits",
    )
    return store(tagged.join(candidates, ["vec_id", "tag"]).drop("tag"), "visits")


def _mark_active_outside_cores(probes: DataFrame, threshold: float) -> DataFrame:
    """Mark probes outside their cell's core as ``active``. Any two vectors inside the core meet the threshold."""

    @arrow_udf("ARRAY<DOUBLE>")
    def normalize_udf(embeddings: pa.Array) -> pa.Array:
        matrix = _to_normalized_matrix(embeddings)
        offsets = list_offsets(embeddings)
        return unflatten_lists(
            matrix[np.arange(matrix.shape[1]) < np.diff(offsets)[:, None]], offsets
        )

    normalized = probes.withColumn("unit", normalize_udf("embedding"))
    sums = (
        normalized.select(*_CELL, posexplode_outer("unit"))
        .groupBy(*_CELL, "pos")
        .agg(F.sum("col").alias("total"))
    )
    means = store(
        sums.groupBy(*_CELL).agg(
            expr("sort_array(collect_list((pos, total))).total AS mean")
        ),
        "means",
    )
    dot_product, squared_norm = map(
        "reduce(zip_with({}, mean, (x, y) -> x * y), 0D, (x, y) -> x + y)".format,
        ("unit", "mean"),
    )
    is_outside_core = expr(
        f"{dot_product} <= {math.sqrt((1 + threshold) / 2) + 1e-9}D * sqrt({squared_norm})"
    )
    return (
        lookup_join(normalized, means, _CELL, keys_like=probes)
        .withColumn("active", is_outside_core)
        .drop("unit", "mean")
    )


def _links_within_cores(cores: DataFrame) -> DataFrame:
    """Count the links :func:`_find_tile_links` would find in each core: all pairs with at least one ``at_home`` row."""
    core_stats = cores.groupBy(*_CELL).agg(
        expr("sum(n_copies) AS n_all"),
        expr("sum(IF(at_home, n_copies, 0)) AS n_home"),
        expr("min(vec_id) AS reached"),
    )
    n_links = expr("IF(at_home, n_all - n_copies, n_home)")
    return (
        lookup_join(cores, store(core_stats, "cores"), _CELL)
        .filter(n_links > 0)
        .select("vec_id", n_links, "reached")
    )


def _find_tile_links(tiles: Tiles, threshold: float) -> pa.RecordBatch:
    """Return each linked row's link count (including duplicates) and its connected component's root in the tile."""
    vectors = _to_normalized_matrix(tiles.rows["embedding"])
    n_copies = tiles.rows["n_copies"].to_numpy()
    n_links = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    at_home = np.asarray(tiles.rows["at_home"])
    for left, right in tiles:
        is_match = vectors[left] @ vectors[right].T >= threshold
        is_match &= (left[:, None] < right) & (at_home[left, None] | at_home[right])
        if is_match.any():
            n_links[left] += is_match @ n_copies[right]
            n_links[right] += n_copies[left] @ is_match
            start, end, (left_idx, right_idx) = (
                left[0],
                right[-1] + 1,
                np.nonzero(is_match),
            )
            roots[start:end] = start + find_component_roots(
                end - start, left[left_idx] - start, right[right_idx] - start
            )
    ids = tiles.rows["vec_id"]
    return pa.record_batch(
        {"vec_id": ids, "n_links": n_links, "reached": ids.take(roots)}
    ).filter(n_links > 0)


def _find_links(probes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return a partial ``n_links`` count and a connected vector (``reached``) per ``vec_id`` and core or tile."""
    oversized, n_oversized = checkpoint_with_count(
        probes.groupBy(*_CELL).count().filter(col("count") > block_rows), "crowded"
    )
    blocks = assign_single_block(lookup_join(probes, oversized, _CELL, "left_anti"))
    core_links = []
    blocks = blocks.withColumn("active", col("at_home"))
    if n_oversized:
        oversized_probes = store(
            _mark_active_outside_cores(
                lookup_join(probes, oversized, _CELL, "left_semi"), threshold
            ),
            "crowded-visits",
        )
        blocks = blocks.unionByName(
            cut_into_blocks(oversized_probes, _CELL, col("vec_id"), lit(1), block_rows)
        )
        core_links.append(_links_within_cores(oversized_probes.filter("NOT active")))
    tile_links = map_tiles(
        blocks, _CELL, partial(_find_tile_links, threshold=threshold), _LINKS
    )
    return reduce(DataFrame.union, core_links, tile_links)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.999,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest ID in its component) and ``kept``.

    Two rows are linked if they have the same ``label`` and the search finds that the cosine similarity of their
    ``embedding`` values is at least ``threshold``. The index is fitted on at most ``sample_rows`` vectors but covers
    all of them. Recall is about ``target_recall`` for pairs exactly at the threshold, and higher for closer pairs.

    A row has no links if its ID, label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Duplicate rows are linked to each other.
    Other columns are ignored, and empty input produces empty output.
    """
    df = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    duplicate_groups = df.filter(_COMPARABLE).groupBy(
        digest_columns("label", "embedding").alias("digest"), "label", "embedding"
    )
    deduplicated = duplicate_groups.agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("n_copies")
    )
    vectors = store(
        deduplicated.withColumn("dimension", array_size("embedding")),
        "distinct-vectors",
    )

    probes = _visits(
        vectors,
        _fit_index(vectors, threshold, target_recall, sample_rows),
        threshold,
        block_rows,
    )
    links = store(_find_links(probes, threshold, block_rows), "vector-links")

    components = assign_component_ids(
        links.selectExpr("vec_id AS src", "reached AS dst")
    ).toDF("vec_id", "component_id")
    link_counts = (
        links.groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "vec_id")
    )
    results = vectors.join(link_counts, "vec_id", "left").selectExpr(
        "digest",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    # Derive the join key of non-comparable rows from their ID to avoid skew.
    digest = when(expr(_COMPARABLE), digest_columns("label", "embedding")).otherwise(
        digest_columns("vec_id")
    )
    keyed = df.select("vec_id", digest.alias("digest"))
    return lookup_join(
        keyed, store(results.filter("n_links > 0"), "outcomes"), "digest", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )
