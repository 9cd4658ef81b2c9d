"""Audit term distribution divergence between the sources of each language, using exact integer arithmetic.

For each source, and for the language overall, each of the language's ``V`` frequent terms gets a smoothed frequency in
parts per billion: ``p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))``, where ``N`` is the total count of those terms.
Each term contributes ``floor((p - q)**2 / (p + q))``, and the sum over all terms is the triangular discrimination.

Only nonzero counts are stored. All other terms of a source have the same *baseline* frequency, so the cost of comparing
two sources depends on the terms they contain rather than on the vocabulary size. Sources are compared in tiles with a
bounded number of sources and stored counts, and each tile returns one partial sum per pair of its sources.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from doiweave.llm.arrays import find_run_boundaries
from doiweave.llm.frames import store
from doiweave.llm.iceberg import find_frequent_terms, select_labelled_texts
from doiweave.llm.tiles import Tiles, map_tiles
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all

SOURCES_PER_BLOCK = 64
COUNTS_PER_BLOCK = 1 << 15

_SCALE = 1_000_000_000
_PRIOR_COUNT = 2
_GROUP_COLUMNS = ["lang", "source"]


def _scaled_frequency(count_sql: str, total_sql: str) -> Column:
    """Return the smoothed frequency, using DECIMAL where a large corpus's most common terms would overflow 64 bits."""
    numerator = f"({count_sql} + {_PRIOR_COUNT})"
    denominator = f"greatest({total_sql} + {_PRIOR_COUNT} * n_terms, 1)"
    bigint_sql, decimal_sql = (
        f"CAST({numerator} AS {sql_type}) * {_SCALE} DIV {denominator}"
        for sql_type in ("BIGINT", "DECIMAL(20, 0)")
    )
    return expr(f"1 + IF({numerator} < {2**63 // _SCALE}, {bigint_sql}, {decimal_sql})")


def _divergence_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_tile_divergence(batch: pa.RecordBatch, n_left_rows: int) -> np.ndarray:
    """For each source pair, return a row index for each source and the tile's contribution to their divergence."""
    sources, terms = (
        batch[name].dictionary_encode().indices.fill_null(-1).to_numpy()
        for name in ("source", "term")
    )
    order = np.lexsort((terms, sources))
    freqs = batch["p"].to_numpy()
    bounds = find_run_boundaries(sources[order])
    baseline_rows = order[bounds[:-1]]
    baselines = freqs[baseline_rows]
    freq_matrix = np.zeros((terms.max() + 1, len(baseline_rows)), np.int32)
    freq_matrix[terms[terms >= 0], sources[terms >= 0]] = freqs[terms >= 0]
    baseline_divergence = _divergence_term(baselines[:, None], baselines)

    # Dictionary encoding numbers sources in order of first appearance, so the left block's sources come first.
    n_left = sources[:n_left_rows].max() + 1
    doubled_deltas = np.zeros_like(baseline_divergence)
    first_right = n_left % len(baselines)
    for source, source_rows in enumerate(np.split(order, bounds[1:-1])):
        other_sources = slice(first_right, None) if source < n_left else slice(n_left)
        other_freqs = freq_matrix[terms[source_rows[1:]], other_sources]
        deltas = (
            _divergence_term(
                freqs[source_rows[1:], None],
                np.maximum(other_freqs, baselines[other_sources]),
            )
            - baseline_divergence[source, other_sources]
        )
        # Terms present in both sources are counted once from each side, so double the remaining terms to match.
        doubled_deltas[source, other_sources] = (deltas << (other_freqs == 0)).sum(
            axis=0
        )
    sums = (doubled_deltas + doubled_deltas.T) // 2 + batch["n_terms"][
        baseline_rows[0]
    ].as_py() * baseline_divergence
    source_a, source_b = np.triu_indices(n_left, 1, len(baselines))
    return np.array(
        [baseline_rows[source_a], baseline_rows[source_b], sums[source_a, source_b]]
    )[:, source_b >= first_right]


def _compute_partial_divergences(tiles: Tiles) -> pa.RecordBatch:
    partial_sums = [np.empty((3, 0), np.int64)]
    for left, right in tiles:
        partial_sums.append(
            _compute_tile_divergence(tiles.rows[left[0] : right[-1] + 1], len(left))
            + [[left[0]], [left[0]], [0]]
        )
    rows_a, rows_b, values = np.concatenate(partial_sums, axis=1)
    lang = tiles.rows["lang"]
    source = tiles.rows["source"]
    return pa.record_batch(
        {
            "lang": lang.take(rows_a),
            "a": source.take(rows_a),
            "b": source.take(rows_b),
            "value": values,
        }
    )


def _compute_pairwise_divergence(
    term_freqs: DataFrame,
    source_stats: DataFrame,
    sources_per_block: int,
    counts_per_block: int,
) -> DataFrame:
    """Pair each source with every other source of its language (``item``) and compute their divergence (``value``)."""
    n_blocks = expr(f"int(ceil(n_sources / {sources_per_block}))")
    # Hash terms into enough buckets to fit an average block plus the source with the most stored counts.
    estimated_block_size = least(
        "n_counts", col("n_counts") / n_blocks + col("most_counts")
    )
    n_buckets = floor(estimated_block_size / counts_per_block) + 1
    # Bucket 0 counts every term at its baseline frequency, and each bucket adds the corrections for its own terms.
    baselines = source_stats.withColumns(
        {"p": _scaled_frequency("0", "total"), "n_blocks": n_blocks}
    )
    baselines = baselines.withColumn("bucket", explode(sequence(lit(0), n_buckets - 1)))
    baselines = baselines.selectExpr(
        *_GROUP_COLUMNS,
        "p",
        "n_blocks",
        "bucket",
        "IF(bucket = 0, n_terms, 0) AS n_terms",
    )
    bucketed = term_freqs.withColumns(
        {"n_blocks": n_blocks, "bucket": pmod(xxhash64("term"), n_buckets)}
    )
    entries = union_all(
        [baselines, bucketed.select(*_GROUP_COLUMNS, "p", "n_blocks", "bucket", "term")]
    ).withColumns(
        {
            "block": pmod(F.hash("source"), "n_blocks"),
            "n_active_blocks": col("n_blocks"),
            "active": lit(True),
        }
    )
    partial_sums = map_tiles(
        entries,
        ["lang", "bucket"],
        _compute_partial_divergences,
        "lang STRING, a STRING, b STRING, value BIGINT",
    )
    symmetric_pairs = partial_sums.selectExpr(
        "lang", "stack(2, a, b, b, a) AS (source, item)", "value"
    )
    return symmetric_pairs.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _find_overrepresented_terms(term_freqs: DataFrame) -> DataFrame:
    """Return the terms (``item``) more frequent in a source than in its language, with their divergence (``value``)."""
    overrepresented = term_freqs.withColumn(
        "q", _scaled_frequency("n_occurrences", "language_total")
    ).filter("p > q")
    return overrepresented.selectExpr(
        *_GROUP_COLUMNS,
        "string(term) AS item",
        "(p - q) * (p - q) DIV (p + q) AS value",
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    sources_per_block: int = SOURCES_PER_BLOCK,
    counts_per_block: int = COUNTS_PER_BLOCK,
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, ordered by ``value`` descending, then by ``item`` in byte order.

    Where ``part`` is ``pair``, the items are all other sources of the language, ranked by divergence over the terms
    that appear in at least ``min_documents`` of its documents (0 if there are no such terms). Where ``part`` is
    ``term``, the items are the source's ``top_terms`` most overrepresented terms relative to the language, among those
    it contains. ``rank`` starts at 1.

    A null ``text``, ``lang`` or ``source`` is treated as ``''``, and sources with no terms are still compared. Texts
    and terms are never truncated, and duplicate rows count as separate documents. Other columns are ignored, and empty
    input produces empty output.
    """
    frequent = find_frequent_terms(docs, min_documents)
    counts = store(frequent.by_source, "term-counts")
    totals = union_all(
        [
            select_labelled_texts(docs).selectExpr(*_GROUP_COLUMNS, "0L AS count"),
            counts.select(*_GROUP_COLUMNS, "count"),
        ]
    )
    totals = totals.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("count").alias("total"), expr("count_if(count > 0) AS own_counts")
    )
    totals = store(totals, "source-totals")
    language_stats = (
        union_all([totals, frequent.terms.select("lang", "term")])
        .groupBy("lang")
        .agg(
            count("term").alias("n_terms"),
            count("source").alias("n_sources"),
            F.sum("total").alias("language_total"),
            F.sum("own_counts").alias("n_counts"),
            F.max("own_counts").alias("most_counts"),
        )
    )
    source_stats = store(
        lookup_join(totals, store(language_stats, "languages"), "lang"), "sources"
    )

    term_freqs = lookup_join(counts, source_stats, _GROUP_COLUMNS).withColumn(
        "p", _scaled_frequency("count", "total")
    )
    # Filtering on rank lets Spark keep only the top rows per group in each task before the shuffle.
    ranked_terms = _rank_items(_find_overrepresented_terms(term_freqs), "term").filter(
        col("rank") <= top_terms
    )
    return _rank_items(
        _compute_pairwise_divergence(
            term_freqs, source_stats, sources_per_block, counts_per_block
        ),
        "pair",
    ).union(ranked_terms)
