"""Approximate aggregations over the raw citation links, which shuffle mergeable sketches instead of values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from doiweave.functions.dates import utc_month
from doiweave.operators.extract import filter_complete_citations

# HyperLogLog sketches have 2**bits registers and a standard error of about 1.04 / sqrt(2**bits).
_PER_WORK_LG_K = 12
_PER_MONTH_LG_K = 14

# A frequent-items sketch that tracks n items overcounts by at most this factor times total_rows / n.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 64


def distinct_sketch(*columns: str, bits: int) -> Column:
    """Build a HyperLogLog sketch of the distinct values, hashing them first because the sketch would skip ``''``."""
    return hll_sketch_agg(xxhash64(*columns), bits)


def estimate_distinct_citers(citations: DataFrame) -> DataFrame:
    """Return the exact ``n_links`` and the ``approx_citers`` (standard error below 2%) per ``cited_br_id``."""
    by_cited = citations.filter(col("cited_br_id") != "").groupBy("cited_br_id")
    estimate = hll_sketch_estimate(distinct_sketch("citing_br_id", bits=_PER_WORK_LG_K))
    return by_cited.agg(
        count("*").alias("n_links"), least(estimate, count("*")).alias("approx_citers")
    )


def estimate_most_cited(
    citations: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Find every resource that receives at least ``min_share`` of all links, in a single pass with bounded memory.

    ``approx_links`` never undercounts, and overcounts by at most ``max_error`` times ``total_links``.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    partial_sketches = (
        citations.filter(col("cited_br_id") != "")
        .groupBy((spark_partition_id() % _MERGE_TASKS).alias("merge_task"))
        .agg(
            expr(
                f"approx_top_k_accumulate(cited_br_id, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("n_links"),
        )
    )
    # Group by a constant so empty input yields no rows. A global aggregate would try to combine zero sketches and fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n_links").alias("total_links"),
    )
    frequent_items = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (cited_br_id, approx_links)",
        "total_links",
    )
    return frequent_items.filter(col("approx_links") / col("total_links") >= min_share)


def estimate_degree_quantiles(
    citations: DataFrame, permilles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate quantiles of resource in-degree (``citations``) and out-degree (``references``)."""
    endpoints = filter_complete_citations(citations).selectExpr(
        "stack(2, 'citations', cited_br_id, 'references', citing_br_id) AS (measure, br_id)"
    )
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = percentile_approx("count", probabilities, math.ceil(1 / rank_error))
    per_measure = (
        endpoints.groupBy("measure", "br_id")
        .count()
        .groupBy("measure")
        .agg(quantiles.alias("quantiles"), count("*").alias("n_resources"))
    )
    by_permille = map_from_arrays(lit(list(permilles)), "quantiles")
    return per_measure.select(
        "measure", explode(by_permille).alias("permille", "approx_value"), "n_resources"
    )


def estimate_corpus_growth(citations: DataFrame) -> DataFrame:
    """Estimate cumulative distinct citing works, cited works and pairs per UTC ``month``, with exact ``n_links``."""
    columns_by_metric = {
        "approx_citing": ["citing_br_id"],
        "approx_cited": ["cited_br_id"],
        "approx_pairs": ["citing_br_id", "cited_br_id"],
    }
    sketches = (
        distinct_sketch(*columns, bits=_PER_MONTH_LG_K).alias(name)
        for name, columns in columns_by_metric.items()
    )
    monthly = (
        filter_complete_citations(citations.filter(col("recorded_at").isNotNull()))
        .groupBy(utc_month("recorded_at").alias("month"))
        .agg(count("*").alias("n_links"), *sketches)
    )
    # The unpartitioned window is safe: it holds one row per calendar month.
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = (
        hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(name)
        for name in columns_by_metric
    )
    return monthly.select("month", "n_links", *totals)
