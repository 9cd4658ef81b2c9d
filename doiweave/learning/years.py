"""Estimate publication years from the citation graph.

A work is published after its references and before the works that cite it. The features are therefore summary
statistics of the known years in those two groups, and a random forest is trained on the resources with a known year.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    when,
    xxhash64,
)

from doiweave.operators.extract import drop_self_citations
from doiweave.operators.joins import lookup_join
from doiweave.scratch import materialize, materialize_with_count

# Sentinel values that indicate a missing date.
PLACEHOLDER_YEARS = (0, 1900, 9999)

# Approximate cap on the training sample size. The fitted model is applied to all resources.
MAX_EXAMPLES = 200_000

_QUANTILES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
_MISSING_VALUE = -1.0


def _get_neighbours(citations: DataFrame) -> DataFrame:
    """Pair each ``br_id`` with each linked ``other`` resource. ``is_reference`` is false if ``other`` is the citer."""
    edges = (
        drop_self_citations(citations).select("citing_br_id", "cited_br_id").distinct()
    )
    symmetrize_expr = (
        "stack(2, citing_br_id, cited_br_id, true, cited_br_id, citing_br_id, false)"
    )
    return edges.selectExpr(f"{symmetrize_expr} AS (br_id, other, is_reference)")


def _year_summary_stats(year: Column) -> Column:
    """Aggregate years into an array of count, mean and quantiles.

    The aggregation buffer holds one count per distinct year, so it stays small even for highly cited works.
    """
    stats = concat(array(count(year), avg(year)), percentile(year, _QUANTILES))
    return when(count(year) > 0, stats).otherwise(
        lit([0.0] + [_MISSING_VALUE] * (1 + len(_QUANTILES)))
    )


def _build_features(
    resources: DataFrame, neighbours: DataFrame, years: DataFrame
) -> DataFrame:
    neighbour_years = lookup_join(
        neighbours, years.selectExpr("br_id AS other", "year"), "other"
    )
    year = col("year")
    is_reference = col("is_reference")
    features = concat(
        _year_summary_stats(when(is_reference, year)),
        _year_summary_stats(when(~is_reference, year)),
    )
    return (
        neighbour_years.unionByName(resources, allowMissingColumns=True)
        .groupBy("br_id")
        .agg(features.alias("features"))
    )


def estimate_years(
    citations: DataFrame, known_years: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``br_id`` and ``estimated_year`` for every citing or cited resource.

    ``known_years`` must have one ``year`` per ``br_id``. A resource's own year is excluded from its features, so a
    large residual suggests an incorrect date. Estimates are null only if no citing or cited resource has a known year.
    """
    resources = (
        citations.selectExpr("explode(array(citing_br_id, cited_br_id)) AS br_id")
        .filter("br_id != ''")
        .distinct()
    )
    years = materialize(known_years, "known-years")
    neighbours = materialize(_get_neighbours(citations), "neighbours")
    features_df = _build_features(resources, neighbours, years).join(
        years, "br_id", "left"
    )
    features_df, n_dated = materialize_with_count(
        features_df, "year-features", col("year").isNotNull()
    )
    if not n_dated:
        return features_df.select(
            "br_id", lit(None).cast("int").alias("estimated_year")
        )

    vectorized = features_df.withColumn("features", array_to_vector("features"))
    examples = vectorized.filter(
        col("year").isNotNull() & (pmod(xxhash64("br_id"), lit(n_dated)) < max_examples)
    )
    # Winsorize the labels so that a few years that are off by centuries do not dominate the squared error.
    min_year, max_year = examples.agg(percentile("year", [0.02, 0.98])).first()[0]
    labelled = examples.withColumn(
        "label", least(greatest("year", lit(min_year)), lit(max_year))
    )
    # Use feature subsampling only: on small inputs, a tree with an empty bootstrap sample would predict year 0.
    forest = RandomForestRegressor(
        numTrees=16, maxDepth=9, minInstancesPerNode=10, bootstrap=False, seed=0
    )
    predictions = forest.fit(labelled).transform(vectorized)
    return predictions.select(
        "br_id", F.round("prediction").cast("int").alias("estimated_year")
    )
