"""Forecast each work's citation count for the next period, with an optional backtest on the latest period."""

from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    unix_micros,
    when,
)

from doiweave.functions.dates import SECONDS_PER_DAY
from doiweave.learning.linear import linear_score
from doiweave.scratch import materialize_with_count

_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Bucket boundaries for the age of past citations, in multiples of the forecast horizon.
_AGE_BANDS = (0, 1 / 3, 1, 2, 4)


def _build_history_features(links: DataFrame, cutoff: int, horizon: int) -> DataFrame:
    """Return ``features``, ``n_before`` and the next horizon's ``n_actual`` for each work cited up to ``cutoff``."""
    age = (cutoff - col("micros")) / horizon
    past_age = when(age >= 0, age)
    n_before = count(past_age)
    max_age = F.max(past_age)
    min_age = F.min(past_age)
    band_counts = (
        count_if((age >= lower) & (age < upper))
        for lower, upper in pairwise(_AGE_BANDS)
    )
    log_rate = log1p(n_before / (1 + max_age))
    features = array(
        log_rate,
        log_rate * log_rate,
        *map(log1p, (n_before, max_age, min_age, *band_counts)),
    )
    return (
        links.filter(age >= -1)
        .groupBy("cited_br_id")
        .agg(
            n_before.alias("n_before"),
            count_if(age < 0).alias("n_actual"),
            features.alias("features"),
        )
        .filter("n_before > 0")
    )


def _fit_regression(examples: DataFrame) -> Column:
    """Fit a linear regression of ln(1 + citations) on the features and return its prediction expression.

    Fall back to each work's past citation rate if there is no training data.
    """
    training, n_examples = materialize_with_count(
        examples.select("features", log1p("n_actual").alias("label")), "history"
    )
    if not n_examples:
        return col("features")[0]
    vectorized = training.withColumn("features", array_to_vector("features"))
    return linear_score(
        LinearRegression(solver="normal", regParam=1e-3).fit(vectorized),
        col("features"),
    )


def forecast_citations(
    citations: DataFrame, horizon_days: int = 90, *, back_test: bool = True
) -> DataFrame:
    """Return counts per ``cited_br_id``: ``n_before`` up to the cutoff, and ``n_actual`` and ``predicted`` after it.

    In a backtest, the cutoff is one horizon before the latest link. Otherwise it is that link's timestamp and the
    forecast covers the future. Training labels come from the horizon before the cutoff, so no later data leaks in.
    """
    dated = citations.filter(
        (col("cited_br_id") != "") & col("recorded_at").isNotNull()
    )
    links = dated.select("cited_br_id", unix_micros("recorded_at").alias("micros"))
    horizon = horizon_days * _MICROS_PER_DAY
    cutoff = (links.agg(F.max("micros")).first()[0] or 0) - (
        horizon if back_test else 0
    )
    log_forecast = _fit_regression(
        _build_history_features(links, cutoff - horizon, horizon)
    )
    predicted = expm1(greatest(log_forecast, lit(0.0))).alias("predicted")
    return _build_history_features(links, cutoff, horizon).select(
        "cited_br_id", "n_before", "n_actual", predicted
    )
