"""Derive the validity periods of each DOI citation from the recording timestamps of the stored rows.

No snapshots are rebuilt. Each step transforms half-open periods from ``since`` to ``until``, in microseconds. All
running values use :func:`apply_group_windows`, so no identifier, resource or pair has to fit in a single task. Most
periods cannot overlap or be adjacent to another and pass through unchanged, so only the rest are sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
)

from doiweave.operators.joins import many_to_many_join, lookup_join, add_key_aggregates
from doiweave.operators.ordered_groups import (
    group_count,
    next_value,
    apply_group_windows,
    group_row_number,
    running_max,
    running_sum,
    detect_value_changes,
)
from doiweave.operators.resolve import ENDPOINTS, Corpus, with_doi
from doiweave.scratch import materialize

_OPEN_END_TIME = 2**63 - 1
_DOI_PAIR_COLUMNS = ["citing_doi", "cited_doi"]


def _recorded_time() -> Column:
    """Return ``recorded_at`` in microseconds as ``since``, defaulting to the Unix epoch when null."""
    return coalesce(unix_micros("recorded_at"), lit(0)).alias("since")


def _add_period_end(period_starts: DataFrame, keys: list[str]) -> DataFrame:
    return apply_group_windows(
        period_starts, keys, ["since"], until=next_value("since")
    ).na.fill({"until": _OPEN_END_TIME})


def _flag_unique_keys(periods: DataFrame, key: str) -> DataFrame:
    """Add ``is_sole``, which is true if no other period has the same ``key``, and materialize the result."""
    with_counts = add_key_aggregates(periods, key, n_periods=count("*"))
    return materialize(
        with_counts.selectExpr(*periods.columns, "n_periods = 1 AS is_sole"),
        "marked-periods",
    )


def _build_identifier_periods(id_dois: DataFrame) -> DataFrame:
    """Build ``id_id`` to ``doi`` periods. Of the rows recorded so far, the one with the greatest ``ord`` applies."""
    last_per_timestamp = id_dois.groupBy("id", _recorded_time()).agg(
        F.max(struct("ord", "doi")).alias("last")
    )
    periods = apply_group_windows(
        last_per_timestamp,
        ["id"],
        ["since"],
        current=running_max("last"),
        until=next_value("since"),
    )
    return with_doi(
        periods.selectExpr(
            "id AS id_id",
            "current.doi",
            "since",
            f"coalesce(until, {_OPEN_END_TIME}) AS until",
        )
    )


def _resolve_latest_active_claims(claims: DataFrame) -> DataFrame:
    """Return the ``doi`` of the last active claim at each time ``since`` when a claim on a ``br_id`` starts or ends.

    The timestamps are indexed as in a segment tree. Each claim is assigned to the first and last aligned blocks of
    1, 2, 4, ... timestamps within its range, which together cover it. Each timestamp then looks up the block that
    contains it at every level. This takes ``O(n log n)`` rows.
    """
    bounds = (
        claims.selectExpr("br_id", "explode(array(since, until)) AS since")
        .filter(f"since < {_OPEN_END_TIME}")
        .distinct()
    )
    numbered = apply_group_windows(
        bounds,
        ["br_id"],
        ["since"],
        number=group_row_number(),
        n_instants=group_count(),
    )
    timestamps = materialize(
        numbered.withColumn("number", col("number") - 1), "instants"
    )
    level = explode(expr("sequence(0, length(bin(n_instants)) - 1)"))

    end_indices = timestamps.selectExpr("br_id", "since AS until", "number AS end")
    with_start_index = lookup_join(claims, timestamps, ["br_id", "since"])
    spans = lookup_join(
        with_start_index, end_indices, ["br_id", "until"], "left", keys_like=claims
    )
    block_ranges = spans.withColumn("level", level).selectExpr(
        "*",
        "shiftright(number - 1, level) + 1 AS first",
        "shiftright(coalesce(end, n_instants), level) - 1 AS last",
    )
    blocks = block_ranges.filter("first <= last").withColumn(
        "block", explode(array("first", "last"))
    )
    latest_per_block = blocks.groupBy("br_id", "level", "block").agg(
        expr("max(struct(ord, doi)) AS claim")
    )

    probes = timestamps.withColumn("level", level).withColumn(
        "block", expr("shiftright(number, level)")
    )
    candidates = lookup_join(
        probes,
        materialize(latest_per_block, "blocks"),
        ["br_id", "level", "block"],
        "left",
    )
    return candidates.groupBy("br_id", "since").agg(
        expr("coalesce(max(claim).doi, '') AS doi")
    )


def _build_resource_periods(corpus: Corpus) -> DataFrame:
    """Build ``br_id`` to ``doi`` periods, using the last link so far whose identifier has a DOI at that time."""
    links = corpus.id_links.select(
        "br_id", "id_id", "ord", _recorded_time().alias("linked")
    )
    joined = many_to_many_join(
        links,
        materialize(_build_identifier_periods(corpus.id_dois), "identifier-periods"),
        "id_id",
    )
    claims = (
        joined.withColumn("since", greatest("since", "linked"))
        .filter("since < until")
        .drop("id_id", "linked")
    )
    flagged = _flag_unique_keys(materialize(claims, "claims"), "br_id")
    changes = detect_value_changes(
        _resolve_latest_active_claims(flagged.filter("NOT is_sole").drop("is_sole")),
        ["br_id"],
        ["since"],
        "doi",
    )
    multi_claim_periods = with_doi(
        _add_period_end(changes.drop("previous_doi"), ["br_id"])
    )
    return multi_claim_periods.unionByName(
        flagged.filter("is_sole").select(*multi_claim_periods.columns)
    )


def _merge_periods(links: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent periods for each DOI pair."""
    events = links.selectExpr(
        *_DOI_PAIR_COLUMNS, "stack(2, since, 1, until, -1) AS (since, change)"
    ).filter(f"since < {_OPEN_END_TIME}")
    changes = events.groupBy(*_DOI_PAIR_COLUMNS, "since").agg(
        F.sum("change").alias("change")
    )
    active_counts = apply_group_windows(
        changes, _DOI_PAIR_COLUMNS, ["since"], n_links=running_sum("change")
    )
    periods = _add_period_end(
        active_counts.filter("(n_links = 0) != (n_links = change)"), _DOI_PAIR_COLUMNS
    ).filter("n_links > 0")
    return periods.select(*_DOI_PAIR_COLUMNS, "since", "until")


def build_link_periods(corpus: Corpus) -> DataFrame:
    """Return the maximal periods (``valid_from``, ``valid_to``) in which any citation resolved to each DOI pair."""
    resources = _flag_unique_keys(
        materialize(_build_resource_periods(corpus), "resource-periods"), "doi"
    )
    first_seen = corpus.citations.groupBy("citing_br_id", "cited_br_id").agg(
        F.min(_recorded_time()).alias("since")
    )
    links = first_seen.withColumn("until", lit(_OPEN_END_TIME))
    for endpoint in ENDPOINTS:
        endpoint_periods = resources.toDF(
            *(f"{endpoint}_{column}" for column in resources.columns)
        )
        overlap = {
            "since": greatest("since", f"{endpoint}_since"),
            "until": least("until", f"{endpoint}_until"),
        }
        links = many_to_many_join(
            links, endpoint_periods, f"{endpoint}_br_id", keys_like=corpus.citations
        )
        links = links.withColumns(overlap).filter("since < until")

    links = links.selectExpr(
        *_DOI_PAIR_COLUMNS,
        "since",
        "until",
        "citing_is_sole AND cited_is_sole AS is_sole",
    )
    materialized = materialize(links, "link-periods")
    periods = _merge_periods(materialized.filter("NOT is_sole")).unionByName(
        materialized.filter("is_sole").drop("is_sole")
    )
    return periods.selectExpr(
        *_DOI_PAIR_COLUMNS,
        "timestamp_micros(since) AS valid_from",
        f"timestamp_micros(nullif(until, {_OPEN_END_TIME})) AS valid_to",
    )
