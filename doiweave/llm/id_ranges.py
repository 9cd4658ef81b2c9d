"""Deterministic range partitioning on an integer id, with boundaries that depend only on the data.

Spark's built-in range partitioning picks boundaries from a random sample, so they vary between runs and aren't exposed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from doiweave.operators.ordered_groups import (
    group_sum,
    apply_group_windows,
    running_sum,
)

# Tasks receive one boundary id per range, so this caps the payload at 8 MiB. Larger tables get larger ranges.
MAX_RANGES = 1 << 20

_NULL_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class IdRanges:
    """Consecutive id ranges, each defined by its inclusive upper bound. Nulls sort first."""

    last_ids: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        weight: Column,
        n_ranges: int,
        *,
        split: bool = False,
    ) -> "IdRanges":
        """Compute at most ``n_ranges`` ranges of roughly equal total weight. Weights must be positive.

        With ``split``, a skewed id (including null) whose weight exceeds one range spans several ranges. Without it,
        no range is empty.
        """
        ids = col(id_column).cast("long")
        n_ranges = min(n_ranges, MAX_RANGES)
        ids = coalesce(ids, lit(_NULL_ID)) if split else ids
        by_id = df.filter(ids.isNotNull()).groupBy(ids.alias("id"))
        weights = by_id.agg(F.sum(weight).alias("weight")).withColumn(
            "table_no", lit(0)
        )
        cumulative = apply_group_windows(
            weights,
            ["table_no"],
            ["id"],
            so_far=running_sum("weight"),
            total=group_sum("weight"),
        )
        range_no = expr(f"floor((so_far - weight) / total * {n_ranges})")
        range_numbers, last_ids = map(
            np.sort, cumulative.groupBy(range_no).agg(F.max("id")).toArrow().columns
        )
        return cls(
            np.repeat(last_ids, np.diff(range_numbers, append=n_ranges))
            if split
            else last_ids
        )

    @property
    def count(self) -> int:
        return len(self.last_ids) or 1

    def number(self, ids: Column | str, *, of_next_id: bool = False) -> Column:
        """Return the zero-based range number of each id, or of the next greater id if ``of_next_id`` is set.

        Ids past the last boundary wrap around to the first range.
        """
        last_ids, count = self.last_ids, self.count

        @arrow_udf("INT")
        def range_number(values: pa.Array) -> pa.Array:
            filled_ids = values.cast(pa.int64()).fill_null(_NULL_ID)
            return pa.array(
                np.searchsorted(last_ids, filled_ids, "right" if of_next_id else "left")
                % count,
                pa.int32(),
            )

        return range_number(ids)

    def drawn(self, ids: Column | str, salt: Column | str) -> Column:
        """Return the zero-based range number of each id, using the integer ``salt`` to choose if it spans several.

        The ids must come from the table that the ranges were computed on.
        """
        last_ids = self.last_ids

        @arrow_udf("INT")
        def salted_range_number(values: pa.Array, salts: pa.Array) -> pa.Array:
            filled_ids = values.cast(pa.int64()).fill_null(_NULL_ID)
            start, stop = (
                np.searchsorted(last_ids, filled_ids, side)
                for side in ("left", "right")
            )
            return pa.array(
                start + np.asarray(salts) % np.maximum(stop - start, 1), pa.int32()
            )

        return salted_range_number(ids, salt)
