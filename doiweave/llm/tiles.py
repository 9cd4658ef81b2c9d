"""Compare rows that share a key pairwise, without materializing all pairs or sending a skewed group to one task.

Only pairs with at least one ``active`` row are compared. A group above the weight limit is split into blocks, active
blocks first, and each pair of blocks that includes an active block forms a *tile*. Tiles are distributed across the
cluster, and each required pair belongs to exactly one tile. A small group is a single tile.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from doiweave.llm.arrays import iter_batch_slices, concat_ranges, segment_sums
from doiweave.llm.frames import store
from doiweave.operators.joins import lookup_join

_MAX_PAIRS_IN_MEMORY = 1 << 19


def assign_blocks(rows: DataFrame, row_id: Column, limit: int) -> DataFrame:
    """Add each row's ``block`` and its group's ``n_blocks`` and ``n_active_blocks``, targeting ``limit`` per block.

    The input must have the group's ``group_weight`` and ``active_weight``, which may be null for small groups.
    """
    group_weight = col("group_weight")
    row_hash = F.hash(row_id)
    active_weight = when(group_weight > limit, col("active_weight"))
    n_active, n_inactive = (
        ceil(weight / limit).cast("int")
        for weight in (active_weight, group_weight - active_weight)
    )
    block = when(col("active"), pmod(row_hash, n_active)).otherwise(
        n_active + pmod(row_hash, n_inactive)
    )
    block_columns = {
        "block": coalesce(block, lit(0)),
        "n_blocks": coalesce(n_active + n_inactive, lit(1)),
        "n_active_blocks": coalesce(n_active, lit(1)),
    }
    return rows.withColumns(block_columns).drop("group_weight", "active_weight")


def cut_into_blocks(
    rows: DataFrame, keys: Sequence[str], row_id: Column, weight: Column, limit: int
) -> DataFrame:
    """Compute the group weights, then apply :func:`assign_blocks`."""
    weights = rows.groupBy(*keys).agg(
        F.sum(when(col("active"), weight).otherwise(0)).alias("active_weight"),
        F.sum(weight).alias("group_weight"),
    )
    large_groups = store(weights.filter(col("group_weight") > limit), "large-groups")
    return assign_blocks(lookup_join(rows, large_groups, keys, "left"), row_id, limit)


def assign_single_block(rows: DataFrame) -> DataFrame:
    """Assign each group a single block, for groups already known to be small."""
    return rows.withColumns(
        {"block": lit(0), "n_blocks": lit(1), "n_active_blocks": lit(1)}
    )


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles. Within a tile, each ``left`` row is paired with the ``right`` rows that follow it."""

    rows: pa.RecordBatch
    left_starts: np.ndarray
    left_ends: np.ndarray
    right_starts: np.ndarray
    right_ends: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, bounds: np.ndarray) -> "Tiles":
        starts, ends = bounds[:-1], bounds[1:]
        left_ends = starts + segment_sums(np.asarray(rows["is_left"]), bounds)
        is_diagonal = np.asarray(pc.equal(rows["left_block"], rows["right_block"]))[
            starts
        ]
        return cls(
            rows, starts, left_ends, np.where(is_diagonal, starts, left_ends), ends
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the left and right row indices of each tile that contains at least one pair."""
        for left_start, left_end, right_start, right_end in zip(
            self.left_starts, self.left_ends, self.right_starts, self.right_ends
        ):
            if left_start < left_end and max(right_start, left_start + 1) < right_end:
                yield np.arange(left_start, left_end), np.arange(right_start, right_end)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of the pairs in all tiles, in batches of bounded size."""
        n_left = self.left_ends - self.left_starts
        left = concat_ranges(self.left_starts, n_left)
        first_right = np.maximum(left + 1, np.repeat(self.right_starts, n_left))
        n_pairs = np.repeat(self.right_ends, n_left) - first_right
        for batch_slice in iter_batch_slices(n_pairs, _MAX_PAIRS_IN_MEMORY):
            yield np.repeat(left[batch_slice], n_pairs[batch_slice]), concat_ranges(
                first_right[batch_slice], n_pairs[batch_slice]
            )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Tiles]:
    """Rebatch sorted rows so that no tile spans two batches."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = reduce(
            pc.or_, (pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys)
        )
        bounds = np.concatenate([[0], np.flatnonzero(np.asarray(key_changed)) + 1])
        if bounds[-1]:
            yield Tiles.of(rows[: bounds[-1]], bounds)
        remainder = rows[bounds[-1] :]
    if remainder is not None:
        yield Tiles.of(remainder, np.array([0, len(remainder)]))


def map_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    compare: Callable[[Tiles], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Replicate rows with assigned blocks to their tiles, and apply ``compare`` to batches of complete tiles."""
    tile_keys = [*keys, "left_block", "right_block"]
    partner_blocks = explode(
        expr("sequence(0, IF(block < n_active_blocks, n_blocks, n_active_blocks) - 1)")
    )
    tile_columns = {
        "left_block": least("block", "partner"),
        "right_block": greatest("block", "partner"),
        "is_left": expr("active AND block <= partner"),
    }
    replicated = (
        rows.filter("n_active_blocks > 0")
        .withColumn("partner", partner_blocks)
        .withColumns(tile_columns)
    )
    partitioned = replicated.drop(
        "block", "n_blocks", "n_active_blocks", "partner", "active"
    ).repartition(*tile_keys)
    return map_partitioned_tiles(partitioned, keys, compare, schema)


def map_partitioned_tiles(
    partitioned: DataFrame,
    keys: Sequence[str],
    compare: Callable[[Tiles], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to rows already partitioned by tile, with ``left_block``, ``right_block`` and ``is_left``."""
    tile_keys = [*keys, "left_block", "right_block"]
    sorted_rows = partitioned.sortWithinPartitions(*tile_keys, desc("is_left"))
    return sorted_rows.mapInArrow(
        lambda batches: map(compare, _rebatch_by_tile(batches, tile_keys)), schema
    )
