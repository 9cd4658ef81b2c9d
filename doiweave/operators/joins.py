"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) only splits a skewed partition when both sides come directly from a shuffle. That
excludes a lookup table that was just aggregated by its key, and streaming queries and graph iterations run without AQE.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from doiweave.session import get_shuffle_partitions

# Sampling only affects how rows are distributed across tasks, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_KEYS = 10_000
_SPLITS_PER_PARTITION = 4

# The Bloom filter is broadcast, so its size is capped. A saturated filter only passes more false positives to the join.
_KEYS_PER_FILTER_WORD = 6
_MAX_FILTER_WORDS = 1 << 21
_FILTER_BITS_PER_KEY = 4

# Sampled key counts, cached for the lifetime of each DataFrame.
_key_sample_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], dict[int | None, int]]
] = WeakKeyDictionary()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the on-disk size for a stored table, a large overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def sample_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[dict[int | None, int]]:
    """Return sampled counts of the most frequent key hashes for each set of key columns.

    The sample size is stored under ``None``. All sets are sampled in one pass and cached per DataFrame. Tables small
    enough to broadcast are not sampled.
    """
    if fits_broadcast(df):
        return [{} for _ in key_sets]
    cached_counts = _key_sample_cache.setdefault(df, {})
    if uncached := [
        tuple(keys) for keys in key_sets if tuple(keys) not in cached_counts
    ]:
        hashes = posexplode(array(*(xxhash64(*keys) for keys in uncached))).alias(
            "set_no", "key"
        )
        counts = (
            df.sample(_SAMPLE_FRACTION, seed=0)
            .select(hashes)
            .rollup("set_no", "key")
            .count()
        )
        frequent = counts.filter(col("count") >= _MIN_SAMPLED_ROWS)
        top_counts = frequent.orderBy(desc("count")).take(
            1 + len(uncached) * (1 + _MAX_HOT_KEYS)
        )
        for set_no, keys in enumerate(uncached):
            cached_counts[keys] = {
                key: count
                for row_set_no, key, count in top_counts
                if row_set_no == set_no
            }
    return [dict(cached_counts[tuple(keys)]) for keys in key_sets]


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a task. ``pieces`` maps each key's hash to its number of salt buckets."""

    keys: tuple[str, ...]
    pieces: dict[int, int]
    salt_column: str = "salt"

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        salt_column: str = "salt",
        partitions: int | None = None,
    ) -> "HotKeys":
        """Find the keys that fill at least half of an average shuffle partition. A small table has none."""
        (counts,) = sample_keys(df, keys)
        rows_per_partition = counts.pop(None, 0) / (
            partitions or get_shuffle_partitions(df.sparkSession)
        )
        buckets_per_key = {
            key: 2
            ** math.ceil(math.log2(_SPLITS_PER_PARTITION * count / rows_per_partition))
            for key, count in counts.items()
            if count >= rows_per_partition / 2
        }
        return cls(tuple(keys), buckets_per_key, salt_column)

    @property
    def salts(self) -> list[str]:
        """The salt columns to add to the join keys."""
        return [self.salt_column] if self.pieces else []

    @cached_property
    def _n_pieces(self) -> Column:
        """The salt bucket count per row. Counts are powers of two, so a few set lookups cover all hot keys."""
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in self.keys)})"
        cases = (
            f"WHEN {key_hash} IN ({', '.join(map(str, hashes))}) THEN {n_buckets}"
            for n_buckets, hashes in groupby(
                sorted(self.pieces, key=self.pieces.get), self.pieces.get
            )
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")

    @property
    def is_hot(self) -> Column:
        return self._n_pieces > 1

    def scatter(self, df: DataFrame, salt_source: Column | None = None) -> DataFrame:
        """Assign each row of a hot key to a salt bucket based on the integer column ``salt_source``.

        The default hashes the row's values and input partition ID, so it also spreads duplicate rows. It does
        not depend on row order, so a retried task assigns every row the same salt.
        """
        if not self.pieces:
            return df
        salt_source = (
            xxhash64(spark_partition_id(), *df.columns)
            if salt_source is None
            else salt_source
        )
        n_buckets = self._n_pieces
        return df.withColumn(
            self.salt_column,
            when(n_buckets > 1, pmod(salt_source, n_buckets).cast("int")).otherwise(0),
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key across all of its salt buckets."""
        if not self.pieces:
            return df
        return df.withColumn(
            self.salt_column, explode(sequence(lit(0), self._n_pieces - 1))
        )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup_df`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table is broadcast if it is within the
    broadcast threshold. Otherwise hot keys are detected by sampling ``df`` and are salted. Pass ``keys_like`` to
    sample another DataFrame that has a similar key distribution and is cheaper to scan.
    """
    keys = _as_list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    hot_keys = HotKeys.of(df if keys_like is None else keys_like, keys)
    return (
        hot_keys.scatter(df)
        .join(hot_keys.replicate(lookup_df), keys + hot_keys.salts, how)
        .drop(*hot_keys.salts)
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    Only the first result needs to be joined to the keys. The Bloom filter is skipped if the keys can be broadcast.
    """
    if fits_broadcast(keys_df):
        return df, df.limit(0)
    n_words = min(keys_df.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys_df.columns)})"
    word_index = expr(
        f"pmod(shiftright({key_hash}, {6 * _FILTER_BITS_PER_KEY}), {n_words})"
    )
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_FILTER_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bits))
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("filter_word"), "left")
    may_match = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Inner join with hot keys salted on both sides. If given, ``keys_like`` is sampled instead of ``left``."""
    keys = _as_list(on)
    hot_left = HotKeys.of(left if keys_like is None else keys_like, keys, "left_salt")
    hot_right = HotKeys.of(right, keys, "right_salt")
    salts = hot_left.salts + hot_right.salts
    left = hot_right.replicate(hot_left.scatter(left))
    right = hot_left.replicate(hot_right.scatter(right))
    return left.join(right, keys + salts).drop(*salts)


def add_key_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-``key`` aggregates to each row, shuffling the rows only once.

    Regular keys use a window. Hot keys, whose number is bounded, are aggregated separately and broadcast.
    """
    hot_keys = HotKeys.of(df, [key])
    window = Window.partitionBy(key, *hot_keys.salts)
    if not hot_keys.pieces:
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
    hot_key_aggs = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).alias("of_hot_key")
    joined = hot_keys.scatter(df).join(
        broadcast(df.filter(hot_keys.is_hot).groupBy(key).agg(hot_key_aggs)),
        key,
        "left",
    )
    agg_cols = {
        name: coalesce(f"of_hot_key.{name}", aggregate.over(window))
        for name, aggregate in aggregates.items()
    }
    return joined.withColumns(agg_cols).select(*df.columns, *aggregates)
