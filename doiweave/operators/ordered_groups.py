"""Skew-resistant window functions over ordered groups of any size.

A regular window sends each group to a single task. Here the rows are first range-partitioned evenly, so a large
group spans many partitions. Windows run within each partition, and per-partition aggregates combine the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from doiweave.scratch import materialize

_SLICE_COLUMN = "slice_no"
_POSITION_BITS = 33
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class GroupFunction:
    """A window function evaluated in three stages.

    ``summary`` aggregates a group's rows within one partition, given their sort key. ``carried`` derives from those
    aggregates the carry-over that a partition needs from the others. ``value`` combines the carry-over (null for a
    group contained in a single partition) with a window over the partition.
    """

    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    value: Callable[[Column, WindowSpec], Column]


def group_row_number() -> GroupFunction:
    """Compute the 1-based row number within each group."""
    return GroupFunction(
        lambda order: count("*"),
        lambda counts, window: F.sum(counts).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda offset, window: row_number().over(window) + coalesce(offset, lit(0)),
    )


def group_sum(expression: str) -> GroupFunction:
    """Sum a non-null SQL expression over each row's entire group."""
    total = F.sum(expr(expression))
    return GroupFunction(
        lambda order: total,
        lambda sums, window: F.sum(sums).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        - sums,
        lambda carry, window: total.over(window.rowsBetween(*_UNBOUNDED_FRAME))
        + coalesce(carry, lit(0)),
    )


def group_count(condition: str = "true") -> GroupFunction:
    """Count the rows in each row's group that satisfy the SQL ``condition``."""
    return group_sum(f"IF({condition}, 1, 0)")


def running_max(column: str) -> GroupFunction:
    """Compute the running maximum of a column within each group, including the current row."""
    return GroupFunction(
        lambda order: F.max(column),
        lambda maxima, window: F.max(maxima).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry, window: greatest(
            F.max(column).over(window.rowsBetween(*_RUNNING_FRAME)), carry
        ),
    )


def running_sum(column: str) -> GroupFunction:
    """Compute the running sum of a non-null column within each group, including the current row."""
    return GroupFunction(
        lambda order: F.sum(column),
        lambda sums, window: F.sum(sums).over(window.rowsBetween(*_PRECEDING_FRAME)),
        lambda carry, window: F.sum(column).over(window.rowsBetween(*_RUNNING_FRAME))
        + coalesce(carry, lit(0)),
    )


def previous_value(column: str) -> GroupFunction:
    """Lag a non-null column by one row. The result is null on the first row of each group."""
    return GroupFunction(
        lambda order: max_by(column, order),
        lambda last_values, window: lag(last_values).over(window),
        lambda carry, window: coalesce(lag(column).over(window), carry),
    )


def next_value(column: str) -> GroupFunction:
    """Lead a non-null column by one row. The result is null on the last row of each group."""
    return GroupFunction(
        lambda order: min_by(column, order),
        lambda first_values, window: lead(first_values).over(window),
        lambda carry, window: coalesce(lead(column).over(window), carry),
    )


def apply_group_windows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **functions: GroupFunction
) -> DataFrame:
    """Add one column per function, evaluated over rows grouped by ``keys`` and sorted by ``order``.

    The ``keys`` and ``order`` columns must be non-null and together identify each row uniquely.
    """
    # Range boundaries are sampled, so materialize the result to give every later read the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        ),
        "slices",
    )
    local_keys = [*keys, _SLICE_COLUMN]
    cross_partition_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    local_window = Window.partitionBy(*local_keys).orderBy(*order)

    # Only a partition's first and last groups can span partitions, so both broadcasts hold two rows per partition.
    boundary_keys = partitioned.groupBy(_SLICE_COLUMN).agg(
        array(F.min(struct(*keys)), F.max(struct(*keys))).alias("groups")
    )
    boundary_rows = partitioned.join(
        broadcast(boundary_keys.select(_SLICE_COLUMN, inline("groups"))),
        local_keys,
        "left_semi",
    )
    partial_aggregates = boundary_rows.groupBy(*local_keys).agg(
        *(
            function.summary(struct(*order)).alias(name)
            for name, function in functions.items()
        )
    )
    carry_values = partial_aggregates.withColumns(
        {
            name: function.carried(col(name), cross_partition_window)
            for name, function in functions.items()
        }
    )
    return partitioned.join(broadcast(carry_values), local_keys, "left").select(
        *df.columns,
        *(
            function.value(col(name), local_window).alias(name)
            for name, function in functions.items()
        ),
    )


def detect_value_changes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first row of each group and every row whose ``value_col`` differs from ``previous_<value_col>``."""
    previous_col = f"previous_{value_col}"
    with_previous = apply_group_windows(
        df, keys, order, **{previous_col: previous_value(value_col)}
    )
    return with_previous.filter(~col(value_col).eqNullSafe(col(previous_col)))


def paginate_values(
    df: DataFrame, key_col: str, value_col: str, order: str, page_size: int
) -> DataFrame:
    """Paginate each key's ordered values, returning a 1-based ``page_no``, ``values`` and the total ``n_values``."""
    projected = df.select(*dict.fromkeys([key_col, order, value_col]))
    numbered = apply_group_windows(
        projected,
        [key_col],
        [order],
        position=group_row_number(),
        n_values=group_count(),
    )
    page_no = expr(f"CAST((position - 1) DIV {page_size} + 1 AS INT)").alias("page_no")
    sorted_items = sort_array(collect_list(struct("position", value_col)))
    return numbered.groupBy(key_col, page_no).agg(
        sorted_items[value_col].alias("values"), F.max("n_values").alias("n_values")
    )


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers by a unique ``order``, starting at ``first``. The result is materialized.

    After a distributed sort, each partition numbers its own rows. Only partition sizes are collected, for the offsets.
    """
    # A generated id is the partition id, shifted left, plus the row's position within the partition.
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id()),
        "sorted",
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=first,
    )
    offset = expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    return sorted_df.withColumn(
        output_col, offset + col(output_col) % (1 << _POSITION_BITS)
    )
