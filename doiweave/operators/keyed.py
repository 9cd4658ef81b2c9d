"""Per-key aggregations over key-value logs. DataFrames are unordered, so an ordering column always defines "last"."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, max_by, sort_array, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by ``order_cols``. Rows are partially aggregated before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    last_rows = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("last")
    )
    return last_rows.select(*keys, "last.*")


def last_value_per_key(
    df: DataFrame, key: str, value_col: str, order_col: str
) -> DataFrame:
    """Return each key's last value, the ``order_col`` of that row, and the key's row count as ``n_lines``."""
    return df.groupBy(key).agg(
        max_by(value_col, order_col).alias(value_col),
        F.max(order_col).alias(order_col),
        count("*").alias("n_lines"),
    )


def group_values_per_key(
    df: DataFrame, key: str, value_col: str, order_col: str
) -> DataFrame:
    """Collect each key's ``values`` in order, keeping duplicates, along with their count ``n_values``.

    Each key's values form a single array, which must fit in a task's memory. If a key may have millions of rows, use
    :func:`doiweave.operators.ordered_groups.paginate_values`, which returns the same lists in pages of bounded size.
    """
    sorted_entries = sort_array(collect_list(struct(order_col, value_col)))
    return df.groupBy(key).agg(
        sorted_entries[value_col].alias("values"), count("*").alias("n_values")
    )
