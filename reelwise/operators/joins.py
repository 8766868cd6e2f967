"""Skew-resistant joins and aggregations by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from reelwise.functions.core import to_columns, is_in
from reelwise.session import task_count

# Maximum number of a user's entries to aggregate in a single task.
MAX_LOCAL_LOAD = 100_000
# Several small hash tables are faster than one that exceeds the CPU cache.
_SMALL_TASKS_PER_CORE = 4
# Limits on the number of distinct values pushed down as a scan filter, and on their size when broadcast.
_MAX_PUSHDOWN_VALUES = 1000
_MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may have hot keys to a lookup table with few rows per key.

    Supports inner, left, semi and anti joins. The result matches a plain equi-join, with two guarantees about the plan:

    * Adaptive query execution (AQE) can split skewed partitions. It normally cannot when a join shares its shuffle
      with an upstream or downstream aggregation, such as when rows are joined to their own totals. This join compares
      a value derived from the first join key, so it always gets its own shuffles.
    * Only the lookup table can be broadcast, if Spark finds it small enough. In an inner join, overestimating its size
      would cause ``df`` to be broadcast instead, so that case is planned as a left join followed by a filter.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    (key, alias), *other_keys = aliases.items()
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    derived_condition = (
        f"~{key} = ~{alias}"
        if is_integral
        else f"{key} <=> {alias} AND {alias} IS NOT NULL"
    )
    condition = F.expr(
        " AND ".join(
            [derived_condition, *(f"{left} = {right}" for left, right in other_keys)]
        )
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases),
        condition,
        "left" if how == "inner" else how,
    )
    if how == "inner":
        # Catalyst would rewrite the left join as an inner join if the filter referenced only the lookup key.
        joined_df = joined_df.filter(f"{key} IS NOT NULL AND {key} <=> {alias}")
    return joined_df.drop(*aliases.values())


def build_pushdown_filter(keys_df: DataFrame, column: str) -> str | None:
    """Return a SQL predicate matching the distinct values of ``column``, or None if there are too many.

    The predicate lets a scan of sorted files skip most pages.
    """
    values = keys_df.select(column).dropna().distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    return (
        is_in(column, sorted(row[0] for row in values))
        if len(values) <= _MAX_PUSHDOWN_VALUES
        else None
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose ``column`` value appears in ``keys_df``. Shuffles ``df`` only if the key set is large."""
    if condition := build_pushdown_filter(keys_df, column):
        return df.filter(condition)
    distinct_keys = keys_df.select(column).distinct()
    (size_bytes,) = distinct_keys.selectExpr(
        f"sum(octet_length(string({column})) + 32)"
    ).first()
    return join_skewed(
        df,
        (
            F.broadcast(distinct_keys)
            if size_bytes <= _MAX_BROADCAST_BYTES
            else distinct_keys
        ),
        column,
        "left_semi",
    )


def join_sliced(
    probe_df: DataFrame,
    lists_df: DataFrame,
    on: Sequence[str],
    item_col: str,
    slice_size: int,
) -> DataFrame:
    """Join each probe row to all rows of a potentially long list, salting the join to spread its output over tasks.

    Both sides must have a ``list_size`` column. Long lists are sliced by a hash of ``item_col``, and the probe rows are
    replicated to every slice. AQE cannot handle this skew, because it measures partitions by input size, not output.
    """
    num_slices_expr = f"ceil(list_size / {slice_size})"
    join_keys = [*on, "_slice"]
    num_partitions = task_count(probe_df.sparkSession)
    replicated_df = probe_df.selectExpr(
        "*", f"explode(sequence(0L, {num_slices_expr} - 1)) AS _slice"
    ).repartition(num_partitions, *join_keys)
    salted_df = lists_df.selectExpr(
        "*", f"pmod(xxhash64({item_col}), {num_slices_expr}) AS _slice"
    ).drop("list_size")
    return replicated_df.join(
        salted_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    ).drop("_slice")


def sum_user_lists(df: DataFrame, item_col: str, *agg_exprs: str) -> DataFrame:
    """Aggregate the structs in each row's ``entries`` array by ``user_id`` and ``item_col``.

    ``load`` must be an upper bound on the number of entries across a user's rows. Most users are aggregated in a single
    task, so only their arrays are shuffled. Entries of users with a high load are exploded before the shuffle, which
    distributes them by item. If ``item_col`` is an array, each element counts as a separate entry.
    """

    def explode_entries(subset_df: DataFrame) -> DataFrame:
        subset_df = subset_df.selectExpr("*", "inline(entries)")
        return (
            subset_df.withColumn(item_col, F.explode(item_col))
            if isinstance(subset_df.schema[item_col].dataType, ArrayType)
            else subset_df
        )

    is_light = f"load <= {MAX_LOCAL_LOAD}"
    light_df = df.filter(is_light).repartition(
        task_count(df.sparkSession, _SMALL_TASKS_PER_CORE), "user_id"
    )
    light_df, heavy_df = (
        explode_entries(subset_df)
        .groupBy("user_id", item_col)
        .agg(*to_columns(*agg_exprs))
        for subset_df in (light_df, df.filter(f"NOT {is_light}"))
    )
    return light_df.union(heavy_df)


def get_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str, *agg_exprs: str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key, plus any additional aggregates.

    Rows are partially aggregated before the shuffle.
    """
    value_cols = ", ".join(column for column in df.columns if column not in key_cols)
    latest_df = df.groupBy(*key_cols).agg(
        F.expr(f"max_by(struct({value_cols}), {order_by}) AS _latest"),
        *to_columns(*agg_exprs),
    )
    return latest_df.select(
        *key_cols, "_latest.*", *latest_df.columns[len(key_cols) + 1 :]
    )


def with_global_aggregate(
    df: DataFrame, output_col: str, agg_expr: str, source_df: DataFrame | None = None
) -> DataFrame:
    """Add a column with a global aggregate of ``source_df`` (``df`` by default), computed as a scalar subquery."""
    return df.withColumn(
        output_col,
        (df if source_df is None else source_df).selectExpr(agg_expr).scalar(),
    )
