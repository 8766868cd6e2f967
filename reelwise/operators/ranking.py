"""Skew-resistant ranking and row numbering that avoid sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns
from reelwise.operators.joins import join_skewed
from reelwise.session import task_count
from reelwise.sources.scratch import materialize, materialize_measured

# monotonically_increasing_id stores the partition ID above the lower 33 bits.
_PARTITION_SHIFT = 33
_RANKS_PER_SLICE = 10_000
# Maximum number of rows per key to sort in a single task.
MAX_LOCAL_LIST = 100_000


def top_k(
    rows: DataFrame, group: Sequence[str], order_by: str, k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the ``rank`` column.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task keeps only its local top ``k``
    rows per group before the shuffle, so group size does not matter.
    """
    ranked_df = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(group)} ORDER BY {order_by}) AS {rank}",
    )
    return ranked_df.filter(f"{rank} <= {k}")


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    row_number_col: str,
    group: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Assign row numbers from 1, per group or globally, in ascending order of the ``order_by`` expressions.

    Rows are range-partitioned and counted per partition, so a large group is numbered by many tasks. The ordering must
    have no ties for task retries to be deterministic. ``size`` names an optional output column for the group size.
    """
    sort_keys = to_columns(*group, *order_by)
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.selectExpr(
        "*", f"shiftright(_place, {_PARTITION_SHIFT}) AS _range"
    )
    partition_stats = indexed_df.groupBy(*group, "_range").agg(
        *to_columns("min(_place) AS _first", "count(*) AS _rows")
    )
    # These windows process only one row for each partition that a group spans.
    partition_clause = f"PARTITION BY {', '.join(group)}" if group else ""
    offset_expr = f"sum(_rows) OVER ({partition_clause} ORDER BY _range) - _rows - _first AS _offset"
    offsets = materialize(
        partition_stats.selectExpr(
            *group,
            "_range",
            offset_expr,
            f"sum(_rows) OVER ({partition_clause}) AS _size",
        )
    )
    output_exprs = [
        f"_place + _offset + 1 AS {row_number_col}",
        *([f"_size AS {size}"] if size else []),
    ]
    return join_skewed(indexed_df, offsets, [*group, "_range"]).selectExpr(
        *rows.columns, *output_exprs
    )


def collect_sorted_chunks(
    rows: DataFrame, key_col: str, order_by: Sequence[str], chunk_size: int
) -> DataFrame:
    """Collect each key's rows into a sorted list, split into (key, chunk_no, list_size, entries) rows of bounded size.

    Most lists are sorted in one task after a single shuffle, while very long ones are numbered across many tasks. The
    input is scanned several times, so it should be materialized. Rows with a null key are dropped.
    """
    rows = rows.filter(f"{key_col} IS NOT NULL")
    hot_keys = (
        rows.groupBy(key_col)
        .count()
        .filter(f"count > {MAX_LOCAL_LIST}")
        .select(key_col)
    )
    hot_keys, metrics = materialize_measured(hot_keys, owners=F.count("*"))
    if not metrics["owners"]:
        return _collect_chunks_single_task(rows, key_col, order_by, chunk_size)
    regular_df, hot_df = (
        join_skewed(rows, hot_keys, key_col, how) for how in ("left_anti", "left_semi")
    )
    return _collect_chunks_single_task(regular_df, key_col, order_by, chunk_size).union(
        _collect_chunks_distributed(hot_df, key_col, order_by, chunk_size)
    )


def _collect_chunks_single_task(
    rows: DataFrame, key_col: str, order_by: Sequence[str], chunk_size: int
) -> DataFrame:
    sort_keys = ", ".join(
        f"{sort_expr} AS _key_{i}" for i, sort_expr in enumerate(order_by)
    )
    entry_cols = ", ".join(column for column in rows.columns if column != key_col)
    sorted_list_expr = f"sort_array(collect_list(struct({sort_keys}, struct({entry_cols}) AS entry))).entry AS whole"
    slice_lambda = (
        f"start -> slice(whole, start, least({chunk_size}, size(whole) - start + 1))"
    )
    chunks_expr = f"posexplode(transform(sequence(1, size(whole), {chunk_size}), {slice_lambda})) AS (chunk_no, entries)"
    lists_df = rows.repartition(key_col).groupBy(key_col).agg(F.expr(sorted_list_expr))
    return lists_df.selectExpr(
        key_col, "bigint(size(whole)) AS list_size", chunks_expr
    ).selectExpr(key_col, "bigint(chunk_no) AS chunk_no", "list_size", "entries")


def _collect_chunks_distributed(
    rows: DataFrame, key_col: str, order_by: Sequence[str], chunk_size: int
) -> DataFrame:
    numbered_df = number_rows(rows, order_by, "_number", [key_col], "list_size")
    chunks = numbered_df.groupBy(
        key_col, F.expr(f"(_number - 1) DIV {chunk_size} AS chunk_no"), "list_size"
    )
    entry_cols = ", ".join(column for column in rows.columns if column != key_col)
    return chunks.agg(
        F.expr(
            f"sort_array(collect_list(struct(_number, struct({entry_cols}) AS entry))).entry AS entries"
        )
    )


def explode_rank_positions(users: DataFrame) -> DataFrame:
    """Explode each user into one row per ``place`` from 1 to ``depth``, spreading large depths over many tasks."""
    slices_df = users.selectExpr(
        "*", f"explode(sequence(1L, depth, {_RANKS_PER_SLICE}L)) AS _start"
    )
    positions_expr = f"explode(sequence(_start, least(_start + {_RANKS_PER_SLICE - 1}, depth))) AS place"
    repartitioned_df = slices_df.repartition(
        task_count(users.sparkSession), "user_id", "_start"
    )
    return repartitioned_df.selectExpr("*", positions_expr).drop("_start", "depth")


def top_k_unseen(
    users: DataFrame,
    ranking: DataFrame,
    seen_items: DataFrame,
    item_col: str,
    k: int,
    rank: str,
) -> DataFrame:
    """Return each user's top ``k`` items from a global ranking, excluding the user's ``seen_items``.

    ``ranking`` numbers the items from 1 in ``place``. A user who has seen n items is joined only to the first n + k
    positions, so the cost scales with the number of seen items rather than with users times items.
    """
    user_depths = users.join(seen_items.groupBy("user_id").count(), "user_id", "left")
    user_depths = user_depths.selectExpr(
        "user_id", f"coalesce(count, 0) + {k} AS depth"
    )
    unseen_items = join_skewed(
        explode_rank_positions(user_depths), ranking, "place"
    ).join(seen_items, ["user_id", item_col], "left_anti")
    return top_k(unseen_items, ["user_id"], "place", k, rank).drop("place")
