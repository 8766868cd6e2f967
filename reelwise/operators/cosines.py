"""Cosine similarity between members over their common contexts, avoiding the quadratic cost of hot contexts.

This uses prefix filtering: two members with m common contexts still match if each skips its m - 1 largest ones. Hot
contexts are therefore not expanded into pairs. Each member's values in them are stored separately and added to the
pairs found through other contexts. An account that has rated half the catalogue, or a movie that everybody has rated,
then costs only as much as its own ratings.

``cells`` are as in ``reelwise.operators.pairs``. They are read several times, so they should be materialized.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns, is_in, fast_round
from reelwise.operators.joins import join_skewed
from reelwise.operators.pairs import (
    HOT_CONTEXT_SIZE,
    ORDERED_PAIR_EXPRS,
    PRODUCT_EXPRS,
    Tiling,
    compute_pair_sums,
    plan_tiling,
)
from reelwise.operators.partners import PairSums, exceeds_tiling_limit, map_pair_sums
from reelwise.operators.ranking import number_rows
from reelwise.sources.scratch import materialize, materialize_measured

SIMILARITY_DECIMALS = 10

# Limit on how many of the largest contexts can be skipped; each adds a column while the pair sums are completed.
_MAX_SKIPPED_HOT_CONTEXTS = 16
_EDGE_SCHEMA = {
    "member": "bigint",
    "other": "bigint",
    "common": "bigint",
    "similarity": "double",
}
_HOT_EDGE_SCHEMA = _EDGE_SCHEMA | {
    "crowd_common": "bigint",
    "crowd_similarity": "double",
    "partners": "bigint",
}


def _cosine_expr(prefix: str = "") -> str:
    quotient = f"try_divide({prefix}dot, sqrt({prefix}left_norm * {prefix}right_norm))"
    return f"{fast_round(quotient, SIMILARITY_DECIMALS)} AS {prefix}similarity"


def compute_cosine_pairs(
    cells: DataFrame, min_common: int = 1, crowd_size: int = HOT_CONTEXT_SIZE
) -> DataFrame:
    """Return (first, second, common, similarity) for member pairs with at least ``min_common`` common contexts.

    Pairs have first < second. The cosine is computed over the common contexts only, and is null if either norm is 0.
    """
    tiling = plan_tiling(cells, crowd_size)
    skip_count = max(min_common - 1, 0)
    if min_common > 0 and exceeds_tiling_limit(tiling):
        edges = _compute_edges(
            cells,
            tiling,
            min_common,
            skip_count,
            lambda edge: edge["is_first_way"],
            _EDGE_SCHEMA,
        )
        edges = edges.toDF("left_member", "right_member", "common", "similarity")
        return edges.selectExpr(*ORDERED_PAIR_EXPRS, "common", "similarity")
    sums, _ = _compute_complete_sums(cells, tiling, min_common, skip_count, crowd_size)
    return sums.selectExpr(*ORDERED_PAIR_EXPRS, "common", _cosine_expr())


def compute_non_hot_pairs(
    cells: DataFrame, crowd_size: int = HOT_CONTEXT_SIZE, tiling: Tiling | None = None
) -> tuple[DataFrame, list[int]]:
    """Return ``compute_cosine_pairs`` excluding pairs that share only hot contexts, and the list of those contexts.

    Callers handle the excluded pairs through ``group_hot_context_members``. To let them avoid double counting, each
    returned pair also has ``crowd_common`` and ``crowd_similarity``, computed over the hot contexts alone.
    """
    sums, hot_contexts = _compute_complete_sums(
        cells,
        tiling or plan_tiling(cells, crowd_size),
        1,
        _MAX_SKIPPED_HOT_CONTEXTS,
        crowd_size,
    )
    return (
        sums.selectExpr(
            *ORDERED_PAIR_EXPRS,
            "common",
            _cosine_expr(),
            "crowd_common",
            _cosine_expr("crowd_"),
        ),
        hot_contexts,
    )


def compute_non_hot_edges(
    cells: DataFrame,
    prune_fn: Callable[[PairSums], np.ndarray],
    crowd_size: int = HOT_CONTEXT_SIZE,
) -> tuple[DataFrame, list[int]]:
    """Return ``compute_non_hot_pairs`` as (member, other) edges in both directions, pruned by the caller.

    For large inputs only, ``prune_fn`` receives columnar batches, sorted by member and other, with NaN for null. It
    returns the number of ``partners`` each row represents. Rows with a count of 0 are dropped within their task.
    """
    tiling = plan_tiling(cells, crowd_size)
    if exceeds_tiling_limit(tiling):
        return (
            _compute_edges(
                cells, tiling, 1, _MAX_SKIPPED_HOT_CONTEXTS, prune_fn, _HOT_EDGE_SCHEMA
            ),
            tiling.crowds[:_MAX_SKIPPED_HOT_CONTEXTS],
        )
    pairs, hot_contexts = compute_non_hot_pairs(cells, crowd_size, tiling)
    endpoints_expr = "stack(2, first, second, second, first) AS (member, other)"
    return (
        pairs.selectExpr(endpoints_expr, *pairs.columns[2:], "1L AS partners"),
        hot_contexts,
    )


def group_hot_context_members(
    cells: DataFrame, hot_contexts: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Group members whose values in the hot contexts are proportional, and so have the same cosines over them.

    Returns (member, group_id) for every member of a hot context, and the cells of each group with its ``group_size``.
    A group's id is its smallest member id. Ratings have low cardinality, so the group count levels off as members grow.
    """
    hot_cells_by_member = cells.where(is_in("context", hot_contexts)).groupBy("member")
    profiles = hot_cells_by_member.agg(
        *to_columns(
            "sort_array(collect_list(struct(context, value))) AS own",
            "max(abs(value)) AS top",
        )
    )
    normalized_expr = "transform(own, cell -> struct(cell.context, nvl(try_divide(cell.value, top), 0D) AS value)) AS profile"
    profiles = materialize(profiles.selectExpr("member", normalized_expr))
    groups = materialize(
        profiles.groupBy("profile").agg(
            *to_columns("min(member) AS group_id", "count(*) AS group_size")
        )
    )
    members = join_skewed(profiles, groups, "profile").select("member", "group_id")
    return members, groups.selectExpr(
        "group_id AS member", "group_size", "inline(profile)"
    )


def compute_group_cosines(group_cells: DataFrame) -> DataFrame:
    """Return (group_id, other_id, common, similarity) for groups sharing a hot context: both directions and self-pairs."""
    endpoints_expr = "stack(2, first, second, second, first) AS (group_id, other_id)"
    pairs = compute_cosine_pairs(group_cells).selectExpr(
        endpoints_expr, "common", "nvl(similarity, 0D) AS similarity"
    )
    self_pairs = group_cells.groupBy("member").agg(
        *to_columns("count(*) AS common", "double(any(value != 0)) AS similarity")
    )
    return pairs.union(self_pairs.select("member", "member", "common", "similarity"))


def _compute_edges(
    cells: DataFrame,
    tiling: Tiling,
    min_common: int,
    skip_count: int,
    prune_fn: Callable,
    columns: dict[str, str],
) -> DataFrame:
    """Compute cosines for the same pairs as ``_compute_complete_sums``, per member, pruning them within each task."""
    hot_contexts, profile_cols = (
        tiling.crowds[:_MAX_SKIPPED_HOT_CONTEXTS] if skip_count else []
    ), []
    if hot_contexts:
        cells, profiles = _split_off_hot_profiles(cells, hot_contexts, skip_count)
        profile_cols = profiles.columns[1:]
    focus_cols = ["mark"] if "in_focus" in cells.columns else []
    cells = cells.selectExpr(
        "*", *(f"if(in_focus, 1, NULL) AS {focus_col}" for focus_col in focus_cols)
    )

    def build_edge_batch(sums: PairSums) -> pa.RecordBatch:
        hot_sums = np.zeros((1 + len(PRODUCT_EXPRS), len(sums["common"])))
        for profile_col in profile_cols:
            x = sums[f"left_{profile_col}"]
            y = sums[f"right_{profile_col}"]
            shared_indices = np.flatnonzero(~np.isnan(x + y))
            x, y = x[shared_indices], y[shared_indices]
            hot_sums[:, shared_indices] += np.stack(
                [np.ones_like(x), x * y, x * x, y * y]
            )
        total_sums = [
            sums[name] + hot_sum
            for name, hot_sum in zip(("common", *PRODUCT_EXPRS), hot_sums)
        ]
        edges = {"member": sums["left_member"], "other": sums["right_member"]}
        edges["is_first_way"] = edges["member"] < edges["other"]
        if focus_cols:
            # A pair whose other member is not ``in_focus`` appears in this direction only.
            edges["is_first_way"] |= np.isnan(sums["right_mark"])
        for prefix, (common, dot, left_norm, right_norm) in (
            ("", total_sums),
            ("crowd_", hot_sums),
        ):
            norms = np.sqrt(left_norm * right_norm)
            scale = 10.0**SIMILARITY_DECIMALS
            cosine = np.divide(
                dot, norms, out=np.full_like(dot, np.nan), where=norms > 0
            )
            edges[f"{prefix}common"] = common.astype(np.int64)
            edges[f"{prefix}similarity"] = np.rint(cosine * scale) / scale + 0.0
        edges["partners"] = prune_fn(edges).astype(np.int64)
        selected_indices = np.flatnonzero(
            (edges["partners"] > 0) & (edges["common"] >= min_common)
        )
        return pa.record_batch(
            {
                name: pa.array(edges[name][selected_indices], from_pandas=True)
                for name in columns
            }
        )

    return map_pair_sums(
        cells,
        tiling,
        build_edge_batch,
        ", ".join(map(" ".join, columns.items())),
        *profile_cols,
        *focus_cols,
    )


def _compute_complete_sums(
    cells: DataFrame, tiling: Tiling, min_common: int, skip_count: int, crowd_size: int
) -> tuple[DataFrame, list[int]]:
    """Return full sums for the pairs found when each member skips ``skip_count`` hot contexts, and the hot contexts."""
    hot_contexts = tiling.crowds[:_MAX_SKIPPED_HOT_CONTEXTS] if skip_count else []
    if not hot_contexts:
        pairs = compute_pair_sums(cells, tiling).where(f"common >= {min_common}")
        return (
            pairs.selectExpr(
                "*", *(f"0 AS crowd_{name}" for name in ("common", *PRODUCT_EXPRS))
            ),
            hot_contexts,
        )
    join_cells, profiles = _split_off_hot_profiles(cells, hot_contexts, skip_count)
    pairs = compute_pair_sums(join_cells, plan_tiling(join_cells, crowd_size), "mask")
    pairs = pairs.selectExpr("*", "bit_count(left_mask & right_mask) AS crowd_common")
    pairs = pairs.withColumn("common", F.expr("common + crowd_common"))
    return (
        _add_profile_products(pairs.where(f"common >= {min_common}"), profiles),
        hot_contexts,
    )


def _split_off_hot_profiles(
    cells: DataFrame, hot_contexts: list[int], skip_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cells used to generate pairs, each joined with its member's profile, and the profiles."""
    # A member's profile holds its value in each hot context, and a bitmask of the hot contexts it belongs to.
    indexed_cells = cells.selectExpr(
        "*",
        f"int(array_position(array({', '.join(map(str, hot_contexts))}), context)) - 1 AS crowd",
    )
    value_exprs = [
        f"max(value) FILTER (WHERE crowd = {index}) AS value_{index}"
        for index in range(len(hot_contexts))
    ]
    profiles = (
        indexed_cells.where("crowd >= 0")
        .groupBy("member")
        .agg(*to_columns("bit_or(shiftleft(1, crowd)) AS mask", *value_exprs))
    )
    profiles = materialize(profiles)

    # Keep a hot cell, with a null value, only if its member has already skipped ``skip_count`` larger hot contexts.
    join_cells = (
        join_skewed(indexed_cells, profiles, "member", "left")
        .where(
            f"crowd < 0 OR bit_count(mask & (shiftleft(1, greatest(crowd, 0)) - 1)) >= {skip_count}"
        )
        .withColumns(
            {
                "mask": F.expr("nvl(mask, 0)"),
                "value": F.expr("if(crowd < 0, value, NULL)"),
            }
        )
    )
    return join_cells, profiles.drop("mask")


def _add_profile_products(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add to each pair's sums the products from the hot contexts in which both members have a value."""
    for side in ("left", "right"):
        side_profiles = profiles.toDF(
            *(f"{side}_{column}" for column in profiles.columns)
        )
        pairs = join_skewed(pairs, side_profiles, f"{side}_member", "left")
    value_cols = [
        (f"left_{column}", f"right_{column}") for column in profiles.columns[1:]
    ]

    def build_hot_sum_expr(term: str) -> str:
        return " + ".join(
            f"nvl2({x} * {y}, {term.format(x=x, y=y)}, 0)" for x, y in value_cols
        )

    pairs = pairs.selectExpr(
        "*",
        *(
            f"{build_hot_sum_expr(term)} AS crowd_{name}"
            for name, term in PRODUCT_EXPRS.items()
        ),
    )
    return pairs.withColumns(
        {name: F.expr(f"nvl({name}, 0) + crowd_{name}") for name in PRODUCT_EXPRS}
    )


def compute_skewed_cosine_pairs(
    cells: DataFrame, min_common: int, crowd_size: int
) -> DataFrame:
    """Return the same rows as ``compute_cosine_pairs``, handling any number of hot contexts by splitting them."""
    sized_cells, candidates = find_overlap_candidates(cells, min_common, crowd_size)
    may_share_hot_contexts = "least(left_crowds, right_crowds) > 0"
    completed_sums = _add_hot_context_sums(
        candidates.where(may_share_hot_contexts), sized_cells.where("size IS NOT NULL")
    )
    sums = completed_sums.union(
        candidates.where(f"NOT {may_share_hot_contexts}").select(
            *completed_sums.columns
        )
    )
    return sums.where(f"common >= {min_common}").selectExpr(
        *ORDERED_PAIR_EXPRS, "common", _cosine_expr()
    )


def find_overlap_candidates(
    cells: DataFrame, min_common: int, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cells with the ``size`` of each hot context, and the pairs that may share ``min_common`` contexts.

    A pair that shares non-hot contexts is found there, and includes its sums over them. Any other pair must share
    ``min_common`` hot contexts, and is found in one of the small groups produced by ``_split_hot_contexts``.
    """
    # Materialize both lookup tables first, so Spark knows when they are small and can avoid shuffling the cells.
    hot_contexts = materialize(
        cells.groupBy("context")
        .agg(F.expr("count(*) AS size"))
        .where(f"size > {crowd_size}")
    )
    sized_cells = join_skewed(
        cells.where("member IS NOT NULL"), hot_contexts, "context", "left"
    )
    hot_counts = materialize(
        sized_cells.where("size IS NOT NULL")
        .groupBy("member")
        .agg(F.expr("count(*) AS crowds"))
    )
    sized_cells = join_skewed(sized_cells, hot_counts, "member", "left").fillna(
        0, "crowds"
    )
    sized_cells, metrics = materialize_measured(
        sized_cells, most_crowds=F.expr("nvl(max(crowds), 0)")
    )
    join_cells = sized_cells.where("size IS NULL").selectExpr(
        "member", "crowds", "xxhash64(context) AS context", "value"
    )
    if metrics["most_crowds"] >= min_common:
        subgroups = _split_hot_contexts(
            sized_cells.where(f"size IS NOT NULL AND crowds >= {min_common}"),
            min_common,
        )
        join_cells = join_cells.unionByName(subgroups, allowMissingColumns=True)
    tiling = plan_tiling(join_cells)
    if exceeds_tiling_limit(tiling):
        return sized_cells, materialize(
            _find_candidates_by_member(join_cells, tiling, min_common)
        )
    sums = compute_pair_sums(join_cells, tiling, "crowds")
    return sized_cells, materialize(
        sums.where(f"common + least(left_crowds, right_crowds) >= {min_common}")
    )


def _find_candidates_by_member(
    join_cells: DataFrame, tiling: Tiling, min_common: int
) -> DataFrame:
    """Compute the candidate pairs for ``find_overlap_candidates`` one member at a time."""
    integer_cols = [
        "left_member",
        "right_member",
        "left_crowds",
        "right_crowds",
        "common",
    ]

    def build_candidate_batch(sums: PairSums) -> pa.RecordBatch:
        max_common = sums["common"] + np.nan_to_num(
            np.minimum(sums["left_crowds"], sums["right_crowds"])
        )
        selected_indices = np.flatnonzero(
            (sums["left_member"] < sums["right_member"]) & (max_common >= min_common)
        )
        integer_arrays = {
            name: np.nan_to_num(sums[name][selected_indices]).astype(np.int64)
            for name in integer_cols
        }
        return pa.record_batch(
            integer_arrays
            | {name: sums[name][selected_indices] for name in PRODUCT_EXPRS}
        )

    schema = ", ".join(
        [
            *(f"{name} bigint" for name in integer_cols),
            *(f"{name} double" for name in PRODUCT_EXPRS),
        ]
    )
    return map_pair_sums(
        join_cells.withColumn("crowds", F.expr("nullif(crowds, 0)")),
        tiling,
        build_candidate_batch,
        schema,
        "crowds",
    )


def _split_hot_contexts(hot_cells: DataFrame, min_common: int) -> DataFrame:
    """Return (member, crowds, context) rows that put any two members sharing ``min_common`` hot contexts in one group.

    Each member's hot contexts are sorted in the same global order, smallest first. A pair belongs to the group keyed
    by its first common hot context, to the one keyed by its first two, and so on. A group can therefore be split by
    each member's possible next hot context without losing a pair. Groups are split only if that halves the work. It
    does not when most members of a group overlap heavily, and those have to be compared anyway.
    """
    ranked_cells = number_rows(
        hot_cells.drop("value"), ["size", "context"], "place", ["member"]
    )
    ranked_cells = materialize(
        ranked_cells.selectExpr("member", "place", "crowds", "context AS crowd")
    )
    groups = ranked_cells.where(f"place <= crowds - {min_common - 1}").selectExpr(
        "*", "xxhash64(0L, crowd) AS context"
    )
    half_pair_count_expr = "count(*) / 4 * (count(*) - 1)"
    final_groups = []
    for remaining_matches in reversed(range(min_common - 1)):
        max_position_expr = f"crowds - {remaining_matches}"
        budgets = groups.groupBy("context").agg(
            *to_columns(
                f"{half_pair_count_expr} - sum({max_position_expr} - place) AS budget"
            )
        )
        next_positions = join_skewed(
            groups, budgets.where("budget > 0"), "context"
        ).selectExpr(
            "member",
            "context AS parent",
            "budget",
            f"explode(sequence(place + 1, {max_position_expr})) AS place",
        )
        extended_prefixes = next_positions.join(ranked_cells, ["member", "place"])
        subgroups = materialize(
            extended_prefixes.selectExpr("*", "xxhash64(parent, crowd) AS context")
        )
        costs = subgroups.groupBy("parent", "budget", "context").agg(
            *to_columns(f"2 * {half_pair_count_expr} AS pairs")
        )
        split_parents = materialize(
            costs.groupBy("parent", "budget")
            .agg(F.sum("pairs").alias("cost"))
            .where("cost <= budget")
        )
        final_groups.append(
            join_skewed(
                groups,
                split_parents.selectExpr("parent AS context"),
                "context",
                "left_anti",
            )
        )
        groups = join_skewed(subgroups, split_parents, "parent", "left_semi").select(
            *groups.columns
        )
    return materialize(
        functools.reduce(DataFrame.union, final_groups, groups).select(
            "member", "crowds", "context"
        )
    )


def _add_hot_context_sums(pairs: DataFrame, hot_cells: DataFrame) -> DataFrame:
    """Add the shared hot contexts to each pair's sums, joining from the member that has fewer hot contexts."""
    pair_keys = ["left_member", "right_member"]
    left_is_smaller = "left_crowds <= right_crowds"
    oriented_pairs = pairs.selectExpr(
        *pair_keys,
        f"if({left_is_smaller}, left_member, right_member) AS member",
        f"if({left_is_smaller}, right_member, left_member) AS other",
    )
    member_cells = hot_cells.select("member", "context", "value")
    other_cells = member_cells.toDF("other", "context", "match")
    shared_cells = join_skewed(
        join_skewed(oriented_pairs, member_cells, "member"),
        other_cells,
        ["other", "context"],
    )
    value_exprs = {
        "x": "if(member = left_member, value, match)",
        "y": "if(member = left_member, match, value)",
    }
    products = shared_cells.selectExpr(
        *pair_keys,
        "1L",
        *(product.format(**value_exprs) for product in PRODUCT_EXPRS.values()),
    )
    sum_cols = ["common", *PRODUCT_EXPRS]
    grouped = pairs.select(*pair_keys, *sum_cols).union(products).groupBy(*pair_keys)
    return grouped.agg(
        *to_columns(*(f"sum({column}) AS {column}" for column in sum_cols))
    )
