"""The pair sums of ``reelwise.operators.pairs``, computed per member to scale to large inputs.

With very many tiles, a strip holds little more than one member, so tiling shuffles about one row per product. Here each
block of members instead receives one compressed copy of the full member list of each of its contexts. Members with
similar contexts are colocated in a block so that they share those lists. A task then sees all pairs of a member and
emits only the output that is needed. Block assignment affects the shuffle size, never the result.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns, is_in
from reelwise.functions.sparse import (
    group_starts,
    iter_pair_batches,
    factorize_ids,
    pack_lists,
    unpack_lists,
)
from reelwise.operators.joins import join_skewed
from reelwise.operators.pairs import (
    PRODUCT_EXPRS,
    Tiling,
    filter_to_member_contexts,
    compute_pair_sums,
    plan_tiling,
)
from reelwise.session import task_count
from reelwise.sources.scratch import materialize, materialize_measured

PairSums = dict[str, np.ndarray]

# Up to this many products, there are few enough tiles for tiling to be faster.
MANY_PRODUCTS = 50_000_000
# A member's load is its number of products. Members above this threshold fall back to tiling.
HEAVY_LOAD = 1_000_000

_LOAD_PER_BLOCK = 6_000_000
_SHARES_PER_BLOCK = 3
_CELLS_PER_TASK = 500_000
_HOT_CONTEXT_SLICES = 64
_VOTING_CONTEXTS = 8


def exceeds_tiling_limit(tiling: Tiling) -> bool:
    """Return whether the requested pairs have too many products for tiling."""
    return tiling.products > MANY_PRODUCTS


def map_pair_sums(
    cells: DataFrame,
    tiling: Tiling,
    map_batch: Callable[[PairSums], pa.RecordBatch],
    schema: str,
    *attribute_cols: str,
) -> DataFrame:
    """Apply ``map_batch`` to the columns of ``compute_pair_sums``, with each pair included in both directions.

    Each batch is sorted by left and right member. ``attribute_cols`` must be numeric, and nulls are passed as NaN.
    Members whose attributes are all null are the cheapest to process. If ``cells`` has an ``in_focus`` column, only
    in-focus members appear on the left.
    """
    num_partitions = max(
        task_count(cells.sparkSession), int(tiling.cells // _CELLS_PER_TASK)
    )
    context_lists = materialize(
        _build_context_lists(cells, tiling.crowds, attribute_cols, num_partitions)
    )
    memberships = context_lists.selectExpr(
        "context", "size", "explode(members) AS member"
    )
    if "in_focus" in cells.columns:
        focus_members = materialize(
            cells.filter("in_focus").select("member").distinct()
        )
        memberships = join_skewed(memberships, focus_members, "member", "left_semi")
        cells = cells.drop("in_focus")
    member_loads, metrics = materialize_measured(
        memberships.groupBy("member").agg(F.expr("sum(size) AS load")),
        light=F.expr(f"nvl(sum(if(load > {HEAVY_LOAD}, 0, load)), 0)"),
        any_heavy=F.expr(f"any(load > {HEAVY_LOAD})"),
    )
    heavy_members = member_loads.filter(f"load > {HEAVY_LOAD}").select("member")
    if metrics["any_heavy"]:
        heavy_members = materialize(heavy_members)
        memberships = join_skewed(memberships, heavy_members, "member", "left_anti")
    sorted_contexts_expr = (
        "sort_array(collect_list(struct(size, context)), false).context AS contexts"
    )
    members = materialize(
        memberships.repartition(num_partitions, "member")
        .groupBy("member")
        .agg(F.expr(sorted_contexts_expr))
    )
    num_blocks = max(
        task_count(cells.sparkSession), metrics["light"] // _LOAD_PER_BLOCK
    )
    member_blocks = materialize(
        _assign_member_blocks(members, member_loads, num_blocks)
    )
    block_contexts = (
        members.join(member_blocks, "member")
        .repartition(num_partitions, "block")
        .selectExpr("block", "explode(contexts) context")
    )
    block_inputs = join_skewed(
        block_contexts.distinct(),
        context_lists.select("context", "cells").hint("merge"),
        "context",
    )
    block_inputs = block_inputs.unionByName(
        member_blocks, allowMissingColumns=True
    ).repartitionById(num_blocks, "block")

    def compute_block_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        block_members = table["member"].drop_null().to_numpy()
        table = table.filter(table["context"].is_valid())
        table = table.take(pc.sort_indices(table["context"]))
        list_sizes, cell_members, values, attribute_indices, attribute_values = (
            unpack_lists(table["cells"], len(attribute_cols))
        )
        member_ids, codes = factorize_ids(pa.array(cell_members))
        has_value = ~np.isnan(values)
        values[~has_value] = 0
        offsets = np.append(
            (list_sizes.cumsum() - list_sizes)[
                group_starts(table["context"].to_numpy())
            ],
            len(codes),
        )
        member_attributes = np.full((len(attribute_cols), len(member_ids)), np.nan)
        member_attributes[:, codes[attribute_indices]] = attribute_values

        probe_indices = np.flatnonzero(np.isin(member_ids, block_members)[codes])
        context_indices = np.searchsorted(offsets, probe_indices, "right") - 1
        for left, right, pair_starts in iter_pair_batches(
            codes[probe_indices],
            offsets[context_indices],
            np.diff(offsets)[context_indices],
            codes,
        ):
            x, y = values[probe_indices[left]], values[right]
            summands = {
                "common": has_value[right].astype(np.int64),
                **dict(zip(PRODUCT_EXPRS, (x * y, x * x, y * y))),
            }
            pair_codes = {
                "left": codes[probe_indices[left[pair_starts]]],
                "right": codes[right[pair_starts]],
            }
            not_self_pair = pair_codes["left"] != pair_codes["right"]
            sums = {
                name: np.add.reduceat(summand, pair_starts)[not_self_pair]
                for name, summand in summands.items()
            }
            for side, side_codes in pair_codes.items():
                side_codes = side_codes[not_self_pair]
                sums |= {
                    f"{side}_{name}": column[side_codes]
                    for name, column in zip(
                        ("member", *attribute_cols), (member_ids, *member_attributes)
                    )
                }
            yield map_batch(sums)

    light_df = block_inputs.groupBy("block").applyInArrow(compute_block_sums, schema)
    return (
        light_df.union(
            _map_tiled_pair_sums(
                cells, heavy_members, map_batch, schema, attribute_cols
            )
        )
        if metrics["any_heavy"]
        else light_df
    )


def _build_context_lists(
    cells: DataFrame,
    hot_context_ids: list[int],
    attribute_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Return each context's ``size``, ``members`` and packed ``cells``.

    Hot contexts are salted across several rows, each with an estimate of the full context size.
    """
    salted_cells = cells.selectExpr(
        "*",
        f"if({is_in('context', hot_context_ids)}, {_HOT_CONTEXT_SLICES}, 1) AS slices",
    )
    salted_cells = salted_cells.selectExpr(
        "*", "pmod(xxhash64(member), slices) AS slice"
    ).repartition(num_partitions, "context", "slice")
    has_attributes = (
        " OR ".join(f"{name} IS NOT NULL" for name in attribute_cols) or "false"
    )
    context_lists = salted_cells.groupBy("context", "slice", "slices").agg(
        *to_columns(
            "count(*) * slices AS size",
            "collect_list(struct(member, double(value) AS value)) AS cells",
            f"collect_list(if({has_attributes}, struct({', '.join(['member', *attribute_cols])}), NULL)) AS described",
        )
    )
    packed_cells = F.arrow_udf(pack_lists, "binary")("cells", "described").alias(
        "cells"
    )
    return context_lists.filter("size > 1").select(
        "context", "size", F.expr("cells.member AS members"), packed_cells
    )


def _assign_member_blocks(
    members: DataFrame, member_loads: DataFrame, num_blocks: int
) -> DataFrame:
    """Return (member, block) assignments that colocate members with similar contexts.

    Uses one round of label propagation on ``home``. Each member starts with its largest context as its label, each
    context takes the most frequent label of its members, and each member adopts the most frequent label among its
    largest contexts.
    """

    def get_most_frequent_label(votes: DataFrame, key: str) -> DataFrame:
        return (
            votes.groupBy(key, "home")
            .count()
            .groupBy(key)
            .agg(F.expr("max(struct(count, home)).home AS home"))
        )

    votes = members.selectExpr(
        "member",
        "contexts[0] home",
        f"explode(slice(contexts, 1, {_VOTING_CONTEXTS})) context",
    )
    member_labels = get_most_frequent_label(
        join_skewed(
            votes.drop("home"), get_most_frequent_label(votes, "context"), "context"
        ),
        "member",
    )
    member_labels = materialize(member_labels.join(member_loads, "member"))
    shard_counts = member_labels.groupBy("home").agg(
        F.expr(f"ceil(sum(load) / {_LOAD_PER_BLOCK // _SHARES_PER_BLOCK}) AS shares")
    )
    block_expr = f"int(pmod(xxhash64(home, pmod(xxhash64(member), shares)), {num_blocks})) AS block"
    return join_skewed(member_labels, shard_counts, "home").selectExpr(
        "member", block_expr
    )


def _map_tiled_pair_sums(
    cells: DataFrame,
    focus_members: DataFrame,
    map_batch: Callable[[PairSums], pa.RecordBatch],
    schema: str,
    attribute_cols: Sequence[str],
) -> DataFrame:
    """Compute the ``map_pair_sums`` output by tiling, for ``focus_members`` with too many pairs for a single task."""
    cells = filter_to_member_contexts(cells, focus_members)
    pair_sums = compute_pair_sums(
        cells, plan_tiling(cells), "in_focus", *attribute_cols
    )
    swap_exprs = (
        f"if(forward, {side}_{name}, {other_side}_{name}) AS {side}_{name}"
        for name in ("member", "norm", *attribute_cols)
        for side, other_side in (("left", "right"), ("right", "left"))
    )
    directed_pairs = pair_sums.selectExpr(
        "*", "explode(if(right_in_focus, array(true, false), array(true))) AS forward"
    )

    def sort_and_map(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(
                [("left_member", "ascending"), ("right_member", "ascending")]
            )
            yield map_batch(
                {
                    name: batch[name].to_numpy(zero_copy_only=False)
                    for name in batch.column_names
                }
            )

    return (
        directed_pairs.selectExpr("common", "dot", *swap_exprs)
        .fillna(0.0, list(PRODUCT_EXPRS))
        .mapInArrow(sort_and_map, schema)
    )
