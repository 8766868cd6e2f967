"""Pairwise sums over the contexts that two members share, such as users who rated a movie or movies a user rated.

The input is ``cells``, with one row per (member, context) and its ``value``. The computation is a tiled sparse matrix
product. Members are hashed into blocks, and a context's members within one block form a strip. Pairs of strips are
shuffled to the tile for their two blocks, where they are multiplied and summed. A tile receives every context of its
pairs, so the products themselves are never shuffled, and a hot context or a very active member is spread over many
tiles.

If ``cells`` has a boolean ``in_focus`` column, which must be constant per member, only pairs with at least one
in-focus member are computed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns, is_in
from reelwise.operators.joins import join_skewed, filter_by_keys
from reelwise.session import task_count
from reelwise.sources.scratch import materialize

# A context with more members than this is treated as a hot key.
HOT_CONTEXT_SIZE = 1000
# Expressions summed for each pair, where x and y are the two members' values in a context.
PRODUCT_EXPRS = {
    "dot": "{x} * {y}",
    "left_norm": "{x} * {x}",
    "right_norm": "{y} * {y}",
}
ORDERED_PAIR_EXPRS = (
    "least(left_member, right_member) AS first",
    "greatest(left_member, right_member) AS second",
)

# Only this many of the largest contexts are tracked by ID. Any other accounts for under 0.1% of the products.
_MAX_TRACKED_HOT_CONTEXTS = 1000
# The block count is chosen to cap the strips of the largest context at roughly this length.
_MAX_STRIP_LENGTH = 10_000
# Each tile is one task. Small tiles keep their hash tables in the CPU cache, so tiles grow only once every core has
# several, and grow large enough to spill only once every core has reached the maximum.
_PRODUCTS_PER_SMALL_TILE = 200_000
_PRODUCTS_PER_LARGE_TILE = 2_000_000
_SMALL_TILES_PER_CORE = 4
_MAX_TILES_PER_CORE = 100


@dataclass(frozen=True)
class Tiling:
    """Partitioning plan for the matrix product. ``crowds`` lists the hot contexts, largest first.

    In-focus members are assigned to the first ``focus_blocks`` of the ``blocks``. Only those blocks appear on the left
    side of a tile.
    """

    focus_blocks: int
    blocks: int
    crowds: list[int]
    cells: float = 0
    products: float = 0

    @property
    def tiles(self) -> int:
        return sum(self.blocks - left_block for left_block in range(self.focus_blocks))

    def tile(self, left_block: str, right_block: str) -> str:
        """Return SQL for the tile ID of two blocks, numbered in row-major order over the upper triangle."""
        return f"int({left_block} * {self.blocks} - {left_block} * ({left_block} + 1) DIV 2 + {right_block})"


def _focus_expr(cells: DataFrame) -> str:
    return "in_focus" if "in_focus" in cells.columns else "true"


def filter_to_member_contexts(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the cells in the contexts of ``members``, which must be distinct, and flag those members ``in_focus``."""
    contexts = materialize(
        filter_by_keys(cells, members, "member").select("context").distinct()
    )
    focus_members = members.selectExpr("member", "true AS in_focus")
    return join_skewed(
        filter_by_keys(cells, contexts, "context"), focus_members, "member", "left"
    ).fillna(False, "in_focus")


def _estimate_tile_count(spark: SparkSession, num_products: float) -> float:
    small_tiles = min(
        num_products / _PRODUCTS_PER_SMALL_TILE,
        task_count(spark, _SMALL_TILES_PER_CORE),
    )
    large_tiles = min(
        num_products / _PRODUCTS_PER_LARGE_TILE, task_count(spark, _MAX_TILES_PER_CORE)
    )
    return max(1, small_tiles, large_tiles)


def plan_tiling(cells: DataFrame, hot_context_size: int = HOT_CONTEXT_SIZE) -> Tiling:
    """Choose a tiling based on the number of members per context."""
    context_sizes = cells.groupBy("context").agg(
        *to_columns(
            "double(count(*)) AS size", f"count_if({_focus_expr(cells)}) AS focused"
        )
    )
    observation = Observation()
    product_metrics = to_columns(
        "nvl(sum(size * focused), 0) AS wanted", "nvl(sum(size * size), 1) AS possible"
    )
    context_sizes = context_sizes.observe(
        observation, *product_metrics, F.expr("nvl(sum(size), 0) AS cells")
    )
    hot_contexts = (
        context_sizes.filter(f"size > {hot_context_size}")
        .orderBy(F.desc("size"), "context")
        .take(_MAX_TRACKED_HOT_CONTEXTS)
    )

    focus_fraction = observation.get["wanted"] / observation.get["possible"]
    # A pair is computed unless both members are out of focus. The same fraction of all tiles is used.
    pair_fraction = 1 - (1 - focus_fraction) ** 2
    num_products = observation.get["possible"] * pair_fraction / 2
    num_tiles = _estimate_tile_count(cells.sparkSession, num_products)
    num_blocks = min(num_tiles, math.sqrt(2 * num_tiles / (pair_fraction or 1)))
    num_blocks = (
        max(num_blocks, hot_contexts[0].size / _MAX_STRIP_LENGTH)
        if hot_contexts
        else num_blocks
    )
    num_focus_blocks = max(1, round(num_blocks * focus_fraction))
    num_other_blocks = (
        max(1, round(num_blocks * (1 - focus_fraction)))
        if "in_focus" in cells.columns
        else 0
    )
    hot_context_ids = [row.context for row in hot_contexts]
    return Tiling(
        num_focus_blocks,
        num_focus_blocks + num_other_blocks,
        hot_context_ids,
        observation.get["cells"],
        num_products,
    )


def compute_pair_sums(
    cells: DataFrame, tiling: Tiling, *attribute_cols: str
) -> DataFrame:
    """Compute the ``common`` context count and ``PRODUCT_EXPRS`` sums per co-occurring (left_member, right_member).

    A context with null values still produces pairs, but does not count towards ``common``. ``attribute_cols`` are
    additional per-member columns, returned with the prefixes ``left_`` and ``right_``.
    """
    entry_cols = ["member", *attribute_cols, "value"]
    left_cols, right_cols = (
        [f"{side}_{column}" for column in entry_cols] for side in ("left", "right")
    )
    cell_pairs = (
        _build_strip_pairs(cells, tiling, entry_cols)
        .repartitionById(tiling.tiles, "tile")
        .selectExpr(
            "tile",
            "is_diagonal",
            "right_strip",
            f"inline(left_strip) AS ({', '.join(left_cols)})",
        )
        .selectExpr(
            "tile",
            "is_diagonal",
            *left_cols,
            f"inline(right_strip) AS ({', '.join(right_cols)})",
        )
        .filter("NOT is_diagonal OR left_member < right_member")
    )
    sum_exprs = [
        f"sum({template.format(x='left_value', y='right_value')}) AS {name}"
        for name, template in PRODUCT_EXPRS.items()
    ]
    grouped_pairs = cell_pairs.groupBy("tile", *left_cols[:-1], *right_cols[:-1])
    return grouped_pairs.agg(*to_columns("count(left_value) AS common", *sum_exprs))


def _build_strip_pairs(
    cells: DataFrame, tiling: Tiling, entry_cols: list[str]
) -> DataFrame:
    """Return the pairs of strips within each context, with their tile ID."""
    num_focus_blocks = tiling.focus_blocks
    num_blocks = tiling.blocks
    block_expr = f"pmod(xxhash64(member), {num_focus_blocks})"
    if num_blocks > num_focus_blocks:
        block_expr = f"if(in_focus, {block_expr}, {num_focus_blocks} + pmod(xxhash64(member), {num_blocks - num_focus_blocks}))"
    blocked_cells = cells.selectExpr("context", *entry_cols, f"{block_expr} AS block")

    def build_strips(df: DataFrame) -> DataFrame:
        return df.groupBy("context", "block").agg(
            F.expr(f"collect_list(struct({', '.join(entry_cols)})) AS strip")
        )

    is_hot = is_in("context", tiling.crowds)
    strip_pairs = (
        build_strips(
            blocked_cells.filter(f"NOT {is_hot}").repartition(
                task_count(cells.sparkSession), "context"
            )
        )
        .groupBy("context")
        .agg(F.expr("collect_list(struct(block, strip)) AS strips"))
        .selectExpr("strips", "inline(strips) AS (left_block, left_strip)")
        .selectExpr(
            "left_block", "left_strip", "inline(strips) AS (right_block, right_strip)"
        )
    )
    if tiling.crowds:
        # Self-join the strips of hot contexts by tile, so that no single task has to hold or pair all of them.
        hot_strips = build_strips(blocked_cells.filter(is_hot))
        right_blocks_expr = f"sequence(block, {num_blocks - 1}L)"
        left_blocks_expr = f"sequence(0L, least(block, {num_focus_blocks - 1}))"
        left_df = hot_strips.selectExpr("*", f"explode({right_blocks_expr})").toDF(
            "context", "left_block", "left_strip", "right_block"
        )
        right_df = hot_strips.selectExpr("*", f"explode({left_blocks_expr})")
        right_df = right_df.toDF(
            "context", "right_block", "right_strip", "left_block"
        ).hint("merge")
        strip_pairs = strip_pairs.unionByName(
            left_df.join(right_df, ["context", "left_block", "right_block"]).drop(
                "context"
            )
        )
    has_pairs = "left_block < right_block OR (left_block = right_block AND size(left_strip) > 1)"
    return strip_pairs.filter(
        f"left_block < {num_focus_blocks} AND ({has_pairs})"
    ).selectExpr(
        f"{tiling.tile('left_block', 'right_block')} AS tile",
        "left_block = right_block AS is_diagonal",
        "left_strip",
        "right_strip",
    )
