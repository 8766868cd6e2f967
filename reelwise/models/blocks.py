"""A sparse matrix packed once into row blocks, for iterative models that scan it repeatedly.

Each pass shuffles the packed blocks, plus one copy of each column's vector per block with entries in that column.
Products are summed within the task, so neither vectors nor partial sums are shuffled per entry.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwise.functions.sparse import flatten_lists, group_starts
from reelwise.operators.joins import join_skewed
from reelwise.sources.scratch import materialize

# A CSR-style block. ``owners`` holds the distinct row ids and ``starts`` their offsets; ``others`` holds the distinct
# column ids; ``values`` and ``slots`` hold each entry's value and its index into ``others``.
Block = dict[str, np.ndarray]

_CELLS_PER_BLOCK = 2_000_000


def estimate_block_count(entries: DataFrame) -> int:
    """Return the number of blocks to partition a materialized table of matrix entries into."""
    return max(
        entries.sparkSession.sparkContext.defaultParallelism,
        entries.count() // _CELLS_PER_BLOCK,
    )


def pack_blocks(entries: DataFrame, num_blocks: int) -> DataFrame:
    """Pack (zero-based block id, row id, column id, value) entries into a table with one row per block."""

    def pack_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("owner")
        row_offsets = group_starts(group["owner"].to_numpy())
        encoded_cols = group["other"].combine_chunks().dictionary_encode()
        arrays = {
            "owners": group["owner"].take(row_offsets).combine_chunks(),
            "starts": pa.array(row_offsets),
            "others": encoded_cols.dictionary,
            "slots": encoded_cols.indices,
            "values": group["value"].combine_chunks(),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table({"block": group["block"][:1], **list_columns})

    entries = entries.toDF("block", "owner", "other", "value")
    dtypes = dict(entries.dtypes)
    element_types = {
        "owners": dtypes["owner"],
        "starts": "bigint",
        "others": dtypes["other"],
        "slots": "int",
        "values": "double",
    }
    schema = ", ".join(
        [
            "block int",
            *(f"`{name}` array<{dtype}>" for name, dtype in element_types.items()),
        ]
    )
    return materialize(
        entries.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, schema)
    )


def map_blocks(
    blocks: DataFrame,
    vectors: DataFrame,
    dim: int,
    func: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block from ``pack_blocks`` and its column vectors, passed as a (dim, columns) matrix.

    ``vectors`` holds a column id and an array of length ``dim``. Missing vectors are treated as zeros.
    """

    def apply_to_block(block_row: pa.Table, vector_rows: pa.Table) -> pa.Table:
        block = {
            name: flatten_lists(block_row[name]).to_numpy(zero_copy_only=False)
            for name in block_row.column_names[1:]
        }
        matrix = np.zeros((dim, len(block["others"])))
        if len(vector_rows):
            matrix[:, vector_rows["slot"].to_numpy()] = (
                flatten_lists(vector_rows["vector"]).to_numpy().reshape(-1, dim).T
            )
        return func(block, matrix)

    block_columns = blocks.selectExpr(
        "block AS asker", "posexplode(others) AS (slot, other)"
    )
    block_vectors = join_skewed(
        block_columns, vectors.toDF("other", "vector"), "other"
    ).drop("other")
    return (
        blocks.groupBy("block")
        .cogroup(block_vectors.groupBy("asker"))
        .applyInArrow(apply_to_block, schema)
    )
