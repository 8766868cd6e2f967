"""Referential integrity checks on the join keys of the source tables."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelwise.functions.core import to_columns, literal


def audit_ids(
    column: str, tables: dict[str, DataFrame], checks: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each (table, reference table) pair, count the column's rows, nulls, distinct ids, and unmatched rows and ids.

    All tables are counted per id in one aggregation, so no join is needed and a hot key shuffles only one row per task.
    """
    tagged_ids = [
        table.selectExpr(f"{column} AS id", f"{literal(name)} AS source")
        for name, table in tables.items()
    ]
    id_counts = functools.reduce(DataFrame.union, tagged_ids).groupBy("id")
    id_counts = id_counts.agg(
        *to_columns(
            *(f"count_if(source = {literal(name)}) AS in_{name}" for name in tables)
        )
    )

    def build_report_expr(name: str, reference_name: str) -> str:
        is_present = f"id IS NOT NULL AND in_{name} > 0"
        is_unmatched = f"{is_present} AND in_{reference_name} = 0"
        return f"""named_struct(
            'source_column', {literal(f'{name}.{column}')},
            'row_count', coalesce(sum(in_{name}), 0),
            'null_rows', coalesce(sum(in_{name}) FILTER (WHERE id IS NULL), 0),
            'distinct_ids', count_if({is_present}),
            'unmatched_rows', coalesce(sum(in_{name}) FILTER (WHERE {is_unmatched}), 0),
            'unmatched_ids', count_if({is_unmatched}))"""

    report_exprs = ", ".join(build_report_expr(*check) for check in checks)
    return id_counts.selectExpr(f"array({report_exprs}) AS reports").selectExpr(
        "inline(reports)"
    )
