"""Test helpers for running DuckDB SQL over a folder of tables and comparing results regardless of row order."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from reelwise.sources.tables import SCHEMAS


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-10)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and same_value(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(same_value, left, right))
    return type(left) is type(right) and left == right


def _normalize_type(data_type: pa.DataType):
    """Strip engine-specific details from a type, such as time zones and list element field names."""
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, after sorting by their non-float, non-nested columns."""
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got the columns {actual_schema}, expected {expected_schema}"
    sort_keys = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    actual, expected = (
        table.sort_by([(key, "ascending") for key in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, values in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if not same_value(*values):
                actual_row, expected_row = (
                    table.slice(row_index, 1).to_pylist()[0]
                    for table in (actual, expected)
                )
                raise AssertionError(
                    f"{name} differs in row {row_index}:\n  got      {actual_row}\n  expected {expected_row}"
                )
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_frames(actual, expected) -> None:
    assert_same_rows(actual.toArrow(), expected.select(*actual.columns).toArrow())


def get_final_plan(df) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffle_rows(df) -> int:
    """Return the total number of rows written by all shuffles in the DataFrame's plan."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def count_shuffle_bytes(df) -> int:
    """Return the total uncompressed bytes written by all shuffles in the DataFrame's plan."""
    return _sum_shuffle_metric(df, "dataSize")


def _sum_shuffle_metric(df, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_metric = node.metrics().get(metric_name)
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return children_total + (
            node_metric.get().value()
            if node.metrics().contains("shuffleRecordsWritten")
            else 0
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
