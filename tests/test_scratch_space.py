"""Check that a multi-step job keeps each step's result on disk and deletes its intermediate tables."""

from pathlib import Path

import pytest
from reelwise.session import run_in_parallel
from reelwise.sources import scratch
from tests.comparing import collect_sorted_rows


@pytest.fixture
def new_tables(spark):
    def list_checkpoint_tables():
        return set(Path(scratch.get_checkpoint_dir(spark)).glob("*/table-*"))

    existing_tables = list_checkpoint_tables()
    return lambda: len(list_checkpoint_tables() - existing_tables)


def test_step_releases_only_its_own_intermediate_tables_across_threads(
    spark, new_tables
):
    input_df = scratch.materialize(spark.range(3))

    def run_step():
        scratch.release_tables(scratch.materialize(input_df))
        left_df, right_df = run_in_parallel(
            spark,
            lambda: scratch.materialize(input_df),
            lambda: scratch.materialize_step(lambda: input_df),
        )
        return left_df.union(right_df)

    result_df = scratch.materialize_step(run_step)
    assert new_tables() == 2 and collect_sorted_rows(result_df) == sorted(
        2 * collect_sorted_rows(input_df)
    )
