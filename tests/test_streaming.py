"""Tests that streaming jobs keep exactly-once semantics across failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from reelwise import cli
from reelwise.plans import streams_sql
from reelwise.sources.store import Store
from reelwise.streaming.clicks import get_daily_leaderboard
from tests.awkward_tables import (
    MONDAY,
    generate_edge_case_tables,
    add_row_numbers,
    write_rows,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

# (job name, output table, reference SQL for the output table, side output table)
JOBS = [
    (
        "documents",
        "documents",
        streams_sql.STREAM_DOCUMENT_UPSERTS_SQL,
        "rejected_updates",
    ),
    ("alerts", "alerts", streams_sql.STREAM_SEARCH_ALERTS_SQL, None),
    (
        "current-ratings",
        "current_ratings",
        streams_sql.STREAM_RATINGS_INGEST_SQL,
        "bad_lines",
    ),
    ("user-means", "means", streams_sql.STREAM_USER_MEANS_SQL, "unusable_ratings"),
    ("popular-movies", "popular", streams_sql.STREAM_POPULAR_MOVIES_SQL, None),
    ("daily-clicks", None, streams_sql.STREAM_DAILY_CLICKS_SQL, "unused_clicks"),
    ("paid-clicks", "counts", streams_sql.STREAM_PAID_CLICKS_SQL, None),
]


def write_stream_file(landing_dir, table_name, file_stem, rows):
    write_rows(
        landing_dir / f"{table_name}.parquet" / f"{file_stem}.parquet", table_name, rows
    )


@pytest.mark.parametrize(
    ("job", "table", "sql", "side_table"), JOBS, ids=[job[0] for job in JOBS]
)
def test_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, sql, side_table
):
    tables = generate_edge_case_tables()
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_stream_file(landing_dir, "saved_searches", "all", tables["saved_searches"])
    original_commit = Store._commit

    def fail_before_commit(*_):
        raise ConnectionError

    def fail_after_commit(*args):
        original_commit(*args)
        raise ConnectionError

    for batch_id, failing_commit in enumerate([fail_before_commit, fail_after_commit]):
        for table_name in cli.STREAMING_JOBS[job][1]:
            write_stream_file(
                landing_dir, table_name, batch_id, tables[table_name][batch_id::2]
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ConnectionError"
        ):
            patch.setattr(Store, "_commit", failing_commit)
            cli.stream(spark, job, str(landing_dir), str(output_dir))
    snapshot = cli.stream(spark, job, str(landing_dir), str(output_dir))

    assert snapshot.properties["last_batch_id"] == 1
    assert_same_rows(
        (snapshot.read(table) if table else get_daily_leaderboard(snapshot)).toArrow(),
        run_sql(awkward_dir, sql),
    )
    if side_table:
        keys = [
            row[0] for row in spark.read.parquet(str(output_dir / side_table)).collect()
        ]
        assert 0 < len(keys) == len(set(keys))


def test_movie_drops_out_of_popular_list_and_reenters(spark, tmp_path):
    batches = [([1, 2], [(1, 1), (2, 1)]), ([1] * 3, [(1, 4)]), ([2], [(1, 4), (2, 2)])]
    for batch_id, (movie_ids, expected) in enumerate(batches):
        write_stream_file(
            tmp_path / "in",
            "ratings",
            batch_id,
            add_row_numbers((None, movie_id, "", None) for movie_id in movie_ids),
        )
        snapshot = cli.stream(
            spark, "popular-movies", str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert (
            collect_sorted_rows(snapshot.read("popular"), "movie_id", "rating_count")
            == expected
        )


def test_late_arriving_payment_reclassifies_earlier_click(spark, tmp_path):
    write_stream_file(
        tmp_path / "in", "result_clicks", "first", [(1, 7, None, None, MONDAY, MONDAY)]
    )
    for paid_class in (1, 3):
        write_stream_file(
            tmp_path / "in",
            "paid_boosts",
            paid_class,
            [(paid_class, 7, paid_class, MONDAY)],
        )
        snapshot = cli.stream(
            spark, "paid-clicks", str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert collect_sorted_rows(
            snapshot.read("counts"), "movie_id", "paid_class", "click_count"
        ) == [(7, paid_class, 1)]
