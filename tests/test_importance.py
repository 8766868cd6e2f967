"""Test click importance and paid boost rules on a log small enough to verify by hand."""

from datetime import timedelta

import pytest

from reelwise.jobs.importance import assign_paid_classes
from reelwise.operators import importance
from reelwise.plans import importance as queries
from reelwise.sources.tables import read_table, read_tables
from tests.awkward_tables import MONDAY, add_row_numbers, write_tables
from tests.comparing import collect_sorted_rows


def timestamp_at_day(day_offset):
    """Return the timestamp `day_offset` days after Monday, 1 April. These tests treat noon on day 9 (Wednesday) as now."""
    return MONDAY + timedelta(days=day_offset)


def day_offset_expr(column):
    return f"(unix_seconds({column}) - {MONDAY.timestamp()}D) / 86400 AS {column}"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    click_events = [
        (1, timestamp_at_day(9)),
        (2, timestamp_at_day(7)),
        (2, timestamp_at_day(8.99)),
        (2, timestamp_at_day(0)),
        (2, timestamp_at_day(-0.01)),
        (1, None),
        (99, timestamp_at_day(9)),
    ]
    clicks = add_row_numbers(
        (movie, None, 7, clicked_at, timestamp_at_day(9.5))
        for movie, clicked_at in click_events
    )
    payments = [
        (1, 1, -10),
        (1, 3, -5),
        (1, 1, 18),
        (2, 2, -18.5),
        (3, 0, 0),
        (3, 4, 0),
        (3, None, 0),
        (None, 1, 0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("log"),
        movies=[(movie, "", "") for movie in (1, 2, 3)],
        result_clicks=clicks + clicks[:1],
        paid_boosts=add_row_numbers(
            [
                (movie, paid_class, timestamp_at_day(day_offset))
                for movie, paid_class, day_offset in payments
            ]
            + [(3, 1, None)]
        ),
    )


def test_redelivered_clicks_are_deduplicated(spark, folder):
    assert collect_sorted_rows(queries.click_importance(spark, folder)) == [
        (1, 2, 0.5),
        (2, 4, 1.0),
        (3, 0, 0.0),
    ]


def test_periods_align_to_calendar_day_week_and_month(spark, folder):
    assert collect_sorted_rows(
        queries.click_importance_periods(spark, folder).filter("click_count > 0")
    ) == [
        (1, "all", 2, 0.5),
        (1, "month", 1, 1 / 3),
        (1, "today", 1, 1.0),
        (1, "week", 1, 0.5),
        (2, "all", 4, 1.0),
        (2, "month", 3, 1.0),
        (2, "week", 2, 1.0),
    ]


def test_assigns_highest_active_class_and_reports_invalid_boosts(
    spark, folder, tmp_path
):
    snapshot = assign_paid_classes(spark, folder, str(tmp_path))
    classes_df = snapshot.read("paid_classes").selectExpr(
        "movie_id", "paid_class", "active_boosts", day_offset_expr("expires_at")
    )
    assert collect_sorted_rows(classes_df) == [
        (1, 3, 2, 23),
        (2, 0, 0, None),
        (3, 0, 0, None),
    ]
    invalid_boosts = collect_sorted_rows(
        snapshot.read("faulty_boosts"), "boost_id", "reason"
    )
    assert invalid_boosts == [
        (6, "bad_class"),
        (7, "no_class"),
        (8, "no_movie"),
        (9, "no_time"),
    ]


def test_timeline_prefers_higher_class_and_merges_adjacent_periods(spark, folder):
    timeline_df = queries.paid_class_timeline(spark, folder)
    periods_df = timeline_df.selectExpr(
        "movie_id",
        day_offset_expr("valid_from"),
        day_offset_expr("valid_to"),
        "paid_class",
    )
    assert collect_sorted_rows(periods_df) == [
        (1, -10, -5, 1),
        (1, -5, 23, 3),
        (1, 23, 46, 1),
        (2, -18.5, 9.5, 2),
    ]


def test_hits_are_boosted_by_both_signals_and_evaluated_against_clicks(spark, folder):
    hits_df = spark.sql(
        "VALUES (7L, 1L, 1D), (7L, 2L, 2D), (7L, 3L, 3D) AS hits (search_id, movie_id, score)"
    )
    signals_df = importance.with_ranking_signals(
        hits_df, *read_tables(spark, folder, "movies", "paid_boosts", "result_clicks")
    )
    assert collect_sorted_rows(
        importance.with_boosted_score(signals_df), "movie_id", "score"
    ) == [(1, 6.0), (2, 4.0), (3, 3.0)]
    searches_df = spark.range(7, 9).toDF("search_id")
    clicks_df = read_table(spark, folder, "result_clicks")
    metrics_df = importance.evaluate_click_ranks(
        searches_df, hits_df, clicks_df, page_size=2
    )
    assert collect_sorted_rows(metrics_df) == [
        (7, 7, 6, 4, pytest.approx((4 / 2 + 2 / 3) / 7)),
        (8, 0, 0, 0, None),
    ]
