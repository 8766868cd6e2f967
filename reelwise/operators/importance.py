"""Query-independent ranking signals for movies: click importance and the publisher's paid boost class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions import times
from reelwise.functions.core import (
    to_columns,
    is_in,
    literal,
    min_max_scale,
    fast_round,
)
from reelwise.operators.joins import join_skewed, with_global_aggregate
from reelwise.operators.ranking import number_rows

PAID_CLASSES = (1, 2, 3)
BOOST_HOURS = 28 * 24
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def with_reference_time(df: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add ``now``, the time the latest click was received, so that reruns on the same log are deterministic."""
    return with_global_aggregate(df, "now", "max(received_at)", clicks)


def _compute_scaled_click_counts(
    movies: DataFrame, clicks: DataFrame, periods: dict[str, str]
) -> DataFrame:
    """Count the already deduplicated ``clicks`` per movie and period, and min-max scale the counts in each period."""
    count_exprs = [
        f"count_if({condition}) AS in_{name}" for name, condition in periods.items()
    ]
    counts = clicks.groupBy("movie_id").agg(*to_columns(*count_exprs))
    counts = movies.select("movie_id").join(counts, "movie_id", "left").fillna(0)
    bounds_expr = ", ".join(
        f"min(in_{name}) AS low_{name}, max(in_{name}) AS high_{name}"
        for name in periods
    )
    stack_rows = [
        f"{literal(name)}, in_{name}, {min_max_scale(f'in_{name}', f'extremes.low_{name}', f'extremes.high_{name}')}"
        for name in periods
    ]
    return with_global_aggregate(
        counts, "extremes", f"struct({bounds_expr})"
    ).selectExpr(
        "movie_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (period_name, click_count, importance)",
    )


def click_importance(movies: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each catalogue movie's click count and importance, scaled from 0 (least clicked) to 1 (most clicked)."""
    distinct_clicks = clicks.select("click_id", "movie_id").distinct()
    return _compute_scaled_click_counts(movies, distinct_clicks, {"all": "true"}).drop(
        "period_name"
    )


def compute_click_importance_by_period(
    movies: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute click importance for today, this week, this month and all time, so old favourites do not hide new ones."""
    distinct_clicks = with_reference_time(
        clicks.select("click_id", "movie_id", "clicked_at").distinct(), clicks
    )
    return _compute_scaled_click_counts(
        movies, distinct_clicks, times.reporting_period_conditions("clicked_at", "now")
    )


def bucket_clicks_by_week(clicks: DataFrame) -> DataFrame:
    """Deduplicate clicks and add the ``week_end`` of the week each was received in. The last week ends at ``now``."""
    distinct_clicks = with_reference_time(
        clicks.select("click_id", "search_id", "movie_id", "received_at").distinct(),
        clicks,
    )
    received_micros = "unix_micros(received_at)"
    week_end_expr = f"timestamp_micros({received_micros} + (unix_micros(now) - {received_micros}) % {WEEK_MICROS}) AS week_end"
    return distinct_clicks.selectExpr("*", week_end_expr)


def compute_importance_at_week_start(
    movies: DataFrame, weekly_clicks: DataFrame
) -> DataFrame:
    """Return (movie_id, week_end, importance): each catalogue movie's click importance as of the start of each week."""
    movie_weeks = with_global_aggregate(
        movies.select("movie_id"), "ends", "collect_set(week_end)", weekly_clicks
    )
    counts = movie_weeks.selectExpr("movie_id", "explode(ends) AS week_end").join(
        weekly_clicks.groupBy("movie_id", "week_end").count(),
        ["movie_id", "week_end"],
        "left",
    )
    prior_count_expr = (
        "sum(count) OVER (PARTITION BY movie_id ORDER BY week_end) - count AS earlier"
    )
    counts = counts.fillna(0, "count").selectExpr("*", prior_count_expr)
    bounds = counts.groupBy("week_end").agg(
        *to_columns("min(earlier) AS low", "max(earlier) AS high")
    )
    importance_expr = f"{min_max_scale('earlier', 'low', 'high')} AS importance"
    return join_skewed(counts, bounds, "week_end").selectExpr(
        "movie_id", "week_end", importance_expr
    )


def get_valid_boosts(boosts: DataFrame) -> DataFrame:
    """Return boosts with a paid class and no missing values, each active from ``paid_at`` to ``ends_at`` (exclusive)."""
    valid_boosts = boosts.filter(
        f"movie_id IS NOT NULL AND paid_at IS NOT NULL AND {is_in('boost_class', PAID_CLASSES)}"
    )
    ends_at_expr = times.add_hours("paid_at", BOOST_HOURS)
    return valid_boosts.selectExpr(
        "movie_id", "boost_class", "paid_at", f"{ends_at_expr} AS ends_at"
    )


def faulty_boosts(boosts: DataFrame) -> DataFrame:
    """Return boosts with a missing value or an unknown class, with the rejection reason."""
    reason_expr = f"""CASE WHEN movie_id IS NULL THEN 'no_movie'
                      WHEN paid_at IS NULL THEN 'no_time'
                      WHEN boost_class IS NULL THEN 'no_class'
                      WHEN NOT {is_in('boost_class', (0, *PAID_CLASSES))} THEN 'bad_class' END"""
    return boosts.selectExpr("*", f"{reason_expr} AS reason").filter(
        "reason IS NOT NULL"
    )


def paid_classes(movies: DataFrame, boosts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each catalogue movie's highest active boost class and the time that class expires."""
    active_boosts = with_reference_time(get_valid_boosts(boosts), clicks).filter(
        "paid_at <= now AND now < ends_at"
    )
    top_boosts = active_boosts.groupBy("movie_id").agg(
        *to_columns("max(struct(boost_class, ends_at)) AS best", "count(*) AS boosts")
    )
    return movies.join(top_boosts, "movie_id", "left").selectExpr(
        "movie_id",
        "coalesce(best.boost_class, 0) AS paid_class",
        "coalesce(boosts, 0) AS active_boosts",
        "best.ends_at AS expires_at",
    )


def merge_daily_boosts(valid_boosts: DataFrame) -> DataFrame:
    """Merge boosts with the same movie, class and start date. They always overlap, so they form a single interval.

    This leaves at most three intervals per movie and calendar day, regardless of the number of payments.
    """
    boosts_by_day = valid_boosts.groupBy(
        "movie_id", "boost_class", F.expr(f"{times.utc_date('paid_at')} AS paid_date")
    )
    return boosts_by_day.agg(
        *to_columns("min(paid_at) AS paid_at", "max(ends_at) AS ends_at")
    )


def build_paid_class_timeline(boosts: DataFrame) -> DataFrame:
    """Return (movie_id, valid_from, valid_to, paid_class) for each maximal interval with a constant paid class."""
    boundary_events = merge_daily_boosts(get_valid_boosts(boosts)).selectExpr(
        "movie_id",
        "boost_class",
        "stack(2, paid_at, 1, ends_at, -1) AS (instant, step)",
    )
    delta_exprs = [
        f"sum(if(boost_class = {paid_class}, step, 0)) AS step_{paid_class}"
        for paid_class in PAID_CLASSES
    ]
    window_clause = "OVER (PARTITION BY movie_id ORDER BY instant)"
    active_classes_expr = ", ".join(
        f"if(sum(step_{paid_class}) {window_clause} > 0, {paid_class}, 0)"
        for paid_class in PAID_CLASSES
    )
    return (
        boundary_events.repartition("movie_id")
        .groupBy("movie_id", "instant")
        .agg(*to_columns(*delta_exprs))
        .selectExpr(
            "movie_id", "instant", f"greatest({active_classes_expr}) AS paid_class"
        )
        .selectExpr("*", f"lag(paid_class, 1, 0) {window_clause} AS class_before")
        .filter("paid_class != class_before")
        .selectExpr(
            "movie_id",
            "instant AS valid_from",
            f"lead(instant) {window_clause} AS valid_to",
            "paid_class",
        )
        .filter("paid_class > 0")
    )


def with_ranking_signals(
    hits: DataFrame, movies: DataFrame, boosts: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return the search hits with their three ranking signals: text_score, importance and paid_class."""
    signals = click_importance(movies, clicks).join(
        paid_classes(movies, boosts, clicks), "movie_id"
    )
    signals = signals.select("movie_id", "importance", "paid_class")
    return join_skewed(
        hits.withColumnRenamed("score", "text_score"), signals, "movie_id"
    )


def with_boosted_score(signals: DataFrame) -> DataFrame:
    """Add the heuristic ``score``: the text score boosted up to 2x by clicks and up to 4x by paid class."""
    return signals.selectExpr(
        "*", "text_score * (1 + importance) * (1 + paid_class) AS score"
    )


def count_search_clicks(clicks: DataFrame) -> DataFrame:
    """Count distinct ``clicks`` per saved search and movie."""
    attributed_clicks = clicks.filter("search_id IS NOT NULL AND movie_id IS NOT NULL")
    return attributed_clicks.groupBy("search_id", "movie_id").agg(
        F.expr("count(DISTINCT click_id) AS clicks")
    )


def evaluate_click_ranks(
    searches: DataFrame, hits: DataFrame, clicks: DataFrame, page_size: int = 10
) -> DataFrame:
    """Evaluate a ranking by the rank of the clicked movies among all ``hits`` of each search."""
    order_exprs = [f"0D - {fast_round('score', 6)}", "movie_id"]
    ranked_hits = number_rows(
        hits.select("search_id", "movie_id", "score"),
        order_exprs,
        "hit_rank",
        group=["search_id"],
    )
    click_metrics = (
        count_search_clicks(clicks)
        .join(ranked_hits, ["search_id", "movie_id"], "left")
        .groupBy("search_id")
    )
    click_metrics = click_metrics.agg(
        *to_columns(
            "sum(clicks) AS click_count",
            "sum(clicks) FILTER (WHERE hit_rank IS NOT NULL) AS hit_clicks",
            f"sum(clicks) FILTER (WHERE hit_rank <= {page_size}) AS top_clicks",
            "coalesce(sum(clicks / hit_rank), 0) / sum(clicks) AS mean_reciprocal_rank",
        )
    )
    report = searches.select("search_id").join(click_metrics, "search_id", "left")
    return report.fillna(0, ["click_count", "hit_clicks", "top_clicks"])
