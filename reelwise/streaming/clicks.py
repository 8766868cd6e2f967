"""Click stream jobs. Deduplication state never expires, since a duplicate click can arrive arbitrarily late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions import times
from reelwise.functions.core import to_columns
from reelwise.operators.importance import (
    PAID_CLASSES,
    merge_daily_boosts,
    get_valid_boosts,
)
from reelwise.operators.joins import join_skewed
from reelwise.sources.store import PendingSnapshot, Snapshot
from reelwise.streaming.runner import StreamOutput

MAX_LATENESS_HOURS = 24

_CLICK_DATE_EXPR = f"{times.utc_date('clicked_at')} AS click_date"
_MOVIE_DAY_KEY = ["movie_id", "click_date"]


def keep_daily_clicks(output: StreamOutput, result_clicks: DataFrame) -> Snapshot:
    """Maintain daily click counts per movie and each day's maximum count. Quarantine late and incomplete clicks."""
    reason_expr = f"""CASE WHEN movie_id IS NULL OR clicked_at IS NULL THEN 'incomplete'
                      WHEN received_at > {times.add_hours('clicked_at', MAX_LATENESS_HOURS)} THEN 'late' END"""
    flagged_clicks = result_clicks.selectExpr("*", f"{reason_expr} AS reason")
    valid_clicks = flagged_clicks.filter("reason IS NULL").dropDuplicates(["click_id"])
    counts = valid_clicks.groupBy(F.expr(_CLICK_DATE_EXPR), "movie_id").agg(
        F.expr("count(*) AS click_count")
    )

    def upsert_daily_counts(draft: PendingSnapshot, updated_counts: DataFrame) -> None:
        updated_counts = draft.upsert("counts", updated_counts, _MOVIE_DAY_KEY)
        # Counts only increase, so a day's maximum is either its previous maximum or one of the updated counts.
        max_candidates = updated_counts.selectExpr("click_date", "click_count AS most")
        if "leaders" in draft:
            max_candidates = max_candidates.union(draft.read("leaders"))
        draft.write(
            "leaders",
            max_candidates.groupBy("click_date").agg(F.expr("max(most) AS most")),
        )

    output.maintain(counts, upsert_daily_counts)
    output.set_aside(
        "unused_clicks",
        flagged_clicks.filter("reason IS NOT NULL").dropDuplicates(["click_id"]),
    )
    return output.wait()


def get_daily_leaderboard(snapshot: Snapshot) -> DataFrame:
    """Return (click_date, movie_id, click_count, share) from the tables that ``keep_daily_clicks`` maintains."""
    leaderboard = join_skewed(
        snapshot.read("counts"), snapshot.read("leaders"), "click_date"
    )
    return leaderboard.selectExpr(
        "click_date", "movie_id", "click_count", "click_count / most AS share"
    )


def keep_paid_clicks(
    output: StreamOutput, result_clicks: DataFrame, paid_boosts: DataFrame
) -> Snapshot:
    """Maintain click counts per movie and paid boost class.

    A payment may arrive long after the clicks it covers and move them to a higher class. Clicks and payments are
    therefore appended to an event log, and each batch recomputes the (movie, day) pairs it affects. A stream-stream
    join would hold all clicks of a popular movie under one state key, and pair each with all of the movie's payments.
    """
    valid_clicks = result_clicks.filter(
        "movie_id IS NOT NULL AND clicked_at IS NOT NULL"
    ).dropDuplicates(["click_id"])
    events = valid_clicks.selectExpr("movie_id", "clicked_at", _CLICK_DATE_EXPR)
    output.maintain(
        events.unionByName(get_valid_boosts(paid_boosts), allowMissingColumns=True),
        _count_paid_clicks,
    )
    return output.wait()


def _explode_payments_by_day(events: DataFrame) -> DataFrame:
    """Explode the payment events into one row for each day that their boost period overlaps."""
    day_expr = f"explode(sequence(unix_date(paid_date), unix_date({times.utc_date('ends_at')}))) AS day"
    boost_days = merge_daily_boosts(events.filter("paid_at IS NOT NULL")).selectExpr(
        "*", day_expr
    )
    return boost_days.selectExpr("*", "date_from_unix_date(day) AS click_date")


def _assign_boost_classes(events: DataFrame, movie_days: DataFrame) -> DataFrame:
    """Return the boosted clicks for the given (movie, day) pairs, each with its highest active boost class."""
    # On a given day, a class is active until the last boost from an earlier day ends, and from the first new boost on.
    bound_exprs, when_clauses = [], []
    for boost_class in sorted(PAID_CLASSES, reverse=True):
        bound_exprs.append(
            f"max(ends_at) FILTER (WHERE boost_class = {boost_class} AND paid_date < click_date) AS until_{boost_class}"
        )
        bound_exprs.append(
            f"min(paid_at) FILTER (WHERE boost_class = {boost_class} AND paid_date = click_date) AS from_{boost_class}"
        )
        when_clauses.append(
            f"WHEN clicked_at < until_{boost_class} OR clicked_at >= from_{boost_class} THEN {boost_class}"
        )
    boost_bounds = (
        _explode_payments_by_day(events)
        .groupBy(*_MOVIE_DAY_KEY)
        .agg(*to_columns(*bound_exprs))
        .join(movie_days, _MOVIE_DAY_KEY, "left_semi")
    )
    clicks = join_skewed(
        events.filter("click_date IS NOT NULL").select(*_MOVIE_DAY_KEY, "clicked_at"),
        boost_bounds,
        _MOVIE_DAY_KEY,
    )
    return clicks.selectExpr(
        "*", f"CASE {' '.join(when_clauses)} END AS paid_class"
    ).filter("paid_class IS NOT NULL")


def _count_paid_clicks(draft: PendingSnapshot, batch: DataFrame) -> None:
    event_date_expr = f"nvl(click_date, {times.utc_date('paid_at')})"
    new_events = draft.append("events", batch.sortWithinPartitions("click_date"))
    (min_epoch_day,) = new_events.selectExpr(
        f"nvl(min(unix_date({event_date_expr})), 0)"
    ).first()
    affected_keys = (
        new_events.select(*_MOVIE_DAY_KEY)
        .union(_explode_payments_by_day(new_events).select(*_MOVIE_DAY_KEY))
        .distinct()
    )
    # The event log is sorted by day, so older data is skipped unless a late payment or click affects it.
    min_date_expr = f"date_from_unix_date({min_epoch_day})"
    events = draft.read("events").filter(
        f"click_date >= {min_date_expr} OR ends_at >= {times.utc_midnight(min_date_expr)}"
    )

    daily_counts = _assign_boost_classes(events, affected_keys).groupBy(
        *_MOVIE_DAY_KEY, "paid_class"
    )
    daily_counts = daily_counts.agg(
        *to_columns("count(*) AS click_count", "max(clicked_at) AS last_clicked_at")
    )
    updated_counts = draft.upsert("daily_counts", daily_counts, _MOVIE_DAY_KEY)
    totals = (
        draft.read("daily_counts")
        .join(updated_counts, "movie_id", "left_semi")
        .groupBy("movie_id", "paid_class")
    )
    totals = totals.agg(
        *to_columns(
            "sum(click_count) AS click_count", "max(last_clicked_at) AS last_clicked_at"
        )
    )
    draft.upsert("counts", totals, ["movie_id"])
