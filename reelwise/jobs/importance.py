"""Jobs that compute the current and historical paid importance classes of movies."""

from pyspark.sql import SparkSession

from reelwise.operators import importance
from reelwise.sources.store import Snapshot, Store
from reelwise.sources.tables import read_table, read_tables


def assign_paid_classes(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Assign each movie its active paid class, and report invalid boosts."""
    movies, boosts, clicks = read_tables(
        spark, input_dir, "movies", "paid_boosts", "result_clicks"
    )
    paid_classes = importance.paid_classes(movies, boosts, clicks)
    return Store(spark, output_dir).publish(
        paid_classes=paid_classes, faulty_boosts=importance.faulty_boosts(boosts)
    )


def trace_paid_classes(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Resolve overlapping boosts into a timeline of paid classes for each movie."""
    timeline = importance.build_paid_class_timeline(
        read_table(spark, input_dir, "paid_boosts")
    )
    return Store(spark, output_dir).publish(timeline=timeline)
