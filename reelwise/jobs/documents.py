"""Jobs that load and update the movie document collection, and report on the quality of its source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators import documents
from reelwise.operators.audit import audit_ids
from reelwise.operators.joins import get_latest_by_key
from reelwise.session import cached, run_in_parallel
from reelwise.sources.store import PendingSnapshot, Snapshot, Store
from reelwise.sources.tables import read_table, read_tables


def _read_movies_and_lines(
    spark: SparkSession, input_dir: str, all_keys: bool = False
) -> tuple[DataFrame, DataFrame]:
    movies, content = read_tables(spark, input_dir, "movies", "movie_content")
    return movies, documents.parse_lines(content, all_keys)


def _sort_for_storage(docs: DataFrame) -> DataFrame:
    """Add the initial version and sort each partition by movie id, so that id lookups can skip most Parquet pages."""
    return documents.with_initial_version(docs).sortWithinPartitions("movie_id")


def load_source_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build documents from the catalogue and descriptions in ``input_dir``, without persisting them."""
    return documents.get_latest_documents(*_read_movies_and_lines(spark, input_dir))


def write_documents(
    snapshot: PendingSnapshot, input_dir: str, quarantine: bool, all_keys: bool = False
) -> DataFrame:
    """Write the "documents" table and, if ``quarantine`` is set, "rejected_lines". Return the stored documents."""
    movies, lines = _read_movies_and_lines(snapshot.spark, input_dir, all_keys)
    docs = _sort_for_storage(documents.get_latest_documents(movies, lines))
    if not quarantine:
        return snapshot.write("documents", docs)
    with cached(lines):
        return snapshot.write_all(
            documents=docs, rejected_lines=documents.rejected_lines(movies, lines)
        )[0]


def upsert_documents(snapshot: PendingSnapshot, updates: DataFrame) -> DataFrame:
    """Upsert updates into the "documents" table, skipping those already applied. Return the changed documents."""
    with cached(documents.parse_updates(updates)) as parsed_updates:
        new_updates = documents.filter_accepted(parsed_updates)
        if "applied_updates" in snapshot:
            new_updates = new_updates.join(
                snapshot.read("applied_updates"), "update_no", "left_anti"
            )
        changed_docs = documents.apply_document_updates(
            snapshot.read("documents"), new_updates
        )
        return run_in_parallel(
            snapshot.spark,
            lambda: snapshot.upsert("documents", changed_docs, ["movie_id"]),
            lambda: snapshot.append(
                "applied_updates", new_updates.select("update_no").distinct()
            ),
            lambda: snapshot.upsert(
                "rejected_updates",
                documents.rejected_updates(parsed_updates),
                ["update_no"],
            ),
        )[0]


def load_documents(
    spark: SparkSession, input_dir: str, output_dir: str, quarantine: bool = True
) -> Snapshot:
    """Overwrite the collection with one document per movie, optionally quarantining rejected lines with a reason."""
    with Store(spark, output_dir).replace() as snapshot:
        write_documents(snapshot, input_dir, quarantine)
    return snapshot


def load_first_documents(
    spark: SparkSession, input_dir: str, output_dir: str, count: int = 5
) -> Snapshot:
    """Run a trial load of the first ``count`` accepted lines, and record a progress message for each."""
    lines = documents.get_accepted_lines(*_read_movies_and_lines(spark, input_dir))
    with Store(spark, output_dir).replace() as snapshot:
        lines = snapshot.write("progress", documents.take_first_lines(lines, count))
        snapshot.write(
            "documents",
            _sort_for_storage(get_latest_by_key(lines, ["movie_id"], "line_no")),
        )
    return snapshot


def report_rejected_lines(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Quarantine rejected description lines with their raw content, and count them by rejection reason."""
    movies, content = read_tables(spark, input_dir, "movies", "movie_content")
    validation_results = documents.parse_lines(content).select(
        "line_no", "movie_id", "reason"
    )
    with Store(spark, output_dir).replace() as snapshot, cached(validation_results):
        rejected_lines = documents.rejected_lines(movies, validation_results).join(
            content.drop("movie_id"), "line_no"
        )
        rejected_lines = snapshot.write("rejected_lines", rejected_lines)
        snapshot.write(
            "reason_counts",
            rejected_lines.groupBy("reason").agg(F.expr("count(*) AS line_count")),
        )
    return snapshot


def infer_mapping(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Infer a mapping from the keys of the JSON descriptions, and report keys with mixed value types."""
    with Store(spark, output_dir).replace() as snapshot:
        key_stats = snapshot.write(
            "keys",
            documents.profile_json_keys(read_table(spark, input_dir, "movie_content")),
        )
        mapping = documents.inferred_mapping(key_stats.filter("string_values > 0"))
        snapshot.write_all(
            mapping=mapping, mixed_keys=documents.find_mixed_type_keys(key_stats)
        )
    return snapshot


def export_bulk_actions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    batch_size: int = 10_000,
    batches_per_step: int = 10_000,
) -> Snapshot:
    """Write bulk index actions as one JSON Lines file per batch.

    An interrupted export resumes after its last committed step.
    """
    store = Store(spark, output_dir)
    export_params = {"input_dir": input_dir, "batch_size": batch_size}
    progress = store.snapshot().properties
    if (
        progress.get("request") != export_params
        or progress["batches_written"] == progress["batches"]
    ):
        movies, lines = _read_movies_and_lines(spark, input_dir)
        with store.replace() as snapshot, cached(lines):
            actions, _ = snapshot.write_all(
                actions=documents.build_bulk_actions(
                    documents.get_accepted_lines(movies, lines),
                    "movies",
                    "movie",
                    batch_size,
                ),
                skipped_lines=documents.rejected_lines(movies, lines).filter(
                    "reason != 'replaced'"
                ),
            )
            snapshot.properties.update(
                request=export_params,
                batches=-(-actions.count() // batch_size),
                batches_written=0,
            )
        progress = snapshot.properties
    for start in range(
        progress["batches_written"], progress["batches"], batches_per_step
    ):
        end = min(start + batches_per_step, progress["batches"])
        with store.update() as snapshot:
            step_actions = snapshot.read("actions").filter(
                f"batch_no >= {start} AND batch_no < {end}"
            )
            partitioned_actions = step_actions.repartition(
                "batch_no"
            ).sortWithinPartitions("batch_no", "slot_no")
            snapshot.append(
                "batches",
                partitioned_actions.select("action_json", "batch_no"),
                "text",
                partition_by=["batch_no"],
            )
            snapshot.properties["batches_written"] = end
    return store.snapshot()


def audit_sources(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Report missing, duplicate and unmatched ids across the four source tables."""
    table_names = ("movies", "movie_content", "ratings", "user_profiles")
    movies, content, ratings, profiles = read_tables(spark, input_dir, *table_names)
    movie_id_report = audit_ids(
        "movie_id",
        {"movies": movies, "movie_content": content, "ratings": ratings},
        [
            ("movies", "movie_content"),
            ("movie_content", "movies"),
            ("ratings", "movies"),
        ],
    )
    user_id_report = audit_ids(
        "user_id",
        {"ratings": ratings, "user_profiles": profiles},
        [("ratings", "user_profiles"), ("user_profiles", "ratings")],
    )
    with Store(spark, output_dir).replace() as snapshot:
        snapshot.write("report", movie_id_report.union(user_id_report))
    return snapshot
