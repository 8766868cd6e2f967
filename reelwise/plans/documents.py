"""Queries that load, validate and update the document collection."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import documents as jobs
from reelwise.jobs.indexing import apply_updates
from reelwise.operators.documents import DOCUMENT_COLUMNS, join_catalogue, look_up
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import copy_to_csv, read_table, read_tables


def catalogue_content_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join description lines to their catalogue title and genres after a CSV round trip."""
    csv_dir = copy_to_csv(spark, data_dir, "movies", "movie_content")
    return join_catalogue(*read_tables(spark, csv_dir, "movies", "movie_content"))


def movie_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collection from CSV files and return one document per movie with an accepted description."""
    csv_dir = copy_to_csv(spark, data_dir, "movies", "movie_content")
    output = jobs.load_documents(spark, csv_dir, new_scratch_path(spark, "collection"))
    return output.read("documents").select(*DOCUMENT_COLUMNS)


def source_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and unmatched ids in each id column of the four source files."""
    csv_dir = copy_to_csv(
        spark, data_dir, "movies", "movie_content", "ratings", "user_profiles"
    )
    return jobs.audit_sources(spark, csv_dir, new_scratch_path(spark, "audit")).read(
        "report"
    )


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected description line with its rejection reason."""
    output = jobs.report_rejected_lines(
        spark, data_dir, new_scratch_path(spark, "rejected")
    )
    return output.read("rejected_lines").drop("content_json")


def content_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the keys and types of the JSON descriptions, and count strings that exceed the keyword length limit."""
    return jobs.infer_mapping(spark, data_dir, new_scratch_path(spark, "mapping")).read(
        "keys"
    )


def first_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of the first five accepted lines and return each with its progress message."""
    output = jobs.load_first_documents(
        spark, data_dir, new_scratch_path(spark, "trial")
    )
    return output.read("progress").select(
        "line_no", "movie_id", "title", "genres", "abstract", "message"
    )


def bulk_actions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a JSON index action for every accepted line, with its batch and its position in the batch file."""
    return jobs.export_bulk_actions(
        spark, data_dir, new_scratch_path(spark, "bulk")
    ).read("actions")


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all document updates and return the collection with each document's version."""
    collection_dir = jobs.load_documents(
        spark, data_dir, new_scratch_path(spark, "collection"), quarantine=False
    ).folder
    return apply_updates(spark, data_dir, collection_dir).read("documents")


def document_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored document, if any, for each request's movie."""
    output = jobs.load_documents(
        spark, data_dir, new_scratch_path(spark, "collection"), quarantine=False
    )
    return look_up(
        output.read("documents"), read_table(spark, data_dir, "like_requests")
    )
