"""Movie search and recommendation as Spark jobs. Each command's options map to the parameters of its job."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelwise import console
from reelwise.jobs import (
    collaborative,
    documents,
    importance,
    importing,
    indexing,
    models,
    ratings,
    search,
)
from reelwise.operators import analysis
from reelwise.session import build_session
from reelwise.sources.store import Snapshot, Store
from reelwise.sources.tables import read_table
from reelwise.streaming import clicks as click_streams
from reelwise.streaming import documents as document_streams
from reelwise.streaming import ratings as rating_streams
from reelwise.streaming.runner import StreamOutput, read_stream

MAPPINGS = {
    "full": analysis.FULL_MAPPING,
    "search": analysis.SEARCH_MAPPING,
    "plain": analysis.PLAIN_MAPPING,
    "keyword": analysis.KEYWORD_MAPPING,
    "dynamic": analysis.DYNAMIC_MAPPING,
}

# Job name -> (job function, streaming input tables, static input tables).
STREAMING_JOBS = {
    "documents": (document_streams.keep_documents, ["document_updates"], []),
    "alerts": (document_streams.raise_alerts, ["document_updates"], ["saved_searches"]),
    "current-ratings": (rating_streams.keep_current_ratings, ["rating_uploads"], []),
    "user-means": (rating_streams.keep_user_means, ["ratings"], []),
    "popular-movies": (rating_streams.keep_popular_movies, ["ratings"], []),
    "daily-clicks": (click_streams.keep_daily_clicks, ["result_clicks"], []),
    "paid-clicks": (
        click_streams.keep_paid_clicks,
        ["result_clicks", "paid_boosts"],
        [],
    ),
}


def stream(
    spark: SparkSession,
    job: str,
    input_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> Snapshot:
    """Run a streaming job on the available files or, given a trigger interval such as "1 minute", until stopped."""
    if job not in STREAMING_JOBS:
        raise ValueError(
            f"unknown streaming job {job!r}; choose from {', '.join(STREAMING_JOBS)}"
        )
    run_job, streaming_tables, static_tables = STREAMING_JOBS[job]
    return run_job(
        StreamOutput(spark, output_dir, interval),
        *(
            read_stream(spark, input_dir, name, files_per_batch)
            for name in streaming_tables
        ),
        *(read_table(spark, input_dir, name) for name in static_tables),
    )


def query(spark: SparkSession, name: str, input_dir: str, output_dir: str) -> Snapshot:
    """Run a predefined query, such as "collaborative.nearest_users", and publish its output as the "result" table."""
    run_query = pkgutil.resolve_name(f"reelwise.plans.{name}")
    return Store(spark, output_dir).publish(result=run_query(spark, input_dir))


COMMANDS = [
    importing.import_csv,
    documents.audit_sources,
    documents.infer_mapping,
    documents.report_rejected_lines,
    documents.load_first_documents,
    documents.load_documents,
    documents.export_bulk_actions,
    indexing.index_movies,
    indexing.index_inferred,
    indexing.remap_index,
    indexing.apply_updates,
    indexing.list_heaviest_terms,
    indexing.save_stop_list,
    indexing.save_stem_dictionary,
    indexing.weigh_page_terms,
    indexing.index_pages,
    search.answer_searches,
    search.search_pages,
    search.find_similar_movies,
    search.list_related_movies,
    search.answer_like_requests,
    ratings.list_popular_movies,
    ratings.compute_user_means,
    ratings.export_rating_profiles,
    ratings.ingest_uploads,
    ratings.store_current_ratings,
    ratings.merge_uploads,
    collaborative.export_similarity,
    collaborative.export_similarity_with_self,
    collaborative.predict_ratings,
    collaborative.predict_requests,
    collaborative.recommend_movies,
    collaborative.list_neighbours,
    collaborative.list_neighbour_chunks,
    collaborative.list_profile_chunks,
    collaborative.store_similarity,
    collaborative.refresh_similarity,
    importance.assign_paid_classes,
    importance.trace_paid_classes,
    models.train_biases,
    models.evaluate_factors,
    models.recommend_by_factors,
    models.classify_genres,
    models.cluster_abstracts,
    models.learn_search_ranking,
    stream,
    query,
    console.find,
    console.explain,
    console.terms,
    console.like,
    console.show,
    console.describe,
    console.drop,
    console.list_unused,
]


def _mapping(text: str) -> analysis.Mapping:
    """Parse a mapping name, a JSON object of fields, or a JSON object with "tokenizers" and "fields" keys."""
    if text in MAPPINGS:
        return MAPPINGS[text]
    settings = json.loads(text)
    if "tokenizers" in settings:
        return analysis.parse_mapping(settings["fields"], settings["tokenizers"])
    return analysis.parse_mapping(settings)


# argparse settings by parameter type annotation. Unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    analysis.Mapping: {
        "type": _mapping,
        "help": f"{', '.join(MAPPINGS)}, or a JSON object of fields and analyzers",
    },
}


def _add_command(subparsers, job: Callable) -> None:
    docstring = inspect.getdoc(job)
    command = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=docstring.splitlines()[0],
        description=docstring,
    )
    command.set_defaults(run=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        kwargs = {
            "help": None if required else "default: %(default)s",
            **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        }
        option = f"--{parameter.name.replace('_', '-')}"
        command.add_argument(
            option, required=required, default=parameter.default, **kwargs
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the tables and properties it published."""
    parser = argparse.ArgumentParser(prog="reelwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        _add_command(subparsers, job)
    options = vars(parser.parse_args(argv))
    snapshot = options.pop("run")(build_session(), **options)
    if snapshot is not None:
        tables = {name: snapshot.paths(name) for name in sorted(snapshot.tables)}
        print(
            json.dumps({"tables": tables, "properties": snapshot.properties}, indent=2)
        )
