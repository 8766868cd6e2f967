"""Document update stream jobs. No watermark is set, because late updates must never be dropped."""

from pyspark.sql import DataFrame

from reelwise.operators import documents, search
from reelwise.operators.analysis import SEARCH_MAPPING, analyze
from reelwise.operators.index import TERM_KEY
from reelwise.operators.joins import join_skewed
from reelwise.sources.scratch import materialize
from reelwise.sources.store import PendingSnapshot, Snapshot
from reelwise.streaming.runner import StreamOutput


def keep_documents(output: StreamOutput, document_updates: DataFrame) -> Snapshot:
    """Maintain the latest version of each document, tolerating duplicate and out-of-order updates."""
    parsed_updates = documents.parse_updates(document_updates)
    latest_updates = documents.get_latest_updates(
        documents.filter_accepted(parsed_updates)
    )
    output.maintain(
        latest_updates,
        lambda draft, batch: draft.upsert("documents", batch, ["movie_id"]),
    )
    output.set_aside("rejected_updates", documents.rejected_updates(parsed_updates))
    return output.wait()


def raise_alerts(
    output: StreamOutput, document_updates: DataFrame, saved_searches: DataFrame
) -> Snapshot:
    """Append one alert per update for each saved match or phrase search that matches the updated document."""
    phrase_terms = search.extract_query_terms(
        search.filter_by_kind(saved_searches, "phrase"), SEARCH_MAPPING
    )
    match_terms = search.extract_query_terms(
        search.filter_by_kind(saved_searches, "match"), SEARCH_MAPPING
    )
    # A match search is an OR of single-term phrases, so phrase matching handles both kinds.
    query_terms = materialize(
        phrase_terms.union(
            match_terms.selectExpr("search_id", *TERM_KEY, "array(0)", "1L")
        )
    )
    update_key = ["update_no", "movie_id"]

    def append_alerts(draft: PendingSnapshot, batch: DataFrame) -> None:
        matched_terms = join_skewed(
            analyze(batch, SEARCH_MAPPING, update_key), query_terms, TERM_KEY
        )
        alerts = search.find_phrase_occurrences(
            matched_terms.repartition("update_no"), update_key
        )
        draft.append(
            "alerts", alerts.select("update_no", "search_id", "movie_id").distinct()
        )

    accepted_updates = documents.filter_accepted(
        documents.parse_updates(document_updates.dropDuplicates(["update_no"]))
    )
    output.maintain(accepted_updates, append_alerts)
    return output.wait()
