"""Build one document per movie from the catalogue and its JSON descriptions."""

from pyspark.sql import DataFrame

from reelwise.functions import json_objects
from reelwise.functions.core import to_columns, is_in, literal, evaluate_once
from reelwise.operators.joins import join_skewed, get_latest_by_key, filter_by_keys
from reelwise.operators.ranking import number_rows

DOCUMENT_COLUMNS = ["movie_id", "title", "genres", "abstract", "subject", "starring"]
KEYWORD_MAX_LENGTH = 256

_GENRES_EXPR = "replace(genres, '|', ',') AS genres"
_CATALOGUE_FIELDS = ("title", "genres")


def normalize_catalogue(movies: DataFrame) -> DataFrame:
    """Return the movies with comma-separated genres."""
    return movies.selectExpr("movie_id", "title", _GENRES_EXPR)


def join_catalogue(movies: DataFrame, content: DataFrame) -> DataFrame:
    """Join the unparsed description lines of catalogue movies with their title and genres."""
    return content.join(normalize_catalogue(movies), "movie_id").select(
        "line_no", "movie_id", "title", "genres", "content_json"
    )


def _parse_content(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Add the document fields parsed from ``content_json``, and a rejection ``reason`` for invalid rows."""
    return df.selectExpr(
        "*", f"{evaluate_once(json_objects.members('content_json'))} AS members"
    ).selectExpr(
        *df.columns,
        *extra_exprs,
        f"{json_objects.as_string(json_objects.get_value('members', 'abstract'))} AS abstract",
        f"{json_objects.as_string_array(json_objects.get_value('members', 'subject'))} AS subject",
        f"{json_objects.as_string_array(json_objects.get_value('members', 'starring'))} AS starring",
        f"""CASE WHEN movie_id IS NULL THEN 'no_id'
                 WHEN members IS NULL THEN 'bad_json'
                 WHEN NOT {json_objects.has_key('members', 'abstract')} THEN 'no_abstract' END AS reason""",
    )


def parse_lines(content: DataFrame, include_all_keys: bool = False) -> DataFrame:
    """Parse each description line, setting ``reason`` if it is invalid regardless of the catalogue.

    With ``include_all_keys``, ``json_fields`` lists each top-level key as (key_name, strings).
    """
    field_lambda = f"entry -> struct(entry.key AS key_name, {json_objects.as_string_array('entry.value')} AS strings)"
    extra_exprs = (
        [
            f"transform({json_objects.deduplicate_members('members')}, {field_lambda}) AS json_fields"
        ]
        if include_all_keys
        else []
    )
    return _parse_content(content, *extra_exprs).drop("content_json")


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Keep the parsed lines or updates that have no rejection reason."""
    return parsed.filter("reason IS NULL").drop("reason", "content_json")


def get_accepted_lines(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each valid parsed line of a catalogue movie as a full document, including superseded lines."""
    return join_skewed(
        filter_accepted(lines), normalize_catalogue(movies), "movie_id"
    ).select("line_no", *DOCUMENT_COLUMNS)


def _get_document_columns(df: DataFrame) -> list[str]:
    return (
        [*DOCUMENT_COLUMNS, "json_fields"]
        if "json_fields" in df.columns
        else DOCUMENT_COLUMNS
    )


def get_latest_documents(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one document per catalogue movie, taking all parsed fields from its latest valid line."""
    latest_lines = get_latest_by_key(filter_accepted(lines), ["movie_id"], "line_no")
    return latest_lines.join(normalize_catalogue(movies), "movie_id").select(
        *_get_document_columns(lines)
    )


def rejected_lines(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Return (line_no, movie_id, reason) for each parsed line that does not produce a document."""
    latest_line_numbers = (
        filter_accepted(lines)
        .groupBy("movie_id")
        .agg(*to_columns("max(line_no) AS winner"))
    )
    known_movies = movies.selectExpr("movie_id", "true AS is_known").join(
        latest_line_numbers, "movie_id", "left"
    )
    reason_expr = "if(is_known OR movie_id IS NULL, nvl(reason, 'replaced'), 'unknown_movie') AS reason"
    rejected_lines = join_skewed(lines, known_movies, "movie_id", "left").filter(
        "NOT line_no <=> winner"
    )
    return rejected_lines.selectExpr("line_no", "movie_id", reason_expr)


def take_first_lines(lines: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` accepted lines, each with a progress message."""
    first_lines = lines.orderBy("line_no").limit(count)
    return first_lines.selectExpr(
        "*",
        "format_string('Loading movie %d:%s', movie_id, coalesce(title, '')) AS message",
    )


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse the document fields of each update. ``reason`` is null for accepted updates."""
    return _parse_content(
        updates.selectExpr(
            "update_no", "movie_id", "title", _GENRES_EXPR, "content_json"
        )
    )


def rejected_updates(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated rejected updates with their raw content and reason. Supports streaming input."""
    rejected = parsed.filter("reason IS NOT NULL").select(
        "update_no", "movie_id", "reason", "content_json"
    )
    return rejected.dropDuplicates(["update_no"])


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each movie's latest accepted update, with the update count as ``doc_version``. Supports streaming input."""
    latest_updates = get_latest_by_key(
        updates.dropDuplicates(["update_no"]),
        ["movie_id"],
        "update_no",
        "count(*) AS doc_version",
    )
    return latest_updates.selectExpr(
        *DOCUMENT_COLUMNS, "doc_version", "update_no AS last_update_no"
    )


def with_initial_version(documents: DataFrame) -> DataFrame:
    """Add the version tracking columns to newly loaded documents."""
    return documents.selectExpr(
        *_get_document_columns(documents),
        "1L AS doc_version",
        "bigint(NULL) AS last_update_no",
    )


def apply_document_updates(
    stored_documents: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the documents to upsert for the accepted updates. An older update never overwrites a newer one."""
    versions = stored_documents.join(updates, "movie_id", "left_semi").unionByName(
        get_latest_updates(updates)
    )
    order_expr = "struct(last_update_no IS NOT NULL, last_update_no)"
    merged = get_latest_by_key(
        versions, ["movie_id"], order_expr, "sum(doc_version) AS versions"
    )
    return merged.selectExpr(
        *DOCUMENT_COLUMNS, "versions AS doc_version", "last_update_no"
    )


def look_up(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join each request to its document on ``movie_id``, with an ``is_found`` flag."""
    requested_documents = filter_by_keys(documents, requests, "movie_id").selectExpr(
        *DOCUMENT_COLUMNS, "true AS is_stored"
    )
    results = join_skewed(
        requests.select("request_id", "movie_id"),
        requested_documents,
        "movie_id",
        "left",
    )
    return results.selectExpr(
        "request_id",
        "movie_id",
        "is_stored IS NOT NULL AS is_found",
        *DOCUMENT_COLUMNS[1:],
    )


def build_bulk_actions(
    lines: DataFrame, index_name: str, type_name: str, batch_size: int
) -> DataFrame:
    """Build one JSON index action per accepted line, assigned to batches of ``batch_size`` in line order."""

    def build_action_expr(*array_cols: str) -> str:
        source = f"struct({', '.join(['abstract', 'title', 'genres', *array_cols])})"
        header = f"'_index', {literal(index_name)}, '_type', {literal(type_name)}, '_id', movie_id"
        return f"to_json(named_struct({header}, '_source', {source}), map('ignoreNullFields', 'false'))"

    actions = lines.selectExpr(
        "line_no",
        "movie_id",
        f"""CASE WHEN subject IS NULL AND starring IS NULL THEN {build_action_expr()}
                 WHEN subject IS NULL THEN {build_action_expr('starring')}
                 WHEN starring IS NULL THEN {build_action_expr('subject')}
                 ELSE {build_action_expr('subject', 'starring')} END AS action_json""",
    )
    return number_rows(actions, ["line_no"], "place").selectExpr(
        "line_no",
        "movie_id",
        f"(place - 1) DIV {batch_size} AS batch_no",
        f"int((place - 1) % {batch_size}) AS slot_no",
        "action_json",
    )


def profile_json_keys(content: DataFrame) -> DataFrame:
    """Count lines, strings and strings longer than ``KEYWORD_MAX_LENGTH`` per top-level key and JSON type."""
    entries = content.selectExpr(
        f"{evaluate_once(json_objects.members('content_json'))} AS members"
    ).selectExpr(f"inline({json_objects.deduplicate_members('members')})")
    values = entries.selectExpr(
        "key AS key_name",
        f"{json_objects.json_type('value')} AS json_type",
        f"coalesce({json_objects.as_string_array('value')}, array()) AS strings",
    )
    return values.groupBy("key_name", "json_type").agg(
        *to_columns(
            "count(*) AS line_count",
            "sum(size(strings)) AS string_values",
            f"sum(size(filter(strings, text -> length(text) > {KEYWORD_MAX_LENGTH}))) AS long_values",
        )
    )


def extract_string_fields(documents: DataFrame) -> DataFrame:
    """Return (movie_id, key_name, strings) for each field that contains a string. Requires ``json_fields``.

    The catalogue's title and genres override JSON keys with the same names.
    """
    catalogue_fields_expr = ", ".join(
        f"struct('{key}' AS key_name, array_compact(array({key})) AS strings)"
        for key in _CATALOGUE_FIELDS
    )
    json_fields_expr = f"filter(json_fields, field -> NOT {is_in('field.key_name', _CATALOGUE_FIELDS)})"
    return documents.selectExpr(
        "movie_id",
        f"inline(concat(array({catalogue_fields_expr}), {json_fields_expr}))",
    ).filter("size(strings) > 0")


def inferred_mapping(string_keys: DataFrame) -> DataFrame:
    """Map each ``key_name`` that holds strings to an analyzed text field with a keyword sub-field."""
    keys = string_keys.select("key_name").distinct()
    return keys.selectExpr(
        "key_name AS field_name",
        "'text' AS field_type",
        "concat(key_name, '.keyword') AS keyword_field",
        f"{KEYWORD_MAX_LENGTH} AS keyword_max_length",
    )


def find_mixed_type_keys(key_profile: DataFrame) -> DataFrame:
    """Return the keys that occur with more than one JSON type."""
    types_by_key = key_profile.groupBy("key_name").agg(
        *to_columns("sort_array(collect_list(json_type)) AS json_types")
    )
    return types_by_key.filter("size(json_types) > 1")
