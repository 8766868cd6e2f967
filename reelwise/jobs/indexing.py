"""Jobs that build, rebuild and update stored indexes, along with their stop lists and stem dictionaries."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.core import is_in
from reelwise.jobs.documents import (
    load_source_documents,
    write_documents,
    upsert_documents,
)
from reelwise.operators import analysis, documents, index, pages
from reelwise.operators.analysis import FULL_MAPPING, Mapping
from reelwise.operators.index import TERM_KEY, FieldTotals, Index
from reelwise.operators.joins import join_skewed
from reelwise.session import run_in_parallel, min_shuffle_partitions
from reelwise.sources.store import PendingSnapshot, Snapshot, Store
from reelwise.sources.tables import read_table, get_table_size_bytes

# Searches embed the mapping in the query plan, so limit the number of keys loaded from an inferred mapping.
MAX_SEARCHED_KEYS = 500
# Each task sorts the postings of its documents, which are many times larger than the source text.
DOCUMENT_BYTES_PER_TASK = 4 * 1024 * 1024
# Input file bytes per partition for the other shuffles involved in building or searching an index.
FILE_BYTES_PER_PARTITION = 8 * 1024 * 1024


def load_index(snapshot: Snapshot) -> Index:
    """Load the index from a snapshot, along with the mapping it was built with."""
    if "mapping" in snapshot and "postings" in snapshot:
        return load_inferred_index(snapshot)
    if "mapping" not in snapshot.properties:
        raise FileNotFoundError(f"{snapshot.folder} holds no index")
    return Index(
        key=snapshot.properties["key"],
        mapping=analysis.parse_mapping(snapshot.properties["mapping"]),
        postings=snapshot.read("postings"),
        terms=snapshot.read("terms"),
        fields={
            name: FieldTotals(**totals)
            for name, totals in snapshot.properties["fields"].items()
        },
        stop_lists=snapshot.read("stop_lists") if "stop_lists" in snapshot else None,
        sorted_by_term=True,
        documents=snapshot.read("documents") if "documents" in snapshot else None,
    )


def load_inferred_index(snapshot: Snapshot, keys: Sequence[str] | None = None) -> Index:
    """Load the index written by ``index_inferred``, optionally restricted to ``keys``.

    Keyword sub-fields are named "<key>.keyword".
    """
    key_filter = "true" if keys is None else is_in("field_name", keys)
    field_names = [
        row.field_name
        for row in snapshot.read("mapping")
        .filter(key_filter)
        .take(MAX_SEARCHED_KEYS + 1)
    ]
    if len(field_names) > MAX_SEARCHED_KEYS:
        raise ValueError(
            f"the mapping has over {MAX_SEARCHED_KEYS} keys; open the index for some of them"
        )
    qualified_name = F.expr(
        "if(field_type = 'keyword', concat(field_name, '.keyword'), field_name)"
    )
    postings, terms, fields = (
        snapshot.read(name)
        .filter(key_filter)
        .withColumn("field_name", qualified_name)
        .drop("field_type")
        for name in ("postings", "terms", "fields")
    )
    field_totals = {name: FieldTotals(*stats) for name, *stats in fields.collect()}
    return Index(
        "movie_id",
        analysis.build_dynamic_mapping(*field_names),
        postings,
        terms,
        field_totals,
        sorted_by_term=True,
    )


def _record_field_stats(
    snapshot: PendingSnapshot, fields: dict[str, FieldTotals]
) -> None:
    snapshot.properties["fields"] = {
        name: totals._asdict() for name, totals in fields.items()
    }


def _write_postings(
    snapshot: PendingSnapshot, postings: DataFrame, mapping: Mapping, key: str
) -> None:
    """Write the postings, their term and field statistics, and the mapping.

    Postings stay partitioned by document and are sorted by term within each file. This avoids a shuffle and skew from
    hot terms, and allows Parquet page pruning.
    """
    stored_postings = snapshot.write("postings", postings.sortWithinPartitions("term"))
    run_in_parallel(
        snapshot.spark,
        lambda: snapshot.write(
            "terms",
            index.compute_term_totals(stored_postings).sortWithinPartitions("term"),
        ),
        lambda: _record_field_stats(
            snapshot, index.collect_field_totals(stored_postings, key)
        ),
    )
    snapshot.properties.update(key=key, mapping=analysis.serialize_mapping(mapping))


def _repartition_documents(snapshot: PendingSnapshot, mapping: Mapping) -> DataFrame:
    """Repartition the snapshot's documents to bound the partition size. Small collections are not repartitioned.

    Size is measured on the mapped text rather than on disk, since repetitive text compresses to files far smaller than
    its postings.
    """
    docs = snapshot.read("documents")
    mapped_columns = sorted({f"`{name.split('.')[0]}`" for name in mapping})
    (text_bytes,) = docs.select(
        F.sum(F.octet_length(F.concat_ws(" ", *mapped_columns)))
    ).first()
    num_tasks = (text_bytes or 0) // DOCUMENT_BYTES_PER_TASK
    default_parallelism = snapshot.spark.sparkContext.defaultParallelism
    return (
        docs.repartition(max(num_tasks + 1, default_parallelism), "movie_id")
        if num_tasks
        else docs
    )


def _index_documents(
    snapshot: PendingSnapshot, mapping: Mapping, stop_lists_dir: str | None
) -> None:
    """Index the snapshot's documents. Stop lists are copied into the index, since the originals may change later."""
    stop_lists = None
    if list_names := {
        analyzer.stop_list for analyzer in mapping.values() if analyzer.stop_list
    }:
        source = (
            Store(snapshot.spark, stop_lists_dir).snapshot()
            if stop_lists_dir
            else snapshot
        )
        stop_lists = snapshot.write(
            "stop_lists",
            source.read("stop_lists").filter(is_in("list_name", sorted(list_names))),
        )
        if missing := list_names - {
            row.list_name for row in stop_lists.select("list_name").distinct().collect()
        }:
            raise ValueError(f"no stop list is named {', '.join(sorted(missing))}")
    postings = analysis.analyze(
        _repartition_documents(snapshot, mapping), mapping, ["movie_id"], stop_lists
    )
    _write_postings(snapshot, postings, mapping, "movie_id")


def index_movies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    mapping: Mapping = FULL_MAPPING,
    quarantine: bool = True,
    stop_lists_dir: str | None = None,
) -> Snapshot:
    """Rebuild the index's documents, postings and statistics from a full load, using the given mapping."""
    input_bytes = sum(
        get_table_size_bytes(spark, input_dir, name)
        for name in ("movies", "movie_content")
    )
    with Store(spark, output_dir).replace() as snapshot, min_shuffle_partitions(
        spark, input_bytes // FILE_BYTES_PER_PARTITION
    ):
        write_documents(snapshot, input_dir, quarantine)
        _index_documents(snapshot, mapping, stop_lists_dir)
    return snapshot


def index_inferred(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Rebuild the index over every string-valued key, using a mapping inferred from the documents.

    The mapping is stored as a table and joined to the document fields, so the number of keys is not limited.
    """
    field_key = ["field_name", "field_type"]
    with Store(spark, output_dir).replace() as snapshot:
        string_fields = documents.extract_string_fields(
            write_documents(snapshot, input_dir, quarantine=True, all_keys=True)
        )
        mapping = snapshot.write("mapping", documents.inferred_mapping(string_fields))
        mapped_fields = join_skewed(
            string_fields, mapping.selectExpr("field_name AS key_name"), "key_name"
        )
        postings = analysis.analyze(
            mapped_fields,
            analysis.build_dynamic_mapping("strings"),
            ["key_name", "movie_id"],
        )
        typed_postings = postings.selectExpr(
            "key_name AS field_name",
            "if(field_name = 'strings', 'text', 'keyword') AS field_type",
            *postings.drop("key_name", "field_name").columns,
        )
        stored_postings = snapshot.write(
            "postings", typed_postings.sortWithinPartitions("term")
        )
        terms = index.compute_term_totals(
            stored_postings, field_key
        ).sortWithinPartitions("term")
        snapshot.write_all(
            terms=terms,
            fields=index.aggregate_field_totals(stored_postings, "movie_id", field_key),
        )
    return snapshot


def remap_index(
    spark: SparkSession,
    output_dir: str,
    mapping: Mapping,
    stop_lists_dir: str | None = None,
) -> Snapshot:
    """Drop a collection's postings and statistics, and reindex all its documents with a new mapping."""
    with Store(spark, output_dir).update() as snapshot:
        for stale_table in ("term_changes", "mapping", "fields"):
            snapshot.tables.pop(stale_table, None)
        _index_documents(snapshot, mapping, stop_lists_dir)
    return snapshot


def apply_updates(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Upsert document updates into a collection and, if it is indexed, reindex only the changed documents."""
    with Store(spark, output_dir).update() as snapshot:
        if "json_fields" in snapshot.read("documents").columns:
            raise ValueError(
                f"{output_dir} was loaded under an inferred mapping, which only a fresh load can follow"
            )
        changed_docs = upsert_documents(
            snapshot, read_table(spark, input_dir, "document_updates")
        )
        if "postings" in snapshot:
            _update_index(snapshot, changed_docs)
    return snapshot


def _update_index(snapshot: PendingSnapshot, changed_docs: DataFrame) -> None:
    """Replace the postings of the changed documents, and apply the delta to the term and field statistics."""
    old_index = load_index(snapshot)
    removed_postings = old_index.postings.join(changed_docs, old_index.key, "left_semi")
    postings = analysis.analyze(
        changed_docs, old_index.mapping, [old_index.key], old_index.stop_lists
    ).sortWithinPartitions("term")
    added_postings = snapshot.upsert(
        "postings", postings, [old_index.key], replacing=changed_docs
    )

    def update_terms() -> None:
        changes = snapshot.write(
            "term_changes",
            index.compute_term_changes(
                old_index.terms, added_postings, removed_postings
            ),
        )
        snapshot.upsert(
            "terms",
            changes.filter("doc_freq > 0").select(*old_index.terms.columns),
            TERM_KEY,
            replacing=changes,
        )

    run_in_parallel(
        snapshot.spark,
        update_terms,
        lambda: _record_field_stats(
            snapshot,
            index.update_field_totals(old_index, added_postings, removed_postings),
        ),
    )


def list_heaviest_terms(
    spark: SparkSession, input_dir: str, output_dir: str, count: int = 20
) -> Snapshot:
    """Index the abstracts with the English analyzer, and write the top terms of each by TF-IDF weight."""
    with Store(spark, output_dir).replace() as snapshot:
        write_documents(snapshot, input_dir, quarantine=True)
        _index_documents(snapshot, analysis.ABSTRACT_MAPPING, None)
        top_terms = index.get_top_terms(load_index(snapshot), count)
        snapshot.write(
            "top_terms",
            top_terms.select(
                "movie_id", "term_rank", "term", "doc_freq", "total_term_freq", "weight"
            ),
        )
    return snapshot


def save_stop_list(
    spark: SparkSession, input_dir: str, output_dir: str, name: str, share: float = 0.25
) -> Snapshot:
    """Upsert a named list of English stop words and the abstracts' most frequent words. Other lists are preserved."""
    stop_words = analysis.build_corpus_stop_list(
        load_source_documents(spark, input_dir), "abstract", name, share
    )
    with Store(spark, output_dir).update() as snapshot:
        snapshot.upsert("stop_lists", stop_words, ["list_name"])
    return snapshot


def save_stem_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Write a dictionary of the words in the abstracts and the stems that the English analyzer reduces them to."""
    with Store(spark, output_dir).replace() as snapshot:
        snapshot.write(
            "stems",
            analysis.build_stem_dictionary(
                load_source_documents(spark, input_dir), "abstract"
            ),
        )
    return snapshot


def weigh_page_terms(
    spark: SparkSession, input_dir: str, output_dir: str, heading_factor: int = 3
) -> Snapshot:
    """Write per-zone term counts for the "pages" table, and record the zone weights used."""
    zone_weights = pages.ZoneWeights(h1=heading_factor)
    term_counts = pages.count_terms_by_zone(
        read_table(spark, input_dir, "pages"), analysis.STANDARD, zone_weights
    )
    columns = [
        "page_id",
        "term",
        "h1_count",
        "p_count",
        "other_count",
        "double(weight) AS weight",
    ]
    with Store(spark, output_dir).replace() as snapshot:
        snapshot.write("weighted_terms", term_counts.selectExpr(*columns))
        snapshot.properties["factors"] = dataclasses.asdict(zone_weights)
    return snapshot


def index_pages(
    spark: SparkSession, input_dir: str, output_dir: str, heading_factor: int = 3
) -> Snapshot:
    """Build a search index of the "movie_pages" table, weighting terms in the main heading by ``heading_factor``."""
    zone_weights = pages.ZoneWeights(h1=heading_factor)
    postings = pages.build_page_postings(
        read_table(spark, input_dir, "movie_pages"), zone_weights
    )
    with Store(spark, output_dir).replace() as snapshot:
        _write_postings(snapshot, postings, pages.PAGE_MAPPING, "page_id")
        snapshot.properties["factors"] = dataclasses.asdict(zone_weights)
    return snapshot
