import dataclasses
import itertools
import random
import re

import pytest

from reelwise.jobs import indexing
from reelwise.jobs import search as jobs
from reelwise.operators import analysis, search
from reelwise.operators.documents import look_up
from reelwise.operators.index import (
    build_index,
    get_top_terms,
    build_term_vectors,
    compute_term_weights,
)
from reelwise.sources.store import PendingSnapshot, Store
from tests.comparing import (
    assert_same_frames,
    get_final_plan,
    collect_sorted_rows,
    settings,
    count_shuffle_rows,
)


@pytest.fixture(scope="module")
def tiny_index(spark):
    documents_df = spark.createDataFrame(
        [(1, "x x y"), (2, "x z"), (3, "z")], "movie_id bigint, text string"
    )
    return build_index(documents_df, {"text": analysis.WHITESPACE}, positions=True)


@pytest.fixture(scope="module")
def index_dir(spark, awkward_dir, tmp_path_factory):
    return indexing.index_movies(
        spark, awkward_dir, str(tmp_path_factory.mktemp("index"))
    ).folder


def make_searches_df(spark, field, *texts):
    rows = [(search_id, field, text) for search_id, text in enumerate(texts, 1)]
    return spark.createDataFrame(
        rows, "search_id bigint, field_name string, query_text string"
    )


def test_tf_idf_weights_match_hand_computed_values(tiny_index):
    weights = dict(
        collect_sorted_rows(compute_term_weights(tiny_index), "term", "weight")
    )
    assert weights == pytest.approx(
        {"x": 0.369547, "y": 0.477121, "z": 0.298148}, abs=1e-6
    )
    assert collect_sorted_rows(
        get_top_terms(tiny_index).filter("movie_id = 1"), "term_rank", "term"
    ) == [(1, "y"), (2, "x")]


def test_bm25_scores_match_hand_computed_values(spark, tiny_index):
    hits_df = search.find_match_hits(tiny_index, make_searches_df(spark, "text", "x"))
    assert dict(collect_sorted_rows(hits_df, "movie_id", "score")) == pytest.approx(
        {1: 0.566580, 2: 0.470004}, abs=1e-6
    )


def test_explained_term_scores_sum_to_hit_score(spark, tiny_index):
    searches_df = make_searches_df(spark, "text", "x z")
    hit_df = search.find_match_hits(tiny_index, searches_df).filter("movie_id = 2")
    term_scores = dict(
        collect_sorted_rows(
            search.explain_scores(tiny_index, searches_df, hit_df), "term", "term_score"
        )
    )
    assert list(term_scores) == ["x", "z"] and sum(
        term_scores.values()
    ) == pytest.approx(hit_df.first().score)


def test_phrase_search_respects_term_order(spark, tiny_index):
    hits_df = search.find_phrase_hits(
        tiny_index, make_searches_df(spark, "text", "x y", "y x", "x x", "x", "x x x")
    )
    assert collect_sorted_rows(hits_df, "search_id", "movie_id", "phrase_freq") == [
        (1, 1, 1),
        (3, 1, 1),
        (4, 1, 2),
        (4, 2, 1),
    ]


def test_small_query_term_filter_is_pushed_down_to_scan(spark, index_dir):
    index = indexing.load_index(Store(spark, index_dir).snapshot())
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            search.find_match_hits(
                index, make_searches_df(spark, "abstract", "Stars and ponies")
            )
        )
    assert "In(term, [poni,star])" in plan
    assert "positions:array" not in plan


def test_facets_count_each_hit_once_per_value(spark):
    rows = [
        (1, "War,Drama,War", ["x", "x"], None),
        (2, "War", [""], ["Bo"]),
        (3, "Drama", ["x"], ["Bo"]),
    ]
    movies_df = spark.createDataFrame(
        rows,
        "movie_id int, genres string, subject array<string>, starring array<string>",
    )
    assert collect_sorted_rows(
        search.compute_facets(
            spark.sql("VALUES (7, 1), (7, 2) AS hits (search_id, movie_id)"), movies_df
        )
    ) == [
        (7, "genres", 1, "War", 2),
        (7, "genres", 2, "Drama", 1),
        (7, "starring", 1, "Bo", 1),
        (7, "subject", 1, "", 1),
        (7, "subject", 2, "x", 1),
    ]


def test_unknown_fields_and_ids_are_reported(spark, awkward_dir, index_dir, tmp_path):
    search_snapshot = jobs.answer_searches(
        spark, index_dir, awkward_dir, str(tmp_path / "match")
    )
    assert collect_sorted_rows(
        search_snapshot.read("unknown_fields"), "field_name"
    ) == [(None,), ("plot",)]
    similar_snapshot = jobs.find_similar_movies(
        spark, index_dir, str(tmp_path / "similar"), ["subjects", "starring"]
    )
    assert (
        similar_snapshot.properties["unknown_fields"] == ["subjects"]
        and similar_snapshot.read("hits").count()
    )
    problems_df = jobs.answer_like_requests(
        spark, index_dir, awkward_dir, str(tmp_path / "likes")
    ).read("problems")
    assert {("unknown_field", "plot"), ("no_document", "999")} <= set(
        collect_sorted_rows(problems_df, "problem", "detail")
    )


def test_incremental_update_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    indexing.index_movies(spark, awkward_dir, str(tmp_path))
    assert (
        indexing.apply_updates(spark, awkward_dir, str(tmp_path))
        .read("term_changes")
        .count()
    )
    snapshot = indexing.apply_updates(spark, awkward_dir, str(tmp_path))
    assert snapshot.read("term_changes").isEmpty()
    updated_index = indexing.load_index(snapshot)
    rebuilt_index = build_index(
        snapshot.read("documents"), analysis.FULL_MAPPING, positions=True
    )
    assert_same_frames(updated_index.postings, rebuilt_index.postings)
    assert_same_frames(updated_index.terms, rebuilt_index.terms)
    assert updated_index.fields == rebuilt_index.fields


def test_failed_remap_leaves_previous_mapping_intact(
    spark, awkward_dir, tmp_path, monkeypatch
):
    before = indexing.index_movies(
        spark, awkward_dir, str(tmp_path), analysis.DYNAMIC_MAPPING
    )
    original_write = PendingSnapshot.write

    def fail_on_terms_write(pending_snapshot, name, *args):
        if name == "terms":
            raise ConnectionError
        return original_write(pending_snapshot, name, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PendingSnapshot, "write", fail_on_terms_write)
        indexing.remap_index(spark, str(tmp_path), analysis.SEARCH_MAPPING)
    after = Store(spark, tmp_path).snapshot()
    assert (
        after.tables == before.tables
        and indexing.load_index(after).mapping == analysis.DYNAMIC_MAPPING
    )
    indexing.remap_index(spark, str(tmp_path), analysis.SEARCH_MAPPING)
    assert (
        indexing.load_index(Store(spark, tmp_path).snapshot()).mapping
        == analysis.SEARCH_MAPPING
    )


def test_index_applies_named_stop_list_to_queries(spark, awkward_dir, tmp_path):
    stop_words_df = spark.createDataFrame(
        [("mine", "film")], "list_name string, word string"
    )
    stop_lists_dir = (
        Store(spark, tmp_path / "lists").publish(stop_lists=stop_words_df).folder
    )
    indexing.save_stop_list(spark, awkward_dir, stop_lists_dir, "corpus")
    mapping = {"abstract": dataclasses.replace(analysis.ENGLISH, stop_list="mine")}
    snapshot = indexing.index_movies(
        spark,
        awkward_dir,
        str(tmp_path / "index"),
        mapping,
        stop_lists_dir=stop_lists_dir,
    )
    hits_df = search.find_match_hits(
        indexing.load_index(snapshot),
        make_searches_df(spark, "abstract", "film", "films"),
    )
    assert collect_sorted_rows(hits_df.select("search_id").distinct()) == [(2,)]
    with pytest.raises(ValueError, match="no stop list is named other"):
        indexing.remap_index(
            spark,
            snapshot.folder,
            {"title": analysis.Analyzer(stop_list="other")},
            stop_lists_dir,
        )


def numbers_index(spark, monkeypatch):
    """Build an index of 1,000 postings, with POSTINGS_PER_TASK patched to 100."""
    monkeypatch.setattr("reelwise.operators.index.POSTINGS_PER_TASK", 100)
    documents_df = spark.range(500).selectExpr(
        "id AS movie_id", "concat('a', id % 7, ' b', id % 11) AS text"
    )
    return build_index(documents_df, {"text": analysis.WHITESPACE})


def test_top_terms_partition_count_scales_with_postings(spark, monkeypatch):
    assert get_top_terms(numbers_index(spark, monkeypatch)).rdd.getNumPartitions() == 10


def test_large_corpus_is_indexed_in_many_small_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(indexing, "DOCUMENT_BYTES_PER_TASK", 500)
    snapshot = indexing.index_movies(
        spark, awkward_dir, str(tmp_path), analysis.KEYWORD_MAPPING, quarantine=False
    )
    postings_df = snapshot.read("postings")
    assert len(postings_df.inputFiles()) > spark.sparkContext.defaultParallelism
    assert_same_frames(
        postings_df,
        analysis.analyze(
            snapshot.read("documents"), analysis.KEYWORD_MAPPING, ["movie_id"]
        ),
    )


def test_top_terms_shuffles_common_term_postings_only_once(spark, monkeypatch):
    index = numbers_index(spark, monkeypatch)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        full_broadcast_df = get_top_terms(index)
        assert (
            count_shuffle_rows(full_broadcast_df) == full_broadcast_df.count() == 1000
        )
        monkeypatch.setattr("reelwise.operators.index.BROADCAST_TERM_BYTES", 1100)
        partial_broadcast_df = get_top_terms(index)
        assert count_shuffle_rows(partial_broadcast_df) == 1000 + 500 + 11
        assert_same_frames(partial_broadcast_df, full_broadcast_df)


def test_highly_compressible_text_is_indexed_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(indexing, "DOCUMENT_BYTES_PER_TASK", 50_000)
    documents_df = spark.range(200).selectExpr(
        "id AS movie_id", "repeat('word ', 500) AS abstract"
    )
    Store(spark, tmp_path).publish(documents=documents_df)
    postings_df = indexing.remap_index(
        spark, str(tmp_path), {"abstract": analysis.STANDARD}
    ).read("postings")
    assert len(postings_df.inputFiles()) == 11
    assert collect_sorted_rows(postings_df, "movie_id", "term", "term_freq") == [
        (movie, "word", 500) for movie in range(200)
    ]


def test_indexing_and_search_partition_by_size_despite_low_shuffle_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def index_and_search(name):
        index_snapshot = indexing.index_movies(
            spark, awkward_dir, f"{tmp_path}/{name}", analysis.KEYWORD_MAPPING, False
        )
        search_snapshot = jobs.answer_searches(
            spark,
            index_snapshot.folder,
            awkward_dir,
            f"{tmp_path}/{name}-hits",
            "exact",
        )
        return (
            index_snapshot.read("documents"),
            index_snapshot.read("terms"),
            search_snapshot.read("hits"),
        )

    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, single_partition_conf):
        single_partition_dfs = index_and_search("whole")
        for module in (indexing, jobs):
            monkeypatch.setattr(module, "FILE_BYTES_PER_PARTITION", 2000, raising=False)
        multi_partition_dfs = index_and_search("split")
    for actual_df, expected_df in zip(multi_partition_dfs, single_partition_dfs):
        assert len(actual_df.inputFiles()) > len(expected_df.inputFiles()) == 1
        assert_same_frames(actual_df, expected_df)
    assert (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        is None
    )
