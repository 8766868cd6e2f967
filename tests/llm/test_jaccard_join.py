import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import jaccard_join
from reelwise.llm.corpus import select_with_text_key
from reelwise.llm.jaccard_join import JoinSettings
from tests.comparing import get_final_plan, count_shuffle_rows
from tests.llm.sample import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    replace_words,
    sort_rows,
    split_words,
    generate_text,
    words,
)

BASE = generate_text("base", 150)
CHAIN = words("chain", 400)
ROWS = [
    *(
        (i, replace_words(BASE, *random.Random(i).sample(range(150), i % 4)))
        for i in range(60)
    ),
    *((100 + step, " ".join(CHAIN[8 * step : 8 * step + 100])) for step in range(12)),
    (200, generate_text("edge", 104)),
    (201, generate_text("edge", 84)),
    (210, generate_text("below", 104)),
    (211, generate_text("below", 83)),
    (220, "Just three words"),
    (221, "just  THREE\nwords"),
    (222, "just three"),
    (230, "on and " * 50),
    (231, "on and " * 500),
    (240, replace_words(generate_text("long", 30_000), 5, 29_000)),
    (241, generate_text("long", 15_000) + " " + generate_text("other half", 15_000)),
    (None, replace_words(BASE, 75)),
    *EDGE_CASE_ROWS,
]


def shingles(text):
    tokens = split_words(ascii_lower(text))
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def min_non_null_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.fixture(scope="module")
def links():
    shingle_sets = [shingles(text) for _, text in ROWS]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in itertools.combinations(range(len(ROWS)), 2)
    }
    similarity = {
        (a, b): count / (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
        for (a, b), count in overlaps.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= 0.8}


@pytest.fixture(scope="module")
def classes(links):
    components = [{row} for row in range(len(ROWS))]
    for a, b in links:
        merged = components[a] | components[b]
        for row in merged:
            components[row] = merged
    return components


def test_classes_and_link_counts_match_brute_force_with_small_tiles(
    spark, links, classes
):
    result_df = jaccard_join.assign_similarity_classes(
        documents(spark, ROWS), JoinSettings(block_texts=6, block_words=20_000)
    )
    expected = [
        (
            doc_id,
            min_non_null_id(ROWS[member][0] for member in classes[row]),
            sum(row in pair for pair in links),
        )
        for row, (doc_id, _) in enumerate(ROWS)
    ]
    assert {
        (111, 100, 1),
        (201, 200, 1),
        (211, 211, 0),
        (906, 240, 1),
        (241, 241, 0),
    } < set(expected)
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_similar_pairs_of_distinct_texts_are_listed_once_with_exact_similarity(
    spark, links
):
    min_id_by_text = {
        text
        or "": min_non_null_id(
            doc_id for doc_id, other in ROWS if (other or "") == (text or "")
        )
        for _, text in ROWS
    }
    expected = {
        (
            *sorted(
                (min_id_by_text[ROWS[row][1] or ""] for row in pair),
                key=lambda doc_id: (doc_id is None, doc_id),
            ),
            similarity,
        )
        for pair, similarity in links.items()
        if len({ROWS[row][1] or "" for row in pair}) == 2
    }
    assert sort_rows(
        jaccard_join.find_similar_pairs(documents(spark, ROWS)).collect()
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_class(spark, classes):
    docs = documents(spark, ROWS)
    rows = docs.collect()
    representatives = {
        min(group, key=lambda row: (ROWS[row][0] is None, ROWS[row][0], row))
        for group in classes
    }
    # One text per block leaves most links to be found by the second pass.
    deduplicated_df = jaccard_join.drop_near_duplicates(
        docs, JoinSettings(block_texts=1)
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        rows[row] for row in representatives
    )


def test_consensus_clique_members_are_pairwise_similar_across_blocks():
    rng = random.Random(0)
    base = words("consensus", 204)
    shingles_by_digest = {}
    for _ in range(4):
        spans = (base[max(rng.randrange(-60, 20), 0) :] for _ in range(60))
        texts = [
            replace_words(" ".join(span), *rng.sample(range(204), rng.randrange(4)))
            for span in spans
        ]
        digest, in_clique = jaccard_join.find_consensus_clique(
            pa.array([*texts, "", "on and " * 9]), JoinSettings()
        )
        shingles_by_digest.setdefault(digest, []).extend(
            map(shingles, itertools.compress(texts, in_clique))
        )
        assert not in_clique[-2:].any()
    (clique,) = shingles_by_digest.values()
    assert 100 < len(clique) < 200
    assert all(
        len(a & b) / len(a | b) >= 0.8 for a, b in itertools.combinations(clique, 2)
    )


def test_counts_links_of_many_near_duplicates_without_tiling_their_buckets(
    spark, monkeypatch
):
    assignment_dfs = []
    original_assign = jaccard_join._outsider_seats

    def record_assignments(*args):
        assignment_dfs.append(original_assign(*args))
        return assignment_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_outsider_seats", record_assignments)
    rows = [(i, f"{replace_words(BASE, i % 150)} copy{i}") for i in range(2000)]
    result_df = jaccard_join.assign_similarity_classes(
        documents(spark, rows), JoinSettings(block_texts=20)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, 0, len(rows) - 1) for doc_id, _ in rows
    )
    # Tiling every bucket would produce about 1,600 tile assignments per text.
    assert assignment_dfs[0].count() <= 2 * JoinSettings().bands * len(rows)


@pytest.mark.parametrize("compared", [32, 96, 160])
def test_pruning_starts_when_posterior_falls_below_tolerance(compared):
    def posterior(matches):
        grid = np.linspace(0, 1, 100_001)
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = jaccard_join.min_required_matches(compared, 0.8, 1e-6)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.assign_similarity_classes(documents(spark, [])).collect() == []


def test_salting_prevents_hot_key_for_text_in_large_buckets(spark):
    bucket_rows = [
        (text_no, band, 100 * text_no + band, blocks)
        for text_no, blocks in ((1, 1), (2, 10_000))
        for band in range(4)
    ]
    assignments_df = jaccard_join._assign_all_tiles(
        spark.createDataFrame(
            bucket_rows, "text_no long, band int, bucket long, blocks int"
        )
    )
    enriched_df = jaccard_join._enrich_assignments(
        assignments_df,
        True,
        lambda keys_df: keys_df.selectExpr("*", "-text_no AS fetched"),
    )
    key_counts = enriched_df.groupBy("fetched", "salt").count().collect()
    assert [row["count"] for row in key_counts if row.fetched == -1] == [4]
    sizes = [row["count"] for row in key_counts if row.fetched == -2]
    assert sum(sizes) == 40_000 and max(sizes) <= 1024 and len(sizes) <= 44


def test_only_requested_texts_are_shuffled(spark):
    docs = documents(spark, [(i, generate_text(i, 20)) for i in range(500)])
    joined_df = jaccard_join._join_text(
        select_with_text_key(docs).filter("doc_id < 5"), docs
    )
    assert count_shuffle_rows(joined_df) < 50
    assert {row.doc_id: row.text for row in joined_df.collect()} == {
        i: generate_text(i, 20) for i in range(5)
    }


def test_only_requested_texts_are_joined_to_cliques(spark):
    texts_df = spark.range(500).selectExpr("id AS text_no", "id AS clique")
    cliques_df = spark.range(2, 300).selectExpr("id AS text_no", "2L AS hub")
    signatures_df = jaccard_join._join_signatures(
        spark.range(4).toDF("text_no"), texts_df, cliques_df
    )
    assert sort_rows(signatures_df.collect()) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert re.findall("LeftOuter|Inner", get_final_plan(signatures_df)) == [
        "LeftOuter",
        "Inner",
    ]
