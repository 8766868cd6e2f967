import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import substring_dedup
from reelwise.llm.batches import group_by_hash
from reelwise.llm.chaining import (
    Match,
    score_chains,
    build_chains,
    edit_distance,
    merge_overlaps,
)
from reelwise.llm.substring_dedup import remove_repeated_passages
from tests.llm.sample import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    replace_words,
    split_words,
    generate_text,
    words,
)

SHARED = generate_text("shared", 70)
FIFTY = words("fifty", 50)
FUZZY = words("fuzzy", 200)
ROWS = [
    *(
        (
            n,
            f"{generate_text(f'before {n}', 3 * n)} own{n} {SHARED}\nown{n} {generate_text(f'after {n}', 30)}",
        )
        for n in range(12)
    ),
    # Every short k-mer of FIFTY first occurs in a document that contains only part of the passage.
    (20, " ".join([*FIFTY[:32], "own20", *words(20, 40)])),
    (21, " ".join([*words(21, 40), "own21", *FIFTY[18:]])),
    (22, " ".join([*words(22, 10), "own22", *FIFTY, "own22"])),
    (23, " ".join(["own23", *FIFTY, "own23", *words(23, 10)]).upper()),
    (30, f"own30 {generate_text('too short', 49)} own30"),
    (31, f"own31 {generate_text('too short', 49)} own31"),
    (40, " ".join([*words(40, 60), "own40", *FUZZY])),
    (
        41,
        replace_words(
            " ".join([*FUZZY[:80], "put", "in", *FUZZY[80:160], *FUZZY[161:], "own41"]),
            40,
            120,
        ),
    ),
    (50, f"{generate_text('first', 60)} own50 {generate_text('second', 60)}"),
    (
        51,
        f"{generate_text('second', 60)} own51 {generate_text(51, 80)} own51 {generate_text('first', 60)}",
    ),
    (
        52,
        f"{generate_text('first', 60)} own52 {generate_text(52, 80)} own52 {generate_text('second', 60)}",
    ),
    (60, f"{generate_text('itself', 60)} own60 {generate_text('itself', 60)}"),
    (70, "again and " * 60),
    (71, "again and " * 90),
    (950, " ".join(words("long", 30_000)[-60:])),
    (951, generate_text("twice", 80)),
    (952, generate_text("no id", 70)),
    *EDGE_CASE_ROWS,
]


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_repeated_passages(documents(spark, ROWS)).collect()


def test_removes_only_later_occurrences(cleaned):
    assert len(cleaned) == len(ROWS)
    removed_counts = {row.doc_id: row.n_removed for row in cleaned if row.n_removed}
    expected_counts = {
        23: 50,
        41: 201,
        51: 120,
        52: 120,
        71: 180,
        950: 60,
        951: 80,
        None: 70,
    }
    assert removed_counts == dict.fromkeys(range(1, 12), 70) | expected_counts
    assert all((row.doc_id, row.text) in ROWS for row in cleaned if not row.n_removed)
    (text,) = (row.text for row in cleaned if row.doc_id == 2)
    assert (
        text
        == f"{generate_text('before 2', 6)} own2 own2 {generate_text('after 2', 30)}"
    )


def test_shared_passage_references_only_first_document(cleaned):
    assert {
        passage.source_id
        for row in cleaned
        if row.doc_id in range(12)
        for passage in row.passages
    } == {0}


def test_passage_without_fifty_word_exact_match_is_fully_aligned(cleaned):
    assert [list(map(tuple, row.passages)) for row in cleaned if row.doc_id == 41] == [
        [(0, 201, 61, 261, 5, 40)]
    ]


def test_passages_are_within_reported_edit_distance_of_source(cleaned):
    words_by_id = {
        doc_id: split_words(ascii_lower(text)) for doc_id, text in ROWS if text
    }
    for row in cleaned:
        for start, end, source_start, source_end, edits, source_id in row.passages:
            assert (
                reference_edit_distance(
                    words_by_id[row.doc_id][start:end],
                    words_by_id[source_id][source_start:source_end],
                )
                <= edits
            )
            assert end - start >= max(50, 5 * edits)


def test_detects_passages_with_up_to_one_edit_per_five_words(spark):
    # Synthetic test cases, each given as (word count, edit positions).
    cases = [(60, (15, 30, 45))] * 8 + [
        (200, range(4, 200, 8)),
        (54, range(4, 50, 5)),
        (50, range(20, 30)),
    ]
    cases += [(50, range(3, 40, 4)), (50, range(3, 44, 4))]
    rows = [(i, generate_text(f"case {i}", size)) for i, (size, _) in enumerate(cases)]
    rows += [(100 + i, replace_words(text, *cases[i][1])) for i, text in rows]
    result_df = (
        remove_repeated_passages(documents(spark, rows))
        .filter("n_removed > 0")
        .select("doc_id", "n_removed")
    )
    assert dict(result_df.collect()) == {
        100 + i: size for i, (size, edits) in enumerate(cases) if 5 * len(edits) <= size
    }


def test_detects_edited_passage_whose_parts_first_occur_in_different_documents(spark):
    # The texts and their edits are synthetic test data.
    first = generate_text("first line", 35)
    second = generate_text("second line", 35)
    rows = [
        (1, f"{first} {generate_text(1, 30)}"),
        (2, f"{generate_text(2, 30)} {second}"),
        (3, f"{first} {second}"),
    ]
    rows += [
        (4, replace_words(f"{first} {second}", 35)),
        (5, f"{first} put in {second}"),
    ]
    rows += [
        *(row for row in ROWS if row[0] in (20, 21, 22)),
        (23, replace_words(" ".join(FIFTY), 12, 25, 38)),
    ]
    result_df = remove_repeated_passages(documents(spark, rows)).filter("n_removed > 0")
    expected = [(4, 70, [3]), (5, 72, [3]), (23, 50, [22])]
    assert (
        sorted(result_df.select("doc_id", "n_removed", "passages.source_id").collect())
        == expected
    )


def test_pairs_of_frequent_seeds_are_not_materialized_as_rows(spark, monkeypatch):
    # Synthetic texts: random orderings of short lines sampled from a shared pool.
    lines = [generate_text(f"line {i}", 12) for i in range(60)]
    rng = random.Random(0)
    row_counts = []
    rows = [(i, " ".join(rng.sample(lines, 10))) for i in range(60)]
    materialize = substring_dedup.materialize

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(substring_dedup, "materialize", materialize_and_count)
    assert remove_repeated_passages(documents(spark, rows)).filter(
        "n_removed = 0"
    ).count() == len(rows)
    assert max(row_counts) <= sum(len(text.split()) for _, text in rows)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 80), st.integers(0, 80), st.integers(1, 12)),
        max_size=15,
    )
)
def test_tree_based_chain_scores_match_brute_force(seeds):
    anchors = merge_overlaps(
        [
            Match(start, start + size, source_start, source_start + size)
            for start, source_start, size in seeds
        ]
    )
    expected = []
    for anchor in anchors:
        gains = [
            score
            - 0.25 * (anchor.start - prev.end + anchor.source_start - prev.source_end)
            for score, prev in zip(expected, anchors)
            if prev.end <= anchor.start and prev.source_end <= anchor.source_start
        ]
        expected.append(anchor.end - anchor.start + max([0, *gains]))
    assert score_chains(anchors, 0.25)[0] == expected


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=9)] * 2, st.integers(0, 6))
def test_bounded_edit_distance_matches_reference(left, right, bound):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right, bound) == (
        distance if distance <= bound else None
    )


def test_shared_bigram_upper_bound_is_valid_and_tight():
    texts = [generate_text(i, i % 200) for i in range(300)]
    sources = [
        f"{generate_text(f'other {i}', i % 150)} {generate_text(i, i % 70)}"
        for i in range(300)
    ]
    encoded = [
        substring_dedup._encode_words(pa.array(side)) for side in (texts, sources)
    ]
    overcount = substring_dedup._shared_bigrams_upper_bound(
        *encoded
    ) - substring_dedup._count_shared_bigrams(*encoded)
    assert overcount.min() == 0 and overcount.mean() < 2


def test_repeated_seeds_are_materialized_in_blocks_instead_of_individual_rows(
    spark, monkeypatch
):
    rows = [(i, f"own{i} {generate_text('passage', 2000)}") for i in range(3)]
    row_counts = []
    materialize = substring_dedup.materialize

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(substring_dedup, "materialize", materialize_and_count)
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert (
        dict(result_df.collect()) == {0: 0, 1: 2000, 2: 2000} and max(row_counts) < 100
    )


@pytest.mark.parametrize("slices", [1, 7])
def test_passages_are_independent_of_partitioning(spark, cleaned, monkeypatch, slices):
    monkeypatch.setattr(substring_dedup, "task_count", lambda _: slices)
    actual = remove_repeated_passages(documents(spark, ROWS)).collect()
    assert sorted(actual, key=repr) == sorted(cleaned, key=repr)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 60)] * 2, st.integers(1, 9), st.integers(0, 3)),
        min_size=1,
        max_size=40,
    )
)
def test_batched_chaining_matches_per_pair_chaining(seeds):
    def chain_seeds(batch):
        anchors = np.array(
            [
                (start, start + size, source_start, source_start + size)
                for start, source_start, size, _ in batch
            ]
        )
        anchors, bounds, pairs = build_chains(
            anchors, np.array([seed[-1] for seed in batch]), 0.25
        )
        return sorted(
            (pair, chain.tolist())
            for pair, chain in zip(pairs.tolist(), np.split(anchors, bounds[1:-1]))
        )

    per_pair_chains = (
        chain_seeds([seed for seed in seeds if seed[-1] == pair])
        for pair in sorted({seed[-1] for seed in seeds})
    )
    assert chain_seeds(seeds) == [
        chain for chains in per_pair_chains for chain in chains
    ]


def test_group_by_hash_separates_hashes_differing_only_in_low_bits():
    order, bounds = group_by_hash(np.array([5, 4, 5, -1, 4, 1 << 60]))
    assert order.tolist() == [3, 1, 4, 0, 2, 5] and bounds.tolist() == [0, 1, 3, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
