import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import packing
from reelwise.llm.corpus import get_tokenizer_path
from tests.llm.sample import EDGE_CASE_ROWS, documents, sort_rows, generate_text

CAPACITY = 128
ROWS = [
    *((i, generate_text(i, i)) for i in range(60)),
    (70, "a " * 127),
    (71, "a " * 128),
    *EDGE_CASE_ROWS,
]


def compute_expected_chunks(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in ROWS:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), CAPACITY)):
            chunk = ids[start : start + CAPACITY]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def test_chunks_match_tokenizer_ids_and_are_packed_once_without_gaps(spark):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    chunks_df = packing.tokenize_pieces(
        documents(spark, ROWS), tokenizer_path, CAPACITY
    )
    packed_df = packing.pack_pieces(
        chunks_df.selectExpr("*", "'theirs' AS offset", "'theirs' AS rank"), CAPACITY
    )
    rows = sorted(packed_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        compute_expected_chunks(tokenizer_path)
    )
    assert {row.rank for row in rows} == {"theirs"}

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for sequence_id, group in itertools.groupby(rows, lambda row: row.sequence_id):
        chunks = list(group)
        *offsets, total = itertools.accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert (
            total <= CAPACITY
            and [chunk.offset for chunk in chunks]
            == offsets
            == sequences[sequence_id].offsets
        )
        assert sequences[sequence_id].ids == b"".join(chunk.ids for chunk in chunks)
    assert len(sequences) <= sum(row.length for row in rows) / CAPACITY + 3


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    chunks_df = packing.tokenize_pieces(
        documents(spark, ROWS), tokenizer_path, CAPACITY
    )
    assert sort_rows(chunks_df.collect()) == sort_rows(
        compute_expected_chunks(tokenizer_path)
    )


def test_best_two_fit_replaces_smallest_chunk_with_tighter_fitting_pair():
    # Greedy packing alone gives 5+4, 3+3+3 and 2.
    bins = list(packing.best_two_fit({5: 1, 4: 1, 3: 3, 2: 1}, 10))
    assert bins == [(Counter([5, 3, 2]), 1), (Counter([4, 3, 3]), 1)]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_any_histogram_is_fully_packed_with_bounded_pattern_count(histogram):
    plan = list(packing.best_two_fit(histogram, 40))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert 0 < sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) <= 3 * len(histogram)


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    chunks_df = packing.tokenize_pieces(
        documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
    )
    assert packing.pack_pieces(chunks_df).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(spark.sql("VALUES (5), (NULL), (2049) AS pieces (length)"))
