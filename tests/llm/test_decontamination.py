import hashlib
import random
import re

from reelwise.llm import queries
from reelwise.llm.decontamination import measure_contamination, drop_contaminated
from reelwise.llm.positional_index import build_index, find_phrases
from reelwise.sources.scratch import materialize
from tests.llm.sample import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    read_column_by_key,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = words("question", 25)
ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[:12])),
    (3, "What's Ünï?"),
    (3, "What's Ünï?"),
    (4, "to be " * 8),
    (5, " ".join(words("long", 30_000)[-10:])),
    (None, "nameless item"),
    (6, None),
    (7, "?!"),
]
ROWS = [
    (1, f"{generate_text(1, 5)} {', '.join(QUESTION).upper()}. {generate_text(2, 5)}"),
    (2, " ".join(QUESTION[3:12])),
    (3, " ".join(QUESTION[12:21])),
    (4, " ".join([*QUESTION[14:20], "extra", "words", *QUESTION[20:24]])),
    (5, " ".join([*QUESTION[14:20], "three", "extra", "words", *QUESTION[20:24]])),
    (6, "what s Ünï and what s ünï, a nameless item"),
    (7, "be " + "to be " * 20 + "or not " + "to be " * 5),
    (7, "be " + "to be " * 20 + "or not " + "to be " * 5),
    (None, " ".join(QUESTION[:10] + QUESTION[:10])),
    *EDGE_CASE_ROWS,
]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_overlaps(rows, items):
    """Yield (doc_id, word count, matched word count, matched item IDs) per row, using brute-force n-gram matching."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        for start in range(max(len(terms(text)) - 9, 1) if terms(text) else 0):
            item_ids_by_ngram.setdefault(
                tuple(terms(text)[start : start + 10]), set()
            ).add(item_id)
    for doc_id, text in rows:
        tokens = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for ngram_size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(tokens) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids
        yield doc_id, len(tokens), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def test_contamination_matches_brute_force_across_many_segments(spark):
    index = materialize(build_index(documents(spark, ROWS), segment_bytes=600))
    actual = measure_contamination(
        index, spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    ).collect()
    assert sort_rows((*row[:3], row.item_ids) for row in actual) == sort_rows(
        compute_expected_overlaps(ROWS, ITEMS)
    )
    assert {row.doc_id: row.near_item_ids for row in actual if row.near_item_ids} == {
        4: [2]
    }
    assert [list(map(tuple, row.spans)) for row in actual if row.doc_id == 7] == [
        [(0, 41), (43, 53)]
    ] * 2


def test_phrase_and_proximity_search_match_brute_force_in_blocks_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("reelwise.llm.positional_index._PHRASES_PER_BLOCK", 15)
    monkeypatch.setattr("reelwise.llm.positional_index._MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("reelwise.llm.positional_index._ANCHORS_AT_ONCE", 50)
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaabbcd", k=rng.randint(0, 30))) for _ in range(30)]
    phrases = ["".join(rng.choices("aabbcde", k=rng.randint(1, 5))) for _ in range(40)]
    index = materialize(
        build_index(
            documents(spark, list(enumerate(map(" ".join, texts)))), segment_bytes=800
        )
    )
    phrases_df = spark.createDataFrame(
        list(enumerate(map(list, phrases))), "phrase_id long, terms array<string>"
    )
    actual_spans = [
        tuple(row)
        for row in find_phrases(index, phrases_df, slop=2).drop("text_key").collect()
    ]

    valid_spans = {
        (phrase_id, doc_id, start, end)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        for end in range(
            start + len(phrase), min(start + len(phrase) + 2, len(text)) + 1
        )
        if re.fullmatch(".*".join(phrase), text[start:end])
    }
    exact_spans = {
        span for span in valid_spans if span[3] - span[2] == len(phrases[span[0]])
    }
    assert exact_spans < set(actual_spans) <= valid_spans and len(actual_spans) == len(
        set(actual_spans)
    )
    assert {span[:2] for span in actual_spans} == {span[:2] for span in valid_spans}


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    docs = documents(spark, ROWS)
    actual = drop_contaminated(
        docs, spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    ).collect()
    expected = [
        row
        for row, overlap in zip(docs.collect(), compute_expected_overlaps(ROWS, ITEMS))
        if not overlap[2]
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    assert (
        measure_contamination(
            materialize(build_index(documents(spark, []))), items
        ).collect()
        == []
    )
    index = materialize(build_index(documents(spark, [(1, "two words")])))
    assert sort_rows(measure_contamination(index, items.limit(0)).collect()) == [
        (1, 2, 0, [], [], [])
    ]


def test_benchmark_overlap_matches_brute_force_on_sample_tables(spark, data_root):
    folder = data_root / "sf0.001"
    rows = read_column_by_key(folder, "documents", "doc_id", "text").items()
    items = read_column_by_key(folder, "benchmark", "item_id", "text").items()
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in compute_expected_overlaps(
            rows, items
        )
    ]
    assert sort_rows(
        row[:6] for row in queries.benchmark_overlap(spark, str(folder)).collect()
    ) == sort_rows(expected)
