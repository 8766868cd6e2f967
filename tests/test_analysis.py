import dataclasses
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from reelwise.functions import term_vectors
from reelwise.functions.term_vectors import stem
from reelwise.operators import analysis, pages
from tests import plain_text
from tests.comparing import get_final_plan, collect_sorted_rows

# Expected stems, taken from the examples in Porter's paper and the algorithm's common amendments.
KNOWN_STEMS = dict(
    pair.split(":")
    for pair in "caresses:caress ponies:poni cats:cat feed:feed agreed:agre plastered:plaster motoring:motor sing:sing "
    "conflated:conflat hopping:hop falling:fall filing:file happy:happi sky:sky relational:relat rational:ration "
    "generalizations:gener oscillators:oscil adoption:adopt controlling:control possibly:possibl analogy:analog "
    "computer:comput industry:industri causes:caus as:as".split()
)
WORD_FRAGMENTS = [
    *"aeiouyybltszwxé𝒜'1",
    "ed",
    "ing",
    "eed",
    "ll",
    *plain_text.STEP_2_RULES,
    *plain_text.STEP_3_RULES,
    *plain_text.STEP_4_SUFFIXES,
]


def test_known_stems():
    assert stem(pa.array(list(KNOWN_STEMS))).to_pylist() == list(KNOWN_STEMS.values())
    assert [plain_text.stem(word) for word in KNOWN_STEMS] == list(KNOWN_STEMS.values())


def test_stemmer_matches_reference_on_random_words():
    rng = random.Random(0)
    stems = [
        "".join(rng.choices(WORD_FRAGMENTS[:22], k=rng.randint(1, 5)))
        for _ in range(50_000)
    ]
    words = [prefix + "".join(rng.choices(WORD_FRAGMENTS, k=2)) for prefix in stems]
    assert stem(pa.array(words)).to_pylist() == [
        plain_text.stem(word) for word in words
    ]


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(WORD_FRAGMENTS), max_size=5).map(
            "".join
        )
    )
)
def test_batch_stemming_matches_per_word_stemming(words):
    assert stem(pa.array(words, pa.string())).to_pylist() == [
        plain_text.stem(word) for word in words
    ]


@pytest.mark.parametrize(
    ("analyzer", "plain"),
    [
        (analysis.STANDARD, plain_text.standard),
        (analysis.ENGLISH, plain_text.english),
        (analysis.WHITESPACE, plain_text.whitespace),
        (analysis.COMMA, plain_text.comma),
    ],
)
def test_analyzers_match_reference_on_random_text(spark, analyzer, plain):
    rng = random.Random(1)
    fragments = [
        *"  \t\n\v\f\r\u00a0\u2028,|-_.'’",
        "'S",
        "e\u0301",
        "İ",
        "Σ",
        "Α",
        "ß",
        "𝒜",
        "²",
        "🙂",
        "The ",
        "ponies",
        "ING",
    ]
    texts = [None, "", "a " * 30_000 + "end"] + [
        "".join(rng.choices(fragments, k=40)) for _ in range(300)
    ]
    tokens = analysis.tokenize_column(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
        "text",
        analyzer,
        "id",
    )
    assert collect_sorted_rows(tokens) == [
        (doc_id, *token) for doc_id, text in enumerate(texts) for token in plain(text)
    ]


def test_postings_include_counts_positions_and_lengths_without_shuffle(spark):
    documents = spark.createDataFrame(
        [(1, "The dog's dogs and a cat", ["x", "", "x"])],
        "id int, text string, cast array<string>",
    )
    postings = analysis.analyze(
        documents, {"text": analysis.ENGLISH, "cast": analysis.EXACT}, ["id"]
    )
    assert collect_sorted_rows(postings) == [
        (1, "cast", "", 1, [1], 3),
        (1, "cast", "x", 2, [0, 2], 3),
        (1, "text", "cat", 1, [5], 3),
        (1, "text", "dog", 2, [1, 2], 3),
    ]
    assert "Exchange" not in get_final_plan(postings)


def test_analyzed_array_values_are_separated_by_position_gap(spark):
    documents = spark.createDataFrame(
        [(1, ["Ada Quill", "Bo"])], "id int, cast array<string>"
    )
    postings = analysis.analyze(
        documents, analysis.build_dynamic_mapping("cast"), ["id"]
    )
    assert collect_sorted_rows(postings, "term", "positions") == [
        ("Ada Quill", [0]),
        ("Bo", [1]),
        ("ada", [0]),
        ("bo", [102]),
        ("quill", [1]),
    ]


def test_each_field_uses_its_configured_stop_list(spark):
    documents = spark.createDataFrame(
        [(1, "film films the stars star")], "id int, text string"
    )
    stop_lists = spark.createDataFrame(
        [("cinema", "film"), ("sky", "stars")], "list_name string, word string"
    )
    mapping = {
        f"text.{name}": dataclasses.replace(analysis.ENGLISH, stop_list=name)
        for name in ("cinema", "sky")
    }
    assert collect_sorted_rows(
        analysis.analyze(documents, mapping, ["id"], stop_lists)
    ) == [
        (1, "text.cinema", "film", 1, [1], 3),
        (1, "text.cinema", "star", 2, [3, 4], 3),
        (1, "text.sky", "film", 2, [0, 1], 3),
        (1, "text.sky", "star", 1, [4], 3),
    ]
    with pytest.raises(ValueError, match="no stop lists"):
        analysis.analyze(documents, mapping, ["id"])


def test_corpus_stop_words_are_removed_before_stemming(spark):
    texts = [(1, "film film's the film film sea"), (2, "films boats boats")]
    documents = spark.createDataFrame(texts, "id int, text string")
    stop_lists = analysis.build_corpus_stop_list(documents, "text", "own")
    mapping = {
        "text": analysis.Analyzer(strip_possessives=True, stop_list="own", stem=True)
    }
    assert collect_sorted_rows(
        analysis.analyze(documents, mapping, ["id"], stop_lists), "id", "term"
    ) == [(1, "sea"), (2, "film")]


def test_custom_tokenizer_splits_on_pattern_and_round_trips(spark):
    mapping = analysis.parse_mapping(
        {"title": {"tokenizer": "parts"}}, {"parts": r"\s*[:()']\s*"}
    )
    assert analysis.parse_mapping(analysis.serialize_mapping(mapping)) == mapping
    documents = spark.createDataFrame(
        [(1, "Fog 2: Low Tide (1984)"), (2, None), (3, "::")], "id int, title string"
    )
    tokens = analysis.tokenize_fields(documents, mapping, "id")
    assert collect_sorted_rows(tokens, "pos", "term") == [
        (0, "Fog 2"),
        (1, "Low Tide"),
        (2, "1984"),
    ]


def test_unknown_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="unknown tokenizer"):
        analysis.Analyzer("letters")


def test_terms_are_counted_in_zone_of_last_heading_or_paragraph_tag(spark):
    html = "a<H1 id=x>b<b>c</b></h1>b<!-- <p> d --><script>'<p>'</script>e<p>b&amp;f<pre>g</p>h<i unclosed"
    counts = pages.count_terms_by_zone(
        spark.createDataFrame([(1, html)], "page_id int, html string"),
        analysis.STANDARD,
        pages.ZoneWeights(),
    )
    assert collect_sorted_rows(
        counts, "term", "h1_count", "p_count", "other_count", "weight"
    ) == [
        ("a", 0, 0, 1, 1),
        ("b", 1, 1, 1, 5),
        ("c", 1, 0, 0, 3),
        ("e", 0, 0, 1, 1),
        ("f", 0, 1, 0, 1),
        ("g", 0, 1, 0, 1),
        ("h", 0, 0, 1, 1),
    ]


def test_grouping_peak_memory_does_not_scale_with_batch_size():
    def measure_peak_memory(num_texts):
        tokens = pa.array([[f"word{i % 300}" for i in range(1000)]] * num_texts)
        tracemalloc.start()
        assert (
            sum(
                map(
                    len,
                    term_vectors._group_in_slices(
                        [(tokens, pa.repeat(True, num_texts))]
                    ),
                )
            )
            == num_texts
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(500) * 1.5 > measure_peak_memory(3000)
