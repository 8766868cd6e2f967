import random

import pytest
from tokenizers import Tokenizer

from reelwise.llm.corpus import get_tokenizer_path
from reelwise.llm.token_counts import apply_edits, count_tokens
from tests.llm.sample import EDGE_CASE_ROWS, documents, sort_rows, generate_text

EDITS_SCHEMA = "array<struct<start: int, end: int, replacement: string>>"
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    " ",
    "\u3000",
    "\x1c",
    "'",
    "s",
    "'ll",
    "the",
    "é",
    "😀",
    "12",
    "...",
    "word",
]


@pytest.fixture(scope="module")
def ranks():
    return get_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def full_count():
    """Return a reference token counter that encodes the full text using another library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_random_edits(text, rng):
    edits = []
    for _ in range(rng.randint(0, 12)):
        start = rng.randint(0, len(text))
        end = min(start + rng.choice([0, 1, 3, 80, 2000]), len(text))
        edits.append(
            (
                start,
                end,
                "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 5, 600]))),
            )
        )
        text = text[:start] + edits[-1][2] + text[end:]
    return edits, text


def test_counts_match_full_text_encoding(spark, ranks, full_count):
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), ranks).select(
        "doc_id", "n_tokens", "words"
    )
    assert sort_rows(counts_df.collect()) == sort_rows(
        (doc_id, full_count(text), "theirs") for doc_id, text in EDGE_CASE_ROWS
    )


def test_incremental_counts_match_full_recount_after_two_rounds_of_random_edits(
    spark, ranks, full_count
):
    rng, rows = random.Random(0), []
    for _ in range(300):
        text = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 3, 200, 900])))
        first_edits, intermediate_text = generate_random_edits(text, rng)
        rows.append((text, first_edits, *generate_random_edits(intermediate_text, rng)))
    docs = spark.createDataFrame(
        rows, f"text string, edits {EDITS_SCHEMA}, later {EDITS_SCHEMA}, final string"
    ).coalesce(1)
    for row in apply_edits(
        apply_edits(count_tokens(docs, ranks), ranks), ranks, "later"
    ).collect():
        assert (row.text, row.char_sums[1], row.n_tokens) == (
            row.final,
            len(row.final),
            full_count(row.final),
        )
        sums = row.token_sums
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_handles_edge_case_edits_and_limits_reencoding_of_long_text(
    spark, ranks, full_count
):
    long_text = generate_text("long", 30_000)
    rows = [
        (
            long_text,
            [(90_000, 90_003, "x")],
            long_text[:90_000] + "x" + long_text[90_003:],
        ),
        ("one two", None, "one two"),
        ("one two", [None, (None, 3, "x")], "one two"),
        (
            "one two",
            [(-5, 3, None), (99, 120, "!"), (1, None, "t"), (2, 0, "-")],
            " t-two!",
        ),
        (None, [(3, 4, "new text")], "new text"),
    ]
    docs = spark.createDataFrame(
        rows, f"text string, edits {EDITS_SCHEMA}, final string"
    ).coalesce(1)
    for row in apply_edits(count_tokens(docs, ranks), ranks).collect():
        assert (row.text, row.n_tokens) == (
            row.final,
            full_count(row.final),
        ) and row.encoded_chars < 400


def test_empty_input_returns_no_rows(spark, ranks):
    counts_df = count_tokens(documents(spark, []), ranks)
    assert (
        apply_edits(
            counts_df.selectExpr("*", f"CAST(NULL AS {EDITS_SCHEMA}) AS edits"), ranks
        ).collect()
        == []
    )
