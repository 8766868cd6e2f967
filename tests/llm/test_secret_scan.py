import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import crf, queries
from reelwise.llm.secret_examples import inject_secrets, generate_synthetic_examples
from reelwise.llm.secret_scan import find_secrets, fit_tagger, mask_secrets
from tests.llm.sample import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_column_by_key,
)

# All credentials in this file are fake test data.
UNMATCHED_SECRET = "ghp_" + "mAdE7uPk3Yf0RtH1sT9eStO2nLy4xQ8zW5vB"
ROWS = [
    (1, "né 😀 Token = '0123456789abcdef0123' and AKIAMADEUPKEY12345 end"),
    (
        2,
        'api_key:short secret=token:abcdefghijklmnop APIKEY"= abcdefghijk PASSWD:abcdefghijkl',
    ),
    (3, "AKIAMADEUPKEY1234 0123456789abcde xx0123456789abcdefG toKen=abcdefghijklmnop"),
    (4, f"{generate_text(4, 20_000)} é {UNMATCHED_SECRET} {generate_text(5, 9)}"),
    (5, "user: sam\npassword: hunter42\nport: 8080\n"),
    *EDGE_CASE_ROWS,
]


def pattern_spans(text):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        generate_synthetic_examples(
            documents(
                spark, [(i, generate_text(i, 60)) for i in range(300)] + EDGE_CASE_ROWS
            )
        )
    )


def test_pattern_spans_are_exact_and_tagger_detects_unmatched_secrets(spark, tagger):
    results = find_secrets(documents(spark, ROWS), tagger).collect()
    pattern_matches = [
        (row.doc_id, [tuple(span) for span in row.secrets if span.kind != "tagged"])
        for row in results
    ]
    assert sort_rows(pattern_matches) == sort_rows(
        (doc_id, pattern_spans(text)) for doc_id, text in ROWS
    )
    secrets = {
        row.doc_id: [row.text[span.start : span.end] for span in row.secrets]
        for row in results
        if row.secrets
    }
    assert (
        secrets.keys() == {1, 2, 3, 4, 5}
        and secrets[4] == [UNMATCHED_SECRET]
        and secrets[5] == ["hunter42"]
    )


def test_assignment_span_starts_at_key_name(spark, tagger):
    (row,) = find_secrets(documents(spark, ROWS[:1]), tagger).collect()
    assert list(map(tuple, row.secrets)) == [
        ("assign", 5, 34),
        ("hex", 14, 34),
        ("access", 40, 58),
    ]


def test_masking_changes_only_the_secrets(spark, tagger):
    docs = documents(spark, [ROWS[0], *EDGE_CASE_ROWS])
    first, *others = mask_secrets(docs, tagger).collect()
    assert first.text == "né 😀 Token = '[SECRET]' and [SECRET] end"
    assert others == docs.collect()[1:]


def test_held_out_secrets_are_tagged_with_exact_spans(tagger):
    rng = random.Random("held out")
    examples = [
        inject_secrets(generate_text(f"held out {i}", 40), rng) for i in range(500)
    ]
    expected = {
        (row, span["start"], span["end"])
        for row, example in enumerate(examples)
        for span in example["spans"]
    }
    predicted = set(tagger.spans(pa.array([example["text"] for example in examples])))
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize("length", range(1, 8))
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(3, length))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(itertools.product(range(3), repeat=length)))
    prev_tags = np.insert(paths[:, :-1], 0, crf.OUTSIDE, axis=1)
    scores = (emissions[paths, np.arange(length)] + transitions[prev_tags, paths]).sum(
        axis=1
    )
    best_path = paths[np.argmax(scores + transitions[paths[:, -1], crf.OUTSIDE])]
    assert crf.viterbi(emissions, transitions).tolist() == best_path.tolist()

    path_probs = np.exp(scores) / np.exp(scores).sum()
    tag_marginals, transition_counts = crf.forward_backward(
        emissions.T[:, None], transitions
    )
    assert tag_marginals[:, 0] == pytest.approx(
        np.einsum("p,pta->ta", path_probs, np.eye(3)[paths])
    )
    assert transition_counts == pytest.approx(
        np.einsum("p,pta,ptb->ab", path_probs, np.eye(3)[prev_tags], np.eye(3)[paths])
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    untrained_tagger = fit_tagger(
        generate_synthetic_examples(empty_df, count=10).limit(0)
    )
    assert untrained_tagger.spans(pa.array([ROWS[0][1]])) == []
    assert find_secrets(empty_df, untrained_tagger).collect() == []


def test_query_hashes_pattern_spans_with_few_false_positives_on_prose(
    spark, medium_dir
):
    texts = read_column_by_key(medium_dir, "documents", "doc_id", "text")
    rows = queries.secret_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_tagged for row in rows) <= 2
    for row in rows:
        spans = pattern_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row[1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("tagged")
            )
            == serialized_spans
        )


def test_query_counts_and_hashes_handle_adjacent_overlapping_and_near_miss_secrets(
    spark, tmp_path
):
    # Synthetic texts: random sequences of fake credential fragments and special characters.
    fragments = [
        "PASSWD=",
        "token",
        "Api_Key: ",
        "ſecret=",
        "to\u212aen=",
        "AKIA",
        "MADEUP1234567",
        "0123456789abcde",
    ]
    fragments += [*"=: \"'\n\r\t\0-f7é😀İ"]
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(2000)),
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, spans in enumerate(map(pattern_spans, texts)):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert all(sum(row[column] for row in expected) > 10 for column in (1, 2, 3))
    assert (
        sorted(row[:5] for row in queries.secret_spans(spark, str(tmp_path)).collect())
        == expected
    )
