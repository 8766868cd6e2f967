import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import queries
from reelwise.llm.language_id import (
    SegmentedLattice,
    LanguageModel,
    Lattice,
    Vocabulary,
    fit_language_model,
    identify_languages,
)
from tests.llm.sample import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_column_by_key,
)

VOCABULARY = Vocabulary(
    [b"ab", b"ba", b"aba", b"bb", b" a", b" ab", "é".encode(), b"ka", b"lo", b"zz"]
)
TEXTS = ["ababa", "", "abb aba", "é b", "cabbac  ab", "a"]


def enumerate_segmentations(data: bytes):
    if not data:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_likelihoods_and_expected_counts_match_brute_force():
    probabilities = np.random.default_rng(0).dirichlet(
        np.ones(len(VOCABULARY.pieces)), 2
    )
    model = LanguageModel(VOCABULARY, ["x", "y"], np.log(probabilities))
    paths_by_text = [list(enumerate_segmentations(text.encode())) for text in TEXTS]
    likelihoods = [
        [sum(row[path].prod() for path in paths) for paths in paths_by_text]
        for row in probabilities
    ]
    assert model.log_likelihoods(pa.array(TEXTS)) == pytest.approx(np.log(likelihoods))

    expected = np.zeros(len(VOCABULARY.pieces))
    for weight, (text, likelihood) in enumerate(zip(TEXTS, likelihoods[0])):
        for path in enumerate_segmentations(text.encode()):
            for piece_id, count in Counter(path).items():
                expected[piece_id] += (
                    weight * count * probabilities[0][path].prod() / likelihood
                )
    lattice = Lattice(VOCABULARY, pa.array([text.encode() for text in TEXTS]))
    assert lattice.expected_counts(
        model.log_probabilities[0], np.arange(len(TEXTS))
    ) == pytest.approx(expected)


@pytest.mark.parametrize("stretch_bytes", [1, 25, 100])
def test_segmented_lattice_matches_full_lattice(stretch_bytes):
    rng = random.Random(stretch_bytes)
    random_units = [
        bytes(rng.choices(b"ab", k=size)) for size in (28, 29, 51, 201, 700)
    ]
    units = pa.array([b"ab", *random_units, b"", b"z" * 500, b"aba" * 90, b"q" * 300])
    log_probs = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)))
    )
    full = Lattice(VOCABULARY, units)
    segmented = SegmentedLattice(VOCABULARY, units, stretch_bytes)
    indices = np.arange(len(units))
    assert segmented.log_likelihoods(log_probs, indices) == pytest.approx(
        full.log_likelihoods(log_probs), rel=1e-12
    )
    assert segmented.expected_counts(log_probs, indices + 1) == pytest.approx(
        full.expected_counts(log_probs, indices + 1)
    )


def test_handles_edge_cases_ties_and_end_of_long_text(spark):
    zy_text = " ".join(
        "".join(random.Random(seed).choices("zzzyx", k=6)) for seed in range(2000)
    )
    rows = [
        (generate_text(1, 2000), "ka"),
        (zy_text, "zy"),
        (zy_text, "zz"),
        (generate_text(2, 50), None),
        (None, "no"),
        ("", "no"),
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string").coalesce(1),
        VOCABULARY,
        steps=2,
    )
    assert model.languages == ["ka", "zy", "zz"]

    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, "123 !? 😀"), (2, f"{generate_text(3, 300)} {zy_text}")],
    )
    predictions = identify_languages(docs, model).collect()
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert by_id[901] == by_id[902] == by_id[903] == by_id[1] == ("und", 0)
    assert by_id[904] == by_id[906] == ("ka", 1)
    assert by_id[2][0] == by_id[907][0] == "zy" and math.isclose(by_id[2][1], 0.5)


def test_empty_tables(spark):
    model = fit_language_model(
        spark.createDataFrame([], "text string, lang string"), VOCABULARY
    )
    assert (
        identify_languages(documents(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = read_column_by_key(medium_dir, "documents", "doc_id", "lang")
    predictions = queries.language_predictions(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98
