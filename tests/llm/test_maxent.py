import math
import pickle
import random
from collections import Counter

import numpy as np
import pytest

from reelwise.llm import maxent, queries
from reelwise.llm.maxent import FEATURE_TEMPLATES, fit_maxent, score_texts
from tests.llm.sample import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    split_words,
    generate_text,
)

END_TOKEN = None


def generate_skip_gram_text(seed, count, echo=True):
    """Generate word triples whose last word depends on the first, so only a skip-gram feature can predict it."""
    rng = random.Random(seed)
    first_ids = rng.choices(range(8), k=count)
    last_ids = first_ids if echo else rng.sample(first_ids, count)
    return " ".join(
        f"Open{first} filler{rng.randrange(400)} close{last}"
        for first, last in zip(first_ids, last_ids)
    )


TRAINING_ROWS = [
    *((i, generate_skip_gram_text(i, 1000)) for i in range(20)),
    *EDGE_CASE_ROWS,
]
SCORING_ROWS = [
    (1, generate_skip_gram_text("new", 300)),
    (2, generate_skip_gram_text("new", 300, echo=False)),
    (3, f"unseen {generate_text(3, 200)}"),
    *EDGE_CASE_ROWS,
]


def tokens(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


@pytest.fixture(scope="module")
def model(spark):
    return fit_maxent(documents(spark, TRAINING_ROWS), rounds=2, max_common=10_000)


@pytest.fixture(scope="module")
def scores(spark, model):
    return score_texts(documents(spark, SCORING_ROWS), model).collect()


def test_counts_and_unigram_scores_are_exact_for_common_rare_and_unseen_words(
    model, scores
):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert (model.tokens, model.distinct_words) == (counts.total(), len(counts))
    assert 0 < len(model.outputs.keys) < len(counts)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in SCORING_ROWS:
        frequencies = [counts[token] for token in tokens(text)]
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies),
            )
        )
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: repr(row[:4])) for rows in (scores, expected)),
        strict=True,
    ):
        assert (
            actual_row[:3] == expected_row[:3]
            and math.isclose(actual_row.base_score, expected_row[3])
            and -math.inf < actual_row.score < 0
        )


def test_learns_skip_gram_dependencies(scores):
    correlated, shuffled = (
        next(row for row in scores if row.doc_id == doc_id) for doc_id in (1, 2)
    )
    assert (
        correlated.score > correlated.base_score + 300
        and correlated.score > shuffled.score + 100
    )


@pytest.mark.parametrize(
    "max_common", [1 << 21, 1000], ids=["common words", "rare words"]
)
def test_learns_phrases_of_infrequent_words_with_same_suffix(spark, max_common):
    def generate_training_text(seed):
        parts = [f"filler{i}" for i in range(1000)] * 2 + [
            "keep running fast",
            "good morning all",
        ]
        return " ".join(random.Random(seed).sample(parts, len(parts)))

    model = fit_maxent(
        documents(spark, [(i, generate_training_text(i)) for i in range(60)]),
        rounds=1,
        max_common=max_common,
    )
    phrases = [
        (1, "keep running fast good morning all"),
        (2, "keep morning fast good running all"),
    ]
    original, swapped = sorted(score_texts(documents(spark, phrases), model).collect())
    assert original.score > swapped.score + 1


def test_slot_probabilities_sum_to_one_for_any_history(model):
    slots = np.flatnonzero(model.outputs.masses)
    for history in np.random.default_rng(0).integers(
        0, 2**64, (20, len(FEATURE_TEMPLATES), 1), np.uint64
    ):
        log_probs = model.softmaxes.log10_probabilities(
            np.tile(history, len(slots)), slots
        )
        assert (10**log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_pickling_compresses_weights_losslessly(model):
    serialized = pickle.dumps(model.softmaxes)
    assert len(serialized) < model.softmaxes.weights.nbytes / 2
    np.testing.assert_equal(vars(pickle.loads(serialized)), vars(model.softmaxes))


def test_number_of_weight_updates_scales_with_token_count(spark, monkeypatch):
    partition_counts = []
    monkeypatch.setattr(
        maxent,
        "_train_on",
        lambda train_df, *_: partition_counts.append(train_df.rdd.getNumPartitions()),
    )
    for count in (10, 1000):
        fit_maxent(
            spark.range(count, numPartitions=3).selectExpr(
                "repeat('word ', 5000) AS text"
            ),
            rounds=1,
        )
    assert partition_counts == [1, 2]


@pytest.mark.parametrize("distinct", [3, 5000])
def test_weight_updates_accumulate_for_duplicate_row_indices(model, distinct):
    rng = np.random.default_rng(0)
    softmaxes = model.softmaxes.copy()
    expected = model.softmaxes.weights.copy()
    rows = rng.integers(distinct, size=1000)
    deltas = rng.random((1000, expected.shape[1]), np.float32)
    np.add.at(expected, rows, deltas)
    softmaxes._add(rows, deltas, np.flatnonzero(np.bincount(rows)[rows] > 1))
    np.testing.assert_array_equal(softmaxes.weights, expected)


def test_empty_tables(spark):
    model = fit_maxent(documents(spark, []), rounds=1)
    (row,) = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0) and -math.inf < row.score < 0
    assert score_texts(documents(spark, []), model).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = [
        row
        for row in queries.language_model_scores(spark, medium_dir).collect()
        if row.held_out
    ]
    gain = sum(row.score - row.base_score for row in held_out) / sum(
        row.n_tokens for row in held_out
    )
    assert len(held_out) > 150 and gain > 0.2
