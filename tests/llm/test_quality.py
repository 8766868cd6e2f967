from collections import Counter

from reelwise.llm import quality
from tests.comparing import get_final_plan
from tests.llm.sample import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    split_words,
    generate_text,
    words,
)

# Synthetic low-quality texts, keyed by the single rule that each one violates.
LOW_QUALITY_TEXTS = {
    "word_length": " ".join(word * 6 for word in words(1, 80)),
    "symbols": " ".join(f"{word}#" for word in words(2, 80)),
    "repeated_lines": generate_text(3, 90) + "\nread more" * 8,
    "shouting": generate_text(4, 80).upper(),
    "few_letters": " ".join(f"{word} {i}00" for i, word in enumerate(words(5, 60))),
    "bullet_lines": "\n".join(
        f" • {generate_text(f'bullet {line}', 12)}" for line in range(8)
    ),
    "cut_off_lines": "\n".join(
        f"{generate_text(f'cut {line}', 12)}..." for line in range(8)
    ),
    "placeholder": f"Lorem ipsum {generate_text(6, 80)}",
    "garbled": " ".join(f"{word}\ufffd" for word in words(7, 80)),
    "abuse": f"You IDIOT, {generate_text(8, 80)} losers.",
}
ROWS = [
    *enumerate(LOW_QUALITY_TEXTS.values()),
    (100, generate_text(9, 49)),
    (101, generate_text(9, 50)),
    (102, f"take out the trash {generate_text(10, 60)}"),
    (103, f"{generate_text(11, 20)} {generate_text(12, 40)} {generate_text(11, 20)}"),
    (104, f"{generate_text(11, 20)} {generate_text(12, 39)} {generate_text(11, 20)}"),
    (105, "a a a a\n\n \n \na a a a\na a a a\r\nb"),
    *EDGE_CASE_ROWS,
]


def compute_expected_metrics(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    fails_base_rule = len(tokens) < 50 or 2 * num_repeated > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        fails_base_rule,
    )


def test_metrics_match_brute_force_and_each_rule_rejects_its_example(spark):
    evaluated_df = quality.evaluate_quality(documents(spark, ROWS))
    assert "Python" not in get_final_plan(evaluated_df)
    assert [
        compute_expected_metrics(text)[-1]
        for _, text in ROWS[len(LOW_QUALITY_TEXTS) :][:5]
    ] == [True, False, False, False, True]
    expected = []
    for doc_id, text in ROWS:
        reason = (
            "base"
            if compute_expected_metrics(text)[-1]
            else dict(enumerate(LOW_QUALITY_TEXTS)).get(doc_id)
        )
        expected.append(
            (doc_id, *compute_expected_metrics(text), reason is None, reason)
        )
    assert sort_rows(evaluated_df.collect()) == sort_rows(expected)


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds_by_rule = {"slow": 10.0, "quick": 1.0, "redundant": 1.5, "idle": 0.5}
    rejected_by_rule = {
        "slow": {1, 2, 3, 4},
        "quick": {1, 2},
        "redundant": {1, 2},
        "idle": set(),
    }
    assert quality.order_rules_by_efficiency(seconds_by_rule, rejected_by_rule) == [
        "quick",
        "slow",
        "idle",
        "redundant",
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {
        "fragile": "if(n_words < 50, raise_error('reached'), NULL) IS NOT NULL",
        "unsure": "boolean(NULL)",
    }
    docs = documents(spark, [(1, "short"), (2, generate_text(2, 60))])
    filtered_df = quality.drop_low_quality(docs, rules)
    assert filtered_df.collect() == docs.filter("doc_id = 2").collect()


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
