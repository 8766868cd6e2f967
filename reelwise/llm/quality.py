"""Quality rules as a short-circuit cascade, in built-in expressions only.

Every text is measured. Texts that pass two base conditions go through the rules until one rejects them, and the rules
are put in the order that does the least work on this corpus.
"""

import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import let_binding, literal
from reelwise.llm.corpus import TEXT, row_struct
from reelwise.session import cached

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum scumbag "
    "stupid trash worthless"
).split()


def _count(pattern: str) -> str:
    return f"regexp_count(text, {literal(pattern)})"


def _count_matching_lines(pattern: str) -> str:
    return f"size(filter(lines, line -> line RLIKE {literal(pattern)}))"


# What makes each rule reject a text. A condition may use ``text``, its ``words`` and ``lines``, and the measures.
RULES = {
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * size(lines)",
    "shouting": _count(r"\p{Lu}{2,}") + " > 0.5 * n_words",
    "few_letters": _count(r"(?:^|\s)[^\s\p{L}]++(?!\S)") + " > 0.3 * n_words",
    "bullet_lines": _count_matching_lines(r"^\s*[-•‣◦]") + " > 0.9 * size(lines)",
    "cut_off_lines": "size(filter(lines, line -> endswith(line, '...') OR endswith(line, '…'))) > 0.3 * size(lines)",
    "placeholder": "contains(text, 'Lorem ipsum') OR contains(text, 'lorem ipsum')",
    "garbled": "contains(text, '\ufffd') AND "
    + _count("\ufffd")
    + " > 0.01 * word_chars",
    "abuse": _count(rf"(?i)(?:^|\W)(?:{'|'.join(INSULTS)})s?\b")
    + " >= greatest(2, 0.005 * n_words)",
}

_BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
_MIN_SECONDS = 0.001


class RuleEstimate(NamedTuple):
    name: str
    seconds: float
    rejected_share: float


def _count_repeated_words() -> str:
    """How many words the ``windows`` that occur more than once cover. Sorting brings equal windows together."""
    ranked = "sort_array(transform(windows, (hash, place) -> named_struct('hash', hash, 'place', place)))"
    twins = "filter(ranked, (it, at) -> it.hash = get(ranked, at - 1).hash OR it.hash = get(ranked, at + 1).hash)"
    covered = f"size(array_distinct(flatten(transform({twins}, it -> array(it.place, it.place + 1, it.place + 2)))))"
    return f"if(size(array_distinct(windows)) = size(windows), 0, {let_binding('ranked', ranked, covered)})"


def compute_quality_metrics(docs: DataFrame, text: str = TEXT) -> DataFrame:
    """Each input ``row`` with all that rules may use. A query computes only the columns that it needs."""
    parts = docs.select(row_struct(), F.expr(text).alias("text")).selectExpr(
        "*",
        rf"regexp_extract_all(text, {literal(r'\S+')}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {literal(r'\S')}) AS lines",
    )
    windows = "transform(slice(words, 3, size(words)), (third, at) -> xxhash64(words[at], words[at + 1], third))"
    return parts.selectExpr("*", f"{windows} AS windows").selectExpr(
        *parts.columns,
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"bigint({_count('[#*$%&|<>]')}) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint({_count_repeated_words()}) AS n_repeat_words",
    )


def order_rules_by_efficiency(
    seconds: Mapping[str, float], rejected: Mapping[str, set]
) -> list[str]:
    """The rules by rejections per second, counting only rows that earlier rules let through. Ties go to the cheaper."""
    order, gone = [], set()
    while waiting := [name for name in seconds if name not in order]:
        order.append(
            max(
                waiting,
                key=lambda name: (
                    len(rejected[name] - gone) / seconds[name],
                    -seconds[name],
                ),
            )
        )
        gone |= rejected[order[-1]]
    return order


def estimate_rules(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = 1000
) -> list[RuleEstimate]:
    """Time each rule alone on a sample of at most ``sample_rows`` documents, and return the rules in cascade order."""
    drawn = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    passed = (
        compute_quality_metrics(drawn)
        .drop("row")
        .selectExpr("*", "monotonically_increasing_id() AS row_no")
    )
    with cached(
        passed.filter(f"NOT ({_BASE_FAILURE_CONDITION})")
        .repartition(1)
        .limit(sample_rows)
    ) as sample:

        def trial(condition: str) -> tuple[float, set]:
            start = time.perf_counter()
            rows = sample.selectExpr(f"if({condition}, row_no, NULL)").collect()
            return time.perf_counter() - start, {row[0] for row in rows} - {None}

        size = max(sample.count(), 1)
        overhead, _ = trial("row_no < 0")
        trials = {name: trial(condition) for name, condition in rules.items()}
    seconds = {
        name: max(took - overhead, _MIN_SECONDS) for name, (took, _) in trials.items()
    }
    rejected = {name: rows for name, (_, rows) in trials.items()}
    return [
        RuleEstimate(name, seconds[name], len(rejected[name]) / size)
        for name in order_rules_by_efficiency(seconds, rejected)
    ]


def _apply_rules(
    docs: DataFrame, rules: Mapping[str, str], sample_rows: int
) -> DataFrame:
    order = [estimate.name for estimate in estimate_rules(docs, rules, sample_rows)]
    cascade = " ".join(f"WHEN {rules[name]} THEN {literal(name)}" for name in order)
    judged = compute_quality_metrics(docs).selectExpr(
        "*",
        f"{_BASE_FAILURE_CONDITION} AS base_failed",
        f"CASE WHEN {_BASE_FAILURE_CONDITION} THEN 'base' {cascade} END AS rejected_by",
    )
    # Behind a generator, a filter on the verdict cannot make Catalyst compute the measures once per rule.
    verdict = f"struct({', '.join(METRIC_COLUMNS)}, base_failed, rejected_by)"
    return judged.selectExpr("row", f"inline(array({verdict}))").selectExpr(
        "*", "rejected_by IS NULL AS kept"
    )


def evaluate_quality(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """Per input row, repeated or not: doc_id, the measures, base_failed, kept, and the rule it was ``rejected_by``.

    Words lie between ASCII white space. ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in three-word windows that occur twice or more. A text fails the base conditions with
    under 50 words, as a null or empty one does, or with over half of them repeated. A rule whose condition is null
    lets a text pass. The sample only orders the rules, so it decides which of several rejecting rules is named, and
    never what is kept. The work on a text of n words is O(n log n). Other columns are ignored; no rows give no rows.
    """
    return _apply_rules(docs, rules, sample_rows).select(
        "row.doc_id", *METRIC_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns unchanged."""
    return _apply_rules(docs, rules, sample_rows).filter("kept").select("row.*")
