"""A naive Bayes genre classifier over the terms of abstracts.

The model is two tables rather than one matrix, so neither the vocabulary nor the labels have to fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns
from reelwise.functions.text import comma_tokens
from reelwise.operators.joins import join_skewed, with_global_aggregate
from reelwise.sources.scratch import materialize

# Minimum number of (training document, label) pairs per term. Rarer terms are mostly names and only add noise.
MIN_EVIDENCE = 5
# Hold out one in N labelled movies, selected by id so that the split is deterministic.
HOLDOUT_MODULUS = 5
# Evidence is summed in fixed point, so identical abstracts get identical scores regardless of summation order.
_FIXED_POINT_SCALE = "1e6"


@dataclass(frozen=True)
class GenreModel:
    """``labels`` holds (label, prior, cost_per_term); ``evidence`` holds (term, label, evidence) for observed pairs."""

    labels: DataFrame
    evidence: DataFrame


def split_documents(documents: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the documents that have postings, with their ``labels`` and ``split_name`` (train, test or unlabelled)."""
    labelled = documents.join(postings, "movie_id", "left_semi").selectExpr(
        "movie_id",
        f"array_distinct(coalesce({comma_tokens('genres')}, array())) AS labels",
    )
    split_expr = f"""CASE WHEN size(labels) = 0 THEN 'unlabelled'
                     WHEN movie_id % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"""
    return labelled.selectExpr("*", f"{split_expr} AS split_name")


def train(train_docs: DataFrame, postings: DataFrame) -> GenreModel:
    """Fit the model from each term's document frequency per label, with Laplace (add-one) smoothing."""
    examples = train_docs.selectExpr("movie_id", "explode(labels) AS label")
    counts = postings.join(examples, "movie_id").groupBy("term", "label").count()
    vocabulary = (
        counts.groupBy("term")
        .agg(F.expr("sum(count) AS seen"))
        .filter(f"seen >= {MIN_EVIDENCE}")
    )
    counts = materialize(counts.join(vocabulary, "term", "left_semi"))
    terms_per_label = counts.groupBy("label").agg(F.expr("sum(count) AS total"))
    label_totals = (
        examples.groupBy("label").count().join(terms_per_label, "label", "left")
    )
    labels = with_global_aggregate(
        label_totals, "vocabulary", "count(DISTINCT term)", counts
    ).selectExpr(
        "label", "ln(count) AS prior", "ln(total + vocabulary) AS cost_per_term"
    )
    return GenreModel(
        labels,
        counts.selectExpr(
            "term", "label", f"bigint(ln(1 + count) * {_FIXED_POINT_SCALE}) AS evidence"
        ),
    )


def classify(model: GenreModel, documents: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``predicted_genre``: the most likely label that shares a term with the abstract, or else the majority label."""
    terms = postings.join(documents, "movie_id", "left_semi").select("movie_id", "term")
    known_terms = join_skewed(
        terms, model.evidence.select("term").distinct(), "term", "left_semi"
    )
    known_terms = known_terms.selectExpr(
        "*", "count(*) OVER (PARTITION BY movie_id) AS length"
    )
    label_evidence = join_skewed(known_terms, model.evidence, "term").groupBy(
        "movie_id", "length", "label"
    )
    label_evidence = label_evidence.agg(F.expr("sum(evidence) AS evidence"))
    log_posterior_expr = (
        f"prior + evidence / {_FIXED_POINT_SCALE} - length * cost_per_term"
    )
    best_labels = join_skewed(label_evidence, model.labels, "label").groupBy("movie_id")
    best_labels = best_labels.agg(
        *to_columns(f"max(struct({log_posterior_expr}, label)).label AS likeliest")
    )
    predictions = documents.join(best_labels, "movie_id", "left")
    predictions = with_global_aggregate(
        predictions, "commonest", "max(struct(prior, label)).label", model.labels
    )
    return predictions.selectExpr(
        *documents.columns, "coalesce(likeliest, commonest) AS predicted_genre"
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of test documents and the fraction whose predicted genre is one of their true labels."""
    test_predictions = predictions.filter("split_name = 'test'")
    is_correct = "array_contains(labels, predicted_genre)"
    return test_predictions.selectExpr(
        "count(*) AS test_rows", f"avg(int({is_correct})) AS correct_share"
    )
