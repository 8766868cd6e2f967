"""Inverted index stored as three tables, and the term statistics derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.core import order_by_score_desc, to_columns, literal, fast_round
from reelwise.functions.scoring import tf_idf
from reelwise.operators.analysis import Analyzer, Mapping, analyze
from reelwise.operators.joins import join_skewed, filter_by_keys, build_pushdown_filter
from reelwise.operators.ranking import top_k
from reelwise.session import run_in_parallel, task_count
from reelwise.sources.scratch import materialize

TERM_KEY = ["field_name", "term"]
# Approximate upper bound on the number of postings ranked by one task.
POSTINGS_PER_TASK = 500_000
# Size budget for broadcasting the most frequent terms, and the per-term overhead on top of the term's text.
BROADCAST_TERM_BYTES = 16 * 1024 * 1024
_STATISTICS_BYTES = 64


class FieldTotals(NamedTuple):
    """Per-field counts of documents with at least one term, postings, and term occurrences."""

    doc_count: int = 0
    sum_doc_freq: int = 0
    sum_total_term_freq: int = 0

    @property
    def avg_length(self) -> float:
        return self.sum_total_term_freq / self.doc_count


@dataclass(frozen=True)
class Index:
    """Postings of the documents identified by ``key``, with collection-wide statistics.

    * ``postings``: key, field_name, term, term_freq, positions, field_length
    * ``terms``: field_name, term, doc_freq, total_term_freq
    * ``fields``: the totals of each non-empty field
    * ``documents``: the stored documents, sorted by key, if analyzing them with the mapping reproduces the postings
    """

    key: str
    mapping: Mapping
    postings: DataFrame
    terms: DataFrame
    fields: dict[str, FieldTotals]
    stop_lists: DataFrame | None = None
    sorted_by_term: bool = False
    documents: DataFrame | None = None

    def per_field(self, stat_name: str, data_type: str = "bigint") -> str:
        """Return a SQL expression that looks up a ``FieldTotals`` statistic by each row's ``field_name``."""
        values = {
            literal(name): getattr(totals, stat_name)
            for name, totals in self.fields.items()
        }
        cases = "".join(
            f" WHEN {name} THEN '{value!r}'" for name, value in values.items()
        )
        value = f"CASE field_name{cases} END" if cases else "NULL"
        return f"cast({value} AS {data_type}) AS {stat_name}"

    def dictionary(self) -> DataFrame:
        """Return each term's frequencies with the ``doc_count`` and ``avg_length`` of its field."""
        return self.terms.selectExpr(
            "*", self.per_field("doc_count"), self.per_field("avg_length", "double")
        )

    def ranking_tasks(self) -> int:
        """Return the number of tasks needed to rank the terms of all documents."""
        num_postings = sum(totals.sum_doc_freq for totals in self.fields.values())
        return max(
            task_count(self.postings.sparkSession), num_postings // POSTINGS_PER_TASK
        )

    def with_statistics(self, postings: DataFrame, term_stats: DataFrame) -> DataFrame:
        """Join a large share of the index's postings to per-term statistics, keeping task sizes bounded.

        ``term_stats`` must have one row per term and include ``doc_freq``. A term is broadcast if its share of all
        postings exceeds its share of the broadcast budget, so the budget cannot be exceeded. Only the postings of the
        remaining terms are shuffled, and those contain no hot keys.
        """
        total_postings = sum(totals.sum_doc_freq for totals in self.fields.values())
        num_partitions = self.ranking_tasks()
        is_frequent = f"doc_freq > {total_postings / BROADCAST_TERM_BYTES!r}D * (octet_length(term) + {_STATISTICS_BYTES})"
        frequent_terms = F.broadcast(term_stats.filter(is_frequent))
        rare_terms = term_stats.filter(f"NOT {is_frequent}")
        rare_postings = postings.join(
            frequent_terms, TERM_KEY, "left_anti"
        ).repartition(num_partitions, *TERM_KEY)
        rare_postings = rare_postings.join(
            rare_terms.repartition(num_partitions, *TERM_KEY).hint("merge"), TERM_KEY
        )
        return postings.join(frequent_terms, TERM_KEY).unionByName(rare_postings)

    def postings_of(self, terms_df: DataFrame) -> DataFrame:
        """Return a superset of the postings of each ``term`` in ``terms_df``.

        If there are few terms, a pushdown filter skips the other Parquet pages.
        """
        condition = self.sorted_by_term and build_pushdown_filter(terms_df, "term")
        return self.postings.filter(condition) if condition else self.postings

    def about(self, keys_df: DataFrame) -> "Index":
        """Restrict the index to the documents in ``keys_df``, keeping collection-wide statistics for their terms.

        Postings are sorted by term, so looking them up by document is slow. Stored documents are fetched and
        re-analyzed instead, when available.
        """
        if self.documents is None:
            postings = filter_by_keys(self.postings, keys_df, self.key)
        else:
            postings = analyze(
                filter_by_keys(self.documents, keys_df, self.key),
                self.mapping,
                [self.key],
                self.stop_lists,
            )
        postings = materialize(postings)
        return replace(
            self, postings=postings, terms=filter_by_keys(self.terms, postings, "term")
        )


def compute_term_totals(
    postings: DataFrame, field_cols: Sequence[str] = ("field_name",)
) -> DataFrame:
    """Compute the document frequency and total term frequency of each term in each field."""
    return postings.groupBy(*field_cols, "term").agg(
        *to_columns("count(*) AS doc_freq", "sum(term_freq) AS total_term_freq")
    )


def aggregate_field_totals(
    postings: DataFrame, key: str, field_cols: Sequence[str] = ("field_name",)
) -> DataFrame:
    """Aggregate postings into one row of ``FieldTotals`` per field."""
    totals = postings.groupBy(*field_cols).agg(
        *to_columns(f"count(DISTINCT {key})", "count(*)", "sum(term_freq)")
    )
    return totals.toDF(*field_cols, *FieldTotals._fields)


def collect_field_totals(postings: DataFrame, key: str) -> dict[str, FieldTotals]:
    """Collect the field totals to the driver. Only one row per field of the mapping is transferred."""
    return {
        name: FieldTotals(*counts)
        for name, *counts in sorted(aggregate_field_totals(postings, key).collect())
    }


def build_index(
    documents: DataFrame,
    mapping: Mapping,
    key: str = "movie_id",
    positions: bool = False,
) -> Index:
    """Analyze the documents once and materialize an index for the lifetime of the application.

    Phrase queries require ``positions``.
    """
    postings = analyze(documents, mapping, [key])
    postings = materialize(postings if positions else postings.drop("positions"))
    terms, fields = run_in_parallel(
        documents.sparkSession,
        lambda: materialize(compute_term_totals(postings)),
        lambda: collect_field_totals(postings, key),
    )
    return Index(key, mapping, postings, terms, fields)


def compute_term_changes(
    terms: DataFrame, added_postings: DataFrame, removed_postings: DataFrame
) -> DataFrame:
    """Return the new and ``old_`` frequencies of the terms changed by adding and removing postings."""
    signed_postings = added_postings.withColumn("sign", F.lit(1)).unionByName(
        removed_postings.withColumn("sign", F.lit(-1))
    )
    deltas = signed_postings.groupBy(*TERM_KEY).agg(
        *to_columns("sum(sign) AS documents", "sum(sign * term_freq) AS occurrences")
    )
    return (
        deltas.filter("documents != 0 OR occurrences != 0")
        .join(terms, TERM_KEY, "left")
        .selectExpr(
            *TERM_KEY,
            "nvl(doc_freq, 0) + documents AS doc_freq",
            "nvl(total_term_freq, 0) + occurrences AS total_term_freq",
            "nvl(doc_freq, 0) AS old_doc_freq",
            "nvl(total_term_freq, 0) AS old_total_term_freq",
        )
    )


def update_field_totals(
    index: Index, added_postings: DataFrame, removed_postings: DataFrame
) -> dict[str, FieldTotals]:
    """Return the index's field totals after adding and removing postings."""
    sources = (
        index.fields,
        collect_field_totals(added_postings, index.key),
        collect_field_totals(removed_postings, index.key),
    )
    fields = {}
    for name in index.mapping:
        counts = zip(*(source.get(name, FieldTotals()) for source in sources))
        fields[name] = FieldTotals(
            *(current + added - removed for current, added, removed in counts)
        )
    return {name: totals for name, totals in fields.items() if totals.doc_count}


def compute_term_weights(index: Index) -> DataFrame:
    """Return the term dictionary with tf-idf weights.

    The weight uses the collection-wide term frequency, so it is the same in every document.
    """
    return index.dictionary().selectExpr(
        *TERM_KEY,
        "doc_freq",
        "total_term_freq",
        f"{tf_idf('total_term_freq')} AS weight",
    )


def get_top_terms(index: Index, k: int = 20) -> DataFrame:
    """Return the top ``k`` terms by tf-idf weight for each field of each document."""
    weighted_postings = index.with_statistics(
        index.postings.select(index.key, *TERM_KEY), compute_term_weights(index)
    )
    weighted_postings = weighted_postings.select(
        index.key, *weighted_postings.drop(index.key).columns
    )
    weighted_postings = weighted_postings.repartition(index.ranking_tasks(), index.key)
    return top_k(
        weighted_postings,
        [index.key, "field_name"],
        order_by_score_desc("weight", "term"),
        k,
        "term_rank",
    )


def build_field_report(index: Index) -> DataFrame:
    """Return collection-wide statistics for each non-empty field."""
    vocabulary_sizes = index.terms.groupBy("field_name").agg(
        F.expr("count(*) AS vocabulary")
    )
    max_lengths = index.postings.groupBy("field_name").agg(
        F.expr("max(field_length) AS max_length")
    )
    return vocabulary_sizes.join(max_lengths, "field_name").selectExpr(
        "field_name",
        index.per_field("doc_count"),
        "vocabulary",
        index.per_field("sum_doc_freq"),
        index.per_field("sum_total_term_freq"),
        "max_length",
        index.per_field("avg_length", "double"),
    )


def get_requested_postings(index: Index, requests: DataFrame) -> DataFrame:
    """Join each request to its document's postings, filtered to its ``field_names``. A null list means all fields."""
    joined_df = join_skewed(index.postings, requests, index.key)
    return joined_df.filter(
        "field_names IS NULL OR array_contains(field_names, field_name)"
    ).drop("field_names")


def build_term_vectors(index: Index, requests: DataFrame | None = None) -> DataFrame:
    """Return the postings of the requested documents (all by default) with collection statistics and term weights."""
    if requests is None:
        return join_skewed(index.postings, compute_term_weights(index), TERM_KEY)
    sub_index = index.about(requests)
    return join_skewed(
        get_requested_postings(sub_index, requests),
        compute_term_weights(sub_index),
        TERM_KEY,
    )


def build_unit_vectors(index: Index, min_doc_freq: int = 1) -> DataFrame:
    """Return L2-normalized tf-idf document vectors as (key, term, doc_freq, weight). Zero vectors produce no rows."""
    terms = index.dictionary().filter(
        f"doc_freq >= {min_doc_freq} AND doc_freq < doc_count"
    )
    raw_weights = join_skewed(index.postings, terms, TERM_KEY).selectExpr(
        index.key, "term", "doc_freq", f"{tf_idf('term_freq')} AS raw"
    )
    return raw_weights.selectExpr(
        index.key,
        "term",
        "doc_freq",
        f"raw / sqrt(sum(raw * raw) OVER (PARTITION BY {index.key})) AS weight",
    )


def compare_analyzers(
    documents: DataFrame, column: str, analyzers: dict[str, Analyzer]
) -> DataFrame:
    """Summarize the vocabulary and tf-idf weights that each named analyzer produces for a text column."""
    index = build_index(
        documents,
        {f"{column}.{name}": analyzer for name, analyzer in analyzers.items()},
    )
    terms = index.dictionary().selectExpr(
        "*",
        f"substr(field_name, {len(column) + 2}) AS analyzer",
        f"{tf_idf('total_term_freq')} AS weight",
    )
    summary = terms.groupBy("analyzer").agg(
        *to_columns(
            "max(doc_count) AS doc_count",
            "sum(total_term_freq) AS token_count",
            "count(*) AS vocabulary",
            "count_if(doc_freq = 1) AS single_doc_terms",
            "avg(weight) AS mean_weight",
            f"min(struct(-{fast_round('weight', 6)}, term)).term AS top_term",
        )
    )
    analyzer_names = documents.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, analyzers))})) AS analyzer"
    )
    count_cols = ["doc_count", "token_count", "vocabulary", "single_doc_terms"]
    return analyzer_names.join(summary, "analyzer", "left").fillna(0, count_cols)
