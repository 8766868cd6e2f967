"""Predefined queries: each applies one corpus operator, with production settings, to a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.core import literal
from reelwise.llm import (
    decontamination,
    jaccard_join,
    language_id,
    maxent,
    packing,
    positional_index,
    quality,
    secret_scan,
    substring_dedup,
    url_filter,
)
from reelwise.llm.corpus import in_fold, read_corpus, get_tokenizer_path
from reelwise.llm.secret_examples import generate_synthetic_examples
from reelwise.llm.url_filter import UrlRule
from reelwise.sources.scratch import materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)"
_PAGE_RULES = ("symbols", "shouting", "abuse")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its regex spans, and all regex and tagger spans."""
    docs = read_corpus(spark, data_dir)
    secrets_df = secret_scan.find_secrets(
        docs, secret_scan.fit_tagger(generate_synthetic_examples(docs))
    )

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def build_count_expr(kind: str) -> str:
        return (
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    regex_spans_expr = (
        f"filter(secrets, span -> span.kind != '{secret_scan.TAGGED_KIND}')"
    )
    return secrets_df.selectExpr(
        "doc_id",
        *map(build_count_expr, secret_scan.SECRET_PATTERNS),
        f"sha2({serialize_spans(regex_spans_expr)}, 256) AS base_sha256",
        f"{serialize_spans('secrets')} AS spans",
        build_count_expr(secret_scan.TAGGED_KIND),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item IDs."""
    index = materialize(positional_index.build_index(read_corpus(spark, data_dir)))
    return decontamination.measure_contamination(
        index, read_corpus(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token IDs."""
    pieces = packing.tokenize_pieces(docs, get_tokenizer_path("word_bpe_49k.json"))
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return build_packing_manifest(read_corpus(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate earlier documents, and report their sources."""
    return substring_dedup.remove_repeated_passages(
        read_corpus(spark, data_dir)
    ).selectExpr("doc_id", "n_removed > 0 AS repeated", "n_removed", "passages", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maximum-entropy models trained on an 80% split."""
    docs = read_corpus(spark, data_dir)
    model = maxent.fit_maxent(docs.filter(~in_fold(1)))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return maxent.score_texts(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on 5-word shingles."""
    return jaccard_join.assign_similarity_classes(read_corpus(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained with 20% of the corpus held out."""
    docs = read_corpus(spark, data_dir)
    vocabulary = language_id.Vocabulary.from_ranks(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~in_fold(0)), vocabulary)
    )
    return predictions.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality.evaluate_quality(read_corpus(spark, data_dir)).drop("rejected_by")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Pages are labelled unwanted if their visible text fails any of ``_PAGE_RULES``."""
    pages = read_corpus(spark, data_dir, "pages")
    metrics_df = quality.compute_quality_metrics(
        pages.select("url", "html"),
        f"regexp_replace(html, {literal(_MARKUP_PATTERN)}, ' ')",
    )
    unwanted_expr = " OR ".join(f"({quality.RULES[name]})" for name in _PAGE_RULES)
    templates = url_filter.learn_templates(
        metrics_df.selectExpr("row.url", f"{unwanted_expr} AS unwanted")
    )
    return url_filter.classify_urls(pages, templates, URL_RULES)
