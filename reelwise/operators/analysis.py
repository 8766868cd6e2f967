"""Text analyzers, and the mappings that assign one to each document field."""

import dataclasses
import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwise.functions import text
from reelwise.functions.core import is_in, literal
from reelwise.functions.term_vectors import stem_word, term_vector
from reelwise.operators.documents import KEYWORD_MAX_LENGTH
from reelwise.operators.joins import join_skewed, with_global_aggregate

# Position gap between the values of a multi-valued field, so that phrases cannot match across values.
_POSITION_GAP = 100
# Term vector for a single-token array. It is empty if a filter removed the token.
_SINGLE_TERM_EXPR = "transform(array_compact(tokens), it -> struct(it AS term, array(0) AS positions, 1L AS field_length))"


@dataclass(frozen=True)
class Analyzer:
    """A tokenizer and token filters that turn a value into terms. Filters are applied in the order listed here.

    The tokenizer is either built in, or a custom-named one that splits on the ``separator`` pattern.
    ``stop_words`` is a short inline list; ``stop_list`` names a stored list of any length.
    """

    tokenizer: str = "standard"
    max_length: int | None = None
    strip_possessives: bool = False
    stop_words: Sequence[str] = ()
    stop_list: str | None = None
    stem: bool = False
    separator: str | None = None

    def __post_init__(self):
        if self.separator is None and self.tokenizer not in text.TOKENIZERS:
            raise ValueError(
                f"unknown tokenizer {self.tokenizer!r}; choose from {', '.join(text.TOKENIZERS)}"
            )
        if self.separator is not None and self.tokenizer in text.TOKENIZERS:
            raise ValueError(
                f"{self.tokenizer!r} is built in; give the tokenizer with a separator another name"
            )
        object.__setattr__(self, "stop_words", tuple(self.stop_words))

    def tokens(self, value: str, is_array: bool = False) -> str:
        """Return SQL that tokenizes a string or string array, without applying the stored stop list or stemming."""
        tokenize = text.TOKENIZERS.get(
            self.tokenizer,
            functools.partial(text.pattern_tokens, separator=self.separator),
        )
        if not is_array:
            tokens = tokenize(value)
        elif self.tokenizer == "keyword":
            tokens = value
        else:
            padded_tokens = f"concat(array_repeat(string(NULL), if(place = 0, 0, {_POSITION_GAP})), {tokenize('element')})"
            tokens = f"flatten(transform(array_compact({value}), (element, place) -> {padded_tokens}))"
        if self.max_length is not None:
            tokens = text.mask_tokens(tokens, f"length(token) > {self.max_length}")
        if self.strip_possessives:
            tokens = text.without_possessives(tokens)
        return (
            text.mask_tokens(tokens, is_in("token", self.stop_words))
            if self.stop_words
            else tokens
        )


STANDARD = Analyzer()
ENGLISH = Analyzer(
    strip_possessives=True, stop_words=text.ENGLISH_STOP_WORDS, stem=True
)
WHITESPACE = Analyzer("whitespace")
COMMA = Analyzer("comma")
EXACT = Analyzer("keyword")
KEYWORD = Analyzer("keyword", max_length=KEYWORD_MAX_LENGTH)

# Maps field names to analyzers. A sub-field such as "title.keyword" reads the column named before the dot.
Mapping = dict[str, Analyzer]

PLAIN_MAPPING: Mapping = {"title": STANDARD, "genres": STANDARD, "abstract": STANDARD}
SEARCH_MAPPING: Mapping = {"title": ENGLISH, "genres": COMMA, "abstract": ENGLISH}
FULL_MAPPING: Mapping = {**SEARCH_MAPPING, "subject": EXACT, "starring": EXACT}
ABSTRACT_MAPPING: Mapping = {"abstract": ENGLISH}
SIMILARITY_MAPPING: Mapping = {"abstract": ENGLISH, "starring": EXACT}


def build_dynamic_mapping(*columns: str) -> Mapping:
    """Build the default mapping for undeclared columns: standard text, plus a keyword sub-field for the whole value."""
    return {column: STANDARD for column in columns} | {
        f"{column}.keyword": KEYWORD for column in columns
    }


DYNAMIC_MAPPING: Mapping = build_dynamic_mapping(
    "title", "genres", "abstract", "subject", "starring"
)
KEYWORD_MAPPING: Mapping = {
    **build_dynamic_mapping("title", "genres", "abstract"),
    "subject": EXACT,
    "starring": EXACT,
}


def serialize_mapping(mapping: Mapping) -> dict:
    """Convert a mapping to a JSON-serializable dict."""
    return {name: dataclasses.asdict(analyzer) for name, analyzer in mapping.items()}


def parse_mapping(
    serialized: dict, tokenizers: dict[str, str] | None = None
) -> Mapping:
    """Parse the output of ``serialize_mapping``. Omitted settings take their defaults.

    ``tokenizers`` declares custom tokenizers that fields can reference, as a dict of name to separator pattern.
    """
    return {
        name: Analyzer(
            **{
                "separator": (tokenizers or {}).get(settings.get("tokenizer")),
                **settings,
            }
        )
        for name, settings in serialized.items()
    }


def analyze(
    df: DataFrame,
    mapping: Mapping,
    keys: Sequence[str],
    stop_lists: DataFrame | None = None,
) -> DataFrame:
    """Analyze the mapped fields into postings: (keys, field_name, term, term_freq, positions, field_length).

    No shuffle is needed unless an analyzer references one of the ``stop_lists``, a DataFrame of (list_name, word).
    """
    array_columns = {
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    }
    source_columns = {name: name.split(".")[0] for name in mapping}
    token_exprs = {
        name: mapping[name].tokens(f"`{column}`", column in array_columns)
        for name, column in source_columns.items()
    }
    return _build_postings(df, mapping, token_exprs, keys, stop_lists)


def analyze_queries(
    queries: DataFrame, mapping: Mapping, stop_lists: DataFrame | None = None
) -> DataFrame:
    """Analyze each ``query_text`` with the analyzer for its ``field_name``, returning postings keyed by ``search_id``."""
    value_exprs = {
        name: f"if(field_name = {literal(name)}, query_text, NULL)" for name in mapping
    }
    token_exprs = {
        name: mapping[name].tokens(value) for name, value in value_exprs.items()
    }
    return _build_postings(queries, mapping, token_exprs, ["search_id"], stop_lists)


def _build_postings(
    df: DataFrame,
    mapping: Mapping,
    token_exprs: dict[str, str],
    keys: Sequence[str],
    stop_lists: DataFrame | None,
) -> DataFrame:
    field_structs = [
        f"struct({literal(name)} AS field_name, {token_exprs[name]} AS tokens, {analyzer.stem and not analyzer.stop_list} AS stemmed)"
        for name, analyzer in mapping.items()
    ]
    vector = term_vector("tokens", "stemmed")
    if any(analyzer.tokenizer == "keyword" for analyzer in mapping.values()):
        # Fast path: a single unstemmed token needs no grouping or stemming, so it never leaves the JVM.
        is_single_term = F.expr("size(tokens) = 1 AND NOT stemmed")
        fallback_vector = term_vector(
            F.when(~is_single_term, F.col("tokens")), "stemmed"
        )
        vector = F.when(is_single_term, F.expr(_SINGLE_TERM_EXPR)).otherwise(
            fallback_vector
        )
    postings = (
        df.selectExpr(*keys, f"inline(array({', '.join(field_structs)}))")
        .filter("size(tokens) > 0")
        .select(*keys, "field_name", F.inline(vector))
    )
    if any(analyzer.stop_list for analyzer in mapping.values()):
        postings = _apply_stop_lists(postings, mapping, keys, stop_lists)
    return postings.selectExpr(
        *keys,
        "field_name",
        "term",
        "bigint(size(positions)) AS term_freq",
        "positions",
        "field_length",
    )


def _apply_stop_lists(
    postings: DataFrame,
    mapping: Mapping,
    keys: Sequence[str],
    stop_lists: DataFrame | None,
) -> DataFrame:
    """For fields with a stored stop list, remove the stop words, stem the rest if configured and merge equal terms."""
    stop_list_fields = {
        name: analyzer for name, analyzer in mapping.items() if analyzer.stop_list
    }
    if stop_lists is None:
        raise ValueError(
            f"the analyzers of {', '.join(stop_list_fields)} name a stop list, but no stop lists were given"
        )
    field_exprs = [
        f"if(list_name = {literal(analyzer.stop_list)}, {literal(name)}, NULL)"
        for name, analyzer in stop_list_fields.items()
    ]
    stop_terms = stop_lists.selectExpr(
        f"explode(array({', '.join(field_exprs)})) AS field_name", "word AS term"
    )
    should_stem = F.expr(
        is_in(
            "field_name",
            [name for name, analyzer in stop_list_fields.items() if analyzer.stem],
        )
    )
    return (
        join_skewed(postings, stop_terms, ["field_name", "term"], "left_anti")
        .withColumn(
            "term", F.when(should_stem, stem_word("term")).otherwise(F.col("term"))
        )
        .repartition(*keys)
        .groupBy(*keys, "field_name", "term")
        .agg(F.expr("sort_array(flatten(collect_list(positions))) AS positions"))
        .selectExpr(
            "*",
            f"sum(size(positions)) OVER (PARTITION BY {', '.join(keys)}, field_name) AS field_length",
        )
    )


def tokenize_column(
    df: DataFrame, column: str, analyzer: Analyzer, key: str = "movie_id"
) -> DataFrame:
    """Tokenize a text column into (key, pos, term) rows."""
    if analyzer.stem or analyzer.stop_list:
        return analyze(df, {column: analyzer}, [key]).selectExpr(
            key, "explode(positions) AS pos", "term"
        )
    return df.selectExpr(
        key, f"posexplode({analyzer.tokens(column)}) AS (pos, term)"
    ).filter("term IS NOT NULL")


def tokenize_fields(
    df: DataFrame, mapping: Mapping, key: str = "movie_id"
) -> DataFrame:
    """Tokenize several text columns in one pass into (key, field_name, pos, term) rows, without stemming."""
    stack_args = ", ".join(
        f"{literal(name)}, {analyzer.tokens(f'`{name}`')}"
        for name, analyzer in mapping.items()
    )
    unpivoted = df.selectExpr(
        key, f"stack({len(mapping)}, {stack_args}) AS (field_name, tokens)"
    )
    return unpivoted.selectExpr(
        key, "field_name", "posexplode(tokens) AS (pos, term)"
    ).filter("term IS NOT NULL")


def _count_words(df: DataFrame, column: str, analyzer: Analyzer) -> DataFrame:
    words = df.selectExpr(f"explode({analyzer.tokens(column)}) AS word").filter(
        "word IS NOT NULL"
    )
    return words.groupBy("word").agg(F.expr("count(*) AS occurrences"))


def build_corpus_stop_list(
    df: DataFrame, column: str, list_name: str, frequency_ratio: float = 0.25
) -> DataFrame:
    """Return the English stop words plus all words whose count exceeds ``frequency_ratio`` times the highest count."""
    counts = with_global_aggregate(
        _count_words(df, column, Analyzer(strip_possessives=True)),
        "most",
        "max(occurrences)",
    )
    english_stop_words = df.sparkSession.range(1).select(
        F.explode(F.split(F.lit(" ".join(text.ENGLISH_STOP_WORDS)), " "))
    )
    words = (
        counts.filter(f"occurrences > {frequency_ratio} * most")
        .select("word")
        .union(english_stop_words)
        .distinct()
    )
    return words.selectExpr(f"{literal(list_name)} AS list_name", "word")


def build_stem_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Map each word from the English analyzer to its stem, with the stem group's size and most frequent word."""
    words = _count_words(df, column, ENGLISH).withColumn("stem", stem_word("word"))
    # Window partitions stay small: the stemmer's suffix tables bound the number of distinct words per stem.
    return words.selectExpr(
        "word",
        "stem",
        "occurrences",
        "count(*) OVER (PARTITION BY stem) AS group_size",
        "first(word) OVER (PARTITION BY stem ORDER BY occurrences DESC, word) AS main_word",
    )
