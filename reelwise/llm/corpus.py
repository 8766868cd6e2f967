"""Corpus loading and DataFrame transformations shared by several operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.core import to_columns, hash128, literal
from reelwise.operators.ranking import top_k
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import spread

TEXT = "coalesce(text, '')"
TEXT_KEY = hash128(TEXT)

_ID_COLUMNS = {"documents": "doc_id", "benchmark": "item_id", "pages": "page_id"}
_MAX_STRATA = 500


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` Parquet table from ``data_dir``."""
    path = f"{data_dir}/{table_name}.parquet"
    return spread(spark.read.parquet(path), path, _ID_COLUMNS[table_name])


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def select_with_text_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``doc_id``, a hash of the text as ``text_key``, and the given columns."""
    return docs.select(
        *to_columns("bigint(doc_id) AS doc_id", f"{TEXT_KEY} AS text_key"), *columns
    )


def row_struct() -> Column:
    """Pack all input columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def deduplicate_by_text(keyed_docs: DataFrame) -> DataFrame:
    """Keep the row with the lowest id for each ``text_key``. Duplicates are pruned map-side before the shuffle."""
    return top_k(keyed_docs, ["text_key"], "doc_id NULLS LAST", 1, "copy_no").drop(
        "copy_no"
    )


def build_distinct_texts(keyed_docs: DataFrame) -> DataFrame:
    """Materialize one row per ``text_key`` with its lowest id, its ``copies`` count and a ``text_no`` in id order.

    Additional columns are kept and must be functionally dependent on the text.
    """
    passthrough_exprs = (
        f"first({name}) AS {name}"
        for name in keyed_docs.columns
        if name not in ("doc_id", "text_key")
    )
    texts = keyed_docs.groupBy("text_key").agg(
        *to_columns("min(doc_id) AS doc_id", "count(*) AS copies", *passthrough_exprs)
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.asc("text_key")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_texts.withColumn("text_no", F.monotonically_increasing_id())
    )


def sample_texts(
    docs: DataFrame, sample_size: int, stratum_expr: str = "''"
) -> tuple[DataFrame, list[str]]:
    """Return up to ``sample_size`` distinct texts per stratum as (stratum, text, draw), and the sorted stratum names.

    ``stratum_expr`` is a SQL expression of type string. Rows with a null stratum or a null or empty text are excluded.
    Texts are sampled by hash. A first pass estimates a hash threshold for each stratum, so only about twice the sample
    size is shuffled.
    """
    hashed = docs.selectExpr(
        f"{stratum_expr} AS stratum",
        "text",
        f"xxhash64(text) / {2.0**64}D + 0.5 AS lot",
    )
    hashed = hashed.filter("stratum IS NOT NULL AND text != ''")
    stratum_sizes = dict(
        hashed.groupBy("stratum")
        .agg(F.approx_count_distinct("lot"))
        .take(_MAX_STRATA + 1)
    )
    if len(stratum_sizes) > _MAX_STRATA:
        raise ValueError(f"{stratum_expr} has over {_MAX_STRATA} values")
    threshold_cases = "".join(
        f" WHEN {literal(name)} THEN {(2 * sample_size + 100) / max(n, 1)}D"
        for name, n in stratum_sizes.items()
    )
    candidates = hashed.filter(
        f"lot <= CASE stratum{threshold_cases} END" if stratum_sizes else "false"
    ).distinct()
    return top_k(candidates, ["stratum"], "lot", sample_size, "draw").drop(
        "lot"
    ), sorted(stratum_sizes)


def with_struct_fields(docs: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add or replace columns with the fields of a struct."""
    return docs.withColumns({name: struct[name] for name in field_names})
