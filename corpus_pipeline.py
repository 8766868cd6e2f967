"""Five-stage pipeline that turns raw documents into token ids packed into training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input columns, regardless of
name. Only ``doc_id`` and ``text`` are read, so nulls in other columns pass through. Texts are never truncated, and
empty input produces empty output. Each stage can also be run independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.corpus import read_corpus, get_tokenizer_path
from reelwise.llm.decontamination import drop_contaminated
from reelwise.llm.jaccard_join import drop_near_duplicates
from reelwise.llm.packing import pack_pieces, tokenize_pieces
from reelwise.llm.quality import drop_low_quality
from reelwise.llm.secret_examples import generate_synthetic_examples
from reelwise.llm.secret_scan import fit_tagger, mask_secrets
from reelwise.sources.scratch import materialize, release_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. The rules only check the text, so duplicate rows and null ids may remain.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null, empty and blank texts form one group. Null ids sort last, and only one of any tied or duplicate rows is kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram, or an entire shorter item, from the benchmark in ``sf_dir``.

    Null and empty texts never match and are kept. Rows with the same text get the same result, regardless of id.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each text and recompute the ``n_chars`` column, if present.

    All rows are kept, including duplicates. A null text stays null and has a null length.
    """
    masked_df = mask_secrets(docs, fit_tagger(generate_synthetic_examples(docs)))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece, with its token ``ids``, a position in a 2,048-token sequence.

    A null or empty text yields one piece containing the end token. Duplicate rows and null ids are packed as usual.
    """
    pieces = tokenize_pieces(docs, get_tokenizer_path("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_credentials),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    tables: list[DataFrame] = []
    for _, stage in STAGES:
        result = materialize(
            stage(spark, tables[0] if tables else read_corpus(spark, sf_dir), sf_dir)
        )
        release_tables(*tables)
        tables = [result]
    return result
