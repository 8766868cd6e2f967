import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelwise.llm.corpus import get_tokenizer_path
from reelwise.llm.packing import assemble_sequences
from tests.llm.sample import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    generate_text,
)

# This credential is fake test data.
TEXT_WITH_SECRET = f'{generate_text(5, 40)} token = "0123456789abcdef0123456789abcdef" {generate_text(6, 40)}'
ROWS = [
    (1, generate_text(1, 200).upper()),
    (2, generate_text(1, 200)),
    (3, replace_words(generate_text(1, 200), 100)),
    (4, f"{generate_text(4, 60)} {generate_text('question', 12)}"),
    (5, TEXT_WITH_SECRET),
    *EDGE_CASE_ROWS,
]
EXPECTED_ROWS = [
    (2, generate_text(1, 200)),
    (5, f'{generate_text(5, 40)} token = "[SECRET]" {generate_text(6, 40)}'),
    *{
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if text and text.count(" ") >= 50
    },
]


def write_input_folder(spark, path, rows) -> str:
    docs = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    pq.write_table(docs.toArrow(), path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text("question", 20)]}),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in EXPECTED_ROWS:
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    manifest = corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, ROWS))
    assert sort_rows(
        manifest.select("doc_id", "start", "ids_crc32").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [None, 904, 904, 905, 905, 906]),
        ("ngram_jaccard_join", [901, None, 904, 905, 905, 906, 907, 908, -909]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("secret_scans", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_standalone_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, stage, kept_ids
):
    input_dir = write_input_folder(spark, tmp_path, EDGE_CASE_ROWS)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, input_dir)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(kept_ids)


def test_standalone_packing_emits_end_token_for_blank_text(spark, tmp_path):
    chunks = corpus_pipeline.pack(
        spark, documents(spark, EDGE_CASE_ROWS), str(tmp_path)
    ).collect()
    assert Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [chunk.length for chunk in chunks if chunk.doc_id in (901, 902, 903)] == [
        1,
        1,
        1,
    ]


def test_packing_stage_retains_token_ids_for_sequence_assembly(spark, tmp_path):
    texts = {1: generate_text(1, 40), 2: generate_text(2, 30)}
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    packed_df = corpus_pipeline.pack(
        spark, documents(spark, list(texts.items())), str(tmp_path)
    )
    (sequence,) = assemble_sequences(packed_df).collect()
    first_ids, second_ids = (
        tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        for doc_id in sequence.doc_ids
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *first_ids,
        0,
        *second_ids,
        0,
    ]


def test_masking_preserves_schema_and_updates_n_chars(spark, tmp_path):
    input_dir = write_input_folder(spark, tmp_path, [(5, TEXT_WITH_SECRET), (6, None)])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    masked_df = corpus_pipeline.mask_credentials(spark, docs, input_dir)
    assert masked_df.dtypes == docs.dtypes
    assert sort_rows(masked_df.select("doc_id", "n_chars").collect()) == [
        (5, len(EXPECTED_ROWS[1][1])),
        (6, None),
    ]


def test_empty_corpus_returns_empty_manifest(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).collect()
        == []
    )
