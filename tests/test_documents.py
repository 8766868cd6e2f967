import json
import random
from pathlib import Path

import pytest

from reelwise.jobs import documents as jobs
from reelwise.jobs.importing import import_csv
from reelwise.jobs.indexing import apply_updates
from reelwise.operators import documents
from reelwise.plans.documents import bulk_actions_export
from reelwise.plans.documents_sql import DOCUMENT_UPSERT_SQL, DOCUMENT_CTES
from reelwise.sources.store import PendingSnapshot, Store
from reelwise.sources.tables import read_table
from tests import plain_text
from tests.awkward_tables import (
    MALFORMED_JSON,
    EDGE_CASE_JSON,
    generate_edge_case_tables,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    run_sql,
)


def test_json_parsing_matches_strict_parser(spark):
    # Fuzz the parser by randomly corrupting valid JSON descriptions.
    rng = random.Random(0)
    payloads = MALFORMED_JSON + EDGE_CASE_JSON
    payloads += [
        '{"abstract": "x"},{"end":null}]}',
        '{"abstract": "x"}],"objects":[{"abstract": "y"}',
    ]
    for _ in range(4000):
        payload = rng.choice(EDGE_CASE_JSON)
        offset = rng.randrange(len(payload) + 1)
        noise = rng.choice([*'{}[],:"\\ 01e.-#\t', "", "true", "null"])
        payloads.append(
            payload[:offset] + noise + payload[offset + rng.randint(0, 2) :]
        )

    def get_expected_result(payload):
        content = plain_text.parse_json_object(payload)
        if content is None or "abstract" not in content:
            return ["bad_json" if content is None else "no_abstract"]
        abstract = content["abstract"] if isinstance(content["abstract"], str) else None
        fields = [
            abstract,
            *(
                plain_text.to_string_list(content.get(key))
                for key in ("subject", "starring")
            ),
        ]
        # Unpaired surrogates cannot be encoded as UTF-8.
        return json.loads(
            json.dumps(fields, ensure_ascii=False).encode(errors="replace")
        )

    content_df = spark.createDataFrame(
        [(n, 1, payload) for n, payload in enumerate(payloads)],
        "line_no int, movie_id bigint, content_json string",
    )
    for line in documents.parse_lines(content_df).collect():
        actual = (
            [line.reason]
            if line.reason
            else [line.abstract, line.subject, line.starring]
        )
        assert actual == get_expected_result(payloads[line.line_no]), payloads[
            line.line_no
        ]


def test_every_line_is_loaded_or_quarantined_after_rerun(spark, awkward_dir, tmp_path):
    for _ in range(2):
        jobs.load_documents(spark, awkward_dir, str(tmp_path))
    store = Store(spark, tmp_path)
    processed_count = (
        store.read("documents").count() + store.read("rejected_lines").count()
    )
    assert processed_count == len(generate_edge_case_tables()["movie_content"])
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(store.read("rejected_lines"), "reason")
    }
    assert reasons == {"no_id", "unknown_movie", "bad_json", "no_abstract", "replaced"}
    assert "EqualTo(movie_id,2)" in get_final_plan(
        store.read("documents").filter("movie_id = 2")
    )


def test_rejected_lines_are_counted_by_reason(spark, tmp_path):
    valid_json = '{"abstract": "text"}'
    content = [
        (1, None, valid_json),
        (2, 9, "{"),
        (3, 1, "{"),
        (4, 1, "{}"),
        (5, 1, valid_json),
        (6, 1, valid_json),
        (7, 1, valid_json),
    ]
    input_dir = write_tables(tmp_path, movies=[(1, "", "")], movie_content=content)
    counts = jobs.report_rejected_lines(spark, input_dir, str(tmp_path / "out")).read(
        "reason_counts"
    )
    assert dict(collect_sorted_rows(counts)) == {
        "no_id": 1,
        "unknown_movie": 1,
        "bad_json": 1,
        "no_abstract": 1,
        "replaced": 2,
    }


def test_updates_are_applied_exactly_once_across_split_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    collection_dir = jobs.load_documents(
        spark, awkward_dir, str(tmp_path / "collection"), quarantine=False
    ).folder
    newer_updates = [
        row for row in generate_edge_case_tables()["document_updates"] if row[0] > 30
    ]
    for input_dir in (
        write_tables(tmp_path / "first", document_updates=newer_updates),
        awkward_dir,
        awkward_dir,
    ):
        snapshot = apply_updates(spark, input_dir, collection_dir)
    assert_same_rows(
        snapshot.read("documents").toArrow(), run_sql(awkward_dir, DOCUMENT_UPSERT_SQL)
    )
    processed_updates = collect_sorted_rows(
        snapshot.read("applied_updates")
    ) + collect_sorted_rows(snapshot.read("rejected_updates"), "update_no")
    assert sorted(processed_updates) == sorted(
        {row[:1] for row in generate_edge_case_tables()["document_updates"]}
    )


def test_load_first_documents_keeps_latest_duplicate_within_limit(spark, tmp_path):
    lines = [
        (line_no, 1, json.dumps({"abstract": f"line {line_no}"}))
        for line_no in range(1, 5)
    ]
    input_dir = write_tables(
        tmp_path / "in", movies=[(1, None, "A|B")], movie_content=lines
    )
    snapshot = jobs.load_first_documents(
        spark, input_dir, str(tmp_path / "out"), count=2
    )
    assert collect_sorted_rows(snapshot.read("documents"), "genres", "abstract") == [
        ("A,B", "line 2")
    ]
    assert (
        collect_sorted_rows(snapshot.read("progress"), "message")
        == [("Loading movie 1:",)] * 2
    )


def test_inferred_mapping_covers_string_valued_keys(spark, awkward_dir, tmp_path):
    snapshot = jobs.infer_mapping(spark, awkward_dir, str(tmp_path))
    fields = ["Abstract", "abstract", "starring", "subject"]
    assert collect_sorted_rows(snapshot.read("mapping")) == [
        (name, "text", f"{name}.keyword", 256) for name in fields
    ]
    assert dict(collect_sorted_rows(snapshot.read("mixed_keys")))["abstract"] == [
        "null",
        "number",
        "string",
    ]


def expected_actions(input_dir):
    actions = []
    for line in run_sql(
        input_dir, f"WITH {DOCUMENT_CTES} SELECT * FROM accepted_lines ORDER BY line_no"
    ).to_pylist():
        source = {name: line[name] for name in ("abstract", "title", "genres")}
        source |= {
            name: line[name]
            for name in ("subject", "starring")
            if line[name] is not None
        }
        actions.append(
            {
                "_index": "movies",
                "_type": "movie",
                "_id": line["movie_id"],
                "_source": source,
            }
        )
    return actions


def test_bulk_actions_round_trip_to_documents(spark, awkward_dir):
    rows = collect_sorted_rows(
        bulk_actions_export(spark, awkward_dir),
        "line_no",
        "batch_no",
        "slot_no",
        "action_json",
    )
    actual = [(batch, slot, json.loads(action)) for _, batch, slot, action in rows]
    assert actual == [
        (0, slot, action) for slot, action in enumerate(expected_actions(awkward_dir))
    ]


def test_interrupted_bulk_export_resumes_with_one_file_per_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_append = PendingSnapshot.append

    def interrupt_after_second_append(pending_snapshot, *args, **kwargs):
        original_append(pending_snapshot, *args, **kwargs)
        if pending_snapshot.properties["batches_written"]:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PendingSnapshot, "append", interrupt_after_second_append)
        jobs.export_bulk_actions(
            spark, awkward_dir, str(tmp_path), batch_size=7, batches_per_step=3
        )
    first_step_paths = Store(spark, tmp_path).snapshot().paths("batches")
    snapshot = jobs.export_bulk_actions(
        spark, awkward_dir, str(tmp_path), batch_size=7, batches_per_step=3
    )

    assert snapshot.paths("batches")[:1] == first_step_paths
    files = sorted(
        (
            file
            for path in snapshot.paths("batches")
            for file in Path(path).glob("*/*.txt")
        ),
        key=lambda f: f.parent.name,
    )
    batches = [
        [json.loads(line) for line in file.read_bytes().splitlines()] for file in files
    ]
    actions = expected_actions(awkward_dir)
    assert batches == [
        actions[start : start + 7] for start in range(0, len(actions), 7)
    ]
    assert snapshot.read("skipped_lines").count() + len(actions) == len(
        generate_edge_case_tables()["movie_content"]
    )


def test_import_csv_renames_columns_casts_types_and_adds_line_numbers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/b.csv").write_text(
        "user,movie_id,rating,time\n3,1,5,\n4,1,2,1970-01-01T00:00:07Z\n"
    )
    (tmp_path / "in/a.csv").write_text(
        "user,movie_id,rating,time\n2,1,4.5,60\nx,1,3,\n"
    )
    import_csv(
        spark,
        str(tmp_path / "in"),
        "ratings",
        str(tmp_path),
        rename=["user=user_id", "time=rated_at"],
    )
    ratings_df = read_table(spark, str(tmp_path), "ratings").selectExpr(
        "line_no", "user_id", "rating", "unix_seconds(rated_at) AS at"
    )
    assert collect_sorted_rows(ratings_df) == [
        (1, 2, "4.5", 60),
        (2, None, "3", None),
        (3, 3, "5", None),
        (4, 4, "2", 7),
    ]
