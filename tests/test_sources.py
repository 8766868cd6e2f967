import random
import time
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.session import eager_shuffle_cleanup
from reelwise.sources import scratch, store, tables
from reelwise.sources.csv_files import MissingColumnsError, read_csv, write_csv
from reelwise.sources.store import Store
from reelwise.sources.tables import read_table
from tests.comparing import assert_same_frames, collect_sorted_rows, settings


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*',"\\ \t\n\r#;\0\ufeff\u2028é🙂', "\r\n", '""', "null", "\\N"]
    texts = [None, "", *fragments, "x" * 100_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(2000)]
    timestamp = datetime(2024, 3, 10, 10, 0, 0, 123456, UTC)
    rows = [
        (row_id, text, rng.choice([None, timestamp]), rng.choice(texts[:20]))
        for row_id, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "id bigint, middle string, at timestamp, last string"
    )
    write_csv(df, str(tmp_path / "copy"))
    assert_same_frames(read_csv(spark, str(tmp_path / "copy"), df.schema), df)


def test_external_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "movies.csv"
    path.write_bytes(
        '\ufeffgenres,year,movie_id,title\r\nWar,1999,7,"A, B"\r\n,2000,x,C\r\n'.encode()
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "movies")) == [
        (None, "C", None),
        (7, "A, B", "War"),
    ]
    assert collect_sorted_rows(
        read_csv(spark, str(path), multi_line=False), "year", "movie_id"
    ) == [("1999", "7"), ("2000", "x")]


def count_non_empty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_ratings_csv_is_split_into_partitions_and_preserves_values(spark, tmp_path):
    raw_to_parsed = {
        "4": "4",
        '"3,5"': "3,5",
        '""': "",
        "": None,
        '" a ""b"" "': ' a "b" ',
        " #5 ": " #5 ",
    }
    lines = [
        f"{line_no},1,2,{list(raw_to_parsed)[line_no % 6]}," for line_no in range(6000)
    ]
    (tmp_path / "ratings.csv").write_text(
        "\n".join(["line_no,user_id,movie_id,rating,rated_at", *lines])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        ratings_df = read_table(spark, str(tmp_path), "ratings")
        assert count_non_empty_partitions(ratings_df) > 4
        assert collect_sorted_rows(ratings_df, "line_no", "rating") == [
            (n, list(raw_to_parsed.values())[n % 6]) for n in range(6000)
        ]


def test_large_multiline_csv_is_split_into_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_SPLIT_BYTES", 8000)
    lines = [f'{n},{n},"{{\n""abstract"": null}}"' for n in range(2000)]
    (tmp_path / "movie_content.csv").write_text(
        "\n".join(["line_no,movie_id,content_json", *lines])
    )
    content_df = read_table(spark, str(tmp_path), "movie_content")
    assert count_non_empty_partitions(content_df) > 4
    assert collect_sorted_rows(content_df) == [
        (n, n, '{\n"abstract": null}') for n in range(2000)
    ]


def test_errors_name_missing_columns_and_tables(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movie_id,name\n1,A\n")
    with pytest.raises(MissingColumnsError, match="lacks title, genres"):
        read_table(spark, str(tmp_path), "movies")
    with pytest.raises(FileNotFoundError, match="ratings.csv"):
        read_table(spark, str(tmp_path), "ratings")


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("x int, y int")).collect()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_only_scratch_tables_can_be_released(spark):
    scratch_df = scratch.materialize(spark.range(3))
    table_dir = Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent
    with pytest.raises(KeyError):
        scratch.release_tables(spark.read.parquet(str(table_dir)))
    assert table_dir.exists()
    scratch.release_tables(scratch_df)
    assert not table_dir.exists()


def get_leftover_shuffle_files(spark, write_fn):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    assert write_fn(spark.range(1000).repartition(3, "id")).inputFiles()
    # Poll because Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while (
        leftover_files := list_shuffle_files() - initial_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return leftover_files


def test_materialize_cleans_up_shuffle_files(spark):
    assert not get_leftover_shuffle_files(spark, scratch.materialize)


@pytest.mark.parametrize("form", ["parquet", "csv"])
def test_store_write_cleans_up_shuffle_files(spark, tmp_path, form):
    with Store(spark, tmp_path).replace() as draft:
        assert not get_leftover_shuffle_files(
            spark, lambda df: draft.write("rows", df, form)
        )


def test_stored_pairs_are_smaller_than_default_parquet(spark, tmp_path):
    pairs_df = spark.range(100_000).selectExpr(
        "id DIV 500 AS first", "id AS second", "double(id % 3 - 1) AS similarity"
    )
    pairs_df.write.parquet(str(tmp_path / "plain"))
    Store(spark, tmp_path / "stored").publish(pairs=pairs_df)
    file_groups = (
        tmp_path.glob(f"{name}/**/*.parquet") for name in ("plain", "stored")
    )
    plain_bytes, stored_bytes = (
        sum(file.stat().st_size for file in files) for files in file_groups
    )
    assert stored_bytes < 0.7 * plain_bytes


def test_shuffle_cleanup_stays_enabled_until_last_writer_exits(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with settings(spark, {config_key: "false"}):
        cleanup_contexts = [eager_shuffle_cleanup(spark), eager_shuffle_cleanup(spark)]
        observed_values = []
        for context in cleanup_contexts:
            context.__enter__()
        for context in cleanup_contexts:
            context.__exit__(None, None, None)
            observed_values.append(spark.conf.get(config_key))
    assert observed_values == ["true", "false"]


def test_task_retries_do_not_duplicate_rows_or_metrics(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    flaky_df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    materialized_df, metrics = scratch.materialize_measured(flaky_df, rows=F.count("*"))
    assert materialized_df.count() == metrics["rows"] == 50_000
    assert Store(spark, tmp_path).publish(rows=flaky_df).read("rows").count() == 50_000


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_interrupted_write_preserves_previous_snapshot(spark, tmp_path):
    output_store = Store(spark, tmp_path)
    assert not output_store.exists()
    output_store.publish(a=spark.range(2), b=spark.range(1))
    with pytest.raises(KeyboardInterrupt), output_store.update() as draft:
        draft.write("a", spark.range(5))
        raise KeyboardInterrupt
    assert collect_sorted_rows(output_store.read("a")) == [(0,), (1,)]
    assert len(output_store.unused_paths()) == 1


def test_replace_and_drop_do_not_delete_data_files(spark, tmp_path):
    output_store = Store(spark, tmp_path)
    original_paths = output_store.publish(a=spark.range(2)).paths("a")
    assert list(output_store.publish(b=spark.range(1)).tables) == ["b"]
    output_store.drop()
    assert not output_store.exists()
    with pytest.raises(FileNotFoundError):
        output_store.read("b")
    assert (
        Path(original_paths[0]).exists()
        and original_paths[0] in output_store.unused_paths()
    )


def test_second_concurrent_commit_fails(spark, tmp_path):
    output_store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), output_store.update() as slow_draft:
        slow_draft.properties["writer"] = "slow"
        with output_store.update() as fast_draft:
            fast_draft.properties["writer"] = "fast"
    assert output_store.snapshot().properties == {"writer": "fast"}


def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    rng, expected, output_store = random.Random(0), [], Store(spark, tmp_path)
    for step in range(6):
        replaced_keys = rng.sample(range(8), 4)
        rows = [(key, step) for key in replaced_keys for _ in range(rng.randint(0, 2))]
        expected = [row for row in expected if row[0] not in replaced_keys] + rows
        with output_store.update() as draft:
            keys_df = spark.createDataFrame(
                [(key,) for key in replaced_keys], "key int"
            )
            draft.upsert(
                "table",
                spark.createDataFrame(rows, "key int, step int"),
                ["key"],
                replacing=keys_df,
            )
        assert collect_sorted_rows(output_store.read("table")) == sorted(expected)
        assert len(output_store.snapshot().paths("table")) <= 5


def test_small_batches_do_not_rewrite_large_base_table(spark, tmp_path):
    output_store = Store(spark, tmp_path)
    base_df = spark.range(30_000).selectExpr("id", "xxhash64(id) AS value")
    initial_snapshot = output_store.publish(keyed=base_df, log=base_df)
    for batch_id in range(30):
        batch_df = spark.range(1, numPartitions=1).selectExpr(
            f"{batch_id % 20}L AS id", f"{batch_id}L AS value"
        )
        with output_store.update() as draft:
            replaced_keys_df = (
                batch_df.union(batch_df.selectExpr("100L", "0L"))
                if batch_id == 3
                else None
            )
            draft.upsert("keyed", batch_df, ["id"], replacing=replaced_keys_df)
            draft.append("log", batch_df)
        for name in ("keyed", "log"):
            assert (
                draft.paths(name)[0] == initial_snapshot.paths(name)[0]
                and len(draft.paths(name)) <= store.MAX_PATCHES + 2
            )
    assert collect_sorted_rows(
        output_store.read("keyed").filter("id < 20 OR id = 100")
    ) == [(n, n + 20 * (n < 10)) for n in range(20)]
    assert (output_store.read("keyed").count(), output_store.read("log").count()) == (
        29_999,
        30_030,
    )
