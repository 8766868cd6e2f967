"""Input table schemas and helpers for reading the tables from a folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.session import run_in_parallel
from reelwise.sources.csv_files import read_csv, has_multiline_records, write_csv
from reelwise.sources.files import StoragePath
from reelwise.sources.scratch import materialize, new_scratch_path

# The first column of each table is its row ID.
SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "movie_content": "line_no bigint, movie_id bigint, content_json string",
    "ratings": "line_no bigint, user_id bigint, movie_id bigint, rating string, rated_at timestamp",
    "user_profiles": "user_id bigint, age_band string, occupation string, postal_code string",
    "rating_uploads": "line_id bigint, file_name string, line_text string",
    "document_updates": (
        "update_no bigint, movie_id bigint, title string, genres string, content_json string, sent_at timestamp"
    ),
    "saved_searches": "search_id bigint, kind string, field_name string, query_text string",
    "like_requests": (
        "request_id bigint, movie_id bigint, field_names array<string>, min_term_freq int, max_query_terms int"
    ),
    "result_clicks": (
        "click_id bigint, movie_id bigint, user_id bigint, search_id bigint, "
        "clicked_at timestamp, received_at timestamp"
    ),
    "paid_boosts": "boost_id bigint, movie_id bigint, boost_class int, paid_at timestamp",
    "movie_pages": "page_id bigint, movie_id bigint, page_url string, html string",
    "pages": "page_id bigint, url string, html string",
}

# Tables whose rows cost far more to parse than to shuffle, mapped to the grouping key of their downstream jobs.
_TEXT_TABLES = {
    "movie_content": "movie_id",
    "rating_uploads": "line_id",
    "document_updates": "update_no",
    "movie_pages": "page_id",
    "pages": "page_id",
}
_MIN_BYTES_PER_TASK = 128 * 1024
_SPLIT_BYTES = 128 * 1024 * 1024


def spread(
    table: DataFrame, path: str, partition_column: str, splittable: bool = True
) -> DataFrame:
    """Repartition a table by a column if the scan of its path has far too few tasks for its size.

    A splittable file is assumed to yield one task per standard-sized row group; any other file yields a single task.
    """
    storage_path = StoragePath(table.sparkSession, path)
    size_bytes = storage_path.size()
    cores = table.sparkSession.sparkContext.defaultParallelism
    scan_tasks = max(
        storage_path.file_count(), size_bytes // _SPLIT_BYTES if splittable else 0, 1
    )
    target_partitions = max(
        min(cores, size_bytes // _MIN_BYTES_PER_TASK), size_bytes // _SPLIT_BYTES
    )
    return (
        table.repartition(target_partitions, partition_column)
        if target_partitions >= 2 * scan_tasks
        else table
    )


def _path(spark: SparkSession, folder: str, name: str) -> str:
    for path in (f"{folder}/{name}.parquet", f"{folder}/{name}.csv"):
        if StoragePath(spark, path).exists():
            return path
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def _scan(
    spark: SparkSession, folder: str, name: str, spread_by: str | None
) -> DataFrame:
    path = _path(spark, folder, name)
    multi_line = False
    if path.endswith(".csv"):
        multi_line = has_multiline_records(spark, path)
        table = read_csv(spark, path, StructType.fromDDL(SCHEMAS[name]), multi_line)
    else:
        table = spark.read.schema(SCHEMAS[name]).parquet(path)
    return (
        spread(table, path, spread_by, splittable=not multi_line)
        if spread_by
        else table
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder with the table's declared schema, falling back to ``<name>.csv``."""
    return _scan(spark, folder, name, _TEXT_TABLES.get(name))


def read_parsed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for repeated scans, materializing CSV input as a scratch table so that it is parsed only once."""
    table = read_table(spark, folder, name)
    return materialize(table) if _path(spark, folder, name).endswith(".csv") else table


def get_table_size_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Return the total size of the table's files in bytes."""
    return StoragePath(spark, _path(spark, folder, name)).size()


def get_table_version(spark: SparkSession, folder: str, name: str) -> int:
    """Return a fingerprint that changes when any of the table's files is added, removed, moved or rewritten."""
    files = spark.read.load(
        _path(spark, folder, name), "binaryFile", recursiveFileLookup=True
    )
    return files.selectExpr(
        "nvl(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    ).first()[0]


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables in parallel, since validating each CSV header triggers a small Spark job."""
    return run_in_parallel(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def copy_to_csv(spark: SparkSession, folder: str, *names: str) -> str:
    """Copy tables losslessly to CSV files in a scratch folder and return the folder's path."""
    output_dir = new_scratch_path(spark, "csv")

    def copy_table(name: str) -> None:
        id_column = SCHEMAS[name].split()[0]
        write_csv(_scan(spark, folder, name, id_column), f"{output_dir}/{name}.csv")

    run_in_parallel(spark, *(partial(copy_table, name) for name in names))
    return output_dir
