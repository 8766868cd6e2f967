"""Versioned output directories with atomic multi-table commits.

A job writes each table to a new subdirectory with the standard DataFrame writer, then commits a small versioned
manifest that lists those subdirectories. Readers use the latest manifest. As a result, a job that fails midway has
no visible effect, a retry creates no duplicates, and data is never overwritten or deleted.
"""

import functools
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.session import eager_shuffle_cleanup, run_in_parallel
from reelwise.sources.csv_files import create_csv_reader, write_csv
from reelwise.sources.files import StoragePath

# When a table accumulates more upserts or appends than this, the most recent ones are compacted into one.
MAX_PATCHES = 8
# Compaction includes an older part only if its size is at most this multiple of all newer parts combined.
_MERGE_RATIO = 2


class Snapshot:
    """A point-in-time view of an output directory's tables and properties."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: dict, properties: dict
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.properties = properties

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return all data directories of the table, including its patches."""
        table = self.tables[name]
        patch_parts = [
            part
            for patch in table["patches"]
            for part in (patch["rows"], patch["keys"])
        ]
        return [
            f"{self.folder}/{part}"
            for part in dict.fromkeys(table["parts"] + patch_parts)
        ]

    def size(self, name: str) -> int:
        """Return the total size of the table's files in bytes."""
        return sum(StoragePath(self.spark, path).size() for path in self.paths(name))

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(f"{self.folder} holds no table named {name}")
        table = self.tables[name]
        return self._patched(table, table["parts"], table["patches"])

    def _patched(self, table: dict, parts: list[str], patches: list[dict]) -> DataFrame:
        base_df = self._scan(table, *parts)
        if not patches:
            return base_df
        key_columns = table["key"]
        layer_dfs = [base_df.withColumn("_layer", F.lit(0))]
        key_dfs = []
        for layer, patch in enumerate(patches, 1):
            layer_dfs.append(
                self._scan(table, patch["rows"]).withColumn("_layer", F.lit(layer))
            )
            key_dfs.append(
                self._scan(table, patch["keys"]).select(
                    *key_columns, F.lit(layer).alias("_layer")
                )
            )
        latest_layer_df = (
            _union_by_name(key_dfs)
            .groupBy(*key_columns)
            .agg(F.max("_layer").alias("_newest"))
        )
        return (
            _union_by_name(layer_dfs)
            .join(latest_layer_df, key_columns, "left")
            .filter("_layer >= coalesce(_newest, 0)")
            .select(*base_df.columns)
        )

    def _scan(self, table: dict, *parts: str) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        paths = [f"{self.folder}/{part}" for part in parts]
        reader = (
            create_csv_reader(self.spark)
            if table["format"] == "csv"
            else self.spark.read.format(table["format"])
        )
        reader = reader.schema(schema)
        return (
            _union_by_name([reader.load(path) for path in paths])
            if table["partition_by"]
            else reader.load(paths)
        )


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot whose reads include its own writes.

    Every write method returns the written rows, read back from storage, so downstream steps do not recompute them.
    """

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a table in any Spark file format. CSV fields must not contain line breaks."""
        table = {
            "schema": rows.schema.jsonValue(),
            "format": file_format,
            "partition_by": list(partition_by),
        }
        self.tables[name] = {
            **table,
            "parts": [self._save(name, table, rows)],
            "patches": [],
        }
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several Parquet tables concurrently."""
        return run_in_parallel(
            self.spark,
            *(functools.partial(self.write, name, df) for name, df in tables.items()),
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows to a table, creating it with the given format and partitioning if it does not exist."""
        if name not in self:
            return self.write(name, rows, file_format, partition_by)
        table = self.tables[name]
        if table["patches"]:
            raise ValueError(f"{name} is a keyed table; upsert into it")
        parts = table["parts"]
        new_part = self._save(name, table, rows)
        parts.append(new_part)
        if len(parts) > MAX_PATCHES + 1 and not table["partition_by"]:
            merge_start = self._first_to_merge([[part] for part in parts])
            parts[merge_start:] = [
                self._save(
                    name,
                    table,
                    self._scan(table, *parts[merge_start:]).hint("rebalance"),
                )
            ]
        return self._scan(table, new_part)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows, replacing all stored rows with matching keys. Only the changes are written (merge-on-read).

        Keys must not be null. To also delete keys that have no new row, pass all affected keys as ``replacing``.
        """
        if name not in self:
            return self.write(name, rows)
        table = self.tables[name]
        if table.setdefault("key", list(key)) != list(key):
            raise ValueError(f"{name} is keyed by {table['key']}, not by {list(key)}")
        dfs = [rows] if replacing is None else [rows, replacing.select(*key)]
        parts = run_in_parallel(
            self.spark, *(functools.partial(self._save, name, table, df) for df in dfs)
        )
        table["patches"].append({"rows": parts[0], "keys": parts[-1]})
        if len(table["patches"]) > MAX_PATCHES:
            self._merge_patches(name, table)
        return self._scan(table, parts[0])

    def _first_to_merge(self, layers: list[list[str]]) -> int:
        """Return the index of the first layer to compact, keeping the cost roughly proportional to the changes."""
        sizes = [
            sum(
                StoragePath(self.spark, f"{self.folder}/{part}").size()
                for part in layer
            )
            for layer in layers
        ]
        eligible_indices = (
            i
            for i, size in enumerate(sizes[:-1])
            if size <= _MERGE_RATIO * sum(sizes[i + 1 :])
        )
        return next(eligible_indices, len(sizes) - 2)

    def _merge_patches(self, name: str, table: dict) -> None:
        patches = table["patches"]
        merge_start = (
            self._first_to_merge(
                [table["parts"], *([patch["rows"]] for patch in patches)]
            )
            - 1
        )
        if merge_start < 0:
            self.write(name, self.read(name))
            return
        merged_df = self._patched(
            table, [patches[merge_start]["rows"]], patches[merge_start + 1 :]
        )
        merged_patch = dict.fromkeys(
            ["rows", "keys"], self._save(name, table, merged_df.hint("rebalance"))
        )
        if any(patch["keys"] != patch["rows"] for patch in patches[merge_start:]):
            keys_df = self._scan(
                table, *(patch["keys"] for patch in patches[merge_start:])
            ).select(*table["key"])
            merged_patch["keys"] = self._save(name, table, keys_df.distinct())
        patches[merge_start:] = [merged_patch]

    def _save(self, name: str, table: dict, rows: DataFrame) -> str:
        part = f"{name}/{uuid.uuid4().hex}"
        path = f"{self.folder}/{part}"
        with eager_shuffle_cleanup(rows.sparkSession):
            if table["format"] == "csv":
                write_csv(rows, path)
            else:
                options = (
                    {"compression": "zstd"} if table["format"] == "parquet" else {}
                )
                rows.write.save(
                    path,
                    format=table["format"],
                    partitionBy=table["partition_by"] or None,
                    **options,
                )
        return part


class Store:
    """A versioned output directory that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._last_seen = 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if nothing has been committed."""
        return Snapshot(self.spark, self.folder, **self._manifest(self._version()))

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def exists(self) -> bool:
        return bool(self.snapshot().tables)

    def drop(self) -> None:
        """Drop all tables, if any, by committing an empty snapshot."""
        if self.exists():
            self._commit(self._version() + 1, Snapshot(self.spark, self.folder, {}, {}))

    @contextmanager
    def replace(self) -> Iterator[PendingSnapshot]:
        """Atomically replace the store's contents with the tables written in the block."""
        version = self._version()
        pending = PendingSnapshot(self.spark, self.folder, {}, {})
        yield pending
        self._commit(version + 1, pending)

    def publish(self, **tables: DataFrame) -> Snapshot:
        """Replace the store's contents with the given tables, written as Parquet."""
        with self.replace() as pending:
            pending.write_all(**tables)
        return pending

    @contextmanager
    def update(self) -> Iterator[PendingSnapshot]:
        """Atomically commit the changes made in the block, keeping all other tables."""
        version = self._version()
        pending = PendingSnapshot(self.spark, self.folder, **self._manifest(version))
        yield pending
        self._commit(version + 1, pending)

    def unused_paths(self) -> list[str]:
        """List data directories not referenced by the current snapshot. Delete them only while no job is running."""
        snapshot = self.snapshot()
        referenced_paths = {
            path for name in snapshot.tables for path in snapshot.paths(name)
        }
        all_table_names = {
            name
            for version in range(self._version())
            for name in self._manifest(version + 1)["tables"]
        }
        table_dirs = [f"{self.folder}/{name}" for name in sorted(all_table_names)]
        existing_paths = [
            f"{table_dir}/{part}"
            for table_dir in table_dirs
            for part in StoragePath(self.spark, table_dir).names()
        ]
        return [path for path in existing_paths if path not in referenced_paths]

    def _manifest_file(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/_manifests/{version:010d}.json")

    def _version(self) -> int:
        """Return the latest manifest version. Manifests are listed once; later calls only probe for newer versions."""
        if not self._last_seen:
            names = StoragePath(self.spark, f"{self.folder}/_manifests").names()
            self._last_seen = max(
                (int(name.split(".")[0]) for name in names if name.endswith(".json")),
                default=0,
            )
        while self._manifest_file(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self._manifest_file(version).read_text())
            if version
            else {"tables": {}, "properties": {}}
        )

    def _commit(self, version: int, snapshot: Snapshot) -> None:
        manifest = {"tables": snapshot.tables, "properties": snapshot.properties}
        self._manifest_file(version).publish_text(json.dumps(manifest, indent=1))


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)
