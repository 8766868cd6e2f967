"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import functools
import re
import tempfile
import uuid
import weakref
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from reelwise.session import eager_shuffle_cleanup
from reelwise.sources.files import StoragePath, ManagedFolder

_table_folders: weakref.WeakKeyDictionary[DataFrame, ManagedFolder] = (
    weakref.WeakKeyDictionary()
)
_step_tables: ContextVar[list[DataFrame]] = ContextVar("step_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*])?", sc.master):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


@functools.cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    """Return the session's scratch directory under ``parent``. This library never deletes anything outside it."""
    return StoragePath(spark, parent).make_temporary_folder("reelwise")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_session_folder(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, optionally with a different schema.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it supports column pruning and lets the
    optimizer choose join strategies from the actual size instead of an estimate. Shuffle files are freed immediately.
    """
    spark = frame.sparkSession
    folder = ManagedFolder(
        spark, _get_session_folder(spark, get_checkpoint_dir(spark)), "table"
    )
    with eager_shuffle_cleanup(spark):
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(folder.path)
    table = spark.read.schema(schema or frame.schema).parquet(folder.path)
    _table_folders[table] = folder
    _step_tables.get([]).append(table)
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


def materialize_measured(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute global aggregate metrics in the same pass."""
    observation = Observation()
    table = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return table, observation.get


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by ``step``, then release the intermediate tables it created."""
    intermediate_tables: list[DataFrame] = []
    token = _step_tables.set(intermediate_tables)
    try:
        df = step()
    finally:
        _step_tables.reset(token)
    result = materialize(df)
    release_tables(*(table for table in intermediate_tables if table in _table_folders))
    return result
