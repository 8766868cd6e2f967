"""Job that imports external CSV files as the library's input tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from reelwise.functions.rating_text import parse_unsigned_int
from reelwise.operators.ranking import number_rows
from reelwise.sources.csv_files import MissingColumnsError, read_csv
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import SCHEMAS


def import_csv(
    spark: SparkSession,
    csv_path: str,
    table: str,
    output_dir: str,
    rename: Sequence[str] = (),
) -> None:
    """Convert a CSV file or directory to the input table ``<output_dir>/<table>.parquet``, which must not exist yet.

    ``rename`` holds "source=target" column name pairs. If the schema needs a ``line_no`` and the files have none, rows
    are numbered by file name, then line order. Timestamp columns are optional, and may be ISO strings or epoch seconds.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    df = read_csv(spark, csv_path).withColumnsRenamed(
        dict(pair.split("=", 1) for pair in rename)
    )
    if "line_no" in schema.names and "line_no" not in df.columns:
        # Each file split is read sequentially by a single task, so these columns recover the original line order.
        ordering_columns = {
            "_file": F.input_file_name(),
            "_split": F.input_file_block_start(),
            "_row": F.monotonically_increasing_id(),
        }
        df = number_rows(
            materialize(df.withColumns(ordering_columns)),
            list(ordering_columns),
            "line_no",
        )

    select_exprs = []
    for field in schema:
        cast_expr = f"try_cast({field.name} AS {field.dataType.simpleString()})"
        if isinstance(field.dataType, TimestampType):
            timestamp_expr = f"nvl(timestamp_seconds({parse_unsigned_int(field.name, 10)}), {cast_expr})"
            cast_expr = (
                timestamp_expr if field.name in df.columns else "timestamp(NULL)"
            )
        elif field.name not in df.columns:
            raise MissingColumnsError(f"the header of {csv_path} lacks {field.name}")
        select_exprs.append(f"{cast_expr} AS {field.name}")
    df.selectExpr(*select_exprs).write.parquet(f"{output_dir}/{table}.parquet")
