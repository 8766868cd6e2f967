"""Lossless I/O for CSV files with headers, preserving quotes, line breaks, whitespace, nulls and empty strings."""

import csv
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # This defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CELL_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\z"


class MissingColumnsError(ValueError):
    """Raised when a CSV header is missing required columns."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Nulls become unquoted empty fields, and empty strings are quoted."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path)


def create_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader for this CSV dialect that validates each file's header against the supplied schema."""
    # Spark reads a quoted empty field as null unless nullValue is overridden, so use a sentinel that cannot occur.
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, enforceSchema=False, nullValue=uuid.uuid4().hex
    )


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Check whether a field may contain a line break, via a parallel scan for incomplete records with quotes."""
    lines = spark.read.text(path, lineSep="\n")
    return not lines.filter(
        F.col("value").contains('"') & ~F.col("value").rlike(_COMPLETE_RECORD_PATTERN)
    ).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, resolving schema columns by name.

    Without a schema, every column is read as a string. Values that cannot be parsed as their declared type become
    null and are left for the job's validation to report. Files are split across tasks unless they contain multiline
    records. Pass ``multi_line`` to skip the scan that detects them.
    """
    multi_line = (
        has_multiline_records(spark, path) if multi_line is None else multi_line
    )
    first_row = spark.read.text(path, lineSep="\n").first()
    header_line = first_row.value if first_row else ""
    header = next(csv.reader([header_line.lstrip("\N{BYTE ORDER MARK}")]), [])
    column_types = {field.name: field.dataType for field in schema or []}
    if missing_columns := [name for name in column_types if name not in header]:
        raise MissingColumnsError(
            f"the header of {path} lacks {', '.join(missing_columns)}; it has: {', '.join(header)}"
        )
    file_schema = StructType(
        [StructField(name, column_types.get(name, StringType())) for name in header]
    )
    reader = (
        create_csv_reader(spark).schema(file_schema).option("multiLine", multi_line)
    )
    if not header_line.endswith("\r"):
        # An explicit line separator stops the parser from normalizing carriage returns inside fields.
        reader = reader.option("lineSep", "\n")
    df = reader.csv(path)
    return df.select(*column_types) if column_types else df
