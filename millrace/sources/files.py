"""File sources and sinks: landed JSON readings and CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.temporal import ntz_from_micros
from ..operators.columns import blank_to_null

# Null marker for CSV reads that never matches a field: an unquoted empty field is already NULL,
# so a quoted empty field ("") keeps its value ''.
_NO_NULL_MARKER = "\u0000"
# Standard CSV: a quote inside a quoted field is doubled.
_QUOTE_ESCAPE = '"'


def json_scan(spark: SparkSession, glob: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a glob of JSON files (one object per line or per file). A declared schema avoids the
    inference pass over every file; a glob matching no file raises an error."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(glob)


def with_landing_metadata(df: DataFrame, file_column: str = "file_name",
                          arrival_column: str = "received_at") -> DataFrame:
    """Fill a landed record's file name and arrival time from the file it came in, where the
    record does not carry them: the file's name, and its modification time as a UTC wall-clock
    timestamp_ntz. Works for batch and streaming file reads alike."""
    arrival = ntz_from_micros(F.unix_micros(F.col("_metadata.file_modification_time")))
    return df.withColumns({
        file_column: F.coalesce(F.col(file_column), F.col("_metadata.file_name")),
        arrival_column: F.coalesce(F.col(arrival_column), arrival),
    })


def csv_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header row and inferred column types. A quoted empty field reads as '',
    an unquoted empty field as NULL; spaces are kept.

    Quoted fields may hold line breaks. A file is then read by one task, so pass
    ``multi_line=False`` for very large files whose fields have none."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("escape", _QUOTE_ESCAPE).option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NO_NULL_MARKER).csv(path))


def csv_typed_load(spark: SparkSession, path: str, column_types: Mapping[str, str],
                   multi_line: bool = True) -> DataFrame:
    """Read CSV with a header and declared column types (``{name: spark_type}``, in file order).
    Every empty string field becomes NULL; fields of spaces keep their spaces. Line breaks in
    fields and ``multi_line`` are as in ``csv_scan``."""
    ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
    df = (spark.read.option("header", True).schema(ddl)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("escape", _QUOTE_ESCAPE).option("multiLine", multi_line)
          .option("enforceSchema", False).csv(path))
    return blank_to_null(df)


def csv_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV export with a header that reads back value for value: spaces are kept, ''
    is written quoted and NULL as an empty field. An existing path is refused unless ``mode``
    says otherwise."""
    (df.write.mode(mode).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", _QUOTE_ESCAPE).option("emptyValue", '""').option("nullValue", "")
     .csv(path))


# Timestamps are written with all six fractional digits; Spark's default keeps milliseconds only.
JSON_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines with microsecond timestamps; NULL fields are omitted (read back as NULL)
    and NaN is written as the token NaN. An existing path is refused unless ``mode`` says
    otherwise ('append' adds files to a landing folder)."""
    (df.write.mode(mode).option("timestampNTZFormat", JSON_TIMESTAMP_NTZ_FORMAT)
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))
