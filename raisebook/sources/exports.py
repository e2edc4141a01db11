"""CSV and JSON exports for end users and dashboards."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from raisebook.sources.folders import (
    move_single_file,
    qualify_path,
    overwrite_writer,
    short_lived_scratch,
)

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a table of any size as CSV. If it is sorted, part file names follow the sort order."""
    overwrite_writer(rows, path).save(format="csv", **_CSV_OPTIONS)


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write an aggregated report as a single CSV file at `path`."""
    _write_file_atomically(report, path, "csv", **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that share a header. Without a `schema`, every column is read as a string."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", enforceSchema="false")
    return reader.csv(path, schema=schema)


def write_json_object(one_row: DataFrame, path: str) -> None:
    _write_file_atomically(one_row, path, "json", ignoreNullFields="false")


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _write_file_atomically(
    rows: DataFrame, path: str, file_format: str, **options: str
) -> None:
    """Write to a temp folder next to `path`, then rename, so readers never see a partial file."""
    spark = rows.sparkSession
    with short_lived_scratch(
        spark, posixpath.dirname(qualify_path(spark, path)), "_writing"
    ) as temp_dir:
        rows.coalesce(1).write.save(f"{temp_dir}/rows", file_format, **options)
        move_single_file(spark, f"{temp_dir}/rows", path)
