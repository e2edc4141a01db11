"""Parquet and CSV I/O for the raw, clean and flagged tables passed between jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from raisebook.errors import MissingInputError
from raisebook.scaling.ordering import with_row_index
from raisebook.schemas import CLEANING_INPUTS
from raisebook.sources import folders
from raisebook.sources.exports import read_csv, write_csv
from raisebook.sources.landing import require_columns

FORMATS = ("parquet", "csv")

# Types of a clean table's non-string columns, which CSV does not preserve.
_CLEAN_TYPES = {
    "ingest_seq": "bigint",
    "filing_date": "date",
    "filing_year": "int",
    "total_offering_amount": "double",
    "amount_sold": "double",
    "pct_capital_raised": "double",
    "num_investors": "int",
    "is_duplicate": "boolean",
    "is_outlier_offering": "boolean",
}


def write_stage(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    if _is_csv(file_format):
        write_csv(df, path)
        return read_csv(df.sparkSession, path, df.schema)
    folders.overwrite_writer(df, path).save(format="parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_raw(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read raw filings. CSV without an `ingest_seq` is numbered by file name and line order."""
    if not folders.exists(spark, path):
        raise MissingInputError(f"there are no raw filings at {path}")
    if not _is_csv(file_format):
        return require_columns(spark.read.parquet(path), CLEANING_INPUTS, path)
    raw_df = read_csv(spark, path)
    if "ingest_seq" in raw_df.columns:
        raw_df = raw_df.withColumn("ingest_seq", col("ingest_seq").cast("bigint"))
    else:
        # Each file is read sequentially by a single task, so these IDs increase with line number.
        sort_keys = {
            "_file": col("_metadata.file_path"),
            "_line": monotonically_increasing_id(),
        }
        raw_df = with_row_index(
            raw_df.withColumns(sort_keys), list(sort_keys), "ingest_seq"
        ).drop(*sort_keys)
    return require_columns(raw_df, CLEANING_INPUTS, path)


def read_cleaned(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a clean or flagged table, failing if the job that wrote it did not complete."""
    folders.require_complete(spark, path)
    df = read_csv(spark, path) if _is_csv(file_format) else spark.read.parquet(path)
    require_columns(df, CLEANING_INPUTS, path)
    columns_to_cast = [
        name for name, dtype in df.dtypes if _CLEAN_TYPES.get(name, dtype) != dtype
    ]
    return df.withColumns(
        {name: col(name).cast(_CLEAN_TYPES[name]) for name in columns_to_cast}
    )


def _is_csv(file_format: str) -> bool:
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format}"
        )
    return file_format == "csv"
