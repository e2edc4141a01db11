"""Readers for the landing folder, where each feed is a `<name>.parquet` file or directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    make_valid_utf8,
    substring_index,
)

from raisebook.errors import MissingInputError
from raisebook.scaling.joins import broadcast_if_small
from raisebook.scaling.ordering import with_row_index
from raisebook.schemas import LANDED_TABLES, to_ddl
from raisebook.sources import folders

# Process a backlog in micro-batches of about this size, so that a restart loses little work.
STREAM_BATCH_BYTES = 256 * 2**30


def landed_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> DataFrame:
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingInputError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the feed `name` from Parquet at `path` and check that it has the required columns."""
    if not folders.exists(spark, path):
        raise MissingInputError(f"there is no {name} table at {path}")
    return require_columns(spark.read.parquet(path), LANDED_TABLES[name], path)


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_feed(spark, landed_path(data_dir, name), name)


def stream_landed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a file stream, oldest files first."""
    path = landed_path(data_dir, name)
    if not folders.exists(spark, path):
        raise MissingInputError(f"there is no {name} table at {path}")
    if folders.is_file(spark, path):
        # The file source accepts only directories and globs, so pass a single file as a glob.
        path = landed_path(data_dir, f"{{{name}}}")
    # By default the source skips files more than a week older than the newest it has seen.
    reader = spark.readStream.schema(to_ddl(LANDED_TABLES[name])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES).parquet(path)


def read_whole_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read each UTF-8 file under `folder` as one row: `file_id`, `file_name`, `landed_at`, `body`.

    File IDs are assigned in path order. Each file must fit within the 2 GB row size limit.
    """
    if not folders.exists(spark, folder):
        raise MissingInputError(f"there is no folder at {folder}")
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    file_ids_df = with_row_index(files_df.select("path"), ["path"], "file_id")
    return files_df.join(broadcast_if_small(file_ids_df), "path").select(
        "file_id",
        substring_index("path", "/", -1).alias("file_name"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
