"""File and folder utilities for whichever Hadoop file system Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from raisebook.errors import MissingInputError, RaisebookError

# Spark writes this file last, once every task's output is committed.
COMPLETION_MARKER = "_SUCCESS"

# These options take precedence over the session config.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Matches non-hidden names other than `part-` files, since a large table can have millions of those.
_NON_PART_FILE_GLOB = "{[^_.p],p[^a],pa[^r],par[^t],part[^-]}*"


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that fully overwrites the table at `path` and writes a completion marker.

    Raises if the target contains anything other than an existing table, so that a mistyped path
    cannot wipe out a landing folder.
    """
    spark = df.sparkSession
    names = [
        status.getPath().getName()
        for status in _matches(spark, f"{_escape_glob(path)}/{_NON_PART_FILE_GLOB}")
    ]
    if is_file(spark, path) or any("=" not in name for name in names):
        raise RaisebookError(
            f"{path} holds something other than a table, so it is not replaced"
        )
    return df.write.mode("overwrite").options(path=path, **_OVERWRITE_OPTIONS)


def require_disjoint_paths(spark: SparkSession, source: str, *outputs: str) -> None:
    """Raise if an output path equals, contains or is nested under `source` or another output.

    `source` may be a glob pattern.
    """
    source_paths = [status.getPath().toString() for status in _matches(spark, source)]
    reserved_paths = [
        f"{path.rstrip('/')}/" for path in (qualify_path(spark, source), *source_paths)
    ]
    for output in outputs:
        output_path = f"{qualify_path(spark, output).rstrip('/')}/"
        for reserved_path in reserved_paths:
            if output_path.startswith(reserved_path) or reserved_path.startswith(
                output_path
            ):
                raise RaisebookError(
                    f"the output {output} overlaps {reserved_path}, so nothing is written"
                )
        reserved_paths.append(output_path)


def move_single_file(spark: SparkSession, table_dir: str, path: str) -> None:
    """Move the only part file in `table_dir` to `path`, overwriting any existing file."""
    (status,) = _matches(spark, f"{_escape_glob(table_dir)}/part-*")
    hadoop_fs, (target_path, _) = spark._jvm.org.apache.hadoop.fs, _resolve_path(
        spark, qualify_path(spark, path)
    )
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(status.getPath(), target_path, options)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    (source_path, source_fs), (target_path, target_fs) = _resolve_path(
        spark, source
    ), _resolve_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs,
        source_path,
        target_fs,
        target_path,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a temp folder under `parent`. Only that folder is deleted on application exit."""
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    hadoop_path, fs = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_scratch(
    spark: SparkSession, parent: str, purpose: str
) -> Iterator[str]:
    """Create a temp folder under `parent` and delete it when the context exits."""
    path = create_temp_folder(spark, parent, purpose)
    try:
        yield path
    finally:
        hadoop_path, fs = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes the file system scheme."""
    hadoop_path, fs = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether anything exists at `path`, which may be a glob pattern."""
    return bool(_matches(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    return any(status.isFile() for status in _matches(spark, _escape_glob(path)))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of everything in a folder."""
    hadoop_path, fs = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise if the table at `path` is missing or was only partially written."""
    if not exists(spark, _escape_glob(path)):
        raise MissingInputError(f"there is no table at {path}")
    if not (
        exists(spark, f"{_escape_glob(path)}/{COMPLETION_MARKER}")
        or is_file(spark, path)
    ):
        raise MissingInputError(
            f"the table at {path} is incomplete; run the job that writes it"
        )


def list_completed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the folders directly under `path` that have a completion marker."""
    markers = _matches(spark, f"{_escape_glob(path)}/*/{COMPLETION_MARKER}")
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _matches(spark: SparkSession, pattern: str) -> list:
    hadoop_path, fs = _resolve_path(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])
