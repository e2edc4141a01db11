"""Intermediate results materialised in the cluster's shared folder to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from raisebook.errors import RaisebookError
from raisebook.sources.folders import create_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RaisebookError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="raisebook-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for a run's persistent outputs."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to truncate their lineage. Best for results that are read back in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, name: str, *, compression: str | None = None) -> DataFrame:
    """Materialise `rows` as Parquet, so that later reads get column pruning and size statistics."""
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark, get_shared_folder(spark), name)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
