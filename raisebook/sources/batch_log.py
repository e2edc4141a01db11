"""An append-only Parquet table partitioned by batch, so that replaying a batch is idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from raisebook.errors import MissingInputError
from raisebook.sources import folders
from raisebook.sources.stage_tables import write_stage


@dataclass(frozen=True)
class BatchLog:
    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored data."""
        return write_stage(df, f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all fully written batches, including the `batch` partition column."""
        batch_folders = folders.list_completed_subfolders(self.spark, self.path)
        if not batch_folders:
            raise MissingInputError(f"nothing has been stored at {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in batch_folders])
