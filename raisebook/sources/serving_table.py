"""Serving table I/O: Parquet partitioned by filing year, catalog registration and JDBC export."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raisebook.schemas import SERVING_TABLE, SERVING_TYPES, to_ddl
from raisebook.sources import folders

_STORED_TYPES = {
    name: "string" if dtype.startswith("varchar") else dtype
    for name, dtype in SERVING_TYPES.items()
}


def write_serving(
    serving_df: DataFrame, path: str, table_name: str | None = None
) -> DataFrame:
    """Overwrite the whole table at `path` and read it back.

    Each task writes files for one year, sorted for data skipping on tier and date. If `table_name`
    is given, the table is also registered in the session catalog.
    """
    # The catalog would resolve a relative path against the warehouse directory.
    path = folders.qualify_path(serving_df.sparkSession, path)
    rebalanced_df = serving_df.hint("rebalance", "filing_year")
    sorted_df = rebalanced_df.sortWithinPartitions(
        "filing_year", "quality_tier", "filing_date"
    )
    writer = (
        folders.overwrite_writer(sorted_df, path)
        .format("parquet")
        .partitionBy("filing_year")
    )
    if table_name:
        writer.saveAsTable(table_name)
    else:
        writer.save()
    return read_serving(serving_df.sparkSession, path)


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    folders.require_complete(spark, path)
    return spark.read.schema(to_ddl(_STORED_TYPES)).parquet(path).select(*SERVING_TYPES)


@dataclass(frozen=True)
class DatabaseTable:
    """A database copy of the serving table. The JDBC driver must be on Spark's classpath."""

    url: str = field(repr=False)
    name: str = SERVING_TABLE
    connections: int = 8
    batch_rows: int = 500

    def write_options(self) -> dict[str, str]:
        return {
            "createTableColumnTypes": to_ddl(SERVING_TYPES),
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_rows),
        }

    def replace(self, serving_df: DataFrame) -> DataFrame:
        """Drop, recreate and load the table, then read it back from the database."""
        serving_df.write.jdbc(self.url, self.name, "overwrite", self.write_options())
        min_seq, max_seq = serving_df.agg(
            F.min("ingest_seq"), F.max("ingest_seq")
        ).first()
        return serving_df.sparkSession.read.jdbc(
            self.url,
            self.name,
            "ingest_seq",
            min_seq or 0,
            max_seq or 0,
            self.connections,
        )
