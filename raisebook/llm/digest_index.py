"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each incoming batch is reduced to one
row per digest and sort-merge anti-joined against the index, and the new digests are appended.
Neither the index nor the document text is ever shuffled.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from raisebook.llm.corpus import (
    select_id_and_text,
    deduplicate_by_key,
    get_shuffle_partitions,
)
from raisebook.scaling.joins import lookup_join
from raisebook.sources.folders import (
    list_completed_subfolders,
    qualify_path,
    require_disjoint_paths,
)
from raisebook.workspace import staged


class DigestIndex:
    """Maps the SHA-256 digest of every ingested text to the id of the document retained for it.

    The index is stored at `path` and can be reopened from any session. `buckets` applies only on
    creation and defaults to the session's shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._path = qualify_path(spark, path)
        self._table = (
            f"digest_index_{hashlib.sha256(self._path.encode()).hexdigest()[:24]}"
        )
        self.buckets = self._settled_buckets(buckets or get_shuffle_partitions(spark))
        location = f"{self._path}/entries".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        """Return `digest` and `keep_id` for each indexed text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, partitioned to match its buckets."""
        partitioned = df.repartition(self.buckets, "digest")
        return partitioned.join(self.entries().hint("merge"), "digest", "left_anti")

    def admit(self, documents: DataFrame) -> DataFrame:
        """Add a batch's new texts to the index and flag which documents are retained.

        Texts are compared byte for byte, with null treated as empty. For a text that is already
        indexed, the existing document is retained; otherwise the one with the largest `doc_id` is.
        Returns `doc_id`, `keep_id`, `group_size` (number of identical texts in this batch), `kept`
        and `digest`. Rows with a null id are dropped and rows with the same id are deduplicated.

        Idempotent: rerunning a batch, whether or not it failed, appends only the missing entries
        and returns the same result.
        """
        texts = deduplicate_by_key(select_id_and_text(documents))
        digests = staged(
            texts.selectExpr("doc_id", "unhex(sha2(text, 256)) AS digest"), "digests"
        )
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        # Materialize, or Spark may push the anti-join below the aggregate, where duplicates would
        # skew a single task.
        groups = staged(groups, "digest-groups")
        self._append(groups)

        group_sizes = groups.drop("keep_id").repartition(self.buckets, "digest")
        digest_lookup = group_sizes.join(self.entries().hint("merge"), "digest")
        is_kept = col("doc_id") == col("keep_id")
        return lookup_join(
            digests, digest_lookup, ["digest"], spread_by="doc_id", how="inner"
        ).select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest")

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to `path` as one sorted file per bucket, and return the copy.

        Every batch adds a file to each bucket, so a long-lived index needs periodic compaction.
        Pass a larger `buckets` to rebucket an index that has grown. This index is not modified,
        and an interrupted copy can be resumed by calling again.
        """
        require_disjoint_paths(self._spark, self._path, path)
        compacted_index = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted_index._append(self.entries())
        return compacted_index

    def _append(self, entries: DataFrame) -> None:
        """Append the entries that are not yet indexed. `entries` must be unique by digest."""
        self.unseen(entries).select("digest", "keep_id").write.insertInto(self._table)

    def _settled_buckets(self, requested_buckets: int) -> int:
        """Return the persisted bucket count, writing `requested_buckets` if there is none yet.

        The count is stored with the index because reading with a different one would miss digests.
        """
        layout_path = f"{self._path}/layout"
        if "layout" not in list_completed_subfolders(self._spark, self._path):
            single_row = self._spark.range(1, numPartitions=1)
            single_row.select(lit(requested_buckets).alias("buckets")).write.mode(
                "append"
            ).json(layout_path)
        return (
            self._spark.read.schema("buckets INT")
            .json(layout_path)
            .agg(F.max("buckets"))
            .first()[0]
        )
