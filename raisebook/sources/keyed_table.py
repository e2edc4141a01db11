"""Merge-on-read upserts on plain Parquet, for tables maintained by incremental and streaming jobs.

Each update writes only its changed rows to a versioned folder, and a read returns the latest row
per key. A folder is visible only once Spark has marked it complete, so a partially written update
is ignored and can safely be retried.

Every folder is partitioned into buckets by key hash, and its files are sorted by that hash. A
lookup reads only the buckets it touches, so the cost of a merge scales with the batch size.

To keep reads fast, changes are periodically compacted into one digest. The table is rewritten as
a full snapshot only when they reach a set fraction of its size. Only one writer is supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from raisebook.errors import MissingInputError, RaisebookError
from raisebook.scaling.joins import (
    broadcast_if_small,
    fits_broadcast,
    null_safe_join,
    lookup_join,
)
from raisebook.scaling.rows import top_row_per_key
from raisebook.sources import folders
from raisebook.workspace import checkpoint_rows

_DELETED, _VERSION = "_deleted", "_version"
_HASH, _BUCKET = "_hash", "bucket"
_CHANGES = "changes"
_DIGESTS = "digests"
_SNAPSHOTS = "snapshots"

_HASH_BITS = 32
_MIN_BUCKETS = 8
_SHUFFLE_PARTITIONS_PER_BUCKET = 8

# Lookups touching at most this many buckets also push down hash ranges to skip Parquet row groups.
_MAX_PUSHDOWN_RANGES = 64


@dataclass(frozen=True)
class KeyedTable:
    """A persisted table with one row per key. Keys are compared with null-safe equality.

    `found_by` lists the key columns that every lookup provides, by default the full key. `buckets`
    applies only on the first write, and by default is derived from the shuffle partition count.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    found_by: Sequence[str] | None = None
    buckets: int | None = None
    fold_every: int = 32
    snapshot_at_share: float = 0.25

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._completed(_CHANGES, before)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def versions_ahead_of(self, downstream: "KeyedTable") -> list[int]:
        """Return the versions that a downstream table has not yet applied."""
        start = downstream.next_version()
        return [version for version in self.versions() if version >= start]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given version."""
        return _get_active_rows(self._overlaid(self._layers(before)))

    def rows_matching(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Return the stored rows that match a row of `lookup_df` on all of its columns."""
        df = _get_active_rows(
            self._overlaid(self._layers(before), self._places_of(lookup_df))
        )
        join_keys = lookup_df.columns
        other_keys = [key for key in self.keys if key not in join_keys]
        if not other_keys:
            return null_safe_join(
                df, broadcast_if_small(lookup_df), join_keys, "left_semi"
            )
        # A partial key can match any number of rows, so the join may be skewed.
        is_small = fits_broadcast(lookup_df)
        return lookup_join(
            df,
            lookup_df,
            join_keys,
            spread_by=other_keys[-1],
            how="left_semi",
            lookup_is_small=is_small,
        )

    def upsert(
        self, df: DataFrame, version: int, deleted: Column | bool = False
    ) -> None:
        """Write `df`, one row per key, as `version`. Rows where `deleted` is true are tombstones.

        Rewriting the latest version replaces it, so replaying a batch is idempotent.
        """
        latest_version = self.next_version() - 1
        if version < latest_version:
            raise RaisebookError(
                f"{self.path} is already at version {latest_version}, past {version}"
            )
        versioned_df = df.withColumns(
            {_DELETED: lit(deleted), _VERSION: lit(version), _HASH: self._key_hash()}
        )
        if latest_version < 0:
            self._lay_out(versioned_df)
        self._write(versioned_df, _CHANGES, version)

        base, *deltas = self._layers()
        if len(deltas) >= self.fold_every:
            delta_bytes = sum(
                folders.total_bytes(self.spark, folder) for folder in deltas
            )
            if delta_bytes >= self.snapshot_at_share * folders.total_bytes(
                self.spark, base
            ):
                self._write(self._overlaid([base, *deltas]), _SNAPSHOTS, version)
            else:
                self._write(self._newest(self._rows(deltas)), _DIGESTS, version)

    def merge(self, source_df: DataFrame, precedence: Column, version: int) -> None:
        """Upsert the top source row per key, unless the stored `precedence` is equal or higher.

        This scans the key and precedence columns of the affected buckets, and shuffles them only
        for a large batch.
        """
        updates_df = top_row_per_key(source_df, self.keys, precedence)
        if self.versions(before=version):
            updates_df = checkpoint_rows(updates_df)
            existing_df = self.rows_matching(
                updates_df.select(*self.keys), before=version
            )
            existing_precedence_df = existing_df.select(
                *self.keys, precedence.alias("_held")
            )
            updates_df = (
                null_safe_join(updates_df, existing_precedence_df, self.keys, "left")
                .filter(col("_held").isNull() | (precedence > col("_held")))
                .drop("_held")
            )
        self.upsert(updates_df, version)

    def changed_keys(self, version: int) -> DataFrame:
        return self._rows([self._folder(_CHANGES, version)]).select(*self.keys)

    def signed_changes(self, version: int) -> DataFrame:
        """Return a version's changes: `sign` is 1 for added rows and -1 for retracted rows."""
        changes_df = self._rows([self._folder(_CHANGES, version)])
        added_df = _get_active_rows(changes_df).withColumn("sign", lit(1))
        if not self.versions(before=version):
            return added_df
        retracted_df = self.rows_matching(changes_df.select(*self.keys), before=version)
        return added_df.unionByName(retracted_df.withColumn("sign", lit(-1)))

    def _layers(self, before: int | None = None) -> list[str]:
        """List the folders that make up the table: the full base first, then later deltas."""
        versions = self.versions(before)
        if not versions:
            raise MissingInputError(f"nothing has been stored at {self.path}")
        snapshots, digests = (
            self._completed(kind, before) for kind in (_SNAPSHOTS, _DIGESTS)
        )
        covered_version = snapshots[-1] if snapshots else versions[0]
        layers = [self._folder(_SNAPSHOTS if snapshots else _CHANGES, covered_version)]
        if digests and digests[-1] > covered_version:
            covered_version = digests[-1]
            layers.append(self._folder(_DIGESTS, covered_version))
        return layers + [
            self._folder(_CHANGES, v) for v in versions if v > covered_version
        ]

    def _overlaid(self, layers: Sequence[str], predicate: str = "true") -> DataFrame:
        base, *deltas = layers
        df = self._rows([base], predicate)
        if deltas:
            changes_df = self._rows(deltas, predicate)
            changed_keys_df = broadcast_if_small(changes_df.select(*self.keys))
            unchanged_df = null_safe_join(df, changed_keys_df, self.keys, "left_anti")
            df = unchanged_df.unionByName(self._newest(changes_df))
        return df.filter(~col(_DELETED))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return top_row_per_key(changes_df, self.keys, col(_VERSION))

    def _rows(self, layers: Sequence[str], predicate: str = "true") -> DataFrame:
        """Read the given folders, filtered by the SQL `predicate`."""
        read_schema = StructType(list(self._schema)).add(_BUCKET, "integer")
        dfs = [
            self.spark.read.schema(read_schema)
            .option("basePath", base_path)
            .parquet(*paths)
            for base_path, paths in groupby(layers, dirname)
        ]
        filtered_dfs = [df.filter(predicate).select(*self._schema.names) for df in dfs]
        return reduce(DataFrame.union, filtered_dfs)

    def _places_of(self, lookup_df: DataFrame) -> str:
        """Build a bucket and hash pruning predicate that keeps every match of `lookup_df`."""
        hashes_df = lookup_df.select(self._key_hash().alias(_HASH))
        bounds = (
            hashes_df.groupBy(self._bucket()).agg(F.min(_HASH), F.max(_HASH)).collect()
        )
        if not bounds:
            return "false"
        bucket_filter = (
            f"{_BUCKET} IN ({', '.join(str(bucket) for bucket, _, _ in bounds)})"
        )
        if len(bounds) > _MAX_PUSHDOWN_RANGES:
            return bucket_filter
        ranges = " OR ".join(
            f"{_HASH} >= {low} AND {_HASH} <= {high}" for _, low, high in bounds
        )
        return f"{bucket_filter} AND ({ranges})"

    def _key_hash(self) -> Column:
        # Hash as strings so that a lookup's integer types need not match the stored types.
        key_columns = [col(name).cast("string") for name in self.found_by or self.keys]
        return shiftrightunsigned(xxhash64(*key_columns), 64 - _HASH_BITS)

    def _bucket(self) -> Column:
        return shiftright(col(_HASH) * self._bucket_count, _HASH_BITS).cast("int")

    def _lay_out(self, df: DataFrame) -> None:
        """Persist the schema and bucket count, which cannot be inferred from an empty folder."""
        if not folders.list_completed_subfolders(self.spark, f"{self.path}/layout"):
            partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            default_buckets = max(
                partitions // _SHUFFLE_PARTITIONS_PER_BUCKET, _MIN_BUCKETS
            )
            folder = f"{self.path}/layout/buckets={self.buckets or default_buckets}"
            folders.overwrite_writer(df.limit(0), folder).save(format="parquet")

    @cached_property
    def _bucket_count(self) -> int:
        (name,) = folders.list_completed_subfolders(self.spark, f"{self.path}/layout")
        return int(name.removeprefix("buckets="))

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(
            f"{self.path}/layout/buckets={self._bucket_count}"
        ).schema

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        bucketed_df = df.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET, _HASH)
        writer = folders.overwrite_writer(sorted_df, self._folder(kind, version))
        writer.save(format="parquet", partitionBy=_BUCKET)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _completed(self, kind: str, before: int | None) -> list[int]:
        names = folders.list_completed_subfolders(self.spark, f"{self.path}/{kind}")
        versions = sorted(int(name.removeprefix("version=")) for name in names)
        return [version for version in versions if before is None or version < before]


def _get_active_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col(_DELETED)).drop(_DELETED, _VERSION, _HASH)
