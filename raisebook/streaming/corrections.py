"""A change log that joins refetched filings to the deliveries they correct."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    lit,
    struct,
    unix_date,
    when,
)

from raisebook.operators.corrections import to_filing_versions
from raisebook.scaling.joins import grid_join, prefilter_by_keys
from raisebook.scaling.rows import top_row_per_key
from raisebook.schemas import TEXT_FIELDS
from raisebook.sources import folders
from raisebook.sources.batch_log import BatchLog
from raisebook.streaming.runner import run_stream
from raisebook.workspace import cached

MATCH_DAYS = 30


def open_change_log(spark: SparkSession, store_path: str) -> BatchLog:
    return BatchLog(spark, f"{store_path}/change_log")


def stream_corrections(
    raw_df: DataFrame,
    updates_df: DataFrame,
    store_path: str,
    interval: str | None = None,
) -> DataFrame:
    """Join each update to its filing's deliveries in the prior 30 days and return the change log.

    Either side may arrive first and arbitrarily late. A stream-stream join would keep both feeds
    in executor state indefinitely, so their history is stored as Parquet instead, and each batch
    reads back only the filings and landing periods that it affects.
    """
    change_log = open_change_log(raw_df.sparkSession, store_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("batch", lit(batch_id))) as incoming_df:
            _write_history_batch(incoming_df, f"{store_path}/history")
            history_df = _read_adjacent_history(incoming_df, f"{store_path}/history")
            if batch_id > 0:
                history_df = prefilter_by_keys(
                    history_df, incoming_df.select("accession_number")
                )
            change_log.append(
                _find_new_matches(
                    history_df.withColumn("is_new", col("batch") == batch_id)
                ),
                batch_id,
            )

    period = floor(unix_date(col("landed_at").cast("date")) / MATCH_DAYS)
    versions_df = (
        to_filing_versions(raw_df)
        .unionByName(to_filing_versions(updates_df))
        .withColumn("period", period)
    )
    run_stream(
        versions_df.filter("accession_number IS NOT NULL"),
        process_batch,
        store_path,
        interval,
    )
    return change_log.read().drop("batch")


def _write_history_batch(batch_df: DataFrame, history_path: str) -> None:
    """Write a batch to its period partitions, overwriting any earlier attempt at that batch."""
    writer = batch_df.hint("rebalance", "period").write.partitionBy("period", "batch")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        history_path, mode="overwrite"
    )


def _read_adjacent_history(batch_df: DataFrame, history_path: str) -> DataFrame:
    """Read history for the batch's periods and adjacent ones, without listing other partitions."""
    spark = batch_df.sparkSession
    # Safe to collect: the number of periods is bounded by the date range.
    periods = [row.period for row in batch_df.select("period").distinct().collect()]
    paths = {
        f"{history_path}/period={period + offset}"
        for period in periods
        for offset in (-1, 0, 1)
    }
    existing_paths = [path for path in sorted(paths) if folders.exists(spark, path)]
    if not existing_paths:
        return batch_df
    return (
        spark.read.schema(batch_df.schema)
        .option("basePath", history_path)
        .parquet(*existing_paths)
    )


def _find_new_matches(history_df: DataFrame) -> DataFrame:
    """Return the matching delivery and update pairs where at least one side has `is_new` set."""
    payload = struct("landed_at", *TEXT_FIELDS)
    refetched_df = history_df.filter("update_id IS NOT NULL")
    candidates_df = prefilter_by_keys(
        history_df.filter("update_id IS NULL"), refetched_df.select("accession_number")
    )
    deliveries_df = candidates_df.select(
        "accession_number", "period", "is_new", "ingest_seq", payload.alias("before")
    )
    # Updates join to their own period and the previous one. Old updates match only new deliveries.
    updates_df = (
        top_row_per_key(refetched_df, ["update_id"], -col("batch"))
        .withColumn("period", explode(array("period", col("period") - 1)))
        .withColumn(
            "is_new", explode(expr("IF(is_new, array(true, false), array(true))"))
        )
        .select(
            "accession_number", "period", "is_new", "update_id", payload.alias("after")
        )
    )
    joined_df = grid_join(
        deliveries_df,
        updates_df,
        ["accession_number", "period", "is_new"],
        left_id="ingest_seq",
        right_id="update_id",
    )

    before, after = col("before"), col("after")
    lag = after["landed_at"] - before["landed_at"]
    changed_fields = [
        when(~before[name].eqNullSafe(after[name]), name) for name in TEXT_FIELDS
    ]
    return joined_df.filter(
        lag.between(dt.timedelta(0), dt.timedelta(days=MATCH_DAYS))
    ).select(
        "ingest_seq",
        "update_id",
        "accession_number",
        lag.cast("long").alias("lag_seconds"),
        concat_ws(",", *changed_fields).alias("changed_fields"),
    )
