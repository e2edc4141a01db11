"""Streaming views per issuer: a directory of latest filings, and delivery burst detection."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from raisebook.functions.dates import AsOfDate
from raisebook.functions.labels import AMENDMENT, UNCLASSIFIED
from raisebook.operators.cleaning import standardise, filter_valid_issuers
from raisebook.operators.duplicates import recency_order
from raisebook.operators.issuers import classify_issuer_industries
from raisebook.sources.keyed_table import KeyedTable
from raisebook.streaming.runner import run_stream
from raisebook.workspace import cached, staged

BURST_GAP_DAYS = 14
MIN_BURST_SIZE = 3

_LATEST_FIELDS = ("issuer_name", "filing_date", "total_offering_amount", "amount_sold")


def open_issuer_directory(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/issuer_directory", ["issuer_id"])


def open_delivery_sessions(spark: SparkSession, store_path: str) -> KeyedTable:
    """Open the table of all delivery sessions, including those below the minimum burst size."""
    keys = ["issuer_id", "first_landed_at"]
    return KeyedTable(
        spark, f"{store_path}/delivery_runs", keys, found_by=["issuer_id"]
    )


def stream_issuer_directory(
    raw_df: DataFrame,
    profiles_df: DataFrame,
    store_path: str,
    as_of: AsOfDate,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each issuer's filing count, latest filing and industry, and return the table."""
    table = open_issuer_directory(raw_df.sparkSession, store_path)
    industries_df = staged(classify_issuer_industries(profiles_df), "issuer-industries")
    directory_df = (
        filter_valid_issuers(standardise(raw_df, as_of))
        .groupBy("issuer_id")
        .agg(
            count("*").alias("filing_count"),
            max_by(struct("ingest_seq", *_LATEST_FIELDS), recency_order()).alias(
                "latest"
            ),
        )
        .select("issuer_id", "filing_count", "latest.*")
        .join(industries_df, "issuer_id", "left")
        .fillna(UNCLASSIFIED, "industry")
    )
    run_stream(directory_df, table.upsert, store_path, interval)
    return table.read()


def stream_bursts(
    raw_df: DataFrame, store_path: str, interval: str | None = None
) -> DataFrame:
    """Sessionise each issuer's deliveries and return the sessions large enough to be bursts.

    Spark's session windows need a watermark to run incrementally, and would drop late rows.
    Instead, each batch is pre-aggregated into tumbling slots as long as the session gap, so no slot
    can span two sessions. The slots are then merged with the stored sessions of the same issuers.
    """
    table = open_delivery_sessions(raw_df.sparkSession, store_path)
    slot = floor(unix_date(col("landed_at").cast("date")) / BURST_GAP_DAYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots_df = batch_df.groupBy("issuer_id", slot.alias("slot")).agg(
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            count("*").alias("row_count"),
            count_if(col("form_type") == AMENDMENT).alias("amendment_count"),
        )
        with cached(slots_df) as intervals_df:
            if table.versions(before=batch_id):
                existing_df = table.rows_matching(
                    slots_df.select("issuer_id"), before=batch_id
                )
                intervals_df = slots_df.unionByName(
                    existing_df, allowMissingColumns=True
                )
            table.upsert(
                _merge_sessions(intervals_df),
                batch_id,
                deleted=col("row_count").isNull(),
            )

    deliveries_df = filter_valid_issuers(raw_df).select(
        "issuer_id", "landed_at", "form_type"
    )
    run_stream(deliveries_df, process_batch, store_path, interval)
    return table.read().filter(col("row_count") >= MIN_BURST_SIZE)


def _merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge new slots with stored sessions (null `slot`) and return the sessions that changed.

    A stored session that now starts earlier emits a tombstone of nulls under its old start time.
    The date range bounds the number of intervals per issuer, and so the window partition size.
    """
    issuer_window = Window.partitionBy("issuer_id").orderBy("first_landed_at", "slot")
    previous_end = F.max("last_landed_at").over(
        issuer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("first_landed_at") - previous_end <= lit(
        dt.timedelta(days=BURST_GAP_DAYS)
    )
    stored_start = when(col("slot").isNull(), col("first_landed_at"))
    sessions_df = (
        intervals_df.withColumn("opens", ~is_within_gap.eqNullSafe(True))
        .withColumn("run", count_if("opens").over(issuer_window))
        .groupBy("issuer_id", "run")
        .agg(
            F.min("first_landed_at").alias("start"),
            collect_list(stored_start).alias("stored_starts"),
            count("slot").alias("new_slots"),
            struct(
                F.max("last_landed_at").alias("last_landed_at"),
                F.sum("row_count").alias("row_count"),
                F.sum("amendment_count").alias("amendment_count"),
            ).alias("figures"),
        )
    )
    return (
        sessions_df.filter("new_slots > 0")
        .withColumn(
            "first_landed_at", explode(array_union("stored_starts", array("start")))
        )
        .withColumn("figures", expr("IF(first_landed_at = start, figures, NULL)"))
        .select("issuer_id", "first_landed_at", "figures.*")
    )
