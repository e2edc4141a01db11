"""Idempotent jobs that apply corrections to tables incrementally, without a full rebuild."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from raisebook.functions.numbers import to_money_total
from raisebook.operators import corrections
from raisebook.operators.profile_history import build_profile_versions
from raisebook.scaling.joins import null_safe_join
from raisebook.sources.batch_log import BatchLog
from raisebook.sources.issuer_profiles import parse_fetches, get_valid_fetches
from raisebook.sources.keyed_table import KeyedTable
from raisebook.workspace import checkpoint_rows


def current_filings(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/current_filings", ["accession_number"])


def get_quarantine_table(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/quarantine", ["ingest_seq", "update_id"])


def get_monthly_totals_table(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{store_path}/monthly_totals", ["filing_month", "asset_class_group"]
    )


def get_profile_history_table(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{store_path}/profile_history", ["cik", "version_no"], found_by=["cik"]
    )


def merge_filings(deliveries: DataFrame, store_path: str) -> KeyedTable:
    """Upsert raw filings or updates into the current filings table, keyed by accession number.

    The first call performs the initial load. Stale or duplicate records are ignored, and records
    without an accession number are deduplicated and written to the quarantine table.
    """
    spark = deliveries.sparkSession
    table = current_filings(spark, store_path)
    version = table.next_version()
    filing_versions = corrections.to_filing_versions(deliveries)
    has_key = col("accession_number").isNotNull()
    rejected = filing_versions.filter(~has_key).withColumn(
        "reason", lit("no_accession_number")
    )
    get_quarantine_table(spark, store_path).upsert(rejected.distinct(), version)
    table.merge(
        filing_versions.filter(has_key), corrections.version_precedence(), version
    )
    return table


def update_monthly_totals(
    spark: SparkSession, store_path: str, as_of: dt.date
) -> KeyedTable:
    """Incrementally update the monthly totals from changes to the current filings table.

    The totals reuse the filings table's version numbers, so each change is applied exactly once.
    If `as_of` differs from the previous version's, filings dated between the two cutoffs are also
    added or retracted.
    """
    filings = current_filings(spark, store_path)
    totals = get_monthly_totals_table(spark, store_path)
    as_of_log = BatchLog(spark, f"{store_path}/monthly_totals_as_of")
    for version in filings.versions_ahead_of(totals):
        deltas = corrections.monthly_contributions(
            filings.signed_changes(version), as_of
        )
        previous = (
            as_of_log.read().filter(col("batch") == version - 1).first()
            if version
            else None
        )
        if previous and previous.as_of != as_of:
            snapshot = filings.read(before=version)
            cutoff_deltas = corrections.as_of_shift_contributions(
                snapshot, previous.as_of, as_of
            )
            deltas = deltas.unionByName(cutoff_deltas)
        as_of_log.append(spark.sql("SELECT :day AS as_of", {"day": as_of}), version)
        apply_deltas_to_totals(totals, deltas, "filing_count", version)
    return totals


def apply_deltas_to_totals(
    totals: KeyedTable, deltas: DataFrame, count_col: str, version: int
) -> None:
    """Apply signed deltas to the stored totals: add rows with `sign` 1, subtract those with -1.

    All other columns must be table keys or monetary amounts. Only changed groups are written, and
    a group is deleted when its `count_col` drops to 0.
    """
    amount_cols = [
        name for name in deltas.columns if name not in (*totals.keys, "sign")
    ]
    agg_exprs = [
        F.sum(count_col).alias(count_col),
        *[to_money_total(F.sum(name)).alias(name) for name in amount_cols],
    ]
    signed_deltas = deltas.withColumns(
        {name: col(name) * col("sign") for name in amount_cols}
    )
    updates = (
        signed_deltas.withColumnRenamed("sign", count_col)
        .groupBy(*totals.keys)
        .agg(*agg_exprs)
    )
    if totals.versions(before=version):
        nonzero_filter = " OR ".join(
            f"{name} <> 0" for name in (count_col, *amount_cols)
        )
        updates = checkpoint_rows(updates.filter(nonzero_filter))
        existing_totals = totals.rows_matching(
            updates.select(*totals.keys), before=version
        )
        updates = (
            updates.unionByName(existing_totals).groupBy(*totals.keys).agg(*agg_exprs)
        )
    totals.upsert(updates, version, deleted=col(count_col) == 0)


def merge_profile_fetches(fetches: DataFrame, store_path: str) -> KeyedTable:
    """Merge profile fetches into the issuer history, handling late and out-of-order data.

    A late-arriving fetch can split a version or merge two, so all observations are retained and
    the history is recomputed for each issuer with a new observation. Other issuers are unchanged.
    """
    spark = fetches.sparkSession
    observations = KeyedTable(
        spark,
        f"{store_path}/profile_observations",
        ["cik", "fetched_at"],
        found_by=["cik"],
    )
    history = get_profile_history_table(spark, store_path)
    observations.merge(
        get_valid_fetches(parse_fetches(fetches)),
        col("fetch_id"),
        observations.next_version(),
    )

    for version in observations.versions_ahead_of(history):
        if not history.versions():
            history.upsert(
                build_profile_versions(observations.read(before=version + 1)), version
            )
            continue
        changed_ciks = checkpoint_rows(
            observations.changed_keys(version).select("cik").distinct()
        )
        recomputed = build_profile_versions(
            observations.rows_matching(changed_ciks, before=version + 1)
        )
        existing_keys = history.rows_matching(changed_ciks).select(*history.keys)
        obsolete_keys = null_safe_join(
            existing_keys, recomputed, history.keys, "left_anti"
        )
        history.upsert(
            recomputed.unionByName(obsolete_keys, allowMissingColumns=True),
            version,
            deleted=col("valid_from").isNull(),
        )
    return history
