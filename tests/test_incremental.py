"""Split, out-of-order, replayed and interrupted merges produce the same tables as a full load."""

import datetime as dt
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from raisebook.cli import main
from raisebook.errors import RaisebookError
from raisebook.functions.text import NULL_TOKENS
from raisebook.jobs import incremental
from raisebook.plans.corrections import refresh_tier_changes
from raisebook.schemas import TEXT_FIELDS
from raisebook.sources.keyed_table import KeyedTable
from tests.support import (
    AS_OF,
    NOON,
    assert_matches_reference_sql,
    collect_by_key,
    make_fetch_row,
    filing,
    create_dataframe,
    write_landing_tables,
    collect_sorted_rows,
    run_reference_sql,
    table,
    update,
)


def test_keyed_table_upserts_match_dict_across_digests_and_snapshots(spark, tmp_path):
    rng, expected = random.Random(1), {}
    for version in range(7):
        snapshot_threshold = 0 if version == 3 else 1000
        keyed_table = KeyedTable(
            spark,
            str(tmp_path),
            ["key"],
            fold_every=2,
            snapshot_at_share=snapshot_threshold,
        )
        changes = {key: rng.randrange(4) for key in rng.sample([None, *"abcdefg"], 4)}
        changes_df = create_dataframe(spark, changes.items(), "key string, value int")
        keyed_table.upsert(changes_df, version, deleted=col("value") == 0)
        previous, expected = expected, {
            k: v for k, v in (expected | changes).items() if v
        }
        assert collect_by_key(keyed_table.read(), "key", "value") == expected
    assert collect_by_key(keyed_table.read(before=6), "key", "value") == previous
    assert sorted(
        str(folder.relative_to(tmp_path)) for folder in tmp_path.glob("[ds]*/*")
    ) == [
        "digests/version=2",
        "digests/version=5",
        "digests/version=6",
        "snapshots/version=3",
    ]
    with pytest.raises(RaisebookError, match="already at version 6"):
        keyed_table.upsert(changes_df, 0)


@pytest.mark.usefixtures("as_if_large")
def test_filings_and_totals_after_split_replayed_and_interrupted_merges(
    spark, awkward, awkward_dir, tmp_path
):
    store = str(tmp_path)
    updates = random.Random(2).sample(
        awkward["filing_updates"], len(awkward["filing_updates"])
    )
    incremental.merge_filings(table(spark, "filing_updates", updates[:40]), store)
    incremental.update_monthly_totals(spark, store, AS_OF)
    incremental.merge_filings(
        table(spark, "raw_filings", awkward["raw_filings"]), store
    )

    # Leave the totals stale and simulate an interrupted merge that wrote a truncated file.
    incomplete_dir = Path(store, "current_filings", "changes", "version=2")
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text("cut off")

    filings = incremental.merge_filings(
        table(spark, "filing_updates", updates[20:]), store
    )
    totals = incremental.update_monthly_totals(spark, store, AS_OF)
    assert_matches_reference_sql(filings.read(), "upsert_filings", awkward_dir)
    assert_matches_reference_sql(
        totals.read(), "incremental_monthly_totals", awkward_dir
    )


def test_correction_writes_only_changed_groups(spark, tmp_path):
    store = str(tmp_path)
    raw_rows = [filing(n, filing_date=f"2024-0{n}-01") for n in (1, 2, 3)]
    updates = [
        update(1, 1, filing_date="2024-05-01"),
        update(2, 2, filing_date="2024-02-01", issuer_name="Renamed"),
        update(3, 3, accession_number="N/A"),
    ]
    incremental.merge_filings(table(spark, "raw_filings", raw_rows), store)
    incremental.merge_filings(table(spark, "filing_updates", updates), store)
    totals = incremental.update_monthly_totals(spark, store, AS_OF)
    assert collect_sorted_rows(totals.changed_keys(1), "filing_month") == [
        ("2024-01",),
        ("2024-05",),
    ]
    assert collect_sorted_rows(totals.read(), "filing_month") == [
        ("2024-02",),
        ("2024-03",),
        ("2024-05",),
    ]
    assert collect_sorted_rows(
        incremental.get_quarantine_table(spark, store).read(), "update_id"
    ) == [(3,)]

    incremental.merge_filings(table(spark, "filing_updates", updates * 2), store)
    assert collect_sorted_rows(
        incremental.get_quarantine_table(spark, store).read(), "update_id"
    ) == [(3,)]


def test_single_row_merge_reads_one_bucket(spark, tmp_path):
    store = str(tmp_path)
    incremental.merge_filings(
        table(spark, "raw_filings", map(filing, range(200))), store
    )
    incremental.update_monthly_totals(spark, store, AS_OF)

    # Corrupt all other buckets so that reading any of them fails the test.
    files = list(tmp_path.glob("current_filings/changes/version=0/bucket=*/*.parquet"))
    other_files = [
        file for file in files if 7 not in pq.read_table(file)["ingest_seq"].to_pylist()
    ]
    assert len(other_files) == len(files) - 1 == 7
    for file in other_files:
        file.write_text("broken")

    date_update = update(1, 7, filing_date="2024-05-01")
    incremental.merge_filings(table(spark, "filing_updates", [date_update]), store)
    totals_df = incremental.update_monthly_totals(spark, store, AS_OF).read()
    assert collect_by_key(totals_df, "filing_month", "filing_count") == {
        "2024-02": 199,
        "2024-05": 1,
    }


def test_totals_update_when_as_of_date_changes(spark, tmp_path):
    raw_rows = [filing(n, filing_date=f"2024-0{n}-15") for n in (1, 2, 3)]
    date_update = update(1, 2, filing_date="2024-01-20")
    landing_dir = write_landing_tables(
        tmp_path / "in", raw_filings=raw_rows, filing_updates=[date_update]
    )
    store = f"{tmp_path}/s"

    def merge_and_collect_totals(feed, *options):
        assert (
            main(["merge-filings", f"{landing_dir}/{feed}.parquet", store, *options])
            == 0
        )
        totals_df = incremental.get_monthly_totals_table(spark, store).read()
        return collect_by_key(totals_df, "filing_month", "filing_count")

    update_args = ("filing_updates", "--updates", "--as-of")
    assert merge_and_collect_totals("raw_filings", "--as-of", "2024-01-15") == {
        "2024-01": 1
    }
    assert merge_and_collect_totals(*update_args, "2024-03-15") == {
        "2024-01": 2,
        "2024-03": 1,
    }
    assert merge_and_collect_totals(*update_args, "2024-01-19") == {"2024-01": 1}


def test_late_arriving_fetches_split_and_merge_history_versions(spark, tmp_path):
    def make_profile_fetch(fetch_id, cik, day_offset, state):
        return make_fetch_row(
            fetch_id,
            cik,
            NOON + dt.timedelta(days=day_offset),
            stateOfIncorporation=state,
        )

    first_batch = [
        make_profile_fetch(1, 1, 0, "DE"),
        make_profile_fetch(2, 1, 2, "DE"),
        make_profile_fetch(3, 3, 0, "TX"),
    ]
    first_batch += [
        make_profile_fetch(4, 2, 0, "DE"),
        make_profile_fetch(5, 2, 1, "NY"),
        make_profile_fetch(6, 2, 2, "DE"),
    ]
    late_batch = [
        make_profile_fetch(7, 1, 1, "NY"),
        make_profile_fetch(8, 2, 1, "DE"),
        make_profile_fetch(3, 3, 0, "TX"),
    ]
    for batch in (first_batch, late_batch):
        landing_dir = write_landing_tables(tmp_path / "landed", issuer_profiles=batch)
        fetches_df = table(spark, "issuer_profiles", batch)
        history = incremental.merge_profile_fetches(fetches_df, f"{tmp_path}/store")
    assert_matches_reference_sql(history.read(), "issuer_profile_history", landing_dir)
    assert Counter(int(row.cik) for row in history.read().collect()) == {
        1: 3,
        2: 1,
        3: 1,
    }
    assert {int(row.cik) for row in history.changed_keys(1).collect()} == {1, 2}


@pytest.mark.usefixtures("as_if_large")
def test_tier_changes_match_row_by_row_refresh(spark, awkward, awkward_dir, tmp_path):
    sorted_updates = sorted(
        awkward["filing_updates"], key=lambda u: (u["landed_at"], u["update_id"])
    )
    latest_updates = {
        u["accession_number"]: u
        for u in sorted_updates
        if (u["accession_number"] or "") not in NULL_TOKENS
    }
    refreshed_rows, change_types = [], {}
    for row in awkward["raw_filings"]:
        update_row = latest_updates.get(row["accession_number"])
        is_replaced = (
            update_row is not None and update_row["landed_at"] >= row["landed_at"]
        )
        refreshed_rows.append(
            row | {name: update_row[name] for name in TEXT_FIELDS if is_replaced}
        )
        change_types[row["ingest_seq"]] = "replaced" if is_replaced else "untouched"
    unmatched_keys = latest_updates.keys() - {
        row["accession_number"] for row in awkward["raw_filings"]
    }
    for new_row in sorted(
        map(latest_updates.get, unmatched_keys), key=lambda u: u["update_id"]
    ):
        refreshed_rows.append(new_row | {"ingest_seq": max(change_types) + 1})
        change_types[max(change_types) + 1] = "appended"

    tiers_before, tiers_after = (
        dict(
            run_reference_sql("audit_filings", data_dir)
            .select("ingest_seq, quality_tier")
            .fetchall()
        )
        for data_dir in (
            awkward_dir,
            write_landing_tables(tmp_path, raw_filings=refreshed_rows),
        )
    )
    actual = refresh_tier_changes(spark, awkward_dir).collect()
    assert {row[:3]: row.record_count for row in actual} == Counter(
        (change_type, tiers_before.get(seq, "Absent"), tiers_after.get(seq, "Absent"))
        for seq, change_type in change_types.items()
    )
