"""Test that streaming output is independent of batching, arrival order and restarts."""

import datetime as dt
import random
import threading
import time
from pathlib import Path

import pytest

from raisebook.cli import main
from raisebook.operators.quality import RULE_NAMES, TABLE_RULES
from raisebook.plans import streams
from raisebook.streaming.duplicates import open_quarterly_totals
from raisebook.streaming.ingest import open_quarantine
from tests.support import (
    AS_OF,
    NOON,
    assert_matches_reference_sql,
    parse_csv_records,
    filing,
    in_order,
    write_landing_tables,
    collect_sorted_rows,
    run_reference_sql,
    update,
)


@pytest.fixture
def run_roughly(spark, awkward, tmp_path, monkeypatch):
    """Stream shuffled input in three batches, simulating a crash after the second is written."""
    monkeypatch.setattr("raisebook.sources.landing.STREAM_BATCH_BYTES", 1)
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "store"

    def run_stream(plan, *feeds):
        rng = random.Random(1)
        shuffled = {
            feed: rng.sample(awkward[feed], len(awkward[feed])) for feed in feeds
        }
        batches = [
            {feed: rows[n::3] for feed, rows in shuffled.items()} for n in range(3)
        ]
        write_landing_tables(
            landing_dir, issuer_profiles=awkward["issuer_profiles"], **batches[0]
        )
        write_landing_tables(landing_dir, **batches[1])
        plan(spark, str(landing_dir), output_dir=str(output_dir))
        remove_batch_commit(output_dir, batch=1)
        write_landing_tables(landing_dir, **batches[2])
        result_df = plan(spark, str(landing_dir), output_dir=str(output_dir))
        assert (output_dir / "progress" / "commits" / "2").exists()
        return result_df

    return run_stream


def remove_batch_commit(output_dir: Path, batch: int) -> None:
    """Delete the checkpoint commit for `batch` to simulate a crash just before it was committed."""
    commits_dir = output_dir / "progress" / "commits"
    (commits_dir / str(batch)).unlink()
    (commits_dir / f".{batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_duplicate_groups,
        streams.stream_quarterly_totals,
        streams.stream_quality_monitor,
        streams.stream_latest_issuer_filing,
        streams.stream_filing_bursts,
    ],
)
def test_filing_streams_match_reference_sql(run_roughly, awkward_dir, plan):
    assert_matches_reference_sql(
        run_roughly(plan, "raw_filings"), plan.__name__, awkward_dir
    )


def test_updates_are_matched_exactly_once(run_roughly, awkward_dir):
    matches_df = run_roughly(
        streams.stream_match_updates, "raw_filings", "filing_updates"
    )
    assert_matches_reference_sql(matches_df, "stream_match_updates", awkward_dir)


def test_update_matching_prunes_distant_period_partitions(spark, tmp_path):
    timestamps = [NOON + dt.timedelta(days=365 * n) for n in range(3)]
    landing_dir = write_landing_tables(
        tmp_path / "in",
        raw_filings=[filing(1, landed_at=timestamps[1])],
        filing_updates=[],
    )
    streams.stream_match_updates(spark, landing_dir, f"{tmp_path}/out")
    # Corrupt the middle period's file so that any read of that partition fails.
    (history_file,) = tmp_path.glob("out/history/period=*/batch=0/*.parquet")
    history_file.write_text("broken")

    rows = [filing(n, landed_at=timestamps[n]) for n in (0, 2)]
    write_landing_tables(
        tmp_path / "in", raw_filings=rows, filing_updates=[update(5, 0)]
    )
    matches_df = streams.stream_match_updates(spark, landing_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(matches_df, "ingest_seq", "update_id") == [(0, 5)]


def test_acquisition_keeps_latest_hit_per_filing(run_roughly, awkward, tmp_path):
    result_df = run_roughly(streams.stream_acquire_filings, "search_pages")

    # Give each fetch its own search_id so the batch reference SQL returns hits from all valid pages.
    pages = [page | {"search_id": page["page_id"]} for page in awkward["search_pages"]]
    reference_dir = write_landing_tables(tmp_path / "apart", search_pages=pages)
    hits_by_seq = {
        seq: hit
        for seq, *hit in run_reference_sql("scan_search_hits", reference_dir).fetchall()
    }
    expected = {}
    for seq, accession, cik, name, date_str, *rest in sorted(
        run_reference_sql("flatten_hits", reference_dir).fetchall()
    ):
        if (
            accession
            and name
            and rest[1] in ("D", "D/A")
            and (filing_date := parse_valid_date(date_str))
        ):
            expected[accession] = (
                accession,
                *hits_by_seq[seq][:2],
                cik,
                name,
                filing_date,
                *rest,
            )
    assert collect_sorted_rows(result_df) == in_order(expected.values())


def parse_valid_date(text):
    try:
        parsed_date = dt.date.fromisoformat(text or "")
    except ValueError:
        return None
    return (
        parsed_date
        if parsed_date.isoformat() == text and parsed_date <= AS_OF
        else None
    )


def test_every_record_is_loaded_or_quarantined(spark, run_roughly, awkward, tmp_path):
    result_df = run_roughly(streams.stream_standardise_filings, "filing_files")

    records = list(parse_csv_records(awkward["filing_files"]))
    raw_rows = [
        filing(seq, **fields) for seq, (*_, fields) in enumerate(records) if fields
    ]
    reference_dir = write_landing_tables(tmp_path / "as_raw", raw_filings=raw_rows)
    issue_count_sql = " + ".join(
        f"{rule}::INT" for rule in RULE_NAMES if rule not in TABLE_RULES
    )
    issue_counts = dict(
        run_reference_sql("audit_filings", reference_dir)
        .select(f"ingest_seq, {issue_count_sql}")
        .fetchall()
    )
    cleaned_rows = (
        run_reference_sql("clean_filings", reference_dir)
        .select("ingest_seq", *result_df.columns[2:-1])
        .fetchall()
    )
    assert collect_sorted_rows(result_df) == in_order(
        (*records[n][:2], *row, issue_counts[n]) for n, *row in cleaned_rows
    )

    date_statuses = dict(
        run_reference_sql("standardise_dates", reference_dir)
        .select("ingest_seq, status")
        .fetchall()
    )
    quarantine_df = open_quarantine(spark, f"{tmp_path}/store").read()
    assert collect_sorted_rows(
        quarantine_df, "file_id", "record_no", "reason"
    ) == in_order(
        (
            file_id,
            record_no,
            f"{date_statuses[seq]}_date" if fields else "wrong_field_count",
        )
        for seq, (file_id, record_no, fields) in enumerate(records)
        if seq not in issue_counts
    )


def test_long_running_stream_uses_current_date_as_cutoff(spark, tmp_path):
    today = dt.date.today()
    rows = [filing(n, filing_date=str(today + dt.timedelta(days=n))) for n in (-2, 2)]
    landing_dir = write_landing_tables(tmp_path / "landing", raw_filings=rows)
    output_dir = f"{tmp_path}/store"
    command = [
        "query",
        "stream_quarterly_totals",
        landing_dir,
        "--output-dir",
        output_dir,
    ]
    totals_table = open_quarterly_totals(spark, output_dir)

    def stop_after_first_write():
        deadline = time.monotonic() + 120
        while not totals_table.versions() and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()

    threading.Thread(target=stop_after_first_write, daemon=True).start()
    assert main([*command, "--interval", "1 second"]) == 0
    assert collect_sorted_rows(totals_table.read(), "total_filings") == [(1,)]


def test_late_arriving_row_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_burst_sizes(*days):
        rows = [
            filing(day, cik="7", landed_at=NOON + dt.timedelta(days=day))
            for day in days
        ]
        landing_dir = write_landing_tables(tmp_path / "landing", raw_filings=rows)
        return collect_sorted_rows(
            streams.stream_filing_bursts(spark, landing_dir, f"{tmp_path}/out"),
            "row_count",
        )

    assert ingest_and_get_burst_sizes(0, 1, 2, 30, 31, 32, 33) == [(3,), (4,)]
    assert ingest_and_get_burst_sizes(16) == [(8,)]


def test_invalid_duplicate_with_lower_ingest_seq_retracts_counted_filing(
    spark, tmp_path
):
    def ingest_and_get_totals(row):
        landing_dir = write_landing_tables(tmp_path / "landing", raw_filings=[row])
        totals_df = streams.stream_quarterly_totals(
            spark, landing_dir, output_dir=f"{tmp_path}/out"
        )
        return collect_sorted_rows(totals_df, "filing_quarter", "total_filings")

    assert ingest_and_get_totals(filing(2, issuer_name="Zov")) == [("2024Q1", 1)]
    assert (
        ingest_and_get_totals(filing(1, issuer_name="Zov LP", num_investors="0")) == []
    )
