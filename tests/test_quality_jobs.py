"""Test custom rules, remediation, releases and defect detection on small synthetic inputs."""

import datetime as dt
import json
from pathlib import Path

import pytest

from raisebook.cli import main
from raisebook.errors import RuleError
from raisebook.functions.text import NULL_TOKENS
from raisebook.jobs import release, stages
from raisebook.jobs.remediation import remediate
from raisebook.operators.detection import DEFECT_DETECTION_RULES
from raisebook.operators.remediation import find_repairs
from raisebook.plans import inputs
from raisebook.plans.acquisition import inject_defects
from raisebook.plans.quality import defect_detection_rates
from tests.support import (
    AS_OF,
    collect_by_key,
    filing,
    in_order,
    write_landing_tables,
    collect_sorted_rows,
    run_reference_sql,
    table,
)


def write_raw_filings(base_dir, rows):
    return (
        f"{write_landing_tables(base_dir / 'in', raw_filings=rows)}/raw_filings.parquet"
    )


@pytest.fixture(scope="module")
def clean_path(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("rules")
    rows = [
        filing(1),
        filing(2, amount_sold="1"),
        filing(3, amount_sold=None),
        filing(4),
    ]
    stages.clean(spark, write_raw_filings(base_dir, rows), f"{base_dir}/clean", AS_OF)
    return f"{base_dir}/clean"


def test_custom_rule_is_reflected_in_all_audit_outputs(spark, clean_path, tmp_path):
    (tmp_path / "barely_sold.sql").write_text(
        "-- Under one percent.\npct_capital_raised < 0.01\n"
    )
    flagged_path = f"{tmp_path}/flagged"
    reports_dir = tmp_path / "reports"
    assert (
        main(
            [
                "audit",
                clean_path,
                flagged_path,
                str(reports_dir),
                "--rules",
                str(tmp_path),
            ]
        )
        == 0
    )
    actual = collect_by_key(
        spark.read.parquet(flagged_path), "ingest_seq", "barely_sold", "quality_tier"
    )
    assert actual == dict.fromkeys((1, 3, 4), (False, "Clean")) | {
        2: (True, "Minor Issues")
    }
    assert (reports_dir / "quality_issues.csv").read_text().split()[
        1
    ] == "barely_sold,1,25.0,HIGH"
    scorecard = json.loads((reports_dir / "quality_scorecard.json").read_text())
    assert scorecard["clean_record_rate_pct"] == 75


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        *(
            ("Zero_Investors", "true"),
            ("cik", "true"),
            ("two words", "true"),
            ("cut", "cik ="),
        ),
        *(
            ("unknown", "no_such_column > 1"),
            ("number", "amount_sold"),
            ("total", "count(*) > 1"),
        ),
        *(
            ("fails_on_a_row", "1 / (ingest_seq - 2) > 0"),
            ("more_rows", "explode(array(true))"),
        ),
    ],
)
def test_invalid_rule_is_reported_before_any_write(
    spark, clean_path, tmp_path, name, condition
):
    rules = {"sound": "amount_sold > 0", name: condition}
    with pytest.raises(RuleError, match=f"'{name}'"):
        stages.audit(
            spark, clean_path, f"{tmp_path}/flagged", f"{tmp_path}/out", own_rules=rules
        )
    assert not list(tmp_path.iterdir())


def test_only_unambiguous_formats_are_repaired(spark):
    amounts = {"$1,000": "1000", "12,345,678.90 USD": "12345678.90", "$007.5": "007.5"}
    amounts |= dict.fromkeys(
        ["5", "1,00", "1234,567", "$5.", "$.5", "-$5", "$5\n", "5 usd", None]
    )
    dates = dict.fromkeys(
        ["02/29/2024", "20240229", "2024-02-29 00:00:00"], "2024-02-29"
    )
    dates |= dict.fromkeys(
        ["02/29/2023", "2/9/2024", "2024-02-29 00:00:01", "02/29/2024 00:00:00"]
    )
    rows = [filing(n, amount_sold=text) for n, text in enumerate(amounts)]
    rows += [filing(100 + n, filing_date=text) for n, text in enumerate(dates)]
    actual = collect_by_key(
        find_repairs(table(spark, "raw_filings", rows)), "old_value", "new_value"
    )
    assert actual == {old: new for old, new in (amounts | dates).items() if new}


@pytest.mark.usefixtures("as_if_large")
def test_missing_values_are_forward_filled_in_ingest_order(spark, awkward, awkward_dir):
    last_valid, expected = {}, []
    for row in sorted(awkward["raw_filings"], key=lambda row: row["ingest_seq"]):
        cik = row["cik"] or ""
        if not (cik.isascii() and cik.isdigit() and len(cik) <= 10):
            continue
        for field, placeholders in {
            "issuer_name": (),
            "fund_type": ("Other", "Unclassified"),
        }.items():
            value = None if row[field] in NULL_TOKENS else row[field]
            if (value or "").strip() and value not in placeholders:
                last_valid[int(cik), field] = value
            elif (int(cik), field) in last_valid:
                expected.append(
                    (row["ingest_seq"], field, value, last_valid[int(cik), field])
                )
    repairs_df = find_repairs(inputs.load_raw_text(spark, awkward_dir))
    assert (
        collect_sorted_rows(repairs_df.filter("field IN ('issuer_name', 'fund_type')"))
        == in_order(expected)
        != []
    )


def test_remediation_writes_repaired_copy_and_audits_before_and_after(spark, tmp_path):
    rows = [
        filing(1, cik="7", filing_date="20240229", total_offering_amount="$1,000,000"),
        filing(2, cik="007", issuer_name="N/A", fund_type="Other"),
        filing(3, filing_date="soon", amount_sold="nan"),
    ]
    actual_df = remediate(
        spark, write_raw_filings(tmp_path, rows), f"{tmp_path}/out", AS_OF
    )
    repaired_values = (
        "Issuer 1 LP",
        "2024-02-29",
        "Hedge Fund",
        "1000000",
        "250000",
        2,
    )
    assert collect_sorted_rows(actual_df) == [
        (1, *repaired_values, "Absent", "Clean"),
        (2, *repaired_values, "Multiple Issues", "Minor Issues"),
        (
            3,
            "Issuer 3 LP",
            "soon",
            "Hedge Fund",
            "1000000",
            None,
            0,
            "Absent",
            "Absent",
        ),
    ]
    scorecard_paths = [
        tmp_path / f"out/quality_scorecard_{phase}.json"
        for phase in ("before", "after")
    ]
    assert [
        json.loads(file.read_text())["clean_record_rate_pct"]
        for file in scorecard_paths
    ] == [0, 50]
    assert spark.read.parquet(f"{tmp_path}/out/change_log").count() == 4
    assert find_repairs(spark.read.parquet(f"{tmp_path}/out/repaired")).isEmpty()


def test_release_reports_changes_after_interrupted_run(spark, tmp_path, monkeypatch):
    rows = [
        filing(1, federal_exemption="506(c)", num_investors="-1"),
        filing(2, filing_date="2025-01-01", num_investors="-1"),
    ]
    raw_path = write_raw_filings(tmp_path, rows)
    output_dir = str(tmp_path / "dashboard")
    initial_changes_df = release.release(
        spark, raw_path, output_dir, AS_OF, (2024, 2025)
    )
    assert collect_sorted_rows(initial_changes_df.select("change").distinct()) == [
        ("added",)
    ]

    def simulate_write_failure(*_):
        raise OSError("made-up outage")

    backdated_args = (spark, raw_path, output_dir, dt.date(2024, 12, 31), (2024, 2025))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(release, "write_stage", simulate_write_failure)
        release.release(*backdated_args)
    count_changes_df = release.release(*backdated_args).filter(
        "measure RLIKE '_count|total_filings'"
    )
    assert collect_sorted_rows(count_changes_df.drop("measure")) == [
        ("capital_by_asset_class", "Hedge Funds", "Hedge Fund", "restated", 2, 1),
        ("exemption_breakdown", "506(b)", None, "removed", 1, None),
        ("fund_size_distribution", "Small ($1M-$10M)", None, "restated", 2, 1),
        ("fundraising_by_quarter", "2025Q1", None, "removed", 1, None),
        ("investor_concentration", None, None, "restated", 2, 1),
        ("yoy_by_asset_class", "2025", "Hedge Funds", "removed", 1, None),
    ]
    assert release.release(*backdated_args).isEmpty()
    assert len(list(Path(output_dir).glob("*.csv"))) == 10
    assert Path(output_dir, "quality_scorecard.json").is_file() and not list(
        Path(output_dir).glob("_*")
    )


def test_detection_rates_match_audit_of_corrupted_copy(
    spark, awkward, awkward_dir, tmp_path
):
    corrupted_by_seq = {
        row.ingest_seq: row.asDict()
        for row in inject_defects(spark, awkward_dir).collect()
    }
    corrupted_rows = [
        row | corrupted_by_seq[row["ingest_seq"]] for row in awkward["raw_filings"]
    ]
    audit_before, audit_after = (
        run_reference_sql("audit_filings", data_dir).df().set_index("ingest_seq")
        for data_dir in (
            awkward_dir,
            write_landing_tables(tmp_path, raw_filings=corrupted_rows),
        )
    )
    actual = defect_detection_rates(spark, awkward_dir).collect()
    assert [row.defect for row in actual] == list(DEFECT_DETECTION_RULES)
    for defect, rule, *counts, rate in actual:
        injected_seqs = [
            seq
            for seq, row in corrupted_by_seq.items()
            if row.get(defect, row["donor_seq"] is not None)
        ]
        audited_seqs = audit_after.index.intersection(injected_seqs)
        detected = audit_after[rule][audited_seqs]
        newly_detected = detected & ~audit_before[rule][audited_seqs]
        assert counts == [
            len(injected_seqs),
            len(audited_seqs),
            sum(detected),
            sum(newly_detected),
        ]
        assert rate == pytest.approx(100 * detected.mean(), abs=0.005)
