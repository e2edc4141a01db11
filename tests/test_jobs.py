"""End-to-end tests for the batch jobs: CLI invocation, reruns and failure recovery."""

import csv
import json
import os
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from raisebook.cli import main
from raisebook.errors import (
    MissingInputError,
    RaisebookError,
    StageError,
    StatementError,
)
from raisebook.jobs import chain, query_library, stages
from raisebook.jobs.layout import OutputLayout
from raisebook.plans import publishing
from raisebook.sources.serving_table import read_serving
from raisebook.sources.stage_tables import read_cleaned, read_raw
from tests.support import (
    AS_OF,
    assert_matches_reference_sql,
    assert_same_rows,
    parse_csv_records,
    filing,
    make_search_hit,
    in_order,
    write_landing_tables,
    make_search_page,
    collect_sorted_rows,
    run_reference_sql,
)

AS_OF_OPTION = ("--as-of", str(AS_OF))


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    """Run the edge-case filings through each stage's CLI command, with intermediate CSV output."""
    layout = OutputLayout(str(tmp_path_factory.mktemp("published")))
    raw_path = f"{awkward_dir}/raw_filings.parquet"
    commands = [
        ("clean", raw_path, layout.clean, *AS_OF_OPTION, "--format", "csv"),
        (
            "audit",
            layout.clean,
            layout.flagged,
            layout.reports,
            "--input-format",
            "csv",
        ),
        ("publish", layout.flagged, layout.serving, "--table", "published"),
        ("export", layout.serving, layout.reports),
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    return layout


def read_exported_csv(path):
    """Read the data rows from `<path>.csv`, or from the CSV files in `path` in filename order."""
    records = []
    for part in sorted(Path(path).glob("*.csv")) or [f"{path}.csv"]:
        with open(part, newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


def simulate_partial_write(output_dir):
    """Simulate a killed writer by leaving a corrupt part file and no success marker."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    Path(output_dir, "part-0.parquet").write_text("cut off")


def test_intermediate_csv_is_lossless(spark, published, awkward_dir):
    assert_matches_reference_sql(
        read_serving(spark, published.serving), "publish_serving_table", awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        *stages.EXPORTED_REPORTS,
        stages.EXTRACT_NAME,
        "quality_issues",
        "quality_tier_distribution",
    ],
)
def test_exported_csv_matches_reference_rows_in_order(published, awkward_dir, name):
    expected = run_reference_sql(name, awkward_dir).fetchall()
    assert read_exported_csv(f"{published.reports}/{name}") == [
        ["" if value is None else str(value) for value in row] for row in expected
    ]


def test_scorecard_is_single_json_object(published, awkward_dir):
    scorecard_path = Path(published.reports, "quality_scorecard.json")
    expected = run_reference_sql("quality_scorecard", awkward_dir)
    assert json.loads(scorecard_path.read_text()) == dict(
        zip(expected.columns, *expected.fetchall())
    )


def test_export_uses_stable_filenames_and_requested_years(published, tmp_path):
    assert (
        main(["export", published.serving, str(tmp_path), "--years", "2021", "2022"])
        == 0
    )
    filenames = {f"{name}.csv" for name in (*stages.EXPORTED_REPORTS, "key_findings")}
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        *filenames,
        stages.EXTRACT_NAME,
    }
    assert {
        year for year, *_ in read_exported_csv(tmp_path / "yoy_by_asset_class")
    } == {"2021", "2022"}


@pytest.mark.parametrize(
    "output", ["{feed}", "{feed}/below", "{feed}/..", "file://{feed}/"]
)
def test_jobs_reject_output_path_overlapping_input(spark, tmp_path, caplog, output):
    raw_path = f"{write_landing_tables(tmp_path / 'in', raw_filings=[filing(1)])}/raw_filings.parquet"
    output, other_path = output.format(feed=raw_path), str(tmp_path / "other")
    jobs = (
        "clean",
        "publish",
        "export",
        "sql",
        "release",
        "remediate",
        "run-pages",
        "run-files",
    )
    commands = [[job, raw_path, output] for job in jobs] + [
        ["clean", f"{tmp_path}/in/*", output]
    ]
    commands += [
        ["acquire", raw_path, other_path, output],
        ["audit", raw_path, output, other_path],
    ]
    assert [main(command) for command in commands] == [1] * len(commands)
    assert caplog.text.count("overlaps") == len(commands)
    assert [file.name for file in Path(raw_path).iterdir()] == ["part-000.parquet"]


def test_publish_overwrites_partial_and_previous_output(spark, published, tmp_path):
    simulate_partial_write(tmp_path / "filing_year=1980")
    for path in (os.path.relpath(tmp_path), str(tmp_path)):
        serving_df = stages.publish(
            spark, published.flagged, path, table_name="replaced"
        )
    expected = collect_sorted_rows(read_serving(spark, published.serving))
    assert (
        collect_sorted_rows(serving_df)
        == collect_sorted_rows(spark.table("replaced"), *serving_df.columns)
        == expected
    )


def test_verify_load_fails_on_missing_rows(spark, published):
    serving_df = read_serving(spark, published.serving)
    with pytest.raises(RaisebookError, match="its source holds"):
        stages.verify_load(serving_df.filter("ingest_seq <> 200"), serving_df)


def test_saved_statements_match_standard_reports(
    spark, published, awkward_dir, tmp_path
):
    assert main(["sql", published.serving, str(tmp_path)]) == 0
    for name in query_library.load_statements():
        actual_df = spark.read.parquet(f"{tmp_path}/{name}")
        expected = run_reference_sql(name, awkward_dir)
        assert actual_df.columns == [
            {"pct": "pct_of_total"}.get(c, c) for c in expected.columns
        ]
        assert_same_rows(collect_sorted_rows(actual_df), in_order(expected.fetchall()))


def test_custom_statement_results_are_written_even_if_empty(spark, published, tmp_path):
    statements = {
        "none": "SELECT cik, fund_type FROM form_d WHERE filing_year = 1066; -- just to see\n"
    }
    summary_df = query_library.run_statements(
        spark, published.serving, str(tmp_path), statements
    )
    assert collect_sorted_rows(summary_df) == [(1, "none", 0, 2)]


@pytest.mark.parametrize(
    "text", ["SELECT no_such_column FROM form_d", "DROP TABLE published"]
)
def test_error_names_invalid_or_destructive_statement(spark, published, tmp_path, text):
    with pytest.raises(StatementError, match="'second'"):
        query_library.run_statements(
            spark,
            published.serving,
            str(tmp_path),
            {"first": "SELECT 1 AS one", "second": text},
        )
    assert spark.catalog.tableExists("published")


def test_stages_reject_missing_or_incomplete_input(spark, tmp_path):
    layout = OutputLayout(str(tmp_path))
    spark.range(1).toDF("ingest_seq").write.parquet(layout.raw)
    simulate_partial_write(layout.flagged)
    with pytest.raises(MissingInputError, match="lacks the columns issuer_name"):
        stages.clean(spark, layout.raw, layout.clean, AS_OF)
    with pytest.raises(MissingInputError, match="no table"):
        stages.audit(spark, layout.clean, layout.flagged, layout.reports)
    with pytest.raises(MissingInputError, match="incomplete"):
        stages.publish(spark, layout.flagged, layout.serving)
    assert main(["export", layout.serving, layout.reports]) == 1


def test_failed_run_reports_stage_and_resumes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    pages_path = f"{awkward_dir}/search_pages.parquet"
    interrupted = OutputLayout(f"{tmp_path}/stopped")
    baseline = OutputLayout(f"{tmp_path}/unbroken")

    def simulate_audit_failure(*_):
        simulate_partial_write(interrupted.flagged)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StageError, match="'audit'"):
        patch.setattr(stages, "audit", simulate_audit_failure)
        chain.run_from_pages(spark, pages_path, interrupted, AS_OF)
    assert not Path(interrupted.serving).exists()

    assert (
        main(
            [
                "run-pages",
                pages_path,
                interrupted.root,
                *AS_OF_OPTION,
                "--start-at",
                "audit",
            ]
        )
        == 0
    )
    summary = publishing.run_all_stages(
        spark, awkward_dir, output_dir=baseline.root
    ).collect()
    for name in [
        stages.EXTRACT_NAME,
        *(file.stem for file in Path(baseline.reports).glob("*.csv")),
    ]:
        assert read_exported_csv(f"{interrupted.reports}/{name}") == read_exported_csv(
            f"{baseline.reports}/{name}"
        )

    expected_counts = run_reference_sql("acquire_filings", awkward_dir).aggregate(
        "filing_quarter, count(*)"
    )
    assert {row.filing_quarter: row.filings for row in summary} == dict(
        expected_counts.fetchall()
    )
    assert all(0 < row.clean_count <= row.filings - row.duplicates for row in summary)


def test_input_files_are_scored_as_one_table(spark, awkward, tmp_path):
    files = sorted(awkward["filing_files"], key=lambda file: file["file_id"])
    (tmp_path / "files").mkdir()
    for index, file in enumerate(files):
        (tmp_path / "files" / f"{index:03d}.csv").write_bytes(
            (file["body"] or "").encode()
        )
    layout = OutputLayout(f"{tmp_path}/out")
    assert (
        main(["run-files", f"{tmp_path}/files", layout.root, "--loose", *AS_OF_OPTION])
        == 0
    )

    records = [
        filing(n, **fields)
        for n, (*_, fields) in enumerate(parse_csv_records(files))
        if fields
    ]
    landing_dir = write_landing_tables(tmp_path / "as_raw", raw_filings=records)
    assert_matches_reference_sql(
        stages.read_scorecard(spark, layout.reports), "quality_scorecard", landing_dir
    )


def test_acquire_with_custom_period(spark, tmp_path):
    dates = ["2020-12-31", "2021-01-01", "2021-06-30", "2021-07-01", "2021-03-03"]
    landing_dir = write_landing_tables(
        tmp_path / "in",
        search_pages=[
            make_search_page(1, [make_search_hit(d, file_date=d) for d in dates])
        ],
    )
    layout = OutputLayout(f"{tmp_path}/out")
    options = ["--period", "2021-01-01", "2021-06-30", "--with-fund-fields"]
    paths = [f"{landing_dir}/search_pages.parquet", layout.raw, layout.quarantine]
    assert main(["acquire", *paths, *options]) == 0
    assert collect_sorted_rows(read_raw(spark, layout.raw), "ingest_seq") == [
        (1,),
        (2,),
        (4,),
    ]


def test_clean_with_custom_date_format(spark, tmp_path):
    rows = [
        filing(n, filing_date=date)
        for n, date in enumerate(["03/04/2024", "2024-03-04", "x"])
    ]
    raw_path = (
        f"{write_landing_tables(tmp_path / 'in', raw_filings=rows)}/raw_filings.parquet"
    )
    clean_path = f"{tmp_path}/c"
    assert main(["clean", raw_path, clean_path, "--date-format", "MM/dd/yyyy"]) == 0
    assert collect_sorted_rows(
        read_cleaned(spark, clean_path), "ingest_seq", "filing_month"
    ) == [(0, "2024-03")]


@pytest.mark.parametrize("rows", [0, 4])
def test_clean_logs_row_counts(spark, tmp_path, caplog, rows):
    dates = ["x", "2099-01-01", "2024-01-01", "2024-01-02"][:rows]
    filings = [
        filing(n, issuer_name="Zov", filing_date=date) for n, date in enumerate(dates)
    ]
    raw_path = f"{write_landing_tables(tmp_path / 'in', raw_filings=filings)}/raw_filings.parquet"
    assert main(["clean", raw_path, f"{tmp_path}/clean", *AS_OF_OPTION]) == 0
    metric_names = (
        "rows_in",
        "invalid_dates",
        "future_dates",
        "rows_out",
        "duplicates",
        "outliers",
    )
    assert (
        str(dict(zip(metric_names, (4, 1, 1, 2, 1, 0) if rows else [0] * 6)))
        in caplog.text
    )


@pytest.mark.parametrize(
    ("field", "lost"), [("filing_date", 1), ("total_offering_amount", 0)]
)
def test_clean_logs_row_counts_with_all_null_column(
    spark, tmp_path, caplog, field, lost
):
    raw_path = f"{write_landing_tables(tmp_path / 'in', raw_filings=[filing(1, **{field: None})])}/raw_filings.parquet"
    assert main(["clean", raw_path, f"{tmp_path}/clean", *AS_OF_OPTION]) == 0
    counts = {
        "rows_in": 1,
        "invalid_dates": lost,
        "future_dates": 0,
        "rows_out": 1 - lost,
    }
    assert str(counts | {"duplicates": 0, "outliers": 0}) in caplog.text


def test_mllib_works_in_same_session_after_clean(spark, published):
    features_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        spark.range(2)
    )
    model = LogisticRegression(labelCol="id", maxIter=1).fit(features_df)
    assert len(model.transform(features_df).collect()) == 2


def test_clean_with_custom_null_tokens(spark, tmp_path):
    row = filing(1, issuer_name="NA", fund_type="?", amount_sold="999")
    raw_path = f"{write_landing_tables(tmp_path / 'in', raw_filings=[row])}/raw_filings.parquet"
    assert (
        main(["clean", raw_path, f"{tmp_path}/clean", "--null-tokens", "?", "999"]) == 0
    )
    cleaned_df = read_cleaned(spark, f"{tmp_path}/clean")
    assert collect_sorted_rows(
        cleaned_df, "issuer_name_clean", "fund_type", "amount_sold"
    ) == [("NA", None, None)]


def test_generated_filings_can_be_cleaned(spark, tmp_path):
    layout = OutputLayout(str(tmp_path))
    assert main(["generate", layout.raw, "--rows", "500", "--format", "csv"]) == 0
    assert main(["clean", layout.raw, layout.clean, "--input-format", "csv"]) == 0
    cleaned_df = read_cleaned(spark, layout.clean)
    assert collect_sorted_rows(
        cleaned_df.selectExpr("count(*) AS n", "count(total_offering_amount) AS m")
    ) == [(500, 475)]


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "value_counts" in capsys.readouterr().out
    assert main(["query", "value_counts", awkward_dir, "--save", str(tmp_path)]) == 0
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path)), "value_counts", awkward_dir
    )
    assert main(["query", "value_counts", awkward_dir, *AS_OF_OPTION]) == 1
    assert main(["query", "no_such_query", awkward_dir]) == 1
