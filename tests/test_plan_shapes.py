"""Test the physical plan properties that determine scalability on large datasets."""

import re
from types import SimpleNamespace

import pytest

from raisebook import workspace
from raisebook.errors import RaisebookError
from raisebook.jobs import release
from raisebook.operators import market
from raisebook.operators.reports import CapitalReports
from raisebook.operators.synthesis import generate_filings
from raisebook.plans import cleaning, inputs, issuers, quality, reporting
from raisebook.sources.serving_table import write_serving
from tests.support import AS_OF, filing, write_landing_tables, session_settings


@pytest.fixture
def explained(capsys):
    def get_physical_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_row_level_cleaning_prunes_columns_and_avoids_shuffle(
    spark, awkward_dir, explained
):
    plan = explained(cleaning.standardise_dates(spark, awkward_dir))
    assert "ReadSchema: struct<ingest_seq:bigint,filing_date:string>" in plan
    assert (
        steps(
            explained(inputs.load_standardised(spark, awkward_dir, AS_OF)), "Exchange"
        )
        == 0
    )


@pytest.mark.parametrize(
    "report",
    [
        reporting.fundraising_by_quarter,
        reporting.fund_size_distribution,
        reporting.investor_concentration,
        reporting.yoy_by_asset_class,
        reporting.duplicate_filing_groups,
        reporting.field_completeness_check,
    ],
)
def test_numeric_reports_use_one_scan_and_no_join(
    spark, awkward_dir, explained, report
):
    plan = explained(report(spark, awkward_dir))
    assert steps(plan, "Scan") == 1
    assert not re.search("Join|SortAggregate|Python|biz_location", plan)
    assert "Window" not in plan or "_bucket" in plan


@pytest.mark.parametrize(
    "report",
    [
        reporting.capital_by_asset_class,
        reporting.exemption_breakdown,
        reporting.close_rate_by_asset_class,
        reporting.top_fundraises,
        reporting.vintage_cohorts,
        reporting.bi_master_extract,
    ],
)
def test_free_text_reports_avoid_sort_aggregates_and_windows(
    spark, awkward_dir, explained, report
):
    plan = explained(report(spark, awkward_dir))
    assert not re.search("Window|SortAggregate|Python|biz_location", plan)


@pytest.mark.parametrize(
    ("report", "scans"),
    [(reporting.exemption_breakdown, 1), (reporting.capital_by_asset_class, 2)],
)
def test_percent_of_total_adds_no_extra_scan(
    spark, awkward_dir, explained, report, scans
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert steps(explained(report(spark, awkward_dir)), "Scan") == scans


@pytest.mark.usefixtures("as_if_large")
def test_cleaning_shuffles_full_rows_once_by_unique_key(spark, awkward_dir, explained):
    plan = explained(inputs.serving(spark, awkward_dir, AS_OF))
    full_row_shuffles = re.findall(
        r"Exchange\nInput .*amount_sold.*\nArguments: (\w+\(\w+)", plan
    )
    assert full_row_shuffles == ["hashpartitioning(ingest_seq"]
    assert not re.search("Window|Broadcast|Cartesian|Python", plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("table", [inputs.cleaned, inputs.flagged, inputs.serving])
def test_cleaning_derives_name_key_once(spark, awkward_dir, explained, table):
    df = table(spark, awkward_dir, AS_OF)
    df.collect()
    executed_plan = explained(df, "simple").partition("== Initial Plan ==")[0]
    assert executed_plan.count("upper(") == 1


def test_extract_sort_excludes_derived_label_columns(spark, awkward_dir, explained):
    plan = explained(reporting.bi_master_extract(spark, awkward_dir))
    (shuffled_columns,) = re.findall(
        r"Exchange\nInput (.*)\nArguments: rangepartitioning", plan
    )
    assert not re.search("_year|_quarter|_month|_bucket|asset_class", shuffled_columns)


def test_release_prunes_unused_columns(spark, explained, monkeypatch, tmp_path):
    plans = []

    def capture_staged_plan(df, *args, **kwargs):
        plans.append(explained(df))
        return workspace.staged(df, *args, **kwargs)

    monkeypatch.setattr(release, "staged", capture_staged_plan)
    raw_path = f"{write_landing_tables(tmp_path / 'in', raw_filings=[filing(1), filing(2)])}/raw_filings.parquet"
    release.release(spark, raw_path, str(tmp_path / "out"), AS_OF)
    (plan,) = plans
    assert not re.search("accession_number|biz_location|landed_at|is_pooled", plan)
    assert len(re.findall(r"Exchange\nInput .*issuer_name_clean", plan)) == 1
    assert (
        "FIELD MISSING" not in (tmp_path / "out/quality_completeness.csv").read_text()
    )


def test_reports_prune_serving_table_partitions_and_columns(
    spark, awkward_dir, explained, tmp_path
):
    serving_df = write_serving(
        inputs.load_serving_values(spark, awkward_dir, AS_OF), str(tmp_path)
    )
    plan = explained(CapitalReports.of(serving_df).yoy_by_asset_class())
    assert re.search(r"PartitionFilters: .*filing_year#\d+ >= 2022", plan)
    assert "EqualTo(quality_tier,Clean)" in plan
    assert "issuer_name" not in plan


@pytest.mark.parametrize(
    "plan", [reporting.issuer_league_table, quality.audit_review_sample]
)
def test_rank_limits_apply_before_shuffle(spark, awkward_dir, explained, plan):
    assert re.search(
        r"row_number\(\), \d+, Partial", explained(plan(spark, awkward_dir))
    )


@pytest.mark.parametrize(("issuer_count", "tasks"), [(50, 2), (500, 17)])
def test_cube_partition_count_scales_with_issuer_count(
    spark, explained, monkeypatch, issuer_count, tasks
):
    monkeypatch.setattr(market, "CUBE_PAIRS_PER_TASK", 1000, raising=False)
    serving_df = spark.range(2 * issuer_count).selectExpr(
        "CAST(id DIV 2 AS STRING) AS cik",
        *[f"CAST(id % 2 AS STRING) AS {name}" for name in market.CUBE_DIMENSIONS],
        "3 AS total_offering_amount",
        "1 AS amount_sold",
        "'Clean' AS quality_tier",
    )
    cube_df = market.dashboard_cube(serving_df)
    assert re.search(
        rf"\(issuer#\w+, {tasks}\), REPARTITION_BY_NUM", explained(cube_df)
    )
    assert [row.issuer_count for row in cube_df.collect()] == [issuer_count] * 31


def test_json_documents_are_parsed_once(spark, awkward_dir, explained):
    plan = explained(issuers.classify_industry(spark, awkward_dir))
    assert sum("from_json" in node for node in plan.split("\n\n")) == 1


def test_codegen_methods_stay_below_jit_size_limit(spark, awkward_dir, explained):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            inputs.serving(spark, awkward_dir, AS_OF),
            generate_filings(inputs.raw(spark, awkward_dir)),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explained(df, "codegen")
            )
            assert max(map(int, method_sizes)) < 8000


def test_intermediate_tables_are_written_to_shared_folder(spark):
    (file,) = workspace.staged(spark.range(0, 3, 1, 1), "trial").inputFiles()
    assert f"{workspace.get_shared_folder(spark).removeprefix('file:')}/trial-" in file


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RaisebookError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
