"""Test reports and timelines on a few synthetic filings against hand-calculated results."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, lit, when

from raisebook.operators import market, reports, timelines
from raisebook.operators.cleaning import clean, standardise
from raisebook.operators.quality import flag_filings
from raisebook.operators.serving import (
    conform_to_serving_schema,
    field_completeness_check,
)
from raisebook.plans import acquisition, cleaning, issuers, quality
from raisebook.workspace import staged
from tests.support import (
    AS_OF,
    NOON,
    collect_by_key,
    make_fetch_row,
    filing,
    write_landing_tables,
    make_search_page,
    collect_sorted_rows,
    table,
)

MN = 10**6
HEDGE = ("Hedge Funds", "Hedge Fund")
VENTURE = ("Private Equity & VC", "Venture Capital")

FIELDS = (
    *("cik", "issuer_name", "filing_date", "fund_type", "federal_exemption"),
    *("total_offering_amount", "amount_sold", "num_investors"),
)
# The first five filings are in the Clean tier, with offering amounts totalling $2,005 million.
MARKET_FILINGS = [
    ("1", "Ash I", "2023-01-10", "Hedge Fund", "506(b)", "100e6", "50e6", "5"),
    ("01", "Ash II", "2023-02-10", "Hedge Fund", "506(b)", "300e6", "300e6", "20"),
    ("2", "Birch", "2023-07-01", "Hedge Fund", "506(c)", "600e6", "150e6", "20"),
    ("3", "Cedar", "2024-01-05", "Venture Capital", "506(b)", "5e6", None, "-1"),
    ("1", "Ash III", "2024-02-10", "Hedge Fund", "Reg A", "1000e6", "123.5e6", "5"),
    ("3", "Cedar", "2024-01-06", "Venture Capital", "506(b)", "7e6", "7e6", "0"),
    (" ", "CEDAR", "2024-01-07", "N/A", "506(b)", None, None, "1"),
]
MARKET_ROWS = [
    filing(seq, **dict(zip(FIELDS, row)))
    for seq, row in enumerate(MARKET_FILINGS, start=1)
]

EXPECTED_CAPITAL_REPORTS = {
    "capital_by_asset_class": [
        (*HEDGE, 4, 2.0, 500, 99.75),
        (*VENTURE, 1, 0.01, 5, 0.25),
    ],
    "exemption_breakdown": [
        ("506(b)", 3, 0.41, 135, 60),
        ("506(c)", 1, 0.6, 600, 20),
        ("Reg A", 1, 1.0, 1000, 20),
    ],
    "fund_size_distribution": [
        ("Mega (>$1B)", 1, 1.0, 20, 49.88),
        ("Large ($250M-$1B)", 2, 0.9, 40, 44.89),
        ("Mid ($50M-$250M)", 1, 0.1, 20, 4.99),
        ("Small ($1M-$10M)", 1, 0.01, 20, 0.25),
    ],
    "investor_concentration": [
        ("Small (1-10)", 2, 1.1, 550, 54.86),
        ("Mid (11-50)", 2, 0.9, 450, 44.89),
        (None, 1, 0.01, 5, 0.25),
    ],
    "yoy_by_asset_class": [
        (2023, "Hedge Funds", 3, 1.0, 333.33),
        (2024, "Hedge Funds", 1, 1.0, 1000),
        (2024, "Private Equity & VC", 1, 0.01, 5),
    ],
    "vintage_cohorts": [
        (2023, "Hedge Fund", 3, 1.0, 0.5, 50),
        (2024, "Hedge Fund", 1, 1.0, 0.12, 12.35),
        (2024, "Venture Capital", 1, 0.01, None, None),
    ],
    "key_findings": [
        ("peak_quarter", "2023Q1", 2, 0.4, None, None),
        ("largest_asset_class", "Hedge Funds", 4, 2.0, None, None),
        ("dominant_exemption", "506(b)", None, None, 60, None),
        ("capital_concentration", "Mega (>$1B)", None, None, 20, 49.88),
    ],
}


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def standardise_rows(spark, rows):
    return staged(standardise(table(spark, "raw_filings", rows), AS_OF), "example")


@pytest.fixture(scope="module")
def serving(spark):
    return staged(
        conform_to_serving_schema(flag_filings(standardise_rows(spark, MARKET_ROWS))),
        "example",
    )


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    recent_filings = {
        "form": ["D", "D", "D", "10-K"],
        "accessionNumber": ["A-1", "A-2", "A-99", "A-5"],
        "filingDate": ["2023-01-10", "2023-02-11"],
    }
    profiles = [
        make_fetch_row(1, 1, NOON - dt.timedelta(days=1), sicDescription="Retail"),
        make_fetch_row(
            2,
            1,
            sic="07",
            sicDescription="BIOTECHNOLOGY",
            filings={"recent": recent_filings},
        ),
        make_fetch_row(3, 2, stateOfIncorporation="NY", sicDescription="Fishing"),
        make_fetch_row(4, 2) | {"body": '{"sic":"9"}],"x":[1'},
    ]
    pages = [
        make_search_page(1),
        make_search_page(1),
        make_search_page(2, http_status=503),
        make_search_page(3, body="{}"),
    ]
    landing_dir = tmp_path_factory.mktemp("example")
    return write_landing_tables(
        landing_dir,
        raw_filings=MARKET_ROWS,
        issuer_profiles=profiles,
        search_pages=pages,
    )


@pytest.mark.parametrize("name", EXPECTED_CAPITAL_REPORTS)
def test_capital_reports(serving, name):
    assert (
        collect_tuples(getattr(reports.CapitalReports.of(serving), name)())
        == EXPECTED_CAPITAL_REPORTS[name]
    )


def test_close_rates_and_top_fundraises(serving):
    assert collect_tuples(reports.close_rate_by_asset_class(serving)) == [
        (*HEDGE, 4, 46.84, 12.35, 100)
    ]
    top_fundraises_df = reports.top_fundraises(serving, top=2)
    assert collect_tuples(top_fundraises_df.drop("fund_type", "asset_class_group")) == [
        ("Ash III", "Reg A", dt.date(2024, 2, 10), 1000, 123.5, 12.4, 5),
        ("Birch", "506(c)", dt.date(2023, 7, 1), 600, 150, 25, 20),
    ]


def test_duplicate_completeness_and_extract_reports_include_all_tiers(serving):
    case_sensitive_df = reports.duplicate_filing_groups(serving)
    assert collect_tuples(case_sensitive_df) == [("Cedar", "2024Q1", "506(b)", 2, 12)]
    case_insensitive_df = reports.duplicate_filing_groups(serving, ignore_case=True)
    assert collect_tuples(case_insensitive_df) == [("CEDAR", "2024Q1", "506(b)", 3, 12)]
    assert collect_tuples(field_completeness_check(serving)) == [
        ("num_investors", 7, 1, 71.43),
        ("pct_capital_raised", 7, 2, 71.43),
        ("total_offering_amount", 7, 1, 85.71),
        ("federal_exemption", 7, 0, 100),
    ]
    names = [row.issuer_name for row in reports.bi_master_extract(serving).collect()]
    assert names == ["Ash III", "CEDAR", "Cedar", "Cedar", "Birch", "Ash II", "Ash I"]


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("fund_size_bucket", "By hand"),
        ("filing_quarter", None),
        ("filing_date", None),
        ("amount_sold", "123456789012345678.91"),
    ],
)
def test_bi_extract_preserves_edge_case_values(serving, column, value):
    edge_case_value = lit(value).cast(dict(serving.dtypes)[column])
    published_df = serving.withColumn(
        column,
        when(col("issuer_name") == "Birch", edge_case_value).otherwise(col(column)),
    )
    expected_df = published_df.select(*reports.EXTRACT_COLUMNS)
    extract_df = reports.bi_master_extract(published_df)
    assert extract_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(extract_df) == collect_sorted_rows(expected_df)


def test_clean_returns_same_rows_without_name_key(spark):
    names = ["Ash LP", "ASH, Inc.", "Birch", None, "N/A", " ", "Fund LLC"]
    rows = [filing(seq, issuer_name=name) for seq, name in enumerate(names)]
    raw_df = table(spark, "raw_filings", [*rows, filing(9, ingest_seq=None)])
    expected_df = clean(raw_df, AS_OF).drop("issuer_name_clean")
    result_df = clean(raw_df, AS_OF, keep_name_key=False)
    assert result_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_dashboard_cube_counts_distinct_issuers(serving):
    cells = {row[:4]: row[4:] for row in collect_tuples(market.dashboard_cube(serving))}
    assert cells[None, None, None, None] == (5, 3, 2005 * MN, 623.5 * MN)
    assert cells[None, None, "506(b)", None] == (3, 2, 405 * MN, 350 * MN)
    assert cells["2024Q1", VENTURE[0], None, None] == (1, 1, 5 * MN, 0)


def test_quarterly_growth_fills_missing_quarters(serving):
    growth_df = market.quarterly_growth(serving).filter(
        "asset_class_group = 'Hedge Funds'"
    )
    assert collect_sorted_rows(growth_df.drop("asset_class_group")) == [
        ("2023Q1", 400 * MN, 400 * MN, None, None),
        ("2023Q2", 0, 400 * MN, -100, None),
        ("2023Q3", 600 * MN, 1000 * MN, None, None),
        ("2023Q4", 0, 1000 * MN, -100, None),
        ("2024Q1", 1000 * MN, 1600 * MN, None, 150),
    ]


def test_capital_pareto_curve(serving):
    curve_df = market.capital_pareto_curve(serving).filter("scope = 'Hedge Funds'")
    points = collect_by_key(
        curve_df, "top_pct", "fund_count", "smallest_offering", "capital_share", "gini"
    )
    assert [points[pct] for pct in (25, 26, 100)] == [
        (1, 1000 * MN, 0.5, 0.375),
        (2, 600 * MN, 0.8, 0.375),
        (4, 100 * MN, 1.0, 0.375),
    ]


def test_issuer_rankings_and_vintage_quartiles(serving):
    rankings_df = market.rank_top_issuers(serving).filter("filing_year = 2023")
    assert collect_sorted_rows(
        rankings_df.drop("filing_year", "asset_class_group")
    ) == [
        (1, "0000000002", "Birch", 1, 600 * MN, 0.6),
        (2, "0000000001", "Ash II", 2, 400 * MN, 0.4),
    ]
    assert collect_sorted_rows(market.vintage_quartiles(serving).drop("fund_type")) == [
        (1, 2023, 3, 1, 2, 0.5),
        (2, 2023, 3, 0, 1, 0.5),
        (3, 2023, 3, 2, 3, 0.5),
        (5, 2024, 1, 0, 1, 0.1235),
    ]


def test_trailing_activity_uses_365_day_lookback(serving):
    activity_df = timelines.trailing_activity(serving)
    assert collect_by_key(
        activity_df,
        "ingest_seq",
        "prior_filings",
        "prior_capital",
        "days_since_previous",
    ) == {
        **dict.fromkeys((1, 3, 4), (0, 0, None)),
        2: (1, 100 * MN, 31),
        5: (1, 300 * MN, 365),
        6: (1, 5 * MN, 1),
    }


def test_amendment_links_net_new_capital_and_time_to_close(spark):
    fields = ("cik", "form_type", "filing_date", "amount_sold")
    records = [
        ("1", "D/A", "2024-04-10", "100"),
        ("1", "D", "2024-01-01", "40"),
        ("1", "D/A", "2024-01-31", "30"),
        ("2", "D/A", "2024-05-01", "7"),
        ("2", "D", "2024-06-01", "100"),
        ("3", "D", "2024-06-01", "100"),
        ("4", "D", "2024-06-01", None),
    ]
    rows = [
        filing(seq, total_offering_amount="100", **dict(zip(fields, record)))
        for seq, record in enumerate(records, start=1)
    ]
    filings_df = standardise_rows(spark, rows)
    links_df = timelines.link_amendments(filings_df).drop("issuer_id")
    assert collect_sorted_rows(links_df) == [(1, 2, 100), (3, 2, 30), (4, None, None)]
    assert collect_sorted_rows(
        timelines.net_new_capital(filings_df).drop("asset_class_group")
    ) == [
        ("2024Q1", 2, 70, 30),
        ("2024Q2", 4, 307, 277),
    ]
    assert timelines.time_to_close(filings_df).first().asDict() == {
        "vintage_year": 2024,
        "asset_class_group": "Hedge Funds",
        "offerings": 4,
        "closed_at_once": 2,
        "closed_later": 1,
        "closed_pct": 75,
        "median_days_to_close": 0,
        "median_days_if_closed_later": 100,
    }


def test_retention_includes_years_with_no_returning_issuers(spark):
    issuer_years = [
        ("1", 2021),
        ("2", 2021),
        ("2", 2021),
        ("3", 2021),
        ("1", 2023),
        ("4", 2023),
    ]
    rows = [
        filing(n, cik=cik, filing_date=f"{year}-01-01")
        for n, (cik, year) in enumerate(issuer_years)
    ]
    assert collect_sorted_rows(
        timelines.issuer_retention(standardise_rows(spark, rows), 2024)
    ) == [
        *(
            (2021, 2021, 3, 100),
            (2021, 2022, 0, 0),
            (2021, 2023, 1, 33.33),
            (2021, 2024, 0, 0),
        ),
        *((2023, 2023, 1, 100), (2023, 2024, 0, 0)),
    ]


def test_duplicate_causes_excludes_capital_from_non_reportable_filings(spark, tmp_path):
    overrides = [
        {},
        {"accession_number": "A-0"},
        {"form_type": "D/A", "total_offering_amount": "2000000"},
        {"form_type": "D/A", "num_investors": "0"},
        {"cik": "2", "total_offering_amount": "9e12"},
    ]
    rows = [
        filing(n, **{"issuer_name": "Zov", "cik": "1", **row})
        for n, row in enumerate(overrides)
    ]
    assert collect_sorted_rows(
        cleaning.duplicate_causes(
            spark, write_landing_tables(tmp_path, raw_filings=rows)
        )
    ) == [
        ("2024Q1", "amendment", 2, 2 * MN),
        ("2024Q1", "other_issuer", 1, 0),
        ("2024Q1", "repeated_delivery", 1, 1 * MN),
    ]


def test_profile_enrichment_industry_totals_and_reconciliation(spark, landing):
    enriched_df = issuers.enrich_issuer_profile(spark, landing).filter(
        "ingest_seq IN (2, 3, 4, 7)"
    )
    assert collect_sorted_rows(enriched_df) == [
        (2, "0000000001", True, "DE", "07", "BIOTECHNOLOGY"),
        (3, "0000000002", True, "DE", None, "Fishing"),
        (4, "0000000003", False, "DE", None, None),
        (7, None, False, "DE", None, None),
    ]
    # When read from the landed feed, the largest offering is an outlier, so it is not in the Clean tier.
    assert collect_sorted_rows(issuers.capital_by_industry(spark, landing)) == [
        (2023, "Other", 1, 1, 0.6, 60),
        (2023, "Technology", 2, 1, 0.4, 40),
        (2024, "Unclassified", 1, 1, 0.01, 100),
    ]
    reconciled_df = issuers.reconcile_profile_filings(spark, landing)
    assert collect_sorted_rows(reconciled_df.drop("cik", "listed_form")) == [
        ("A-1", "2023-01-10", 1, "matched"),
        ("A-2", "2023-02-11", 1, "differs"),
        ("A-99", None, 0, "missing"),
    ]


def test_feed_profiling_reports(spark, landing):
    assert collect_sorted_rows(quality.value_counts(spark, landing)) == [
        *(("filing_year", "2023", 3), ("filing_year", "2024", 4)),
        *(("fund_type", "Hedge Fund", 4), ("fund_type", "Venture Capital", 2)),
    ]
    field_stats = {
        row[0]: row[1:]
        for row in collect_tuples(quality.raw_field_profile(spark, landing))
    }
    assert field_stats["cik"] == (0, 0, 1, 6, 4, 2, "1", 2)
    assert field_stats["fund_type"] == (0, 1, 0, 6, 2, 15, "Hedge Fund", 4)
    assert field_stats["period_of_report"] == (7, 0, 0, 0, 0, None, None, None)
    assert collect_sorted_rows(acquisition.fetch_outcomes(spark, landing)) == [
        ("issuer_profiles", "accepted", 3, 75),
        ("issuer_profiles", "unreadable_body", 1, 25),
        ("search_pages", "accepted", 1, 33.33),
        ("search_pages", "failed_request", 1, 33.33),
        ("search_pages", "no_hit_list", 1, 33.33),
    ]
