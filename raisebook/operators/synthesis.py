"""Synthetic data for trial runs and load tests. None of the generated values are real."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    log10,
    make_date,
    rint,
    rtrim,
    when,
)

from raisebook.functions.dates import calendar_columns
from raisebook.functions.draws import RandomColumnGenerator
from raisebook.functions.labels import AMENDMENT, ORIGINAL, asset_class, build_case_when
from raisebook.scaling.ordering import with_row_index
from raisebook.scaling.rows import split_generated_code
from raisebook.scaling.selection import RankQuery, values_at_ranks


class FundProfile(NamedTuple):
    """A fund type's sampling weight, log-normal size parameters and typical investor count."""

    weight: float
    mu: float
    sigma: float
    investors: int


# Distribution parameters for synthetic filings, by fund type.
FUND_PROFILES = {
    "Venture Capital": FundProfile(0.26, 15.0, 2.0, 8),
    "Private Equity Buyout": FundProfile(0.18, 19.5, 2.2, 15),
    "Private Equity Growth": FundProfile(0.10, 17.5, 2.0, 12),
    "Private Debt": FundProfile(0.10, 18.0, 2.1, 20),
    "Real Estate Fund": FundProfile(0.14, 16.5, 2.0, 25),
    "Hedge Fund": FundProfile(0.10, 17.0, 2.2, 40),
    "Infrastructure": FundProfile(0.05, 19.0, 2.0, 18),
    "Fund of Funds": FundProfile(0.04, 17.5, 1.8, 30),
    "Natural Resources": FundProfile(0.03, 16.0, 2.0, 10),
}

# Sampling weights for exemption, form type, state, year and month (January first).
EXEMPTION_SHARES = {
    "506(b)": 0.62,
    "506(c)": 0.22,
    "4(a)(5)": 0.07,
    "Rule 504": 0.05,
    "Regulation A": 0.04,
}
FORM_SHARES = {ORIGINAL: 0.85, AMENDMENT: 0.15}
STATE_SHARES = {
    "CA": 0.22,
    "NY": 0.18,
    "TX": 0.09,
    "FL": 0.07,
    "MA": 0.07,
    "IL": 0.05,
    "WA": 0.04,
    "GA": 0.03,
    "CO": 0.03,
    "CT": 0.03,
    "NJ": 0.02,
    "NC": 0.02,
    "VA": 0.02,
    "PA": 0.02,
    "OH": 0.01,
    "MN": 0.01,
    "AZ": 0.01,
    "MD": 0.01,
    "TN": 0.01,
    "OR": 0.01,
    "OTHER": 0.05,
}
YEAR_SHARES = {2022: 0.28, 2023: 0.38, 2024: 0.34}
MONTH_SHARES = (0.07, 0.06, 0.07, 0.07, 0.07, 0.08, 0.08, 0.08, 0.09, 0.10, 0.11, 0.12)

# Synthetic issuer names combine a two-part brand, a business term and a series. Three of the terms
# are stop words, so different names can share a matching key, as they do in real data.
BRAND_PREFIXES = ("Alder", "Brack", "Corve", "Dray", "Elm", "Fallow", "Garnet")
BRAND_SUFFIXES = ("combe", "garth", "holme", "mere", "thwaite", "wick")
BUSINESS_TERMS = (
    "Capital",
    "Fund",
    "Group",
    "Holdings",
    "Opportunities",
    "Securities",
    "Strategies",
    "Syndicate",
    "Trust",
    "Private Markets",
)
SERIES = ("", "A", "B", "C", "D", "E", "Alpha", "Beta", "Select", "Prime")

# Sampling weights for the fund types backfilled into ingested search hits.
BACKFILL_TYPE_SHARES = {
    "Venture Capital": 0.28,
    "Private Equity": 0.25,
    "Real Estate Fund": 0.18,
    "Hedge Fund": 0.12,
    "Private Debt": 0.08,
    "Infrastructure": 0.05,
    "Fund of Funds": 0.04,
}

# Fraction of rows injected with each type of defect.
DEFECT_RATES = {
    "lost_offering": Decimal("0.05"),
    "zeroed_investors": Decimal("0.02"),
    "lost_exemption": Decimal("0.02"),
    "borrowed_name": Decimal("0.03"),
}
DEFECT_MARKER_COLUMNS = (
    "lost_offering",
    "zeroed_investors",
    "lost_exemption",
    "donor_seq",
)


def backfill_fund_fields(df: DataFrame, id_column: str, seed: int = 42) -> DataFrame:
    """Add synthetic fund fields to search hits. Values depend only on `seed` and the row ID."""
    rng = RandomColumnGenerator(seed, id_column)
    offering = col("total_offering_amount")
    return (
        df.withColumn("fund_type", rng.weighted("type", BACKFILL_TYPE_SHARES))
        .withColumn(
            "total_offering_amount",
            _clamp_amount(rng.log_normal("size", 15.5, 2.2), 5e9),
        )
        .withColumns(
            {
                "amount_sold": _round_to_cents(
                    offering * (rng.uniform("sold") * 0.95 + 0.05)
                ),
                "num_investors": _to_positive_count(
                    rng.log_normal("investors", 2.8, 1.2)
                ),
                "is_pooled_investment_fund": rng.uniform("pooled") < 0.72,
            }
        )
    )


def generate_filings(ids: DataFrame, seed: int = 2024) -> DataFrame:
    """Generate one defect-free synthetic filing for each `ingest_seq` in `ids`."""
    rng = RandomColumnGenerator(seed, "ingest_seq")
    fund_type = col("fund_type")
    offering = col("total_offering_amount")

    def get_profile_value(parameter: str) -> Column:
        return build_case_when(
            (fund_type == name, getattr(profile, parameter))
            for name, profile in FUND_PROFILES.items()
        )

    brand = concat(
        rng.one_of("brand", BRAND_PREFIXES), rng.one_of("brand end", BRAND_SUFFIXES)
    )
    issuer_name = concat_ws(
        " ", brand, rng.one_of("trade", BUSINESS_TERMS), rng.one_of("series", SERIES)
    )
    filing_date = make_date(
        rng.weighted("year", YEAR_SHARES),
        rng.weighted("month", dict(enumerate(MONTH_SHARES, start=1))),
        rng.integer("day", 1, 28).cast("int"),
    )
    accession = format_string(
        "%d-%d-%08d",
        rng.integer("filer", 1_000_000, 9_999_999),
        rng.integer("filer year", 22, 24),
        "ingest_seq",
    )
    size_factor = log10(greatest(offering, lit(1e6))) / 6
    num_investors = (
        get_profile_value("investors")
        * size_factor
        * rng.log_normal("investors", 0.0, 0.5)
    )
    fund_size = rng.log_normal(
        "size", get_profile_value("mu"), get_profile_value("sigma")
    )
    close_rate = rng.beta("raised", 2.5, 1.5)
    return (
        ids.select(
            "ingest_seq",
            accession.alias("accession_number"),
            rng.integer("issuer", 1_000_000, 9_999_999).cast("string").alias("cik"),
            rtrim(issuer_name).alias("issuer_name"),
            filing_date.alias("filing_date"),
        )
        .transform(split_generated_code)
        .withColumns(calendar_columns(col("filing_date")))
        .withColumn(
            "fund_type",
            rng.weighted("type", {n: p.weight for n, p in FUND_PROFILES.items()}),
        )
        .withColumns(
            {
                "asset_class_group": asset_class(fund_type),
                "federal_exemption": rng.weighted("exemption", EXEMPTION_SHARES),
                "state_of_incorporation": rng.weighted("state", STATE_SHARES),
                "total_offering_amount": _clamp_amount(fund_size, 1e10),
            }
        )
        .transform(split_generated_code)
        .withColumns(
            {
                "amount_sold": _round_to_cents(offering * close_rate),
                "pct_capital_raised": rint(close_rate * 10000) / 10000,
                "num_investors": _to_positive_count(num_investors),
                "form_type": rng.weighted("form", FORM_SHARES),
            }
        )
    )


def inject_defects(filings: DataFrame, seed: int = 2024) -> DataFrame:
    """Inject defects into independent samples of filings, recorded in `DEFECT_MARKER_COLUMNS`.

    Each sample takes the rows with the lowest random sort keys, so its size is exactly the defect
    rate times the row count, rounded down, regardless of partitioning. The `borrowed_name` defect
    copies the issuer name from a random donor row, identified by `donor_seq`.
    """
    rng = RandomColumnGenerator(seed, "ingest_seq")
    cutoffs = values_at_ranks(
        filings,
        {
            defect: RankQuery(
                rng.ticket(defect), lambda n, rate=rate: floor(n * lit(rate))
            )
            for defect, rate in DEFECT_RATES.items()
        },
    )
    defect_flags = dict.fromkeys(DEFECT_RATES, lit(False)) | {
        defect: rng.ticket(defect) < cutoff.value for defect, cutoff in cutoffs.items()
    }
    row_count = max((cutoff.count for cutoff in cutoffs.values()), default=1)

    zero = lit(0).cast(filings.schema["num_investors"].dataType)
    corrupted = filings.withColumns(defect_flags).withColumns(
        {
            "total_offering_amount": expr(
                "IF(lost_offering, NULL, total_offering_amount)"
            ),
            "num_investors": when(col("zeroed_investors"), zero).otherwise(
                col("num_investors")
            ),
            "federal_exemption": expr("IF(lost_exemption, NULL, federal_exemption)"),
        }
    )

    donors = with_row_index(
        filings.selectExpr("ingest_seq AS donor_seq", "issuer_name"),
        ["donor_seq"],
        "donor_place",
    )
    renamed = (
        corrupted.filter("borrowed_name")
        .drop("issuer_name")
        .withColumn("donor_place", rng.integer("donor", 0, row_count - 1))
        .join(donors, "donor_place")
    )
    combined = corrupted.filter("NOT borrowed_name").unionByName(
        renamed, allowMissingColumns=True
    )
    return combined.select(*filings.columns, *DEFECT_MARKER_COLUMNS)


def _round_to_cents(dollars: Column) -> Column:
    return rint(dollars * 100) / 100


def _clamp_amount(amount: Column, max_amount: float, min_amount: float = 1e5) -> Column:
    return _round_to_cents(least(greatest(amount, lit(min_amount)), lit(max_amount)))


def _to_positive_count(value: Column) -> Column:
    return greatest(value.cast("int"), lit(1))
