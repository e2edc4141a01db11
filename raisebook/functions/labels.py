"""Business classifications: asset classes, size and investor buckets, exemptions and industries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    get,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    try_element_at,
    when,
)

from raisebook.functions.dates import calendar_columns

ORIGINAL, AMENDMENT = "D", "D/A"
NOTICE_FORMS = (ORIGINAL, AMENDMENT)

OTHER = "Other"
UNCLASSIFIED = "Unclassified"

# Fund types grouped by asset class.
ASSET_CLASSES = {
    "Private Equity & VC": (
        "Venture Capital",
        "Private Equity",
        "Private Equity Buyout",
        "Private Equity Growth",
        "Fund of Funds",
    ),
    "Hedge Funds": ("Hedge Fund",),
    "Real Assets": ("Real Estate Fund", "Infrastructure", "Natural Resources"),
    "Private Debt": ("Private Debt",),
}

# Inclusive lower bound on the offering amount, in dollars, for each size bucket.
FUND_SIZE_BUCKETS = {
    "Micro (<$1M)": 0.0,
    "Small ($1M-$10M)": 1e6,
    "Lower Mid ($10M-$50M)": 1e7,
    "Mid ($50M-$250M)": 5e7,
    "Large ($250M-$1B)": 2.5e8,
    "Mega (>$1B)": 1e9,
}

# Inclusive lower bound on the investor count per bucket. Counts above MAX_INVESTORS get no bucket.
INVESTOR_BUCKETS = {
    "Small (1-10)": 1,
    "Mid (11-50)": 11,
    "Large (51-200)": 51,
    "Institutional (201-500)": 201,
    "Mass (500+)": 501,
}
MAX_INVESTORS = 99_999

# Maps Form D exemption item codes to display labels.
EXEMPTION_LABELS = {
    "06B": "506(b)",
    "06": "506(b)",
    "06C": "506(c)",
    "3C": "3C Fund",
    "3C.1": "3C(1)",
    "3C.7": "3C(7)",
    "04A5": "4(a)(5)",
    "04": "Reg A",
    "05": "Rule 504",
}

# Maps activity description keywords to industries, in priority order. Keywords match as
# substrings, so "biotechnology" is classified as Technology.
INDUSTRY_KEYWORDS = {
    "Pooled Investment Fund": "Private Fund",
    "Other Investment Fund": "Private Fund",
    "Real Estate": "Real Estate",
    "Technology": "Technology",
    "Health Care": "Healthcare",
    "Finance": "Financial Services",
    "Energy": "Energy & Natural Resources",
    "Retail": "Consumer & Retail",
    "Manufacturing": "Industrials",
    "Construction": "Real Estate",
    "Agriculture": "Agriculture",
    "Media": "Media & Entertainment",
    "Transportation": "Infrastructure & Transport",
    "Insurance": "Financial Services",
    "Banking": "Financial Services",
    "Computers": "Technology",
    "Commercial": "Financial Services",
}


def build_case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from ordered (condition, value) pairs; callers may chain `otherwise`."""
    first, *rest = cases
    case_expr = when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr


def bucketize(value: Column, lower_bounds: Mapping[str, float]) -> Column:
    """Return the label of the bucket containing `value`, or null if it is below every bound."""
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return build_case_when(
        (value >= lower_bounds[label], label) for label in labels_desc
    )


def fund_size_bucket(offering: Column) -> Column:
    return bucketize(offering, FUND_SIZE_BUCKETS).otherwise("Unknown")


def investor_bucket(investors: Column) -> Column:
    return when(investors <= MAX_INVESTORS, bucketize(investors, INVESTOR_BUCKETS))


def asset_class(fund_type: Column) -> Column:
    """Map a fund type to its asset class by exact match, defaulting to `Other`."""
    cases = ((fund_type.isin(*types), name) for name, types in ASSET_CLASSES.items())
    return build_case_when(cases).otherwise(OTHER)


def filing_labels() -> dict[str, Column]:
    """Return label columns derived from the parsed date, offering, investor count and fund type."""
    return calendar_columns(col("filing_date")) | {
        "fund_size_bucket": fund_size_bucket(col("total_offering_amount")),
        "investor_bucket": investor_bucket(col("num_investors")),
        "asset_class_group": asset_class(col("fund_type")),
    }


def exemption_label(codes: Column) -> Column:
    """Return the label of the first known code in `codes`, falling back to the first raw code."""
    label_map = map_from_arrays(
        lit(list(EXEMPTION_LABELS)), lit(list(EXEMPTION_LABELS.values()))
    )
    known_codes = array_intersect(codes, map_keys(label_map))
    return coalesce(try_element_at(label_map, get(known_codes, 0)), get(codes, 0))


def industry(
    description: Column, keywords: Mapping[str, str] = INDUSTRY_KEYWORDS
) -> Column:
    """Return the industry of the highest-priority keyword in `description`, ignoring case."""
    lowered = lower(description)
    cases = [
        (lowered.contains(keyword.lower()), label)
        for keyword, label in keywords.items()
    ]
    return build_case_when(
        [(lowered.isNull() | (lowered == ""), UNCLASSIFIED), *cases]
    ).otherwise(OTHER)
