"""Standard reports built from the serving table.

Capital "raised" is the amount that issuers offered; capital "closed" is the amount they actually
sold. Metrics use decimal arithmetic and are rounded half up only in the final step.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collate,
    count,
    desc,
    lit,
    struct,
    when,
)

from raisebook.functions.labels import filing_labels
from raisebook.functions.numbers import to_billions, to_millions, percent
from raisebook.operators.quality import filter_clean_tier
from raisebook.scaling.rows import split_generated_code
from raisebook.workspace import checkpoint_rows

# Default first and last year of the year-on-year report.
COMPARED_YEARS = (2022, 2024)

EXTRACT_COLUMNS = (
    "issuer_name",
    "filing_date",
    "filing_year",
    "filing_quarter",
    "filing_month",
    "fund_type",
    "asset_class_group",
    "federal_exemption",
    "state_of_incorporation",
    "total_offering_amount",
    "amount_sold",
    "pct_capital_raised",
    "num_investors",
    "investor_bucket",
    "fund_size_bucket",
    "quality_tier",
    "is_duplicate",
    "is_outlier_offering",
)

_DIMENSIONS = (
    "filing_year",
    "filing_quarter",
    "asset_class_group",
    "fund_type",
    "federal_exemption",
    "fund_size_bucket",
    "investor_bucket",
)
_MEASURES = ("filings", "priced", "sought", "closed")

# The widest decimal that fits in 8 bytes in a shuffled row; wider decimals take 24 bytes.
_COMPACT_MONEY_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class CapitalReports:
    """Reports on additive measures of Clean filings, which can share a single table scan."""

    totals: DataFrame

    @classmethod
    def of(cls, serving: DataFrame) -> "CapitalReports":
        return cls(
            filter_clean_tier(serving).selectExpr(
                *_DIMENSIONS,
                "1 AS filings",
                "CAST(total_offering_amount IS NOT NULL AS INT) AS priced",
                "total_offering_amount AS sought",
                "amount_sold AS closed",
            )
        )

    def precomputed(self) -> "CapitalReports":
        """Eagerly aggregate and checkpoint the totals so that several reports can reuse them."""
        return CapitalReports(checkpoint_rows(self._by(*_DIMENSIONS)))

    def fundraising_by_quarter(self) -> DataFrame:
        return self._report(
            ["filing_quarter"],
            total_filings=col("filings"),
            capital_raised_bn=to_billions(col("sought")),
            avg_fund_size_mn=_average_size(),
            capital_closed_bn=to_billions(col("closed")),
            close_rate_pct=percent(col("closed"), col("sought")),
        ).orderBy("filing_quarter")

    def capital_by_asset_class(self) -> DataFrame:
        keys = ["asset_class_group", "fund_type"]
        return self._report(
            keys,
            fund_count=col("filings"),
            total_capital_bn=to_billions(col("sought")),
            avg_fund_size_mn=_average_size(),
            pct_of_total_capital=percent(
                col("sought"), self._grand_total(keys)["sought"]
            ),
        ).orderBy(desc("total_capital_bn"), "asset_class_group", "fund_type")

    def exemption_breakdown(self) -> DataFrame:
        keys = ["federal_exemption"]
        return self._report(
            keys,
            filing_count=col("filings"),
            capital_raised_bn=to_billions(col("sought")),
            avg_offering_mn=_average_size(),
            share_of_filings_pct=percent(
                col("filings"), self._grand_total(keys)["filings"]
            ),
        ).orderBy(desc("filing_count"), "federal_exemption")

    def fund_size_distribution(self) -> DataFrame:
        return self._report(
            ["fund_size_bucket"],
            fund_count=col("filings"),
            total_capital_bn=to_billions(col("sought")),
            pct_of_funds=_share_of_total("filings"),
            pct_of_capital=_share_of_total("sought"),
        ).orderBy(desc("total_capital_bn"), "fund_size_bucket")

    def investor_concentration(self) -> DataFrame:
        return self._report(
            ["investor_bucket"],
            fund_count=col("filings"),
            capital_raised_bn=to_billions(col("sought")),
            avg_fund_size_mn=_average_size(),
            pct_of_total_capital=_share_of_total("sought"),
        ).orderBy(desc("capital_raised_bn"), "investor_bucket")

    def yoy_by_asset_class(
        self, first_year: int = COMPARED_YEARS[0], last_year: int = COMPARED_YEARS[1]
    ) -> DataFrame:
        report = self._report(
            ["filing_year", "asset_class_group"],
            fund_count=col("filings"),
            capital_raised_bn=to_billions(col("sought")),
            avg_fund_size_mn=_average_size(),
        )
        return report.filter(col("filing_year").between(first_year, last_year)).orderBy(
            "filing_year", desc("capital_raised_bn"), "asset_class_group"
        )

    def vintage_cohorts(self) -> DataFrame:
        report = self._report(
            ["filing_year", "fund_type"],
            fund_count=col("filings"),
            total_target_bn=to_billions(col("sought")),
            total_closed_bn=to_billions(col("closed")),
            overall_close_rate_pct=percent(col("closed"), col("sought")),
        )
        return report.withColumnRenamed("filing_year", "vintage_year").orderBy(
            "vintage_year", desc("total_closed_bn"), "fund_type"
        )

    def key_findings(self) -> DataFrame:
        """Return the top row of four reports as headlines; metrics that do not apply are null."""
        ranked_quarters = self.fundraising_by_quarter().orderBy(
            desc("total_filings"), "filing_quarter"
        )
        headlines = [
            _build_headline(
                "peak_quarter",
                ranked_quarters,
                label="filing_quarter",
                n="total_filings",
                capital_bn="capital_raised_bn",
            ),
            _build_headline(
                "largest_asset_class",
                self.capital_by_asset_class(),
                label="asset_class_group",
                n="fund_count",
                capital_bn="total_capital_bn",
            ),
            _build_headline(
                "dominant_exemption",
                self.exemption_breakdown(),
                label="federal_exemption",
                pct_of_count="share_of_filings_pct",
            ),
            _build_headline(
                "capital_concentration",
                self.fund_size_distribution(),
                label="fund_size_bucket",
                pct_of_count="pct_of_funds",
                pct_of_capital="pct_of_capital",
            ),
        ]
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), headlines
        )

    def _by(self, *keys: str) -> DataFrame:
        return self.totals.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in _MEASURES]
        )

    def _grand_total(self, keys: list[str]) -> Column:
        """Return the grand totals as a scalar subquery, for free-text keys of any cardinality.

        The totals are summed from the report's own aggregate so that Spark reuses its shuffle.
        """
        sums = [F.sum(name).alias(name) for name in ("filings", "priced", "sought")]
        return self._by(*keys).agg(struct(*sums)).scalar()

    def _report(self, keys: list[str], **metrics: Column) -> DataFrame:
        return self._by(*keys).select(
            *keys, *[value.alias(n) for n, value in metrics.items()]
        )


def _average_size() -> Column:
    return to_millions(col("sought"), per=col("priced"))


def _share_of_total(measure: str) -> Column:
    """Return each bucket's percentage of the total.

    The unpartitioned window is safe because there are few buckets, with one row each.
    """
    return percent(col(measure), F.sum(measure).over(Window.partitionBy()))


def _build_headline(
    finding: str, report: DataFrame, **source_columns: str
) -> DataFrame:
    columns = [col(source).alias(name) for name, source in source_columns.items()]
    return report.limit(1).select(lit(finding).alias("finding"), *columns)


def close_rate_by_asset_class(serving: DataFrame) -> DataFrame:
    """Return the unweighted mean, min and max close rate (sold / offered) of Clean filings."""
    close_rate = col("pct_capital_raised")
    return (
        filter_clean_tier(serving)
        .groupBy("asset_class_group", "fund_type")
        .agg(
            count(close_rate).alias("fund_count"),
            percent(F.sum(close_rate), count(close_rate)).alias("avg_close_rate_pct"),
            (F.min(close_rate) * 100).cast("double").alias("min_close_rate_pct"),
            (F.max(close_rate) * 100).cast("double").alias("max_close_rate_pct"),
        )
        .filter("fund_count > 0")
        .orderBy(desc("avg_close_rate_pct"), "asset_class_group", "fund_type")
    )


def duplicate_filing_groups(
    serving: DataFrame, top: int = 20, *, ignore_case: bool = False
) -> DataFrame:
    """Return the largest duplicate groups by issuer name (as filed), quarter and exemption.

    With `ignore_case`, spellings that differ only in case or accents are grouped under the one
    that sorts first.
    """
    keys = ("issuer_name", "filing_quarter", "federal_exemption")
    groups = serving.groupBy(*keys).agg(
        count("*").alias("filing_count"),
        F.sum("total_offering_amount").alias("offered"),
    )
    if ignore_case:
        groups = groups.groupBy(*[collate(key, "UNICODE_CI_AI") for key in keys]).agg(
            *[F.min(key).alias(key) for key in keys],
            *[F.sum(name).alias(name) for name in ("filing_count", "offered")],
        )
    return (
        groups.filter("filing_count > 1")
        .orderBy(desc("filing_count"), *[asc_nulls_last(key) for key in keys])
        .limit(top)
        .select(
            *keys, "filing_count", to_millions(col("offered")).alias("total_offered_mn")
        )
    )


def top_fundraises(serving: DataFrame, top: int = 25) -> DataFrame:
    """Return the largest Clean offerings, breaking ties by ingestion order."""
    largest = (
        filter_clean_tier(serving)
        .orderBy(desc("total_offering_amount"), "ingest_seq")
        .limit(top)
    )
    return largest.select(
        "issuer_name",
        "fund_type",
        "asset_class_group",
        "federal_exemption",
        "filing_date",
        to_millions(col("total_offering_amount")).alias("offering_mn"),
        to_millions(col("amount_sold")).alias("raised_mn"),
        F.round(col("pct_capital_raised") * 100, 1)
        .cast("double")
        .alias("close_rate_pct"),
        "num_investors",
    )


def bi_master_extract(serving: DataFrame) -> DataFrame:
    """Return the row-level dashboard extract, sorted by filing date descending.

    `ingest_seq` breaks ties, which lets the sort spread a skewed date across many tasks.

    To reduce shuffle size, amounts are cast to a narrower decimal and labels are recomputed after
    the sort. Rows that would not round-trip exactly keep their original values in a struct.
    """
    dtypes = dict(serving.dtypes)
    compact_amounts = {
        n: col(n).try_cast(_COMPACT_MONEY_TYPE)
        for n in ("total_offering_amount", "amount_sold")
    }
    derived = {
        name: value.cast(dtypes[name])
        for name, value in (filing_labels() | compact_amounts).items()
    }
    is_lossless = reduce(
        and_, (value.eqNullSafe(col(name)) for name, value in derived.items())
    )
    originals = col("_own")
    restored = {
        n: when(originals.isNull(), value).otherwise(originals[n])
        for n, value in derived.items()
    }
    return (
        split_generated_code(serving)
        .withColumns(compact_amounts | {"_own": when(~is_lossless, struct(*derived))})
        .orderBy(desc("filing_date"), "ingest_seq")
        .withColumns(restored)
        .select(*EXTRACT_COLUMNS)
    )
