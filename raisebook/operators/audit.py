"""Data quality summaries: completeness, rule violation rates, tiers, scorecard and hotspots."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from raisebook.functions.draws import RandomColumnGenerator
from raisebook.functions.labels import bucketize
from raisebook.functions.numbers import percent, rounded_ratio
from raisebook.functions.text import is_not_blank
from raisebook.operators.quality import CLEAN, RULE_NAMES, severity
from raisebook.workspace import checkpoint_rows

# The fields whose completeness is audited.
REQUIRED_FIELDS = (
    "issuer_name",
    "filing_date",
    "federal_exemption",
    "fund_type",
    "total_offering_amount",
    "amount_sold",
    "num_investors",
    "asset_class_group",
)
OPTIONAL_FIELDS = (
    "period_of_report",
    "cik",
    "form_type",
    "filing_year",
    "filing_quarter",
    "pct_capital_raised",
    "fund_size_bucket",
    "investor_bucket",
)

# Lower bounds: the completeness percentage for each required-field status, the score for each grade.
FIELD_STATUSES = {"CRITICAL": 0, "WARNING": 80, "OK": 95}
GRADES = {"D": 0, "C": 60, "B": 75, "A": 90}

# The weight of each component of the overall score, in percent.
COMPLETENESS_WEIGHT = 50
CLEAN_RATE_WEIGHT = 35
DUPLICATE_FREE_WEIGHT = 15

HOTSPOT_DIMENSIONS = (
    "filing_quarter",
    "asset_class_group",
    "federal_exemption",
    "form_type",
    "state_of_incorporation",
)


@dataclass(frozen=True)
class QualityAudit:
    """The four audit outputs, all derived from one aggregate with a row per quality tier."""

    counts: DataFrame
    rules: Sequence[str]

    @classmethod
    def of(
        cls, flagged: DataFrame, rules: Sequence[str] = RULE_NAMES
    ) -> "QualityAudit":
        dtypes = dict(flagged.dtypes)
        populated = {
            field: (
                is_not_blank(col(field))
                if dtypes[field] == "string"
                else col(field).isNotNull()
            )
            for field in (*REQUIRED_FIELDS, *OPTIONAL_FIELDS)
            if field in dtypes
        }
        counts = flagged.groupBy("quality_tier").agg(
            F.count("*").alias("records"),
            *[
                count_if(condition).alias(field)
                for field, condition in populated.items()
            ],
            *[count_if(rule).alias(rule) for rule in rules],
        )
        return cls(counts, rules)

    def precomputed(self) -> "QualityAudit":
        """Checkpoint the counts eagerly, so that several outputs share one scan of the filings."""
        return replace(self, counts=checkpoint_rows(self.counts))

    def completeness(self) -> DataFrame:
        """How fully each audited field is populated; an absent column is `FIELD MISSING`."""
        per_field = [
            struct(
                lit(field).alias("field"),
                (
                    _sum_or_zero(field) if field in self.counts.columns else lit(None)
                ).alias("found"),
            )
            for field in (*REQUIRED_FIELDS, *OPTIONAL_FIELDS)
        ]
        total = col("total")
        populated = coalesce("found", lit(0))
        completeness_pct = percent(populated, total)
        is_required = col("field").isin(*REQUIRED_FIELDS)
        status = (
            when(total == 0, None)
            .when(col("found").isNull(), "FIELD MISSING")
            .when(is_required, bucketize(completeness_pct, FIELD_STATUSES))
            .otherwise("OK")
        )
        return self._listed(per_field).select(
            "field",
            "total",
            populated.alias("populated"),
            (total - populated).alias("missing"),
            completeness_pct.alias("completeness_pct"),
            when(is_required, "required").otherwise("optional").alias("field_type"),
            status.alias("status"),
        )

    def issues(self) -> DataFrame:
        """Return each rule's violation count, rate and severity, most frequent first."""
        per_rule = [
            struct(
                lit(rule).alias("issue_type"),
                _sum_or_zero(rule).alias("records_affected"),
            )
            for rule in self.rules
        ]
        return (
            self._listed(per_rule)
            .withColumn("rate_pct", percent(col("records_affected"), col("total")))
            .withColumn("severity", severity(col("rate_pct")))
            .drop("total")
            .orderBy(desc("records_affected"), "issue_type")
        )

    def tier_distribution(self) -> DataFrame:
        """Return the count and percentage of filings in each non-empty tier, largest first."""
        total = F.sum("records").over(Window.partitionBy())
        return self.counts.select(
            "quality_tier",
            col("records").alias("record_count"),
            percent(col("records"), total).alias("pct"),
        ).orderBy(desc("record_count"), "quality_tier")

    def scorecard(self) -> DataFrame:
        """Return the weighted overall quality score, its components and its grade.

        The score uses the unrounded mean completeness, in which an absent column counts as 0.
        """
        total = _sum_or_zero("records")

        def pct_of_total(count: Column) -> Column:
            return rounded_ratio(count * 100, total)

        populated_counts = [
            _sum_or_zero(field) if field in self.counts.columns else lit(0)
            for field in REQUIRED_FIELDS
        ]
        rates = self.counts.agg(
            total.alias("total_records"),
            sum(map(pct_of_total, populated_counts)).alias("completeness_sum"),
            pct_of_total(
                _sum_or_zero(when(col("quality_tier") == CLEAN, col("records")))
            ).alias("clean"),
            pct_of_total(total - _sum_or_zero("duplicate_filing")).alias(
                "duplicate_free"
            ),
        )
        num_fields = len(REQUIRED_FIELDS)
        completeness_sum = col("completeness_sum")
        clean_rate = col("clean")
        duplicate_free_rate = col("duplicate_free")
        weighted_sum = completeness_sum * COMPLETENESS_WEIGHT + num_fields * (
            clean_rate * CLEAN_RATE_WEIGHT + duplicate_free_rate * DUPLICATE_FREE_WEIGHT
        )
        metrics = {
            "required_field_completeness_pct": rounded_ratio(
                completeness_sum, num_fields
            ),
            "clean_record_rate_pct": clean_rate,
            "duplicate_free_rate_pct": duplicate_free_rate,
            "overall_quality_score": rounded_ratio(weighted_sum, 100 * num_fields),
        }
        return rates.select(
            "total_records",
            *[value.cast("double").alias(name) for name, value in metrics.items()],
        ).withColumn("quality_grade", bucketize(col("overall_quality_score"), GRADES))

    def _listed(self, structs: list[Column]) -> DataFrame:
        """Explode structs of table-wide counts into one row each, with the `total` filing count."""
        totals = self.counts.agg(
            _sum_or_zero("records").alias("total"), array(*structs).alias("all")
        )
        return totals.select("total", inline("all"))


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def find_quality_hotspots(
    flagged: DataFrame,
    dimensions: Sequence[str] = HOTSPOT_DIMENSIONS,
    rules: Sequence[str] = RULE_NAMES,
) -> DataFrame:
    """Return each rule's violation rate per affected segment, and its lift over the overall rate."""
    grouped_counts = flagged.groupBy(*dimensions).agg(
        F.count("*").alias("records"), *[count_if(rule).alias(rule) for rule in rules]
    )
    segments = checkpoint_rows(
        grouped_counts.unpivot(
            ["records", *rules], list(dimensions), "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(*[F.sum(name).alias(name) for name in ("records", *rules)])
    ).unpivot(
        ["dimension", "segment", "records"],
        list(rules),
        "issue_type",
        "records_affected",
    )

    affected = col("records_affected")
    records = col("records")
    # Every dimension covers the whole table, so summing over all of them gives the overall rate.
    overall_rates = segments.groupBy("issue_type").agg(
        (F.sum(affected) / F.sum(records)).alias("usual")
    )
    rate = percent(affected, records)
    return (
        segments.filter(affected > 0)
        .join(broadcast(overall_rates), "issue_type")
        .select(
            "dimension",
            "segment",
            "issue_type",
            records,
            affected,
            rate.alias("rate_pct"),
            severity(rate).alias("severity"),
            (affected / records / col("usual")).alias("lift"),
        )
    )


def sample_for_review(
    flagged: DataFrame,
    per_stratum: int = 25,
    seed: int = 2024,
    rules: Sequence[str] = RULE_NAMES,
) -> DataFrame:
    """Draw a deterministic sample of violations, stratified by rule and year, with sampling weights.

    Each stratum keeps its rows with the smallest hashes. Spark applies that rank limit in every
    task before the shuffle, so a large stratum is never shuffled whole into one partition.
    """
    stratum_cols = ["issue_type", "filing_year"]
    violated_rules = array(*[when(col(rule), rule) for rule in rules])
    violations = checkpoint_rows(
        flagged.select(
            explode(violated_rules).alias("issue_type"), "ingest_seq", "filing_year"
        ).filter("issue_type IS NOT NULL")
    )
    sort_key = xxhash64(
        "issue_type", RandomColumnGenerator(seed, "ingest_seq").ticket("review")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*stratum_cols).orderBy(sort_key)
    )
    sampled = violations.withColumn("place", row_number).filter(
        col("place") <= per_stratum
    )
    stratum_sizes = violations.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    size = col("stratum_size")
    return sampled.join(stratum_sizes, stratum_cols).select(
        *violations.columns,
        size,
        (size / least(size, lit(per_stratum))).alias("weight"),
    )
