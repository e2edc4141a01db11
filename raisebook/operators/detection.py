"""Measure the audit's detection rate for injected defects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct

from raisebook.functions.numbers import percent

# Maps each defect type to its marker condition and the rule expected to detect it.
DEFECT_DETECTION_RULES = {
    "lost_offering": ("lost_offering", "missing_offering_amount"),
    "zeroed_investors": ("zeroed_investors", "zero_investors"),
    "lost_exemption": ("lost_exemption", "missing_exemption_type"),
    "copied_name": ("donor_seq IS NOT NULL", "duplicate_filing"),
}


def compute_detection_rates(
    corrupted: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count the defects of each type that were injected, survived cleaning and were detected.

    `corrupted` is the copy with injected defects and their marker columns. `before` and `after`
    are the flagged tables of the original and of that copy. A detection is new if the rule did
    not fire on the original filing.
    """
    rules = [rule for _, rule in DEFECT_DETECTION_RULES.values()]
    injected = corrupted.filter(
        " OR ".join(marker for marker, _ in DEFECT_DETECTION_RULES.values())
    )
    for name, flagged in {"before": before, "after": after}.items():
        rule_flags = flagged.select("ingest_seq", struct(*rules).alias(name))
        injected = injected.join(rule_flags, "ingest_seq", "left")

    defect_metrics = []
    for defect, (marker, rule) in DEFECT_DETECTION_RULES.items():
        is_detected = expr(marker) & col("after")[rule]
        defect_metrics.append(
            struct(
                lit(defect).alias("defect"),
                lit(rule).alias("issue_type"),
                count_if(expr(marker)).alias("planted"),
                count_if(expr(marker) & col("after").isNotNull()).alias("audited"),
                count_if(is_detected).alias("caught"),
                count_if(is_detected & ~col("before")[rule]).alias("newly_caught"),
            )
        )
    rates = injected.agg(array(*defect_metrics).alias("all")).select(inline("all"))
    return rates.withColumn("detection_pct", percent(col("caught"), col("audited")))
