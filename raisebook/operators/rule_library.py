"""Custom quality rules, defined as named SQL conditions on the cleaned table."""

import re
from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from raisebook.errors import RuleError
from raisebook.operators.audit import OPTIONAL_FIELDS, REQUIRED_FIELDS, QualityAudit
from raisebook.operators.quality import RULE_NAMES, TIERS

# Column names reserved by the audit.
_RESERVED_NAMES = (*RULE_NAMES, "has_any_issue", "quality_tier", "records")

_TIER_COUNTS = dict(zip(("minor_count", "multiple_count", "critical_count"), TIERS[1:]))


def validate_rules(
    cleaned: DataFrame, conditions: Mapping[str, str]
) -> dict[str, Column]:
    """Validate custom rules and return their conditions as columns.

    Each rule needs a valid, unused name and a boolean condition that evaluates on every row.
    """
    audited_fields = (*REQUIRED_FIELDS, *OPTIONAL_FIELDS)
    used_names = {
        name.lower() for name in (*cleaned.columns, *audited_fields, *_RESERVED_NAMES)
    }
    for name in conditions:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise RuleError(name, "a name consists of letters, digits and underscores")
        if name.lower() in used_names:
            raise RuleError(name, "its name is taken")
        used_names.add(name.lower())
    # Validate all rules in one pass; rerun them individually only to identify the failing rule.
    if conditions and _find_validation_error(cleaned, *conditions.values()):
        for name, condition in conditions.items():
            if error_message := _find_validation_error(cleaned, condition):
                raise RuleError(name, error_message)
    return {name: expr(condition) for name, condition in conditions.items()}


def summarise_rules(flagged: DataFrame, custom_rules: list[str]) -> DataFrame:
    """Return failure counts for each standard and custom rule, in total and by quality tier."""
    audit = QualityAudit.of(flagged, [*RULE_NAMES, *custom_rules]).precomputed()
    tier_aggregates = [
        F.sum(when(col("quality_tier") == tier, col("fired"))).alias(name)
        for name, tier in _TIER_COUNTS.items()
    ]
    counts_by_tier = audit.counts.unpivot(
        "quality_tier", list(audit.rules), "issue_type", "fired"
    )
    issues = audit.issues()
    is_custom = ~col("issue_type").isin(*RULE_NAMES)
    return (
        issues.join(
            counts_by_tier.groupBy("issue_type").agg(*tier_aggregates),
            "issue_type",
            "left",
        )
        .fillna(0, list(_TIER_COUNTS))
        .select(
            "issue_type", is_custom.alias("is_own"), *issues.columns[1:], *_TIER_COUNTS
        )
    )


def _find_validation_error(cleaned: DataFrame, *conditions: str) -> str | None:
    """Return an error message if any condition is not a valid row-level predicate, else None."""
    try:
        results = cleaned.selectExpr(*conditions)
        if any(dtype != "boolean" for _, dtype in results.dtypes):
            return "its value is neither true nor false"
        cleaned.agg(*[count_if(expr(condition)) for condition in conditions]).collect()
    except PySparkException as error:
        return str(error).strip().splitlines()[0]
    return None
