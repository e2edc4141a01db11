"""Filing date parsing and calendar labels used as grouping keys in reports."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, month, quarter, when, year

# Inclusive cutoff for filing dates: a fixed date or an expression such as `current_date()`.
AsOfDate = dt.date | Column

KEPT = "kept"
INVALID = "invalid"
FUTURE = "future"

# A plain Spark cast would also accept `2024`, `2024-1-5` and a trailing time.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format; return null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_status(day: Column, as_of: AsOfDate) -> Column:
    """Classify a parsed date as `invalid` (null), `future` (after `as_of`) or `kept`."""
    return when(day.isNull(), INVALID).when(day > lit(as_of), FUTURE).otherwise(KEPT)


def year_label(day: Column) -> Column:
    return lpad(year(day).cast("string"), 4, "0")


def quarter_label(day: Column) -> Column:
    """Format a date as year and quarter, e.g. `2024Q4`."""
    return concat(year_label(day), lit("Q"), quarter(day).cast("string"))


def month_label(day: Column) -> Column:
    """Format a date as year and month, e.g. `2024-03`."""
    return concat(year_label(day), lit("-"), lpad(month(day).cast("string"), 2, "0"))


def calendar_columns(day: Column) -> dict[str, Column]:
    return {
        "filing_year": year(day),
        "filing_quarter": quarter_label(day),
        "filing_month": month_label(day),
    }
