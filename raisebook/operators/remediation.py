"""Idempotent repairs for raw filing values whose intended meaning is unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    map_keys,
    regexp_replace,
    struct,
    try_element_at,
    when,
)

from raisebook.functions.dates import parse_date
from raisebook.functions.labels import OTHER, UNCLASSIFIED
from raisebook.functions.text import is_not_blank
from raisebook.operators.cleaning import filter_valid_issuers
from raisebook.scaling.ordering import with_ordered_columns

REPAIRED_FIELDS = (
    "issuer_name",
    "filing_date",
    "fund_type",
    "total_offering_amount",
    "amount_sold",
)

_FORMATTED_AMOUNT = (
    r"\A\$?(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?(?: USD)?\z"
)

# Patterns for MM/dd/yyyy, yyyyMMdd and midnight timestamps, mapped to yyyy-MM-dd replacements.
_OTHER_DATE_FORMATS = {
    r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z": "$3-$1-$2",
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z": "$1-$2-$3",
    r"\A(.{10}) 00:00:00\z": "$1",
}


def find_repairs(filings: DataFrame) -> DataFrame:
    """Return a change log of repairs: `ingest_seq`, `field`, `old_value` and `new_value`.

    Expects raw filings whose null tokens have already been replaced with nulls. Currency markers
    and thousands separators are stripped from amounts, and three alternative date formats are
    converted to ISO. A missing name or fund type is forward-filled per issuer in ingestion order.
    """
    normalised_values = {
        "filing_date": _valid_iso_date(col("filing_date")),
        "total_offering_amount": _normalise_amount(col("total_offering_amount")),
        "amount_sold": _normalise_amount(col("amount_sold")),
    }
    name = col("issuer_name")
    fund_type = col("fund_type")
    known_values = {
        "issuer_name": when(is_not_blank(name), name),
        "fund_type": when(
            is_not_blank(fund_type) & ~fund_type.isin(OTHER, UNCLASSIFIED), fund_type
        ),
    }
    issuer_history = with_ordered_columns(
        filter_valid_issuers(filings).select("issuer_id", "ingest_seq", *known_values),
        ["ingest_seq"],
        within=["issuer_id"],
        last_before={
            f"earlier_{field}": value for field, value in known_values.items()
        },
    )
    filled_values = {
        field: coalesce(value, f"earlier_{field}")
        for field, value in known_values.items()
    }
    return _build_change_log(filings, normalised_values).union(
        _build_change_log(issuer_history, filled_values)
    )


def apply_repairs(filings: DataFrame, change_log: DataFrame) -> DataFrame:
    """Apply a change log and record the number of changed fields per row in `repairs`."""
    new_values = map_from_entries(collect_list(struct("field", "new_value")))
    changes_by_filing = change_log.groupBy("ingest_seq").agg(new_values.alias("_new"))
    repaired_columns = {
        name: coalesce(try_element_at("_new", lit(name)), name)
        for name in REPAIRED_FIELDS
    }
    repaired_columns["repairs"] = coalesce(array_size(map_keys("_new")), lit(0))
    return (
        filings.join(changes_by_filing, "ingest_seq", "left")
        .withColumns(repaired_columns)
        .drop("_new")
    )


def _build_change_log(filings: DataFrame, new_values: dict[str, Column]) -> DataFrame:
    """Return one row for each non-null new value that differs from the field's current value."""
    entries = [
        struct(
            lit(name).alias("field"),
            col(name).alias("old_value"),
            value.alias("new_value"),
        )
        for name, value in new_values.items()
    ]
    exploded = filings.select("ingest_seq", inline(array(*entries)))
    return exploded.filter(
        "new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value"
    )


def _normalise_amount(text: Column) -> Column:
    return when(text.rlike(_FORMATTED_AMOUNT), regexp_replace(text, r"[$,]| USD", ""))


def _valid_iso_date(text: Column) -> Column:
    for pattern, replacement in _OTHER_DATE_FORMATS.items():
        text = regexp_replace(text, pattern, replacement)
    return when(parse_date(text).isNotNull(), text)
