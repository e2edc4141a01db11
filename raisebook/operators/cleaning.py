"""Cleaning of raw filings. Only invalid or future dates drop a row; other issues are flagged."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_to_date, when

from raisebook.functions import dates, labels, numbers, text
from raisebook.operators.duplicates import DUPLICATE_KEY, flag_duplicates
from raisebook.operators.outliers import exact_threshold, flag_outliers
from raisebook.scaling.rows import split_generated_code
from raisebook.schemas import CLEAN_COLUMNS, TEXT_FIELDS

_AMOUNT_FIELDS = ("total_offering_amount", "amount_sold")

# Parsing these fields already turns the default null tokens into null, like any unparseable text.
_PARSED_FIELDS = ("filing_date", *_AMOUNT_FIELDS, "num_investors")


def replace_null_tokens(
    raw: DataFrame,
    fields: Iterable[str] = TEXT_FIELDS,
    tokens: Sequence[str] = text.NULL_TOKENS,
) -> DataFrame:
    """Cast the `fields` that are present to string, replacing tokens such as `N/A` with null."""
    return raw.withColumns(
        text.nullify_tokens((n for n in fields if n in raw.columns), tokens)
    )


def with_iso_dates(raw: DataFrame, pattern: str) -> DataFrame:
    """Convert filing dates from a Spark date `pattern` to `yyyy-MM-dd`, before cleaning."""
    filing_date = try_to_date(_cast_to_string("filing_date"), pattern)
    return raw.withColumn("filing_date", filing_date.cast("string"))


def standardise_names(filings: DataFrame) -> DataFrame:
    """Trim the name and add its matching key. A blank name becomes null; its key is empty."""
    name = col("issuer_name")
    return filings.withColumns(
        {"issuer_name": text.trimmed(name), "issuer_name_clean": text.name_key(name)}
    )


def standardise_amounts(filings: DataFrame) -> DataFrame:
    """Parse both amounts, cap sold at the offering, and add the fraction raised and size bucket."""
    offering = col("total_offering_amount")
    sold = numbers.cap_amount_sold(col("amount_sold"), offering)
    parsed = {
        name: numbers.parse_amount(_cast_to_string(name)) for name in _AMOUNT_FIELDS
    }
    return filings.withColumns(parsed).withColumns(
        {
            "amount_sold": sold,
            "pct_capital_raised": numbers.fraction_raised(sold, offering),
            "fund_size_bucket": labels.fund_size_bucket(offering),
        }
    )


def standardise_dates(filings: DataFrame, as_of: dates.AsOfDate) -> DataFrame:
    """Parse dates and add `status` and calendar columns. Invalid and future dates become null."""
    filing_date = col("filing_date")
    return (
        filings.withColumn(
            "filing_date", dates.parse_date(_cast_to_string("filing_date"))
        )
        .withColumns(
            {
                "status": dates.date_status(filing_date, as_of),
                "filing_date": when(filing_date <= as_of, filing_date),
            }
        )
        .withColumns(dates.calendar_columns(filing_date))
    )


def filter_valid_dates(filings: DataFrame, as_of: dates.AsOfDate) -> DataFrame:
    """Parse the dates, dropping the rows whose date is invalid or after `as_of`."""
    date_string = _cast_to_string("filing_date")
    valid_df = filings.filter(dates.parse_date(date_string) <= as_of)
    return valid_df.withColumn("filing_date", date_string.try_cast("date"))


def classify(filings: DataFrame) -> DataFrame:
    """Coerce the investor count, and add the investor bucket and the asset class."""
    parsed_df = filings.withColumn(
        "num_investors", numbers.parse_count(_cast_to_string("num_investors"))
    )
    return parsed_df.withColumns(
        {
            "investor_bucket": labels.investor_bucket(col("num_investors")),
            "asset_class_group": labels.asset_class(col("fund_type")),
        }
    )


def standardise(
    raw: DataFrame, as_of: dates.AsOfDate, null_tokens: Sequence[str] = text.NULL_TOKENS
) -> DataFrame:
    """Apply all row-level cleaning steps. This needs no shuffle and works on streams."""
    raw = _replace_custom_null_tokens(raw, null_tokens)
    valid_df = split_generated_code(filter_valid_dates(raw, as_of))
    unparsed_fields = [name for name in TEXT_FIELDS if name not in _PARSED_FIELDS]
    with_names = standardise_names(
        replace_null_tokens(valid_df, unparsed_fields, null_tokens)
    )
    with_calendar = with_names.withColumns(dates.calendar_columns(col("filing_date")))
    return classify(standardise_amounts(split_generated_code(with_calendar)))


def compute_outlier_threshold(
    raw: DataFrame, as_of: dates.AsOfDate, null_tokens: Sequence[str] = text.NULL_TOKENS
) -> float | None:
    """Eagerly compute the exact threshold over rows with valid dates, reading only two columns."""
    offering = numbers.parse_amount(_cast_to_string("total_offering_amount"))
    valid_df = filter_valid_dates(_replace_custom_null_tokens(raw, null_tokens), as_of)
    return exact_threshold(valid_df.select(offering.alias("total_offering_amount")))


def clean(
    raw: DataFrame,
    as_of: dates.AsOfDate,
    null_tokens: Sequence[str] = text.NULL_TOKENS,
    *,
    keep_name_key: bool = True,
) -> DataFrame:
    """Standardise the filings, then flag duplicates and outliers among the remaining rows.

    Duplicates are always detected by the name key. Omitting it from the result saves a shuffle.
    """
    threshold = compute_outlier_threshold(raw, as_of, null_tokens)
    return clean_with_threshold(
        raw, threshold, as_of, null_tokens, keep_name_key=keep_name_key
    )


def clean_with_threshold(
    raw: DataFrame,
    threshold: float | None,
    as_of: dates.AsOfDate,
    null_tokens: Sequence[str],
    *,
    keep_name_key: bool = True,
) -> DataFrame:
    """Like `clean`, but takes a precomputed outlier threshold and so triggers no Spark action.

    The duplicate keys are shuffled once, and both the first-occurrence lookup and the result reuse
    that exchange, so the expensive name key is computed once and nothing is persisted. Extra
    columns are passed through after the clean ones.
    """
    # The join would infer this filter for one branch only, and only identical exchanges are reused.
    standardised = standardise(raw, as_of, null_tokens).filter("ingest_seq IS NOT NULL")
    fraction_raised = numbers.fraction_raised(
        col("amount_sold"), col("total_offering_amount")
    )
    # The join needs this partitioning, and rows are narrowest after parsing but before labelling.
    labelled = standardised.repartition("ingest_seq").withColumns(
        labels.filing_labels() | {"pct_capital_raised": fraction_raised}
    )
    if keep_name_key:
        keys = standardised.select("ingest_seq", *DUPLICATE_KEY)
        duplicate_flags = flag_duplicates(keys.repartition("ingest_seq"))
        filings = labelled.drop(*DUPLICATE_KEY, "is_duplicate").join(
            duplicate_flags, "ingest_seq"
        )
    else:
        filings = flag_duplicates(
            labelled.drop("issuer_name_clean"), among=standardised
        )
    filings = flag_outliers(filings, threshold)
    clean_cols = [name for name in CLEAN_COLUMNS if name in filings.columns]
    return filings.select(
        *clean_cols, *[name for name in filings.columns if name not in clean_cols]
    )


def filter_valid_issuers(filings: DataFrame) -> DataFrame:
    """Keep the filings with a valid `cik`, adding its zero-padded form as `issuer_id`."""
    return filings.withColumn("issuer_id", text.issuer_id(col("cik"))).filter(
        "issuer_id IS NOT NULL"
    )


def input_count_aggs(as_of: dates.AsOfDate) -> list[Column]:
    """Return aggregates that count raw filings: in total, and dropped by cleaning per reason."""
    status = dates.date_status(dates.parse_date(_cast_to_string("filing_date")), as_of)
    return [
        count("*").alias("rows_in"),
        count_if(status == dates.INVALID).alias("invalid_dates"),
        count_if(status == dates.FUTURE).alias("future_dates"),
    ]


def output_count_aggs() -> list[Column]:
    """Return aggregates that count clean filings: in total, and per flag."""
    return [
        count("*").alias("rows_out"),
        count_if("is_duplicate").alias("duplicates"),
        count_if("is_outlier_offering").alias("outliers"),
    ]


def cleaning_summary(
    raw: DataFrame, cleaned: DataFrame, as_of: dates.AsOfDate
) -> DataFrame:
    """Return a one-row run summary: rows in, rows dropped per reason, rows out and flag counts."""
    counts = raw.agg(*input_count_aggs(as_of)).unionByName(
        cleaned.agg(*output_count_aggs()), allowMissingColumns=True
    )
    return counts.agg(*[F.max(name).alias(name) for name in counts.columns])


def _replace_custom_null_tokens(
    raw: DataFrame, null_tokens: Sequence[str]
) -> DataFrame:
    """Replace job-specific null tokens, such as `0`, that could otherwise parse as valid values."""
    custom_tokens = [token for token in null_tokens if token not in text.NULL_TOKENS]
    return (
        replace_null_tokens(raw, _PARSED_FIELDS, custom_tokens)
        if custom_tokens
        else raw
    )


def _cast_to_string(name: str) -> Column:
    """Cast to string, so typed raw tables written by our own jobs parse like any other input."""
    return col(name).cast("string")
