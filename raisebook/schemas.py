"""Schemas of the landing tables and of the tables that the jobs write."""

# The raw string fields of a filing.
TEXT_FIELDS = (
    "accession_number",
    "cik",
    "issuer_name",
    "filing_date",
    "period_of_report",
    "form_type",
    "state_of_incorporation",
    "biz_location",
    "federal_exemption",
    "fund_type",
    "total_offering_amount",
    "amount_sold",
    "num_investors",
    "is_pooled_investment_fund",
)

_FILING_TEXT = dict.fromkeys(TEXT_FIELDS, "string")

LANDED_TABLES = {
    "raw_filings": {
        "ingest_seq": "bigint",
        "landed_at": "timestamp_ntz",
        **_FILING_TEXT,
    },
    "filing_updates": {
        "update_id": "bigint",
        "landed_at": "timestamp_ntz",
        **_FILING_TEXT,
    },
    "search_pages": {
        "page_id": "bigint",
        "search_id": "bigint",
        "page_offset": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "issuer_profiles": {
        "fetch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "file_name": "string",
        "body": "string",
    },
    "filing_files": {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
    "name_reviews": {
        "review_id": "bigint",
        "queued_at": "timestamp_ntz",
        "left_name": "string",
        "right_name": "string",
        "same_issuer": "boolean",
    },
    "state_codes": {"state_code": "string", "area": "string"},
}

# Columns required for cleaning; all other text fields are optional.
CLEANING_INPUTS = (
    "ingest_seq",
    "issuer_name",
    "filing_date",
    "federal_exemption",
    "fund_type",
    "total_offering_amount",
    "amount_sold",
    "num_investors",
)

CLEAN_COLUMNS = (
    "ingest_seq",
    "accession_number",
    "cik",
    "issuer_name",
    "issuer_name_clean",
    "filing_date",
    "filing_year",
    "filing_quarter",
    "filing_month",
    "period_of_report",
    "form_type",
    "state_of_incorporation",
    "biz_location",
    "federal_exemption",
    "fund_type",
    "asset_class_group",
    "total_offering_amount",
    "amount_sold",
    "pct_capital_raised",
    "num_investors",
    "is_pooled_investment_fund",
    "investor_bucket",
    "fund_size_bucket",
    "is_duplicate",
    "is_outlier_offering",
)

SERVING_TABLE = "form_d"

# Declared types of the serving table. Varchars are truncated to length and stored as plain strings.
SERVING_TYPES = {
    "ingest_seq": "bigint",
    "accession_number": "varchar(30)",
    "cik": "varchar(15)",
    "issuer_name": "varchar(255)",
    "issuer_name_clean": "varchar(255)",
    "filing_date": "date",
    "filing_year": "int",
    "filing_quarter": "varchar(8)",
    "filing_month": "varchar(8)",
    "form_type": "varchar(5)",
    "fund_type": "varchar(60)",
    "asset_class_group": "varchar(60)",
    "federal_exemption": "varchar(20)",
    "state_of_incorporation": "varchar(10)",
    "total_offering_amount": "decimal(20,2)",
    "amount_sold": "decimal(20,2)",
    "pct_capital_raised": "decimal(6,4)",
    "num_investors": "int",
    "investor_bucket": "varchar(30)",
    "fund_size_bucket": "varchar(30)",
    "quality_tier": "varchar(20)",
    "is_duplicate": "int",
    "is_outlier_offering": "int",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
