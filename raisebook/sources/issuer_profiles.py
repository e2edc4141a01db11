"""Parsing of fetched issuer profiles: one JSON file per fetch, named after the issuer's CIK."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, struct, when

from raisebook.functions.documents import parse_json_object
from raisebook.functions.text import null_if_empty
from raisebook.scaling.rows import top_row_per_key, with_column_evaluated_once
from raisebook.sources import quarantine
from raisebook.sources.landing import read_whole_text_files

# Maps each profile attribute to its source JSON key.
PROFILE_ATTRIBUTES = {
    "state_of_incorporation": "stateOfIncorporation",
    "sic_code": "sic",
    "sic_description": "sicDescription",
}

_FILE_NAME_PATTERN = r"\ACIK([0-9]{10})\.json\z"
_LISTED_FILINGS_SCHEMA = (
    "filings struct<recent struct<"
    "form array<string>, accessionNumber array<string>, filingDate array<string>>>"
)


def read_profile_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `CIK<ten digits>.json` files into the schema of the `issuer_profiles` landing table."""
    files = read_whole_text_files(spark, folder, "*.json")
    return files.withColumnsRenamed({"file_id": "fetch_id", "landed_at": "fetched_at"})


def parse_fetches(
    fetches: DataFrame, *, with_listed_filings: bool = False
) -> DataFrame:
    """Parse each fetch into `cik` and the profile attributes, with a rejection `reason` if invalid.

    If `with_listed_filings` is set, `listed` holds the issuer's recent filings as parallel arrays.
    """
    schema_fields = [f"{key} string" for key in PROFILE_ATTRIBUTES.values()]
    columns = [
        null_if_empty(col("document")[k]).alias(n)
        for n, k in PROFILE_ATTRIBUTES.items()
    ]
    if with_listed_filings:
        schema_fields.append(_LISTED_FILINGS_SCHEMA)
        columns.append(col("document.filings.recent").alias("listed"))
    reason = when(
        ~col("file_name").rlike(_FILE_NAME_PATTERN), "malformed_file_name"
    ).when(col("document").isNull(), "unreadable_body")
    document = parse_json_object(col("body"), ", ".join(schema_fields))
    return with_column_evaluated_once(fetches, "document", document).select(
        regexp_extract("file_name", _FILE_NAME_PATTERN, 1).alias("cik"),
        "fetch_id",
        "fetched_at",
        "file_name",
        *columns,
        reason.alias("reason"),
        when(reason.isNotNull(), col("body")).alias("rejected_text"),
    )


def get_rejected_fetches(parsed: DataFrame) -> DataFrame:
    return quarantine.get_rejected(parsed, "fetch_id", "file_name")


def get_valid_fetches(parsed: DataFrame) -> DataFrame:
    return quarantine.get_accepted(parsed).drop("file_name")


def deduplicate_fetches(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid fetches by issuer and fetch time, keeping the highest `fetch_id`."""
    return top_row_per_key(
        get_valid_fetches(parsed), ["cik", "fetched_at"], col("fetch_id")
    )


def get_current_profiles(parsed: DataFrame) -> DataFrame:
    """Return each issuer's latest valid fetch. Nulls are not filled from older fetches."""
    latest = top_row_per_key(
        get_valid_fetches(parsed), ["cik"], struct("fetched_at", "fetch_id")
    )
    return latest.drop("fetched_at")
