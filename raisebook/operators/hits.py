"""Convert search hits to filings, and compute pagination state and exemption co-occurrence."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    substring_index,
    when,
    xxhash64,
)

from raisebook.functions.dates import calendar_columns, parse_date
from raisebook.functions.labels import NOTICE_FORMS, ORIGINAL, exemption_label
from raisebook.functions.text import null_if_empty
from raisebook.scaling.joins import grid_join, lookup_join
from raisebook.sources.search_pages import get_latest_valid_pages
from raisebook.workspace import checkpoint_rows, staged

PAGE_SIZE = 100


def extract_issuer_name(display_names: Column) -> Column:
    """Return the first display name up to its `(CIK` marker, trimmed of spaces and hyphens."""
    return btrim(substring_index(get(display_names, 0), "(CIK", 1), lit(" -"))


def flatten_hits(hits: DataFrame, *id_cols: str) -> DataFrame:
    """Flatten each hit to `id_cols` and nine filing fields. Arrays list the issuer first."""
    fields = {
        "accession_number": col("adsh"),
        "cik": get("ciks", 0),
        "issuer_name": extract_issuer_name(col("display_names")),
        "filing_date": col("file_date"),
        "period_of_report": col("period_ending"),
        "form_type": coalesce("form", "file_type", lit(ORIGINAL)),
        "state_of_incorporation": get("inc_states", 0),
        "biz_location": get("biz_locations", 0),
        "federal_exemption": exemption_label(col("items")),
    }
    return hits.select(
        *id_cols, *[null_if_empty(v).alias(name) for name, v in fields.items()]
    )


def drop_unnamed_hits(flattened: DataFrame) -> DataFrame:
    return flattened.filter("issuer_name IS NOT NULL")


def parse_notices(flattened: DataFrame) -> DataFrame:
    """Keep originals and amendments with an issuer name; parse `filing_date` (null if invalid)."""
    notices = drop_unnamed_hits(flattened).filter(col("form_type").isin(*NOTICE_FORMS))
    return notices.withColumn("filing_date", parse_date(col("filing_date")))


def extract_filings_for_period(
    hits: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Convert the hits within an inclusive date range to raw filings.

    `hit_seq` becomes `ingest_seq`, so dropped hits leave gaps in the sequence.
    """
    filing_date = col("filing_date")
    return (
        parse_notices(flatten_hits(hits, "hit_seq"))
        .filter(filing_date.between(start_date, end_date))
        .withColumnRenamed("hit_seq", "ingest_seq")
        .withColumns(calendar_columns(filing_date))
    )


def find_resume_offsets(
    parsed_pages: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the offset where each search's pagination stops, with hit counts on either side.

    Instead of iterating over pages, this takes the smallest expected offset (0, or the one after
    a non-empty page) that has no hits itself.
    """
    fetch_log = checkpoint_rows(parsed_pages.drop("hits", "rejected_text"))
    pages = get_latest_valid_pages(fetch_log, "hit_count")
    offset = col("page_offset").cast("long")
    hit_count = col("hit_count")

    failed_page_id = when(col("reason").isNotNull(), col("page_id"))
    searches = fetch_log.groupBy("search_id").agg(
        count_distinct(failed_page_id).alias("failed_fetches")
    )
    non_empty_pages = pages.filter(
        (hit_count > 0) & (offset >= 0) & (offset % page_size == 0)
    )
    expected_offsets = searches.select(
        "search_id", lit(0).alias("page_offset")
    ).unionByName(
        non_empty_pages.select("search_id", (offset + page_size).alias("page_offset"))
    )
    resume_offsets = (
        expected_offsets.join(
            non_empty_pages, ["search_id", "page_offset"], "left_anti"
        )
        .groupBy("search_id")
        .agg(F.min("page_offset").cast("int").alias("resume_offset"))
    )

    resume_offset = col("resume_offset")
    is_reachable = (offset >= 0) & (offset < resume_offset) & (offset % page_size == 0)
    search_stats = (
        lookup_join(
            pages, resume_offsets, ["search_id"], spread_by="page_id", how="inner"
        )
        .groupBy("search_id")
        .agg(
            bool_or(offset == resume_offset).alias("is_complete"),
            F.sum(when(is_reachable, hit_count)).alias("hits_before"),
            F.sum(when(~is_reachable, hit_count)).alias("hits_beyond"),
        )
    )
    return (
        resume_offsets.join(search_stats, "search_id", "left")
        .join(searches, "search_id")
        .fillna({"is_complete": False, "hits_before": 0, "hits_beyond": 0})
    )


def exemption_combinations(hits: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of exemption codes claimed by one filing.

    Filings are pre-aggregated by code set, so pairs are generated once per distinct set rather
    than once per filing. Each set is identified by a 128-bit hash and never collected into one
    row, and the pairs of a very large set are distributed across tasks.
    """
    claims = hits.filter("adsh <> ''").select("adsh", explode("items").alias("code_a"))
    claims = staged(claims.filter("code_a <> ''").distinct(), "exemption-claims")
    hashes = [
        bit_xor(xxhash64(lit(half), "code_a")).alias(half) for half in ("high", "low")
    ]
    code_sets = checkpoint_rows(
        claims.groupBy("adsh")
        .agg(*hashes)
        .groupBy("high", "low")
        .agg(F.min("adsh").alias("adsh"), count("*").alias("filings"))
    )
    set_codes = staged(
        claims.join(code_sets.select("adsh", "filings"), "adsh"), "exemption-sets"
    )
    right_codes = set_codes.selectExpr("adsh", "code_a AS code_b")
    pairs = (
        grid_join(set_codes, right_codes, ["adsh"], left_id="code_a", right_id="code_b")
        .filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.sum("filings").alias("filings_both"))
    )
    code_counts = set_codes.groupBy("code_a").agg(F.sum("filings").alias("filings_a"))
    total_filings = code_sets.agg(F.sum("filings").cast("double")).scalar()
    marginal_product = col("filings_a").cast("double") * col("filings_b")
    return (
        pairs.join(code_counts, "code_a")
        .join(code_counts.toDF("code_b", "filings_b"), "code_b")
        .select("code_a", "code_b", "filings_both", "filings_a", "filings_b")
        .withColumn("lift", col("filings_both") * total_filings / marginal_product)
    )
