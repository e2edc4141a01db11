"""Parsing of paginated filing search responses: JSON pages of up to 100 hits."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, posexplode, when

from raisebook.functions.documents import parse_json_object
from raisebook.scaling.ordering import with_ordered_columns
from raisebook.scaling.rows import top_row_per_key, with_column_evaluated_once
from raisebook.schemas import to_ddl
from raisebook.sources import quarantine

# The fields read from each hit's `_source`.
HIT_TYPES = {
    "adsh": "string",
    "file_date": "string",
    "period_ending": "string",
    "form": "string",
    "file_type": "string",
    "display_names": "array<string>",
    "ciks": "array<string>",
    "inc_states": "array<string>",
    "biz_locations": "array<string>",
    "items": "array<string>",
}

PAGE_KEY = ("search_id", "page_offset")


def parse_pages(
    pages_df: DataFrame, fields: Iterable[str] = tuple(HIT_TYPES)
) -> DataFrame:
    """Parse each page into `hits` and `hit_count`, or set a rejection `reason` if it is invalid.

    Pass only the required `fields` to let the parser skip the rest.
    """
    source_ddl = to_ddl({name: HIT_TYPES[name] for name in fields})
    schema = f"hits struct<hits array<struct<_source struct<{source_ddl}>>>>"
    is_success = col("http_status").eqNullSafe(200)
    hits = col("document.hits.hits")
    reason = (
        when(~is_success, "failed_request")
        .when(col("document").isNull(), "unreadable_body")
        .when(hits.isNull(), "no_hit_list")
    )
    document = parse_json_object(when(is_success, col("body")), schema)
    return with_column_evaluated_once(pages_df, "document", document).select(
        "page_id",
        *PAGE_KEY,
        hits["_source"].alias("hits"),
        array_size(hits).alias("hit_count"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("body")).alias("rejected_text"),
    )


def get_rejected_pages(parsed_df: DataFrame) -> DataFrame:
    return quarantine.get_rejected(parsed_df, "page_id", *PAGE_KEY).dropDuplicates(
        ["page_id"]
    )


def get_latest_valid_pages(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid page for each search and offset, with the given columns."""
    valid_df = quarantine.get_accepted(parsed_df).select(*PAGE_KEY, "page_id", *columns)
    return top_row_per_key(valid_df, PAGE_KEY, col("page_id"))


def explode_hits(pages_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per hit: the given page columns, a zero-based `hit_no` and the hit fields."""
    exploded_df = pages_df.select(*columns, posexplode("hits").alias("hit_no", "hit"))
    return exploded_df.select(*columns, "hit_no", "hit.*")


def get_unnumbered_hits(pages_df: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of each hit on the latest valid pages, without pagination order."""
    return explode_hits(
        get_latest_valid_pages(parse_pages(pages_df, fields), "hits")
    ).drop("hit_no")


def get_numbered_hits(parsed_df: DataFrame) -> DataFrame:
    """Return the hits on the latest valid pages, with a zero-based `hit_seq` in pagination order.

    Only the per-page hit counts are sorted, never the hits. `parsed_df` is read twice, so it
    should be materialised first.
    """
    offsets_df = with_ordered_columns(
        get_latest_valid_pages(parsed_df, "hit_count"),
        PAGE_KEY,
        sum_before={"start": col("hit_count")},
    )
    pages_df = get_latest_valid_pages(parsed_df, "hits").join(
        offsets_df.select(*PAGE_KEY, "start"), list(PAGE_KEY)
    )
    hits_df = explode_hits(pages_df, "start", "page_id")
    return hits_df.select((col("start") + col("hit_no")).alias("hit_seq"), "*").drop(
        "start"
    )
