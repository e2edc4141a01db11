"""Parsing of raw filing CSV files. Schemas vary, so columns are mapped by each file's header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    get,
    posexplode,
    when,
)

from raisebook.functions.documents import csv_fields, split_csv_records
from raisebook.functions.text import nullify_tokens
from raisebook.scaling.joins import lookup_join
from raisebook.scaling.ordering import with_ordered_columns
from raisebook.scaling.rows import split_generated_code, with_column_evaluated_once
from raisebook.schemas import TEXT_FIELDS
from raisebook.sources import quarantine
from raisebook.sources.landing import read_whole_text_files

RECORD_KEY = ("file_id", "record_no")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files into the schema of the `filing_files` landing table."""
    return read_whole_text_files(spark, folder, "*.csv")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into one row of filing text fields per record, numbered from 1 within each file.

    Fields missing from a file's header are null. A record whose field count differs from the
    header's gets a rejection `reason`.
    """
    header, lines = col("header"), col("lines")
    with_lines = with_column_evaluated_once(
        files, "lines", split_csv_records(col("body"))
    )
    with_header = with_column_evaluated_once(
        with_lines, "header", csv_fields(get(lines, 0))
    )
    field_indices = array(
        *[array_position(header, name).cast("int") - 1 for name in TEXT_FIELDS]
    )
    records = with_header.withColumns(
        {"places": field_indices, "width": array_size(header)}
    ).select(
        "file_id", "places", "width", posexplode(lines).alias("record_no", "record")
    )

    values = col("values")
    is_malformed = array_size(values) != col("width")
    return (
        with_column_evaluated_once(
            records.filter("record_no > 0"), "values", csv_fields(col("record"))
        )
        .select(
            *RECORD_KEY,
            *[
                get(values, col("places")[i]).alias(name)
                for i, name in enumerate(TEXT_FIELDS)
            ],
            when(is_malformed, "wrong_field_count").alias("reason"),
            col("record").alias("rejected_text"),
        )
        .transform(split_generated_code)
        .withColumns(nullify_tokens(TEXT_FIELDS))
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    return quarantine.get_rejected(parsed, *RECORD_KEY)


def with_ingest_seq(records: DataFrame) -> DataFrame:
    """Add an increasing `ingest_seq`, ordered by `file_id` and then `record_no`."""
    max_record_nos = records.groupBy("file_id").agg(F.max("record_no").alias("extent"))
    file_offsets = with_ordered_columns(
        max_record_nos, ["file_id"], sum_before={"start": col("extent")}
    )
    with_offsets = lookup_join(
        records, file_offsets, ["file_id"], spread_by="record_no", how="inner"
    )
    ingest_seq = col("start") + col("record_no")
    return with_offsets.select(ingest_seq.alias("ingest_seq"), *records.columns)
