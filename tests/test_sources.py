"""Test ingestion and quarantine of landed documents and standalone files on synthetic data."""

import csv
import json

import pytest
from pyspark.sql.types import StructType

from raisebook.errors import MissingInputError, RaisebookError
from raisebook.jobs import ingest
from raisebook.schemas import SERVING_TYPES, TEXT_FIELDS
from raisebook.sources import exports
from raisebook.sources.filing_files import with_ingest_seq
from raisebook.sources.issuer_profiles import read_profile_folder
from raisebook.sources.landing import read_landed
from raisebook.sources.serving_table import DatabaseTable
from raisebook.sources.stage_tables import read_raw, write_stage
from tests.support import (
    collect_by_key,
    parse_csv_records,
    filing,
    create_dataframe,
    make_search_hit,
    in_order,
    write_landing_tables,
    make_search_page,
    collect_sorted_rows,
    table,
)


@pytest.mark.usefixtures("as_if_large")
def test_csv_ingestion_matches_python_csv_parser(spark, awkward, awkward_dir, tmp_path):
    records = sorted(parse_csv_records(awkward["filing_files"]))
    expected = [
        (file_id, record_no, *fields.values())
        for file_id, record_no, fields in records
        if fields
    ]
    result_df = ingest.ingest_csv_files(
        read_landed(spark, awkward_dir, "filing_files"), str(tmp_path)
    )
    assert [
        row[1:] for row in with_ingest_seq(result_df).orderBy("ingest_seq").collect()
    ] == expected
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "file_id", "record_no"
    ) == in_order(
        (file_id, record_no) for file_id, record_no, fields in records if not fields
    )


def test_invalid_pages_are_quarantined_once_with_reason(spark, tmp_path):
    pages = [
        make_search_page(1, [make_search_hit("A")]),
        *[make_search_page(2, [make_search_hit("B")], http_status=None)] * 2,
        make_search_page(3, body='{"hits": {"hits": ['),
        make_search_page(4, body='{"error": "too wide"}'),
    ]
    hits_df = ingest.ingest_search_pages(
        table(spark, "search_pages", pages), str(tmp_path)
    )
    assert collect_sorted_rows(hits_df, "hit_seq", "adsh") == [(0, "A")]
    assert collect_by_key(spark.read.parquet(str(tmp_path)), "page_id", "reason") == {
        2: "failed_request",
        3: "unreadable_body",
        4: "no_hit_list",
    }


def test_profile_ingestion_loads_valid_files_and_quarantines_invalid(spark, tmp_path):
    profiles_dir = tmp_path / "profiles"
    profiles_dir.mkdir()
    (profiles_dir / "CIK0000000007.json").write_text(
        json.dumps({"sic": "0100"}, indent=2)
    )
    (profiles_dir / "CIK0000000008.json").write_text("<Error/>")
    (profiles_dir / "CIK9.json").write_text("{}")
    profiles_df = ingest.ingest_profiles(
        read_profile_folder(spark, str(profiles_dir)), f"{tmp_path}/aside"
    )
    assert collect_sorted_rows(profiles_df, "cik", "sic_code") == [
        ("0000000007", "0100")
    ]
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/aside"), "file_name", "reason"
    ) == {
        "CIK0000000008.json": "unreadable_body",
        "CIK9.json": "malformed_file_name",
    }


def test_raw_csv_without_ingest_seq_is_numbered_in_file_order(spark, tmp_path):
    for file_name, ids in {"b.csv": range(50, 0, -1), "a.csv": (70, 90, 80)}.items():
        with open(tmp_path / file_name, "w", newline="") as file:
            writer = csv.DictWriter(file, TEXT_FIELDS, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(filing(n) for n in ids)
    cik_by_seq = collect_by_key(
        read_raw(spark, str(tmp_path), "csv"), "ingest_seq", "cik"
    )
    assert cik_by_seq == dict(enumerate(map(str, (70, 90, 80, *range(50, 0, -1)))))


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        '"q" \\',
        " padded\t",
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "#1 \U0001f680",
    ]
    rows = [(text, n) for n, text in enumerate([*texts, "007", "\\", "\n", None])]
    source_df = create_dataframe(spark, rows, "text string, n int")
    report_path = tmp_path / "report.csv"
    for df in (source_df.limit(1), source_df):
        exports.write_report_csv(df, str(report_path))
    assert collect_sorted_rows(
        exports.read_csv(spark, str(report_path), source_df.schema)
    ) == in_order(rows)
    assert list(tmp_path.glob("[!.]*")) == [report_path]
    with open(report_path, newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["text", "n"],
            *[[t or "", str(n)] for t, n in rows],
        ]


def test_missing_feed_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no search_pages table"):
        read_landed(spark, str(tmp_path), "search_pages")


def test_write_stage_does_not_overwrite_non_table_paths(spark, tmp_path):
    landing_dir = write_landing_tables(tmp_path, raw_filings=[filing(1)])
    (data_file,) = (tmp_path / "raw_filings.parquet").iterdir()
    for target_path in (landing_dir, str(data_file)):
        with pytest.raises(RaisebookError, match="not replaced"):
            write_stage(spark.range(1), target_path)
    assert data_file.exists()


def test_jdbc_write_options_include_declared_column_widths():
    column_types = DatabaseTable("jdbc:example:").write_options()[
        "createTableColumnTypes"
    ]
    assert "issuer_name varchar(255)" in column_types
    assert StructType.fromDDL(column_types).names == list(SERVING_TYPES)
