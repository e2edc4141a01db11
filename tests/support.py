"""Helpers for building small synthetic test inputs and comparing results."""

import csv
import datetime as dt
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raisebook.functions.text import NULL_TOKENS
from raisebook.plans import sql
from raisebook.schemas import LANDED_TABLES, TEXT_FIELDS, to_ddl

AS_OF = dt.date(2025, 12, 31)
NOON = dt.datetime(2024, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def filing(seq: int, **changes: object) -> dict:
    """Build a valid raw filing with an issuer derived from `seq`, then apply `changes`."""
    return {
        "ingest_seq": seq,
        "landed_at": NOON,
        "accession_number": f"A-{seq}",
        "cik": str(abs(seq)),
        "issuer_name": f"Issuer {seq} LP",
        "filing_date": "2024-02-29",
        "period_of_report": None,
        "form_type": "D",
        "state_of_incorporation": "DE",
        "biz_location": "Town, DE",
        "federal_exemption": "506(b)",
        "fund_type": "Hedge Fund",
        "total_offering_amount": "1000000",
        "amount_sold": "250000",
        "num_investors": "5",
        "is_pooled_investment_fund": "True",
    } | changes


def update(update_id: int, filing_seq: int, **changes: object) -> dict:
    """Build an update record for filing `filing_seq`, refetched one day later."""
    record = (
        filing(filing_seq, landed_at=NOON + dt.timedelta(days=1), update_id=update_id)
        | changes
    )
    del record["ingest_seq"]
    return record


def make_search_hit(adsh: str | None, **source: object) -> dict:
    defaults = {
        "file_date": "2023-05-06",
        "form": "D",
        "display_names": [f"Fund {adsh}  (CIK 1)"],
    }
    return {"_source": {"adsh": adsh, **defaults, "items": ["06B"], **source}}


def make_search_page(
    page_id: int, hits: Sequence[dict | None] = (), **changes: object
) -> dict:
    return {
        "page_id": page_id,
        "search_id": 1,
        "page_offset": 0,
        "fetched_at": NOON,
        "http_status": 200,
        "body": json.dumps({"hits": {"hits": list(hits)}}),
    } | changes


def make_fetch_row(
    fetch_id: int, cik: int, fetched_at: dt.datetime = NOON, **document: object
) -> dict:
    return {
        "fetch_id": fetch_id,
        "fetched_at": fetched_at,
        "file_name": f"CIK{cik:010d}.json",
        "body": json.dumps(document),
    }


def make_csv_file_row(file_id: int, body: str | None) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "landed_at": NOON,
        "body": body,
    }


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the landing table `table_name`."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), to_ddl(LANDED_TABLES[table_name])
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_landing_tables(landing_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given table in the landing directory."""
    for table_name, rows in tables.items():
        table_dir = landing_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(landing_dir)


def read_landing_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def parse_csv_records(files: Iterable[dict]) -> Iterator[tuple[int, int, dict | None]]:
    """Parse files with Python's `csv` module.

    Yields (file ID, record number, fields by name), with None as the fields of a malformed record.
    """
    for file in files:
        body = io.StringIO((file["body"] or "").removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(body) if record] or [[]]
        for record_number, record in enumerate(records, start=1):
            values = {
                name: text
                for name, text in zip(header, record)
                if text not in NULL_TOKENS
            }
            fields = {name: values.get(name) for name in TEXT_FIELDS}
            yield file["file_id"], record_number, (
                fields if len(record) == len(header) else None
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return in_order(df.select(*(columns or df.columns)).collect())


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by `key`. A single column is not wrapped in a tuple."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert row-by-row equality, tolerating only rounding error in floating-point sums."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-13)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def run_reference_sql(plan_name: str, data_dir: Path | str) -> duckdb.DuckDBPyRelation:
    """Run a plan's reference SQL in DuckDB against a landing directory."""
    connection = duckdb.connect()
    for table_name in LANDED_TABLES:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
    return connection.sql(sql.build_statement(plan_name))


def assert_matches_reference_sql(
    df: DataFrame, plan_name: str, data_dir: Path | str
) -> None:
    """Assert that `df` matches the reference SQL's schema, rows and, if specified, row order."""
    expected = run_reference_sql(plan_name, data_dir)
    expected_types = [
        _SPARK_TYPES.get(dtype, dtype)
        for dtype in (str(t).lower() for t in expected.types)
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    is_sorted = (
        "\nORDER BY" in sql.build_statement(plan_name).rsplit("\nFROM (\n", 1)[-1]
    )
    normalise_rows = list if is_sorted else in_order
    assert_same_rows(normalise_rows(df.collect()), normalise_rows(expected.fetchall()))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in LANDED_TABLES[table_name].items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))
