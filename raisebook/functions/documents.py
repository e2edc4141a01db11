"""JSON and CSV documents held in a text column."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# No document can know this value, and so none can imitate the envelope around it.
_SENTINEL_TOKEN = secrets.token_hex(16)

# A quote is special only at the start of a field. Every quantifier is possessive, which keeps
# matching linear and off the JVM's stack however long a field is.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"


def parse_json_object(body: Column, schema: str) -> Column:
    """`body` read against the DDL `schema`; null unless it is exactly one complete JSON object.

    `from_json` alone ignores trailing text and returns parts of broken documents. So the body is
    read as the middle one of three list entries, and counts only if both sealed entries are found
    in their places. A value of an unexpected type is reported as a fault like bad syntax, so faulty
    bodies get a check of syntax alone.
    """
    sealed = f'{{"_seal":"{_SENTINEL_TOKEN}"}}'
    envelope = from_json(
        concat(lit(f'{{"entries":[{sealed},'), body, lit(f",{sealed}]}}")),
        f"entries array<struct<{schema}, _seal string>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def opened(parsed: Column) -> Column:
        entries = parsed["entries"]
        intact = (get(entries, 0)["_seal"] == _SENTINEL_TOKEN) & (
            get(entries, 2)["_seal"] == _SENTINEL_TOKEN
        )
        well_formed = parsed["fault"].isNull() | json_object_keys(body).isNotNull()
        return when(intact & well_formed, get(entries, 1))

    # As the argument of a function, the envelope is parsed once however often it is mentioned.
    return transform(array(envelope), opened)[0]


def split_csv_records(body: Column) -> Column:
    """The records of a CSV file as an array of text, header first, without empty lines."""
    return regexp_extract_all(
        ltrim(body, lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN), 0
    )


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record as an array, with their quoting undone."""
    as_written = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(as_written, _unquote_field)).otherwise(
        split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    inner = regexp_replace(field, r'\A"|"\z', "")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
