"""Test column expressions against hand-calculated cases and Python's arithmetic and parsers.

All names and documents are synthetic, and some are deliberately malformed.
"""

import csv
import datetime as dt
import io
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, transform

from raisebook.functions import dates, documents, labels, numbers, text
from tests.support import create_dataframe


@pytest.fixture
def evaluate(spark):
    def _evaluate(column_fn, values, dtype="string"):
        df = create_dataframe(
            spark, enumerate(values), f"place int, value {dtype}"
        ).repartition(1)
        results = df.select("place", column_fn(col("value"))).collect()
        return [result for _, result in sorted(results, key=lambda row: row.place)]

    return _evaluate


@pytest.fixture
def check(evaluate):
    def _check(column_fn, expected, dtype="string"):
        assert (
            dict(zip(expected, evaluate(column_fn, list(expected), dtype))) == expected
        )

    return _check


def test_name_keys(check):
    check(
        text.name_key,
        {
            "Zov LP": "ZOV",
            "Zov, L.P.": "ZOV LP",
            "zov capital\u00a0partners  II, Inc.": "ZOV II",
            "Co-Invest Fund_2": "INVEST FUND2",
            "Stra\u00dfe S\u00f6hne": "STRASSE SHNE",
            "\u00c9CO \U0001d400LP \U0001f680LP": "CO LP",
            "Fund LLC": "",
            None: None,
        },
    )


def test_name_keys_and_trimming_match_python_reference(evaluate):
    rng = random.Random(1)
    fragments = [
        *text.NAME_STOP_WORDS,
        "co",
        *"aLP7_ .,-\t\n\u00a0\u3000\u00df\u00e9\u0301\U00010400",
    ]
    names = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]

    def reference_name_key(name):
        tokens = [
            t for t in re.split(r"(\w+)", name.upper()) if t not in text.NAME_STOP_WORDS
        ]
        valid_chars = [
            c for c in "".join(tokens) if c.isspace() or (c.isascii() and c.isalnum())
        ]
        return " ".join("".join(valid_chars).split())

    assert evaluate(text.name_key, names) == [
        reference_name_key(name) for name in names
    ]
    assert evaluate(text.trimmed, names) == [name.strip() or None for name in names]


def test_very_long_text_is_not_truncated(evaluate):
    name = " " * 200_000 + "a\U0001f680 " * 200_000 + "Fund z" + " " * 200_000
    assert evaluate(text.trimmed, [name]) == [name.strip()]
    assert evaluate(text.name_key, [name]) == ["A " * 200_000 + "Z"]


def test_issuer_ids(check):
    invalid = dict.fromkeys(["", " 42", "42\n", "42.0", "12345678901", "\u0664", None])
    check(text.issuer_id, {"42": "0000000042", "1234567890": "1234567890", **invalid})


def test_amounts(check):
    invalid = [
        "-5",
        "1,000",
        "1_000",
        "5d",
        "inf",
        "nan",
        "0x1p3",
        "1e999",
        "1e",
        "--1",
        "\x015",
    ]
    check(
        numbers.parse_amount,
        {
            "5.": 5.0,
            ".5": 0.5,
            " +2.5E+07\n": 2.5e7,
            "-0": 0.0,
            **dict.fromkeys(invalid),
        },
    )


def test_investor_counts(check):
    cases = {
        "10.9": 10,
        "-3.9": -3,
        "2147483647.9": 2**31 - 1,
        "2147483648": 0,
        "few": 0,
        None: 0,
    }
    check(numbers.parse_count, cases)


def test_to_money_rounds_shortest_decimal_repr_half_up(evaluate):
    rng = random.Random(2)
    amounts = [
        1.005,
        2.675,
        0.0,
        1e-9,
        2.82879384806159e17,
        2.0**53,
        2.0**59,
        9.999999999999999e17,
    ]
    amounts += [
        float(f"{10 ** rng.uniform(-3, 17.9):.{rng.randint(2, 17)}g}")
        for _ in range(5000)
    ]
    expected = [
        Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP) for a in amounts
    ]
    assert evaluate(numbers.to_money, amounts, "double") == expected
    assert (
        evaluate(numbers.to_money, [1e18, 9.2233720368e18, 1e300, None], "double")
        == [None] * 4
    )


def test_percent_avoids_double_rounding(evaluate):
    pairs = [
        (1, 800),
        (1, 3),
        (0, 5),
        (10**18 - 1, 8 * 10**20),
        (10**25 + 1, 8 * 10**27),
    ]
    actual = evaluate(
        lambda pair: numbers.percent(pair[0], pair[1]),
        [list(map(Decimal, pair)) for pair in [*pairs, (1, 0)]],
        "array<decimal(30,2)>",
    )
    assert actual == [
        *[int(Fraction(*pair) * 10000 + Fraction(1, 2)) / 100 for pair in pairs],
        None,
    ]


def test_dates(check):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-1-05",
        "2024-01-05\n",
        "2024-01-05T00:00",
    ]
    valid = {
        day: dt.date.fromisoformat(day)
        for day in ("2024-02-29", "0001-01-01", "1582-10-10")
    }
    check(dates.parse_date, valid | dict.fromkeys(invalid))
    check(dates.quarter_label, {dt.date(987, 10, 1): "0987Q4", None: None}, "date")
    check(dates.month_label, {dt.date(2024, 3, 31): "2024-03", None: None}, "date")


def test_bucket_boundaries(evaluate):
    size_buckets = evaluate(
        labels.fund_size_bucket,
        [
            None,
            *[
                edge + offset
                for edge in (1e6, 1e7, 5e7, 2.5e8, 1e9)
                for offset in (-0.01, 0)
            ],
        ],
        "double",
    )
    assert [bucket.split(" (")[0] for bucket in size_buckets] == [
        *("Unknown", "Micro", "Small", "Small", "Lower Mid", "Lower Mid"),
        *("Mid", "Mid", "Large", "Large", "Mega"),
    ]
    counts = [
        edge + offset for edge in (0, 10, 50, 200, 500, 99999) for offset in (0, 1)
    ]
    assert [
        b and b.split()[0] for b in evaluate(labels.investor_bucket, counts, "int")
    ] == [
        *(None, "Small", "Small", "Mid", "Mid", "Large", "Large"),
        *("Institutional", "Institutional", "Mass", "Mass", None),
    ]


def test_exemption_label_uses_first_known_code(check):
    cases = {
        ("ZZ", None, "3C", "06B"): "3C Fund",
        ("04.1", "ZZ"): "04.1",
        (): None,
        None: None,
    }
    check(labels.exemption_label, cases, "array<string>")


def test_industry_keywords_apply_by_priority(check):
    check(
        labels.industry,
        {
            "Biotechnology": "Technology",
            "COMMERCIAL REAL ESTATE": "Real Estate",
            "Healthcare": "Other",
            " ": "Other",
            "": "Unclassified",
            None: "Unclassified",
        },
    )


def test_only_one_complete_json_object_is_accepted(check):
    valid = ['{"a": "x"}', ' {"other": [1, {}]}\n', "{}", '{"list": 5}']
    invalid = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[]",
        "[{}]",
        '{"a": "x"',
        '{"a": "x"}}',
        "{} {}",
    ]
    invalid += [
        "{},{}",
        "{}]",
        "{'a': 'x'}",
        '{"a": "x",}',
        '{"a": "\\q"}',
        '{"other": NaN}',
    ]
    # Injection cases crafted to close any brackets the parser might wrap around the body.
    invalid += [
        '{"a": "x"}],"x":[1',
        '{},{}],"entries":[{},{"a": "x"}',
        "{}]}",
        '{"list": [{}',
    ]
    check(
        lambda body: documents.parse_json_object(
            body, "a string, list array<string>"
        ).isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_csv_round_trip_from_python_writer(evaluate):
    rng = random.Random(3)
    fragments = [
        "a",
        "0",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "\u00e9",
        "\u2028",
        "\U0001f680",
    ]

    def make_random_record():
        return [
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in range(rng.randint(1, 4))
        ]

    files = [
        [make_random_record() for _ in range(rng.randint(1, 6))] for _ in range(400)
    ]
    files.append([['"' * 300_000, "x\n" * 300_000], [""] * 50_000])

    def to_csv(records):
        body = io.StringIO()
        csv.writer(body, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"])).writerows(
            records
        )
        return rng.choice(["", "\ufeff"]) + body.getvalue()

    def parse_csv(body):
        return transform(documents.split_csv_records(body), documents.csv_fields)

    assert evaluate(parse_csv, [to_csv(records) for records in files]) == files
