"""Edge-case rows added to the sample data: boundary values, ties, hot keys and malformed documents.

All rows are synthetic, and the malformed ones are intentionally invalid.
"""

import datetime as dt
from pathlib import Path

from raisebook.schemas import LANDED_TABLES, TEXT_FIELDS
from tests.support import (
    NOON,
    make_csv_file_row,
    make_fetch_row,
    filing,
    make_search_hit,
    read_landing_rows,
    make_search_page,
    update,
)

NAMES = [
    "Zov LP",
    "Zov, L.P.",
    "  zov\tlp\u00a0",
    "\u2003",
    "Fund Capital LLC",
    "Stra\u00dfe & S\u00f6hne Co.",
    "CO-INVEST_FUND Partners2",
    "\u0424\u043e\u043d\u0434LP \U0001f680LP",
    "\U0001d400LP",
    'The "Quoted", Fund\r\nSecond \\ line',
    " nan ",
    "Very " * 700 + "Long",
    "Very " * 700 + "Lung",
]
NUMBERS = [
    *(
        "0",
        "-0",
        "-5",
        "5.",
        ".5",
        " 7 ",
        "+2.5e+07",
        "1.005",
        "2.675",
        "999999.995",
        "10.9",
    ),
    *(
        "1e6",
        "1e19",
        "1e400",
        "1e-400",
        "99999",
        "100000",
        "2147483647.5",
        "3000000000",
    ),
    *(
        "1,000",
        "1_000",
        "$5",
        "5d",
        "0x10",
        "inf",
        "Infinity",
        ".",
        "e5",
        "1 2",
        "\u0665",
    ),
]
DATES = [
    *(
        "2025-12-31",
        "2026-01-01",
        "9999-12-31",
        "1999-12-31",
        "2023-02-29",
        "0000-01-01",
    ),
    *(
        "2024",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00",
        "01/05/2024",
    ),
]

DAY = dt.timedelta(days=1)
TICK = dt.timedelta(microseconds=1)
LEAP_DAY_MIDNIGHT = dt.datetime(2024, 2, 29)
# This local time falls in the DST gap in New York, the test session's time zone.
DST_GAP_TIMESTAMP = dt.datetime(2024, 3, 10, 2, 30)


def raw_filings() -> list[dict]:
    overrides = [
        dict.fromkeys(TEXT_FIELDS),
        dict.fromkeys(TEXT_FIELDS, "N/A") | {"filing_date": "2024-02-29"},
        *[
            {field: value}
            for field in TEXT_FIELDS
            for value in (None, "", " ", "x" * 300)
        ],
        *[{"issuer_name": name} for name in NAMES],
        *[{"filing_date": day} for day in DATES],
        *[{"total_offering_amount": text, "num_investors": text} for text in NUMBERS],
        *[{"amount_sold": text} for text in NUMBERS],
        *[{"fund_type": "Equal Sizes", "total_offering_amount": "0.1"}] * 7,
        # With nine equal values, the tenth is exactly three standard deviations from the mean.
        *[
            {"fund_type": "On The Limit", "total_offering_amount": n}
            for n in "1111111115"
        ],
        *[
            {"cik": "77", "landed_at": DST_GAP_TIMESTAMP + 14 * DAY * n}
            for n in range(3)
        ],
        *[{"cik": "77", "landed_at": DST_GAP_TIMESTAMP + 42 * DAY + TICK}] * 3,
    ]
    hot_key_fields = {
        "cik": "42",
        "issuer_name": "Busy Platform LP",
        "accession_number": "A-0",
    }
    overrides += [hot_key_fields] * 300
    overrides += [
        hot_key_fields
        | {
            "accession_number": f"B-{n}",
            "form_type": "D/A" if n % 50 else "D",
            "filing_date": f"2024-02-{26 + n % 4}",
            "federal_exemption": "506(b)" if n % 7 else None,
            "fund_type": "Private Debt" if n % 3 else "Hedge Fund",
            "amount_sold": str(n * 37 % 1000) if n % 11 else None,
        }
        for n in range(1, 400)
    ]
    return [
        filing(seq, **override) for seq, override in enumerate(overrides, start=-20)
    ]


def filing_updates() -> list[dict]:
    delays = [-TICK, 0 * DAY, 30 * DAY, 30 * DAY + TICK, 9 * DAY + 1999999 * TICK]
    return [
        *[update(n, 100 + n, landed_at=NOON + delay) for n, delay in enumerate(delays)],
        *[
            update(10 + n, 0, amount_sold=str(n), landed_at=NOON + DAY)
            for n in range(25)
        ],
        *[update(40, 60, filing_date="pending")] * 3,
        update(41, 61, filing_date="2019-06-01", fund_type=None),
        update(42, 9001, total_offering_amount="9e12"),
        update(-43, 9002, issuer_name="Issuer 9001"),
        update(44, 62, accession_number="nan"),
    ]


def search_pages() -> list[dict]:
    chained_hits = [
        make_search_hit(f"C-{n}", ciks=[str(500 + n), str(501 + n)]) for n in range(40)
    ]
    edge_case_hits = [
        None,
        {},
        {"_source": None},
        make_search_hit(
            "H-1",
            ciks=["7", "0000000007", None, "", "x", "8"],
            items=["ZZ", None, "3C", "06B"],
        ),
        make_search_hit(
            "H-1", ciks=[str(n) for n in range(7, 40)], items=["", "04.1"], form=None
        ),
        make_search_hit(
            "", ciks=[], items=[], display_names=["- A Fund  (CIK 1) (CIK 2)", "B"]
        ),
        make_search_hit(
            None, ciks=[None, "9"], display_names=["(CIK 1)"], form="", file_type="D/A"
        ),
        make_search_hit(
            "H-2",
            ciks=["99"],
            display_names=["No Marker (cik 3)"],
            form=None,
            file_type="D/A",
        ),
        make_search_hit("H-3", file_date="2024-12-31"),
        make_search_hit("H-4", file_date="2022-02-30"),
    ]
    valid_body = make_search_page(0, [make_search_hit("H-5")])["body"]
    malformed_bodies = [
        None,
        "",
        "null",
        "{}",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body[:-3],
        valid_body + "}",
        valid_body * 2,
    ]
    return [
        *[make_search_page(1, edge_case_hits)] * 3,
        make_search_page(2, [make_search_hit("H-6")], page_offset=100),
        make_search_page(3, chained_hits, page_offset=100),
        make_search_page(4, [make_search_hit("H-7")], page_offset=100, http_status=500),
        make_search_page(5, [make_search_hit("H-8")], page_offset=300),
        make_search_page(6, [make_search_hit("H-9")], page_offset=50),
        make_search_page(7, [], search_id=2),
        make_search_page(
            8, [make_search_hit("H-3", form="D/A")], search_id=2, page_offset=100
        ),
        make_search_page(9, [make_search_hit("H-10")], search_id=3, page_offset=-100),
        *[make_search_page(10, search_id=4, http_status=None)] * 2,
        *[
            make_search_page(20 + n, search_id=4, body=body)
            for n, body in enumerate(malformed_bodies)
        ],
    ]


def issuer_profiles() -> list[dict]:
    recent_filings = {
        "accessionNumber": ["A-0", "A-0", "B-1", "", None, "Z-1", "B-2", "B-3"],
        "form": ["4", "D", "D/A", "D", "D", "D", "D/A"],
        "filingDate": [None, "2024-02-29", "2024-02-27", "", ""],
    }
    sic_descriptions = [
        "BIOTECHNOLOGY",
        "Commercial Real Estate",
        "Mining",
        " ",
        "",
        None,
    ]
    return [
        *[
            make_fetch_row(
                n,
                42,
                LEAP_DAY_MIDNIGHT - n * DAY / 32,
                sicDescription=sic_descriptions[n // 3 % 6],
            )
            for n in range(90)
        ],
        make_fetch_row(100, 42, LEAP_DAY_MIDNIGHT, sicDescription="Energy"),
        make_fetch_row(
            101,
            42,
            LEAP_DAY_MIDNIGHT + TICK,
            sic="0100",
            filings={"recent": recent_filings},
        ),
        make_fetch_row(102, 42, NOON) | {"body": '{"sic": "1"'},
        make_fetch_row(103, 42, NOON) | {"body": '{"sic": "1"} trailing'},
        make_fetch_row(104, 42, NOON) | {"body": "[{}]"},
        make_fetch_row(105, 42, NOON) | {"file_name": "cik0000000042.json"},
        make_fetch_row(106, 42, NOON) | {"file_name": "CIK0000000042.json\n"},
        make_fetch_row(107, 77, DST_GAP_TIMESTAMP),
        make_fetch_row(
            108, 6, stateOfIncorporation="NV", filings={"recent": {"form": ["D"]}}
        ),
    ]


def filing_files() -> list[dict]:
    header = "filing_date,extra,issuer_name,cik"
    bodies = [
        None,
        "",
        header,
        f'\ufeff{header}\r\n2024-01-05,,"A, ""B""\r\nC\\",007\r\n\r\n2024-01-05,"N/A"\n',
        f'\n{header}\n2031-01-01,x," padded ","nan"\n,,,\n \nsoon,,"",1,2\n2024-01-05,,"""",',
    ]
    return [make_csv_file_row(n, body) for n, body in enumerate(bodies + bodies[-2:])]


def build_edge_case_tables(sample_dir: Path) -> dict[str, list[dict]]:
    """Return each sample table's rows with the edge-case rows appended."""
    tables = {name: read_landing_rows(sample_dir, name) for name in LANDED_TABLES}
    for build_rows in (
        raw_filings,
        filing_updates,
        search_pages,
        issuer_profiles,
        filing_files,
    ):
        tables[build_rows.__name__] += build_rows()
    return tables
